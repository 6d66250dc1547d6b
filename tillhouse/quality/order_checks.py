"""Row-level order checks: rejected headers, business rule violations and campaign fan-out."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.functions.dates import DEFAULT_CALENDAR, Calendar
from tillhouse.functions.numbers import MONEY
from tillhouse.operators.frames import aliased_exprs, project
from tillhouse.operators.latest import get_arrival_columns
from tillhouse.quality.checks import business_rules
from tillhouse.session import run_concurrently
from tillhouse.sources.staging import Staging
from tillhouse.storage.store import TableStore
from tillhouse.storage.table import AUDIT, STAGING, Table, TableReader
from tillhouse.warehouse.campaigns import FACT_CAMPAIGN_PERFORMANCE
from tillhouse.warehouse.headers import HEADER_COLUMNS, HEADER_VALUE_COLUMNS
from tillhouse.warehouse.orders import FACT_ORDERS, get_latest_headers

CLEANSED_HEADERS = Table(STAGING, "cleansed_order_headers", HEADER_COLUMNS)
QUARANTINED_HEADERS = Table(
    AUDIT, "quarantined_order_headers", {**HEADER_COLUMNS, "reason": "string"}
)
RULE_VIOLATIONS = Table(
    AUDIT,
    "order_rule_violations",
    {
        "order_id": "string",
        "rule": "string",
        "severity": "string",
        "order_date": "date",
        "quantity": "bigint",
        "net_amount": MONEY,
    },
)


def quarantine_headers(
    staging: Staging, store: TableStore, calendar: Calendar = DEFAULT_CALENDAR
) -> None:
    """Write headers that become fact rows to the cleansed table and quarantine the rest with a rejection reason."""
    write_cleansed = partial(
        store.replace,
        CLEANSED_HEADERS,
        get_latest_headers(staging, HEADER_VALUE_COLUMNS, calendar),
    )
    write_rejected = partial(
        store.replace,
        QUARANTINED_HEADERS,
        find_rejected_headers(staging["order_headers"], calendar),
    )
    run_concurrently(store.spark, [write_cleansed, write_rejected])


def find_rejected_headers(
    headers_df: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return headers excluded from the fact table, including duplicates, with the first applicable reason.

    Exact duplicates can only be distinguished by ranking, and a skewed order may have too many rows
    to rank in one task. Each order's rows are therefore ranked within their input partition first.
    Only the top rows are then ranked across partitions; the rest stay distributed.
    """
    newest_first = ", ".join(f"{name} DESC" for name in get_arrival_columns(headers_df))
    tagged_df = project(headers_df, "*", share="spark_partition_id()")
    locally_ranked_df = project(
        tagged_df,
        "*",
        won_heat=f"row_number() OVER (PARTITION BY order_id, share ORDER BY {newest_first}) = 1",
    )
    global_rank_sql = f"row_number() OVER (PARTITION BY order_id, if(won_heat, -1, share) ORDER BY {newest_first})"
    reason_sql = f"""CASE
        WHEN order_id IS NULL THEN 'no_order_id'
        WHEN NOT won_heat OR {global_rank_sql} > 1 THEN 'superseded'
        WHEN transaction_date IS NULL THEN 'no_date'
        WHEN NOT {calendar.covers("transaction_date")} THEN 'outside_calendar'
    END"""
    return project(locally_ranked_df, *HEADER_COLUMNS, reason=reason_sql).filter(
        "reason IS NOT NULL"
    )


def record_violations(tables: TableReader, store: TableStore, run_date: date) -> None:
    """Overwrite the violations table with one row per order and violated business rule."""
    rule_structs = ", ".join(
        f"struct('{rule.name}' AS rule, '{rule.severity}' AS severity, {rule.broken_if} AS broken)"
        for rule in business_rules(run_date)
    )
    store.replace(
        RULE_VIOLATIONS,
        tables.read(FACT_ORDERS)
        .selectExpr("*", f"inline(array({rule_structs}))")
        .filter("broken"),
    )


def find_campaign_fanout(tables: TableReader) -> DataFrame:
    """Return orders with multiple campaigns and the revenue that the dashboard overcounts as a result."""
    fanout_df = (
        tables.read(FACT_CAMPAIGN_PERFORMANCE)
        .groupBy("order_id")
        .agg(*aliased_exprs(campaigns="count(*)"))
        .filter("campaigns > 1")
    )
    orders_df = tables.read(FACT_ORDERS).join(fanout_df, "order_id")
    return project(
        orders_df,
        "order_id",
        "order_date",
        "campaigns",
        "net_amount",
        excess_revenue="net_amount * (campaigns - 1)",
    )
