"""Campaign performance and cost fact tables."""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame

from tillhouse.functions.dates import (
    DEFAULT_CALENDAR,
    Calendar,
    parse_arrival_date,
    date_key,
    date_literal,
    timestamp_literal,
)
from tillhouse.operators.frames import with_sql_columns, aliased_exprs, project
from tillhouse.operators.history import update_where
from tillhouse.operators.latest import get_latest_rows, arrival_ordered_struct
from tillhouse.operators.lookup import lookup_join
from tillhouse.sources.staging import Staging
from tillhouse.storage.merge import insert_new
from tillhouse.storage.store import TableStore
from tillhouse.storage.table import WAREHOUSE, Table, TableReader
from tillhouse.warehouse.dimensions import CAMPAIGN, with_surrogate_keys
from tillhouse.warehouse.orders import get_latest_headers

# Costing rules: the default for campaigns missing from the cost list, the type assigned to every cost,
# the share booked as advertising, and how far that entry is backdated from the run date.
DEFAULT_COST = Decimal("100000.00")
COST_TYPE = "digital_marketing"
ADVERTISING_CATEGORY = "digital_ads"
ADVERTISING_SHARE = Decimal("0.8")
ADVERTISING_LEAD_TIME = timedelta(days=30)

DIM_CAMPAIGN_WITH_COSTS = CAMPAIGN.table.with_columns(
    {
        "campaign_cost": "decimal(12,2)",
        "cost_type": "string",
        "cost_last_updated": "timestamp_ntz",
    },
    defaults={
        "campaign_cost": "0",
        "cost_type": "'marketing'",
        "cost_last_updated": "NULL",
    },
)
FACT_CAMPAIGN_PERFORMANCE = Table(
    WAREHOUSE,
    "fact_campaign_performance",
    {
        "campaign_key": "bigint",
        "campaign_id": "bigint",
        "order_id": "string",
        "transaction_date_key": "int",
        "transaction_date": "date",
        "estimated_arrival_key": "int",
        "estimated_arrival_date": "date",
        "availed": "boolean",
        "conversion_flag": "boolean",
        "created_at": "timestamp_ntz",
    },
)
FACT_CAMPAIGN_COST = Table(
    WAREHOUSE,
    "fact_campaign_cost",
    {
        "campaign_key": "bigint",
        "campaign_id": "bigint",
        "cost_date": "date",
        "cost_category": "string",
        "cost_amount": "decimal(12,2)",
        "created_at": "timestamp_ntz",
        "load_id": "string",
    },
    partition_by="load_id",
)


def build_performance_facts(
    staging: Staging, tables: TableReader, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Build one fact row per campaign and order.

    ``availed`` is true if any of the pair's transactions was availed. Dates come from the latest transaction.
    """
    transactions = with_sql_columns(
        staging["campaign_transactions"], campaign_id=CAMPAIGN.number("campaign_id")
    )
    latest_expr = f"max({arrival_ordered_struct(transactions, ['transaction_date', 'estimated_arrival'])})"
    campaign_orders = (
        transactions.filter("order_id IS NOT NULL AND campaign_id IS NOT NULL")
        .groupBy("campaign_id", "order_id")
        .agg(*aliased_exprs(latest=latest_expr, availed="count_if(availed <> 0) > 0"))
    )
    dated_campaign_orders = project(
        project(
            campaign_orders,
            "*",
            arrives_on=parse_arrival_date(
                "latest.estimated_arrival", "latest.transaction_date"
            ),
        ),
        "campaign_id",
        "order_id",
        "availed",
        transaction_date=calendar.known("latest.transaction_date"),
        estimated_arrival_date=calendar.known("arrives_on"),
    )
    orders = project(
        get_latest_headers(staging, [], calendar), "order_id", ordered="true"
    )
    return project(
        lookup_join(
            with_surrogate_keys(dated_campaign_orders, tables, [CAMPAIGN]),
            orders,
            ["order_id"],
        ),
        "* EXCEPT (ordered)",
        transaction_date_key=date_key("transaction_date"),
        estimated_arrival_key=date_key("estimated_arrival_date"),
        conversion_flag="ordered IS NOT NULL",
    )


def reload_performance(
    staging: Staging,
    store: TableStore,
    run_at: datetime,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> None:
    """Rebuild and overwrite the campaign performance fact table."""
    facts = build_performance_facts(staging, store, calendar)
    store.replace(
        FACT_CAMPAIGN_PERFORMANCE,
        project(facts, "*", created_at=timestamp_literal(run_at)),
    )


def get_latest_campaign_spend(staging: Staging) -> DataFrame:
    """Return marketing's cost list: the latest non-null ``spend`` for each ``campaign_name``."""
    return get_latest_rows(
        staging["campaigns"].filter("spend IS NOT NULL"), ["campaign_name"], ["spend"]
    )


def with_costs(
    campaigns: DataFrame, campaign_spend: DataFrame, run_at: datetime
) -> DataFrame:
    """Populate the cost columns of current rows by looking up ``spend`` on ``campaign_name``.

    The lookup is deduplicated to the maximum spend per name, so the join cannot fan out.
    """
    campaign_spend = campaign_spend.groupBy("campaign_name").agg(
        *aliased_exprs(spend="max(spend)")
    )
    update_exprs = {
        "campaign_cost": f"coalesce(spend, {DEFAULT_COST})",
        "cost_type": f"'{COST_TYPE}'",
        "cost_last_updated": timestamp_literal(run_at),
    }
    return update_where(
        lookup_join(campaigns, campaign_spend, ["campaign_name"]),
        "is_current",
        update_exprs,
    ).drop("spend")


def assign_costs(
    campaign_spend: DataFrame, store: TableStore, run_at: datetime
) -> None:
    """Populate the stored campaign dimension's cost columns, adding them to the schema if missing."""
    store.replace(
        DIM_CAMPAIGN_WITH_COSTS,
        with_costs(store.read(DIM_CAMPAIGN_WITH_COSTS), campaign_spend, run_at),
    )


def build_advertising_costs(campaigns: DataFrame, run_at: datetime) -> DataFrame:
    """Build one advertising cost entry for each current campaign with a positive cost."""
    return project(
        campaigns.filter("is_current AND campaign_cost > 0"),
        "campaign_key",
        "campaign_id",
        cost_date=date_literal(run_at - ADVERTISING_LEAD_TIME),
        cost_category=f"'{ADVERTISING_CATEGORY}'",
        cost_amount=f"CAST(campaign_cost * {ADVERTISING_SHARE} AS decimal(12,2))",
        created_at=timestamp_literal(run_at),
    )


def append_cost_entries(
    store: TableStore, run_at: datetime, on_each_date: bool = True
) -> None:
    """Append cost entries not already stored, matching on campaign and category, plus date if ``on_each_date`` is set."""
    entries = build_advertising_costs(store.read(DIM_CAMPAIGN_WITH_COSTS), run_at)
    insert_new(
        store,
        FACT_CAMPAIGN_COST,
        entries,
        ["campaign_id", "cost_category", *["cost_date"] * on_each_date],
    )


def apply_costs(campaign_spend: DataFrame, store: TableStore, run_at: datetime) -> None:
    """Update costs in the campaign dimension and append cost entries for campaigns that have none yet."""
    assign_costs(campaign_spend, store, run_at)
    append_cost_entries(store, run_at, on_each_date=False)
