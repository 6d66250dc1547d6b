"""Streaming upserts into the order tables. There is no watermark, since corrections can arrive years late."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import DEFAULT_CALENDAR, NO_MONTH, Calendar, month_key
from tillhouse.operators.frames import aliased_exprs, project
from tillhouse.operators.latest import get_latest_rows
from tillhouse.sources.staging import Staging
from tillhouse.storage.merge import incoming_is_greater, refresh_summary, upsert
from tillhouse.storage.store import TableStore
from tillhouse.storage.table import PRESENTATION, WAREHOUSE, Table
from tillhouse.streaming.runner import start
from tillhouse.warehouse.dimensions import CUSTOMER
from tillhouse.warehouse.headers import HEADER_COLUMNS, HEADER_VALUE_COLUMNS
from tillhouse.warehouse.order_loads import synchronise_orders
from tillhouse.warehouse.orders import (
    FACT_ORDERS,
    STANDARD_RULES,
    as_facts,
    aggregate_orders_by_union,
)

CURRENT_HEADERS = Table(
    WAREHOUSE,
    "current_order_headers",
    {**HEADER_COLUMNS, "month_key": "int"},
    "month_key",
    found_by="order_id",
)
DAILY_ORDERS = Table(
    PRESENTATION,
    "daily_orders",
    {
        "full_date": "date",
        "daily_orders": "bigint",
        "daily_buyers": "bigint",
        "month_key": "int",
    },
    partition_by="month_key",
    small_partitions=True,
)


def upsert_header_stream(
    headers: DataFrame,
    store: TableStore,
    count_days: bool = False,
    calendar: Calendar = DEFAULT_CALENDAR,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert a stream of headers into a table holding the latest header per order.

    If ``count_days`` is set, daily order and buyer counts are refreshed after each micro-batch. Changed
    months are recomputed, so an order with a corrected date is counted under its new date.
    """

    def upsert_batch(batch: DataFrame, _: int) -> None:
        latest = get_latest_rows(
            batch.filter("order_id IS NOT NULL"), ["order_id"], HEADER_VALUE_COLUMNS
        )
        updates = project(
            latest, "*", month_key=month_key(calendar.known("transaction_date"))
        )
        upsert(
            store,
            CURRENT_HEADERS,
            updates,
            "order_id",
            incoming_is_greater(["loaded_at", "unnamed_0"]),
            increment=True,
        )
        if count_days:
            refresh_summary(
                store, CURRENT_HEADERS, DAILY_ORDERS, _aggregate_daily_orders
            )

    return start(
        headers, store, CURRENT_HEADERS.name, upsert_batch, every=trigger_interval
    )


def upsert_order_fact_stream(
    feeds: Staging,
    store: TableStore,
    calendar: Calendar = DEFAULT_CALENDAR,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert the six order feed streams into the order fact table, looking up keys in the stored dimensions.

    The state store holds one fixed-size aggregate per order, so lines that arrive before or long after
    their header are still counted exactly once. Each micro-batch emits only the orders it updated.
    """

    def upsert_batch(orders: DataFrame, _: int) -> None:
        synchronise_orders(
            as_facts(orders, store, STANDARD_RULES, calendar),
            store,
            datetime.now(UTC).replace(tzinfo=None),
        )

    return start(
        aggregate_orders_by_union(feeds),
        store,
        FACT_ORDERS.name,
        upsert_batch,
        "update",
        trigger_interval,
        large_state=True,
    )


def _aggregate_daily_orders(headers: DataFrame) -> DataFrame:
    dated_headers = headers.filter(f"month_key <> {NO_MONTH}")
    orders = project(
        dated_headers,
        "month_key",
        full_date="transaction_date",
        buyer=CUSTOMER.number("user_id"),
    )
    return orders.groupBy("month_key", "full_date").agg(
        *aliased_exprs(daily_orders="count(*)", daily_buyers="count(DISTINCT buyer)")
    )
