"""The sales fact table: one row per price line, with -1 for unknown dimension keys and IDs."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.functions.dates import (
    DEFAULT_CALENDAR,
    Calendar,
    date_key,
    timestamp_literal,
    month_key,
)
from tillhouse.functions.numbers import MONEY, parse_quantity
from tillhouse.operators.frames import with_sql_columns, project, union_all
from tillhouse.operators.latest import get_latest_rows
from tillhouse.operators.lookup import SCAN_POSITION, find_hot_keys, lookup_join
from tillhouse.sources.staging import Staging
from tillhouse.storage.store import TableStore
from tillhouse.storage.table import WAREHOUSE, Table, TableReader
from tillhouse.warehouse.dimensions import (
    CAMPAIGN,
    CUSTOMER,
    MEMBER_COLUMNS,
    MERCHANT,
    PRODUCT,
    STAFF,
    with_surrogate_keys,
)
from tillhouse.warehouse.orders import OrderRules, aggregate_orders_by_join

log = logging.getLogger(__name__)

UNKNOWN_MEMBER = -1
TOLERATED_DELAY_DAYS = 3

# Join keys that match an order line's price record to its product record.
_LINE_JOIN_KEYS = ("order_id", "unnamed_0")

LINE_MEASURES = {
    "quantity": "bigint",
    "price": "decimal(10,2)",
    "total_amount": MONEY,
    "discount_amount": MONEY,
    "net_amount": MONEY,
    "on_time_delivery": "boolean",
}
FACT_SALES = Table(
    WAREHOUSE,
    "fact_sales",
    {
        "order_id": "string",
        "line_no": "bigint",
        **MEMBER_COLUMNS,
        "order_date_key": "int",
        "order_date": "date",
        **LINE_MEASURES,
        "created_at": "timestamp_ntz",
        "month_key": "int",
    },
    partition_by="month_key",
)


def build_sales_facts(
    staging: Staging, tables: TableReader, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Build one row per price line for orders with a header. An order without lines gets one placeholder row.

    Order-level attributes are looked up once per order, before the join fans out to lines.
    The lines are scanned once eagerly to find the hot keys that need salting.
    """
    prices = staging["line_prices"].filter("order_id IS NOT NULL")
    hot_order_keys, hot_line_keys = find_hot_keys(prices, ["order_id"], _LINE_JOIN_KEYS)
    lines = with_surrogate_keys(
        _build_order_lines(staging, prices, hot_line_keys), tables, [PRODUCT]
    )
    orders = _build_order_attributes(staging, tables, calendar)
    amount_expr = f"CAST(coalesce(price * units, 0) AS {MONEY})"
    return project(
        lookup_join(
            lines,
            orders,
            ["order_id"],
            "inner",
            spread_by="position",
            hot=hot_order_keys,
        ),
        "order_id",
        "order_date",
        "on_time_delivery",
        line_no="unnamed_0",
        **{name: f"coalesce({name}, {UNKNOWN_MEMBER})" for name in MEMBER_COLUMNS},
        order_date_key=f"coalesce({date_key('order_date')}, {UNKNOWN_MEMBER})",
        quantity="coalesce(units, 1L)",
        price="CAST(coalesce(price, 0) AS decimal(10,2))",
        total_amount=amount_expr,
        discount_amount=f"CAST(0 AS {MONEY})",
        net_amount=amount_expr,
        month_key=month_key("order_date"),
    )


def reload_sales(
    staging: Staging,
    store: TableStore,
    run_at: datetime,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> None:
    """Overwrite the sales fact table and log its row count."""
    store.replace(
        FACT_SALES,
        project(
            build_sales_facts(staging, store, calendar),
            "*",
            created_at=timestamp_literal(run_at),
        ),
    )
    log.info("Sales fact reloaded with %d rows", store.read(FACT_SALES).count())


def _build_order_lines(
    staging: Staging, prices: DataFrame, hot_line_keys: list[int]
) -> DataFrame:
    """Join price lines to their products, and add a placeholder row for each order without price lines."""
    prices = project(
        prices,
        *_LINE_JOIN_KEYS,
        "price",
        units=parse_quantity("quantity"),
        position=SCAN_POSITION,
    )
    products = with_sql_columns(
        staging["line_products"], product_id=PRODUCT.number("product_id")
    )
    joined_lines = lookup_join(
        prices,
        get_latest_rows(products, _LINE_JOIN_KEYS, ["product_id"]),
        _LINE_JOIN_KEYS,
        hot=hot_line_keys,
    )
    header_order_ids, priced_order_ids = (
        df.select("order_id").distinct() for df in (staging["order_headers"], prices)
    )
    return union_all(
        [joined_lines, header_order_ids.join(priced_order_ids, "order_id", "left_anti")]
    )


def _build_order_attributes(
    staging: Staging, tables: TableReader, calendar: Calendar
) -> DataFrame:
    order_feeds = staging.only(*staging.names - {"line_prices", "line_products"})
    dimensions = (CUSTOMER, MERCHANT, STAFF, CAMPAIGN)
    orders = project(
        aggregate_orders_by_join(order_feeds, OrderRules(exact_ids=dimensions)),
        "order_id",
        *(dimension.id for dimension in dimensions),
        order_date=calendar.known("ordered_on"),
        on_time_delivery=f"if(delay_reported, (delay <= {TOLERATED_DELAY_DAYS}) IS TRUE, NULL)",
    )
    return with_surrogate_keys(orders, tables, dimensions)
