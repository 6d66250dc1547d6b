"""The order fact table: one row per order, built from six feeds.

Each feed is first aggregated per order, and the results are combined on ``order_id``. Every
aggregate is a sum, a minimum or a maximum, so it supports partial aggregation before the shuffle,
does not depend on row order, and works for both streaming and batch.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.functions import delivery
from tillhouse.functions.dates import (
    DEFAULT_CALENDAR,
    Calendar,
    parse_arrival_date,
    date_key,
    month_key,
)
from tillhouse.functions.ids import is_well_formed
from tillhouse.functions.numbers import MONEY, mean_of_cents, parse_quantity
from tillhouse.operators.frames import (
    with_sql_columns,
    aliased_exprs,
    project,
    union_all,
)
from tillhouse.operators.latest import get_latest_rows, arrival_ordered_struct
from tillhouse.sources.staging import Staging
from tillhouse.storage.table import WAREHOUSE, Table, TableReader
from tillhouse.warehouse.dimensions import (
    AUDIT_COLUMNS,
    CAMPAIGN,
    CUSTOMER,
    DIMENSIONS,
    MEMBER_COLUMNS,
    MERCHANT,
    PRODUCT,
    STAFF,
    Dimension,
    with_surrogate_keys,
)

MEASURES = {
    "quantity": "bigint",
    "unit_price": "decimal(12,2)",
    "gross_amount": MONEY,
    "discount_amount": MONEY,
    "net_amount": MONEY,
    "availed": "boolean",
    "delivery_status": "string",
    "logistics_provider": "string",
    "processing_time_hours": "bigint",
    "on_time_delivery": "boolean",
}
FACT_ORDERS = Table(
    WAREHOUSE,
    "fact_orders",
    {
        "order_id": "string",
        "order_date_key": "int",
        "order_date": "date",
        "estimated_arrival_key": "int",
        "estimated_arrival_date": "date",
        **MEMBER_COLUMNS,
        **MEASURES,
        **AUDIT_COLUMNS,
        "month_key": "int",
    },
    partition_by="month_key",
    found_by="order_id",
)
# Business-facing order columns, excluding surrogate keys and audit timestamps.
ORDER_COLUMNS = (
    "order_id",
    "order_date",
    "estimated_arrival_date",
    *(d.id for d in DIMENSIONS),
    *MEASURES,
)


@dataclass(frozen=True)
class OrderRules:
    """Parsing, filtering and default-value options that vary between fact loads."""

    exact_ids: tuple[Dimension, ...] = ()
    keep_dates_outside_calendar: bool = False
    complete_lines_only: bool = False
    well_formed_products_only: bool = False
    no_gross_without_quantity: bool = False
    no_amounts_without_lines: bool = False


STANDARD_RULES = OrderRules()
FULL_RELOAD_RULES = OrderRules(
    exact_ids=(CUSTOMER, MERCHANT, STAFF),
    keep_dates_outside_calendar=True,
    no_gross_without_quantity=True,
)
VALID_LINES_RULES = OrderRules(
    exact_ids=DIMENSIONS,
    keep_dates_outside_calendar=True,
    complete_lines_only=True,
    well_formed_products_only=True,
)
CHANGE_TRACKING_RULES = OrderRules(exact_ids=DIMENSIONS, no_amounts_without_lines=True)

# Schema of the per-order columns the feeds produce. A value is null if its feed has no data for the order.
_FEED_OUTPUT_COLUMNS = {
    "ordered_on": "date",
    "arrives_on": "date",
    **{dimension.id: "bigint" for dimension in DIMENSIONS},
    "quantity": "bigint",
    "unit_price": "decimal(12,2)",
    "gross_amount": MONEY,
    "availed": "boolean",
    "delay": "int",
    "delay_reported": "boolean",
}


class _FeedAggregation(NamedTuple):
    """A feed's rows, its per-order aggregate expressions, and the output expressions (``states``) derived from them."""

    rows: DataFrame
    aggregates: dict[str, str]
    states: dict[str, str]

    def per_order(self) -> DataFrame:
        aggregated = (
            self.rows.filter("order_id IS NOT NULL")
            .groupBy("order_id")
            .agg(*aliased_exprs(**self.aggregates))
        )
        return project(aggregated, "order_id", **self.states)


def get_latest_headers(
    staging: Staging, columns: Sequence[str], calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the ID, date and ``columns`` of each order's latest header, if its date is within the calendar."""
    headers = staging["order_headers"].filter("order_id IS NOT NULL")
    latest_headers = get_latest_rows(
        headers, ["order_id"], list(dict.fromkeys(["transaction_date", *columns]))
    )
    return latest_headers.filter(calendar.covers("transaction_date"))


def aggregate_orders_by_join(
    staging: Staging, rules: OrderRules = STANDARD_RULES
) -> DataFrame:
    """Aggregate and join the feeds, returning one row for each order that has a header.

    Each feed is aggregated and parsed separately, which keeps the joined rows narrow and the join's
    generated code small enough for the JVM to compile. The results are co-partitioned, so the
    joins need no further shuffle.
    """
    headers, *other_feeds = (
        feed.per_order() for feed in _build_feed_aggregations(staging, rules)
    )
    return _with_missing_feed_columns(
        reduce(
            lambda orders, feed: orders.join(feed, "order_id", "left"),
            other_feeds,
            headers,
        )
    )


def aggregate_orders_by_union(
    staging: Staging, rules: OrderRules = STANDARD_RULES
) -> DataFrame:
    """Return one row per order in any feed, using a union and a single aggregation as streaming requires."""
    feed_dfs, aggregates, output_exprs = zip(
        *_build_feed_aggregations(staging, rules), strict=True
    )
    return _with_missing_feed_columns(
        _FeedAggregation(
            union_all(feed_dfs), reduce(or_, aggregates), reduce(or_, output_exprs)
        ).per_order()
    )


def as_facts(
    orders: DataFrame,
    tables: TableReader,
    rules: OrderRules = STANDARD_RULES,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Convert aggregated orders to fact rows. An order without a valid date has a null ``order_date``."""
    measure_defaults = (
        {}
        if rules.no_amounts_without_lines
        else {"quantity": 1, "unit_price": 0, "gross_amount": 0}
    )
    enriched_orders = with_sql_columns(
        with_surrogate_keys(orders, tables),
        order_date=calendar.known("ordered_on"),
        estimated_arrival_date=calendar.known("arrives_on"),
        **{
            name: f"coalesce({name}, {default})"
            for name, default in measure_defaults.items()
        },
    )
    return project(
        enriched_orders,
        "* EXCEPT (ordered_on, arrives_on, delay, delay_reported)",
        order_date_key=date_key("order_date"),
        estimated_arrival_key=date_key("estimated_arrival_date"),
        month_key=month_key("order_date"),
        discount_amount=f"CAST(0 AS {MONEY})",
        net_amount="gross_amount",
        delivery_status=delivery.delivery_status("delay"),
        logistics_provider="'Standard'",
        processing_time_hours=delivery.processing_hours("delay"),
        on_time_delivery=delivery.is_on_time("delay"),
    )


def build_order_facts(
    staging: Staging,
    tables: TableReader,
    rules: OrderRules = STANDARD_RULES,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Build fact rows for the staged orders, with surrogate keys from the dimensions in ``tables``."""
    date_filter = (
        "ordered_on IS NOT NULL"
        if rules.keep_dates_outside_calendar
        else calendar.covers("ordered_on")
    )
    return as_facts(
        aggregate_orders_by_join(staging, rules).filter(date_filter),
        tables,
        rules,
        calendar,
    )


def compute_line_totals(line_prices: DataFrame) -> DataFrame:
    """Compute each order's fact table gross (total quantity times mean price) and the exact sum of its lines."""
    lines, aggregates, output_exprs = _build_line_price_aggregation(
        line_prices, STANDARD_RULES
    )
    aggregates |= {"line_count": "count(*)", "line_total": "sum(price * units)"}
    exact_gross = f"CAST(coalesce(line_total, 0) AS {MONEY})"
    return _FeedAggregation(
        lines,
        aggregates,
        {"line_count": "line_count", **output_exprs, "exact_gross": exact_gross},
    ).per_order()


def _build_feed_aggregations(
    staging: Staging, rules: OrderRules
) -> Iterator[_FeedAggregation]:
    """Yield the header aggregation first, then one for each other order feed present in staging."""

    def parse_id(dimension: Dimension, raw_id_column: str) -> str:
        return dimension.number(raw_id_column, exact=dimension in rules.exact_ids)

    def build_latest_aggregation(
        table: str, alias: str, fields: list[str], **output_exprs: str
    ) -> _FeedAggregation:
        df = project(
            staging[table],
            "order_id",
            **{alias: arrival_ordered_struct(staging[table], fields)},
        )
        return _FeedAggregation(df, {alias: f"max({alias})"}, output_exprs)

    yield build_latest_aggregation(
        "order_headers",
        "header",
        ["transaction_date", "user_id", "estimated_arrival"],
        ordered_on="header.transaction_date",
        arrives_on=parse_arrival_date(
            "header.estimated_arrival", "header.transaction_date"
        ),
        customer_id=parse_id(CUSTOMER, "header.user_id"),
    )
    if "enterprise_orders" in staging:
        yield build_latest_aggregation(
            "enterprise_orders",
            "seller",
            ["merchant_id", "staff_id"],
            merchant_id=parse_id(MERCHANT, "seller.merchant_id"),
            staff_id=parse_id(STAFF, "seller.staff_id"),
        )
    if "campaign_transactions" in staging:
        yield build_latest_aggregation(
            "campaign_transactions",
            "promotion",
            ["campaign_id", "availed"],
            campaign_id=parse_id(CAMPAIGN, "promotion.campaign_id"),
            availed="promotion.availed <> 0",
        )
    if "delivery_delays" in staging:
        yield build_latest_aggregation(
            "delivery_delays",
            "report",
            ["delay_in_days"],
            delay="report.delay_in_days",
            delay_reported="report IS NOT NULL",
        )
    if "line_prices" in staging:
        yield _build_line_price_aggregation(staging["line_prices"], rules)
    if "line_products" in staging:
        lines = staging["line_products"].selectExpr("order_id", "product_id")
        if rules.well_formed_products_only:
            lines = lines.filter(is_well_formed("product_id", PRODUCT.prefix))
        yield _FeedAggregation(
            lines,
            {"first_product": "min(product_id)"},
            {"product_id": parse_id(PRODUCT, "first_product")},
        )


def _with_missing_feed_columns(orders: DataFrame) -> DataFrame:
    """Add typed null columns for feeds that are missing from staging."""
    existing_columns = orders.columns
    missing_columns = {
        name: f"CAST(NULL AS {data_type})"
        for name, data_type in _FEED_OUTPUT_COLUMNS.items()
        if name not in existing_columns
    }
    return project(orders, "*", **missing_columns) if missing_columns else orders


def _build_line_price_aggregation(
    lines: DataFrame, rules: OrderRules
) -> _FeedAggregation:
    """Build the price line aggregation. Quantity defaults to 1 and price to 0; gross uses the unrounded mean price."""
    if rules.complete_lines_only:
        lines = lines.filter("price IS NOT NULL AND quantity IS NOT NULL")
    charged_units = (
        "total_units" if rules.no_gross_without_quantity else "coalesce(total_units, 1)"
    )
    return _FeedAggregation(
        project(lines, "order_id", "price", units=parse_quantity("quantity")),
        {
            "total_units": "sum(units)",
            "priced_lines": "count(price)",
            "total_cents": "sum(bigint(price * 100))",
        },
        {
            "quantity": "coalesce(total_units, 1)",
            "unit_price": f"CAST(coalesce({mean_of_cents('total_cents', 'priced_lines')}, 0) AS decimal(12,2))",
            "gross_amount": f"coalesce({mean_of_cents('total_cents', 'priced_lines', times=charged_units)}, 0)",
        },
    )
