"""Approximate aggregates that use fixed-size sketches to avoid shuffling every row."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tillhouse.functions.dates import DEFAULT_CALENDAR, Calendar, date_literal
from tillhouse.operators.frames import aliased_exprs, project, union_all
from tillhouse.operators.lookup import lookup_join
from tillhouse.sources.staging import Staging
from tillhouse.storage.store import TableStore
from tillhouse.storage.table import PRESENTATION, Table
from tillhouse.warehouse.dimensions import CAMPAIGN, CUSTOMER, MERCHANT, PRODUCT
from tillhouse.warehouse.orders import get_latest_headers

# 2^14 registers: at most 16 KB a day, and a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

DAILY_BUYERS = Table(
    PRESENTATION,
    "daily_buyer_sketches",
    {"full_date": "date", "orders": "bigint", "buyers": "binary"},
)


def store_buyer_sketches(
    staging: Staging, store: TableStore, calendar: Calendar = DEFAULT_CALENDAR
) -> None:
    """Store each day's order count and a HyperLogLog sketch of its buyers."""
    orders = project(
        get_latest_headers(staging, ["user_id"], calendar),
        full_date="transaction_date",
        buyer=CUSTOMER.number("user_id"),
    )
    agg_exprs = aliased_exprs(
        orders="count(*)", buyers=f"hll_sketch_agg(buyer, {_HLL_LG_CONFIG_K})"
    )
    store.replace(DAILY_BUYERS, orders.groupBy("full_date").agg(*agg_exprs))


def buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up the daily sketches into order counts and estimated distinct buyers per day, month and year."""
    periods = "stack(3, 'day', full_date, 'month', trunc(full_date, 'month'), 'year', trunc(full_date, 'year'))"
    return _merge_sketches(
        sketches.selectExpr("*", f"{periods} AS (grain, period_start)"),
        "grain",
        "period_start",
    )


def buyers_between(sketches: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return the order count and estimated distinct buyers for an inclusive date range."""
    return _merge_sketches(
        sketches.filter(
            f"full_date BETWEEN {date_literal(start_date)} AND {date_literal(end_date)}"
        )
    )


def order_value_quantiles(facts: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate the monthly median, 90th and 99th percentile of order value, with a rank error of ``1 / accuracy``.

    The sketch stores doubles, which lose cent precision on very large amounts. A second pass
    therefore maps each estimate back to the corresponding exact amount.
    """
    percentile_expr = f"percentile_approx(rough, array({', '.join(map(str, _QUANTILES.values()))}), {accuracy})"
    amounts = project(
        facts,
        "net_amount",
        rough="double(net_amount)",
        order_month="trunc(order_date, 'month')",
    )
    with_estimates = lookup_join(
        amounts,
        amounts.groupBy("order_month").agg(*aliased_exprs(estimates=percentile_expr)),
        ["order_month"],
    )
    exact_amount_exprs = {
        name: f"min(if(rough = estimates[{index}], net_amount, NULL))"
        for index, name in enumerate(_QUANTILES)
    }
    return with_estimates.groupBy("order_month").agg(
        *aliased_exprs(orders="count(*)", **exact_amount_exprs)
    )


def dominant_ids(staging: Staging, inverse_support: int = 100) -> DataFrame:
    """Find skewed join keys: raw IDs that make up at least ``1 / inverse_support`` of a column's non-null values."""
    id_columns = (
        dimension.used_in for dimension in (CUSTOMER, PRODUCT, MERCHANT, CAMPAIGN)
    )
    counts = union_all(
        _count_frequent_items(staging[table], column, inverse_support)
        for table, column in id_columns
    )
    with_totals = project(
        counts, "*", all_rows="sum(approx_rows) OVER (PARTITION BY column_name)"
    )
    return with_totals.filter(
        f"raw_id IS NOT NULL AND approx_rows * {inverse_support} >= all_rows"
    ).drop("all_rows")


def _count_frequent_items(
    df: DataFrame, column: str, inverse_support: int
) -> DataFrame:
    """Count rows per frequent-item candidate (at most ``2 * inverse_support``), grouping other values under null."""
    values = project(df, value=column).filter("value IS NOT NULL")
    sketch = values.stat.freqItems(["value"], support=0.5 / inverse_support)
    candidates = broadcast(sketch.selectExpr("explode(value_freqItems) AS raw_id"))
    counts = (
        values.join(candidates, expr("value = raw_id"), "left")
        .groupBy("raw_id")
        .count()
    )
    return project(
        counts, column_name=f"'{column}'", raw_id="raw_id", approx_rows="count"
    )


def _merge_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    agg_exprs = aliased_exprs(
        orders="coalesce(sum(orders), 0)",
        approx_customers="hll_sketch_estimate(hll_union_agg(buyers))",
    )
    return sketches.groupBy(*keys).agg(*agg_exprs)
