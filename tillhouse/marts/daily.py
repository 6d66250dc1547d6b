"""Daily sales aggregates, materialized so dashboards don't have to scan the order fact table."""

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.functions.dates import date_literal, month_key
from tillhouse.functions.numbers import MONEY, ratio
from tillhouse.operators.frames import aliased_exprs, project
from tillhouse.storage.merge import refresh_summary
from tillhouse.storage.store import TableStore
from tillhouse.storage.table import PRESENTATION, Table, TableReader
from tillhouse.warehouse.dimensions import DIM_DATE
from tillhouse.warehouse.orders import FACT_ORDERS

_DATE_COLUMNS = {"full_date": "date", "year": "int", "month": "int"}
_TOTAL_COLUMNS = {
    "daily_orders": "bigint",
    "daily_customers": "bigint",
    "daily_revenue": MONEY,
    "avg_order_value": MONEY,
    "daily_quantity_sold": "bigint",
}
DAILY_SALES = Table(
    PRESENTATION,
    "daily_sales",
    {
        **_DATE_COLUMNS,
        "month_name": "string",
        "quarter": "int",
        **_TOTAL_COLUMNS,
        "daily_discounts": MONEY,
        "day_type": "string",
        "date_category": "string",
        "month_key": "int",
    },
    partition_by="month_key",
    small_partitions=True,
)
DAILY_SALES_GROSS = Table(
    PRESENTATION, "daily_sales_gross", _DATE_COLUMNS | _TOTAL_COLUMNS
)


def aggregate_daily_sales(orders_df: DataFrame, dim_date_df: DataFrame) -> DataFrame:
    """Aggregate net sales for each day with orders and join the date dimension attributes."""
    return project(
        _aggregate_by_day(orders_df, "net_amount").join(dim_date_df, "full_date"),
        "*",
        day_type="if(is_weekend, 'Weekend', 'Weekday')",
        date_category="if(is_holiday, 'Holiday', 'Regular')",
        month_key=month_key("full_date"),
    )


def rebuild_daily_sales(reader: TableReader, store: TableStore) -> None:
    """Recompute and overwrite the entire daily sales table."""
    store.replace(
        DAILY_SALES,
        aggregate_daily_sales(reader.read(FACT_ORDERS), reader.read(DIM_DATE)),
    )


def refresh_daily_sales(store: TableStore, in_full: bool = False) -> set[str]:
    """Recompute month partitions whose stored order facts or date dimension rows changed, and return their keys.

    Set ``in_full`` to force a full refresh.
    """
    dim_date_df = store.read(DIM_DATE)
    hashed_df = project(
        dim_date_df,
        month_key=f"string({month_key('full_date')})",
        day="xxhash64(* EXCEPT (created_at))",
    )
    month_checksums = dict(
        hashed_df.groupBy("month_key")
        .agg(*aliased_exprs(days="hex(bit_xor(day))"))
        .collect()
    )
    return refresh_summary(
        store,
        FACT_ORDERS,
        DAILY_SALES,
        lambda df: aggregate_daily_sales(df, dim_date_df),
        month_checksums,
        in_full,
    )


def rebuild_gross_sales(
    reader: TableReader, store: TableStore, first_date: date
) -> None:
    """Overwrite the daily gross sales table using orders placed on or after ``first_date``."""
    daily_df = _aggregate_by_day(
        reader.read(FACT_ORDERS).filter(f"order_date >= {date_literal(first_date)}"),
        "gross_amount",
    )
    store.replace(
        DAILY_SALES_GROSS,
        project(daily_df, "*", year="year(full_date)", month="month(full_date)"),
    )


def diff_daily_sales(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare two daily sales snapshots and return each day's new metrics and change type."""
    metric_cols = [
        "daily_orders",
        "daily_customers",
        "daily_revenue",
        "daily_quantity_sold",
    ]
    metrics_expr = f"struct({', '.join(metric_cols)})"
    joined_df = project(before_df, "full_date", old=metrics_expr).join(
        project(after_df, "full_date", new=metrics_expr), "full_date", "full"
    )
    change_type_expr = """CASE
        WHEN old IS NULL THEN 'added'
        WHEN new IS NULL THEN 'removed'
        WHEN old = new THEN 'same'
        ELSE 'changed'
    END"""
    return project(joined_df, "full_date", "new.*", change=change_type_expr)


def _aggregate_by_day(orders_df: DataFrame, amount_col: str) -> DataFrame:
    agg_exprs = aliased_exprs(
        daily_orders="count(*)",
        daily_customers="count(DISTINCT customer_id)",
        daily_revenue=f"sum({amount_col})",
        avg_order_value=ratio(f"sum({amount_col})", "count(*)"),
        daily_quantity_sold="sum(quantity)",
        daily_discounts="sum(discount_amount)",
    )
    return (
        orders_df.groupBy("order_date")
        .agg(*agg_exprs)
        .withColumnRenamed("order_date", "full_date")
    )
