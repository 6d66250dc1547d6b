"""Operational metrics for post-run monitoring."""

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.functions.dates import date_literal
from tillhouse.functions.numbers import MONEY
from tillhouse.operators.frames import literal_frame, aliased_exprs, project, union_all
from tillhouse.operators.lookup import lookup_join
from tillhouse.quality.checks import CHECKED_TABLES
from tillhouse.sources.feeds import STAGED_TABLES
from tillhouse.sources.staging import Staging
from tillhouse.storage.table import STAGING, TableReader
from tillhouse.warehouse.dimensions import CUSTOMER, MERCHANT, PRODUCT
from tillhouse.warehouse.orders import FACT_ORDERS

METRIC_COLUMNS = {
    "total_customers": "bigint",
    "active_customers": "bigint",
    "total_products": "bigint",
    "total_merchants": "bigint",
    "total_orders": "bigint",
    "total_revenue": MONEY,
    "todays_orders": "bigint",
}


def compute_warehouse_metrics(tables: TableReader, run_date: date) -> DataFrame:
    """Return a single row of warehouse summary metrics."""
    metric_dfs = [
        project(
            tables.read(CUSTOMER.table),
            total_customers="1",
            active_customers="int(is_current)",
        ),
        project(tables.read(PRODUCT.table), total_products="1"),
        project(tables.read(MERCHANT.table), total_merchants="1"),
        project(
            tables.read(FACT_ORDERS),
            total_orders="1",
            total_revenue="net_amount",
            todays_orders=f"int(order_date = {date_literal(run_date)})",
        ),
    ]
    return project(
        union_all(metric_dfs),
        **{name: f"coalesce(sum({name}), 0)" for name in METRIC_COLUMNS},
    )


def compute_table_sizes(staging: Staging, tables: TableReader) -> DataFrame:
    """Return staging and warehouse row counts per table, ranked within each layer, with staging load times."""
    frames = {
        (name, STAGING): staging[name].selectExpr("loaded_at") for name in STAGED_TABLES
    }
    frames |= {
        (table.name, table.layer): tables.read(table).select()
        for table in CHECKED_TABLES
    }
    tagged_dfs = [
        project(df, "*", table_name=f"'{name}'", layer=f"'{layer}'", mark="1")
        for (name, layer), df in frames.items()
    ]
    tables_df = literal_frame(
        staging.spark, frames, {"table_name": "string", "layer": "string"}
    )
    agg_exprs = aliased_exprs(
        row_count="count(mark)",
        oldest_load="min(loaded_at)",
        newest_load="max(loaded_at)",
    )
    sizes_df = (
        union_all([*tagged_dfs, tables_df])
        .groupBy("table_name", "layer")
        .agg(*agg_exprs)
    )
    rank_sql = "row_number() OVER (PARTITION BY layer ORDER BY row_count DESC, table_name) AS size_rank"
    return sizes_df.selectExpr(
        "table_name", "layer", "row_count", rank_sql, "oldest_load", "newest_load"
    )


def reconcile_by_month(tables: TableReader) -> DataFrame:
    """Return monthly order counts, net amounts, and counts of orders whose customer and product keys resolve."""
    orders_df = tables.read(FACT_ORDERS)
    for dimension in (CUSTOMER, PRODUCT):
        lookup_df = project(
            tables.read(dimension.table),
            dimension.key,
            **{f"has_{dimension.subject}": "true"},
        )
        orders_df = lookup_join(
            orders_df, lookup_df, [dimension.key], spread_by="order_id"
        )
    agg_exprs = aliased_exprs(
        orders="count(*)",
        net_amount="sum(net_amount)",
        orders_with_customer="count(has_customer)",
        orders_with_product="count(has_product)",
    )
    return (
        project(orders_df, "*", order_month="trunc(order_date, 'month')")
        .groupBy("order_month")
        .agg(*agg_exprs)
    )
