"""Product reports over the line-level sales fact table."""

from pyspark.sql import DataFrame

from tillhouse.functions.dates import DEFAULT_CALENDAR, Calendar, date_literal
from tillhouse.functions.numbers import MONEY, percent
from tillhouse.marts.view import View
from tillhouse.operators.frames import aliased_exprs, project
from tillhouse.operators.lookup import lookup_join_condition, lookup_join
from tillhouse.storage.table import TableReader
from tillhouse.warehouse.dimensions import PRODUCT
from tillhouse.warehouse.sales import FACT_SALES, UNKNOWN_MEMBER

# Line-item revenue by product type and month, with monthly revenue share and month-over-month change.
# The windows run over aggregates, so their partitions hold only one row per product type and month.
PRODUCT_TYPE_MONTHLY_SALES = View(
    "product_type_monthly_sales",
    (FACT_SALES, PRODUCT.table),
    f"""
    WITH by_type AS (
        SELECT trunc(order_date, 'month') AS sales_month, coalesce(product_type, 'Unknown') AS product_type,
               count(DISTINCT order_id) AS orders, sum(quantity) AS units, sum(net_amount) AS revenue
        FROM {{fact_sales}} s LEFT JOIN {{dim_product}} p ON {lookup_join_condition("s.product_id", "p.product_id")} AND is_current
        WHERE order_date IS NOT NULL
        GROUP BY ALL
    )
    SELECT sales_month, product_type, orders, units, revenue,
           {percent("revenue", "month_revenue", precision=38)} AS revenue_share_pct,
           if(lag(sales_month) OVER earlier = add_months(sales_month, -1), revenue - lag(revenue) OVER earlier, NULL)
               AS revenue_change
    FROM (SELECT *, sum(revenue) OVER (PARTITION BY sales_month) AS month_revenue FROM by_type)
    WINDOW earlier AS (PARTITION BY product_type ORDER BY sales_month)
    """,
    order_by="sales_month DESC, revenue DESC, product_type",
)


def rank_top_products(reader: TableReader, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products per month by line-item revenue, breaking ties by lowest product id.

    Spark applies the limit in each task before the shuffle, so no single task has to rank all of a month's products.
    """
    sales_df = project(
        _filter_valid_sales(reader.read(FACT_SALES)),
        "*",
        sales_month="trunc(order_date, 'month')",
    )
    agg_exprs = aliased_exprs(
        revenue="sum(net_amount)",
        units="sum(quantity)",
        orders="count(DISTINCT order_id)",
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY sales_month ORDER BY revenue DESC, product_id)"
    )
    ranked_df = project(
        sales_df.groupBy("sales_month", "product_id").agg(*agg_exprs),
        "*",
        place=rank_expr,
    )
    top_products_df = ranked_df.filter(f"place <= {top_n}")
    product_names_df = (
        reader.read(PRODUCT.table)
        .filter("is_current")
        .select("product_id", "product_name")
    )
    return top_products_df.join(product_names_df, "product_id", "left").selectExpr(
        "sales_month",
        "place",
        "product_id",
        "product_name",
        "revenue",
        "units",
        "orders",
    )


def compare_to_list_prices(
    sales_df: DataFrame, history_df: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compare each product's charged prices with the list price in effect on the order date.

    Line items are pre-aggregated by product, day and price. The point-in-time lookup then scans only
    that product's versions for the order year: at most 366, regardless of history length.
    """
    charged_df = (
        _filter_valid_sales(sales_df)
        .filter("total_amount > 0")
        .groupBy("product_id", "order_date", "price")
        .agg(
            *aliased_exprs(
                lines="count(*)", units="sum(quantity)", amount="sum(total_amount)"
            )
        )
    )
    effective_version_expr = "get(filter(versions, v -> v.effective_date <= order_date AND order_date < v.end_date), 0)"
    joined_df = lookup_join(
        project(charged_df, "*", year="year(order_date)"),
        _group_versions_by_year(history_df, calendar),
        ["product_id", "year"],
    )
    agg_exprs = aliased_exprs(
        line_count="sum(lines)",
        unlisted_lines="sum(if(list_price IS NULL, lines, 0))",
        lines_below_list="sum(if(price < list_price, lines, 0))",
        charged_revenue="sum(if(list_price IS NULL, 0, amount))",
        list_revenue=f"CAST(sum(coalesce(units * list_price, 0)) AS {MONEY})",
    )
    return (
        project(joined_df, "*", list_price=f"{effective_version_expr}.price")
        .groupBy("product_id")
        .agg(*agg_exprs)
    )


def _filter_valid_sales(sales_df: DataFrame) -> DataFrame:
    return sales_df.filter(f"order_date IS NOT NULL AND product_id <> {UNKNOWN_MEMBER}")


def _group_versions_by_year(history_df: DataFrame, calendar: Calendar) -> DataFrame:
    first_day = date_literal(calendar.first_day)
    last_day = date_literal(calendar.last_day)
    years_expr = f"explode(sequence(year(greatest(effective_date, {first_day})), year(least(end_date, {last_day}))))"
    exploded_df = project(
        history_df.filter(f"effective_date <= {last_day} AND end_date > {first_day}"),
        "*",
        year=years_expr,
    )
    return exploded_df.groupBy("product_id", "year").agg(
        *aliased_exprs(versions="collect_list(struct(effective_date, end_date, price))")
    )
