"""DuckDB reference SQL for the expected summary reports of the end-to-end jobs."""

from tillhouse.functions.duckdb_sql import rounded_ratio
from tillhouse.marts import duckdb_sql as marts
from tillhouse.warehouse import duckdb_sql as warehouse

_STAR_SQL_BY_LAYER = {
    "Dimensions": {"dim_date": warehouse.CALENDAR_SQL, **warehouse.DIMENSION_SQL},
    "Facts": {
        "fact_orders": warehouse.ORDER_FACT_SQL,
        "fact_sales": warehouse.SALES_FACT_SQL,
        "fact_campaign_performance": warehouse.CAMPAIGN_PERFORMANCE_SQL,
    },
    "Views": {
        "campaign_effectiveness": marts.CAMPAIGN_EFFECTIVENESS_SQL,
        "customer_segments": marts.CUSTOMER_SEGMENTS_SQL,
    },
    "Materialized Views": {"daily_sales": marts.DAILY_SALES_SQL},
}
STAR_INVENTORY_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS object_name, '{layer}' AS layer, count(*) AS row_count, count(*) = 0 AS is_empty,
               {len(objects)}::BIGINT AS layer_objects
        FROM ({sql})"""
    for layer, objects in _STAR_SQL_BY_LAYER.items()
    for name, sql in objects.items()
)

CONTROL_TOTALS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS object_name, '{kind}' AS kind, count(*) AS row_count,
               coalesce(sum({revenue_column}), 0) AS revenue_total
        FROM ({sql})"""
    for name, kind, revenue_column, sql in (
        ("customer_segments", "view", "total_revenue", marts.CUSTOMER_SEGMENTS_SQL),
        (
            "merchant_performance",
            "view",
            "total_revenue",
            marts.MERCHANT_PERFORMANCE_SQL,
        ),
        ("dashboard_summary", "view", "daily_revenue", marts.DASHBOARD_SUMMARY_SQL),
        (
            "orders_with_dimensions",
            "view",
            "net_amount",
            marts.ORDERS_WITH_DIMENSIONS_SQL,
        ),
        ("daily_sales", "materialized", "daily_revenue", marts.DAILY_SALES_SQL),
    )
)

ROAS_COVERAGE_SQL = f"""
SELECT count(*) AS total_campaigns, count(*) FILTER (campaign_cost > 0) AS campaigns_with_cost,
       count(roas_basic) AS campaigns_with_roas,
       {rounded_ratio("100 * count(roas_basic)", "count(*)", scale=1, precision=4)} AS coverage_pct,
       (SELECT {rounded_ratio("sum(roas)", "count(roas)")} FROM ({marts.CAMPAIGN_ROAS_SQL})) AS avg_roas,
       (SELECT sum(campaign_profit) FROM ({marts.CAMPAIGN_ROAS_SQL})) AS total_profit
FROM ({marts.CAMPAIGN_EFFECTIVENESS_SQL})
"""

TIME_SERIES_TOTALS_SQL = f"""
SELECT count(*) AS monthly_records, count(*) AS trend_records, count(DISTINCT campaign_name) AS summary_records,
       {rounded_ratio("sum(monthly_roas)", "count(*)")} AS avg_monthly_roas
FROM ({marts.MONTHLY_ROAS_SQL})
"""
