"""Compare every query that has a SQL equivalent against DuckDB, using sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import assert_matches_sql, collect_tuples
from tillhouse.analytics import duckdb_sql as analytics_sql
from tillhouse.analytics import queries as analytics
from tillhouse.marts import duckdb_sql as marts_sql
from tillhouse.marts import queries as marts
from tillhouse.plans import duckdb_sql as plans_sql
from tillhouse.plans import queries as plans
from tillhouse.quality import duckdb_sql as quality_sql
from tillhouse.quality import queries as quality
from tillhouse.warehouse import duckdb_sql as warehouse_sql
from tillhouse.warehouse import queries as warehouse

REFERENCE_SQL = {
    warehouse.calendar_coverage: warehouse_sql.CALENDAR_SQL,
    warehouse.dim_date_load: warehouse_sql.CALENDAR_DAYS_SQL,
    warehouse.dim_customer_load: warehouse_sql.CUSTOMERS_SQL,
    warehouse.dim_product_load: warehouse_sql.PRODUCTS_SQL,
    warehouse.dim_merchant_load: warehouse_sql.MERCHANTS_SQL,
    warehouse.dim_staff_load: warehouse_sql.STAFF_SQL,
    warehouse.dim_campaign_load: warehouse_sql.CAMPAIGNS_SQL,
    warehouse.dimension_load_all: warehouse_sql.DIMENSION_SIZES_SQL,
    warehouse.dim_product_upsert: warehouse_sql.PRODUCT_UPSERT_SQL,
    warehouse.dim_customer_history_merge: warehouse_sql.CUSTOMER_HISTORY_SQL,
    warehouse.dim_product_history: warehouse_sql.PRODUCT_HISTORY_SQL,
    warehouse.surrogate_keys_extend: warehouse_sql.CUSTOMER_KEYS_SQL,
    warehouse.campaign_cost_assign: warehouse_sql.CAMPAIGN_COSTS_SQL,
    warehouse.fact_campaign_cost_load: warehouse_sql.COST_ENTRIES_SQL,
    warehouse.fact_campaign_performance_load: warehouse_sql.CAMPAIGN_PERFORMANCE_SQL,
    warehouse.order_line_totals: warehouse_sql.LINE_TOTALS_SQL,
    warehouse.fact_orders_load: warehouse_sql.ORDER_FACT_SQL,
    warehouse.fact_orders_full_reload: warehouse_sql.FULL_RELOAD_SQL,
    warehouse.fact_orders_valid_lines_reload: warehouse_sql.VALID_LINES_RELOAD_SQL,
    warehouse.fact_orders_upsert: warehouse_sql.ORDER_UPSERT_SQL,
    warehouse.fact_orders_changed_only: warehouse_sql.CHANGED_ORDERS_SQL,
    warehouse.fact_orders_incremental: warehouse_sql.ORDER_FACT_SQL,
    warehouse.fact_sales_load: warehouse_sql.SALES_FACT_SQL,
    warehouse.orders_insert_new_only: warehouse_sql.FIRST_HEADERS_SQL,
    marts.daily_sales: marts_sql.DAILY_SALES_SQL,
    marts.daily_sales_gross: marts_sql.DAILY_GROSS_SALES_SQL,
    marts.daily_sales_refresh: marts_sql.DAILY_SALES_CHANGES_SQL,
    marts.dashboard_summary: marts_sql.DASHBOARD_SUMMARY_SQL,
    marts.customer_segments: marts_sql.CUSTOMER_SEGMENTS_SQL,
    marts.merchant_performance: marts_sql.MERCHANT_PERFORMANCE_SQL,
    marts.orders_with_dimensions: marts_sql.ORDERS_WITH_DIMENSIONS_SQL,
    marts.campaign_effectiveness: marts_sql.CAMPAIGN_EFFECTIVENESS_SQL,
    marts.campaign_roas: marts_sql.CAMPAIGN_ROAS_SQL,
    marts.campaign_roas_rating: marts_sql.CAMPAIGN_RATING_SQL,
    marts.monthly_roas: marts_sql.MONTHLY_ROAS_SQL,
    marts.roas_trends: marts_sql.ROAS_TRENDS_SQL,
    marts.campaign_roas_trend_summary: marts_sql.ROAS_TREND_SUMMARY_SQL,
    marts.campaign_discount_cost: marts_sql.DISCOUNT_COST_SQL,
    marts.product_type_monthly_sales: marts_sql.PRODUCT_TYPE_SALES_SQL,
    marts.top_products_by_month: marts_sql.TOP_PRODUCTS_SQL,
    marts.sales_at_historic_list_price: marts_sql.LIST_PRICE_COMPARISON_SQL,
    marts.staff_delivery_performance: marts_sql.STAFF_PERFORMANCE_SQL,
    marts.customer_cohort_retention: marts_sql.COHORT_RETENTION_SQL,
    quality.staging_validation: quality_sql.READINESS_SQL,
    quality.quality_run: quality_sql.CHECK_RESULTS_SQL,
    quality.fact_load_report: quality_sql.FACT_REPORT_SQL,
    quality.clean_ids: quality_sql.ID_SPELLINGS_SQL,
    quality.clean_quantity: quality_sql.QUANTITY_SPELLINGS_SQL,
    quality.parse_arrival: quality_sql.ARRIVAL_READINGS_SQL,
    quality.warehouse_metrics: quality_sql.WAREHOUSE_METRICS_SQL,
    quality.staging_duplicate_keys: quality_sql.DUPLICATE_KEYS_SQL,
    quality.staging_orphan_keys: quality_sql.ORPHAN_KEYS_SQL,
    quality.order_line_match_check: quality_sql.UNPAIRED_LINES_SQL,
    quality.order_headers_quarantine: quality_sql.REJECTED_HEADERS_SQL,
    quality.order_rule_violations: quality_sql.RULE_VIOLATIONS_SQL,
    quality.campaign_fanout_check: quality_sql.CAMPAIGN_FANOUT_SQL,
    quality.profile_staging_columns: quality_sql.COLUMN_PROFILES_SQL,
    quality.profile_duplicate_rows: quality_sql.COPY_PROFILES_SQL,
    quality.layer_row_counts: quality_sql.TABLE_SIZES_SQL,
    plans.star_schema_build: plans_sql.STAR_INVENTORY_SQL,
    plans.presentation_publish: plans_sql.CONTROL_TOTALS_SQL,
    plans.roas_rollout: plans_sql.ROAS_COVERAGE_SQL,
    plans.roas_time_series_publish: plans_sql.TIME_SERIES_TOTALS_SQL,
    analytics.approx_dominant_ids: analytics_sql.DOMINANT_IDS_SQL,
    analytics.products_bought_together: analytics_sql.PRODUCT_PAIRS_SQL,
    analytics.customer_identity_groups: analytics_sql.IDENTITY_GROUPS_SQL,
}
NONDETERMINISTIC_COLUMNS = {
    warehouse.dim_customer_load: ["customer_key"],
    warehouse.dim_product_load: ["product_key"],
    warehouse.dim_merchant_load: ["merchant_key"],
    warehouse.dim_staff_load: ["staff_key"],
    warehouse.dim_campaign_load: ["campaign_key"],
    warehouse.dim_product_upsert: ["product_key"],
    warehouse.dim_customer_history_merge: ["customer_key"],
    quality.fact_load_report: ["oldest_update", "newest_update"],
    quality.profile_staging_columns: ["data_type"],
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since query planning dominates runtime on data this small."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["query"], case["tables"]): pool.submit(
            compare,
            spark,
            case["query"],
            request.getfixturevalue(f"{case['tables']}_folder"),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


def compare(spark, query, folder):
    result_df = query(spark, folder)
    nondeterministic_columns = NONDETERMINISTIC_COLUMNS.get(query, [])
    assert_matches_sql(
        result_df, REFERENCE_SQL[query], folder, nondeterministic_columns
    )
    for column in nondeterministic_columns:
        values = [value for (value,) in collect_tuples(result_df, column)]
        expect_null = column.endswith("_update") and collect_tuples(
            result_df, "total_orders"
        ) == [(0,)]
        assert (None in values) == expect_null
        if column.endswith("_key"):
            assert all(value > 0 for value in values) and len(set(values)) == len(
                values
            )


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["edge", "empty", "sample"])
def test_result_matches_duckdb(comparisons, query, tables):
    comparisons[query, tables].result()
