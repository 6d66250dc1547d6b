"""Check that physical plans stay efficient when no table is small enough to broadcast."""

import re

import pytest

from tillhouse.analytics import queries as analytics
from tillhouse.cli import VIEWS
from tillhouse.marts import queries as marts
from tillhouse.operators.frames import project
from tillhouse.quality import queries as quality
from tillhouse.schedule import YEAR_START
from tillhouse.session import configured
from tillhouse.sources.decode import decode
from tillhouse.sources.landing import with_path_metadata, read_landed_table
from tillhouse.sources.staging import Staging
from tillhouse.warehouse.campaigns import (
    DIM_CAMPAIGN_WITH_COSTS,
    FACT_CAMPAIGN_PERFORMANCE,
)
from tillhouse.warehouse.dimensions import DIMENSION_TABLES
from tillhouse.warehouse.members import customers
from tillhouse.warehouse.orders import FACT_ORDERS, aggregate_orders_by_join
from tillhouse.warehouse.sales import FACT_SALES

LAZY_QUERIES = [
    marts.dashboard_summary,
    marts.customer_segments,
    marts.merchant_performance,
    marts.orders_with_dimensions,
    marts.campaign_roas,
    marts.roas_trends,
    marts.campaign_roas_trend_summary,
    marts.campaign_discount_cost,
    marts.product_type_monthly_sales,
    marts.top_products_by_month,
    marts.sales_at_historic_list_price,
    marts.staff_delivery_performance,
    marts.customer_cohort_retention,
    quality.clean_ids,
    quality.staging_duplicate_keys,
    quality.staging_orphan_keys,
    quality.order_line_match_check,
    quality.campaign_fanout_check,
    quality.profile_staging_columns,
    quality.profile_duplicate_rows,
    quality.layer_row_counts,
    analytics.approx_order_value_quantiles,
]


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        },
    ):
        yield


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=lambda query: query.__name__)
def test_no_cross_join_forced_broadcast_python_udf_or_single_partition_sort(
    spark, sample_folder, query
):
    plan = get_executed_plan(query(spark, sample_folder))
    assert not re.findall("CartesianProduct|Broadcast|Python|Arrow", plan)
    assert not re.findall(
        r"Sort \[.*\n.*Exchange SinglePartition|Window .*\n.*Exchange SinglePartition",
        plan,
    )


def test_each_order_feed_is_shuffled_once_after_partial_aggregation(
    spark, sample_folder
):
    plan = get_executed_plan(
        aggregate_orders_by_join(Staging.from_folder(spark, sample_folder))
    )
    assert (
        plan.count("Exchange")
        == len(re.findall(r"Exchange hashpartitioning\(order_id.*\n.*partial_", plan))
        == 6
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_folder):
    plan = get_executed_plan(
        customers(Staging.from_folder(spark, sample_folder).loaded_before(YEAR_START))
    )
    assert "credit_card_number" not in plan and "In(source" in plan


def test_top_products_are_limited_before_shuffle(spark, sample_folder):
    assert re.search(
        "WindowGroupLimit .*Partial",
        get_executed_plan(marts.top_products_by_month(spark, sample_folder)),
    )


def test_report_top_n_avoids_full_sort(store):
    for table in (
        *DIMENSION_TABLES,
        DIM_CAMPAIGN_WITH_COSTS,
        FACT_ORDERS,
        FACT_SALES,
        FACT_CAMPAIGN_PERFORMANCE,
    ):
        placeholder_df = project(
            store.spark.range(1),
            **{
                column: f"try_cast('1' AS {dtype})"
                for column, dtype in table.columns.items()
            },
        )
        store.replace(table, placeholder_df)
    for view in VIEWS.values():
        assert "TakeOrderedAndProject" in get_executed_plan(
            view.first_rows(store, 5)
        ), view.name


def test_csv_and_json_are_decoded_without_python_udfs(spark, sample_folder):
    files_df = with_path_metadata(read_landed_table(spark, sample_folder))
    assert not re.findall(
        "Python|Arrow", get_executed_plan(decode(files_df, ["csv", "json"]))
    )
    assert "Exchange" not in get_executed_plan(decode(files_df, ["csv"]))


def test_packed_files_are_scanned_once_and_json_needs_no_shuffle_or_aggregation(
    spark, sample_folder
):
    files_df = with_path_metadata(read_landed_table(spark, sample_folder))
    assert get_executed_plan(decode(files_df)).count("FileScan") == 1
    assert not re.findall(
        "Exchange|Aggregate", get_executed_plan(decode(files_df, ["json"]))
    )
