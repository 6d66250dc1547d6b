"""Publish reports over a loaded warehouse and query their control totals through the catalog.

The store must have a catalog name. Republishing replaces the existing objects.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.functions.numbers import MONEY, percent, ratio
from tillhouse.marts import reporting, roas
from tillhouse.marts.daily import DAILY_SALES, refresh_daily_sales
from tillhouse.marts.view import View, read_from_catalog
from tillhouse.operators.frames import literal_frame, project, union_all
from tillhouse.storage.store import TableStore
from tillhouse.warehouse.campaigns import apply_costs

log = logging.getLogger(__name__)

_REVENUE_COLUMNS = (
    (reporting.CUSTOMER_SEGMENTS, "total_revenue"),
    (reporting.MERCHANT_PERFORMANCE, "total_revenue"),
    (reporting.DASHBOARD_SUMMARY, "daily_revenue"),
    (reporting.ORDERS_WITH_DIMENSIONS, "net_amount"),
    (DAILY_SALES, "daily_revenue"),
)


def publish_presentation(store: TableStore) -> None:
    """Register the four reporting views and refresh the materialized daily sales table."""
    for view in reporting.REPORTING_VIEWS:
        view.publish(store)
    refresh_daily_sales(store)
    store.create(DAILY_SALES)


def compute_control_totals(store: TableStore) -> DataFrame:
    """Return the row count and total revenue of each published reporting object, for BI reconciliation."""
    return union_all(
        project(
            read_from_catalog(store, relation),
            object_name=f"'{relation.name}'",
            kind="'view'" if isinstance(relation, View) else "'materialized'",
            row_count="count(*)",
            revenue_total=f"coalesce(sum({revenue_column}), 0)",
        )
        for relation, revenue_column in _REVENUE_COLUMNS
    )


def publish_roas(costs_df: DataFrame, store: TableStore, run_at: datetime) -> DataFrame:
    """Apply campaign costs, register the three return on ad spend (ROAS) views, and log and return their coverage."""
    apply_costs(costs_df, store, run_at)
    for view in roas.ROAS_VIEWS:
        view.publish(store)
    coverage_df = compute_roas_coverage(store)
    (coverage_row,) = coverage_df.collect()
    log.info("Return on ad spend published: %s", coverage_row.asDict())
    return literal_frame(store.spark, [coverage_row], dict(coverage_df.dtypes))


def compute_roas_coverage(store: TableStore) -> DataFrame:
    """Return one row with campaign cost and ROAS coverage, average ROAS and total profit."""
    campaigns_df = project(
        read_from_catalog(store, roas.CAMPAIGN_EFFECTIVENESS),
        "campaign_cost",
        "roas_basic",
        mark="1",
    )
    roas_df = read_from_catalog(store, roas.CAMPAIGN_ROAS).select(
        "roas", "campaign_profit"
    )
    return project(
        union_all([campaigns_df, roas_df]),
        total_campaigns="count(mark)",
        campaigns_with_cost="count_if(campaign_cost > 0)",
        campaigns_with_roas="count(roas_basic)",
        coverage_pct=percent("count(roas_basic)", "count(mark)", scale=1, precision=4),
        avg_roas=ratio("sum(roas)", "count(roas)"),
        total_profit=f"CAST(sum(campaign_profit) AS {MONEY})",
    )


def publish_time_series(store: TableStore) -> None:
    """Register the monthly ROAS view and the trend and summary views that depend on it."""
    for view in roas.TIME_SERIES_VIEWS:
        view.publish(store)


def compute_time_series_totals(store: TableStore) -> DataFrame:
    """Return one row with the row count of each time series view and the average monthly ROAS."""
    monthly_df, trends_df, summary_df = (
        read_from_catalog(store, view) for view in roas.TIME_SERIES_VIEWS
    )
    return project(
        union_all(
            [
                project(monthly_df, "monthly_roas", month="1"),
                project(trends_df, trend="1"),
                project(summary_df, summary="1"),
            ]
        ),
        monthly_records="count(month)",
        trend_records="count(trend)",
        summary_records="count(summary)",
        avg_monthly_roas=ratio("sum(monthly_roas)", "count(monthly_roas)"),
    )
