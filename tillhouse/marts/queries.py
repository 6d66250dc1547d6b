"""Report queries that run directly on a folder of staged tables, without a prior warehouse load."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import DEFAULT_CALENDAR
from tillhouse.marts import daily, people, products, reporting, roas
from tillhouse.schedule import LAST_MONTH_START, RUN_AT
from tillhouse.sources.staging import Staging
from tillhouse.storage.store import TableStore
from tillhouse.warehouse.dimensions import load_dimensions
from tillhouse.warehouse.live import VirtualStarSchema
from tillhouse.warehouse.members import build_product_versions
from tillhouse.warehouse.order_loads import catch_up_orders
from tillhouse.warehouse.sales import FACT_SALES
from tillhouse.warehouse.subjects import (
    CAMPAIGN_SALES_SOURCES,
    CUSTOMER_SALES_SOURCES,
    MERCHANT_SALES_SOURCES,
    PRODUCT_SALES_SOURCES,
    STAFF_DELIVERY_SOURCES,
)


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize and return daily order counts, customer counts, revenue and quantity sold."""
    store = TableStore.fresh(spark)
    daily.rebuild_daily_sales(
        VirtualStarSchema.from_folder(spark, folder, CUSTOMER_SALES_SOURCES), store
    )
    return store.read(daily.DAILY_SALES).drop("month_key")


def daily_sales_gross(
    spark: SparkSession, folder: str, first_date: date = DEFAULT_CALENDAR.first_day
) -> DataFrame:
    """Materialize and return daily gross revenue on or after ``first_date``."""
    store = TableStore.fresh(spark, in_catalog=True)
    daily.rebuild_gross_sales(
        VirtualStarSchema.from_folder(spark, folder, CUSTOMER_SALES_SOURCES),
        store,
        first_date,
    )
    return store.read(daily.DAILY_SALES_GROSS)


def daily_sales_refresh(
    spark: SparkSession, folder: str, since: datetime = LAST_MONTH_START
) -> DataFrame:
    """Compare daily sales before and after an incremental refresh with rows loaded at or after ``since``."""
    staging = Staging.from_folder(spark, folder).only(*CUSTOMER_SALES_SOURCES)
    store = TableStore.fresh(spark)
    snapshots = []
    for (staged, loads), run_at in zip(
        staging.in_two_loads(since), (since, RUN_AT), strict=True
    ):
        load_dimensions(staged, store, run_at)
        catch_up_orders(staged, loads, store, run_at, drop_undated=True)
        daily.refresh_daily_sales(store)
        snapshots.append(store.read(daily.DAILY_SALES))
    return daily.diff_daily_sales(*snapshots)


def dashboard_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily revenue and campaign metrics."""
    return reporting.DASHBOARD_SUMMARY.over(
        VirtualStarSchema.from_folder(
            spark, folder, (*CUSTOMER_SALES_SOURCES, "campaign_transactions")
        )
    )


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer counts, order counts and revenue by job level."""
    return reporting.CUSTOMER_SEGMENTS.over(
        VirtualStarSchema.from_folder(spark, folder, CUSTOMER_SALES_SOURCES)
    )


def merchant_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, unique customers and on-time delivery rate by merchant."""
    return reporting.MERCHANT_PERFORMANCE.over(
        VirtualStarSchema.from_folder(spark, folder, MERCHANT_SALES_SOURCES)
    )


def orders_with_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Return one denormalized row per order, with attributes from all its dimensions."""
    return reporting.ORDERS_WITH_DIMENSIONS.over(
        VirtualStarSchema.from_folder(spark, folder)
    )


def campaign_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    """Return redemption rate, revenue, cost and return on ad spend (ROAS) by campaign."""
    return roas.CAMPAIGN_EFFECTIVENESS.over(
        VirtualStarSchema.from_folder(spark, folder, CAMPAIGN_SALES_SOURCES)
    )


def campaign_roas(spark: SparkSession, folder: str) -> DataFrame:
    """Rate each campaign by its unrounded ROAS."""
    return roas.CAMPAIGN_ROAS.over(
        VirtualStarSchema.from_folder(spark, folder, CAMPAIGN_SALES_SOURCES)
    )


def campaign_roas_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Rate campaigns with a positive cost by rounded ROAS and profitability."""
    return roas.CAMPAIGN_ROAS_RATING.over(
        VirtualStarSchema.from_folder(spark, folder, CAMPAIGN_SALES_SOURCES)
    )


def monthly_roas(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, conversion rate and ROAS by campaign and month."""
    return roas.MONTHLY_ROAS.over(
        VirtualStarSchema.from_folder(spark, folder, CAMPAIGN_SALES_SOURCES)
    )


def roas_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly ROAS with a moving average and the change from the previous active month."""
    return roas.ROAS_TRENDS.over(
        VirtualStarSchema.from_folder(spark, folder, CAMPAIGN_SALES_SOURCES)
    )


def campaign_roas_trend_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each campaign's monthly ROAS with performance and consistency ratings."""
    return roas.CAMPAIGN_ROAS_TREND_SUMMARY.over(
        VirtualStarSchema.from_folder(spark, folder, CAMPAIGN_SALES_SOURCES)
    )


def campaign_discount_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total cost of redeemed discounts by campaign."""
    return roas.CAMPAIGN_DISCOUNT_COST.over(
        VirtualStarSchema.from_folder(spark, folder, CAMPAIGN_SALES_SOURCES)
    )


def product_type_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return line-item revenue by product type and month."""
    return products.PRODUCT_TYPE_MONTHLY_SALES.over(
        VirtualStarSchema.from_folder(spark, folder, PRODUCT_SALES_SOURCES)
    )


def top_products_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products per month by line-item revenue."""
    return products.rank_top_products(
        VirtualStarSchema.from_folder(spark, folder, PRODUCT_SALES_SOURCES)
    )


def sales_at_historic_list_price(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each product's charged prices with the list price in effect on the order date."""
    star_schema = VirtualStarSchema.from_folder(spark, folder, PRODUCT_SALES_SOURCES)
    return products.compare_to_list_prices(
        star_schema.read(FACT_SALES), build_product_versions(star_schema.staging)
    )


def staff_delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return on-time delivery metrics by staff member and year."""
    return people.STAFF_DELIVERY_PERFORMANCE.over(
        VirtualStarSchema.from_folder(spark, folder, STAFF_DELIVERY_SOURCES)
    )


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly customer retention and revenue, with cohorts defined by first-order month."""
    return people.CUSTOMER_COHORT_RETENTION.over(
        VirtualStarSchema.from_folder(spark, folder, CUSTOMER_SALES_SOURCES)
    )
