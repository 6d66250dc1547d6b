"""Entry points that run each analysis on a folder of staged tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import estimates
from tillhouse.analytics.baskets import bought_together
from tillhouse.analytics.identities import identity_groups
from tillhouse.analytics.network import merchant_ranks
from tillhouse.sources.staging import Staging
from tillhouse.storage.scratch import run_with_scratch
from tillhouse.storage.store import TableStore
from tillhouse.warehouse.live import VirtualStarSchema
from tillhouse.warehouse.orders import FACT_ORDERS
from tillhouse.warehouse.subjects import ORDER_VALUE_SOURCES


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct buyers per day, month and year from stored daily sketches."""
    store = TableStore.fresh(spark)
    estimates.store_buyer_sketches(Staging.from_folder(spark, folder), store)
    return estimates.buyers_by_period(store.read(estimates.DAILY_BUYERS))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of each month's order values."""
    return estimates.order_value_quantiles(
        VirtualStarSchema.from_folder(spark, folder, ORDER_VALUE_SOURCES).read(
            FACT_ORDERS
        )
    )


def approx_dominant_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter customer, product, merchant and campaign IDs in the order feeds."""
    return estimates.dominant_ids(Staging.from_folder(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Return product pairs that share at least three orders, with their lift."""
    return run_with_scratch(
        spark,
        partial(bought_together, Staging.from_folder(spark, folder)["line_products"]),
    )


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group customer accounts that share a card or a name and street."""
    return run_with_scratch(
        spark,
        partial(
            identity_groups, Staging.from_folder(spark, folder)["customer_records"]
        ),
    )


def merchant_network_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each merchant's PageRank in the customer-merchant graph."""
    star = VirtualStarSchema.from_folder(
        spark, folder, ("order_headers", "enterprise_orders", "customer_records")
    )
    return run_with_scratch(spark, partial(merchant_ranks, star.read(FACT_ORDERS)))
