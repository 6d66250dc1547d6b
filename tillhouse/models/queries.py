"""Model entry points for a folder of staged tables. A cutoff date separates training and evaluation data."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import DEFAULT_CALENDAR, Calendar, date_literal
from tillhouse.models import outcomes
from tillhouse.models.forecast import forecast_sales
from tillhouse.models.propensity import OutcomeSpec, PropensityModel, report_auc
from tillhouse.models.recommendations import get_distinct_purchases, recommend
from tillhouse.models.segments import cluster_customers_by_rfm
from tillhouse.operators.frames import project
from tillhouse.schedule import LAST_MONTH_START, RUN_AT, YEAR_START
from tillhouse.storage.scratch import ScratchSpace, run_with_scratch
from tillhouse.warehouse.dimensions import PRODUCT
from tillhouse.warehouse.live import VirtualStarSchema
from tillhouse.warehouse.orders import FACT_ORDERS
from tillhouse.warehouse.subjects import (
    CUSTOMER_SALES_SOURCES,
    DELIVERY_SOURCES,
    ORDER_VALUE_SOURCES,
)


def delivery_delay_model(
    spark: SparkSession,
    folder: str,
    cutoff: date = YEAR_START,
    model_path: str | None = None,
) -> DataFrame:
    """Return the delay probability and actual outcome for each order on or after ``cutoff``."""
    examples = outcomes.build_delay_examples(
        VirtualStarSchema.from_folder(spark, folder, (*DELIVERY_SOURCES, "line_prices"))
    )
    predictions = _train_and_score(examples, outcomes.DELAY, cutoff, model_path)
    return project(predictions, "order_id", "delayed", delay_probability="probability")


def campaign_uptake_model(
    spark: SparkSession,
    folder: str,
    cutoff: date = YEAR_START,
    model_path: str | None = None,
) -> DataFrame:
    """Return the redemption probability and actual outcome for each offer on orders on or after ``cutoff``."""
    star_schema = VirtualStarSchema.from_folder(
        spark,
        folder,
        ("order_headers", "campaign_transactions", "campaigns", "customer_records"),
    )
    predictions = _train_and_score(
        outcomes.build_uptake_examples(star_schema), outcomes.UPTAKE, cutoff, model_path
    )
    return project(
        predictions,
        "campaign_id",
        "order_id",
        "availed",
        avail_probability="probability",
    )


def daily_sales_forecast(
    spark: SparkSession,
    folder: str,
    cutoff: date = LAST_MONTH_START,
    horizon_days: int = 28,
) -> DataFrame:
    """Return forecast and actual daily orders and revenue for the ``horizon_days`` starting at ``cutoff``."""
    fact_orders = VirtualStarSchema.from_folder(
        spark, folder, ORDER_VALUE_SOURCES
    ).read(FACT_ORDERS)
    return forecast_sales(
        fact_orders,
        Calendar(DEFAULT_CALENDAR.first_day, cutoff - timedelta(1)),
        horizon_days,
        ScratchSpace(spark),
    )


def customer_value_clusters(
    spark: SparkSession, folder: str, as_of: date = RUN_AT
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return cluster_customers_by_rfm(
        VirtualStarSchema.from_folder(spark, folder, CUSTOMER_SALES_SOURCES).read(
            FACT_ORDERS
        ),
        as_of,
        ScratchSpace(spark),
    )


def product_recommendations(
    spark: SparkSession, folder: str, cutoff: date = YEAR_START
) -> DataFrame:
    """Recommend the top ten unpurchased products for each customer with a purchase before ``cutoff``."""
    star_schema = VirtualStarSchema.from_folder(
        spark,
        folder,
        ("order_headers", "line_products", "customer_records", "products"),
    )
    training_orders = star_schema.read(FACT_ORDERS).filter(
        f"order_date < {date_literal(cutoff)}"
    )
    purchases = get_distinct_purchases(
        training_orders,
        star_schema.staging["line_products"],
        star_schema.read(PRODUCT.table),
    )
    return run_with_scratch(spark, partial(recommend, purchases))


def _train_and_score(
    examples: DataFrame, outcome: OutcomeSpec, cutoff: date, model_path: str | None
) -> DataFrame:
    scratch = ScratchSpace(examples.sparkSession)
    examples = scratch.save(examples)
    training_filter = f"order_date < {date_literal(cutoff)}"
    model_path = model_path or scratch.path("model")
    model = PropensityModel.train(examples.filter(training_filter), outcome, model_path)
    predictions = scratch.save(model.score(examples.filter(f"NOT {training_filter}")))
    report_auc(predictions, outcome, model_path)
    return predictions
