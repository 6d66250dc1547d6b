"""End-to-end job entry points. Each builds a fresh warehouse from a source folder and returns a summary report."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import publishing
from tillhouse.plans.daily_run import RUN_METRICS, run_daily
from tillhouse.plans.star_build import build_star, load_for_reporting, list_star_objects
from tillhouse.quality.gate import QualityGateError
from tillhouse.quality.staging_checks import StagingError
from tillhouse.schedule import RUN_AT
from tillhouse.sources.staging import Staging
from tillhouse.storage.store import TableStore
from tillhouse.warehouse.campaigns import assign_costs, get_latest_campaign_spend
from tillhouse.warehouse.subjects import CAMPAIGN_SALES_SOURCES

log = logging.getLogger(__name__)


def daily_warehouse_run(
    spark: SparkSession, folder: str, run_date: date = RUN_AT
) -> DataFrame:
    """Run the daily load and return its metrics. ``passed`` is false if validation or the quality gate failed."""
    store = TableStore.fresh(spark)
    try:
        run_daily(folder, store, run_date)
    except (StagingError, QualityGateError) as error:
        log.error("The daily load was stopped: %s", error)
    return store.read(RUN_METRICS).drop("run_date")


def star_schema_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star schema and return its objects with their row counts."""
    store = TableStore.fresh(spark, in_catalog=True)
    build_star(Staging.from_folder(spark, folder), store, RUN_AT)
    return list_star_objects(store)


def presentation_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the reporting views and daily sales, and return their control totals."""
    store = _build_loaded_store(Staging.from_folder(spark, folder))
    publishing.publish_presentation(store)
    return publishing.compute_control_totals(store)


def roas_rollout(spark: SparkSession, folder: str) -> DataFrame:
    """Apply campaign costs to a loaded warehouse, publish the ROAS views, and return their coverage."""
    staging = Staging.from_folder(spark, folder).only(*CAMPAIGN_SALES_SOURCES)
    return publishing.publish_roas(
        get_latest_campaign_spend(staging), _build_loaded_store(staging), RUN_AT
    )


def roas_time_series_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the monthly, trend and summary ROAS views, and return their control totals."""
    staging = Staging.from_folder(spark, folder).only(*CAMPAIGN_SALES_SOURCES)
    store = _build_loaded_store(staging)
    assign_costs(get_latest_campaign_spend(staging), store, RUN_AT)
    publishing.publish_time_series(store)
    return publishing.compute_time_series_totals(store)


def _build_loaded_store(staging: Staging) -> TableStore:
    store = TableStore.fresh(staging.spark, in_catalog=True)
    load_for_reporting(staging, store, RUN_AT)
    return store
