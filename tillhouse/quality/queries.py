"""Entry points for running quality checks and profiles on a folder of staged tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import literal_frame
from tillhouse.quality import gate, metrics, order_checks, profiling, staging_checks
from tillhouse.schedule import RUN_AT
from tillhouse.sources.feeds import ORDER_TABLES, STAGED_TABLES
from tillhouse.sources.staging import Staging, table_path
from tillhouse.storage.store import TableStore
from tillhouse.storage.table import STAGING
from tillhouse.warehouse.dimensions import load_dimensions
from tillhouse.warehouse.live import VirtualStarSchema
from tillhouse.warehouse.order_loads import build_load_report, upsert_orders
from tillhouse.warehouse.orders import FACT_ORDERS
from tillhouse.warehouse.subjects import (
    CUSTOMER_SALES_SOURCES,
    DELIVERY_SOURCES,
    ORDER_VALUE_SOURCES,
)

log = logging.getLogger(__name__)


def staging_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether staging contains customers, products and orders, and whether a load can start."""
    results = staging_checks.check_readiness(Staging.from_folder(spark, folder))
    may_continue = all(result.status != "error" for result in results)
    schema = {
        "subject": "string",
        "row_count": "bigint",
        "status": "string",
        "may_continue": "boolean",
    }
    return literal_frame(spark, [(*result, may_continue) for result in results], schema)


def quality_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all checks on a freshly loaded warehouse. Gate failures are logged and reported in the results."""
    store = _build_warehouse_store(Staging.from_folder(spark, folder))
    try:
        results = gate.enforce_quality(store, RUN_AT)
    except gate.QualityGateError as error:
        log.error("The quality gate is closed: %s", error)
        results = error.results
    return gate.results_to_frame(spark, results)


def fact_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report size, coverage, on-time delivery and freshness for a newly loaded order fact table."""
    store = _build_warehouse_store(
        Staging.from_folder(spark, folder).only(*DELIVERY_SOURCES, "customer_records")
    )
    return build_load_report(store.read(FACT_ORDERS))


def clean_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw ID referenced by orders with the numeric ID used in the dimensions."""
    return staging_checks.profile_id_formats(Staging.from_folder(spark, folder))


def clean_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw quantity on price lines with its parsed value."""
    return staging_checks.profile_quantity_formats(Staging.from_folder(spark, folder))


def parse_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Count the headers with a parseable date for each estimated arrival format."""
    return staging_checks.profile_arrival_formats(Staging.from_folder(spark, folder))


def staging_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate business keys in tables expected to have one row per key."""
    return staging_checks.count_duplicate_keys(Staging.from_folder(spark, folder))


def staging_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count staged rows whose foreign keys are missing from the staged parent table."""
    return staging_checks.count_orphan_keys(Staging.from_folder(spark, folder))


def order_line_match_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders whose price and product lines do not match."""
    return staging_checks.find_unmatched_lines(Staging.from_folder(spark, folder))


def order_headers_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return staged headers excluded from the fact table, with their rejection reasons."""
    store = TableStore.fresh(spark)
    order_checks.quarantine_headers(Staging.from_folder(spark, folder), store)
    return store.read(order_checks.QUARANTINED_HEADERS)


def order_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders that violate business rules."""
    store = TableStore.fresh(spark)
    order_checks.record_violations(
        VirtualStarSchema.from_folder(spark, folder, ORDER_VALUE_SOURCES), store, RUN_AT
    )
    return store.read(order_checks.RULE_VIOLATIONS)


def campaign_fanout_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders whose revenue the dashboard counts more than once."""
    return order_checks.find_campaign_fanout(
        VirtualStarSchema.from_folder(
            spark, folder, (*ORDER_VALUE_SOURCES, "campaign_transactions")
        )
    )


def profile_staging_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profile nulls and duplicate values in every staged column."""
    return profiling.profile_columns(spark, _read_staged_frames(spark, folder))


def profile_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count exact duplicates and reloaded rows in every staged table."""
    return profiling.profile_duplicates(spark, _read_staged_frames(spark, folder))


def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count of every staged and warehouse table."""
    star_schema = VirtualStarSchema.from_folder(spark, folder)
    return metrics.compute_table_sizes(star_schema.staging, star_schema)


def warehouse_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the summary metrics that loading the staged tables would produce."""
    return metrics.compute_warehouse_metrics(
        VirtualStarSchema.from_folder(
            spark, folder, (*CUSTOMER_SALES_SOURCES, "products", "enterprise_orders")
        ),
        RUN_AT,
    )


def table_statistics_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Register the six order feeds in the catalog and refresh their statistics."""
    catalog = TableStore.fresh(spark, in_catalog=True).catalog
    table_names = [
        catalog.register_external(STAGING, name, columns, table_path(folder, name))
        for name, columns in ORDER_TABLES.items()
    ]
    return profiling.refresh_statistics(spark, table_names)


def _read_staged_frames(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    staging = Staging.from_folder(spark, folder)
    return {name: staging[name] for name in STAGED_TABLES}


def _build_warehouse_store(staging: Staging) -> TableStore:
    store = TableStore.fresh(staging.spark)
    load_dimensions(staging, store, RUN_AT)
    upsert_orders(staging, store, RUN_AT)
    return store
