"""Ingestion jobs that run on a folder's ``landed_files``. Each loads a fresh store and returns the stored result."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import timestamp_literal
from tillhouse.ingest import profile, reports
from tillhouse.ingest.load import (
    FEED_TABLES,
    LOAD_LOG,
    discard_run,
    file_outcomes,
    ingest_files,
)
from tillhouse.operators.frames import in_list_sql
from tillhouse.schedule import AFTERNOON_RUN
from tillhouse.sources.decode import FORMATS, decode
from tillhouse.sources.feeds import FEEDS
from tillhouse.sources.landing import with_path_metadata, read_landed_table
from tillhouse.storage.retention import expire_immediately
from tillhouse.storage.scratch import ScratchSpace
from tillhouse.storage.store import TableStore

_RUN_ID = "first"


def ingest_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all thirteen feeds and return the outcome of each file."""
    store = TableStore.fresh(spark)
    ingest_files(read_landed_table(spark, folder), store, _RUN_ID)
    return store.read(LOAD_LOG).selectExpr(
        "file_id", "feed", "format", "status", "rows_loaded"
    )


def ingest_order_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest order headers from all five file formats."""
    return _ingest_and_read_feed(spark, folder, "order_data", FORMATS, "loaded_at")


def ingest_line_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest line item prices from CSV and Parquet files, casting prices to a common type."""
    return _ingest_and_read_feed(
        spark, folder, "line_item_data_prices", ["csv", "parquet"]
    )


def ingest_jobs_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest customer job records from CSV files, including their row index."""
    jobs_df = _ingest_and_read_feed(spark, folder, "user_job", ["csv"], "unnamed_0")
    return jobs_df.selectExpr("file_id", "unnamed_0", *FEEDS["user_job"].columns)


def ingest_campaigns_tabbed(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest campaign records from CSV files, flagging rows from files detected as tab-separated."""
    feed = FEEDS["campaign_data"]
    store = _ingest_feed(spark, folder, feed.name, ["csv"])
    campaigns_df = store.read(FEED_TABLES[feed.name]).join(
        store.read(LOAD_LOG), "file_id"
    )
    return campaigns_df.selectExpr("file_id", "repaired", *feed.columns)


def ingest_profiles_json(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest customer profiles from JSON documents of any layout."""
    return _ingest_and_read_feed(spark, folder, "user_data", ["json"])


def ingest_merchants_html(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest merchants from the first table of each HTML page."""
    return _ingest_and_read_feed(spark, folder, "merchant_data", ["html"])


def ingest_products_xlsx(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest product catalogue entries from the first sheet of each workbook."""
    return _ingest_and_read_feed(spark, folder, "product_list", ["xlsx"])


def ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize delivery outcomes by drop and department, logging failures as warnings."""
    files_df = with_path_metadata(read_landed_table(spark, folder))
    outcomes_df = file_outcomes(
        files_df, decode(files_df.filter(in_list_sql("feed", FEEDS)))
    )
    summary_df = ScratchSpace(spark).save(reports.delivery_summary(outcomes_df))
    reports.warn_of_failures(summary_df)
    return summary_df


def ingest_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing and unexpected columns relative to each feed's declared schema."""
    return reports.schema_drift(
        decode(
            with_path_metadata(read_landed_table(spark, folder)).filter(
                in_list_sql("feed", FEEDS)
            )
        )
    )


def profile_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return shape, null and duplicate statistics for every column of every readable file."""
    store = TableStore.fresh(spark)
    profile.profile_files(read_landed_table(spark, folder), store)
    return store.read(profile.FILE_PROFILES)


def failed_run_cleanup(
    spark: SparkSession, folder: str, second_run_start: datetime = AFTERNOON_RUN
) -> DataFrame:
    """Return staged row counts per feed before and after the second of two runs is rolled back as failed."""
    files_df = read_landed_table(spark, folder)
    store = TableStore.fresh(spark)
    ingest_files(
        files_df.filter(f"landed_at < {timestamp_literal(second_run_start)}"),
        store,
        _RUN_ID,
    )
    ingest_files(
        files_df.filter(f"landed_at >= {timestamp_literal(second_run_start)}"),
        store,
        "second",
    )
    counts_before_df = ScratchSpace(spark).save(
        reports.staged_row_counts(store).toDF("feed", "rows_before")
    )
    discard_run(store, "second", "a step after the ingest failed")
    expire_immediately(store, FEED_TABLES.values())
    counts_df = counts_before_df.join(
        reports.staged_row_counts(store).toDF("feed", "rows_left"), "feed"
    )
    return counts_df.selectExpr(
        "feed", "rows_before", "rows_before - rows_left AS rows_removed", "rows_left"
    )


def _ingest_feed(
    spark: SparkSession, folder: str, feed: str, formats: Collection[str]
) -> TableStore:
    store = TableStore.fresh(spark)
    ingest_files(read_landed_table(spark, folder), store, _RUN_ID, [feed], formats)
    return store


def _ingest_and_read_feed(
    spark: SparkSession,
    folder: str,
    feed: str,
    formats: Collection[str],
    *extra_columns: str,
) -> DataFrame:
    df = _ingest_feed(spark, folder, feed, formats).read(FEED_TABLES[feed])
    return df.selectExpr("file_id", *FEEDS[feed].columns, *extra_columns)
