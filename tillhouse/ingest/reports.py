"""Ingestion reports: delivery status by department and feed, schema drift and control totals."""

import logging
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.numbers import MONEY
from tillhouse.ingest.load import FEED_TABLES, LOAD_LOG
from tillhouse.operators.frames import literal_frame, aliased_exprs, project, union_all
from tillhouse.sources.cells import ROW_INDEX_COLUMN
from tillhouse.sources.feeds import FEEDS, Feed
from tillhouse.storage.store import TableStore

log = logging.getLogger(__name__)

# The warehouse cannot load without a catalogue, so a missing delivery from this department is a failure.
REQUIRED_DEPARTMENT = "business"

_EXPECTED_FEED_COUNTS = Counter(feed.department for feed in FEEDS.values())
_FILES_BY_STATUS = {
    f"files_{status}": f"count_if(status = '{status}')"
    for status in ("loaded", "failed", "skipped")
}


def delivery_summary(outcomes_df: DataFrame) -> DataFrame:
    """Aggregate file outcomes to one row per drop and department, including departments that sent nothing."""
    feed_owners_sql = ", ".join(
        f"'{feed.name}', '{feed.department}'" for feed in FEEDS.values()
    )
    expected_counts_sql = ", ".join(
        f"'{department}', {count}"
        for department, count in _EXPECTED_FEED_COUNTS.items()
    )
    agg_exprs = _FILES_BY_STATUS | {
        "rows_loaded": "sum(rows_loaded)",
        "feeds_sent": "count(DISTINCT feed)",
    }
    delivered_df = (
        project(outcomes_df, "*", owner=f"map({feed_owners_sql})[feed]")
        .groupBy("drop_name", "owner")
        .agg(*aliased_exprs(**agg_exprs))
    )
    departments_df = (
        delivered_df.selectExpr(
            "*", f"explode(map({expected_counts_sql})) AS (department, feeds_owed)"
        )
        .groupBy("drop_name", "department", "feeds_owed")
        .agg(
            *aliased_exprs(
                **{
                    name: f"sum(if(owner = department, {name}, 0))"
                    for name in agg_exprs
                }
            )
        )
    )
    success_condition = f"files_failed = 0 AND (department <> '{REQUIRED_DEPARTMENT}' OR files_loaded > 0)"
    return project(
        departments_df,
        "* EXCEPT (feeds_owed, feeds_sent)",
        feeds_absent="feeds_owed - feeds_sent",
        succeeded=success_condition,
        success_rate=f"int(100 * sum(int({success_condition})) OVER (PARTITION BY drop_name) DIV {len(_EXPECTED_FEED_COUNTS)})",
    )


def warn_of_failures(summary_df: DataFrame) -> None:
    """Log one warning per department that failed in any drop."""
    for department, drop_count in sorted(
        summary_df.filter("NOT succeeded").groupBy("department").count().collect()
    ):
        log.warning(
            "Department %s failed to deliver in %d drops", department, drop_count
        )


def schema_drift(decoded_df: DataFrame) -> DataFrame:
    """Count the non-empty files with and without each declared or delivered column, per feed."""
    # Only JSON columns can vary by row. A null column name is added as a sentinel to count all files.
    header_rows_df = decoded_df.filter(
        "row_no = 0 OR format = 'json' AND row_no IS NOT NULL"
    )
    delivered_df = project(
        header_rows_df,
        "feed",
        "file_id",
        column_name=f"explode(array_append(array_remove(names, '{ROW_INDEX_COLUMN}'), NULL))",
    )
    declared_df = literal_frame(
        decoded_df.sparkSession,
        [(feed.name, name, True) for feed in FEEDS.values() for name in feed.columns],
        {"feed": "string", "column_name": "string", "declared": "boolean"},
    )
    column_counts_df = (
        union_all([delivered_df, declared_df])
        .groupBy("feed", "column_name")
        .agg(
            *aliased_exprs(
                declared="count(declared) > 0", files_with="count(DISTINCT file_id)"
            )
        )
    )
    drift_df = project(
        column_counts_df,
        "*",
        files_without="max(files_with) OVER (PARTITION BY feed) - files_with",
    )
    return drift_df.filter("column_name IS NOT NULL AND files_with + files_without > 0")


def staged_row_counts(store: TableStore) -> DataFrame:
    """Return the current ``staged_rows`` count for each of the thirteen feeds."""
    marker_dfs = [
        project(store.read(table), feed=f"'{name}'", mark="1")
        for name, table in FEED_TABLES.items()
    ]
    return (
        union_all([*marker_dfs, _all_feeds(store.spark)])
        .groupBy("feed")
        .agg(*aliased_exprs(staged_rows="count(mark)"))
    )


def feed_status(store: TableStore) -> DataFrame:
    """Return every feed's file counts by status, staged row count and the landing time of its latest loaded file."""
    last_landed_expr = "max(if(status = 'loaded', landed_at, NULL))"
    file_stats_df = (
        store.read(LOAD_LOG)
        .groupBy("feed")
        .agg(*aliased_exprs(**_FILES_BY_STATUS, last_landed_at=last_landed_expr))
    )
    count_exprs = (f"coalesce({name}, 0) AS {name}" for name in _FILES_BY_STATUS)
    feeds_df = staged_row_counts(store).join(file_stats_df, "feed", "left")
    return feeds_df.selectExpr("feed", *count_exprs, "staged_rows", "last_landed_at")


def control_totals(store: TableStore, run_id: str) -> DataFrame:
    """Compute per-file control totals from a run's staged rows, for the sender to reconcile against the export."""
    staged_df = union_all(
        _select_control_columns(store.read(FEED_TABLES[name], [run_id]), feed)
        for name, feed in FEEDS.items()
    )
    agg_exprs = {
        "rows_loaded": "count(*)",
        "distinct_orders": "count(DISTINCT order_id)",
        "null_cells": "sum(nulls)",
        "text_bytes": "sum(bytes)",
        "price_total": "sum(price)",
    }
    totals_df = staged_df.groupBy("file_id").agg(
        *aliased_exprs(**agg_exprs, first_date="min(day)", last_date="max(day)")
    )
    files_df = project(
        store.read(LOAD_LOG, [run_id]),
        "file_id",
        "status",
        file_name="substring_index(path, '/', -1)",
    )
    total_exprs = (f"coalesce({name}, 0) AS {name}" for name in agg_exprs)
    return files_df.join(totals_df, "file_id", "left").selectExpr(
        "file_name", "status", *total_exprs, "first_date", "last_date"
    )


def _select_control_columns(df: DataFrame, feed: Feed) -> DataFrame:
    def cast_optional_column(name: str, data_type: str) -> str:
        return f"CAST({name if name in feed.columns else 'NULL'} AS {data_type})"

    string_columns = [
        name for name, data_type in feed.columns.items() if data_type == "string"
    ]
    return project(
        df,
        "file_id",
        order_id=cast_optional_column("order_id", "string"),
        price=cast_optional_column("price", MONEY),
        day=cast_optional_column("transaction_date", "date"),
        nulls=" + ".join(f"int({name} IS NULL)" for name in feed.columns),
        bytes=" + ".join(
            f"coalesce(octet_length({name}), 0L)" for name in string_columns
        ),
    )


def _all_feeds(spark: SparkSession) -> DataFrame:
    return literal_frame(spark, [(name,) for name in FEEDS], {"feed": "string"})
