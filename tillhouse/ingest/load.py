"""Load landed files into one staging table per feed, processing each delivery exactly once.

Each run writes one partition of each table. The load log partition is written last and acts as
the commit marker: staged rows from runs that are missing from the log are discarded.
"""

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.ingest.reading import summarize_decoded_files, read_folder, read_packed
from tillhouse.operators.frames import with_sql_columns, in_list_sql, union_all
from tillhouse.session import run_concurrently
from tillhouse.sources.decode import FORMATS
from tillhouse.sources.erased import exclude_erased
from tillhouse.sources.feeds import FEEDS, LOAD_COLUMNS, Feed
from tillhouse.sources.landing import LandingFolder, with_path_metadata
from tillhouse.sources.staging import LoadManifest, Staging
from tillhouse.storage.scratch import ScratchSpace
from tillhouse.storage.store import TableStore, validate_label
from tillhouse.storage.table import AUDIT, STAGING, Table

log = logging.getLogger(__name__)

_LINEAGE_COLUMNS = LOAD_COLUMNS | {
    "file_id": "bigint",
    "row_no": "bigint",
    "run_id": "string",
}
FEED_TABLES = {
    name: Table(STAGING, name, {**feed.columns, **_LINEAGE_COLUMNS}, "run_id")
    for name, feed in FEEDS.items()
}

_FILE_COLUMNS = {
    "file_id": "bigint",
    "path": "string",
    "landed_at": "timestamp_ntz",
    "drop_name": "string",
}
_OUTCOME_COLUMNS = {
    "feed": "string",
    "format": "string",
    "status": "string",
    "rows_loaded": "bigint",
}
LOAD_LOG = Table(
    AUDIT,
    "load_log",
    _FILE_COLUMNS
    | _OUTCOME_COLUMNS
    | {"repaired": "boolean", "reason": "string", "size": "bigint", "digest": "string"}
    | {"logged_at": "timestamp_ntz", "run_id": "string"},
    partition_by="run_id",
    defaults=dict.fromkeys(["size", "digest", "logged_at"], "NULL"),
)
DISCARDED_LOADS = Table(
    AUDIT,
    "discarded_loads",
    _FILE_COLUMNS | _OUTCOME_COLUMNS | {"run_failure": "string", "run_id": "string"},
    "run_id",
)


def ingest_files(
    files: DataFrame | LandingFolder,
    store: TableStore,
    run_id: str,
    feeds: Collection[str] = (),
    formats: Collection[str] = (),
) -> None:
    """Stage all deliveries not processed by an earlier run and record each one in the load log.

    New content at a known path is appended; content already loaded from that path is logged as a
    ``repeat``. Files with an unknown feed or format are skipped without being opened. An unreadable
    file adds no rows and does not block other files. Rerunning a committed ``run_id`` is a no-op.
    If ``feeds`` or ``formats`` is given, only matching files are processed and logged.
    """
    if validate_label(run_id) in store.partitions(LOAD_LOG):
        return
    _discard_unlogged_rows(store)
    is_folder = isinstance(files, LandingFolder)
    load_log_df = store.read(LOAD_LOG)
    landed_df = with_path_metadata(files.listing() if is_folder else files)
    for column, allowed_values in (("feed", feeds), ("format", formats)):
        if allowed_values:
            landed_df = landed_df.filter(in_list_sql(column, allowed_values))
    is_supported = (
        f"({in_list_sql('feed', FEEDS)} AND {in_list_sql('format', FORMATS)}) IS TRUE"
    )
    with ScratchSpace(store.spark) as scratch:
        if is_folder:
            read_result = read_folder(
                landed_df.filter(is_supported), load_log_df, scratch
            )
        else:
            read_result = read_packed(
                landed_df.filter(is_supported),
                load_log_df,
                scratch,
                feeds or FEEDS,
                formats or FORMATS,
            )
        staging_tasks = [
            partial(stage_rows, df, FEEDS[name], store, run_id)
            for name, df in read_result.rows.items()
        ]
        run_concurrently(store.spark, staging_tasks)
        skipped_df = landed_df.filter(f"NOT {is_supported}").join(
            load_log_df, ["path", "landed_at"], "left_anti"
        )
        processed_df = landed_df.join(
            read_result.results(lambda name: store.read(FEED_TABLES[name], [run_id])),
            "file_id",
        )
        store.append(
            LOAD_LOG,
            with_sql_columns(
                _judged(union_all([processed_df, skipped_df])),
                logged_at="localtimestamp()",
            ),
            run_id,
        )
    if (
        failed_count := store.read(LOAD_LOG, [run_id])
        .filter("status = 'failed'")
        .count()
    ):
        log.warning(
            "Run %s could not read %d files; %s has the reasons",
            run_id,
            failed_count,
            LOAD_LOG.name,
        )


def stage_rows(rows: DataFrame, feed: Feed, store: TableStore, run_id: str) -> None:
    """Append a run's rows to the feed's staging table, excluding erased customers."""
    store.append(
        FEED_TABLES[feed.name],
        exclude_erased(rows, store) if feed.source else rows,
        run_id,
    )


def file_outcomes(files_df: DataFrame, decoded_df: DataFrame) -> DataFrame:
    """Return each file's metadata with its status: ``loaded``, ``failed``, or ``skipped`` if it was not decoded."""
    return _judged(
        files_df.join(
            summarize_decoded_files(with_sql_columns(decoded_df, is_repeat="false")),
            "file_id",
            "left",
        )
    )


def discard_run(store: TableStore, run_id: str, failure_reason: str) -> None:
    """Roll back a failed run from staging and the load log so that its files can be reloaded.

    Its log entries are archived in ``discarded_loads``. The operation is idempotent, tolerates
    missing tables and does not affect other runs. Retention deletes the data files later.
    """
    if run_id in store.partitions(LOAD_LOG):
        entries_df = store.read(LOAD_LOG, [run_id]).withColumn(
            "run_failure", lit(failure_reason)
        )
        store.replace_partitions(DISCARDED_LOADS, entries_df, [run_id])
        store.drop_partitions(LOAD_LOG, [run_id])
        log.warning("Discarded the staged rows of run %s: %s", run_id, failure_reason)
    for table in FEED_TABLES.values():
        store.drop_partitions(table, [run_id])


def read_ingested(store: TableStore, run_ids: Collection[str]) -> Staging:
    """Return the rows staged by the given runs."""

    def read_feed(feed: Feed) -> DataFrame:
        df = store.read(FEED_TABLES[feed.name], run_ids).drop("run_id")
        source_column = {"source": f"'{feed.source}'"} if feed.source else {}
        return with_sql_columns(
            df, unnamed_0="coalesce(unnamed_0, row_no)", **source_column
        )

    def read_table(name: str) -> DataFrame:
        return union_all(
            read_feed(feed) for feed in FEEDS.values() if feed.staged_table == name
        )

    return Staging(store.spark, read_table)


def with_ingested(staging: Staging, store: TableStore) -> Staging:
    """Union the staging tables with all rows ingested into the store."""
    ingested = read_ingested(store, store.partitions(LOAD_LOG))
    return Staging(store.spark, lambda name: union_all([staging[name], ingested[name]]))


def get_loads(history: Staging, store: TableStore) -> LoadManifest:
    """Return the manifest of :func:`with_ingested` inputs. Runs are keyed by log folder, since a discarded run id can be reused."""
    run_ids_by_folder = {
        folder: run_id for run_id, folder in store.version(LOAD_LOG).folders.items()
    }
    return LoadManifest(
        history.fingerprint(),
        frozenset(run_ids_by_folder),
        lambda folders: read_ingested(
            store, {run_ids_by_folder[folder] for folder in folders}
        ),
    )


def _judged(files_df: DataFrame) -> DataFrame:
    status_expr = """CASE
        WHEN data_rows IS NULL THEN 'skipped'
        WHEN is_repeat THEN 'repeat'
        WHEN error IS NULL THEN 'loaded'
        ELSE 'failed'
    END"""
    return with_sql_columns(
        files_df.drop("content"),
        status=status_expr,
        rows_loaded="coalesce(data_rows, 0)",
        repaired="repaired IS TRUE",
        reason="CASE WHEN data_rows IS NULL THEN 'not an accepted feed and format' WHEN NOT is_repeat THEN error END",
    )


def _discard_unlogged_rows(store: TableStore) -> None:
    committed_runs = store.partitions(LOAD_LOG)
    for table in FEED_TABLES.values():
        if uncommitted_runs := store.partitions(table) - committed_runs:
            store.drop_partitions(table, uncommitted_runs)
