"""Upserts, insert-only loads and incremental summary refreshes that minimize data rewrites."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillhouse.operators.frames import in_list_sql, project
from tillhouse.session import configured
from tillhouse.storage.scratch import ScratchSpace
from tillhouse.storage.store import TableStore
from tillhouse.storage.table import AUDIT, Table

_MAX_PUSHDOWN_KEYS = 500
# Inserts and other changes are written to separate files. Spark adds a sort unless a task can open more than two writers.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def any_column_differs(columns: Sequence[str]) -> str:
    """Build an update condition that is true when any of the columns differs, using null-safe equality."""
    return f"NOT {_fields('new', columns)} <=> {_fields('old', columns)}"


def incoming_is_greater(columns: Sequence[str]) -> str:
    """Build an update condition that is true when the incoming row sorts after the existing row by the columns."""
    return f"{_fields('new', columns)} > {_fields('old', columns)}"


def upsert(
    store: TableStore,
    table: Table,
    source_df: DataFrame,
    key: str,
    update_if: str = "true",
    keep: Sequence[str] = (),
    delete_if: str = "false",
    increment: bool = False,
    built_from: Mapping[str, str] | None = None,
    resume_as: str | None = None,
) -> None:
    """Merge source rows into a partitioned table. ``key`` must be unique and non-null in the source.

    New keys are inserted. Matched rows are updated if ``update_if``, a SQL predicate over the
    aliases ``old`` and ``new``, is true. An update overwrites every column not in ``keep``, even
    with nulls. A source row that satisfies ``delete_if`` deletes its key instead. Only partitions
    with inserts, updates or deletes are rewritten, and a row may move between partitions.

    Set ``increment`` when the source is small relative to the table. It is then materialized first,
    so Spark knows its size and can find the matching target rows without shuffling the table.
    For very small batches the keys are also pushed down to the scan to skip files with no matches.

    ``resume_as`` is a merge ID that must change whenever the source rows or the conditions change.
    When set, the changes are staged in the store until they are applied, and an interrupted merge
    resumes from them unless the table has changed in the meantime.
    """
    source_df = project(
        store.definition(table).conform(source_df),
        "*",
        _deleted=f"({delete_if}) <=> true",
    )
    if not store.partitions(table):
        store.replace(table, source_df.filter("NOT _deleted"), built_from)
        return
    target_df = store.read(table)
    with ScratchSpace(store.spark) as scratch:

        def compute_changes() -> DataFrame:
            batch_df = scratch.save(source_df) if increment else source_df
            candidates_df = (
                _get_matching_rows(target_df, batch_df, key) if increment else target_df
            )
            return _detect_changes(
                candidates_df, batch_df, key, table.partition_by, update_if, keep
            )

        with configured(store.spark, _CONCURRENT_WRITER_CONF):
            changes_df = (
                _get_or_save_pending_changes(store, table, resume_as, compute_changes)
                if resume_as
                else scratch.save(compute_changes(), "_new")
            )
        partitions_df = changes_df.selectExpr(
            f"explode(array(_stored_in, if(_deleted, NULL, {table.partition_by})))"
        )
        if affected_partitions := {
            str(partition)
            for (partition,) in partitions_df.distinct().collect()
            if partition is not None
        }:
            affected_df = target_df.filter(
                in_list_sql(table.partition_by, affected_partitions)
            )
            unchanged_df = affected_df.join(
                _read_matched_changes(changes_df), key, "left_anti"
            )
            upserts_df = changes_df.filter("NOT _deleted").drop(
                "_deleted", "_stored_in", "_new"
            )
            store.replace_partitions(
                table,
                unchanged_df.unionByName(upserts_df),
                affected_partitions,
                built_from,
            )
        elif built_from:
            store.note_source(table, built_from)
    if resume_as:
        _drop_pending_changes(store, table)


def insert_new(
    store: TableStore,
    table: Table,
    source_df: DataFrame,
    keys: Iterable[str],
    among: str = "true",
) -> None:
    """Append source rows with new keys, without rewriting existing files. Keys must be unique in the source.

    Key comparison is null-safe. ``among`` is an optional filter to prune target rows that cannot match.
    """
    join_condition = expr(" AND ".join(f"new.{name} <=> old.{name}" for name in keys))
    store.append(
        table,
        source_df.alias("new").join(
            store.read(table).filter(among).alias("old"), join_condition, "left_anti"
        ),
    )


def refresh_summary(
    store: TableStore,
    source: Table,
    summary: Table,
    aggregate: Callable[[DataFrame], DataFrame],
    dependency_checksums: Mapping[str, str] | None = None,
    full_refresh: bool = False,
) -> set[str]:
    """Recompute the ``summary`` partitions whose matching ``source`` partitions changed, and return their values.

    Staleness is derived from the two tables' metadata, so the next refresh catches up after a
    missed or interrupted one. ``dependency_checksums`` maps each partition to a checksum of any
    other inputs the summary depends on.
    """
    checksums = dependency_checksums or {}
    previous_fingerprints = store.version(summary).built_from
    current_fingerprints = {
        partition: folder + checksums.get(partition, "")
        for partition, folder in store.version(source).folders.items()
    }
    stale_partitions = {
        partition
        for partition, fingerprint in current_fingerprints.items()
        if full_refresh or previous_fingerprints.get(partition) != fingerprint
    }
    stale_partitions |= store.partitions(summary) - current_fingerprints.keys()
    if stale_partitions or not store.exists(summary):
        store.replace_partitions(
            summary,
            aggregate(store.read(source, stale_partitions)),
            stale_partitions,
            built_from=current_fingerprints,
        )
    return stale_partitions


def _pending_changes_table(table: Table) -> Table:
    """Return the table that stages a resumable merge's changes until they are applied."""
    return Table(AUDIT, f"pending_{table.layer}_{table.name}", {})


def _get_or_save_pending_changes(
    store: TableStore,
    table: Table,
    resume_as: str,
    compute_changes: Callable[[], DataFrame],
) -> DataFrame:
    """Return the changes staged by a previous attempt of this merge, or compute and stage them now."""
    pending_table = _pending_changes_table(table)
    merge_metadata = {
        "merge": resume_as,
        "into_version": str(store.version(table).number),
    }
    if store.version(pending_table).built_from != merge_metadata:
        changes_df = compute_changes()
        store.replace_in_subfolders(
            pending_table.with_columns(dict(changes_df.dtypes), {}),
            changes_df,
            "_new",
            merge_metadata,
        )
    return store.read(pending_table)


def _drop_pending_changes(store: TableStore, table: Table) -> None:
    """Drop the staged changes once applied. Files written by a previous attempt are left to retention."""
    (folder,) = store.version(_pending_changes_table(table)).folders.values()
    store.drop(_pending_changes_table(table))
    store.remove_if_own(folder)


def _get_matching_rows(
    target_df: DataFrame, source_df: DataFrame, key: str
) -> DataFrame:
    """Return the target rows whose key appears in the materialized source batch."""
    keys = [value for (value,) in source_df.select(key).take(_MAX_PUSHDOWN_KEYS + 1)]
    can_push_down = len(keys) <= _MAX_PUSHDOWN_KEYS
    return (
        target_df.filter(col(key).isin(keys))
        if can_push_down
        else target_df.join(source_df, key, "left_semi")
    )


def _detect_changes(
    target_df: DataFrame,
    source_df: DataFrame,
    key: str,
    partition_by: str,
    update_if: str,
    keep: Sequence[str],
) -> DataFrame:
    """Return the inserts, updates and deletes, each with the partition of its matching target row, if any."""
    joined_df = source_df.alias("new").join(
        project(target_df, "*", _stored_in=partition_by).alias("old"), key, "left"
    )
    is_new = "_stored_in IS NULL"
    column_exprs = {
        name: f"if({is_new}, new.{name}, old.{name})" if name in keep else f"new.{name}"
        for name in target_df.columns
        if name != key
    }
    changes_df = joined_df.filter(
        f"if(_deleted, NOT {is_new}, {is_new} OR {update_if})"
    )
    return project(
        changes_df, key, "_deleted", "_stored_in", **column_exprs, _new=is_new
    )


def _read_matched_changes(changes_df: DataFrame) -> DataFrame:
    """Read the materialized changes that update or delete an existing row.

    They are read by path, because with a filter Spark would estimate their size as that of the full change set.
    """
    folders = {unquote(file).rpartition("/")[0] for file in changes_df.inputFiles()}
    matched_folders = [
        folder for folder in folders if not folder.endswith("/_new=true")
    ]
    return (
        changes_df.sparkSession.read.schema(changes_df.schema).parquet(*matched_folders)
        if matched_folders
        else changes_df.limit(0)
    )


def _fields(alias: str, columns: Sequence[str]) -> str:
    return f"struct({', '.join(f'{alias}.{name}' for name in columns)})"
