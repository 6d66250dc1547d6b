"""Read deliveries that are not yet in the load log. The reader is chosen by source type, never by size."""

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr

from tillhouse.operators.frames import (
    literal_frame,
    with_sql_columns,
    empty_frame,
    aliased_exprs,
    project,
    union_all,
)
from tillhouse.sources import csv_scan, parquet_scan
from tillhouse.sources.cells import cell_value_sql, cast_cell
from tillhouse.sources.csv_files import EMPTY
from tillhouse.sources.decode import decode
from tillhouse.sources.landing import SCANNED_FILE_ID, escape_glob_paths
from tillhouse.sources.scans import (
    ListedFile,
    group_by_key,
    assert_file_unchanged_expr,
    create_scan_session,
    get_feed_columns,
)
from tillhouse.storage.scratch import ScratchSpace

_SCANNERS = {
    "csv": (csv_scan.CsvFile, csv_scan),
    "parquet": (parquet_scan.ParquetFile, parquet_scan),
}
_LISTING_SCHEMA = {
    "file_id": "bigint",
    "path": "string",
    "landed_at": "timestamp_ntz",
    "feed": "string",
    "format": "string",
}
_SCAN_RESULT_SCHEMA = {
    "file_id": "bigint",
    "digest": "string",
    "is_repeat": "boolean",
    "error": "string",
    "repaired": "boolean",
}


class ReadResult(NamedTuple):
    """Typed rows per feed, plus a callback that returns per-file results once the rows are staged.

    ``results`` takes a function that maps a feed name to the rows the run staged for it.
    """

    rows: Mapping[str, DataFrame]
    results: Callable[[Callable[[str], DataFrame]], DataFrame]


def read_packed(
    files_df: DataFrame,
    load_log_df: DataFrame,
    scratch: ScratchSpace,
    feeds: Collection[str],
    formats: Collection[str],
) -> ReadResult:
    """Decode files from their ``content`` column, scanning it only once."""
    seen_df = project(
        load_log_df, seen_path="path", seen_at="landed_at", seen_digest="digest"
    )
    is_same_delivery = expr(
        "path = seen_path AND landed_at = seen_at AND digest = coalesce(seen_digest, digest)"
    )
    loaded_df = project(
        load_log_df.filter("status = 'loaded'"), "path", "digest", is_repeat="true"
    ).distinct()
    new_files_df = with_sql_columns(files_df, digest="sha2(content, 256)").join(
        seen_df, is_same_delivery, "left_anti"
    )
    joined_df = new_files_df.join(loaded_df, ["path", "digest"], "left")
    flagged_df = with_sql_columns(
        joined_df, is_repeat="is_repeat IS TRUE", content="if(is_repeat, X'', content)"
    )
    decoded_df = decode(flagged_df, formats, carry=["digest", "is_repeat"])
    materialized_df = scratch.save(
        _select_declared_cells(decoded_df, feeds), partition_by="feed"
    )
    return ReadResult(
        {feed: _cast_feed_rows(materialized_df, feed) for feed in feeds},
        lambda _: summarize_decoded_files(materialized_df, "digest"),
    )


def read_folder(
    listing_df: DataFrame, load_log_df: DataFrame, scratch: ScratchSpace
) -> ReadResult:
    """Read the listed files. Files already logged with the same path, landing time and size are not reopened.

    Spark's readers take lists of paths, so the metadata of new files is collected to the driver.
    Their rows are not collected.
    """
    loaded_digests_df = (
        load_log_df.filter("status = 'loaded'")
        .groupBy("path", "size")
        .agg(*aliased_exprs(digests="collect_set(digest)"))
    )
    new_files_df = listing_df.join(
        load_log_df, ["path", "landed_at", "size"], "left_anti"
    )
    new_files = new_files_df.join(loaded_digests_df, ["path", "size"], "left").collect()
    scan_result = _read_splittable_files(
        listing_df.sparkSession,
        [file for file in new_files if file.format in _SCANNERS or not file.size],
    )
    whole_file_result = _read_whole_files(
        [file for file in new_files if file.format not in _SCANNERS and file.size],
        load_log_df,
        scratch,
    )
    # A union runs in the session of its first DataFrame, which must be the scan session.
    feed_groups = group_by_key(
        [*scan_result.rows.items(), *whole_file_result.rows.items()],
        lambda item: item[0],
    )
    rows_by_feed = {
        group[0][0]: union_all(df for _, df in group) for group in feed_groups
    }
    return ReadResult(
        rows_by_feed,
        lambda read_staged: scan_result.results(read_staged).unionByName(
            whole_file_result.results(read_staged)
        ),
    )


def summarize_decoded_files(decoded_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per decoded file with its ``data_rows`` count. The other columns are constant within a file."""
    grouped = decoded_df.groupBy(
        "file_id", "is_repeat", "error", "repaired", *extra_columns
    )
    return grouped.agg(*aliased_exprs(data_rows="count(row_no)"))


def _read_splittable_files(
    spark: SparkSession, listed_files: Sequence[Row]
) -> ReadResult:
    """Inspect the files, then scan those that are not corrupt, empty or already loaded with the same digest."""
    scan_session = create_scan_session(spark, sum(file.size for file in listed_files))
    loaded_digests = {
        (file.file_id, digest) for file in listed_files for digest in file.digests or ()
    }
    landing_times_df = _listing_to_df(scan_session, listed_files).select(
        "file_id", "landed_at"
    )
    inspected_files = [
        ListedFile(file.file_id, file.location, file.feed, 0, error=EMPTY)
        for file in listed_files
        if not file.size
    ]
    scans_by_feed = defaultdict(list)
    for format_files in group_by_key(
        (file for file in listed_files if file.size), lambda file: file.format
    ):
        file_type, scanner = _SCANNERS[format_files[0].format]
        files = [
            file_type(file.file_id, file.location, file.feed, file.size)
            for file in format_files
        ]
        scanner.survey(scan_session, files)
        inspected_files += files
        files_to_scan = [
            file
            for file in files
            if not file.error and (file.file_id, file.digest) not in loaded_digests
        ]
        for feed_files in group_by_key(files_to_scan, lambda file: file.feed):
            scans_by_feed[feed_files[0].feed].append(
                scanner.rows(scan_session, feed_files)
            )

    def build_file_results(read_staged: Callable[[str], DataFrame]) -> DataFrame:
        result_rows = [
            (
                f.file_id,
                f.digest,
                (f.file_id, f.digest) in loaded_digests,
                f.error,
                f.repaired,
            )
            for f in inspected_files
        ]
        results_df = literal_frame(spark, result_rows, _SCAN_RESULT_SCHEMA)
        file_ids_df = union_all(
            df.select("file_id")
            for df in (results_df, *map(read_staged, scans_by_feed))
        )
        return results_df.join(
            file_ids_df.groupBy("file_id").agg(
                *aliased_exprs(data_rows="count(*) - 1")
            ),
            "file_id",
        )

    rows_by_feed = {
        feed: union_all(dfs).join(landing_times_df, "file_id", "left")
        for feed, dfs in scans_by_feed.items()
    }
    return ReadResult(
        {
            feed: with_sql_columns(
                df, loaded_at=assert_file_unchanged_expr("landed_at")
            )
            for feed, df in rows_by_feed.items()
        },
        build_file_results,
    )


def _listing_to_df(spark: SparkSession, listed_files: Sequence[Row]) -> DataFrame:
    return literal_frame(
        spark,
        [[file[name] for name in _LISTING_SCHEMA] for file in listed_files],
        _LISTING_SCHEMA,
    )


def _read_whole_files(
    files: Sequence[Row], load_log_df: DataFrame, scratch: ScratchSpace
) -> ReadResult:
    """Read files in non-splittable formats as binary and decode them with :func:`read_packed`."""
    spark = load_log_df.sparkSession
    if not files:
        return ReadResult(
            {},
            lambda _: empty_frame(spark, _SCAN_RESULT_SCHEMA | {"data_rows": "bigint"}),
        )
    binary_df = spark.read.format("binaryFile").load(
        escape_glob_paths(file.location for file in files)
    )
    packed_df = project(binary_df, "content", file_id=SCANNED_FILE_ID).join(
        _listing_to_df(spark, files), "file_id"
    )
    return read_packed(
        packed_df,
        load_log_df,
        scratch,
        {file.feed for file in files},
        {file.format for file in files},
    )


def _select_declared_cells(decoded_df: DataFrame, feeds: Collection[str]) -> DataFrame:
    """Select the cells declared in each feed's schema, in schema order. Undeclared cells are never persisted."""
    when_clauses = " ".join(
        f"WHEN '{feed}' THEN array({', '.join(map(repr, get_feed_columns(feed)))})"
        for feed in feeds
    )
    cells_expr = (
        f"transform(CASE feed {when_clauses} END, name -> {cell_value_sql('name')})"
    )
    return project(decoded_df, "* EXCEPT (names, cells)", cells=cells_expr)


def _cast_feed_rows(decoded_df: DataFrame, feed: str) -> DataFrame:
    cast_exprs = {
        name: cast_cell(f"cells[{index}]", data_type)
        for index, (name, data_type) in enumerate(get_feed_columns(feed).items())
    }
    feed_df = decoded_df.filter(f"feed = '{feed}' AND row_no IS NOT NULL")
    return project(feed_df, "file_id", "row_no", loaded_at="landed_at", **cast_exprs)
