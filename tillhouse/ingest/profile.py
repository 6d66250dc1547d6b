"""Profile landed files from known or unknown feeds without enforcing a schema."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.functions.dates import ISO_DATE
from tillhouse.ingest.load import file_outcomes
from tillhouse.operators.frames import aliased_exprs, project
from tillhouse.quality.profiling import add_quality_flags
from tillhouse.session import run_concurrently
from tillhouse.sources.cells import (
    INTEGER,
    NUMBER_PATTERN,
    ROW_INDEX_COLUMN,
    TIMESTAMP,
    cell_value_sql,
)
from tillhouse.sources.decode import decode
from tillhouse.sources.landing import LandingFolder, with_path_metadata
from tillhouse.storage.scratch import ScratchSpace
from tillhouse.storage.store import TableStore
from tillhouse.storage.table import AUDIT, Table

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5

FILE_PROFILES = Table(
    AUDIT,
    "file_profiles",
    {
        "file_id": "bigint",
        "column_name": "string",
        "data_type": "string",
        "row_count": "bigint",
        "column_count": "bigint",
        "duplicate_rows": "bigint",
        "null_count": "bigint",
        "has_nulls": "boolean",
        "many_repeats": "boolean",
    },
)
FILE_PREVIEWS = Table(
    AUDIT,
    "file_previews",
    {"file_id": "bigint", "place": "int", "cells": "map<string,string>"},
)
UNPROFILED_FILES = Table(
    AUDIT,
    "unprofiled_files",
    {"file_id": "bigint", "path": "string", "status": "string", "reason": "string"},
)

# A column's inferred type is the first one whose pattern matches all its non-null values.
_TYPE_PATTERNS = {
    "integer": INTEGER,
    "number": NUMBER_PATTERN,
    "date": ISO_DATE,
    "timestamp": TIMESTAMP + r"(?:\.[0-9]+)?",
}


def profile_files(files: DataFrame | LandingFolder, store: TableStore) -> None:
    """Write a column profile and row preview for each readable file, and record why the others were not profiled."""
    files = with_path_metadata(
        files.packed() if isinstance(files, LandingFolder) else files
    )
    columns_expr = f"array_except(names, array('{ROW_INDEX_COLUMN}'))"
    fields_expr = f"transform({columns_expr}, name -> named_struct('name', name, 'value', {cell_value_sql('name')}))"
    with ScratchSpace(store.spark) as scratch:
        decoded_df = scratch.save(
            project(
                decode(files),
                "file_id",
                "repaired",
                "error",
                "row_no",
                fields=fields_expr,
            )
        )
        rows_df = decoded_df.filter("row_no IS NOT NULL")
        outputs = [
            (FILE_PROFILES, _profile_columns(rows_df)),
            (FILE_PREVIEWS, _build_previews(rows_df)),
            (
                UNPROFILED_FILES,
                file_outcomes(files, decoded_df).filter("status <> 'loaded'"),
            ),
        ]
        run_concurrently(
            store.spark, [partial(store.replace, table, df) for table, df in outputs]
        )
    if unprofiled_count := store.read(UNPROFILED_FILES).count():
        log.warning(
            "%d files are unreadable or unsupported; %s lists them",
            unprofiled_count,
            UNPROFILED_FILES.name,
        )


def _profile_columns(df: DataFrame) -> DataFrame:
    non_null_fields = "sort_array(filter(fields, field -> field.value IS NOT NULL))"
    row_counts_df = (
        project(df, "file_id", filled=non_null_fields)
        .groupBy("file_id", "filled")
        .count()
    )
    file_stats_df = row_counts_df.groupBy("file_id").agg(
        *aliased_exprs(row_count="sum(count)", duplicate_rows="sum(count - 1)")
    )

    value_counts_df = (
        df.selectExpr("file_id", "inline_outer(fields)")
        .groupBy("file_id", "name", "value")
        .count()
    )
    type_checks = {
        f"all_{data_type}": rf"bool_and(value RLIKE r'\A{pattern}\z')"
        for data_type, pattern in _TYPE_PATTERNS.items()
    }
    column_stats_df = (
        value_counts_df.filter("name IS NOT NULL")
        .groupBy("file_id", "name")
        .agg(
            *aliased_exprs(
                filled_cells="sum(if(value IS NULL, 0, count))",
                texts="count(value)",
                **type_checks,
            )
        )
    )
    when_clauses = " ".join(
        f"WHEN all_{data_type} THEN '{data_type}'" for data_type in _TYPE_PATTERNS
    )
    profile_df = project(
        column_stats_df.join(file_stats_df, "file_id"),
        "*",
        column_name="name",
        data_type=f"CASE WHEN texts = 0 THEN 'empty' {when_clauses} ELSE 'text' END",
        column_count="count(*) OVER (PARTITION BY file_id)",
        null_count="row_count - filled_cells",
        distinct_values="texts + int(filled_cells < row_count)",
    )
    return add_quality_flags(profile_df)


def _build_previews(df: DataFrame) -> DataFrame:
    """Return the first rows of each file. Card numbers are masked because access to previews is unrestricted."""
    numbered_df = project(
        df, "*", place="row_number() OVER (PARTITION BY file_id ORDER BY row_no)"
    )
    masked_value = "if(name LIKE '%card_number', mask(value), value)"
    masked_cells = (
        f"transform_values(map_from_entries(fields), (name, value) -> {masked_value})"
    )
    return project(
        numbered_df.filter(f"place <= {PREVIEW_ROWS}"),
        "file_id",
        "place",
        cells=masked_cells,
    )
