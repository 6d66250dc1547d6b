"""Slowly changing dimension (SCD) operators: Type 1 overwrites in place, Type 2 keeps every version.

A version is valid from its ``effective_date`` (inclusive) to its ``end_date`` (exclusive).
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.dates import date_literal, timestamp_literal
from tillhouse.operators.frames import with_sql_columns, project

OPEN_END_DATE = "DATE '9999-12-31'"


def update_where(
    df: DataFrame, condition: str, assignments: Mapping[str, str]
) -> DataFrame:
    """Apply the equivalent of SQL's ``UPDATE ... SET assignments WHERE condition``."""
    return with_sql_columns(
        df,
        **{
            name: f"if({condition}, {value}, {name})"
            for name, value in assignments.items()
        },
    )


def merge_scd_type1(
    target_df: DataFrame,
    source_df: DataFrame,
    natural_key: str,
    attributes: Sequence[str],
    run_at: datetime,
    insert_defaults: Mapping[str, str],
) -> DataFrame:
    """Apply an SCD Type 1 merge in a single join and return all target rows, including updates and inserts.

    The current row for each source key is overwritten with the source values, including nulls. Keys
    with no current row are inserted, with ``insert_defaults`` supplying SQL for the remaining columns.
    """
    assignments = {name: f"_source.{name}" for name in attributes} | {
        "updated_at": timestamp_literal(run_at)
    }
    updates_df = project(
        source_df, _member=natural_key, _source=_attributes_struct(attributes)
    )
    joined_df = target_df.join(
        updates_df, expr(f"{natural_key} = _member AND is_current"), "full"
    )
    initialized_df = update_where(
        joined_df,
        f"_source IS NOT NULL AND {natural_key} IS NULL",
        {**insert_defaults, natural_key: "_member"},
    )
    return update_where(initialized_df, "_source IS NOT NULL", assignments).drop(
        "_member", "_source"
    )


def merge_scd_type2(
    target_df: DataFrame,
    source_df: DataFrame,
    natural_key: str,
    attributes: Sequence[str],
    run_at: datetime,
) -> tuple[DataFrame, DataFrame]:
    """Apply an SCD Type 2 merge. Return the target rows with changed versions expired, and the versions to insert."""
    attributes_sql = _attributes_struct(attributes)
    assignments = {
        "end_date": date_literal(run_at),
        "is_current": "false",
        "updated_at": timestamp_literal(run_at),
    }
    joined_df = target_df.join(
        project(source_df, natural_key, _source=attributes_sql), natural_key, "left"
    )
    updated_df = update_where(
        joined_df,
        f"is_current AND _source IS NOT NULL AND NOT _source <=> {attributes_sql}",
        assignments,
    )
    current_df = project(
        target_df.filter("is_current"), natural_key, _current=attributes_sql
    )
    inserts_df = source_df.join(current_df, natural_key, "left").filter(
        f"NOT _current <=> {attributes_sql}"
    )
    return updated_df.drop("_source"), inserts_df.drop("_current")


def build_version_history(
    daily_snapshots_df: DataFrame, natural_key: str, attributes: Sequence[str]
) -> DataFrame:
    """Build contiguous, numbered versions from one row per natural key and ``effective_date``.

    Each window partition has at most one row per day, regardless of how many rows the key had in staging.
    """
    window_sql = f"OVER (PARTITION BY {natural_key} ORDER BY effective_date)"
    attributes_sql = _attributes_struct(attributes)
    changes_df = project(
        daily_snapshots_df,
        "*",
        _same=f"lag({attributes_sql}) {window_sql} <=> {attributes_sql}",
    ).filter("NOT _same")
    versions_df = project(
        changes_df,
        "*",
        version=f"row_number() {window_sql}",
        _next=f"lead(effective_date) {window_sql}",
    )
    return project(
        versions_df,
        natural_key,
        "version",
        *attributes,
        "effective_date",
        end_date=f"coalesce(_next, {OPEN_END_DATE})",
        is_current="_next IS NULL",
    )


def _attributes_struct(attributes: Sequence[str]) -> str:
    return f"struct({', '.join(attributes)})"
