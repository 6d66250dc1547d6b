"""Deduplicate to one row per key.

Uses an aggregate instead of a window: partial aggregation runs before the shuffle, so even
a key with billions of rows shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.operators.frames import aliased_exprs

# Sort columns, most significant first. Only rows from landed files have a file_id and row_no. For
# other rows both are null, so they sort first among rows with the same loaded_at.
ARRIVAL_ORDER = ("loaded_at", "file_id", "row_no", "unnamed_0")


def get_arrival_columns(df: DataFrame) -> list[str]:
    """Return the columns that sort a staging table by arrival order."""
    available_columns = df.columns
    return [name for name in ARRIVAL_ORDER if name in available_columns]


def arrival_ordered_struct(df: DataFrame, columns: Sequence[str]) -> str:
    """Return SQL for a struct of ``columns`` that sorts by arrival order."""
    return _ordered_struct(get_arrival_columns(df), columns)


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the latest row per key by arrival order, preserving nulls."""
    return _select_row_per_key(
        df, keys, columns, f"max({arrival_ordered_struct(df, columns)})"
    )


def get_earliest_rows(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the earliest row per key by arrival order, preserving nulls."""
    return first_rows(df, keys, get_arrival_columns(df), columns)


def first_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the first row per key in ascending ``order_by`` order."""
    return _select_row_per_key(
        df, keys, columns, f"min({_ordered_struct(order_by, columns)})"
    )


def _ordered_struct(order_by: Sequence[str], columns: Sequence[str]) -> str:
    return f"struct({', '.join(dict.fromkeys([*order_by, *columns]))})"


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], aggregate_sql: str
) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(*aliased_exprs(winner=aggregate_sql))
        .selectExpr(*keys, *(f"winner.{name}" for name in columns))
    )
