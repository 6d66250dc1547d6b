"""Generate surrogate keys without a single-partition window."""

from pyspark.sql import DataFrame

from tillhouse.operators.frames import with_sql_columns, aggregate_scalar, aliased_exprs
from tillhouse.storage.scratch import ScratchSpace


def get_max_key(df: DataFrame, key_column: str) -> int:
    """Return the maximum existing key, or 0 if there is none."""
    return aggregate_scalar(df, f"max({key_column})") or 0


def with_unique_keys(df: DataFrame, key_column: str, max_key: int) -> DataFrame:
    """Add ``key_column`` with unique values above ``max_key``. Needs no shuffle, but leaves gaps.

    Each task assigns keys from its own range. Write the result without another shuffle, so that
    a retried task only renumbers rows that have not been consumed downstream.
    """
    return with_sql_columns(df, **{key_column: unique_key_sql(max_key)})


def unique_key_sql(max_key: int) -> str:
    """Return the SQL key expression of :func:`with_unique_keys`, for when only some rows need a key."""
    return f"{max_key + 1}L + monotonically_increasing_id()"


def with_dense_keys(
    df: DataFrame, key_column: str, order_by: str, max_key: int, scratch: ScratchSpace
) -> DataFrame:
    """Add ``key_column`` with consecutive values starting at ``max_key + 1``, in ascending ``order_by`` order.

    Rows are range-partitioned, sorted and numbered within each partition. The result is materialized
    so that executor loss cannot change the numbering. Only one summary row per partition is
    collected, to compute the offset that makes its keys follow those of the preceding partitions.
    """
    position_exprs = {
        "_partition": "spark_partition_id()",
        "_position": "monotonically_increasing_id()",
    }
    numbered_df = scratch.save(with_sql_columns(df.orderBy(order_by), **position_exprs))
    partition_stats = (
        numbered_df.groupBy("_partition")
        .agg(*aliased_exprs(first="min(_position)", size="count(*)"))
        .collect()
    )

    offsets, next_key = {}, max_key + 1
    for partition_id, first_position, row_count in sorted(partition_stats):
        offsets[partition_id] = next_key - first_position
        next_key += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return with_sql_columns(
        numbered_df, **{key_column: f"_position + array({offsets_sql})[_partition]"}
    ).drop(*position_exprs)
