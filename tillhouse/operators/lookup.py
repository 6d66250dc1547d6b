"""Lookup joins that handle skew caused by hot keys and null keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.operators.frames import get_parallelism, project

# Unique even for exact duplicate rows. Evaluate it directly on a file scan: only there does a retried
# task read its rows in the same order and therefore assign them to the same shuffle partitions.
SCAN_POSITION = "monotonically_increasing_id()"


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    spread_by: str | None = None,
    hot: Sequence[int] = (),
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` with one or a few rows per key.

    No broadcast is forced. Spark broadcasts the lookup table if it is small enough, and otherwise
    shuffles both sides and splits the skewed partitions of ``df``. Splitting requires both sides
    to come directly from a shuffle, which is not the case for a table just grouped by the same
    keys. Adding a hash of the keys to the join forces a separate shuffle on that side.

    ``spread_by`` is a SQL expression that varies among rows with the same key. Null keys never
    match, so it is used to distribute their rows across partitions.

    Spark detects skew by compressed size, so it misses large numbers of near-identical rows. Keys
    listed in ``hot`` (see :func:`find_hot_keys`) are therefore salted: their rows are distributed
    across all tasks and their lookup rows are replicated. The salt is derived from ``spread_by``,
    or else from :data:`SCAN_POSITION`, in which case ``df`` must come directly from a scan.
    """
    left_key_sql = _partition_key_sql(join_keys, spread_by)
    right_key_sql = _partition_key_sql(join_keys)
    if hot:
        salt_count_sql = f"if({right_key_sql} IN ({', '.join(f'{key_hash}L' for key_hash in hot)}), {get_parallelism(df)}, 1)"
        left_key_sql = f"{left_key_sql} ^ pmod(xxhash64({spread_by or SCAN_POSITION}), {salt_count_sql})"
        lookup_df = project(
            lookup_df, "*", _salt=f"explode(sequence(0, {salt_count_sql} - 1))"
        )
        right_key_sql = f"{right_key_sql} ^ _salt"
    left_df = project(df, "*", _route=left_key_sql)
    right_df = project(lookup_df, "*", _route=right_key_sql)
    return left_df.join(right_df, ["_route", *join_keys], how).drop("_route", "_salt")


def find_hot_keys(
    df: DataFrame, *key_sets: Sequence[str], sketch_size: int = 200
) -> list[list[int]]:
    """Return candidate hot key hashes for each set of key columns.

    Includes every key found in more than ``1 / sketch_size`` of the rows. Uses a frequent-items
    sketch, which needs one scan and no shuffle and returns at most ``sketch_size`` hashes per set.
    """
    hashes_df = project(
        df,
        **{
            f"keys_{index}": _partition_key_sql(keys)
            for index, keys in enumerate(key_sets)
        },
    )
    return list(
        hashes_df.stat.freqItems(hashes_df.columns, support=1 / sketch_size).collect()[
            0
        ]
    )


def lookup_join_condition(
    left_key: str, right_key: str, spread_by: str | None = None
) -> str:
    """Return the join condition of :func:`lookup_join` for use in SQL."""
    return f"{left_key} = {right_key} AND {_partition_key_sql([left_key], spread_by)} = {_partition_key_sql([right_key])}"


def _partition_key_sql(keys: Sequence[str], spread_by: str | None = None) -> str:
    hash_sql = f"xxhash64({', '.join(keys)})"
    return (
        f"if({keys[0]} IS NULL, xxhash64({spread_by}), {hash_sql})"
        if spread_by
        else hash_sql
    )
