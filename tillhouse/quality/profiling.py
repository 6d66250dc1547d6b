"""Exact data profiles for arbitrary tables, and estimated statistics for the optimizer."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import literal_frame, aliased_exprs, project, union_all
from tillhouse.session import run_concurrently

_PROFILE_KEY_COLUMNS = {"table_name": "string", "column_name": "string"}


def add_quality_flags(counts_df: DataFrame) -> DataFrame:
    """Flag columns that contain nulls and columns where more than 10% of the values are duplicates."""
    return project(
        counts_df,
        "*",
        has_nulls="null_count > 0",
        many_repeats="10 * (row_count - distinct_values) > row_count",
    )


def profile_columns(spark: SparkSession, frames: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and exact distinct counts for every column. Null counts as one distinct value.

    Each table is scanned once, and values are partially aggregated before the shuffle.
    """
    column_metadata, unpivoted_dfs = [], []
    for table, df in frames.items():
        indexed_columns = list(enumerate(df.dtypes, start=len(column_metadata)))
        column_metadata += [
            (index, table, name, data_type)
            for index, (name, data_type) in indexed_columns
        ]
        stack_args = ", ".join(
            f"{index}, string(`{name}`)" for index, (name, _) in indexed_columns
        )
        unpivoted_dfs.append(
            df.selectExpr(
                f"stack({len(indexed_columns)}, {stack_args}) AS (place, value)"
            )
        )
    agg_exprs = aliased_exprs(
        row_count="sum(count)",
        null_count="sum(if(value IS NULL, count, 0))",
        distinct_values="count(*)",
    )
    counts_df = (
        union_all(unpivoted_dfs)
        .groupBy("place", "value")
        .count()
        .groupBy("place")
        .agg(*agg_exprs)
    )
    metadata_df = literal_frame(
        spark,
        column_metadata,
        {"place": "int", **_PROFILE_KEY_COLUMNS, "data_type": "string"},
    )
    return add_quality_flags(
        metadata_df.join(counts_df, "place", "left").drop("place").fillna(0)
    )


def profile_duplicates(
    spark: SparkSession, frames: Mapping[str, DataFrame]
) -> DataFrame:
    """Count exact duplicates and rows that differ only in ``loaded_at`` for each staged table."""

    def pack_row_values(table: str) -> DataFrame:
        values_sql = ", ".join(
            f"string(`{name}`)" for name in frames[table].columns if name != "loaded_at"
        )
        return project(
            frames[table],
            "loaded_at",
            table_name=f"'{table}'",
            values=f"array({values_sql})",
        )

    per_load_df = (
        union_all(map(pack_row_values, frames))
        .groupBy("table_name", "values", "loaded_at")
        .count()
    )
    distinct_df = per_load_df.groupBy("table_name", "values").agg(
        *aliased_exprs(copies="sum(count)", loads="count(*)")
    )
    totals_df = distinct_df.groupBy("table_name").agg(
        *aliased_exprs(
            row_count="sum(copies)",
            duplicate_rows="sum(copies - loads)",
            reloaded_rows="sum(loads - 1)",
        )
    )
    column_counts = [(table, len(df.columns)) for table, df in frames.items()]
    tables_df = literal_frame(
        spark, column_counts, {"table_name": "string", "column_count": "int"}
    )
    profiles_df = tables_df.join(totals_df, "table_name", "left").fillna(0)
    return profiles_df.selectExpr(
        "table_name", "row_count", "column_count", "duplicate_rows", "reloaded_rows"
    )


def refresh_statistics(spark: SparkSession, catalog_tables: Sequence[str]) -> DataFrame:
    """Recompute and return the catalog's column statistics for the given tables."""
    table_stats = run_concurrently(
        spark, [partial(_analyze_table, spark, table) for table in catalog_tables]
    )
    schema = {
        **_PROFILE_KEY_COLUMNS,
        "row_count": "bigint",
        "null_count": "bigint",
        "approx_distinct": "bigint",
    }
    return literal_frame(spark, [row for rows in table_stats for row in rows], schema)


def _analyze_table(spark: SparkSession, table: str) -> list[tuple]:
    def describe_extended(column: str = "") -> dict[str, str]:
        return {
            row[0]: row[1]
            for row in spark.sql(f"DESCRIBE EXTENDED {table} {column}").collect()
        }

    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR ALL COLUMNS")
    # The catalog formats this field as "<size> bytes, <count> rows".
    row_count = int(describe_extended()["Statistics"].split()[-2])
    column_stats = {
        name: describe_extended(f"`{name}`") for name in spark.table(table).columns
    }
    return [
        (
            table.rpartition(".")[2],
            name,
            row_count,
            int(stats["num_nulls"]),
            int(stats["distinct_count"]),
        )
        for name, stats in column_stats.items()
    ]
