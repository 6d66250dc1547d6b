"""Helpers to create, project, union and repartition DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit

_BYTES_PER_SCAN_TASK = 128 << 20


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to data types."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def in_list_sql(column: str, values: Iterable[str]) -> str:
    """Build a SQL ``IN`` predicate for simple string values, such as feed or partition names."""
    literals = ", ".join(map(repr, sorted(values)))
    return f"{column} IN ({literals})" if literals else "false"


def aliased_exprs(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for use in ``agg``."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]


def project(rows: DataFrame, /, *columns: str, **expressions: str) -> DataFrame:
    """Select columns, followed by aliased SQL expressions."""
    return rows.selectExpr(
        *columns,
        *(f"{expression} AS {name}" for name, expression in expressions.items()),
    )


def with_sql_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns using SQL expressions over the existing columns."""
    return rows.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def aggregate_scalar(rows: DataFrame, agg_expr: str) -> Any:
    """Run one SQL aggregate over all rows and return its value."""
    return rows.selectExpr(agg_expr).collect()[0][0]


def empty_frame(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are pruned from the plan."""
    null_exprs = ", ".join(
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in columns.items()
    )
    return spark.sql(f"SELECT {null_exprs} WHERE false")


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], columns: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame from a literal in the plan; unlike ``createDataFrame``, it needs no Python worker."""
    records_json = json.dumps(
        [dict(zip(columns, row, strict=True)) for row in rows], default=str
    )
    literal = from_json(lit(records_json), f"array<struct<{to_ddl(columns)}>>")
    return spark.range(1, numPartitions=1).select(inline(literal))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def repartition_for_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores before a step that is expensive relative to its input size.

    The explicit partition count stops adaptive query execution (AQE) from coalescing small partitions.
    """
    return rows.repartition(get_parallelism(rows), *keys)


def repartition_if_small(rows: DataFrame, *keys: str) -> DataFrame:
    """Like :func:`repartition_for_parallelism`, but skip the shuffle if the first scan is large enough to use all cores."""
    estimated_bytes = (
        rows._jdf.queryExecution()
        .optimizedPlan()
        .collectLeaves()
        .head()
        .stats()
        .sizeInBytes()
    )
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        repartition_for_parallelism(rows, *keys)
        if estimated_bytes < cores * _BYTES_PER_SCAN_TASK
        else rows
    )


def get_parallelism(rows: DataFrame) -> int:
    """Return the target task count: the greater of the default parallelism and the shuffle partition count."""
    spark = rows.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
    )
