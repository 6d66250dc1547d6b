"""Helpers for building test input and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.operators.frames import literal_frame
from tillhouse.sources.feeds import STAGED_TABLES
from tillhouse.sources.landing import LANDED_COLUMNS, LANDED_TABLE
from tillhouse.sources.staging import Staging

SCHEMAS = STAGED_TABLES | {LANDED_TABLE: LANDED_COLUMNS}
DEFAULT_LOADED_AT = datetime(2023, 6, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
}
_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "HUGEINT": "bigint",
    "TIMESTAMP": "timestamp_ntz",
}


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts. Load order defaults to list order; other missing columns are null."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in SCHEMAS[table_name].items()}
    )
    return pa.Table.from_pylist(
        [
            {"unnamed_0": index, "loaded_at": DEFAULT_LOADED_AT, **row}
            for index, row in enumerate(rows)
        ],
        schema,
    )


def write_tables(folder, **tables):
    """Write all source tables to ``folder`` as Parquet; omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def read_rows(folder, table_name):
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


def make_staging(spark, **tables):
    return Staging.from_frames(
        spark,
        **{
            name: spark.createDataFrame(make_arrow_table(name, rows))
            for name, rows in tables.items()
        },
    )


def make_landed_files(spark, content_by_path, landed_at=DEFAULT_LOADED_AT):
    """Build a DataFrame of landed files from a mapping of path to bytes."""
    rows = [
        {"file_id": file_id, "path": path, "landed_at": landed_at, "content": content}
        for file_id, (path, content) in enumerate(content_by_path.items())
    ]
    return spark.createDataFrame(make_arrow_table(LANDED_TABLE, rows))


def evaluate(spark, expression, rows, **columns):
    """Evaluate a SQL expression on each row and return the values."""
    return [
        value
        for (value,) in literal_frame(spark, rows, columns)
        .selectExpr(expression)
        .collect()
    ]


def collect_tuples(df, *columns):
    """Collect the DataFrame's rows as tuples, in no particular order."""
    table = df.toArrow()
    return list(
        zip(
            *(table[name].to_pylist() for name in columns or table.column_names),
            strict=True,
        )
    )


def connect_duckdb(folder):
    connection = duckdb.connect()
    for name in STAGED_TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing doubles to nine significant digits."""
    actual_counts, expected_counts = (
        Counter(
            tuple(
                float(f"{value:.9g}") if isinstance(value, float) else value
                for value in row
            )
            for row in rows
        )
        for rows in (actual, expected)
    )
    unexpected = sorted(actual_counts - expected_counts, key=str)
    missing = sorted(expected_counts - actual_counts, key=str)
    assert (
        actual_counts == expected_counts
    ), f"surplus {unexpected[:3]}, missing {missing[:3]}"


def assert_matches_sql(df, query, folder, ignored_columns=()):
    """Assert that the DataFrame's schema and rows match the DuckDB query result, excluding ``ignored_columns``."""
    expected = connect_duckdb(folder).sql(query)
    assert [name for name in df.columns if name not in ignored_columns] == list(
        expected.columns
    )
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert [column for column in df.dtypes if column[0] not in ignored_columns] == list(
        zip(expected.columns, expected_types)
    )
    assert_same_rows(collect_tuples(df, *expected.columns), expected.fetchall())


@contextmanager
def counted_work(spark):
    """Yield a Counter, populated on exit with the number of records ``read`` and ``shuffled`` by the block's jobs."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        stage
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job_id).stageIds
    }:
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())


def get_final_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .rpartition("== Initial Plan ==")[0]
    )
