"""Small synthetic corpora for the tests."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import assert_same_rows, collect_tuples

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "size",
    "score",
    "ids",
    "spans",
    "shortened",
    "count",
    "root",
    "a.b",
)


def random_words(seed, length, letters="etaoinshrdlucm"):
    """Generate a list of random words."""
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(length)]


def random_text(seed, length, **options):
    return " ".join(random_words(seed, length, **options))


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def alphanumeric_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def table(rows, id_column="doc_id", **extra_columns):
    """Build an Arrow table from (id, text) pairs or a mapping of id to text."""
    rows = list(rows.items() if isinstance(rows, dict) else rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return pa.table({id_column: ids, "text": texts, **extra_columns})


def make_documents(spark, rows, id_column="doc_id", **extra_columns):
    """Build a multi-partition DataFrame, adding columns whose names may collide with an operator's internal ones."""
    arrow_table = table(rows, id_column, **extra_columns)
    for name in CONFLICTING_COLUMNS:
        arrow_table = arrow_table.append_column(
            name, pa.array([name] * len(arrow_table), pa.string())
        )
    return spark.createDataFrame(arrow_table).repartition(3)


def read_table(folder, table_name, *columns):
    arrow_table = pq.read_table(f"{folder}/{table_name}.parquet")
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "One"),
    (-5, "Ünï cödé 😀\x00 ▁ 漢字"),
    (6, random_text("repeated", 80)),
    (6, random_text("repeated", 80)),
    (7, random_text("one of two", 70)),
    (7, random_text("two of two", 70)),
    (None, random_text("repeated", 80)),
    (None, random_text("nameless", 60)),
    (None, None),
    (2**63 - 1, random_text("very long", 250_000)),
    (8, "x" * 5_000),
]


def assert_matches_duckdb(df, query, folder):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    expected = connection.sql(query)
    assert df.columns == expected.columns
    assert_same_rows(collect_tuples(df), expected.fetchall())
