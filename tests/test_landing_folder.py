"""Tests for ingestion from an on-disk landing folder. All files, including corrupt ones, are synthetic."""

import os
import random
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from tests import exports
from tests.helpers import assert_same_rows, make_landed_files, read_rows, collect_tuples
from tillhouse.ingest import load
from tillhouse.ingest.load import FEED_TABLES, LOAD_LOG, ingest_files
from tillhouse.sources import csv_scan, parquet_scan, scans
from tillhouse.sources.landing import LandingFolder
from tillhouse.storage.store import TableStore

PRODUCT_COLUMNS = ["product_id", "product_name", "product_type"]


def write_files(root, contents, at=1_700_000_000):
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
        os.utime(root / name, (at, at))


def ingest(store, root, run_id="a"):
    ingest_files(LandingFolder(store.spark, str(root)), store, run_id)
    return {
        path: result
        for path, *result in collect_tuples(
            store.read(LOAD_LOG, [run_id]), "path", "status", "rows_loaded"
        )
    }


def parquet_bytes(table, **options):
    sink = pa.BufferOutputStream()
    pq.write_table(table, sink, **options)
    return sink.getvalue().to_pybytes()


def assert_loads_like_packed_files(store, root, contents):
    write_files(root, contents)
    packed_store = TableStore.fresh(store.spark)
    ingest(store, root)
    ingest_files(make_landed_files(store.spark, contents), packed_store, "a")
    assert_same_rows(
        *(
            collect_tuples(
                s.read(LOAD_LOG), "path", "status", "rows_loaded", "repaired"
            )
            for s in (store, packed_store)
        )
    )
    for table in FEED_TABLES.values():
        dfs_with_path = (
            s.read(table).join(s.read(LOAD_LOG).select("file_id", "path"), "file_id")
            for s in (store, packed_store)
        )
        assert_same_rows(
            *(collect_tuples(df.drop("file_id", "loaded_at")) for df in dfs_with_path)
        )


def test_folder_and_packed_loads_match(store, tmp_path, folder):
    files = {row["path"]: row["content"] for row in read_rows(folder, "landed_files")}
    numbered_files = {
        path: content
        for path, content in files.items()
        if path.rpartition("_")[2].partition(".")[0].isdigit()
    }
    assert_loads_like_packed_files(store, tmp_path, numbered_files)


def test_folder_and_packed_loads_match_for_irregular_and_corrupt_files(
    store, tmp_path, monkeypatch
):
    monkeypatch.setattr(scans, "_LARGEST_SPLIT", 1500)
    rng, tokens = random.Random(1), [
        ",",
        '"',
        '""',
        " ",
        "\t",
        "\\",
        "é",
        "😀",
        "x",
        "#",
        "�",
        "null",
        "\n",
    ]
    single_line_rows, multiline_rows = (
        [
            [
                "".join(rng.choices(token_pool, k=rng.randrange(6))) or None
                for _ in range(3)
            ]
            for _ in range(300)
        ]
        for token_pool in (tokens[:-1], tokens)
    )
    timestamps = pa.array([datetime(2024, 3, 31, 2, 30)], pa.timestamp("ns"))
    typed_table = pa.table(
        {
            "Merchant ID": pa.array([7], pa.uint32()),
            "creation_date": timestamps,
            "name": [3.0],
            "city": [None],
        }
    )
    csv_contents = [
        exports.as_csv(PRODUCT_COLUMNS, single_line_rows),
        b"\xef\xbb\xbf" + exports.as_csv(PRODUCT_COLUMNS, single_line_rows, "\r\n"),
        exports.as_csv(PRODUCT_COLUMNS, multiline_rows),
        exports.as_csv(PRODUCT_COLUMNS, multiline_rows, "\r\n"),
        exports.as_csv(PRODUCT_COLUMNS, multiline_rows) + b'a,"never\nclosed\n',
        b'product_id,product_name\n"a\rb","c\r\nd"\n',
        b'\nproduct_id,price\n1\n\n2,3,4\n5" disk,""\n  \n6,7',
        b'"two\nlines",product_id\n1,2\n',
        b'\tproduct_id\tprice\r\n0\t"x, y\t\r\n\t\t\r\n',
        b"product_id\n\xe9\n",
        b"product_id\n",
        b"\n",
        b"",
    ]
    contents = {
        f"in [box]/100%/product_list_{i}.csv": content
        for i, content in enumerate(csv_contents)
    }
    contents["merchant_data_1.parquet"] = parquet_bytes(typed_table)
    contents["merchant_data_2.parquet"] = parquet_bytes(
        typed_table, use_deprecated_int96_timestamps=True
    )
    contents["merchant_data_3.parquet"] = parquet_bytes(typed_table)[:-9]
    contents["merchant_data_4.parquet"] = (
        b"PAR1" + bytes(60) + parquet_bytes(typed_table)[64:]
    )
    assert_loads_like_packed_files(store, tmp_path, contents)


@pytest.mark.parametrize("extension", ["csv", "parquet", "json"])
def test_new_content_with_same_filename_loads_once(store, tmp_path, extension):
    serializers = {
        "csv": exports.as_csv,
        "parquet": exports.as_parquet,
        "json": lambda *args: exports.as_json(*args, "records"),
    }
    name, results = f"order_delays.{extension}", []
    for day, order_ids in enumerate(["ab", "ba", "ab"]):
        write_files(
            tmp_path,
            {
                name: serializers[extension](
                    ["order_id"], [[order_id] for order_id in order_ids]
                )
            },
            at=86400 * (9 - day),
        )
        results.append(ingest(store, tmp_path, f"day{day}")[name])
    assert (
        results == [["loaded", 2], ["loaded", 2], ["repeat", 0]]
        and ingest(store, tmp_path, "again") == {}
    )
    assert store.read(FEED_TABLES["order_delays"]).count() == 4


@pytest.mark.parametrize(
    ("extension", "scanner"), [("csv", csv_scan), ("parquet", parquet_scan)]
)
def test_file_overwritten_during_load_is_loaded_on_retry(
    store, tmp_path, monkeypatch, extension, scanner
):
    def survey_and_overwrite(*args):
        original_survey(*args)
        write_files(tmp_path, contents, at=86400)

    original_survey = scanner.survey
    serialize = getattr(exports, f"as_{extension}")
    write_files(
        tmp_path,
        contents := {f"order_delays.{extension}": serialize(["order_id"], [["a"]])},
    )
    with monkeypatch.context() as patch, pytest.raises(
        SparkRuntimeException, match="changed"
    ):
        patch.setattr(scanner, "survey", survey_and_overwrite)
        ingest(store, tmp_path)
    assert list(ingest(store, tmp_path).values()) == [["loaded", 1]]


def test_feed_name_suffix_allows_only_digits_and_separators(store, tmp_path):
    expected_statuses = {
        "user_data_backup_1.csv": "skipped",
        "user_data.csv.bak": "skipped",
        "user_data_2024-01 (2).csv": "loaded",
    }
    write_files(
        tmp_path,
        dict.fromkeys(expected_statuses, b"user_id\nUSER1\n") | {"user_data.json": b""},
    )
    assert {
        name: status for name, (status, _) in ingest(store, tmp_path).items()
    } == expected_statuses | {"user_data.json": "failed"}
    assert ingest(store, tmp_path, "again") == {}


@pytest.mark.parametrize("extension", ["csv", "parquet"])
def test_large_file_is_read_in_parallel_without_python_udfs(
    store, tmp_path, monkeypatch, extension
):
    def stage_rows_spy(df, *args):
        assert (
            df.rdd.getNumPartitions() > 3
            and "Arrow" not in df._jdf.queryExecution().executedPlan().toString()
        )
        original_stage_rows(df, *args)

    original_stage_rows = load.stage_rows
    order_ids = [f"order {i}" for i in range(20_000)]
    monkeypatch.setattr(scans, "_SMALLEST_SPLIT", 1000)
    monkeypatch.setattr(load, "stage_rows", stage_rows_spy)
    contents = {
        "csv": exports.as_csv(
            ["order_id", "price"], [[order_id, "1.005"] for order_id in order_ids]
        ),
        "parquet": parquet_bytes(
            pa.table({"order_id": order_ids, "price": [1.005] * len(order_ids)}),
            row_group_size=1000,
        ),
    }
    write_files(tmp_path, {f"line_item_data_prices.{extension}": contents[extension]})
    ingest(store, tmp_path)
    staged_rows = collect_tuples(
        store.read(FEED_TABLES["line_item_data_prices"]), "row_no", "order_id", "price"
    )
    assert sorted(staged_rows) == [
        (i, order_id, Decimal("1.01")) for i, order_id in enumerate(order_ids)
    ]


def test_multiline_csv_is_read_in_parallel(store, tmp_path, monkeypatch):
    def stage_rows_spy(df, *args):
        partition_sizes.update(
            partition_id
            for (partition_id,) in collect_tuples(df.selectExpr("spark_partition_id()"))
        )
        assert (
            "csv" not in df._jdf.queryExecution().analyzed().collectLeaves().toString()
        )
        original_stage_rows(df, *args)

    original_stage_rows = load.stage_rows
    partition_sizes = Counter()
    order_ids = [
        f'order\r\n\n"{i}",\n' if i % 50 == 0 else f"order {i}" for i in range(5000)
    ]
    order_ids[2500] = "longer than a split\n" * 1000
    monkeypatch.setattr(scans, "_LARGEST_SPLIT", 8000)
    monkeypatch.setattr(load, "stage_rows", stage_rows_spy)
    write_files(
        tmp_path,
        {
            "order_delays.csv": exports.as_csv(
                ["order_id"], [[order_id] for order_id in order_ids]
            )
        },
    )
    ingest(store, tmp_path)
    assert sorted(
        collect_tuples(store.read(FEED_TABLES["order_delays"]), "row_no", "order_id")
    ) == list(enumerate(order_ids))
    assert max(partition_sizes.values()) < len(order_ids) / 5


def test_parses_records_across_split_and_block_boundaries(store, tmp_path, monkeypatch):
    monkeypatch.setattr(scans, "_LARGEST_SPLIT", 500)
    monkeypatch.setattr(csv_scan, "_BLOCK_LINES", 7)
    rng = random.Random(2)
    tokens = ['"', '"', '""', ",", ",", "\n", "\n", "\r\n", "\r", " ", "\t", "é", "x"]
    headers = [",".join(PRODUCT_COLUMNS)] * 5 + ["\t".join(PRODUCT_COLUMNS)]
    texts = [f"{header}\n{''.join(rng.choices(tokens, k=1500))}" for header in headers]
    quote_terminated = [f'{text}x"' for text in texts]
    contents = {
        f"product_list_{i}.csv": text.encode()
        for i, text in enumerate([*quote_terminated, *texts[:3]])
    }
    assert_loads_like_packed_files(store, tmp_path, contents)
    assert store.read(FEED_TABLES["product_list"]).count() > 500


def test_supports_carriage_return_line_endings(store, tmp_path):
    write_files(tmp_path, {"order_delays.csv": b"order_id,delay_in_days\ra,1\rb,2\r"})
    ingest(store, tmp_path)
    assert sorted(
        collect_tuples(
            store.read(FEED_TABLES["order_delays"]), "order_id", "delay_in_days"
        )
    ) == [("a", 1), ("b", 2)]
