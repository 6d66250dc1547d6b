"""Tests for data retention and customer erasure. The customers and the card number are synthetic."""

import os
from datetime import UTC, datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq

from tests.helpers import make_landed_files, make_staging, collect_tuples
from tillhouse.ingest.load import FEED_TABLES, ingest_files, with_ingested
from tillhouse.ingest.profile import profile_files
from tillhouse.plans.erasure import erase_customers
from tillhouse.storage.retention import EXPIRED_FOLDERS, run_retention
from tillhouse.storage.store import TableStore
from tillhouse.storage.table import WAREHOUSE, Table
from tillhouse.warehouse.dimensions import CUSTOMER, load_dimension

NOTES = Table(WAREHOUSE, "notes", {"note": "string", "shelf": "int"}, "shelf")
NOW = datetime.now(UTC)


def list_store_files(store):
    return list(Path(urlparse(store.folder.root).path).rglob("*"))


def dump_parquet_contents(store):
    return str(
        [
            pq.ParquetFile(path).read().to_pylist()
            for path in list_store_files(store)
            if path.suffix == ".parquet"
        ]
    )


def build_history(store):
    """Write one row per retention scenario and return a DataFrame over the most recently superseded version."""

    def make_note(text, shelf=1):
        return store.spark.sql(f"SELECT '{text}' AS note, {shelf} AS shelf")

    store.replace(NOTES, make_note("superseded").union(make_note("shared", 2)))
    store._write(NOTES, store.version(NOTES), make_note("abandoned"))
    store.replace_partitions(NOTES, make_note("being read"), ["1"])
    month_ago = (NOW - timedelta(30)).timestamp()
    for path in list_store_files(store):
        os.utime(path, (month_ago, month_ago))
    snapshot_df = store.read(NOTES)
    store.replace_partitions(NOTES, make_note("current"), ["1"])
    store._write(NOTES, store.version(NOTES), make_note("in progress"))
    return snapshot_df


def test_retention_deletes_only_expired_unreferenced_folders(store):
    snapshot_df = build_history(store)
    assert collect_tuples(run_retention(store, NOW), "deleted") == [(True,), (True,)]
    assert (
        "superseded" not in dump_parquet_contents(store)
        and "abandoned" not in dump_parquet_contents(store)
        and "in progress" in dump_parquet_contents(store)
    )
    assert sorted(collect_tuples(snapshot_df, "note")) == [("being read",), ("shared",)]
    assert sorted(collect_tuples(store.read(NOTES), "note")) == [
        ("current",),
        ("shared",),
    ]
    assert run_retention(store, NOW).isEmpty()


def test_retention_reports_but_does_not_delete_folders_from_other_jobs(spark, store):
    build_history(store)
    paths_before = list_store_files(store)
    other_store = TableStore(spark, store.folder.root)
    assert (
        collect_tuples(run_retention(other_store, NOW), "table_name", "deleted")
        == [("warehouse.notes", False)] * 2
    )
    assert (
        all(path.exists() for path in paths_before)
        and other_store.read(EXPIRED_FOLDERS).count() == 2
    )
    run_retention(store, NOW)
    assert other_store.read(EXPIRED_FOLDERS).isEmpty()


def test_erased_customer_pii_is_purged_and_not_reingested(spark, store):
    def load_customers(run_id):
        cards_csv = b"user_id,name,credit_card_number\nUSER1,Orla,4000123\n user001,Orla,4000123\nUSER2,Ines,\n,Nobody,\n"
        files = make_landed_files(
            spark, {f"{run_id}/c/user_credit_card_1.csv": cards_csv}
        )
        ingest_files(files, store, run_id, ["user_credit_card"], ["csv"])
        load_dimension(CUSTOMER, with_ingested(history, store), store, run_at)
        return files

    run_at = datetime(2024, 1, 1)
    history = make_staging(
        spark, customer_records=[{"user_id": "USER1", "source": "job", "name": "Orla"}]
    )
    profile_files(load_customers("a"), store)
    keys_before = sorted(
        collect_tuples(store.read(CUSTOMER.table), "customer_id", "customer_key")
    )
    requests_df = spark.createDataFrame([(1,), (1,), (None,)], "customer_id bigint")
    assert set(
        collect_tuples(erase_customers(store, requests_df, run_at), "deleted")
    ) == {(True,)}
    assert erase_customers(store, requests_df, run_at).isEmpty()
    load_customers("b")
    assert "Orla" not in dump_parquet_contents(
        store
    ) and "4000123" not in dump_parquet_contents(store)
    assert (
        sorted(collect_tuples(store.read(FEED_TABLES["user_credit_card"]), "name"))
        == [("Ines",)] * 2 + [("Nobody",)] * 2
    )
    assert (
        sorted(
            collect_tuples(store.read(CUSTOMER.table), "customer_id", "customer_key")
        )
        == keys_before
    )
