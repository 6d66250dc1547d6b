"""Tests for exactly-once ingestion and cleanup. All personal data and card numbers are synthetic."""

from datetime import datetime

import pytest

from tests.helpers import make_landed_files, make_staging, collect_tuples
from tillhouse.ingest import load, profile
from tillhouse.ingest.load import (
    DISCARDED_LOADS,
    FEED_TABLES,
    LOAD_LOG,
    discard_run,
    ingest_files,
    with_ingested,
)
from tillhouse.sources.landing import LandingFolder
from tillhouse.warehouse.members import customers

USER_JOB_TABLE = FEED_TABLES["user_job"]
FIRST, SECOND = (
    {f"d/customer_management/user_job_{n}.csv": b",user_id\n0,USER1\n0,USER1\n"}
    for n in (1, 2)
)


def ingest(store, contents, run_id, **options):
    ingest_files(
        make_landed_files(store.spark, contents, **options),
        store,
        run_id,
        ["user_job"],
        ["csv"],
    )


def get_run_ids(store, table=USER_JOB_TABLE):
    return sorted(run_id for (run_id,) in collect_tuples(store.read(table), "run_id"))


def test_file_is_loaded_once_regardless_of_run_id(store):
    ingest(store, FIRST, "a")
    ingest(store, FIRST, "a")
    ingest(store, FIRST | SECOND, "b", landed_at=datetime(2030, 1, 1))
    assert get_run_ids(store) == ["a", "a", "b", "b"]
    assert sorted(collect_tuples(store.read(LOAD_LOG), "run_id", "status")) == [
        ("a", "loaded"),
        ("b", "loaded"),
        ("b", "repeat"),
    ]


def test_new_content_with_same_path_and_timestamp_loads_once(store):
    (path,) = FIRST
    updated = {path: b"user_id\nUSER2\n"}
    for run_id, contents in (
        ("a", FIRST),
        ("b", updated),
        ("c", updated),
        ("d", FIRST),
    ):
        ingest(store, contents, run_id)
    assert get_run_ids(store) == ["a", "a", "b"]


def test_single_feed_run_leaves_other_feeds_pending(spark, store):
    ingest_files(
        make_landed_files(spark, FIRST),
        store,
        "a",
        feeds=["order_data"],
        formats=["csv"],
    )
    ingest(store, FIRST, "b")
    assert get_run_ids(store) == ["b", "b"]


def test_failed_file_is_reported_and_retried_on_redelivery(store, caplog):
    (path,) = FIRST
    ingest(store, {path: b""}, "a")
    ingest(store, {path: b""}, "b")
    ingest(store, FIRST, "c", landed_at=datetime(2030, 1, 1))
    assert "could not read 1 files" in caplog.text
    assert sorted(
        collect_tuples(store.read(LOAD_LOG), "run_id", "status", "reason")
    ) == [("a", "failed", "empty file"), ("c", "loaded", None)]


def test_crash_before_load_log_write_does_not_duplicate_rows(store, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(load, "_judged", lambda *_: 1 / 0)
        ingest(store, FIRST, "a")
    assert with_ingested(make_staging(store.spark), store)["customer_records"].isEmpty()
    ingest(store, FIRST, "b")
    assert get_run_ids(store) == ["b", "b"]


def test_discarded_run_is_logged_and_its_files_are_reloaded(store):
    ingest(store, FIRST, "a")
    ingest(store, SECOND, "b")
    for _ in range(2):
        discard_run(store, "b", "the gate closed")
        assert get_run_ids(store) == ["a", "a"]
    assert collect_tuples(store.read(DISCARDED_LOADS), "path", "run_failure") == [
        (*SECOND, "the gate closed")
    ]
    ingest(store, FIRST | SECOND, "c")
    assert get_run_ids(store) == ["a", "a", "c", "c"]


def test_timestamp_ties_resolve_to_last_file_and_row(spark, store):
    staging = make_staging(
        spark,
        customer_records=[
            {"user_id": "USER1", "source": "job", "name": "staged", "unnamed_0": 99}
        ],
    )
    contents = {
        "d/c/user_job_9.csv": b",user_id,name\n50,USER1,first file\n",
        "d/c/user_job_1.csv": b",user_id,name\n7,USER1,upper\n0,USER1,lower\n",
    }
    ingest(store, contents, "a")
    assert collect_tuples(customers(with_ingested(staging, store)), "name") == [
        ("lower",)
    ]


def test_landing_folder_is_scanned_recursively(spark, store, tmp_path):
    root = tmp_path / "in box"
    for name in (
        "mon+day/Customer Dept/user_job.csv",
        "tuesday/x/y/user_job2.CSV",
        "tuesday/user_job_3.pickle",
    ):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(b"user_id,birthdate\nUSER1,1990-01-01\n")
    ingest_files(LandingFolder(spark, str(root)), store, "a")
    assert sorted(
        collect_tuples(store.read(LOAD_LOG), "path", "drop_name", "status")
    ) == [
        ("mon+day/Customer Dept/user_job.csv", "mon+day", "loaded"),
        ("tuesday/user_job_3.pickle", "tuesday", "skipped"),
        ("tuesday/x/y/user_job2.CSV", "tuesday", "loaded"),
    ]
    assert (
        "birthdate"
        not in spark.read.parquet(*store.read(USER_JOB_TABLE).inputFiles()).columns
    )


def test_profiling_saves_masked_previews_and_lists_unprofiled_files(spark, store):
    cards_csv = b"name,credit_card_number\n" + b"".join(
        b"Orla %d,1234\n" % n for n in range(8)
    )
    profile.profile_files(
        make_landed_files(
            spark, {"a/cards.csv": cards_csv, "a/notes.txt": b"x", "a/cut.json": b"["}
        ),
        store,
    )
    previews = sorted(
        collect_tuples(store.read(profile.FILE_PREVIEWS), "place", "cells")
    )
    assert previews == [
        (n + 1, [("name", f"Orla {n}"), ("credit_card_number", "nnnn")])
        for n in range(5)
    ]
    assert dict(
        collect_tuples(store.read(profile.FILE_PROFILES), "column_name", "data_type")
    ) == {"name": "text", "credit_card_number": "integer"}
    assert dict(
        collect_tuples(store.read(profile.UNPROFILED_FILES), "path", "status")
    ) == {"a/notes.txt": "skipped", "a/cut.json": "failed"}
