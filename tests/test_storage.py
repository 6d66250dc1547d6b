from dataclasses import replace
from hashlib import md5
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException

from tests.helpers import assert_same_rows, counted_work, collect_tuples
from tillhouse.operators.frames import literal_frame, aliased_exprs, project
from tillhouse.session import configured
from tillhouse.storage.merge import (
    any_column_differs,
    incoming_is_greater,
    insert_new,
    refresh_summary,
    upsert,
)
from tillhouse.storage.scratch import ScratchSpace, new_work_folder
from tillhouse.storage.store import TableStore
from tillhouse.storage.table import WAREHOUSE, Table

ITEMS = Table(
    WAREHOUSE,
    "items",
    {"id": "string", "size": "int", "note": "string", "shelf": "int"},
    "shelf",
)
SHELVES = Table(
    WAREHOUSE,
    "shelves",
    {"total": "bigint", "shelf": "int"},
    "shelf",
    small_partitions=True,
)
NUMBERS = Table(WAREHOUSE, "numbers", {"id": "bigint"})
JOURNAL = Table(WAREHOUSE, "journal", {"id": "bigint", "load_id": "string"}, "load_id")

ITEM_ROWS = [("a", 1, "x", 1), ("b", 2, "y", 2), ("c", 3, "z", 3)]


def items(spark, rows):
    return literal_frame(spark, rows, ITEMS.columns)


def stored(store, table=ITEMS):
    return sorted(collect_tuples(store.read(table)))


def test_missing_table_reads_as_empty_and_can_be_created(named_store):
    assert not named_store.exists(ITEMS) and stored(named_store) == []
    for table in (ITEMS, NUMBERS):
        named_store.create(table)
        assert named_store.exists(table)
        assert named_store.spark.table(
            named_store.catalog.name_of(WAREHOUSE, table.name)
        ).isEmpty()


def test_reads_are_snapshot_isolated_and_writes_are_atomic(spark, store):
    store.replace(NUMBERS, spark.range(3))
    snapshot_df = store.read(NUMBERS)
    store.replace(NUMBERS, project(snapshot_df, id="id + 10"))
    with pytest.raises(SparkRuntimeException):
        store.replace(
            NUMBERS, project(spark.range(8), id="if(id = 7, raise_error('lost'), id)")
        )
    assert sorted(collect_tuples(snapshot_df)) == [(0,), (1,), (2,)]
    assert stored(TableStore(spark, store.folder.root), NUMBERS) == [
        (10,),
        (11,),
        (12,),
    ]
    assert len(store.unused_folders(NUMBERS)) == 2


def test_concurrent_write_conflict_fails_later_commit(spark, store, monkeypatch):
    original_write = store._write

    def write_after_concurrent_commit(*args):
        TableStore(spark, store.folder.root).replace(NUMBERS, spark.range(1))
        return original_write(*args)

    monkeypatch.setattr(store, "_write", write_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        store.replace(NUMBERS, spark.range(5))
    assert stored(store, NUMBERS) == [(0,)]


def test_added_columns_get_defaults_and_survive_writes_with_old_schema(spark, store):
    evolved_table = NUMBERS.with_columns({"colour": "string"}, {"colour": "'grey'"})
    store.replace(NUMBERS, spark.range(1))
    store.create(evolved_table)
    store.replace(NUMBERS, spark.range(5, 6))
    assert stored(store, NUMBERS) == [(5, "grey")]


def test_writes_reject_missing_columns_and_invalid_partitions(spark, store):
    with pytest.raises(ValueError, match="lack the columns"):
        store.replace(ITEMS, spark.range(1).selectExpr("id", "1 AS shelf"))
    with pytest.raises(ValueError, match="null shelf"):
        store.replace(ITEMS, items(spark, [("a", 1, "x", None)]))
    with pytest.raises(ValueError, match="unnamed partitions"):
        store.replace_partitions(ITEMS, items(spark, ITEM_ROWS), ["1"])
    with pytest.raises(ValueError, match="may hold only"):
        store.append(JOURNAL, spark.range(1), "../elsewhere")
    assert not store.exists(ITEMS)


@pytest.mark.parametrize("increment", [False, True])
def test_upsert_rewrites_only_affected_partitions(spark, store, increment):
    upsert(store, ITEMS, items(spark, [*ITEM_ROWS, ("d", 4, "w", 4)]), "id")
    partitions_before = store.version(ITEMS).folders
    incoming_df = items(
        spark,
        [
            ("a", None, "new", 5),
            ("c", 3, "same size", 3),
            ("d", -1, None, None),
            ("e", 9, "v", 5),
        ],
    )
    for _ in range(2):
        upsert(
            store,
            ITEMS,
            incoming_df,
            "id",
            any_column_differs(["size"]),
            ["note"],
            delete_if="size < 0",
            increment=increment,
        )
    assert stored(store) == [("a", None, "x", 5), *ITEM_ROWS[1:], ("e", 9, "v", 5)]
    version_after = store.version(ITEMS)
    assert version_after.number == 2 and version_after.folders.keys() == {"2", "3", "5"}
    assert all(
        version_after.folders[shelf] == partitions_before[shelf] for shelf in "23"
    )


@pytest.mark.parametrize("resume_as", [None, "run"])
def test_inserts_are_not_joined_to_rewritten_partitions(spark, store, resume_as):
    store.replace(ITEMS, items(spark, ITEM_ROWS))
    insert_count = 5000
    incoming_df = items(
        spark, [("a", 7, "x", 2), *((str(i), 1, "", 1) for i in range(insert_count))]
    )
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), counted_work(spark) as metrics:
        upsert(store, ITEMS, incoming_df, "id", resume_as=resume_as)
    # Inserted rows are shuffled twice (comparison and write) and read twice (partition lookup and write).
    assert (
        metrics["shuffled"] < 2.1 * insert_count
        and metrics["read"] < 2.1 * insert_count
    )
    assert len(stored(store)) == insert_count + len(ITEM_ROWS) and (
        "a",
        7,
        "x",
        2,
    ) in stored(store)


@pytest.mark.parametrize("resume_as", [None, "run"])
def test_upsert_handles_null_empty_and_duplicate_keys_in_single_operation_batches(
    spark, tmp_path, resume_as
):
    def upsert_and_collect(*rows):
        upsert(
            store,
            ITEMS,
            items(spark, rows),
            "id",
            delete_if="size < 0",
            resume_as=resume_as,
        )
        return collect_tuples(store.read(ITEMS))

    store = TableStore(spark, str(tmp_path / "Inès + co 100%25"))
    null_key = (None, 1, None, 1)
    duplicate = ("a", 1, "x", 1)
    updated = ("a", None, None, 2)
    empty_key = ("", 1, "", 1)
    upsert_and_collect(null_key, duplicate, duplicate)
    assert_same_rows(upsert_and_collect(), [null_key, duplicate, duplicate])
    assert_same_rows(
        upsert_and_collect(null_key, empty_key, empty_key),
        [null_key, null_key, duplicate, duplicate, empty_key, empty_key],
    )
    assert_same_rows(
        upsert_and_collect(updated),
        [null_key, null_key, updated, updated, empty_key, empty_key],
    )
    assert_same_rows(
        upsert_and_collect(("", -1, None, None), (None, -1, None, None)),
        [null_key, null_key, updated, updated],
    )


def test_upsert_does_not_overwrite_newer_row_with_older(spark, store):
    for rows in (ITEM_ROWS, [("a", 0, "older", 1), ("b", 3, None, 2)]):
        upsert(store, ITEMS, items(spark, rows), "id", incoming_is_greater(["size"]))
    assert stored(store) == [ITEM_ROWS[0], ("b", 3, None, 2), ITEM_ROWS[2]]


def test_insert_new_appends_without_rewriting_existing_files(spark, store):
    insert_new(store, JOURNAL, spark.range(2), ["id"])
    partitions_before = store.version(JOURNAL).folders
    for _ in range(2):
        insert_new(store, JOURNAL, spark.range(3), ["id"])
    assert stored(store, JOURNAL) == [(0, "00000001"), (1, "00000001"), (2, "00000002")]
    assert partitions_before.items() < store.version(JOURNAL).folders.items()


def test_refresh_summary_recomputes_changed_and_emptied_partitions(spark, store):
    def refresh():
        return refresh_summary(
            store,
            ITEMS,
            SHELVES,
            lambda df: df.groupBy("shelf").agg(*aliased_exprs(total="sum(size)")),
        )

    store.replace(ITEMS, items(spark, ITEM_ROWS))
    assert refresh() == {"1", "2", "3"}
    upsert(store, ITEMS, items(spark, [("a", 1, "x", 2)]), "id")
    upsert(store, ITEMS, items(spark, [("f", 7, "x", 6)]), "id")
    assert refresh() == {"1", "2", "6"} and refresh() == set()
    assert stored(store, SHELVES) == [(3, 2), (3, 3), (7, 6)]


def test_catalog_tracks_current_table_version_and_statistics(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "Ines' shop 100%"), "shop")
    for row_count in range(1, 4):
        store.replace(ITEMS, items(spark, ITEM_ROWS[:row_count]))
        assert (
            sorted(collect_tuples(spark.table("shop_warehouse.items")))
            == ITEM_ROWS[:row_count]
            == stored(store)
        )
    store.analyze(ITEMS)
    assert "3 rows" in str(
        spark.sql("DESCRIBE EXTENDED shop_versions.warehouse_items_v3").collect()
    )
    assert store.catalog.names_in(WAREHOUSE) == ["items"]
    store.drop(ITEMS)
    assert store.catalog.names_in(WAREHOUSE) == [] and not store.exists(ITEMS)
    assert len(store.unused_folders(ITEMS)) == 6


def test_scratch_space_uses_checkpoint_dir_and_deletes_only_its_own_files(
    spark, tmp_path
):
    (tmp_path / "theirs").write_text("stays")
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {"spark.checkpoint.dir": str(tmp_path)}), ScratchSpace(
            spark
        ) as scratch:
            assert scratch.save(spark.range(3)).count() == 3
            assert Path(urlparse(scratch.root).path).parent == tmp_path
    assert [path.name for path in tmp_path.iterdir()] == ["theirs"]


def test_checkpoint_dir_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda *_: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_work_folder(spark)


def test_incremental_upsert_reads_and_rewrites_small_fraction_of_table(spark, store):
    def get_io_record_counts():
        scala_context = spark.sparkContext._jsc.sc()
        scala_context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        stage_ids = {
            stage_id
            for job_id in tracker.getJobIdsForGroup("merge")
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        attempts = [
            scala_context.statusStore().lastStageAttempt(stage_id)
            for stage_id in stage_ids
        ]
        return sum(stage.inputRecords() for stage in attempts), sum(
            stage.outputRecords() for stage in attempts
        )

    table = replace(ITEMS, found_by="id")
    initial_df = spark.range(120_000).selectExpr(
        "md5(string(id)) AS id", "1 AS size", "'' AS note", "id % 60 AS shelf"
    )
    store.replace(table, initial_df)
    batch_df = items(
        spark, [(md5(str(60 * i).encode()).hexdigest(), 2, "", 0) for i in range(10)]
    )
    spark.sparkContext.setJobGroup("merge", "ten rows")
    upsert(store, table, batch_df, "id", increment=True)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert all(2000 <= count < 12_000 for count in get_io_record_counts())
    assert store.read(table).filter("size = 2").count() == 10
