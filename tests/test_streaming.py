"""Streaming results must match batch results regardless of arrival order, batch size, restarts and replays."""

import random
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq

from tests.helpers import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    read_rows,
    collect_tuples,
)
from tests.plain_reader import status_by_feed
from tillhouse.functions.duckdb_sql import latest_records, strict_number
from tillhouse.ingest.reports import feed_status
from tillhouse.schedule import RUN_AT
from tillhouse.session import configured
from tillhouse.sources.feeds import ORDER_TABLES
from tillhouse.sources.landing import LandingFolder
from tillhouse.sources.staging import Staging
from tillhouse.streaming import alerts, monitors, orders
from tillhouse.streaming.files import ingest_stream, watch_folder
from tillhouse.streaming.runner import read_stream
from tillhouse.warehouse.dimensions import load_dimensions
from tillhouse.warehouse.duckdb_sql import DATED_HEADERS_SQL, ORDER_FACT_SQL
from tillhouse.warehouse.orders import FACT_ORDERS, ORDER_COLUMNS


def write_to_inbox(inbox, table, rows):
    folder = inbox / f"{table}.parquet"
    folder.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows), folder / f"{len(list(folder.iterdir()))}.parquet"
    )


def delete_last_commit(store):
    """Simulate a crash after the last micro-batch was written but before it was committed to the checkpoint."""
    commits = sorted(
        Path(urlparse(store.folder.root).path).glob("streams/*/commits/[0-9]*")
    )
    commits[-1].unlink()
    commits[-1].with_name(f".{commits[-1].name}.crc").unlink(missing_ok=True)


def stream_shuffled(spark, store, inbox, folder, tables, start_query):
    """Stream each table's rows in random order in two halves, restarting between them, then replay the last batch."""
    shuffled_rows = {
        table: random.Random(2).sample(rows := read_rows(folder, table), len(rows))
        for table in tables
    }

    def process_available():
        start_query(
            *(read_stream(spark, inbox, table) for table in tables)
        ).awaitTermination()

    for half in range(2):
        for table, rows in shuffled_rows.items():
            write_to_inbox(inbox, table, rows[half::2])
        process_available()
    delete_last_commit(store)
    process_available()


def test_header_stream_matches_batch_headers_and_daily_counts(
    spark, store, tmp_path, edge_folder
):
    stream_shuffled(
        spark,
        store,
        tmp_path,
        edge_folder,
        ["order_headers"],
        lambda df: orders.upsert_header_stream(df, store, count_days=True),
    )
    latest_headers_sql = (
        f"FROM {latest_records('order_headers', 'order_id')} WHERE order_id IS NOT NULL"
    )
    assert_matches_sql(
        store.read(orders.CURRENT_HEADERS).drop("month_key"),
        latest_headers_sql,
        edge_folder,
    )
    daily_counts_sql = f"""SELECT transaction_date, count(*), count(DISTINCT {strict_number("user_id", "USER")})
                 FROM ({DATED_HEADERS_SQL}) GROUP BY 1"""
    assert_same_rows(
        collect_tuples(store.read(orders.DAILY_ORDERS).drop("month_key")),
        connect_duckdb(edge_folder).sql(daily_counts_sql).fetchall(),
    )
    assert (
        store.version(orders.CURRENT_HEADERS).number
        == store.version(orders.DAILY_ORDERS).number
        == 2
    )


def test_order_fact_stream_matches_batch_result(spark, store, tmp_path, edge_folder):
    def start_query(*streams):
        return orders.upsert_order_fact_stream(
            Staging.from_frames(spark, **dict(zip(ORDER_TABLES, streams, strict=True))),
            store,
        )

    load_dimensions(Staging.from_folder(spark, edge_folder), store, RUN_AT)
    stream_shuffled(spark, store, tmp_path, edge_folder, ORDER_TABLES, start_query)
    assert_matches_sql(
        store.read(FACT_ORDERS).select(*ORDER_COLUMNS), ORDER_FACT_SQL, edge_folder
    )
    assert store.version(FACT_ORDERS).number == 2


def test_line_quality_monitor_counts_violations_per_day(
    spark, store, tmp_path, edge_folder
):
    stream_shuffled(
        spark,
        store,
        tmp_path,
        edge_folder,
        ["line_prices"],
        lambda df: monitors.monitor_line_quality(df, store),
    )
    flags_by_day = {}
    for line in read_rows(edge_folder, "line_prices"):
        digits = "".join(
            character
            for character in line["quantity"] or ""
            if character in "0123456789"
        )
        violations = [
            line["order_id"] is None,
            line["price"] is None,
            (line["price"] or 0) < 0,
            not digits or int(digits) >= 2**31,
        ]
        flags_by_day.setdefault(line["loaded_at"].date(), []).append(
            [1, *violations, any(violations)]
        )
    totals = {
        day: [sum(column) for column in zip(*flags, strict=True)]
        for day, flags in flags_by_day.items()
    }
    expected = [
        (day, *counts, counts[-1] > counts[0] / 10) for day, counts in totals.items()
    ]
    assert_same_rows(collect_tuples(store.read(monitors.LINE_QUALITY)), expected)


def test_files_are_ingested_exactly_once(spark, store, tmp_path, edge_folder):
    stream_shuffled(
        spark,
        store,
        tmp_path,
        edge_folder,
        ["landed_files"],
        lambda df: ingest_stream(df, store),
    )
    assert_same_rows(collect_tuples(feed_status(store)), status_by_feed(edge_folder))


def test_watch_folder_ingests_new_and_modified_files_once(spark, store, tmp_path):
    for i in range(2):
        (tmp_path / f"drop{i}").mkdir()
        (tmp_path / f"drop{i}" / "order_delays_1.csv").write_text(
            "order_id,delay_in_days\na,2\n"
        )
        watch_folder(LandingFolder(spark, str(tmp_path)), store).awaitTermination()
    assert collect_tuples(
        feed_status(store).filter("files_loaded > 0"), "feed", "staged_rows"
    ) == [("order_delays", 2)]
    (tmp_path / "drop0" / "order_delays_1.csv").write_text(
        "order_id,delay_in_days\nb,2\nc,3\n"
    )
    for _ in range(2):
        watch_folder(LandingFolder(spark, str(tmp_path)), store).awaitTermination()
    assert collect_tuples(
        feed_status(store).filter("files_loaded > 0"), "feed", "staged_rows"
    ) == [("order_delays", 4)]


def test_delay_alerts_respect_join_window_across_dst_and_evict_expired_state(
    spark, store, tmp_path
):
    header_time = datetime(2023, 3, 1, 2, 30)
    epsilon = timedelta(microseconds=1)
    window_start = header_time - timedelta(7)
    window_end = header_time + timedelta(30)
    dst_gap_time = datetime(2023, 3, 26, 2, 30)
    much_later = datetime(2024, 1, 1)

    def make_header(user_id, loaded_at=header_time, order_id="a"):
        return {"order_id": order_id, "user_id": user_id, "loaded_at": loaded_at}

    def make_delay(loaded_at, days=4, order_id="a"):
        return {"order_id": order_id, "delay_in_days": days, "loaded_at": loaded_at}

    batches = [
        (
            [],
            [
                make_delay(window_start - epsilon),
                make_delay(window_start),
                make_delay(header_time, days=3),
                make_delay(header_time, order_id=None),
            ],
        ),
        (
            [make_header("u"), make_header("u"), make_header("v", order_id=None)],
            [make_delay(dst_gap_time)],
        ),
        (
            [make_header("u"), make_header(None)],
            [
                make_delay(dst_gap_time),
                make_delay(window_end),
                make_delay(window_end + epsilon),
            ],
        ),
        ([make_header("w", much_later, "b")], [make_delay(much_later, order_id="c")]),
    ]

    def process_available():
        streams = (
            read_stream(spark, tmp_path, table)
            for table in ("order_headers", "delivery_delays")
        )
        alerts.raise_delay_alerts(*streams, store).awaitTermination()

    with configured(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        for headers, delays in batches:
            write_to_inbox(tmp_path, "order_headers", headers)
            write_to_inbox(tmp_path, "delivery_delays", delays)
            process_available()
            delete_last_commit(store)
        process_available()
    expected = [
        ("a", user_id, 4, loaded_at)
        for user_id in ("u", None)
        for loaded_at in (window_start, dst_gap_time, window_end)
    ]
    assert_same_rows(
        collect_tuples(store.read(alerts.DELAY_ALERTS).drop("load_id")), expected
    )
    assert sorted(
        collect_tuples(store.read(alerts.ROWS_AWAITING_MATCH), "order_id")
    ) == [("b",), ("c",)]


def run_delay_alerts(spark, store, inbox, headers, delays):
    write_to_inbox(inbox, "order_headers", headers)
    write_to_inbox(inbox, "delivery_delays", delays)
    streams = (
        read_stream(spark, inbox, table)
        for table in ("order_headers", "delivery_delays")
    )
    alerts.raise_delay_alerts(*streams, store).awaitTermination()


def test_delays_below_threshold_evict_expired_headers_without_rewriting_other_partitions(
    spark, store, tmp_path
):
    old_time = datetime(2021, 1, 1)
    recent_time = datetime(2024, 1, 1)
    run_delay_alerts(
        spark,
        store,
        tmp_path,
        [
            {"order_id": "old", "loaded_at": old_time},
            {"order_id": "new", "loaded_at": recent_time},
        ],
        [],
    )
    partitions_before = store.version(alerts.ROWS_AWAITING_MATCH).folders
    run_delay_alerts(
        spark,
        store,
        tmp_path,
        [],
        [{"order_id": "new", "delay_in_days": 1, "loaded_at": recent_time}],
    )
    assert collect_tuples(store.read(alerts.ROWS_AWAITING_MATCH), "order_id") == [
        ("new",)
    ]
    assert (
        store.version(alerts.ROWS_AWAITING_MATCH).folders.items()
        < partitions_before.items()
    )


def test_delay_alerts_avoid_join_explosion_on_hot_key(spark, store, tmp_path):
    timestamps = [
        datetime(2024, 1, 1) + timedelta(seconds=second) for second in range(100_000)
    ]
    rows = [
        {"order_id": "hot", "user_id": "u", "delay_in_days": 9, "loaded_at": loaded_at}
        for loaded_at in timestamps
    ]
    run_delay_alerts(spark, store, tmp_path, rows, rows)
    assert store.read(alerts.DELAY_ALERTS).count() == len(timestamps)
