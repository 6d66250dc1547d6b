"""Compare the ingest queries against a single-process reference reader on the same files."""

from collections import Counter
from datetime import datetime

import pytest

from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    read_rows,
    collect_tuples,
    write_tables,
)
from tests.plain_reader import read_files
from tillhouse.ingest import queries
from tillhouse.plans.queries import daily_warehouse_run
from tillhouse.sources.decode import FORMATS
from tillhouse.sources.feeds import FEEDS, STAGED_TABLES
from tillhouse.warehouse.duckdb_sql import (
    CUSTOMERS_SQL,
    MERCHANTS_SQL,
    ORDER_FACT_SQL,
    PRODUCTS_SQL,
)


@pytest.fixture(scope="module")
def files(folder):
    return read_files(folder)


def test_every_file_is_logged(spark, folder, files):
    expected = [
        (file.file_id, file.feed, file.format, file.status, len(file.staged_rows))
        for file in files
    ]
    assert {file.status for file in files} == {"loaded", "failed", "skipped"}
    assert_same_rows(
        collect_tuples(queries.ingest_departments(spark, folder)), expected
    )


@pytest.mark.parametrize(
    ("query", "feed", "formats"),
    [
        (queries.ingest_order_headers, "order_data", FORMATS),
        (queries.ingest_line_prices, "line_item_data_prices", ["csv", "parquet"]),
        (queries.ingest_jobs_csv, "user_job", ["csv"]),
        (queries.ingest_campaigns_tabbed, "campaign_data", ["csv"]),
        (queries.ingest_profiles_json, "user_data", ["json"]),
        (queries.ingest_merchants_html, "merchant_data", ["html"]),
        (queries.ingest_products_xlsx, "product_list", ["xlsx"]),
    ],
)
def test_staged_rows(spark, folder, files, query, feed, formats):
    result_df = query(spark, folder)
    rows = [
        row
        for file in files
        if file.feed == feed and file.format in formats
        for row in file.staged_rows
    ]
    assert rows
    assert_same_rows(
        collect_tuples(result_df),
        [[row[name] for name in result_df.columns] for row in rows],
    )


def test_summary_by_drop_and_department(spark, folder, files):
    expected = []
    for drop_name in {file.path.split("/")[0] for file in files}:
        rows = []
        for department in {feed.department for feed in FEEDS.values()}:
            expected_feeds = {
                feed.name for feed in FEEDS.values() if feed.department == department
            }
            received = [
                file
                for file in files
                if file.path.startswith(f"{drop_name}/") and file.feed in expected_feeds
            ]
            statuses = Counter(file.status for file in received)
            counts = [
                statuses["loaded"],
                statuses["failed"],
                statuses["skipped"],
                sum(len(file.staged_rows) for file in received),
            ]
            succeeded = not statuses["failed"] and (
                department != "business" or statuses["loaded"] > 0
            )
            rows.append(
                (
                    drop_name,
                    department,
                    *counts,
                    len(expected_feeds - {file.feed for file in received}),
                    succeeded,
                )
            )
        expected += [
            (*row, 20 * sum(department_row[-1] for department_row in rows))
            for row in rows
        ]
    assert_same_rows(collect_tuples(queries.ingest_summary(spark, folder)), expected)


def test_schema_drift(spark, folder, files):
    expected = []
    for feed in FEEDS.values():
        feed_files = [
            file for file in files if file.feed == feed.name and file.staged_rows
        ]
        file_counts = Counter(name for file in feed_files for name in file.columns)
        if feed_files:
            columns = {*file_counts, *feed.columns}
            expected += [
                (
                    feed.name,
                    name,
                    name in feed.columns,
                    file_counts[name],
                    len(feed_files) - file_counts[name],
                )
                for name in columns
            ]
    assert_same_rows(
        collect_tuples(queries.ingest_schema_drift(spark, folder)), expected
    )


def test_file_profiles(spark, folder, files):
    expected = []
    for file in files:
        row_count, columns = len(file.records), sorted(file.columns)
        duplicate_count = row_count - len(
            {tuple(record.get(name) for name in columns) for record in file.records}
        )
        for name in columns:
            values = [record.get(name) for record in file.records]
            flags = (None in values, row_count - len(set(values)) > row_count / 10)
            expected.append(
                (
                    file.file_id,
                    name,
                    row_count,
                    len(columns),
                    duplicate_count,
                    values.count(None),
                    *flags,
                )
            )
    assert_same_rows(
        collect_tuples(queries.profile_landed_files(spark, folder).drop("data_type")),
        expected,
    )


def test_cleanup_preserves_first_run(spark, folder, files):
    counts = Counter(
        (file.feed, file.landed_at < datetime(2024, 11, 1, 15))
        for file in files
        for _ in file.staged_rows
    )
    expected = [
        (
            feed,
            counts[feed, True] + counts[feed, False],
            counts[feed, False],
            counts[feed, True],
        )
        for feed in FEEDS
    ]
    assert_same_rows(
        collect_tuples(queries.failed_run_cleanup(spark, folder)), expected
    )


def test_daily_run_counts_staged_and_landed_rows(spark, folder, files, tmp_path):
    tables = {name: read_rows(folder, name) for name in STAGED_TABLES}
    new_rows = [
        (FEEDS[file.feed], row)
        for file in sorted(files, key=lambda file: file.file_id)
        for row in file.staged_rows
    ]
    for tiebreak_index, (feed, row) in enumerate(new_rows, start=10**12):
        tables[feed.staged_table].append(
            row | {"unnamed_0": tiebreak_index, "source": feed.source}
        )
    counts_sql = ", ".join(
        f"(SELECT count(*) FROM ({sql}))"
        for sql in (CUSTOMERS_SQL, CUSTOMERS_SQL, PRODUCTS_SQL, MERCHANTS_SQL)
    )
    expected = connect_duckdb(write_tables(tmp_path, **tables)).sql(
        f"""SELECT true, {counts_sql}, count(*), sum(net_amount), count(*) FILTER (order_date = '2024-11-01')
            FROM ({ORDER_FACT_SQL})"""
    )
    assert_same_rows(
        collect_tuples(daily_warehouse_run(spark, folder)), expected.fetchall()
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.ingest_departments,
        queries.ingest_summary,
        queries.ingest_schema_drift,
        queries.profile_landed_files,
    ],
)
def test_returns_empty_result_without_landed_files(spark, empty_folder, query):
    assert query(spark, empty_folder).isEmpty()
