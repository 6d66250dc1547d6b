"""End-to-end job tests: reruns, failures, restarts, publishing and the CLI. All input files are synthetic."""

from datetime import date, datetime
from functools import partial

import pytest

from tests.helpers import (
    assert_same_rows,
    make_landed_files,
    make_staging,
    collect_tuples,
    write_tables,
)
from tillhouse import cli
from tillhouse.ingest.load import DISCARDED_LOADS, FEED_TABLES, with_ingested
from tillhouse.marts import reporting, roas
from tillhouse.marts.view import read_from_catalog
from tillhouse.operators.frames import with_sql_columns
from tillhouse.plans import daily_run, publishing
from tillhouse.plans.daily_run import RUN_METRICS, load_day
from tillhouse.plans.queries import daily_warehouse_run
from tillhouse.plans.star_build import load_for_reporting
from tillhouse.quality.checks import CHECKED_TABLES
from tillhouse.quality.gate import (
    QUALITY_ISSUES,
    REPORT_FOLDER,
    QualityGateError,
    enforce_quality,
)
from tillhouse.quality.metrics import reconcile_by_month
from tillhouse.quality.staging_checks import StagingError
from tillhouse.schedule import RUN_AT
from tillhouse.session import run_concurrently
from tillhouse.sources.staging import Staging
from tillhouse.storage.store import TableStore
from tillhouse.warehouse.campaigns import apply_costs, get_latest_campaign_spend
from tillhouse.warehouse.dimensions import CUSTOMER, DIM_DATE, PRODUCT, STAFF
from tillhouse.warehouse.live import VirtualStarSchema
from tillhouse.warehouse.order_loads import upsert_orders
from tillhouse.warehouse.orders import FACT_ORDERS, ORDER_COLUMNS

DAY = date(2024, 3, 1)
LANDED_CONTENTS = {
    "d/business/product_list_1.csv": b"product_id,product_name\nPRODUCT1,kettle\n",
    "d/customer_management/user_data_1.json": b'[{"user_id": "USER1", "name": "Orla"}]',
    "d/enterprise/staff_data_1.csv": b"staff_id\nSTAFF1\n",
    "d/enterprise/order_with_merchant_data_1.csv": b"order_id,merchant_id,staff_id\na,MERCHANT1,STAFF1\n",
    "d/marketing/transactional_campaign_data_1.csv": b"order_id,campaign_id,availed\na,CAMPAIGN1,1\n",
    "d/operations/order_data_1.csv": b"order_id,user_id,transaction_date\na,USER1,2024-03-01\n",
    "d/operations/line_item_data_prices_1.csv": b"order_id,price,quantity\na,2.50,4pcs\n",
}
METRICS = [(True, 1, 1, 1, 1, 1, 10, 1, DAY)]


def run_daily_load(store, without=None):
    files = make_landed_files(
        store.spark,
        {
            path: content
            for path, content in LANDED_CONTENTS.items()
            if not without or without not in path
        },
    )
    load_day(make_staging(store.spark), files, store, DAY)


def test_daily_load_is_idempotent(store):
    run_daily_load(store)
    tables = (*FEED_TABLES.values(), *CHECKED_TABLES)
    assert all(store.exists(table) for table in tables)
    rows_before = [collect_tuples(store.read(table)) for table in tables]
    run_daily_load(store)
    for table, rows in zip(tables, rows_before, strict=True):
        assert_same_rows(collect_tuples(store.read(table)), rows)
    assert collect_tuples(store.read(RUN_METRICS)) == METRICS


def test_next_day_loads_incrementally(spark, store):
    run_daily_load(store)
    next_day = datetime(2024, 3, 2)
    files = make_landed_files(
        spark,
        {"e/operations/order_data_1.csv": b"order_id,transaction_date\nb,2024-03-02\n"},
        next_day,
    )
    load_day(make_staging(spark), files, store, next_day)
    assert dict(collect_tuples(store.read(FACT_ORDERS), "order_id", "updated_at")) == {
        "a": datetime(2024, 3, 1),
        "b": next_day,
    }
    assert sorted(
        collect_tuples(store.read(RUN_METRICS), "total_orders", "todays_orders")
    ) == [(1, 1), (2, 1)]


def test_daily_loads_match_full_upserts_despite_backdated_files_and_failed_run(
    spark, store, monkeypatch
):
    def fail_quality_gate(*_):
        raise ZeroDivisionError

    headers_path = "d/operations/order_data_1.csv"
    full_load_store = TableStore.fresh(spark)
    daily_contents = [
        LANDED_CONTENTS,
        {
            headers_path: b"order_id,user_id,transaction_date\nb,USER2,2024-01-05\nc,USER1,2024-02-05\n"
        },
        {
            "d/operations/line_item_data_prices_1.csv": b"order_id,price,quantity\nb,99.00,1\n"
        },
        {headers_path: b"order_id,transaction_date\nc,tbd\n"},
        {
            headers_path: b"order_id,transaction_date\na,tbd\n",
            "d/c/user_job_1.csv": b"user_id\nUSER2\n",
        },
        {},
    ]
    for day_offset, contents in enumerate(daily_contents):
        day = datetime(2024, 3, 1 + day_offset)
        partitions_before = store.version(FACT_ORDERS).folders
        files = make_landed_files(spark, contents, datetime(2020, 1, 1 + day_offset))
        if day_offset == 2:
            with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
                patch.setattr(daily_run, "enforce_quality", fail_quality_gate)
                load_day(make_staging(spark), files, store, day)
            continue
        load_day(make_staging(spark), files, store, day)
        load_for_reporting(
            with_ingested(make_staging(spark), store), full_load_store, day
        )
        assert_same_rows(
            *(
                collect_tuples(s.read(FACT_ORDERS), *ORDER_COLUMNS)
                for s in (store, full_load_store)
            )
        )
    assert dict(collect_tuples(store.read(FACT_ORDERS), "order_id", "customer_id")) == {
        "a": 1,
        "b": 2,
        "c": 1,
    }
    assert store.version(FACT_ORDERS).folders == partitions_before


def test_backfilled_source_rows_are_loaded_into_fact_table(spark, store, tmp_path):
    for order_ids in (["old"], ["old", "added"]):
        folder = write_tables(
            tmp_path,
            order_headers=[
                {"order_id": order_id, "transaction_date": DAY}
                for order_id in order_ids
            ],
        )
        load_day(
            Staging.from_folder(spark, folder),
            make_landed_files(spark, LANDED_CONTENTS),
            store,
            DAY,
        )
    assert store.read(FACT_ORDERS).count() == 3
    assert (
        Staging.from_folder(spark, folder).fingerprint()
        == Staging.from_folder(spark, folder).fingerprint()
    )


def test_monthly_totals_reconcile_after_crash_before_commit(spark, store, monkeypatch):
    def interrupt_fact_commit(table, *args):
        if table.name == FACT_ORDERS.name and args[1]:
            raise KeyboardInterrupt
        TableStore._commit(store, table, *args)

    monkeypatch.setattr(store, "_commit", interrupt_fact_commit)
    with pytest.raises(KeyboardInterrupt):
        run_daily_load(store)
    reopened_store = TableStore(spark, store.folder.root)
    assert collect_tuples(reconcile_by_month(reopened_store)) == []
    run_daily_load(reopened_store)
    assert collect_tuples(reconcile_by_month(reopened_store)) == [(DAY, 1, 10, 1, 0)]


def test_full_reload_rejects_empty_staging(spark, store):
    upsert_orders(
        make_staging(spark, order_headers=[{"order_id": "a", "transaction_date": DAY}]),
        store,
        RUN_AT,
    )
    assert (
        cli.main(
            [
                "orders",
                "--mode",
                "full-reload",
                "--warehouse",
                store.folder.root,
                "--catalog",
                "refused",
            ]
        )
        == 1
    )
    assert store.read(FACT_ORDERS).count() == 1


@pytest.mark.parametrize(
    ("missing_feed", "stop"),
    [("product_list", StagingError), ("staff_data", QualityGateError)],
)
def test_failed_run_rolls_back_staged_rows_and_retry_succeeds(
    store, missing_feed, stop
):
    with pytest.raises(stop):
        run_daily_load(store, without=missing_feed)
    assert collect_tuples(store.read(RUN_METRICS)) == [(False, *[None] * 7, DAY)]
    assert not any(store.partitions(table) for table in FEED_TABLES.values())
    assert store.read(DISCARDED_LOADS).count() == len(LANDED_CONTENTS) - 1
    assert store.read(FACT_ORDERS).isEmpty() == (stop is StagingError)
    run_daily_load(store)
    assert collect_tuples(store.read(RUN_METRICS)) == METRICS


def test_interrupted_run_resumes_after_last_completed_step(spark, store, monkeypatch):
    def raise_interrupt(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(daily_run, "catch_up_orders", raise_interrupt)
        run_daily_load(store)
    for finished_step in ("ingest_files", "load_dimensions"):
        monkeypatch.setattr(
            daily_run,
            finished_step,
            lambda *_: pytest.fail("A finished step ran again."),
        )
    run_daily_load(TableStore(spark, store.folder.root))
    assert collect_tuples(store.read(RUN_METRICS)) == METRICS


def test_daily_run_reports_failure_for_empty_source(spark, empty_folder):
    assert collect_tuples(daily_warehouse_run(spark, empty_folder)) == [
        (False, *[None] * 7)
    ]


def test_quality_gate_records_all_injected_issues_before_raising(store):
    run_daily_load(store)
    store.drop(STAFF.table)
    store.replace(CUSTOMER.table, store.read(CUSTOMER.table).limit(0))
    store.replace(
        PRODUCT.table,
        store.read(PRODUCT.table).unionAll(
            with_sql_columns(store.read(PRODUCT.table), product_name="NULL")
        ),
    )
    store.replace(
        DIM_DATE,
        with_sql_columns(
            store.read(DIM_DATE), date_key="if(date_key < 20200103, NULL, date_key)"
        ),
    )
    store.replace(
        FACT_ORDERS,
        with_sql_columns(store.read(FACT_ORDERS), net_amount="-1", quantity="0"),
    )
    checked_at = datetime(2024, 2, 29)
    with pytest.raises(QualityGateError, match="dim_staff does not exist") as exc_info:
        enforce_quality(store, checked_at)
    assert len(exc_info.value.results) == 36
    expected = [
        ("exists", "dim_staff", "", "CRITICAL", 1),
        ("row_count", "dim_customer", "", "CRITICAL", 1),
        ("orphans", "fact_orders", "customer_key", "CRITICAL", 1),
        ("nulls", "dim_date", "date_key", "CRITICAL", 2),
        ("nulls", "dim_product", "product_name", "HIGH", 1),
        ("duplicates", "dim_product", "product_id", "HIGH", 1),
        ("rule", "fact_orders", "net_amount", "HIGH", 1),
        ("rule", "fact_orders", "quantity", "HIGH", 1),
        ("rule", "fact_orders", "order_date", "MEDIUM", 1),
    ]
    assert_same_rows(
        collect_tuples(store.read(QUALITY_ISSUES).drop("load_id")),
        [(*issue, checked_at) for issue in expected],
    )
    assert "27 of 36 checks passed" in store.folder.read_text(
        f"{REPORT_FOLDER}/{store.folder.list(REPORT_FOLDER)[0]}"
    )


def test_published_views_reflect_later_loads(spark, named_store, edge_folder):
    staging = Staging.from_folder(spark, edge_folder)
    publishing.publish_presentation(named_store)
    publishing.publish_roas(get_latest_campaign_spend(staging), named_store, RUN_AT)
    publishing.publish_time_series(named_store)
    load_for_reporting(staging, named_store, RUN_AT)
    apply_costs(get_latest_campaign_spend(staging), named_store, RUN_AT)
    virtual_star = VirtualStarSchema(staging)

    def check_view(view):
        assert_same_rows(
            collect_tuples(read_from_catalog(named_store, view)),
            collect_tuples(view.over(virtual_star)),
        )
        assert "card" not in str(read_from_catalog(named_store, view).columns)

    views = (*reporting.REPORTING_VIEWS, *roas.ROAS_VIEWS, *roas.TIME_SERIES_VIEWS)
    run_concurrently(spark, [partial(check_view, view) for view in views])


def test_cli_runs_pipeline_from_landing_folder_to_published_reports(
    spark, tmp_path, capsys
):
    def run_cli(*args):
        folder_args = [
            "--warehouse",
            str(tmp_path / "out"),
            "--landing",
            str(tmp_path / "in"),
        ]
        return cli.main(
            [*args, *folder_args, "--run-date", str(DAY), "--catalog", "by_hand"]
        )

    for path, content in LANDED_CONTENTS.items():
        (tmp_path / "in" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / path).write_bytes(content)
    (tmp_path / "costs.csv").write_text("campaign_name,spend\nUnknown Campaign,4\n")

    assert run_cli("dimensions") == run_cli("quality") == 1
    steps = ["setup", "profile", "ingest --run-id trial", "discard --run-id trial"]
    steps += ["daily", "dimensions", "orders --mode valid-lines"]
    steps += [
        "build",
        "quality",
        "publish",
        f"roas --cost-list {tmp_path / 'costs.csv'}",
        "sizes",
    ]
    steps += [
        f"holidays --holiday-list {tmp_path / 'days.csv'}",
        "publish --full",
        "retention",
    ]
    steps += [f"erase --requests {tmp_path / 'requests.csv'}"]
    (tmp_path / "days.csv").write_text("year,month,day\n,3,1\n")
    (tmp_path / "requests.csv").write_text("customer_id\n1\n")
    assert [step for step in steps if run_cli(*step.split())] == []
    assert collect_tuples(
        spark.table("by_hand_presentation.daily_sales"), "date_category"
    ) == [("Holiday",)]
    assert collect_tuples(spark.table("by_hand_warehouse.dim_customer"), "name") == [
        (None,)
    ]
    assert collect_tuples(
        spark.table("by_hand_presentation.campaign_roas"), "roas"
    ) == [(2.5,)]
    assert run_cli("report", "--view", "campaign_roas") == 0
    assert "Good (2-3x)" in capsys.readouterr().out
