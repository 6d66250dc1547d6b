"""Tests for restarting a load that was interrupted while writing the order fact table. All rows are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.helpers import (
    assert_same_rows,
    counted_work,
    make_staging,
    collect_tuples,
    write_tables,
)
from tillhouse.plans.daily_run import load_warehouse
from tillhouse.plans.ledger import RunLedger
from tillhouse.sources.staging import Staging
from tillhouse.storage.store import TableStore
from tillhouse.storage.table import AUDIT, Table
from tillhouse.warehouse.dimensions import CUSTOMER, load_dimension
from tillhouse.warehouse.order_loads import upsert_orders
from tillhouse.warehouse.orders import FACT_ORDERS

JANUARY = datetime(2024, 1, 1)
JUNE = datetime(2024, 6, 1)
DAY = date(2023, 1, 5)
PENDING_TABLE = Table(AUDIT, "pending_warehouse_fact_orders", {})

HEADERS = [
    {"order_id": "stays", "transaction_date": DAY, "user_id": "USER1"},
    {"order_id": "moves", "transaction_date": date(2023, 2, 5)},
    {"order_id": "loses its date", "transaction_date": DAY},
    {"order_id": "loses its date", "loaded_at": JANUARY},
    *(
        {"order_id": order_id, "transaction_date": DAY, "loaded_at": JANUARY}
        for order_id in ("moves", "new", "new", "", None)
    ),
]
LINES = [
    {"order_id": order_id, "price": Decimal(1), "quantity": "2pcs"}
    for order_id in ("new", None)
] * 500
EXPECTED_ORDERS = {
    "stays": (None, 1, JANUARY, JANUARY),
    "moves": (None, 1, JANUARY, JUNE),
    "loses its date": (None, 1, JANUARY, JANUARY),
    "new": (None, 1000, JUNE, JUNE),
    "": (None, 1, JUNE, JUNE),
}


class FailingFactCommitStore(TableStore):
    def _commit(self, table, *args):
        if table.name == FACT_ORDERS.name:
            raise KeyboardInterrupt
        super()._commit(table, *args)


def start(store, source, store_cls=TableStore):
    """Run the second load with a new store instance, so only persisted state carries over."""
    reopened_store = store_cls(store.spark, store.folder.root)
    load_warehouse(
        Staging.from_folder(store.spark, source),
        reopened_store,
        JUNE,
        RunLedger(reopened_store, "second"),
    )


def assert_fact_orders_equal(store, expected):
    columns = (
        "order_id",
        "order_date",
        "customer_id",
        "quantity",
        "created_at",
        "updated_at",
    )
    assert_same_rows(
        collect_tuples(store.read(FACT_ORDERS), *columns),
        [(order_id, DAY, *row) for order_id, row in expected.items()],
    )


@pytest.fixture
def source(spark, store, tmp_path):
    """Complete the first load, interrupt the second at the fact commit, and return the source folder."""
    folder = write_tables(tmp_path, order_headers=HEADERS, line_prices=LINES)
    upsert_orders(
        Staging.from_folder(spark, folder).loaded_before(JANUARY), store, JANUARY
    )
    with pytest.raises(KeyboardInterrupt):
        start(store, folder, FailingFactCommitStore)
    return folder


def test_restarts_do_not_reread_source_feeds(spark, store, source):
    with counted_work(spark) as metrics:
        with pytest.raises(KeyboardInterrupt):
            start(store, source, FailingFactCommitStore)
        assert store.version(FACT_ORDERS).number == 1
        start(store, source)
    assert_fact_orders_equal(store, EXPECTED_ORDERS)
    assert metrics["read"] < len(LINES)
    assert (
        not store.exists(PENDING_TABLE)
        and len(store.unused_folders(PENDING_TABLE)) == 1
    )


def test_restart_loads_newly_staged_rows_and_deletes_only_its_own_pending_changes(
    store, source
):
    interrupted_run_paths = [
        store.folder.path(folder)
        for folder in store.version(PENDING_TABLE).folders.values()
    ]
    write_tables(
        source,
        order_headers=[*HEADERS, {"order_id": "late", "transaction_date": DAY}],
        line_prices=LINES,
    )
    start(store, source)
    assert_fact_orders_equal(store, EXPECTED_ORDERS | {"late": (None, 1, JUNE, JUNE)})
    assert store.unused_folders(PENDING_TABLE) == interrupted_run_paths


def test_restart_uses_dimension_rows_loaded_after_interruption(spark, store, source):
    load_dimension(
        CUSTOMER,
        make_staging(spark, customer_records=[{"user_id": "USER1", "source": "job"}]),
        store,
        JUNE,
    )
    start(store, source)
    assert_fact_orders_equal(store, EXPECTED_ORDERS | {"stays": (1, 1, JANUARY, JUNE)})


def test_restart_does_not_duplicate_order_inserted_after_interruption(
    spark, store, source
):
    header = {"order_id": "new", "transaction_date": date(2023, 9, 5)}
    upsert_orders(make_staging(spark, order_headers=[header]), store, JANUARY)
    start(store, source)
    assert_fact_orders_equal(
        store, EXPECTED_ORDERS | {"new": (None, 1000, JANUARY, JUNE)}
    )
