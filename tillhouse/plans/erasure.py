"""Permanently erase customers' personal data while retaining their orders for reporting."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.functions.dates import timestamp_literal
from tillhouse.ingest.load import FEED_TABLES
from tillhouse.ingest.profile import FILE_PREVIEWS
from tillhouse.operators.frames import project
from tillhouse.operators.history import update_where
from tillhouse.session import run_concurrently
from tillhouse.sources.erased import ERASED_CUSTOMERS, select_erased, exclude_erased
from tillhouse.sources.feeds import FEEDS
from tillhouse.storage.merge import insert_new
from tillhouse.storage.retention import expire_immediately
from tillhouse.storage.store import TableStore
from tillhouse.storage.table import Table
from tillhouse.warehouse.dimensions import CUSTOMER

_CUSTOMER_FEED_TABLES = [
    FEED_TABLES[name]
    for name, feed in FEEDS.items()
    if feed.staged_table == CUSTOMER.listed_in
]
_PREVIEW_USER_ID_SQL = "cells['user_id']"


def erase_customers(
    store: TableStore, requests_df: DataFrame, run_at: datetime
) -> DataFrame:
    """Erase each requested ``customer_id`` from staging, file previews and the customer dimension.

    The IDs are recorded first, so later loads exclude these customers even if this job is
    interrupted, and a rerun completes the work. Keys and facts are unchanged. Older table versions
    expire immediately. The result lists their folders, and the erasure is complete only once
    any folders not marked as ``deleted`` have also been removed.
    """
    customer_ids_df = (
        requests_df.filter("customer_id IS NOT NULL").select("customer_id").distinct()
    )
    insert_new(
        store,
        ERASED_CUSTOMERS,
        project(customer_ids_df, "*", erased_at=timestamp_literal(run_at)),
        ["customer_id"],
    )
    delete_tasks = [
        partial(_delete_staged_records, store, table) for table in _CUSTOMER_FEED_TABLES
    ]
    run_concurrently(
        store.spark,
        [
            *delete_tasks,
            partial(_delete_previews, store),
            partial(_nullify_customer_attributes, store, run_at),
        ],
    )
    return expire_immediately(
        store, [*_CUSTOMER_FEED_TABLES, FILE_PREVIEWS, CUSTOMER.table]
    )


def _delete_staged_records(store: TableStore, table: Table) -> None:
    if run_ids := {
        run_id
        for (run_id,) in select_erased(store.read(table), store)
        .select("run_id")
        .distinct()
        .collect()
    }:
        store.replace_partitions(
            table, exclude_erased(store.read(table, run_ids), store), run_ids
        )


def _delete_previews(store: TableStore) -> None:
    if not select_erased(
        store.read(FILE_PREVIEWS), store, _PREVIEW_USER_ID_SQL
    ).isEmpty():
        store.replace(
            FILE_PREVIEWS,
            exclude_erased(store.read(FILE_PREVIEWS), store, _PREVIEW_USER_ID_SQL),
        )


def _nullify_customer_attributes(store: TableStore, run_at: datetime) -> None:
    erased_df = project(store.read(ERASED_CUSTOMERS), "customer_id", erased="true")
    customers_df = store.read(CUSTOMER.table).join(erased_df, "customer_id", "left")
    needs_erasure_sql = (
        f"erased AND coalesce({', '.join(CUSTOMER.attributes)}) IS NOT NULL"
    )
    if not customers_df.filter(needs_erasure_sql).isEmpty():
        assignments = dict.fromkeys(CUSTOMER.attributes, "NULL") | {
            "updated_at": timestamp_literal(run_at)
        }
        store.replace(
            CUSTOMER.table, update_where(customers_df, needs_erasure_sql, assignments)
        )
