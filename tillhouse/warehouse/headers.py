"""Insert-only table of order headers as first received. Later corrections are not applied."""

from pyspark.sql import DataFrame

from tillhouse.operators.latest import get_earliest_rows
from tillhouse.sources.feeds import ORDER_TABLES
from tillhouse.storage.merge import insert_new
from tillhouse.storage.store import TableStore
from tillhouse.storage.table import WAREHOUSE, Table

HEADER_COLUMNS = ORDER_TABLES["order_headers"]
HEADER_VALUE_COLUMNS = [name for name in HEADER_COLUMNS if name != "order_id"]

FIRST_HEADERS = Table(
    WAREHOUSE,
    "first_order_headers",
    {**HEADER_COLUMNS, "load_id": "string"},
    partition_by="load_id",
)


def append_new_orders(headers: DataFrame, store: TableStore) -> None:
    """Append the earliest header for each order in the batch, skipping orders already in the table."""
    earliest_headers = get_earliest_rows(
        headers.filter("order_id IS NOT NULL"), ["order_id"], HEADER_VALUE_COLUMNS
    )
    insert_new(store, FIRST_HEADERS, earliest_headers, ["order_id"])
