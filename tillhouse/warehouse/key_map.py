"""Dense (gap-free) customer surrogate keys, for consumers that use the key as an index."""

from tillhouse.operators.frames import project
from tillhouse.operators.keys import get_max_key, with_dense_keys
from tillhouse.sources.staging import Staging
from tillhouse.storage.scratch import ScratchSpace
from tillhouse.storage.store import TableStore
from tillhouse.storage.table import WAREHOUSE, Table
from tillhouse.warehouse.dimensions import CUSTOMER

CUSTOMER_KEYS = Table(
    WAREHOUSE,
    "customer_keys",
    {
        "customer_id": "bigint",
        "customer_key": "bigint",
        "batch": "int",
        "load_id": "string",
    },
    partition_by="load_id",
)


def extend_customer_keys(staging: Staging, store: TableStore, batch: int) -> None:
    """Append sequential keys for new customers in ascending ID order, starting after the current maximum key."""
    customer_ids = project(
        staging["customer_records"], customer_id=CUSTOMER.number("user_id")
    ).filter("customer_id IS NOT NULL")
    existing_keys = store.read(CUSTOMER_KEYS)
    new_ids = customer_ids.distinct().join(existing_keys, "customer_id", "left_anti")
    with ScratchSpace(store.spark) as scratch:
        new_keys = with_dense_keys(
            new_ids,
            "customer_key",
            "customer_id",
            get_max_key(existing_keys, "customer_key"),
            scratch,
        )
        store.append(CUSTOMER_KEYS, project(new_keys, "*", batch=str(batch)))
