"""Build the full star schema from staging and list its objects."""

import logging
from collections import Counter
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.functions.dates import DEFAULT_CALENDAR, Calendar
from tillhouse.ingest.load import FEED_TABLES
from tillhouse.marts.daily import DAILY_SALES, refresh_daily_sales
from tillhouse.marts.reporting import CUSTOMER_SEGMENTS
from tillhouse.marts.roas import CAMPAIGN_EFFECTIVENESS
from tillhouse.marts.view import read_from_catalog
from tillhouse.operators.frames import literal_frame
from tillhouse.session import run_concurrently
from tillhouse.sources.staging import Staging
from tillhouse.storage.store import TableStore
from tillhouse.storage.table import PRESENTATION, WAREHOUSE
from tillhouse.warehouse.campaigns import (
    FACT_CAMPAIGN_PERFORMANCE,
    apply_costs,
    reload_performance,
    get_latest_campaign_spend,
)
from tillhouse.warehouse.dimensions import (
    CUSTOMER,
    DIM_DATE,
    DIMENSION_TABLES,
    PRODUCT,
    load_dimensions,
)
from tillhouse.warehouse.order_loads import upsert_orders
from tillhouse.warehouse.orders import FACT_ORDERS
from tillhouse.warehouse.sales import FACT_SALES, reload_sales

log = logging.getLogger(__name__)

_STAR_OBJECTS_BY_LAYER = {
    "Dimensions": DIMENSION_TABLES,
    "Facts": (FACT_ORDERS, FACT_SALES, FACT_CAMPAIGN_PERFORMANCE),
    "Views": (CAMPAIGN_EFFECTIVENESS, CUSTOMER_SEGMENTS),
    "Materialized Views": (DAILY_SALES,),
}
_EXPECTED_NON_EMPTY_TABLES = (CUSTOMER.table, PRODUCT.table, DIM_DATE, FACT_ORDERS)


def create_tables(store: TableStore) -> None:
    """Create any missing staging and star schema tables, and register all of them in the catalog."""
    tables = (
        *FEED_TABLES.values(),
        *DIMENSION_TABLES,
        *_STAR_OBJECTS_BY_LAYER["Facts"],
        DAILY_SALES,
    )
    run_concurrently(store.spark, [partial(store.create, table) for table in tables])


def load_for_reporting(
    staging: Staging,
    store: TableStore,
    run_at: datetime,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> None:
    """Load the tables the reporting views depend on: the dimensions, then the order and campaign facts."""
    load_dimensions(staging, store, run_at, calendar)
    run_concurrently(
        store.spark,
        [
            partial(load_fact, staging, store, run_at, calendar)
            for load_fact in (upsert_orders, reload_performance)
        ],
    )


def build_star(
    staging: Staging,
    store: TableStore,
    run_at: datetime,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> None:
    """Load the dimensions, then all facts and the daily sales, and register the two standard views."""

    def load_orders_and_daily_sales() -> None:
        upsert_orders(staging, store, run_at, calendar)
        refresh_daily_sales(store)

    def load_campaign_facts() -> None:
        reload_performance(staging, store, run_at, calendar)
        apply_costs(get_latest_campaign_spend(staging), store, run_at)

    load_dimensions(staging, store, run_at, calendar)
    run_concurrently(
        store.spark,
        [
            load_orders_and_daily_sales,
            load_campaign_facts,
            partial(reload_sales, staging, store, run_at, calendar),
        ],
    )
    for view in _STAR_OBJECTS_BY_LAYER["Views"]:
        view.publish(store)


def list_star_objects(store: TableStore) -> DataFrame:
    """List the star schema objects in the catalog with their row counts. Warn if a required table is empty."""
    catalog_names = {
        name
        for layer in (WAREHOUSE, PRESENTATION)
        for name in store.catalog.names_in(layer)
    }
    registered = [
        (layer, relation)
        for layer, relations in _STAR_OBJECTS_BY_LAYER.items()
        for relation in relations
        if relation.name in catalog_names
    ]
    row_counts = run_concurrently(
        store.spark,
        [read_from_catalog(store, relation).count for _, relation in registered],
    )
    objects_per_layer = Counter(layer for layer, _ in registered)

    rows = []
    for (layer, relation), row_count in zip(registered, row_counts, strict=True):
        if not row_count and relation in _EXPECTED_NON_EMPTY_TABLES:
            log.warning("%s is empty", relation.name)
        rows.append(
            (relation.name, layer, row_count, not row_count, objects_per_layer[layer])
        )
    schema = {
        "object_name": "string",
        "layer": "string",
        "row_count": "bigint",
        "is_empty": "boolean",
        "layer_objects": "bigint",
    }
    return literal_frame(store.spark, rows, schema)
