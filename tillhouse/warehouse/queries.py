"""Entry points that run dimension and fact loads on a folder of staged tables.

Each loads a fresh store and returns the stored result.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import DEFAULT_CALENDAR, Calendar
from tillhouse.operators.frames import project
from tillhouse.schedule import LAST_MONTH_START, RUN_AT, YEAR_START, YEARLY_RUNS
from tillhouse.sources.staging import Staging
from tillhouse.storage.store import TableStore
from tillhouse.warehouse import campaigns, dimensions, order_loads, orders, sales
from tillhouse.warehouse.dimensions import (
    CAMPAIGN,
    CUSTOMER,
    DIMENSIONS,
    MERCHANT,
    PRODUCT,
    STAFF,
    Dimension,
    load_dimension,
    load_dimensions,
)
from tillhouse.warehouse.headers import FIRST_HEADERS, append_new_orders
from tillhouse.warehouse.key_map import CUSTOMER_KEYS, extend_customer_keys
from tillhouse.warehouse.orders import FACT_ORDERS, ORDER_COLUMNS

FactLoad = Callable[[Staging, TableStore, datetime], object]


def dim_date_load(
    spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Load the date dimension twice to exercise idempotency, and warn about order headers it does not cover."""
    store = TableStore.fresh(spark, in_catalog=True)
    for _ in range(2):
        dimensions.load_calendar(store, RUN_AT, calendar)
    dimensions.check_calendar_coverage(Staging.from_folder(spark, folder), store)
    return store.read(dimensions.DIM_DATE).drop("created_at")


def calendar_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date dimension with daily order counts, to reveal gaps in the order feed."""
    store = TableStore.fresh(spark)
    dimensions.load_calendar(store, RUN_AT)
    headers = orders.get_latest_headers(Staging.from_folder(spark, folder), [])
    daily_counts = project(
        headers.groupBy("transaction_date").count(),
        full_date="transaction_date",
        orders="count",
    )
    dim_date = store.read(dimensions.DIM_DATE).drop("created_at")
    return project(
        dim_date.join(daily_counts, "full_date", "left"),
        *dim_date.columns,
        orders="coalesce(orders, 0)",
    )


def dim_customer_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load one row per customer, merging profile, job and card records."""
    return _load_and_read_dimension(spark, folder, CUSTOMER)


def dim_product_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load one row per product in the staged catalogue."""
    return _load_and_read_dimension(spark, folder, PRODUCT)


def dim_merchant_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load one row per merchant referenced by an order."""
    return _load_and_read_dimension(spark, folder, MERCHANT)


def dim_staff_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load one row per staff member, with name and role."""
    return _load_and_read_dimension(spark, folder, STAFF)


def dim_campaign_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load one row per campaign referenced by a transaction."""
    return _load_and_read_dimension(spark, folder, CAMPAIGN)


def dimension_load_all(spark: SparkSession, folder: str) -> DataFrame:
    """Load all six dimensions twice and return a summary report. The second load must not add rows."""
    staging = Staging.from_folder(spark, folder)
    store = TableStore.fresh(spark, in_catalog=True)
    for _ in range(2):
        load_dimensions(staging, store, RUN_AT)
    dimensions.verify_and_analyze(store)
    return dimensions.build_dimension_report(store)


def dim_product_upsert(
    spark: SparkSession, folder: str, since: datetime = YEAR_START
) -> DataFrame:
    """Load the product dimension as of ``since``, then upsert the catalogue rows staged from then on."""
    staging = Staging.from_folder(spark, folder)
    store = TableStore.fresh(spark)
    load_dimension(PRODUCT, staging.loaded_before(since), store, since)
    load_dimension(PRODUCT, staging.loaded_since(since), store, RUN_AT)
    columns = (PRODUCT.key, PRODUCT.id, *PRODUCT.attributes)
    return project(
        store.read(PRODUCT.table),
        *columns,
        created_on="date(created_at)",
        updated_on="date(updated_at)",
    )


def dim_customer_history_merge(
    spark: SparkSession, folder: str, run_times: Sequence[datetime] = YEARLY_RUNS
) -> DataFrame:
    """Build SCD Type 2 customer history over a series of runs, each reading the data staged before it."""
    staging = Staging.from_folder(spark, folder)
    store = TableStore.fresh(spark)
    for run_at in run_times:
        load_dimension(
            CUSTOMER, staging.loaded_before(run_at), store, run_at, keep_history=True
        )
    dimensions.require_one_current_row(store, [CUSTOMER])
    return store.read(CUSTOMER.table).drop(*dimensions.AUDIT_COLUMNS)


def dim_product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the full product version history from all catalogue loads."""
    store = TableStore.fresh(spark)
    dimensions.rebuild_product_history(Staging.from_folder(spark, folder), store)
    return store.read(dimensions.PRODUCT_HISTORY)


def surrogate_keys_extend(
    spark: SparkSession, folder: str, since: datetime = YEAR_START
) -> DataFrame:
    """Build the dense customer key map as of ``since``, then extend it with customers staged from then on."""
    staging = Staging.from_folder(spark, folder)
    store = TableStore.fresh(spark)
    extend_customer_keys(staging.loaded_before(since), store, batch=1)
    extend_customer_keys(staging.loaded_since(since), store, batch=2)
    return store.read(CUSTOMER_KEYS).drop("load_id")


def campaign_cost_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored campaign with its cost, matched by campaign name."""
    campaign_costs = _load_campaigns_with_costs(spark, folder).read(
        campaigns.DIM_CAMPAIGN_WITH_COSTS
    )
    return campaign_costs.select(
        "campaign_id", "campaign_name", "campaign_cost", "cost_type"
    )


def fact_campaign_cost_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append the advertising cost entries twice. The second append must not create duplicates."""
    store = _load_campaigns_with_costs(spark, folder)
    for _ in range(2):
        campaigns.append_cost_entries(store, RUN_AT)
    return store.read(campaigns.FACT_CAMPAIGN_COST).select(
        "campaign_id", "cost_date", "cost_category", "cost_amount"
    )


def fact_campaign_performance_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the campaign performance fact table, with one row per campaign and order."""
    staging = Staging.from_folder(spark, folder)
    store = TableStore.fresh(spark)
    load_dimension(CAMPAIGN, staging, store, RUN_AT)
    campaigns.reload_performance(staging, store, RUN_AT)
    return store.read(campaigns.FACT_CAMPAIGN_PERFORMANCE).select(
        "campaign_id",
        "order_id",
        "transaction_date",
        "estimated_arrival_date",
        "availed",
        "conversion_flag",
    )


def order_line_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's line totals, including the fact table gross and the exact sum of its lines."""
    return orders.compute_line_totals(Staging.from_folder(spark, folder)["line_prices"])


def fact_orders_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the order fact table using the standard rules."""
    return (
        _load_warehouse(spark, folder, order_loads.upsert_orders)
        .read(FACT_ORDERS)
        .selectExpr(*ORDER_COLUMNS)
    )


def fact_orders_full_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Fully reload the order fact table, including orders dated outside the calendar."""
    load_fact = partial(order_loads.reload_orders, rules=orders.FULL_RELOAD_RULES)
    return (
        _load_warehouse(spark, folder, load_fact, in_catalog=True)
        .read(FACT_ORDERS)
        .selectExpr(*ORDER_COLUMNS)
    )


def fact_orders_valid_lines_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the order fact table using only complete price lines and well-formed IDs."""
    load_fact = partial(order_loads.reload_orders, rules=orders.VALID_LINES_RULES)
    return (
        _load_warehouse(spark, folder, load_fact, in_catalog=True)
        .read(FACT_ORDERS)
        .selectExpr(*ORDER_COLUMNS)
    )


def fact_orders_upsert(
    spark: SparkSession, folder: str, since: datetime = YEAR_START
) -> DataFrame:
    """Load orders as of ``since``, upsert a later run, and return each order with its merge action."""
    return _merge_and_read_orders(
        spark, folder, since, order_loads.upsert_orders, untouched="kept"
    )


def fact_orders_changed_only(
    spark: SparkSession, folder: str, since: datetime = YEAR_START
) -> DataFrame:
    """Load orders as of ``since``, upsert a later run's tracked changes, and return each order with its merge action."""
    return _merge_and_read_orders(
        spark, folder, since, order_loads.upsert_changed_orders, untouched="unchanged"
    )


def fact_orders_incremental(
    spark: SparkSession, folder: str, since: datetime = LAST_MONTH_START
) -> DataFrame:
    """Load orders as of ``since``, then recompute only those affected by later data. The result matches a full load."""
    staging = Staging.from_folder(spark, folder)
    store = TableStore.fresh(spark)
    for (snapshot, manifest), run_at in zip(
        staging.in_two_loads(since), (since, RUN_AT), strict=True
    ):
        load_dimensions(snapshot, store, run_at)
        order_loads.catch_up_orders(
            snapshot, manifest, store, run_at, drop_undated=True
        )
    return store.read(FACT_ORDERS).selectExpr(*ORDER_COLUMNS)


def fact_sales_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the line-level sales fact table."""
    facts = _load_warehouse(spark, folder, sales.reload_sales).read(sales.FACT_SALES)
    return facts.selectExpr(
        "order_id",
        "line_no",
        *(d.id for d in DIMENSIONS),
        "order_date_key",
        *sales.LINE_MEASURES,
    )


def orders_insert_new_only(spark: SparkSession, folder: str) -> DataFrame:
    """Append staged headers one load year at a time, keeping only the first header received for each order."""
    headers = Staging.from_folder(spark, folder)["order_headers"]
    store = TableStore.fresh(spark)
    for (year,) in sorted(headers.selectExpr("year(loaded_at)").distinct().collect()):
        year_start = f"TIMESTAMP_NTZ '{year:04d}-01-01'"
        year_end = f"TIMESTAMP_NTZ '{year:04d}-12-31 23:59:59.999999'"
        append_new_orders(
            headers.filter(f"loaded_at BETWEEN {year_start} AND {year_end}"), store
        )
    return store.read(FIRST_HEADERS).drop("unnamed_0", "load_id")


def _load_and_read_dimension(
    spark: SparkSession, folder: str, dimension: Dimension
) -> DataFrame:
    store = TableStore.fresh(spark)
    load_dimension(dimension, Staging.from_folder(spark, folder), store, RUN_AT)
    return store.read(dimension.table).selectExpr(
        dimension.key, dimension.id, *dimension.attributes, "is_current"
    )


def _load_campaigns_with_costs(spark: SparkSession, folder: str) -> TableStore:
    staging = Staging.from_folder(spark, folder)
    store = TableStore.fresh(spark)
    load_dimension(CAMPAIGN, staging, store, RUN_AT)
    campaigns.assign_costs(campaigns.get_latest_campaign_spend(staging), store, RUN_AT)
    return store


def _load_warehouse(
    spark: SparkSession, folder: str, load_fact: FactLoad, in_catalog: bool = False
) -> TableStore:
    staging = Staging.from_folder(spark, folder)
    store = TableStore.fresh(spark, in_catalog)
    load_dimensions(staging, store, RUN_AT)
    load_fact(staging, store, RUN_AT)
    return store


def _merge_and_read_orders(
    spark: SparkSession,
    folder: str,
    since: datetime,
    load_fact: FactLoad,
    untouched: str,
) -> DataFrame:
    staging = Staging.from_folder(spark, folder)
    store = TableStore.fresh(spark)
    for snapshot, run_at in ((staging.loaded_before(since), since), (staging, RUN_AT)):
        load_dimensions(snapshot, store, run_at)
        load_fact(snapshot, store, run_at)
    return order_loads.with_merge_action(
        store.read(FACT_ORDERS), RUN_AT, untouched
    ).selectExpr(*ORDER_COLUMNS, "action")
