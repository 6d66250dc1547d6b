"""Load strategies for the order fact table: upsert, full reload and incremental."""

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Row

from tillhouse.functions.dates import DEFAULT_CALENDAR, Calendar, timestamp_literal
from tillhouse.functions.numbers import percent
from tillhouse.operators.frames import project, union_all
from tillhouse.operators.lookup import lookup_join
from tillhouse.sources.feeds import ORDER_TABLES
from tillhouse.sources.staging import LoadManifest, Staging
from tillhouse.storage.merge import any_column_differs, upsert
from tillhouse.storage.scratch import ScratchSpace
from tillhouse.storage.store import TableStore
from tillhouse.warehouse.dimensions import AUDIT_COLUMNS, DIMENSIONS
from tillhouse.warehouse.orders import (
    CHANGE_TRACKING_RULES,
    FACT_ORDERS,
    STANDARD_RULES,
    OrderRules,
    build_order_facts,
)

log = logging.getLogger(__name__)

CHANGE_TRACKING_COLUMNS = (
    *(dimension.id for dimension in DIMENSIONS),
    "delivery_status",
    "quantity",
)
_DATE_COLUMNS = ("order_date", "order_date_key", "month_key")
_VALUE_COLUMNS = tuple(
    name for name in FACT_ORDERS.columns if name not in ("order_id", *AUDIT_COLUMNS)
)


def upsert_orders(
    staging: Staging,
    store: TableStore,
    run_at: datetime,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> None:
    """Upsert every staged order. Nothing is deleted."""
    facts = build_order_facts(staging, store, STANDARD_RULES, calendar)
    upsert(
        store,
        FACT_ORDERS,
        _with_audit_timestamps(facts, run_at),
        "order_id",
        keep=["created_at"],
    )


def upsert_changed_orders(
    staging: Staging,
    store: TableStore,
    run_at: datetime,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> None:
    """Insert new orders and update those where a tracked column changed. Existing order dates are preserved."""
    facts = _with_audit_timestamps(
        build_order_facts(staging, store, CHANGE_TRACKING_RULES, calendar), run_at
    )
    upsert(
        store,
        FACT_ORDERS,
        facts,
        "order_id",
        any_column_differs(CHANGE_TRACKING_COLUMNS),
        keep=["created_at", *_DATE_COLUMNS],
    )


def reload_orders(
    staging: Staging,
    store: TableStore,
    run_at: datetime,
    rules: OrderRules,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> Row:
    """Overwrite the fact table, refresh its statistics, then log and return its :func:`build_load_report` row."""
    store.replace(
        FACT_ORDERS,
        _with_audit_timestamps(
            build_order_facts(staging, store, rules, calendar), run_at
        ),
    )
    store.analyze(FACT_ORDERS)
    report = build_load_report(store.read(FACT_ORDERS)).first()
    log.info("Order fact reloaded: %s", report.asDict())
    return report


def catch_up_orders(
    staging: Staging,
    manifest: LoadManifest | None,
    store: TableStore,
    run_at: datetime,
    calendar: Calendar = DEFAULT_CALENDAR,
    drop_undated: bool = False,
    run_id: str | None = None,
) -> None:
    """Incrementally sync the fact table with staging, rewriting only month partitions with changed orders.

    Each table version records the ``manifest`` and dimension keys it was built from. Only orders
    with a row in an unprocessed load, or with a newly added dimension member, are recomputed,
    regardless of row timestamps. Historical data is scanned for these orders, but is not shuffled
    as long as they are few. All orders are recomputed if a previous input is missing or unknown.

    If a correction invalidates an order's date, the order is left unchanged unless ``drop_undated`` is set.

    When retried with the same ``run_id`` and input, a load that had already computed its changes
    resumes by writing them to the fact table.
    """
    previous_state = store.version(FACT_ORDERS).built_from
    current_state = _get_input_state(manifest, store, calendar)
    applied_loads = set(previous_state.get("additions", "").split())
    if current_state and current_state == previous_state:
        return
    resume_key = None
    if run_id and store.partitions(FACT_ORDERS):
        dimension_versions = [
            store.version(dimension.table).number for dimension in DIMENSIONS
        ]
        resume_key = f"{run_id} {run_at} {current_state or staging.fingerprint()} {dimension_versions} {calendar} {drop_undated}"
    with ScratchSpace(store.spark) as scratch:
        if (
            is_incremental := bool(current_state)
            and previous_state.get("base") == current_state["base"]
            and applied_loads <= manifest.additions
        ):
            new_data = manifest.rows_of(manifest.additions - applied_loads)
            affected_ids = scratch.save(
                _get_affected_order_ids(
                    staging, new_data, store, previous_state, current_state
                )
            )
            staging = staging.transform(
                lambda df: lookup_join(df, affected_ids, ["order_id"], "left_semi")
            )
        elif drop_undated:
            affected_ids = store.read(FACT_ORDERS).select("order_id")
        facts = build_order_facts(staging, store, STANDARD_RULES, calendar)
        facts = affected_ids.join(facts, "order_id", "full") if drop_undated else facts
        synchronise_orders(
            facts, store, run_at, is_incremental, current_state, resume_key
        )


def synchronise_orders(
    facts: DataFrame,
    store: TableStore,
    run_at: datetime,
    is_incremental: bool = True,
    built_from: Mapping[str, str] | None = None,
    resume_key: str | None = None,
) -> None:
    """Upsert the given orders into the fact table, deleting those with a null ``order_date``."""
    upsert(
        store,
        FACT_ORDERS,
        _with_audit_timestamps(facts, run_at),
        "order_id",
        update_if=any_column_differs(_VALUE_COLUMNS),
        keep=["created_at"],
        delete_if="order_date IS NULL",
        increment=is_incremental,
        built_from=built_from,
        resume_as=resume_key,
    )


def build_load_report(facts: DataFrame) -> DataFrame:
    """Return a one-row summary of the order fact table's size, coverage, on-time delivery rate and freshness."""
    return facts.selectExpr(
        "count(*) AS total_orders",
        "count(DISTINCT order_id) AS distinct_orders",
        "count(DISTINCT order_date) AS distinct_dates",
        "count(DISTINCT customer_id) AS distinct_customers",
        "count(DISTINCT merchant_id) AS distinct_merchants",
        "count_if(on_time_delivery) AS on_time_deliveries",
        f"{percent('count_if(on_time_delivery)', 'count(*)')} AS on_time_percentage",
        "min(updated_at) AS oldest_update",
        "max(updated_at) AS newest_update",
    )


def with_merge_action(
    facts: DataFrame, run_at: datetime, default_action: str
) -> DataFrame:
    """Add an ``action`` column with each order's merge action at ``run_at``, derived from its audit timestamps."""
    action_expr = f"CASE {timestamp_literal(run_at)} WHEN created_at THEN 'inserted' WHEN updated_at THEN 'updated' END"
    return project(facts, "*", action=f"coalesce({action_expr}, '{default_action}')")


def _with_audit_timestamps(facts: DataFrame, run_at: datetime) -> DataFrame:
    return project(
        facts, "*", **dict.fromkeys(AUDIT_COLUMNS, timestamp_literal(run_at))
    )


def _get_input_state(
    manifest: LoadManifest | None, store: TableStore, calendar: Calendar
) -> dict[str, str]:
    """Return the current input state. Surrogate keys only increase, so each dimension's maximum is its high-water mark."""
    if manifest is None:
        return {}
    keys = union_all(
        store.read(dimension.table).select(dimension.key) for dimension in DIMENSIONS
    )
    max_keys = (
        project(
            keys, **{key: f"string(coalesce(max({key}), 0))" for key in keys.columns}
        )
        .first()
        .asDict()
    )
    return {
        "base": f"{manifest.base} {calendar}",
        "additions": " ".join(sorted(manifest.additions)),
        **max_keys,
    }


def _get_affected_order_ids(
    staging: Staging,
    new_data: Staging,
    store: TableStore,
    previous_state: Mapping[str, str],
    current_state: Mapping[str, str],
) -> DataFrame:
    affected_dfs = [new_data[name] for name in ORDER_TABLES if name in staging]
    for dimension in DIMENSIONS:
        table, raw_id_column = dimension.used_in
        if (
            table in staging
            and current_state[dimension.key] != previous_state[dimension.key]
        ):
            new_members = (
                store.read(dimension.table)
                .filter(f"{dimension.key} > {previous_state[dimension.key]}")
                .select(dimension.id)
            )
            references = project(
                staging[table],
                "order_id",
                **{dimension.id: dimension.number(raw_id_column, exact=False)},
            )
            affected_dfs.append(
                lookup_join(references, new_members, [dimension.id], "left_semi")
            )
    return (
        union_all(df.select("order_id") for df in affected_dfs)
        .filter("order_id IS NOT NULL")
        .distinct()
    )
