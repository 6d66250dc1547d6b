"""The daily load: landed files, staging, dimensions, order fact, quality gate and run metrics."""

import logging
from datetime import date, datetime, time
from itertools import count

from pyspark.sql import DataFrame

from tillhouse.functions.dates import DEFAULT_CALENDAR, Calendar
from tillhouse.ingest.load import (
    FEED_TABLES,
    discard_run,
    ingest_files,
    get_loads,
    with_ingested,
)
from tillhouse.operators.frames import project
from tillhouse.plans.ledger import RunLedger
from tillhouse.quality.checks import CHECKED_TABLES
from tillhouse.quality.gate import enforce_quality
from tillhouse.quality.metrics import METRIC_COLUMNS, compute_warehouse_metrics
from tillhouse.quality.staging_checks import require_readiness
from tillhouse.sources.landing import LandingFolder, read_landed_table
from tillhouse.sources.staging import LoadManifest, Staging
from tillhouse.storage.store import TableStore
from tillhouse.storage.table import AUDIT, Table
from tillhouse.warehouse.dimensions import load_dimensions
from tillhouse.warehouse.order_loads import catch_up_orders

log = logging.getLogger(__name__)

RUN_METRICS = Table(
    AUDIT,
    "run_metrics",
    {"passed": "boolean", **METRIC_COLUMNS, "run_date": "date"},
    partition_by="run_date",
    defaults=dict.fromkeys(METRIC_COLUMNS, "NULL"),
)

_FINISHED, _FAILED = "finished", "failed"


def run_daily(
    source: str,
    store: TableStore,
    run_date: date,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> None:
    """Run the daily load from a folder containing the staging tables and ``landed_files``."""
    spark = store.spark
    load_day(
        Staging.from_folder(spark, source),
        read_landed_table(spark, source),
        store,
        run_date,
        calendar,
    )


def load_day(
    history: Staging,
    files: DataFrame | LandingFolder,
    store: TableStore,
    run_date: date,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> None:
    """Stage new files on top of ``history``, load and validate the warehouse, and record the day's metrics.

    A failed run rolls back its staged rows, is recorded as not passed, and re-raises the error.
    An interrupted run resumes after its last completed step when restarted.
    Only orders affected by unapplied ingest runs are recomputed.
    """
    run_at = datetime.combine(run_date, time.min)
    ledger = _resume_or_start_attempt(store, run_at)
    try:
        ledger.once("ingest", lambda: ingest_files(files, store, ledger.run_id))
        for table in (*FEED_TABLES.values(), *CHECKED_TABLES):
            store.create(table)
        staging = with_ingested(history, store)
        require_readiness(staging)
        load_warehouse(
            staging, store, run_at, ledger, calendar, get_loads(history, store)
        )
        ledger.once("quality_gate", lambda: enforce_quality(store, run_at))
        _record_metrics(
            store, run_at, compute_warehouse_metrics(store, run_at), passed=True
        )
    except Exception as error:
        error_message = f"{type(error).__name__}: {error}"
        log.error("Run %s failed with %s", ledger.run_id, error_message)
        ledger.record(_FAILED, error_message)
        discard_run(store, ledger.run_id, error_message)
        _record_metrics(
            store, run_at, store.spark.range(1, numPartitions=1), passed=False
        )
        raise
    ledger.record(_FINISHED)
    log.info("Run %s finished", ledger.run_id)


def load_warehouse(
    staging: Staging,
    store: TableStore,
    run_at: datetime,
    ledger: RunLedger,
    calendar: Calendar = DEFAULT_CALENDAR,
    loads: LoadManifest | None = None,
) -> None:
    """Upsert the six dimensions and then the order fact, skipping steps the ledger marks as complete.

    If the staging manifest ``loads`` is given, the fact is updated incrementally from unapplied loads only.
    A run interrupted while writing the fact resumes from the changes it had already computed.
    """
    ledger.once("dimensions", lambda: load_dimensions(staging, store, run_at, calendar))
    ledger.once(
        "order_fact",
        lambda: catch_up_orders(
            staging, loads, store, run_at, calendar, run_id=ledger.run_id
        ),
    )


def _resume_or_start_attempt(store: TableStore, run_at: datetime) -> RunLedger:
    """Return the ledger for the day's interrupted attempt, or for a new attempt if there is none."""
    for attempt in count(1):
        ledger = RunLedger(store, f"{run_at:%Y-%m-%d}_{attempt}")
        if ledger.has(_FAILED):
            # No-op unless the failed attempt was interrupted during cleanup.
            discard_run(store, ledger.run_id, "see the run's ledger")
        elif not ledger.has(_FINISHED):
            return ledger


def _record_metrics(
    store: TableStore, run_at: datetime, metrics_df: DataFrame, passed: bool
) -> None:
    partition_date = f"{run_at:%Y-%m-%d}"
    store.replace_partitions(
        RUN_METRICS,
        project(
            metrics_df, "*", passed=str(passed), run_date=f"DATE '{partition_date}'"
        ),
        [partition_date],
    )
