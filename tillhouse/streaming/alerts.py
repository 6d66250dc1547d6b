"""Raise an alert for each long delay reported within a time window around one of its order's headers.

Rows that may still match are buffered in a state table partitioned by stream and day, and each
micro-batch is matched against them with a regular batch join. Spark's stream-stream join would
scan its state row by row and process a skewed order key in a single task.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.frames import in_list_sql, aliased_exprs, project, union_all
from tillhouse.operators.lookup import lookup_join
from tillhouse.storage.merge import insert_new
from tillhouse.storage.scratch import ScratchSpace
from tillhouse.storage.store import TableStore
from tillhouse.storage.table import AUDIT, STAGING, Table
from tillhouse.streaming.runner import start
from tillhouse.warehouse.sales import TOLERATED_DELAY_DAYS

# A delay report matches a header if it is loaded within this many days before or after the header.
DAYS_BEFORE_HEADER = 7
DAYS_AFTER_HEADER = 30

# Maps each stream to the other side of the join and the number of days its own rows are retained for matching.
_MATCH_WINDOWS = {
    "header": ("report", DAYS_AFTER_HEADER),
    "report": ("header", DAYS_BEFORE_HEADER),
}

_EVENT_COLUMNS = {"order_id": "string", "user_id": "string", "delay_in_days": "int"}
_ALERT_COLUMNS = {**_EVENT_COLUMNS, "reported_at": "timestamp_ntz"}
_IS_HEADER = "startswith(slot, 'header')"

DELAY_ALERTS = Table(
    AUDIT,
    "delay_alerts",
    {**_ALERT_COLUMNS, "load_id": "string"},
    partition_by="load_id",
)
ROWS_AWAITING_MATCH = Table(
    STAGING,
    "rows_awaiting_match",
    {**_EVENT_COLUMNS, "loaded_at": "timestamp_ntz", "slot": "string"},
    partition_by="slot",
)


def raise_delay_alerts(
    headers_df: DataFrame,
    delays_df: DataFrame,
    store: TableStore,
    lateness_days: int = 1,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that appends each alert to ``delay_alerts`` exactly once.

    Each stream must arrive in ``loaded_at`` order, within a tolerance of ``lateness_days``, but either
    may run ahead of the other. A day's rows are evicted once the other stream's watermark passes their
    match window. Any row can advance the watermark, even one that raises no alert.
    """
    streams = {"header": headers_df, "report": delays_df}
    combined_df = union_all(
        project(df, "*", slot=f"'{name}_' || date(loaded_at)")
        for name, df in streams.items()
    )
    events_df = ROWS_AWAITING_MATCH.conform(combined_df)
    return start(
        events_df,
        store,
        DELAY_ALERTS.name,
        lambda batch_df, _: _process_alert_batch(batch_df, store, lateness_days),
        every=every,
    )


def _process_alert_batch(
    batch_df: DataFrame, store: TableStore, lateness_days: int
) -> None:
    batch_slots = {slot for (slot,) in batch_df.select("slot").distinct().collect()}
    if not batch_slots:
        return
    latest_dates = dict(store.version(ROWS_AWAITING_MATCH).built_from)
    for stream, day in (slot.split("_") for slot in batch_slots):
        latest_dates[stream] = max(latest_dates.get(stream, day), day)

    def is_expired(slot: str) -> bool:
        other_stream, window_days = _MATCH_WINDOWS[slot.partition("_")[0]]
        return other_stream in latest_dates and _parse_slot_date(
            latest_dates[other_stream]
        ) - _parse_slot_date(slot) > timedelta(window_days + lateness_days)

    with ScratchSpace(store.spark) as scratch:
        is_relevant = f"order_id IS NOT NULL AND ({_IS_HEADER} OR delay_in_days > {TOLERATED_DELAY_DAYS})"
        new_df = scratch.save(batch_df.filter(is_relevant).distinct())
        state_df = store.read(ROWS_AWAITING_MATCH)
        alerts_df = (
            _join_headers_to_reports(new_df, new_df.unionByName(state_df))
            .unionByName(_join_headers_to_reports(state_df, new_df))
            .distinct()
        )
        min_reported_at = f"{timestamp_literal(min(map(_parse_slot_date, batch_slots)))} - INTERVAL {DAYS_BEFORE_HEADER} DAYS"
        # Write alerts before state: after a crash in between, the replay finds the alerts stored and no state evicted.
        insert_new(
            store,
            DELAY_ALERTS,
            alerts_df,
            _ALERT_COLUMNS,
            among=f"reported_at >= {min_reported_at}",
        )
        updated_slots = {slot for slot in batch_slots if not is_expired(slot)}
        expired_slots = set(filter(is_expired, store.partitions(ROWS_AWAITING_MATCH)))
        updated_state_df = (
            new_df.unionByName(state_df)
            .filter(in_list_sql("slot", updated_slots))
            .distinct()
        )
        store.replace_partitions(
            ROWS_AWAITING_MATCH,
            updated_state_df,
            updated_slots | expired_slots,
            built_from=latest_dates,
        )


def _join_headers_to_reports(
    header_source_df: DataFrame, report_source_df: DataFrame
) -> DataFrame:
    """Join the headers in ``header_source_df`` to the delay reports in ``report_source_df``.

    A report's match window is one time bucket long, so it contains a header from a bucket only if
    it contains that bucket's earliest or latest header. Each report therefore joins to at most two
    rows per user, regardless of how many headers its order has.
    """
    window_start = f"reported_at - INTERVAL {DAYS_AFTER_HEADER} DAYS"
    window_end = f"reported_at + INTERVAL {DAYS_BEFORE_HEADER} DAYS"
    in_window = f"BETWEEN {window_start} AND {window_end}"
    headers_df = project(
        header_source_df.filter(_IS_HEADER), "*", period=_time_bucket_expr("loaded_at")
    )
    min_max_exprs = aliased_exprs(oldest="min(loaded_at)", newest="max(loaded_at)")
    header_bounds_df = headers_df.groupBy("order_id", "user_id", "period").agg(
        *min_max_exprs
    )
    reports_df = project(
        report_source_df.filter(f"NOT {_IS_HEADER}"),
        "order_id",
        "delay_in_days",
        reported_at="loaded_at",
    )
    reports_df = project(
        reports_df,
        "*",
        period=f"explode(sequence({_time_bucket_expr(window_start)}, {_time_bucket_expr(window_end)}))",
    )
    joined_df = lookup_join(
        reports_df, header_bounds_df, ["order_id", "period"], "inner"
    )
    return joined_df.filter(f"oldest {in_window} OR newest {in_window}").selectExpr(
        *_ALERT_COLUMNS
    )


def _time_bucket_expr(timestamp_expr: str) -> str:
    return f"floor(unix_date(date({timestamp_expr})) / {DAYS_BEFORE_HEADER + DAYS_AFTER_HEADER})"


def _parse_slot_date(slot: str) -> datetime:
    return datetime.fromisoformat(slot.rpartition("_")[2])
