"""Streaming data quality monitoring for line prices."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.numbers import parse_quantity
from tillhouse.operators.frames import aliased_exprs, project
from tillhouse.storage.store import TableStore
from tillhouse.storage.table import AUDIT, Table
from tillhouse.streaming.runner import start

_LINE_QUALITY_CHECKS = {
    "missing_order_ids": "order_id IS NULL",
    "missing_prices": "price IS NULL",
    "negative_prices": "price < 0",
    "unreadable_quantities": "units IS NULL",
}
LINE_QUALITY = Table(
    AUDIT,
    "line_quality",
    {
        "load_date": "date",
        **dict.fromkeys(["row_count", *_LINE_QUALITY_CHECKS, "bad_rows"], "bigint"),
        "alert": "boolean",
    },
)


def compute_line_quality(line_prices: DataFrame) -> DataFrame:
    """Count quality check failures per load date, flagging dates on which over 10% of rows fail any check."""
    lines = project(
        line_prices,
        "order_id",
        "price",
        units=parse_quantity("quantity"),
        load_date="date(loaded_at)",
    )
    checks = _LINE_QUALITY_CHECKS | {
        "bad_rows": " OR ".join(_LINE_QUALITY_CHECKS.values())
    }
    count_exprs = aliased_exprs(
        row_count="count(*)",
        **{name: f"count_if({condition})" for name, condition in checks.items()},
    )
    return project(
        lines.groupBy("load_date").agg(*count_exprs),
        "*",
        alert="10 * bad_rows > row_count",
    )


def monitor_line_quality(
    line_prices: DataFrame, store: TableStore, trigger_interval: str | None = None
) -> StreamingQuery:
    """Stream :func:`compute_line_quality` to a table. It has one row per day, so each micro-batch overwrites it."""

    def write_batch(daily_metrics: DataFrame, _: int) -> None:
        store.replace(LINE_QUALITY, daily_metrics)

    return start(
        compute_line_quality(line_prices),
        store,
        LINE_QUALITY.name,
        write_batch,
        "complete",
        trigger_interval,
    )
