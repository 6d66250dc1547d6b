"""Shared helpers for reading CSV and Parquet files from a landing folder.

Files are read in two passes by Spark's native readers, with one task per split. The survey pass
determines each file's layout, computes its digest and detects corruption. The second pass reads
rows from new, valid files only.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillhouse.sources.cells import ROW_INDEX_COLUMN
from tillhouse.sources.feeds import FEEDS

_SMALLEST_SPLIT = 4 << 20
_LARGEST_SPLIT = 128 << 20


@dataclass
class ListedFile:
    """A file's listing metadata and survey results."""

    file_id: int
    location: str
    feed: str
    size: int
    digest: str | None = None
    error: str | None = None
    repaired: bool = False

    @property
    def columns(self) -> dict[str, str]:
        return get_feed_columns(self.feed)


def get_feed_columns(feed: str) -> dict[str, str]:
    """Return the names and types of the columns to read from a feed's files."""
    return {**FEEDS[feed].columns, ROW_INDEX_COLUMN: "bigint"}


def create_scan_session(spark: SparkSession, total_bytes: int) -> SparkSession:
    """Create a session with deterministic split boundaries across scans and one task per split."""
    split_bytes = min(
        max(total_bytes // spark.sparkContext.defaultParallelism + 1, _SMALLEST_SPLIT),
        _LARGEST_SPLIT,
    )
    session = spark.newSession()
    settings = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": split_bytes,
        "spark.sql.files.maxPartitionNum": 2**31 - 1,
        "spark.sql.caseSensitive": True,
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.legacy.parquet.nanosAsLong": True,
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def assert_file_unchanged_expr(joined_column: str) -> str:
    """Return SQL for a column joined on ``file_id`` that raises on null, meaning the file changed since it was listed."""
    return f"coalesce({joined_column}, raise_error('A file changed while it was being loaded; run again.'))"


def group_by_key[Item](
    items: Iterable[Item], key: Callable[[Item], Hashable]
) -> list[list[Item]]:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return list(groups.values())
