"""Access to the staged tables, the input to every warehouse load."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Set
from datetime import date
from functools import cache
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.frames import to_ddl, empty_frame, aggregate_scalar
from tillhouse.sources.feeds import STAGED_TABLES


def table_path(folder: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory within a source folder."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def compute_files_fingerprint(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> str:
    """Hash the path, modification time and size of every file in the named tables, without opening the files."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load([table_path(folder, name) for name in names])
    return str(
        aggregate_scalar(files, "bit_xor(xxhash64(path, modificationTime, length))")
    )


class LoadManifest(NamedTuple):
    """Staging lineage: a ``base`` id that changes whenever the base data does, plus named incremental batches."""

    base: str
    additions: Set[str]
    rows_of: Callable[[Set[str]], Staging]


class Staging:
    """Lazily opened staged tables, keyed by name. A table not in ``names`` reads as an empty DataFrame."""

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[str], DataFrame],
        names: Iterable[str] = STAGED_TABLES,
        folder: str | None = None,
    ):
        self.spark = spark
        self.names = frozenset(names)
        self._open = cache(open_table)
        self._folder = folder
        if unknown := self.names - STAGED_TABLES.keys():
            raise ValueError(f"Not staged tables: {sorted(unknown)}")

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Staging:
        """Read ``<folder>/<table>.parquet`` using the declared schemas."""

        def open_table(name: str) -> DataFrame:
            return spark.read.schema(to_ddl(STAGED_TABLES[name])).parquet(
                table_path(folder, name)
            )

        return cls(spark, open_table, folder=folder)

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> Staging:
        """Build staging from the given batch or streaming DataFrames."""
        return cls(spark, frames.__getitem__, frames)

    def __contains__(self, name: str) -> bool:
        return name in self.names

    def __getitem__(self, name: str) -> DataFrame:
        return (
            self._open(name)
            if name in self
            else empty_frame(self.spark, STAGED_TABLES[name])
        )

    def fingerprint(self) -> str:
        """Return a fingerprint for change detection. Tables not backed by a folder get a new value on every call."""
        if not self._folder:
            return uuid4().hex if self.names else "empty"
        return compute_files_fingerprint(self.spark, self._folder, self.names)

    def only(self, *names: str) -> Staging:
        """Restrict staging to the named tables, for a load or report on one subject area."""
        return Staging(self.spark, self.__getitem__, names)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Staging:
        """Apply ``func`` to every table."""
        return Staging(self.spark, lambda name: func(self[name]), self.names)

    def loaded_before(self, cutoff: date) -> Staging:
        """Return a snapshot of the rows loaded before ``cutoff``."""
        return self.transform(
            lambda df: df.filter(f"loaded_at < {timestamp_literal(cutoff)}")
        )

    def in_two_loads(
        self, cutoff: date
    ) -> tuple[tuple[Staging, LoadManifest], tuple[Staging, LoadManifest]]:
        """Return staging and its manifest as of ``cutoff`` and as of now, with all later rows as one incremental batch."""
        base_manifest = LoadManifest(
            uuid4().hex, frozenset(), lambda _: self.loaded_since(cutoff)
        )
        return (self.loaded_before(cutoff), base_manifest), (
            self,
            base_manifest._replace(additions=frozenset(["later"])),
        )

    def loaded_since(self, cutoff: date) -> Staging:
        """Return the rows loaded at or after ``cutoff``."""
        return self.transform(
            lambda df: df.filter(f"loaded_at >= {timestamp_literal(cutoff)}")
        )
