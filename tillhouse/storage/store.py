"""Versioned Parquet tables with atomic commits.

Spark writes every change to a new folder. A version file, written last, lists the folders that
make up the table. Readers therefore always see a consistent snapshot, a failed write changes
nothing, and a job can replace the table it is reading. Data files are never overwritten;
:mod:`tillhouse.storage.retention` finds those that are safe to delete.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Mapping
from dataclasses import asdict
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.operators.frames import to_ddl, empty_frame, repartition_for_parallelism
from tillhouse.storage.catalog import Catalog
from tillhouse.storage.folder import Folder
from tillhouse.storage.scratch import new_work_folder
from tillhouse.storage.table import Table, TableVersion

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Each row group gets the smallest Bloom filter (16 KB to 4 MB) that fits its cardinality.
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#{}": True,
    "parquet.bloom.filter.candidates.number#{}": 9,
    "parquet.bloom.filter.fpp#{}": 0.001,
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.max.bytes": 4 << 20,
}


class TableStore:
    """Reads and writes the tables under a root folder. Assumes one writing job at a time.

    If ``catalog_name`` is set, each table is also kept registered in the Spark catalog as
    ``<catalog_name>_<layer>.<table>``.
    """

    def __init__(self, spark: SparkSession, root: str, catalog_name: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.catalog = (
            Catalog(spark, catalog_name, self.folder) if catalog_name else None
        )
        self._seen: dict[str, TableVersion] = {}
        self._own_writes: set[str] = set()

    @classmethod
    def fresh(cls, spark: SparkSession, in_catalog: bool = False) -> TableStore:
        """Create an empty store in the shared checkpoint directory, for a run with no prior state."""
        return cls(
            spark,
            new_work_folder(spark),
            f"tillhouse_{uuid4().hex[:12]}" if in_catalog else None,
        )

    def version(self, table: Table) -> TableVersion:
        """Return the table's latest committed version."""
        version = self._seen.get(_table_dir(table), TableVersion())
        if self.folder.exists(_version_file(table, version.number + 1)):
            latest_file = max(
                name
                for name in self.folder.list(f"{_table_dir(table)}/_versions")
                if name.endswith(".json")
            )
            version = TableVersion(
                **json.loads(
                    self.folder.read_text(
                        f"{_table_dir(table)}/_versions/{latest_file}"
                    )
                )
            )
            self._seen[_table_dir(table)] = version
        return version

    def exists(self, table: Table) -> bool:
        return bool(self.version(table).columns)

    def partitions(self, table: Table) -> set[str]:
        """Return the table's partition values, or an empty set if it has never been written to."""
        return set(self.version(table).folders)

    def definition(self, table: Table) -> Table:
        """Return the table definition, including any columns that other jobs added to the stored schema."""
        return _with_version_schema(table, self.version(table))

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a snapshot of the table or of the given partitions. Later writes do not affect the DataFrame.

        A missing table reads as empty. Declared columns that are not stored yet are filled with their defaults.
        """
        version = self.version(table)
        paths = [
            self.folder.path(folder)
            for partition, folder in version.folders.items()
            if partitions is None or partition in partitions
        ]
        if not paths:
            return empty_frame(self.spark, _with_version_schema(table, version).columns)
        reader = self.spark.read.schema(to_ddl(version.columns)).option(
            "basePath", self.folder.path(_table_dir(table))
        )
        return _with_version_schema(table, version).conform(reader.parquet(*paths))

    def create(self, table: Table) -> None:
        """Ensure the table exists, has all its declared columns and is registered in the catalog."""
        version = self.version(table)
        if not version.columns:
            self._commit(table, version, {})
        elif table.columns.keys() - version.columns.keys():
            self.replace(table, self.read(table))
        elif self.catalog:
            self.catalog.point_at(table, version)

    def replace(
        self, table: Table, df: DataFrame, built_from: Mapping[str, str] | None = None
    ) -> None:
        """Replace all rows in the table."""
        base_version = self.version(table)
        self._commit(
            table,
            base_version,
            self._write(table, base_version, _rebalance_for_write(table, df)),
            built_from,
        )

    def replace_in_subfolders(
        self,
        table: Table,
        df: DataFrame,
        column: str,
        built_from: Mapping[str, str] | None = None,
    ) -> None:
        """Replace an unpartitioned table without a shuffle, writing one subfolder per value of a low-cardinality column."""
        base_version = self.version(table)
        write_dir = f"{_table_dir(table)}/write=w{uuid4().hex}"
        self._own_writes.add(write_dir)
        _with_version_schema(table, base_version).conform(df).write.parquet(
            self.folder.path(write_dir), partitionBy=column
        )
        self._commit(table, base_version, {"": write_dir}, built_from)

    def replace_partitions(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[str],
        built_from: Mapping[str, str] | None = None,
    ) -> None:
        """Atomically replace the given partitions. Any that receive no rows are dropped."""
        base_version = self.version(table)
        written_folders = self._write(
            table, base_version, _rebalance_for_write(table, df)
        )
        if unexpected_partitions := written_folders.keys() - set(partitions):
            raise ValueError(
                f"Rows for {table.name} fall into the unnamed partitions {sorted(unexpected_partitions)}."
            )
        self._commit(
            table,
            base_version,
            _exclude_partitions(base_version.folders, partitions) | written_folders,
            built_from,
        )

    def append(self, table: Table, df: DataFrame, label: str | None = None) -> None:
        """Append the rows as one new partition. Its value is ``label``, which defaults to the new version number."""
        base_version = self.version(table)
        label = validate_label(label or f"{base_version.number + 1:08d}")
        if label in base_version.folders:
            raise ValueError(f"{table.name} already has a partition {label}.")
        written_folders = self._write(
            table, base_version, df.withColumn(table.partition_by, lit(label))
        )
        if written_folders or not base_version.columns:
            self._commit(
                table, base_version, {**base_version.folders, **written_folders}
            )

    def drop_partitions(self, table: Table, partitions: Collection[str]) -> None:
        """Drop the given partitions. Missing partitions or a missing table are ignored."""
        base_version = self.version(table)
        remaining_folders = _exclude_partitions(base_version.folders, partitions)
        if remaining_folders != base_version.folders:
            self._commit(table, base_version, remaining_folders)

    def note_source(self, table: Table, built_from: Mapping[str, str]) -> None:
        """Update the table's ``built_from`` lineage metadata without changing its data."""
        base_version = self.version(table)
        if built_from != base_version.built_from:
            self._commit(table, base_version, base_version.folders, built_from)

    def remove_if_own(self, folder: str) -> bool:
        """Delete an unused data folder only if this instance wrote it. Return whether it was deleted."""
        return not self._own_writes.isdisjoint(
            [folder, folder.rpartition("/")[0]]
        ) and self.folder._delete(folder)

    def drop(self, table: Table) -> None:
        """Drop the table from the store and the catalog."""
        self._record(table, TableVersion(self.version(table).number + 1))
        if self.catalog:
            self.catalog.forget(table)

    def analyze(self, table: Table) -> None:
        """Refresh the optimizer's size and row count statistics. No-op without a catalog to store them."""
        if self.catalog:
            self.catalog.analyze(table, self.version(table))

    def unused_folders(self, table: Table) -> list[str]:
        """List data folders not referenced by the current version: superseded, dropped or never committed."""
        write_dirs = [
            f"{_table_dir(table)}/{name}"
            for name in self.folder.list(_table_dir(table))
            if name.startswith("write=")
        ]
        folders = [
            folder
            for write_dir in write_dirs
            for folder in self._folders_of(table, write_dir).values()
        ]
        return [
            self.folder.path(folder)
            for folder in sorted(
                set(folders) - set(self.version(table).folders.values())
            )
        ]

    def _write(
        self, table: Table, base_version: TableVersion, df: DataFrame
    ) -> dict[str, str]:
        write_dir = f"{_table_dir(table)}/write=w{uuid4().hex}"
        self._own_writes.add(write_dir)
        writer = _with_version_schema(table, base_version).conform(df).write
        if table.found_by:
            writer = writer.options(
                **{
                    name.format(table.found_by): value
                    for name, value in _BLOOM_FILTER_OPTIONS.items()
                }
            )
        writer.parquet(self.folder.path(write_dir), partitionBy=table.partition_by)
        folders = self._folders_of(table, write_dir)
        if _NULL_PARTITION in folders:
            raise ValueError(f"Rows for {table.name} have a null {table.partition_by}.")
        return folders

    def _folders_of(self, table: Table, write_dir: str) -> dict[str, str]:
        if not table.partition_by:
            return {"": write_dir}
        prefix = f"{table.partition_by}="
        names = [
            name for name in self.folder.list(write_dir) if name.startswith(prefix)
        ]
        return {name.removeprefix(prefix): f"{write_dir}/{name}" for name in names}

    def _commit(
        self,
        table: Table,
        base_version: TableVersion,
        folders: Mapping[str, str],
        built_from: Mapping[str, str] | None = None,
    ) -> None:
        definition = _with_version_schema(table, base_version)
        version = TableVersion(
            base_version.number + 1,
            definition.columns,
            definition.defaults,
            folders,
            built_from or {},
        )
        self._record(table, version)
        if self.catalog:
            self.catalog.point_at(table, version)

    def _record(self, table: Table, version: TableVersion) -> None:
        # Fails if a concurrent writer has already committed this version number.
        self.folder.create_text(
            _version_file(table, version.number), json.dumps(asdict(version))
        )
        self._seen[_table_dir(table)] = version


def validate_label(label: str) -> str:
    """Validate that the label is safe to use as a folder name and return it."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", label):
        raise ValueError(f"{label!r} may hold only letters, digits, '_', '.' and '-'.")
    return label


def _with_version_schema(table: Table, version: TableVersion) -> Table:
    return table.with_columns(version.columns, version.defaults)


def _table_dir(table: Table) -> str:
    return f"{table.layer}/{table.name}"


def _version_file(table: Table, version_number: int) -> str:
    return f"{_table_dir(table)}/_versions/{version_number:08d}.json"


def _exclude_partitions(
    folders: Mapping[str, str], partitions: Collection[str]
) -> dict[str, str]:
    return {
        partition: folder
        for partition, folder in folders.items()
        if partition not in partitions
    }


def _rebalance_for_write(table: Table, df: DataFrame) -> DataFrame:
    """Shuffle rows by the partition column, letting Spark split large partitions across tasks."""
    if not table.partition_by:
        return df
    return (
        repartition_for_parallelism(df, table.partition_by)
        if table.small_partitions
        else df.hint("rebalance", table.partition_by)
    )
