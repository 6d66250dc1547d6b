"""Spark catalog registration, which exposes the warehouse to SQL users and BI tools."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from tillhouse.operators.frames import to_ddl
from tillhouse.storage.folder import Folder
from tillhouse.storage.table import LAYERS, Table, TableVersion

_VERSIONS_SCHEMA = "versions"


class Catalog:
    """Manages one schema per layer, named ``<name>_<layer>`` and created if it does not exist.

    Table versions are registered as external tables in a separate schema. The public name is a
    view over the current version, so a single ``ALTER VIEW`` switches all partitions atomically.
    """

    def __init__(self, spark: SparkSession, name: str, folder: Folder):
        if not (name.isascii() and name.isidentifier()):
            raise ValueError(f"{name!r} is not a valid schema name.")
        self._spark = spark
        self._name = name
        self._folder = folder
        for layer in (*LAYERS, _VERSIONS_SCHEMA):
            spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {name}_{layer} LOCATION {_quote_sql_string(folder.path(layer))}"
            )

    def name_of(self, layer: str, name: str) -> str:
        return f"{self._name}_{layer}.{name}"

    def names_in(self, layer: str) -> list[str]:
        """List the tables and views registered in a layer."""
        return [
            row.tableName
            for row in self._spark.sql(f"SHOW TABLES IN {self._name}_{layer}").collect()
            if row.namespace
        ]

    def define_view(self, layer: str, name: str, query: str) -> None:
        """Create or alter a view. Its query is resolved on every read, so it reflects changes to its source tables."""
        view = self.name_of(layer, name)
        self._spark.sql(
            f"{'ALTER' if self._spark.catalog.tableExists(view) else 'CREATE'} VIEW {view} AS {query}"
        )

    def register_external(
        self,
        layer: str,
        name: str,
        columns: Mapping[str, str],
        path: str,
        partition_by: str | None = None,
    ) -> str:
        """Register Parquet files as an external table and return its name. The catalog does not manage the files."""
        table_name = self.name_of(layer, name)
        partition_clause = f"PARTITIONED BY ({partition_by})" if partition_by else ""
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({to_ddl(columns)}) USING parquet {partition_clause} LOCATION {_quote_sql_string(path)}"
        )
        return table_name

    def point_at(self, table: Table, version: TableVersion) -> None:
        """Point the table's view at a version. The previous version is kept for queries still being planned."""
        self.define_view(
            table.layer,
            table.name,
            f"SELECT * FROM {self._register_version(table, version)}",
        )
        if version.number > 2:
            self._spark.sql(
                f"DROP TABLE IF EXISTS {self.name_of(_VERSIONS_SCHEMA, _versioned_table_name(table, version.number - 2))}"
            )

    def forget(self, table: Table) -> None:
        self._spark.sql(f"DROP VIEW IF EXISTS {self.name_of(table.layer, table.name)}")

    def analyze(self, table: Table, version: TableVersion) -> None:
        self._spark.sql(
            f"ANALYZE TABLE {self._register_version(table, version)} COMPUTE STATISTICS"
        )

    def _register_version(self, table: Table, version: TableVersion) -> str:
        folder = version.folders.get("")
        if folder is None:
            folder = f"{_VERSIONS_SCHEMA}/no_files"
            self._folder.make(folder)
        name = self.register_external(
            _VERSIONS_SCHEMA,
            _versioned_table_name(table, version.number),
            version.columns,
            self._folder.path(folder),
            table.partition_by,
        )
        if table.partition_by and version.folders:
            partition_specs = " ".join(
                f"PARTITION ({table.partition_by} = {_quote_sql_string(value)}) LOCATION {_quote_sql_string(self._folder.path(partition_dir))}"
                for value, partition_dir in version.folders.items()
            )
            self._spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_specs}")
        return name


def _versioned_table_name(table: Table, version_number: int) -> str:
    return f"{table.layer}_{table.name}_v{version_number}"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
