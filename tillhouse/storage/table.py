"""Table definitions and version metadata."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

STAGING, WAREHOUSE, PRESENTATION, AUDIT = LAYERS = (
    "staging",
    "warehouse",
    "presentation",
    "audit",
)


@dataclass(frozen=True)
class Table:
    """A table definition: its location, schema and SQL defaults for columns that a writer omits.

    ``small_partitions`` indicates that partition size is bounded, e.g. one row per day of a month.
    ``found_by`` names a column to write Bloom filters for, so point lookups can skip most files.
    """

    layer: str
    name: str
    columns: Mapping[str, str]
    partition_by: str | None = None
    defaults: Mapping[str, str] = field(default_factory=dict)
    small_partitions: bool = False
    found_by: str | None = None

    def with_columns(
        self, columns: Mapping[str, str], defaults: Mapping[str, str]
    ) -> Table:
        """Return a copy of this definition with the given columns and defaults merged in."""
        return replace(
            self,
            columns={**self.columns, **columns},
            defaults={**self.defaults, **defaults},
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select only the declared columns and cast them to their types. Missing columns must have a default."""
        column_exprs = {**self.defaults, **{name: f"`{name}`" for name in df.columns}}
        if missing := [name for name in self.columns if name not in column_exprs]:
            raise ValueError(f"Rows for {self.name} lack the columns {missing}.")
        return df.selectExpr(
            *(
                f"CAST({column_exprs[name]} AS {data_type}) AS `{name}`"
                for name, data_type in self.columns.items()
            )
        )


class TableReader(Protocol):
    """Interface for reading tables, whether they are stored or computed on demand."""

    spark: SparkSession

    def exists(self, table: Table) -> bool: ...

    def read(self, table: Table) -> DataFrame: ...


@dataclass(frozen=True)
class TableVersion:
    """A committed snapshot of a table. A version with no columns means the table does not exist.

    ``folders`` maps each partition value to its data folder; an unpartitioned table has the single
    partition ``""``. For a derived table, ``built_from`` records the inputs it was built from.
    """

    number: int = 0
    columns: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    folders: Mapping[str, str] = field(default_factory=dict)
    built_from: Mapping[str, str] = field(default_factory=dict)
