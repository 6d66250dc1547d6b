"""Report definitions that can be evaluated as DataFrames or published as catalog views."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.storage.store import TableStore
from tillhouse.storage.table import PRESENTATION, Table, TableReader


@dataclass(frozen=True)
class View:
    """A Spark SQL template in which each ``{name}`` placeholder refers to an input table or view.

    Views are unsorted to avoid a sort in downstream queries. ``order_by`` defines the display order.
    """

    name: str
    inputs: tuple[Table | View, ...]
    sql: str
    order_by: str
    layer: str = PRESENTATION

    def over(self, reader: TableReader) -> DataFrame:
        """Return the view as a DataFrame over the current table contents."""
        input_dfs = {
            source.name: (
                source.over(reader) if isinstance(source, View) else reader.read(source)
            )
            for source in self.inputs
        }
        return reader.spark.sql(self.sql, **input_dfs)

    def first_rows(self, reader: TableReader, limit: int) -> DataFrame:
        """Return the first ``limit`` rows, sorted by ``order_by``."""
        return reader.spark.sql(
            f"SELECT * FROM {{rows}} ORDER BY {self.order_by}", rows=self.over(reader)
        ).limit(limit)

    def publish(self, store: TableStore) -> None:
        """Register the view in the store's catalog, where it reflects all subsequent loads.

        Upstream views must be published first.
        """
        for source in self.inputs:
            if isinstance(source, Table):
                store.create(source)
        catalog_names = {
            source.name: store.catalog.name_of(source.layer, source.name)
            for source in self.inputs
        }
        store.catalog.define_view(
            self.layer, self.name, self.sql.format(**catalog_names)
        )


def read_from_catalog(store: TableStore, relation: Table | View) -> DataFrame:
    """Read a table or view by its catalog name, as a BI tool would."""
    return store.spark.table(store.catalog.name_of(relation.layer, relation.name))
