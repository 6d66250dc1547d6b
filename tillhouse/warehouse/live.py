"""A virtual star schema, computed from staging without materializing any tables."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import DEFAULT_CALENDAR, Calendar
from tillhouse.operators.frames import project
from tillhouse.schedule import RUN_AT
from tillhouse.sources.feeds import STAGED_TABLES
from tillhouse.sources.staging import Staging
from tillhouse.storage.table import Table
from tillhouse.warehouse import campaigns
from tillhouse.warehouse.dimensions import DIM_DATE, DIMENSIONS, Dimension, as_new_rows
from tillhouse.warehouse.members import build_date_dimension
from tillhouse.warehouse.orders import FACT_ORDERS, STANDARD_RULES, build_order_facts
from tillhouse.warehouse.sales import FACT_SALES, build_sales_facts

_DIMENSIONS_BY_TABLE = {dimension.table.name: dimension for dimension in DIMENSIONS}


class VirtualStarSchema:
    """Exposes each warehouse table as a lazy DataFrame over staging, with the values an initial load would write.

    A report runs as a single Spark query, so the optimizer prunes every feed and lookup it does not
    use. Surrogate keys are 64-bit hashes of the 64-bit natural keys. They are collision-free and
    need no key assignment pass, but do not match the keys of any materialized warehouse.
    """

    def __init__(
        self,
        staging: Staging,
        run_at: datetime = RUN_AT,
        calendar: Calendar = DEFAULT_CALENDAR,
    ):
        self.spark = staging.spark
        self.staging = staging
        self.run_at = run_at
        self.calendar = calendar
        self._plans: dict[tuple[str, ...], DataFrame] = {}

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        table_names: Iterable[str] = STAGED_TABLES,
    ) -> VirtualStarSchema:
        """Create a virtual star schema over one subject area's staged tables, or all staged tables by default."""
        return cls(Staging.from_folder(spark, folder).only(*table_names))

    def exists(self, table: Table) -> bool:
        return (
            table.name not in _DIMENSIONS_BY_TABLE
            or _DIMENSIONS_BY_TABLE[table.name].listed_in in self.staging
        )

    def read(self, table: Table) -> DataFrame:
        cache_key = (table.name, *table.columns)
        if cache_key not in self._plans:
            self._plans[cache_key] = self._plan(table)
        return self._plans[cache_key]

    def _plan(self, table: Table) -> DataFrame:
        if table == FACT_ORDERS:
            return build_order_facts(self.staging, self, STANDARD_RULES, self.calendar)
        if table == FACT_SALES:
            return build_sales_facts(self.staging, self, self.calendar)
        if table == campaigns.FACT_CAMPAIGN_PERFORMANCE:
            return campaigns.build_performance_facts(self.staging, self, self.calendar)
        if table == campaigns.FACT_CAMPAIGN_COST:
            return campaigns.build_advertising_costs(
                self.read(campaigns.DIM_CAMPAIGN_WITH_COSTS), self.run_at
            )
        if table == campaigns.DIM_CAMPAIGN_WITH_COSTS:
            dim_campaign = table.conform(self.read(campaigns.CAMPAIGN.table))
            return campaigns.with_costs(
                dim_campaign,
                campaigns.get_latest_campaign_spend(self.staging),
                self.run_at,
            )
        if table == DIM_DATE:
            return build_date_dimension(self.spark, self.calendar)
        return self._dimension(_DIMENSIONS_BY_TABLE[table.name])

    def _dimension(self, dimension: Dimension) -> DataFrame:
        keyed_members = project(
            dimension.members(self.staging),
            "*",
            **{dimension.key: f"xxhash64({dimension.id})"},
        )
        return as_new_rows(keyed_members, dimension.table, self.run_at)
