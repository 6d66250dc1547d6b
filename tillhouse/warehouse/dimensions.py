"""Dimension table definitions and loads. Merging staged data never changes an existing surrogate key."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.dates import (
    DEFAULT_CALENDAR,
    Calendar,
    date_literal,
    timestamp_literal,
)
from tillhouse.functions.ids import extract_embedded_id, parse_strict_id
from tillhouse.operators.frames import (
    with_sql_columns,
    aggregate_scalar,
    aliased_exprs,
    project,
    union_all,
)
from tillhouse.operators.history import OPEN_END_DATE, merge_scd_type2, merge_scd_type1
from tillhouse.operators.keys import get_max_key, unique_key_sql, with_unique_keys
from tillhouse.operators.lookup import lookup_join
from tillhouse.session import run_concurrently
from tillhouse.sources.erased import exclude_erased
from tillhouse.sources.staging import Staging
from tillhouse.storage.store import TableStore
from tillhouse.storage.table import WAREHOUSE, Table, TableReader
from tillhouse.warehouse import members

log = logging.getLogger(__name__)

VALIDITY_COLUMNS = {
    "effective_date": "date",
    "end_date": "date",
    "is_current": "boolean",
}
AUDIT_COLUMNS = {"created_at": "timestamp_ntz", "updated_at": "timestamp_ntz"}


class DuplicateMemberError(Exception):
    """Raised when a natural key does not have exactly one current row."""


@dataclass(frozen=True)
class Dimension:
    """A dimension with natural key ``<subject>_id`` and surrogate key ``<subject>_key``.

    ``prefix`` precedes the digits in raw ID strings; campaign IDs have no fixed prefix. ``listed_in``
    is the staged table that determines membership, and ``used_in`` is the staged table and column
    through which orders reference a member.
    """

    subject: str
    prefix: str
    listed_in: str
    used_in: tuple[str, str]
    attributes: Mapping[str, str]
    members: Callable[[Staging], DataFrame]

    @property
    def id(self) -> str:
        return f"{self.subject}_id"

    @property
    def key(self) -> str:
        return f"{self.subject}_key"

    @property
    def table(self) -> Table:
        columns = {
            self.key: "bigint",
            self.id: "bigint",
            **self.attributes,
            **VALIDITY_COLUMNS,
            **AUDIT_COLUMNS,
        }
        return Table(
            WAREHOUSE,
            f"dim_{self.subject}",
            columns,
            defaults={"end_date": OPEN_END_DATE, "is_current": "true"},
        )

    def number(self, raw_id_expr: str, exact: bool = True) -> str:
        """Return SQL that parses the natural key from a raw ID string. ``exact=False`` allows surrounding text."""
        return (
            parse_strict_id(raw_id_expr, self.prefix)
            if exact and self.prefix
            else extract_embedded_id(raw_id_expr, self.prefix)
        )


CUSTOMER = Dimension(
    subject="customer",
    prefix="USER",
    listed_in="customer_records",
    used_in=("order_headers", "user_id"),
    attributes={"name": "string", "job_title": "string", "job_level": "string"},
    members=members.customers,
)
PRODUCT = Dimension(
    subject="product",
    prefix="PRODUCT",
    listed_in="products",
    used_in=("line_products", "product_id"),
    attributes={
        "product_name": "string",
        "product_type": "string",
        "price": "decimal(12,2)",
    },
    members=members.products,
)
MERCHANT = Dimension(
    subject="merchant",
    prefix="MERCHANT",
    listed_in="enterprise_orders",
    used_in=("enterprise_orders", "merchant_id"),
    attributes={"merchant_name": "string"},
    members=members.merchants,
)
STAFF = Dimension(
    subject="staff",
    prefix="STAFF",
    listed_in="staff",
    used_in=("enterprise_orders", "staff_id"),
    attributes={"staff_name": "string", "role": "string"},
    members=members.staff,
)
CAMPAIGN = Dimension(
    subject="campaign",
    prefix="",
    listed_in="campaign_transactions",
    used_in=("campaign_transactions", "campaign_id"),
    attributes=dict.fromkeys(
        ["campaign_name", "campaign_description", "discount", "campaign_type"], "string"
    ),
    members=members.campaigns,
)
DIMENSIONS = (CUSTOMER, PRODUCT, MERCHANT, STAFF, CAMPAIGN)

DIM_DATE = Table(
    WAREHOUSE,
    "dim_date",
    {
        "date_key": "int",
        "full_date": "date",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "month_name": "string",
        "week": "int",
        "day": "int",
        "day_of_week": "int",
        "day_name": "string",
        "is_weekend": "boolean",
        "is_holiday": "boolean",
        "created_at": "timestamp_ntz",
    },
)
DIMENSION_TABLES = (DIM_DATE, *(dimension.table for dimension in DIMENSIONS))

PRODUCT_HISTORY = Table(
    WAREHOUSE,
    "product_history",
    {
        "product_id": "bigint",
        "version": "int",
        **PRODUCT.attributes,
        **VALIDITY_COLUMNS,
    },
)

# Fact tables store the natural key alongside the surrogate key: it is stable across versions, and
# lets most reports avoid joining a dimension that is too large to broadcast.
MEMBER_COLUMNS = {
    name: "bigint" for dimension in DIMENSIONS for name in (dimension.key, dimension.id)
}


def load_dimension(
    dimension: Dimension,
    staging: Staging,
    store: TableStore,
    run_at: datetime,
    keep_history: bool = False,
) -> None:
    """Merge staged members into the dimension, assigning new rows surrogate keys above the current maximum.

    Changed attributes overwrite the current row (SCD Type 1) or, with ``keep_history``, expire it and add
    a new version (SCD Type 2). Members absent from staging and erased customers are left unchanged.
    """
    if dimension is CUSTOMER:
        staging = staging.transform(lambda df: exclude_erased(df, store))
    table = store.definition(dimension.table)
    existing_rows = store.read(table)
    new_rows = dimension.members(staging)
    max_key = 0
    if store.partitions(table):
        max_key = get_max_key(existing_rows, dimension.key)
        if not keep_history:
            store.replace(
                table,
                _apply_scd_type1(
                    dimension, table, existing_rows, new_rows, max_key, run_at
                ),
            )
            return
        existing_rows, new_rows = merge_scd_type2(
            existing_rows, new_rows, dimension.id, list(dimension.attributes), run_at
        )
    keyed_rows = with_unique_keys(new_rows, dimension.key, max_key)
    store.replace(
        table, as_new_rows(keyed_rows, table, run_at).unionByName(existing_rows)
    )


def as_new_rows(keyed_members: DataFrame, table: Table, run_at: datetime) -> DataFrame:
    """Convert members to current dimension rows, effective from the run date."""
    audit_exprs = dict.fromkeys(AUDIT_COLUMNS, timestamp_literal(run_at))
    return table.conform(
        project(keyed_members, "*", effective_date=date_literal(run_at), **audit_exprs)
    )


def load_calendar(
    store: TableStore, run_at: datetime, calendar: Calendar = DEFAULT_CALENDAR
) -> None:
    """Add missing dates to the date dimension, preserving existing rows and their holiday flags."""
    existing_dates = store.read(DIM_DATE)
    new_dates = members.build_date_dimension(store.spark, calendar).join(
        existing_dates, "date_key", "left_anti"
    )
    if not store.partitions(DIM_DATE) or not new_dates.isEmpty():
        store.replace(
            DIM_DATE,
            existing_dates.unionByName(
                with_sql_columns(new_dates, created_at=timestamp_literal(run_at))
            ),
        )


def mark_holidays(store: TableStore, holidays: DataFrame) -> None:
    """Set ``is_holiday`` on the given dates and clear it on all others.

    ``holidays`` has ``year``, ``month`` and ``day`` columns. A null ``year`` matches every year.
    """
    holiday_rules = holidays.selectExpr(
        "year AS on_year", "month AS on_month", "day AS on_day"
    )
    join_condition = expr(
        "month = on_month AND day = on_day AND year = coalesce(on_year, year)"
    )
    existing_dates = store.read(DIM_DATE)
    holiday_dates = project(
        existing_dates.join(holiday_rules, join_condition, "left_semi"),
        "date_key",
        listed="true",
    )
    flagged_dates = existing_dates.join(holiday_dates, "date_key", "left")
    if not flagged_dates.filter("is_holiday <> (listed IS TRUE)").isEmpty():
        store.replace(
            DIM_DATE, with_sql_columns(flagged_dates, is_holiday="listed IS TRUE")
        )


def check_calendar_coverage(staging: Staging, store: TableStore) -> int:
    """Return the number of order headers dated outside the date dimension, warning if there are any.

    Also refreshes the dimension's statistics and logs its date range.
    """
    store.analyze(DIM_DATE)
    dim_date = store.read(DIM_DATE)
    log.info(
        "The calendar has %d days, from %s to %s",
        *aggregate_scalar(dim_date, "(count(*), min(full_date), max(full_date))"),
    )
    order_dates = project(
        staging["order_headers"], full_date="transaction_date"
    ).filter("full_date IS NOT NULL")
    if (
        unmatched_count := aggregate_scalar(
            order_dates.groupBy("full_date")
            .count()
            .join(dim_date, "full_date", "left_anti"),
            "sum(count)",
        )
        or 0
    ):
        log.warning("%d order headers are dated outside the calendar", unmatched_count)
    return unmatched_count


def load_dimensions(
    staging: Staging,
    store: TableStore,
    run_at: datetime,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> None:
    """Concurrently load the date dimension and every dimension whose source table is in staging."""
    load_tasks = [
        partial(load_dimension, d, staging, store, run_at)
        for d in DIMENSIONS
        if d.listed_in in staging
    ]
    run_concurrently(
        store.spark, [*load_tasks, partial(load_calendar, store, run_at, calendar)]
    )
    log.info("Dimensions loaded as of %s", run_at)


def rebuild_product_history(staging: Staging, store: TableStore) -> None:
    """Rebuild the product history table from all staged catalogue loads."""
    store.replace(PRODUCT_HISTORY, members.build_product_versions(staging))


def require_one_current_row(
    tables: TableReader, dimensions: Sequence[Dimension] = DIMENSIONS
) -> None:
    """Raise unless every natural key has exactly one current row, which fact lookups rely on."""
    dimension_rows = union_all(
        tables.read(dimension.table).selectExpr(
            f"'{dimension.table.name}' AS name", f"{dimension.id} AS id", "is_current"
        )
        for dimension in dimensions
    )
    violations = (
        dimension_rows.groupBy("name", "id")
        .agg(*aliased_exprs(currents="count_if(is_current)"))
        .filter("currents <> 1")
    )
    if violation_counts := dict(violations.groupBy("name").count().collect()):
        raise DuplicateMemberError(
            f"Ids without exactly one current row: {violation_counts}"
        )


def verify_and_analyze(store: TableStore) -> None:
    """Validate current rows and refresh table statistics after loading all dimensions."""
    analyze_tasks = [partial(store.analyze, table) for table in DIMENSION_TABLES]
    run_concurrently(
        store.spark, [partial(require_one_current_row, store), *analyze_tasks]
    )


def build_dimension_report(tables: TableReader) -> DataFrame:
    """Return total and current row counts for each dimension, plus the date dimension's range."""
    date_summary = tables.read(DIM_DATE).selectExpr(
        f"'{DIM_DATE.name}' AS table_name",
        "count(*) AS total_records",
        "count(*) AS current_records",
        "min(full_date) AS min_date",
        "max(full_date) AS max_date",
    )
    dimension_summaries = (
        tables.read(dimension.table).selectExpr(
            f"'{dimension.table.name}' AS table_name",
            "count(*) AS total_records",
            "count_if(is_current) AS current_records",
        )
        for dimension in DIMENSIONS
    )
    return union_all([date_summary, *dimension_summaries])


def with_surrogate_keys(
    df: DataFrame, tables: TableReader, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Add the current surrogate key for each natural key. Natural keys with no current row are set to null."""
    key_exprs = {}
    for dimension in dimensions:
        if tables.exists(dimension.table):
            current_keys = (
                tables.read(dimension.table)
                .filter("is_current")
                .selectExpr(dimension.id, dimension.key)
            )
            df = lookup_join(df, current_keys, [dimension.id], spread_by="order_id")
            key_exprs[dimension.id] = (
                f"if({dimension.key} IS NULL, NULL, {dimension.id})"
            )
        else:
            key_exprs |= dict.fromkeys([dimension.id, dimension.key], "bigint(NULL)")
    return with_sql_columns(df, **key_exprs)


def _apply_scd_type1(
    dimension: Dimension,
    table: Table,
    existing_rows: DataFrame,
    staged_rows: DataFrame,
    max_key: int,
    run_at: datetime,
) -> DataFrame:
    """Upsert staged members into the existing rows, initializing new ones as in :func:`as_new_rows`."""
    metadata_exprs = {
        "effective_date": date_literal(run_at),
        **dict.fromkeys(AUDIT_COLUMNS, timestamp_literal(run_at)),
    }
    default_exprs = {
        **table.defaults,
        **metadata_exprs,
        dimension.key: unique_key_sql(max_key),
    }
    staged_columns = staged_rows.columns
    insert_exprs = {
        name: f"CAST({default_exprs[name]} AS {dtype})"
        for name, dtype in table.columns.items()
        if name not in staged_columns
    }
    return merge_scd_type1(
        existing_rows,
        staged_rows,
        dimension.id,
        list(dimension.attributes),
        run_at,
        insert_exprs,
    )
