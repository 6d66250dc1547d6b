"""Quality checks on raw staging data, before any cleaning."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.functions.dates import DEFAULT_CALENDAR, Calendar, parse_arrival_date
from tillhouse.functions.numbers import parse_quantity
from tillhouse.operators.frames import literal_frame, aliased_exprs, project, union_all
from tillhouse.sources.feeds import LOAD_COLUMNS, ORDER_TABLES, STAGED_TABLES
from tillhouse.sources.staging import Staging
from tillhouse.warehouse.dimensions import DIMENSIONS

log = logging.getLogger(__name__)

# Tables whose first column is expected to be a unique key.
KEYED_TABLES = (
    "order_headers",
    "enterprise_orders",
    "campaign_transactions",
    "delivery_delays",
    "products",
    "merchants",
    "staff",
    "campaigns",
)

# Maps each key column to its parent table and the child tables that reference it.
FOREIGN_KEY_RELATIONSHIPS = {
    "order_id": (
        "order_headers",
        [name for name in ORDER_TABLES if name != "order_headers"],
    ),
    "user_id": ("customer_records", ["order_headers"]),
    "product_id": ("products", ["line_products"]),
    "merchant_id": ("merchants", ["enterprise_orders"]),
    "staff_id": ("staff", ["enterprise_orders"]),
    "campaign_id": ("campaigns", ["campaign_transactions"]),
}


class StagingError(Exception):
    """Raised when staging is missing data required for a warehouse load."""


class ReadinessResult(NamedTuple):
    subject: str
    row_count: int
    status: str


def check_readiness(staging: Staging) -> list[ReadinessResult]:
    """Count and log the staged customers, products and orders. Only an empty products table is an error."""
    subjects = {
        "customers": (
            staging["customer_records"].filter("source = 'profile'"),
            "warning",
        ),
        "products": (staging["products"], "error"),
        "orders": (staging["order_headers"], "warning"),
    }
    tagged_df = union_all(
        project(df, subject=f"'{subject}'") for subject, (df, _) in subjects.items()
    )
    counts = dict(tagged_df.groupBy("subject").count().collect())
    results = [
        ReadinessResult(
            subject,
            counts.get(subject, 0),
            "ok" if subject in counts else status_if_empty,
        )
        for subject, (_, status_if_empty) in subjects.items()
    ]
    for subject, row_count, status in results:
        log.log(
            logging.INFO if status == "ok" else logging.WARNING,
            "Staging has %d %s: %s",
            row_count,
            subject,
            status,
        )
    return results


def require_readiness(staging: Staging) -> None:
    """Raise if :func:`check_readiness` reports an error. Warnings do not block the load."""
    if missing := [
        result.subject
        for result in check_readiness(staging)
        if result.status == "error"
    ]:
        raise StagingError(f"Staging has no {' and no '.join(missing)}.")


def count_duplicate_keys(staging: Staging) -> DataFrame:
    """Count duplicate keys, surplus rows and keys with conflicting values for each keyed table."""
    keys = {name: next(iter(STAGED_TABLES[name])) for name in KEYED_TABLES}

    def pack_row_values(name: str) -> DataFrame:
        value_exprs = [
            f"string({column})"
            for column in STAGED_TABLES[name]
            if column not in (keys[name], *LOAD_COLUMNS)
        ]
        return project(
            staging[name],
            table_name=f"'{name}'",
            key=keys[name],
            values=f"array({', '.join(value_exprs)})",
        )

    distinct_df = (
        union_all(map(pack_row_values, keys))
        .filter("key IS NOT NULL")
        .groupBy("table_name", "key", "values")
        .count()
    )
    per_key_df = distinct_df.groupBy("table_name", "key").agg(
        *aliased_exprs(copies="sum(count)", variants="count(*)")
    )
    duplicates_df = per_key_df.filter("copies > 1")
    totals_df = duplicates_df.groupBy("table_name").agg(
        *aliased_exprs(
            duplicate_keys="count(*)",
            surplus_rows="sum(copies - 1)",
            conflicting_keys="count_if(variants > 1)",
        )
    )
    tables_df = literal_frame(
        staging.spark, keys.items(), {"table_name": "string", "key_column": "string"}
    )
    return tables_df.join(totals_df, "table_name", "left").fillna(0)


def count_orphan_keys(staging: Staging) -> DataFrame:
    """Count orphan rows and distinct orphan values for each foreign key, using exact string comparison.

    A parent and all its children are counted by key in one aggregation, which avoids join skew.
    """
    return union_all(
        _count_orphans_for_parent(staging, column, parent, children)
        for column, (parent, children) in FOREIGN_KEY_RELATIONSHIPS.items()
    )


def _count_orphans_for_parent(
    staging: Staging, column: str, parent: str, children: list[str]
) -> DataFrame:
    table_indexes = {name: index for index, name in enumerate([parent, *children])}
    keys_df = union_all(
        project(staging[name], column, origin=str(index))
        for name, index in table_indexes.items()
    )
    per_key_df = (
        keys_df.filter(f"{column} IS NOT NULL")
        .groupBy(column)
        .agg(
            *aliased_exprs(
                **{
                    name: f"count_if(origin = {index})"
                    for name, index in table_indexes.items()
                }
            )
        )
    )
    result_structs = ", ".join(
        f"""struct('{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table,
                   coalesce(sum({child}), 0) AS checked_rows,
                   coalesce(sum(if({parent} = 0, {child}, 0)), 0) AS orphan_rows,
                   count_if({parent} = 0 AND {child} > 0) AS orphan_values)"""
        for child in children
    )
    return project(per_key_df, findings=f"array({result_structs})").selectExpr(
        "inline(findings)"
    )


def profile_id_formats(staging: Staging) -> DataFrame:
    """Return each raw ID referenced by orders with its row count and numeric ID (null if invalid)."""
    dims_by_kind = {
        f"'{dimension.prefix or dimension.subject.upper()}'": dimension
        for dimension in DIMENSIONS
    }
    ids_df = union_all(
        project(staging[d.used_in[0]], kind=kind, raw_id=d.used_in[1])
        for kind, d in dims_by_kind.items()
    )
    when_clauses = " ".join(
        f"WHEN {kind} THEN {dimension.number('raw_id')}"
        for kind, dimension in dims_by_kind.items()
    )
    counts_df = ids_df.filter("raw_id IS NOT NULL").groupBy("kind", "raw_id").count()
    return project(
        counts_df,
        "kind",
        "raw_id",
        id_number=f"CASE kind {when_clauses} END",
        row_count="count",
    )


def profile_quantity_formats(staging: Staging) -> DataFrame:
    """Return each raw quantity with the parsed value that the loads use.

    A value is flagged ``doubtful`` if parsing dropped a minus sign or concatenated separate digit
    groups, as in ``-2`` or ``1.5kg``.
    """
    counts_df = (
        staging["line_prices"]
        .filter("quantity IS NOT NULL")
        .groupBy("quantity")
        .count()
    )
    return project(
        project(
            counts_df,
            raw_quantity="quantity",
            units=parse_quantity("quantity"),
            row_count="count",
        ),
        "*",
        doubtful="units IS NOT NULL AND raw_quantity RLIKE '-[0-9]|[0-9][^0-9]+[0-9]'",
    )


def profile_arrival_formats(
    staging: Staging, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count the headers with a usable date for each estimated arrival format (digits masked as 9)."""
    arrivals_df = project(
        staging["order_headers"].filter("estimated_arrival IS NOT NULL"),
        "transaction_date",
        shape="translate(estimated_arrival, '012345678', '999999999')",
        arrives_on=parse_arrival_date("estimated_arrival", "transaction_date"),
    )
    agg_exprs = aliased_exprs(
        row_count="count(*)",
        readable_rows="count(arrives_on)",
        rows_in_calendar=f"count_if({calendar.covers('arrives_on')})",
        rows_before_order="count_if(arrives_on < transaction_date)",
    )
    return arrivals_df.groupBy("shape").agg(*agg_exprs)


def find_unmatched_lines(staging: Staging) -> DataFrame:
    """Return orders with mismatched price and product lines, and the row count a join on order ID would produce.

    The counts are computed by aggregation, without performing the join.
    """
    lines_df = union_all(
        project(
            staging[name], "order_id", "unnamed_0", is_price=str(name == "line_prices")
        )
        for name in ("line_prices", "line_products")
    )
    per_line_df = (
        lines_df.filter("order_id IS NOT NULL")
        .groupBy("order_id", "unnamed_0")
        .agg(
            *aliased_exprs(
                prices="count_if(is_price)", products="count_if(NOT is_price)"
            )
        )
    )
    per_order_df = per_line_df.groupBy("order_id").agg(
        *aliased_exprs(
            price_rows="sum(prices)",
            product_rows="sum(products)",
            unmatched_prices="sum(if(products = 0, prices, 0))",
            unmatched_products="sum(if(prices = 0, products, 0))",
            combined_rows="greatest(sum(prices), 1) * greatest(sum(products), 1)",
        )
    )
    return per_order_df.filter(
        "unmatched_prices + unmatched_products > 0 OR price_rows <> product_rows"
    )
