"""Warehouse data quality checks. The checks share a few scans, and a failed check does not stop the others."""

from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.functions.dates import date_literal
from tillhouse.operators.frames import aliased_exprs, project, union_all
from tillhouse.session import run_concurrently
from tillhouse.storage.table import Table, TableReader
from tillhouse.warehouse.dimensions import (
    CAMPAIGN,
    CUSTOMER,
    DIM_DATE,
    DIMENSIONS,
    MERCHANT,
    PRODUCT,
    STAFF,
)
from tillhouse.warehouse.orders import FACT_ORDERS

CRITICAL, HIGH, MEDIUM, LOW = SEVERITIES = ("CRITICAL", "HIGH", "MEDIUM", "LOW")


class CheckResult(NamedTuple):
    check_type: str
    table_name: str
    column_name: str
    severity: str
    affected_rows: int


class Rule(NamedTuple):
    """A business rule on the order fact, with a SQL predicate that matches violating rows."""

    name: str
    column: str
    severity: str
    broken_if: str


class _ForeignKey(NamedTuple):
    column: str
    parent: Table
    parent_key: str


# Each dimension's natural key, which must be non-null and unique, and an optional second non-null column.
_REQUIRED_COLUMNS = (
    (CUSTOMER.table, "customer_id", "name"),
    (PRODUCT.table, "product_id", "product_name"),
    (MERCHANT.table, "merchant_id", None),
    (STAFF.table, "staff_id", None),
    (CAMPAIGN.table, "campaign_id", "campaign_name"),
    (DIM_DATE, "date_key", "full_date"),
)
_FOREIGN_KEYS = (
    *(
        _ForeignKey(dimension.key, dimension.table, dimension.key)
        for dimension in DIMENSIONS
    ),
    _ForeignKey("order_date_key", DIM_DATE, "date_key"),
    _ForeignKey("estimated_arrival_key", DIM_DATE, "date_key"),
)
CHECKED_TABLES = (*(table for table, *_ in _REQUIRED_COLUMNS), FACT_ORDERS)


def business_rules(run_date: date) -> tuple[Rule, ...]:
    return (
        Rule("Negative Amounts", "net_amount", HIGH, "net_amount < 0"),
        Rule("Zero Quantity Orders", "quantity", HIGH, "quantity <= 0"),
        Rule(
            "Future Order Dates",
            "order_date",
            MEDIUM,
            f"order_date > {date_literal(run_date)}",
        ),
    )


def run_checks(reader: TableReader, run_date: date) -> list[CheckResult]:
    """Run all checks. A missing table fails its ``exists`` check, and checks that depend on it are skipped."""
    existing_tables = [table for table in CHECKED_TABLES if reader.exists(table)]
    results = [
        CheckResult(
            "exists", table.name, "", CRITICAL, int(table not in existing_tables)
        )
        for table in CHECKED_TABLES
    ]
    table_dfs = {table.name: reader.read(table) for table in existing_tables}
    checks = [
        partial(_check_dimensions, table_dfs),
        partial(_check_order_fact, table_dfs, run_date),
        partial(_check_foreign_keys, table_dfs),
    ]
    return results + [
        result
        for check_results in run_concurrently(reader.spark, checks)
        for result in check_results
    ]


def _check_dimensions(table_dfs: dict[str, DataFrame]) -> list[CheckResult]:
    required_columns = [
        (table.name, natural_key, label_column)
        for table, natural_key, label_column in _REQUIRED_COLUMNS
        if table.name in table_dfs
    ]
    if not required_columns:
        return []
    dimensions_df = union_all(
        project(
            table_dfs[table_name],
            name=f"'{table_name}'",
            id=f"bigint({natural_key})",
            unlabelled=f"{label_column or natural_key} IS NULL",
        )
        for table_name, natural_key, label_column in required_columns
    )
    key_counts_df = dimensions_df.groupBy("name", "id").agg(
        *aliased_exprs(copies="count(*)", unlabelled="count_if(unlabelled)")
    )
    agg_exprs = aliased_exprs(
        no_id="sum(if(id IS NULL, copies, 0))",
        surplus="sum(if(id IS NULL, 0, copies - 1))",
        no_label="sum(unlabelled)",
    )
    counts_by_table = {
        table_name: counts
        for table_name, *counts in key_counts_df.groupBy("name")
        .agg(*agg_exprs)
        .collect()
    }

    results = []
    for table_name, natural_key, label_column in required_columns:
        null_key_count, duplicate_count, null_label_count = counts_by_table.get(
            table_name, (0, 0, 0)
        )
        results.append(
            CheckResult(
                "row_count",
                table_name,
                "",
                CRITICAL,
                int(table_name not in counts_by_table),
            )
        )
        results.append(
            CheckResult(
                "nulls",
                table_name,
                natural_key,
                CRITICAL if natural_key.endswith("_key") else HIGH,
                null_key_count,
            )
        )
        results.append(
            CheckResult("duplicates", table_name, natural_key, HIGH, duplicate_count)
        )
        if label_column:
            results.append(
                CheckResult("nulls", table_name, label_column, HIGH, null_label_count)
            )
    return results


def _check_order_fact(
    table_dfs: dict[str, DataFrame], run_date: date
) -> list[CheckResult]:
    table_name = FACT_ORDERS.name
    rules = business_rules(run_date)
    if table_name not in table_dfs:
        return []
    counts_df = table_dfs[table_name].selectExpr(
        "count(*)", *(f"count_if({rule.broken_if})" for rule in rules)
    )
    row_count, *violation_counts = counts_df.collect()[0]
    return [
        CheckResult("row_count", table_name, "", CRITICAL, int(row_count == 0)),
        *(
            CheckResult("rule", table_name, rule.column, rule.severity, violation_count)
            for rule, violation_count in zip(rules, violation_counts, strict=True)
        ),
    ]


def _check_foreign_keys(table_dfs: dict[str, DataFrame]) -> list[CheckResult]:
    """Check all foreign keys in one scan of the fact. References are aggregated by key, so a hot key becomes one row."""
    foreign_keys = [fk for fk in _FOREIGN_KEYS if fk.parent.name in table_dfs]
    if FACT_ORDERS.name not in table_dfs or not foreign_keys:
        return []
    stack_args = ", ".join(
        f"{index}, bigint({fk.column})" for index, fk in enumerate(foreign_keys)
    )
    references_df = table_dfs[FACT_ORDERS.name].selectExpr(
        f"stack({len(foreign_keys)}, {stack_args}) AS (place, key)", "false AS known"
    )
    parent_key_dfs = (
        project(
            table_dfs[fk.parent.name],
            place=str(index),
            key=f"bigint({fk.parent_key})",
            known="true",
        )
        for index, fk in enumerate(foreign_keys)
    )
    grouped_by_key = (
        union_all([references_df, *parent_key_dfs])
        .filter("key IS NOT NULL")
        .groupBy("place", "key")
    )
    orphan_keys_df = grouped_by_key.agg(
        *aliased_exprs(uses="count(*)", known="bool_or(known)")
    ).filter("NOT known")
    orphan_counts = dict(orphan_keys_df.groupBy("place").sum("uses").collect())
    return [
        CheckResult(
            "orphans",
            FACT_ORDERS.name,
            fk.column,
            CRITICAL,
            orphan_counts.get(index, 0),
        )
        for index, fk in enumerate(foreign_keys)
    ]
