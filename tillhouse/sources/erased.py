"""Erased customers, whose personal data must never be stored again. Only their numeric ids are retained."""

from pyspark.sql import DataFrame

from tillhouse.functions.ids import extract_embedded_id
from tillhouse.operators.frames import project
from tillhouse.operators.lookup import lookup_join
from tillhouse.storage.table import AUDIT, Table, TableReader

ERASED_CUSTOMERS = Table(
    AUDIT,
    "erased_customers",
    {"customer_id": "bigint", "erased_at": "timestamp_ntz", "load_id": "string"},
    "load_id",
)


def exclude_erased(
    df: DataFrame, tables: TableReader, id_expr: str = "user_id"
) -> DataFrame:
    """Filter out erased customers' records, matching on the first digits in the id regardless of its format."""
    return (
        _join_erased_customers(df, tables, id_expr, "left_anti")
        if tables.exists(ERASED_CUSTOMERS)
        else df
    )


def select_erased(
    df: DataFrame, tables: TableReader, id_expr: str = "user_id"
) -> DataFrame:
    """Return the records that :func:`exclude_erased` filters out."""
    return _join_erased_customers(df, tables, id_expr, "left_semi")


def _join_erased_customers(
    df: DataFrame, tables: TableReader, id_expr: str, how: str
) -> DataFrame:
    erased_ids = project(tables.read(ERASED_CUSTOMERS), _number="customer_id")
    return lookup_join(
        project(df, "*", _number=extract_embedded_id(id_expr)),
        erased_ids,
        ["_number"],
        how,
    ).drop("_number")
