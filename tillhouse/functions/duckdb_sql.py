"""SQL fragments for the DuckDB reference queries that tests compare Spark results against.

Each package keeps its reference queries in its own ``duckdb_sql`` module. They define the expected
results in plain, single-node SQL and share no logic with the Spark jobs.
"""

from tillhouse.sources.feeds import STAGED_TABLES


def in_calendar(date_expr: str) -> str:
    return f"{date_expr} BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'"


def calendar_day(date_expr: str) -> str:
    return f"CASE WHEN {in_calendar(date_expr)} THEN {date_expr} END"


def strict_number(text: str, prefix: str) -> str:
    digits = f"{text}[{len(prefix) + 1}:]"
    return f"CASE WHEN regexp_full_match({text}, '{prefix}[0-9]+') THEN TRY_CAST({digits} AS BIGINT) END"


def loose_number(text: str, prefix: str = "") -> str:
    return f"TRY_CAST(regexp_extract({text}, '{prefix}([0-9]+)', 1) AS BIGINT)"


def parse_quantity_sql(text: str) -> str:
    return f"TRY_CAST(regexp_replace({text}, '[^0-9]', '', 'g') AS INTEGER)"


def parse_arrival_sql(text: str, order_date: str) -> str:
    offset_days = f"TRY_CAST(replace({text}, 'days', '') AS BIGINT)"
    return calendar_day(
        f"""CASE WHEN regexp_full_match({text}, '[0-9]+days') AND {offset_days} < 4000000
                     THEN {order_date} + TRY_CAST({offset_days} AS INTEGER)
                 WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({text} AS DATE) END"""
    )


def rounded_ratio(
    dividend: str, divisor: str, scale: int = 2, precision: int = 38
) -> str:
    """Divide and round half away from zero using integer arithmetic, since DuckDB divides decimals as doubles."""
    numerator = f"(CAST(({dividend}) * 100 AS HUGEINT) * {10**scale})"
    denominator = f"nullif(CAST(({divisor}) * 100 AS HUGEINT), 0)"
    unscaled_value = f"sign({numerator}) * sign({denominator}) * ((2 * abs({numerator}) + abs({denominator})) // (2 * abs({denominator})))"
    return f"CAST(CAST({unscaled_value} AS DECIMAL(35,0)) * {10**-scale} AS DECIMAL({precision},{scale}))"


def latest_records(table: str, keys: str) -> str:
    recency_rank = f"row_number() OVER (PARTITION BY {keys} ORDER BY loaded_at DESC, unnamed_0 DESC)"
    return f"(SELECT * FROM {table} QUALIFY {recency_rank} = 1)"


def with_staging_filter(condition: str, query: str) -> str:
    """Wrap the query as a subquery with its staged tables filtered by the condition."""
    referenced_tables = [name for name in STAGED_TABLES if name in query]
    filter_ctes = ", ".join(
        f"{name} AS (SELECT * FROM {name} WHERE {condition})"
        for name in referenced_tables
    )
    return f"(WITH {filter_ctes} SELECT * FROM ({query}))"
