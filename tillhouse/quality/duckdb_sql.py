"""DuckDB reference SQL for the checks and profiles. Run timestamps and type names are unspecified and omitted."""

from tillhouse.functions.duckdb_sql import (
    in_calendar,
    loose_number,
    rounded_ratio,
    strict_number,
    parse_quantity_sql,
)
from tillhouse.sources.feeds import STAGED_TABLES
from tillhouse.warehouse.duckdb_sql import (
    CALENDAR_SQL,
    CAMPAIGN_PERFORMANCE_SQL,
    DIMENSION_SQL,
    ORDER_FACT_SQL,
)

WAREHOUSE_SQL = {
    **DIMENSION_SQL,
    "dim_date": CALENDAR_SQL,
    "fact_orders": ORDER_FACT_SQL,
}

READINESS_SQL = """
SELECT subject, row_count, CASE WHEN row_count > 0 THEN 'ok' ELSE if_empty END AS status,
       EXISTS (FROM products) AS may_continue
FROM (
    SELECT 'customers' AS subject, count(*) AS row_count, 'warning' AS if_empty
    FROM customer_records WHERE source = 'profile'
    UNION ALL SELECT 'products', count(*), 'error' FROM products
    UNION ALL SELECT 'orders', count(*), 'warning' FROM order_headers
)
"""


def build_checks_sql(tables: dict[str, str]) -> str:
    """Build the check suite SQL over the given table queries, using natural keys in place of surrogate keys."""
    natural_keys = {
        name: f"{name.removeprefix('dim_')}_id" for name in DIMENSION_SQL
    } | {"dim_date": "date_key"}
    label_columns = {
        "dim_customer": "name",
        "dim_product": "product_name",
        "dim_campaign": "campaign_name",
        "dim_date": "full_date",
    }
    foreign_keys = [
        (
            natural_keys[name].replace("_id", "_key"),
            natural_keys[name],
            name,
            natural_keys[name],
        )
        for name in DIMENSION_SQL
    ]
    foreign_keys += [("order_date_key", "order_date", "dim_date", "full_date")]
    foreign_keys += [
        ("estimated_arrival_key", "estimated_arrival_date", "dim_date", "full_date")
    ]
    rules = [
        ("net_amount", "< 0", "HIGH"),
        ("quantity", "<= 0", "HIGH"),
        ("order_date", "> DATE '2024-11-01'", "MEDIUM"),
    ]

    checks = [
        ("exists", name, "", "CRITICAL", f"{int(name not in tables)}")
        for name in WAREHOUSE_SQL
    ]
    checks += [
        ("row_count", name, "", "CRITICAL", f"count(*) = 0 FROM {name}")
        for name in tables
    ]
    for name, column in [*natural_keys.items(), *label_columns.items()]:
        severity = "CRITICAL" if column == "date_key" else "HIGH"
        checks.append(
            ("nulls", name, column, severity, f"count(*) - count({column}) FROM {name}")
        )
    for name, column in natural_keys.items():
        checks.append(
            (
                "duplicates",
                name,
                column,
                "HIGH",
                f"count({column}) - count(DISTINCT {column}) FROM {name}",
            )
        )
    for key, column, parent, parent_column in foreign_keys:
        if parent in tables:
            orphans_sql = f"count(f.{column}) FROM fact_orders f ANTI JOIN {parent} d ON d.{parent_column} = f.{column}"
            checks.append(("orphans", "fact_orders", key, "CRITICAL", orphans_sql))
    for column, condition, severity in rules:
        checks.append(
            (
                "rule",
                "fact_orders",
                column,
                severity,
                f"count(*) FROM fact_orders WHERE {column} {condition}",
            )
        )

    checks_sql = " UNION ALL ".join(
        f"SELECT '{check_type}', '{name}', '{column}', '{severity}', (SELECT {count_sql})::BIGINT"
        for check_type, name, column, severity, count_sql in checks
        if name in tables or check_type == "exists"
    )
    return f"""
    WITH {", ".join(f"{name} AS MATERIALIZED ({sql})" for name, sql in tables.items())}
    SELECT *, affected_rows = 0 AS passed
    FROM ({checks_sql}) AS checks(check_type, table_name, column_name, severity, affected_rows)
    """


CHECK_RESULTS_SQL = build_checks_sql(WAREHOUSE_SQL)

FACT_REPORT_SQL = f"""
SELECT count(*) AS total_orders, count(DISTINCT order_id) AS distinct_orders,
       count(DISTINCT order_date) AS distinct_dates,
       count(DISTINCT customer_id) AS distinct_customers, count(DISTINCT merchant_id) AS distinct_merchants,
       count(*) FILTER (on_time_delivery) AS on_time_deliveries,
       {rounded_ratio("100 * on_time_deliveries", "total_orders", precision=5)} AS on_time_percentage
FROM ({ORDER_FACT_SQL})
"""

ID_SPELLINGS_SQL = " UNION ALL ".join(
    f"""SELECT '{kind}' AS kind, {column} AS raw_id, {number_sql} AS id_number, count(*) AS row_count
        FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}"""
    for kind, table, column, number_sql in (
        ("USER", "order_headers", "user_id", strict_number("user_id", "USER")),
        (
            "PRODUCT",
            "line_products",
            "product_id",
            strict_number("product_id", "PRODUCT"),
        ),
        (
            "MERCHANT",
            "enterprise_orders",
            "merchant_id",
            strict_number("merchant_id", "MERCHANT"),
        ),
        ("STAFF", "enterprise_orders", "staff_id", strict_number("staff_id", "STAFF")),
        (
            "CAMPAIGN",
            "campaign_transactions",
            "campaign_id",
            loose_number("campaign_id"),
        ),
    )
)

QUANTITY_SPELLINGS_SQL = f"""
SELECT quantity AS raw_quantity, {parse_quantity_sql("quantity")} AS units, count(*) AS row_count,
       units IS NOT NULL AND (len(regexp_extract_all(quantity, '[0-9]+')) > 1 OR quantity GLOB '*-[0-9]*') AS doubtful
FROM line_prices
WHERE quantity IS NOT NULL
GROUP BY quantity
"""

ARRIVAL_READINGS_SQL = f"""
SELECT shape, count(*) AS row_count, count(due) AS readable_rows,
       count(*) FILTER ({in_calendar("due")}) AS rows_in_calendar,
       count(*) FILTER (due < transaction_date) AS rows_before_order
FROM (
    SELECT transaction_date, regexp_replace(estimated_arrival, '[0-9]', '9', 'g') AS shape,
           TRY_CAST(replace(estimated_arrival, 'days', '') AS INTEGER) AS wait,
           CASE WHEN shape = '9999-99-99' THEN TRY_CAST(estimated_arrival AS DATE)
                WHEN ltrim(shape, '9') = 'days' AND wait < 10000000 THEN transaction_date + wait END AS due
    FROM order_headers
    WHERE estimated_arrival IS NOT NULL
)
GROUP BY shape
"""

WAREHOUSE_METRICS_SQL = f"""
SELECT (SELECT count(*) FROM ({DIMENSION_SQL["dim_customer"]})) AS total_customers,
       (SELECT count(*) FROM ({DIMENSION_SQL["dim_customer"]}) WHERE is_current) AS active_customers,
       (SELECT count(*) FROM ({DIMENSION_SQL["dim_product"]})) AS total_products,
       (SELECT count(*) FROM ({DIMENSION_SQL["dim_merchant"]})) AS total_merchants,
       count(*) AS total_orders, coalesce(sum(net_amount), 0) AS total_revenue,
       count(*) FILTER (order_date = DATE '2024-11-01') AS todays_orders
FROM ({ORDER_FACT_SQL})
"""

DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{key}' AS key_column,
               (SELECT count(*) FROM (SELECT {key} FROM {table} GROUP BY 1 HAVING count({key}) > 1)) AS duplicate_keys,
               (SELECT count({key}) - count(DISTINCT {key}) FROM {table}) AS surplus_rows,
               (SELECT count(*) FROM (SELECT {key} FROM (SELECT DISTINCT * EXCLUDE (unnamed_0, loaded_at) FROM {table})
                                      GROUP BY 1 HAVING count({key}) > 1)) AS conflicting_keys"""
    for table, (key, *_) in STAGED_TABLES.items()
    if table not in ("line_prices", "line_products", "customer_records")
)

ORPHAN_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table,
               (SELECT count({column}) FROM {child}) AS checked_rows, count({column}) AS orphan_rows,
               count(DISTINCT {column}) AS orphan_values
        FROM {child} ANTI JOIN {parent} USING ({column})"""
    for child, column, parent in (
        ("line_prices", "order_id", "order_headers"),
        ("line_products", "order_id", "order_headers"),
        ("enterprise_orders", "order_id", "order_headers"),
        ("campaign_transactions", "order_id", "order_headers"),
        ("delivery_delays", "order_id", "order_headers"),
        ("order_headers", "user_id", "customer_records"),
        ("line_products", "product_id", "products"),
        ("enterprise_orders", "merchant_id", "merchants"),
        ("enterprise_orders", "staff_id", "staff"),
        ("campaign_transactions", "campaign_id", "campaigns"),
    )
)

UNPAIRED_LINES_SQL = """
SELECT *, greatest(price_rows, 1) * greatest(product_rows, 1) AS combined_rows
FROM (
    SELECT order_id,
           (SELECT count(*) FROM line_prices a WHERE a.order_id = o.order_id) AS price_rows,
           (SELECT count(*) FROM line_products b WHERE b.order_id = o.order_id) AS product_rows,
           (SELECT count(*) FROM (FROM line_prices ANTI JOIN line_products USING (order_id, unnamed_0)) a
            WHERE a.order_id = o.order_id) AS unmatched_prices,
           (SELECT count(*) FROM (FROM line_products ANTI JOIN line_prices USING (order_id, unnamed_0)) b
            WHERE b.order_id = o.order_id) AS unmatched_products
    FROM (SELECT order_id FROM line_prices UNION SELECT order_id FROM line_products) o
)
WHERE unmatched_prices > 0 OR unmatched_products > 0 OR price_rows <> product_rows
"""

REJECTED_HEADERS_SQL = f"""
SELECT *, CASE WHEN order_id IS NULL THEN 'no_order_id'
               WHEN row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, unnamed_0 DESC) > 1
                   THEN 'superseded'
               WHEN transaction_date IS NULL THEN 'no_date'
               WHEN NOT {in_calendar("transaction_date")} THEN 'outside_calendar' END AS reason
FROM order_headers
QUALIFY reason IS NOT NULL
"""

RULE_VIOLATIONS_SQL = f"""
WITH fact AS ({ORDER_FACT_SQL})
SELECT order_id, 'Negative Amounts' AS rule, 'HIGH' AS severity, order_date, quantity, net_amount
FROM fact WHERE net_amount < 0
UNION ALL SELECT order_id, 'Zero Quantity Orders', 'HIGH', order_date, quantity, net_amount
FROM fact WHERE quantity <= 0
UNION ALL SELECT order_id, 'Future Order Dates', 'MEDIUM', order_date, quantity, net_amount FROM fact
WHERE order_date > DATE '2024-11-01'
"""

CAMPAIGN_FANOUT_SQL = f"""
SELECT order_id, order_date, count(*) AS campaigns, net_amount, sum(net_amount) - net_amount AS excess_revenue
FROM ({ORDER_FACT_SQL}) JOIN ({CAMPAIGN_PERFORMANCE_SQL}) USING (order_id)
GROUP BY order_id, order_date, net_amount
HAVING count(*) > 1
"""

COLUMN_PROFILES_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, count(DISTINCT {column}) + sign(null_count) AS distinct_values,
               null_count > 0 AS has_nulls, row_count - distinct_values > row_count / 10 AS many_repeats
        FROM {table}"""
    for table, columns in STAGED_TABLES.items()
    for column in columns
)

COPY_PROFILES_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, n AS row_count, {len(columns)} AS column_count, n - whole AS duplicate_rows,
               whole - timeless AS reloaded_rows
        FROM (SELECT (SELECT count(*) FROM {table}) AS n,
                     (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS whole,
                     (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM {table})) AS timeless)"""
    for table, columns in STAGED_TABLES.items()
)

_TABLE_SIZE_QUERIES = [
    *(
        f"SELECT '{table}', 'staging', count(*), min(loaded_at), max(loaded_at) FROM {table}"
        for table in STAGED_TABLES
    ),
    *(
        f"SELECT '{table}', 'warehouse', count(*), NULL, NULL FROM ({sql})"
        for table, sql in WAREHOUSE_SQL.items()
    ),
]
TABLE_SIZES_SQL = f"""
SELECT table_name, layer, row_count,
       (row_number() OVER (PARTITION BY layer ORDER BY row_count DESC, table_name))::INTEGER AS size_rank,
       oldest_load, newest_load
FROM ({" UNION ALL ".join(_TABLE_SIZE_QUERIES)}) AS sizes(table_name, layer, row_count, oldest_load, newest_load)
"""
