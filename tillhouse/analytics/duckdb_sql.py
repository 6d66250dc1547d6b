"""Brute-force DuckDB reference queries that define the expected results of the exact analyses."""

from tillhouse.functions.duckdb_sql import strict_number

PRODUCT_PAIRS_SQL = f"""
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS orders
    FROM (SELECT DISTINCT order_id, {strict_number("product_id", "PRODUCT")} AS product FROM line_products)
    WHERE order_id IS NOT NULL AND product IS NOT NULL
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders_together,
       a.orders AS orders_a, b.orders AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM items) / (a.orders * b.orders) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product < b.product
GROUP BY a.product, b.product, a.orders, b.orders
HAVING count(*) >= 3
"""

IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE records AS (
    SELECT {strict_number("user_id", "USER")} AS id, source, credit_card_number AS card,
           nullif(lower(trim(name, ' ')), '') AS who, nullif(lower(trim(street, ' ')), '') AS place
    FROM customer_records
    WHERE id IS NOT NULL
), links AS (
    SELECT DISTINCT * FROM (
        SELECT a.id AS here, b.id AS there FROM records a JOIN records b USING (source, card) WHERE source = 'card'
        UNION ALL
        SELECT a.id, b.id FROM records a JOIN records b USING (source, who, place) WHERE source = 'profile'
    )
), reach AS (
    SELECT DISTINCT id AS origin, id AS reached FROM records
    UNION
    SELECT origin, there FROM reach JOIN links ON here = reached WHERE there > origin
)
SELECT reached AS customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach
GROUP BY reached
"""

DOMINANT_IDS_SQL = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {column} AS raw_id, count(*) AS approx_rows FROM {table}
        WHERE {column} IS NOT NULL GROUP BY {column} HAVING 100 * count(*) >= (SELECT count({column}) FROM {table})"""
    for table, column in (
        ("order_headers", "user_id"),
        ("line_products", "product_id"),
        ("enterprise_orders", "merchant_id"),
        ("campaign_transactions", "campaign_id"),
    )
)
