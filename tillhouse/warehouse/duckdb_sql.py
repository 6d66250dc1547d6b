"""DuckDB reference queries for the dimension and fact loads. Surrogate key values are unspecified and omitted."""

from tillhouse.functions.duckdb_sql import (
    parse_arrival_sql,
    calendar_day,
    in_calendar,
    latest_records,
    loose_number,
    with_staging_filter,
    rounded_ratio,
    strict_number,
    parse_quantity_sql,
)

BEFORE_2024 = "loaded_at < TIMESTAMP '2024-01-01'"

DATED_HEADERS_SQL = f"""
SELECT * FROM {latest_records("order_headers", "order_id")} WHERE order_id IS NOT NULL AND {in_calendar("transaction_date")}
"""

CALENDAR_SQL = f"""
SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d::DATE AS full_date, year(d)::INTEGER AS "year",
       quarter(d)::INTEGER AS "quarter", month(d)::INTEGER AS "month", monthname(d) AS month_name,
       week(d)::INTEGER AS "week", day(d)::INTEGER AS "day", dayofweek(d)::INTEGER AS day_of_week,
       dayname(d) AS day_name, dayofweek(d) IN (0, 6) AS is_weekend, false AS is_holiday,
       (SELECT count(*) FROM ({DATED_HEADERS_SQL}) WHERE transaction_date = d::DATE) AS orders
FROM generate_series(DATE '2020-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS days(d)
"""

CALENDAR_DAYS_SQL = f"SELECT * EXCLUDE (orders) FROM ({CALENDAR_SQL})"

CUSTOMERS_SQL = f"""
WITH records AS {latest_records("customer_records", "user_id, source")},
chosen AS (
    SELECT user_id, customer_id
    FROM (SELECT *, {strict_number("user_id", "USER")} AS customer_id FROM records)
    WHERE customer_id IS NOT NULL AND source IN ('profile', 'job', 'card')
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY source <> 'profile', source <> 'job', user_id) = 1
)
SELECT customer_id, coalesce(p.name, c.name, j.name) AS name, coalesce(j.job_title, '') AS job_title,
       coalesce(j.job_level, '') AS job_level, true AS is_current
FROM chosen
LEFT JOIN records p ON p.user_id = chosen.user_id AND p.source = 'profile'
LEFT JOIN records j ON j.user_id = chosen.user_id AND j.source = 'job'
LEFT JOIN records c ON c.user_id = chosen.user_id AND c.source = 'card'
"""

PRODUCTS_SQL = f"""
SELECT number AS product_id, product_name, product_type, price::DECIMAL(12,2) AS price, true AS is_current
FROM (SELECT *, product_id AS spelling, {strict_number("product_id", "PRODUCT")} AS number FROM products)
WHERE number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY number ORDER BY spelling, loaded_at DESC, unnamed_0 DESC) = 1
"""

STAFF_SQL = f"""
SELECT number AS staff_id, name AS staff_name, job_level AS role, true AS is_current
FROM (SELECT *, staff_id AS spelling, {strict_number("staff_id", "STAFF")} AS number FROM staff)
WHERE number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY number ORDER BY spelling, loaded_at DESC, unnamed_0 DESC) = 1
"""

MERCHANTS_SQL = f"""
SELECT number AS merchant_id, coalesce(m.name, 'Unknown Merchant') AS merchant_name, true AS is_current
FROM (SELECT {strict_number("merchant_id", "MERCHANT")} AS number, min(merchant_id) AS spelling
      FROM enterprise_orders GROUP BY 1)
LEFT JOIN {latest_records("merchants", "merchant_id")} m ON m.merchant_id = spelling
WHERE number IS NOT NULL
"""

CAMPAIGNS_SQL = f"""
SELECT number AS campaign_id, coalesce(c.campaign_name, 'Unknown Campaign') AS campaign_name, campaign_description,
       discount, 'Marketing' AS campaign_type, true AS is_current
FROM (SELECT {loose_number("campaign_id")} AS number, min(campaign_id) AS spelling
      FROM campaign_transactions GROUP BY 1)
LEFT JOIN {latest_records("campaigns", "campaign_id")} c ON c.campaign_id = spelling
WHERE number IS NOT NULL
"""

DIMENSION_SQL = {
    "dim_customer": CUSTOMERS_SQL,
    "dim_product": PRODUCTS_SQL,
    "dim_merchant": MERCHANTS_SQL,
    "dim_staff": STAFF_SQL,
    "dim_campaign": CAMPAIGNS_SQL,
}

DIMENSION_SIZES_SQL = f"""
SELECT 'dim_date' AS table_name, count(*) AS total_records, count(*) AS current_records,
       min(full_date) AS min_date, max(full_date) AS max_date
FROM ({CALENDAR_SQL})
""" + "".join(
    f"UNION ALL SELECT '{name}', count(*), count(*), NULL, NULL FROM ({sql})"
    for name, sql in DIMENSION_SQL.items()
)

PRODUCT_UPSERT_SQL = f"""
SELECT product_id, product_name, product_type, price,
       min(run) OVER (PARTITION BY product_id) AS created_on, run AS updated_on
FROM (
    SELECT *, DATE '2024-01-01' AS run FROM {with_staging_filter(BEFORE_2024, PRODUCTS_SQL)}
    UNION ALL
    SELECT *, DATE '2024-11-01' FROM {with_staging_filter(f"NOT {BEFORE_2024}", PRODUCTS_SQL)}
)
QUALIFY run = max(run) OVER (PARTITION BY product_id)
"""

_CUSTOMERS_BY_RUN = " UNION ALL ".join(
    f"SELECT *, {run_date} AS effective_date FROM {with_staging_filter(f'loaded_at < {run_date}', CUSTOMERS_SQL)}"
    for run_date in ("DATE '2023-01-01'", "DATE '2024-01-01'", "DATE '2025-01-01'")
)
CUSTOMER_HISTORY_SQL = f"""
SELECT customer_id, name, job_title, job_level, effective_date,
       lead(effective_date, 1, DATE '9999-12-31') OVER runs AS end_date,
       lead(effective_date) OVER runs IS NULL AS is_current
FROM (
    SELECT * FROM ({_CUSTOMERS_BY_RUN})
    QUALIFY lag([name, job_title, job_level]) OVER (PARTITION BY customer_id ORDER BY effective_date)
            IS DISTINCT FROM [name, job_title, job_level]
)
WINDOW runs AS (PARTITION BY customer_id ORDER BY effective_date)
"""

PRODUCT_HISTORY_SQL = f"""
WITH entries AS (
    SELECT {strict_number("product_id", "PRODUCT")} AS number, loaded_at::DATE AS effective_date,
           [product_name, product_type, price::VARCHAR] AS state, *
    FROM products
), starts AS (
    SELECT * FROM {latest_records("entries", "number, effective_date")}
    WHERE number IS NOT NULL
    QUALIFY lag(state) OVER (PARTITION BY number ORDER BY effective_date) IS DISTINCT FROM state
)
SELECT number AS product_id, (row_number() OVER timeline)::INTEGER AS version, product_name, product_type,
       price::DECIMAL(12,2) AS price, effective_date,
       lead(effective_date, 1, DATE '9999-12-31') OVER timeline AS end_date,
       lead(effective_date) OVER timeline IS NULL AS is_current
FROM starts
WINDOW timeline AS (PARTITION BY number ORDER BY effective_date)
"""

CUSTOMER_KEYS_SQL = f"""
SELECT customer_id, row_number() OVER (ORDER BY batch, customer_id) AS customer_key, batch
FROM (
    SELECT {strict_number("user_id", "USER")} AS customer_id, min(CASE WHEN {BEFORE_2024} THEN 1 ELSE 2 END) AS batch
    FROM customer_records GROUP BY 1
)
WHERE customer_id IS NOT NULL
"""

CAMPAIGN_COSTS_SQL = f"""
SELECT d.campaign_id, d.campaign_name, coalesce(spend, 100000.00)::DECIMAL(12,2) AS campaign_cost,
       'digital_marketing' AS cost_type
FROM ({CAMPAIGNS_SQL}) d
LEFT JOIN {latest_records("(SELECT * FROM campaigns WHERE spend IS NOT NULL)", "campaign_name")} USING (campaign_name)
"""

COST_ENTRIES_SQL = f"""
SELECT campaign_id, DATE '2024-11-01' - 30 AS cost_date, 'digital_ads' AS cost_category,
       {rounded_ratio("campaign_cost * 80", "100", precision=12)} AS cost_amount
FROM ({CAMPAIGN_COSTS_SQL})
WHERE campaign_cost > 0
"""

CAMPAIGN_PERFORMANCE_SQL = f"""
WITH numbered AS (
    SELECT *, {loose_number("campaign_id")} AS number,
           bool_or(coalesce(availed <> 0, false)) OVER (PARTITION BY number, order_id) AS taken
    FROM campaign_transactions
    WHERE order_id IS NOT NULL AND number IS NOT NULL
)
SELECT number AS campaign_id, order_id, {calendar_day("t.transaction_date")} AS transaction_date,
       {parse_arrival_sql("estimated_arrival", "t.transaction_date")} AS estimated_arrival_date, taken AS availed,
       order_id IN (SELECT order_id FROM ({DATED_HEADERS_SQL})) AS conversion_flag
FROM {latest_records("numbered", "number, order_id")} t
"""

LINE_TOTALS_SQL = f"""
SELECT order_id, count(*) AS line_count, coalesce(sum(units), 1)::BIGINT AS quantity,
       coalesce({rounded_ratio("sum(price)", "count(price)", precision=12)}, 0) AS unit_price,
       coalesce({rounded_ratio("coalesce(sum(units), 1)::BIGINT * sum(price)", "count(price)")}, 0) AS gross_amount,
       coalesce(sum(price::DECIMAL(28,2) * units), 0) AS exact_gross
FROM (SELECT order_id, price, {parse_quantity_sql("quantity")} AS units FROM line_prices)
WHERE order_id IS NOT NULL
GROUP BY order_id
"""


def _dimension_joins_sql(**join_keys: str) -> str:
    return " ".join(
        f"LEFT JOIN ({DIMENSION_SQL[f'dim_{subject}']}) dim_{subject} ON dim_{subject}.{subject}_id = {join_key}"
        for subject, join_key in join_keys.items()
    )


def _order_fact_sql(
    number=loose_number,
    product_number=loose_number,
    kept=in_calendar("h.transaction_date"),
    lines="true",
    product_lines="true",
    quantity="coalesce(t.quantity, 1)",
    unit_price="coalesce(t.unit_price, 0)",
    gross="coalesce(t.gross_amount, 0)",
) -> str:
    dimension_joins = _dimension_joins_sql(
        customer=number("h.user_id", "USER"),
        product=product_number("p.smallest", "PRODUCT"),
        merchant=number("e.merchant_id", "MERCHANT"),
        staff=number("e.staff_id", "STAFF"),
        campaign=loose_number("c.campaign_id"),
    )
    return f"""
    SELECT h.order_id, {calendar_day("h.transaction_date")} AS order_date,
           {parse_arrival_sql("h.estimated_arrival", "h.transaction_date")} AS estimated_arrival_date,
           dim_customer.customer_id, dim_product.product_id, dim_merchant.merchant_id, dim_staff.staff_id,
           dim_campaign.campaign_id,
           {quantity} AS quantity, {unit_price} AS unit_price, {gross} AS gross_amount,
           0::DECIMAL(38,2) AS discount_amount, {gross} AS net_amount, c.availed <> 0 AS availed,
           ['Unknown', 'Delivered', 'Delayed'][2 + sign(coalesce(delay_in_days, 0))] AS delivery_status,
           'Standard' AS logistics_provider, 24 + 24 * coalesce(delay_in_days, 0)::BIGINT AS processing_time_hours,
           coalesce(delay_in_days, 0) = 0 AS on_time_delivery
    FROM {latest_records("order_headers", "order_id")} h
    LEFT JOIN {latest_records("enterprise_orders", "order_id")} e USING (order_id)
    LEFT JOIN {latest_records("campaign_transactions", "order_id")} c USING (order_id)
    LEFT JOIN {latest_records("delivery_delays", "order_id")} d USING (order_id)
    LEFT JOIN (SELECT order_id, min(product_id) AS smallest FROM line_products WHERE {product_lines} GROUP BY 1) p
        USING (order_id)
    LEFT JOIN {with_staging_filter(lines, LINE_TOTALS_SQL)} t USING (order_id)
    {dimension_joins}
    WHERE h.order_id IS NOT NULL AND {kept}
    """


ORDER_FACT_SQL = _order_fact_sql()

FULL_RELOAD_SQL = _order_fact_sql(
    number=strict_number,
    kept="h.transaction_date IS NOT NULL",
    gross=f"""CASE WHEN h.order_id IN (SELECT order_id FROM line_prices l WHERE {parse_quantity_sql("l.quantity")} IS NOT NULL)
              THEN t.gross_amount ELSE 0 END""",
)

VALID_LINES_RELOAD_SQL = _order_fact_sql(
    number=strict_number,
    kept="h.transaction_date IS NOT NULL",
    lines="price IS NOT NULL AND quantity IS NOT NULL",
    product_lines="regexp_full_match(product_id, 'PRODUCT[0-9]+')",
)

ORDER_UPSERT_SQL = f"""
WITH earlier AS {with_staging_filter(BEFORE_2024, ORDER_FACT_SQL)}, later AS ({ORDER_FACT_SQL})
SELECT *, CASE WHEN order_id IN (SELECT order_id FROM earlier) THEN 'updated' ELSE 'inserted' END AS action FROM later
UNION ALL
SELECT *, 'kept' FROM earlier ANTI JOIN later USING (order_id)
"""

_CHANGE_TRACKING_FACT_SQL = _order_fact_sql(
    number=strict_number,
    product_number=strict_number,
    quantity="t.quantity",
    unit_price="t.unit_price",
    gross="t.gross_amount",
)
_CHANGE_TRACKING_COLUMNS = (
    "customer_id",
    "product_id",
    "merchant_id",
    "staff_id",
    "campaign_id",
    "delivery_status",
    "quantity",
)
CHANGED_ORDERS_SQL = f"""
WITH earlier AS {with_staging_filter(BEFORE_2024, _CHANGE_TRACKING_FACT_SQL)}, later AS ({_CHANGE_TRACKING_FACT_SQL}),
changed AS (
    SELECT later.* REPLACE (earlier.order_date AS order_date)
    FROM later JOIN earlier ON later.order_id = earlier.order_id
    WHERE {" OR ".join(f"later.{name} IS DISTINCT FROM earlier.{name}" for name in _CHANGE_TRACKING_COLUMNS)}
)
SELECT *, 'inserted' AS action FROM later ANTI JOIN earlier USING (order_id)
UNION ALL SELECT *, 'updated' FROM changed
UNION ALL SELECT *, 'unchanged' FROM earlier ANTI JOIN changed USING (order_id)
"""

_SALES_DIMENSION_JOINS = _dimension_joins_sql(
    customer=strict_number("h.user_id", "USER"),
    product=strict_number("p.product_id", "PRODUCT"),
    merchant=strict_number("e.merchant_id", "MERCHANT"),
    staff=strict_number("e.staff_id", "STAFF"),
    campaign=loose_number("c.campaign_id"),
)
SALES_FACT_SQL = f"""
SELECT h.order_id, l.unnamed_0 AS line_no,
       coalesce(dim_customer.customer_id, -1) AS customer_id, coalesce(dim_product.product_id, -1) AS product_id,
       coalesce(dim_merchant.merchant_id, -1) AS merchant_id, coalesce(dim_staff.staff_id, -1) AS staff_id,
       coalesce(dim_campaign.campaign_id, -1) AS campaign_id,
       coalesce(strftime({calendar_day("h.transaction_date")}, '%Y%m%d')::INTEGER, -1) AS order_date_key,
       coalesce({parse_quantity_sql("l.quantity")}, 1)::BIGINT AS quantity, coalesce(l.price, 0)::DECIMAL(10,2) AS price,
       coalesce(l.price::DECIMAL(28,2) * {parse_quantity_sql("l.quantity")}, 0)::DECIMAL(38,2) AS total_amount,
       0::DECIMAL(38,2) AS discount_amount, total_amount AS net_amount,
       CASE WHEN d.loaded_at IS NOT NULL THEN coalesce(delay_in_days <= 3, false) END AS on_time_delivery
FROM {latest_records("order_headers", "order_id")} h
LEFT JOIN {latest_records("enterprise_orders", "order_id")} e USING (order_id)
LEFT JOIN {latest_records("campaign_transactions", "order_id")} c USING (order_id)
LEFT JOIN {latest_records("delivery_delays", "order_id")} d USING (order_id)
LEFT JOIN line_prices l USING (order_id)
LEFT JOIN {latest_records("line_products", "order_id, unnamed_0")} p ON p.order_id = l.order_id AND p.unnamed_0 = l.unnamed_0
{_SALES_DIMENSION_JOINS}
WHERE h.order_id IS NOT NULL
"""

FIRST_HEADERS_SQL = """
SELECT order_id, user_id, estimated_arrival, transaction_date, loaded_at
FROM order_headers
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at, unnamed_0) = 1
"""
