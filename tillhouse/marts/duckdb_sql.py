"""DuckDB reference queries that define the expected output of each report."""

from tillhouse.functions.duckdb_sql import with_staging_filter, rounded_ratio
from tillhouse.warehouse.duckdb_sql import (
    CAMPAIGN_COSTS_SQL,
    CAMPAIGN_PERFORMANCE_SQL,
    CAMPAIGNS_SQL,
    COST_ENTRIES_SQL,
    CUSTOMERS_SQL,
    MERCHANTS_SQL,
    ORDER_FACT_SQL,
    PRODUCT_HISTORY_SQL,
    PRODUCTS_SQL,
    SALES_FACT_SQL,
    STAFF_SQL,
)

DAILY_SALES_SQL = f"""
SELECT order_date AS full_date, year(order_date)::INTEGER AS "year", month(order_date)::INTEGER AS "month",
       monthname(order_date) AS month_name, quarter(order_date)::INTEGER AS "quarter", count(*) AS daily_orders,
       count(DISTINCT customer_id) AS daily_customers, sum(net_amount) AS daily_revenue,
       {rounded_ratio("sum(net_amount)", "count(*)")} AS avg_order_value, sum(quantity)::BIGINT AS daily_quantity_sold,
       sum(discount_amount) AS daily_discounts,
       CASE WHEN isodow(order_date) > 5 THEN 'Weekend' ELSE 'Weekday' END AS day_type, 'Regular' AS date_category
FROM ({ORDER_FACT_SQL})
GROUP BY order_date
"""

DAILY_GROSS_SALES_SQL = f"""
SELECT order_date AS full_date, year(order_date)::INTEGER AS "year", month(order_date)::INTEGER AS "month",
       count(*) AS daily_orders, count(DISTINCT customer_id) AS daily_customers, sum(gross_amount) AS daily_revenue,
       {rounded_ratio("sum(gross_amount)", "count(*)")} AS avg_order_value, sum(quantity)::BIGINT AS daily_quantity_sold
FROM ({ORDER_FACT_SQL})
WHERE order_date >= DATE '2020-01-01'
GROUP BY order_date
"""

DAILY_SALES_CHANGES_SQL = f"""
SELECT full_date, b.daily_orders, b.daily_customers, b.daily_revenue, b.daily_quantity_sold,
       CASE WHEN a.daily_orders IS NULL THEN 'added'
            WHEN b.daily_orders IS NULL THEN 'removed'
            WHEN a.daily_orders <> b.daily_orders OR a.daily_customers <> b.daily_customers
              OR a.daily_revenue <> b.daily_revenue OR a.daily_quantity_sold <> b.daily_quantity_sold THEN 'changed'
            ELSE 'same' END AS change
FROM {with_staging_filter("loaded_at < TIMESTAMP '2024-10-01'", DAILY_SALES_SQL)} a
FULL JOIN ({DAILY_SALES_SQL}) b USING (full_date)
"""

DASHBOARD_SUMMARY_SQL = f"""
SELECT order_date AS full_date, sum(net_amount) AS daily_revenue, count(DISTINCT o.order_id) AS daily_orders,
       count(DISTINCT customer_id) AS daily_customers, {rounded_ratio("sum(net_amount)", "count(*)")} AS avg_order_value,
       sum(quantity)::BIGINT AS daily_quantity_sold, sum(discount_amount) AS daily_discounts,
       count(DISTINCT p.order_id) FILTER (p.availed) AS daily_campaigns_availed,
       count(DISTINCT p.order_id) AS daily_campaign_orders,
       {rounded_ratio("100 * daily_campaigns_availed", "daily_campaign_orders", precision=5)} AS daily_campaign_avail_rate,
       coalesce(sum(net_amount) FILTER (p.availed), 0) AS daily_campaign_revenue
FROM ({ORDER_FACT_SQL}) o LEFT JOIN ({CAMPAIGN_PERFORMANCE_SQL}) p ON p.order_id = o.order_id
GROUP BY order_date
"""

CUSTOMER_SEGMENTS_SQL = f"""
SELECT job_level, count(DISTINCT customer_id) AS customer_count, count(*) AS total_orders,
       sum(gross_amount) AS total_revenue, {rounded_ratio("total_revenue", "total_orders")} AS avg_order_value,
       {rounded_ratio("sum(quantity)", "total_orders")} AS avg_quantity_per_order,
       {rounded_ratio("100 * total_revenue", "sum(total_revenue) OVER ()")} AS revenue_percentage,
       {rounded_ratio("100 * customer_count", "sum(customer_count) OVER ()", precision=5)} AS customer_percentage
FROM ({ORDER_FACT_SQL}) JOIN ({CUSTOMERS_SQL}) USING (customer_id)
GROUP BY job_level
"""

MERCHANT_PERFORMANCE_SQL = f"""
SELECT merchant_name, count(*) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
       sum(gross_amount) AS total_revenue, {rounded_ratio("total_revenue", "total_orders")} AS avg_order_value,
       avg_order_value AS revenue_per_order,
       {rounded_ratio("100 * total_revenue", "sum(total_revenue) OVER ()")} AS revenue_share_percentage,
       count(*) FILTER (on_time_delivery) AS on_time_deliveries,
       {rounded_ratio("100 * on_time_deliveries", "total_orders", precision=5)} AS on_time_delivery_rate
FROM ({ORDER_FACT_SQL}) JOIN ({MERCHANTS_SQL}) USING (merchant_id)
GROUP BY merchant_name
"""

ORDERS_WITH_DIMENSIONS_SQL = f"""
SELECT o.*, year(order_date)::INTEGER AS order_year, month(order_date)::INTEGER AS order_month,
       monthname(order_date) AS order_month_name, quarter(order_date)::INTEGER AS order_quarter,
       dayname(order_date) AS order_day_name, year(estimated_arrival_date)::INTEGER AS arrival_year,
       month(estimated_arrival_date)::INTEGER AS arrival_month, monthname(estimated_arrival_date) AS arrival_month_name,
       c.name AS customer_name, job_title, job_level, product_name, product_type, p.price AS product_base_price,
       merchant_name, staff_name, s.role AS staff_role,
       campaign_name, campaign_description, discount AS campaign_discount
FROM ({ORDER_FACT_SQL}) o
LEFT JOIN ({CUSTOMERS_SQL}) c USING (customer_id)
LEFT JOIN ({PRODUCTS_SQL}) p USING (product_id)
LEFT JOIN ({MERCHANTS_SQL}) m USING (merchant_id)
LEFT JOIN ({STAFF_SQL}) s USING (staff_id)
LEFT JOIN ({CAMPAIGNS_SQL}) k USING (campaign_id)
"""

CAMPAIGN_EFFECTIVENESS_SQL = f"""
SELECT *,
       CASE WHEN campaign_cost > 0 THEN {rounded_ratio("total_revenue", "campaign_cost")} END AS roas_basic,
       CASE WHEN detailed_cost > 0 THEN {rounded_ratio("total_revenue", "detailed_cost")} END AS roas_detailed,
       CASE WHEN campaign_cost > 0 THEN total_revenue - campaign_cost ELSE 0 END AS campaign_profit,
       CASE WHEN campaign_cost > 0 THEN {rounded_ratio("100 * campaign_profit", "campaign_cost")} END AS profit_margin_pct
FROM (
    SELECT d.campaign_name, campaign_description, count(DISTINCT order_id) AS total_orders,
           count(*) FILTER (p.availed) AS campaigns_availed,
           {rounded_ratio("100 * campaigns_availed", "count(*)", precision=5)} AS avail_rate,
           sum(coalesce(gross_amount, 0)) AS total_revenue, min(c.campaign_cost) AS campaign_cost,
           coalesce(min(cost_amount), 0) AS detailed_cost
    FROM ({CAMPAIGN_PERFORMANCE_SQL}) p
    JOIN ({CAMPAIGNS_SQL}) d USING (campaign_id)
    JOIN ({CAMPAIGN_COSTS_SQL}) c USING (campaign_id)
    LEFT JOIN ({COST_ENTRIES_SQL}) USING (campaign_id)
    LEFT JOIN ({ORDER_FACT_SQL}) USING (order_id)
    GROUP BY 1, 2
)
"""

CAMPAIGN_ROAS_SQL = f"""
SELECT campaign_name, total_orders, campaigns_availed, avail_rate, total_revenue, campaign_cost,
       roas_basic AS roas, campaign_profit,
       CASE WHEN campaign_cost <= 0 THEN 'No Cost Data'
            WHEN total_revenue < campaign_cost THEN 'Poor (<1x)'
            WHEN total_revenue < 2 * campaign_cost THEN 'Break-even (1-2x)'
            WHEN total_revenue < 3 * campaign_cost THEN 'Good (2-3x)'
            ELSE 'Excellent (3x+)' END AS performance_rating
FROM ({CAMPAIGN_EFFECTIVENESS_SQL}) JOIN ({CAMPAIGNS_SQL}) USING (campaign_name)
"""

CAMPAIGN_RATING_SQL = f"""
SELECT campaign_name, total_revenue, campaign_cost, roas_basic AS roas, campaign_profit, profit_margin_pct,
       CASE WHEN roas < 1 THEN 'Poor (<1x)' WHEN roas < 2 THEN 'Break-even (1-2x)'
            WHEN roas < 3 THEN 'Good (2-3x)' ELSE 'Excellent (3x+)' END AS performance_rating,
       CASE WHEN profit_margin_pct < 0 THEN 'Loss' WHEN profit_margin_pct < 100 THEN 'Marginal'
            WHEN profit_margin_pct < 200 THEN 'Profitable' ELSE 'Highly Profitable' END AS profitability_status
FROM ({CAMPAIGN_EFFECTIVENESS_SQL})
WHERE campaign_cost > 0
"""

MONTHLY_ROAS_SQL = f"""
SELECT month_year, campaign_name, count(DISTINCT order_id) AS monthly_orders, sum(gross_amount) AS monthly_revenue,
       campaign_cost AS avg_monthly_cost, {rounded_ratio("monthly_revenue", "campaign_cost")} AS monthly_roas,
       {rounded_ratio("100 * count(DISTINCT order_id) FILTER (p.availed)", "monthly_orders", precision=5)}
           AS monthly_conversion_rate,
       monthly_revenue - campaign_cost AS monthly_profit, date_trunc('quarter', month_year)::DATE AS quarter_year,
       year(month_year)::INTEGER AS "year"
FROM ({CAMPAIGN_PERFORMANCE_SQL}) p
JOIN ({CAMPAIGN_COSTS_SQL}) USING (campaign_id)
JOIN (SELECT *, date_trunc('month', order_date)::DATE AS month_year FROM ({ORDER_FACT_SQL})) USING (order_id)
WHERE campaign_cost > 0
GROUP BY month_year, campaign_name, campaign_cost
"""

ROAS_TRENDS_SQL = f"""
SELECT month_year, campaign_name, monthly_roas, monthly_revenue, monthly_orders,
       {rounded_ratio("list_sum(recent)", "len(recent)")} AS roas_3month_avg, monthly_roas - previous AS roas_mom_change,
       CASE WHEN previous > 0 THEN {rounded_ratio("100 * roas_mom_change", "previous", scale=1)} END AS roas_mom_pct_change,
       CASE WHEN monthly_roas < 1 THEN 'Very Poor' WHEN monthly_roas < 5 THEN 'Poor' WHEN monthly_roas < 10 THEN 'Fair'
            WHEN monthly_roas < 20 THEN 'Good' ELSE 'Excellent' END AS performance_level
FROM (
    SELECT *, lag(monthly_roas) OVER timeline AS previous, list(monthly_roas) OVER (timeline ROWS 2 PRECEDING) AS recent
    FROM ({MONTHLY_ROAS_SQL})
    WINDOW timeline AS (PARTITION BY campaign_name ORDER BY month_year)
)
"""

ROAS_TREND_SUMMARY_SQL = f"""
SELECT * EXCLUDE (mean, deviation),
       CASE WHEN mean < 5 THEN 'Low Performer' WHEN mean < 10 THEN 'Moderate Performer'
            WHEN mean < 20 THEN 'Good Performer' ELSE 'High Performer' END AS overall_rating,
       CASE WHEN deviation IS NULL OR deviation > 20 THEN 'Highly Variable' WHEN deviation > 10 THEN 'Variable'
            WHEN deviation > 5 THEN 'Consistent' ELSE 'Very Consistent' END AS consistency_rating
FROM (
    SELECT campaign_name, avg(monthly_roas)::DECIMAL(38,9) AS mean,
           stddev_samp(monthly_roas)::DECIMAL(38,9) AS deviation,
           count(*) AS months_active, {rounded_ratio("sum(monthly_roas)", "count(*)")} AS avg_roas,
           max(monthly_roas) AS best_roas, min(monthly_roas) AS worst_roas, round(deviation, 2) AS roas_volatility,
           sum(monthly_revenue) AS total_revenue, sum(monthly_orders)::BIGINT AS total_orders,
           {rounded_ratio("sum(monthly_conversion_rate)", "count(*)", precision=5)} AS avg_conversion_rate
    FROM ({MONTHLY_ROAS_SQL})
    GROUP BY campaign_name
)
"""

DISCOUNT_COST_SQL = f"""
SELECT *, {rounded_ratio("availed_revenue * (discount_pct * 100)::INTEGER", "10000")} AS discount_cost
FROM (
    SELECT d.campaign_id, CASE WHEN stated <= 100 THEN round(stated, 2)::DECIMAL(5,2) END AS discount_pct,
           count(o.order_id) AS availed_orders, coalesce(sum(gross_amount), 0) AS availed_revenue
    FROM (SELECT *, TRY_CAST(regexp_extract(discount, '[0-9]+([.][0-9]+)?') AS DECIMAL(38,20)) AS stated
          FROM ({CAMPAIGNS_SQL})) d
    LEFT JOIN ({CAMPAIGN_PERFORMANCE_SQL}) p ON p.campaign_id = d.campaign_id AND p.availed
    LEFT JOIN ({ORDER_FACT_SQL}) o ON o.order_id = p.order_id
    GROUP BY d.campaign_id, stated
)
"""

_MONTHLY_LINES = f"""(
    SELECT *, date_trunc('month', order_date)::DATE AS sales_month
    FROM (SELECT *, try_strptime(order_date_key::VARCHAR, '%Y%m%d')::DATE AS order_date FROM ({SALES_FACT_SQL}))
    WHERE order_date_key <> -1
)"""

PRODUCT_TYPE_SALES_SQL = f"""
WITH totals AS (
    SELECT sales_month, coalesce(p.product_type, 'Unknown') AS product_type, count(DISTINCT order_id) AS orders,
           sum(quantity)::BIGINT AS units, sum(net_amount) AS revenue
    FROM {_MONTHLY_LINES} LEFT JOIN ({PRODUCTS_SQL}) p USING (product_id)
    GROUP BY 1, 2
)
SELECT t.*, {rounded_ratio("100 * t.revenue", "sum(t.revenue) OVER (PARTITION BY t.sales_month)")} AS revenue_share_pct,
       t.revenue - b.revenue AS revenue_change
FROM totals t LEFT JOIN totals b ON b.product_type = t.product_type AND b.sales_month + INTERVAL 1 MONTH = t.sales_month
"""

TOP_PRODUCTS_SQL = f"""
SELECT sales_month,
       (row_number() OVER (PARTITION BY sales_month ORDER BY sum(net_amount) DESC, product_id))::INTEGER AS place,
       product_id, product_name, sum(net_amount) AS revenue, sum(quantity)::BIGINT AS units,
       count(DISTINCT order_id) AS orders
FROM {_MONTHLY_LINES} JOIN ({PRODUCTS_SQL}) USING (product_id)
GROUP BY sales_month, product_id, product_name
QUALIFY place <= 10
"""

LIST_PRICE_COMPARISON_SQL = f"""
SELECT s.product_id, count(*) AS line_count, count(*) - count(v.price) AS unlisted_lines,
       count(*) FILTER (s.price < v.price) AS lines_below_list,
       coalesce(sum(total_amount) FILTER (v.price IS NOT NULL), 0) AS charged_revenue,
       coalesce(sum(quantity * v.price), 0) AS list_revenue
FROM {_MONTHLY_LINES} s
LEFT JOIN ({PRODUCT_HISTORY_SQL}) v
    ON v.product_id = s.product_id AND effective_date <= order_date AND order_date < end_date
WHERE total_amount > 0 AND s.product_id <> -1
GROUP BY s.product_id
"""

STAFF_PERFORMANCE_SQL = f"""
SELECT staff_id, year(order_date)::INTEGER AS "year", role, count(*) AS orders,
       count(*) FILTER (delivery_status = 'Delayed') AS delayed_orders,
       {rounded_ratio("100 * count(*) FILTER (on_time_delivery)", "count(*)", precision=5)} AS on_time_rate,
       {rounded_ratio("sum(processing_time_hours)", "count(*)")} AS avg_processing_hours,
       max(processing_time_hours) AS max_processing_hours
FROM ({ORDER_FACT_SQL}) JOIN ({STAFF_SQL}) USING (staff_id)
GROUP BY 1, 2, 3
"""

COHORT_RETENTION_SQL = f"""
WITH purchases AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM ({ORDER_FACT_SQL})
    WHERE customer_id IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       {rounded_ratio("100 * active_customers", "cohort_size", precision=5)} AS retention_pct, sum(net_amount) AS revenue
FROM purchases
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM purchases GROUP BY 1) USING (cohort_month)
GROUP BY 1, 2, 3
"""
