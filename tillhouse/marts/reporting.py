"""The four reporting views exposed to BI tools.

The order fact is pre-aggregated by dimension key before the dimension join, so a hot customer or
merchant key does not skew the join.
"""

from tillhouse.functions.numbers import MONEY, percent, ratio
from tillhouse.marts.view import View
from tillhouse.operators.lookup import lookup_join_condition
from tillhouse.warehouse.campaigns import FACT_CAMPAIGN_PERFORMANCE
from tillhouse.warehouse.dimensions import CUSTOMER, DIMENSION_TABLES, MERCHANT
from tillhouse.warehouse.orders import FACT_ORDERS, ORDER_COLUMNS


def _with_grand_totals(relation: str, *measures: str) -> str:
    """Return a subquery that adds the grand totals of ``measures`` to ``relation`` as the struct ``overall``.

    Uses a scalar subquery because an unpartitioned window would run in a single task. Pass every
    measure so that the subquery reuses the main query's shuffle instead of recomputing it.
    """
    sums = ", ".join(f"sum({name}) AS {name}" for name in measures)
    return f"(SELECT *, (SELECT struct({sums}) FROM {relation}) AS overall FROM {relation})"


# Customers, orders and revenue by customer job level. Levels are grouped by exact match.
CUSTOMER_SEGMENTS = View(
    "customer_segments",
    (FACT_ORDERS, CUSTOMER.table),
    f"""
    WITH buyers AS (
        SELECT customer_id, count(*) AS orders, sum(gross_amount) AS revenue, sum(quantity) AS units
        FROM {{fact_orders}}
        GROUP BY customer_id
    ), segments AS (
        SELECT job_level, count(*) AS customer_count, sum(orders) AS total_orders,
               sum(revenue) AS total_revenue, sum(units) AS units
        FROM buyers JOIN {{dim_customer}} USING (customer_id)
        WHERE is_current
        GROUP BY job_level
    )
    SELECT job_level, customer_count, total_orders, total_revenue,
           {ratio("total_revenue", "total_orders")} AS avg_order_value,
           {ratio("units", "total_orders")} AS avg_quantity_per_order,
           {percent("total_revenue", "overall.total_revenue", precision=38)} AS revenue_percentage,
           {percent("customer_count", "overall.customer_count")} AS customer_percentage
    FROM {_with_grand_totals("segments", "customer_count", "total_orders", "total_revenue", "units")}
    """,
    order_by="total_revenue DESC, job_level",
)

# Revenue, unique customers and on-time delivery by merchant name; branches with the same name are combined.
MERCHANT_PERFORMANCE = View(
    "merchant_performance",
    (FACT_ORDERS, MERCHANT.table),
    f"""
    WITH trade AS (
        SELECT merchant_id, customer_id, count(*) AS orders, sum(gross_amount) AS revenue,
               count_if(on_time_delivery) AS on_time
        FROM {{fact_orders}}
        GROUP BY merchant_id, customer_id
    ), merchants AS (
        SELECT merchant_name, sum(orders) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
               sum(revenue) AS total_revenue, sum(on_time) AS on_time_deliveries,
               {ratio("sum(revenue)", "sum(orders)")} AS avg_order_value
        FROM trade JOIN {{dim_merchant}} m ON {lookup_join_condition("trade.merchant_id", "m.merchant_id")}
        WHERE is_current
        GROUP BY merchant_name
    )
    SELECT merchant_name, total_orders, unique_customers, total_revenue, avg_order_value,
           avg_order_value AS revenue_per_order,
           {percent("total_revenue", "overall.total_revenue", precision=38)} AS revenue_share_percentage,
           on_time_deliveries,
           {percent("on_time_deliveries", "total_orders")} AS on_time_delivery_rate
    FROM {_with_grand_totals("merchants", "total_orders", "unique_customers", "total_revenue", "on_time_deliveries")}
    """,
    order_by="total_revenue DESC, merchant_name",
)

# Daily sales and campaign metrics. An order's amounts are counted once per associated campaign;
# the campaign fan-out check lists the orders that this inflates.
DASHBOARD_SUMMARY = View(
    "dashboard_summary",
    (FACT_ORDERS, FACT_CAMPAIGN_PERFORMANCE),
    f"""
    WITH promoted AS (
        SELECT order_id, count(*) AS campaigns, count_if(availed) AS offers_taken
        FROM {{fact_campaign_performance}}
        GROUP BY order_id
    ), days AS (
        SELECT order_date AS full_date,
               sum(coalesce(campaigns, 1)) AS weight,
               sum(net_amount * coalesce(campaigns, 1)) AS daily_revenue,
               count(*) AS daily_orders,
               count(DISTINCT customer_id) AS daily_customers,
               sum(quantity * coalesce(campaigns, 1)) AS daily_quantity_sold,
               sum(discount_amount * coalesce(campaigns, 1)) AS daily_discounts,
               count_if(offers_taken > 0) AS daily_campaigns_availed,
               count(campaigns) AS daily_campaign_orders,
               CAST(sum(net_amount * coalesce(offers_taken, 0)) AS {MONEY}) AS daily_campaign_revenue
        FROM {{fact_orders}} LEFT JOIN promoted USING (order_id)
        WHERE order_date IS NOT NULL
        GROUP BY order_date
    )
    SELECT full_date, daily_revenue, daily_orders, daily_customers,
           {ratio("daily_revenue", "weight")} AS avg_order_value,
           daily_quantity_sold, daily_discounts, daily_campaigns_availed, daily_campaign_orders,
           {percent("daily_campaigns_availed", "daily_campaign_orders")} AS daily_campaign_avail_rate,
           daily_campaign_revenue
    FROM days
    """,
    order_by="full_date DESC",
)

# One denormalised row per order. All joins are left joins on unique keys, so no order is dropped or duplicated.
ORDERS_WITH_DIMENSIONS = View(
    "orders_with_dimensions",
    (FACT_ORDERS, *DIMENSION_TABLES),
    f"""
    SELECT {", ".join(f"o.{name}" for name in ORDER_COLUMNS)},
           ordered.year AS order_year, ordered.month AS order_month, ordered.month_name AS order_month_name,
           ordered.quarter AS order_quarter, ordered.day_name AS order_day_name,
           due.year AS arrival_year, due.month AS arrival_month, due.month_name AS arrival_month_name,
           c.name AS customer_name, c.job_title, c.job_level,
           p.product_name, p.product_type, p.price AS product_base_price,
           m.merchant_name,
           s.staff_name, s.role AS staff_role,
           k.campaign_name, k.campaign_description, k.discount AS campaign_discount
    FROM {{fact_orders}} o
    LEFT JOIN {{dim_customer}} c ON {lookup_join_condition("o.customer_key", "c.customer_key", "order_id")}
    LEFT JOIN {{dim_product}} p ON {lookup_join_condition("o.product_key", "p.product_key", "order_id")}
    LEFT JOIN {{dim_merchant}} m ON {lookup_join_condition("o.merchant_key", "m.merchant_key", "order_id")}
    LEFT JOIN {{dim_staff}} s ON {lookup_join_condition("o.staff_key", "s.staff_key", "order_id")}
    LEFT JOIN {{dim_campaign}} k ON {lookup_join_condition("o.campaign_key", "k.campaign_key", "order_id")}
    LEFT JOIN {{dim_date}} ordered ON ordered.date_key = o.order_date_key
    LEFT JOIN {{dim_date}} due ON due.date_key = o.estimated_arrival_key
    """,
    order_by="order_date NULLS LAST, order_id",
)

REPORTING_VIEWS = (
    CUSTOMER_SEGMENTS,
    MERCHANT_PERFORMANCE,
    DASHBOARD_SUMMARY,
    ORDERS_WITH_DIMENSIONS,
)
