"""Staff delivery performance and customer retention reports."""

from tillhouse.functions.numbers import percent, ratio
from tillhouse.marts.view import View
from tillhouse.warehouse.dimensions import STAFF
from tillhouse.warehouse.orders import FACT_ORDERS

# On-time delivery metrics by staff member and year.
STAFF_DELIVERY_PERFORMANCE = View(
    "staff_delivery_performance",
    (FACT_ORDERS, STAFF.table),
    f"""
    WITH handled AS (
        SELECT staff_id, year(order_date) AS year, count(*) AS orders,
               count_if(delivery_status = 'Delayed') AS delayed_orders, count_if(on_time_delivery) AS on_time,
               sum(processing_time_hours) AS hours, max(processing_time_hours) AS max_processing_hours
        FROM {{fact_orders}}
        GROUP BY ALL
    )
    SELECT staff_id, year, role, orders, delayed_orders, {percent("on_time", "orders")} AS on_time_rate,
           {ratio("hours", "orders")} AS avg_processing_hours, max_processing_hours
    FROM handled JOIN {{dim_staff}} USING (staff_id)
    WHERE is_current
    """,
    order_by="year DESC, on_time_rate DESC, staff_id",
)

# Monthly retention, with cohorts defined by first-order month. Both windows run over monthly
# aggregates, so each window partition has at most one row per calendar month.
CUSTOMER_COHORT_RETENTION = View(
    "customer_cohort_retention",
    (FACT_ORDERS,),
    f"""
    WITH activity AS (
        SELECT customer_id, trunc(order_date, 'month') AS month, sum(net_amount) AS revenue
        FROM {{fact_orders}}
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
        GROUP BY ALL
    ), cohorts AS (
        SELECT cohort_month, int(months_between(month, cohort_month)) AS months_since,
               count(*) AS active_customers, sum(revenue) AS revenue
        FROM (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM activity)
        GROUP BY ALL
    )
    SELECT cohort_month, months_since, cohort_size, active_customers,
           {percent("active_customers", "cohort_size")} AS retention_pct, revenue
    FROM (SELECT *, max(active_customers) OVER (PARTITION BY cohort_month) AS cohort_size FROM cohorts)
    """,
    order_by="cohort_month, months_since",
)
