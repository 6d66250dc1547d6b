"""Return on ad spend (ROAS) views: campaign revenue divided by cost, overall and by month.

Costs are keyed by campaign name, so relaunches under the same name share a single cost. An order's
revenue is counted once per associated campaign, whether or not the offer was redeemed.
"""

from tillhouse.functions.labels import label_by_thresholds
from tillhouse.functions.numbers import MONEY, parse_discount_percent, percent, ratio
from tillhouse.marts.view import View
from tillhouse.operators.lookup import lookup_join_condition
from tillhouse.warehouse.campaigns import (
    DIM_CAMPAIGN_WITH_COSTS,
    FACT_CAMPAIGN_COST,
    FACT_CAMPAIGN_PERFORMANCE,
)
from tillhouse.warehouse.dimensions import CAMPAIGN
from tillhouse.warehouse.orders import FACT_ORDERS

# Rating bands: a mapping of label to inclusive threshold (best first), followed by the default label.
PERFORMANCE_BANDS = {
    "Excellent (3x+)": 3,
    "Good (2-3x)": 2,
    "Break-even (1-2x)": 1,
}, "Poor (<1x)"
PROFITABILITY_BANDS = {
    "Highly Profitable": 200,
    "Profitable": 100,
    "Marginal": 0,
}, "Loss"
MONTHLY_ROAS_BANDS = {"Excellent": 20, "Good": 10, "Fair": 5, "Poor": 1}, "Very Poor"
OVERALL_ROAS_BANDS = {
    "High Performer": 20,
    "Good Performer": 10,
    "Moderate Performer": 5,
}, "Low Performer"
CONSISTENCY_BANDS = {
    "Very Consistent": 5,
    "Consistent": 10,
    "Variable": 20,
}, "Highly Variable"

# One row per campaign name and description. Descriptions can be very long, so the facts are
# grouped by the minimum campaign ID of each pair and the text columns are joined back afterwards.
CAMPAIGN_EFFECTIVENESS = View(
    "campaign_effectiveness",
    (
        FACT_CAMPAIGN_PERFORMANCE,
        FACT_ORDERS,
        DIM_CAMPAIGN_WITH_COSTS,
        FACT_CAMPAIGN_COST,
    ),
    f"""
    WITH campaigns AS (
        SELECT campaign_id, struct(campaign_name, campaign_description) AS wording, campaign_cost
        FROM {{dim_campaign}}
        WHERE is_current
    ), booked AS (
        SELECT campaign_id, sum(cost_amount) AS amount FROM {{fact_campaign_cost}} GROUP BY campaign_id
    ), offers AS (
        SELECT wording, min(campaign_id) AS offer, max(campaign_cost) AS campaign_cost,
               CAST(coalesce(max(amount), 0) AS decimal(12,2)) AS detailed_cost
        FROM campaigns LEFT JOIN booked USING (campaign_id)
        GROUP BY wording
    ), results AS (
        SELECT offer, count(DISTINCT order_id) AS total_orders, count_if(p.availed) AS campaigns_availed,
               count(*) AS offers_made, coalesce(sum(gross_amount), 0) AS total_revenue
        FROM {{fact_campaign_performance}} p
        JOIN (SELECT campaign_id, offer FROM campaigns JOIN offers USING (wording)) c
            ON {lookup_join_condition("p.campaign_id", "c.campaign_id")}
        LEFT JOIN (SELECT order_id, gross_amount FROM {{fact_orders}}) USING (order_id)
        GROUP BY offer
    )
    SELECT wording.campaign_name, wording.campaign_description, total_orders, campaigns_availed,
           {percent("campaigns_availed", "offers_made")} AS avail_rate,
           total_revenue, campaign_cost, detailed_cost,
           if(campaign_cost > 0, {ratio("total_revenue", "campaign_cost")}, NULL) AS roas_basic,
           if(detailed_cost > 0, {ratio("total_revenue", "detailed_cost")}, NULL) AS roas_detailed,
           if(campaign_cost > 0, total_revenue - campaign_cost, 0) AS campaign_profit,
           if(campaign_cost > 0, {percent("total_revenue - campaign_cost", "campaign_cost", precision=38)}, NULL)
               AS profit_margin_pct
    FROM results JOIN offers USING (offer)
    """,
    order_by="total_revenue DESC, campaign_name",
)

# One row per effectiveness row and current campaign with the same name. Ratings use the unrounded ROAS.
CAMPAIGN_ROAS = View(
    "campaign_roas",
    (CAMPAIGN_EFFECTIVENESS, CAMPAIGN.table),
    f"""
    SELECT campaign_name, total_orders, campaigns_availed, avail_rate, total_revenue, campaign_cost,
           roas_basic AS roas, campaign_profit,
           if(campaign_cost > 0, {label_by_thresholds("total_revenue >= campaign_cost *", *PERFORMANCE_BANDS)}, 'No Cost Data')
               AS performance_rating
    FROM {{campaign_effectiveness}}
    JOIN (SELECT campaign_name FROM {{dim_campaign}} WHERE is_current) USING (campaign_name)
    """,
    order_by="if(campaign_cost > 0, total_revenue / campaign_cost, 0) DESC, campaign_name",
)

# Campaigns with a positive cost. Ratings use the rounded values shown in the report.
CAMPAIGN_ROAS_RATING = View(
    "campaign_roas_rating",
    (CAMPAIGN_EFFECTIVENESS,),
    f"""
    SELECT campaign_name, total_revenue, campaign_cost, roas_basic AS roas, campaign_profit, profit_margin_pct,
           {label_by_thresholds("roas_basic >=", *PERFORMANCE_BANDS)} AS performance_rating,
           {label_by_thresholds("profit_margin_pct >=", *PROFITABILITY_BANDS)} AS profitability_status
    FROM {{campaign_effectiveness}}
    WHERE campaign_cost > 0
    """,
    order_by="roas DESC, campaign_name",
)

# One row per campaign name and month with orders. The full campaign cost is charged to every month.
MONTHLY_ROAS = View(
    "monthly_roas",
    (FACT_CAMPAIGN_PERFORMANCE, FACT_ORDERS, DIM_CAMPAIGN_WITH_COSTS),
    f"""
    WITH orders AS (
        SELECT campaign_name, trunc(order_date, 'month') AS month_year, max(campaign_cost) AS cost,
               sum(gross_amount) AS revenue, bool_or(p.availed) AS availed
        FROM {{fact_campaign_performance}} p
        JOIN {{dim_campaign}} c ON {lookup_join_condition("p.campaign_id", "c.campaign_id")}
        JOIN (SELECT order_id, order_date, gross_amount FROM {{fact_orders}}) USING (order_id)
        WHERE is_current AND campaign_cost > 0 AND order_date IS NOT NULL
        GROUP BY campaign_name, order_id, order_date
    ), months AS (
        SELECT month_year, campaign_name, count(*) AS monthly_orders, sum(revenue) AS monthly_revenue,
               max(cost) AS avg_monthly_cost, count_if(availed) AS conversions
        FROM orders
        GROUP BY month_year, campaign_name
    )
    SELECT month_year, campaign_name, monthly_orders, monthly_revenue, avg_monthly_cost,
           {ratio("monthly_revenue", "avg_monthly_cost")} AS monthly_roas,
           {percent("conversions", "monthly_orders")} AS monthly_conversion_rate,
           monthly_revenue - avg_monthly_cost AS monthly_profit,
           trunc(month_year, 'quarter') AS quarter_year,
           year(month_year) AS year
    FROM months
    """,
    order_by="month_year DESC, monthly_roas DESC, campaign_name",
)

# Moving average and month-over-month change. Windows are row-based, so months without orders are skipped.
ROAS_TRENDS = View(
    "roas_trends",
    (MONTHLY_ROAS,),
    f"""
    WITH framed AS (
        SELECT *, lag(monthly_roas) OVER earlier AS previous,
               sum(monthly_roas) OVER last_three AS recent_total, count(*) OVER last_three AS recent_months
        FROM {{monthly_roas}}
        WINDOW earlier AS (PARTITION BY campaign_name ORDER BY month_year),
               last_three AS (PARTITION BY campaign_name ORDER BY month_year ROWS 2 PRECEDING)
    )
    SELECT month_year, campaign_name, monthly_roas, monthly_revenue, monthly_orders,
           {ratio("recent_total", "recent_months")} AS roas_3month_avg,
           monthly_roas - previous AS roas_mom_change,
           if(previous > 0, {percent("monthly_roas - previous", "previous", scale=1, precision=38)}, NULL)
               AS roas_mom_pct_change,
           {label_by_thresholds("monthly_roas >=", *MONTHLY_ROAS_BANDS)} AS performance_level
    FROM framed
    """,
    order_by="campaign_name, month_year",
)

# Average ROAS and volatility across months. The variance uses exact sums of ROAS in units of 0.005,
# so a standard deviation exactly on a rounding tie or rating threshold is rounded and rated correctly.
CAMPAIGN_ROAS_TREND_SUMMARY = View(
    "campaign_roas_trend_summary",
    (MONTHLY_ROAS,),
    f"""
    WITH totals AS (
        SELECT campaign_name, count(*) AS n, sum(monthly_roas) AS total, sum(monthly_roas * monthly_roas) AS squares,
               max(monthly_roas) AS best_roas, min(monthly_roas) AS worst_roas, sum(monthly_revenue) AS total_revenue,
               sum(monthly_orders) AS total_orders, sum(monthly_conversion_rate) AS rates
        FROM {{monthly_roas}}
        GROUP BY campaign_name
    ), spread AS (
        SELECT *, sqrt(try_divide(double(200 * 200 * (n * squares - total * total)), n * (n - 1))) AS deviation
        FROM totals
    )
    SELECT campaign_name, n AS months_active, {ratio("total", "n")} AS avg_roas, best_roas, worst_roas,
           CAST(floor((deviation + 1) / 2) * 0.01 AS {MONEY}) AS roas_volatility,
           total_revenue, total_orders,
           {ratio("rates", "n", precision=5)} AS avg_conversion_rate,
           {label_by_thresholds("total >= n *", *OVERALL_ROAS_BANDS)} AS overall_rating,
           {label_by_thresholds("deviation <= 200 *", *CONSISTENCY_BANDS)} AS consistency_rating
    FROM spread
    """,
    order_by="avg_roas DESC, campaign_name",
)

# Discount cost per campaign: the stated percentage applied to the revenue of orders that redeemed the offer.
CAMPAIGN_DISCOUNT_COST = View(
    "campaign_discount_cost",
    (FACT_CAMPAIGN_PERFORMANCE, FACT_ORDERS, CAMPAIGN.table),
    f"""
    WITH taken AS (
        SELECT campaign_id, count(*) AS orders, sum(gross_amount) AS revenue
        FROM {{fact_campaign_performance}} JOIN (SELECT order_id, gross_amount FROM {{fact_orders}}) USING (order_id)
        WHERE availed
        GROUP BY campaign_id
    ), campaigns AS (
        SELECT campaign_id, {parse_discount_percent("discount")} AS discount_pct,
               coalesce(orders, 0) AS availed_orders, coalesce(revenue, 0) AS availed_revenue
        FROM {{dim_campaign}} LEFT JOIN taken USING (campaign_id)
        WHERE is_current
    )
    SELECT *, CAST(availed_revenue * discount_pct * 0.01 AS {MONEY}) AS discount_cost FROM campaigns
    """,
    order_by="discount_cost DESC, campaign_id",
)

ROAS_VIEWS = (CAMPAIGN_EFFECTIVENESS, CAMPAIGN_ROAS, CAMPAIGN_ROAS_RATING)
TIME_SERIES_VIEWS = (MONTHLY_ROAS, ROAS_TRENDS, CAMPAIGN_ROAS_TREND_SUMMARY)
