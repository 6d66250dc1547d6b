"""Forecast daily orders and revenue from trend, day of week and monthly seasonality."""

from datetime import timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.dates import Calendar, date_literal
from tillhouse.operators.frames import (
    aggregate_scalar,
    aliased_exprs,
    project,
    union_all,
)
from tillhouse.storage.scratch import ScratchSpace
from tillhouse.warehouse.members import build_date_dimension


def forecast_sales(
    fact_orders: DataFrame,
    training_period: Calendar,
    horizon_days: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return daily forecasts and any available actuals for the ``horizon_days`` after ``training_period``.

    Orders are modelled by Poisson regression with multiplicative trend, weekday and month effects.
    Revenue is orders times the median daily average order value, which is robust to outliers.
    """
    date_range = Calendar(
        training_period.first_day, training_period.last_day + timedelta(horizon_days)
    )
    orders = project(
        fact_orders.filter(date_range.covers("order_date")),
        "order_id",
        "net_amount",
        full_date="order_date",
    )
    date_spine = build_date_dimension(fact_orders.sparkSession, date_range).select(
        "full_date"
    )
    agg_exprs = aliased_exprs(
        actual_orders="count(order_id)", actual_revenue="coalesce(sum(net_amount), 0)"
    )
    training_filter = training_period.covers("full_date")
    daily_sales = scratch.save(
        union_all([orders, date_spine]).groupBy("full_date").agg(*agg_exprs)
    )
    median_order_value = aggregate_scalar(
        daily_sales.filter(training_filter),
        "greatest(median(try_divide(double(actual_revenue), actual_orders)), 0)",
    )

    elapsed_years = (
        f"datediff(full_date, {date_literal(training_period.first_day)}) / 365.25D"
    )
    feature_exprs = [
        elapsed_years,
        f"log1p({elapsed_years})",
        *(f"double(weekday(full_date) = {weekday})" for weekday in range(1, 7)),
        *(f"double(month(full_date) = {month})" for month in range(2, 13)),
    ]
    daily_sales = daily_sales.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(feature_exprs)})"))
    )
    estimator = GeneralizedLinearRegression(
        family="poisson", labelCol="actual_orders", regParam=1e-3, tol=1e-2
    )
    return project(
        estimator.fit(daily_sales.filter(training_filter)).transform(
            daily_sales.filter(f"NOT {training_filter}")
        ),
        "full_date",
        "actual_orders",
        "actual_revenue",
        forecast_orders="prediction",
        forecast_revenue=f"prediction * {median_order_value}D",
    )
