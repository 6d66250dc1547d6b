"""Segment customers by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.dates import date_literal
from tillhouse.operators.frames import aggregate_scalar, aliased_exprs, project
from tillhouse.storage.scratch import ScratchSpace


def cluster_customers_by_rfm(
    fact_orders: DataFrame,
    as_of: date,
    scratch: ScratchSpace,
    num_clusters: int = 5,
    seed: int = 7,
) -> DataFrame:
    """Return each customer's recency, order count and revenue up to ``as_of``, with their k-means ``cluster``.

    Features are log-transformed and standardised so that a few very large accounts do not
    dominate the clustering.
    """
    orders = fact_orders.filter(
        f"customer_id IS NOT NULL AND order_date <= {date_literal(as_of)}"
    )
    rfm_exprs = aliased_exprs(
        recency_days=f"datediff({date_literal(as_of)}, max(order_date))",
        orders="count(*)",
        revenue="sum(net_amount)",
    )
    customer_rfm = scratch.save(orders.groupBy("customer_id").agg(*rfm_exprs))
    log_features_expr = (
        "array(log1p(recency_days), log1p(orders), log1p(greatest(revenue, 0)))"
    )
    # k-means requires at least two distinct points.
    if not aggregate_scalar(
        customer_rfm, f"min({log_features_expr}) < max({log_features_expr})"
    ):
        return project(customer_rfm, "*", cluster="0")

    features = customer_rfm.withColumn(
        "logarithms", array_to_vector(expr(log_features_expr))
    )
    features = (
        StandardScaler(withMean=True, inputCol="logarithms", outputCol="features")
        .fit(features)
        .transform(features)
    )
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=40, tol=1e-2, predictionCol="cluster"
    ).fit(features)
    return model.transform(features).drop("logarithms", "features")
