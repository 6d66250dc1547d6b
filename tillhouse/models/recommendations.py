"""Recommend products by popularity, weighted by each customer's affinity for the product type.

A product's score is its share of its type's sales, times the customer's purchases of that type.
Scores are smoothed with pseudo-counts, so a short history carries less weight than a long one.

Candidate generation avoids a customer-product cross join. Scores increase with popularity within
a type, and also across all types the customer has never purchased. The top N recommendations are
therefore within the top N + K of the overall bestseller list or of a purchased type's list, where
K is the number of products the customer has already purchased from that list. Only those
candidates are scored, and the result is exact.
"""

from pyspark.sql import DataFrame

from tillhouse.operators.frames import (
    aliased_exprs,
    project,
    repartition_for_parallelism,
)
from tillhouse.operators.keys import with_dense_keys
from tillhouse.operators.lookup import find_hot_keys, lookup_join
from tillhouse.storage.scratch import ScratchSpace
from tillhouse.warehouse.dimensions import PRODUCT

# Smoothing pseudo-count added per customer, split according to the global product type distribution.
PRIOR_PURCHASES = 5

# List keys are arrays because product_type is nullable: [] for the overall list, [product_type] per type.
_EXPLODE_LISTS_SQL = "explode(array(array(), array(product_type))) AS list"
_POSITIONS_PER_ROW = 1000


def get_distinct_purchases(
    fact_orders: DataFrame, line_products: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the distinct products, with their types, that each known customer purchased in the given orders."""
    customer_orders = fact_orders.filter("customer_id IS NOT NULL").selectExpr(
        "order_id", "customer_id"
    )
    line_items = project(
        line_products, "order_id", product_id=PRODUCT.number("product_id")
    )
    (hot_order_keys,) = find_hot_keys(line_products, ["order_id"])
    purchases = (
        lookup_join(
            line_items, customer_orders, ["order_id"], "inner", hot=hot_order_keys
        )
        .drop("order_id")
        .distinct()
    )
    return lookup_join(
        purchases,
        products.filter("is_current").selectExpr("product_id", "product_type"),
        ["product_id"],
        "inner",
    )


def recommend(
    purchases: DataFrame, scratch: ScratchSpace, top_n: int = 10
) -> DataFrame:
    """For each customer from :func:`get_distinct_purchases`, return the ``top_n`` products only others purchased."""
    purchases = scratch.save(purchases)
    bestsellers = _rank_bestsellers(purchases, scratch)
    list_stats = bestsellers.groupBy("list").agg(
        *aliased_exprs(first="min(position)", last="max(position)", sold="sum(buyers)")
    )
    purchase_counts = (
        purchases.selectExpr("customer_id", _EXPLODE_LISTS_SQL)
        .groupBy("customer_id", "list")
        .agg(*aliased_exprs(owned="count(*)"))
    )
    candidate_ranges = project(
        lookup_join(purchase_counts, list_stats, ["list"], "inner"),
        "customer_id",
        "first",
        last=f"least(last, first + owned + {top_n - 1})",
        liking=f"{PRIOR_PURCHASES} / {purchases.count() or 1} + if(size(list) = 0, 0, owned / sold)",
    )

    candidates = lookup_join(
        _explode_positions(candidate_ranges),
        bestsellers.selectExpr("position", "product_id", "buyers"),
        ["position"],
        "inner",
    )
    # Union purchases with a null score, so one aggregation flags them for exclusion and deduplicates candidates.
    scores = project(
        candidates, "customer_id", "product_id", score="buyers * liking"
    ).unionByName(project(purchases, "customer_id", "product_id", score="double(NULL)"))
    max_scores = scores.groupBy("customer_id", "product_id").agg(
        *aliased_exprs(best="max(score)", owned="bool_or(score IS NULL)")
    )
    rank_expr = "row_number() OVER (PARTITION BY customer_id ORDER BY best DESC, product_id) AS place"
    ranked = max_scores.filter("NOT owned").selectExpr(
        "customer_id", rank_expr, "product_id", "best AS score"
    )
    return ranked.filter(f"place <= {top_n}")


def _rank_bestsellers(purchases: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Rank each list's products by descending buyer count, with ``position`` consecutive across all lists."""
    buyer_counts = purchases.groupBy("product_id", "product_type").agg(
        *aliased_exprs(buyers="count(*)")
    )
    list_entries = project(
        buyer_counts.selectExpr("*", _EXPLODE_LISTS_SQL),
        "*",
        standing="struct(list, -buyers AS rarity, product_id)",
    )
    return with_dense_keys(list_entries, "position", "standing", 0, scratch)


def _explode_positions(ranges: DataFrame) -> DataFrame:
    """Return one row per position from ``first`` to ``last``, splitting long ranges across tasks to avoid skew."""
    chunks = repartition_for_parallelism(
        project(
            ranges, "*", start=f"explode(sequence(first, last, {_POSITIONS_PER_ROW}))"
        ),
        "customer_id",
        "start",
    )
    return project(
        chunks,
        "customer_id",
        "liking",
        position=f"explode(sequence(start, least(last, start + {_POSITIONS_PER_ROW - 1})))",
    )
