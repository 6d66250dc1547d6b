"""Exact product co-occurrence counts that avoid a quadratic pair explosion on very large orders.

Uses prefix filtering, as in set-similarity joins: a pair that shares at least k baskets still
co-occurs at least once after each product's k - 1 largest baskets are excluded. Candidate pairs
are generated from the remaining rows, then looked up in the excluded baskets to complete their
counts. The largest baskets generate no candidates, and other large ones generate them only among
products that also appear in larger baskets. No basket is dropped or truncated.
"""

from pyspark.sql import DataFrame

from tillhouse.operators.frames import (
    aggregate_scalar,
    aliased_exprs,
    project,
    repartition_for_parallelism,
)
from tillhouse.operators.lookup import lookup_join
from tillhouse.storage.scratch import ScratchSpace
from tillhouse.warehouse.dimensions import PRODUCT

_PAIR_COLUMNS = ["product_a", "product_b"]


def bought_together(
    line_products: DataFrame,
    scratch: ScratchSpace,
    min_orders: int = 3,
    block_size: int = 64,
) -> DataFrame:
    """Return product pairs that share at least ``min_orders`` baskets, with per-product order counts and lift.

    ``block_size`` is the number of products above which a basket counts as large. It affects
    only how the work is partitioned.
    """
    lines = project(line_products, "order_id", product=PRODUCT.number("product_id"))
    items = scratch.save(
        lines.filter("order_id IS NOT NULL AND product IS NOT NULL").distinct()
    )
    support = (
        items.groupBy("product")
        .agg(*aliased_exprs(orders="count(*)"))
        .filter(f"orders >= {min_orders}")
    )
    sizes, support = scratch.save_all(_basket_sizes(items, block_size), support)
    large_baskets = sizes.filter("order_id IS NOT NULL")
    basket_count = aggregate_scalar(sizes, "coalesce(sum(baskets), 0)")

    small_basket_items = lookup_join(items, large_baskets, ["order_id"], "left_anti")
    large_basket_items = scratch.save(
        lookup_join(
            lookup_join(items, large_baskets, ["order_id"], "inner"),
            support,
            ["product"],
            "left_semi",
        )
    )
    excluded_baskets = scratch.save(
        _largest_baskets(large_basket_items, min_orders - 1)
    )
    prefix_items = lookup_join(
        large_basket_items, excluded_baskets, ["product"]
    ).filter("array_contains(aside, order_id) IS NOT TRUE")

    candidates = _pairs_in_small_baskets(small_basket_items).unionByName(
        _pairs_by_block(prefix_items, block_size)
    )
    pair_counts = _add_excluded_basket_counts(
        candidates.groupBy(*_PAIR_COLUMNS).agg(*aliased_exprs(met="count(*)")),
        excluded_baskets,
        large_basket_items,
        min_orders,
    )
    for side in "ab":
        pair_counts = lookup_join(
            pair_counts,
            support.toDF(f"product_{side}", f"orders_{side}"),
            [f"product_{side}"],
            "inner",
        )
    lift = f"double(orders_together) * {basket_count} / (double(orders_a) * orders_b)"
    return project(
        pair_counts,
        *_PAIR_COLUMNS,
        "orders_together",
        "orders_a",
        "orders_b",
        lift=lift,
    )


def _basket_sizes(items: DataFrame, block_size: int) -> DataFrame:
    """Return one row per large basket, plus a row with a null ``order_id`` that counts all small baskets."""
    sizes = project(
        items.groupBy("order_id").count(),
        "count",
        order_id=f"if(count > {block_size}, order_id, NULL)",
    )
    return sizes.groupBy("order_id").agg(
        *aliased_exprs(size="max(count)", baskets="count(*)")
    )


def _largest_baskets(items: DataFrame, top_n: int) -> DataFrame:
    ranked = project(
        items,
        "*",
        place="row_number() OVER (PARTITION BY product ORDER BY size DESC, order_id)",
    )
    return (
        ranked.filter(f"place <= {top_n}")
        .groupBy("product")
        .agg(*aliased_exprs(aside="collect_list(order_id)"))
    )


def _pairs_in_small_baskets(items: DataFrame) -> DataFrame:
    baskets = items.groupBy("order_id").agg(
        *aliased_exprs(products="collect_list(product)")
    )
    exploded = baskets.selectExpr("products", "explode(products) AS product_a")
    return exploded.selectExpr("product_a", "explode(products) AS product_b").filter(
        "product_a < product_b"
    )


def _pairs_by_block(items: DataFrame, block_size: int) -> DataFrame:
    """Generate pairs from baskets of any size by hashing products into blocks and parallelizing over block pairs."""
    block_counts = items.groupBy("order_id").agg(
        *aliased_exprs(blocks=f"ceil(count(*) / {block_size})")
    )
    items_with_block = project(
        lookup_join(items, block_counts, ["order_id"], "inner"),
        "*",
        block="pmod(xxhash64(product), blocks)",
    )
    blocks = items_with_block.groupBy("order_id", "block").agg(
        *aliased_exprs(products="collect_list(product)")
    )
    replicated_blocks = blocks.selectExpr(
        "order_id",
        "block AS own_block",
        "products AS own",
        "explode(sequence(0, block)) AS block",
    )
    block_pairs = lookup_join(
        repartition_for_parallelism(
            replicated_blocks, "order_id", "own_block", "block"
        ),
        blocks,
        ["order_id", "block"],
        "inner",
    )
    exploded = project(
        block_pairs, "products", same="block = own_block", x="explode(own)"
    )
    pairs = project(exploded, "same", "x", y="explode(products)")
    return project(
        pairs.filter("NOT same OR x < y"),
        product_a="least(x, y)",
        product_b="greatest(x, y)",
    )


def _add_excluded_basket_counts(
    candidates: DataFrame,
    excluded_baskets: DataFrame,
    large_basket_items: DataFrame,
    min_orders: int,
) -> DataFrame:
    """Add co-occurrences from the excluded baskets to each pair's count, keeping pairs that reach ``min_orders``."""
    for side in "ab":
        candidates = lookup_join(
            candidates,
            excluded_baskets.toDF(f"product_{side}", f"aside_{side}"),
            [f"product_{side}"],
        )
    excluded_a, excluded_b = (f"coalesce(aside_{side}, array())" for side in "ab")
    probes = f"""transform({excluded_a}, basket -> struct(basket AS order_id, product_b AS product))
        || transform(array_except({excluded_b}, {excluded_a}), basket -> struct(basket AS order_id, product_a AS product))"""
    viable_candidates = project(
        candidates, *_PAIR_COLUMNS, "met", probes=probes
    ).filter(f"met + size(probes) >= {min_orders}")
    basket_membership = project(large_basket_items, "order_id", "product", found="true")
    probe_results = lookup_join(
        viable_candidates.selectExpr(*_PAIR_COLUMNS, "met", "inline_outer(probes)"),
        basket_membership,
        ["order_id", "product"],
        spread_by=", ".join(_PAIR_COLUMNS),
    )
    totals = probe_results.groupBy(*_PAIR_COLUMNS).agg(
        *aliased_exprs(orders_together="max(met) + count(found)")
    )
    return totals.filter(f"orders_together >= {min_orders}")
