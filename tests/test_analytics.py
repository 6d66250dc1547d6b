"""Check estimates against their documented error bounds, and graph and basket jobs against brute-force results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import connect_duckdb, make_staging, collect_tuples
from tillhouse.analytics import estimates, queries
from tillhouse.analytics.baskets import bought_together
from tillhouse.functions.duckdb_sql import strict_number
from tillhouse.quality.queries import table_statistics_refresh
from tillhouse.sources.feeds import ORDER_TABLES
from tillhouse.sources.staging import Staging
from tillhouse.warehouse.duckdb_sql import DATED_HEADERS_SQL, ORDER_FACT_SQL

BUYER_COUNTS_SQL = f"count(*), count(DISTINCT {strict_number('user_id', 'USER')}) FROM ({DATED_HEADERS_SQL})"


def test_distinct_buyers(spark, folder):
    period_sql = (
        "SELECT date_trunc('%s', transaction_date)::DATE, "
        + BUYER_COUNTS_SQL
        + " GROUP BY 1"
    )
    exact = {
        (grain, start): counts
        for grain in ("day", "month", "year")
        for start, *counts in connect_duckdb(folder).sql(period_sql % grain).fetchall()
    }
    rows = collect_tuples(queries.approx_distinct_customers(spark, folder))
    assert len(rows) == len(exact)
    for grain, start, order_count, buyer_count in rows:
        assert order_count == exact[grain, start][0]
        assert buyer_count == pytest.approx(exact[grain, start][1], rel=0.05, abs=2)


def test_sketches_estimate_buyers_for_arbitrary_date_range(spark, store, sample_folder):
    estimates.store_buyer_sketches(Staging.from_folder(spark, sample_folder), store)
    (actual,) = collect_tuples(
        estimates.buyers_between(
            store.read(estimates.DAILY_BUYERS), date(2021, 3, 7), date(2022, 8, 1)
        )
    )
    date_range_sql = f"SELECT {BUYER_COUNTS_SQL} WHERE transaction_date BETWEEN '2021-03-07' AND '2022-08-01'"
    (exact,) = connect_duckdb(sample_folder).sql(date_range_sql).fetchall()
    assert actual == (exact[0], pytest.approx(exact[1], rel=0.05))


def test_order_value_quantiles(spark, folder):
    monthly_sql = f"""SELECT date_trunc('month', order_date)::DATE, list(net_amount ORDER BY net_amount)
                   FROM ({ORDER_FACT_SQL}) GROUP BY 1"""
    amounts = dict(connect_duckdb(folder).sql(monthly_sql).fetchall())
    rows = collect_tuples(queries.approx_order_value_quantiles(spark, folder))
    assert len(rows) == len(amounts)
    for month, order_count, *quantiles in rows:
        assert order_count == len(amounts[month]) and quantiles == sorted(quantiles)
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = range(
                bisect_left(amounts[month], amount) + 1,
                bisect_right(amounts[month], amount) + 1,
            )
            assert any(
                abs(rank - probability * order_count) <= 0.005 * order_count + 1
                for rank in ranks
            )


def test_table_statistics(spark, folder):
    rows = collect_tuples(table_statistics_refresh(spark, folder))
    assert sorted(row[:2] for row in rows) == sorted(
        (table, name) for table, columns in ORDER_TABLES.items() for name in columns
    )
    connection = connect_duckdb(folder)
    for table, column, *actual in rows:
        counts_sql = (
            f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}"
        )
        ((row_count, non_null_count, distinct_count),) = connection.sql(
            counts_sql
        ).fetchall()
        assert actual == [
            row_count,
            row_count - non_null_count,
            pytest.approx(distinct_count, rel=0.2, abs=2),
        ]


def test_merchant_ranks_match_exact_pagerank_within_tolerance(spark, folder):
    edges_sql = f"""SELECT DISTINCT customer_id, merchant_id FROM ({ORDER_FACT_SQL})
                WHERE customer_id IS NOT NULL AND merchant_id IS NOT NULL"""
    edges = [
        (("customer", customer), ("merchant", merchant))
        for customer, merchant in connect_duckdb(folder).sql(edges_sql).fetchall()
    ]
    node_index = {
        node: i for i, node in enumerate({node for edge in edges for node in edge})
    }
    adjacency = np.zeros((len(node_index), len(node_index)))
    for src, dst in edges:
        adjacency[node_index[src], node_index[dst]] = adjacency[
            node_index[dst], node_index[src]
        ] = 1
    degrees = adjacency.sum(axis=0)
    exact_ranks = np.linalg.solve(
        np.eye(len(node_index)) - 0.85 * adjacency / degrees,
        np.full(len(node_index), 0.15),
    )
    expected = {
        node_id: [degrees[i], pytest.approx(exact_ranks[i], rel=1e-3)]
        for (node_type, node_id), i in node_index.items()
        if node_type == "merchant"
    }
    assert {
        merchant: rest
        for merchant, *rest in collect_tuples(
            queries.merchant_network_rank(spark, folder)
        )
    } == expected


@pytest.mark.parametrize(
    ("min_orders", "block_size"), [(3, 1), (3, 4), (2, 6), (1, 5), (4, 100)]
)
def test_pair_counts_are_independent_of_block_size(
    spark, scratch, min_orders, block_size
):
    rng = random.Random(block_size)
    baskets = [
        rng.sample(range(45), rng.choice([1, 2, 3, 5, 9, 14, 30])) for _ in range(40)
    ]
    lines = [
        {"order_id": str(n), "product_id": f"PRODUCT{product}"}
        for n, basket in enumerate(baskets)
        for product in basket * 2
    ]
    result = bought_together(
        make_staging(spark, line_products=lines)["line_products"],
        scratch,
        min_orders,
        block_size,
    )
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (*pair, count) for pair, count in pair_counts.items() if count >= min_orders
    ]
    assert sorted(
        collect_tuples(result, "product_a", "product_b", "orders_together")
    ) == sorted(expected)


def test_counts_large_baskets_without_generating_all_pairs(spark, scratch):
    # Generating every product pair for these two baskets would produce 40 billion rows.
    large_df = spark.range(400_000).selectExpr(
        "string(id % 2) AS order_id", "'PRODUCT' || id DIV 2 AS product_id"
    )
    small_df = spark.range(5, 8).selectExpr(
        "'small' AS order_id", "'PRODUCT' || id AS product_id"
    )
    actual = collect_tuples(
        bought_together(large_df.unionByName(small_df), scratch),
        "product_a",
        "product_b",
        "orders_together",
    )
    assert sorted(actual) == [(5, 6, 3), (5, 7, 3), (6, 7, 3)]


@pytest.mark.parametrize(
    "query",
    [
        queries.approx_distinct_customers,
        queries.approx_order_value_quantiles,
        queries.merchant_network_rank,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).isEmpty()


def test_statistics_of_empty_tables_are_zero(spark, empty_folder):
    assert {
        row[2:] for row in collect_tuples(table_statistics_refresh(spark, empty_folder))
    } == {(0, 0, 0)}


def test_quantiles_preserve_decimal_precision_for_large_amounts(spark):
    amount = "CAST(214748342625163.59 AS decimal(38,2))"
    result = estimates.order_value_quantiles(
        spark.sql(f"SELECT DATE '2024-05-05' AS order_date, {amount} AS net_amount")
    )
    assert [str(value) for value in collect_tuples(result, "p50", "p90", "p99")[0]] == [
        "214748342625163.59"
    ] * 3
