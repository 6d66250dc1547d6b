"""Check that each model performs well on holdout data and that this data does not leak into training."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    read_rows,
    collect_tuples,
    write_tables,
)
from tillhouse.functions.duckdb_sql import strict_number
from tillhouse.marts.duckdb_sql import DAILY_SALES_SQL
from tillhouse.models import outcomes, queries
from tillhouse.models.propensity import PropensityModel
from tillhouse.models.recommendations import PRIOR_PURCHASES
from tillhouse.sources.feeds import STAGED_TABLES
from tillhouse.warehouse.duckdb_sql import (
    CAMPAIGN_PERFORMANCE_SQL,
    ORDER_FACT_SQL,
    PRODUCTS_SQL,
)
from tillhouse.warehouse.live import VirtualStarSchema

LATER_ORDERS = f"(FROM ({ORDER_FACT_SQL}) WHERE order_date >= '2024-01-01')"
LABELS = {
    queries.delivery_delay_model: f"SELECT order_id, delivery_status = 'Delayed' FROM {LATER_ORDERS}",
    queries.campaign_uptake_model: f"""
        SELECT campaign_id, order_id, availed FROM ({CAMPAIGN_PERFORMANCE_SQL})
        SEMI JOIN {LATER_ORDERS} USING (order_id)""",
}
PURCHASES_SQL = f"""
SELECT DISTINCT customer_id, p.product_id, product_type, order_date < '2024-01-01'
FROM ({ORDER_FACT_SQL}) JOIN line_products l USING (order_id)
JOIN ({PRODUCTS_SQL}) p ON p.product_id = {strict_number("l.product_id", "PRODUCT")}
WHERE customer_id IS NOT NULL
"""
MODELS = [
    *LABELS,
    queries.daily_sales_forecast,
    queries.customer_value_clusters,
    queries.product_recommendations,
]


@pytest.fixture(scope="module")
def large_folder(data_root):
    return str(data_root / "sf0.1")


def load_purchase_history(folder):
    """Return each customer's purchases before and after the training cutoff, plus each product's type."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    product_types = {}
    for customer, product, product_type, is_train in (
        connect_duckdb(folder).sql(PURCHASES_SQL).fetchall()
    ):
        (train if is_train else holdout)[customer].add(product)
        product_types[product] = product_type
    return train, holdout, product_types


@pytest.mark.parametrize(
    ("query", "least_area"),
    [(queries.delivery_delay_model, 0.68), (queries.campaign_uptake_model, 0.65)],
)
def test_classifiers_meet_minimum_auc(spark, large_folder, query, least_area):
    rows = collect_tuples(query(spark, large_folder))
    assert_same_rows(
        [row[:-1] for row in rows],
        connect_duckdb(large_folder).sql(LABELS[query]).fetchall(),
    )
    labels = np.array([row[-2] for row in rows])
    probabilities = pd.Series([row[-1] for row in rows])
    assert probabilities.between(0, 1).all()
    assert (probabilities.rank()[labels].mean() - (labels.sum() + 1) / 2) / (
        ~labels
    ).sum() >= least_area


@pytest.mark.parametrize("query", LABELS)
def test_holdout_labels_do_not_leak(spark, edge_folder, tmp_path, query):
    holdout_ids = {
        order_id
        for (order_id,) in connect_duckdb(edge_folder)
        .sql(f"SELECT order_id FROM {LATER_ORDERS}")
        .fetchall()
    }
    tables = {name: read_rows(edge_folder, name) for name in STAGED_TABLES}
    for table, column in (
        ("delivery_delays", "delay_in_days"),
        ("campaign_transactions", "availed"),
    ):
        tables[table] = [
            (
                row | {column: int(not row[column])}
                if row["order_id"] in holdout_ids
                else row
            )
            for row in tables[table]
        ]
    original, flipped = (
        sorted(collect_tuples(query(spark, folder)))
        for folder in (edge_folder, write_tables(tmp_path, **tables))
    )
    assert [row[-2] for row in original] != [row[-2] for row in flipped]
    assert [row[-1] for row in original] == pytest.approx(
        [row[-1] for row in flipped], abs=1e-9
    )


def test_saved_model_scores_unlabeled_orders(spark, edge_folder, tmp_path):
    path = str(tmp_path / "model")
    expected = dict(
        collect_tuples(
            queries.delivery_delay_model(spark, edge_folder, model_path=path),
            "order_id",
            "delay_probability",
        )
    )
    examples_df = outcomes.build_delay_examples(
        VirtualStarSchema.from_folder(spark, edge_folder)
    )
    unlabeled_df = examples_df.where("order_date >= '2024-01-01'").drop("delayed")
    scored_df = PropensityModel.load(spark, outcomes.DELAY, path).score(unlabeled_df)
    assert dict(collect_tuples(scored_df, "order_id", "probability")) == pytest.approx(
        expected
    )


def test_forecast_outperforms_historical_mean(spark, large_folder):
    sales = connect_duckdb(large_folder).sql(
        f"SELECT full_date, [daily_orders, daily_revenue] FROM ({DAILY_SALES_SQL})"
    )
    sales_by_day = defaultdict(lambda: [0, 0], sales.fetchall())
    rows = sorted(collect_tuples(queries.daily_sales_forecast(spark, large_folder)))
    assert [row[:3] for row in rows] == [
        (day, *sales_by_day[day])
        for day in (date(2024, 10, 1) + timedelta(n) for n in range(28))
    ]
    mean = np.array(
        [sales_by_day[day.date()] for day in pd.date_range("2020-01-01", "2024-09-30")],
        float,
    ).mean(axis=0)
    actual = np.array([row[1:3] for row in rows], float)
    forecast = np.array([row[3:] for row in rows])
    assert (
        abs(forecast - actual).mean(axis=0) < 0.8 * abs(mean - actual).mean(axis=0)
    ).all()


def test_forecast_ignores_orders_after_cutoff(spark, edge_folder, tmp_path):
    holdout_orders = [
        {
            "order_id": f"new{n}",
            "transaction_date": date(2024, 10, 1 + n % 3),
            "unnamed_0": -n,
        }
        for n in range(1, 50)
    ]
    tables = {
        "order_headers": read_rows(edge_folder, "order_headers") + holdout_orders,
        "line_prices": read_rows(edge_folder, "line_prices"),
    }
    original_df, extended_df = (
        queries.daily_sales_forecast(spark, folder)
        for folder in (edge_folder, write_tables(tmp_path, **tables))
    )
    columns = ("full_date", "forecast_orders", "forecast_revenue")
    assert_same_rows(
        collect_tuples(original_df, *columns), collect_tuples(extended_df, *columns)
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_within_cluster_variance_is_low(spark, data_root, scale):
    rows = collect_tuples(
        queries.customer_value_clusters(spark, str(data_root / scale))
    )
    rfm_sql = f"""SELECT customer_id, DATE '2024-11-01' - max(order_date), count(*), sum(net_amount)
                 FROM ({ORDER_FACT_SQL})
                 WHERE customer_id IS NOT NULL AND order_date <= '2024-11-01' GROUP BY 1"""
    assert_same_rows(
        [row[:-1] for row in rows],
        connect_duckdb(data_root / scale).sql(rfm_sql).fetchall(),
    )
    features = np.log1p(np.array([row[1:4] for row in rows], float).clip(0))
    features, clusters = (features - features.mean(axis=0)) / features.std(
        axis=0
    ), np.array([row[-1] for row in rows])
    distances = np.stack(
        [
            ((features - features[clusters == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in range(5)
        ]
    )
    assert distances[clusters, np.arange(len(rows))].sum() <= 0.4 * (features**2).sum()
    assert (distances.argmin(axis=0) == clusters).mean() >= 0.95


def test_recommendations_match_brute_force_scoring(spark, folder):
    train, _, product_types = load_purchase_history(folder)
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    type_counts = Counter(product_types[product] for product in buyer_counts.elements())
    rows = sorted(collect_tuples(queries.product_recommendations(spark, folder)))
    recommendations = defaultdict(list)
    for customer, rank, product, score in rows:
        recommendations[customer].append((product, score))
        assert rank == len(recommendations[customer]) and customer in train
    for customer, purchased in train.items():
        affinity = Counter(product_types[product] for product in purchased)
        scores = {
            product: count
            * (
                PRIOR_PURCHASES / type_counts.total()
                + affinity[product_types[product]] / type_counts[product_types[product]]
            )
            for product, count in buyer_counts.items()
            if product not in purchased
        }
        top_scores = sorted(scores.values(), reverse=True)[:10]
        assert [score for _, score in recommendations[customer]] == pytest.approx(
            top_scores
        )
        assert [
            scores.pop(product) for product, _ in recommendations[customer]
        ] == pytest.approx(top_scores)


def test_recommendations_outperform_bestseller_baseline(spark, large_folder):
    train, holdout, _ = load_purchase_history(large_folder)
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        bool(
            holdout[customer].intersection(
                [product for product in bestsellers if product not in purchased][:10]
            )
        )
        for customer, purchased in train.items()
    )
    recommendations = collect_tuples(
        queries.product_recommendations(spark, large_folder),
        "customer_id",
        "product_id",
    )
    assert (
        len(
            {
                customer
                for customer, product in recommendations
                if product in holdout[customer]
            }
        )
        > 1.15 * baseline_hits
    )


@pytest.mark.parametrize("query", MODELS)
@pytest.mark.parametrize(
    "days", [[], [date(2024, 5, 5)], [date(2023, 5, 5), date(2024, 5, 5)]]
)
def test_models_handle_empty_and_minimal_input(spark, tmp_path, query, days):
    folder = write_tables(
        tmp_path,
        order_headers=[
            {"order_id": str(day), "user_id": "USER1", "transaction_date": day}
            for day in days
        ],
        campaign_transactions=[
            {"order_id": str(day), "campaign_id": "1"} for day in days
        ],
        customer_records=[{"user_id": "USER1", "source": "job"}],
    )
    rows = collect_tuples(query(spark, folder))
    assert len(rows) == {
        queries.daily_sales_forecast: 28,
        queries.product_recommendations: 0,
    }.get(query, len(days[:1]))
    assert all(np.isfinite(row[-1]) and row[-1] >= 0 for row in rows)
