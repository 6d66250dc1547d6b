import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import struct

from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents,
    random_words,
    read_table,
    random_text,
)
from tillhouse.llm import queries
from tillhouse.llm.quality import fit_quality_rules, quality_score, remove_low_quality
from tillhouse.llm.rule_ensemble import RuleEnsemble, fit_lasso_logistic
from tillhouse.llm.text_statistics import STATISTICS, text_statistics


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def test_text_statistics_match_hand_computed_values():
    null_stats, text_stats = text_statistics(
        pa.array([None, "Go go $1!\nGo go $1!\nlater."])
    ).to_pylist()
    assert null_stats == dict.fromkeys(STATISTICS, 0)
    byte_counts = [2, 2, 1, 2, 2, 2]
    word_counts = [20, 6, 4, 2]
    expected = [
        *(count / 26 for count in byte_counts),
        7,
        *(count / 7 for count in word_counts),
        1 / 5,
        1 / 3,
    ]
    assert list(text_stats.values()) == pytest.approx(expected)


def test_lasso_converges_to_optimum():
    rng = np.random.default_rng(0)
    design = np.vstack([np.ones(2000), rng.random((30, 2000)) < 0.4])
    labels = (
        rng.random(2000) < 1 / (1 + np.exp(1 - 3 * design[1] + 2 * design[2]))
    ).astype(float)
    weights = fit_lasso_logistic(design, labels, 0.02)
    gradient = design @ (labels - 1 / (1 + np.exp(-weights @ design))) / 2000
    assert np.flatnonzero(weights).tolist() == [0, 1, 2]
    assert (
        gradient[:3] == pytest.approx([0, 0.02, -0.02], abs=1e-4)
        and np.abs(gradient[3:]).max() <= 0.02
    )


def test_compiled_rules_recover_conjunction_from_noisy_labels(spark):
    rng = np.random.default_rng(1)
    train, holdout = ({name: rng.random(3000) for name in "abcd"} for _ in range(2))
    rules = RuleEnsemble.fit(
        train,
        ((train["a"] > 0.4) & (train["b"] <= 0.7) ^ (rng.random(3000) < 0.1)).astype(
            float
        ),
    )
    scored = spark.createDataFrame(pa.table(holdout)).select(
        "a", "b", rules.probability(struct(*"abcd")).alias("p")
    )
    assert (
        np.mean(
            [(a > 0.4 and b <= 0.7) == (p >= 0.5) for a, b, p in collect_tuples(scored)]
        )
        > 0.98
    )
    assert len(rules.weights) < 40 and " and " in str(rules)


def test_held_out_accuracy_on_sample_data(spark, sample_folder):
    labels = dict(read_table(sample_folder, "labels", "doc_id", "quality"))
    scores = collect_tuples(queries.quality_scores(spark, sample_folder))
    correct = [
        predicted == labels[doc_id]
        for doc_id, held_out, _, predicted in scores
        if held_out and doc_id in labels
    ]
    assert len(correct) > 100 and np.mean(correct) >= 0.98


def test_handles_edge_case_rows_and_labels(spark):
    good = [(100 + seed, random_text(seed, 40)) for seed in range(30)]
    # Synthetic low-quality documents.
    spam = [(200 + seed, "$$$ ".join(random_words(seed, 40))) for seed in range(30)]
    labels = [
        *((doc_id, 1) for doc_id, _ in good),
        *((doc_id, 0) for doc_id, _ in spam),
    ]
    labels += [(None, 0), (4, None), (6, 1), (6, 1), (7, 0), (7, 1), (1, 0), (999, 1)]
    corpus = make_documents(spark, good + spam + EDGE_CASE_ROWS)
    rules = fit_quality_rules(corpus, make_labels(spark, labels))
    scores = collect_tuples(
        corpus.select("text", quality_score("text", rules).alias("score"))
    )
    assert len(scores) == corpus.count() and all(0 < score < 1 for _, score in scores)
    assert dict(scores)[None] == dict(scores)[""]
    assert_same_rows(
        collect_tuples(remove_low_quality(make_documents(spark, good + spam), rules)),
        [(*row, *CONFLICTING_COLUMNS) for row in good],
    )
    assert rules == fit_quality_rules(
        corpus.repartition(5), make_labels(spark, labels[::-1])
    )


@pytest.mark.parametrize(
    "rows, labels",
    [(EDGE_CASE_ROWS[:4], []), (EDGE_CASE_ROWS[:4], [(4, 1)]), ([], [(4, 0)])],
)
def test_keeps_all_rows_without_negative_examples(spark, rows, labels):
    corpus = make_documents(spark, rows)
    assert remove_low_quality(
        corpus, fit_quality_rules(corpus, make_labels(spark, labels))
    ).count() == len(rows)
