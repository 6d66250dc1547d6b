from collections import Counter
from math import log, sqrt

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.helpers import collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    alphanumeric_words,
    make_documents,
    random_words,
)
from tillhouse.llm.fingerprints import (
    fingerprint,
    estimate_similarity,
    compute_signatures,
)

WORDS = random_words("shared", 3000)


def weighted_jaccard(*texts):
    left_weights, right_weights = (
        Counter(
            {word: 1 + log(n) for word, n in Counter(alphanumeric_words(text)).items()}
        )
        for text in texts
    )
    return (left_weights & right_weights).total() / (
        left_weights | right_weights
    ).total()


@pytest.mark.parametrize(
    "one, other",
    [
        (["a"], ["A"] * 20),
        (["a", "a", "a", "b"], ["a", "b", "b", "c"]),
        (WORDS[:40], WORDS[:40] * 3),
        (WORDS[:60] * 2, WORDS[30:90] + WORDS[50:55] * 30),
        (WORDS[:2500], WORDS[500:]),
        (WORDS[:20], WORDS[20:40]),
    ],
)
def test_collision_rate_approximates_weighted_jaccard(one, other):
    texts = [" ".join(one), " ".join(other)]
    num_samples = 4000
    left, right = compute_signatures(pa.array(texts), num_samples)
    expected = weighted_jaccard(*texts)
    assert (
        abs((left == right).mean() - expected)
        <= 4 * sqrt(expected * (1 - expected) / num_samples) + 0.001
    )


def test_similarity_counts_only_fully_matching_samples(spark):
    pairs = spark.createDataFrame(
        [("0123456789abcdef", "0123456689abcdef"), ("0123", None), (None, "0123")],
        ["a", "b"],
    )
    assert collect_tuples(pairs.select(estimate_similarity(col("a"), col("b")))) == [
        (0.75,),
        (None,),
        (None,),
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def test_fingerprint_depends_only_on_text(spark, rows):
    actual = collect_tuples(
        make_documents(spark, rows).select("text", fingerprint("text", 16))
    )
    assert len(actual) == len(rows)
    for text, fingerprint_hex in actual:
        assert (
            fingerprint_hex
            == compute_signatures(pa.array([text or ""]), 16)
            .astype(">u2")
            .tobytes()
            .hex()
        )
        assert (fingerprint_hex == "0" * 64) == (not alphanumeric_words(text))
