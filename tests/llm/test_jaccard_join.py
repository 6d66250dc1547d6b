import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    assert_matches_duckdb,
    make_documents,
    random_words,
)
from tillhouse.llm import packets, queries
from tillhouse.llm.duckdb_sql import NEAR_DUPLICATE_GROUPS_SQL
from tillhouse.llm.jaccard_join import (
    count_similar_documents,
    find_near_duplicate_groups,
    find_similar_pairs,
    remove_near_duplicates,
)
from tillhouse.llm.shingle_sets import choose_prefix_overlap


def shingles(text, shingle_size=5):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def brute_force_similar_pairs(shingle_sets, threshold=Fraction(3, 4)):
    for left, right in combinations(sorted(shingle_sets), 2):
        if (
            overlap := len(shingle_sets[left] & shingle_sets[right])
        ) and overlap >= threshold * len(shingle_sets[left] | shingle_sets[right]):
            yield left, right, overlap / len(shingle_sets[left] | shingle_sets[right])


def brute_force_groups(texts):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left, right, _ in brute_force_similar_pairs(shingle_sets):
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]))
        for doc_id in shingle_sets
    ]


def generate_near_duplicates(seed, count=400):
    """Generate new texts and lightly edited copies, giving duplicates, chains and many pairs near the threshold."""
    rng, texts = random.Random(seed), []
    for index in range(count):
        new_words = random_words(
            f"{seed} {index}", rng.choice([1, 4, 7, 12, 40, 90]), letters="ab"
        )
        words = list(rng.choice(texts)) if texts and rng.random() < 0.9 else new_words
        for _ in range(rng.randint(0, 2)):
            position = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[position : position + rng.randint(0, 1)] = new_words[
                : rng.randint(0, 2)
            ]
        texts.append(words)
    return dict(zip(rng.sample(range(10 * count), count), map(" ".join, texts)))


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_match_brute_force(spark, seed):
    texts = generate_near_duplicates(seed)
    assert_same_rows(
        collect_tuples(find_near_duplicate_groups(make_documents(spark, texts))),
        brute_force_groups(texts),
    )


def test_sample_groups_match_duckdb(spark, sample_folder):
    assert_matches_duckdb(
        queries.near_duplicates(spark, sample_folder),
        NEAR_DUPLICATE_GROUPS_SQL,
        sample_folder,
    )


def test_finds_all_similar_pairs_with_multi_hop_routing(spark, monkeypatch):
    monkeypatch.setattr(packets, "FAN_OUT", 4)
    monkeypatch.setattr(packets, "PAIRS_PER_BUCKET", 300)
    texts = generate_near_duplicates(3, 250)
    canonical_ids = {
        shingles(text, 2): doc_id
        for doc_id, text in sorted(texts.items(), reverse=True)
        if text
    }
    pairs, members = find_similar_pairs(
        make_documents(spark, texts), threshold=0.6, shingle_words=2
    )
    assert_same_rows(
        collect_tuples(pairs),
        brute_force_similar_pairs(
            {doc_id: shingle_set for shingle_set, doc_id in canonical_ids.items()},
            Fraction(3, 5),
        ),
    )
    assert dict(collect_tuples(members)) == {
        doc_id: canonical_ids.get(shingles(text, 2), doc_id)
        for doc_id, text in texts.items()
    }


def test_similar_document_counts_match_brute_force(spark):
    rows = [*generate_near_duplicates(4, 250).items(), *EDGE_CASE_ROWS]
    pairs = brute_force_similar_pairs(
        {index: shingles(text) for index, (_, text) in enumerate(rows)}
    )
    counts = Counter(index for *row_indexes, _ in pairs for index in row_indexes)
    expected = [(doc_id, counts[index]) for index, (doc_id, _) in enumerate(rows)]
    assert_same_rows(
        collect_tuples(count_similar_documents(make_documents(spark, rows))), expected
    )


def test_handles_large_cluster_and_pairs_exactly_at_threshold(spark):
    rng = random.Random(0)
    base_words = random_words("base", 100)
    short_words = random_words("short", 9)
    texts = {
        1000: " ".join(short_words[:7]),
        1001: "\t".join(short_words[:8]).upper(),
        1002: " ".join(short_words[2:]),
    }
    for doc_id in range(600):
        edit_positions = rng.sample(range(100), rng.randint(1, 4))
        texts[doc_id] = " ".join(
            f"{word}{rng.randint(0, 2)}" if position in edit_positions else word
            for position, word in enumerate(base_words)
        )
    actual = collect_tuples(find_near_duplicate_groups(make_documents(spark, texts)))
    assert_same_rows(actual, brute_force_groups(texts))
    assert {(1001, 4, 1000), (1002, 3, 1002)} <= set(actual)


def test_prefix_extends_over_rare_tokens_only():
    def get_overlap(num_rare_tokens):
        return choose_prefix_overlap(
            np.array([2.0] * num_rare_tokens + [1e6] * (140 - num_rare_tokens)),
            140,
            Fraction(3, 4),
        )

    assert [get_overlap(21), get_overlap(23), get_overlap(140)] == [1, 3, 8]


def test_handles_edge_case_rows(spark):
    group_ids = [
        6 if text == EDGE_CASE_ROWS[5][1] else doc_id for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, len(shingles(text)), group_id)
        for (doc_id, text), group_id in zip(EDGE_CASE_ROWS, group_ids)
    ]
    assert_same_rows(
        collect_tuples(
            find_near_duplicate_groups(make_documents(spark, EDGE_CASE_ROWS))
        ),
        expected,
    )
    expected_deduplicated = [
        (*row, *CONFLICTING_COLUMNS)
        for index, row in enumerate(EDGE_CASE_ROWS)
        if index not in (6, 9)
    ]
    assert_same_rows(
        collect_tuples(remove_near_duplicates(make_documents(spark, EDGE_CASE_ROWS))),
        expected_deduplicated,
    )


def test_handles_empty_input(spark):
    assert collect_tuples(find_near_duplicate_groups(make_documents(spark, []))) == []
