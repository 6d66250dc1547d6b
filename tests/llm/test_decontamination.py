import random
from math import ceil

import pytest

from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    alphanumeric_words,
    assert_matches_duckdb,
    make_documents,
    random_text,
)
from tillhouse.llm import queries, sieve
from tillhouse.llm.decontamination import (
    MatchConfig,
    find_contamination,
    remove_contaminated,
)
from tillhouse.llm.duckdb_sql import BENCHMARK_OVERLAP_SQL


def brute_force_contamination(text, items, config):
    words = alphanumeric_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items.items():
        item = alphanumeric_words(item)
        window_size = min(len(item), config.window_words)
        shingle_size = min(window_size, config.shingle_words)
        for window in {
            tuple(item[start : start + window_size])
            for start in range(len(item) - window_size + 1)
            if item
        }:
            for start in range(len(words) - window_size + 1):
                word_matches = [
                    word == words[start + offset] for offset, word in enumerate(window)
                ]
                shingle_matches = [
                    all(word_matches[offset : offset + shingle_size])
                    for offset in range(window_size - shingle_size + 1)
                ]
                if sum(shingle_matches) >= ceil(
                    config.containment * len(shingle_matches)
                ):
                    matched_positions.update(range(start, start + window_size))
                    matched_item_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(matched_item_ids)


def collect_contamination(df):
    return [
        (
            doc_id,
            (
                n_words,
                [
                    position
                    for span in spans
                    for position in range(span["first"], span["end"])
                ],
                item_ids,
            ),
        )
        for doc_id, n_words, spans, item_ids in collect_tuples(df)
    ]


@pytest.mark.parametrize(
    "matching, sieve_bits",
    [(MatchConfig(), 1 << 27), (MatchConfig(), 64), (MatchConfig(8, 2, 0.7), 1 << 27)],
)
def test_contamination_matches_brute_force(spark, monkeypatch, matching, sieve_bits):
    monkeypatch.setattr(sieve, "_MOST_BITS", sieve_bits)
    rng = random.Random(1)

    def generate_text(length):
        return "".join(
            rng.choice("aAbcdéÉ7") + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(length)
        )

    items = dict(
        enumerate(
            [None, "...", "rare", *map(generate_text, [2, 3, 4, 9, 10, 11, 25, 25, 25])]
        )
    )
    excerpts = [
        items[rng.randint(1, 11)][rng.choice([0, 0, 7]) : 40] for _ in range(150)
    ]
    texts = {
        doc_id: f"{generate_text(doc_id % 2 * 9)}{excerpt} {generate_text(doc_id % 3)}"
        for doc_id, excerpt in enumerate(excerpts)
    }
    result_df = find_contamination(
        make_documents(spark, texts), make_documents(spark, items, "item_id"), matching
    )
    assert dict(collect_contamination(result_df)) == {
        doc_id: brute_force_contamination(text, items, matching)
        for doc_id, text in texts.items()
    }


def test_sample_overlap_matches_duckdb(spark, sample_folder):
    assert_matches_duckdb(
        queries.benchmark_overlap(spark, sample_folder),
        BENCHMARK_OVERLAP_SQL,
        sample_folder,
    )


def test_handles_edge_case_rows(spark):
    items = [
        (1, random_text("repeated", 12)),
        (1, random_text("repeated", 12)),
        (None, random_text("two of two", 10)),
        (2, None),
    ]
    corpus = make_documents(spark, EDGE_CASE_ROWS)
    benchmark = make_documents(spark, items, "item_id")
    actual = collect_contamination(find_contamination(corpus, benchmark))
    matches = [
        (doc_id, len(positions), *item_ids)
        for doc_id, (_, positions, item_ids) in actual
        if positions
    ]
    assert len(actual) == len(EDGE_CASE_ROWS)
    assert_same_rows(matches, [(6, 12, 1), (6, 12, 1), (None, 12, 1), (7, 10)])
    expected_clean = [
        (*row, *CONFLICTING_COLUMNS)
        for index, row in enumerate(EDGE_CASE_ROWS)
        if index not in (5, 6, 8, 9)
    ]
    assert_same_rows(
        collect_tuples(remove_contaminated(corpus, benchmark)), expected_clean
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        collect_contamination(
            find_contamination(
                make_documents(spark, []), make_documents(spark, {1: "a b"}, "item_id")
            )
        )
        == []
    )
    assert collect_contamination(
        find_contamination(
            make_documents(spark, {1: "a b"}), make_documents(spark, [], "item_id")
        )
    ) == [(1, (2, [], []))]
