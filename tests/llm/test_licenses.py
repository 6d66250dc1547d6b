import random

import pytest

from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    alphanumeric_words,
    make_documents,
    random_words,
    read_table,
)
from tillhouse.llm import licenses, queries
from tillhouse.llm.license_templates import MENTION_TEMPLATES, TEMPLATES, Template
from tillhouse.llm.licenses import find_licenses


def min_edit_distance(pattern, words):
    """Return the minimum edit distance between ``pattern`` and any contiguous span of ``words``."""
    row = [0] * (len(words) + 1)
    for pattern_word in pattern:
        prev_row, row = row, [row[0] + 1]
        for index, word in enumerate(words):
            row.append(
                min(
                    prev_row[index] + (word != pattern_word),
                    prev_row[index + 1] + 1,
                    row[index] + 1,
                )
            )
    return min(row)


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_ngram_voting_matches_brute_force_alignment(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(licenses, "_MOST_BROADCAST_GRAMS", broadcast_limit)
    # Generate a synthetic license and randomly edited copies of it.
    rng = random.Random(0)
    pattern = random_words("licence", 30)
    texts = {}
    for doc_id in range(300):
        words = list(pattern)
        for _ in range(doc_id % 12):
            position = rng.randint(0, len(words))
            words[position : position + rng.randint(0, 1)] = rng.sample(
                pattern, rng.randint(0, 2)
            )
        texts[doc_id] = [
            *random_words(doc_id, doc_id % 5),
            *words,
            *random_words(-doc_id, doc_id % 3),
        ]
    corpus = make_documents(
        spark, {doc_id: " ".join(words) for doc_id, words in texts.items()}
    )
    result_df = find_licenses(
        corpus, [Template("made-up", " ".join(pattern))]
    ).selectExpr("doc_id", "array_max(matches.similarity)")
    distances = {
        doc_id: min_edit_distance(pattern, words) for doc_id, words in texts.items()
    }
    assert_same_rows(
        collect_tuples(result_df),
        [
            (doc_id, 1 - edits / 30 if edits <= 6 else None)
            for doc_id, edits in distances.items()
        ],
    )


def test_finds_all_occurrences_of_each_template(spark):
    corpus = make_documents(
        spark,
        {
            template_id: f"See: {template.text} {template.text.upper()}"
            for template_id, template in enumerate(TEMPLATES)
        },
    )
    for template_id, n_words, matches in collect_tuples(find_licenses(corpus)):
        template_matches = [
            (match["first"], match["end"], match["similarity"])
            for match in matches
            if match["template"] == template_id
        ]
        assert template_matches == [
            (1, n_words // 2 + 1, 1),
            (n_words // 2 + 1, n_words, 1),
        ]


def test_finds_license_mentions_in_sample(spark, sample_folder):
    phrases = {
        template.label: alphanumeric_words(template.text)
        for template in MENTION_TEMPLATES
    }
    expected = []
    for doc_id, text in read_table(sample_folder, "documents", "doc_id", "text"):
        words = alphanumeric_words(text)
        label_by_position = {
            start: label
            for label, phrase in phrases.items()
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        }
        position_bounds = min(label_by_position, default=None), max(
            label_by_position, default=None
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(label_by_position),
                *position_bounds,
                ",".join(sorted(set(label_by_position.values()))),
            )
        )
    actual = collect_tuples(queries.license_labels(spark, sample_folder))
    assert_same_rows([row[:6] for row in actual], expected)
    assert {"mit", "gpl", "all-rights-reserved"} <= {row[6] for row in actual}


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_ROWS + [(None, "cc by nc"), (6, "cc by nc")], []],
    ids=["odd rows", "no rows"],
)
def test_returns_one_result_per_input_row(spark, rows):
    result_df = find_licenses(make_documents(spark, rows)).selectExpr(
        "doc_id", "n_words", "size(matches)"
    )
    assert_same_rows(
        collect_tuples(result_df),
        [
            (doc_id, len(alphanumeric_words(text)), text == "cc by nc")
            for doc_id, text in rows
        ],
    )
