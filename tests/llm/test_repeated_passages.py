import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents,
    random_words,
    read_table,
    random_text,
)
from tillhouse.llm import queries, repeated_passages
from tillhouse.llm.chunking import (
    GEAR_TABLE,
    MARGIN,
    MIN_CHUNK_WORDS,
    WINDOW,
    Chunks,
    gear_hashes,
)
from tillhouse.llm.repeated_passages import (
    report_passage_removals,
    remove_repeated_passages,
)
from tillhouse.llm.words import NON_BLANK, Words


def find_repeated_positions(texts, ngram_size):
    """Return (doc_id, position) for every word in an n-gram that also occurs in a document with a lower ID."""
    first_doc_by_hash, repeated = {}, set()
    for doc_id, text in sorted(texts.items()):
        words = text.encode().split()
        for start in range(len(words) - ngram_size + 1):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(words[start : start + ngram_size])), doc_id
                )
                < doc_id
            ):
                repeated.update(
                    (doc_id, pos) for pos in range(start, start + ngram_size)
                )
    return repeated


def collect_removed_positions(result):
    rows = collect_tuples(result, "doc_id", "removed_spans")
    return {
        (doc_id, pos)
        for doc_id, spans in rows
        for span in spans
        for pos in range(span["first"], span["end"])
    }


def test_gear_hashes_match_reference_rolling_hash():
    texts = [random_text(1, 30), "a", "", "é b\n\nc " + random_text(2, 9)]
    expected = []
    for text in texts:
        rolling_hash = 0
        for word in text.encode().split():
            for byte in b" " + word:
                rolling_hash = ((rolling_hash << 2) + int(GEAR_TABLE[byte])) % 2**32
            expected.append(rolling_hash)
    assert gear_hashes(Words(pa.array(texts), NON_BLANK)).tolist() == expected


def test_insertion_changes_only_adjacent_chunks():
    words = random_words("long", 3000)
    before, after = (
        Chunks(pa.array([" ".join(text)]), 0)
        for text in (words, ["new", *words[:900], "x", *words[900:]])
    )
    assert len(set(before.digests) - set(after.digests)) <= 8
    assert set(before.end - before.first) == set(range(MIN_CHUNK_WORDS, WINDOW + 1))


def test_removes_exact_duplicate_spans_and_keeps_short_passages(spark):
    rng = random.Random(0)
    passages = [
        random_words(f"passage {i}", rng.choice([20, 49, 50, 51, 120]))
        for i in range(60)
    ]
    texts = {}
    for doc_id in range(400):
        unique_parts = [
            random_words(f"{doc_id} {part}", rng.choice([part % 2 * 30, 30, 70]))
            for part in range(3)
        ]
        first, second = rng.sample(passages, 2)
        texts[doc_id] = " ".join(
            [*unique_parts[0], *first, *unique_parts[1], *second, *unique_parts[2]]
        )
    result = report_passage_removals(make_documents(spark, texts))
    expected = find_repeated_positions(texts, 50)
    assert collect_removed_positions(result) == expected
    for doc_id, text, n_removed in collect_tuples(
        result, "doc_id", "text", "n_removed_words"
    ):
        remaining = [
            word
            for pos, word in enumerate(texts[doc_id].split())
            if (doc_id, pos) not in expected
        ]
        assert (text, n_removed) == (
            " ".join(remaining),
            len(texts[doc_id].split()) - len(remaining),
        )


def test_removes_duplicate_passage_when_earlier_documents_contain_fragments(spark):
    texts = {}
    for i in range(30):
        passage = random_words(f"passage {i}", 52)
        for doc_offset, words in enumerate(
            [passage[2:30], passage[25:50], passage, passage]
        ):
            texts[4 * i + doc_offset] = " ".join(
                [*random_words(f"{i} {doc_offset}", 30), *words, str(doc_offset)]
            )
    result = report_passage_removals(make_documents(spark, texts))
    assert collect_removed_positions(result) == {
        (doc_id, 30 + pos) for doc_id in range(3, 120, 4) for pos in range(52)
    }


def test_excerpts_do_not_trigger_interior_comparisons_for_every_duplicate(
    spark, monkeypatch
):
    def spy_anchored_passages(anchors, *args):
        compared.extend(collect_tuples(anchors, "key", "first"))
        return original(anchors, *args)

    original = repeated_passages._anchored_passages
    compared = []
    common = random_words("common", 400)
    monkeypatch.setattr(repeated_passages, "_anchored_passages", spy_anchored_passages)
    passages = [common] * 60 + [
        common[start : start + 55] for start in range(0, 345, 15)
    ]
    texts = {
        doc_id: " ".join([*random_words(doc_id, 30), *words, str(doc_id)])
        for doc_id, words in enumerate(passages)
    }
    assert collect_removed_positions(
        report_passage_removals(make_documents(spark, texts))
    ) == find_repeated_positions(texts, 50)
    assert {doc_id for doc_id, first in compared if 100 < first < 330} == {0}


def test_common_passage_yields_bounded_span_count_per_document(spark, monkeypatch):
    def spy_merged_spans(spans):
        span_counts.update(key for (key,) in collect_tuples(spans, "key"))
        return original(spans)

    original = repeated_passages.merged_spans
    span_counts = Counter()
    monkeypatch.setattr(repeated_passages, "merged_spans", spy_merged_spans)
    texts = {
        doc_id: f"{random_text(doc_id, 30)} {random_text('common', 200)} {doc_id}"
        for doc_id in range(60)
    }
    assert collect_removed_positions(
        report_passage_removals(make_documents(spark, texts))
    ) == find_repeated_positions(texts, 50)
    assert max(span_counts.values()) <= 3


def test_removes_duplicate_passage_when_earlier_document_contains_prefix(spark):
    texts = {}
    for i in range(100):
        passage = random_words(f"passage {i}", 50)
        for doc_offset, words in enumerate([passage[: 25 + i % 25], passage, passage]):
            texts[3 * i + doc_offset] = " ".join(
                [*random_words(f"{i} {doc_offset}", 30), *words, str(doc_offset)]
            )
    assert collect_removed_positions(
        report_passage_removals(make_documents(spark, texts))
    ) == find_repeated_positions(texts, 50)


def test_keeps_text_covered_only_by_short_overlapping_matches(spark):
    words = random_words("patchwork", 200)
    texts = {
        start: " ".join([*words[start : start + 45], *random_words(start, 30)])
        for start in range(0, 160, 5)
    }
    assert (
        collect_removed_positions(
            report_passage_removals(
                make_documents(spark, texts | {999: " ".join(words)})
            )
        )
        == set()
    )


def test_passage_matching_ignores_whitespace_differences(spark):
    words = random_words("spaced", 50)
    texts = {1: " ".join(words), 2: "Before  " + " \r\n ".join(words) + "\n\nafter"}
    result = report_passage_removals(make_documents(spark, texts))
    assert dict(collect_tuples(result, "doc_id", "text")) == texts | {
        2: "Before  after"
    }


@pytest.mark.parametrize("min_words", [MARGIN + WINDOW, 50, 90])
def test_removals_match_brute_force_on_spliced_texts(spark, min_words):
    rng, texts = random.Random(min_words), []
    for i in range(500):
        words = []
        for part in range(rng.randint(1, 5)):
            new_sources = [
                random_words(f"{i} {part}", 200),
                rng.choices("ab", k=200),
                random_words(i, part + 1) * 200,
            ]
            source = rng.choice(texts if texts and rng.random() < 0.75 else new_sources)
            start = rng.choice([0, rng.randrange(len(source))])
            words += source[
                start : start
                + rng.choice([1, 15, min_words - 1, min_words, min_words + 1, 200])
            ]
        texts.append(words)
    corpus = dict(zip(rng.sample(range(5000), 500), map(" ".join, texts)))
    result = report_passage_removals(make_documents(spark, corpus), min_words)
    assert collect_removed_positions(result) == find_repeated_positions(
        corpus, min_words
    )


def test_rejects_min_words_too_small_to_guarantee_a_chunk(spark):
    with pytest.raises(ValueError, match="at least 32 words"):
        report_passage_removals(make_documents(spark, []), MARGIN + WINDOW - 1)


def test_removals_match_brute_force_on_sample_data(spark, sample_folder):
    texts = dict(read_table(sample_folder, "documents", "doc_id", "text"))
    result = queries.deduplicated_texts(spark, sample_folder)
    expected = find_repeated_positions(texts, 50)
    assert collect_removed_positions(result) == expected
    assert all(
        span["end"] - span["first"] >= 50
        for (spans,) in collect_tuples(result, "removed_spans")
        for span in spans
    )


def test_handles_edge_case_rows(spark):
    duplicate_indices = (6, 9)
    expected = [
        (row[0], "", 80) if i in duplicate_indices else (*row, 0)
        for i, row in enumerate(EDGE_CASE_ROWS)
    ]
    result = report_passage_removals(make_documents(spark, EDGE_CASE_ROWS))
    assert_same_rows(
        collect_tuples(result, "doc_id", "text", "n_removed_words"), expected
    )
    deduplicated = [
        (*row, *CONFLICTING_COLUMNS)
        for i, row in enumerate(EDGE_CASE_ROWS)
        if i not in duplicate_indices
    ]
    assert_same_rows(
        collect_tuples(remove_repeated_passages(make_documents(spark, EDGE_CASE_ROWS))),
        deduplicated,
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(report_passage_removals(make_documents(spark, []))) == []
