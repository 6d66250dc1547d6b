"""Deduplicate passages across documents using content-defined chunking.

A chunk's *owner* is the first document containing its digest; in all others it is a duplicate.
Adjacent duplicates form a *run*. Those that are also adjacent in their owner form a *match*, and a
match of at least the minimum passage length is removed without further checks.

Chunk boundaries rarely align with a passage's, and its chunks may have different owners, so an exact
check resolves the words around such matches. In every occurrence of a passage, the word at index ``MARGIN``
falls in the same chunk, its *anchor*. The words around an anchor are compared only where a match leaves
them unresolved, and where they may be a passage's first occurrence; all other occurrences are skipped,
however many there are. The result is equivalent to comparing all passages of all documents by 64-bit digest.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from tillhouse.llm.arrays import (
    to_list_array,
    run_indices,
    concat_ranges,
    to_struct_array,
)
from tillhouse.llm.chunking import MARGIN, WINDOW, Chunks
from tillhouse.llm.corpus import (
    Workspace,
    make_batched_udf,
    split_batches,
    with_row_key,
)
from tillhouse.llm.sieve import join_document_text
from tillhouse.llm.spans import merged_spans
from tillhouse.llm.words import NON_BLANK, Words, hash_sequences
from tillhouse.operators.frames import with_sql_columns, aliased_exprs, project

_CHUNK_ARRAY_TYPE = (
    "array<struct<digest bigint, first bigint, length bigint, is_last boolean>>"
)


def remove_repeated_passages(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove repeated passages from ``text``, preserving all columns. Rows that lose all their words are dropped."""
    rows = _with_deduplicated_text(documents, min_words).filter(
        "shortened IS NULL OR shortened <> ''"
    )
    return rows.select(
        col("row").withField("text", coalesce("shortened", "row.text")).alias("row")
    ).select("row.*")


def report_passage_removals(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Return each row's ``doc_id``, its ``text`` without repeats of ``min_words`` or more, and the removed spans.

    ``removed_spans`` holds zero-based word ranges in the original text, with ``end`` exclusive;
    ``n_removed_words`` is their total length. Words are split on ASCII whitespace and compared
    case-sensitively. The first document containing a passage keeps all its occurrences, and among
    duplicate rows one keeps its text. Null texts and texts without repeats are returned unchanged.
    ``min_words`` must be at least 32, since a shorter passage might not contain a whole chunk.
    """
    return project(
        _with_deduplicated_text(documents.select("doc_id", "text"), min_words),
        "row.doc_id",
        text="coalesce(shortened, row.text)",
        n_removed_words="coalesce(aggregate(spans, 0L, (total, span) -> total + span.end - span.first), 0)",
        removed_spans="coalesce(spans, array())",
    )


def _with_deduplicated_text(documents: DataFrame, min_words: int) -> DataFrame:
    """Return every ``row`` with its ``shortened`` text and removed ``spans``, both null if nothing is removed."""
    if min_words < MARGIN + WINDOW:
        raise ValueError(f"A passage must have at least {MARGIN + WINDOW} words.")
    rows = with_row_key(documents)
    with Workspace(rows.sparkSession) as workspace:
        chunks = workspace.save_bulk(
            _find_duplicate_chunks(_chunk_documents(rows, min_words), workspace)
        )
        duplicates = _with_match_bounds(chunks.filter("key > owner"))
        unresolved = workspace.save(_find_unresolved_anchors(duplicates, min_words))
        anchors = unresolved.unionByName(
            _find_first_occurrence_candidates(chunks, unresolved, min_words)
        )
        passages = _find_repeated_spans(
            _anchored_passages(anchors, rows, min_words, workspace), workspace
        )
        matches = project(
            duplicates, "key", first="match_first", end="match_end"
        ).filter(f"end - first >= {min_words}")
        repeats = merged_spans(matches.distinct().unionByName(passages))
        affected = workspace.save(
            repeats.groupBy("key").agg(
                *aliased_exprs(spans="sort_array(collect_list(struct(first, end)))")
            )
        )
        deduplicated = join_document_text(affected, rows).mapInArrow(
            _remove_spans_in_batches,
            with_sql_columns(affected, shortened="string(NULL)").schema,
        )
        return rows.select("key", "row").join(
            workspace.keep(deduplicated), "key", "left"
        )


def _chunk_documents(rows: DataFrame, min_words: int) -> DataFrame:
    """Return each document's ``key`` with its chunks in ``pieces``."""

    def chunk_texts(texts: pa.Array) -> pa.Array:
        chunks = Chunks(texts, min_words)
        return _pieces(
            chunks.words, chunks.text, chunks.first, chunks.end, chunks.digests
        )

    return rows.select(
        "key", make_batched_udf(chunk_texts, _CHUNK_ARRAY_TYPE)("text").alias("pieces")
    )


def _pieces(
    words: Words,
    text: np.ndarray,
    first: np.ndarray,
    end: np.ndarray,
    digests: np.ndarray,
) -> pa.Array:
    """Group a batch's word spans into one list per text, with offsets relative to that text."""
    is_last = end == words.offsets[text + 1]
    spans = to_struct_array(
        digest=digests,
        first=first - words.offsets[text],
        length=end - first,
        is_last=is_last,
    )
    return to_list_array(spans, np.bincount(text, minlength=len(words.counts)))


def _find_duplicate_chunks(listed: DataFrame, workspace: Workspace) -> DataFrame:
    """Explode the ``pieces`` shared by multiple documents, adding the ``owner`` and the ``origin`` offset within it."""
    chunks = workspace.save_bulk(listed).selectExpr("key", "inline(pieces)")
    digest_stats = chunks.groupBy("digest").agg(
        *aliased_exprs(owner="min(key)", origin="min_by(first, key)", last="max(key)")
    )
    # Materializing the owners gives them their own shuffle, which lets Spark split partitions skewed by a hot digest.
    owners = workspace.save(digest_stats.filter("owner < last").drop("last"))
    return with_sql_columns(chunks.join(owners, "digest"), end="first + length").drop(
        "length"
    )


def _with_match_bounds(duplicates: DataFrame) -> DataFrame:
    """Add the bounds of each chunk's match, the end of its run, and whether that run ends the text."""
    window = "OVER (PARTITION BY key ORDER BY first, end)"
    source = "struct(owner, origin - first)"
    flagged = with_sql_columns(
        duplicates,
        gap=f"first > lag(end) {window}",
        jump=f"{source} <> lag({source}) {window}",
    )
    numbered = with_sql_columns(
        flagged, run=f"count_if(gap) {window}", match=f"count_if(gap OR jump) {window}"
    )
    return with_sql_columns(
        numbered,
        match_first="min(first) OVER (PARTITION BY key, run, match)",
        match_end="max(end) OVER (PARTITION BY key, run, match)",
        run_end="max(end) OVER (PARTITION BY key, run)",
        ends_text="bool_or(is_last) OVER (PARTITION BY key, run)",
    )


def _find_unresolved_anchors(duplicates: DataFrame, min_words: int) -> DataFrame:
    """Return duplicate chunks that could anchor a repeated passage extending beyond their match."""
    overhang = f"if(ends_text, 0, {WINDOW - 1})"
    with_bounds = with_sql_columns(
        duplicates,
        lowest=f"greatest(first - {MARGIN}, 0)",
        highest=f"least(end - 1 - {MARGIN} + {min_words}, run_end + {overhang})",
    )
    unresolved = with_bounds.filter(
        f"highest - lowest >= {min_words} AND (lowest < match_first OR highest > match_end)"
    )
    return unresolved.select("key", "digest", "first", "end")


def _find_first_occurrence_candidates(
    chunks: DataFrame, unresolved: DataFrame, min_words: int
) -> DataFrame:
    """Return additional chunks that could anchor the first occurrence of an unresolved passage.

    A match never contains a first occurrence, so either its anchor is itself unresolved or the passage
    overlaps a chunk that its document owns. Each chunk has one owner, so later copies add no candidates.
    """
    with_next_owned = with_sql_columns(
        chunks,
        next_owned="min(if(key = owner, first, NULL)) OVER (PARTITION BY key ORDER BY first DESC)",
    )
    candidates = with_next_owned.filter(
        f"next_owned < end - 1 - {MARGIN} + {min_words}"
    ).select(unresolved.columns)
    return candidates.join(
        unresolved.select("digest").distinct(), "digest", "left_semi"
    )


def _anchored_passages(
    anchors: DataFrame, rows: DataFrame, min_words: int, workspace: Workspace
) -> DataFrame:
    """Return each ``key`` that has anchors, with the anchored passages of ``min_words`` words in ``pieces``."""

    def extract_passages(batches):
        for batch in split_batches(batches):
            words, anchor_spans = (
                Words(batch["text"], NON_BLANK, fold_case=False),
                batch["anchors"].flatten(),
            )
            base = np.repeat(words.offsets[:-1], batch["anchors"].value_lengths())
            starts, ends = (
                anchor_spans.field(name).to_numpy() for name in ("first", "end")
            )
            in_anchor = np.zeros(len(words.starts), bool)
            in_anchor[concat_ranges(base + starts, ends - starts)] = True
            first, counts = words.windows(min_words)
            is_anchored = in_anchor[first + MARGIN]
            text_indices, first, end = (
                run_indices(counts)[is_anchored],
                first[is_anchored],
                first[is_anchored] + min_words,
            )
            pieces = _pieces(
                words,
                text_indices,
                first,
                end,
                hash_sequences(words.hashes, first, end),
            )
            yield pa.record_batch({"key": batch["key"], "pieces": pieces})

    anchors_by_key = workspace.save(
        anchors.groupBy("key").agg(
            *aliased_exprs(anchors="collect_list(struct(first, end))")
        )
    )
    return join_document_text(anchors_by_key, rows).mapInArrow(
        extract_passages, f"key bigint, pieces {_CHUNK_ARRAY_TYPE}"
    )


def _find_repeated_spans(listed: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the spans of the ``pieces`` that also occur in an earlier document.

    Each document is joined to the list of digests it owns; all its other pieces are duplicates. This keeps
    the join at one row per document, however many documents contain a passage.
    """
    passages = workspace.save_bulk(listed)
    owners = (
        project(passages, "key", digest="explode(pieces.digest)")
        .groupBy("digest")
        .agg(*aliased_exprs(key="min(key)"))
    )
    owned_digests = owners.groupBy("key").agg(
        *aliased_exprs(owned="collect_list(digest)")
    )
    # Force a sort-merge join: Spark underestimates the size of array columns and might broadcast them.
    joined = passages.join(owned_digests.hint("merge"), "key", "left")
    return joined.mapInArrow(
        _merge_duplicate_spans, "key bigint, first bigint, end bigint"
    )


def _merge_duplicate_spans(batches):
    """Merge overlapping or adjacent ``pieces`` whose digests are not in their row's ``owned`` list into spans."""
    for batch in batches:
        pieces = batch["pieces"].flatten()
        row_indices = pc.list_parent_indices(batch["pieces"])
        owned_indices = pc.index_in(pieces.field("digest"), batch["owned"].flatten())
        is_duplicate = pc.not_equal(
            pc.list_parent_indices(batch["owned"]).take(owned_indices), row_indices
        ).fill_null(True)
        columns = (
            batch["key"].take(row_indices),
            pieces.field("first"),
            pieces.field("length"),
        )
        key, first, length = (
            column.filter(is_duplicate).to_numpy() for column in columns
        )
        end = first + length
        starts_span = np.ones(len(key), bool)
        starts_span[1:] = (key[1:] != key[:-1]) | (first[1:] > end[:-1])
        yield pa.record_batch(
            {
                "key": key[starts_span],
                "first": first[starts_span],
                "end": end[np.roll(starts_span, -1)],
            }
        )


def _remove_spans_in_batches(batches):
    for batch in split_batches(batches):
        words = Words(batch["text"], NON_BLANK, fold_case=False)
        shortened = [
            _remove_spans(words, index, spans)
            for index, spans in enumerate(batch["spans"].to_pylist())
        ]
        yield batch.drop_columns("text").append_column(
            "shortened", pa.array(shortened, pa.string())
        )


def _remove_spans(words: Words, text: int, spans: list[dict]) -> str:
    """Remove each span and its trailing whitespace, or its leading whitespace if the span ends the text."""
    base = words.offsets[text]
    parts = []
    position = words.text_offsets[text]
    for span in spans:
        parts.append(words.data[position : words.starts[base + span["first"]]])
        if span["end"] == words.counts[text]:
            return b"".join(parts).rstrip().decode()
        position = words.starts[base + span["end"]]
    return b"".join(
        [*parts, words.data[position : words.text_offsets[text + 1]]]
    ).decode()
