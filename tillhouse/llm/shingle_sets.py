"""Reduce each document's shingle set to the shingles shared with other documents, rarest first.

A shingle unique to one document is in no intersection, so only the number of such shingles
matters. Most documents have too many of them to reach the similarity threshold and are pruned.

A shared shingle is encoded as a *token*: its hash in the low 56 bits and its log document frequency
in the high bits. Sorting tokens in ascending order therefore gives a global rarest-first ordering.
"""

from fractions import Fraction
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tillhouse.llm.arrays import (
    value_counts_by_run,
    find,
    to_list_array,
    mix64,
    run_offsets,
    to_struct_array,
)
from tillhouse.llm.corpus import Workspace, as_numpy, split_batches
from tillhouse.llm.packets import shuffle_into_buckets, iter_buckets
from tillhouse.llm.words import NON_BLANK, Words
from tillhouse.operators.frames import aggregate_scalar, aliased_exprs

_HASH_BITS = 56
_STEPS_PER_DOUBLING = 3
_MAX_HOT_SHINGLES = 100_000
_HOT_SHINGLE_THRESHOLD = 64
_MAX_PREFIX_MATCHES = 8
# Verifying this many tokens costs about as much as one row of the candidate join.
_TOKENS_PER_POSTING = 32

_SHINGLE_STATS_SCHEMA = "sizes array<struct<key bigint, size bigint>>, repeats array<struct<shingle bigint, holders bigint>>"
_SETS_SCHEMA = "key bigint, size bigint, tokens array<bigint>, matches bigint, prefix_length bigint, digest binary"


def build_candidate_sets(
    documents: DataFrame, shingle_words: int, threshold: Fraction, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return every document's set ``size`` by ``key``, and the sets that could reach the similarity threshold.

    Each candidate set includes its ``tokens``, the ``prefix_length`` and required ``matches`` derived from
    :func:`choose_prefix_overlap`, and a ``digest`` shared only by identical sets.
    """
    texts = documents.select("key", "text")
    shingle_stats = workspace.save(
        texts.mapInArrow(
            lambda batches: _compute_shingle_stats(batches, shingle_words),
            _SHINGLE_STATS_SCHEMA,
        )
    )
    sizes = shingle_stats.selectExpr("inline(sizes)")
    num_postings = aggregate_scalar(sizes, "sum(size + 1)") or 0
    hot_broadcast = documents.sparkSession.sparkContext.broadcast(
        _find_hot_shingles(shingle_stats)
    )

    def emit_postings(batches):
        return (
            _build_postings(batch, shingle_words, *hot_broadcast.value)
            for batch in split_batches(batches)
        )

    def emit_tokens(batches):
        return map(_encode_shared_shingles, iter_buckets(batches))

    def emit_candidate_sets(batches):
        return (
            batch
            for pairs in iter_buckets(batches)
            if (batch := _filter_candidate_sets(pairs, threshold)).num_rows
        )

    by_shingle = shuffle_into_buckets(
        texts, emit_postings, _shingle_partition_key, num_postings
    )
    by_document = shuffle_into_buckets(
        by_shingle, emit_tokens, _document_partition_key, num_postings
    )
    return sizes, workspace.save_bulk(
        by_document.mapInArrow(emit_candidate_sets, _SETS_SCHEMA)
    )


def choose_prefix_overlap(doc_freqs: np.ndarray, size: int, threshold: Fraction) -> int:
    """Choose the required prefix overlap with the lowest estimated cost, given the tokens' document frequencies.

    Each extra required match extends the prefix by one token, whose postings all enter the candidate
    join. In exchange a candidate must match once more, leaving at most ``postings / overlaps``
    candidates to verify. The estimate assumes that candidates are the same size as this set.
    """
    overlaps = np.arange(1, min(_MAX_PREFIX_MATCHES, ceil(threshold * size)) + 1)
    prefix_lengths = (
        len(doc_freqs) - ceil(2 * size * threshold / (1 + threshold)) + overlaps
    )
    postings = np.concatenate([[0], np.cumsum(doc_freqs - 1)])[
        np.maximum(prefix_lengths, 0)
    ]
    return int(
        overlaps[
            np.argmin(
                postings + postings / overlaps * len(doc_freqs) / _TOKENS_PER_POSTING
            )
        ]
    )


def _distinct_shingles(
    batch: pa.RecordBatch, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes, counts = Words(batch["text"], NON_BLANK).shingles(shingle_words)
    row_indices, shingles, _ = value_counts_by_run(
        hashes & ((1 << _HASH_BITS) - 1), counts
    )
    return shingles, np.bincount(row_indices, minlength=batch.num_rows)


def _compute_shingle_stats(batches, shingle_words: int):
    for batch in split_batches(batches):
        shingles, sizes = _distinct_shingles(batch, shingle_words)
        shingles, doc_freqs = np.unique(shingles, return_counts=True)
        repeats = to_struct_array(
            shingle=shingles[doc_freqs > 1], holders=doc_freqs[doc_freqs > 1]
        )
        sizes = to_struct_array(key=batch["key"], size=sizes)
        yield pa.record_batch(
            {
                "sizes": to_list_array(sizes, [len(sizes)]),
                "repeats": to_list_array(repeats, [len(repeats)]),
            }
        )


def _find_hot_shingles(shingle_stats: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingles most repeated within batches and their tokens. Counting them by bucket would cause skew."""
    totals = (
        shingle_stats.selectExpr("inline(repeats)")
        .groupBy("shingle")
        .agg(*aliased_exprs(holders="sum(holders)"))
    )
    most_frequent = (
        totals.filter(f"holders >= {_HOT_SHINGLE_THRESHOLD}")
        .orderBy(desc("holders"), "shingle")
        .limit(_MAX_HOT_SHINGLES)
    )
    shingles, doc_freqs = as_numpy(most_frequent)
    order = np.argsort(shingles)
    return shingles[order], _encode_tokens(shingles, doc_freqs)[order]


def _encode_tokens(shingles: np.ndarray, doc_freqs: np.ndarray) -> np.ndarray:
    return (
        np.rint(np.log2(doc_freqs) * _STEPS_PER_DOUBLING).astype(np.int64) << _HASH_BITS
        | shingles
    )


def _build_postings(
    batch: pa.RecordBatch,
    shingle_words: int,
    hot_shingles: np.ndarray,
    hot_tokens: np.ndarray,
) -> np.ndarray:
    """Pair each key with its shingles (hot ones already encoded as tokens) and with its negated set size."""
    shingles, sizes = _distinct_shingles(batch, shingle_words)
    hot_indices = find(hot_shingles, shingles)
    shingles[hot_indices >= 0] = hot_tokens[hot_indices[hot_indices >= 0]]
    keys = batch["key"].to_numpy()
    return np.block(
        [[np.repeat(keys, sizes), keys[sizes > 0]], [shingles, -sizes[sizes > 0]]]
    )


def _document_partition_key(pairs: np.ndarray) -> np.ndarray:
    return (mix64(pairs[0]) >> 32).view(np.int64)


def _shingle_partition_key(pairs: np.ndarray) -> np.ndarray:
    """Partition uncounted shingles by their hash, and all other pairs by document."""
    return np.where(
        pairs[1] >> _HASH_BITS == 0,
        pairs[1] >> (_HASH_BITS - 32),
        _document_partition_key(pairs),
    )


def _encode_shared_shingles(pairs: np.ndarray) -> np.ndarray:
    """Encode a bucket's shingles as tokens, dropping those that occur in only one document."""
    is_uncounted = pairs[1] >> _HASH_BITS == 0
    keys = pairs[0][is_uncounted]
    shingles = pairs[1][is_uncounted]
    _, inverse, doc_freqs = np.unique(shingles, return_inverse=True, return_counts=True)
    shared = np.flatnonzero(doc_freqs[inverse] > 1)
    return np.hstack(
        [
            pairs[:, ~is_uncounted],
            [
                keys[shared],
                _encode_tokens(shingles[shared], doc_freqs[inverse[shared]]),
            ],
        ]
    )


def _filter_candidate_sets(pairs: np.ndarray, threshold: Fraction) -> pa.RecordBatch:
    keys, values = pairs[:, np.argsort(pairs[0])]
    candidates = []
    for start, stop in pairwise(run_offsets(keys)):
        sorted_values = np.sort(values[start:stop])
        key = int(keys[start])
        size = -int(sorted_values[0])
        tokens = sorted_values[1:]
        if (slack := len(tokens) - ceil(threshold * size)) >= 0:
            overlap = choose_prefix_overlap(
                np.exp2((tokens >> _HASH_BITS) / _STEPS_PER_DOUBLING), size, threshold
            )
            digest = (
                xxhash.xxh3_128_digest(tokens)
                if len(tokens) == size
                else keys[start].tobytes()
            )
            candidates.append(
                dict(
                    key=key,
                    size=size,
                    tokens=tokens,
                    matches=overlap,
                    prefix_length=slack + overlap,
                    digest=digest,
                )
            )
    return pa.RecordBatch.from_pylist(candidates)
