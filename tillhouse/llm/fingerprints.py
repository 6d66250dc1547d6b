"""Weighted MinHash fingerprints using consistent weighted sampling (Ioffe, "Improved consistent sampling", 2010).

A text is a weighted set in which each word has weight ``1 + ln(term frequency)``. The probability
that two texts produce the same sample equals their generalised Jaccard similarity: the sum of the
minimum weights divided by the sum of the maximum weights. Words are runs of digits, letters and
non-ASCII characters. Only ASCII letters are lowercased.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, length, lit, sequence, substring

from tillhouse.llm.arrays import value_counts_by_run, mix64, run_offsets, split_bytes
from tillhouse.llm.corpus import make_batched_udf
from tillhouse.llm.words import ALPHANUMERIC, BASE, Words

_DIGITS_PER_SAMPLE = 4


def fingerprint(text: Column | str, samples: int = 128) -> Column:
    """Fingerprint the whole text as four hex digits per sample. Null texts and texts without words give all zeros."""

    def compute_hex_signatures(texts: pa.Array) -> pa.Array:
        hex_digits = (
            compute_signatures(texts, samples).astype(">u2").tobytes().hex().encode()
        )
        return split_bytes(
            hex_digits, np.arange(len(texts) + 1) * samples * _DIGITS_PER_SAMPLE
        ).cast(pa.string())

    return make_batched_udf(compute_hex_signatures, "string")(text)


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate similarity as the fraction of matching samples in two fingerprints. Return null if either is null."""
    samples = (length(left) / _DIGITS_PER_SAMPLE).cast("int")
    starts = sequence(lit(1), length(right), lit(_DIGITS_PER_SAMPLE))

    def samples_match(start: Column) -> Column:
        left_sample, right_sample = (
            substring(digits.cast("binary"), start, _DIGITS_PER_SAMPLE)
            for digits in (left, right)
        )
        return left_sample == right_sample

    return array_size(F.filter(starts, samples_match)) / samples


def compute_signatures(texts: pa.Array, samples: int) -> np.ndarray:
    """Compute each text's signature: a 16-bit hash of each sampled (word, quantized log weight) pair."""
    words = Words(texts, ALPHANUMERIC)
    text_idx, terms, term_counts = value_counts_by_run(words.hashes, words.counts)
    starts = run_offsets(text_idx)[:-1]
    # A (word, weight) pair gives the same draw in every text, so compute it once per batch.
    _, unique_idx, inverse_idx = np.unique(
        terms + term_counts.view(np.uint64) * BASE,
        return_index=True,
        return_inverse=True,
    )
    terms = terms[unique_idx]
    log_weights = np.log1p(np.log(term_counts[unique_idx])).astype(np.float32)
    hash_halves = (terms.astype(np.uint32), (terms >> 32).astype(np.uint32))
    term_idx = np.arange(len(terms))
    signatures = np.zeros((len(texts), samples), np.uint16)
    for sample_idx in range(samples):
        quantized_weights, costs = _draw_weighted_sample(
            hash_halves, log_weights, sample_idx
        )
        # Positive floats sort like their bit patterns, so one reduction finds the minimum cost and its term index.
        packed_costs = costs.view(np.int32).astype(np.int64) << 32 | term_idx
        min_idx = (
            np.minimum.reduceat(packed_costs.take(inverse_idx), starts) & 0xFFFFFFFF
        )
        salts = quantized_weights[min_idx].astype(np.uint64) * samples + sample_idx
        signatures[text_idx[starts], sample_idx] = mix64(terms[min_idx] + salts * BASE)
    return signatures


def _draw_weighted_sample(
    hash_halves: tuple[np.ndarray, np.ndarray], log_weights: np.ndarray, sample_idx: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's quantized log weight and cost.

    Uses two Gamma(2, 1) variates and one uniform variate, seeded by the term hash and sample index.
    """
    multipliers = (
        mix64(10 * sample_idx + np.arange(1, 11)).astype(np.uint32).reshape(2, 5, 1) | 1
    )
    bits = (hash_halves[0] * multipliers[0] + hash_halves[1] * multipliers[1]) >> 8 | 1
    uniform = bits.view(np.int32).astype(np.float32) / (1 << 24)
    step_size = -np.log(uniform[0] * uniform[1])
    scale = -np.log(uniform[2] * uniform[3])
    shift = uniform[4]
    quantized_weights = np.floor(log_weights / step_size + shift)
    return quantized_weights, scale * np.exp(
        step_size * (shift - quantized_weights - 1)
    )
