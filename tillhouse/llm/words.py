"""Vectorized word splitting and hashing for batches of texts."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    split_bytes,
)

# Lookup tables marking which bytes are part of a word. Both include all non-ASCII bytes.
NON_BLANK = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or bytes([byte]).isalnum() for byte in range(256))

BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(BASE, -1, 1 << 64)
_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class Words:
    """Word boundaries for a batch of texts, with words indexed across the whole batch.

    ``starts`` and ``ends`` hold each word's byte offsets in ``data``. Text ``i`` has ``counts[i]`` words
    starting at word index ``offsets[i]``. If ``fold_case`` is set, ASCII letters are lowercased.
    """

    def __init__(self, texts: pa.Array, word_byte_table: bytes, fold_case: bool = True):
        data, self.text_offsets = flatten_bytes(texts)
        self.data = data.lower() if fold_case else data
        is_word_byte = np.frombuffer(data.translate(word_byte_table), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, computed in 8-byte chunks."""
        chunks = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )

        def hash_chunks(starts, lengths, salts):
            return mix64(
                (chunks[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)])
                + salts.view(np.uint64) * BASE
            )

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths, -lengths)
        long_word_indices = np.flatnonzero(lengths > 8)
        tail_chunk_counts = (lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, tail_chunk_counts)
        chunk_offsets = 8 * concat_ranges(1, tail_chunk_counts)
        tail_hashes = hash_chunks(
            self.starts[word_indices] + chunk_offsets,
            lengths[word_indices] - chunk_offsets,
            chunk_offsets,
        )
        hashes[long_word_indices] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(tail_chunk_counts)[:-1]
        )
        return hashes

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each sliding window of ``size`` words within a text, and the count per text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), counts

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each ``size``-word shingle and the shingle count per text.

        A text with at least one word but fewer than ``size`` produces a single shingle.
        """
        sizes = np.minimum(self.counts, size)
        counts = np.where(sizes > 0, self.counts - sizes + 1, 0)
        start_indices = concat_ranges(self.offsets[:-1], counts)
        return (
            hash_sequences(
                self.hashes, start_indices, start_indices + np.repeat(sizes, counts)
            ),
            counts,
        )

    def excerpts(self, start_indices: np.ndarray, end_indices: np.ndarray) -> pa.Array:
        """Return the text of each word span from ``start_indices`` (inclusive) to ``end_indices`` (exclusive)."""
        lengths = self.ends[end_indices - 1] - self.starts[start_indices]
        data = np.frombuffer(self.data, np.uint8)[
            concat_ranges(self.starts[start_indices], lengths)
        ]
        return split_bytes(data, lengths_to_offsets(lengths)).cast(pa.string())


def hash_sequences(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a signed 64-bit, position-independent polynomial rolling hash of each slice ``starts[i]:ends[i]``."""
    powers, inverse_powers = (
        np.cumprod(np.full(len(hashes), base, np.uint64))
        for base in (BASE, _INVERSE_BASE)
    )
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    ).view(np.int64)
