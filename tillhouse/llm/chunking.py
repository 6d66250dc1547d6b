"""Word-level content-defined chunking, with boundaries at the local minima of a gear rolling hash.

The 32-bit gear hash is updated with ``hash = (hash << 2) + GEAR[byte]``, so it depends only on the
last 16 bytes. A boundary is placed after each word whose hash is the minimum of a sliding window of
``WINDOW`` words. Unlike a bitmask with size limits, this bounds the chunk length independently of
earlier boundaries, so an insertion shifts only nearby boundaries. For hashing, whitespace is
normalized to a single space before each word.
"""

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import mix64, lengths_to_offsets, concat_ranges
from tillhouse.llm.words import NON_BLANK, Words, hash_sequences

WINDOW = 12
# Shorter chunks would match by chance, so they are extended to overlap their neighbours.
MIN_CHUNK_WORDS = 8
# Only a passage's first MARGIN and last WINDOW - 1 words can fall in chunks that depend on the surrounding text.
MARGIN = WINDOW + 8

GEAR_TABLE = mix64(np.arange(1, 257)).astype(np.uint32)


class Chunks:
    """Content-defined chunks for the texts in a batch that have at least ``min_words`` words.

    Chunk ``i`` belongs to text ``text[i]``, spans the batch's ``words`` from ``first[i]`` to
    ``end[i]`` (exclusive), and is identified by ``digests[i]``, which ignores whitespace.
    """

    def __init__(self, texts: pa.Array, min_words: int):
        words = self.words = Words(texts, NON_BLANK, fold_case=False)
        is_boundary = np.zeros(len(words.starts) + 1, bool)
        is_boundary[words.offsets] = True
        is_boundary[
            _window_minima(gear_hashes(words), words.windows(WINDOW)[0]) + 1
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        text_indices = np.searchsorted(words.offsets, boundaries[:-1], "right") - 1
        has_min_words = words.counts[text_indices] >= max(min_words, MIN_CHUNK_WORDS)
        self.text = text_indices[has_min_words]
        starts = boundaries[:-1][has_min_words]
        ends = boundaries[1:][has_min_words]
        self.end = np.minimum(
            np.maximum(ends, starts + MIN_CHUNK_WORDS), words.offsets[self.text + 1]
        )
        self.first = np.minimum(starts, self.end - MIN_CHUNK_WORDS)
        self.digests = hash_sequences(words.hashes, self.first, self.end)


def gear_hashes(words: Words) -> np.ndarray:
    """Compute the rolling hash after each word, resetting for each text. Four vectorized doubling steps replace a per-byte loop."""
    lengths = words.ends - words.starts + 1
    normalized_bytes = np.frombuffer(b" " + words.data, np.uint8)[
        concat_ranges(words.starts, lengths)
    ]
    offsets = lengths_to_offsets(lengths)
    normalized_bytes[offsets[:-1]] = ord(" ")
    hashes = np.zeros(len(normalized_bytes) + 1, np.uint32)
    hashes[1:] = GEAR_TABLE[normalized_bytes]
    for distance in (1, 2, 4, 8):
        hashes[distance:] += hashes[:-distance] << 2 * distance
    word_ends = offsets[1:]
    text_starts = np.repeat(offsets[words.offsets[:-1]], words.counts)
    previous_text_carry = hashes[text_starts].astype(np.int64) << np.minimum(
        2 * (word_ends - text_starts), 32
    )
    return hashes[word_ends] - previous_text_carry.astype(np.uint32)


def _window_minima(hashes: np.ndarray, window_starts: np.ndarray) -> np.ndarray:
    packed_keys = hashes.astype(np.uint64) << 32 | np.arange(
        len(hashes), dtype=np.uint64
    )
    minima = packed_keys.copy()
    for distance in range(1, WINDOW):
        np.minimum(minima[:-distance], packed_keys[distance:], out=minima[:-distance])
    return (minima[window_starts] & 0xFFFFFFFF).view(np.int64)
