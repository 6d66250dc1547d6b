"""Shared tokenizer utilities for encoding each distinct word in a batch only once."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import to_list_array, split_bytes


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path to a vocabulary file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def byte_pairs(data: bytes) -> np.ndarray:
    """Pack each byte with the preceding byte as ``256 * previous + current``."""
    return np.ndarray(len(data), ">u2", b"\0" + data + b"\0", strides=(1,)).astype(
        np.uint16
    )


def encode_by_words(
    data: bytes,
    offsets: np.ndarray,
    is_word_start: np.ndarray,
    encode: Callable[[pa.Array], pa.ListArray],
) -> pa.ListArray:
    """Return each text's token ids, applying ``encode`` to a binary array of the distinct words.

    ``is_word_start`` marks the byte boundaries that no token can span.
    """
    is_boundary = np.append(is_word_start, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = split_bytes(data, boundaries).dictionary_encode()
    token_ids = encode(words.dictionary).take(words.indices)
    return to_list_array(
        token_ids.flatten(),
        np.diff(token_ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]),
    )
