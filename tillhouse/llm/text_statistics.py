"""Language-agnostic surface statistics for distinguishing prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import value_counts_by_run, run_indices, to_struct_array
from tillhouse.llm.words import NON_BLANK, Words

_BYTE_CLASSES = {
    "upper_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "stop_share": ".,;:",
    "exclamation_share": "!?",
    "symbol_share": "#$%&*+/<=>@[\\]^_`{|}~",
    "line_break_share": "\n",
}
_CLASS_BY_BYTE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES.values(), 1)
            if chr(byte) in members
        ),
        0,
    )
    for byte in range(256)
)
_NON_NEWLINE = bytes(byte != ord("\n") for byte in range(256))

STATISTICS = (
    *_BYTE_CLASSES,
    "words",
    "mean_word_bytes",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
)


def text_statistics(texts: pa.Array) -> pa.StructArray:
    """Compute the :data:`STATISTICS` over each full text, as doubles. All are 0 for null or empty text."""
    words = Words(texts, NON_BLANK, fold_case=False)
    lines = Words(texts, _NON_NEWLINE)
    num_texts = len(texts)

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    def duplicate_ratio(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return safe_divide(
            counts
            - np.bincount(value_counts_by_run(hashes, counts)[0], minlength=num_texts),
            counts,
        )

    text_bytes = np.diff(words.text_offsets)
    num_classes = len(_BYTE_CLASSES) + 1
    bin_indices = np.repeat(
        np.arange(num_texts) * num_classes, text_bytes
    ) + np.frombuffer(words.data.translate(_CLASS_BY_BYTE), "u1")
    class_counts = np.bincount(bin_indices, minlength=num_texts * num_classes).reshape(
        num_texts, num_classes
    )
    word_to_text = run_indices(words.counts)
    word_bytes = words.ends - words.starts
    term_to_text, _, term_counts = value_counts_by_run(words.hashes, words.counts)
    max_term_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_term_counts, term_to_text, term_counts)
    return to_struct_array(
        **{
            name: safe_divide(class_counts[:, class_id], text_bytes)
            for class_id, name in enumerate(_BYTE_CLASSES, 1)
        },
        words=words.counts.astype(float),
        mean_word_bytes=safe_divide(
            np.bincount(word_to_text, word_bytes, num_texts), words.counts
        ),
        short_word_share=safe_divide(
            np.bincount(word_to_text, word_bytes <= 3, num_texts), words.counts
        ),
        distinct_word_share=safe_divide(
            np.bincount(term_to_text, minlength=num_texts), words.counts
        ),
        top_word_share=safe_divide(max_term_counts, words.counts),
        repeated_trigram_share=duplicate_ratio(*words.shingles(3)),
        repeated_line_share=duplicate_ratio(lines.hashes, lines.counts),
    )
