"""Compression-based language identification: select the language whose dictionary compresses a text best.

Each language has a zstandard raw-content dictionary of its words with the highest document
frequency. The most frequent come last, where back-references are cheapest. A text's words are
deduplicated before compression, since internal repetition compresses equally with any dictionary.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, desc

from tillhouse.llm.arrays import to_struct_array
from tillhouse.llm.corpus import make_batched_udf
from tillhouse.operators.frames import (
    literal_frame,
    with_sql_columns,
    aliased_exprs,
    project,
)

UNDETERMINED = "und"

_MAX_LANGUAGES = 1000
# Non-letter ASCII characters are treated as spaces in both dictionaries and texts.
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 0x7F or bytes([byte]).isalpha() else ord(" ") for byte in range(256)
)
_SEPARATORS = r"r'[\x00-\x60\x7B-\x7F]+'"
# The margin at which the score is 1 - 1/e.
_CONFIDENT_MARGIN = 0.1
# With two spaces on each side, even a two-letter word reaches the minimum match length.
_WORD_DELIMITER = "  "
# zstandard skips match search in the final bytes, and stores input uncompressed unless it shrinks.
_TAIL_PADDING = bytes(32)


def fit_dictionaries(
    documents: DataFrame, max_examples: int = 1000, size: int = 1 << 17
) -> dict[str, bytes]:
    """Train a dictionary of at most ``size`` bytes per ``lang``, each from at most ``max_examples`` distinct texts.

    The texts with the lowest hashes are sampled, and the result is ordered by descending language
    frequency. Rows with a null language or no letters are ignored.
    """
    labelled = documents.select("lang", "text").filter(
        r"lang IS NOT NULL AND text RLIKE r'\p{L}'"
    )
    languages, examples = _sample_examples(
        with_sql_columns(labelled, draw="xxhash64(text)"), max_examples
    )
    words = project(
        examples,
        "lang",
        word=f"explode(array_distinct(split(lower(text), {_SEPARATORS})))",
    )
    doc_frequencies = (
        words.filter(f"octet_length(word) BETWEEN 1 AND {size // 8}")
        .groupBy("lang", "word")
        .count()
    )
    frequency_window = "OVER (PARTITION BY lang ORDER BY count DESC, word)"
    cumulative_sizes = with_sql_columns(
        doc_frequencies,
        bytes=f"sum(octet_length(word || '{_WORD_DELIMITER}')) {frequency_window}",
    )
    content_expr = f"array_join(sort_array(collect_list(struct(bytes, word)), false).word, '{_WORD_DELIMITER}') || '{_WORD_DELIMITER}'"
    contents = dict(
        cumulative_sizes.filter(f"bytes <= {size}")
        .groupBy("lang")
        .agg(*aliased_exprs(content=content_expr))
        .collect()
    )
    return {
        language: contents[language].encode()
        for language in languages
        if language in contents
    }


def identify_language(
    text: Column | str, dictionaries: Mapping[str, bytes], min_margin: float = 0.05
) -> Column:
    """Return a struct of the ``closest`` language, its ``margin``, a 0-1 ``score`` and the predicted ``language``.

    The margin is the fraction of bytes the best dictionary saves over the next best option, which
    may be no dictionary. Below ``min_margin``, as with mixed or unknown languages, ``language`` is
    ``und``. Ties are broken by the order of ``dictionaries``. If the text is null or has no letters,
    or there are no dictionaries, both language fields are ``und`` and the score is 0.
    """
    return_type = "closest string, margin double, score double, language string"
    return make_batched_udf(
        lambda texts: _identify_batch(texts, dictionaries, min_margin),
        return_type,
        8 << 20,
    )(text)


def _sample_examples(
    labelled: DataFrame, max_examples: int
) -> tuple[list[str], DataFrame]:
    """Return the languages by descending frequency, and each one's distinct texts with the lowest hashes (``draw``)."""
    text_hashes = labelled.select("lang", "draw").distinct()
    language_counts = (
        text_hashes.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(_MAX_LANGUAGES + 1)
    )
    if len(language_counts) > _MAX_LANGUAGES:
        raise ValueError(
            f"More than {_MAX_LANGUAGES} different values cannot all be languages."
        )
    counts_df = literal_frame(
        labelled.sparkSession, language_counts, {"lang": "string", "texts": "bigint"}
    )
    # Pre-filter to about twice the sample size before ranking, so no task has to sort an entire language.
    sample_condition = f"draw / pow(2, 64) + 0.5 <= (2 * {max_examples} + 50) / texts"
    candidates = text_hashes.join(broadcast(counts_df), "lang").filter(sample_condition)
    sampled = with_sql_columns(
        candidates, rank="row_number() OVER (PARTITION BY lang ORDER BY draw)"
    ).filter(f"rank <= {max_examples}")
    return [name for name, _ in language_counts], labelled.join(
        broadcast(sampled), ["lang", "draw"], "left_semi"
    ).distinct()


def _build_word_list(text: bytes) -> bytes:
    return _WORD_DELIMITER.encode().join(
        [
            b"",
            *dict.fromkeys(text.translate(_LETTERS_ONLY_TABLE).split()),
            _TAIL_PADDING,
        ]
    )


def _identify_batch(
    texts: pa.Array, dictionaries: Mapping[str, bytes], min_margin: float
) -> pa.Array:
    labels = np.array([*dictionaries, UNDETERMINED])
    closest = np.full(len(texts), -1)
    margins = np.zeros(len(texts))
    if dictionaries:
        valid_idx = np.flatnonzero(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        lowercased = pc.utf8_lower(texts.take(valid_idx)).cast(pa.binary()).to_pylist()
        word_lists = list(map(_build_word_list, lowercased))
        sizes = np.array(
            [
                _compressed_sizes(word_lists, content)
                for content in (*dictionaries.values(), b"")
            ]
        )
        closest[valid_idx] = best_idx = sizes[:-1].argmin(axis=0)
        next_best_sizes = np.where(
            np.arange(len(labels))[:, None] == best_idx, np.inf, sizes
        ).min(axis=0)
        margins[valid_idx] = np.maximum(1 - sizes[:-1].min(axis=0) / next_best_sizes, 0)
    predicted = np.where(margins >= min_margin, closest, -1)
    scores = 1 - np.exp(-margins / _CONFIDENT_MARGIN)
    return to_struct_array(
        closest=labels[closest],
        margin=margins,
        score=scores,
        language=labels[predicted],
    )


def _compressed_sizes(texts: list[bytes], dictionary_content: bytes) -> list[int]:
    # These settings disable entropy coding of literals, so only matches affect the compressed size.
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=6,
        hash_log=18,
        window_log=23,
    )
    dictionary = zstandard.ZstdCompressionDict(
        dictionary_content + _TAIL_PADDING, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    )
    return [len(compressor.compress(text)) for text in texts]
