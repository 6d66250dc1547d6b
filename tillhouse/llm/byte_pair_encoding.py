"""Encode text as BPE token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os
import string
from functools import cached_property
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.arrays import flatten_bytes, to_list_array, lengths_to_offsets
from tillhouse.llm.word_encoding import byte_pairs, encode_by_words

_WORDS_PER_CALL = 100
_PLAIN_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}


class BytePairModel:
    """BPE encoder for whole texts. No special tokens are added, and any in the input are encoded as ordinary text.

    With a plain byte-level vocabulary, tokens never span word boundaries, so each distinct word in
    a batch is tokenized only once. With any other vocabulary, texts go to the tokenizer unchanged.
    """

    def __init__(self, definition: str):
        self._definition = definition
        config = json.loads(definition)
        self._by_words = (
            not config["normalizer"]
            and _PLAIN_BYTE_LEVEL.items() <= (config["pre_tokenizer"] or {}).items()
        )
        if self._by_words:
            vocabulary = config["model"]["vocab"]
            self._token_bytes = np.bincount(
                list(vocabulary.values()), list(map(len, vocabulary))
            ).astype(np.int32)
            self._endings, self._beginnings = _build_boundary_masks()

    @classmethod
    def load(cls, path: str) -> BytePairModel:
        """Load a vocabulary file. Its contents are serialized with tasks, so executors do not need access to the file."""
        return cls(Path(path).read_text("utf-8"))

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Null or empty text produces an empty list."""
        if not self._by_words:
            return pa.array(
                [
                    _encode_ids(self._tokenizer, text or "")
                    for text in texts.to_pylist()
                ],
                pa.list_(pa.int32()),
            )
        data, offsets = flatten_bytes(texts)
        return encode_by_words(
            data, offsets, self._starts_word(data), self._encode_words
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _merger(self) -> Tokenizer:
        """A tokenizer with the same vocabulary that skips regex word splitting, which takes a third of the encoding time."""
        tokenizer = Tokenizer(self._tokenizer.model)
        tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        return tokenizer

    def _starts_word(self, data: bytes) -> np.ndarray:
        end_flags = self._endings[byte_pairs(b" " + data)[:-1]]
        return (
            end_flags & np.frombuffer(data.translate(self._beginnings), np.uint8) != 0
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in batches, then map the token ids back to words using token byte lengths.

        Most words are a space followed by letters. No token spans two such words, so they can be concatenated.
        """
        words = words.cast(pa.string())
        is_plain = pc.match_substring_regex(words, r"^ \pL+$")
        plain_words = words.filter(is_plain)
        other_words = words.filter(pc.invert(is_plain))
        data, offsets = flatten_bytes(pa.concat_arrays([plain_words, other_words]))
        batch_offsets = offsets[
            [*range(0, len(plain_words), _WORDS_PER_CALL), len(plain_words)]
        ]
        id_batches = [
            _encode_ids(self._merger, data[start:end].decode())
            for start, end in pairwise(batch_offsets)
        ]
        id_batches += [
            _encode_ids(self._tokenizer, batch)
            for batch in batched(other_words.to_pylist(), _WORDS_PER_CALL)
        ]
        token_ids = np.concatenate([np.empty(0, np.int32), *id_batches])
        encoded = to_list_array(
            token_ids,
            np.diff(
                np.searchsorted(
                    lengths_to_offsets(self._token_bytes[token_ids]), offsets
                )
            ),
        )
        return encoded.take(pc.subtract(pc.rank(is_plain, "descending"), 1))


def _encode_ids(tokenizer: Tokenizer, text: str | tuple[str, ...]) -> np.ndarray:
    (encoding,) = tokenizer.encode_batch_fast(
        [text], is_pretokenized=isinstance(text, tuple), add_special_tokens=False
    )
    return np.array(encoding.ids, np.int32)


def _build_boundary_masks() -> tuple[np.ndarray, bytes]:
    """Build bitmask lookup tables for the two bytes before a position and the byte after it.

    A shared bit means the pre-tokenizer splits there: between a letter and a non-letter ASCII character (bit 1), or
    between a visible character and whitespace (bit 2). Three- and four-byte characters are not classified.
    """
    end_masks = np.zeros((256, 256), np.uint8)
    end_masks[:, ord("!") : ord("~") + 1] = 2
    end_masks[:, list(string.ascii_letters.encode())] = 3
    for letter in filter(str.isalpha, map(chr, range(0x80, 0x800))):
        end_masks[tuple(letter.encode())] = 3
    start_masks = (
        3 if chr(byte) in " \t\r\n" else byte < 0x80 and not chr(byte).isalpha()
        for byte in range(256)
    )
    return end_masks.ravel(), bytes(start_masks)
