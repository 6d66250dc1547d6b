"""Encode and decode text with a unigram or BPE SentencePiece model.

The sentencepiece package only reads the vocabulary and normalizes the text. Segmentation uses
the batched Viterbi search in :mod:`tillhouse.llm.piece_lattice`, which produces the same ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from io import BytesIO
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.arrays import (
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    split_bytes,
    to_struct_array,
)
from tillhouse.llm.corpus import make_batched_udf
from tillhouse.llm.piece_lattice import MergeLattice, UnigramLattice, code_points
from tillhouse.llm.word_encoding import byte_pairs, encode_by_words

_SPACE_MARK = "▁"
_MAX_BATCH_BYTES = 2 << 20

# Field numbers and enum values of the model file's protocol buffer.
_PIECES_FIELD = 1
_TRAINER_FIELD = 2
_TYPE_FIELD = 3
_LATTICE_BY_MODEL_TYPE = {1: UnigramLattice, 2: MergeLattice}
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6


class SentencePieceModel:
    """A SentencePiece model exposed as column functions, which need no shuffle and read only their input column."""

    def __init__(self, model_proto: bytes):
        processor = self._processor = SentencePieceProcessor(model_proto=model_proto)
        model_type = _parse_field_types(model_proto, _TRAINER_FIELD)[0]
        piece_types = _parse_field_types(model_proto, _PIECES_FIELD)
        if model_type not in _LATTICE_BY_MODEL_TYPE or set(piece_types) - {
            _NORMAL,
            _UNKNOWN,
            _CONTROL,
            _BYTE,
        }:
            raise ValueError(
                "Only unigram and BPE models without user-defined or unused pieces are supported."
            )
        pieces = [
            processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            for piece_id in range(len(piece_types))
        ]
        scores = np.array(
            [processor.get_score(piece_id) for piece_id in range(len(piece_types))]
        )
        vocab = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece_types[piece_id] == _NORMAL
        }
        self._lattice = _LATTICE_BY_MODEL_TYPE[model_type](
            vocab, scores, processor.unk_id()
        )
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self._adds_space = processor.normalize("a").startswith(_SPACE_MARK)
        self._surfaces = pa.array(
            [
                _decode_piece(piece, piece_type)
                for piece, piece_type in zip(pieces, piece_types)
            ],
            pa.binary(),
        )
        # A word boundary falls between any two characters that are never adjacent within a piece.
        self._starts_word = np.arange(1 << 16) & 0xC0 != 0x80
        self._starts_word[
            byte_pairs(b"\xff".join([b"", *(piece.encode() for piece in vocab)]))
        ] = False

    @classmethod
    def load(cls, path: str) -> SentencePieceModel:
        """Load a model file. The model is serialized with each task, so executors need no access to the file."""
        return cls(Path(path).read_bytes())

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids, without BOS or EOS. Null or empty text yields an empty array."""
        return make_batched_udf(self.encode_batch, "array<int>", _MAX_BATCH_BYTES)(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to normalized text, in which a literal U+2581 becomes a space.

        A null array decodes to an empty string. Control ids are skipped, null and unknown ids become " ⁇ ",
        and invalid UTF-8 bytes become U+FFFD.
        """
        return make_batched_udf(self.decode_batch, "string")(ids)

    def encode_and_check(self, text: Column | str) -> Column:
        """Return a struct of the ``ids`` and ``round_trip``, which is true if decoding restores the exact text."""

        def encode_and_check_batch(texts: pa.Array) -> pa.Array:
            ids = self.encode_batch(texts)
            return to_struct_array(
                ids=ids,
                round_trip=pc.equal(self.decode_batch(ids), texts.fill_null("")),
            )

        return make_batched_udf(
            encode_and_check_batch,
            "ids array<int>, round_trip boolean",
            _MAX_BATCH_BYTES,
        )(text)

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        normalized = [
            self._processor.normalize(text or "").replace(_SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        data, offsets = flatten_bytes(pa.array(normalized, pa.string()))
        ids = encode_by_words(
            data, offsets, self._starts_word[byte_pairs(data)], self._encode_words
        )
        has_byte_fallback = self._byte_ids[0] != self._lattice.unknown
        return ids if has_byte_fallback else _collapse_runs(ids, self._lattice.unknown)

    def decode_batch(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self._surfaces))
        data, offsets = flatten_bytes(
            self._surfaces.take(np.where(in_vocab, flat_ids, self._lattice.unknown))
        )
        texts = split_bytes(
            data, offsets[lengths_to_offsets(ids.value_lengths().fill_null(0))]
        ).to_pylist()
        dummy_prefix = b" " if self._adds_space else b""
        return pa.array(
            [
                text.removeprefix(dummy_prefix).decode(errors="replace")
                for text in texts
            ],
            pa.string(),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Segment the words into pieces, using byte fallback for unknown characters."""
        data = flatten_bytes(words)[0]
        lengths = pc.utf8_length(words.cast(pa.string())).to_numpy()
        characters = code_points(data.decode())
        pieces = self._lattice.segment(characters, lengths)
        widths = np.searchsorted([0, 0x80, 0x800, 0x10000], characters, "right")
        is_unknown = pieces == self._lattice.unknown
        counts = np.where(is_unknown, widths, pieces >= 0)
        ids = np.repeat(pieces, counts)
        ids[ids == self._lattice.unknown] = self._byte_ids[
            np.frombuffer(data, np.uint8)[np.repeat(is_unknown, widths)]
        ]
        return to_list_array(
            ids, np.diff(lengths_to_offsets(counts)[lengths_to_offsets(lengths)])
        )


def _decode_piece(piece: str, piece_type: int) -> bytes:
    if piece_type == _BYTE:
        return bytes.fromhex(piece[3:5])
    return {_NORMAL: piece, _UNKNOWN: " ⁇ ", _CONTROL: ""}[piece_type].encode()


def _collapse_runs(ids: pa.ListArray, value: int) -> pa.ListArray:
    """Collapse consecutive occurrences of ``value`` within each list into one."""
    flat_ids = ids.flatten().to_numpy()
    offsets = ids.offsets.to_numpy()
    keep_mask = np.ones(len(flat_ids) + 1, bool)
    keep_mask[1:-1] = (flat_ids[1:] != value) | (flat_ids[:-1] != value)
    keep_mask[offsets] = True
    return to_list_array(
        flat_ids[keep_mask[:-1]], np.diff(lengths_to_offsets(keep_mask)[offsets])
    )


def _parse_field_types(model_proto: bytes, field_number: int) -> list[int]:
    """Parse the type of each submessage with this field number, which the sentencepiece package does not expose."""
    return [
        dict(_fields(message)).get(_TYPE_FIELD, 1)
        for number, message in _fields(model_proto)
        if number == field_number
    ]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = BytesIO(message)

    def read_varint() -> int:
        byte = stream.read(1)[0]
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        yield field_number, (
            read_varint()
            if wire_type == 0
            else stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
        )
