"""Static range asymmetric numeral systems (Duda, 2013), with interleaved coders (Giesen, 2014).

The ids of a block are assigned round-robin to up to 1,024 64-bit coders, which run in lockstep and
share one stream of 32-bit words. A checkpoint stores their states at the start of a segment, so
each segment can be decoded and verified independently. All numbers are little-endian:

    header        "rANS", CRC-32 of the frequency table, id count (64 bits), coder count, steps per segment
    checkpoints   per segment: word offset (64 bits), CRC-32 of its ids, state of each coder
    words
    CRC-32 of all the above
"""

from __future__ import annotations

import struct
from functools import cached_property
from math import ceil
from zlib import crc32

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets, run_indices

PRECISION = 20

_MAGIC = b"rANS"
_HEADER = "<4sIQII"
_HEADER_BYTES = struct.calcsize(_HEADER)
_STATE_LOWER_BOUND = 1 << 32
_MAX_CODERS = 1024
_STEPS_PER_SEGMENT = 256


class FrequencyTable:
    """Id frequencies quantized to ``2 ** PRECISION`` slots. Encoding and decoding must use the same table."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype("<u8")
        self._first_slots = lengths_to_offsets(frequencies).astype(np.uint64)
        self._checksum = crc32(self.frequencies)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Reserve one slot for each observed id and allocate the rest in proportion to the counts."""
        free_slots = (1 << PRECISION) - np.count_nonzero(counts)
        if free_slots < 0:
            raise ValueError(f"A table holds at most {1 << PRECISION} different ids.")
        scaled_counts = np.diff(
            np.rint(
                lengths_to_offsets(counts) / max(counts.sum(), 1) * free_slots
            ).astype(np.int64)
        )
        return cls(scaled_counts + (counts > 0))

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode a non-empty array of ids as one block."""
        ids = ids.astype("<u4")
        if ids.max() >= len(self.frequencies) or not self.frequencies[ids].all():
            raise ValueError("An id is missing from the frequency table.")
        num_coders = min(_MAX_CODERS, ceil(len(ids) / _STEPS_PER_SEGMENT))
        interleaved = np.pad(ids, (0, -len(ids) % num_coders), "edge").reshape(
            -1, num_coders
        )
        frequencies = self.frequencies[interleaved]
        first_slots = self._first_slots[interleaved]
        checkpoints = np.zeros(
            ceil(len(interleaved) / _STEPS_PER_SEGMENT), _checkpoint_dtype(num_coders)
        )
        states = np.full(num_coders, _STATE_LOWER_BOUND, np.uint64)
        words = []
        for step in reversed(range(len(interleaved))):
            overflow = np.flatnonzero(states >> (64 - PRECISION) >= frequencies[step])
            words.append(states[overflow])
            states[overflow] = words[-1] >> 32
            quotients, remainders = np.divmod(states, frequencies[step])
            states = (quotients << PRECISION) + remainders + first_slots[step]
            if step % _STEPS_PER_SEGMENT == 0:
                segment = ids[
                    step * num_coders : (step + _STEPS_PER_SEGMENT) * num_coders
                ]
                checkpoints[step // _STEPS_PER_SEGMENT] = 0, crc32(segment), states
        words.reverse()
        checkpoints["first_word"] = lengths_to_offsets([len(part) for part in words])[
            :-1:_STEPS_PER_SEGMENT
        ]
        header = struct.pack(
            _HEADER, _MAGIC, self._checksum, len(ids), num_coders, _STEPS_PER_SEGMENT
        )
        body = b"".join(
            [
                header,
                checkpoints.tobytes(),
                np.concatenate(words).astype("<u4").tobytes(),
            ]
        )
        return body + struct.pack("<I", crc32(body))

    def decode(
        self, block: bytes, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Return the ids in ``[start, end)``, by default the whole block, decoding only the segments needed."""
        if (
            not block.startswith(_MAGIC)
            or struct.pack("<I", crc32(block[:-4])) != block[-4:]
        ):
            raise ValueError("The block is damaged.")
        _, table_checksum, num_ids, num_coders, steps = struct.unpack_from(
            _HEADER, block
        )
        if table_checksum != self._checksum:
            raise ValueError("The block was written with another frequency table.")
        segment_size, end = num_coders * steps, num_ids if end is None else end
        checkpoints = np.frombuffer(
            block,
            _checkpoint_dtype(num_coders),
            ceil(num_ids / segment_size),
            _HEADER_BYTES,
        )
        words = np.frombuffer(block, "<u4", offset=_HEADER_BYTES + checkpoints.nbytes)
        segments = [
            self._decode_segment(
                checkpoints[index],
                words,
                min(segment_size, num_ids - index * segment_size),
            )
            for index in range(start // segment_size, ceil(end / segment_size))
        ]
        return np.concatenate(segments)[start % segment_size :][: end - start]

    @cached_property
    def _id_of_slot(self) -> np.ndarray:
        return run_indices(self.frequencies.view(np.int64)).astype(
            np.min_scalar_type(len(self.frequencies))
        )

    def _decode_segment(
        self, checkpoint: np.void, words: np.ndarray, num_ids: int
    ) -> np.ndarray:
        states = checkpoint["states"].copy()
        position = int(checkpoint["first_word"])
        interleaved = np.empty((ceil(num_ids / len(states)), len(states)), "<u4")
        for step in range(len(interleaved)):
            slots = states & ((1 << PRECISION) - 1)
            interleaved[step] = ids = self._id_of_slot[slots.view(np.int64)].astype(
                np.intp
            )
            states = (
                self.frequencies[ids] * (states >> PRECISION)
                + slots
                - self._first_slots[ids]
            )
            underflow = np.flatnonzero(states < _STATE_LOWER_BOUND)
            states[underflow] = (
                states[underflow] << 32 | words[position : position + len(underflow)]
            )
            position += len(underflow)
        if crc32(ids := interleaved.ravel()[:num_ids]) != checkpoint["checksum"]:
            raise ValueError("The decoded ids do not match their checksum.")
        return ids


def _checkpoint_dtype(num_coders: int) -> np.dtype:
    return np.dtype(
        [("first_word", "<u8"), ("checksum", "<u4"), ("states", "<u8", (num_coders,))]
    )
