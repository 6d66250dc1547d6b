"""Vectorized Viterbi segmentation of words into subword pieces.

Words of equal length are processed as a batch, one character at a time. At each position, the
hashes of all substrings ending there are looked up in the sorted vocabulary keys, and the matching
piece with the best path score becomes the word's backpointer.

In a unigram model the transition score is the piece's score. BPE scores are merge ranks, so their
sum is meaningless. However, the BPE result is the only segmentation in which every two adjacent
pieces, encoded in isolation, yield the same two pieces. A transition therefore scores 0 for such a
pair and negative infinity otherwise, so the best path matches the BPE output exactly.
"""

from collections.abc import Mapping
from functools import cached_property
from itertools import pairwise

import numpy as np

from tillhouse.llm.arrays import (
    find,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from tillhouse.llm.words import BASE

_WORDS_PER_BATCH = 4096
_SLOT_BITS = 20
# Subtracted from the lowest piece score to get the score of an unknown character.
_UNKNOWN_PENALTY = 10


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class UnigramLattice:
    """Finds the segmentation with the highest total score, breaking ties by the longest last piece."""

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray, unknown_id: int):
        piece_ids = np.array(list(ids.values()))
        lengths = np.array([len(piece) for piece in ids])
        self.unknown = unknown_id
        self._scores = scores.astype(np.float32)
        self._scores[unknown_id] = scores[piece_ids].min() - _UNKNOWN_PENALTY
        self._lengths = np.ones(len(scores), np.int64)
        self._lengths[piece_ids] = lengths
        self._powers = np.array(
            [pow(BASE, length, 1 << 64) for length in range(lengths.max() + 1)],
            np.uint64,
        )
        terms = (
            mix64(code_points("".join(ids)) + 1)
            * self._powers[-concat_ranges(1 - lengths, lengths)]
        )
        self._hashes = mix64(-1 - np.arange(len(scores)))
        self._hashes[piece_ids] = np.add.reduceat(
            terms, lengths_to_offsets(lengths)[:-1]
        )
        self._key_ids = piece_ids[np.argsort(self._hashes[piece_ids])]
        self._keys = self._hashes[self._key_ids]
        self._taken_slots = np.zeros(1 << _SLOT_BITS, bool)
        self._taken_slots[_hash_slots(self._keys)] = True

    def segment(self, characters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the id of the piece ending at each character of the concatenated words, or -1 if none does."""
        pieces = np.empty(len(characters), np.int32)
        char_hashes = mix64(characters + 1)
        starts = lengths_to_offsets(lengths)
        by_length = np.argsort(lengths, kind="stable")
        for group_start, group_end in pairwise(run_offsets(lengths[by_length])):
            for batch_start in range(group_start, group_end, _WORDS_PER_BATCH):
                word_indices = by_length[
                    batch_start : min(batch_start + _WORDS_PER_BATCH, group_end)
                ]
                positions = (
                    np.arange(lengths[word_indices[0]])[:, None] + starts[word_indices]
                )
                pieces[positions] = self._traced_back(
                    self._backpointers(char_hashes[positions])
                )
        return pieces

    def _backpointers(self, char_hashes: np.ndarray) -> np.ndarray:
        """Return the last piece on the best path to each position (row) of each word (column)."""
        length, num_words = char_hashes.shape
        best_scores = np.zeros((length + 1, num_words), np.float32)
        backpointers = np.full((length + 1, num_words), self.unknown)
        hashes = np.zeros((len(self._powers), num_words), np.uint64)
        word_indices = np.arange(num_words)
        for end in range(1, length + 1):
            max_length = min(end, len(self._powers) - 1)
            hashes[1 : max_length + 1] = (
                hashes[:max_length] * BASE + char_hashes[end - 1]
            )
            pieces = self._probe(hashes[max_length:0:-1].ravel()).reshape(
                max_length, num_words
            )
            pieces[-1, pieces[-1] < 0] = self.unknown
            matches = np.flatnonzero(pieces >= 0)
            predecessors = matches + (end - max_length) * num_words
            path_scores = np.full((max_length, num_words), -np.inf, np.float32)
            path_scores.ravel()[matches] = best_scores.take(predecessors) + self._gains(
                backpointers.take(predecessors), pieces.take(matches)
            )
            best_rows = path_scores.argmax(axis=0)
            best_scores[end], backpointers[end] = (
                path_scores[best_rows, word_indices],
                pieces[best_rows, word_indices],
            )
        return backpointers[1:]

    def _traced_back(self, backpointers: np.ndarray) -> np.ndarray:
        path = np.full(backpointers.shape, -1, np.int32)
        num_words = backpointers.shape[1]
        positions = np.arange(backpointers.size - num_words, backpointers.size)
        while len(positions):
            pieces = path.ravel()[positions] = backpointers.take(positions)
            positions = positions - self._lengths[pieces] * num_words
            positions = positions[positions >= 0]
        return path

    def _probe(self, hashes: np.ndarray) -> np.ndarray:
        """Return the piece id for each hash, or -1. A prefilter on the leading bits skips the search for most misses."""
        pieces = np.full(len(hashes), -1, np.int32)
        candidates = np.flatnonzero(self._taken_slots[_hash_slots(hashes)])
        key_indices = find(self._keys, hashes[candidates])
        pieces[candidates] = np.where(key_indices >= 0, self._key_ids[key_indices], -1)
        return pieces

    def _gains(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        return self._scores[pieces]


class MergeLattice(UnigramLattice):
    """Finds the BPE segmentation: the result of repeatedly merging the best-scoring adjacent pair, leftmost first."""

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray, unknown_id: int):
        super().__init__(ids, scores, unknown_id)
        # Record each piece's merge history: its first and last parts before each merge, and that merge's score.
        shape = len(scores), len(self._powers) - 1
        self._heads = np.full(shape, unknown_id, np.int32)
        self._tails = np.full(shape, unknown_id, np.int32)
        self._merge_scores = np.full(shape, -np.inf, np.float32)
        self._forms = np.ones(len(scores), bool)
        score_by_piece = {
            piece: float(scores[piece_id]) for piece, piece_id in ids.items()
        }
        for piece, piece_id in ids.items():
            parts = list(piece)
            for step in range(len(piece)):
                self._heads[piece_id, step] = ids.get(parts[0], unknown_id)
                self._tails[piece_id, step] = ids.get(parts[-1], unknown_id)
                pair_scores = [
                    score_by_piece.get(left + right, -np.inf)
                    for left, right in pairwise(parts)
                ]
                if (score := max(pair_scores, default=-np.inf)) == -np.inf:
                    break
                self._merge_scores[piece_id, step], merge_index = (
                    score,
                    pair_scores.index(score),
                )
                parts[merge_index : merge_index + 2] = [
                    parts[merge_index] + parts[merge_index + 1]
                ]
            self._forms[piece_id] = len(parts) == 1

    @cached_property
    def _recent_pairs(self) -> np.ndarray:
        """Direct-mapped cache of pair checks. Each slot holds ``2 * pair_id``, plus 1 if the pair stays unmerged."""
        return np.full(1 << _SLOT_BITS, -1)

    def _gains(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        pair_ids = prev_pieces * len(self._scores) + pieces
        slots = _hash_slots(pair_ids.view(np.uint64) * BASE)
        entries = self._recent_pairs[slots]
        if len(cache_misses := np.flatnonzero(entries >> 1 != pair_ids)):
            new_pair_ids, inverse = np.unique(
                pair_ids[cache_misses], return_inverse=True
            )
            new_entries = 2 * new_pair_ids + self._stay_apart(
                *np.divmod(new_pair_ids, len(self._scores))
            )
            entries[cache_misses] = self._recent_pairs[slots[cache_misses]] = (
                new_entries[inverse]
            )
        return np.where(entries & 1, np.float32(0), np.float32(-np.inf))

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay the merges of both pieces and check that no merge across their boundary takes priority."""
        is_valid = self._forms[right]
        pair_indices = np.flatnonzero(is_valid)
        left_step, right_step = np.zeros((2, len(pair_indices)), np.int64)
        while len(pair_indices):
            left_index = (left[pair_indices], left_step)
            right_index = (right[pair_indices], right_step)
            tail = self._tails[left_index]
            head = self._heads[right_index]
            merged_ids = self._probe(
                self._hashes[tail] * self._powers[self._lengths[head]]
                + self._hashes[head]
            )
            boundary_score = np.where(
                merged_ids >= 0, self._scores[merged_ids], -np.inf
            )
            left_score = self._merge_scores[left_index]
            right_score = self._merge_scores[right_index]
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_valid[pair_indices[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_score, right_score) > -np.inf
            )
            advance_left = left_score >= right_score
            left_step = (left_step + advance_left)[is_active]
            right_step = (right_step + ~advance_left)[is_active]
            pair_indices = pair_indices[is_active]
        return is_valid


def _hash_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _SLOT_BITS)).view(np.int64)
