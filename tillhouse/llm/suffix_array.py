"""Find repeated substrings in a token stream using a suffix array."""

import numpy as np

from tillhouse.llm.arrays import run_offsets


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes by their first ``depth`` tokens using prefix doubling (Manber and Myers, 1993).

    Returns the suffix start positions in sorted order, and the offsets of the intervals whose suffixes
    share a prefix of length ``depth``.
    """
    suffixes = np.argsort(tokens)
    intervals = run_offsets(tokens[suffixes])
    prefix_length = 1
    while prefix_length < depth and len(intervals) <= len(tokens):
        step = min(prefix_length, depth - prefix_length)
        ranks = np.zeros(len(tokens) + step, np.int64)
        ranks[suffixes] = np.repeat(np.arange(1, len(intervals)), np.diff(intervals))
        keys = ranks[suffixes] * len(intervals) + ranks[suffixes + step]
        order = np.argsort(keys)
        suffixes = suffixes[order]
        intervals = run_offsets(keys[order])
        prefix_length = prefix_length + step
    return suffixes, intervals


def find_shared_substrings(
    tokens: np.ndarray, page_ids: np.ndarray, length: int, min_pages: int = 2
) -> tuple[np.ndarray, np.ndarray]:
    """Return one start position and the page count for each substring of ``length`` on at least ``min_pages`` pages.

    ``page_ids`` gives each token's page. Every page must end with a unique sentinel token, which is
    never included in a substring.
    """
    suffixes, intervals = build_suffix_array(tokens, length)
    sizes = np.diff(intervals)
    num_pages = page_ids.max(initial=0) + 1
    is_frequent = sizes >= min_pages
    suffix_pages = page_ids[suffixes[np.repeat(is_frequent, sizes)]]
    pair_keys = np.sort(
        np.repeat(np.flatnonzero(is_frequent), sizes[is_frequent]) * num_pages
        + suffix_pages
    )
    interval_ids, page_counts = np.unique(
        pair_keys[run_offsets(pair_keys)[:-1]] // num_pages, return_counts=True
    )
    starts = suffixes[intervals[interval_ids]]
    keep_mask = (page_counts >= min_pages) & (
        starts + length < np.searchsorted(page_ids, page_ids[starts], "right")
    )
    return starts[keep_mask], page_counts[keep_mask]
