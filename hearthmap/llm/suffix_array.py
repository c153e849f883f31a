"""Suffix array construction for token streams by prefix doubling (Manber and Myers, 1993)."""

import numpy as np

from hearthmap.llm.arrays import get_parent_indices, run_bounds


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of `tokens` by their first `depth` tokens.

    Returns the suffix start positions in sorted order, and the offsets of the intervals in that
    array whose suffixes share a `depth`-token prefix. A shorter suffix gets its own interval.
    """
    keys, sorted_depth = tokens, 1
    while True:
        order = np.argsort(keys)
        intervals = run_bounds(keys[order])
        if sorted_depth >= depth or len(intervals) > len(tokens):
            return order, intervals
        ranks = np.empty(len(tokens), np.int64)
        ranks[order] = get_parent_indices(intervals) + 1
        step = min(sorted_depth, depth - sorted_depth)
        keys = ranks * len(intervals)
        keys[:-step] += ranks[step:]
        sorted_depth += step
