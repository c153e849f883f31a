"""Cluster the lines of each cell by edit distance, processing many cells at a time.

An edit changes at most one of a line's disjoint chunks (Qin et al., 2011). Relative to the middle
of each line, k edits shift the other chunks by at most k / 2 positions. A line is therefore aligned
only with shorter lines that contain all but k of its chunks within that window. This filter has no
false negatives.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from hearthmap.llm.arrays import (
    lengths_to_offsets,
    get_parent_indices,
    ranges,
    run_bounds,
)
from hearthmap.llm.components import find_component_roots
from hearthmap.llm.edit_distance import (
    are_within_distance,
    bag_distances,
    edit_distance_upper_bound,
    hash_char_ngrams,
    are_pairs_within_distance,
)
from hearthmap.llm.words import to_code_points

# Chunk width starts at two characters and increases by one at each of these line lengths.
_WIDTH_THRESHOLDS = (40, 120, 1000)
_STRIPE_SIZE = 64
_FLAGS = 1 << np.arange(_STRIPE_SIZE, dtype=np.uint64)
_SLOTS_PER_CHAR, _MOST_SLOTS = 48, 1 << 19
_BYTE_LIMIT = 255
_PAIRS_AT_ONCE, _BAGGED_PAIRS = 1 << 16, 1 << 11

# Pairs are aligned as a batch if enough of them have similar lengths and are not too long.
_FEW_PAIRS, _LONGEST_PAIRED = 12, 2048
_PAIR_BATCH_CHARS = 1 << 19
_QUICK_CHECK_THRESHOLDS = (0, _LONGEST_PAIRED, _LONGEST_PAIRED)


def find_line_components(
    lines: Sequence[str], cells: np.ndarray, similarity: float
) -> np.ndarray:
    """Return the index of the first line in each line's connected component.

    Lines are only compared within the same run of equal values in `cells`.
    """
    bounds = run_bounds(cells)
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    cell_ids = get_parent_indices(bounds)
    roots = np.arange(len(lines))
    max_edits = allowed_edits(lengths, similarity)

    def merge_components(pairs: np.ndarray) -> None:
        roots[:] = find_component_roots(len(lines), *roots[pairs].T)[roots]

    def drop_connected(pairs: np.ndarray) -> np.ndarray:
        return pairs[roots[pairs[:, 0]] != roots[pairs[:, 1]]]

    for pairs in map(
        drop_connected,
        _batch_candidate_pairs(_candidates(lines, cell_ids, lengths, max_edits, roots)),
    ):
        checked_pairs = []
        # The cheap upper bound usually confirms a match, so other pairs in that component can
        # be skipped.
        for min_length in _QUICK_CHECK_THRESHOLDS:
            to_check = run_bounds(pairs[:, 0])[:-1]
            to_check = to_check[lengths[pairs[to_check, 0]] >= min_length]
            merge_components(_filter_by_upper_bound(lines, pairs[to_check], max_edits))
            checked_pairs.append(pairs[to_check])
            pairs = drop_connected(np.delete(pairs, to_check, axis=0))
        pairs = _filter_by_lower_bound(
            lines, drop_connected(np.concatenate([*checked_pairs, pairs])), max_edits
        )
        pairs = pairs[np.lexsort((pairs[:, 0], -lengths[pairs[:, 0]]))]
        while len(pairs := drop_connected(pairs)):
            is_match = _verify_leading_pairs(lines, pairs, lengths, max_edits)
            merge_components(pairs[: len(is_match)][is_match])
            pairs = pairs[len(is_match) :]
    return roots


def allowed_edits(lengths: np.ndarray, similarity: float) -> np.ndarray:
    """Return the maximum edit distance for a match, given the length of the longer line."""
    return ((1 - similarity) * lengths + 1e-9).astype(np.int64)


def _filter_by_upper_bound(
    lines: Sequence[str], pairs: np.ndarray, max_edits: np.ndarray
) -> np.ndarray:
    """Return the pairs that the edit distance upper bound confirms as matches."""
    pair_limits = max_edits[pairs[:, 0]]
    candidates = zip(pairs.tolist(), pair_limits.tolist())
    return pairs[
        pair_limits
        >= [
            edit_distance_upper_bound(lines[left], lines[right], limit)
            for (left, right), limit in candidates
        ]
    ]


def _filter_by_lower_bound(
    lines: Sequence[str], pairs: np.ndarray, max_edits: np.ndarray
) -> np.ndarray:
    """Return the pairs that the bag distance lower bound does not rule out.

    Unlike the chunk filter, this bound stays effective on repetitive text.
    """
    batches = np.split(pairs, range(_BAGGED_PAIRS, len(pairs), _BAGGED_PAIRS))
    return pairs[
        np.concatenate(
            [bag_distances(lines, batch) <= max_edits[batch[:, 0]] for batch in batches]
        )
    ]


def _verify_leading_pairs(
    lines: Sequence[str], pairs: np.ndarray, lengths: np.ndarray, max_edits: np.ndarray
) -> np.ndarray:
    """Return a match mask for a prefix of `pairs`, which must be sorted longest first."""
    left = pairs[0, 0]
    n_similar_length = np.count_nonzero(
        2 * lengths[pairs[:_FEW_PAIRS, 0]] > lengths[left]
    )
    if lengths[left] > _LONGEST_PAIRED or n_similar_length < _FEW_PAIRS:
        candidates = pairs[pairs[:, 0] == left, 1].tolist()
        return are_within_distance(
            lines[left], [lines[i] for i in candidates], max_edits[left]
        )
    pairs = pairs[: np.searchsorted(np.cumsum(lengths[pairs[:, 0]]), _PAIR_BATCH_CHARS)]
    pairs = pairs[3 * lengths[pairs[:, 0]] >= lengths[left]]
    left_lines, right_lines = (
        [lines[i] for i in indices] for indices in pairs.T.tolist()
    )
    return are_pairs_within_distance(left_lines, right_lines, max_edits[pairs[:, 0]])


def _batch_candidate_pairs(candidates: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Unpack candidates into bounded, sorted batches of (left, right) line indices."""
    while True:
        buffer, n_pairs = [], 0
        while (
            n_pairs < _PAIRS_AT_ONCE and (pairs := next(candidates, None)) is not None
        ):
            buffer.append(pairs)
            n_pairs += len(pairs)
        if not n_pairs:
            return
        yield np.stack(np.divmod(np.sort(np.concatenate(buffer)), 1 << 32), axis=1)


def _candidates(
    lines: Sequence[str],
    cell_ids: np.ndarray,
    lengths: np.ndarray,
    max_edits: np.ndarray,
    roots: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield candidate pairs of line indices, packed as `left << 32 | right`.

    The caller may merge components in `roots` during iteration.
    """
    order = np.argsort(cell_ids << 32 | lengths, kind="stable")
    keys = (cell_ids << 32 | lengths)[order]
    min_ranks = np.searchsorted(keys, keys - max_edits[order])
    ranks = np.arange(len(order))
    widths = 2 + np.searchsorted(_WIDTH_THRESHOLDS, lengths[order], "right")
    for width in np.unique(widths[min_ranks < ranks]).tolist():
        queries = np.flatnonzero((widths == width) & (min_ranks < ranks))
        coverage_deltas = np.bincount(min_ranks[queries], minlength=len(order))
        coverage_deltas[queries] -= 1
        targets = np.flatnonzero(np.cumsum(coverage_deltas))
        starts = np.searchsorted(targets, min_ranks[queries])
        ends = np.searchsorted(targets, queries)
        queries, targets = order[queries], order[targets]
        chunks = _Chunks(
            [lines[i] for i in queries.tolist()], max_edits[queries], width
        )
        for stripe in np.split(
            np.arange(len(targets)), range(_STRIPE_SIZE, len(targets), _STRIPE_SIZE)
        ):
            stripe_targets, last_queries = (
                targets[stripe],
                np.searchsorted(starts, stripe, "right") - 1,
            )
            query_slice = slice(
                np.searchsorted(ends, stripe[0], "right"), last_queries[-1] + 1
            )
            if not np.ptp(roots[np.append(queries[query_slice], stripe_targets)]):
                continue
            # A cell's position bins are as wide as its widest window, so a window overlaps at
            # most two bins.
            bin_widths = max_edits[queries[last_queries]] + 1
            line_bin_widths = [
                bin_widths[
                    np.searchsorted(cell_ids[stripe_targets], cell_ids[side], "right")
                    - 1
                ]
                for side in (queries[query_slice], stripe_targets)
            ]
            is_candidate = chunks.found_in(
                query_slice,
                [lines[i] for i in stripe_targets.tolist()],
                *line_bin_widths,
            )
            left, right = np.divmod(np.flatnonzero(is_candidate), _STRIPE_SIZE)
            left = left + query_slice.start
            right = right + stripe[0]
            in_range = (starts[left] <= right) & (right < ends[left])
            yield queries[left[in_range]] << 32 | targets[right[in_range]]


class _Chunks:
    """Disjoint chunks of the query lines, with the earliest position at which each can match."""

    def __init__(self, lines: Sequence[str], max_edits: np.ndarray, width: int):
        code_points, offsets = to_code_points(lines)
        lengths = np.diff(offsets) - 1
        self.width, self.counts = width, lengths // width
        self.offsets, self.needed = lengths_to_offsets(self.counts), np.int32(
            self.counts - max_edits
        )
        positions = ranges(0, self.counts) * width
        self.hashes = hash_char_ngrams(code_points, width)[
            positions + np.repeat(offsets[:-1], self.counts)
        ]
        self.earliest = np.float64(
            positions - np.repeat((lengths + max_edits) // 2, self.counts)
        )

    def found_in(
        self,
        query_slice: slice,
        targets: Sequence[str],
        query_bin_widths: np.ndarray,
        target_bin_widths: np.ndarray,
    ) -> np.ndarray:
        """Return whether enough chunks of each query line occur in each of a stripe of `targets`.

        The lookup table has one bit per hashed n-gram, position bin and target line. Hash
        collisions can only cause false positives.
        """
        code_points, offsets = to_code_points(targets)
        sizes = np.diff(offsets)
        bits = min(_SLOTS_PER_CHAR * int(sizes.max()), _MOST_SLOTS - 1).bit_length()

        # Bin b starts b bin widths after the line's midpoint. An n-gram in it uses slot hash + b.
        midpoints = (sizes - 1) // 2
        first_bins = -midpoints // target_bin_widths
        n_bins = (sizes - 1 - midpoints) // target_bin_widths - first_bins + 1
        line_indices = np.repeat(np.arange(len(targets)), n_bins)
        bins = ranges(first_bins, n_bins)
        bin_starts = offsets[line_indices] + np.maximum(
            midpoints[line_indices] + bins * target_bin_widths[line_indices], 0
        )
        target_slots = np.repeat(bins, np.diff(bin_starts, append=len(code_points)))
        target_slots += hash_char_ngrams(code_points, self.width) >> 32 - bits
        target_slots &= (1 << bits) - 1
        table = np.zeros(1 << bits, np.uint64)
        for flag, (start, end) in zip(_FLAGS, pairwise(offsets.tolist())):
            table[target_slots[start:end]] |= flag

        counts = self.counts[query_slice]
        chunks = slice(self.offsets[query_slice.start], self.offsets[query_slice.stop])
        query_slots = np.floor(
            self.earliest[chunks] / np.repeat(query_bin_widths, counts)
        ).astype(np.int64)
        query_slots += self.hashes[chunks] >> 32 - bits
        hits = table.take(query_slots, mode="wrap") | table.take(
            query_slots + 1, mode="wrap"
        )
        flags = np.unpackbits(hits.view(np.uint8), bitorder="little").view(np.uint64)
        return (
            _sum_byte_flags(flags.reshape(-1, _STRIPE_SIZE // 8), counts)
            >= self.needed[query_slice, None]
        )


def _sum_byte_flags(flags: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum byte flags over consecutive runs of `counts` rows, eight flags per 64-bit addition."""
    n_segments = -(-counts // _BYTE_LIMIT)
    segment_starts = (
        np.repeat(lengths_to_offsets(counts)[:-1], n_segments)
        + ranges(0, n_segments) * _BYTE_LIMIT
    )
    sums = np.add.reduceat(flags, segment_starts).view(np.uint8)
    if (n_segments == 1).all():
        return sums
    prefix_sums = np.zeros((len(sums) + 1, _STRIPE_SIZE), np.int32)
    np.cumsum(sums, axis=0, dtype=np.int32, out=prefix_sums[1:])
    return np.diff(prefix_sums[lengths_to_offsets(n_segments)], axis=0)
