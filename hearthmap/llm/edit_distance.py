"""Bit-parallel Levenshtein distance (Myers, 1999), with fast lower and upper bounds."""

import math
from bisect import bisect_left
from collections.abc import Hashable, Mapping, Sequence
from itertools import compress, pairwise
from os.path import commonprefix

import numpy as np

from hearthmap.llm.arrays import lengths_to_offsets, get_parent_indices, ranges
from hearthmap.llm.words import to_code_points

_MAX_TABLE_CELLS = 4 << 20
_N_ZONES = 32
_BAG_BITS, _BAG_WIDTH = 9, 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Up to this many characters, NumPy setup costs more than computing the distance directly.
_SMALL_CHAR_COUNT = 256


def edit_distance(left: Sequence[Hashable], right: Sequence[Hashable]) -> int:
    """Return the Levenshtein distance between two sequences."""
    match_masks: dict[Hashable, int] = {}
    for position, item in enumerate(left):
        match_masks[item] = match_masks.get(item, 0) | 1 << position
    pos_deltas, neg_deltas = _compute_last_column_deltas(
        right, match_masks, (1 << len(left)) - 1
    )
    return len(right) + pos_deltas.bit_count() - neg_deltas.bit_count()


def edit_distances(line: str, others: Sequence[str]) -> np.ndarray:
    """Return the distance from `line` to each of `others`, packing them into one bit vector."""
    start = len(commonprefix([line, *others]))
    reversed_tails = [text[start:][::-1] for text in (line, *others)]
    start = len(commonprefix(reversed_tails))
    line, (code_points, offsets) = reversed_tails[0][start:], to_code_points(
        [text[start:] for text in reversed_tails[1:]]
    )

    def pack_bits(bits: np.ndarray) -> int:
        return int.from_bytes(np.packbits(bits, bitorder="little"), "little")

    def count_bits_per_line(mask: int) -> np.ndarray:
        packed = np.frombuffer(
            mask.to_bytes(len(code_points) // 8 + 1, "little"), np.uint8
        )
        return np.add.reduceat(
            np.unpackbits(packed, bitorder="little"), offsets[:-1], dtype=int
        )

    match_masks = {char: pack_bits(code_points == ord(char)) for char in set(line)}
    pos_deltas, neg_deltas = _compute_last_column_deltas(
        line, match_masks, pack_bits(code_points != ord("\n"))
    )
    return len(line) + count_bits_per_line(pos_deltas) - count_bits_per_line(neg_deltas)


def are_pairs_within_distance(
    lefts: Sequence[str], rights: Sequence[str], limits: np.ndarray
) -> np.ndarray:
    """Check whether each pair of lines is within its edit distance limit, vectorized over pairs.

    Each 64-character block of a left line gets a lane, which scans the right line one step behind
    the previous lane, and only within the diagonal band that the limit allows (Ukkonen, 1985).
    """
    lefts, rights = zip(*map(_strip_common_affixes, lefts, rights))
    code_points, offsets = to_code_points([*lefts, *rights])
    codes = np.cumsum(np.bincount(code_points) > 0, dtype=np.int32)[code_points]
    heights, widths = np.diff(offsets).reshape(2, -1)
    n_codes = int(codes.max()) + 1
    lane_offsets = lengths_to_offsets(-(-heights // 64))
    if lane_offsets[-1] * n_codes > _MAX_TABLE_CELLS // 2 and (mid := len(lefts) // 2):
        halves = slice(mid), slice(mid, None)
        return np.concatenate(
            [
                are_pairs_within_distance(lefts[half], rights[half], limits[half])
                for half in halves
            ]
        )
    pair_idx = get_parent_indices(lane_offsets)
    block_idx = ranges(0, np.diff(lane_offsets))
    bits = ranges(64 * lane_offsets[:-1], heights)
    match_masks = np.zeros((len(pair_idx), n_codes), np.int64)
    np.add.at(
        match_masks.ravel(),
        (bits >> 6) * n_codes + codes[: len(bits)],
        1 << (bits & 63),
    )

    upper_band = ((limits + widths - heights) // 2)[pair_idx]
    last_cols = np.clip(64 * block_idx + 64 + upper_band, 0, widths[pair_idx] - 1)
    first_cols = np.clip(64 * block_idx + upper_band - limits[pair_idx], 0, last_cols)
    starts = offsets[len(lefts) + pair_idx] - block_idx
    is_last = 64 * block_idx + 64 >= heights[pair_idx]
    deltas = _compute_lane_deltas(
        codes,
        match_masks,
        starts,
        is_last,
        first_cols + block_idx,
        last_cols + block_idx,
    )
    n_rows = np.minimum(heights[pair_idx] - 64 * block_idx, 64).astype(np.uint64)
    n_pos, n_neg = np.bitwise_count(deltas << 64 - n_rows).astype(np.int64)
    return widths + np.add.reduceat(n_pos - n_neg, lane_offsets[:-1]) <= limits


def _strip_common_affixes(left: str, right: str) -> tuple[str, str]:
    min_len = min(len(left), len(right))
    prefix_len = bisect_left(
        range(1, min_len + 1), True, key=lambda n: left[:n] != right[:n]
    )
    suffix_len = bisect_left(
        range(1, min_len - prefix_len + 1), True, key=lambda n: left[-n:] != right[-n:]
    )
    return (
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
    )


def _compute_lane_deltas(
    codes: np.ndarray,
    match_masks: np.ndarray,
    starts: np.ndarray,
    is_last: np.ndarray,
    first_steps: np.ndarray,
    last_steps: np.ndarray,
) -> np.ndarray:
    """Return each lane's positive and negative vertical delta bitmasks after its last step.

    A lane reads `codes[start + step]` and carries its last row's horizontal delta into the next
    lane. A lane with no incoming carry assumes a delta of +1 for the row above it.
    """
    lanes = np.argsort(first_steps, kind="stable")
    steps = np.arange(last_steps.max() + 2)
    ranks, n_lanes = np.argsort(lanes), len(lanes)
    next_lane = np.where(is_last, n_lanes, np.roll(ranks, -1))[lanes]
    row_offsets = lanes * match_masks.shape[1]
    starts = starts[lanes]
    last_steps = last_steps[lanes]
    active_starts = np.searchsorted(np.maximum.accumulate(last_steps), steps).tolist()
    active_ends = np.searchsorted(first_steps[lanes], steps, "right").tolist()
    by_last_step = np.argsort(last_steps)
    finished_ranges = pairwise(
        np.searchsorted(last_steps[by_last_step], steps).tolist()
    )

    match_masks = match_masks.ravel().view(np.uint64)
    one = np.uint64(1)
    top_bit = np.uint64(63)
    pos_deltas, neg_deltas, pos_carry, neg_carry, final_pos, final_neg = np.zeros(
        (6, n_lanes + 1), np.uint64
    )
    pos_deltas[:], pos_carry[:] = ~pos_deltas, 1
    for step, (active, (first, end)) in enumerate(
        zip(map(slice, active_starts, active_ends), finished_ranges)
    ):
        v_pos = pos_deltas[active]
        v_neg = neg_deltas[active]
        pos_in = pos_carry[active]
        neg_in = neg_carry[active]
        matches = match_masks.take(
            row_offsets[active] + codes.take(starts[active] + step, mode="clip")
        )
        matches |= v_neg | neg_in
        diag_zero = (((matches & v_pos) + v_pos) ^ v_pos) | matches
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = diag_zero & v_pos
        h_pos_shifted = h_pos << one | pos_in
        np.bitwise_or(h_neg << one | neg_in, ~(diag_zero | h_pos_shifted), out=v_pos)
        np.bitwise_and(diag_zero, h_pos_shifted, out=v_neg)
        pos_in[:], neg_in[:] = 1, 0
        pos_carry[next_lane[active]], neg_carry[next_lane[active]] = (
            h_pos >> top_bit,
            h_neg >> top_bit,
        )
        if first < end:
            finished = by_last_step[first:end]
            final_pos[finished], final_neg[finished], next_lane[finished] = (
                pos_deltas[finished],
                neg_deltas[finished],
                n_lanes,
            )
    return np.stack([final_pos[ranks], final_neg[ranks]])


def bag_distances(lines: Sequence[str], pairs: np.ndarray) -> np.ndarray:
    """Return an edit distance lower bound for each pair of line indices, using n-gram counts."""
    line_indices, pairs = np.unique(pairs, return_inverse=True)
    code_points, offsets = to_code_points([lines[i] for i in line_indices.tolist()])
    buckets = (
        get_parent_indices(offsets) << _BAG_BITS
        | hash_char_ngrams(code_points, _BAG_WIDTH) >> 32 - _BAG_BITS
    )
    # N-grams that cross a line boundary go into an extra bucket, which is discarded.
    buckets[offsets[1:, None] - np.arange(1, _BAG_WIDTH)] = discard_bucket = (
        len(line_indices) << _BAG_BITS
    )
    bags = (
        np.bincount(buckets)[:discard_bucket]
        .astype(np.int32)
        .reshape(-1, 1 << _BAG_BITS)
    )
    n_common = np.minimum(bags[pairs[:, 0]], bags[pairs[:, 1]]).sum(
        axis=1, dtype=np.int32
    )
    n_ngrams = np.diff(offsets)[pairs].max(axis=1) - _BAG_WIDTH + 1
    return -((n_common - n_ngrams) // _BAG_WIDTH)


def are_within_distance(line: str, others: Sequence[str], limit: int) -> np.ndarray:
    """Check whether each of `others` is at most `limit` edits from `line`."""
    if len(line) * len(others) <= _SMALL_CHAR_COUNT:
        return np.array([edit_distance(line, other) <= limit for other in others], bool)
    mask = np.ones(len(others), bool)
    if len(line) > _SMALL_CHAR_COUNT:
        limits = np.broadcast_to(
            np.append(-1 * mask, limit)[:, None], (len(others) + 1,) * 2
        )
        mask = ngram_candidate_mask([*others, line], limits)[-1, :-1]
    if mask.any():
        mask[mask.copy()] = edit_distances(line, list(compress(others, mask))) <= limit
    return mask


def hash_char_ngrams(code_points: np.ndarray, width: int) -> np.ndarray:
    """Hash the `width` code points at each position to 32 bits. The high bits are best mixed."""
    hashes = np.zeros(len(code_points), np.uint32)
    for offset in range(width):
        hashes[: len(code_points[offset:])] += code_points[offset:].view(np.uint32)
        hashes *= _HASH_MULTIPLIER
    return hashes


def _compute_last_column_deltas(
    items: Sequence[Hashable], match_masks: Mapping[Hashable, int], row_mask: int
) -> tuple[int, int]:
    """Return the last DP column's +1 and -1 delta bitmasks. Zeros in `row_mask` separate tables."""
    first_row_mask = row_mask & ~(row_mask << 1)
    v_pos, v_neg = row_mask, 0
    for item in items:
        matches = match_masks.get(item, 0) | v_neg
        diag_zero = (((matches & v_pos) + v_pos) ^ v_pos) | matches
        h_pos_shifted = (v_neg | (row_mask ^ (diag_zero | v_pos))) << 1 | first_row_mask
        v_pos = (
            (diag_zero & v_pos) << 1 | (row_mask ^ (diag_zero | h_pos_shifted))
        ) & row_mask
        v_neg = diag_zero & h_pos_shifted & row_mask
    return v_pos, v_neg


def ngram_candidate_mask(lines: Sequence[str], limits: np.ndarray) -> np.ndarray:
    """For each line, flag the earlier lines that may be within the pair's distance in `limits`.

    An edit changes at most n of a line's character n-grams (Ukkonen, 1992) and shifts the rest by
    at most one position. A hash table stores a bitmask of the zones (position ranges) where each
    n-gram occurs in each line; hash collisions can only add false positives.
    """
    lengths = np.array(list(map(len, lines)), np.int32)
    is_candidate = np.tril(abs(lengths[:, None] - lengths) <= limits, -1)
    if not is_candidate.any():
        return is_candidate
    code_points, offsets = to_code_points(lines)
    # Use wider n-grams for longer lines, which share more short n-grams by chance.
    width = (
        3 + (len(code_points) > 70 * len(lines)) + (len(code_points) > 500 * len(lines))
    )
    hashes = hash_char_ngrams(code_points, width)
    max_len = int(lengths.max())
    bucket_bits = min(8 * max_len + 1, _MAX_TABLE_CELLS // len(lines)).bit_length()
    buckets = (hashes >> 32 - bucket_bits).astype(np.intp)
    zone_size = max_len // _N_ZONES + 1
    zones = ranges(0, lengths + 1) // zone_size
    table = np.zeros((1 << bucket_bits, len(lines)), np.uint32)
    np.bitwise_or.at(
        table.ravel(),
        buckets * len(lines) + get_parent_indices(offsets),
        np.uint32(1 << zones),
    )
    for line_idx in np.flatnonzero(is_candidate.any(axis=1)).tolist():
        (candidates,) = is_candidate[line_idx].nonzero()
        pair_limits = limits[line_idx, candidates]
        ngram_slice = slice(
            offsets[line_idx], max(offsets[line_idx + 1] - width, offsets[line_idx])
        )
        matches = table.take(candidates[:, None] + buckets[ngram_slice] * len(lines))
        matches &= _nearby_zone_masks(
            min(int(pair_limits.max()) // zone_size + 1, _N_ZONES)
        )[zones[ngram_slice]]
        n_common = (matches != 0).sum(axis=1)
        n_ngrams = np.maximum(lengths[candidates], lengths[line_idx]) - width + 1
        is_candidate[line_idx, candidates] = n_ngrams - n_common <= width * pair_limits
    return is_candidate


def _nearby_zone_masks(radius: int) -> np.ndarray:
    """Return a bitmask for each zone, covering the zones within `radius` of it."""
    zone_bits = 1 << np.arange(_N_ZONES, dtype=np.uint64)
    return ((zone_bits << radius + 1) - np.maximum(zone_bits >> radius, 1)).astype(
        np.uint32
    )


def edit_distance_upper_bound(line: str, other: str, limit: float = math.inf) -> int:
    """Return a linear-time upper bound on the edit distance by replacing mismatched words.

    Exits early with the trivial bound (the longer line's length) once the cost exceeds `limit`.
    """
    left, right = line.split(" "), other.split(" ")
    cost = i = j = 0
    while i < len(left) and j < len(right):
        if left[i] == right[j]:
            i, j = i + 1, j + 1
            continue
        skip_left, skip_right = _find_resync_offsets(left[i : i + 8], right[j : j + 8])
        cost += max(
            _count_chars(left[i : i + skip_left]),
            _count_chars(right[j : j + skip_right]),
        )
        if cost > limit:
            return max(len(line), len(other))
        i, j = i + skip_left, j + skip_right
    return cost + max(_count_chars(left[i:]), _count_chars(right[j:]))


def _find_resync_offsets(left: list[str], right: list[str]) -> tuple[int, int]:
    """Return each side's offset to the first shared word bigram, or (1, 1) if there is none."""
    right_bigrams = list(zip(right, right[1:]))
    for left_offset, bigram in enumerate(zip(left, left[1:])):
        if bigram in right_bigrams:
            return left_offset, right_bigrams.index(bigram)
    return 1, 1


def _count_chars(words: list[str]) -> int:
    return sum(map(len, words)) + len(words)
