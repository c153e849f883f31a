"""Anchors: hashed substrings used as blocking keys for lines within a small edit distance.

A few edits leave long substrings of a line intact, regardless of word boundaries. Each line uses
its character n-grams with the smallest hashes (a bottom-k sketch) as anchors, so two lines sample
their shared n-grams consistently. The n-gram width depends on the length class, and each line also
uses the widths of the longer lines it could match.

Short lines have n-grams so short that unrelated lines share them. A short line that allows k edits
is instead split into k + 1 segments, each keyed by line length, segment index and content. At least
one segment stays intact near its original position (Li et al., 2011), so similar short lines always
share an anchor.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hearthmap.functions.hashing import splitmix64
from hearthmap.llm.arrays import get_parent_indices, ranges, run_bounds, count_values
from hearthmap.llm.line_groups import allowed_edits
from hearthmap.llm.words import RollingHash

ANCHORS_PER_CLASS = 24
ANY_POSITION = -1
KEY_BATCH_SIZE = 1 << 20
PACKED_KEYS_SCHEMA = "part long, keys binary"

_CLASS_RATIO = 1.5
_HASH_BITS = 48
_RUNS_PER_LINE, _LONGEST_RUN = 3, 16
_LONGEST_SEGMENTED, _MOST_SEGMENTS = 26, 4
_TARGET_CANDIDATE_NGRAMS = 3 * ANCHORS_PER_CLASS // 2
_NGRAM_BATCH_SIZE = 1 << 15

# If a larger fraction of a line may be edited, the n-gram width shrinks proportionally.
_EDITED_FRACTION = 0.15


class AnchorGenerator:
    """Generates the anchors used to find candidate line pairs with at least `similarity`."""

    def __init__(self, similarity: float):
        self.similarity = similarity
        max_edits = allowed_edits(np.arange(_LONGEST_SEGMENTED + 1), similarity)
        self.longest_segmented = int(np.count_nonzero(max_edits < _MOST_SEGMENTS)) - 1
        segments = [
            segment
            for length in range(self.longest_segmented + 1)
            if max_edits[length]
            for segment in _iter_segment_positions(length, int(max_edits[length]))
        ]
        self.cuts = np.array(sorted(segments), np.int64).reshape(-1, 4).T

    def __call__(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each anchor's line index and key. Every line must be followed by one separator."""
        return self.placed(RollingHash(code_points), offsets)[:2]

    def placed(
        self, hasher: RollingHash, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each anchor's line index, key and position within the line.

        Segments, and n-grams that repeat within their line, get `ANY_POSITION`.
        """
        batch_size = 1 << (62 - _HASH_BITS)
        anchors = [(np.empty(0, np.int64),) * 3]
        for start in range(0, len(offsets) - 1, batch_size):
            batch_offsets = offsets[start : start + batch_size + 1]
            segments = self._segments(hasher, batch_offsets)
            ngrams = self._runs(hasher, batch_offsets)
            for line_idx, tags, hashes, positions in segments, *ngrams:
                anchors.append(
                    (
                        start + line_idx,
                        splitmix64(tags << _HASH_BITS | hashes).view(np.int64),
                        positions,
                    )
                )
        return tuple(map(np.concatenate, zip(*anchors)))

    def _segments(
        self, hasher: RollingHash, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        lengths, tags, starts, ends = self.cuts
        lo, hi = (
            np.searchsorted(lengths, np.diff(offsets) - delta) for delta in (1, 0)
        )
        line_idx = np.repeat(np.arange(len(lo)), hi - lo)
        segment_idx = ranges(lo, hi - lo)
        hashes = hasher(
            offsets[line_idx] + starts[segment_idx],
            offsets[line_idx] + ends[segment_idx],
        )
        return (
            line_idx,
            tags[segment_idx],
            _truncate_hashes(hashes),
            np.full(len(line_idx), ANY_POSITION),
        )

    def _runs(self, hasher: RollingHash, offsets: np.ndarray) -> Iterator[tuple]:
        lengths = np.diff(offsets) - 1
        line_idx, classes = length_classes(
            lengths, self.similarity, self.longest_segmented + 1
        )
        widths = np.clip(_CLASS_RATIO**classes / _RUNS_PER_LINE, 3, _LONGEST_RUN)
        widths *= _EDITED_FRACTION / max(1 - self.similarity, _EDITED_FRACTION)
        widths = np.maximum(widths + 1e-9, 1).astype(np.int64)
        for width in np.unique(widths).tolist():
            for ngrams, positions in _iter_bottom_k_ngrams(
                hasher, offsets, count_values(line_idx[widths == width])[0], width
            ):
                yield ngrams >> _HASH_BITS, width, ngrams & (
                    1 << _HASH_BITS
                ) - 1, positions


def length_classes(
    lengths: np.ndarray, similarity: float, min_length: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return line indices and the length classes of each line and its possible longer matches.

    Lengths below `min_length` are ignored.
    """
    shortest = np.maximum(lengths, min_length)
    longest = np.floor(lengths / similarity + 1e-9)
    min_class = _length_class(shortest)
    n_classes = (_length_class(longest) - min_class + 1) * (shortest <= longest)
    return np.repeat(np.arange(len(lengths)), n_classes), ranges(min_class, n_classes)


def _iter_segment_positions(
    length: int, max_edits: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the positions where a similar line may contain a segment of a line of `length`.

    Each tuple holds the similar line's length, a segment tag, and the start and end positions.
    Some intact segment i has at most i edits before it and at most `max_edits - i` after it.
    """
    for segment in range(max_edits + 1):
        start, end = (i * length // (max_edits + 1) for i in (segment, segment + 1))
        tag = -(length * _MOST_SEGMENTS + segment)
        for length_diff in range(max_edits + 1):
            for shift in range(
                max(-segment, -start), min(segment, length - length_diff - end) + 1
            ):
                if abs(shift + length_diff) <= max_edits - segment:
                    yield length - length_diff, tag, start + shift, end + shift


def _iter_bottom_k_ngrams(
    hasher: RollingHash, offsets: np.ndarray, lines: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each line's `ANCHORS_PER_CLASS` smallest n-gram hashes and their positions.

    The line index is packed into the high bits of each hash.
    """
    counts = np.maximum(np.diff(offsets) - width, 0)
    if 2 * counts[lines].sum() > offsets[-1] - offsets[0]:
        # Most lines have enough hashes below a cutoff, so only the rest need a full sort.
        cutoffs = np.zeros(len(counts), np.uint64)
        cutoffs[lines] = ~np.uint64(0) // np.maximum(
            counts[lines], _TARGET_CANDIDATE_NGRAMS
        ).astype(np.uint64)
        starts, hashes = _find_ngrams_below_cutoff(
            hasher, offsets, cutoffs * _TARGET_CANDIDATE_NGRAMS, width
        )
        line_idx = get_parent_indices(np.searchsorted(starts, offsets))
        ngrams = line_idx << _HASH_BITS | _truncate_hashes(hashes)
        positions = starts - offsets[line_idx]
        in_bounds = positions < counts[line_idx]
        ngrams, positions = _select_bottom_k(
            ngrams[in_bounds], positions[in_bounds], ANCHORS_PER_CLASS
        )
        yield ngrams, positions
        lines = lines[
            np.bincount(ngrams >> _HASH_BITS, minlength=len(counts))[lines] == 0
        ]
    line_idx = np.repeat(lines, counts[lines])
    positions = ranges(0, counts[lines])
    starts = offsets[line_idx] + positions
    yield _select_bottom_k(
        line_idx << _HASH_BITS | _truncate_hashes(hasher(starts, starts + width)),
        positions,
        1,
    )


def _find_ngrams_below_cutoff(
    hasher: RollingHash, offsets: np.ndarray, cutoffs: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the starts and hashes of n-grams that hash below their starting line's cutoff."""
    candidates, end = [], int(offsets[-1]) - width
    for start, stop in pairwise([*range(offsets[0], end, _NGRAM_BATCH_SIZE), end]):
        hashes = hasher(slice(start, stop), slice(start + width, stop + width))
        clipped_offsets = np.minimum(np.maximum(offsets, start), stop)
        (selected,) = (
            hashes < cutoffs.repeat(clipped_offsets[1:] - clipped_offsets[:-1])
        ).nonzero()
        candidates.append((start + selected, hashes[selected]))
    return tuple(map(np.concatenate, zip(*candidates)))


def _select_bottom_k(
    ngrams: np.ndarray, positions: np.ndarray, min_distinct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's smallest distinct n-gram hashes and their positions.

    Lines with fewer than `min_distinct` distinct hashes are skipped.
    """
    if not len(ngrams):
        return ngrams, positions
    distinct, counts = count_values(ngrams)
    bounds = np.searchsorted(
        distinct, np.arange((distinct[-1] >> _HASH_BITS) + 2) << _HASH_BITS
    )
    ends = np.minimum(bounds[1:], bounds[:-1] + ANCHORS_PER_CLASS)
    cutoffs = np.where(np.diff(bounds) >= min_distinct, distinct[ends - 1], -1)
    repeated = distinct[counts > 1]
    repeated = repeated[repeated <= cutoffs[repeated >> _HASH_BITS]]
    selected = np.flatnonzero(ngrams <= cutoffs[ngrams >> _HASH_BITS])
    selected = selected[
        np.append(repeated, -1)[np.searchsorted(repeated, ngrams[selected])]
        != ngrams[selected]
    ]
    repeated_positions = np.full(len(repeated), ANY_POSITION)
    return np.append(ngrams[selected], repeated), np.append(
        positions[selected], repeated_positions
    )


def _truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - _HASH_BITS).view(np.int64)


def _length_class(lengths: np.ndarray) -> np.ndarray:
    return (np.log(lengths) / np.log(_CLASS_RATIO)).astype(np.int64)


def pack_keys_by_partition(
    key_arrays: Iterable[np.ndarray], n_partitions: int
) -> Iterator[pa.RecordBatch]:
    """Range-partition keys and pack them into binary values, using 4 bytes per key.

    Most keys occur only once, so a row per key is not worth the overhead.
    """

    def pack_batch(buffer: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.sort(np.concatenate(buffer))
        # Two copies are enough to detect a duplicate key; more would only inflate its partition.
        keys = np.append(keys[:2], keys[2:][keys[2:] != keys[:-2]])
        partition_ids = get_partition_ids(keys, n_partitions)
        bounds = run_bounds(partition_ids)
        packed_keys = [
            chunk.tobytes() for chunk in np.split(keys.astype(np.uint32), bounds)[1:-1]
        ]
        return pa.record_batch(
            {
                "part": partition_ids[bounds[:-1]],
                "keys": pa.array(packed_keys, pa.binary()),
            }
        )

    buffer: list[np.ndarray] = []
    for keys in key_arrays:
        buffer.append(keys)
        if sum(map(len, buffer)) >= KEY_BATCH_SIZE:
            yield pack_batch(buffer)
            buffer = []
    if buffer:
        yield pack_batch(buffer)


def fingerprint_keys(keys: np.ndarray, n_partitions: int) -> np.ndarray:
    """Hash the bits retained by packing: each key's partition id and low 32 bits.

    A few keys in 10,000 collide.
    """
    return _compute_fingerprints(
        get_partition_ids(keys, n_partitions), keys.astype(np.uint32)
    )


def find_duplicate_fingerprints(packed_keys: DataFrame) -> DataFrame:
    """Return the fingerprint (`mark`) of each duplicate key in `pack_keys_by_partition` output."""

    def find_duplicates(partition: pa.Table) -> pa.Table:
        low_bits, counts = count_values(
            np.frombuffer(b"".join(partition["keys"].to_pylist()), np.uint32)
        )
        return pa.table(
            {
                "mark": _compute_fingerprints(
                    partition["part"].to_numpy()[:1], low_bits[counts > 1]
                )
            }
        )

    return packed_keys.groupBy("part").applyInArrow(find_duplicates, "mark long")


def get_partition_ids(keys: np.ndarray, n_partitions: int) -> np.ndarray:
    """Return each key's range partition id. Ids are non-decreasing in key order."""
    return (keys >> 32) * n_partitions >> 32


def _compute_fingerprints(
    partition_ids: np.ndarray, low_bits: np.ndarray
) -> np.ndarray:
    return splitmix64(partition_ids << 32 | low_bits).view(np.int64)
