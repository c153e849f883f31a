"""Bucket lines that share a key, using length and position filters to prune candidates.

k edits change a line's length by at most k, and shift an unedited substring by at most k / 2
positions relative to the middle of the line. Most lines that share a phrase by chance fail one of
these filters, so their text does not need to be fetched.

A posting records one occurrence of a key in a line. Most keys occur once and do not justify a row,
so postings are packed into binary columns at 12 bytes each: `tails` holds the key's low 32 bits,
and `seats` encodes the line's tag, the line's length and the key's position in the line.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthmap.llm import anchors, linking
from hearthmap.llm.arrays import get_parent_indices, run_bounds
from hearthmap.llm.line_groups import allowed_edits
from hearthmap.sources.scratch import Workspace

PACKED_POSTINGS_SCHEMA = "part long, tails binary, seats binary"
POSTING_BYTES = 12
POSTINGS_PER_PARTITION = 1 << 19

_FIELD_BITS = 12
_FIELD_MASK = (1 << _FIELD_BITS) - 1
_TAG_SHIFT = 2 * _FIELD_BITS

# The two highest positions are sentinels for a hot key and a wildcard position. Lines longer than
# _LONGEST have their length clamped and use the wildcard position for all keys.
_CROWDED = _FIELD_MASK
_ANYWHERE = _FIELD_MASK - 1
_LONGEST = _FIELD_MASK - 2
_SPAN_BITS = _FIELD_BITS + 2

# A key is hot if it has more than this many postings in a single batch of a task.
_HOT_KEY_THRESHOLD = 256
_TAG_UPPER_BOUND = 1 << 62


def tag(node: str) -> Column:
    """Return the high 40 bits of a line's hash. Lines with the same tag share their buckets."""
    return F.shiftright(node, _TAG_SHIFT)


def encode_postings(
    nodes: np.ndarray,
    lengths: np.ndarray,
    line_indices: np.ndarray,
    positions: np.ndarray,
) -> np.ndarray:
    """Encode postings for the keys at `positions` in the lines given by `line_indices`."""
    line_fields = (
        nodes >> _TAG_SHIFT << _TAG_SHIFT | np.minimum(lengths, _LONGEST) << _FIELD_BITS
    )
    has_position = (positions != anchors.ANY_POSITION) & (lengths <= _LONGEST)[
        line_indices
    ]
    return line_fields[line_indices] | np.where(has_position, positions, _ANYWHERE)


def pack_postings_by_partition(
    keyed_postings: Iterable[tuple[np.ndarray, np.ndarray]], n_partitions: int
) -> Iterator[pa.RecordBatch]:
    """Partition (keys, postings) arrays by key and pack them into record batches."""
    buffer, n_buffered = [], 0
    for keys, postings in keyed_postings:
        buffer.append((keys, postings))
        n_buffered += len(keys)
        if n_buffered >= anchors.KEY_BATCH_SIZE:
            yield _partition_postings(*map(np.concatenate, zip(*buffer)), n_partitions)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _partition_postings(*map(np.concatenate, zip(*buffer)), n_partitions)


def _partition_postings(
    keys: np.ndarray, seats: np.ndarray, n_partitions: int
) -> pa.RecordBatch:
    """Partition and pack one batch of postings.

    To avoid skew, a hot key sends only one posting to its partition. The rest go to a separate
    overflow partition.
    """
    order = _argsort_by_high_bits(keys)
    keys, seats = keys[order], seats[order]
    partition_ids = anchors.get_partition_ids(keys, n_partitions)
    if (keys[_HOT_KEY_THRESHOLD:] == keys[:-_HOT_KEY_THRESHOLD]).any():
        bounds = run_bounds(keys)
        is_overflow = np.repeat(np.diff(bounds) > _HOT_KEY_THRESHOLD, np.diff(bounds))
        seats[is_overflow] |= _CROWDED
        is_overflow[bounds[:-1]] = False
        partition_ids[is_overflow] = _TAG_UPPER_BOUND + (seats.sum() >> _TAG_SHIFT)
    bounds = run_bounds(partition_ids)
    key_suffixes, seats = (
        pa.array(
            [values[start:end].tobytes() for start, end in pairwise(bounds.tolist())]
        )
        for values in (keys.astype(np.uint32), seats)
    )
    return pa.record_batch(
        {"part": partition_ids[bounds[:-1]], "tails": key_suffixes, "seats": seats}
    )


def build_buckets(
    packed_df: DataFrame, similarity: float, workspace: Workspace
) -> DataFrame:
    """Build (`node`, `key`) bucket rows from the output of `pack_postings_by_partition`.

    `node` is a line's tag. `key` is either another tag to compare it with or a hot-key bucket ID.
    """

    def bucket_partition(partition: pa.Table) -> pa.Table:
        key_suffixes = np.frombuffer(
            b"".join(partition["tails"].to_pylist()), np.uint32
        )
        postings = np.frombuffer(b"".join(partition["seats"].to_pylist()), np.int64)
        hot_keys = np.unique(key_suffixes[postings & _FIELD_MASK == _CROWDED])
        buckets = []
        if len(hot_keys):
            is_hot = np.isin(key_suffixes, hot_keys)
            buckets.append(
                _bucket_by_length_class(
                    key_suffixes[is_hot], postings[is_hot], similarity
                )
            )
            key_suffixes = key_suffixes[~is_hot]
            postings = postings[~is_hot]
        order = _argsort_by_high_bits(key_suffixes.astype(np.int64) << 32)
        groups, order = _drop_singleton_groups(key_suffixes[order], order)
        buckets.append(
            _bucket_by_length_and_position(
                groups.astype(np.int64), postings[order], similarity
            )
        )
        return pa.concat_tables(buckets)

    buckets_df = packed_df.groupBy("part").applyInArrow(
        bucket_partition, "node long, key long"
    )
    return workspace.stage(buckets_df.distinct())


def build_neighbourhoods(buckets_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Return (`hood`, `tag`) rows such that lines in the same bucket share a neighbourhood."""
    is_hot = F.col("key") >= _TAG_UPPER_BOUND
    members_df = buckets_df.filter(~is_hot).selectExpr("key AS leader", "node")
    if not buckets_df.filter(is_hot).isEmpty():
        members_df = members_df.union(
            linking.neighbourhoods(buckets_df.filter(is_hot), workspace)
        )
    neighbourhoods_df = workspace.stage(
        members_df.groupBy("node").agg(F.min("leader")).toDF("leader", "hood")
    )
    return (
        members_df.join(neighbourhoods_df, "leader", "left")
        .selectExpr(
            "coalesce(hood, leader) AS hood", "explode(array(leader, node)) AS tag"
        )
        .distinct()
    )


def _bucket_by_length_class(
    key_suffixes: np.ndarray, seats: np.ndarray, similarity: float
) -> pa.Table:
    """Bucket postings by key and length class. Bucket keys are consistent across partitions."""
    posting_indices, classes = anchors.length_classes(
        _unpack_lengths(seats), similarity
    )
    keys = _TAG_UPPER_BOUND | classes << 32 | key_suffixes[posting_indices]
    return pa.table({"node": seats[posting_indices] >> _TAG_SHIFT, "key": keys})


def _bucket_by_length_and_position(
    groups: np.ndarray, seats: np.ndarray, similarity: float
) -> pa.Table:
    """Split runs of `groups` into buckets of postings with compatible lengths and positions.

    Each bucket is keyed by its smallest tag, which gets no row of its own.
    """
    for get_spans in (_length_spans, _position_spans) * 2:
        groups, seats = _drop_singleton_groups(groups, seats)
        starts, ends = (
            groups << _SPAN_BITS | bound for bound in get_spans(seats, similarity)
        )
        order = np.argsort(starts, kind="stable")
        is_new_bucket = np.ones(len(order), bool)
        is_new_bucket[1:] = starts[order[1:]] > np.maximum.accumulate(ends[order[:-1]])
        groups, seats = np.cumsum(is_new_bucket), seats[order]
    tags = seats >> _TAG_SHIFT
    bounds = run_bounds(groups)
    min_tags = np.minimum.reduceat(tags, bounds[:-1])[get_parent_indices(bounds)]
    return pa.table({"node": tags, "key": min_tags}).filter(tags != min_tags)


def _drop_singleton_groups(
    groups: np.ndarray, seats: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    equals_previous = np.zeros(len(groups) + 1, bool)
    equals_previous[1:-1] = groups[1:] == groups[:-1]
    keep_indices = np.flatnonzero(equals_previous[:-1] | equals_previous[1:])
    return groups[keep_indices], seats[keep_indices]


def _length_spans(
    seats: np.ndarray, similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return closed intervals that overlap if two lines are close enough in length to match."""
    lengths = _unpack_lengths(seats)
    return lengths - allowed_edits(lengths, similarity), lengths


def _position_spans(
    seats: np.ndarray, similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return closed intervals that overlap if similar lines could share a key at these positions.

    Intervals are measured in half characters. The radii of two similar lines sum to at least the
    number of edits allowed for the longer one.
    """
    lengths = _unpack_lengths(seats)
    positions = seats & _FIELD_MASK
    radii = np.ceil(lengths * (1 - similarity) / (1 + similarity)).astype(np.int64)
    centres = (1 << _SPAN_BITS - 1) + 2 * positions - lengths
    has_position = positions != _ANYWHERE
    max_end = (1 << _SPAN_BITS) - 1
    return np.where(has_position, centres - radii, 0), np.where(
        has_position, centres + radii, max_end
    )


def _unpack_lengths(seats: np.ndarray) -> np.ndarray:
    return seats >> _FIELD_BITS & _FIELD_MASK


def _argsort_by_high_bits(values: np.ndarray) -> np.ndarray:
    """Return the indices that sort `values` by their high bits.

    Storing each index in the low bits makes this several times faster than `argsort`.
    """
    mask = (1 << len(values).bit_length()) - 1
    order = values & ~mask
    order |= np.arange(len(values))
    order.sort()
    order &= mask
    return order
