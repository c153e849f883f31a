"""Small NumPy and Arrow helpers for the code that runs inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays are some tens of times the size of their text. This much keeps them in cache.
MAX_BATCH_BYTES = 256 << 10

_ROW_BYTES = 32


def slice_by_bytes(
    values: pa.Array, max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[slice]:
    """Cut strings into runs of about `max_bytes`. No string is cut, however long."""
    sizes = (
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    for start, end in pairwise(
        run_bounds(lengths_to_offsets(sizes)[:-1] // max_bytes).tolist()
    ):
        yield slice(start, end)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = MAX_BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about `max_bytes` of `column`."""
    for batch in batches:
        for rows in slice_by_bytes(batch[column], max_bytes):
            yield batch[rows]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Cut rows that are sorted by `column` anew, so that no value's rows span two batches."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_run = int(run_bounds(batch[column].to_numpy())[-2])
        if last_run or (held and held[-1][column][0] != batch[column][0]):
            yield pa.concat_batches([*held, batch[:last_run]])
            held = []
        held.append(batch[last_run:])
    if held:
        yield pa.concat_batches(held)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where each of some consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges `start, start + 1, ...` of the given lengths, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal values."""
    is_bound = np.ones(len(values) + 1, bool)
    is_bound[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_bound)


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and how often each occurs."""
    ordered = np.sort(values)
    bounds = run_bounds(ordered)
    return ordered[bounds[:-1]], np.diff(bounds)


def to_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """Consecutive runs of `values` as one list each."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as one list each."""
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())
