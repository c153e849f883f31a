"""Distances between a tile of rows and a model's centroids, computed inside a task.

A tile is a (features x rows) matrix and weights are (centroids x features). Exact distances add
their terms in feature order, so equal vectors get bit-identical results wherever they sit in the
table and ties are real ties.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

MAP_METRICS = ("euclidean", "manhattan", "chebyshev", "cosine")
METRICS = (*MAP_METRICS, "squared_euclidean")

# Added to the product of norms, which puts an all-zero vector at distance 1 from everything.
COSINE_EPSILON = 1e-8

# About a megabyte of doubles, so that a tile and its distances stay in the processor's cache.
_TILE_VALUES = 1 << 17
_MAX_TILE_ROWS = 4096

# A matrix product is trusted only for gaps above this share of the vectors' squared norms.
_ESTIMATE_TOLERANCE = 1e-7

# Up to this many distances are computed for all features at once instead of in a loop.
_SMALL_DISTANCE_COUNT = 256

# NumPy copies broadcast operands whose rows are shorter than its buffer, at twice the cost.
_BUFFER_VALUES = 512

Match = tuple[np.ndarray, np.ndarray, np.ndarray]


def tiles(vectors: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Cut an Arrow column of `width`-long vectors into tiles; null features become NaN."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    tile_rows = min(_MAX_TILE_ROWS, max(64, _TILE_VALUES // width))
    for part in np.array_split(rows, max(1, -(-len(rows) // tile_rows))):
        yield np.ascontiguousarray(part.T)


def distance_matrix(tile: np.ndarray, weights: np.ndarray, metric: str) -> np.ndarray:
    """Exact (centroids x rows) distances."""
    return _distance(tile[:, None, :], weights.T[:, :, None], metric)


def distance_to_centroids(
    tile: np.ndarray, weights: np.ndarray, chosen: np.ndarray, metric: str
) -> np.ndarray:
    """Exact distance from each row to the centroid at its position in `chosen`."""
    return _distance(tile, weights.T.take(chosen, axis=1), metric)


def match(tile: np.ndarray, weights: np.ndarray, metric: str) -> Match:
    """Each row's nearest centroid position, distance to it and distance to the second nearest.

    Euclidean and cosine distances are first estimated by one matrix product. Rows for which the
    estimate cannot be trusted are redone exactly, so the position is always the exact one.
    """
    if metric in ("manhattan", "chebyshev"):
        return _find_two_smallest(distance_matrix(tile, weights, metric))
    if metric == "euclidean":
        position, first, second = match(tile, weights, "squared_euclidean")
        return position, np.sqrt(first), np.sqrt(second)
    estimate, slack = _estimate_distances(tile, weights, metric)
    position, first, second = _find_two_smallest(estimate)
    unsure = np.flatnonzero((second - first <= slack) | (first <= slack))
    if len(unsure):
        exact = distance_matrix(tile.take(unsure, axis=1), weights, metric)
        position[unsure], first[unsure], second[unsure] = _find_two_smallest(exact)
    return position, first, second


def silhouette(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The simplified silhouette (b - a) / b of each row; 0 where b is 0 or there is no b."""
    defined = (second > 0) & np.isfinite(second)
    return np.divide(second - first, second, out=np.zeros_like(first), where=defined)


def _distance(left: np.ndarray, right: np.ndarray, metric: str) -> np.ndarray:
    """Reduce two broadcastable arrays along their first axis, which runs over the features."""
    if metric == "cosine":
        norms = np.sqrt(_dot(left, left)) * np.sqrt(_dot(right, right))
        return 1 - _dot(left, right) / (norms + COSINE_EPSILON)
    magnitude = np.abs if metric in ("manhattan", "chebyshev") else np.square

    def gap(x, w, out=None):
        return magnitude(np.subtract(x, w, out=out), out=out)

    total = _reduce_features_in_order(
        np.maximum if metric == "chebyshev" else np.add, gap, left, right
    )
    return np.sqrt(total) if metric == "euclidean" else total


def _dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _reduce_features_in_order(np.add, np.multiply, left, right)


def _reduce_features_in_order(
    combine: np.ufunc, term: Callable, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Combine `term(left[f], right[f])` over the features f, strictly first to last."""
    total = term(left[0], right[0])
    if total.size <= _SMALL_DISTANCE_COUNT:
        return combine.accumulate(term(left, right))[-1]
    scratch = np.empty_like(total)
    with np.errstate():
        np.setbufsize(_BUFFER_VALUES)
        for x, w in zip(left[1:], right[1:]):
            combine(total, term(x, w, out=scratch), out=total)
    return total


def _estimate_distances(
    tile: np.ndarray, weights: np.ndarray, metric: str
) -> tuple[np.ndarray, np.ndarray | float]:
    """Cosine or squared distances by matrix product, and the gap below which they are unsafe."""
    row_squares = np.einsum("fr,fr->r", tile, tile)
    weight_squares = np.einsum("cf,cf->c", weights, weights)[:, None]
    if metric == "cosine":
        norms = np.sqrt(weight_squares) * np.sqrt(row_squares)
        return 1 - (weights @ tile) / (norms + COSINE_EPSILON), _ESTIMATE_TOLERANCE
    estimate = (-2 * weights) @ tile
    estimate += weight_squares
    estimate += row_squares
    return estimate, _ESTIMATE_TOLERANCE * (row_squares + weight_squares.max())


def _find_two_smallest(matrix: np.ndarray) -> Match:
    """Position and value of each column's minimum, and its next value; overwrites `matrix`."""
    position = matrix.argmin(axis=0)
    columns = np.arange(matrix.shape[1])
    first = matrix[position, columns]
    matrix[position, columns] = np.inf
    return position, first, matrix.min(axis=0)
