"""Nearest-centroid search over dictionary-encoded rows, with one lookup per feature group.

Encoded attributes have low cardinality, so even distinct rows share values in most groups of
adjacent features. A group's partial distance is computed once per pattern (distinct combination
of values) and looked up for each row. Rows with unreliable estimates are recomputed exactly, so
the approximation never changes an assignment. When only centroid indices are needed, partial
distances are quantized to 16-bit scores, and one lookup covers 16 centroids.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from hearthmap.functions.distance import COSINE_EPSILON, Match, distance_matrix, match

# Pattern limit per group: one per 16 rows (up to 1024) or one per 64 rows, whichever is larger.
_ROWS_PER_PATTERN = 16
_FEW_PATTERNS = 1024
_ROWS_PER_FURTHER_PATTERN = 64

# Sized so that a batch of distances fits in the CPU cache.
_DISTANCE_BATCH_SIZE = 1 << 15
_EXACT_BATCH_ROWS = 2048

# Error tolerances: relative to the squared norms, relative to a sum, and absolute near zero.
_PRODUCT_SLACK = 1e-7
_ROUNDING = 1e-9
_UNDERFLOW = 1e-30

# NumPy looks up table rows fastest if their size is a power of two, up to 32 bytes.
_LANES, _SCORED_ROWS_AT_ONCE = 16, 1 << 14

# The maximum score plus the maximum tolerance must fit in a uint16.
_TOP_SCORE, _MOST_SLACK = 60_000, 5000


class PatternedRows:
    """Rows dictionary-encoded by feature group, with each row's pattern indices in `codes`.

    `levels` concatenates each feature's distinct values, and `n_levels` holds their counts.
    `spellings` holds one (features x patterns) matrix of indices into `levels` per group.
    """

    def __init__(
        self,
        levels: np.ndarray,
        n_levels: np.ndarray,
        spellings: Sequence[np.ndarray],
        codes: np.ndarray,
    ):
        self.levels = levels
        self.n_levels = n_levels
        self.codes = np.asarray(codes, np.intp)
        self.spellings = [level_indices.astype(np.intp) for level_indices in spellings]
        offsets = accumulate(map(len, spellings), initial=0)
        self.groups = [slice(*bounds) for bounds in pairwise(offsets)]

    @classmethod
    def of(cls, tiles: Sequence[Iterable[np.ndarray]]) -> list["PatternedRows"]:
        """Dictionary-encode `tiles`, falling back to one pattern per row if cardinality is too high.

        The tiles are read one feature at a time.
        """
        levels, groups, level_offset = [], [], 0
        for values in map(np.concatenate, zip(*tiles)):
            max_patterns = min(_FEW_PATTERNS, len(values) // _ROWS_PER_PATTERN)
            max_patterns = max(max_patterns, len(values) // _ROWS_PER_FURTHER_PATTERN)
            codes, distinct = _factorize(values)
            level_indices = level_offset + np.arange(len(distinct))
            level_offset = level_offset + len(distinct)
            levels.append(distinct)
            if groups and len(distinct) <= max_patterns:
                prev_indices, prev_codes = groups[-1]
                merged_codes, pairs = _factorize(prev_codes * len(distinct) + codes)
                if len(pairs) <= max_patterns:
                    pattern, level = np.divmod(pairs, len(distinct))
                    groups[-1] = (
                        np.vstack(
                            [prev_indices.take(pattern, axis=1), level_indices[level]]
                        ),
                        merged_codes,
                    )
                    continue
            groups.append((level_indices[None], codes))
        indices_by_group, codes = zip(*groups)
        if 4 * sum(indices.size for indices in indices_by_group) > len(levels) * len(
            codes[0]
        ):
            return [cls._plain(np.array(list(tile))) for tile in tiles]
        n_levels = np.array(list(map(len, levels)))
        return [
            cls(np.concatenate(levels), n_levels, indices_by_group, np.stack(codes))
        ]

    @classmethod
    def _plain(cls, tile: np.ndarray) -> "PatternedRows":
        level_indices = np.arange(tile.size).reshape(tile.shape)
        return cls(
            tile.ravel(),
            np.full(len(tile), tile.shape[1]),
            [level_indices],
            level_indices[:1],
        )

    @cached_property
    def patterns(self) -> list[np.ndarray]:
        """The decoded (features x patterns) tile for each feature group."""
        return [self.levels.take(level_indices) for level_indices in self.spellings]

    def nearest(self, weights: np.ndarray, metric: str) -> np.ndarray:
        """Return each row's nearest centroid index, breaking ties by lowest index."""
        with np.errstate(all="ignore"):
            level_scores = self._level_scores(weights, metric)
        if level_scores is None:
            return self.match(weights, metric)[0]
        scores, tolerance = level_scores
        combine = np.maximum if metric == "chebyshev" else np.add
        batch_results = [
            _find_first_within_limit(totals, totals.min(axis=0) + tolerance)
            for totals in self._row_scores(scores, combine)
        ]
        position, is_unique = map(np.concatenate, zip(*batch_results))
        if tolerance:
            for rows, tile in self._tiles(~is_unique):
                position[rows] = match(tile, weights, metric)[0]
        return position

    def match(self, weights: np.ndarray, metric: str) -> Match:
        """Return each row's nearest centroid index and its distances to the two nearest centroids."""
        if metric == "euclidean":
            position, min_dist, second_dist = self.match(weights, "squared_euclidean")
            return position, np.sqrt(min_dist), np.sqrt(second_dist)
        batch_results = []
        for estimate, tolerance in self._estimates(weights, metric):
            position, min_dist, is_reliable = _find_minimum(estimate, tolerance)
            estimate[position, np.arange(len(position))] = np.inf
            batch_results.append(
                (position, min_dist, estimate.min(axis=0), is_reliable)
            )
        position, min_dist, second_dist, is_reliable = map(
            np.concatenate, zip(*batch_results)
        )
        for rows, tile in self._tiles(~is_reliable):
            position[rows], min_dist[rows], second_dist[rows] = match(
                tile, weights, metric
            )
        return position, min_dist, second_dist

    def feature_sums(self, position: np.ndarray, size: int) -> np.ndarray:
        """Sum feature vectors by their centroid index in `position` into a (size x features) matrix."""
        n_patterns = [tile.shape[1] for tile in self.patterns]
        low_cardinalities = (
            count for count in n_patterns if count * _ROWS_PER_PATTERN <= len(position)
        )
        sums = []
        max_patterns = max(low_cardinalities, default=0)
        offsets = position * max_patterns
        bins = np.empty_like(position)
        for tile, codes, count in zip(self.patterns, self.codes, n_patterns):
            if count > max_patterns:
                sums += [
                    np.bincount(position, values.take(codes), size)[:, None]
                    for values in tile
                ]
            else:
                counts = np.bincount(
                    np.add(offsets, codes, out=bins), minlength=size * max_patterns
                )
                sums.append(
                    counts.reshape(size, max_patterns)[:, :count].astype(np.float64)
                    @ tile.T
                )
        return np.hstack(sums)

    def _level_scores(
        self, weights: np.ndarray, metric: str
    ) -> tuple[np.ndarray, int] | None:
        """Return (levels x centroids) scores for ranking centroids, and their totals' error tolerance.

        Return None if 16-bit precision is insufficient to distinguish the centroids.
        """
        levels = self.levels[:, None]
        level_weights = np.repeat(weights.T, self.n_levels, axis=0)
        error = _UNDERFLOW
        if metric == "chebyshev":
            if level_weights.size > _TOP_SCORE:
                return None
            _, ranks = np.unique(np.abs(levels - level_weights), return_inverse=True)
            return ranks.reshape(level_weights.shape).astype(np.uint16), 0
        if metric == "cosine":
            # The row norm scales all of a row's similarities equally, apart from the epsilon term.
            norms = np.where(
                weights.any(axis=1), np.linalg.norm(weights, axis=1), np.inf
            )
            terms = levels * (level_weights / -norms)
            error += COSINE_EPSILON / norms.min() + _ROUNDING * np.abs(levels).max()
        else:
            terms = (np.abs if metric == "manhattan" else np.square)(
                levels - level_weights
            )
        offsets = np.cumsum(self.n_levels) - self.n_levels
        error += (
            _ROUNDING * np.maximum.reduceat(np.abs(terms), offsets).max(axis=1).sum()
        )
        terms -= terms.min(axis=1, keepdims=True)
        scale = _TOP_SCORE / np.maximum.reduceat(terms, offsets).max(axis=1).sum()
        # Each group's partial score is summed in single precision and then rounded down.
        summation_error = _TOP_SCORE * len(offsets) * float(np.finfo(np.float32).eps)
        tolerance = len(self.groups) + 1 + 2 * (error * scale + summation_error)
        return (
            ((terms * scale).astype(np.float32), int(tolerance))
            if tolerance <= _MOST_SLACK
            else None
        )

    def _row_scores(
        self, scores: np.ndarray, combine: np.ufunc
    ) -> Iterator[np.ndarray]:
        """Yield a (centroids x rows) matrix of aggregated level scores for each batch of rows."""
        n_centroids = scores.shape[1]
        tables_by_offset = {}
        for offset in range(0, n_centroids, _LANES):
            width = 1 << (min(_LANES, n_centroids - offset) - 1).bit_length()
            block = scores.take(range(offset, offset + width), axis=1, mode="clip")
            partial_scores = (
                combine.reduce(block.take(level_indices, axis=0))
                for level_indices in self.spellings
            )
            tables_by_offset[offset] = [
                table.astype(np.uint16) for table in partial_scores
            ]
        for start in range(0, self.codes.shape[1], _SCORED_ROWS_AT_ONCE):
            codes = self.codes[:, start : start + _SCORED_ROWS_AT_ONCE]
            totals = np.empty((n_centroids, codes.shape[1]), np.uint16)
            for offset, tables in tables_by_offset.items():
                block = totals[offset : offset + _LANES]
                block[:] = _lookup_and_combine(tables, codes, combine).T[: len(block)]
            yield totals

    @cached_property
    def _pattern_squares(self) -> list[np.ndarray]:
        return [np.einsum("fp,fp->p", tile, tile) for tile in self.patterns]

    @cached_property
    def _norms(self) -> np.ndarray:
        return np.sqrt(sum(map(np.take, self._pattern_squares, self.codes)))

    def _shares(self, weights: np.ndarray, metric: str) -> Iterator[np.ndarray]:
        """Yield each group's (patterns x centroids) partial distances, or dot products for cosine."""
        for tile, sq_norms, group in zip(
            self.patterns, self._pattern_squares, self.groups
        ):
            group_weights = weights[:, group]
            if metric in ("manhattan", "chebyshev"):
                yield distance_matrix(tile, group_weights, metric).T
            elif metric == "cosine":
                yield tile.T @ group_weights.T
            else:
                yield (
                    (-2 * group_weights) @ tile
                    + sq_norms
                    + np.square(group_weights).sum(axis=1, keepdims=True)
                ).T

    def _estimates(self, weights: np.ndarray, metric: str) -> Iterator[tuple]:
        """Yield (centroids x rows) distance estimates per batch; Euclidean distances are squared.

        Each estimate is paired with its (relative, absolute) error tolerance, or None if exact.
        """
        tables = [
            np.ascontiguousarray(table) for table in self._shares(weights, metric)
        ]
        combine = np.maximum if metric == "chebyshev" else np.add
        weight_norms = np.linalg.norm(weights, axis=1, keepdims=True)
        rounding_error = max(
            4 * (len(tables) + 4) * float(np.finfo(float).eps), _ROUNDING
        )
        cancellation_error = _PRODUCT_SLACK * float(
            np.square(self._norms.max() + weight_norms.max())
        )
        tolerances = {
            "chebyshev": None,
            "manhattan": (rounding_error, _UNDERFLOW),
            "cosine": (0, rounding_error),
        }
        tolerance = tolerances.get(
            metric, (rounding_error, _UNDERFLOW + cancellation_error)
        )
        batch_size = max(64, _DISTANCE_BATCH_SIZE // len(weights))
        for start in range(0, self.codes.shape[1], batch_size):
            rows = slice(start, start + batch_size)
            estimate = np.ascontiguousarray(
                _lookup_and_combine(tables, self.codes[:, rows], combine).T
            )
            if metric == "cosine":
                estimate = 1 - estimate / (
                    weight_norms * self._norms[rows] + COSINE_EPSILON
                )
            yield estimate, tolerance

    def _tiles(self, row_mask: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        row_indices = np.flatnonzero(row_mask)
        for start in range(0, len(row_indices), _EXACT_BATCH_ROWS):
            rows = row_indices[start : start + _EXACT_BATCH_ROWS]
            groups = zip(self.patterns, self.codes[:, rows])
            yield rows, np.vstack([tile.take(codes, axis=1) for tile, codes in groups])


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode `values` and return (codes, distinct values)."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.to_numpy()


def _lookup_and_combine(
    tables: Sequence[np.ndarray], codes: np.ndarray, combine: np.ufunc
) -> np.ndarray:
    """Look up each row's pattern in every group's table and reduce the entries with `combine`."""
    total = tables[0].take(codes[0], axis=0, mode="clip")
    scratch = np.empty_like(total)
    for table, group_codes in zip(tables[1:], codes[1:]):
        combine(
            total, table.take(group_codes, axis=0, out=scratch, mode="clip"), out=total
        )
    return total


def _find_minimum(
    estimate: np.ndarray, tolerance: tuple[float, float] | None
) -> tuple[np.ndarray, ...]:
    """Return each column's argmin, its minimum and whether that minimum is reliable.

    A minimum is reliable if it differs from zero and from all other values by more than
    `tolerance`, or if `tolerance` is None.
    """
    min_dist = estimate.min(axis=0)
    rtol, atol = tolerance or (0, 0)
    position, is_unique = _find_first_within_limit(
        estimate, min_dist * (1 + rtol) + atol
    )
    if tolerance is None:
        return position, min_dist, np.ones(len(min_dist), bool)
    return position, min_dist, is_unique & (min_dist > atol)


def _find_first_within_limit(
    estimate: np.ndarray, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each column's first value <= its limit, and whether it is the only one."""
    within_limit = (estimate <= limits).view(np.uint8)
    n_centroids = len(estimate)
    reverse_indices = np.arange(
        n_centroids - 1, -1, -1, dtype=np.min_scalar_type(n_centroids)
    )[:, None]
    position = (n_centroids - 1 - (within_limit * reverse_indices).max(axis=0)).astype(
        np.intp
    )
    return position, within_limit.sum(axis=0, dtype=reverse_indices.dtype) == 1
