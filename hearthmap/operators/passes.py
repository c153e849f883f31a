"""Shared data passes for training k-means and self-organizing maps (SOMs).

A pass assigns every row to its nearest centroid and returns per-cluster sums, the sufficient
statistics for both update rules. A training loop is a generator that yields the centroids to
evaluate and receives the sums, so any number of loops can share each pass.
"""

import math
from collections.abc import Generator, Hashable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.errors import PythonException

from hearthmap.budget import MODEL_BUDGET
from hearthmap.centroids import Centroids
from hearthmap.functions.distance import match, silhouette
from hearthmap.functions.patterns import PatternedRows
from hearthmap.operators.blocks import FeatureBlocks

# Column indices of the sums matrix; the feature sums start at `_FEATURES`.
_MEMBERS, _MOVED_IN, _DISTANCE, _SQUARED_DISTANCE, _SILHOUETTE, _FEATURES = range(6)


class PassRequest(NamedTuple):
    """A request to evaluate centroids on one or more parts of the data.

    Reassignments are counted against the `previous` centroids. If `needs_distances` is false, the
    distance and silhouette sums may be NaN.
    """

    centroids: Centroids
    previous: Centroids | None = None
    part: int | tuple[int, ...] = 0
    needs_distances: bool = True


@dataclass(frozen=True, eq=False)
class ClusterSums:
    """Per-cluster aggregates from one pass, with one row per centroid."""

    matrix: np.ndarray

    @property
    def members(self) -> np.ndarray:
        return self.matrix[:, _MEMBERS].astype(np.int64)

    @property
    def moved_in(self) -> np.ndarray:
        """The number of members reassigned from another cluster; zero without previous centroids."""
        return self.matrix[:, _MOVED_IN].astype(np.int64)

    @property
    def inertia(self) -> np.ndarray:
        """The sum of squared distances within each cluster."""
        return self.matrix[:, _SQUARED_DISTANCE]

    @property
    def feature_sums(self) -> np.ndarray:
        return self.matrix[:, _FEATURES:]

    @property
    def n_rows(self) -> int:
        return int(self.members.sum())

    @property
    def mean_distance(self) -> float | None:
        return self._row_mean(_DISTANCE)

    @property
    def mean_squared_distance(self) -> float | None:
        return self._row_mean(_SQUARED_DISTANCE)

    @property
    def score(self) -> float | None:
        """The simplified silhouette score, or None if there are no rows or fewer than two centroids."""
        return self._row_mean(_SILHOUETTE) if len(self.matrix) > 1 else None

    def _row_mean(self, column: int) -> float | None:
        return math.fsum(self.matrix[:, column]) / self.n_rows if self.n_rows else None


class TrainingStep(NamedTuple):
    """The centroids after update `t` and the cluster sums for that update.

    For k-means, the sums are computed after the update; for a SOM, they are the input to the update.
    """

    t: int
    centroids: Centroids
    sums: ClusterSums


@dataclass(frozen=True, eq=False)
class FitResult:
    """The result of a training loop; `sums` evaluates the final centroids on all training rows.

    Intermediate steps are not stored; use an `on_step` callback to receive them.
    """

    centroids: Centroids
    sums: ClusterSums
    n_steps: int
    converged: bool = False
    seed_ids: tuple = ()


TrainingLoop = Generator[PassRequest, ClusterSums, FitResult]
Result = TypeVar("Result")


def tile_sums(
    tile: np.ndarray,
    weights: np.ndarray,
    metric: str,
    previous: np.ndarray | None = None,
) -> np.ndarray:
    """Compute the sums matrix for one tile, counting reassignments against the `previous` weights."""
    n_clusters = len(weights)
    labels, nearest_dist, second_dist = match(tile, weights, metric)
    previous_labels = labels if previous is None else match(tile, previous, metric)[0]
    row_stats = (
        None,
        labels != previous_labels,
        nearest_dist,
        nearest_dist * nearest_dist,
        silhouette(nearest_dist, second_dist),
    )
    membership = (labels == np.arange(n_clusters)[:, None]).astype(np.float64)
    totals = [np.bincount(labels, values, n_clusters) for values in row_stats]
    return np.column_stack([*totals, membership @ tile.T])


def pattern_sums(
    rows: PatternedRows,
    weights: np.ndarray,
    metric: str,
    previous: np.ndarray | None = None,
    needs_distances: bool = True,
) -> np.ndarray:
    """Compute the sums matrix for pattern-encoded rows; see `tile_sums`."""
    n_clusters = len(weights)
    totals = np.full((n_clusters, _FEATURES), np.nan)
    if needs_distances:
        labels, nearest_dist, second_dist = rows.match(weights, metric)
        row_stats = (
            nearest_dist,
            nearest_dist * nearest_dist,
            silhouette(nearest_dist, second_dist),
        )
        totals.T[_DISTANCE:] = [
            np.bincount(labels, values, n_clusters) for values in row_stats
        ]
    else:
        labels = rows.nearest(weights, metric)
    reassigned = (
        slice(0) if previous is None else labels != rows.nearest(previous, metric)
    )
    totals[:, _MEMBERS] = np.bincount(labels, minlength=n_clusters)
    totals[:, _MOVED_IN] = np.bincount(labels[reassigned], minlength=n_clusters)
    return np.hstack([totals, rows.feature_sums(labels, n_clusters)])


def compute_cluster_sums(
    blocks: FeatureBlocks, requests: Sequence[PassRequest]
) -> list[ClusterSums]:
    """Evaluate all requests in one pass, or in several if their weights exceed the model budget."""
    if (
        len(requests) > 1
        and sum(request.centroids.weights.size for request in requests)
        > MODEL_BUDGET.weights
    ):
        mid = len(requests) // 2
        return compute_cluster_sums(blocks, requests[:mid]) + compute_cluster_sums(
            blocks, requests[mid:]
        )

    requests_by_part = {}
    row_slices = []
    n_centroids = 0
    for centroids, previous, part, needs_distances in requests:
        row_slices.append(slice(n_centroids, n_centroids + len(centroids)))
        n_centroids += len(centroids)
        args = (centroids.weights, centroids.metric, previous and previous.weights)
        for part_id in np.ravel(part).tolist():
            requests_by_part.setdefault(part_id, []).append(
                (row_slices[-1], args, needs_distances)
            )

    def accumulate(
        acc: np.ndarray, rows: np.ndarray | PatternedRows, part: int
    ) -> None:
        for row_slice, args, needs_distances in requests_by_part[part]:
            if isinstance(rows, np.ndarray):
                acc[row_slice] += tile_sums(rows, *args)
            else:
                acc[row_slice] += pattern_sums(rows, *args, needs_distances)

    totals = blocks.sum(
        accumulate,
        (n_centroids, _FEATURES + len(blocks.features)),
        list(requests_by_part),
    )
    return [ClusterSums(totals[row_slice]) for row_slice in row_slices]


class SharedPassScheduler:
    """Advances multiple training loops in lockstep so that they share each pass over the data."""

    def __init__(self, blocks: FeatureBlocks):
        self._blocks = blocks
        self._waiting: dict[Hashable, tuple[TrainingLoop, PassRequest]] = {}
        self._ended: dict[Hashable, FitResult | Exception] = {}

    def __len__(self) -> int:
        return len(self._waiting) + len(self._ended)

    def add(self, key: Hashable, loop: TrainingLoop) -> None:
        self._resume(key, loop, None)

    def advance(self) -> dict[Hashable, FitResult | Exception]:
        """Run one pass and return the result or exception of each finished training loop.

        A loop whose request fails in a task finishes with that exception. If there are multiple
        requests and all of them fail, the failure is treated as systemic and raised.
        """
        if self._waiting:
            results = self._answers([request for _, request in self._waiting.values()])
            if len(results) > 1 and all(
                isinstance(result, Exception) for result in results
            ):
                raise results[0]
            waiting, self._waiting = self._waiting, {}
            for (key, (loop, _)), result in zip(waiting.items(), results):
                if isinstance(result, Exception):
                    self._ended[key] = result
                else:
                    self._resume(key, loop, result)
        finished, self._ended = self._ended, {}
        return finished

    def _answers(
        self, requests: Sequence[PassRequest]
    ) -> list[ClusterSums | Exception]:
        """Evaluate the requests as a batch, bisecting on error to isolate the failing ones."""
        try:
            return compute_cluster_sums(self._blocks, requests)
        except PythonException as error:
            mid = len(requests) // 2
            return (
                self._answers(requests[:mid]) + self._answers(requests[mid:])
                if mid
                else [error]
            )

    def _resume(
        self, key: Hashable, loop: TrainingLoop, sums: ClusterSums | None
    ) -> None:
        try:
            self._waiting[key] = loop, loop.send(sums)
        except StopIteration as stop:
            self._ended[key] = stop.value
        except Exception as error:
            self._ended[key] = error


def run_training_loops(
    blocks: FeatureBlocks, loops: Mapping[Hashable, TrainingLoop]
) -> dict:
    """Run training loops to completion using shared passes, raising the first error encountered."""
    scheduler = SharedPassScheduler(blocks)
    results = {}
    for key, loop in loops.items():
        scheduler.add(key, loop)
    while scheduler:
        for key, result in scheduler.advance().items():
            if isinstance(result, Exception):
                raise result
            results[key] = result
    return {key: results[key] for key in loops}


def run_training_loop(
    blocks: FeatureBlocks, loop: Generator[PassRequest, ClusterSums, Result]
) -> Result:
    """Run a single training loop to completion."""
    return run_training_loops(blocks, {None: loop})[None]
