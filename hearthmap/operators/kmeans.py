"""K-means using Lloyd's algorithm, which converges when no cluster assignment changes."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from hearthmap.centroids import Centroids
from hearthmap.errors import InputError, require_count
from hearthmap.functions.distance import match
from hearthmap.operators.passes import (
    ClusterSums,
    FitResult,
    PassRequest,
    TrainingStep,
    TrainingLoop,
)
from hearthmap.operators.training import StepCallback, Trainer

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class KMeans(Trainer):
    """K-means trainer with cluster ids 1 to `k`. `max_iter` caps the updates; None means no limit.

    With `count_moves`, each step's sums include the number of rows reassigned to each cluster,
    which doubles the cost of the nearest-centroid search.
    """

    k: int
    max_iter: int | None = None
    count_moves: bool = False

    def __post_init__(self):
        super().__post_init__()
        require_count("k", self.k, 1)
        if self.max_iter is not None:
            require_count("max_iter", self.max_iter, 0)

    @property
    def cluster_ids(self) -> range:
        return range(1, self.k + 1)

    def training(
        self, start: Centroids, on_step: StepCallback | None = None, steps_done: int = 0
    ) -> TrainingLoop:
        if len(start) != self.k:
            raise InputError(
                f"cannot continue {len(start)} centroids with k = {self.k}"
            )

        def log_step(step: TrainingStep) -> None:
            sizes = dict(zip(step.centroids.ids.tolist(), step.sums.members.tolist()))
            moves_message = (
                f" moved {step.sums.moved_in.sum()} rows" if self.count_moves else ""
            )
            _log.info("update %d%s; sizes %s", step.t, moves_message, sizes)
            if on_step:
                on_step(step)

        return train_lloyd(
            start,
            self.max_iter,
            log_step,
            steps_done=steps_done,
            count_moves=self.count_moves,
        )

    def params(self) -> dict:
        return {
            "model_name": "kmeans",
            "k": self.k,
            "maxIter": self.max_iter,
            "seed": self.seed,
            "seeding": self.seeding,
        }


def train_lloyd(
    start: Centroids,
    max_iter: int | None,
    on_step: StepCallback | None = None,
    part: int | tuple[int, ...] = 0,
    steps_done: int = 0,
    count_moves: bool = False,
) -> TrainingLoop:
    """Run Lloyd's algorithm until no assignment changes or step `max_iter` is reached.

    A single pass checks convergence for one update and computes the means for the next, without
    storing assignments. Changed cluster sizes indicate reassignments, and identical sums indicate
    none. Rows are also matched against the previous centroids only when the sizes match but the
    sums differ, or when `count_moves` is set.
    """
    centroids = start.under("euclidean")
    t = steps_done
    converged = False
    sums = yield PassRequest(centroids, part=part)
    while not converged and (max_iter is None or t < max_iter):
        prev_centroids = centroids
        prev_sums = sums
        t = t + 1
        centroids = update_centroids(prev_centroids, prev_sums)
        sums = yield PassRequest(
            centroids, prev_centroids if count_moves else None, part
        )
        if np.array_equal(sums.members, prev_sums.members):
            if not (
                count_moves or np.array_equal(sums.feature_sums, prev_sums.feature_sums)
            ):
                sums = yield PassRequest(centroids, prev_centroids, part)
            converged = not sums.moved_in.any()
        if on_step:
            on_step(TrainingStep(t, centroids, sums))
    return FitResult(centroids, sums, t, converged)


def update_centroids(centroids: Centroids, sums: ClusterSums) -> Centroids:
    """Move each centroid to the mean of its members.

    A centroid with zero inertia is left unchanged: either its cluster is empty, or all members
    equal it and averaging could only add floating-point error.
    """
    means = sums.feature_sums / np.maximum(sums.members, 1)[:, None]
    return centroids.moved_to(
        np.where(sums.inertia[:, None] > 0, means, centroids.weights)
    )


def group_centroids(
    model: Centroids,
    sizes: np.ndarray,
    initial_centroid_ids: Sequence[int],
    n_iter: int,
) -> np.ndarray:
    """Cluster the centroids with k-means weighted by `sizes` and return their 1-based group ids.

    Group centres are initialized from the centroids listed in `initial_centroid_ids`.
    """
    points = model.weights.T
    centres = model.weights[np.searchsorted(model.ids, initial_centroid_ids)]
    for _ in range(n_iter):
        labels = match(points, centres, "euclidean")[0]
        for label in np.unique(labels[sizes > 0]):
            is_member = labels == label
            centres[label] = np.average(
                model.weights[is_member], axis=0, weights=sizes[is_member]
            )
    return match(points, centres, "euclidean")[0] + 1
