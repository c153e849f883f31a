"""Brute-force reference implementations of the clustering formulas, without optimizations."""

import math
from functools import reduce
from itertools import combinations

import numpy as np

SCHEDULES = {
    "constant": lambda t, steps: 1,
    "step": lambda t, steps: 1 - t / steps,
    "decay": lambda t, steps: math.exp(-t / steps),
}


def distances(
    rows: np.ndarray, weights: np.ndarray, metric: str = "euclidean"
) -> np.ndarray:
    """Return the (rows x centroids) distance matrix, accumulating terms in feature order."""

    def aggregate(term, combine=np.add):
        return reduce(combine, (term(x[:, None], w) for x, w in zip(rows.T, weights.T)))

    if metric == "cosine":
        norms = np.sqrt(aggregate(lambda x, w: x * x)) * np.sqrt(
            aggregate(lambda x, w: w * w)
        )
        return 1 - aggregate(lambda x, w: x * w) / (norms + 1e-8)
    if metric in ("manhattan", "chebyshev"):
        return aggregate(
            lambda x, w: abs(x - w), np.add if metric == "manhattan" else np.maximum
        )
    squared = aggregate(lambda x, w: (x - w) ** 2)
    return np.sqrt(squared) if metric == "euclidean" else squared


def nearest(rows, weights, metric: str = "euclidean") -> np.ndarray:
    return distances(rows, weights, metric).argmin(axis=1)


def members(rows, weights, metric: str = "euclidean") -> list[int]:
    return np.bincount(nearest(rows, weights, metric), minlength=len(weights)).tolist()


def inertia(rows, weights) -> float:
    return (distances(rows, weights).min(axis=1) ** 2).sum()


def silhouette(rows, weights, metric: str = "euclidean") -> float:
    sorted_dists = np.sort(distances(rows, weights, metric), axis=1)
    return np.mean([(b - a) / b if b else 0.0 for a, b in sorted_dists[:, :2]])


def mean(rows: np.ndarray) -> np.ndarray:
    """Return the column means, clipped so that the mean of identical values is exact."""
    return np.clip(rows.mean(axis=0), rows.min(axis=0), rows.max(axis=0))


def kmeans(rows, start, max_iter: int | None = None) -> list[np.ndarray]:
    """Run k-means and return the initial centroids followed by those after each iteration."""
    history = [np.array(start, float)]
    while max_iter is None or len(history) <= max_iter:
        labels = nearest(rows, history[-1])
        clusters = [rows[labels == index] for index in range(len(start))]
        history.append(
            np.array([mean(c) if len(c) else w for c, w in zip(clusters, history[-1])])
        )
        if (nearest(rows, history[-1]) == labels).all():
            break
    return history


def som_step(
    rows, weights, width, rate, sigma, topology="rectangular", metric="euclidean"
):
    coords = np.array(
        [(node % width, node // width) for node in range(len(weights))], float
    )
    if topology == "hexagonal":
        coords[(width - 1 - coords[:, 0]) % 2 == 0, 1] -= 0.5
    squared_dists = (
        (coords[nearest(rows, weights, metric)][:, None] - coords) ** 2
    ).sum(axis=2)
    influence = (
        np.exp(-squared_dists / (2 * sigma**2)) if sigma > 0 else squared_dists == 0
    )
    return weights + rate * (influence[:, :, None] * (rows[:, None] - weights)).mean(
        axis=0
    )


def som(
    rows,
    start,
    width,
    steps=5,
    sigma=1.0,
    lr_func="step",
    sigma_func="step",
    **step_kwargs
):
    """Train a SOM and return the initial weights followed by those after each step."""
    history = [np.array(start, float)]
    for t in range(math.ceil(steps)):
        rate = SCHEDULES[lr_func](t, steps)
        radius = sigma * SCHEDULES[sigma_func](t, steps)
        history.append(som_step(rows, history[-1], width, rate, radius, **step_kwargs))
    return history


def pairwise_silhouettes(rows, labels) -> np.ndarray:
    scores = []
    for row, label in zip(rows, labels):
        dists = np.linalg.norm(rows - row, axis=1)
        inter_cluster_dists = [
            dists[labels == other].mean() for other in set(labels) - {label}
        ]
        size = (labels == label).sum()
        a = dists[labels == label].sum() / max(1, size - 1)
        b = min(inter_cluster_dists, default=0)
        scores.append(
            (b - a) / max(a, b)
            if size > 1 and inter_cluster_dists and max(a, b)
            else 0.0
        )
    return np.array(scores)


def adjusted_rand(left, right) -> float:
    i, j = np.array(list(combinations(range(len(left)), 2))).T
    same_left = left[i] == left[j]
    same_right = right[i] == right[j]
    expected_index = same_left.mean() * same_right.mean()
    max_index = (same_left.mean() + same_right.mean()) / 2
    return ((same_left & same_right).mean() - expected_index) / (
        max_index - expected_index
    )
