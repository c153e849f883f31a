"""Estimate the standard pairwise silhouette without computing all pairwise distances.

Every row is scored. Its mean distance to a cluster is a weighted sum over a sample of that cluster's
members, called landmarks. A member's effect on that distance is bounded by its own distance from the
cluster mean, so its inclusion probability increases with that distance: rare, distant outliers are
always sampled. The weights are then calibrated to known population totals (Deville and
Särndal, 1992). Random half-samples estimate the standard error, and the sample grows until the error
is within tolerance. Distances to a cluster are exact if its size is at most half the landmark count.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmap.budget import MODEL_BUDGET
from hearthmap.centroids import Centroids
from hearthmap.errors import SettingsError, require_count
from hearthmap.functions import sql
from hearthmap.functions.distance import distance_to_centroids, match, tiles
from hearthmap.operators.sampling import uniform_hash_sql
from hearthmap.operators.totals import compute_cluster_sums_uncached, sum_over_tiles
from hearthmap.sources.tables import create_local_dataframe

_HALF_SAMPLES = 16
_STANDARD_ERRORS = 4
_CALIBRATED_DIRECTIONS = 8


class _Landmarks(NamedTuple):
    """Mean-centred landmarks, with one row of weights for the full sample and one per half-sample."""

    offsets: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class _ClusterStats:
    """Centroids, sizes, means and radii (mean distance to the mean) of the non-empty clusters."""

    model: Centroids
    sizes: np.ndarray
    means: np.ndarray
    radii: np.ndarray


def pairwise_silhouette(
    df: DataFrame,
    model: Centroids,
    id_column: str,
    landmarks: int = 256,
    tolerance: float = 0.02,
    seed: int = 0,
) -> DataFrame:
    """Return each `cluster_id`, its exact `members` count and estimated mean Euclidean `silhouette`.

    Starts with about `landmarks` samples per cluster and quadruples that number until four standard
    errors of every estimate are within `tolerance`. Raises `SettingsError` if the landmarks exceed
    the model budget first.
    """
    require_count("landmarks", landmarks, 1)
    sums = compute_cluster_sums_uncached(df, model.under("euclidean"))
    is_nonempty = sums.members > 0
    sizes = sums.members[is_nonempty]
    silhouettes = np.zeros(is_nonempty.sum())
    if len(sizes) > 1:
        nonempty_model = Centroids(
            model.ids[is_nonempty], model.weights[is_nonempty], model.features
        )
        stats = _compute_cluster_stats(
            df, nonempty_model, sizes, sums.feature_sums[is_nonempty] / sizes[:, None]
        )
        silhouettes = _estimate_silhouettes(
            df, stats, id_column, landmarks, tolerance, seed
        )
    records = zip(model.ids[is_nonempty], sizes, silhouettes)
    return create_local_dataframe(
        df.sparkSession, records, "cluster_id int, members long, silhouette double"
    )


def _compute_cluster_stats(
    df: DataFrame, model: Centroids, sizes: np.ndarray, means: np.ndarray
) -> _ClusterStats:
    def sum_distances(tile: np.ndarray) -> np.ndarray:
        labels = match(tile, model.weights, "euclidean")[0]
        return np.bincount(
            labels, distance_to_centroids(tile, means, labels, "euclidean"), len(sizes)
        )

    distance_sums = sum_over_tiles(df, model.features, sum_distances, sizes.shape)
    return _ClusterStats(
        model, sizes, means, np.maximum(distance_sums / sizes, np.finfo(float).tiny)
    )


def _estimate_silhouettes(
    df: DataFrame,
    stats: _ClusterStats,
    id_column: str,
    n_landmarks: int,
    tolerance: float,
    seed: int,
) -> np.ndarray:
    features = stats.model.features
    keyed_df = df.withColumn("_share", F.expr(uniform_hash_sql(id_column, seed)))
    while True:
        if (
            np.minimum(stats.sizes, n_landmarks).sum() * len(features)
            > MODEL_BUDGET.weights
        ):
            raise SettingsError(
                f"{n_landmarks} landmarks per cluster need a larger model budget"
            )
        landmarks = _sample_landmarks(
            keyed_df, stats, n_landmarks, np.random.default_rng(seed)
        )
        if all(len(cluster_landmarks.offsets) for cluster_landmarks in landmarks):
            estimate, *half_sample_estimates = _compute_mean_silhouettes(
                df, stats, landmarks
            )
            max_std_error = np.sqrt(
                np.square(np.subtract(half_sample_estimates, estimate)).mean(axis=0)
            ).max()
            if _STANDARD_ERRORS * max_std_error <= tolerance:
                return estimate
        n_landmarks *= 4


def _sample_landmarks(
    keyed_df: DataFrame,
    stats: _ClusterStats,
    n_landmarks: int,
    rng: np.random.Generator,
) -> list[_Landmarks]:
    """Collect a sample whose inclusion probabilities sum to at most `n_landmarks` per cluster."""
    model = stats.model
    n_features = len(stats.model.features)

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keyed_tile in tiles(batch.column(0), 1 + n_features):
                random_keys, tile = keyed_tile[0], keyed_tile[1:]
                labels = match(tile, model.weights, "euclidean")[0]
                distances = distance_to_centroids(
                    tile, stats.means, labels, "euclidean"
                )
                relative_distances = distances / stats.radii[labels]
                inclusion_probs = np.minimum(
                    1,
                    n_landmarks * (1 + relative_distances) / (2 * stats.sizes[labels]),
                )
                samples = np.vstack([random_keys, labels, inclusion_probs, tile])[
                    :, random_keys < inclusion_probs
                ]
                if samples.size:
                    yield pa.record_batch({"chosen": [samples.T.tobytes()]})

    vectors_df = keyed_df.selectExpr(sql.feature_vector(["_share", *model.features]))
    chunks = vectors_df.mapInArrow(sample_partition, "chosen binary").collect()
    samples = np.frombuffer(b"".join(chunk.chosen for chunk in chunks)).reshape(
        -1, 3 + n_features
    )
    samples = samples[np.argsort(samples[:, 0])]
    samples_by_cluster = (
        samples[samples[:, 1] == index] for index in range(len(model))
    )
    return [
        _calibrate_landmarks(
            cluster_samples[:, 3:], cluster_samples[:, 2], stats, index, rng
        )
        for index, cluster_samples in enumerate(samples_by_cluster)
    ]


def _calibrate_landmarks(
    members: np.ndarray,
    inclusion_probs: np.ndarray,
    stats: _ClusterStats,
    cluster_index: int,
    rng: np.random.Generator,
) -> _Landmarks:
    """Calibrate weights to the cluster's size, radius and mean along directions to nearby clusters."""
    offsets = members - stats.means[cluster_index]
    directions = stats.means - stats.means[cluster_index]
    cluster_distances = np.linalg.norm(directions, axis=1)
    nearest = np.argsort(cluster_distances)[1 : 1 + _CALIBRATED_DIRECTIONS]
    scaled_offsets = offsets / stats.radii[cluster_index]
    projections = scaled_offsets @ directions[nearest].T / cluster_distances[nearest]
    controls = np.column_stack(
        [
            np.ones(len(scaled_offsets)),
            np.linalg.norm(scaled_offsets, axis=1),
            projections,
        ]
    )
    known_means = np.append([1, 1], np.zeros(len(nearest)))

    signs = np.vstack(
        [
            np.zeros(len(inclusion_probs)),
            rng.choice([-1, 1], (_HALF_SAMPLES, len(inclusion_probs))),
        ]
    )
    weights = (1 + signs * np.sqrt(1 - inclusion_probs)) / (
        inclusion_probs * stats.sizes[cluster_index]
    )
    for weight_row in weights:
        weighted_controls = controls * (weight_row * (1 - inclusion_probs))[:, None]
        weight_row += (
            weighted_controls
            @ np.linalg.lstsq(
                controls.T @ weighted_controls,
                known_means - weight_row @ controls,
                1e-9,
            )[0]
        )
    return _Landmarks(offsets, weights)


def _compute_mean_silhouettes(
    df: DataFrame, stats: _ClusterStats, landmarks: Sequence[_Landmarks]
) -> np.ndarray:
    """Return mean silhouettes with one column per cluster.

    The first row uses all landmarks, and each remaining row uses one half-sample.
    """
    model, sizes = stats.model, stats.sizes

    def sum_silhouettes(tile: np.ndarray) -> np.ndarray:
        labels = match(tile, model.weights, "euclidean")[0]
        a, b = 0.0, np.inf
        for index, mean in enumerate(stats.means):
            distances = _compute_mean_distances(tile - mean[:, None], landmarks[index])
            a = np.where(labels == index, distances, a)
            b = np.where(labels == index, b, np.minimum(b, distances))
        a *= sizes[labels] / np.maximum(sizes[labels] - 1, 1)
        denominator = np.maximum(a, b)
        is_defined = (sizes[labels] > 1) & (denominator > 0)
        silhouettes = np.divide(
            b - a, denominator, out=np.zeros_like(a), where=is_defined
        )
        return silhouettes @ (labels[:, None] == np.arange(len(sizes)))

    return (
        sum_over_tiles(
            df, model.features, sum_silhouettes, (1 + _HALF_SAMPLES, len(sizes))
        )
        / sizes
    )


def _compute_mean_distances(points: np.ndarray, landmarks: _Landmarks) -> np.ndarray:
    """Estimate each point's mean distance to a cluster, bounded below by its distance to the mean."""
    squared_norms = np.einsum("fr,fr->r", points, points)
    squared_distances = (-2 * landmarks.offsets) @ points
    squared_distances += np.einsum("lf,lf->l", landmarks.offsets, landmarks.offsets)[
        :, None
    ]
    squared_distances += squared_norms
    distances = np.sqrt(
        np.maximum(squared_distances, 0, out=squared_distances), out=squared_distances
    )
    return np.maximum(landmarks.weights @ distances, np.sqrt(squared_norms))
