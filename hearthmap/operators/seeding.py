"""Centroid initialization from random rows or from random points in the data's bounding box."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from hearthmap.centroids import Centroids
from hearthmap.errors import InputError
from hearthmap.functions import sql
from hearthmap.operators.sampling import RandomSampler
from hearthmap.operators.scaling import ValueRange, compute_value_ranges


class Seeds(NamedTuple):
    """Initial centroids and the ids of their source rows, in matching order."""

    centroids: Centroids
    row_ids: tuple = ()


def sample_seeds_from_rows(
    sampler: RandomSampler, features: Sequence[str], cluster_ids: dict[int, range]
) -> dict[int, Seeds]:
    """For each draw number, sample one distinct row per cluster id as its initial centroid."""
    sizes = {draw: len(ids) for draw, ids in cluster_ids.items()}
    samples = sampler.first_rows(
        sizes, [sql.name(sampler.id_column), sql.feature_vector(features)]
    )
    seeds = {}
    for draw, rows in samples.items():
        row_ids, vectors = zip(*rows)
        seeds[draw] = Seeds(Centroids(cluster_ids[draw], vectors, features), row_ids)
    return seeds


def compute_feature_bounds(
    df: DataFrame, features: Sequence[str]
) -> dict[str, ValueRange]:
    """Return the minimum and maximum of each feature over all rows."""
    bounds = compute_value_ranges(
        df, {feature: sql.name(feature) for feature in features}
    )
    if any(value_range.low is None for value_range in bounds.values()):
        raise InputError("cannot place centroids along a feature that has no values")
    return bounds


def sample_seeds_in_bounds(
    bounds: dict[str, ValueRange], cluster_ids: range, seed: int | Sequence[int]
) -> Seeds:
    """Initialize centroids by sampling each weight uniformly within its feature's bounds."""
    low, high = np.array(list(bounds.values())).T
    fractions = np.random.default_rng(seed).random((len(cluster_ids), len(bounds)))
    weights = np.minimum(low + fractions * (high - low), high)
    return Seeds(Centroids(cluster_ids, weights, tuple(bounds)))
