"""Test distance metrics, tie-breaking and cluster assignment."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pytest import approx

from hearthmap import (
    Centroids,
    InputError,
    SettingsError,
    assign,
    assign_two,
    rank_centroids,
)
from hearthmap.functions.distance import (
    METRICS,
    distance_matrix,
    distance_to_centroids,
    match,
)
from tests import brute_force
from tests.support import column

# Use few distinct values so that rows and centroids often coincide or tie.
FEATURE_VALUES = st.sampled_from([0.0, 1.0, 0.5, 1 / 3, 2 / 3, 0.1, 1e-9])


@pytest.mark.parametrize(
    "metric, expected",
    [
        ("euclidean", 5),
        ("squared_euclidean", 25),
        ("cosine", 0.007722),
        ("manhattan", 7),
        ("chebyshev", 4),
    ],
)
def test_known_distances(metric, expected):
    actual = distance_matrix(np.array([[1.0], [2.0]]), np.array([[4.0, 6.0]]), metric)
    assert actual.item() == approx(expected, abs=1e-6)


def test_cosine_distance_to_zero_vector_and_to_self():
    zero_vector_distance, self_distance = distance_matrix(
        np.array([[0.0, 1.0], [0, 0]]), np.eye(2)[:1], "cosine"
    )[0]
    assert zero_vector_distance == 1
    assert self_distance == approx(1e-8, rel=1e-3)


@settings(deadline=None, database=None)
@given(
    rows=arrays(
        float, st.tuples(st.integers(1, 12), st.just(11)), elements=FEATURE_VALUES
    ),
    weights=arrays(
        float, st.tuples(st.integers(2, 5), st.just(11)), elements=FEATURE_VALUES
    ),
    metric=st.sampled_from(METRICS),
    offset=st.sampled_from([0.0, 1e7]),
)
def test_fast_match_finds_exact_nearest_centroid(rows, weights, metric, offset):
    rows, weights = rows + offset, weights + offset
    expected = brute_force.distances(rows, weights, metric)
    nearest_idx, nearest_dist, second_dist = match(rows.T.copy(), weights, metric)
    assert (nearest_idx == expected.argmin(axis=1)).all()
    assert np.column_stack([nearest_dist, second_dist]) == approx(
        np.sort(expected)[:, :2], rel=1e-7, abs=1e-15
    )
    assert (distance_matrix(rows.T, weights, metric).T == expected).all()
    assert (
        distance_to_centroids(rows.T, weights, nearest_idx, metric)
        == expected.min(axis=1)
    ).all()


def test_ties_resolve_to_lowest_id_regardless_of_centroid_order(six_points):
    model = Centroids([9, 4, 7], [[0, 0], [0, 0], [10, 10]], ("a", "b"))
    assert column(assign(six_points, model, ["id"]), "cluster_id") == [4, 4, 4, 7, 7, 7]
    ranked = rank_centroids(six_points.filter("id = 2"), model, ["id"])
    assert column(ranked, "cluster_id", order="r") == [4, 9, 7]


def test_features_are_matched_by_name(six_points):
    model = Centroids([1, 2], [[2, 0], [0, 1]], ("b", "a"))
    assert column(assign(six_points, model, ["id"]), "distance")[1:3] == [0, 0]


def test_one_feature_and_one_centroid(six_points):
    model = Centroids([1], [[1.0]], ("a",), "chebyshev")
    row = assign_two(six_points.filter("id = 4"), model, ["id"]).first()
    assert tuple(row) == (4, 1, 8.0, None, None, None)


def test_rows_with_null_or_non_finite_features_are_unassigned(spark):
    df = spark.createDataFrame(
        enumerate([1.0, None, math.nan, math.inf]), "id int, `a.b` double"
    )
    model = Centroids([1, 2], [[0.0], [1.5]], ("a.b",))
    assert column(assign(df, model, ["id"]), "cluster_id") == [2, None, None, None]
    assert column(rank_centroids(df, model, ["id"]), "id") == [0, 0]


def test_assignment_avoids_shuffle_and_prunes_columns(spark, small_dir, capsys):
    panel = spark.read.parquet(f"{small_dir}/panel_features.parquet")
    assign_two(
        panel, Centroids([1], [[0.5]], ("age_encode",)), ["universal_id"]
    ).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert "struct<universal_id:bigint,age_encode:double>" in plan


@pytest.mark.parametrize(
    "ids, weights",
    [([], []), ([1, 1], [[0], [1]]), ([1], [[math.nan]]), ([1], [[0, 1]])],
)
def test_invalid_models_are_rejected(ids, weights):
    with pytest.raises(InputError):
        Centroids(ids, weights, ("a",))


def test_model_and_table_must_have_the_same_features(six_points):
    model = Centroids([1], [[0, 0]], ("a", "c"))
    with pytest.raises(InputError, match="missing columns: c"):
        assign(six_points, model, ["id"])
    with pytest.raises(InputError, match="lacks the model's features: c"):
        model.aligned_with(["a"])
    with pytest.raises(InputError, match="no weights for: b"):
        model.aligned_with(["a", "b", "c"])
    with pytest.raises(SettingsError, match="unknown metric"):
        model.under("hamming")
