"""Compare passes over pattern-grouped rows with passes over dense tiles."""

import numpy as np
import pytest

from hearthmap import (
    Centroids,
    MapSearch,
    RunStore,
    SearchSpace,
    SelfOrganizingMap,
    TrainingSet,
)
from hearthmap.functions import patterns
from hearthmap.functions.distance import METRICS, distance_matrix
from hearthmap.functions.patterns import PatternedRows
from hearthmap.operators import passes
from hearthmap.operators.blocks import FeatureBlocks
from hearthmap.operators.passes import (
    ClusterSums,
    PassRequest,
    compute_cluster_sums,
    pattern_sums,
    tile_sums,
)
from hearthmap.sources.files import Location


def generate_encoded_tile(n_rows: int = 6000) -> np.ndarray:
    rng = np.random.default_rng(0)
    return np.array(
        [rng.integers(n, size=n_rows) / (n - 1) for n in [90, 7, 3, 3] + [2] * 16]
    )


@pytest.mark.parametrize("metric", METRICS)
@pytest.mark.parametrize("scale, shift", [(1, 0), (1e-25, 0), (1e25, 0), (1, 1e6)])
@pytest.mark.parametrize("n_continuous", [0, 1, 20])
def test_pattern_sums_match_tile_sums_including_ties(
    metric, scale, shift, n_continuous
):
    tile = generate_encoded_tile()
    rng = np.random.default_rng(1)
    tile[:n_continuous] = rng.normal(size=(n_continuous, tile.shape[1]))
    tile[:, -1] = 0
    tile = tile * scale + shift
    (patterned_rows,) = PatternedRows.of([tile])
    seeds = tile.T[[0, 1, 2, 2, 3, -1]]
    for weights in (
        seeds,
        seeds[:1],
        seeds + rng.normal(size=seeds.shape) * scale * 1e-9,
    ):
        expected = tile_sums(tile, weights, metric, weights[::-1])
        actual = pattern_sums(patterned_rows, weights, metric, weights[::-1])
        assert (actual[:, :2] == expected[:, :2]).all()
        np.testing.assert_allclose(actual, expected, rtol=1e-6)
        expected_labels = distance_matrix(tile, weights, metric).argmin(axis=0)
        assert (patterned_rows.nearest(weights, metric) == expected_labels).all()


def test_distances_are_computed_per_pattern_and_not_per_row(monkeypatch):
    tile = generate_encoded_tile(40_000)
    input_sizes = []

    def distance_matrix_spy(input_tile, weights, metric):
        input_sizes.append(input_tile.size)
        return distance_matrix(input_tile, weights, metric)

    monkeypatch.setattr(patterns, "distance_matrix", distance_matrix_spy)
    PatternedRows.of([tile])[0].match(
        np.random.default_rng(1).random((9, 20)), "manhattan"
    )
    assert 0 < sum(input_sizes) < tile.size / 20


def test_som_lean_training_requests_distances_only_for_final_scoring():
    tile = generate_encoded_tile(500)
    initial_centroids = Centroids(
        range(4), tile.T[:4], [f"f{n}" for n in range(len(tile))]
    )
    training = SelfOrganizingMap(2, 2, 3).lean_training(initial_centroids)
    sums = None
    distance_flags = []
    for _ in range(4):
        pass_request = training.send(sums)
        sums = ClusterSums(tile_sums(tile, pass_request.centroids.weights, "euclidean"))
        distance_flags.append(pass_request.needs_distances)
    assert distance_flags == [False, False, False, True]


def test_guided_search_uses_patterns_and_matches_tile_scores(
    spark, tmp_path, monkeypatch
):
    tile = generate_encoded_tile(2000)
    df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(tile.T.tolist())]
    ).coalesce(1)
    search = MapSearch(
        SearchSpace(maxIter=(1, 2)), n_trials=3, concurrency=2, guided=True
    )
    monkeypatch.setattr(passes, "tile_sums", None)
    with TrainingSet(df, "_1") as training_set:
        runs = search.run(training_set, RunStore(Location(spark, tmp_path)), "guided")
    for run in runs:
        expected = ClusterSums(
            tile_sums(tile, run.centroids.weights, run.centroids.metric)
        )
        assert run.details["members"] == expected.members.tolist()
        assert run.score == pytest.approx(expected.score)


@pytest.mark.parametrize("metric", METRICS)
@pytest.mark.parametrize("size", [3, 16, 21, 36])
def test_nearest_uses_low_precision_scores_and_recomputes_few_rows(
    metric, size, monkeypatch
):
    tile = generate_encoded_tile(40_000)
    recomputed_counts = []
    weights = np.random.default_rng(size).random((size, len(tile)))

    def match_spy(input_tile, weights, metric):
        recomputed_counts.append(input_tile.shape[1])
        return [distance_matrix(input_tile, weights, metric).argmin(axis=0)]

    monkeypatch.setattr(patterns, "match", match_spy)
    monkeypatch.setattr(PatternedRows, "_estimates", None)
    labels = PatternedRows.of([tile])[0].nearest(weights, metric)
    assert (labels == distance_matrix(tile, weights, metric).argmin(axis=0)).all()
    assert sum(recomputed_counts) < tile.shape[1] / 100


@pytest.mark.parametrize("last, runs_per_core", [("id % 11", 1), ("sqrt(id)", 2)])
def test_partitions_are_coalesced_into_few_batches_per_core(spark, last, runs_per_core):
    n_cores = spark.sparkContext.defaultParallelism
    ids_df = spark.range(0, 90_000 * n_cores, 1, 2 * n_cores + 1)
    df = ids_df.selectExpr(*(f"id % {n}" for n in (2, 3, 5, 7, 13)), last).toDF(
        *"abcdef"
    )
    tile = np.array(df.toArrow().columns, np.float64)
    centroids = Centroids(range(5), tile.T[:50_000:10_001], df.columns)

    def count_batches(acc, rows, part):
        acc += 1

    with FeatureBlocks(
        df, df.columns
    ) as blocks, blocks.patterned() as patterned_blocks:
        assert (
            n_cores
            <= patterned_blocks.sum(count_batches, (1,))
            <= runs_per_core * n_cores
        )
        (actual,) = compute_cluster_sums(
            patterned_blocks, [PassRequest(centroids, needs_distances=False)]
        )
    expected = ClusterSums(tile_sums(tile, centroids.weights, centroids.metric))
    assert (actual.members == expected.members).all()
    np.testing.assert_allclose(actual.feature_sums, expected.feature_sums)
