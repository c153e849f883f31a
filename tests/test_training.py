"""Tests for k-means, self-organizing maps (SOMs) and scoring on small datasets with known results."""

import math

import numpy as np
import pytest
from pytest import approx

from hearthmap import (
    Centroids,
    GroupedKMeans,
    InputError,
    KMeans,
    Lattice,
    SelfOrganizingMap,
    SettingsError,
    TrainingSet,
    assign_two,
    model_budget,
    silhouette_by_cluster,
    silhouette_score,
    trainer_for,
)
from hearthmap.functions import schedules
from hearthmap.operators.blocks import FeatureBlocks
from hearthmap.operators.evaluation import compute_label_agreement
from hearthmap.operators.minibatches import STEP_COLUMN, sample_minibatches
from hearthmap.operators.pairwise import pairwise_silhouette
from hearthmap.operators.sampling import RandomSampler
from hearthmap.sources.scratch import Workspace
from tests import brute_force
from tests.support import assert_same_rows, column, read_panel, read_weights

INITIAL_CENTROIDS = Centroids([1, 2], [[0, 0], [0, 2]], ("a", "b"))
CONVERGED_CENTROIDS = INITIAL_CENTROIDS.moved_to([[1 / 3, 2 / 3], [29 / 3, 29 / 3]])
FOUR_NODES = Centroids(range(4), [[0, 0], [0, 2], [9, 9], [10, 12]], ("a", "b"))


def drop_cached_blocks(spark) -> None:
    """Unpersist all cached RDDs to simulate losing every executor."""
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


def test_kmeans_stops_when_no_rows_are_reassigned(six_points):
    steps = []
    fit = KMeans(2, count_moves=True).fit(
        six_points, "id", start=INITIAL_CENTROIDS, on_step=steps.append
    )
    assert [step.sums.moved_in.sum() for step in steps] == [1, 0]
    assert steps[0].centroids.weights.tolist() == [[0.5, 0], [7.25, 7.75]]
    assert fit.centroids.weights == approx(CONVERGED_CENTROIDS.weights)
    assert fit.converged and fit.sums.score == approx(0.897456, abs=1e-6)


@pytest.mark.parametrize("max_iter", [0, 1])
def test_kmeans_respects_max_iter(six_points, max_iter):
    fit = KMeans(2, max_iter).fit(six_points, "id", start=INITIAL_CENTROIDS)
    assert fit.n_steps == max_iter and not fit.converged


def test_empty_cluster_centroid_is_unchanged(six_points):
    initial_centroids = Centroids([1, 2, 3], [[0, 0], [0, 2], [100, 100]], ("a", "b"))
    fit = KMeans(3).fit(six_points, "id", start=initial_centroids)
    assert fit.centroids.weights[2].tolist() == [100, 100]
    assert fit.sums.members.tolist() == [3, 3, 0]


def test_identical_rows_converge_in_one_iteration(spark):
    fit = KMeans(3).fit(spark.range(999).selectExpr("id", "0.1D AS x"), "id")
    assert fit.n_steps == 1 and fit.sums.members.tolist() == [999, 0, 0]
    assert fit.sums.score == 0


def test_cluster_sizes_are_logged_at_every_iteration(six_points, caplog):
    with caplog.at_level("INFO", "hearthmap"):
        KMeans(2, count_moves=True).fit(six_points, "id", start=INITIAL_CENTROIDS)
    assert caplog.messages == [
        "update 1 moved 1 rows; sizes {1: 3, 2: 3}",
        "update 2 moved 0 rows; sizes {1: 3, 2: 3}",
    ]


def test_seeds_are_sampled_from_rows_or_bounding_box(six_points):
    string_id_df = six_points.selectExpr("concat('p', id) AS id", "a", "b")
    points = {row.id: [row.a, row.b] for row in string_id_df.collect()}
    row_seeded_fit = KMeans(6, max_iter=0).fit(string_id_df, "id")
    assert sorted(row_seeded_fit.seed_ids) == sorted(points)
    assert row_seeded_fit.centroids.weights.tolist() == [
        points[i] for i in row_seeded_fit.seed_ids
    ]
    box_weights = (
        KMeans(50, max_iter=0, seeding="box").fit(string_id_df, "id").centroids.weights
    )
    assert (
        (box_weights >= 0).all()
        and (box_weights <= [10, 12]).all()
        and box_weights.std() > 2
    )


@pytest.mark.parametrize("trainer", [KMeans(2), SelfOrganizingMap(2, 1)])
@pytest.mark.parametrize("bad", [None, math.nan, math.inf])
def test_null_and_non_finite_features_are_rejected(spark, trainer, bad):
    df = spark.createDataFrame(enumerate([1.0, 2.0, bad]), "id int, x double")
    with pytest.raises(InputError, match="1 rows have null, NaN or infinite"):
        trainer.fit(df, "id")


@pytest.mark.parametrize("n_rows", [0, 6])
def test_fewer_rows_than_centroids_are_rejected(six_points, n_rows):
    with pytest.raises(InputError, match="cannot draw 7 rows"):
        KMeans(7).fit(six_points.limit(n_rows), "id")


def test_training_recovers_from_cache_loss(spark, six_points):
    fit = KMeans(2).fit(
        six_points,
        "id",
        start=INITIAL_CENTROIDS,
        on_step=lambda step: drop_cached_blocks(spark),
    )
    assert fit.centroids.weights == approx(CONVERGED_CENTROIDS.weights)


def test_training_does_not_leak_cached_rdds(spark, six_points):
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    initial_rdd_ids = set(get_cached_rdds())
    KMeans(2).fit(six_points, "id")
    assert set(get_cached_rdds()) <= initial_rdd_ids


@pytest.mark.parametrize(
    "value", ["id % 5", "rand(1)"], ids=["few levels", "continuous"]
)
def test_sums_match_with_and_without_partial_aggregation(spark, value):
    df = spark.range(0, 30_000, 1, 70).selectExpr(f"{value} AS x", "1 AS one")

    def accumulate(total, tile, part):
        total += tile.sum(axis=1)

    with FeatureBlocks(df, ["x", "one"]) as blocks:
        expected = approx(list(df.groupBy().sum().first()))
        assert blocks.sum(accumulate, (2,)) == expected
        assert blocks.sum(accumulate, (2,), max_fetch_bytes=16) == expected


def test_repartitioned_blocks_do_not_reread_source(spark, tmp_path):
    spark.range(0, 40_000, 1, 1).write.parquet(str(tmp_path / "rows"))

    def accumulate(total, tile, part):
        total += tile.sum()

    with FeatureBlocks(spark.read.parquet(str(tmp_path / "rows")), ["id"]) as blocks:
        (tmp_path / "rows").rename(tmp_path / "elsewhere")
        drop_cached_blocks(spark)
        assert blocks.sum(accumulate, (1,)) == sum(range(40_000))


def test_hexagonal_layout():
    assert Lattice(3, 2, "hexagonal").squared_distances()[0].tolist() == [
        0,
        1.25,
        4,
        1,
        3.25,
        5,
    ]
    assert Lattice(2, 2, "hexagonal").squared_distances()[0].tolist() == [
        0,
        1.25,
        1,
        1.25,
    ]
    influence = Lattice(3, 2, "hexagonal").influence(1.0)[0, :4]
    assert influence == approx([1, 0.535261, 0.135335, 0.606531], abs=1e-6)
    assert (Lattice(2, 2).influence(1e-200) == np.eye(4)).all()


def test_schedules():
    assert [schedules.get_schedule_factor("step", t, 4) for t in range(4)] == [
        1,
        0.75,
        0.5,
        0.25,
    ]
    assert schedules.get_schedule_factor("decay", 3, 4) == approx(0.472367, abs=1e-6)
    assert [
        schedules.get_schedule_factor(lambda t, n_steps: 0.1, t, 4) for t in range(2)
    ] == [1, 0.1]


@pytest.mark.parametrize(
    "settings, first_node, last_node, score",
    [
        ({"max_iter": 1}, (2.700479, 2.656439), (7.723076, 8.809979), 0.230914),
        (
            {"max_iter": 1, "topology": "hexagonal"},
            (2.979449, 2.967447),
            (7.204911, 8.223598),
            0.181311,
        ),
        ({"max_iter": 1, "sigma": 0}, (0.166667, 0), (10, 12), 0.862471),
        ({"max_iter": 2}, (2.335175, 2.238395), (8.099824, 8.920455), 0.348425),
        (
            {
                "max_iter": 2,
                "lr_func": "decay",
                "sigma_func": lambda t, n_steps: math.exp(-t / n_steps),
            },
            (2.324875, 2.242610),
            (8.015584, 8.775407),
            0.375419,
        ),
    ],
)
def test_som_weights(six_points, settings, first_node, last_node, score):
    fit = SelfOrganizingMap(2, 2, **settings).fit(six_points, "id", start=FOUR_NODES)
    assert fit.centroids.weights[[0, 3]] == approx(
        np.array([first_node, last_node]), abs=1e-6
    )
    assert fit.sums.score == approx(score, abs=1e-6)


def test_som_weights_are_unchanged_on_empty_input(six_points):
    fit = SelfOrganizingMap(2, 2).fit(six_points.limit(0), "id", start=FOUR_NODES)
    assert (
        fit.centroids.weights == FOUR_NODES.weights
    ).all() and fit.sums.score is None


@pytest.mark.parametrize("epochs, batch_size, n_steps", [(1, 4, 2), (6, 1, 36)])
def test_minibatches_match_batch_size(six_points, epochs, batch_size, n_steps):
    trainer = SelfOrganizingMap(2, 2, max_iter=epochs, batch_size=batch_size)
    history = []
    trainer.fit(six_points, "id", start=FOUR_NODES, on_step=history.append)
    assert [(step.t, step.sums.n_rows) for step in history] == [
        (t, batch_size) for t in range(1, n_steps + 1)
    ]
    assert len({step.sums.feature_sums.sum() for step in history}) > 1


def test_minibatch_scan_count_is_independent_of_step_count(spark):
    def count_scans_and_steps(batch_size: int) -> tuple[float, int]:
        rows_read = spark.sparkContext.accumulator(0)

        def track_rows_read(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        df = spark.range(0, 1010, 1, 1).selectExpr("id", "id % 7 AS a", "id % 11 AS b")
        trainer = SelfOrganizingMap(2, 2, max_iter=1, batch_size=batch_size)
        fit = trainer.fit(
            df.mapInArrow(track_rows_read, df.schema), "id", start=FOUR_NODES
        )
        return rows_read.value / 1010, fit.n_steps

    assert [count_scans_and_steps(size) for size in (505, 10)] == [(4, 2), (4, 101)]


def test_minibatches_are_uniform_independent_and_partition_invariant(spark):
    def count_batch_membership(n_partitions: int) -> np.ndarray:
        sampler = RandomSampler(
            spark.range(0, 1000, 1, n_partitions), "id", 1000, seed=5
        )
        counts = np.zeros((200, 1000))
        with Workspace(spark) as workspace:
            samples = sample_minibatches(sampler, 250, 200, workspace).toArrow()
        np.add.at(
            counts, (samples[STEP_COLUMN].to_numpy(), samples["id"].to_numpy()), 1
        )
        return counts

    counts = count_batch_membership(1)
    assert counts.max() == 1 and set(counts.sum(axis=1)) == {250}
    assert (count_batch_membership(5) == counts).all()
    assert counts.sum(axis=0).var() == approx(200 * 0.25 * 0.75, rel=0.2)
    assert (counts[1:] * counts[:-1]).sum(axis=1).mean() == approx(62.5, abs=2)


def test_rows_that_swap_clusters_count_as_reassigned(spark):
    points = np.array([[-9.0, -1], [3, -1], [9, 1], [-3, 1]])
    rows = [(i, *point) for i, point in enumerate(points.tolist())]
    df = spark.createDataFrame(rows, ["id", "a", "b"])
    fit = KMeans(2).fit(df, "id", start=INITIAL_CENTROIDS.moved_to([[0, -1], [0, 1]]))
    assert fit.n_steps == 2 and fit.centroids.weights.tolist() == [[-6, 0], [6, 0]]


def test_continuous_feature_does_not_upcast_other_cached_features(spark):
    flag_exprs = [f"(id + {n}) % 3 AS flag{n}" for n in range(60)]
    df = spark.range(0, 8000, 1, 8).selectExpr("rand(1) AS x", *flag_exprs)
    with FeatureBlocks(df, df.columns):
        latest_rdd_info = max(
            spark.sparkContext._jsc.sc().getRDDStorageInfo(), key=lambda rdd: rdd.id()
        )
        assert latest_rdd_info.memSize() < 1.2 * 8000 * (8 + len(flag_exprs))


def test_model_budget_is_configurable():
    with model_budget(weights=3, nodes=10_000):
        assert Lattice(100, 100).size == 10_000
        with pytest.raises(InputError, match="budget is 3 weights"):
            INITIAL_CENTROIDS.under("cosine")
    with pytest.raises(SettingsError, match="budget is 4096 nodes"):
        Lattice(100, 100)


def test_fit_all_matches_individual_fits(six_points):
    trainers = [
        KMeans(4),
        SelfOrganizingMap(2, 2, 3, metric="cosine"),
        SelfOrganizingMap(4, 1, 1),
    ]
    with TrainingSet(six_points, "id") as training_set:
        for trainer, shared_fit in zip(
            trainers, training_set.fit_all(trainers, FOUR_NODES)
        ):
            individual_fit = trainer.fit_on(training_set, FOUR_NODES)
            assert shared_fit.centroids.weights == approx(
                individual_fit.centroids.weights
            )


def test_trainer_for_accepts_run_record_parameters():
    assert trainer_for("som", {"k": 3}).lattice == Lattice(3, 3)
    assert trainer_for("som", {"k": 3, "w": 2, "h": 5}).lattice == Lattice(2, 5)
    for trainer in (
        KMeans(4, seed=2),
        SelfOrganizingMap(2, 3, metric="cosine", batch_size=9),
    ):
        assert trainer_for(trainer.params()["model_name"], trainer.params()) == trainer


@pytest.mark.parametrize(
    "model_name, params",
    [
        ("forest", {"k": 2}),
        ("kmeans", {}),
        ("kmeans", {"k": 0}),
        ("kmeans", {"k": 2, "sigma": 1}),
        ("som", {"w": 2}),
        ("som", {"k": 2, "topology": "torus"}),
        ("som", {"k": 2, "activation_distance": "hamming"}),
        ("som", {"k": 2, "lr_func": "cosine"}),
        ("som", {"k": 2, "sigma": -1}),
        ("som", {"k": 2, "batchSize": 0}),
    ],
)
def test_invalid_parameters_are_rejected(model_name, params):
    with pytest.raises(SettingsError):
        trainer_for(model_name, params)


def test_silhouettes(six_points):
    per_row = column(assign_two(six_points, CONVERGED_CENTROIDS, ["id"]), "silhouette")
    assert per_row == approx(
        [0.945478, 0.888605, 0.927381, 0.921584, 0.859919, 0.841767], abs=1e-6
    )
    assert silhouette_score(six_points, CONVERGED_CENTROIDS) == approx(
        0.897456, abs=1e-6
    )
    clusters = sorted(silhouette_by_cluster(six_points, CONVERGED_CENTROIDS).collect())
    assert [row.silhouette for row in clusters] == approx(
        [0.921456, 0.871980], abs=1e-6
    )
    assert clusters[0].score == approx(0.896718, abs=1e-6)


def test_single_centroid_has_no_silhouette(six_points):
    single_centroid = Centroids([1], [[0, 0]], ("a", "b"))
    assert silhouette_score(six_points, single_centroid) is None
    assert silhouette_by_cluster(six_points, single_centroid).first()[3:] == (None,) * 4
    assert tuple(pairwise_silhouette(six_points, single_centroid, "id").first()) == (
        1,
        6,
        0.0,
    )


def test_pairwise_silhouette_is_exact_for_small_clusters(six_points):
    points = np.array([row[1:] for row in sorted(six_points.collect())])
    labels = brute_force.nearest(points, FOUR_NODES.weights)
    silhouettes = brute_force.pairwise_silhouettes(points, labels)
    actual = column(
        pairwise_silhouette(six_points, FOUR_NODES, "id"), "silhouette", "cluster_id"
    )
    assert actual == approx(
        [silhouettes[labels == node].mean() for node in range(4)], abs=1e-6
    )


def test_pairwise_silhouette_accounts_for_outliers_among_duplicates(spark, medium_dir):
    panel = read_panel(medium_dir)[1]
    weights = read_weights(medium_dir, "kmeans_live")
    shifted_panel = np.minimum(panel + 0.1 * np.eye(68)[0], 1)
    old_labels = brute_force.nearest(panel, weights)
    new_labels = brute_force.nearest(shifted_panel, weights)
    boundary_idx = np.flatnonzero(old_labels != new_labels)[0]
    outliers = panel[
        np.isin(old_labels, [old_labels[boundary_idx], new_labels[boundary_idx]])
    ][:80]
    points = np.vstack([panel[boundary_idx], shifted_panel[boundary_idx], outliers])
    copies = np.array([10_000, 10_000] + [1] * 80)

    labels = brute_force.nearest(points, weights)
    same_cluster = labels[:, None] == labels
    weighted_distances = brute_force.distances(points, points) * copies
    a = (weighted_distances * same_cluster).sum(axis=1) / (same_cluster @ copies - 1)
    b = (weighted_distances * ~same_cluster).sum(axis=1) / (~same_cluster @ copies)
    silhouettes = (b - a) / np.maximum(a, b)
    expected = [
        np.average(silhouettes, weights=copies * (labels == label))
        for label in np.unique(labels)
    ]

    feature_cols = [f"x{index}" for index in range(68)]
    rows = [(i, int(copies[i]), *point) for i, point in enumerate(points.tolist())]
    df = spark.createDataFrame(rows, ["n", "copies", *feature_cols]).coalesce(1)
    df = df.selectExpr(
        "explode(sequence(n * 10000, n * 10000 + copies - 1)) AS id", *feature_cols
    )
    for seed in range(4):
        actual_df = pairwise_silhouette(
            df, Centroids(range(8), weights, feature_cols), "id", seed=seed
        )
        assert column(actual_df, "silhouette", "cluster_id") == approx(
            expected, abs=0.005
        )


def test_agreement_ignores_relabeling_and_handles_degenerate_clusterings(spark):
    cases = {
        "renumbered": ([1, 1, 2, 3], [7, 7, 5, 6]),
        "all together": ([1, 1, 1], [2, 2, 2]),
        "all apart": ([1, 2, 3], [4, 5, 6]),
        "one row": ([1], [1]),
        "split": ([0, 0, 1, 1], [0, 0, 1, 2]),
    }
    rows = [(name, *pair) for name, labels in cases.items() for pair in zip(*labels)]
    labels = spark.createDataFrame(rows, "name string, ours int, theirs int")
    actual = {
        row.name: row[2:]
        for row in compute_label_agreement(labels, "name", "ours", "theirs").collect()
    }
    assert actual.pop("one row") == (None, None)
    assert actual.pop("split") == approx((4 / 7, 0.75))
    assert set(actual.values()) == {(1, 1)}


def test_grouped_kmeans_distributed_fit_matches_single_task_fit(spark):
    df = spark.range(900).selectExpr(
        "id",
        "CASE WHEN id < 300 THEN 'hot' WHEN id < 500 THEN NULL ELSE string(id % 40) END AS team",
        "IF(id BETWEEN 300 AND 499, id % 2, pmod(hash(id), 1000) / 7) AS x",
        "IF(id BETWEEN 300 AND 499, 0, pmod(hash(id, 1), 1000) / 7) AS y",
    )
    single_task_rows, distributed_rows = (
        GroupedKMeans(3, max_task_values=limit)
        .fit_assign(df, "id", "team", ["x", "y"])
        .collect()
        for limit in (10_000, 100)
    )
    assert_same_rows(distributed_rows, single_task_rows)
    assert {row.n_clusters for row in distributed_rows if row.team is None} == {2}


def test_block_scan_limits_arrow_batch_size(spark, monkeypatch):
    df = spark.range(0, 100_000, 1, 1).selectExpr(
        *(f"rand({n}) AS f{n}" for n in range(16))
    )
    map_in_arrow = type(df).mapInArrow

    def check_batch_size(batch):
        if batch.nbytes > 4 << 20:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    def checked_map_in_arrow(input_df, func, schema):
        return map_in_arrow(
            input_df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    def count_rows(total, tile, part):
        total += tile.shape[1]

    monkeypatch.setattr(FeatureBlocks, "_share_out", lambda self, n_tasks: None)
    with FeatureBlocks(df, df.columns) as blocks:
        monkeypatch.setattr(type(df), "mapInArrow", checked_map_in_arrow)
        assert blocks.sum(count_rows, (1,)).tolist() == [100_000]
