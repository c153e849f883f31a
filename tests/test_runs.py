"""Tests for tracked training runs and hyperparameter searches, including recovery and retries."""

import json
import re
from dataclasses import replace
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.errors import PythonException
from pytest import approx

from hearthmap import (
    FeatureSpec,
    InputError,
    KMeans,
    Location,
    MapSearch,
    RunStore,
    SearchSpace,
    SelfOrganizingMap,
    TrainingSet,
    train_run,
)
from hearthmap.operators import passes
from hearthmap.operators.passes import SharedPassScheduler
from hearthmap.plans import kmeans, runs
from hearthmap.plans.segmentation import segment_and_store
from hearthmap.sources.runs import Run
from hearthmap.sources.sinks import ParquetAppendTable, ParquetTable
from tests import brute_force
from tests.support import (
    Stopped,
    link_tables,
    read_frame,
    read_panel,
    stopping_at,
    to_feature_matrix,
    to_weight_matrix,
)

SMALL_SPACE = SearchSpace(w=(1, 3), h=(2, 3), maxIter=(1, 3))


@pytest.fixture
def store(spark, tmp_path) -> RunStore:
    return RunStore(Location(spark, tmp_path))


def get_file_mtimes(directory) -> dict:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


@pytest.mark.parametrize(
    "seconds, text", [(0, "0:00:00"), (61.9, "0:01:01"), (90000, "25:00:00")]
)
def test_runtime_formatting(seconds, text):
    start = datetime(2025, 1, 1)
    run = Run("e", "r", {}, started=start, ended=start + timedelta(seconds=seconds))
    assert run.runtime == text


def test_kmeans_training_run(spark, data_dir, tmp_path):
    rows = runs.kmeans_training_run(spark, data_dir, tmp_path).collect()
    ids, panel = read_panel(data_dir)
    steps = brute_force.kmeans(
        panel, [panel[ids.index(row.seed_id)] for row in rows], 30
    )
    assert np.array([row.weights for row in rows]) == approx(steps[-1])
    assert [row.members for row in rows] == brute_force.members(panel, steps[-1])
    assert rows[0][4:7] == (len(steps) - 1, len(ids), 6)
    assert rows[0].score == approx(brute_force.silhouette(panel, steps[-1]))

    (record,) = read_frame(tmp_path, "run_meta").itertuples()
    assert record.score == rows[0].score and json.loads(record.param)["k"] == 8
    assert re.fullmatch(r"\d+:\d\d:\d\d", record.runtime_timestamp)
    history = read_frame(tmp_path, "centroid_history").sort_values(["t", "cluster_id"])
    assert to_feature_matrix(history) == approx(np.vstack(steps[1:]))
    assert to_feature_matrix(read_frame(tmp_path, "run_centroids")) == approx(steps[-1])
    export_path = tmp_path / f"exports/{record.run_id}_cluster.csv"
    exported = np.loadtxt(export_path, delimiter=",", skiprows=1)
    assert exported[:, 1:].tolist() == [row.weights for row in rows]


def test_som_training_run_is_correct_and_idempotent(spark, data_dir, tmp_path):
    rows = runs.som_training_run(spark, data_dir, tmp_path).collect()
    ids, panel = read_panel(data_dir)
    weights = brute_force.som(
        panel, [panel[ids.index(row.seed_id)] for row in rows], 4
    )[-1]
    assert np.array([row.weights for row in rows]) == approx(weights)
    assert rows[0].score == approx(brute_force.silhouette(panel, weights))

    mtimes = get_file_mtimes(tmp_path)
    assert runs.som_training_run(spark, data_dir, tmp_path).collect() == rows
    assert get_file_mtimes(tmp_path) == mtimes


@pytest.mark.parametrize("writes_done", [1, 2])
def test_retry_after_partial_write_stores_run_once(six_points, store, writes_done):
    with stopping_at(ParquetAppendTable, "append", writes_done + 1), pytest.raises(
        Stopped
    ):
        train_run(six_points, "id", KMeans(2), store, "points")
    run = train_run(six_points, "id", KMeans(2), store, "points")
    assert store.records.read().count() == 1 and store.models.read().count() == 2
    assert store.histories["kmeans"].read().count() == 2 * run.details["updates"]


def test_runs_with_different_data_or_features_are_appended(six_points, store):
    dfs = [
        six_points,
        six_points.replace(12.0, 13.0),
        six_points.withColumnRenamed("a", "c"),
    ]
    trained = [train_run(df, "id", KMeans(2), store, "points") for df in dfs]
    loaded = store.load([run.run_id for run in trained])
    assert len(loaded) == 3
    for run in trained:
        model = loaded[run.run_id].centroids
        assert model.features == run.centroids.features
        assert (model.weights == run.centroids.weights).all()


def test_rejects_invalid_input_and_avoids_fingerprint_collisions(six_points, store):
    duplicated_df = six_points.union(six_points)
    other_df = six_points.replace(12.0, 13.0)
    with pytest.raises(InputError, match="id repeats 1"):
        train_run(duplicated_df, "id", KMeans(2), store, "points")
    for name in ("t", "Run_Id"):
        with pytest.raises(InputError, match=f"reserve: {name}"):
            train_run(
                six_points.withColumnRenamed("a", name),
                "id",
                KMeans(2),
                store,
                "points",
            )
    dfs = duplicated_df, other_df.union(other_df), duplicated_df.repartition(3)
    original, modified, repartitioned = (TrainingSet(df, "id") for df in dfs)
    with original, modified, repartitioned:
        assert modified.fingerprint != original.fingerprint == repartitioned.fingerprint


@pytest.mark.parametrize(
    "trainer",
    [KMeans(5), SelfOrganizingMap(2, 2, 6), SelfOrganizingMap(2, 2, 3, batch_size=100)],
)
def test_interrupted_run_resumes_from_history(spark, store, trainer, caplog):
    df = spark.range(0, 200, 1, 1).selectExpr("id", "sqrt(id) AS a", "id % 9 AS b")
    with stopping_at(SharedPassScheduler, "advance", 5), pytest.raises(Stopped):
        train_run(df, "id", trainer, store, "points")
    with caplog.at_level("INFO", "hearthmap"):
        run = train_run(df, "id", trainer, store, "points")
    assert int(re.search(r"\d+", caplog.messages[0])[0]) >= 3
    uninterrupted = trainer.fit(df, "id")
    assert run.centroids.weights == approx(uninterrupted.centroids.weights)
    assert run.details["updates"] == uninterrupted.n_steps
    assert run.details["seed_ids"] == list(uninterrupted.seed_ids)


def test_runs_with_uppercase_columns_are_stored_in_catalog(spark, six_points, tmp_path):
    spark.sql("CREATE DATABASE recorded")
    for df in (six_points.toDF("ID", "A", "B"), *[six_points.toDF("ID", "A", "C")] * 2):
        settings = {"id_column": "id", "database": "recorded"}
        result = runs.run_training(spark, df, "kmeans", {"k": 2}, tmp_path, **settings)
        assert sorted(row.members for row in result.collect()) == [3, 3]
    assert spark.table("recorded.run_meta").count() == 2 and not list(
        tmp_path.glob("*.parquet")
    )
    weight_counts = spark.sql(
        "SELECT count(a), count(b), count(c) FROM recorded.run_centroids"
    )
    assert weight_counts.first() == (4, 2, 2)


def test_schedules_with_same_name_produce_distinct_runs(six_points, store):
    schedules = (lambda t, max_iter: 1.0, lambda t, max_iter: 0.1)
    trainers = [
        SelfOrganizingMap(2, 1, max_iter=2, lr_func=schedule) for schedule in schedules
    ]
    fast, slow = (
        train_run(six_points, "id", trainer, store, "points") for trainer in trainers
    )
    assert fast.params == slow.params and fast.score != slow.score


def test_model_family_comparison_is_correct_and_idempotent(spark, small_dir, tmp_path):
    rows = sorted(
        runs.model_family_comparison(spark, small_dir, tmp_path, max_iter=3).collect()
    )
    assert {row.topology for row in rows} == {None, "rectangular", "hexagonal"}
    assert sorted(row.score_rank for row in rows) == [1, 2, 3]
    centroids = read_frame(tmp_path, "run_centroids")
    for row in rows:
        weights = to_feature_matrix(centroids[centroids["run_id"] == row.run_id])
        assert row.is_complete and len(weights) == 9
        assert row.score == approx(
            brute_force.silhouette(read_panel(small_dir)[1], weights)
        )
    (parent_run_id,) = read_frame(tmp_path, "parent_runs")["run_id"]
    assert set(read_frame(tmp_path, "run_meta")["parent_run_id"]) == {parent_run_id}
    histories = (
        read_frame(tmp_path, f"{kind}_history") for kind in ("centroid", "map")
    )
    assert list(map(len, histories)) == [27, 54]
    rerun_df = runs.model_family_comparison(spark, small_dir, tmp_path, max_iter=3)
    assert sorted(rerun_df.collect()) == rows


def test_history_keeps_earlier_runs(spark, small_dir, tmp_path):
    for _ in range(2):
        kmeans.kmeans_fit_history(spark, small_dir, tmp_path, max_iter=2)
    assert list(read_frame(tmp_path, "centroid_history").groupby("run_id").size()) == [
        16,
        16,
    ]


def test_resume_completes_interrupted_runs_exactly_once(spark, small_dir, tmp_path):
    rows = runs.kmeans_resume_stopped_runs(spark, small_dir, tmp_path).collect()
    old = (
        read_frame(small_dir, "centroid_history")
        .drop_duplicates()
        .sort_values("cluster_id")
    )
    new = read_frame(tmp_path, "centroid_history")
    interrupted_ids = set(old["run_id"]) - set(
        read_frame(small_dir, "run_meta")["run_id"]
    )
    assert {row.run_id for row in rows} == interrupted_ids
    assert set(read_frame(tmp_path, "run_meta")["run_id"]) == interrupted_ids
    for run_id in interrupted_ids:
        history, run_rows = old[old["run_id"] == run_id], [
            r for r in rows if r.run_id == run_id
        ]
        k = history["cluster_id"].nunique()
        last_iter = max(t for t, step in history.groupby("t") if len(step) == k)
        initial_weights = to_feature_matrix(history[history["t"] == last_iter])
        steps = brute_force.kmeans(
            read_panel(small_dir)[1], initial_weights, 20 - last_iter
        )
        assert to_weight_matrix(run_rows) == approx(steps[-1])
        assert {row[4:] for row in run_rows} == {
            (last_iter, last_iter + len(steps) - 1)
        }
        row_counts = new[new["run_id"] == run_id].groupby("t").size()
        assert dict(row_counts) == dict.fromkeys(range(1, last_iter + len(steps)), k)

    mtimes = get_file_mtimes(tmp_path)
    rerun_rows = runs.kmeans_resume_stopped_runs(spark, small_dir, tmp_path).collect()
    assert sorted(rerun_rows) == sorted(rows)
    assert get_file_mtimes(tmp_path) == mtimes


def test_run_resumed_at_max_iter_completes_without_updates(spark, small_dir):
    rows = runs.kmeans_resume_stopped_runs(spark, small_dir, max_iter=1).collect()
    assert rows and all(row.final_t == row.resumed_from for row in rows)


def test_som_parameter_search(spark, small_dir, tmp_path):
    rows = runs.som_parameter_search(spark, small_dir, tmp_path).collect()
    ids, panel = read_panel(small_dir)
    assert sorted(row.trial for row in rows) == list(range(30))
    assert len({row[1:10] for row in rows}) == 30
    assert [row.score_rank for row in sorted(rows, key=lambda r: -r.score)] == list(
        range(1, 31)
    )
    for row in rows:
        assert (
            2 <= min(row.w, row.h)
            and max(row.w, row.h) <= 6
            and 15 <= row.max_iter <= 30
        )
        assert (
            0 <= row.sigma <= 0.75
            and row.lr == 1
            and len(set(row.seed_ids)) == row.w * row.h
        )
        assert row.score == approx(
            brute_force.silhouette(panel, np.array(row.weights), row.metric)
        )
        seeds = [panel[ids.index(seed_id)] for seed_id in row.seed_ids]
        params = (row.w, row.max_iter, row.sigma, row.lr_func, row.sigma_func)
        steps = brute_force.som(
            panel, seeds, *params, topology=row.topology, metric=row.metric
        )
        assert np.array(row.weights) == approx(steps[-1], abs=1e-9)

    records = read_frame(tmp_path, "run_meta")
    assert records["parent_run_id"].nunique() == 1
    assert len(list(tmp_path.glob("exports/*.csv"))) == 30
    best = min(rows, key=lambda row: row.score_rank)
    assignments = sorted(
        runs.best_run_assign(spark, small_dir, runs_dir=tmp_path).collect()
    )
    expected = brute_force.nearest(panel, np.array(best.weights), best.metric)
    assert [row.cluster_id for row in assignments] == expected.tolist()


def test_search_records_failed_trials_and_continues(six_points, store):
    with TrainingSet(six_points, "id") as data:
        trials = MapSearch(SMALL_SPACE, n_trials=16).run(data, store, "points")
    too_large = [run.params["w"] * run.params["h"] > 6 for run in trials]
    assert any(too_large) and [run.score is None for run in trials] == too_large
    assert store.records.read().filter("error LIKE '%cannot seed%'").count() == sum(
        too_large
    )


@pytest.mark.parametrize("guided", [False, True])
def test_resumed_search_skips_completed_trials(six_points, store, guided):
    search = MapSearch(SMALL_SPACE, n_trials=10, concurrency=2, guided=guided)
    with TrainingSet(six_points, "id") as data:
        with stopping_at(SharedPassScheduler, "advance", 8), pytest.raises(Stopped):
            search.run(data, store, "points")
        completed = {
            row.run_id: row.end_timestamp for row in store.records.read().collect()
        }
        trials = search.run(data, store, "points")
    assert 0 < len(completed) < 10 == store.records.read().count()
    assert completed.items() <= {run.run_id: run.ended for run in trials}.items()


def test_default_search_resumes_from_interrupted_pass(spark, tmp_path):
    df = spark.range(0, 80, 1, 1).selectExpr(
        "'p' || id AS Name", "sqrt(id) AS a", "id % 9 AS b"
    )

    def run_search(subdir: str) -> list:
        return runs.run_parameter_search(
            spark, df, MapSearch(), tmp_path / subdir, "name"
        ).collect()

    with stopping_at(SharedPassScheduler, "advance", 11), pytest.raises(Stopped):
        run_search("stopped")
    assert set(read_frame(tmp_path / "stopped", "run_progress")["t"]) == {10}
    with stopping_at(SharedPassScheduler, "advance", 22):
        resumed = run_search("stopped")
    assert resumed == run_search("unbroken")


def test_task_failure_is_isolated_to_its_trial(six_points, store, monkeypatch):
    original_tile_sums = passes.tile_sums

    def fail_on_cosine(tile, weights, metric, previous):
        if metric == "cosine":
            raise MemoryError("made up for the test")
        return original_tile_sums(tile, weights, metric, previous)

    monkeypatch.setattr(passes, "tile_sums", fail_on_cosine)
    space = SearchSpace(
        (1, 2), (2, 2), (1, 2), activation_distance=("cosine", "manhattan")
    )
    with TrainingSet(six_points.coalesce(1), "id") as data:
        trials = MapSearch(space, n_trials=4).run(data, store, "points")
        with pytest.raises(PythonException, match="made up"):
            MapSearch(replace(space, activation_distance=("cosine",)), 2).run(
                data, store, "points"
            )
    outcomes = {
        (run.params["activation_distance"], "made up" in str(run.error))
        for run in trials
    }
    assert outcomes == {("cosine", True), ("manhattan", False)}
    assert store.records.read().count() == 4


def test_guided_search_outperforms_random_search():
    def get_second_half_mean_score(guided: bool, seed: int) -> float:
        rng, trials = np.random.default_rng(seed), []
        for _ in range(30):
            params = SearchSpace().propose(trials if guided else [], rng)
            score = (
                (params["activation_distance"] == "cosine")
                - params["sigma"]
                - params["w"] / 6
            )
            trials.append(Run("e", "r", params, score=score))
        return np.mean([run.score for run in trials[15:]])

    gains = [
        get_second_half_mean_score(True, seed) - get_second_half_mean_score(False, seed)
        for seed in range(10)
    ]
    assert min(gains) > 0 and np.mean(gains) > 0.5


def test_som_guided_search(spark, small_dir):
    rows = runs.som_guided_search(spark, small_dir, n_trials=14).collect()
    assert len({row[1:10] for row in rows}) == 14
    for row in rows:
        score = brute_force.silhouette(
            read_panel(small_dir)[1], np.array(row.weights), row.metric
        )
        assert row.score == approx(score)


def test_best_run_assign_is_empty_without_scored_runs(spark, small_dir, tmp_path):
    input_dir = link_tables(
        small_dir, tmp_path / "data", "run_centroids", "panel_features"
    )
    unscored_df = spark.read.parquet(f"{small_dir}/run_meta.parquet").filter(
        "score IS NULL"
    )
    unscored_df.write.parquet(f"{input_dir}/run_meta.parquet")
    assert runs.best_run_assign(spark, input_dir).count() == 0


def test_best_run_assign_filters_by_experiment(spark, small_dir):
    runs_df = runs.run_leaderboard(spark, small_dir).filter(
        "is_complete AND model_name = 'kmeans'"
    )
    best = runs_df.orderBy(runs_df.score.desc(), "run_id").first()
    assignments = runs.best_run_assign(spark, small_dir, experiment=best.experiment_id)
    assert assignments.first()[1:3] == (best.run_id, "euclidean")


def test_best_run_assign_rejects_missing_feature_column(spark, small_dir, tmp_path):
    panel = spark.read.parquet(f"{small_dir}/panel_features.parquet")
    panel.drop("age_encode").write.parquet(str(tmp_path / "panel_features.parquet"))
    with pytest.raises(InputError, match="age_encode"):
        runs.best_run_assign(spark, tmp_path, runs_dir=small_dir)


def test_segmentation_reruns_only_incomplete_or_stale_stages(six_points, tmp_path):
    def segment(df, k):
        return segment_and_store(
            df, FeatureSpec("id", scale=["a", "b"]), KMeans(k), tmp_path
        )

    with stopping_at(ParquetTable, "replace", 2), pytest.raises(Stopped):
        segment(six_points, 2)
    mtimes = get_file_mtimes(tmp_path)
    assert segment(six_points, 2).segments.count() == 6
    added = get_file_mtimes(tmp_path).items() - mtimes.items()
    assert added and all(tmp_path / "segments" in path.parents for path, _ in added)

    feature_mtimes = get_file_mtimes(tmp_path / "features")
    assert segment(six_points, 3).segments.select("cluster_id").distinct().count() == 3
    assert get_file_mtimes(tmp_path / "features") == feature_mtimes
    assert segment(six_points.filter("id > 1"), 3).segments.count() == 5
