"""Test model validation, comparison, promotion and reuse against brute-force implementations."""

import json
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from hearthmap import Location, MapSearch, SearchSpace
from hearthmap.operators.passes import SharedPassScheduler
from hearthmap.operators.renumbering import solve_linear_assignment
from hearthmap.operators.validation import cross_validate
from hearthmap.plans import kmeans, refresh, runs, segmentation, segments
from hearthmap.sources.schemas import (
    FEED_FEATURES,
    MEAN_FILLED_COLUMNS,
    ONE_HOT_COLUMNS,
)
from tests import brute_force
from tests.support import (
    Stopped,
    link_tables,
    read_frame,
    read_panel,
    read_weights,
    stopping_at,
    to_feature_matrix,
)


def test_attribute_ablation_matches_brute_force(spark, data_dir):
    (_, vectors), live_weights = read_panel(data_dir), read_weights(
        data_dir, "kmeans_live"
    )
    labels = brute_force.nearest(vectors, live_weights)
    rows = segments.segment_attribute_reliance(spark, data_dir).collect()
    assert len(rows) == 34 * len(set(labels))
    for row in rows:
        ablated_prefixes = (
            f"{row.attribute_name}_encode",
            f"{row.attribute_name}_onehot_",
        )
        feature_mask = [
            not feature.startswith(ablated_prefixes) for feature in FEED_FEATURES
        ]
        members = vectors[labels == row.cluster_id - 1]
        ablated_inputs = members[:, feature_mask], live_weights[:, feature_mask]
        assert row.members == len(members)
        assert (
            row.moved
            == (brute_force.nearest(*ablated_inputs) != row.cluster_id - 1).sum()
        )
        assert row.score == approx(brute_force.silhouette(members, live_weights))
        assert row.score_without == approx(brute_force.silhouette(*ablated_inputs))


def test_cross_validation_excludes_holdout_fold_from_training(spark, small_dir):
    ids, vectors = read_panel(small_dir)
    rows = kmeans.kmeans_holdout_score(
        spark, small_dir, largest_k=4, max_iter=6
    ).collect()
    assert sorted(row[:2] for row in rows) == [
        (k, fold) for k in (2, 3, 4) for fold in range(5)
    ]
    for row in rows:
        is_holdout = np.array(ids) % 5 == row.fold
        seed_indices = np.searchsorted(ids, row.seed_ids)
        assert len(set(seed_indices)) == row.k and not is_holdout[seed_indices].any()
        *history, weights = brute_force.kmeans(
            vectors[~is_holdout], vectors[seed_indices], 6
        )
        assert row.updates == len(history) and np.array(row.weights) == approx(weights)
        for split, split_vectors in (
            ("train", vectors[~is_holdout]),
            ("holdout", vectors[is_holdout]),
        ):
            assert row[f"{split}_rows"] == len(split_vectors)
            assert row[f"{split}_score"] == approx(
                brute_force.silhouette(split_vectors, weights)
            )
            assert row[f"{split}_cost"] == approx(
                brute_force.inertia(split_vectors, weights) / len(split_vectors)
            )
        fold_scores = [other.holdout_score for other in rows if other.fold == row.fold]
        assert row.is_best == (row.holdout_score == max(fold_scores))


def test_cross_validation_handles_empty_folds_and_insufficient_rows(six_points):
    cv_results = cross_validate(
        six_points.where("id IN (1, 2, 4)"), "id", [2, 3], n_folds=3
    )
    assert sorted(cv_results) == [(2, 0), (2, 2), (3, 0)]
    assert (
        cv_results[2, 0].holdout.score is None and cv_results[2, 2].holdout.n_rows == 1
    )


@pytest.mark.parametrize("highest", [2, 1000])
def test_linear_assignment_maximizes_overlap(highest):
    rng = np.random.default_rng(highest)
    for size in rng.integers(1, 7, 150):
        overlap = rng.integers(0, highest, (size, size))
        row_indices = np.arange(size)
        assignment = solve_linear_assignment(overlap)
        assert sorted(assignment) == list(row_indices)
        max_overlap = (
            overlap[row_indices, list(permutations(row_indices))].sum(axis=1).max()
        )
        assert overlap[row_indices, assignment].sum() == max_overlap


@pytest.mark.parametrize(
    "spread, max_iter, promoted", [(1.0, 0, False), (0.01, 4, True)]
)
def test_challenger_is_promoted_only_if_it_outperforms_live_model(
    spark, small_dir, tmp_path, spread, max_iter, promoted
):
    data_dir = link_tables(
        small_dir, tmp_path / "data", "panel_features", "feature_updates"
    )
    models = read_frame(small_dir, "saved_models")
    models[list(FEED_FEATURES)] *= spread
    models.to_parquet(f"{data_dir}/saved_models.parquet")
    updates = read_frame(data_dir, "feature_updates").dropna()
    valid_updates = updates[(abs(to_feature_matrix(updates) - 0.5) <= 0.5).all(axis=1)]
    sorted_updates = valid_updates.sort_values(["updated_at", "update_id"]).astype(
        {"universal_id": int}
    )
    versions = pd.concat([read_frame(data_dir, "panel_features"), sorted_updates])
    latest_records = versions.drop_duplicates("universal_id", keep="last").sort_values(
        "universal_id"
    )
    vectors = to_feature_matrix(latest_records)
    live_weights = read_weights(data_dir, "kmeans_live")

    report_df = refresh.segments_retrain_and_promote(
        spark, data_dir, tmp_path, max_iter=max_iter
    )
    report = report_df.orderBy("universal_id").toPandas()
    seed_indices = report["seed_of"].dropna().sort_values().index
    challenger_weights = brute_force.kmeans(vectors, vectors[seed_indices], max_iter)[
        -1
    ]
    live_labels, challenger_labels = (
        brute_force.nearest(vectors, weights)
        for weights in (live_weights, challenger_weights)
    )
    overlap = np.bincount(challenger_labels * 8 + live_labels, minlength=64).reshape(
        8, 8
    )
    n_matching = (report["challenger_cluster_id"] == report["live_cluster_id"]).sum()
    assert (
        n_matching == overlap[range(8), list(permutations(range(8)))].sum(axis=1).max()
    )
    assert (report["live_cluster_id"] == live_labels + 1).all() and (
        report["promoted"] == promoted
    ).all()
    assert report["live_score"][0] == approx(
        brute_force.silhouette(vectors, live_weights)
    )
    assert report["challenger_score"][0] == approx(
        brute_force.silhouette(vectors, challenger_weights)
    )

    serving_weights = to_feature_matrix(
        pd.read_parquet(tmp_path / "model_in_service").sort_values("cluster_id")
    )
    published_labels = pd.read_parquet(tmp_path / "segments").sort_values(
        "universal_id"
    )["cluster_id"]
    assert published_labels.tolist() == report["cluster_id"].tolist()
    assert (
        published_labels.tolist()
        == (brute_force.nearest(vectors, serving_weights) + 1).tolist()
    )
    assert read_frame(tmp_path, "run_meta")["score"].item() == approx(
        report["challenger_score"][0]
    )


def test_new_records_are_assigned_using_saved_segmentation(spark, small_dir, tmp_path):
    result = (
        segmentation.segment_new_rows(spark, small_dir, tmp_path)
        .orderBy("update_id")
        .toPandas()
    )
    households = read_frame(small_dir, "households")
    means = households[list(MEAN_FILLED_COLUMNS)].mean()
    updates = read_frame(small_dir, "household_updates").drop_duplicates("update_id")
    updates, households = updates.sort_values("update_id").fillna(
        means
    ), households.fillna(means)
    rank_columns = [*MEAN_FILLED_COLUMNS, *households.filter(like="_interest")]
    unseen_counts = sum(
        ~updates[name].isin(households[name]) for name in rank_columns
    ) + sum(
        ~updates[name].isin(households[name]) & updates[name].notna()
        for name in ONE_HOT_COLUMNS
    )
    assert (
        result["unseen_count"].tolist() == unseen_counts.tolist()
        and unseen_counts.any()
    )

    mtimes_before = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    households_df = spark.read.parquet(f"{small_dir}/households.parquet")
    reassigned_df = segmentation.segment_new_rows(
        spark,
        "absent",
        tmp_path,
        households_df.selectExpr("*", "universal_id AS update_id"),
    )
    columns = ["universal_id", "cluster_id", "distance", "feature_norm"]
    published_df = spark.read.parquet(str(tmp_path / "segments")).select(columns)
    assert sorted(reassigned_df.select(columns).collect()) == sorted(
        published_df.collect()
    )
    assert mtimes_before == {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")
    }
    _, run = segmentation.load_segmentation(Location(spark, tmp_path))
    assert list(result["seed_ids"][0]) == run.details["seed_ids"]


def test_catalog_search_runs_som_and_kmeans_trials(spark, data_dir, tmp_path):
    result_df = runs.catalog_experiment_search(
        spark, data_dir, tmp_path, n_maps=1, largest_k=3
    )
    parent, *trials = result_df.orderBy("trial").collect()
    features = pd.read_parquet(tmp_path / "catalog/household_features").set_index(
        "UNIVERSAL_ID"
    )
    vectors = features.to_numpy(float)
    assert [value for value in parent if value is not None] == [
        parent.run_id,
        "search",
        len(vectors),
    ]
    assert [row.model_name for row in trials] == ["som", "kmeans", "kmeans"]
    assert trials[0].history_steps is None
    for trial_index, row in enumerate(trials):
        assert (row.trial, row.parent_run_id) == (trial_index, parent.run_id)
        metric = json.loads(row.param).get("activation_distance", "euclidean")
        assert row.score == approx(
            brute_force.silhouette(vectors, np.array(row.weights), metric)
        )
        assert (tmp_path / f"exports/{row.run_id}_cluster.csv").exists()
    for row in trials[1:]:
        *history, weights = brute_force.kmeans(vectors, features.loc[row.seed_ids], 15)
        assert row.history_steps == len(history) and np.array(row.weights) == approx(
            weights
        )


def test_interrupted_catalog_search_preserves_history_and_failed_trials(
    spark, six_points, tmp_path
):
    spark.sql("CREATE DATABASE compared")
    six_points.toDF("Id", "A", "b").write.saveAsTable("compared.points")
    kmeans_trials = [{"model_name": "kmeans", "k": k, "maxIter": 9} for k in (2, 3, 7)]
    search = MapSearch(
        SearchSpace((2, 2), (2, 2), (3, 3)), n_trials=1, fixed_trials=kmeans_trials
    )
    search_args = spark, "COMPARED.Points", "ID", "compared", search, tmp_path
    with stopping_at(SharedPassScheduler, "advance", 3), pytest.raises(Stopped):
        runs.run_catalog_search(*search_args)
    _, _, *completed, failed = (
        runs.run_catalog_search(*search_args).orderBy("trial").collect()
    )
    points = np.array(sorted(six_points.collect()))[:, 1:]
    for row in completed:
        *history, weights = brute_force.kmeans(
            points, points[np.array(row.seed_ids) - 1]
        )
        assert row.history_steps == len(history) and np.array(row.weights) == approx(
            weights
        )
    assert (failed.trial, failed.weights, failed.score, failed.history_steps) == (
        3,
        None,
        None,
        0,
    )
