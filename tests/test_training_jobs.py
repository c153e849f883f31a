"""Test the iterative training and estimation jobs against brute-force reference implementations."""

import math

import numpy as np
import pytest
from pytest import approx

from hearthmap.operators.sampling import sample_size
from hearthmap.plans import (
    features_sql,
    kmeans,
    maps,
    quality,
    scores,
    scores_sql,
    segments,
)
from hearthmap.plans import segmentation as whole
from hearthmap.plans.shared_sql import IS_LATEST, VALID_UPDATES
from hearthmap.sources.schemas import FEED_FEATURES, ORDERED_COLUMNS
from tests import brute_force
from tests.support import (
    connect_duckdb,
    read_frame,
    read_panel,
    read_weights,
    to_weight_matrix,
)


@pytest.fixture
def panel(data_dir) -> np.ndarray:
    return read_panel(data_dir)[1]


@pytest.fixture
def vector_of(data_dir) -> dict[int, np.ndarray]:
    return dict(zip(*read_panel(data_dir)))


def read_latest_vectors(data_dir: str, condition: str = "true") -> np.ndarray:
    query = f"SELECT v FROM {VALID_UPDATES} WHERE {condition} QUALIFY {IS_LATEST}"
    rows = connect_duckdb(data_dir).sql(query)
    return np.array([vector for (vector,) in rows.fetchall()])


def get_seed_vectors(rows: list, vectors: np.ndarray, cluster_ids: range) -> np.ndarray:
    """Return the seed vectors in cluster order, asserting each cluster ID appears once in `seed_of`."""
    seeds = sorted(
        (row.seed_of, i) for i, row in enumerate(rows) if row.seed_of is not None
    )
    assert [cluster_id for cluster_id, _ in seeds] == list(cluster_ids)
    return vectors[[i for _, i in seeds]]


def assert_assigned(
    rows: list, vectors, weights, first_id: int = 1, metric: str = "euclidean"
):
    distances = brute_force.distances(vectors, weights, metric)
    assert [row.cluster_id - first_id for row in rows] == distances.argmin(
        axis=1
    ).tolist()
    assert [row.distance for row in rows] == approx(distances.min(axis=1), abs=1e-9)


def test_seed_from_rows(spark, data_dir, vector_of):
    rows = kmeans.seed_from_rows(spark, data_dir).collect()
    for name, ids in {"kmeans": range(1, 9), "som": range(36)}.items():
        model_rows = [row for row in rows if row.model_name == name]
        assert [row.cluster_id for row in model_rows] == list(ids)
        assert len({row.seed_id for row in model_rows}) == len(ids)
    assert all(row.weights == vector_of[row.seed_id].tolist() for row in rows)


def test_seed_uniform_box(spark, data_dir, panel):
    rows = kmeans.seed_uniform_box(spark, data_dir).collect()
    low = panel.min(axis=0)
    high = panel.max(axis=0)
    weights = to_weight_matrix(rows)
    assert {row[1:4] for row in rows} == set(zip(FEED_FEATURES, low, high))
    assert len(weights) == 36 and ((low <= weights) & (weights <= high)).all()
    scaled = (weights - low)[:, high > low] / (high - low)[high > low]
    assert len(np.unique(scaled)) == scaled.size and scaled.mean() == approx(
        0.5, abs=0.03
    )


def test_kmeans_fit_and_assign(spark, data_dir, panel):
    rows = sorted(kmeans.kmeans_fit_and_assign(spark, data_dir).collect())
    history = brute_force.kmeans(panel, get_seed_vectors(rows, panel, range(1, 7)))
    assert_assigned(rows, panel, history[-1])


def test_kmeans_fit_history(spark, data_dir, panel):
    rows = kmeans.kmeans_fit_history(spark, data_dir).collect()
    history = brute_force.kmeans(panel, read_weights(data_dir, "kmeans_start"), 20)
    labels = [brute_force.nearest(panel, weights) + 1 for weights in history]
    assert len(rows) == 8 * (len(history) - 1)
    for row in rows:
        in_cluster = labels[row.t] == row.cluster_id
        assert row.weights == approx(history[row.t][row.cluster_id - 1])
        assert row.members == in_cluster.sum()
        assert row.moved_in == (labels[row.t - 1][in_cluster] != row.cluster_id).sum()
        assert row.inertia == approx(((panel[in_cluster] - row.weights) ** 2).sum())


def test_kmeans_warm_start(spark, data_dir):
    rows = kmeans.kmeans_warm_start(spark, data_dir).collect()
    latest_vectors = read_latest_vectors(data_dir)
    history = brute_force.kmeans(
        latest_vectors, read_weights(data_dir, "kmeans_live"), 10
    )
    assert to_weight_matrix(rows) == approx(history[-1])
    assert {row.updates for row in rows} == {len(history) - 1}
    cluster_sizes = dict(
        enumerate(brute_force.members(latest_vectors, history[-1]), start=1)
    )
    assert {row.cluster_id: row.members for row in rows} == cluster_sizes


def test_kmeans_monthly_refresh(spark, data_dir):
    rows = sorted(kmeans.kmeans_monthly_refresh(spark, data_dir).collect())
    month_expr = "date_trunc('month', updated_at)::DATE"
    months = connect_duckdb(data_dir).sql(
        f"SELECT DISTINCT {month_expr} FROM {VALID_UPDATES} ORDER BY 1"
    )
    weights = read_weights(data_dir, "kmeans_live")
    assert len(rows) == 8 * len(months)
    for (month,) in months.fetchall():
        month_rows = [row for row in rows if row.event_month == month]
        latest_vectors = read_latest_vectors(data_dir, f"{month_expr} = '{month}'")
        prev_weights = weights
        weights = brute_force.kmeans(latest_vectors, weights, 3)[-1]
        assert np.array([row.weights for row in month_rows]) == approx(weights)
        assert [row.members for row in month_rows] == brute_force.members(
            latest_vectors, weights
        )
        assert [row.shift for row in month_rows] == approx(
            np.linalg.norm(weights - prev_weights, axis=1)
        )


def test_kmeans_on_interests(spark, data_dir, panel):
    rows = sorted(kmeans.kmeans_on_interests(spark, data_dir).collect())
    is_interest = ["_interest" in feature for feature in FEED_FEATURES]
    history = brute_force.kmeans(
        panel[:, is_interest], read_weights(data_dir, "kmeans_live")[:, is_interest], 10
    )
    assert_assigned(rows, panel[:, is_interest], history[-1])


def test_kmeans_fit_on_sample(spark, medium_dir):
    rows = sorted(kmeans.kmeans_fit_on_sample(spark, medium_dir).collect())
    panel = read_panel(medium_dir)[1]
    live_weights = read_weights(medium_dir, "kmeans_live")
    sample = panel[[row.in_sample for row in rows]]
    assert len(sample) == rows[0].sample_size == max(1000, math.ceil(len(panel) / 10))
    assert_assigned(rows, panel, brute_force.kmeans(sample, live_weights, 10)[-1])
    full_fit_inertia = brute_force.inertia(
        panel, brute_force.kmeans(panel, live_weights, 10)[-1]
    )
    assert sum(row.distance**2 for row in rows) <= 1.03 * full_fit_inertia


def test_kmeans_choose_k(spark, data_dir, panel, vector_of):
    rows = kmeans.kmeans_choose_k(spark, data_dir).collect()
    assert (
        [len(set(row.seed_ids)) for row in rows]
        == [row.k for row in rows]
        == [*range(2, 11)]
    )
    assert [row for row in rows if row.is_best] == [
        max(rows, key=lambda row: row.score)
    ]
    for row in rows:
        history = brute_force.kmeans(
            panel, [vector_of[seed] for seed in row.seed_ids], 15
        )
        assert (
            np.array(row.weights) == approx(history[-1])
            and row.updates == len(history) - 1
        )
        assert row.inertia == approx(brute_force.inertia(panel, history[-1]))
        assert row.score == approx(brute_force.silhouette(panel, history[-1]))


def test_kmeans_restart_stability(spark, data_dir, panel, vector_of):
    rows = kmeans.kmeans_restart_stability(spark, data_dir).collect()
    (best_run,) = [row for row in rows if row.is_best]
    assert len({tuple(row.seed_ids) for row in rows}) == 5
    assert best_run.inertia == min(row.inertia for row in rows)
    for row in rows:
        weights = brute_force.kmeans(
            panel, [vector_of[seed] for seed in row.seed_ids], 15
        )[-1]
        labels = [
            brute_force.nearest(panel, np.array(w)) for w in (weights, best_run.weights)
        ]
        assert np.array(row.weights) == approx(weights)
        assert row.adjusted_rand == approx(brute_force.adjusted_rand(*labels))


def test_kmeans_seeding_comparison(spark, small_dir):
    panel = read_panel(small_dir)[1]
    initial_rows = kmeans.kmeans_seeding_comparison(
        spark, small_dir, max_iter=0
    ).collect()
    rows = kmeans.kmeans_seeding_comparison(spark, small_dir).collect()
    assert [row.seeding for row in rows] == ["rows", "box"]
    for initial_row, row in zip(initial_rows, rows):
        history = brute_force.kmeans(panel, initial_row.weights, 15)
        assert (
            np.array(row.weights) == approx(history[-1])
            and row.updates == len(history) - 1
        )
        assert row.empty_clusters == brute_force.members(panel, history[-1]).count(0)
        assert row.inertia == approx(brute_force.inertia(panel, history[-1]))


def test_exemplars_above_group_limit_pushdown_threshold(spark, awkward_dir):
    at_limit_df, over_limit_df = (
        segments.segment_exemplars(spark, awkward_dir, n) for n in (1000, 1001)
    )
    assert sorted(over_limit_df.collect()) == sorted(at_limit_df.collect())


def test_som_fit_and_assign(spark, data_dir, panel):
    rows = sorted(maps.som_fit_and_assign(spark, data_dir).collect())
    settings = {"sigma_func": "decay", "topology": "hexagonal", "metric": "cosine"}
    history = brute_force.som(
        panel, get_seed_vectors(rows, panel, range(12)), 4, 15, 0.5, **settings
    )
    assert_assigned(rows, panel, history[-1], first_id=0, metric="cosine")


def test_som_fit_history(spark, data_dir, panel):
    rows = maps.som_fit_history(spark, data_dir).collect()
    history = brute_force.som(panel, read_weights(data_dir, "som_rect"), 5)
    assert {row.t for row in rows} == {1, 2, 3, 4, 5}
    for t in range(1, 6):
        step_rows = [row for row in rows if row.t == t]
        hits = dict(enumerate(brute_force.members(panel, history[t - 1])))
        assert to_weight_matrix(step_rows) == approx(history[t])
        assert {row.cluster_id: row.hits for row in step_rows} == hits


def test_som_fit_schedules(spark, data_dir, panel):
    rows = maps.som_fit_schedules(spark, data_dir).collect()
    initial_weights = read_weights(data_dir, "som_rect")
    for lr_func in brute_force.SCHEDULES:
        for sigma_func in brute_force.SCHEDULES:
            history = brute_force.som(
                panel, initial_weights, 5, 5, 0.75, lr_func, sigma_func
            )
            assert to_weight_matrix(
                [r for r in rows if r[:2] == (lr_func, sigma_func)]
            ) == approx(history[-1])


def test_som_fit_schedules_accepts_custom_callable(spark, small_dir):
    def unchanged(t, n_steps):
        return 1

    custom_rows = maps.som_fit_schedules(spark, small_dir, [unchanged]).collect()
    builtin_rows = maps.som_fit_schedules(spark, small_dir, ["constant"]).collect()
    assert custom_rows[0][:2] == ("unchanged", "unchanged")
    assert to_weight_matrix(custom_rows) == approx(to_weight_matrix(builtin_rows))


def test_som_fit_minibatch(spark, data_dir, panel):
    rows = maps.som_fit_minibatch(spark, data_dir).collect()
    batch_size = math.ceil(3 * len(panel) / 20)
    history = brute_force.som(
        panel, read_weights(data_dir, "som_rect"), 5, 2 * len(panel) / batch_size
    )
    assert {row[3:] for row in rows} == {(batch_size, len(history) - 1)}
    assert (
        0
        < np.sqrt(((to_weight_matrix(rows) - history[-1]) ** 2).mean())
        <= 0.5 / math.sqrt(batch_size)
    )


def test_som_warm_start(spark, data_dir):
    settings = {
        "sigma": 0.5,
        "lr_func": "decay",
        "topology": "hexagonal",
        "metric": "manhattan",
    }
    initial_weights = read_weights(data_dir, "som_hex")
    history = brute_force.som(
        read_latest_vectors(data_dir), initial_weights, 4, **settings
    )
    assert to_weight_matrix(maps.som_warm_start(spark, data_dir).collect()) == approx(
        history[-1]
    )


def test_som_grid_search(spark, data_dir, panel):
    rows = maps.som_grid_search(spark, data_dir).collect()
    initial_weights = read_weights(data_dir, "som_rect")
    assert len({row[:3] for row in rows}) == 16
    for row in rows:
        settings = {"topology": row.topology, "metric": row.metric}
        weights = brute_force.som(
            panel, initial_weights, 5, 15, row.sigma_start, **settings
        )[-1]
        distances = brute_force.distances(panel, weights, row.metric)
        assert row.score == approx(brute_force.silhouette(panel, weights, row.metric))
        assert row.mean_distance == approx(distances.min(axis=1).mean())
        assert row.score_rank == 1 + sum(other.score > row.score for other in rows)


def test_som_two_level_segments(spark, data_dir, panel):
    rows = sorted(maps.som_two_level_segments(spark, data_dir).collect())
    nodes = read_weights(data_dir, "som_hex")
    nearest_node_ids = brute_force.nearest(panel, nodes)
    centroids = brute_force.kmeans(nodes[nearest_node_ids], nodes[[0, 3, 16, 19]], 10)[
        -1
    ]
    expected = zip(
        nearest_node_ids, brute_force.nearest(nodes[nearest_node_ids], centroids) + 1
    )
    assert [row[1:] for row in rows] == list(expected)


def test_kmeans_per_market(spark, data_dir):
    rows = sorted(whole.kmeans_per_market(spark, data_dir).collect())
    encoded = (
        connect_duckdb(data_dir)
        .sql(features_sql.FEATURE_TABLE)
        .order("universal_id")
        .df()
    )
    vectors = encoded[[f"{name}_encode" for name in ORDERED_COLUMNS]].to_numpy()
    assert [row.universal_id for row in rows] == list(encoded["universal_id"])
    for market in {row.market_id for row in rows}:
        market_rows = [row for row in rows if row.market_id == market]
        points = vectors[[row.market_id == market for row in rows]]
        k, labels = min(3, len(np.unique(points, axis=0))), np.array(
            [r.cluster_id for r in market_rows]
        )
        assert {row.n_clusters for row in market_rows} == {k}
        assert (
            len(
                np.unique(
                    get_seed_vectors(market_rows, points, range(1, k + 1)), axis=0
                )
            )
            == k
        )
        centroids = {
            label: points[labels == label].mean(axis=0) for label in set(labels)
        }
        assigned_distances = np.linalg.norm(
            points - [centroids[label] for label in labels], axis=1
        )
        min_distances = brute_force.distances(
            points, np.array(list(centroids.values()))
        ).min(axis=1)
        assert [row.distance for row in market_rows] == approx(
            assigned_distances, abs=1e-9
        )
        assert assigned_distances == approx(min_distances, abs=1e-9)


def test_segmentation_end_to_end(spark, data_dir):
    rows = sorted(whole.segmentation_end_to_end(spark, data_dir).collect())
    encoded = (
        connect_duckdb(data_dir)
        .sql(features_sql.FEATURE_TABLE)
        .order("universal_id")
        .fetchall()
    )
    indicators = sorted({name for row in encoded for name in row[-1]})
    vectors = np.array(
        [[*row[1:-2], *(name in row[-1] for name in indicators)] for row in encoded]
    )
    history = brute_force.kmeans(
        vectors, get_seed_vectors(rows, vectors, range(1, 9)), 30
    )
    converged = np.array_equal(
        *(brute_force.nearest(vectors, weights) for weights in history[-2:])
    )
    assert_assigned(rows, vectors, history[-1])
    assert [row.feature_norm for row in rows] == approx(np.linalg.norm(vectors, axis=1))
    assert {row.converged for row in rows} == {converged}


def test_customer_segments(spark, data_dir):
    rows = whole.customer_segments(spark, data_dir).collect()
    query = """
        SELECT c_custkey, c_mktsegment, CASE WHEN isfinite(c_acctbal) THEN c_acctbal ELSE 0 END,
               dense_rank() OVER (ORDER BY c_nationkey NULLS FIRST)
        FROM customer"""
    ids, markets, *numeric_features = zip(
        *connect_duckdb(data_dir).sql(query).fetchall()
    )
    scaled = [
        (np.array(values) - min(values)) / np.ptp(values) for values in numeric_features
    ]
    one_hot = [
        [value == market for value in markets]
        for market in sorted(set(markets) - {None})
    ]
    vectors = np.column_stack([*scaled, *one_hot])
    weights = brute_force.kmeans(
        vectors, vectors[[ids.index(row.seed_id) for row in rows]], 3
    )[-1]
    assert {row[4:] for row in rows} == {vectors.shape[::-1]}
    assert np.array([row.weights for row in rows]) == approx(weights)
    assert [row.members for row in rows] == brute_force.members(vectors, weights)


def test_embedding_segments(spark, data_dir):
    rows = sorted(whole.embedding_segments(spark, data_dir).collect())
    embeddings = list(
        read_frame(data_dir, "embeddings").sort_values("vec_id")["embedding"]
    )
    valid_mask = [
        v is not None and len(v) == 64 and np.isfinite(v).all() for v in embeddings
    ]
    assert [row.usable for row in rows] == valid_mask
    assert all(row[2:] == (None,) * 3 for row in rows if not row.usable)
    vectors = np.array(
        [vector for vector, is_valid in zip(embeddings, valid_mask) if is_valid], float
    )
    valid_rows = [row for row in rows if row.usable]
    history = brute_force.kmeans(
        vectors, get_seed_vectors(valid_rows, vectors, range(1, 11))
    )
    assert_assigned(valid_rows, vectors, history[-1])


def test_pairwise_silhouette_estimate(spark, data_dir, panel):
    labels = brute_force.nearest(panel, read_weights(data_dir, "kmeans_live")) + 1
    silhouettes = brute_force.pairwise_silhouettes(panel, labels)
    rows = scores.pairwise_silhouette_estimate(spark, data_dir, landmarks=48).collect()
    assert {row[:2] for row in rows} == set(zip(*np.unique(labels, return_counts=True)))
    for row in rows:
        assert row.silhouette == approx(
            silhouettes[labels == row.cluster_id].mean(), abs=0.02
        )


def test_silhouette_estimate(spark, medium_dir):
    tolerance = 0.05
    n_rows = len(read_panel(medium_dir)[0])
    assert sample_size(tolerance) < n_rows
    expected = {
        row[0]: row
        for row in connect_duckdb(medium_dir).sql(scores_sql.RUN_SCORES).fetchall()
    }
    rows = scores.silhouette_estimate(spark, medium_dir, tolerance).collect()
    assert {row.run_id for row in rows} == set(expected)
    for run_id, n_centroids, score, row_count in rows:
        assert (n_centroids, row_count) == (expected[run_id][1], n_rows)
        assert score == approx(expected[run_id][3], abs=tolerance)


def test_segment_distance_quantiles(spark, data_dir, panel):
    distances = brute_force.distances(panel, read_weights(data_dir, "kmeans_live"))
    rows = segments.segment_distance_quantiles(spark, data_dir).collect()
    assert len(rows) == 5 * len(set(distances.argmin(axis=1)))
    for cluster_id, pct, members, radius in rows:
        cluster_distances = distances.min(axis=1)[
            distances.argmin(axis=1) == cluster_id - 1
        ]
        assert members == len(cluster_distances) and radius in cluster_distances
        assert 100 * (cluster_distances <= radius).mean() >= pct - 0.5
        assert 100 * (cluster_distances < radius).mean() <= pct + 0.5


def test_attribute_distinct_estimate(spark, data_dir):
    rows = quality.attribute_distinct_estimate(spark, data_dir).collect()
    conn = connect_duckdb(data_dir)
    assert [row.attribute_name for row in rows] == conn.sql("FROM households").columns
    for name, non_null, estimate in rows:
        query = f"SELECT count({name}), count(DISTINCT {name}) FROM households"
        ((expected_non_null, expected_distinct),) = conn.sql(query).fetchall()
        assert non_null == expected_non_null and estimate == approx(
            expected_distinct, rel=0.05
        )
