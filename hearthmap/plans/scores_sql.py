"""DuckDB reference queries for the exact scoring jobs."""

from hearthmap.functions.distance import MAP_METRICS
from hearthmap.plans.shared_sql import (
    LIVE_SEGMENTS,
    RUN_MODELS,
    SAVED_MODELS,
    model,
    nearest,
    rank_centroids_sql,
)

_SOM_MODELS = f"(FROM {SAVED_MODELS} WHERE NOT starts_with(model_name, 'kmeans'))"
_MODEL_PARTITION_KEYS = "model_name, universal_id"

MODEL_SILHOUETTES = " UNION ALL ".join(
    f"""SELECT model_name, '{metric}' AS metric, avg(silhouette) AS score, count(*) AS n_rows
        FROM {nearest(SAVED_MODELS if metric == "euclidean" else _SOM_MODELS, metric, per=_MODEL_PARTITION_KEYS)}
        GROUP BY model_name"""
    for metric in MAP_METRICS
)

CLUSTER_SILHOUETTES = f"""
WITH means AS (
    SELECT own.cluster_id, other.cluster_id AS rival_id, count(*) AS members,
           avg(own.distance) AS a, avg(other.distance) AS b
    FROM {LIVE_SEGMENTS} own JOIN {rank_centroids_sql(model("kmeans_live"))} other USING (universal_id)
    WHERE other.r > 1 GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY own.cluster_id ORDER BY b, rival_id) = 1)
SELECT *, avg(silhouette) OVER () AS score
FROM (SELECT cluster_id, members, a, b, rival_id,
             CASE WHEN b = 0 THEN 0 ELSE (b - a) / greatest(a, b) END AS silhouette FROM means)
"""

RUN_SCORES = f"""
SELECT run_id, n_centroids, count(DISTINCT cluster_id)::INT AS used_centroids,
       avg(silhouette) AS score, avg(distance) AS mean_distance, recorded_score
FROM {nearest(RUN_MODELS, per="run_id, universal_id")}
JOIN (SELECT run_id, count(*)::INT AS n_centroids FROM {RUN_MODELS} GROUP BY ALL) USING (run_id)
LEFT JOIN (SELECT DISTINCT run_id, score AS recorded_score FROM run_meta) USING (run_id)
GROUP BY ALL
"""

AGREEMENT_WITH_PUBLISHED = f"""
WITH counts AS (
    SELECT model_name, own.cluster_id AS own, published.cluster_id AS label, count(*) AS n
    FROM {nearest(SAVED_MODELS, per=_MODEL_PARTITION_KEYS)} own
    JOIN published_segments published USING (universal_id) GROUP BY ALL),
overall AS (
    SELECT model_name, sum(n)::BIGINT AS n_rows, sum(n * (n - 1) / 2) AS both_pairs
    FROM counts GROUP BY ALL),
by_own AS (
    SELECT model_name, sum(n * (n - 1) / 2) AS own_pairs, sum(top) AS in_mode
    FROM (SELECT model_name, own, sum(n) AS n, max(n) AS top FROM counts GROUP BY 1, 2) GROUP BY 1),
by_label AS (
    SELECT model_name, sum(n * (n - 1) / 2) AS label_pairs
    FROM (SELECT model_name, label, sum(n) AS n FROM counts GROUP BY 1, 2) GROUP BY 1)
SELECT model_name, coalesce(scores.n_rows, 0) AS n_rows,
       CASE WHEN scores.n_rows < 2 THEN NULL WHEN most = expected THEN 1
            ELSE (both_pairs - expected) / (most - expected) END AS adjusted_rand,
       CASE WHEN scores.n_rows >= 2 THEN in_mode / scores.n_rows END AS purity
FROM (SELECT DISTINCT model_name FROM saved_models)
LEFT JOIN (SELECT *, own_pairs * label_pairs / (n_rows * (n_rows - 1) / 2) AS expected,
                  (own_pairs + label_pairs) / 2 AS most
           FROM overall JOIN by_own USING (model_name) JOIN by_label USING (model_name)
          ) scores USING (model_name)
"""
