"""DuckDB SQL equivalents of the distance jobs."""

from hearthmap.plans.shared_sql import (
    LIVE_SEGMENTS,
    RUN_MODELS,
    model,
    rank_centroids_sql,
)


def _ranking_sql(model_name: str, metric: str) -> str:
    return f"SELECT universal_id, cluster_id, distance, r FROM {rank_centroids_sql(model(model_name), metric)}"


EUCLIDEAN_RANKING = _ranking_sql("kmeans_live", "euclidean")
SQUARED_RANKING = _ranking_sql("kmeans_start", "squared_euclidean")
COSINE_RANKING = _ranking_sql("som_rect", "cosine")
MANHATTAN_RANKING = _ranking_sql("som_rect", "manhattan")
CHEBYSHEV_RANKING = _ranking_sql("som_rect", "chebyshev")

NEAREST_TWO = f"""
SELECT universal_id, cluster_id, distance, second_cluster_id, second_distance, silhouette
FROM {LIVE_SEGMENTS}
"""

CENTROID_NEIGHBOURS = f"""
SELECT run_id, a.cluster_id AS cluster_id_l, b.cluster_id AS cluster_id_r,
       list_distance(a.w, b.w) AS distance,
       (row_number() OVER (PARTITION BY run_id, a.cluster_id
                           ORDER BY list_distance(a.w, b.w), b.cluster_id))::INT AS r
FROM {RUN_MODELS} a JOIN {RUN_MODELS} b USING (run_id)
"""
