"""DuckDB reference queries for the non-iterative k-means jobs."""

from hearthmap.plans.shared_sql import (
    FEATURE_NAMES,
    LIVE_SEGMENTS,
    SAVED_MODELS,
    unpivot_features_sql,
    model,
    nearest,
)

_KMEANS_MODELS = (
    f"(FROM {SAVED_MODELS} WHERE model_name IN ('kmeans_live', 'kmeans_start'))"
)


def _member_means_sql(model_name: str) -> str:
    centroids = model(model_name)
    members = nearest(model(model_name))
    return f"""
        SELECT cluster_id, feature, count(member.x) AS members,
               coalesce(avg(member.x), start.x) AS weight
        FROM {unpivot_features_sql(centroids, "w")} start
        LEFT JOIN {unpivot_features_sql(members, "v")} member USING (cluster_id, feature)
        GROUP BY cluster_id, feature, start.x"""


ASSIGNMENTS = f"SELECT universal_id, cluster_id FROM {LIVE_SEGMENTS}"

CLUSTER_SIZES = f"""
SELECT model_name, cluster_id, count(*) AS members,
       count(*) / (SELECT count(*) FROM panel_features) AS member_share,
       sum(distance * distance) AS inertia
FROM {nearest(_KMEANS_MODELS, per="model_name, universal_id")}
GROUP BY model_name, cluster_id
"""

MEMBER_MEANS = _member_means_sql("kmeans_start")

REASSIGNMENTS = f"""
WITH updated AS (
    SELECT cluster_id, list(weight ORDER BY list_position({FEATURE_NAMES}, feature)) AS w
    FROM ({_member_means_sql("kmeans_live")}) GROUP BY cluster_id)
SELECT old.cluster_id AS from_cluster_id, new.cluster_id AS to_cluster_id, count(*) AS members
FROM {LIVE_SEGMENTS} old JOIN {nearest("updated")} new USING (universal_id)
WHERE old.cluster_id != new.cluster_id
GROUP BY 1, 2
"""
