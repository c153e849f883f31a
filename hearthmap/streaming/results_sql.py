"""DuckDB reference queries for each streaming job's expected output over the full feed."""

from hearthmap.plans.shared_sql import (
    IS_LATEST,
    LIVE_UPDATE_SEGMENTS,
    unpivot_features_sql,
    cells,
    feature_vectors_sql,
    model,
    nearest,
)
from hearthmap.sources.schemas import ONE_HOT_COLUMNS

_RAW_UPDATES = "(SELECT DISTINCT * FROM household_updates)"
_RAW_VECTORS = feature_vectors_sql(_RAW_UPDATES, "update_id, universal_id")

UPDATE_SEGMENTS = f"""
SELECT update_id, universal_id, updated_at, cluster_id, distance FROM {LIVE_UPDATE_SEGMENTS}
"""

CURRENT_SEGMENTS = f"""
SELECT universal_id, coalesce(new.cluster_id, old.cluster_id) AS cluster_id, update_id, updated_at
FROM published_segments old
FULL JOIN (FROM {LIVE_UPDATE_SEGMENTS} QUALIFY {IS_LATEST}) new USING (universal_id)
"""

MEMBERSHIP_PERIODS = f"""
WITH changes AS (
    SELECT universal_id, update_id, updated_at, cluster_id,
           cluster_id IS DISTINCT FROM lag(cluster_id)
               OVER (PARTITION BY universal_id ORDER BY updated_at, update_id) AS starts
    FROM {LIVE_UPDATE_SEGMENTS}),
numbered AS (
    SELECT *, count(*) FILTER (starts)
                  OVER (PARTITION BY universal_id ORDER BY updated_at, update_id) AS period_no
    FROM changes)
SELECT universal_id, period_no, cluster_id, min(updated_at) AS valid_from,
       lead(min(updated_at)) OVER (PARTITION BY universal_id ORDER BY period_no) AS valid_to,
       count(*) AS n_updates
FROM numbered GROUP BY universal_id, period_no, cluster_id
"""

DAILY_FIT = f"""
SELECT updated_at::DATE AS event_day, cluster_id, count(*) AS n_updates,
       avg(distance) AS mean_distance, avg(silhouette) AS silhouette
FROM {LIVE_UPDATE_SEGMENTS} GROUP BY 1, 2
"""

RUNNING_CENTROIDS = f"""
SELECT cluster_id, feature, count(member.x) AS n_updates, coalesce(avg(member.x), live.x) AS weight
FROM {unpivot_features_sql(model("kmeans_live"), "w")} live
LEFT JOIN {unpivot_features_sql(LIVE_UPDATE_SEGMENTS, "v")} member USING (cluster_id, feature)
GROUP BY cluster_id, feature, live.x
"""

RAW_UPDATE_SEGMENTS = f"""
SELECT update_id, universal_id, cluster_id, distance
FROM {nearest(model("kmeans_live"), rows=_RAW_VECTORS, per="update_id")}
"""

NEW_CATEGORIES = f"""
SELECT attribute_name, raw_value, count(*) AS n_updates,
       count(DISTINCT universal_id) AS n_households,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM {cells(_RAW_UPDATES, ONE_HOT_COLUMNS)}
ANTI JOIN {cells("households", ONE_HOT_COLUMNS)} USING (attribute_name, raw_value)
WHERE raw_value IS NOT NULL
GROUP BY attribute_name, raw_value
"""
