"""DuckDB reference queries for the segment profiling jobs."""

from hearthmap.plans.shared_sql import (
    IS_LATEST,
    LIVE_SEGMENTS,
    LIVE_UPDATE_SEGMENTS,
    PANEL,
    unpivot_features_sql,
    cells,
    format_per_column,
    nearest,
)
from hearthmap.sources.schemas import FEED_FEATURES, ONE_HOT_COLUMNS

FEATURE_PROFILES = f"""
SELECT cluster_id, feature, count(*) AS members, avg(x) AS segment_mean,
       stddev_pop(x) AS segment_stddev, overall_mean, avg(x) / nullif(overall_mean, 0) AS lift
FROM (SELECT cluster_id, feature, x, avg(x) OVER (PARTITION BY feature) AS overall_mean
      FROM {unpivot_features_sql(LIVE_SEGMENTS, "v")})
GROUP BY cluster_id, feature, overall_mean
"""

EXEMPLARS = f"""
SELECT cluster_id, place::INT AS r, universal_id, distance
FROM (SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY distance, universal_id) AS place
      FROM {LIVE_SEGMENTS})
WHERE place <= 25
"""

OUTLIERS = f"""
SELECT universal_id, cluster_id, distance, place AS r, members
FROM (SELECT *, count(*) OVER segment AS members,
             row_number() OVER (segment ORDER BY distance DESC, universal_id) AS place
      FROM {LIVE_SEGMENTS} WINDOW segment AS (PARTITION BY cluster_id))
WHERE place <= ceil(members / 100)
"""

MIGRATIONS = f"""
SELECT *, members / sum(members) OVER (PARTITION BY from_cluster_id) AS from_share
FROM (SELECT old.cluster_id AS from_cluster_id,
             coalesce(new.cluster_id, old.cluster_id) AS to_cluster_id, count(*) AS members
      FROM {LIVE_SEGMENTS} old
      FULL JOIN (FROM {LIVE_UPDATE_SEGMENTS} QUALIFY {IS_LATEST}) new USING (universal_id)
      GROUP BY 1, 2)
"""

CATEGORY_LIFT = f"""
WITH labelled AS (FROM households JOIN published_segments USING (universal_id))
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY cluster_id, attribute_name) AS segment_share,
       segment_share / (sum(n_rows) OVER (PARTITION BY attribute_name, raw_value)
                        / (SELECT count(*) FROM labelled)) AS lift
FROM (SELECT cluster_id, attribute_name, raw_value, count(*) AS n_rows
      FROM {cells("labelled", ONE_HOT_COLUMNS)} GROUP BY ALL)
"""

MARKET_MIX = """
SELECT market_id, cluster_id, count(*) AS members,
       count(*) / sum(count(*)) OVER (PARTITION BY market_id) AS market_share,
       avg(annual_spend) FILTER (isfinite(annual_spend)) AS mean_spend,
       median(annual_spend) FILTER (isfinite(annual_spend)) AS median_spend
FROM households LEFT JOIN published_segments USING (universal_id)
GROUP BY market_id, cluster_id
"""

EXTENDED_LABELS = f"""
WITH centroids AS (
    SELECT cluster_id, count(*) AS trained_on, [{format_per_column("avg({c})", FEED_FEATURES)}] AS w
    FROM panel_features JOIN published_segments USING (universal_id) GROUP BY cluster_id),
unlabelled AS (FROM {PANEL} ANTI JOIN published_segments USING (universal_id))
SELECT universal_id, cluster_id, distance, trained_on FROM {nearest("centroids", rows="unlabelled")}
"""
