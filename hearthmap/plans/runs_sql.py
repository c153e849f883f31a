"""DuckDB reference queries for the jobs that read stored runs."""

from hearthmap.functions.distance import MAP_METRICS
from hearthmap.plans.shared_sql import RUN_MODELS, unpivot_features_sql, nearest


def _string_param_sql(key: str) -> str:
    return f"CASE WHEN json_type(params, '$.{key}') = 'VARCHAR' THEN params ->> '$.{key}' END"


def _int_param_sql(key: str) -> str:
    is_integer = f"json_type(params, '$.{key}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast(params ->> '$.{key}' AS INT) END"


LEADERBOARD = f"""
SELECT run_id, experiment_id, score,
       CASE WHEN score IS NOT NULL
            THEN rank() OVER (PARTITION BY experiment_id ORDER BY score DESC NULLS LAST)
       END::INT AS score_rank,
       {_string_param_sql("model_name")} AS model_name, {_string_param_sql("topology")} AS topology,
       {_string_param_sql("activation_distance")} AS metric, {_int_param_sql("maxIter")} AS max_iter,
       CASE WHEN model_name = 'kmeans' THEN {_int_param_sql("k")}
            WHEN (params ->> '$.w') IS NULL AND (params ->> '$.h') IS NULL
                THEN try({_int_param_sql("k")} * {_int_param_sql("k")})
            ELSE try({_int_param_sql("w")} * {_int_param_sql("h")}) END AS expected_centroids,
       coalesce(n, 0)::INT AS stored_centroids,
       stored_centroids IS NOT DISTINCT FROM expected_centroids AS is_complete
FROM (SELECT DISTINCT run_id, experiment_id, CASE WHEN isfinite(score) THEN score END AS score,
             CASE WHEN json_valid(param) THEN param END AS params FROM run_meta)
LEFT JOIN (SELECT run_id, count(DISTINCT cluster_id) AS n FROM run_centroids GROUP BY run_id)
    USING (run_id)
"""

BEST_RUN_SEGMENTS = f"""
WITH best AS MATERIALIZED (
    SELECT run_id, CASE WHEN model_name = 'kmeans' THEN 'euclidean' ELSE metric END AS own_metric
    FROM ({LEADERBOARD})
    WHERE score IS NOT NULL AND is_complete AND stored_centroids > 0 AND own_metric IN {MAP_METRICS}
    ORDER BY score DESC, run_id LIMIT 1),
centroids AS (FROM {RUN_MODELS} JOIN best USING (run_id))
""" + " UNION ALL ".join(
    f"""SELECT universal_id, run_id, own_metric AS metric, cluster_id, distance
        FROM {nearest(f"(FROM centroids WHERE own_metric = '{metric}')", metric)}"""
    for metric in MAP_METRICS
)

STORED_WEIGHTS = f"""
SELECT run_id, cluster_id, feature, x AS weight FROM {unpivot_features_sql(RUN_MODELS, "w")}
"""
