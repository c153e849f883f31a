"""Rank recorded runs and select the best run with a usable model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmap.centroids import Centroids
from hearthmap.functions import sql
from hearthmap.functions.distance import MAP_METRICS
from hearthmap.sources.models import load_model

# Spark's parser ignores anything after the first JSON value. Wrap the text in an array that ends
# with a sentinel so that trailing content is rejected.
_WRAPPED_PARAMS_SQL = """try_parse_json(concat('[', param, ', "end"]'))"""
_PARSED_PARAMS_SQL = (
    f"IF(try_variant_get({_WRAPPED_PARAMS_SQL}, '$[1]', 'string') = 'end', "
    f"try_variant_get({_WRAPPED_PARAMS_SQL}, '$[0]'), NULL)"
)


def build_leaderboard(runs_df: DataFrame, centroids_df: DataFrame) -> DataFrame:
    """Return deduplicated runs, ranked per experiment, with parameters and model completeness.

    A parameter is null if the JSON is invalid, the key is missing or the value has the wrong type.
    """
    distinct_df = runs_df.select("run_id", "experiment_id", "score", "param").distinct()
    parsed_df = distinct_df.withColumns(
        {
            "score": F.expr(sql.finite_or_null("score")),
            "params": F.expr(_PARSED_PARAMS_SQL),
        }
    )
    k, w, h = (_int_param_sql(key) for key in "kwh")
    dims_missing_sql = " AND ".join(
        f"try_variant_get(params, '$.{key}', 'string') IS NULL" for key in "wh"
    )
    expected_centroids_sql = (
        f"CASE WHEN {_string_param_sql('model_name')} = 'kmeans' THEN {k} "
        f"WHEN {dims_missing_sql} THEN try_multiply({k}, {k}) ELSE try_multiply({w}, {h}) END"
    )
    rank_sql = "rank() OVER (PARTITION BY experiment_id ORDER BY score DESC NULLS LAST)"
    ranked_df = parsed_df.selectExpr(
        "run_id",
        "experiment_id",
        "score",
        f"IF(score IS NULL, NULL, {rank_sql}) AS score_rank",
        f"{_string_param_sql('model_name')} AS model_name",
        f"{_string_param_sql('topology')} AS topology",
        f"{_string_param_sql('activation_distance')} AS metric",
        f"{_int_param_sql('maxIter')} AS max_iter",
        f"{expected_centroids_sql} AS expected_centroids",
    )
    centroid_counts_df = centroids_df.groupBy("run_id").agg(
        F.count_distinct("cluster_id").alias("stored")
    )
    return ranked_df.join(centroid_counts_df, "run_id", "left").selectExpr(
        *ranked_df.columns,
        "int(coalesce(stored, 0)) AS stored_centroids",
        "coalesce(stored, 0) <=> expected_centroids AS is_complete",
    )


def get_best_model(
    runs_df: DataFrame, centroids_df: DataFrame
) -> tuple[str, Centroids] | None:
    """Return the id and model of the top-scoring complete run with a supported metric, or None."""
    eligible_df = (
        build_leaderboard(runs_df, centroids_df)
        .withColumn("metric", F.expr("IF(model_name = 'kmeans', 'euclidean', metric)"))
        .filter("score IS NOT NULL AND is_complete AND stored_centroids > 0")
        .filter(F.col("metric").isin(*MAP_METRICS))
    )
    best_run = (
        eligible_df.orderBy(F.desc("score"), "run_id")
        .select("run_id", "metric")
        .first()
    )
    if best_run is None:
        return None
    return best_run.run_id, load_model(centroids_df, "run_id", best_run.run_id).under(
        best_run.metric
    )


def _string_param_sql(key: str) -> str:
    return _typed_param_sql(key, "STRING", "string")


def _int_param_sql(key: str) -> str:
    return _typed_param_sql(key, "BIGINT", "int")


def _typed_param_sql(key: str, json_type: str, result_type: str) -> str:
    has_type_sql = (
        f"schema_of_variant(try_variant_get(params, '$.{key}')) = '{json_type}'"
    )
    return (
        f"IF({has_type_sql}, try_variant_get(params, '$.{key}', '{result_type}'), NULL)"
    )
