"""Building blocks of the DuckDB reference queries that the jobs are tested against.

The queries favour simplicity over speed: they cross join rows with centroids and use
unpartitioned windows, which the jobs themselves avoid. Spark never runs them.
"""

import string
from collections.abc import Iterable

from hearthmap.sources.schemas import (
    FEED_FEATURES,
    HOUSEHOLD_UPDATES_SCHEMA,
    INTEREST_MARKER,
    MEAN_FILLED_COLUMNS,
    ORDERED_COLUMNS,
)

INTEREST_COLUMNS = tuple(
    name for name in HOUSEHOLD_UPDATES_SCHEMA.names if INTEREST_MARKER in name
)
ENCODED_COLUMNS = (*MEAN_FILLED_COLUMNS, *ORDERED_COLUMNS, *INTEREST_COLUMNS)

VECTOR = f"[{', '.join(FEED_FEATURES)}]::DOUBLE[]"
FEATURE_NAMES = str(list(FEED_FEATURES))

_ABS_DIFFS = "list_transform(list_zip(v, w), lambda pair: abs(pair[1] - pair[2]))"

# SQL expressions for the distance between the vectors v and w.
DISTANCE_BY_METRIC = {
    "euclidean": "list_distance(v, w)",
    "squared_euclidean": f"list_sum(list_transform({_ABS_DIFFS}, lambda gap: gap * gap))",
    "manhattan": f"list_sum({_ABS_DIFFS})",
    "chebyshev": f"list_max({_ABS_DIFFS})",
    "cosine": (
        "1 - list_dot_product(v, w)"
        " / (sqrt(list_dot_product(v, v)) * sqrt(list_dot_product(w, w)) + 1e-8)"
    ),
}

PANEL = f"(SELECT universal_id, {VECTOR} AS v FROM panel_features)"

VALID_UPDATES = f"""(
    SELECT DISTINCT update_id, universal_id, updated_at, {VECTOR} AS v
    FROM feature_updates
    WHERE universal_id IS NOT NULL AND updated_at IS NOT NULL
      AND list_bool_and(list_transform(v, lambda x: coalesce(x BETWEEN 0 AND 1, false))))"""

RUN_MODELS = f"(SELECT DISTINCT run_id, cluster_id, {VECTOR} AS w FROM run_centroids)"
SAVED_MODELS = f"(SELECT model_name, cluster_id, {VECTOR} AS w FROM saved_models)"


def format_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Format `template` with each column name as {c} and join the results."""
    return separator.join(template.format(c=column) for column in columns)


def ascii_lower_sql(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def min_max_scale_sql(expr: str, window: str = "()") -> str:
    """Build SQL that min-max scales `expr` over a window."""
    low = f"min({expr}) OVER {window}"
    high = f"max({expr}) OVER {window}"
    return (
        f"CASE WHEN {high} > {low} THEN ({expr} - {low}) / ({high} - {low}) ELSE 0 END"
    )


def cells(table: str, columns: Iterable[str]) -> str:
    """Build SQL that unpivots `columns` into `attribute_name` and `raw_value`."""
    template = (
        "SELECT *, '{c}' AS attribute_name, {c}::VARCHAR AS raw_value FROM " + table
    )
    return f"({format_per_column(template, columns, ' UNION ALL ')})"


def model(name: str) -> str:
    return f"(SELECT cluster_id, w FROM {SAVED_MODELS} WHERE model_name = '{name}')"


def rank_centroids_sql(
    centroids: str, metric="euclidean", rows=PANEL, per="universal_id"
) -> str:
    """Build SQL that cross joins rows with centroids, adding `distance` and its rank `r`."""
    return f"""(
        SELECT *, (row_number() OVER (PARTITION BY {per} ORDER BY distance, cluster_id))::INT AS r
        FROM (SELECT * EXCLUDE (w), {DISTANCE_BY_METRIC[metric]} AS distance FROM {rows}, {centroids}))"""


def nearest(centroids: str, metric="euclidean", rows=PANEL, per="universal_id") -> str:
    """Build SQL that adds each row's two nearest centroids and its silhouette score."""
    return f"""(
        SELECT *,
               lead(cluster_id) OVER by_rank AS second_cluster_id,
               lead(distance) OVER by_rank AS second_distance,
               CASE WHEN second_distance = 0 THEN 0
                    ELSE (second_distance - distance) / second_distance END AS silhouette
        FROM {rank_centroids_sql(centroids, metric, rows, per)}
        WHERE r <= 2
        WINDOW by_rank AS (PARTITION BY {per} ORDER BY r)
        QUALIFY r = 1)"""


def unpivot_features_sql(rows: str, vector: str) -> str:
    """Build SQL that unpivots `vector` into one row per feature, with name `feature`, value `x`."""
    return f"(SELECT *, unnest({FEATURE_NAMES}) AS feature, unnest({vector}) AS x FROM {rows})"


def _code(column: str, alias: str, fit_table: str) -> str:
    """Build SQL that ordinal-encodes `alias.column`; values not in `fit_table` get a null rank."""
    if column in ORDERED_COLUMNS:
        categories = f"(SELECT categories FROM category_orders WHERE attribute_name = '{column}')"
        return f"coalesce(list_position({categories}, {alias}.{column}) - 1, 0)"
    fill = (
        f"(SELECT avg({column}) FROM {fit_table})"
        if column in MEAN_FILLED_COLUMNS
        else "NULL"
    )
    distinct_values = f"""(SELECT list(value ORDER BY value NULLS FIRST)
                  FROM (SELECT DISTINCT coalesce({column}, {fill}) AS value FROM {fit_table}))"""
    return f"list_position({distinct_values}, coalesce({alias}.{column}, {fill}))"


def encode_columns_sql(table: str, fit_table: str) -> str:
    """Build SQL that adds each `<column>_encode`, fitting encoding and scaling on `fit_table`."""
    bounds, features = [], []
    for c in ENCODED_COLUMNS:
        fit_code = _code(c, "seen", fit_table)
        row_code = _code(c, "own", fit_table)
        bounds.append(
            f"min({fit_code}) AS {c}_low, max({fit_code}) - {c}_low AS {c}_span"
        )
        features.append(
            f"CASE WHEN {c}_span > 0 THEN ({row_code} - {c}_low) / {c}_span ELSE {row_code} * 0 END"
            f" AS {c}_encode"
        )
    return f"""(SELECT own.*, {", ".join(features)}
                FROM {table} own, (SELECT {", ".join(bounds)} FROM {fit_table} seen))"""


def feature_vectors_sql(table: str, keys: str) -> str:
    """Build SQL for `keys` and the feature vector `v` of raw rows, fitted on `households`."""
    feature_exprs = []
    for feature in FEED_FEATURES:
        column, is_indicator, category = feature.partition("_onehot_")
        if not is_indicator:
            feature_exprs.append(f"coalesce({feature}, 0)")
        elif category == "none":
            feature_exprs.append("0")
        else:
            normalized = f"regexp_replace({ascii_lower_sql(column)}, '[ /]+', '_', 'g')"
            feature_exprs.append(
                f"({normalized} IS NOT DISTINCT FROM '{category}')::INT"
            )
    vector = f"[{', '.join(feature_exprs)}]::DOUBLE[]"
    return (
        f"(SELECT {keys}, {vector} AS v FROM {encode_columns_sql(table, 'households')})"
    )


LIVE_SEGMENTS = nearest(model("kmeans_live"))
LIVE_UPDATE_SEGMENTS = nearest(
    model("kmeans_live"), rows=VALID_UPDATES, per="update_id"
)
IS_LATEST = "row_number() OVER (PARTITION BY universal_id ORDER BY updated_at DESC, update_id DESC) = 1"
