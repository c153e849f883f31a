"""DuckDB reference queries for the non-iterative self-organizing map jobs."""

from hearthmap.functions.distance import MAP_METRICS
from hearthmap.plans.shared_sql import unpivot_features_sql, model, nearest

_RECTANGULAR = model("som_rect")
_HEXAGONAL = model("som_hex")
_RECTANGULAR_COORDS = "cluster_id % 5 AS x, cluster_id // 5 AS y"
_HEXAGONAL_COORDS = (
    "cluster_id % 4 AS x, (cluster_id // 4 - cluster_id % 2 * 0.5)::DOUBLE AS y"
)


def _node_pairs_sql(nodes: str, coords: str, sigmas: list[float]) -> str:
    return f"""(
        SELECT sigma, a.cluster_id AS bmu_id, b.cluster_id, a.w AS bmu_weights, b.w AS weights,
               (a.x - b.x) ** 2 + (a.y - b.y) ** 2 AS grid_distance,
               CASE WHEN sigma > 0 THEN exp(-grid_distance / (2 * sigma ** 2))
                    ELSE (grid_distance = 0)::INT END AS influence_rate
        FROM (SELECT *, {coords} FROM {nodes}) a, (SELECT *, {coords} FROM {nodes}) b,
             (SELECT unnest({sigmas})::DOUBLE AS sigma))"""


RECTANGULAR_ASSIGNMENTS = f"""
SELECT universal_id, cluster_id, distance, {_RECTANGULAR_COORDS} FROM {nearest(_RECTANGULAR)}
"""

HEXAGONAL_ASSIGNMENTS = f"""
SELECT universal_id, cluster_id, distance, {_HEXAGONAL_COORDS}
FROM {nearest(_HEXAGONAL, "manhattan")}
"""

HIT_COUNTS = " UNION ALL ".join(
    f"""SELECT '{metric}' AS metric, cluster_id, count(*) AS hits, avg(distance) AS mean_distance
        FROM {nearest(_HEXAGONAL, metric)} GROUP BY cluster_id"""
    for metric in MAP_METRICS
)

NEIGHBOUR_INFLUENCE = f"""
SELECT sigma, bmu_id, cluster_id, grid_distance, influence_rate, coalesce(n, 0) AS hits,
       coalesce(n, 0) * influence_rate AS pull, weights
FROM {_node_pairs_sql(_HEXAGONAL, _HEXAGONAL_COORDS, [0, 0.5, 1])}
LEFT JOIN (SELECT cluster_id AS bmu_id, count(*) AS n FROM {nearest(_HEXAGONAL)} GROUP BY ALL)
    USING (bmu_id)
"""

MAP_QUALITY = f"""
WITH nodes AS (
    SELECT bmu_id AS cluster_id, list(cluster_id) AS neighbours,
           avg(list_distance(bmu_weights, weights)) AS border_height
    FROM {_node_pairs_sql(_HEXAGONAL, _HEXAGONAL_COORDS, [0])}
    WHERE bmu_id != cluster_id AND grid_distance <= 1.25 GROUP BY bmu_id)
SELECT cluster_id, count(distance) AS hits, avg(distance) AS quantization_error,
       avg((NOT list_contains(neighbours, second_cluster_id))::INT) AS topographic_error,
       border_height
FROM nodes LEFT JOIN {nearest(_HEXAGONAL)} USING (cluster_id)
GROUP BY cluster_id, border_height
"""

UPDATED_WEIGHTS = f"""
WITH won AS (
    SELECT cluster_id AS bmu_id, feature, x, count(*) AS n
    FROM {unpivot_features_sql(nearest(_RECTANGULAR), "v")} GROUP BY ALL)
SELECT sigma, cluster_id, feature,
       node.x + sum(n * influence_rate * (won.x - node.x)) / sum(n) AS weight
FROM won
JOIN {_node_pairs_sql(_RECTANGULAR, _RECTANGULAR_COORDS, [0, 1])} USING (bmu_id)
JOIN {unpivot_features_sql(_RECTANGULAR, "w")} node USING (cluster_id, feature)
GROUP BY sigma, cluster_id, feature, node.x
"""
