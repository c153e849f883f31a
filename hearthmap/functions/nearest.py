"""Column expressions for nearest-centroid assignment without a join or a shuffle.

The size-limited model weights are serialized with the task, and features are passed to Python as
one Arrow array per batch. Rows with a null, NaN or infinite feature produce null.
Filter rows before assignment, since Spark does not push predicates past these expressions.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthmap.centroids import Centroids
from hearthmap.functions import sql
from hearthmap.functions.distance import (
    distance_matrix,
    distance_to_centroids,
    match,
    silhouette,
    tiles,
)

_MATCH_FIELDS = {"cluster_id": "int", "distance": "double"}
_SECOND_FIELDS = {
    "second_cluster_id": "int",
    "second_distance": "double",
    "silhouette": "double",
}


def nearest(model: Centroids) -> Column:
    """Return struct(cluster_id, distance) for each row's nearest centroid."""
    ids = model.ids
    weights = model.weights
    metric = model.metric

    def compute(tile: np.ndarray, invalid_mask: pa.Array) -> pa.Array:
        position = match(tile, weights, metric)[0]
        distance = distance_to_centroids(tile, weights, position, metric)
        return _build_struct_array(
            _MATCH_FIELDS, [ids[position], distance], invalid_mask
        )

    return _apply_tile_udf(
        "nearest", compute, model.features, _struct_type(_MATCH_FIELDS)
    )


def nearest_two(model: Centroids) -> Column:
    """Return the `nearest` fields plus second_cluster_id, second_distance and simplified silhouette."""
    ids = model.ids
    weights = model.weights
    metric = model.metric
    fields = _MATCH_FIELDS | _SECOND_FIELDS

    def compute(tile: np.ndarray, invalid_mask: pa.Array) -> pa.Array:
        order, distances = _sort_columns(distance_matrix(tile, weights, metric))
        if len(ids) > 1:
            second_nearest = [
                ids[order[1]],
                distances[1],
                silhouette(distances[0], distances[1]),
            ]
        else:
            second_nearest = [
                pa.nulls(len(invalid_mask), dtype)
                for dtype in ("int32", "double", "double")
            ]
        return _build_struct_array(
            fields, [ids[order[0]], distances[0], *second_nearest], invalid_mask
        )

    return _apply_tile_udf("nearest_two", compute, model.features, _struct_type(fields))


def ranked(model: Centroids) -> Column:
    """Return an array of struct(cluster_id, distance) for all centroids, nearest first."""
    ids = model.ids
    weights = model.weights
    metric = model.metric

    def compute(tile: np.ndarray, invalid_mask: pa.Array) -> pa.Array:
        order, distances = _sort_columns(distance_matrix(tile, weights, metric))
        entries = _build_struct_array(
            _MATCH_FIELDS, [ids[order.T.ravel()], distances.T.ravel()]
        )
        return _build_list_array(entries, len(ids), invalid_mask)

    return _apply_tile_udf(
        "ranked", compute, model.features, f"array<{_struct_type(_MATCH_FIELDS)}>"
    )


def nearest_in_each(models: Sequence[Centroids]) -> Column:
    """Return an array with the row's nearest cluster id for each model."""
    features = models[0].features
    model_params = [(m.ids, m.aligned_with(features).weights, m.metric) for m in models]

    def compute(tile: np.ndarray, invalid_mask: pa.Array) -> pa.Array:
        labels = [
            ids[match(tile, weights, metric)[0]]
            for ids, weights, metric in model_params
        ]
        return _build_list_array(
            pa.array(np.column_stack(labels).ravel()), len(model_params), invalid_mask
        )

    return _apply_tile_udf("nearest_in_each", compute, features, "array<int>")


def norm(features: Sequence[str]) -> Column:
    """Return each row's L2 norm. Shares one Arrow transfer with an assignment in the same select."""
    origin = np.zeros((1, len(features)))

    def compute(tile: np.ndarray, invalid_mask: pa.Array) -> pa.Array:
        return pc.if_else(
            invalid_mask, None, distance_matrix(tile, origin, "euclidean")[0]
        )

    return _apply_tile_udf("norm", compute, features, "double")


def _apply_tile_udf(
    udf_name: str, compute: Callable, features: Sequence[str], result_type: str
) -> Column:
    """Apply `compute(tile, invalid_mask)` as an Arrow UDF over the feature vectors."""

    def evaluate(vectors: pa.Array) -> pa.Array:
        results = []
        for tile in tiles(vectors, len(features)):
            invalid_mask = ~np.isfinite(tile).all(axis=0)
            finite_tile = (
                np.where(invalid_mask, 0.0, tile) if invalid_mask.any() else tile
            )
            results.append(compute(finite_tile, pa.array(invalid_mask)))
        return pa.concat_arrays(results)

    evaluate.__name__ = udf_name
    # The UDF is deterministic, but unless it is marked otherwise, Catalyst duplicates the call in
    # the null checks it infers for joins and explodes, evaluating every row twice.
    tile_udf = F.arrow_udf(evaluate, result_type).asNondeterministic()
    return tile_udf(F.expr(sql.feature_vector(features)))


def _sort_columns(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = matrix.argsort(axis=0, kind="stable")
    return order, np.take_along_axis(matrix, order, axis=0)


def _struct_type(fields: dict[str, str]) -> str:
    return (
        "struct<"
        + ", ".join(f"{field}: {dtype}" for field, dtype in fields.items())
        + ">"
    )


def _build_struct_array(
    fields: dict[str, str], columns: list, null_mask: pa.Array | None = None
) -> pa.Array:
    return pa.StructArray.from_arrays(columns, names=list(fields), mask=null_mask)


def _build_list_array(
    values: pa.Array, list_size: int, null_mask: pa.Array
) -> pa.Array:
    offsets = np.arange(0, len(values) + 1, list_size, dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, values, mask=null_mask)
