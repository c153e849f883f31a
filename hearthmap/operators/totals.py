"""Single-scan per-cluster aggregates for reports that do not need row-level output.

Each task pre-aggregates its partition and emits one row per centroid, so shuffle cost is not
affected by skewed cluster sizes. Rows with null, NaN or infinite features raise an error.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmap.centroids import Centroids
from hearthmap.errors import InputError
from hearthmap.functions import sql
from hearthmap.functions.distance import distance_matrix, match, silhouette, tiles
from hearthmap.operators.checks import require_numeric
from hearthmap.operators.passes import ClusterSums, tile_sums
from hearthmap.sources.tables import create_local_dataframe

# Aggregates a tile into a matrix with one row per measure and one column per slot (output group).
SummarizeFn = Callable[[np.ndarray], np.ndarray]


def compute_model_totals(
    df: DataFrame, models: Sequence[tuple[str, Centroids]]
) -> DataFrame:
    """Compute totals per named model, metric and centroid, including empty clusters.

    Columns: `model_name`, `metric`, `cluster_id`, `members`, and the members' `distance_sum`,
    `inertia` (sum of squared distances) and `silhouette_sum`.
    """
    features = list(dict.fromkeys(f for _, model in models for f in model.features))
    model_specs = [
        (_get_feature_indices(model, features), model.weights, model.metric)
        for _, model in models
    ]

    def summarize(tile: np.ndarray) -> np.ndarray:
        totals = []
        for feature_indices, weights, metric in model_specs:
            cluster_idx, distance, second_distance = match(
                tile[feature_indices], weights, metric
            )
            per_row = (
                None,
                distance,
                distance * distance,
                silhouette(distance, second_distance),
            )
            totals.append(
                [np.bincount(cluster_idx, values, len(weights)) for values in per_row]
            )
        return np.hstack(totals)

    labels = [
        (name, model.metric, i) for name, model in models for i in model.ids.tolist()
    ]
    slots_df = _build_slot_table(
        df, labels, "model_name string, metric string, cluster_id int"
    )
    measures = ["distance_sum", "inertia", "silhouette_sum"]
    return _aggregate_by_slot(df, features, summarize, slots_df, measures)


def compute_feature_totals(df: DataFrame, model: Centroids) -> DataFrame:
    """Compute totals per centroid and feature, including empty clusters.

    Columns: `cluster_id`, `feature`, the centroid's `weight`, `members`, the members' `value_sum`,
    and `square_sum`, the sum of their squared differences from the weight.
    """
    weights, metric = model.weights, model.metric

    def summarize(tile: np.ndarray) -> np.ndarray:
        cluster_idx = match(tile, weights, metric)[0]
        membership = (cluster_idx == np.arange(len(weights))[:, None]).astype(
            np.float64
        )
        sq_diffs = np.square(tile - weights.T.take(cluster_idx, axis=1))
        counts = membership.sum(axis=1).repeat(len(tile))
        return np.stack(
            [counts, (membership @ tile.T).ravel(), (membership @ sq_diffs.T).ravel()]
        )

    slots_df = _build_slot_table(
        df, model.cells(), "cluster_id int, feature string, weight double"
    )
    return _aggregate_by_slot(
        df, model.features, summarize, slots_df, ["value_sum", "square_sum"]
    )


def compute_cross_cluster_totals(df: DataFrame, model: Centroids) -> DataFrame:
    """Count each `cluster_id`'s `members` and their `distance_sum` to each centroid `other_id`."""
    weights = model.weights
    metric = model.metric
    ids = model.ids.tolist()

    def summarize(tile: np.ndarray) -> np.ndarray:
        distances = distance_matrix(tile, weights, metric)
        cluster_idx = distances.argmin(axis=0)
        counts = np.bincount(cluster_idx, minlength=len(ids)).repeat(len(ids))
        sums = np.column_stack(
            [np.bincount(cluster_idx, row, len(ids)) for row in distances]
        )
        return np.stack([counts, sums.ravel()])

    partials_df = _compute_partial_sums(
        df, model.features, summarize, ["members", "distance_sum"]
    )
    return partials_df.groupBy(
        F.expr(f"{sql.array_literal(ids, 'int')}[_slot DIV {len(ids)}] AS cluster_id"),
        F.expr(f"{sql.array_literal(ids, 'int')}[_slot % {len(ids)}] AS other_id"),
    ).agg(
        F.expr("bigint(sum(members)) AS members"),
        F.expr("sum(distance_sum) AS distance_sum"),
    )


def compute_ablation_totals(
    df: DataFrame, model: Centroids, attributes: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Measure the effect of dropping an attribute's features, by `attribute_name` and `cluster_id`.

    Columns: `members`, `moved` (members reassigned to another centroid), and the silhouette sums
    with and without those features, `silhouette_sum` and `reduced_silhouette_sum`.
    """
    weights, metric = model.weights, model.metric
    feature_masks = [
        ~np.isin(model.features, excluded) for excluded in attributes.values()
    ]
    if not all(map(np.any, feature_masks)):
        raise InputError(
            "an attribute that has all of the model's features cannot be left out"
        )

    def summarize(tile: np.ndarray) -> np.ndarray:
        cluster_idx, *distances = match(tile, weights, metric)
        score, totals = silhouette(*distances), []
        for mask in feature_masks:
            reduced_cluster_idx, *distances = match(
                tile[mask], weights[:, mask], metric
            )
            per_row = (
                None,
                reduced_cluster_idx != cluster_idx,
                score,
                silhouette(*distances),
            )
            totals.append(
                [np.bincount(cluster_idx, values, len(weights)) for values in per_row]
            )
        return np.hstack(totals)

    labels = [(attribute, i) for attribute in attributes for i in model.ids.tolist()]
    slots_df = _build_slot_table(df, labels, "attribute_name string, cluster_id int")
    measures = ["moved", "silhouette_sum", "reduced_silhouette_sum"]
    return _aggregate_by_slot(df, model.features, summarize, slots_df, measures)


def compute_cluster_sums_uncached(df: DataFrame, model: Centroids) -> ClusterSums:
    """Compute the cluster sums for a single update of `model` without caching the input."""
    weights, metric = model.weights, model.metric

    def summarize(tile: np.ndarray) -> np.ndarray:
        return tile_sums(tile, weights, metric)

    shape = summarize(np.empty((len(model.features), 0))).shape
    return ClusterSums(sum_over_tiles(df, model.features, summarize, shape))


def sum_over_tiles(
    df: DataFrame,
    features: Sequence[str],
    summarize: SummarizeFn,
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum `summarize(tile)` over all tiles into a model-sized array of the given shape."""
    partials_df = _compute_partial_sums(
        df, features, lambda tile: summarize(tile).reshape(1, -1), ["total"]
    )
    totals = np.zeros(shape)
    for slot, total in partials_df.groupBy("_slot").sum("total").collect():
        totals.flat[slot] = total
    return totals


def _compute_partial_sums(
    df: DataFrame,
    features: Sequence[str],
    summarize: SummarizeFn,
    measures: Sequence[str],
) -> DataFrame:
    """Sum `summarize(tile)` per partition, as one row per `_slot` with one column per measure."""
    require_numeric(df, features)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for tile in tiles(batch.column(0), len(features)):
                if not np.isfinite(tile).all():
                    raise InputError("some rows have null, NaN or infinite features")
                total = summarize(tile) + (0.0 if total is None else total)
        if total is not None:
            yield pa.record_batch(
                [np.arange(total.shape[1]), *total], ["_slot", *measures]
            )

    schema = ", ".join(["_slot long", *(f"{name} double" for name in measures)])
    return df.selectExpr(sql.feature_vector(features)).mapInArrow(sum_partition, schema)


def _aggregate_by_slot(
    df: DataFrame,
    features: Sequence[str],
    summarize: SummarizeFn,
    slots_df: DataFrame,
    measures: Sequence[str],
) -> DataFrame:
    """Sum `members` and `measures` per slot; labels are unioned in to share the same shuffle."""
    label_aggs = [F.expr(f"max({label}) AS {label}") for label in slots_df.columns[1:]]
    sum_aggs = [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in measures]
    return (
        _compute_partial_sums(df, features, summarize, ["members", *measures])
        .unionByName(slots_df, allowMissingColumns=True)
        .groupBy("_slot")
        .agg(
            *label_aggs,
            F.expr("bigint(coalesce(sum(members), 0)) AS members"),
            *sum_aggs,
        )
        .drop("_slot")
    )


def _build_slot_table(df: DataFrame, labels, label_schema: str) -> DataFrame:
    rows = [(slot, *values) for slot, values in enumerate(labels)]
    return create_local_dataframe(
        df.sparkSession, rows, f"_slot long, {label_schema}"
    ).coalesce(1)


def _get_feature_indices(model: Centroids, features: list[str]) -> slice | list[int]:
    """Return the row indices of the model's features in a tile built from `features`."""
    if list(model.features) == features:
        return slice(None)
    return [features.index(feature) for feature in model.features]
