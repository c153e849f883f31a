"""Assign rows to clusters. Assignment is a projection, so it also works on streaming DataFrames."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthmap.budget import MODEL_BUDGET
from hearthmap.centroids import Centroids
from hearthmap.errors import InputError
from hearthmap.functions import nearest, sql
from hearthmap.functions.distance import distance_matrix, tiles
from hearthmap.functions.lattice import Lattice
from hearthmap.operators.checks import require_numeric


def assign(df: DataFrame, model: Centroids, keep_columns: Sequence[str]) -> DataFrame:
    """Return `keep_columns` plus the nearest centroid's `cluster_id` and `distance`."""
    return _with_struct_fields(df, model, keep_columns, nearest.nearest(model))


def assign_two(
    df: DataFrame, model: Centroids, keep_columns: Sequence[str]
) -> DataFrame:
    """Like `assign`, but also add `second_cluster_id`, `second_distance` and `silhouette`."""
    return _with_struct_fields(df, model, keep_columns, nearest.nearest_two(model))


def assign_per_model(
    df: DataFrame, models: Mapping[str, Centroids], keep_columns: Sequence[str]
) -> DataFrame:
    """Return `keep_columns` plus `cluster_ids`, a map from model name to assigned cluster ID."""
    require_numeric(
        df, {feature for model in models.values() for feature in model.features}
    )
    model_names = F.expr(sql.array_literal(list(models), "string"))
    cluster_ids = F.map_from_arrays(
        model_names, nearest.nearest_in_each(list(models.values()))
    )
    return df.select(*sql.names(keep_columns), cluster_ids.alias("cluster_ids"))


def rank_centroids(
    df: DataFrame, model: Centroids, keep_columns: Sequence[str]
) -> DataFrame:
    """Return `keep_columns`, `cluster_id`, `distance` and 1-based rank `r` per row and centroid."""
    require_numeric(df, model.features)
    quoted_columns = sql.names(keep_columns)
    ranked_df = df.select(*quoted_columns, nearest.ranked(model).alias("_ranked"))
    exploded_df = ranked_df.select(
        *quoted_columns, F.posexplode("_ranked").alias("_place", "_entry")
    )
    return exploded_df.select(*quoted_columns, "_entry.*", F.expr("_place + 1 AS r"))


def place_on_map(
    df: DataFrame, model: Centroids, lattice: Lattice, keep_columns: Sequence[str]
) -> DataFrame:
    """Like `assign`, but also add the lattice coordinates `x` and `y` of the assigned node."""
    lattice.require_nodes(model)
    node = F.col("cluster_id")
    return assign(df, model, keep_columns).withColumns(
        {"x": lattice.x(node), "y": lattice.y(node)}
    )


def mark_seeds(
    df: DataFrame, id_column: str, seed_ids: Sequence, model: Centroids
) -> DataFrame:
    """Add `seed_of`, the ID of the centroid initialized from this row, or null if there is none."""
    seed_ids_sql = sql.array_literal(seed_ids, dict(df.dtypes)[id_column])
    index_sql = f"int(array_position({seed_ids_sql}, {sql.name(id_column)})) - 1"
    return df.withColumn(
        "seed_of", F.expr(f"get({sql.array_literal(model.ids, 'int')}, {index_sql})")
    )


def rank_within_models(
    centroids_df: DataFrame, key_column: str, features: Sequence[str]
) -> DataFrame:
    """For each centroid, rank all centroids of the same model by Euclidean distance.

    Returns `key_column`, `cluster_id_l`, `cluster_id_r`, `distance` and `r`. Each task processes
    one model at a time and fails as soon as a model exceeds the model size limit.
    """
    n_features = len(features)
    max_weights = MODEL_BUDGET.weights

    def rank_group(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            buffered.append(batch)
            if sum(map(len, buffered)) * n_features > max_weights:
                raise InputError(
                    f"model {group_key[0]} holds more than {max_weights} weights"
                )
        model = pa.concat_batches(buffered).sort_by("cluster_id")
        ids = model["cluster_id"].to_numpy()
        model_tiles = list(tiles(model["weights"], n_features))
        weights, offset = np.hstack(model_tiles).T, 0
        for tile in model_tiles:
            distances = distance_matrix(tile, weights, "euclidean").T
            order = distances.argsort(axis=1, kind="stable")
            yield pa.record_batch(
                {
                    key_column: pa.repeat(group_key[0], order.size),
                    "cluster_id_l": ids[offset : offset + len(order)].repeat(len(ids)),
                    "cluster_id_r": ids[order].ravel(),
                    "distance": np.take_along_axis(distances, order, axis=1).ravel(),
                    "r": np.tile(
                        np.arange(1, len(ids) + 1, dtype=np.int32), len(order)
                    ),
                }
            )
            offset += len(order)

    weights_sql = f"{sql.feature_vector(features)} AS weights"
    vectors_df = centroids_df.selectExpr(
        sql.name(key_column), "cluster_id", weights_sql
    )
    schema = f"{sql.name(key_column)} string, cluster_id_l int, cluster_id_r int, distance double, r int"
    return (
        vectors_df.dropDuplicates([key_column, "cluster_id"])
        .groupBy(key_column)
        .applyInArrow(rank_group, schema)
    )


def _with_struct_fields(
    df: DataFrame, model: Centroids, keep_columns: Sequence[str], struct: Column
) -> DataFrame:
    require_numeric(df, model.features)
    return df.withColumn("_match", struct).selectExpr(
        *sql.names(keep_columns), "_match.*"
    )
