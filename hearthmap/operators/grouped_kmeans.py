"""Fit a separate k-means model per group, for any number and size of groups.

Groups are split by row count. Small groups are fitted in parallel, each within a single task.
Large groups are never collected into one task and are trained with shared distributed passes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthmap.budget import MODEL_BUDGET
from hearthmap.centroids import Centroids
from hearthmap.errors import InputError, require_count
from hearthmap.functions import sql
from hearthmap.functions.distance import distance_to_centroids, match, tiles
from hearthmap.operators.blocks import FeatureBlocks
from hearthmap.operators.checks import require_numeric
from hearthmap.operators.joins import join_null_safe, join_lookup
from hearthmap.operators.kmeans import train_lloyd
from hearthmap.operators.passes import ClusterSums, tile_sums, run_training_loops
from hearthmap.sources.scratch import stage
from hearthmap.sources.tables import create_local_dataframe

# Maximum number of feature values in a group fitted by a single task (32 MB of doubles).
MAX_TASK_VALUES = 1 << 22

_MAX_GROUPS_PER_PASS = 4096
_RESULT_FIELDS = "n_clusters int, cluster_id int, distance double, seed_of int"


@dataclass(frozen=True)
class GroupedKMeans:
    """K-means with up to `k` centroids per group, seeded from random rows with distinct vectors."""

    k: int
    max_iter: int | None = None
    seed: int = 0
    max_task_values: int = MAX_TASK_VALUES

    def __post_init__(self):
        require_count("k", self.k, 1)

    def fit_assign(
        self, df: DataFrame, id_column: str, group_column: str, features: Sequence[str]
    ) -> DataFrame:
        """Return the id, group, `n_clusters`, `cluster_id`, `distance` and `seed_of` for each row.

        Null keys form their own group. A group with fewer than `k` distinct vectors gets one
        centroid per distinct vector.
        """
        require_numeric(df, features)
        dtypes = dict(df.dtypes)
        schema = (
            f"_id {dtypes[id_column]}, _group {dtypes[group_column]}, {_RESULT_FIELDS}"
        )
        vectors_df = df.selectExpr(
            f"{sql.name(id_column)} AS _id",
            f"{sql.name(group_column)} AS _group",
            f"xxhash64({int(self.seed)}L, {sql.name(id_column)}) AS _draw",
            f"{sql.feature_vector(features)} AS _vector",
        )
        sizes_df = vectors_df.groupBy("_group").agg(F.count("*").alias("n_rows"))
        large_groups_df = stage(
            sizes_df.filter(F.col("n_rows") * len(features) > self.max_task_values)
        )
        flagged_df = join_lookup(
            vectors_df, large_groups_df.withColumn("_is_large", F.lit(True)), "_group"
        )
        small_group_rows_df = flagged_df.filter("_is_large IS NULL").drop("_is_large")
        result_dfs = [self._within_tasks(small_group_rows_df, len(features), schema)]

        batch_size = max(
            1,
            min(_MAX_GROUPS_PER_PASS, MODEL_BUDGET.weights // (self.k * len(features))),
        )
        group_keys = (row[0] for row in large_groups_df.toLocalIterator())
        part_schema = f"_part int, _group {dtypes[group_column]}"
        while batch_keys := list(islice(group_keys, batch_size)):
            parts_df = create_local_dataframe(
                vectors_df.sparkSession, enumerate(batch_keys), part_schema
            )
            batch_df = join_null_safe(
                vectors_df, F.broadcast(parts_df), ["_group"], "inner"
            )
            result_dfs.append(self._across_tasks(batch_df, len(features), schema))
        combined_df = reduce(DataFrame.union, result_dfs)
        return combined_df.withColumnsRenamed(
            {"_id": id_column, "_group": group_column}
        )

    def _within_tasks(self, df: DataFrame, n_features: int, schema: str) -> DataFrame:
        """Shuffle once by group, then fit and assign each small group within a single task."""
        k, max_iter = self.k, self.max_iter

        def cluster_group(group: pa.Table) -> pa.Table:
            (batch,) = group.sort_by("_draw").combine_chunks().to_batches()
            return pa.table(
                _assign_batch(batch, *_fit_in_memory(batch, n_features, k, max_iter))
            )

        return df.groupBy("_group").applyInArrow(cluster_group, schema)

    def _across_tasks(self, df: DataFrame, n_features: int, schema: str) -> DataFrame:
        """Sample seeds, train with shared passes and assign large groups, indexed by `_part`."""
        df = stage(df.sortWithinPartitions("_part"))
        distinct_df = df.groupBy("_part", "_vector").agg(F.min("_draw").alias("_draw"))
        seed_rank = F.row_number().over(Window.partitionBy("_part").orderBy("_draw"))
        seeds_df = distinct_df.withColumn("_place", seed_rank).filter(
            F.col("_place") <= self.k
        )
        seeds: dict[int, dict[int, list[float]]] = {}
        for part, vector, seed_hash, _ in sorted(
            seeds_df.collect(), key=lambda row: row["_place"]
        ):
            seeds.setdefault(part, {})[seed_hash] = vector

        features = [str(index) for index in range(n_features)]
        features_df = df.selectExpr("_part", *sql.elements("_vector", features))
        with FeatureBlocks(features_df, features, parts=["_part"]) as blocks:
            loops = {
                part: train_lloyd(
                    _build_centroids(list(group_seeds.values())),
                    self.max_iter,
                    part=part,
                )
                for part, group_seeds in seeds.items()
            }
            fit_results = run_training_loops(blocks, loops)
        models = {
            part: (fit.centroids.weights, list(seeds[part]))
            for part, fit in fit_results.items()
        }

        def assign_clusters(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                parts = batch["_part"].to_numpy()
                for part in np.unique(parts):
                    yield _assign_batch(batch.filter(parts == part), *models[part])

        return df.mapInArrow(assign_clusters, schema)


def _build_centroids(vectors) -> Centroids:
    return Centroids(
        range(1, len(vectors) + 1), vectors, tuple(map(str, range(len(vectors[0]))))
    )


def _fit_in_memory(
    batch: pa.RecordBatch, n_features: int, k: int, max_iter: int | None
) -> tuple[np.ndarray, list[int]]:
    """Fit one small group, presorted by its `_draw` hash, and return the weights and seed hashes."""
    points = np.hstack(list(tiles(batch["_vector"], n_features)))
    if not np.isfinite(points).all():
        raise InputError("some rows have null, NaN or infinite features")
    seed_indices = []
    candidate_mask = np.ones(len(batch), bool)
    while len(seed_indices) < k and candidate_mask.any():
        seed_indices.append(int(candidate_mask.argmax()))
        candidate_mask &= (points != points[:, seed_indices[-1:]]).any(axis=0)

    loop = train_lloyd(_build_centroids(points[:, seed_indices].T), max_iter)
    try:
        centroids, previous, *_ = next(loop)
        while True:
            sums = tile_sums(
                points, centroids.weights, "euclidean", previous and previous.weights
            )
            centroids, previous, *_ = loop.send(ClusterSums(sums))
    except StopIteration as stop:
        return (
            stop.value.centroids.weights,
            batch["_draw"].take(seed_indices).to_pylist(),
        )


def _assign_batch(
    batch: pa.RecordBatch, weights: np.ndarray, seed_hashes: list[int]
) -> pa.RecordBatch:
    points = np.hstack(list(tiles(batch["_vector"], weights.shape[1])))
    nearest_indices = match(points, weights, "euclidean")[0]
    is_seed = batch["_draw"].to_numpy() == np.array(seed_hashes)[:, None]
    return pa.record_batch(
        {
            "_id": batch["_id"],
            "_group": batch["_group"],
            "n_clusters": np.full(len(batch), len(weights), np.int32),
            "cluster_id": (nearest_indices + 1).astype(np.int32),
            "distance": distance_to_centroids(
                points, weights, nearest_indices, "euclidean"
            ),
            "seed_of": pa.array(
                is_seed.argmax(axis=0) + 1, pa.int32(), mask=~is_seed.any(axis=0)
            ),
        }
    )
