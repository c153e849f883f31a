"""Clustering metrics: centroid-based silhouette, self-organizing map quality and label agreement."""

from collections.abc import Iterable, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthmap.centroids import Centroids
from hearthmap.functions import sql
from hearthmap.functions.distance import distance_matrix
from hearthmap.functions.lattice import Lattice
from hearthmap.operators.assignment import assign_two
from hearthmap.operators.totals import (
    compute_cross_cluster_totals,
    compute_model_totals,
)
from hearthmap.sources.tables import create_local_dataframe

_SCORE_SCHEMA = (
    "model_name string, metric string, n_centroids int, used_centroids int, score double, "
    "mean_distance double, n_rows long"
)


def score_models(
    df: DataFrame, batches: Iterable[Sequence[tuple[str, Centroids]]]
) -> DataFrame:
    """Compute the simplified silhouette of each named model, with one scan per batch of models.

    A row scores (b - a) / b, where a and b are the distances to its two nearest centroids. This
    costs O(rows x centroids) instead of O(rows x rows). Single-centroid models get a null score.
    """
    totals_dfs = [compute_model_totals(df, models) for models in batches]
    if not totals_dfs:
        return create_local_dataframe(df.sparkSession, [], _SCORE_SCHEMA)
    mean_silhouette = "try_divide(sum(silhouette_sum), sum(members))"
    return (
        reduce(DataFrame.union, totals_dfs)
        .groupBy("model_name", "metric")
        .agg(
            F.expr("int(count(*)) AS n_centroids"),
            F.expr("int(count_if(members > 0)) AS used_centroids"),
            F.expr(f"IF(count(*) > 1, {mean_silhouette}, NULL) AS score"),
            F.expr("try_divide(sum(distance_sum), sum(members)) AS mean_distance"),
            F.expr("sum(members) AS n_rows"),
        )
    )


def silhouette_score(df: DataFrame, model: Centroids) -> float | None:
    """Return the simplified silhouette of one model, using its own distance metric."""
    return score_models(df, [[("model", model)]]).collect()[0].score


def silhouette_by_cluster(df: DataFrame, model: Centroids) -> DataFrame:
    """Measure how well each non-empty cluster is separated from the nearest other cluster.

    `a` is the members' mean distance to their own centroid and `b` is their smallest mean distance
    to another centroid, `rival_id`. `score` is the unweighted mean of `silhouette` over clusters.
    """
    means_df = compute_cross_cluster_totals(df, model).filter("members > 0")
    means_df = means_df.withColumn("mean", F.expr("distance_sum / members"))
    nearest_other = F.expr(
        "min(IF(other_id != cluster_id, struct(mean, other_id), NULL)) AS rival"
    )
    intra_distance = F.expr("max(IF(other_id = cluster_id, mean, NULL)) AS a")
    clusters_df = means_df.groupBy("cluster_id", "members").agg(
        intra_distance, nearest_other
    )
    scored_df = clusters_df.selectExpr(
        "cluster_id", "members", "a", "rival.mean AS b", "rival.other_id AS rival_id"
    ).withColumn(
        "silhouette", F.expr("IF(a = 0 AND b = 0, 0, (b - a) / greatest(a, b))")
    )
    # An unpartitioned window is safe here because there is only one row per centroid.
    return scored_df.withColumn("score", F.avg("silhouette").over(Window.partitionBy()))


def compute_map_quality(df: DataFrame, model: Centroids, lattice: Lattice) -> DataFrame:
    """Compute `hits`, `quantization_error`, `topographic_error` and `border_height` per node.

    These are the number of rows assigned to the node, their mean distance to it, the fraction whose
    second-nearest node is not adjacent, and the mean distance between the node's weights and its
    neighbours' weights (the U-matrix value).
    """
    lattice.require_nodes(model)
    distances = distance_matrix(model.weights.T, model.weights, model.metric)
    nodes = [
        (
            node,
            np.flatnonzero(adjacent),
            distances[node, adjacent].mean() if adjacent.any() else None,
        )
        for node, adjacent in enumerate(lattice.adjacency())
    ]
    schema = "cluster_id int, neighbours array<long>, border_height double"
    node_pairs = assign_two(df, model, []).groupBy("cluster_id", "second_cluster_id")
    node_pairs = node_pairs.agg(
        F.count("*").alias("n"), F.sum("distance").alias("distance")
    )
    non_adjacent_count = "IF(NOT array_contains(neighbours, second_cluster_id), n, 0)"
    return (
        create_local_dataframe(df.sparkSession, nodes, schema)
        .join(node_pairs, "cluster_id", "left")
        .groupBy("cluster_id")
        .agg(
            F.expr("coalesce(sum(n), 0) AS hits"),
            F.expr("sum(distance) / sum(n) AS quantization_error"),
            F.expr(f"sum({non_adjacent_count}) / sum(n) AS topographic_error"),
            F.expr("max(border_height) AS border_height"),
        )
    )


def compute_label_agreement(
    labels_df: DataFrame, by: str, left: str, right: str
) -> DataFrame:
    """Compare two label columns per `by` group: `n_rows`, `adjusted_rand` and `purity` of `left`.

    Pair counts come from the contingency table (one cell per label pair), so row pairs are never
    materialized. Counts use exact decimals because they overflow 64 bits at a few billion rows.
    """
    counts_df = labels_df.groupBy(by, left, right).agg(
        F.expr("CAST(count(*) AS DECIMAL(18)) AS n")
    )
    counts_df = counts_df.repartition(by)
    left_window = Window.partitionBy(by, left)
    right_window = Window.partitionBy(by, right)
    marginals_df = counts_df.withColumns(
        {
            "left_size": F.sum("n").over(left_window),
            "is_mode": F.row_number().over(left_window.orderBy(F.desc("n"))) == 1,
            "right_size": F.sum("n").over(right_window),
        }
    )
    pair_counts_df = marginals_df.groupBy(by).agg(
        F.expr("bigint(sum(n)) AS n_rows"),
        F.expr("sum(IF(is_mode, n, 0)) AS in_mode"),
        F.expr("sum(n) * (sum(n) - 1) AS every"),
        F.expr("sum(n * (n - 1)) AS in_both"),
        F.expr("sum(n * (left_size - 1)) AS in_left"),
        F.expr("sum(n * (right_size - 1)) AS in_right"),
    )
    expected = "double(in_left) * double(in_right) / double(every)"
    ari = f"(double(in_both) - {expected}) / (double(in_left + in_right) / 2 - {expected})"
    all_agree = "in_both = in_left AND in_both = in_right"
    return pair_counts_df.selectExpr(
        sql.name(by),
        "n_rows",
        f"CASE WHEN n_rows < 2 THEN NULL WHEN {all_agree} THEN 1D ELSE {ari} END AS adjusted_rand",
        "IF(n_rows < 2, NULL, double(in_mode) / n_rows) AS purity",
    )
