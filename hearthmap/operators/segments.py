"""Segment profiling for labelled rows. No function shuffles a whole segment into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthmap.budget import MODEL_BUDGET
from hearthmap.centroids import Centroids
from hearthmap.errors import require_count
from hearthmap.functions import sql
from hearthmap.operators import ordering
from hearthmap.operators.categories import value_counts
from hearthmap.operators.joins import join_lookup
from hearthmap.operators.totals import compute_feature_totals
from hearthmap.sources.scratch import stage

# Accuracy for `percentile_approx`: the rank error is at most 1 / accuracy of a segment's rows.
_SKETCH_ACCURACY = 2000

# Variance below this fraction of the mean squared deviation is cancellation error, treated as 0.
_VARIANCE_RESOLUTION = 1e-13


def compute_feature_profiles(df: DataFrame, model: Centroids) -> DataFrame:
    """Compute each feature's per-segment mean, standard deviation and lift over the global mean."""
    totals_df = compute_feature_totals(df, model).filter("members > 0")
    variance = "square_sum / members - pow(value_sum / members - weight, 2)"
    is_negligible = f"{variance} <= {_VARIANCE_RESOLUTION} * square_sum / members"
    feature_window = "OVER (PARTITION BY feature)"
    moments_df = totals_df.selectExpr(
        "cluster_id",
        "feature",
        "members",
        "value_sum / members AS segment_mean",
        f"IF({is_negligible}, 0, sqrt({variance})) AS segment_stddev",
        f"sum(value_sum) {feature_window} / sum(members) {feature_window} AS overall_mean",
    )
    return moments_df.withColumn("lift", F.try_divide("segment_mean", "overall_mean"))


def compute_centroids_from_labels(
    labelled_df: DataFrame, features: Sequence[str]
) -> tuple[Centroids, Sequence[int]] | None:
    """Return the mean vectors and cluster sizes in `cluster_id` order, or None for empty input."""
    means = ", ".join(f"sum(double({name})) / count(*)" for name in sql.names(features))
    summary_df = labelled_df.groupBy("cluster_id").agg(
        F.count("*"), F.expr(f"array({means})")
    )
    rows = (
        summary_df.orderBy("cluster_id")
        .limit(MODEL_BUDGET.weights // len(features) + 1)
        .collect()
    )
    if not rows:
        return None
    ids, sizes, weights = zip(*rows)
    return Centroids(ids, weights, features), sizes


def compute_category_lift(labelled_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each category's share of a segment and its lift (segment share / overall share)."""
    counts_df = stage(value_counts(labelled_df, columns, ["cluster_id"]))
    first_attribute_df = counts_df.filter(F.col("attribute_name") == columns[0])
    sizes_df = first_attribute_df.groupBy("cluster_id").agg(
        F.sum("n_rows").alias("n_rows")
    )
    ((total_rows,),) = first_attribute_df.selectExpr(
        "coalesce(sum(n_rows), 1)"
    ).collect()
    overall_share = (
        f"sum(n_rows) OVER (PARTITION BY attribute_name, raw_value) / {total_rows}"
    )
    return join_lookup(
        counts_df, sizes_df.withColumn("members", F.col("n_rows")), "cluster_id"
    ).selectExpr(
        *counts_df.columns,
        "n_rows / members AS segment_share",
        f"n_rows / members / ({overall_share}) AS lift",
    )


def compute_mean_and_median(
    df: DataFrame, group_keys: Sequence[str], column: str, id_column: str
) -> DataFrame:
    """Compute each group's `members` count and the `mean` and exact `median` of finite values."""
    value = f"double({sql.finite_or_null(sql.name(column))})"
    values_df = stage(
        df.selectExpr(
            *sql.names([*group_keys, id_column]),
            f"{value} AS _value",
            f"{value} IS NULL AS _missing",
        )
    )
    bucketed_df = ordering.assign_range_buckets(
        values_df, [*group_keys, "_missing", "_value", id_column]
    )
    numbered_df = ordering.add_row_numbers(
        bucketed_df, ["_value"], [*group_keys, "_missing"]
    )
    is_median_row = "2 * position BETWEEN group_size AND group_size + 2"
    return numbered_df.groupBy(sql.names(group_keys)).agg(
        F.count("*").alias("members"),
        F.avg("_value").alias("mean"),
        F.expr(f"avg(IF({is_median_row}, _value, NULL)) AS median"),
    )


def find_exemplars(assigned_df: DataFrame, id_column: str, top_n: int) -> DataFrame:
    """Return the `top_n` rows of each segment nearest to its centroid, with their rank in `r`.

    Up to `windowGroupLimitThreshold`, Spark applies the limit within each task before the shuffle.
    """
    threshold = assigned_df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if top_n <= int(threshold):
        window = Window.partitionBy("cluster_id").orderBy(
            "distance", sql.name(id_column)
        )
        ranked_df = assigned_df.withColumn("r", F.row_number().over(window))
    else:
        ranked_df = _rank_in_segment(assigned_df, F.col("distance"), id_column)
    return ranked_df.filter(F.col("r") <= top_n)


def find_outliers(assigned_df: DataFrame, id_column: str, percent: int) -> DataFrame:
    """Return exactly the farthest ceil(`percent`%) of each segment, with `members` and rank `r`.

    An approximate quantile first filters out rows that cannot qualify, so only the tail is
    sorted. The broadcast table has one row per centroid.
    """
    require_count("percent", percent, 1)
    assigned_df = stage(assigned_df)
    cutoff_quantile = max(0.0, 1 - percent / 100 - 4 / _SKETCH_ACCURACY)
    cutoff = F.percentile_approx("distance", cutoff_quantile, _SKETCH_ACCURACY).alias(
        "_floor"
    )
    segments_df = assigned_df.groupBy("cluster_id").agg(
        F.count("*").alias("members"), cutoff
    )
    candidates_df = assigned_df.join(F.broadcast(segments_df), "cluster_id").filter(
        "distance >= _floor"
    )
    ranked_df = _rank_in_segment(
        candidates_df.drop("_floor"), -F.col("distance"), id_column
    )
    return ranked_df.filter(f"100 * (r - 1) < members * {percent}")


def compute_distance_quantiles(
    assigned_df: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Approximate each segment's `radius` at each `pct`; every radius is an observed distance."""
    quantiles = [pct / 100 for pct in percentiles]
    radii = F.percentile_approx("distance", quantiles, _SKETCH_ACCURACY).alias("radii")
    segments_df = assigned_df.groupBy("cluster_id").agg(
        F.count("*").alias("members"), radii
    )
    per_pct = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "radii")).alias(
        "pct", "radius"
    )
    return segments_df.select("*", per_pct).select(
        "cluster_id", "pct", "members", "radius"
    )


def count_transitions(
    before_df: DataFrame, after_df: DataFrame, id_column: str
) -> DataFrame:
    """Count rows by source and target segment.

    New rows have a null source segment. Rows missing from `after_df` count as unchanged.
    """
    joined_df = before_df.selectExpr(
        sql.name(id_column), "cluster_id AS from_cluster_id"
    ).join(after_df.select(sql.name(id_column), "cluster_id"), id_column, "full")
    target = F.coalesce("cluster_id", "from_cluster_id").alias("to_cluster_id")
    counts_df = joined_df.groupBy("from_cluster_id", target).agg(
        F.count("*").alias("members")
    )
    source_size = F.sum("members").over(Window.partitionBy("from_cluster_id"))
    return counts_df.withColumn("from_share", F.col("members") / source_size)


def _rank_in_segment(df: DataFrame, sort_key: Column, id_column: str) -> DataFrame:
    """Add `r`, the row number within each segment, ordered by ascending `sort_key`, then id."""
    sort_columns = ["_sort_key", id_column]
    keyed_df = stage(df.withColumn("_sort_key", sort_key))
    bucketed_df = ordering.assign_range_buckets(keyed_df, ["cluster_id", *sort_columns])
    numbered_df = ordering.add_row_numbers(bucketed_df, sort_columns, ["cluster_id"])
    return numbered_df.selectExpr(*sql.names(df.columns), "position AS r")
