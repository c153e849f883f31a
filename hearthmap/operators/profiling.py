"""Single-scan data profiling and quality checks for raw attributes and features."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthmap.functions import sql
from hearthmap.functions.distance import tiles
from hearthmap.operators.categories import value_counts
from hearthmap.operators.checks import require_numeric
from hearthmap.operators.joins import join_null_safe, join_lookup
from hearthmap.sources.scratch import stage

# 2^14 registers per HyperLogLog sketch give a standard error of 0.8%.
_SKETCH_BITS = 14


def profile_attributes(
    df: DataFrame, columns: Sequence[str], unknown: str
) -> DataFrame:
    """Return each column's row, null, `unknown` and distinct counts, and its most frequent value."""
    mode_sql = (
        "min(IF(raw_value IS NULL, NULL, struct(-n_rows AS minus_count, raw_value)))"
    )
    return (
        value_counts(df, columns)
        .groupBy("attribute_name")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(IF(raw_value IS NULL, n_rows, 0)) AS null_count"),
            F.expr(
                f"sum(IF(raw_value = {sql.text(unknown)}, n_rows, 0)) AS unknown_count"
            ),
            F.expr("count(raw_value) AS distinct_count"),
            F.expr(f"{mode_sql}.raw_value AS top_value"),
            F.expr(f"coalesce(-{mode_sql}.minus_count, 0) AS top_count"),
        )
    )


def estimate_distinct(df: DataFrame) -> DataFrame:
    """Return each column's exact `non_null` count and HyperLogLog `distinct_estimate`.

    Values are hashed first because the sketch supports few data types and ignores empty strings.
    """
    hash_exprs, summary_exprs = [], []
    for column, quoted_name in zip(df.columns, sql.names(df.columns)):
        hash_exprs.append(
            f"IF({quoted_name} IS NULL, NULL, xxhash64({quoted_name})) AS {quoted_name}"
        )
        estimate_sql = (
            f"hll_sketch_estimate(hll_sketch_agg({quoted_name}, {_SKETCH_BITS}))"
        )
        summary_exprs.append(
            f"struct({sql.text(column)} AS attribute_name, count({quoted_name}) AS non_null, "
            f"least({estimate_sql}, count({quoted_name})) AS distinct_estimate)"
        )
    summary_df = df.selectExpr(*hash_exprs).selectExpr(
        f"array({', '.join(summary_exprs)}) AS columns"
    )
    return summary_df.select(F.inline("columns"))


def find_unlisted_categories(
    df: DataFrame, category_orders: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Find values missing from their column's category list and suggest a likely match for each."""
    map_entries = [
        f"{sql.text(c)}, {sql.array_literal(order, 'string')}"
        for c, order in category_orders.items()
    ]
    categories_sql = f"CAST(map({', '.join(map_entries)}) AS MAP<STRING, ARRAY<STRING>>)[attribute_name]"
    normalized_match_sql = (
        f"{sql.ascii_lower('trim(category)')} = {sql.ascii_lower('trim(raw_value)')}"
    )
    counts_df = value_counts(df, list(category_orders)).withColumn(
        "_listed", F.expr(categories_sql)
    )
    return counts_df.filter(
        "n_rows * int(NOT array_contains(_listed, raw_value)) > 0"
    ).selectExpr(
        "attribute_name",
        "raw_value",
        "n_rows",
        f"n_rows / {max(1, df.count())} AS row_share",
        f"get(filter(_listed, category -> {normalized_match_sql}), 0) AS likely_category",
    )


def compute_category_drift(
    baseline_df: DataFrame,
    updates_df: DataFrame,
    columns: Sequence[str],
    period_column: str,
) -> DataFrame:
    """Return `n_updates`, `drift` (total variation distance) and `unseen_rows` per period and column.

    Both distributions sum to 1, so half their L1 distance equals the sum of the positive differences
    from the baseline. Only values present in the updates need to be joined, not every value in every
    period. `updates_df` is evaluated once: each row is counted once per column, so the period totals
    can be derived from the value counts.
    """
    baseline_counts_df = value_counts(baseline_df, columns).withColumnRenamed(
        "n_rows", "baseline_rows"
    )
    update_counts_df = stage(value_counts(updates_df, columns, [period_column]))
    totals_df = update_counts_df.groupBy(period_column).agg(
        F.expr(f"sum(n_rows) DIV {len(columns)} AS n_rows")
    )
    joined_df = join_null_safe(
        update_counts_df, baseline_counts_df, ["attribute_name", "raw_value"], "left"
    )
    frequency_diff_sql = f"n_rows / n_updates - coalesce(baseline_rows, 0) / {max(1, baseline_df.count())}"
    return (
        join_lookup(
            joined_df, totals_df.withColumn("n_updates", F.col("n_rows")), period_column
        )
        .groupBy(period_column, "attribute_name", "n_updates")
        .agg(
            F.expr(f"least(sum(greatest({frequency_diff_sql}, 0)), 1) AS drift"),
            F.expr("sum(IF(baseline_rows IS NULL, n_rows, 0)) AS unseen_rows"),
        )
    )


def compute_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the Pearson `correlation` of each feature pair, or null if either feature is constant.

    Each pair appears once, with `feature_a` sorting before `feature_b`. Each partition is reduced to
    its means and a matrix of centred cross-products. These are merged around the global means to
    avoid losing precision on nearly constant features.
    """
    require_numeric(df, features)
    features = sorted(features)
    a, b = np.triu_indices(len(features), 1)

    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        origin, n, sums, products = None, 0, 0.0, 0.0
        for batch in filter(len, batches):
            for tile in tiles(batch.column(0), len(features)):
                origin = tile[:, 0] if origin is None else origin
                shifted = tile - origin[:, None]
                n += tile.shape[1]
                sums += shifted.sum(axis=1)
                products += shifted @ shifted.T
        if n:
            means = origin + sums / n
            comoments = products - np.outer(sums, sums) / n
            columns = [a, b, np.full(len(a), n), means[a], means[b]]
            columns += [comoments[a, a], comoments[b, b], comoments[a, b]]
            yield pa.record_batch(
                columns, ["a", "b", "n", "mean_a", "mean_b", "aa", "bb", "ab"]
            )

    schema = "a long, b long, n long, mean_a double, mean_b double, aa double, bb double, ab double"
    moments_df = df.selectExpr(sql.feature_vector(features)).mapInArrow(
        compute_partition_moments, schema
    )
    pair_window = Window.partitionBy("a", "b")
    mean_offsets = {
        f"off_{side}": F.col(f"mean_{side}")
        - F.sum(F.col("n") * F.col(f"mean_{side}")).over(pair_window)
        / F.sum("n").over(pair_window)
        for side in "ab"
    }
    has_variance_exprs = [
        f"(max({s}{s}) > 0 OR min(mean_{s}) < max(mean_{s}))" for s in "ab"
    ]
    denominator_sql = (
        "sqrt(sum(aa + n * off_a * off_a)) * sqrt(sum(bb + n * off_b * off_b))"
    )
    pearson_sql = (
        f"greatest(-1, least(1, sum(ab + n * off_a * off_b) / ({denominator_sql})))"
    )
    names_sql = sql.array_literal(features, "string")
    return (
        moments_df.withColumns(mean_offsets)
        .groupBy("a", "b")
        .agg(
            F.expr(
                f"IF({' AND '.join(has_variance_exprs)}, {pearson_sql}, NULL) AS correlation"
            )
        )
        .selectExpr(
            f"{names_sql}[a] AS feature_a",
            f"{names_sql}[b] AS feature_b",
            "correlation",
        )
    )
