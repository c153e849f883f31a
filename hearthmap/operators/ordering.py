"""Compute exact ranks and lag/lead values for groups that are too large for one task.

A standard window sends an entire group to one task. This module splits the sort order into range
buckets of roughly equal size, runs the window per range, and uses a small summary table to propagate
counts and first/last values across range boundaries. The boundaries are literals in the query plan,
so a task retried after executor loss sees exactly the same ranges.

A group spans multiple ranges only if it contains a boundary, so there are at most two summaries per
range and they are safe to broadcast. The input is scanned more than once: stage it if it is
expensive to compute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from hearthmap.functions import sql
from hearthmap.operators.joins import join_null_safe

RANGE_COLUMN = "_range"

_MAX_RANGES = 1 << 14
_RANGES_PER_PARTITION = 4
_SAMPLES_PER_RANGE = 24
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def assign_range_buckets(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `RANGE_COLUMN`, a bucket number that is non-decreasing in ascending `keys` order.

    List the group columns first, then the sort columns, then an id so that even a single skewed
    value is split. Sampling only determines the boundaries; it does not affect window results.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_ranges = min(_MAX_RANGES, _RANGES_PER_PARTITION * n_partitions)
    fields_sql = ", ".join(
        f"{name} AS k{index}" for index, name in enumerate(sql.names(keys))
    )
    keyed_df = rows.withColumn("_key", F.expr(f"struct({fields_sql})"))

    fraction = min(1.0, n_ranges * _SAMPLES_PER_RANGE / max(1, rows.count()))
    every_nth_sql = f"(key, i) -> (i + 1) % {_SAMPLES_PER_RANGE} = 0"
    bounds_df = keyed_df.sample(fraction, seed=0).selectExpr(
        f"filter(sort_array(collect_list(_key)), {every_nth_sql}) AS cuts"
    )
    ((bounds_json, n_bounds),) = bounds_df.select(
        F.to_json("cuts", _JSON_OPTIONS), F.size("cuts")
    ).collect()
    bounds_literal = F.sort_array(
        F.from_json(
            F.lit(bounds_json), bounds_df.schema["cuts"].dataType, _JSON_OPTIONS
        )
    )

    # Unroll the binary search into one projection per iteration so that it runs as generated code.
    bucketed_df = keyed_df.withColumns(
        {"_cuts": bounds_literal, RANGE_COLUMN: F.lit(0)}
    )
    for bit in reversed(range(n_bounds.bit_length())):
        reaches_bound_sql = f"get(_cuts, {RANGE_COLUMN} + {(1 << bit) - 1}) <= _key"
        bucketed_df = bucketed_df.withColumn(
            RANGE_COLUMN,
            F.expr(f"{RANGE_COLUMN} + IF({reaches_bound_sql}, {1 << bit}, 0)"),
        )
    return bucketed_df.drop("_key", "_cuts")


def dense_rank(
    bucketed_df: DataFrame, value_column: str, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Add `rank`, the 1-based dense rank of `value_column` within its group, and `n_ranks`.

    Nulls sort first, NaN sorts last, and -0 equals 0. `bucketed_df` must be range-bucketed by
    `group_columns` and `value_column`.
    """
    value_struct = F.struct(sql.name(value_column))
    summaries_df = _group_by_range(bucketed_df, group_columns).agg(
        F.count_distinct(value_struct).alias("_distinct"),
        F.min(value_struct).alias("_first"),
        F.max(value_struct).alias("_last"),
    )
    summary_window = _cross_range_window(group_columns)
    overlaps_previous = (
        F.lag("_last").over(summary_window).eqNullSafe(F.col("_first")).cast("long")
    )
    n_new_values = F.col("_distinct") - F.col("_continued")
    offsets_df = _filter_multi_range_groups(
        summaries_df.withColumn("_continued", overlaps_previous), group_columns
    ).select(
        RANGE_COLUMN,
        *sql.names(group_columns),
        (F.sum(n_new_values).over(summary_window) - F.col("_distinct")).alias(
            "_before"
        ),
        F.sum(n_new_values).over(_with_unbounded_frame(summary_window)).alias("_total"),
    )
    local_window = _within_range_window(group_columns).orderBy(sql.name(value_column))
    ranked_df = bucketed_df.withColumn("rank", F.dense_rank().over(local_window))
    ranked_df = ranked_df.withColumn(
        "n_ranks", F.max("rank").over(_with_unbounded_frame(local_window))
    )
    return _apply_range_offsets(ranked_df, offsets_df, group_columns, "rank", "n_ranks")


def add_row_numbers(
    bucketed_df: DataFrame,
    order_columns: Sequence[str],
    group_columns: Sequence[str] = (),
    carry: Column | None = None,
) -> DataFrame:
    """Add `position`, the 1-based row number within the group, and `group_size`.

    If `carry` is given, also add its lag and lead within the group as `previous` and `following`.
    `bucketed_df` must be range-bucketed by `group_columns` and `order_columns`.
    """
    summary_window = _cross_range_window(group_columns)
    local_window = _within_range_window(group_columns).orderBy(
        *sql.names(order_columns)
    )
    aggregates = [F.count("*").alias("_rows")]
    cross_range_columns = [
        (F.sum("_rows").over(summary_window) - F.col("_rows")).alias("_before"),
        F.sum("_rows").over(_with_unbounded_frame(summary_window)).alias("_total"),
    ]
    local_columns = {
        "position": F.row_number().over(local_window),
        "group_size": F.count("*").over(_with_unbounded_frame(local_window)),
    }
    if carry is not None:
        sort_key = F.struct(*sql.names(order_columns))
        aggregates += [
            F.min_by(carry, sort_key).alias("_first"),
            F.max_by(carry, sort_key).alias("_last"),
        ]
        cross_range_columns += [
            F.lag("_last").over(summary_window).alias("_previous"),
            F.lead("_first").over(summary_window).alias("_following"),
        ]
        local_columns |= {
            "previous": F.lag(carry).over(local_window),
            "following": F.lead(carry).over(local_window),
        }

    summaries_df = _filter_multi_range_groups(
        _group_by_range(bucketed_df, group_columns).agg(*aggregates), group_columns
    )
    offsets_df = summaries_df.select(
        RANGE_COLUMN, *sql.names(group_columns), *cross_range_columns
    )
    boundary_columns = {}
    if carry is not None:
        boundary_columns = {
            "previous": F.expr("IF(position = 1, _previous, previous)"),
            "following": F.expr("IF(position = group_size, _following, following)"),
        }
    numbered_df = _apply_range_offsets(
        bucketed_df.withColumns(local_columns),
        offsets_df,
        group_columns,
        "position",
        "group_size",
        **boundary_columns,
    )
    return numbered_df.drop("_previous", "_following")


def _group_by_range(
    bucketed_df: DataFrame, group_columns: Sequence[str]
) -> GroupedData:
    return bucketed_df.groupBy(RANGE_COLUMN, *sql.names(group_columns))


def _within_range_window(group_columns: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(RANGE_COLUMN, *sql.names(group_columns))


def _cross_range_window(group_columns: Sequence[str]) -> WindowSpec:
    """Return a window over each group's summary rows, of which there is at most one per range."""
    return Window.partitionBy(*sql.names(group_columns)).orderBy(RANGE_COLUMN)


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _filter_multi_range_groups(
    summaries_df: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Keep only the summaries of groups that span multiple ranges."""
    n_ranges = F.count("*").over(
        _with_unbounded_frame(_cross_range_window(group_columns))
    )
    return summaries_df.withColumn("_n_ranges", n_ranges).filter("_n_ranges > 1")


def _apply_range_offsets(
    rows: DataFrame,
    offsets_df: DataFrame,
    group_columns: Sequence[str],
    rank_column: str,
    total: str,
    **extra_columns: Column,
) -> DataFrame:
    """Convert per-range ranks and totals to group-wide ranks and totals."""
    adjusted_columns = {
        rank_column: F.expr(f"{rank_column} + coalesce(_before, 0)"),
        total: F.expr(f"coalesce(_total, {total})"),
    }
    joined_df = join_null_safe(
        rows, F.broadcast(offsets_df), [RANGE_COLUMN, *group_columns], "left"
    )
    return joined_df.withColumns(adjusted_columns | extra_columns).drop(
        "_before", "_total"
    )
