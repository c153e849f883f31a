"""Imputation and scaling of numeric columns.

Each function runs one aggregation over all its columns and inlines the resulting statistics in a
projection, so the input rows are never shuffled. NaN and infinite values are treated as missing.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmap.functions import sql
from hearthmap.operators.checks import require_numeric
from hearthmap.operators.joins import join_lookup
from hearthmap.sources.scratch import stage

SCALE_SUFFIX = "_scale"


class ValueRange(NamedTuple):
    """The minimum and maximum of a column; both are None if it has no values."""

    low: float | None
    high: float | None


def compute_column_means(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Return the unrounded mean of each column's finite values."""
    require_numeric(df, columns)
    if not columns:
        return {}
    return dict(zip(columns, df.selectExpr(*map(mean_of, columns)).collect()[0]))


def mean_of(column: str) -> str:
    """Return a SQL expression for the mean of a column's finite values."""
    return f"avg({_value(column)})"


def compute_value_ranges(
    df: DataFrame, exprs: Mapping[str, str]
) -> dict[str, ValueRange]:
    """Return the minimum and maximum of each named SQL expression."""
    if not exprs:
        return {}
    bounds = [
        f"array(double(min({expr})), double(max({expr})))" for expr in exprs.values()
    ]
    return {
        key: ValueRange(*pair)
        for key, pair in zip(exprs, df.selectExpr(*bounds).collect()[0])
    }


def fill_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute missing values with the column mean, as doubles; an all-missing column stays null."""
    means = compute_column_means(df, columns)
    return df.withColumns(
        {c: F.expr(sql.fill_missing(sql.name(c), means[c])) for c in columns}
    )


def fill_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace missing values with 0, preserving each column's data type."""
    require_numeric(df, columns)
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            c: F.expr(
                f"coalesce({sql.finite_or_null(sql.name(c))}, CAST(0 AS {dtypes[c]}))"
            )
            for c in columns
        }
    )


def min_max_scale(
    df: DataFrame, columns: Sequence[str], suffix: str = SCALE_SUFFIX
) -> DataFrame:
    """Add `<column><suffix>` for each column, min-max scaled to [0, 1].

    Missing values stay null, except in a constant column, where every row is scaled to 0.
    """
    require_numeric(df, columns)
    ranges = compute_value_ranges(df, {column: _value(column) for column in columns})
    return df.withColumns(
        {c + suffix: F.expr(sql.min_max(_value(c), *ranges[c])) for c in columns}
    )


def compute_group_statistics(
    df: DataFrame, column: str, group_column: str
) -> DataFrame:
    """Compute each group's row count and mean, min and max of `column`; null keys form a group."""
    value = F.expr(_value(column))
    return df.groupBy(sql.name(group_column)).agg(
        F.count("*").alias("n_rows"),
        F.avg(value).alias("_mean"),
        F.min(value).alias("_low"),
        F.max(value).alias("_high"),
    )


def fill_and_scale_by_group(
    df: DataFrame, column: str, group_column: str, stats_df: DataFrame
) -> DataFrame:
    """Add `<column>_filled` and `<column>_scale` using the output of `compute_group_statistics`."""
    value = F.expr(_value(column))
    low, high = F.col("_low"), F.col("_high")
    filled = F.coalesce(value, F.least(F.greatest("_mean", low), high))
    scaled = F.when(high > low, (filled - low) / (high - low)).otherwise(0.0)
    return (
        join_lookup(df, stage(stats_df), group_column)
        .withColumns({column + "_filled": filled, column + SCALE_SUFFIX: scaled})
        .drop("_mean", "_low", "_high")
    )


def _value(column: str) -> str:
    return f"double({sql.finite_or_null(sql.name(column))})"
