"""Single-pass value counts for multiple columns, and naming of one-hot indicator columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmap.functions import sql
from hearthmap.operators.checks import require_columns

INDICATOR_INFIX = "_onehot_"

# Column name suffix for the null value's indicator, which is always 0.
NULL_INDICATOR = "none"

_MAX_NAME_LENGTH = 40


def unpivot_attributes(
    df: DataFrame, columns: Sequence[str], keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` to (keep_columns..., attribute_name, raw_value), with values as strings."""
    unpivoted_df = _unpivot_by_position(df, columns, keep_columns)
    return unpivoted_df.selectExpr(
        *sql.names(keep_columns), _attribute_name_sql(columns), "raw_value"
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return (group_by..., attribute_name, raw_value, n_rows) per distinct value, including null.

    Counts are partially aggregated before the shuffle, so a frequent value costs one row per task.
    """
    unpivoted_df = _unpivot_by_position(df, columns, group_by)
    counts_df = unpivoted_df.groupBy(sql.names(unpivoted_df.columns)).agg(
        F.count("*").alias("n_rows")
    )
    return counts_df.selectExpr(
        *sql.names(group_by), _attribute_name_sql(columns), "raw_value", "n_rows"
    )


def _unpivot_by_position(
    df: DataFrame, columns: Sequence[str], keep_columns: Sequence[str]
) -> DataFrame:
    """Unpivot `columns`, keyed by column index `_at`, which is cheaper to group by than a name."""
    require_columns(df, columns)
    dtypes = dict(df.dtypes)
    values_sql = ", ".join(
        sql.cast_to_string(sql.name(column), dtypes[column]) for column in columns
    )
    return df.selectExpr(
        *sql.names(keep_columns),
        f"posexplode(CAST(array({values_sql}) AS ARRAY<STRING>)) AS (_at, raw_value)",
    )


def _attribute_name_sql(columns: Sequence[str]) -> str:
    return f"{sql.array_literal(columns, 'string')}[_at] AS attribute_name"


def raw_indicator_name_sql(attribute: str, value: str) -> str:
    """Return SQL for the unsanitized name `<attribute>_onehot_<value>`; null for a null value."""
    return f"concat({attribute}, '{INDICATOR_INFIX}', {value})"


def sanitized_indicator_name_sql(attribute: str, value: str) -> str:
    """Return SQL for the sanitized column name used to store a value's indicator.

    Values made of uppercase alphanumeric words are converted to snake_case. Any other value also
    gets a hash suffix, so values that differ only in case, spacing or punctuation do not collide
    in case-insensitive catalogs. A name depends on no other values, so it is stable across rebuilds.
    """
    is_simple = (
        f"length({value}) <= {_MAX_NAME_LENGTH} AND {value} != '{NULL_INDICATOR.upper()}' "
        f"AND {value} = regexp_substr({value}, '[A-Z0-9]+( [A-Z0-9]+)*')"
    )
    slug = f"regexp_replace({sql.ascii_lower(value)}, '[^a-z0-9]+', '_')"
    slug_with_hash = (
        f"concat(left({slug}, {_MAX_NAME_LENGTH}), '__', left(sha2({value}, 256), 12))"
    )
    suffix = (
        f"CASE WHEN {value} IS NULL THEN '{NULL_INDICATOR}' "
        f"WHEN {is_simple} THEN {slug} ELSE {slug_with_hash} END"
    )
    return raw_indicator_name_sql(attribute, suffix)


def build_indicator_catalog(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """List the indicators one-hot encoding would create, with row counts and name collisions."""
    display_value = "coalesce(raw_value, 'None')"
    indicators_df = value_counts(df, columns).withColumn(
        "plain_name", F.expr(raw_indicator_name_sql("attribute_name", display_value))
    )
    return indicators_df.selectExpr(
        "attribute_name",
        "raw_value",
        "plain_name",
        "n_rows",
        "IF(raw_value IS NULL, 0, n_rows) AS n_ones",
        f"count(*) OVER (PARTITION BY {sql.ascii_lower('plain_name')}) > 1 AS clashes",
        f"{sanitized_indicator_name_sql('attribute_name', 'raw_value')} AS stored_name",
    )
