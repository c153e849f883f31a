"""Input validation that fails fast on DataFrames that would produce wrong results downstream."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from hearthmap.errors import InputError
from hearthmap.functions import sql


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise `InputError` if any of `columns` is missing."""
    existing = set(df.columns)
    missing = [column for column in dict.fromkeys(columns) if column not in existing]
    if missing:
        raise InputError(f"missing columns: {', '.join(missing)}")


def match_column_case(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rename columns to match the casing in `columns`. Raise `InputError` if any is missing."""
    existing = set(df.columns)
    renames = {column.lower(): column for column in columns if column not in existing}
    if renames:
        df = df.toDF(*(renames.get(column.lower(), column) for column in df.columns))
    require_columns(df, columns)
    return df


def require_numeric(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise `InputError` if any of `columns` is missing or not numeric."""
    columns = list(columns)
    require_columns(df, columns)
    dtypes = {field.name: field.dataType for field in df.schema}
    non_numeric = [
        column for column in columns if not isinstance(dtypes[column], NumericType)
    ]
    if non_numeric:
        raise InputError(f"columns are not numeric: {', '.join(non_numeric)}")


def require_schema(df: DataFrame, expected_schema: StructType) -> None:
    """Raise `InputError` if column names or types differ from `expected_schema`, ignoring order."""
    actual = {field.name: field.dataType.simpleString() for field in df.schema}
    expected = {field.name: field.dataType.simpleString() for field in expected_schema}
    mismatches = [
        f"{column} is {actual.get(column, 'absent')}, expected {expected.get(column, 'absent')}"
        for column in expected | actual
        if actual.get(column) != expected.get(column)
    ]
    if mismatches:
        raise InputError(f"unexpected schema: {'; '.join(mismatches)}")


def require_unique_ids(df: DataFrame, id_column: str) -> None:
    """Raise `InputError` on a null or duplicate ID. Only the ID column is read and shuffled."""
    require_columns(df, [id_column])
    id_counts_df = df.groupBy(F.col(sql.name(id_column)).alias("id")).count()
    invalid_row = id_counts_df.filter("id IS NULL OR count > 1").orderBy("id").first()
    if invalid_row is not None:
        reason = (
            "is null" if invalid_row["id"] is None else f"repeats {invalid_row['id']!r}"
        )
        raise InputError(f"{id_column} {reason} in {invalid_row['count']} rows")


def content_checksum_sql(columns: Sequence[str]) -> str:
    """Return SQL for an aggregate checksum that detects changes to `columns`, ignoring row order."""
    hash_inputs = ", ".join(f"{name} IS NULL, {name}" for name in sql.names(columns))
    return (
        f"concat_ws(':', count(*), sum(CAST(xxhash64({hash_inputs}) AS DECIMAL(28))))"
    )


def get_feature_columns(
    df: DataFrame, id_column: str, substring: str = ""
) -> list[str]:
    """Return the non-ID column names, optionally filtered by a case-insensitive `substring`."""
    require_columns(df, [id_column])
    substring_lower = substring.lower()
    return [
        column
        for column in df.columns
        if column != id_column and substring_lower in column.lower()
    ]
