"""Helpers for reading and overwriting catalog and path-based tables."""

import re
from collections.abc import Iterable, Mapping, Sequence
from os import PathLike

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthmap.sources.files import Location
from hearthmap.sources.sinks import ParquetTable, SnapshotTable

Source = DataFrame | str | PathLike

_SQL_QUERY_PATTERN = re.compile(
    r"\s*(\(|--|/\*|(select|with|from|table|values)[\s(*])", re.IGNORECASE
)


def read_table(spark: SparkSession, data_dir: str | PathLike, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`: a single file, a directory or a snapshot table."""
    return lowercase_column_names(
        read_source(spark, Location(spark, data_dir) / f"{name}.parquet")
    )


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Lowercase column names, as the jobs expect; warehouses often export them in upper case."""
    lowercase_names = [column.lower() for column in df.columns]
    return df if lowercase_names == df.columns else df.toDF(*lowercase_names)


def read_source(spark: SparkSession, source: Source) -> DataFrame:
    """Read from a SQL query, a catalog table or view, or a Parquet path (anything with a slash)."""
    if isinstance(source, DataFrame):
        return source
    if isinstance(source, str) and _SQL_QUERY_PATTERN.match(source):
        return spark.sql(source)
    if not _is_path(source):
        return spark.read.table(source)
    folder = Location(spark, source)
    snapshot_table = SnapshotTable(folder)
    return (
        snapshot_table.read()
        if snapshot_table.exists()
        else ParquetTable(folder).read()
    )


def replace_table(df: DataFrame, target: str | PathLike) -> DataFrame:
    """Overwrite the data and schema of a catalog or path-based table, and read it back.

    A target path must be unused or contain only Parquet files. DataFrames that read the old table
    are no longer valid afterwards.
    """
    spark = df.sparkSession
    if _is_path(target):
        return ParquetTable(Location(spark, target)).replace(df)
    df.write.mode("overwrite").saveAsTable(target)
    return spark.read.table(target)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: StructType | str
) -> DataFrame:
    """Create a small (model-sized) DataFrame from rows given in column order or by column name."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _is_path(source: str | PathLike) -> bool:
    return not isinstance(source, str) or "/" in source or source.endswith(".parquet")
