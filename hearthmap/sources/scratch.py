"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import itertools
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from hearthmap.errors import SettingsError
from hearthmap.session import is_local, tuned
from hearthmap.sources.files import Location, OwnFolder

_ADAPTIVE_CACHE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

# Materializes a DataFrame to storage and reads it back.
Stager = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder named by `spark.checkpoint.dir`; only a one-machine session may leave it unset.

    It then gets a temporary folder, which is removed when the application ends.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path is None:
        if not is_local(spark):
            raise SettingsError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = OwnFolder(Location(spark, tempfile.gettempdir()), "hearthmap")
        sc.setCheckpointDir(temp_dir.path)
        temp_dir.discard_on_exit()
        path = sc.getCheckpointDir()
    return Location(spark, path) / "hearthmap"


def resolve_output_folder(
    spark: SparkSession, output_dir: str | PathLike | None
) -> Location:
    """Return a job's output location: `output_dir`, or a new one under the shared directory."""
    if output_dir is None:
        return OwnFolder(get_shared_folder(spark), "output")
    return Location(spark, output_dir)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet in the shared directory and read them back.

    This truncates lineage, survives executor loss and gives the optimizer accurate size statistics.
    The files are deleted when the application exits.
    """
    spark = rows.sparkSession
    staging_dir = OwnFolder(get_shared_folder(spark), "stage")
    rows.write.parquet(staging_dir.path)
    staging_dir.discard_on_exit()
    return spark.read.schema(rows.schema).parquet(staging_dir.path)


class Workspace:
    """Context manager that stages a computation's intermediate tables and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._folder = OwnFolder(get_shared_folder(spark), "work")
        self._numbers = itertools.count()

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *error) -> None:
        self._folder.discard()

    def stage(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize `rows` like `stage`; the result is only valid inside the `with` block."""
        path = (self._folder / f"table-{next(self._numbers)}").path
        rows.write.parquet(path, partitionBy=partition_by or None)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse inside a `with` block and unpersist them on exit.

    Adaptive query execution may still coalesce small and split skewed partitions before caching.
    """
    with tuned(rows.sparkSession, _ADAPTIVE_CACHE_CONF):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
