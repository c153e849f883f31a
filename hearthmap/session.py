"""Spark session settings for wide feature tables, and the decorator that marks jobs."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Whole-stage code generation puts all columns of a row into one Java method. For a feature table
# that method is so long that the JVM JIT-compiles it late or never, and a scan runs several times
# slower. Beyond these limits Spark generates many short methods instead. Results are unaffected.
WIDE_TABLE_SETTINGS = {
    "spark.sql.codegen.maxFields": "48",
    "spark.sql.codegen.hugeMethodLimit": "4000",
}

# When every step is staged to storage, Spark can delete a step's shuffle files once it finishes.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Job = Callable[..., DataFrame]


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def tune(
    spark: SparkSession, settings: Mapping[str, str] = WIDE_TABLE_SETTINGS
) -> list[str]:
    """Apply any `settings` not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply any `settings` not already set on the session, and unset them on exit."""
    applied_keys = tune(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def job(function: Job) -> Job:
    """Mark a function taking a session and a data directory as a job exposed by the CLI."""
    function.is_job = True
    return function
