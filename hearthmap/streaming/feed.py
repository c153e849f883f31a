"""Shared streaming helpers: read a feed, deduplicate it, and write each batch exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from os import PathLike

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthmap.centroids import Centroids
from hearthmap.session import is_local, tuned
from hearthmap.sources.files import Location
from hearthmap.sources.scratch import cached

# Duplicates can arrive arbitrarily late, so state never expires. Keep it on disk, not on the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and rate-limit settings for a streaming job.

    `max_files` limits the files per micro-batch. With a `poll_interval` such as "1 minute" the job
    keeps polling for new files instead of stopping once it has caught up.
    """

    max_files: int = 1000
    poll_interval: str | None = None

    @property
    def trigger(self) -> dict:
        if self.poll_interval:
            return {"processingTime": self.poll_interval}
        return {"availableNow": True}


def read_feed(
    spark: SparkSession,
    data_dir: str | PathLike,
    name: str,
    schema: StructType,
    trigger_config: Pace,
) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a landing directory or a single file, as a stream."""
    location = Location(spark, data_dir) / f"{name}.parquet"
    if location.is_file():
        location = Location(spark, data_dir) / f"{{{name}.parquet}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", trigger_config.max_files
    )
    return reader.parquet(location.path)


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str] = ("update_id",)
) -> DataFrame:
    """Deduplicate on `keys` without a watermark. Keep the rows narrow, as they are shuffled.

    Streaming deduplication has no map-side step, so each task first deduplicates its rows locally.
    Otherwise a heavily duplicated message would skew the shuffle towards a single task.
    """
    flagged_df = stream_df.withColumn("_is_first", _is_first_in_partition(keys))
    return flagged_df.filter("_is_first").drop("_is_first").dropDuplicates(list(keys))


def match_and_deduplicate(
    stream_df: DataFrame, match: Column, keep_columns: Sequence[str]
) -> DataFrame:
    """Select `keep_columns` and the fields of a model's `match`, deduplicated on `update_id`.

    The match and the local duplicate check are selected together to share one round trip to Python.
    """
    keys = ["update_id"]
    flagged_df = stream_df.select(
        *keep_columns,
        match.alias("_match"),
        _is_first_in_partition(keys).alias("_is_first"),
    )
    return (
        flagged_df.filter("_is_first")
        .select(*keep_columns, "_match.*")
        .dropDuplicates(keys)
    )


def _is_first_in_partition(keys: Sequence[str]) -> Column:
    def is_first(key_structs: pa.Array) -> pa.Array:
        row_indices = np.arange(len(key_structs))
        indexed_keys = pa.Table.from_struct_array(key_structs).append_column(
            "_row", [row_indices]
        )
        first_rows = indexed_keys.group_by(list(keys), use_threads=False).aggregate(
            [("_row", "min")]
        )
        return pa.array(np.isin(row_indices, first_rows["_row_min"].to_numpy()))

    return F.arrow_udf(is_first, "boolean").asNondeterministic()(F.struct(*keys))


def run_batches(
    stream_df: DataFrame,
    folder: Location,
    write_batch: Callable[[DataFrame, int], None],
    trigger_config: Pace,
) -> None:
    """Call `write_batch(batch_df, batch_id)` for every non-empty micro-batch.

    After a restart the last batch may be replayed with the same ID and rows.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Counting also commits the deduplication state when a replayed batch is skipped.
        with cached(batch_df):
            if batch_df.count():
                write_batch(batch_df, batch_id)

    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(
        **trigger_config.trigger
    )
    spark = stream_df.sparkSession
    settings = dict(_STATE_STORE_SETTINGS)
    if is_local(spark):
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    # A query copies the settings when it starts, and keeps a state store per shuffle partition.
    with tuned(spark, settings):
        query = writer.option(
            "checkpointLocation", (folder / "checkpoint").path
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def load_pinned_model(
    folder: Location, model_loader: Callable[[], Centroids]
) -> Centroids:
    """Load the model pinned on the first run, so restarts never mix segments from two models."""

    def serialize_model() -> dict:
        model = model_loader()
        arrays = {"ids": model.ids.tolist(), "weights": model.weights.tolist()}
        return arrays | {"features": model.features, "metric": model.metric}

    return Centroids(**folder.keep_json("model.json", serialize_model))
