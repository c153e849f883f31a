"""Streaming jobs that build segment assignments, tables and fit metrics from the feature feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmap.centroids import Centroids
from hearthmap.functions.nearest import nearest, nearest_two
from hearthmap.operators.assignment import assign
from hearthmap.operators.updates import (
    EVENT_ORDER,
    VALID,
    latest,
    valid_updates,
    verdict,
)
from hearthmap.plans.inputs import LIVE_MODEL, Folder
from hearthmap.session import job
from hearthmap.sources.files import Location
from hearthmap.sources.models import load_saved_model
from hearthmap.sources.schemas import (
    FEATURE_UPDATES_SCHEMA,
    FEED_FEATURES,
    HOUSEHOLD_ID,
)
from hearthmap.sources.scratch import resolve_output_folder
from hearthmap.sources.sinks import BatchLog, UpsertTable
from hearthmap.sources.tables import read_table
from hearthmap.streaming.feed import (
    Pace,
    match_and_deduplicate,
    load_pinned_model,
    read_feed,
    run_batches,
)
from hearthmap.streaming.history import PeriodHistory
from hearthmap.streaming.means import RunningMeans

_UPDATE_KEYS = ("update_id", HOUSEHOLD_ID, "updated_at")


@job
def stream_assign_segments(
    spark: SparkSession,
    data_dir: Folder,
    output_dir: Folder | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append each valid update's live-model segment exactly once; quarantine invalid updates."""
    folder = resolve_output_folder(spark, output_dir)
    feed_df, model = _load_feed_and_model(spark, data_dir, folder, pace)
    validated_df = feed_df.withColumn("verdict", verdict(HOUSEHOLD_ID, FEED_FEATURES))
    flagged_df = validated_df.withColumn(
        "rejected", F.when(F.col("verdict") != VALID, F.struct("*"))
    )
    scored_df = match_and_deduplicate(
        flagged_df, nearest(model), [*_UPDATE_KEYS, "rejected"]
    )
    assignment_log = BatchLog(folder / "assignments", scored_df.drop("rejected").schema)
    quarantine_log = BatchLog(folder / "quarantine", validated_df.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        assignment_log.append(batch_df.filter("rejected IS NULL"), batch_id)
        quarantine_log.append(
            batch_df.filter("rejected IS NOT NULL").select("rejected.*"), batch_id
        )

    run_batches(scored_df, folder, write_batch, pace)
    return assignment_log.read()


@job
def stream_current_segments(
    spark: SparkSession,
    data_dir: Folder,
    output_dir: Folder | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain each household's segment from its latest update, defaulting to the published one.

    Duplicates do not change which update is the latest, so the stream is stateless. Each batch
    upserts its own latest rows without reading the table.
    """
    folder = resolve_output_folder(spark, output_dir)
    columns = [HOUSEHOLD_ID, "cluster_id", "update_id", "updated_at"]
    valid_df, model = _load_valid_feed_and_model(spark, data_dir, folder, pace)
    scored_df = assign(valid_df, model, _UPDATE_KEYS).select(columns)
    segments_table = UpsertTable(
        folder / "segments", scored_df.schema, [HOUSEHOLD_ID], order=EVENT_ORDER
    )
    published_df = read_table(spark, data_dir, "published_segments")
    null_update_exprs = (
        "bigint(NULL) AS update_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS updated_at",
    )
    segments_table.start_from(published_df.selectExpr("*", *null_update_exprs))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        segments_table.upsert(latest(batch_df, [HOUSEHOLD_ID]), batch_id)

    run_batches(scored_df, folder, write_batch, pace)
    return segments_table.read()


@job
def stream_segment_history(
    spark: SparkSession,
    data_dir: Folder,
    output_dir: Folder | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain each household's segment membership periods, correcting them for late updates."""
    folder = resolve_output_folder(spark, output_dir)
    valid_df, model = _load_valid_feed_and_model(spark, data_dir, folder, pace)
    scored_df = match_and_deduplicate(valid_df, nearest(model), _UPDATE_KEYS).drop(
        "distance"
    )
    history = PeriodHistory(folder, scored_df.schema, HOUSEHOLD_ID)
    run_batches(scored_df, folder, history.add, pace)
    return history.read().drop("first_update_id")


@job
def stream_daily_segment_fit(
    spark: SparkSession,
    data_dir: Folder,
    output_dir: Folder | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Track daily update count, mean distance and silhouette per segment to monitor model drift."""
    folder = resolve_output_folder(spark, output_dir)
    valid_df, model = _load_valid_feed_and_model(spark, data_dir, folder, pace)
    metrics_df = match_and_deduplicate(
        valid_df, nearest_two(model), ["update_id", "updated_at"]
    ).selectExpr(
        "date(updated_at) AS event_day",
        "cluster_id",
        "1L AS n_updates",
        "distance AS mean_distance",
        "silhouette",
    )
    daily_means = RunningMeans(folder / "daily_fit", metrics_df.schema, "n_updates")
    run_batches(metrics_df, folder, daily_means.add, pace)
    return daily_means.read()


def _load_feed_and_model(
    spark: SparkSession, data_dir: Folder, folder: Location, pace: Pace
) -> tuple[DataFrame, Centroids]:
    feed_df = read_feed(
        spark, data_dir, "feature_updates", FEATURE_UPDATES_SCHEMA, pace
    )
    return feed_df, load_pinned_model(
        folder, lambda: load_saved_model(spark, data_dir, LIVE_MODEL)
    )


def _load_valid_feed_and_model(
    spark: SparkSession, data_dir: Folder, folder: Location, pace: Pace
) -> tuple[DataFrame, Centroids]:
    feed_df, model = _load_feed_and_model(spark, data_dir, folder, pace)
    return valid_updates(feed_df, HOUSEHOLD_ID, FEED_FEATURES), model
