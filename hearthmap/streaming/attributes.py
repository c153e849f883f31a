"""Streaming jobs over the feed of raw household records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmap.operators.assignment import assign
from hearthmap.operators.categories import unpivot_attributes, value_counts
from hearthmap.operators.encoding import FeatureEncoder
from hearthmap.operators.joins import join_lookup
from hearthmap.operators.layout import encode_into_layout
from hearthmap.plans.inputs import LIVE_MODEL, Folder, build_layout_spec
from hearthmap.session import job
from hearthmap.sources.models import load_saved_model
from hearthmap.sources.schemas import (
    HOUSEHOLD_ID,
    HOUSEHOLD_UPDATES_SCHEMA,
    ONE_HOT_COLUMNS,
)
from hearthmap.sources.scratch import resolve_output_folder
from hearthmap.sources.sinks import BatchLog, SnapshotTable, UpsertTable
from hearthmap.sources.tables import read_table
from hearthmap.streaming.feed import (
    Pace,
    deduplicate_stream,
    load_pinned_model,
    read_feed,
    run_batches,
)

_CATEGORY_KEYS = ["attribute_name", "raw_value"]


@job
def stream_score_raw_updates(
    spark: SparkSession,
    data_dir: Folder,
    output_dir: Folder | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Encode each raw update, score it with the live model and append the result exactly once.

    The encoder is fitted on the household attribute table. Both the encoder and the model are saved
    on the first run and reused across restarts.
    """
    folder = resolve_output_folder(spark, output_dir)
    model = load_pinned_model(
        folder, lambda: load_saved_model(spark, data_dir, LIVE_MODEL)
    )
    if not SnapshotTable(folder / "encoder").exists():
        households_df = read_table(spark, data_dir, "households")
        build_layout_spec(spark, data_dir, households_df, model).fit(
            households_df
        ).save(folder / "encoder")
    encoder = FeatureEncoder.load(folder / "encoder")

    keys = ["update_id", HOUSEHOLD_ID]
    feed_df = read_feed(
        spark, data_dir, "household_updates", HOUSEHOLD_UPDATES_SCHEMA, pace
    )
    scored_df = assign(
        encode_into_layout(feed_df, encoder, model.features, keys), model, keys
    )
    assignment_log = BatchLog(folder / "assignments", scored_df.schema)
    run_batches(deduplicate_stream(scored_df), folder, assignment_log.append, pace)
    return assignment_log.read()


@job
def stream_new_categories(
    spark: SparkSession,
    data_dir: Folder,
    output_dir: Folder | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain a table of incoming categories that have no one-hot column in the feature table.

    Each occurrence is unpivoted into two rows, one for its update ID and one for its household ID.
    After deduplication, both exact distinct counts are sums that can be updated incrementally.
    """
    folder = resolve_output_folder(spark, output_dir)
    known_categories = SnapshotTable(folder / "known_categories")
    category_key = F.struct(_CATEGORY_KEYS)
    if not known_categories.exists():
        counts_df = value_counts(
            read_table(spark, data_dir, "households"), ONE_HOT_COLUMNS
        )
        known_categories.replace(
            counts_df.select(category_key.alias("category"), "n_rows")
        )

    feed_df = read_feed(
        spark, data_dir, "household_updates", HOUSEHOLD_UPDATES_SCHEMA, pace
    )
    values_df = unpivot_attributes(
        feed_df, ONE_HOT_COLUMNS, ["update_id", HOUSEHOLD_ID, "received_at"]
    )
    keyed_df = values_df.filter("raw_value IS NOT NULL").withColumn(
        "category", category_key
    )
    joined_df = join_lookup(
        keyed_df,
        known_categories.read().withColumn("is_known", F.lit(True)),
        "category",
    )
    unknown_df = joined_df.filter("is_known IS NULL")
    stacked_df = unknown_df.selectExpr(
        *_CATEGORY_KEYS,
        f"stack(2, update_id, 1L, 0L, {HOUSEHOLD_ID}, 0L, 1L) AS (mark, n_updates, n_households)",
        "received_at AS first_received",
        "received_at AS last_received",
    ).filter("mark IS NOT NULL")
    new_categories = UpsertTable(
        folder / "new_categories", stacked_df.drop("mark").schema, _CATEGORY_KEYS
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments_df = batch_df.groupBy(_CATEGORY_KEYS).agg(
            F.sum("n_updates").alias("new_updates"),
            F.sum("n_households").alias("new_households"),
            F.min("first_received").alias("earliest"),
            F.max("last_received").alias("latest"),
        )
        totals_df = (
            new_categories.read()
            .join(increments_df, _CATEGORY_KEYS, "right")
            .selectExpr(
                *_CATEGORY_KEYS,
                "coalesce(n_updates, 0) + new_updates AS n_updates",
                "coalesce(n_households, 0) + new_households AS n_households",
                "least(first_received, earliest) AS first_received",
                "greatest(last_received, latest) AS last_received",
            )
        )
        new_categories.upsert(totals_df, batch_id)

    run_batches(
        deduplicate_stream(stacked_df, [*_CATEGORY_KEYS, "n_updates", "mark"]),
        folder,
        write_batch,
        pace,
    )
    return new_categories.read()
