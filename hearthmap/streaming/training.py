"""Streaming jobs that incrementally train a saved model on the feature feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmap.centroids import Centroids
from hearthmap.functions import schedules, sql
from hearthmap.operators.som import update_nodes
from hearthmap.operators.totals import (
    compute_feature_totals,
    compute_cluster_sums_uncached,
)
from hearthmap.operators.updates import valid_updates
from hearthmap.plans.inputs import LATTICES, LIVE_MODEL, RECTANGULAR_MAP, Folder
from hearthmap.session import job
from hearthmap.sources.models import build_centroid_table, load_model, load_saved_model
from hearthmap.sources.schemas import (
    FEATURE_UPDATES_SCHEMA,
    FEED_FEATURES,
    HOUSEHOLD_ID,
)
from hearthmap.sources.scratch import resolve_output_folder
from hearthmap.sources.sinks import SnapshotTable
from hearthmap.sources.tables import create_local_dataframe
from hearthmap.streaming.feed import (
    Pace,
    deduplicate_stream,
    load_pinned_model,
    read_feed,
    run_batches,
)
from hearthmap.streaming.means import RunningMeans


@job
def stream_running_centroids(
    spark: SparkSession,
    data_dir: Folder,
    output_dir: Folder | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the running mean of each live segment's updates, for use as its next centroid.

    Assignment always uses the pinned model's weights. Segments with no updates keep those weights.
    """
    folder = resolve_output_folder(spark, output_dir)
    model = load_pinned_model(
        folder, lambda: load_saved_model(spark, data_dir, LIVE_MODEL)
    )
    initial_df = create_local_dataframe(
        spark,
        [
            (cluster_id, feature, 0, weight)
            for cluster_id, feature, weight in model.cells()
        ],
        "cluster_id int, feature string, n_updates long, weight double",
    )
    centroids = RunningMeans(folder / "centroids", initial_df.schema, "n_updates")
    centroids.start_from(initial_df.coalesce(1))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = compute_feature_totals(
            _expand_feature_columns(batch_df), model
        ).filter("members > 0")
        centroid_columns = {
            "n_updates": F.col("members"),
            "weight": F.expr("value_sum / members"),
        }
        centroids.add(totals_df.withColumns(centroid_columns), batch_id)

    run_batches(
        _read_deduplicated_vectors(spark, data_dir, pace), folder, write_batch, pace
    )
    return centroids.read()


@job
def stream_som_training(
    spark: SparkSession,
    data_dir: Folder,
    output_dir: Folder | None = None,
    pace: Pace = Pace(),
    map_name: str = RECTANGULAR_MAP,
    lr: float = 0.5,
    sigma: float = 0.5,
    horizon: int = 100,
) -> DataFrame:
    """Continue training a saved self-organizing map, one step per micro-batch of new valid updates.

    The stream is unbounded, so the learning rate and neighbourhood radius decay by a factor of e
    every `horizon` steps. Returns each node's current weights, the number of updates for which it
    was the best matching unit (`hits`) and the number of completed training `steps`.
    """
    folder = resolve_output_folder(spark, output_dir)
    initial_nodes = load_pinned_model(
        folder, lambda: load_saved_model(spark, data_dir, map_name)
    )
    lattice = LATTICES[map_name]
    som_table = SnapshotTable(folder / "map")
    lattice.require_nodes(initial_nodes)

    def load_training_state() -> tuple[Centroids, list[int], int]:
        if not som_table.exists():
            return initial_nodes, [0] * len(initial_nodes), 0
        metadata = som_table.read_notes()
        return (
            load_model(som_table.read(), "model_name", map_name),
            metadata["hits"],
            metadata["steps"],
        )

    def train_on_batch(batch_df: DataFrame, batch_id: int) -> None:
        if som_table.label() == batch_id:
            return
        nodes, hits, steps = load_training_state()
        sums = compute_cluster_sums_uncached(_expand_feature_columns(batch_df), nodes)
        decay = schedules.get_schedule_factor("decay", steps, horizon)
        nodes = update_nodes(nodes, sums, lattice.influence(sigma * decay), lr * decay)
        metadata = {"hits": (sums.members + hits).tolist(), "steps": steps + 1}
        nodes_df = build_centroid_table(
            spark, [([map_name], nodes)], ["model_name string"]
        )
        som_table.replace(nodes_df, batch_id, metadata)

    run_batches(
        _read_deduplicated_vectors(spark, data_dir, pace), folder, train_on_batch, pace
    )
    nodes, hits, steps = load_training_state()
    schema = "cluster_id int, feature string, weight double, hits long, steps int"
    return create_local_dataframe(
        spark, [(*row, steps) for row in nodes.cells(hits)], schema
    )


def _read_deduplicated_vectors(
    spark: SparkSession, data_dir: Folder, pace: Pace
) -> DataFrame:
    feed_df = read_feed(
        spark, data_dir, "feature_updates", FEATURE_UPDATES_SCHEMA, pace
    )
    valid_df = valid_updates(feed_df, HOUSEHOLD_ID, FEED_FEATURES)
    return deduplicate_stream(
        valid_df.selectExpr(
            "update_id", f"{sql.feature_vector(FEED_FEATURES)} AS vector"
        )
    )


def _expand_feature_columns(vectors_df: DataFrame) -> DataFrame:
    return vectors_df.selectExpr(*sql.elements("vector", FEED_FEATURES))
