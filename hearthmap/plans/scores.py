"""Jobs that score stored models on the feature table."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmap.centroids import Centroids
from hearthmap.functions.distance import MAP_METRICS
from hearthmap.operators import evaluation
from hearthmap.operators.assignment import assign_per_model
from hearthmap.operators.pairwise import pairwise_silhouette
from hearthmap.operators.sampling import sample_for_estimate
from hearthmap.plans.inputs import LIVE_MODEL, Folder, load_panel_and_model
from hearthmap.session import job
from hearthmap.sources.models import load_model_batches
from hearthmap.sources.schemas import HOUSEHOLD_ID
from hearthmap.sources.tables import read_table


@job
def silhouette_score(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Score all saved models in one scan: k-means by Euclidean distance, SOMs by every metric."""

    def build_metric_variants(
        models: dict[str, Centroids],
    ) -> list[tuple[str, Centroids]]:
        return [
            (name, model.under(metric))
            for name, model in models.items()
            for metric in (["euclidean"] if name.startswith("kmeans") else MAP_METRICS)
        ]

    batches = load_model_batches(
        read_table(spark, data_dir, "saved_models"), "model_name"
    )
    panel_df = read_table(spark, data_dir, "panel_features")
    scores_df = evaluation.score_models(panel_df, map(build_metric_variants, batches))
    return scores_df.select("model_name", "metric", "score", "n_rows")


@job
def silhouette_by_cluster(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Compute each live segment's silhouette score against its nearest neighbouring cluster."""
    return evaluation.silhouette_by_cluster(
        *load_panel_and_model(spark, data_dir, LIVE_MODEL)
    )


@job
def pairwise_silhouette_estimate(
    spark: SparkSession, data_dir: Folder, landmarks: int = 256, tolerance: float = 0.02
) -> DataFrame:
    """Estimate each live segment's pairwise silhouette to validate the centroid-based score."""
    panel_df, model = load_panel_and_model(spark, data_dir, LIVE_MODEL)
    return pairwise_silhouette(panel_df, model, HOUSEHOLD_ID, landmarks, tolerance)


@job
def stored_runs_rescore(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Rescore all stored runs on current features, using Euclidean distance for comparability."""
    panel_df = read_table(spark, data_dir, "panel_features")
    scores_df = evaluation.score_models(
        panel_df, _load_run_model_batches(spark, data_dir)
    )
    runs_df = read_table(spark, data_dir, "run_meta")
    recorded_scores_df = runs_df.selectExpr(
        "run_id", "score AS recorded_score"
    ).distinct()
    return scores_df.selectExpr(
        "model_name AS run_id",
        "n_centroids",
        "used_centroids",
        "score",
        "mean_distance",
    ).join(recorded_scores_df, "run_id", "left")


@job
def silhouette_estimate(
    spark: SparkSession, data_dir: Folder, tolerance: float | None = None
) -> DataFrame:
    """Estimate every stored run's silhouette in one shared scan, to shortlist models cheaply.

    Uses a deterministic sample if `tolerance` is set, and all households otherwise.
    """
    panel_df = read_table(spark, data_dir, "panel_features")
    n_rows = panel_df.count()
    if tolerance is not None:
        panel_df = sample_for_estimate(panel_df, HOUSEHOLD_ID, n_rows, tolerance)
    return evaluation.score_models(
        panel_df, _load_run_model_batches(spark, data_dir)
    ).selectExpr("model_name AS run_id", "n_centroids", "score", f"{n_rows}L AS n_rows")


@job
def segmentation_agreement(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Score each saved model's agreement with the published segments, ignoring label numbering."""
    saved_models_df = read_table(spark, data_dir, "saved_models")
    panel_df = read_table(spark, data_dir, "panel_features")
    published_df = read_table(spark, data_dir, "published_segments")
    label_dfs = [
        assign_per_model(panel_df, models, [HOUSEHOLD_ID])
        .join(published_df, HOUSEHOLD_ID)
        .select(F.explode("cluster_ids").alias("model_name", "assigned"), "cluster_id")
        for models in load_model_batches(saved_models_df, "model_name")
    ]
    labels_df = reduce(DataFrame.union, label_dfs)
    scores_df = evaluation.compute_label_agreement(
        labels_df, "model_name", "assigned", "cluster_id"
    )
    model_names_df = saved_models_df.select("model_name").distinct()
    return model_names_df.join(scores_df, "model_name", "left").fillna(0, "n_rows")


def _load_run_model_batches(
    spark: SparkSession, data_dir: Folder
) -> Iterator[list[tuple[str, Centroids]]]:
    for models in load_model_batches(
        read_table(spark, data_dir, "run_centroids"), "run_id"
    ):
        yield list(models.items())
