"""Jobs that rank the centroids of saved models by distance."""

from pyspark.sql import DataFrame, SparkSession

from hearthmap.operators.assignment import (
    assign_two,
    rank_centroids,
    rank_within_models,
)
from hearthmap.plans.inputs import (
    LIVE_MODEL,
    RECTANGULAR_MAP,
    START_MODEL,
    Folder,
    load_panel_and_model,
)
from hearthmap.session import job
from hearthmap.sources.models import get_weight_columns
from hearthmap.sources.schemas import HOUSEHOLD_ID
from hearthmap.sources.tables import read_table


@job
def distance_ranked_euclidean(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Rank the live model's segments for each household by Euclidean distance."""
    return _ranked(spark, data_dir, LIVE_MODEL, "euclidean")


@job
def distance_ranked_squared(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Rank the initial centroids for each household by squared distance (the k-means objective)."""
    return _ranked(spark, data_dir, START_MODEL, "squared_euclidean")


@job
def distance_ranked_cosine(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Rank the SOM nodes for each household by cosine distance."""
    return _ranked(spark, data_dir, RECTANGULAR_MAP, "cosine")


@job
def distance_ranked_manhattan(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Rank the SOM nodes for each household by Manhattan distance."""
    return _ranked(spark, data_dir, RECTANGULAR_MAP, "manhattan")


@job
def distance_ranked_chebyshev(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Rank the SOM nodes for each household by Chebyshev distance."""
    return _ranked(spark, data_dir, RECTANGULAR_MAP, "chebyshev")


@job
def nearest_two_segments(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Return each household's two nearest segments and its silhouette score."""
    return assign_two(
        *load_panel_and_model(spark, data_dir, LIVE_MODEL), [HOUSEHOLD_ID]
    )


@job
def distance_between_centroids(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Rank each saved centroid's neighbours within its run, to detect duplicate segments."""
    centroids_df = read_table(spark, data_dir, "run_centroids")
    return rank_within_models(centroids_df, "run_id", get_weight_columns(centroids_df))


def _ranked(
    spark: SparkSession, data_dir: Folder, model_name: str, metric: str
) -> DataFrame:
    panel_df, model = load_panel_and_model(spark, data_dir, model_name)
    return rank_centroids(panel_df, model.under(metric), [HOUSEHOLD_ID])
