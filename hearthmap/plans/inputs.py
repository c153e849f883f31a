"""The household tables and stored models that the jobs share."""

from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmap.centroids import Centroids
from hearthmap.functions.lattice import Lattice
from hearthmap.operators.checks import get_feature_columns
from hearthmap.operators.encoding import FeatureSpec
from hearthmap.operators.layout import build_spec_for_layout
from hearthmap.operators.updates import latest, valid_updates
from hearthmap.sources.models import load_saved_model
from hearthmap.sources.schemas import (
    HOUSEHOLD_ID,
    INTEREST_MARKER,
    MEAN_FILLED_COLUMNS,
    ONE_HOT_COLUMNS,
    ORDERED_COLUMNS,
)
from hearthmap.sources.tables import read_table

Folder = str | PathLike

# The models in `saved_models`: the k-means model in service, a rough start, and two maps.
LIVE_MODEL = "kmeans_live"
START_MODEL = "kmeans_start"
RECTANGULAR_MAP = "som_rect"
HEXAGONAL_MAP = "som_hex"
LATTICES = {RECTANGULAR_MAP: Lattice(5, 3), HEXAGONAL_MAP: Lattice(4, 5, "hexagonal")}


def category_orders(
    spark: SparkSession, data_dir: Folder, table: DataFrame
) -> dict[str, list]:
    """The configured order, lowest first, of each of the table's columns that has one."""
    configured = read_table(spark, data_dir, "category_orders")
    relevant = configured.filter(F.col("attribute_name").isin(table.columns))
    orders = dict(relevant.select("attribute_name", "categories").collect())
    return {column: orders[column] for column in table.columns if column in orders}


def build_household_spec(
    spark: SparkSession, data_dir: Folder, households: DataFrame
) -> FeatureSpec:
    """The roles of the household attributes; interest columns are picked by their name."""
    interests = get_feature_columns(households, HOUSEHOLD_ID, INTEREST_MARKER)
    return FeatureSpec(
        HOUSEHOLD_ID,
        fill_mean=MEAN_FILLED_COLUMNS,
        encode=(*MEAN_FILLED_COLUMNS, *ORDERED_COLUMNS, *interests),
        one_hot=ONE_HOT_COLUMNS,
        orders=category_orders(spark, data_dir, households),
    )


def build_layout_spec(
    spark: SparkSession, data_dir: Folder, households: DataFrame, model: Centroids
) -> FeatureSpec:
    """The roles that household attributes need in order to give a stored model's features."""
    orders = category_orders(spark, data_dir, households)
    columns = households.columns
    return build_spec_for_layout(
        model.features, columns, HOUSEHOLD_ID, MEAN_FILLED_COLUMNS, orders
    )


def load_panel_and_model(
    spark: SparkSession, data_dir: Folder, name: str
) -> tuple[DataFrame, Centroids]:
    """The feature table and a saved model, whose weights are paired with its columns by name."""
    panel = read_table(spark, data_dir, "panel_features")
    features = get_feature_columns(panel, HOUSEHOLD_ID)
    return panel, load_saved_model(spark, data_dir, name).aligned_with(features)


def load_latest_vectors(
    spark: SparkSession, data_dir: Folder, model: Centroids
) -> DataFrame:
    """Each household's latest valid row of the feature feed."""
    updates = read_table(spark, data_dir, "feature_updates")
    return latest(valid_updates(updates, HOUSEHOLD_ID, model.features), [HOUSEHOLD_ID])
