"""Jobs that profile segment membership, distinguishing features and migration."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hearthmap.functions import sql
from hearthmap.operators import segments
from hearthmap.operators.assignment import assign
from hearthmap.operators.checks import get_feature_columns
from hearthmap.operators.layout import group_features_by_attribute
from hearthmap.operators.totals import compute_ablation_totals
from hearthmap.operators.updates import EVENT_ORDER, latest, valid_updates
from hearthmap.plans.inputs import LIVE_MODEL, Folder, load_panel_and_model
from hearthmap.session import job
from hearthmap.sources.schemas import HOUSEHOLD_ID, ONE_HOT_COLUMNS
from hearthmap.sources.tables import create_local_dataframe, read_table


@job
def segment_feature_profiles(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Compute feature means, standard deviations and lift over the population per live segment."""
    return segments.compute_feature_profiles(
        *load_panel_and_model(spark, data_dir, LIVE_MODEL)
    )


@job
def segment_attribute_reliance(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Run a leave-one-attribute-out ablation and count the households that would change segment.

    `score` and `score_without` are the members' mean silhouette with and without the attribute.
    The live model is not retrained, and all attributes are evaluated in a single scan.
    """
    panel_df, model = load_panel_and_model(spark, data_dir, LIVE_MODEL)
    totals_df = compute_ablation_totals(
        panel_df, model, group_features_by_attribute(model.features)
    )
    return totals_df.filter("members > 0").selectExpr(
        "cluster_id",
        "attribute_name",
        "members",
        "bigint(moved) AS moved",
        "silhouette_sum / members AS score",
        "reduced_silhouette_sum / members AS score_without",
    )


@job
def segment_exemplars(
    spark: SparkSession, data_dir: Folder, count: int = 25
) -> DataFrame:
    """Return the `count` households closest to the centroid in each live segment."""
    exemplars_df = segments.find_exemplars(
        _assign_live_segments(spark, data_dir), HOUSEHOLD_ID, count
    )
    return exemplars_df.select("cluster_id", "r", HOUSEHOLD_ID, "distance")


@job
def segment_outliers(
    spark: SparkSession, data_dir: Folder, percent: int = 1
) -> DataFrame:
    """Return the given percentage of households farthest from the centroid in each live segment."""
    outliers_df = segments.find_outliers(
        _assign_live_segments(spark, data_dir), HOUSEHOLD_ID, percent
    )
    return outliers_df.select(HOUSEHOLD_ID, "cluster_id", "distance", "r", "members")


@job
def segment_distance_quantiles(
    spark: SparkSession,
    data_dir: Folder,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate centroid distance percentiles per live segment, for use as outlier thresholds."""
    return segments.compute_distance_quantiles(
        _assign_live_segments(spark, data_dir), percentiles
    )


@job
def segment_migration_matrix(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Count transitions between live segments after each household's latest feature update."""
    panel_df, model = load_panel_and_model(spark, data_dir, LIVE_MODEL)
    updates_df = read_table(spark, data_dir, "feature_updates")
    valid_df = valid_updates(updates_df, HOUSEHOLD_ID, model.features)
    latest_df = latest(
        assign(valid_df, model, [HOUSEHOLD_ID, *EVENT_ORDER]), [HOUSEHOLD_ID]
    )
    return segments.count_transitions(
        assign(panel_df, model, [HOUSEHOLD_ID]), latest_df, HOUSEHOLD_ID
    )


@job
def segment_category_lift(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Compute the lift of occupation, housing and family type categories per published segment."""
    return segments.compute_category_lift(
        _load_labelled_households(spark, data_dir, "inner"), ONE_HOT_COLUMNS
    )


@job
def segment_market_mix(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Aggregate size and spend by market and published segment, including unlabelled rows."""
    households_df = _load_labelled_households(spark, data_dir, "left")
    group_keys = ["market_id", "cluster_id"]
    return segments.compute_mean_and_median(
        households_df, group_keys, "annual_spend", HOUSEHOLD_ID
    ).selectExpr(
        *group_keys,
        "members",
        "members / sum(members) OVER (PARTITION BY market_id) AS market_share",
        "mean AS mean_spend",
        "median AS median_spend",
    )


@job
def segments_extend_to_unlabelled(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Compute centroids from the published labels and assign unlabelled households to them."""
    panel_df = read_table(spark, data_dir, "panel_features")
    published_df = read_table(spark, data_dir, "published_segments")
    features = get_feature_columns(panel_df, HOUSEHOLD_ID)
    model_and_sizes = segments.compute_centroids_from_labels(
        panel_df.join(published_df, HOUSEHOLD_ID), features
    )
    if model_and_sizes is None:
        schema = (
            f"{HOUSEHOLD_ID} long, cluster_id int, distance double, trained_on long"
        )
        return create_local_dataframe(spark, [], schema)
    model, sizes = model_and_sizes
    size_map_expr = f"map_from_arrays({sql.array_literal(model.ids, 'int')}, {sql.array_literal(sizes, 'long')})"
    assigned_df = assign(
        panel_df.join(published_df, HOUSEHOLD_ID, "left_anti"), model, [HOUSEHOLD_ID]
    )
    return assigned_df.selectExpr("*", f"{size_map_expr}[cluster_id] AS trained_on")


def _assign_live_segments(spark: SparkSession, data_dir: Folder) -> DataFrame:
    return assign(*load_panel_and_model(spark, data_dir, LIVE_MODEL), [HOUSEHOLD_ID])


def _load_labelled_households(
    spark: SparkSession, data_dir: Folder, how: str
) -> DataFrame:
    published_df = read_table(spark, data_dir, "published_segments")
    return read_table(spark, data_dir, "households").join(
        published_df, HOUSEHOLD_ID, how
    )
