"""Data quality jobs that profile and audit attributes and features before modelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmap.operators import profiling
from hearthmap.operators.categories import build_indicator_catalog
from hearthmap.operators.checks import get_feature_columns, require_schema
from hearthmap.operators.updates import VALID, audit_updates, event_month
from hearthmap.plans.inputs import Folder, category_orders
from hearthmap.session import job
from hearthmap.sources.schemas import (
    FEATURE_UPDATES_SCHEMA,
    FEED_FEATURES,
    HOUSEHOLD_ID,
    ONE_HOT_COLUMNS,
    ORDERED_COLUMNS,
)
from hearthmap.sources.scratch import cached, resolve_output_folder
from hearthmap.sources.tables import read_table, replace_table


@job
def attribute_profile(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Count null, unknown and distinct values per discrete attribute to help choose encodings."""
    households = read_table(spark, data_dir, "households").drop(
        HOUSEHOLD_ID, "annual_spend"
    )
    return profiling.profile_attributes(
        households, households.columns, unknown="UNKNOWN"
    )


@job
def attribute_distinct_estimate(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Estimate each attribute's cardinality to size dictionaries and one-hot encodings."""
    return profiling.estimate_distinct(read_table(spark, data_dir, "households"))


@job
def unlisted_category_audit(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Find the values that ordinal encoding would silently treat as the lowest category."""
    households = read_table(spark, data_dir, "households")
    return profiling.find_unlisted_categories(
        households, category_orders(spark, data_dir, households)
    )


@job
def onehot_column_catalog(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """List the columns that one-hot encoding would create, with row counts and name collisions."""
    return build_indicator_catalog(
        read_table(spark, data_dir, "households"), ONE_HOT_COLUMNS
    )


@job
def attribute_drift(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Measure monthly category distribution drift between updates and the attribute table."""
    columns = list(dict.fromkeys([*ORDERED_COLUMNS, *ONE_HOT_COLUMNS]))
    updates = read_table(spark, data_dir, "household_updates").filter(
        "updated_at IS NOT NULL"
    )
    deduplicated = updates.select("update_id", event_month(), *columns).distinct()
    households = read_table(spark, data_dir, "households")
    return profiling.compute_category_drift(
        households, deduplicated, columns, "event_month"
    )


@job
def feature_correlations(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Compute pairwise correlations to find redundant features that would bias distances."""
    panel = read_table(spark, data_dir, "panel_features")
    return profiling.compute_correlations(
        panel, get_feature_columns(panel, HOUSEHOLD_ID)
    )


@job
def feature_updates_validate(
    spark: SparkSession, data_dir: Folder, output_dir: Folder | None = None
) -> DataFrame:
    """Validate feature updates, writing valid rows to `clean` and the rest to `quarantine`."""
    updates = read_table(spark, data_dir, "feature_updates")
    require_schema(updates, FEATURE_UPDATES_SCHEMA)
    features = [column for column in updates.columns if column in FEED_FEATURES]
    folder = resolve_output_folder(spark, output_dir)
    is_valid = F.col("verdict") == VALID
    with cached(audit_updates(updates, HOUSEHOLD_ID, features)) as audited:
        clean = replace_table(audited.filter(is_valid), folder / "clean")
        quarantine = replace_table(audited.filter(~is_valid), folder / "quarantine")
    return clean.union(quarantine).select(
        "update_id",
        HOUSEHOLD_ID,
        "copies",
        "bad_features",
        "first_bad_feature",
        "verdict",
    )
