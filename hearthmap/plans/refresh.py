"""Jobs that refresh the attribute, feature and segment tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmap.functions import sql
from hearthmap.operators.assignment import assign, assign_per_model, mark_seeds
from hearthmap.operators.encoding import ENCODE_SUFFIX
from hearthmap.operators.experiments import fit_and_record_run
from hearthmap.operators.kmeans import KMeans
from hearthmap.operators.passes import PassRequest, compute_cluster_sums
from hearthmap.operators.renumbering import align_cluster_ids
from hearthmap.operators.training import TrainingSet
from hearthmap.operators.updates import VALID, latest, upsert, valid_updates, verdict
from hearthmap.plans.inputs import (
    LIVE_MODEL,
    Folder,
    build_household_spec,
    load_latest_vectors,
    load_panel_and_model,
)
from hearthmap.session import WIDE_TABLE_SETTINGS, job, tuned
from hearthmap.sources.files import Location
from hearthmap.sources.models import build_centroid_table
from hearthmap.sources.runs import RunStore
from hearthmap.sources.schemas import HOUSEHOLD_ID
from hearthmap.sources.scratch import resolve_output_folder, stage
from hearthmap.sources.tables import read_table, replace_table

# Feature values within this absolute tolerance are treated as unchanged.
_CHANGE_TOLERANCE = 1e-9


@job
def household_upsert(
    spark: SparkSession, data_dir: Folder, output_dir: Folder | None = None
) -> DataFrame:
    """Upsert each household's latest update into the attribute table and write the result.

    Updates missing an ID or event time are written to a quarantine table.
    """
    folder = resolve_output_folder(spark, output_dir)
    updates = read_table(spark, data_dir, "household_updates")
    rejected = updates.withColumn("verdict", verdict(HOUSEHOLD_ID)).filter(
        F.col("verdict") != VALID
    )
    replace_table(rejected.distinct(), folder / "quarantine")
    merged = _upsert_households(
        read_table(spark, data_dir, "households"), updates, folder
    )
    report_columns = [
        "market_id",
        "age",
        "estimated_household_income",
        "occupation",
        "marital_status",
    ]
    return merged.select(
        HOUSEHOLD_ID, "outcome", "update_id", "updated_at", *report_columns
    )


@job
def feature_table_refresh(
    spark: SparkSession, data_dir: Folder, output_dir: Folder | None = None
) -> DataFrame:
    """Rebuild the feature table from updated attributes and count changed features per household.

    All rows are re-encoded because one new value can shift a column's ranks or range, which also
    affects households without an update.
    """
    # Evaluation is lazy, so materialize the result while the config overrides are still active.
    with tuned(spark, WIDE_TABLE_SETTINGS):
        return stage(
            _feature_changes(spark, data_dir, resolve_output_folder(spark, output_dir))
        )


def _feature_changes(
    spark: SparkSession, data_dir: Folder, folder: Location
) -> DataFrame:
    households = read_table(spark, data_dir, "households")
    merged = _upsert_households(
        households, read_table(spark, data_dir, "household_updates"), folder
    )
    spec = build_household_spec(spark, data_dir, households)
    refreshed = spec.fit(merged).transform(merged)
    features = replace_table(refreshed, folder / "features")

    encoded_columns = [column + ENCODE_SUFFIX for column in spec.encode]
    previous = replace(spec, one_hot=()).fit(households).transform(households)
    previous_vectors = previous.selectExpr(
        HOUSEHOLD_ID, f"{sql.feature_vector(encoded_columns)} AS before"
    )
    change_count_expr = " + ".join(
        f"int(abs({feature} - before[{index}]) > {_CHANGE_TOLERANCE})"
        for index, feature in enumerate(sql.names(encoded_columns))
    )
    return features.join(previous_vectors, HOUSEHOLD_ID, "left").selectExpr(
        HOUSEHOLD_ID,
        "before IS NULL AS is_new",
        f"{change_count_expr} AS changed_features",
        "age_encode",
        "estimated_household_income_encode",
        "reading_interest_encode",
    )


@job
def published_segments_refresh(
    spark: SparkSession, data_dir: Folder, output_dir: Folder | None = None
) -> DataFrame:
    """Upsert the live model's assignments into the published segments and flag reassignments."""
    panel, model = load_panel_and_model(spark, data_dir, LIVE_MODEL)
    assigned = assign(panel, model, [HOUSEHOLD_ID]).selectExpr(
        HOUSEHOLD_ID, "cluster_id AS fresh"
    )
    published = read_table(spark, data_dir, "published_segments")
    outcome_expr = (
        "CASE WHEN cluster_id IS NULL THEN 'inserted' WHEN fresh IS NULL THEN 'kept' "
        "WHEN fresh = cluster_id THEN 'confirmed' ELSE 'moved' END"
    )
    merged = published.join(assigned, HOUSEHOLD_ID, "full").selectExpr(
        HOUSEHOLD_ID,
        "cluster_id AS previous_cluster_id",
        "coalesce(fresh, cluster_id) AS cluster_id",
        f"{outcome_expr} AS outcome",
    )
    return replace_table(merged, resolve_output_folder(spark, output_dir) / "segments")


@job
def segments_retrain_and_promote(
    spark: SparkSession,
    data_dir: Folder,
    output_dir: Folder | None = None,
    experiment: str = "challengers",
    max_iter: int = 30,
    seed: int = 0,
) -> DataFrame:
    """Train a challenger on the latest features and promote it if it outscores the live model.

    The challenger run is always recorded. Its cluster IDs are mapped to the live model's to
    minimize household reassignments. The champion model is written to `model_in_service` and its
    assignments to `segments`.
    """
    folder = resolve_output_folder(spark, output_dir)
    panel, live_model = load_panel_and_model(spark, data_dir, LIVE_MODEL)
    latest_features = stage(
        load_latest_vectors(spark, data_dir, live_model).select(
            sql.names(panel.columns)
        )
    )
    updated_panel = stage(
        panel.join(latest_features, HOUSEHOLD_ID, "left_anti").unionByName(
            latest_features
        )
    )
    with TrainingSet(updated_panel, HOUSEHOLD_ID) as data:
        data.require_recordable()
        run = fit_and_record_run(
            data,
            KMeans(len(live_model), max_iter, seed=seed),
            RunStore(folder),
            experiment,
        )
        # Score both models in the same pass so that identical models get exactly equal scores.
        model_sums = compute_cluster_sums(
            data.blocks, [PassRequest(live_model), PassRequest(run.centroids)]
        )
    live_score, challenger_score = (sums.score for sums in model_sums)
    promoted = len(live_model) > 1 and challenger_score > live_score

    assigned = assign_per_model(
        updated_panel, {"old": live_model, "new": run.centroids}, [HOUSEHOLD_ID]
    )
    labels = stage(assigned.select(HOUSEHOLD_ID, "cluster_ids.old", "cluster_ids.new"))
    aligned_ids = align_cluster_ids(labels, "new", "old", live_model.ids)
    aligned_id_expr = f"element_at({sql.array_literal(aligned_ids, 'int')}, new)"
    report = mark_seeds(
        labels, HOUSEHOLD_ID, run.details["seed_ids"], run.centroids
    ).selectExpr(
        HOUSEHOLD_ID,
        f"{aligned_id_expr if promoted else 'old'} AS cluster_id",
        "old AS live_cluster_id",
        f"{aligned_id_expr} AS challenger_cluster_id",
        "seed_of",
        f"{sql.double_literal(live_score)} AS live_score",
        f"{sql.double_literal(challenger_score)} AS challenger_score",
        f"{promoted} AS promoted",
    )
    champion = replace(run.centroids, ids=aligned_ids) if promoted else live_model
    centroid_table = build_centroid_table(
        spark, [([LIVE_MODEL], champion)], ["model_name string"]
    )
    replace_table(centroid_table, folder / "model_in_service")
    replace_table(report.select(HOUSEHOLD_ID, "cluster_id"), folder / "segments")
    return report


def _upsert_households(
    households: DataFrame, updates: DataFrame, folder: Location
) -> DataFrame:
    latest_updates = stage(latest(valid_updates(updates, HOUSEHOLD_ID), [HOUSEHOLD_ID]))
    return replace_table(
        upsert(households, latest_updates, HOUSEHOLD_ID), folder / "households"
    )
