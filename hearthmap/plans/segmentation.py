"""Jobs that go all the way from a raw entity table to segments."""

import logging
from collections.abc import Mapping
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmap.errors import InputError
from hearthmap.functions import nearest, sql
from hearthmap.operators.assignment import assign, mark_seeds
from hearthmap.operators.checks import (
    content_checksum_sql,
    require_numeric,
    require_unique_ids,
    match_column_case,
)
from hearthmap.operators.encoding import FeatureEncoder, FeatureSpec
from hearthmap.operators.experiments import fit_and_record_run, trainer_for
from hearthmap.operators.grouped_kmeans import GroupedKMeans
from hearthmap.operators.kmeans import KMeans
from hearthmap.operators.layout import encode_into_layout
from hearthmap.operators.passes import FitResult
from hearthmap.operators.scaling import mean_of
from hearthmap.operators.training import Trainer, TrainingSet
from hearthmap.plans.inputs import (
    LIVE_MODEL,
    Folder,
    category_orders,
    build_household_spec,
    build_layout_spec,
)
from hearthmap.session import job
from hearthmap.sources.files import Location
from hearthmap.sources.models import load_saved_model
from hearthmap.sources.runs import Run, RunStore, stable_id
from hearthmap.sources.schemas import HOUSEHOLD_ID, ORDERED_COLUMNS
from hearthmap.sources.scratch import resolve_output_folder
from hearthmap.sources.sinks import ParquetTable, SnapshotTable
from hearthmap.sources.tables import (
    Source,
    create_local_dataframe,
    read_source,
    read_table,
    replace_table,
)

_log = logging.getLogger(__name__)

CUSTOMER_SPEC = FeatureSpec(
    "c_custkey",
    scale=["c_acctbal"],
    encode=["c_nationkey"],
    one_hot=["c_mktsegment"],
    null_indicator=False,
)


class Segmentation(NamedTuple):
    """The stored results of `segment_and_store`."""

    features: DataFrame
    run: Run
    segments: DataFrame


def segment_table(table: DataFrame, spec: FeatureSpec, trainer: Trainer) -> FitResult:
    """Encode any entity table by the column roles in `spec` and train on it, storing nothing."""
    return trainer.fit(spec.fit(table).transform(table), spec.id_column)


def segment_and_store(
    table: DataFrame,
    spec: FeatureSpec,
    trainer: Trainer,
    output_dir: Folder | None = None,
    experiment: str = "segmentation",
) -> Segmentation:
    """Store the encoder and feature table, a recorded run trained on that table, and the segments.

    Each stage is labelled by what it was made from. A job that is started again skips the stages
    that are already stored for the same input and settings, and redoes the others.
    """
    id_column = spec.id_column
    table = match_column_case(table, [id_column, *spec.fill_mean, *spec.attributes])
    require_numeric(table, spec.fill_mean)
    folder = resolve_output_folder(table.sparkSession, output_dir)
    features = ParquetTable(folder / "features")
    segments = ParquetTable(folder / "segments")

    summary = content_checksum_sql([id_column, *spec.attributes]), *map(
        mean_of, spec.fill_mean
    )
    ((checksum, *means),) = table.selectExpr(*summary).collect()
    features_id = stable_id(asdict(spec), checksum)
    if {features.label(), SnapshotTable(folder / "encoder").label()} != {features_id}:
        _log.info("building the feature table in %s", features.folder.path)
        require_unique_ids(table, id_column)
        encoder = spec.fit(table, means=dict(zip(spec.fill_mean, means)))
        encoder.save(folder / "encoder", features_id)
        features.replace(encoder.transform(table), features_id)
    stored = features.read()

    run_id = stable_id(features_id, experiment, trainer.identity())
    with TrainingSet(stored, id_column) as data:
        run = fit_and_record_run(data, trainer, RunStore(folder), experiment, run_id)

    if segments.label() != run_id:
        _log.info("writing the segments to %s", segments.folder.path)
        matched = stored.select(
            sql.name(id_column),
            nearest.nearest(run.centroids).alias("_match"),
            nearest.norm(run.centroids.features).alias("feature_norm"),
        )
        tagged = matched.selectExpr(
            sql.name(id_column),
            "_match.*",
            "feature_norm",
            f"{sql.text(run_id)} AS run_id",
        )
        segments.replace(tagged, run_id, {"features_id": features_id})
    return Segmentation(stored, run, segments.read())


def assign_new_rows(rows: DataFrame, stored_dir: Folder) -> DataFrame:
    """Assign raw rows with the encoder and the run behind the segments of `segment_and_store`."""
    encoder, run = load_segmentation(Location(rows.sparkSession, stored_dir))
    return assign(
        encoder.transform(rows, unseen=0.0), run.centroids, [encoder.spec.id_column]
    )


def load_segmentation(folder: Location) -> tuple[FeatureEncoder, Run]:
    """The encoder and the run behind the segments that `segment_and_store` left in `folder`."""
    if not _is_finished(folder):
        raise InputError(f"{folder.path} holds no finished segmentation; run it again")
    run_id = ParquetTable(folder / "segments").label()
    return (
        FeatureEncoder.load(folder / "encoder"),
        RunStore(folder).load([run_id])[run_id],
    )


def _is_finished(folder: Location) -> bool:
    made_from = ParquetTable(folder / "segments").read_notes()
    return made_from == {"features_id": SnapshotTable(folder / "encoder").label()}


@job
def segmentation_end_to_end(
    spark: SparkSession,
    data_dir: Folder,
    output_dir: Folder | None = None,
    model_name: str = "kmeans",
    params: Mapping | None = None,
) -> DataFrame:
    """Go from raw household attributes to a stored feature table, model and segment table.

    The default model is k-means with eight segments and at most 30 updates.
    """
    trainer = trainer_for(model_name, params or {"k": 8, "maxIter": 30})
    households = read_table(spark, data_dir, "households")
    spec = build_household_spec(spark, data_dir, households)
    _, run, segments = segment_and_store(households, spec, trainer, output_dir)
    marked = mark_seeds(segments, HOUSEHOLD_ID, run.details["seed_ids"], run.centroids)
    return marked.withColumn("converged", F.lit(run.details["converged"])).select(
        HOUSEHOLD_ID, "cluster_id", "distance", "seed_of", "feature_norm", "converged"
    )


@job
def segment_new_rows(
    spark: SparkSession,
    data_dir: Folder,
    output_dir: Folder | None = None,
    source: Source | None = None,
) -> DataFrame:
    """Give each record update its segment under the stored encoder and model, refitting neither.

    They are read from `output_dir`; if it holds none, `segmentation_end_to_end` runs first. The
    updates are those of `source`, by default `household_updates`. A ranked value or a category
    that the encoder has not seen adds nothing to the vector, and is counted in `unseen_count`.
    """
    folder = resolve_output_folder(spark, output_dir)
    keys = ["update_id", HOUSEHOLD_ID]
    if not _is_finished(folder):
        segmentation_end_to_end(spark, data_dir, folder)
    encoder, run = load_segmentation(folder)
    if source is None:
        source = read_table(spark, data_dir, "household_updates")
    encoded = encoder.transform(
        read_source(spark, source), keys, unseen=0.0, count_unseen=True
    )
    match = nearest.nearest(run.centroids)
    norm = nearest.norm(run.centroids.features)
    # Repeats are dropped after matching, when a row has six columns instead of all its features.
    return (
        encoded.select(
            *keys, match.alias("match"), norm.alias("feature_norm"), "unseen_count"
        )
        .select(*keys, "match.*", "feature_norm", "unseen_count")
        .dropDuplicates(["update_id"])
        .withColumn(
            "seed_ids", F.expr(sql.array_literal(run.details["seed_ids"], "long"))
        )
    )


@job
def raw_households_assign(
    spark: SparkSession, data_dir: Folder, output_dir: Folder | None = None
) -> DataFrame:
    """Encode raw households into the live model's layout and replace the segment table."""
    households = read_table(spark, data_dir, "households")
    model = load_saved_model(spark, data_dir, LIVE_MODEL)
    encoder = build_layout_spec(spark, data_dir, households, model).fit(households)
    features = encode_into_layout(households, encoder, model.features, [HOUSEHOLD_ID])
    segments = assign(features, model, [HOUSEHOLD_ID])
    return replace_table(
        segments, resolve_output_folder(spark, output_dir) / "segments"
    )


@job
def kmeans_per_market(
    spark: SparkSession, data_dir: Folder, k: int = 3, seed: int = 0
) -> DataFrame:
    """Segment every market on its own, by the households' bands and flags."""
    households = read_table(spark, data_dir, "households")
    orders = category_orders(spark, data_dir, households)
    encoder = FeatureSpec(HOUSEHOLD_ID, encode=ORDERED_COLUMNS, orders=orders).fit(
        households
    )
    encoded = encoder.transform(households, [HOUSEHOLD_ID, "market_id"])
    trainer = GroupedKMeans(k, seed=seed)
    return trainer.fit_assign(encoded, HOUSEHOLD_ID, "market_id", encoder.features)


@job
def customer_segments(
    spark: SparkSession, data_dir: Folder, k: int = 4, max_iter: int = 3, seed: int = 0
) -> DataFrame:
    """Segment customers by balance, nation and market segment, and size each segment."""
    customers = read_table(spark, data_dir, "customer")
    fit = segment_table(customers, CUSTOMER_SPEC, KMeans(k, max_iter, seed=seed))
    model, sums = fit.centroids, fit.sums
    rows = [
        (*row, len(model.features), sums.n_rows)
        for row in zip(model.ids, fit.seed_ids, model.weights, sums.members)
    ]
    schema = (
        "cluster_id int, seed_id long, weights array<double>, members long, n_features int, "
        "n_rows long"
    )
    return create_local_dataframe(spark, rows, schema)


@job
def embedding_segments(
    spark: SparkSession,
    data_dir: Folder,
    k: int = 10,
    dimensions: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Cluster dense vectors as they are; one of the wrong length or with gaps gets no segment."""
    features = [f"x{index}" for index in range(dimensions)]
    is_usable = f"array_size(embedding) = {dimensions} AND forall(embedding, x -> abs(x) < double('inf'))"
    vectors = (
        read_table(spark, data_dir, "embeddings")
        .selectExpr("vec_id", f"IF({is_usable}, embedding, NULL) AS vector")
        .selectExpr(
            "vec_id", "vector IS NOT NULL AS usable", *sql.elements("vector", features)
        )
    )
    fit = KMeans(k, seed=seed).fit(vectors.filter("usable"), "vec_id", features)
    assigned = assign(vectors, fit.centroids, ["vec_id", "usable"])
    return mark_seeds(assigned, "vec_id", fit.seed_ids, fit.centroids)
