"""Jobs for tracked training runs, hyperparameter search and applying stored models."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from hearthmap.functions import sql
from hearthmap.functions.lattice import TOPOLOGIES
from hearthmap.operators.assignment import assign
from hearthmap.operators.checks import get_feature_columns, match_column_case
from hearthmap.operators.experiments import (
    resume_stopped_runs,
    train_run,
    train_runs,
    trainer_for,
)
from hearthmap.operators.kmeans import KMeans
from hearthmap.operators.leaderboard import get_best_model, build_leaderboard
from hearthmap.operators.search import MapSearch, sort_by_score
from hearthmap.operators.som import SelfOrganizingMap
from hearthmap.operators.training import TrainingSet
from hearthmap.plans.inputs import Folder, build_household_spec
from hearthmap.session import job
from hearthmap.sources.exports import read_exports, replace_export
from hearthmap.sources.models import get_weight_columns
from hearthmap.sources.runs import RUN_VERSION, RunStore, stable_id
from hearthmap.sources.schemas import HOUSEHOLD_ID
from hearthmap.sources.scratch import resolve_output_folder
from hearthmap.sources.sinks import AppendOnlyTable
from hearthmap.sources.tables import (
    Source,
    create_local_dataframe,
    read_source,
    read_table,
    replace_table,
    lowercase_column_names,
)

_TRIAL_SCHEMA = (
    "trial int, w int, h int, max_iter int, sigma double, lr double, topology string, "
    "metric string, lr_func string, sigma_func string, seed_ids array<string>, "
    "weights array<array<double>>, score double, score_rank int, n_rows long"
)


def run_training(
    spark: SparkSession,
    source: Source,
    model_name: str,
    params: Mapping,
    output_dir: Folder | None = None,
    id_column: str = HOUSEHOLD_ID,
    experiment: str | None = None,
    run_id: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Train, score and record a model on any feature table, returning one row per centroid.

    `params` uses the keys of a run record: `k` or `w` and `h`, `maxIter`, `sigma`, `lr`,
    `topology`, `activation_distance`, `lr_func`, `sigma_func`, `batchSize`, `seed`, `seeding`.
    If `database` is set, the run tables are stored in the catalog instead of in `output_dir`.
    """
    trainer = trainer_for(model_name, params)
    features_df = match_column_case(read_source(spark, source), [id_column])
    store = RunStore(resolve_output_folder(spark, output_dir), database)
    run = train_run(
        features_df, id_column, trainer, store, experiment or model_name, run_id
    )

    details, model = run.details, run.centroids
    seed_ids = [str(seed_id) for seed_id in details["seed_ids"]] or [None] * len(model)
    rows = [
        (*row, details["updates"], details["n_rows"], RUN_VERSION, run.score)
        for row in zip(model.ids, seed_ids, model.weights, details["members"])
    ]
    schema = (
        "cluster_id int, seed_id string, weights array<double>, members long, updates int, "
        "n_rows long, run_version int, score double"
    )
    seed_id = F.col("seed_id").cast(features_df.schema[id_column].dataType)
    return create_local_dataframe(spark, rows, schema).withColumn("seed_id", seed_id)


def run_parameter_search(
    spark: SparkSession,
    source: Source,
    search: MapSearch = MapSearch(),
    output_dir: Folder | None = None,
    id_column: str = HOUSEHOLD_ID,
    experiment: str = "som_search",
    database: str | None = None,
) -> DataFrame:
    """Run and record a SOM hyperparameter search, returning one ranked row per trial."""
    store = RunStore(resolve_output_folder(spark, output_dir), database)
    with TrainingSet(read_source(spark, source), id_column) as data:
        runs = search.run(data, store, experiment)
    rows = [
        {
            **run.params,
            "trial": run.details["trial"],
            "max_iter": run.params["maxIter"],
            "metric": run.params["activation_distance"],
            "seed_ids": None if run.error else list(map(str, run.details["seed_ids"])),
            "weights": None if run.error else run.centroids.weights.tolist(),
            "score": run.score,
            "score_rank": rank,
            "n_rows": data.n_rows,
        }
        for rank, run in enumerate(sort_by_score(runs), start=1)
    ]
    seed_ids = F.col("seed_ids").cast(ArrayType(data.table.schema[id_column].dataType))
    return create_local_dataframe(spark, rows, _TRIAL_SCHEMA).withColumn(
        "seed_ids", seed_ids
    )


def run_catalog_search(
    spark: SparkSession,
    table: Source,
    id_column: str,
    database: str,
    search: MapSearch = MapSearch(),
    output_dir: Folder | None = None,
    experiment: str = "model_search",
) -> DataFrame:
    """Run a hyperparameter search on all non-ID columns, storing runs in the catalog `database`.

    Column names are case-insensitive, and runs from earlier searches are preserved. Returns this
    search's trials and parent run from the catalog. Failed trials have no seeds, weights or score.
    """
    store = RunStore(resolve_output_folder(spark, output_dir), database)
    with TrainingSet(
        lowercase_column_names(read_source(spark, table)), id_column.lower()
    ) as data:
        runs = search.run(data, store, experiment)
    run_filter = F.col("run_id").isin(
        runs[0].parent_run_id, *(run.run_id for run in runs)
    )

    def aggregate_by_run(
        run_table: AppendOnlyTable, agg_expr: str, field_ddl: str
    ) -> DataFrame:
        if not run_table.exists():
            return create_local_dataframe(spark, [], f"run_id string, {field_ddl}")
        grouped = run_table.read().filter(run_filter).groupBy("run_id")
        return grouped.agg(F.expr(agg_expr).alias(field_ddl.split()[0]))

    sorted_weights_expr = f"sort_array(collect_list(struct(cluster_id, {sql.feature_vector(data.features)} AS w))).w"
    weights_df = aggregate_by_run(
        store.models, sorted_weights_expr, "weights array<array<double>>"
    )
    step_counts_df = aggregate_by_run(
        store.histories["kmeans"], "count(DISTINCT t)", "n_steps long"
    )
    id_type = data.table.schema[data.id_column].dataType.simpleString()
    trials_df = (
        store.records.read()
        .filter(run_filter)
        .withColumn(
            "details", F.from_json("details", f"trial int, seed_ids array<{id_type}>")
        )
        .withColumn("model_name", F.get_json_object("param", "$.model_name"))
        .join(weights_df, "run_id", "left")
        .join(step_counts_df, "run_id", "left")
        .selectExpr(
            "details.trial",
            "run_id",
            "parent_run_id",
            "model_name",
            "param",
            "details.seed_ids",
            "weights",
            "score",
            "IF(model_name = 'kmeans', int(coalesce(n_steps, 0)), NULL) AS history_steps",
        )
    )
    parent_df = (
        store.parents.read()
        .filter(run_filter)
        .selectExpr("run_id", "'search' AS model_name")
    )
    runs_df = trials_df.unionByName(parent_df, allowMissingColumns=True)
    return runs_df.withColumn("n_rows", F.lit(data.n_rows).cast("long"))


@job
def kmeans_training_run(
    spark: SparkSession, data_dir: Folder, output_dir: Folder | None = None
) -> DataFrame:
    """Train and record a k-means model with eight clusters and at most 30 iterations."""
    panel_df = read_table(spark, data_dir, "panel_features")
    return run_training(spark, panel_df, "kmeans", {"k": 8, "maxIter": 30}, output_dir)


@job
def som_training_run(
    spark: SparkSession, data_dir: Folder, output_dir: Folder | None = None
) -> DataFrame:
    """Train and record a 4x4 SOM with default hyperparameters."""
    panel_df = read_table(spark, data_dir, "panel_features")
    return run_training(spark, panel_df, "som", {"k": 4}, output_dir).drop("updates")


@job
def model_family_comparison(
    spark: SparkSession,
    data_dir: Folder,
    output_dir: Folder | None = None,
    experiment: str = "model_families",
    side: int = 3,
    max_iter: int = 15,
) -> DataFrame:
    """Train k-means and both SOM topologies with equal cluster counts, and rank the stored runs."""
    som_trainers = [
        SelfOrganizingMap(side, side, max_iter, 0.5, topology=topology)
        for topology in TOPOLOGIES
    ]
    store = RunStore(resolve_output_folder(spark, output_dir))
    with TrainingSet(
        read_table(spark, data_dir, "panel_features"), HOUSEHOLD_ID
    ) as data:
        train_runs(
            data, [KMeans(side * side, max_iter), *som_trainers], store, experiment
        )
    runs_df = store.records.read().filter(F.col("experiment_id") == experiment)
    return build_leaderboard(runs_df, store.models.read())


@job
def som_parameter_search(
    spark: SparkSession,
    data_dir: Folder,
    output_dir: Folder | None = None,
    experiment: str = "som_search",
    n_trials: int = 30,
    seed: int = 0,
) -> DataFrame:
    """Train, record and rank SOMs with random hyperparameters, sharing data passes across trials.

    To apply the best model, run `best_run_assign` with `runs_dir=output_dir`.
    """
    search = MapSearch(n_trials=n_trials, seed=seed)
    panel_df = read_table(spark, data_dir, "panel_features")
    return run_parameter_search(
        spark, panel_df, search, output_dir, experiment=experiment
    )


@job
def som_guided_search(
    spark: SparkSession,
    data_dir: Folder,
    output_dir: Folder | None = None,
    experiment: str = "som_guided_search",
    n_trials: int = 30,
    concurrency: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Tune SOM hyperparameters adaptively, using completed trials' scores to propose new trials."""
    search = MapSearch(
        n_trials=n_trials, concurrency=concurrency, guided=True, seed=seed
    )
    panel_df = read_table(spark, data_dir, "panel_features")
    return run_parameter_search(
        spark, panel_df, search, output_dir, experiment=experiment
    )


@job
def catalog_experiment_search(
    spark: SparkSession,
    data_dir: Folder,
    output_dir: Folder | None = None,
    database: str | None = None,
    experiment: str = "model_search",
    n_maps: int = 30,
    largest_k: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Write household features to a catalog table and tune SOM and k-means models on it.

    All trials share data passes. If `database` is omitted, one is created for the output folder.
    """
    folder = resolve_output_folder(spark, output_dir)
    if database is None:
        location = (folder / "catalog").qualified()
        database = f"experiments_{stable_id(location)}"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION :path",
            {"path": location},
        )
    households_df = read_table(spark, data_dir, "households")
    features_df = (
        build_household_spec(spark, data_dir, households_df)
        .fit(households_df)
        .transform(households_df)
    )
    table = f"{database}.household_features"
    id_column = HOUSEHOLD_ID.upper()
    replace_table(features_df.withColumnRenamed(HOUSEHOLD_ID, id_column), table)

    kmeans_trials = [
        {"model_name": "kmeans", "k": k, "maxIter": 15} for k in range(2, largest_k + 1)
    ]
    concurrency = n_maps + len(kmeans_trials)
    search = MapSearch(
        n_trials=n_maps, concurrency=concurrency, seed=seed, fixed_trials=kmeans_trials
    )
    return run_catalog_search(
        spark, table, id_column, database, search, folder, experiment
    )


@job
def kmeans_resume_stopped_runs(
    spark: SparkSession,
    data_dir: Folder,
    output_dir: Folder | None = None,
    experiment: str = "resumed",
    max_iter: int = 20,
) -> DataFrame:
    """Resume interrupted k-means runs from their last completed iteration."""
    history_df = read_table(spark, data_dir, "centroid_history")
    runs_df = read_table(spark, data_dir, "run_meta")
    store = RunStore(resolve_output_folder(spark, output_dir))
    with TrainingSet(
        read_table(spark, data_dir, "panel_features"), HOUSEHOLD_ID
    ) as data:
        resumed_df = resume_stopped_runs(
            history_df, runs_df, data, store, experiment, max_iter
        )
    if resumed_df.isEmpty():
        weight_schema = "run_id string, cluster_id int, feature string, weight double"
        return create_local_dataframe(
            spark, [], f"{weight_schema}, resumed_from int, final_t int"
        )
    details = F.from_json("details", "resumed_from int, updates int").alias("details")
    completed_df = (
        store.records.read().join(resumed_df, "run_id").select("run_id", details)
    )
    weights_df = store.models.read().select(
        "run_id", "cluster_id", _explode_weights(data.features)
    )
    return weights_df.join(completed_df, "run_id").selectExpr(
        *weights_df.columns,
        "details.resumed_from",
        "details.resumed_from + details.updates AS final_t",
    )


@job
def run_leaderboard(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Rank runs within each experiment, with their parameters and a model completeness flag."""
    return build_leaderboard(*_read_run_tables(spark, data_dir))


@job
def best_run_assign(
    spark: SparkSession,
    data_dir: Folder,
    output_dir: Folder | None = None,
    runs_dir: Folder | None = None,
    experiment: str | None = None,
) -> DataFrame:
    """Overwrite the segment table using the best valid run's model and distance metric.

    Runs are read from `runs_dir` (default: `data_dir`) and optionally filtered by `experiment`.
    If there is no valid run, returns an empty DataFrame and leaves the segment table unchanged.
    """
    runs_df, centroids_df = _read_run_tables(spark, runs_dir or data_dir)
    if experiment is not None:
        runs_df = runs_df.filter(F.col("experiment_id") == experiment)
    best = get_best_model(runs_df, centroids_df)
    if best is None:
        fields = "run_id string, metric string, cluster_id int, distance double"
        return create_local_dataframe(spark, [], f"{HOUSEHOLD_ID} long, {fields}")
    run_id, model = best
    panel_df = read_table(spark, data_dir, "panel_features")
    model = model.aligned_with(get_feature_columns(panel_df, HOUSEHOLD_ID))
    segments_df = assign(panel_df, model, [HOUSEHOLD_ID]).selectExpr(
        HOUSEHOLD_ID,
        f"{sql.text(run_id)} AS run_id",
        f"{sql.text(model.metric)} AS metric",
        "cluster_id",
        "distance",
    )
    return replace_table(
        segments_df, resolve_output_folder(spark, output_dir) / "segments"
    )


@job
def centroid_csv_export(
    spark: SparkSession, data_dir: Folder, output_dir: Folder | None = None
) -> DataFrame:
    """Export each stored run as `<run_id>_cluster.csv`, and return the weights as read back."""
    centroids_df = read_table(spark, data_dir, "run_centroids")
    features = get_weight_columns(centroids_df)
    folder = resolve_output_folder(spark, output_dir)
    replace_export(centroids_df, folder)
    return read_exports(folder, features).select(
        "run_id", "cluster_id", _explode_weights(features)
    )


def _explode_weights(features: Sequence[str]) -> Column:
    weight_map_expr = f"map_from_arrays({sql.array_literal(features, 'string')}, {sql.feature_vector(features)})"
    return F.explode(F.expr(weight_map_expr)).alias("feature", "weight")


def _read_run_tables(
    spark: SparkSession, folder: Folder
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "run_meta"), read_table(
        spark, folder, "run_centroids"
    )
