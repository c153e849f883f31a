"""Jobs that train, apply and evaluate self-organizing maps (SOMs)."""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from hearthmap.functions import schedules, sql
from hearthmap.functions.distance import MAP_METRICS
from hearthmap.functions.lattice import TOPOLOGIES
from hearthmap.operators.assignment import assign, mark_seeds, place_on_map
from hearthmap.operators.evaluation import compute_map_quality
from hearthmap.operators.experiments import train_and_log_steps
from hearthmap.operators.kmeans import group_centroids
from hearthmap.operators.som import (
    SelfOrganizingMap,
    build_influence_table,
    update_nodes,
)
from hearthmap.operators.totals import (
    compute_cluster_sums_uncached,
    compute_model_totals,
)
from hearthmap.operators.training import TrainingSet
from hearthmap.plans.inputs import (
    HEXAGONAL_MAP,
    LATTICES,
    RECTANGULAR_MAP,
    Folder,
    load_latest_vectors,
    load_panel_and_model,
)
from hearthmap.session import job
from hearthmap.sources.models import load_saved_model
from hearthmap.sources.runs import RunStore
from hearthmap.sources.schemas import HOUSEHOLD_ID
from hearthmap.sources.scratch import resolve_output_folder
from hearthmap.sources.tables import create_local_dataframe, read_table

_WEIGHT_FIELDS = "cluster_id int, feature string, weight double"


@job
def som_map_rectangular(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Assign each household to its best matching unit (BMU) on the saved rectangular SOM."""
    panel, nodes = load_panel_and_model(spark, data_dir, RECTANGULAR_MAP)
    return place_on_map(panel, nodes, LATTICES[RECTANGULAR_MAP], [HOUSEHOLD_ID])


@job
def som_map_hexagonal(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Assign each household to its BMU on the saved hexagonal SOM using Manhattan distance."""
    panel, nodes = load_panel_and_model(spark, data_dir, HEXAGONAL_MAP)
    return place_on_map(
        panel, nodes.under("manhattan"), LATTICES[HEXAGONAL_MAP], [HOUSEHOLD_ID]
    )


@job
def som_hit_counts(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Count the households assigned to each node of the hexagonal SOM, per distance metric."""
    panel, nodes = load_panel_and_model(spark, data_dir, HEXAGONAL_MAP)
    totals = compute_model_totals(
        panel, [(HEXAGONAL_MAP, nodes.under(metric)) for metric in MAP_METRICS]
    )
    return totals.filter("members > 0").selectExpr(
        "metric",
        "cluster_id",
        "members AS hits",
        "distance_sum / members AS mean_distance",
    )


@job
def som_neighbour_influence(
    spark: SparkSession, data_dir: Folder, sigmas: Sequence[float] = (0.0, 0.5, 1.0)
) -> DataFrame:
    """Compute the hit-weighted neighbourhood influence for each node pair and radius."""
    panel, nodes = load_panel_and_model(spark, data_dir, HEXAGONAL_MAP)
    totals = compute_model_totals(panel, [(HEXAGONAL_MAP, nodes)])
    hits = totals.selectExpr("cluster_id AS bmu_id", "members AS hits")
    influence = build_influence_table(spark, nodes, LATTICES[HEXAGONAL_MAP], sigmas)
    return influence.join(hits, "bmu_id", "left").selectExpr(
        *influence.drop("weights").columns,
        "hits",
        "hits * influence_rate AS pull",
        "weights",
    )


@job
def som_map_quality(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Compute quantization error, topographic error and U-matrix height per hexagonal SOM node."""
    return compute_map_quality(
        *load_panel_and_model(spark, data_dir, HEXAGONAL_MAP), LATTICES[HEXAGONAL_MAP]
    )


@job
def som_two_level_segments(
    spark: SparkSession, data_dir: Folder, updates: int = 10
) -> DataFrame:
    """Cluster the hexagonal SOM's nodes into four segments, initialized from the corner nodes."""
    panel, nodes = load_panel_and_model(spark, data_dir, HEXAGONAL_MAP)
    lattice = LATTICES[HEXAGONAL_MAP]
    lattice.require_nodes(nodes)
    corners = [0, lattice.width - 1, lattice.size - lattice.width, lattice.size - 1]
    segments = group_centroids(
        nodes, compute_cluster_sums_uncached(panel, nodes).members, corners, updates
    )
    return assign(panel, nodes, [HOUSEHOLD_ID]).selectExpr(
        HOUSEHOLD_ID,
        "cluster_id",
        f"{sql.array_literal(segments, 'int')}[cluster_id] AS segment_id",
    )


@job
def som_update_step(
    spark: SparkSession, data_dir: Folder, sigmas: Sequence[float] = (0.0, 1.0)
) -> DataFrame:
    """Compute one full-batch update of the rectangular SOM for each radius in a single scan."""
    panel, nodes = load_panel_and_model(spark, data_dir, RECTANGULAR_MAP)
    lattice = LATTICES[RECTANGULAR_MAP]
    lattice.require_nodes(nodes)
    sums = compute_cluster_sums_uncached(panel, nodes)
    rows = [
        (sigma, *cell)
        for sigma in sigmas
        for cell in update_nodes(
            nodes, sums, lattice.influence(sigma), rate=1.0
        ).cells()
    ]
    return create_local_dataframe(spark, rows, f"sigma double, {_WEIGHT_FIELDS}")


@job
def som_fit_and_assign(
    spark: SparkSession, data_dir: Folder, seed: int = 0
) -> DataFrame:
    """Train a hexagonal SOM seeded from random rows using cosine distance, then assign all rows."""
    panel = read_table(spark, data_dir, "panel_features")
    trainer = SelfOrganizingMap(
        width=4,
        height=3,
        max_iter=15,
        sigma=0.5,
        topology="hexagonal",
        metric="cosine",
        sigma_func="decay",
        seed=seed,
    )
    fit = trainer.fit(panel, HOUSEHOLD_ID)
    assigned = assign(panel, fit.centroids, [HOUSEHOLD_ID])
    return mark_seeds(assigned, HOUSEHOLD_ID, fit.seed_ids, fit.centroids)


@job
def som_fit_history(
    spark: SparkSession,
    data_dir: Folder,
    output_dir: Folder | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Train the rectangular SOM with default settings, logging the weights after each step."""
    panel, initial_model = load_panel_and_model(spark, data_dir, RECTANGULAR_MAP)
    trainer = SelfOrganizingMap.on(LATTICES[RECTANGULAR_MAP])
    store = RunStore(resolve_output_folder(spark, output_dir))
    steps = train_and_log_steps(
        panel, HOUSEHOLD_ID, trainer, initial_model, store, run_id
    )
    rows = [
        (t, *cell) for t, nodes, sums in steps for cell in nodes.cells(sums.members)
    ]
    return create_local_dataframe(spark, rows, f"t int, {_WEIGHT_FIELDS}, hits long")


@job
def som_fit_schedules(
    spark: SparkSession,
    data_dir: Folder,
    candidates: Sequence[str | schedules.Schedule] = tuple(schedules.SCHEDULES),
) -> DataFrame:
    """Train the rectangular SOM with every combination of learning-rate and radius schedules.

    `candidates` accepts schedule names or custom callables taking (step, total steps).
    """
    panel, initial_model = load_panel_and_model(spark, data_dir, RECTANGULAR_MAP)
    pairs = list(product(candidates, repeat=2))
    trainers = [
        SelfOrganizingMap.on(
            LATTICES[RECTANGULAR_MAP],
            sigma=0.75,
            lr_func=lr_func,
            sigma_func=sigma_func,
        )
        for lr_func, sigma_func in pairs
    ]
    with TrainingSet(panel, HOUSEHOLD_ID) as data:
        fits = data.fit_all(trainers, initial_model)
    rows = [
        (*map(schedules.label, pair), *cell)
        for pair, fit in zip(pairs, fits)
        for cell in fit.centroids.cells()
    ]
    return create_local_dataframe(
        spark, rows, f"lr_func string, sigma_func string, {_WEIGHT_FIELDS}"
    )


@job
def som_fit_minibatch(
    spark: SparkSession,
    data_dir: Folder,
    batch_percent: int = 15,
    epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Train the rectangular SOM, sampling a new mini-batch of households at each step."""
    panel, initial_model = load_panel_and_model(spark, data_dir, RECTANGULAR_MAP)
    batch_size = max(1, math.ceil(batch_percent * panel.count() / 100))
    settings = {"max_iter": epochs, "batch_size": batch_size, "seed": seed}
    trainer = SelfOrganizingMap.on(LATTICES[RECTANGULAR_MAP], **settings)
    fit = trainer.fit(panel, HOUSEHOLD_ID, start=initial_model)
    rows = [(*cell, batch_size, fit.n_steps) for cell in fit.centroids.cells()]
    return create_local_dataframe(
        spark, rows, f"{_WEIGHT_FIELDS}, batch_size long, n_steps int"
    )


@job
def som_warm_start(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Warm-start the hexagonal SOM on each household's latest features, resetting its schedules."""
    initial_model = load_saved_model(spark, data_dir, HEXAGONAL_MAP)
    trainer = SelfOrganizingMap.on(
        LATTICES[HEXAGONAL_MAP], sigma=0.5, metric="manhattan", lr_func="decay"
    )
    fit = trainer.fit(
        load_latest_vectors(spark, data_dir, initial_model),
        HOUSEHOLD_ID,
        start=initial_model,
    )
    return create_local_dataframe(spark, fit.centroids.cells(), _WEIGHT_FIELDS)


@job
def som_grid_search(
    spark: SparkSession,
    data_dir: Folder,
    sigmas: Sequence[float] = (0.5, 0.75),
    max_iter: int = 15,
) -> DataFrame:
    """Grid-search metric, topology and radius from the same initial weights; rank by silhouette."""
    panel, initial_model = load_panel_and_model(spark, data_dir, RECTANGULAR_MAP)
    shape = LATTICES[RECTANGULAR_MAP].width, LATTICES[RECTANGULAR_MAP].height
    param_grid = list(product(MAP_METRICS, TOPOLOGIES, sigmas))
    trainers = [
        SelfOrganizingMap(*shape, max_iter, sigma, topology=topology, metric=metric)
        for metric, topology, sigma in param_grid
    ]
    with TrainingSet(panel, HOUSEHOLD_ID) as data:
        results = [fit.sums for fit in data.fit_all(trainers, initial_model)]
    scores = [sums.score for sums in results if sums.score is not None]
    rows = [
        (
            *params,
            sums.score,
            sums.mean_distance,
            1 + sum(score > sums.score for score in scores),
        )
        for params, sums in zip(param_grid, results)
    ]
    schema = (
        "metric string, topology string, sigma_start double, score double, mean_distance double, "
        "score_rank int"
    )
    return create_local_dataframe(spark, rows, schema)
