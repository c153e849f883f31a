"""Jobs that initialize, train and apply k-means models on the household features."""

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmap.operators.assignment import assign, assign_per_model, mark_seeds
from hearthmap.operators.blocks import FeatureBlocks
from hearthmap.operators.checks import get_feature_columns
from hearthmap.operators.evaluation import compute_label_agreement
from hearthmap.operators.experiments import train_and_log_steps
from hearthmap.operators.kmeans import KMeans, train_lloyd, update_centroids
from hearthmap.operators.passes import FitResult, run_training_loop
from hearthmap.operators.sampling import RandomSampler
from hearthmap.operators.seeding import (
    compute_feature_bounds,
    sample_seeds_from_rows,
    sample_seeds_in_bounds,
)
from hearthmap.operators.som import SelfOrganizingMap
from hearthmap.operators.totals import (
    compute_cluster_sums_uncached,
    compute_model_totals,
)
from hearthmap.operators.training import SEEDING_METHODS, TrainingSet
from hearthmap.operators.updates import event_month, latest, valid_updates
from hearthmap.operators.validation import cross_validate
from hearthmap.plans.inputs import (
    LIVE_MODEL,
    START_MODEL,
    Folder,
    load_latest_vectors,
    load_panel_and_model,
)
from hearthmap.session import job
from hearthmap.sources.models import load_saved_model
from hearthmap.sources.runs import RunStore
from hearthmap.sources.schemas import HOUSEHOLD_ID, INTEREST_MARKER
from hearthmap.sources.scratch import resolve_output_folder
from hearthmap.sources.tables import create_local_dataframe, read_table


@job
def seed_from_rows(spark: SparkSession, data_dir: Folder, seed: int = 0) -> DataFrame:
    """Sample random households as the initial centroids for k-means and a 6x6 SOM."""
    panel = read_table(spark, data_dir, "panel_features")
    trainers = {"kmeans": KMeans(8), "som": SelfOrganizingMap(6, 6)}
    sampled_seeds = sample_seeds_from_rows(
        RandomSampler(panel, HOUSEHOLD_ID, panel.count(), seed),
        get_feature_columns(panel, HOUSEHOLD_ID),
        {
            sample_id: trainer.cluster_ids
            for sample_id, trainer in enumerate(trainers.values())
        },
    )
    rows = [
        (name, *row)
        for name, (centroids, seed_ids) in zip(trainers, sampled_seeds.values())
        for row in zip(centroids.ids, seed_ids, centroids.weights)
    ]
    schema = "model_name string, cluster_id int, seed_id long, weights array<double>"
    return create_local_dataframe(spark, rows, schema)


@job
def seed_uniform_box(spark: SparkSession, data_dir: Folder, seed: int = 0) -> DataFrame:
    """Sample initial weights for a 6x6 SOM uniformly within each feature's min/max bounds."""
    panel = read_table(spark, data_dir, "panel_features")
    bounds = compute_feature_bounds(panel, get_feature_columns(panel, HOUSEHOLD_ID))
    nodes = sample_seeds_in_bounds(
        bounds, SelfOrganizingMap(6, 6).cluster_ids, seed
    ).centroids
    rows = [
        (node, feature, *bounds[feature], weight)
        for node, feature, weight in nodes.cells()
    ]
    schema = "cluster_id int, feature string, min_value double, max_value double, weight double"
    return create_local_dataframe(spark, rows, schema)


@job
def kmeans_assign(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Give every household its nearest segment of the live model."""
    return assign(
        *load_panel_and_model(spark, data_dir, LIVE_MODEL), [HOUSEHOLD_ID]
    ).drop("distance")


@job
def kmeans_cluster_sizes(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Report the size and inertia of each non-empty cluster in the live and initial models."""
    models = [
        (name, load_saved_model(spark, data_dir, name))
        for name in (LIVE_MODEL, START_MODEL)
    ]
    totals = compute_model_totals(read_table(spark, data_dir, "panel_features"), models)
    share_expr = "members / sum(members) OVER (PARTITION BY model_name) AS member_share"
    return totals.filter("members > 0").selectExpr(
        "model_name", "cluster_id", "members", share_expr, "inertia"
    )


@job
def kmeans_update_step(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Run one Lloyd iteration from the initial centroids, leaving empty clusters unchanged."""
    panel, model = load_panel_and_model(spark, data_dir, START_MODEL)
    sums = compute_cluster_sums_uncached(panel, model)
    cells = update_centroids(model, sums).cells(sums.members)
    updated = create_local_dataframe(
        spark, cells, "cluster_id int, feature string, weight double, members long"
    )
    return updated.select("cluster_id", "feature", "members", "weight")


@job
def kmeans_reassigned(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Count reassignments after one more iteration of the live model; empty if it has converged."""
    panel, live_model = load_panel_and_model(spark, data_dir, LIVE_MODEL)
    models = {
        "before": live_model,
        "after": update_centroids(
            live_model, compute_cluster_sums_uncached(panel, live_model)
        ),
    }
    labels = assign_per_model(panel, models, []).selectExpr(
        "cluster_ids.before AS from_cluster_id", "cluster_ids.after AS to_cluster_id"
    )
    reassigned = labels.filter("from_cluster_id != to_cluster_id")
    return reassigned.groupBy(reassigned.columns).agg(F.count("*").alias("members"))


@job
def kmeans_seeding_comparison(
    spark: SparkSession, data_dir: Folder, k: int = 8, max_iter: int = 15, seed: int = 0
) -> DataFrame:
    """Compare fits initialized from random rows and from uniform samples within feature bounds."""
    with TrainingSet(
        read_table(spark, data_dir, "panel_features"), HOUSEHOLD_ID
    ) as data:
        fits = data.fit_all(
            [
                KMeans(k, max_iter, seed=seed, seeding=method)
                for method in SEEDING_METHODS
            ]
        )
    rows = [
        _summarize_fit(fit) | {"seeding": method}
        for method, fit in zip(SEEDING_METHODS, fits)
    ]
    schema = (
        "seeding string, updates int, empty_clusters int, inertia double, score double, "
        "weights array<array<double>>"
    )
    return create_local_dataframe(spark, rows, schema)


@job
def kmeans_fit_and_assign(
    spark: SparkSession, data_dir: Folder, k: int = 6, seed: int = 0
) -> DataFrame:
    """Train k-means to convergence and assign each household to a cluster."""
    panel = read_table(spark, data_dir, "panel_features")
    fit = KMeans(k, seed=seed).fit(panel, HOUSEHOLD_ID)
    assigned = assign(panel, fit.centroids, [HOUSEHOLD_ID])
    return mark_seeds(assigned, HOUSEHOLD_ID, fit.seed_ids, fit.centroids)


@job
def kmeans_fit_history(
    spark: SparkSession,
    data_dir: Folder,
    output_dir: Folder | None = None,
    max_iter: int = 20,
    run_id: str | None = None,
) -> DataFrame:
    """Train from the initial model, logging weights, sizes, reassignments and inertia per step."""
    panel, initial_model = load_panel_and_model(spark, data_dir, START_MODEL)
    trainer = KMeans(len(initial_model), max_iter, count_moves=True)
    store = RunStore(resolve_output_folder(spark, output_dir))
    steps = train_and_log_steps(
        panel, HOUSEHOLD_ID, trainer, initial_model, store, run_id
    )
    rows = [
        (t, *row)
        for t, centroids, sums in steps
        for row in zip(
            centroids.ids, centroids.weights, sums.members, sums.moved_in, sums.inertia
        )
    ]
    schema = "t int, cluster_id int, weights array<double>, members long, moved_in long, inertia double"
    return create_local_dataframe(spark, rows, schema)


@job
def kmeans_warm_start(
    spark: SparkSession, data_dir: Folder, max_iter: int = 10
) -> DataFrame:
    """Warm-start the live model on each household's latest features, preserving cluster IDs."""
    live_model = load_saved_model(spark, data_dir, LIVE_MODEL)
    latest_features = load_latest_vectors(spark, data_dir, live_model)
    fit = KMeans(len(live_model), max_iter).fit(
        latest_features, HOUSEHOLD_ID, start=live_model
    )
    rows = [(*cell, fit.n_steps) for cell in fit.centroids.cells(fit.sums.members)]
    schema = "cluster_id int, feature string, weight double, members long, updates int"
    return create_local_dataframe(spark, rows, schema)


@job
def kmeans_monthly_refresh(
    spark: SparkSession, data_dir: Folder, max_iter: int = 3
) -> DataFrame:
    """Warm-start the live model on each month's updates in sequence and track centroid shifts."""
    updates = read_table(spark, data_dir, "feature_updates")
    live_model = load_saved_model(spark, data_dir, LIVE_MODEL)
    model = live_model.aligned_with(
        [column for column in updates.columns if column in live_model.features]
    )
    valid = valid_updates(updates, HOUSEHOLD_ID, model.features)
    monthly = latest(
        valid.withColumn("month", F.unix_date(event_month())), ["month", HOUSEHOLD_ID]
    )

    rows = []
    with FeatureBlocks(monthly, model.features, parts=["month"]) as blocks:
        for month in blocks.parts:
            fit = run_training_loop(blocks, train_lloyd(model, max_iter, part=month))
            shifts = np.linalg.norm(fit.centroids.weights - model.weights, axis=1)
            model, members = fit.centroids, fit.sums.members
            rows += [
                (month, *row) for row in zip(model.ids, model.weights, members, shifts)
            ]
    schema = "event_month date, cluster_id int, weights array<double>, members long, shift double"
    return create_local_dataframe(spark, rows, schema)


@job
def kmeans_on_interests(
    spark: SparkSession, data_dir: Folder, max_iter: int = 10
) -> DataFrame:
    """Cluster households on interest features only, selected by column name."""
    panel, live_model = load_panel_and_model(spark, data_dir, LIVE_MODEL)
    interest_columns = get_feature_columns(panel, HOUSEHOLD_ID, INTEREST_MARKER)
    fit = KMeans(len(live_model), max_iter).fit(
        panel, HOUSEHOLD_ID, interest_columns, start=live_model
    )
    return assign(panel, fit.centroids, [HOUSEHOLD_ID])


@job
def kmeans_fit_on_sample(
    spark: SparkSession, data_dir: Folder, max_iter: int = 10, seed: int = 0
) -> DataFrame:
    """Warm-start the live model on a 10% sample (at least 1000 rows), then assign all rows."""
    panel, live_model = load_panel_and_model(spark, data_dir, LIVE_MODEL)
    n_rows = panel.count()
    sample_size = min(n_rows, max(1000, math.ceil(n_rows / 10)))
    in_sample = RandomSampler(panel, HOUSEHOLD_ID, n_rows, seed).membership(
        sample_size, [0]
    )[0]
    fit = KMeans(len(live_model), max_iter).fit(
        panel.filter(in_sample), HOUSEHOLD_ID, start=live_model
    )
    return assign(panel, fit.centroids, [HOUSEHOLD_ID]).selectExpr(
        HOUSEHOLD_ID,
        f"{in_sample} AS in_sample",
        "cluster_id",
        "distance",
        f"{sample_size}L AS sample_size",
    )


@job
def kmeans_choose_k(
    spark: SparkSession,
    data_dir: Folder,
    largest_k: int = 10,
    max_iter: int = 15,
    seed: int = 0,
) -> DataFrame:
    """Fit each k from 2 to `largest_k` using shared scans, and compare inertia and silhouette."""
    with TrainingSet(
        read_table(spark, data_dir, "panel_features"), HOUSEHOLD_ID
    ) as data:
        fits = data.fit_all(
            [KMeans(k, max_iter, seed=seed) for k in range(2, largest_k + 1)]
        )
    best_fit = max(fits, key=lambda fit: fit.sums.score)
    rows = [
        _summarize_fit(fit) | {"k": len(fit.centroids), "is_best": fit is best_fit}
        for fit in fits
    ]
    schema = (
        "k int, seed_ids array<long>, updates int, weights array<array<double>>, "
        "inertia double, score double, is_best boolean, n_rows long"
    )
    return create_local_dataframe(spark, rows, schema)


@job
def kmeans_holdout_score(
    spark: SparkSession,
    data_dir: Folder,
    largest_k: int = 10,
    n_folds: int = 5,
    max_iter: int = 15,
    seed: int = 0,
) -> DataFrame:
    """Cross-validate each k, reporting training and holdout scores per fold.

    `is_best` marks each fold's highest holdout score, with ties broken by the smallest k. An empty
    fold has null holdout scores and no best k.
    """
    panel = read_table(spark, data_dir, "panel_features")
    k_values = range(2, largest_k + 1)
    cv_results = cross_validate(panel, HOUSEHOLD_ID, k_values, n_folds, max_iter, seed)
    rows = [
        (k, fold, fit.seed_ids, fit.n_steps, fit.centroids.weights.tolist())
        + (fit.sums.n_rows, fit.sums.score, fit.sums.mean_squared_distance)
        + (holdout.n_rows, holdout.score, holdout.mean_squared_distance)
        for (k, fold), (fit, holdout) in cv_results.items()
    ]
    schema = (
        "k int, fold int, seed_ids array<long>, updates int, weights array<array<double>>, "
        "train_rows long, train_score double, train_cost double, "
        "holdout_rows long, holdout_score double, holdout_cost double"
    )
    rank_expr = "row_number() OVER (PARTITION BY fold ORDER BY holdout_score DESC, k)"
    is_best = F.expr(f"holdout_score IS NOT NULL AND {rank_expr} = 1")
    return create_local_dataframe(spark, rows, schema).withColumn("is_best", is_best)


@job
def kmeans_restart_stability(
    spark: SparkSession,
    data_dir: Folder,
    k: int = 8,
    attempts: int = 5,
    max_iter: int = 15,
    seed: int = 0,
) -> DataFrame:
    """Run random restarts and compare each to the lowest-inertia fit by adjusted Rand index."""
    panel = read_table(spark, data_dir, "panel_features")
    with TrainingSet(panel, HOUSEHOLD_ID) as data:
        fits = dict(
            enumerate(
                data.fit_all([KMeans(k, max_iter, seed=seed)] * attempts), start=1
            )
        )
    summaries = {attempt: _summarize_fit(fit) for attempt, fit in fits.items()}
    best_attempt = min(summaries, key=lambda attempt: summaries[attempt]["inertia"])

    models = {str(attempt): fit.centroids for attempt, fit in fits.items()}
    labels = assign_per_model(panel, models, []).selectExpr(
        "explode(cluster_ids) AS (attempt, own)",
        f"cluster_ids['{best_attempt}'] AS best",
    )
    agreement_rows = compute_label_agreement(labels, "attempt", "own", "best").collect()
    ari_scores = {int(row.attempt): row.adjusted_rand for row in agreement_rows}
    rows = [
        summary
        | {
            "attempt": attempt,
            "is_best": attempt == best_attempt,
            "adjusted_rand": ari_scores[attempt],
        }
        for attempt, summary in summaries.items()
    ]
    schema = (
        "attempt int, seed_ids array<long>, weights array<array<double>>, inertia double, "
        "is_best boolean, adjusted_rand double, n_rows long"
    )
    return create_local_dataframe(spark, rows, schema)


def _summarize_fit(fit: FitResult) -> dict:
    """Return the summary fields that the model comparison jobs can report for a fit."""
    return {
        "seed_ids": fit.seed_ids,
        "updates": fit.n_steps,
        "weights": fit.centroids.weights.tolist(),
        "empty_clusters": np.count_nonzero(fit.sums.members == 0),
        "inertia": math.fsum(fit.sums.inertia),
        "score": fit.sums.score,
        "n_rows": fit.sums.n_rows,
    }
