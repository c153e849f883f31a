"""Experiment tracking: train, score and persist runs, and resume interrupted ones."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthmap.centroids import Centroids
from hearthmap.errors import SettingsError, require_one_of
from hearthmap.operators.kmeans import KMeans, train_lloyd
from hearthmap.operators.passes import FitResult, TrainingStep, run_training_loops
from hearthmap.operators.som import SelfOrganizingMap
from hearthmap.operators.training import StepCallback, Trainer, TrainingSet
from hearthmap.sources.models import load_model_batches
from hearthmap.sources.runs import Run, RunStore, stable_id
from hearthmap.sources.scratch import stage
from hearthmap.sources.sinks import AppendOnlyTable

# Map run-record parameter keys to trainer constructor arguments.
_COMMON_PARAMS = {"maxIter": "max_iter", "seed": "seed", "seeding": "seeding"}
_MAP_PARAMS = {
    "w": "width",
    "h": "height",
    "sigma": "sigma",
    "lr": "lr",
    "topology": "topology",
    "activation_distance": "metric",
    "lr_func": "lr_func",
    "sigma_func": "sigma_func",
    "batchSize": "batch_size",
}

# Model name -> (trainer class, supported parameters, required parameters).
_MODELS = {
    "kmeans": (KMeans, _COMMON_PARAMS | {"k": "k"}, ["k"]),
    "som": (SelfOrganizingMap, _COMMON_PARAMS | _MAP_PARAMS, ["w", "h"]),
}


def trainer_for(model_name: str, params: Mapping) -> Trainer:
    """Build a trainer from run-record parameters. A SOM given only `k` uses a k-by-k grid."""
    require_one_of("model", model_name, _MODELS)
    trainer_cls, param_mapping, required = _MODELS[model_name]
    provided = {key: value for key, value in params.items() if value is not None}
    provided.pop("model_name", None)
    if model_name == "som" and "k" in provided:
        side_length = provided.pop("k")
        if not provided.keys() & {"w", "h"}:
            provided |= {"w": side_length, "h": side_length}
    if unknown := sorted(provided.keys() - param_mapping.keys()):
        raise SettingsError(f"unknown {model_name} parameters: {', '.join(unknown)}")
    if missing := [key for key in required if key not in provided]:
        raise SettingsError(f"missing {model_name} parameters: {', '.join(missing)}")
    return trainer_cls(**{param_mapping[key]: value for key, value in provided.items()})


def train_run(
    df: DataFrame,
    id_column: str,
    trainer: Trainer,
    store: RunStore,
    experiment: str,
    run_id: str | None = None,
) -> Run:
    """Train on all columns except the id, and persist the history, model, export and run record.

    Ids must be unique. The default run id is derived from the experiment, parameters and data, so
    retries are idempotent: an interrupted run resumes from its stored history, and a completed run
    is returned as stored.
    """
    with TrainingSet(df, id_column) as data:
        data.require_recordable()
        return fit_and_record_run(data, trainer, store, experiment, run_id)


def fit_and_record_run(
    data: TrainingSet,
    trainer: Trainer,
    store: RunStore,
    experiment: str,
    run_id: str | None = None,
) -> Run:
    """Train and record a run like `train_run`, assuming `data` passes `require_recordable`."""
    started_at = datetime.now()
    params = trainer.params()
    experiment_id = store.open_experiment(experiment)
    run_id = run_id or stable_id(experiment_id, trainer.identity(), data.fingerprint)
    if existing_runs := store.load([run_id]):
        return existing_runs[run_id]
    resume_point = _get_resume_point(store.histories[params["model_name"]], run_id)
    with store.history_log(params["model_name"]) as log:
        fit_result = trainer.fit_on(
            data, on_step=make_step_logger(log, run_id), resume=resume_point
        )
    run = ended_with(Run(experiment_id, run_id, params, started=started_at), fit_result)
    store.record([run])
    return run


def train_runs(
    data: TrainingSet, trainers: Sequence[Trainer], store: RunStore, experiment: str
) -> list[Run]:
    """Train full-batch models with shared data passes and record them under one parent run."""
    data.require_recordable()
    experiment_id = store.open_experiment(experiment)
    parent_id = stable_id(
        experiment_id, [t.identity() for t in trainers], data.fingerprint
    )
    store.record_parent(
        experiment_id, parent_id, {"models": [t.params() for t in trainers]}
    )
    child_runs = [
        Run(experiment_id, stable_id(parent_id, index), trainer.params(), parent_id)
        for index, trainer in enumerate(trainers)
    ]
    if existing_runs := store.load([run.run_id for run in child_runs]):
        return [existing_runs[run.run_id] for run in child_runs]
    with ExitStack() as stack:
        logs = {name: stack.enter_context(store.history_log(name)) for name in _MODELS}
        callbacks = [
            make_step_logger(logs[run.params["model_name"]], run.run_id)
            for run in child_runs
        ]
        runs = list(
            map(ended_with, child_runs, data.fit_all(trainers, on_steps=callbacks))
        )
    store.record(runs)
    return runs


def train_and_log_steps(
    df: DataFrame,
    id_column: str,
    trainer: Trainer,
    initial_centroids: Centroids,
    store: RunStore,
    run_id: str | None = None,
) -> list[TrainingStep]:
    """Train from `initial_centroids` and return all steps, appending each to the store's history."""
    steps, run_id = [], run_id or uuid.uuid4().hex
    with store.history_log(trainer.params()["model_name"]) as log:

        def record_step(step: TrainingStep) -> None:
            steps.append(step)
            log((run_id, step.t, step.centroids))

        trainer.fit(df, id_column, start=initial_centroids, on_step=record_step)
    return steps


def make_step_logger(log: Callable, run_id: str, step_offset: int = 0) -> StepCallback:
    """Return a callback that passes (run id, `step_offset` + t, centroids) to `log`."""
    return lambda step: log((run_id, step_offset + step.t, step.centroids))


def ended_with(run: Run, outcome: FitResult | Exception) -> Run:
    """Return a copy of `run` with its end time and either its fit results or its error."""
    if isinstance(outcome, Exception):
        return replace(
            run, ended=datetime.now(), error=f"{type(outcome).__name__}: {outcome}"
        )
    details = run.details | {
        "features": list(outcome.centroids.features),
        "seed_ids": list(outcome.seed_ids),
        "members": outcome.sums.members.tolist(),
        "n_rows": outcome.sums.n_rows,
        "updates": outcome.n_steps,
        "converged": outcome.converged,
    }
    results = {
        "centroids": outcome.centroids,
        "score": outcome.sums.score,
        "details": details,
    }
    return replace(run, ended=datetime.now(), **results)


def filter_complete_steps(history_df: DataFrame) -> DataFrame:
    """Deduplicate a centroid history and drop steps missing any of their run's centroids.

    Adds `last_t`, the run's latest complete step.
    """
    run_window = Window.partitionBy("run_id")
    deduped_df = history_df.dropDuplicates(["run_id", "t", "cluster_id"]).repartition(
        "run_id"
    )
    n_logged = F.count("*").over(Window.partitionBy("run_id", "t"))
    n_expected = F.size(F.collect_set("cluster_id").over(run_window))
    complete_df = deduped_df.withColumn("_complete", n_logged == n_expected).filter(
        "_complete"
    )
    return complete_df.drop("_complete").withColumn(
        "last_t", F.max("t").over(run_window)
    )


def resume_stopped_runs(
    history_df: DataFrame,
    records_df: DataFrame,
    data: TrainingSet,
    store: RunStore,
    experiment: str,
    max_iter: int,
) -> DataFrame:
    """Resume k-means runs that have a history but no run record, using shared data passes.

    Each run continues from its last complete step until it converges or reaches step `max_iter`.
    Existing steps, new steps and finished runs (with `resumed_from` in their details) are written
    to `store`. Runs already recorded in `store` are skipped. Returns the `run_id` of all stopped
    runs. Models are loaded in batches that fit the model budget to bound memory use.
    """
    experiment_id = store.open_experiment(experiment)
    steps_df = stage(filter_complete_steps(history_df))
    store.histories["kmeans"].append(steps_df.drop("last_t"))
    stopped_df = (
        steps_df.filter("t = last_t")
        .drop("last_t")
        .join(records_df, "run_id", "left_anti")
    )
    checkpoints_df = stopped_df.withColumn("run_id", F.struct("run_id", "t"))

    for checkpoints in load_model_batches(checkpoints_df, "run_id"):
        existing_runs, resumed_runs, loops = (
            store.load([run_id for run_id, _ in checkpoints]),
            {},
            {},
        )
        with store.history_log("kmeans") as log:
            for (run_id, t), centroids in checkpoints.items():
                if run_id in existing_runs:
                    continue
                params = {
                    "model_name": "kmeans",
                    "k": len(centroids),
                    "maxIter": max_iter,
                }
                resumed_runs[run_id] = Run(
                    experiment_id, run_id, params, details={"resumed_from": t}
                )
                on_step = make_step_logger(log, run_id, t)
                loops[run_id] = train_lloyd(
                    centroids.aligned_with(data.features), max_iter - t, on_step
                )
            fit_results = run_training_loops(data.blocks, loops)
        finished_runs = [
            ended_with(resumed_runs[run_id], fit) for run_id, fit in fit_results.items()
        ]
        if finished_runs:
            store.record(finished_runs)
    return stopped_df.select("run_id").distinct()


def _get_resume_point(
    history: AppendOnlyTable, run_id: str
) -> tuple[int, Centroids] | None:
    """Return the step before the last complete one, so resuming repeats the convergence check."""
    if not history.exists():
        return None
    steps_df = filter_complete_steps(history.read().filter(F.col("run_id") == run_id))
    for models in load_model_batches(
        steps_df.filter("t = last_t - 1").drop("last_t"), "t"
    ):
        return models.popitem()
    return None
