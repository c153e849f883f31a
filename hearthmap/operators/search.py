"""SOM hyperparameter search that maximizes silhouette; concurrent trials share each data pass."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np

from hearthmap.centroids import Centroids
from hearthmap.errors import InputError, require_count
from hearthmap.functions.distance import MAP_METRICS
from hearthmap.functions.lattice import TOPOLOGIES
from hearthmap.functions.schedules import SCHEDULES
from hearthmap.operators.experiments import ended_with, trainer_for
from hearthmap.operators.passes import SharedPassScheduler, TrainingStep, TrainingLoop
from hearthmap.operators.seeding import Seeds
from hearthmap.operators.training import StepCallback, Trainer, TrainingSet
from hearthmap.sources.runs import (
    FLUSH_SECONDS,
    RunCheckpoint,
    Run,
    RunStore,
    buffered,
    stable_id,
)

_log = logging.getLogger(__name__)

# Guided search starts after this many scored trials and treats this top fraction as the good set.
_RANDOM_TRIALS = 8
_GOOD_TRIAL_FRACTION = 0.25

# For each parameter, evaluate densities on a random pool and select the best of a few candidates.
_POOL_SIZE = 256
_CANDIDATES = 8

_MAX_SAMPLING_ATTEMPTS = 100
_DRAWS_PER_SCAN = 32


@dataclass(frozen=True)
class SearchSpace:
    """SOM hyperparameters, named as in run records: inclusive (low, high) ranges or choices."""

    w: tuple[int, int] = (2, 6)
    h: tuple[int, int] = (2, 6)
    maxIter: tuple[int, int] = (15, 30)
    sigma: tuple[float, float] = (0.0, 0.75)
    lr: tuple[float, float] = (1.0, 1.0)
    topology: tuple[str, ...] = TOPOLOGIES
    activation_distance: tuple[str, ...] = MAP_METRICS
    lr_func: tuple[str, ...] = tuple(SCHEDULES)
    sigma_func: tuple[str, ...] = tuple(SCHEDULES)

    def draw(self, rng: np.random.Generator) -> dict:
        """Sample parameters uniformly at random."""
        return {key: self._pool(key, rng, 1).item() for key in asdict(self)}

    def propose(self, scored_runs: Sequence[Run], rng: np.random.Generator) -> dict:
        """Propose parameters that are more likely under the top-scoring runs than under the rest.

        Applies the tree-structured Parzen estimator (TPE) of Bergstra et al. (2011) to each
        parameter independently. Falls back to random sampling until enough runs have been scored.
        """
        if len(scored_runs) < _RANDOM_TRIALS:
            return self.draw(rng)
        ranked = sort_by_score(scored_runs)
        n_good = math.ceil(_GOOD_TRIAL_FRACTION * len(scored_runs))
        proposal = {}
        for key in asdict(self):
            pool = self._pool(key, rng, _POOL_SIZE)
            observed = np.array([run.params[key] for run in ranked])
            good_density = _estimate_density(pool, observed[:n_good])
            bad_density = _estimate_density(pool, observed[n_good:])
            candidates = rng.choice(
                len(pool), _CANDIDATES, p=good_density / good_density.sum()
            )
            proposal[key] = pool[
                candidates[(good_density / bad_density)[candidates].argmax()]
            ].item()
        return proposal

    def _pool(self, key: str, rng: np.random.Generator, size: int) -> np.ndarray:
        options = getattr(self, key)
        if isinstance(options[0], str):
            return rng.choice(options, size)
        if key in ("sigma", "lr"):
            return rng.uniform(*options, size)
        return rng.integers(*options, size, endpoint=True)


@dataclass(frozen=True)
class MapSearch:
    """A search over `n_trials` tracked SOM trials, with up to `concurrency` sharing each data pass.

    A trial starts as soon as another finishes. If `guided`, parameters are proposed from earlier
    scores, so low concurrency gives better-informed proposals; otherwise they are random and high
    concurrency is cheaper. `fixed_trials` adds baseline trials, such as k-means models, specified
    by their parameters in run-record format.
    """

    space: SearchSpace = SearchSpace()
    n_trials: int = 30
    concurrency: int = 30
    guided: bool = False
    seed: int = 0
    flush_seconds: float = FLUSH_SECONDS
    fixed_trials: Sequence[Mapping] = ()

    def __post_init__(self):
        require_count("n_trials", self.n_trials, 1)
        require_count("concurrency", self.concurrency, 1)

    def run(self, data: TrainingSet, store: RunStore, experiment: str) -> list[Run]:
        """Run all trials under one parent run and return them in trial order.

        A failed trial is recorded with its error and the search continues. Running trials are
        checkpointed every `flush_seconds` and on error, so a restarted search skips completed
        trials and checkpointed steps. Every k-means update is appended to the history.
        """
        data.require_recordable()
        experiment_id = store.open_experiment(experiment)
        settings = {
            "space": asdict(self.space),
            "guided": self.guided,
            "seed": self.seed,
        }
        fixed_params = dict(enumerate(map(dict, self.fixed_trials), self.n_trials))
        if fixed_params:
            settings["fixed_trials"] = fixed_params
        trials = range(self.n_trials + len(fixed_params))
        parent_id = stable_id(experiment_id, settings, data.fingerprint)
        store.record_parent(experiment_id, parent_id, settings)
        run_ids = [stable_id(parent_id, trial) for trial in trials]
        runs = {run.details["trial"]: run for run in store.load(run_ids).values()}
        pending = [trial for trial in trials if trial not in runs]
        checkpoints = store.load_progress([run_ids[trial] for trial in pending])
        running, seeds, kmeans_steps = {}, {}, []

        def start_trial(n: int, trial_seeds: Seeds) -> None:
            checkpoint = checkpoints.get(run_ids[n])
            other_runs = [
                run
                for trial, run in (runs | running).items()
                if trial not in fixed_params
            ]
            params = (
                checkpoint.params
                if checkpoint
                else fixed_params.get(n) or self._new_params(n, other_runs)
            )

            def record_step(step: TrainingStep) -> None:
                checkpoints[run_ids[n]] = RunCheckpoint(
                    params, step.t, step.centroids.weights
                )
                if params["model_name"] == "kmeans":
                    kmeans_steps.append((run_ids[n], step.t, step.centroids))

            running[n] = Run(experiment_id, run_ids[n], params, parent_id, {"trial": n})
            scheduler.add(n, _train_trial(params, trial_seeds, checkpoint, record_step))

        def flush(finished_by_pass: Sequence[Sequence[Run]]) -> None:
            store.append_history("kmeans", kmeans_steps)
            kmeans_steps.clear()
            if finished_runs := [
                run for pass_runs in finished_by_pass for run in pass_runs
            ]:
                store.record(finished_runs)
            store.save_progress(checkpoints)

        with data.blocks.patterned() as blocks, buffered(
            flush, self.flush_seconds
        ) as after_pass:
            scheduler = SharedPassScheduler(blocks)
            while pending or running:
                while pending and len(running) < self.concurrency:
                    seeds = seeds or self._seed_rows(data, pending[:_DRAWS_PER_SCAN])
                    n = pending.pop(0)
                    start_trial(n, seeds.pop(n))
                outcomes = scheduler.advance()
                for n, outcome in outcomes.items():
                    runs[n] = ended_with(running.pop(n), outcome)
                    checkpoints.pop(run_ids[n], None)
                    _log.info(
                        "trial %d %s: %s",
                        n,
                        runs[n].params,
                        runs[n].error or runs[n].score,
                    )
                after_pass([runs[n] for n in outcomes])
        return [runs[trial] for trial in trials]

    def _seed_rows(self, data: TrainingSet, trials: Sequence[int]) -> dict[int, Seeds]:
        """Sample enough seed rows per trial to initialize the largest model, in a single scan."""
        sizes = [
            len(_build_trainer(params).cluster_ids) for params in self.fixed_trials
        ]
        n_seeds = max(
            1, min(max([self.space.w[1] * self.space.h[1], *sizes]), data.n_rows)
        )
        return data.seed_rows(self.seed, dict.fromkeys(trials, range(n_seeds)))

    def _new_params(self, trial: int, other_runs: Sequence[Run]) -> dict:
        """Propose unused parameters, accepting a duplicate if all sampling attempts collide."""
        rng = np.random.default_rng((self.seed, trial))
        scored_runs = [
            run for run in other_runs if self.guided and run.score is not None
        ]
        for _ in range(_MAX_SAMPLING_ATTEMPTS):
            params = self.space.propose(scored_runs, rng) | {"model_name": "som"}
            if all(params != run.params for run in other_runs):
                break
        return params


def sort_by_score(runs: Sequence[Run]) -> list[Run]:
    """Sort runs by descending score, with unscored runs last. The sort is stable."""
    return sorted(runs, key=lambda run: math.inf if run.score is None else -run.score)


def _build_trainer(params: Mapping) -> Trainer:
    return trainer_for(params.get("model_name"), params)


def _train_trial(
    params: Mapping,
    seeds: Seeds,
    checkpoint: RunCheckpoint | None,
    on_step: StepCallback,
) -> TrainingLoop:
    """Resume training from `checkpoint` if given; otherwise initialize from the first seed rows."""
    trainer = _build_trainer(params)
    n_clusters = len(trainer.cluster_ids)
    sampled = seeds.centroids
    if n_clusters > len(sampled):
        raise InputError(
            f"cannot seed {n_clusters} nodes from a table with {len(sampled)} rows"
        )
    weights, steps_done = (
        (checkpoint.weights, checkpoint.t)
        if checkpoint
        else (sampled.weights[:n_clusters], 0)
    )
    initial_centroids = Centroids(trainer.cluster_ids, weights, sampled.features)
    result = yield from trainer.lean_training(initial_centroids, on_step, steps_done)
    return replace(result, seed_ids=seeds.row_ids[:n_clusters])


def _estimate_density(pool: np.ndarray, observed: np.ndarray) -> np.ndarray:
    """Evaluate a mixture of a uniform prior and one kernel per observation at each pool value."""
    if pool.dtype.kind == "U" or not np.ptp(pool):
        kernels = (pool == observed[:, None]).astype(float)
    else:
        bandwidth = np.ptp(pool) / (2 + math.sqrt(len(observed)))
        kernels = np.exp(-0.5 * ((pool - observed[:, None]) / bandwidth) ** 2)
    normalizers = np.maximum(kernels.mean(axis=1, keepdims=True), 1 / len(pool))
    return (1 + (kernels / normalizers).sum(axis=0)) / (1 + len(observed))
