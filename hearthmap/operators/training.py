"""Shared training data, centroid initialization and fit logic for k-means and SOMs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame

from hearthmap.centroids import Centroids
from hearthmap.errors import require_count, require_one_of
from hearthmap.functions import sql
from hearthmap.operators.blocks import FeatureBlocks
from hearthmap.operators.checks import (
    get_feature_columns,
    require_unique_ids,
    match_column_case,
)
from hearthmap.operators.passes import (
    FitResult,
    TrainingStep,
    TrainingLoop,
    run_training_loop,
    run_training_loops,
)
from hearthmap.operators.sampling import RandomSampler
from hearthmap.operators.seeding import (
    Seeds,
    compute_feature_bounds,
    sample_seeds_in_bounds,
)
from hearthmap.sources.models import require_unreserved_names

SEEDING_METHODS = ("rows", "box")

StepCallback = Callable[[TrainingStep], None]


@dataclass(frozen=True, kw_only=True)
class Trainer(ABC):
    """Base class for trainers and their hyperparameters.

    `seeding` initializes centroids from random rows or random points within the feature bounds.
    """

    seed: int = 0
    seeding: str = "rows"

    def __post_init__(self):
        require_count("seed", self.seed, 0)
        require_one_of("seeding", self.seeding, SEEDING_METHODS)

    @property
    @abstractmethod
    def cluster_ids(self) -> range:
        """The cluster ids of a newly initialized model."""

    @abstractmethod
    def training(
        self, start: Centroids, on_step: StepCallback | None = None, steps_done: int = 0
    ) -> TrainingLoop:
        """Return a training loop starting from `start`, the centroids after `steps_done` steps."""

    def lean_training(
        self, start: Centroids, on_step: StepCallback | None = None, steps_done: int = 0
    ) -> TrainingLoop:
        """Like `training`, for an `on_step` callback that does not need distances or scores."""
        return self.training(start, on_step, steps_done)

    @abstractmethod
    def params(self) -> dict:
        """Return the hyperparameters to store in the run record."""

    def identity(self) -> dict:
        """Return all settings that affect the result, to distinguish a retry from a new run."""
        return self.params()

    def fit(
        self,
        df: DataFrame,
        id_column: str,
        features: Sequence[str] | None = None,
        start: Centroids | None = None,
        on_step: StepCallback | None = None,
    ) -> FitResult:
        """Train on `features`, defaulting to those of `start` or else all non-id columns.

        If `start` is given, warm-start from those centroids and preserve their ids.
        """
        if features is None and start is not None:
            features = start.features
        with TrainingSet(df, id_column, features) as dataset:
            return self.fit_on(dataset, start, on_step)

    def fit_on(
        self,
        dataset: "TrainingSet",
        start: Centroids | None = None,
        on_step: StepCallback | None = None,
        resume: tuple[int, Centroids] | None = None,
    ) -> FitResult:
        """Fit on a `TrainingSet`. `resume` is a (step, centroids) checkpoint of the same fit."""
        seeds = (
            dataset.seeds({0: self})[0]
            if start is None
            else Seeds(start.select(dataset.features))
        )
        steps_done, centroids = resume or (0, seeds.centroids)
        result = self._train(
            dataset, centroids.select(dataset.features), on_step, steps_done
        )
        return replace(result, seed_ids=seeds.row_ids)

    def _train(
        self,
        dataset: "TrainingSet",
        start: Centroids,
        on_step: StepCallback | None,
        steps_done: int,
    ) -> FitResult:
        return run_training_loop(
            dataset.blocks, self.training(start, on_step, steps_done)
        )


class TrainingSet:
    """Context manager that lazily validates and caches a feature table for reuse across fits.

    `part` is a SQL expression for each row's subset number (e.g. its fold), used to train on
    only some of the rows.
    """

    def __init__(
        self,
        df: DataFrame,
        id_column: str,
        features: Sequence[str] | None = None,
        part: str = "0",
    ):
        df = match_column_case(df, [id_column, *(features or ())])
        self.id_column = id_column
        self.features = tuple(
            get_feature_columns(df, id_column) if features is None else features
        )
        self.table = df.selectExpr(*sql.names([id_column, *self.features]))
        self._tag = f"xxhash64({sql.name(id_column)})"
        self._part = part
        self._opened = ExitStack()

    def __enter__(self) -> "TrainingSet":
        return self

    def __exit__(self, *error) -> None:
        self._opened.close()

    @cached_property
    def blocks(self) -> FeatureBlocks:
        blocks = FeatureBlocks(self.table, self.features, [self._part], self._tag)
        return self._opened.enter_context(blocks)

    @property
    def n_rows(self) -> int:
        return self.blocks.n_rows

    @property
    def fingerprint(self) -> tuple:
        """A fingerprint of the features and rows, independent of row order."""
        return self.features, self.n_rows, self.blocks.checksum

    def require_recordable(self) -> None:
        """Fail before training on reserved feature names or non-unique ids.

        Runs on such a table could not be stored or uniquely identified.
        """
        require_unreserved_names(self.features)
        require_unique_ids(self.table, self.id_column)

    def draws(self, seed: int) -> RandomSampler:
        return RandomSampler(self.table, self.id_column, self.n_rows, seed)

    def seed_rows(
        self, seed: int, cluster_ids: Mapping[int, range]
    ) -> dict[int, Seeds]:
        """Sample one row per cluster for each sample id. Only ids are read from the table."""
        return self.drawn_rows(self.draws(seed), cluster_ids)

    def drawn_rows(
        self, sampler: RandomSampler, cluster_ids: Mapping[int, range]
    ) -> dict[int, Seeds]:
        """Like `seed_rows`, using a sampler over any subset of the rows."""
        sample_sizes = {sample_id: len(ids) for sample_id, ids in cluster_ids.items()}
        samples = sampler.first_rows(
            sample_sizes, [sql.name(self.id_column), self._tag]
        )
        vectors = self.blocks.vectors(
            id_hash for rows in samples.values() for _, id_hash in rows
        )
        seeds = {}
        for sample_id, rows in samples.items():
            row_ids, weights = zip(
                *((row_id, vectors[id_hash]) for row_id, id_hash in rows)
            )
            seeds[sample_id] = Seeds(
                Centroids(cluster_ids[sample_id], weights, self.features), row_ids
            )
        return seeds

    def seeds(self, trainers: Mapping[int, Trainer]) -> dict[int, Seeds]:
        """Initialize centroids independently per trainer; those with the same seed share a scan."""
        seeds, requests_by_seed, bounds = {}, {}, None
        for sample_id, trainer in trainers.items():
            if trainer.seeding == "rows":
                requests_by_seed.setdefault(trainer.seed, {})[
                    sample_id
                ] = trainer.cluster_ids
            else:
                bounds = bounds or compute_feature_bounds(self.table, self.features)
                seeds[sample_id] = sample_seeds_in_bounds(
                    bounds, trainer.cluster_ids, (trainer.seed, sample_id)
                )
        for seed, cluster_ids in requests_by_seed.items():
            seeds |= self.seed_rows(seed, cluster_ids)
        return seeds

    def fit_all(
        self,
        trainers: Sequence[Trainer],
        start: Centroids | None = None,
        on_steps: Sequence[StepCallback] | None = None,
    ) -> list[FitResult]:
        """Fit full-batch trainers together, using only as many data passes as the longest fit."""
        trainers_by_index = dict(enumerate(trainers))
        if start is None:
            seeds = self.seeds(trainers_by_index)
        else:
            seeds = dict.fromkeys(trainers_by_index, Seeds(start.select(self.features)))
        loops = {
            i: trainer.training(seeds[i].centroids, on_steps and on_steps[i])
            for i, trainer in trainers_by_index.items()
        }
        results = run_training_loops(self.blocks, loops)
        return [
            replace(results[i], seed_ids=seeds[i].row_ids) for i in trainers_by_index
        ]
