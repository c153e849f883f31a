"""Self-organizing maps (SOMs) with full-batch or random mini-batch training."""

import logging
import math
from collections.abc import Generator, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmap.centroids import Centroids
from hearthmap.errors import SettingsError, require_count, require_one_of
from hearthmap.functions import schedules, sql
from hearthmap.functions.distance import MAP_METRICS
from hearthmap.functions.lattice import Lattice
from hearthmap.functions.schedules import Schedule
from hearthmap.operators.blocks import FeatureBlocks
from hearthmap.operators.minibatches import STEP_COLUMN, sample_minibatches
from hearthmap.operators.passes import (
    ClusterSums,
    FitResult,
    PassRequest,
    TrainingStep,
    TrainingLoop,
    run_training_loop,
)
from hearthmap.operators.sampling import RandomSampler
from hearthmap.operators.totals import compute_cluster_sums_uncached
from hearthmap.operators.training import StepCallback, Trainer, TrainingSet
from hearthmap.sources.scratch import Workspace

_log = logging.getLogger(__name__)

# Number of steps whose mini-batches are cached together.
_STEPS_PER_LOAD = 32


@dataclass(frozen=True)
class SelfOrganizingMap(Trainer):
    """Trainer for a `width` by `height` self-organizing map with zero-based node ids.

    Training runs `max_iter` full-batch steps with no convergence check. If `batch_size` is set,
    each step uses a new random mini-batch, and training runs for the equivalent of `max_iter`
    epochs. `lr_func` and `sigma_func` are the decay schedules for the learning rate and the radius:
    either a name from `schedules.SCHEDULES` or a function of (step, total steps).
    """

    width: int
    height: int
    max_iter: int = 5
    sigma: float = 1.0
    lr: float = 1.0
    topology: str = "rectangular"
    metric: str = "euclidean"
    lr_func: str | Schedule = "step"
    sigma_func: str | Schedule = "step"
    batch_size: int | None = None

    def __post_init__(self):
        super().__post_init__()
        Lattice(self.width, self.height, self.topology)
        require_one_of("metric", self.metric, MAP_METRICS)
        schedules.resolve_schedule(self.lr_func)
        schedules.resolve_schedule(self.sigma_func)
        require_count("max_iter", self.max_iter, 0)
        if self.batch_size is not None:
            require_count("batch_size", self.batch_size, 1)
        if not (0 <= self.sigma < math.inf and 0 <= self.lr < math.inf):
            raise SettingsError("sigma and lr must be finite and not negative")

    @classmethod
    def on(cls, lattice: Lattice, **settings) -> "SelfOrganizingMap":
        """Create a SOM with the dimensions and topology of `lattice`."""
        return cls(lattice.width, lattice.height, topology=lattice.topology, **settings)

    @property
    def lattice(self) -> Lattice:
        return Lattice(self.width, self.height, self.topology)

    @property
    def cluster_ids(self) -> range:
        return range(self.lattice.size)

    def training(
        self, start: Centroids, on_step: StepCallback | None = None, steps_done: int = 0
    ) -> TrainingLoop:
        return self._training(start, on_step, steps_done, scores_steps=True)

    def lean_training(
        self, start: Centroids, on_step: StepCallback | None = None, steps_done: int = 0
    ) -> TrainingLoop:
        return self._training(start, on_step, steps_done, scores_steps=False)

    def _training(
        self,
        start: Centroids,
        on_step: StepCallback | None,
        steps_done: int,
        scores_steps: bool,
    ) -> TrainingLoop:
        if self.batch_size is not None:
            raise SettingsError(
                "a mini-batch map cannot share passes; fit it on its own"
            )
        steps = range(steps_done, self.max_iter)
        nodes = self._nodes(start)
        nodes = yield from self._steps(
            nodes, steps, self.max_iter, on_step, scores_steps
        )
        return FitResult(nodes, (yield PassRequest(nodes)), self.max_iter)

    def params(self) -> dict:
        return {
            "model_name": "som",
            "w": self.width,
            "h": self.height,
            "maxIter": self.max_iter,
            "sigma": self.sigma,
            "lr": self.lr,
            "topology": self.topology,
            "activation_distance": self.metric,
            "lr_func": schedules.label(self.lr_func),
            "sigma_func": schedules.label(self.sigma_func),
            "batchSize": self.batch_size,
            "seed": self.seed,
            "seeding": self.seeding,
        }

    def identity(self) -> dict:
        """Return the parameters plus schedule factors, since custom schedules may share a name."""
        steps = range(self.max_iter)
        funcs = (self.lr_func, self.sigma_func)
        factors = [
            [schedules.get_schedule_factor(func, t, self.max_iter) for t in steps]
            for func in funcs
        ]
        return self.params() | {"factors": factors}

    def _train(
        self,
        data: TrainingSet,
        start: Centroids,
        on_step: StepCallback | None,
        steps_done: int,
    ) -> FitResult:
        if self.batch_size is None:
            return super()._train(data, start, on_step, steps_done)
        nodes = self._nodes(start)
        sampler = RandomSampler(
            data.table, data.id_column, data.table.count(), self.seed
        )
        total_steps = self.max_iter * sampler.n_rows / self.batch_size
        steps = range(steps_done, math.ceil(total_steps))
        with Workspace(data.table.sparkSession) as workspace:
            for chunk_steps, chunk_df in self._batches(sampler, steps, workspace):
                with FeatureBlocks(chunk_df, data.features, [STEP_COLUMN]) as blocks:
                    nodes = run_training_loop(
                        blocks, self._steps(nodes, chunk_steps, total_steps, on_step)
                    )
        return FitResult(
            nodes, compute_cluster_sums_uncached(data.table, nodes), steps.stop
        )

    def _nodes(self, start: Centroids) -> Centroids:
        self.lattice.require_nodes(start)
        return start.under(self.metric)

    def _steps(
        self,
        nodes: Centroids,
        steps: Sequence[int],
        total_steps: float,
        on_step: StepCallback | None,
        scores_steps: bool = True,
    ) -> Generator[PassRequest, ClusterSums, Centroids]:
        for t in steps:
            part = 0 if self.batch_size is None else t
            sums = yield PassRequest(nodes, part=part, needs_distances=scores_steps)
            rate = self.lr * schedules.get_schedule_factor(self.lr_func, t, total_steps)
            sigma = self.sigma * schedules.get_schedule_factor(
                self.sigma_func, t, total_steps
            )
            nodes = update_nodes(nodes, sums, self.lattice.influence(sigma), rate)
            _log.info(
                "step %d on %d rows: rate %.4f, sigma %.4f",
                t + 1,
                sums.n_rows,
                rate,
                sigma,
            )
            if on_step:
                on_step(TrainingStep(t + 1, nodes, sums))
        return nodes

    def _batches(
        self, sampler: RandomSampler, steps: range, workspace: Workspace
    ) -> Iterator[tuple[list[int], DataFrame]]:
        """Sample and stage all mini-batches up front, then yield (steps, rows) in chunks."""
        if not steps:
            return
        batches_df = sample_minibatches(
            sampler, min(self.batch_size, sampler.n_rows), steps.stop, workspace
        )
        chunked_df = batches_df.withColumn(
            "_load", F.expr(f"{STEP_COLUMN} DIV {_STEPS_PER_LOAD}")
        )
        staged_df = workspace.stage(
            chunked_df.hint("rebalance", "_load"), partition_by=["_load"]
        )
        for chunk_id, chunk_steps in groupby(steps, lambda t: t // _STEPS_PER_LOAD):
            yield list(chunk_steps), staged_df.filter(F.col("_load") == chunk_id)


def update_nodes(
    nodes: Centroids, sums: ClusterSums, influence: np.ndarray, rate: float
) -> Centroids:
    """Update each node by `rate` times the mean of influence * (row - node) over all rows.

    Rows with the same best matching unit (BMU) have the same influence, so only their count and
    sum are needed. The update is normalized by the total row count rather than the summed
    influence, so nodes with few rows receive small updates.
    """
    if not sums.n_rows:
        return nodes
    bmu_totals = np.column_stack([sums.members, sums.feature_sums])
    update_terms = rate * (np.einsum("wn,wf->nf", influence, bmu_totals) / sums.n_rows)
    return nodes.moved_to(
        nodes.weights * (1 - update_terms[:, :1]) + update_terms[:, 1:]
    )


def build_influence_table(
    spark: SparkSession, nodes: Centroids, lattice: Lattice, sigmas: Sequence[float]
) -> DataFrame:
    """Compute the influence of each best matching unit `bmu_id` on node `cluster_id`, per sigma.

    `grid_distance` is the squared lattice distance, and `weights` belong to node `cluster_id`.
    """
    lattice.require_nodes(nodes)
    pairs_df = spark.range(lattice.size**2).selectExpr(
        f"explode({sql.array_literal(sigmas, 'double')}) AS sigma",
        f"int(id DIV {lattice.size}) AS bmu_id",
        f"int(id % {lattice.size}) AS cluster_id",
    )
    bmu, node = F.col("bmu_id"), F.col("cluster_id")
    squared_distance = sum(
        (axis(bmu) - axis(node)) ** 2 for axis in (lattice.x, lattice.y)
    )
    gaussian = "exp(-grid_distance / (2 * sigma * sigma))"
    return pairs_df.withColumn("grid_distance", squared_distance).selectExpr(
        "*",
        f"IF(sigma > 0, {gaussian}, double(grid_distance = 0)) AS influence_rate",
        f"{sql.matrix(nodes.weights)}[cluster_id] AS weights",
    )
