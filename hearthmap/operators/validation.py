"""K-fold cross-validation for k-means: hold out one fold, train on the rest, score the holdout.

Each row is cached once, keyed by fold, and the models for every k and fold share each data pass.
"""

from collections.abc import Generator, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmap.errors import require_count
from hearthmap.functions import sql
from hearthmap.operators.kmeans import train_lloyd
from hearthmap.operators.passes import (
    ClusterSums,
    FitResult,
    PassRequest,
    run_training_loops,
)
from hearthmap.operators.sampling import RandomSampler
from hearthmap.operators.seeding import Seeds
from hearthmap.operators.training import TrainingSet


class ValidationResult(NamedTuple):
    """The fit on the training folds and its cluster sums on the holdout fold."""

    fit: FitResult
    holdout: ClusterSums


def cross_validate(
    df: DataFrame,
    id_column: str,
    k_values: Sequence[int],
    n_folds: int = 5,
    max_iter: int | None = None,
    seed: int = 0,
) -> dict[tuple[int, int], ValidationResult]:
    """Return a validation result per (k, fold). A row's fold is its integer id modulo `n_folds`.

    Initial centroids are sampled from the training rows only; any k that exceeds the number of
    training rows is skipped.
    """
    require_count("n_folds", n_folds, 2)
    fold_expr = f"pmod({sql.name(id_column)}, {n_folds})"

    def validate_fold(
        seeds: Seeds, fold: int
    ) -> Generator[PassRequest, ClusterSums, ValidationResult]:
        train_folds = tuple(i for i in range(n_folds) if i != fold)
        result = yield from train_lloyd(seeds.centroids, max_iter, part=train_folds)
        holdout = yield PassRequest(result.centroids, part=fold)
        return ValidationResult(replace(result, seed_ids=seeds.row_ids), holdout)

    with TrainingSet(df, id_column, part=fold_expr) as dataset:
        fold_sizes = dict(dataset.table.groupBy(F.expr(fold_expr)).count().collect())
        loops = {}
        for fold in range(n_folds):
            n_train_rows = dataset.n_rows - fold_sizes.get(fold, 0)
            train_df = dataset.table.filter(f"{fold_expr} != {fold}")
            sampler = RandomSampler(
                train_df, id_column, n_train_rows, seed * n_folds + fold
            )
            if cluster_ids := {
                k: range(1, k + 1) for k in k_values if k <= n_train_rows
            }:
                for k, seeds in dataset.drawn_rows(sampler, cluster_ids).items():
                    loops[k, fold] = validate_fold(seeds, fold)
        return run_training_loops(dataset.blocks, loops)
