"""Sample any number of independent, exact-size minibatches in two table scans.

In each step, every row has a uniform random key and the batch is the rows with the lowest keys.
Only low keys matter, so instead of generating a key per step, each row skips a geometrically
distributed number of steps to its next low key. The cost therefore scales with the number of sampled
rows, not rows times steps. Sampling depends only on the seed and the row id, so task retries are
deterministic.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmap.functions import sql
from hearthmap.functions.hashing import splitmix64, uniform
from hearthmap.operators.joins import join_lookup
from hearthmap.operators.sampling import RandomSampler
from hearthmap.sources.scratch import Workspace

STEP_COLUMN = "_step"


def sample_minibatches(
    sampler: RandomSampler, batch_size: int, n_steps: int, workspace: Workspace
) -> DataFrame:
    """Sample `batch_size` rows per step, with the zero-based step number in `STEP_COLUMN`."""
    margin = 6 * math.sqrt(batch_size) + 16
    while True:
        lower_bound = (batch_size - margin) / sampler.n_rows
        upper_bound = min(1, (batch_size + margin) / sampler.n_rows)
        candidates_df = _get_batch_candidates(sampler, n_steps, upper_bound)
        cutoffs_df = workspace.stage(
            _compute_key_cutoffs(
                candidates_df, batch_size, sql.double_literal(lower_bound)
            )
        )
        if cutoffs_df.count() == n_steps:
            return (
                join_lookup(candidates_df, cutoffs_df, STEP_COLUMN)
                .filter("_key <= _cutoff")
                .drop("_key", "_cutoff")
            )
        margin *= 4


def _get_batch_candidates(
    sampler: RandomSampler, n_steps: int, upper_bound: float
) -> DataFrame:
    """Explode each row into one row per step in which its `_key` is below `upper_bound`."""
    log_skip_prob = math.log1p(-upper_bound) if upper_bound < 1 else -math.inf

    def generate_candidate_keys(hashes: pa.Array) -> pa.Array:
        state, row_indices, steps = (
            hashes.to_numpy(),
            np.arange(len(hashes)),
            np.full(len(hashes), -1.0),
        )
        chunks = []
        while len(row_indices):
            state = splitmix64(state)
            steps = steps + 1 + np.floor(np.log1p(-uniform(state)) / log_skip_prob)
            state, row_indices, steps = (
                array[steps < n_steps]
                for array in (splitmix64(state), row_indices, steps)
            )
            chunks.append(
                (row_indices, steps.astype(np.int64), uniform(state) * upper_bound)
            )
        row_indices, *fields = map(np.concatenate, zip(*chunks))
        order = np.argsort(row_indices, kind="stable")
        offsets = np.searchsorted(
            row_indices[order], np.arange(len(hashes) + 1)
        ).astype(np.int32)
        candidates = pa.StructArray.from_arrays(fields, [STEP_COLUMN, "_key"]).take(
            order
        )
        return pa.ListArray.from_arrays(offsets, candidates)

    # Marked nondeterministic only to stop Catalyst from duplicating the UDF in an inferred filter.
    keys_udf = F.arrow_udf(
        generate_candidate_keys, f"array<struct<{STEP_COLUMN}: long, _key: double>>"
    ).asNondeterministic()
    row_hash = F.xxhash64(F.lit(sampler.seed), F.col(sql.name(sampler.id_column)))
    return (
        sampler.table.withColumn("_low", keys_udf(row_hash))
        .select("*", F.inline("_low"))
        .drop("_low")
    )


def _compute_key_cutoffs(
    candidates_df: DataFrame, batch_size: int, lower_bound_sql: str
) -> DataFrame:
    """Find each step's `batch_size`-th lowest key. Keys up to the lower bound are counted, not sorted."""
    running_count_sql = f"sum(count) OVER (PARTITION BY {STEP_COLUMN} ORDER BY _cutoff)"
    return (
        candidates_df.groupBy(
            STEP_COLUMN, F.expr(f"greatest(_key, {lower_bound_sql})").alias("_cutoff")
        )
        .count()
        .withColumn("n_rows", F.expr(running_count_sql))
        .filter(
            f"n_rows >= {batch_size} AND n_rows - count < {batch_size} AND _cutoff > {lower_bound_sql}"
        )
        .drop("count")
    )
