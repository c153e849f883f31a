"""Uniform sampling without replacement, either to an exact size or to an error tolerance.

Each draw orders the rows by a hash of (seed, draw number, id) and takes the first N. The result
is independent of row order and partitioning, and is deterministic across task retries. Different
draw numbers give independent samples. Ids must be unique.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hearthmap.errors import InputError
from hearthmap.functions import sql

_LOWEST_KEY = -(1 << 63)
_HIGHEST_KEY = (1 << 63) - 1
_HISTOGRAM_BITS = 16

# Maximum probability that the error of a sample mean exceeds the tolerance.
_FAILURE_PROBABILITY = 1e-6


@dataclass(frozen=True)
class RandomSampler:
    """Seeded, hash-based sampler for a table of `n_rows` rows."""

    table: DataFrame
    id_column: str
    n_rows: int
    seed: int

    def first_rows(
        self, sizes: dict[int, int], exprs: Sequence[str]
    ) -> dict[int, list[Row]]:
        """Collect the SQL `exprs` for the first `sizes[draw]` rows of each draw in a shared scan.

        Rows are prefiltered by hash key, so only likely candidates are shuffled and collected.
        """
        max_size = max(sizes.values())
        self._require_rows(max_size)
        key_exprs = ", ".join(self._key(str(draw)) for draw in sizes)
        row_expr = f"struct({', '.join(exprs)}) AS row"
        keyed_df = self.table.selectExpr(f"array({key_exprs}) AS keys", row_expr)
        expected_rows = 2 * max_size + 64
        while True:
            cutoff = self._key_at(expected_rows / self.n_rows)
            filtered_df = keyed_df.where(F.array_min("keys") <= cutoff)
            candidates = filtered_df.dropDuplicates(["keys"]).collect()
            samples = {}
            for index, (draw, size) in enumerate(sizes.items()):
                draw_candidates = [
                    row for row in candidates if row.keys[index] <= cutoff
                ]
                draw_candidates.sort(key=lambda row, index=index: row.keys[index])
                samples[draw] = [candidate.row for candidate in draw_candidates[:size]]
            if all(len(samples[draw]) == size for draw, size in sizes.items()):
                return samples
            if cutoff == _HIGHEST_KEY:
                raise InputError(
                    f"{self.id_column} has fewer than {max_size} different values"
                )
            expected_rows *= 8

    def membership(self, size: int, draws: Sequence[int]) -> dict[int, str]:
        """Return a SQL predicate for each draw that matches exactly `size` rows.

        Key histograms locate the size-th smallest key, reading only ids and avoiding a table sort.
        The first histogram covers just the likely key range, so one pass is often enough.
        """
        self._require_rows(size)
        if size in (0, self.n_rows):
            return dict.fromkeys(draws, "true" if size else "false")
        margin = 6 * math.sqrt(size) + 16
        key_range = tuple(
            self._key_at((size + sign * margin) / self.n_rows) for sign in (-1, 1)
        )
        search_bounds = dict.fromkeys(draws, key_range)
        cutoffs = {}
        while search_bounds:
            bins = self._histogram(search_bounds)
            for draw in list(search_bounds):
                draw_bins = bins[bins["draw"] == draw].sort_values("bin")
                cumulative_counts = draw_bins["n"].cumsum().to_numpy()
                index = int(np.searchsorted(cumulative_counts, size))
                low = int(draw_bins["low"].iloc[index])
                high = int(draw_bins["high"].iloc[index])
                search_bounds[draw] = (low, high)
                if cumulative_counts[index] == size or low == high:
                    cutoffs[draw] = search_bounds.pop(draw)[1]
        return {draw: f"{self._key(str(draw))} <= {cutoffs[draw]}L" for draw in draws}

    def _histogram(self, bounds: dict[int, tuple[int, int]]) -> pd.DataFrame:
        """Build each draw's key histogram within its bounds, plus underflow and overflow bins."""
        entries = []
        for draw, (low, high) in bounds.items():
            shift = max(0, (high - low).bit_length() - _HISTOGRAM_BITS)
            entries.append(f"struct({draw}, {low}L, {high}L, {shift})")
        exploded_df = self.table.selectExpr(
            sql.name(self.id_column),
            f"inline(array({', '.join(entries)})) AS (_draw, _low, _high, _shift)",
        )
        binned_df = exploded_df.withColumn(
            "_key", F.expr(self._key("_draw"))
        ).selectExpr(
            "_draw AS draw",
            "_key",
            f"CASE WHEN _key < _low THEN {_LOWEST_KEY}L WHEN _key > _high THEN {_HIGHEST_KEY}L "
            "ELSE shiftright(_key, _shift) END AS bin",
        )
        min_max_aggs = F.min("_key").alias("low"), F.max("_key").alias("high")
        histogram_df = binned_df.groupBy("draw", "bin").agg(
            F.count("*").alias("n"), *min_max_aggs
        )
        return histogram_df.toArrow().to_pandas()

    def _key(self, draw_expr: str) -> str:
        return f"xxhash64({int(self.seed)}L, {draw_expr}, {sql.name(self.id_column)})"

    def _require_rows(self, size: int) -> None:
        if size > self.n_rows:
            raise InputError(f"cannot draw {size} rows from a table with {self.n_rows}")

    @staticmethod
    def _key_at(quantile: float) -> int:
        """Return the expected hash key at the given quantile."""
        return max(
            _LOWEST_KEY, min(_HIGHEST_KEY, _LOWEST_KEY + int(quantile * (1 << 64)))
        )


def sample_size(tolerance: float) -> int:
    """Return the Hoeffding sample size to estimate a mean of [0, 1] values within `tolerance`."""
    return math.ceil(math.log(2 / _FAILURE_PROBABILITY) / (2 * tolerance**2))


def uniform_hash_sql(id_column: str, seed: int) -> str:
    """Return a SQL expression that hashes the row id to a deterministic uniform value in [0, 1]."""
    return f"(xxhash64({int(seed)}L, {sql.name(id_column)}) / {2.0**64}D + 0.5)"


def sample_for_estimate(
    df: DataFrame, id_column: str, n_rows: int, tolerance: float, seed: int = 0
) -> DataFrame:
    """Return a deterministic sample that estimates any [0, 1] score's mean within `tolerance`."""
    fraction = sample_size(tolerance) / max(1, n_rows)
    return (
        df
        if fraction >= 1
        else df.where(f"{uniform_hash_sql(id_column, seed)} < {fraction}")
    )
