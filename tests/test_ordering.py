"""Test ranking, lookup joins and sampling on skewed data where one key has a third of the rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthmap import InputError
from hearthmap.operators import ordering
from hearthmap.operators.joins import join_lookup
from hearthmap.operators.sampling import RandomSampler
from tests.support import assert_same_rows

N_ROWS = 6000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with half its rows in one group and a third in one (group, value) pair."""
    rng = np.random.default_rng(1)
    values = [None, math.nan, math.inf, -0.0, 0.0, *rng.normal(size=900).tolist()]
    rows = [(n, "hot", 1.5) for n in range(N_ROWS // 3)]
    for n in range(len(rows), N_ROWS):
        group = ["hot", None, "", f"small {n % 300}"][rng.integers(4)]
        rows.append((n, group, values[rng.integers(len(values) if n % 2 else 5)]))
    return spark.createDataFrame(rows, "id long, team string, x double").cache()


def test_hot_key_is_split_across_range_buckets(skewed):
    bucket_counts_df = (
        ordering.assign_range_buckets(skewed, ["team", "x", "id"])
        .groupBy(ordering.RANGE_COLUMN)
        .count()
    )
    assert max(row["count"] for row in bucket_counts_df.collect()) < N_ROWS / 12


@pytest.mark.parametrize("groups", [[], ["team"]])
def test_dense_rank_matches_window_function(skewed, groups):
    bucketed_df = ordering.assign_range_buckets(skewed, [*groups, "x", "id"])
    actual_df = ordering.dense_rank(bucketed_df, "x", groups).select(
        "id", "rank", "n_ranks"
    )
    partition_clause = "PARTITION BY team" if groups else ""
    ranked_df = skewed.selectExpr(
        "*", f"dense_rank() OVER ({partition_clause} ORDER BY x) AS rank"
    )
    expected_df = ranked_df.selectExpr(
        "id", "rank", f"max(rank) OVER ({partition_clause})"
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_row_number_lag_and_lead_match_window_functions(skewed):
    bucketed_df = ordering.assign_range_buckets(skewed, ["team", "x", "id"])
    actual_df = ordering.add_row_numbers(
        bucketed_df, ["x", "id"], ["team"], carry=F.expr("nullif(id % 7, 0)")
    )
    window = "OVER (PARTITION BY team ORDER BY x, id)"
    expected_df = skewed.selectExpr(
        "id",
        f"row_number() {window} AS position",
        "count(*) OVER (PARTITION BY team) AS group_size",
        f"lag(nullif(id % 7, 0)) {window} AS previous",
        f"lead(nullif(id % 7, 0)) {window} AS following",
    )
    assert_same_rows(
        actual_df.select(expected_df.columns).collect(), expected_df.collect()
    )


def test_dense_rank_handles_empty_input(skewed):
    bucketed_df = ordering.assign_range_buckets(skewed.limit(0), ["x", "id"])
    assert ordering.dense_rank(bucketed_df, "x").count() == 0


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 2000])
def test_lookup_join_returns_same_rows_below_and_above_broadcast_threshold(
    skewed, broadcast_bytes
):
    lookup_df = skewed.groupBy("team").agg(
        F.count("*").alias("n_rows"), F.max("id").alias("top")
    )
    actual_df = join_lookup(
        skewed, lookup_df.filter("NOT team <=> 'small 7'"), "team", broadcast_bytes
    )
    max_id_expr = "IF(team <=> 'small 7', NULL, max(id) OVER (PARTITION BY team))"
    assert_same_rows(actual_df.collect(), skewed.selectExpr("*", max_id_expr).collect())


@pytest.mark.parametrize("size", [0, 1, 777, N_ROWS - 1, N_ROWS])
def test_samples_have_exact_requested_size(skewed, size):
    conditions = RandomSampler(skewed, "id", N_ROWS, seed=3).membership(size, range(20))
    counts = skewed.selectExpr(*(f"count_if({c})" for c in conditions.values())).first()
    assert set(counts) == {size}


def test_sample_size_is_exact_when_cutoff_is_outside_initial_histogram(skewed):
    condition = RandomSampler(skewed, "id", 1000 * N_ROWS, seed=3).membership(
        3000, [0]
    )[0]
    assert skewed.filter(condition).count() == 3000


def test_samples_are_uniform_and_independent(skewed):
    first, second = (
        RandomSampler(skewed, "id", N_ROWS, seed=0)
        .membership(N_ROWS // 2, [0, 1])
        .values()
    )
    assert skewed.filter(f"{first} AND {second}").count() == pytest.approx(
        N_ROWS / 4, rel=0.06
    )
    assert skewed.filter(f"{first} AND id < 2000").count() == pytest.approx(
        1000, rel=0.08
    )


def test_sampled_rows_depend_on_seed_but_not_row_order(skewed):
    def sample_rows(df, seed):
        return RandomSampler(df, "id", N_ROWS, seed).first_rows({0: 5, 1: 9}, ["id"])

    assert sample_rows(skewed, 1) == sample_rows(
        skewed.repartition(3).sortWithinPartitions("x"), 1
    )
    assert sample_rows(skewed, 1) != sample_rows(skewed, 2)
    assert [len(set(rows)) for rows in sample_rows(skewed, 1).values()] == [5, 9]


def test_sampling_more_rows_than_distinct_ids_raises(skewed):
    with pytest.raises(InputError, match="cannot draw 4 rows"):
        RandomSampler(skewed.limit(3), "id", 3, 0).first_rows({0: 4}, ["id"])
    with pytest.raises(InputError, match="fewer than 2 different values"):
        RandomSampler(skewed.filter("id < 2000"), "team", 2000, 0).first_rows(
            {0: 2}, ["id"]
        )
