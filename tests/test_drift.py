"""Test category drift on synthetic data: single evaluation of incoming rows, and edge cases."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hearthmap.operators.profiling import compute_category_drift
from hearthmap.plans import quality, quality_sql
from hearthmap.sources.schemas import ONE_HOT_COLUMNS, ORDERED_COLUMNS
from tests.support import assert_matches_sql, assert_same_rows

ARRIVALS_SCHEMA = "month int, home string, job string"


@pytest.fixture(scope="module")
def baseline(spark):
    return spark.createDataFrame(
        [("flat", "A"), ("house", None)], "home string, job string"
    )


def test_incoming_rows_are_evaluated_once(spark, baseline):
    n_evaluations = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def count_evaluations(month):
        n_evaluations.add(1)
        return month

    rows = [(1, "flat", "A"), (1, "flat", "B"), (2, "house", None)]
    incoming_df = spark.createDataFrame(rows, ARRIVALS_SCHEMA).withColumn(
        "month", count_evaluations("month")
    )
    assert (
        len(
            compute_category_drift(
                baseline, incoming_df, ["home", "job"], "month"
            ).collect()
        )
        == 4
    )
    assert n_evaluations.value == len(rows)


def test_counts_null_periods_null_values_and_duplicate_rows(spark, baseline):
    rows = [(None, None, None), (None, None, "A"), (1, "flat", ""), (1, "flat", "")]
    incoming_df = spark.createDataFrame(rows, ARRIVALS_SCHEMA)
    drift = compute_category_drift(baseline, incoming_df, ["home", "job"], "month")
    expected = [
        (None, "home", 2, 1.0, 2),
        (None, "job", 2, 0.0, 0),
        (1, "home", 2, 0.5, 0),
        (1, "job", 2, 1.0, 2),
    ]
    assert_same_rows(drift.collect(), expected)


def test_empty_input_or_no_columns_returns_no_rows(spark, baseline):
    incoming_df = spark.createDataFrame([(1, "flat", "A")], ARRIVALS_SCHEMA)
    assert compute_category_drift(
        baseline, incoming_df.limit(0), ["home", "job"], "month"
    ).isEmpty()
    assert compute_category_drift(baseline, incoming_df, [], "month").isEmpty()


def test_deduplicates_only_identical_updates(spark, tmp_path):
    january = datetime(2025, 1, 20)
    null_columns = dict.fromkeys(
        [*ORDERED_COLUMNS, *ONE_HOT_COLUMNS], pa.nulls(6, pa.string())
    )
    updates = null_columns | {
        "update_id": [1, 1, 1, None, None, 2],
        "updated_at": [january] * 5 + [None],
        "occupation": ["A", "A", "B", None, None, "A"],
    }
    pq.write_table(pa.table(null_columns), tmp_path / "households.parquet")
    pq.write_table(pa.table(updates), tmp_path / "household_updates.parquet")
    drift = quality.attribute_drift(spark, str(tmp_path))
    assert_matches_sql(drift, str(tmp_path), quality_sql.MONTHLY_DRIFT)
    occupation_rows = drift.filter("attribute_name = 'occupation'").collect()
    assert_same_rows(occupation_rows, [(date(2025, 1, 1), "occupation", 3, 2 / 3, 2)])
