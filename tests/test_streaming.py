"""Tests that streaming jobs are independent of batch boundaries and exactly-once on restart."""

import math
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pytest import approx

from hearthmap import Location
from hearthmap.operators.periods import build_membership_periods, revised_periods
from hearthmap.plans.shared_sql import VALID_UPDATES
from hearthmap.sources.scratch import stage
from hearthmap.sources.sinks import UpsertTable
from hearthmap.streaming import attributes, feed, results_sql, segments, training
from hearthmap.streaming.feed import Pace
from hearthmap.streaming.history import PeriodHistory
from tests import brute_force
from tests.awkward import FILES_PER_TABLE
from tests.support import (
    Stopped,
    assert_matches_sql,
    connect_duckdb,
    link_tables,
    read_weights,
    unreadable,
    to_weight_matrix,
)

SQL_BY_JOB = {
    segments.stream_assign_segments: results_sql.UPDATE_SEGMENTS,
    segments.stream_current_segments: results_sql.CURRENT_SEGMENTS,
    segments.stream_segment_history: results_sql.MEMBERSHIP_PERIODS,
    segments.stream_daily_segment_fit: results_sql.DAILY_FIT,
    training.stream_running_centroids: results_sql.RUNNING_CENTROIDS,
    attributes.stream_score_raw_updates: results_sql.RAW_UPDATE_SEGMENTS,
    attributes.stream_new_categories: results_sql.NEW_CATEGORIES,
}
FEEDS = ("feature_updates.parquet", "household_updates.parquet")
STATIC_TABLES = ("households", "category_orders", "saved_models", "published_segments")

parametrize_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


@pytest.fixture
def live_dir(awkward_dir, tmp_path) -> str:
    """Create a data directory with the static tables and empty feed directories."""
    data_dir = link_tables(awkward_dir, tmp_path / "data", *STATIC_TABLES)
    for name in FEEDS:
        Path(data_dir, name).mkdir()
    return data_dir


@pytest.fixture
def deliver(awkward_dir, live_dir):
    def add_files(*file_indices: int) -> None:
        for name in FEEDS:
            for file_index in file_indices:
                file = Path(name, f"{file_index}.parquet")
                (live_dir / file).hardlink_to(awkward_dir / file)

    return add_files


def fail_before_commit(job, *args) -> None:
    """Run a job and inject a failure between its next batch write and the checkpoint commit."""

    def run_with_failure(stream, location, write_batch, trigger):
        def write_and_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise Stopped

        feed.run_batches(stream, location, write_and_fail, trigger)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(f"{job.__module__}.run_batches", run_with_failure)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            job(*args)


@parametrize_jobs
def test_single_file_feed_matches_sql(spark, small_dir, job):
    assert_matches_sql(job(spark, small_dir), small_dir, SQL_BY_JOB[job])


@parametrize_jobs
def test_incremental_feed_matches_sql_across_restarts(
    spark, live_dir, deliver, tmp_path, job
):
    args = (spark, live_dir, tmp_path / "out", Pace(max_files=1))
    job(*args).collect()
    deliver(0)
    assert_matches_sql(job(*args), live_dir, SQL_BY_JOB[job])
    deliver(*range(1, FILES_PER_TABLE))
    fail_before_commit(job, *args)
    assert_matches_sql(job(*args), live_dir, SQL_BY_JOB[job])


def test_polling_job_processes_new_files_while_running(
    spark, live_dir, deliver, tmp_path
):
    job = segments.stream_assign_segments
    trigger = Pace(poll_interval="100 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, spark, live_dir, tmp_path / "out", trigger)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            deliver(0)
            while not (
                (tmp_path / "out/checkpoint/commits/0").exists() or future.done()
            ):
                time.sleep(0.1)
        finally:
            query.stop()
    assert_matches_sql(future.result(), live_dir, SQL_BY_JOB[job])


def test_invalid_updates_are_quarantined_once(spark, awkward_dir, tmp_path):
    segments.stream_assign_segments(spark, awkward_dir, tmp_path, Pace(max_files=2))
    invalid_sql = f"SELECT update_id FROM feature_updates EXCEPT SELECT update_id FROM {VALID_UPDATES}"
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    rejected_df = quarantine_df.filter("verdict != 'valid'").select("update_id")
    assert_matches_sql(rejected_df, awkward_dir, invalid_sql)


def test_restart_reuses_original_encoder_and_model(
    spark, awkward_dir, live_dir, deliver, tmp_path
):
    deliver(0)
    attributes.stream_score_raw_updates(spark, live_dir, tmp_path / "out")
    for name in STATIC_TABLES:
        Path(live_dir, f"{name}.parquet").unlink()
    deliver(*range(1, FILES_PER_TABLE))
    result_df = attributes.stream_score_raw_updates(spark, live_dir, tmp_path / "out")
    assert_matches_sql(result_df, awkward_dir, results_sql.RAW_UPDATE_SEGMENTS)


def test_som_trains_one_step_per_batch_on_new_updates(
    spark, live_dir, deliver, tmp_path
):
    args = (spark, live_dir, tmp_path / "out")
    weights, seen_ids = read_weights(live_dir, "som_rect"), set()
    for step in range(FILES_PER_TABLE):
        deliver(step)
        if step == 1:
            fail_before_commit(training.stream_som_training, *args)
        cells = training.stream_som_training(*args).collect()

        vectors = dict(
            connect_duckdb(live_dir)
            .sql(f"SELECT update_id, v FROM {VALID_UPDATES}")
            .fetchall()
        )
        batch = np.array(
            [vectors[update_id] for update_id in vectors.keys() - seen_ids]
        )
        decayed, seen_ids = 0.5 * math.exp(-step / 100), set(vectors)
        weights = brute_force.som_step(batch, weights, 5, rate=decayed, sigma=decayed)
        assert to_weight_matrix(cells) == approx(weights) and cells[0].steps == step + 1
        assert sum({cell.cluster_id: cell.hits for cell in cells}.values()) == len(
            seen_ids
        )


def test_state_store_config_is_restored_after_query(spark, small_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    segments.stream_daily_segment_fit(session, small_dir)
    assert session.conf.getAll == original_conf


def test_late_update_revises_only_its_own_and_later_periods(spark):
    timestamp_expr = (
        "timestampadd(MINUTE, id, TIMESTAMP_NTZ '2025-01-01') AS updated_at"
    )
    cluster_expr = "IF(id = 85, 9, int(id DIV 10 % 2)) AS cluster_id"
    df = spark.range(100).selectExpr(
        "7 AS entity", "id AS update_id", timestamp_expr, cluster_expr
    )
    on_time_df = df.filter("update_id != 85").selectExpr("*", "0 AS periods_before")
    periods_df = build_membership_periods(on_time_df, "entity")
    with revised_periods(
        stage(periods_df), df, df.filter("update_id = 85"), "entity"
    ) as revised_df:
        actual = sorted(
            revised_df.select("period_no", "cluster_id", "n_updates").collect()
        )
    assert actual == [(9, 0, 5), (10, 9, 1), (11, 0, 4), (12, 1, 10)]


def make_assignments(spark, start: int, end: int):
    """Generate cluster assignments for 500 entities, one update per minute."""
    return spark.range(start, end, 1, 1).selectExpr(
        "id % 500 AS entity",
        "id AS update_id",
        "timestampadd(MINUTE, id, TIMESTAMP_NTZ '2025-01-01') AS updated_at",
        "pmod(hash(id), 3) AS cluster_id",
    )


def test_small_batch_does_not_scan_stored_history(spark, tmp_path):
    assignments_df = make_assignments(spark, 0, 20_000)
    history = PeriodHistory(Location(spark, tmp_path), assignments_df.schema, "entity")
    history.add(
        assignments_df.filter("update_id NOT IN (700, 9000) AND update_id < 16000"), 0
    )
    with unreadable(tmp_path):
        for batch_id, late_id in ((1, 9000), (1, 9000), (2, 700)):
            history.add(make_assignments(spark, late_id, late_id + 1), batch_id)

    def assert_history_matches(df) -> None:
        expected_df = build_membership_periods(
            df.selectExpr("*", "0 AS periods_before"), "entity"
        )
        assert sorted(history.read().collect()) == sorted(expected_df.collect())

    assert_history_matches(assignments_df.filter("update_id < 16000"))
    history.add(make_assignments(spark, 16_000, 20_000), 3)
    with unreadable(tmp_path / "assignments"):
        assert_history_matches(assignments_df)


def test_small_upsert_does_not_scan_target_table(spark, tmp_path):
    initial_df = make_assignments(spark, 500, 1000)
    location = Location(spark, tmp_path)
    table = UpsertTable(
        location, initial_df.schema, ["entity"], merge_share=0.9, order=["updated_at"]
    )
    table.start_from(initial_df)
    with unreadable(tmp_path):
        for batch_id, update_id in enumerate((7, 1508, 1008)):
            table.upsert(make_assignments(spark, update_id, update_id + 1), batch_id)
    latest_update_ids = dict(table.read().select("entity", "update_id").collect())
    assert latest_update_ids == {entity: 500 + entity for entity in range(500)} | {
        8: 1508
    }
