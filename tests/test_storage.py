"""Tests for sources and sinks, including failure recovery and idempotent writes."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from hearthmap import InputError, Location, SettingsError, read_source, replace_table
from hearthmap.plans import features, features_sql, quality, refresh, runs
from hearthmap.sources.models import load_model_batches
from hearthmap.sources.scratch import get_shared_folder, stage
from hearthmap.sources.sinks import (
    ParquetAppendTable,
    BatchLog,
    SnapshotTable,
    UpsertTable,
)
from hearthmap.sources.tables import read_table
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    link_tables,
    stopping_at,
)


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, tmp_path / "table")


def collect_sorted_rows(table) -> list[tuple]:
    return sorted(map(tuple, table.read().collect()))


def test_snapshot_replace_can_read_same_table_and_change_schema(spark, folder):
    table = SnapshotTable(folder)
    table.replace(spark.range(2))
    table.replace(table.read().selectExpr("id + 1 AS id", "'new' AS note"), "second")
    assert (
        collect_sorted_rows(table) == [(1, "new"), (2, "new")]
        and table.label() == "second"
    )


def test_failed_snapshot_replace_leaves_table_unchanged(spark, folder):
    table = SnapshotTable(folder)
    table.replace(spark.range(2))
    with pytest.raises(SparkRuntimeException):
        table.replace(
            spark.range(9).selectExpr("IF(id = 8, raise_error('stop'), id) AS id")
        )
    assert collect_sorted_rows(table) == [(0,), (1,)]


def test_uncommitted_snapshot_is_ignored(spark, folder):
    table = SnapshotTable(folder)
    table.replace(spark.range(1))
    spark.range(5).write.parquet(f"{folder.path}/v00000002-killed")
    assert read_source(spark, folder).count() == 1
    assert table.replace(spark.range(2)).count() == table.read().count() == 2


def test_cleanup_removes_only_snapshots_written_by_same_job(spark, folder):
    SnapshotTable(folder).replace(spark.range(1))
    Path(folder, "keep.txt").write_text("someone else's")
    table = SnapshotTable(folder)
    for n_rows in (2, 3, 4):
        table.replace(spark.range(n_rows))
    remaining = [name.partition("-")[0] for name in folder.names()]
    assert remaining == ["keep.txt", "v00000001", "v00000003", "v00000004"]


def test_parquet_readers_see_only_new_data_after_replace_table(spark, folder):
    spark.range(0, 100, 1, 4).write.parquet(folder.path)
    for n_rows, n_partitions in ((7, 2), (30, 6), (3, 1)):
        replace_table(
            spark.range(0, n_rows, 1, n_partitions).toDF(f"column{n_rows}"), folder
        )
        assert spark.read.parquet(folder.path).columns == [f"column{n_rows}"]
        assert sorted(pq.read_table(folder.path)[0].to_pylist()) == list(range(n_rows))
    replace_table(
        spark.read.parquet(folder.path).selectExpr("column3 + 1 AS next"), folder
    )
    assert (
        sum(pq.read_metadata(path).num_rows for path in Path(folder).rglob("*.parquet"))
        == 3
    )
    assert sorted(spark.read.parquet(folder.path).collect()) == [(1,), (2,), (3,)]


def test_failed_query_preserves_table_and_partial_swap_is_detected(spark, folder):
    replace_table(spark.range(2), folder)
    with pytest.raises(SparkRuntimeException):
        replace_table(
            spark.range(9).selectExpr("IF(id = 8, raise_error('stop'), id) id"), folder
        )
    assert spark.read.parquet(folder.path).count() == 2
    with stopping_at(Location, "move_over", 3), pytest.raises(Stopped):
        replace_table(spark.range(50), folder)
    with pytest.raises(InputError, match="stopped halfway"):
        read_source(spark, folder)
    replace_table(spark.range(50), folder)
    assert read_source(spark, folder).count() == 50


@pytest.mark.parametrize("foreign", ["notes.txt", "other.parquet/part.parquet"])
def test_replace_table_rejects_path_with_unrelated_files(spark, folder, foreign):
    Path(folder, foreign).parent.mkdir(parents=True)
    Path(folder, foreign).write_text("someone else's")
    with pytest.raises(InputError, match="something else"):
        replace_table(spark.range(1), folder)


def test_append_skips_existing_keys_and_supports_schema_evolution(spark, folder):
    table = ParquetAppendTable(folder, ["id"])
    table.append(spark.range(2))
    table.append(spark.range(3).selectExpr("id", "'x' AS note"))
    assert collect_sorted_rows(table) == [(0, None), (1, None), (2, "x")]


def test_replayed_batch_is_logged_once(spark, folder):
    log = BatchLog(folder, spark.range(1).schema)
    assert collect_sorted_rows(log) == []
    for batch_id in (0, 0, 1):
        log.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert collect_sorted_rows(log) == [(0,), (1,)]


@pytest.mark.parametrize("max_pending", [1, 2, 9])
def test_upsert_results_match_before_and_after_compaction(spark, folder, max_pending):
    def make_df(*pairs):
        return spark.createDataFrame(pairs, "key int, value string").coalesce(1)

    def open_table():
        return UpsertTable(
            folder, make_df().schema, ["key"], merge_share=99, max_pending=max_pending
        )

    table = open_table()
    table.start_from(make_df((1, "a"), (2, "a"), (3, "a")))
    table.upsert(make_df((1, "b"), (4, "a")), 0)
    table.upsert(make_df((4, "b"), (5, None)), 1)
    table.upsert(make_df((2, "b")), 2)
    open_table().upsert(make_df((1, "replayed")), 2)
    open_table().start_from(make_df((9, "restarted")))
    assert collect_sorted_rows(open_table()) == [
        (1, "b"),
        (2, "b"),
        (3, "a"),
        (4, "b"),
        (5, None),
    ]


def test_staged_tables_are_written_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark).path in file
        for file in stage(spark.range(3)).inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    yarn_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=yarn_context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work"}, sparkContext=yarn_context
    )
    assert get_shared_folder(session).path.startswith("hdfs:///work/")


def test_model_batches_respect_size_limit_without_splitting_models(spark, small_dir):
    centroids = read_table(spark, small_dir, "run_centroids")
    (single_batch,) = load_model_batches(centroids, "run_id")
    batches = list(load_model_batches(centroids, "run_id", max_weights=68 * 100))
    assert len(batches) > 5 and all(
        sum(map(len, batch.values())) <= 100 for batch in batches
    )
    merged = [
        (name, model.weights.tolist())
        for batch in batches
        for name, model in batch.items()
    ]
    assert merged == [
        (name, model.weights.tolist()) for name, model in single_batch.items()
    ]


def test_feature_table_build_writes_to_catalog_from_query_or_view(spark, small_dir):
    read_table(spark, small_dir, "households").createOrReplaceTempView("attributes")
    owners_query = "SELECT * FROM attributes WHERE home_ownership = 'OWNER'"
    for source in (owners_query, "attributes"):
        result = features.feature_table_build(
            spark, small_dir, source=source, target="encoded"
        )
        stored_df = spark.table("encoded")
        assert stored_df.count() == read_source(spark, source).count()
        assert stored_df.columns[:30] == result.columns[:30]
        assert len(stored_df.columns) == 30 + result.first().indicator_count
        assert ("home_ownership_onehot_renter" in stored_df.columns) == (
            source != owners_query
        )


def test_feature_table_build_ignores_column_name_case(spark, small_dir):
    households = read_table(spark, small_dir, "households")
    uppercase_df = households.toDF(*map(str.upper, households.columns))
    result = features.feature_table_build(spark, small_dir, source=uppercase_df)
    assert_matches_sql(result, small_dir, features_sql.FEATURE_TABLE)


def test_feature_table_build_rejects_invalid_input(spark, small_dir):
    households = read_table(spark, small_dir, "households")
    invalid_inputs = {
        "missing columns: age": households.drop("age"),
        "universal_id repeats": households.union(households.limit(1)),
        "universal_id is null": households.replace(
            households.first()[0], None, "universal_id"
        ),
    }
    for message, source in invalid_inputs.items():
        with pytest.raises(InputError, match=message):
            features.feature_table_build(spark, small_dir, source=source)


def test_validation_stores_clean_and_quarantined_rows(spark, awkward_dir, tmp_path):
    results = quality.feature_updates_validate(spark, awkward_dir, tmp_path).collect()
    for name, is_valid in (("clean", True), ("quarantine", False)):
        stored_df = read_source(spark, tmp_path / name)
        expected = [
            row.update_id for row in results if (row.verdict == "valid") == is_valid
        ]
        assert sorted(row.update_id for row in stored_df.collect()) == sorted(expected)
        assert {"age_encode", "verdict"} <= set(stored_df.columns)


def test_validation_rejects_schema_mismatch(spark, small_dir, tmp_path):
    df = read_table(spark, small_dir, "feature_updates")
    mismatched_df = df.withColumn("age_encode", df.age_encode.cast("float")).drop(
        "received_at"
    )
    mismatched_df.write.parquet(str(tmp_path / "feature_updates.parquet"))
    with pytest.raises(InputError, match="received_at is absent.*age_encode is float"):
        quality.feature_updates_validate(spark, tmp_path)


def test_household_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    columns = read_table(spark, awkward_dir, "households").columns
    refresh.household_upsert(spark, awkward_dir, tmp_path / "out")
    merged_df = read_source(spark, tmp_path / "out/households")
    verdicts = {
        row.verdict for row in read_source(spark, tmp_path / "out/quarantine").collect()
    }
    assert verdicts == {"missing_id", "missing_time"}

    rerun_dir = link_tables(awkward_dir, tmp_path / "again", "household_updates")
    merged_df.write.parquet(f"{rerun_dir}/households.parquet")
    refresh.household_upsert(spark, rerun_dir, tmp_path / "out")
    rerun_df = read_source(spark, tmp_path / "out/households")
    merged_df = read_table(spark, rerun_dir, "households")
    assert_same_rows(
        rerun_df.select(columns).collect(), merged_df.select(columns).collect()
    )


def test_feature_table_refresh_matches_full_rebuild(spark, awkward_dir, tmp_path):
    refresh.feature_table_refresh(spark, awkward_dir, tmp_path)
    source = tmp_path / "households"
    target = tmp_path / "rebuilt"
    features.feature_table_build(spark, awkward_dir, source=source, target=target)
    refreshed = read_source(spark, tmp_path / "features")
    rebuilt = read_source(spark, target)
    assert (
        refreshed.columns == rebuilt.columns
        and "dwelling_type_onehot_new_yurt" in rebuilt.columns
    )
    assert_same_rows(refreshed.collect(), rebuilt.collect())


def test_stored_output_can_be_used_as_next_job_input(spark, small_dir, tmp_path):
    input_dir = link_tables(
        small_dir, tmp_path / "data", "panel_features", "saved_models"
    )
    first_df = refresh.published_segments_refresh(spark, small_dir, tmp_path)
    first_df = replace_table(first_df, f"{input_dir}/published_segments.parquet")
    second_df = refresh.published_segments_refresh(spark, input_dir, tmp_path)
    assert {row.outcome for row in second_df.collect()} == {"kept", "confirmed"}
    columns = ["universal_id", "cluster_id"]
    assert_same_rows(
        second_df.select(columns).collect(), first_df.select(columns).collect()
    )


def test_export_overwrites_previous_export(spark, small_dir, tmp_path):
    centroids = read_table(spark, small_dir, "run_centroids")
    run_id = centroids.first().run_id
    out_dir = tmp_path / "out"
    for name, limit in (("first", 99), ("second", 2)):
        run_centroids = centroids.filter(
            f"run_id = '{run_id}' AND cluster_id BETWEEN 1 AND {limit}"
        )
        run_centroids.write.parquet(str(tmp_path / name / "run_centroids.parquet"))
        runs.centroid_csv_export(spark, tmp_path / name, out_dir)
    assert [path.name for path in out_dir.glob("[!._]*")] == [f"{run_id}_cluster.csv"]
    header, *lines = (out_dir / f"{run_id}_cluster.csv").read_text().splitlines()
    assert header.split(",") == centroids.columns[2:]
    assert [line.split(",")[0] for line in lines] == ["1", "2"]


def test_export_clears_stale_runs_and_preserves_unrelated_files(
    spark, small_dir, tmp_path
):
    centroids = read_table(spark, small_dir, "run_centroids")
    out_dir = tmp_path / "out"
    run_id = centroids.first().run_id
    centroids.filter(f"run_id = '{run_id}'").write.parquet(
        f"{tmp_path}/run_centroids.parquet"
    )
    runs.centroid_csv_export(spark, small_dir, out_dir)
    (out_dir / "notes.csv").write_text("someone\nelse's")
    exported = runs.centroid_csv_export(spark, tmp_path, out_dir)
    assert {row.run_id for row in exported.collect()} == {run_id}
    non_empty = {
        path.name
        for path in out_dir.glob("*.csv")
        if len(path.read_text().splitlines()) > 1
    }
    assert non_empty == {f"{run_id}_cluster.csv", "notes.csv"}


def test_refresh_temporarily_applies_wide_table_config(spark, monkeypatch):
    session = spark.newSession()
    key = "spark.sql.codegen.hugeMethodLimit"

    def report_config_as_row_count(job_session, *paths):
        return job_session.range(int(job_session.conf.get(key)))

    monkeypatch.setattr(refresh, "_feature_changes", report_config_as_row_count)
    assert refresh.feature_table_refresh(session, "unused").count() == 4000
    assert session.conf.get(key, None) is None
