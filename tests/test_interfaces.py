"""Tests for the CLI and the `pyspark.ml` pipeline stages."""

import json
import re
from pathlib import Path

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.tuning import TrainValidationSplit

from hearthmap import FeatureSpec, KMeans, cli, read_source, tune
from hearthmap.ml import Clustering, Encoding, SilhouetteEvaluator
from tests.support import read_frame


def test_cli_lists_jobs_with_descriptions(capsys):
    cli.main(["jobs"])
    listing = capsys.readouterr().out
    assert "kmeans_assign\n    Give every household its nearest segment" in listing
    assert "stream_som_training" in listing and "saved_model\n" not in listing


def test_readme_lists_all_jobs_and_example_runs(spark, small_dir):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert re.findall(r"^- `(\w+)`: ", readme, re.MULTILINE) == list(cli.get_jobs())
    namespace = {"spark": spark, "tables": small_dir}
    exec(re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1], namespace)
    assert namespace["segments"].count() == namespace["customers"].count()


def test_cli_run_applies_settings_and_saves_result(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "typical")
    command = ["run", "segment_exemplars", "--data", small_dir]
    cli.main([*command, "--set", "count=2", "--save", output_path])
    assert {row.r for row in read_source(spark, output_path).collect()} == {1, 2}


def test_cli_exits_with_error_on_unknown_setting(spark, small_dir, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["run", "segment_exemplars", "--data", small_dir, "--set", "size=2"])
    assert "takes ['count'], not ['size']" in capsys.readouterr().err


def test_cli_segments_arbitrary_table_and_retrains_on_saved_features(
    spark, small_dir, tmp_path
):
    spec_path = tmp_path / "spec.json"
    output_dir = str(tmp_path / "out")
    spec_path.write_text(
        json.dumps({"id_column": "c_name", "encode": ["c_acctbal", "c_mktsegment"]})
    )
    source = f"SELECT * FROM parquet.`{small_dir}/customer.parquet`"
    common_args = ["--output", output_dir, "--set", "k=2"]
    cli.main(
        [
            "segment",
            "kmeans",
            "--source",
            source,
            "--spec",
            str(spec_path),
            *common_args,
        ]
    )
    feature_args = ["--source", f"{output_dir}/features", "--id", "c_name"]
    cli.main(["train", "som", *feature_args, *common_args, "sigma=0.5"])
    search_args = ["--set", "w=[2,2]", "h=[3,3]", "maxIter=[1,2]", "--max-nodes", "6"]
    cli.main(
        ["search", *feature_args, "--output", output_dir, "--trials", "2", *search_args]
    )
    cli.main(
        [
            "assign",
            "--source",
            source,
            "--stored",
            output_dir,
            "--save",
            f"{output_dir}/again",
        ]
    )
    reassigned_df = read_source(spark, f"{output_dir}/again")
    stored_df = read_source(spark, f"{output_dir}/segments").select(
        reassigned_df.columns
    )
    assert sorted(reassigned_df.collect()) == sorted(stored_df.collect())
    centroid_counts = (
        read_frame(output_dir, "run_centroids").groupby("experiment_id").size()
    )
    assert dict(centroid_counts) == {"segmentation": 2, "som": 4, "som_search": 12}


def test_train_validation_split_selects_correct_k(spark):
    df = spark.range(300).selectExpr(
        "id", "id % 2 * 100 + id % 7 AS amount", "id % 2 AS kind"
    )
    clustering = Clustering(KMeans(2), "id")
    stages = [
        Encoding(FeatureSpec("id", scale=["amount"], one_hot=["kind"])),
        clustering,
    ]
    tuned_model = TrainValidationSplit(
        estimator=Pipeline(stages=stages),
        estimatorParamMaps=[{clustering.settings: {"k": k}} for k in (4, 2)],
        evaluator=SilhouetteEvaluator(),
        seed=1,
    ).fit(df)
    assert (
        len(tuned_model.bestModel.stages[-1].centroids) == 2
        and max(tuned_model.validationMetrics) > 0.95
    )


def test_tune_preserves_user_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.maxFields", "100")
    assert tune(session) == ["spark.sql.codegen.hugeMethodLimit"]
    assert session.conf.get("spark.sql.codegen.maxFields") == "100"
