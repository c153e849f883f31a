"""Shared fixtures for the Spark session and input tables."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hearthmap import tune
from tests.awkward import write_edge_case_tables, write_degenerate_tables

# Tests run thousands of tiny queries, so planning and compilation dominate the runtime.
SHORT_QUERY_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        .config(map=SHORT_QUERY_SETTINGS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    tune(session)
    return session


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Directory of the standard tables at the smallest scale factor."""
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Directory of the standard tables with enough rows to exercise sampling."""
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    """Directory of multi-file tables with skewed keys, extreme values and edge-case strings."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(Path(small_dir), output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def blank_dir(small_dir, tmp_path_factory) -> str:
    """Directory of degenerate tables: empty, all-null or constant-valued."""
    output_dir = tmp_path_factory.mktemp("blank")
    write_degenerate_tables(Path(small_dir), output_dir)
    return str(output_dir)


@pytest.fixture(scope="session", params=["small_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def six_points(spark):
    """Two well-separated clusters of three points each."""
    points = [(0.0, 0.0), (0.0, 2.0), (1.0, 0.0), (9.0, 9.0), (10.0, 8.0), (10.0, 12.0)]
    rows = [(point_id, *point) for point_id, point in enumerate(points, start=1)]
    return spark.createDataFrame(rows, "id int, a double, b double")
