"""Helpers for reading test tables outside Spark, comparing results and injecting failures."""

import math
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from hearthmap.sources.schemas import FEED_FEATURES


class Stopped(Exception):
    """Simulated failure that interrupts a running job."""


@contextmanager
def stopping_at(owner: type, method: str, call: int):
    """Patch a method so that its `call`-th invocation raises `Stopped` instead of running."""
    original = getattr(owner, method)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise Stopped
        return original(*args, **kwargs)

    with patch.object(owner, method, fail_on_nth_call):
        yield


@contextmanager
def unreadable(folder: Path):
    """Temporarily corrupt the Parquet files under `folder` so that reading them fails."""
    contents = {
        path: path.read_bytes() for path in folder.rglob("*.parquet") if path.is_file()
    }
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in contents.items():
        path.write_bytes(content)


def link_tables(data_dir: str, folder: Path, *table_names: str) -> str:
    """Create a data directory with symlinks to only the named tables in `data_dir`."""
    folder.mkdir()
    for name in table_names:
        (folder / f"{name}.parquet").symlink_to(Path(data_dir, f"{name}.parquet"))
    return str(folder)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for every table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    """Assert that `result` has the same columns and rows as `query`, ignoring row order."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(actual, expected) -> None:
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _close(got, wanted), f"{tuple(got)} != {tuple(wanted)}"


def read_frame(data_dir: str, table_name: str):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pandas()


def read_panel(data_dir: str) -> tuple[list[int], np.ndarray]:
    """Return the household ids in ascending order and their feature vectors."""
    panel = read_frame(data_dir, "panel_features").sort_values("universal_id")
    return panel["universal_id"].tolist(), to_feature_matrix(panel)


def read_weights(data_dir: str, model_name: str) -> np.ndarray:
    models = read_frame(data_dir, "saved_models")
    return to_feature_matrix(
        models[models["model_name"] == model_name].sort_values("cluster_id")
    )


def to_feature_matrix(pdf) -> np.ndarray:
    return pdf[list(FEED_FEATURES)].to_numpy(float)


def to_weight_matrix(rows) -> np.ndarray:
    """Pivot (cluster_id, feature, weight) rows into a matrix in id and `FEED_FEATURES` order."""
    weights = {(row.cluster_id, row.feature): row.weight for row in rows}
    assert len(weights) == len(rows)
    cluster_ids = sorted({cluster_id for cluster_id, _ in weights})
    return np.array(
        [[weights[i, feature] for feature in FEED_FEATURES] for i in cluster_ids]
    )


def column(df: DataFrame, name: str, order: str = "id") -> list:
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order])]


def _sort_key(row) -> tuple[list[str], list[float]]:
    """Sort by non-float values first, so that floating-point error cannot misalign rows."""
    exact_values = [
        "" if isinstance(v, (float, list)) or v is None else repr(v) for v in row
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _close(got, wanted) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
