"""Tracking store for training runs: scores, parameters, models, histories and exports."""

import hashlib
import json
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
from pyspark.sql import Row
from pyspark.sql import functions as F

from hearthmap.centroids import Centroids
from hearthmap.sources.exports import export_centroids
from hearthmap.sources.files import Location
from hearthmap.sources.models import build_centroid_table, load_model_batches
from hearthmap.sources.sinks import (
    ParquetAppendTable,
    CatalogAppendTable,
    AppendOnlyTable,
)
from hearthmap.sources.tables import create_local_dataframe

# The schema version written into every run record.
RUN_VERSION = 6

# Results are buffered for about this long so that writes can be batched.
FLUSH_SECONDS = 30.0

_RECORD_SCHEMA = (
    "experiment_id string, run_id string, score double, param string, "
    "start_timestamp timestamp_ntz, end_timestamp timestamp_ntz, runtime_timestamp string, "
    "run_version int, parent_run_id string, details string, error string"
)
_PARENT_SCHEMA = (
    "experiment_id string, run_id string, param string, start_timestamp timestamp_ntz"
)
_PROGRESS_SCHEMA = "run_id string, t int, param string, weights array<array<double>>"


class RunCheckpoint(NamedTuple):
    """An unfinished run's parameters, and its weights after step `t`."""

    params: dict
    t: int
    weights: np.ndarray


@dataclass(frozen=True)
class Run:
    """A training run. A failed run has an `error` instead of centroids and a score."""

    experiment_id: str
    run_id: str
    params: dict
    parent_run_id: str | None = None
    details: dict = field(default_factory=dict)
    started: datetime = field(default_factory=datetime.now)
    ended: datetime | None = None
    centroids: Centroids | None = None
    score: float | None = None
    error: str | None = None

    @property
    def runtime(self) -> str:
        """The duration as H:MM:SS."""
        minutes, seconds = divmod(
            max(0, int((self.ended - self.started).total_seconds())), 60
        )
        return f"{minutes // 60}:{minutes % 60:02}:{seconds:02}"


def stable_id(*parts) -> str:
    """Hash `parts` into a deterministic id, so that rerunning the same work reuses its id."""
    return hashlib.sha256(
        json.dumps(parts, sort_keys=True, default=str).encode()
    ).hexdigest()[:32]


@contextmanager
def buffered(
    write: Callable[[list], None], seconds: float = FLUSH_SECONDS
) -> Iterator[Callable]:
    """Yield a function that buffers items for `write`; flush the rest on exit, even on error.

    When a pass takes minutes every item is written immediately, while fast jobs avoid small files.
    """
    buffer, last_flush = [], time.monotonic()

    def enqueue(*items) -> None:
        nonlocal buffer, last_flush
        buffer += items
        if buffer and time.monotonic() - last_flush >= seconds:
            batch, buffer = buffer, []
            write(batch)
            last_flush = time.monotonic()

    try:
        yield enqueue
    finally:
        if buffer:
            write(buffer)


class RunStore:
    """Manages `run_meta`, `run_centroids`, `parent_runs`, `run_progress` and two history tables.

    The tables are stored in `folder` alongside the exports, or in the catalog if `database` is set.
    All writes are idempotent, and a run's record is written last: a run with a record is complete,
    and any other can safely be restarted.
    """

    def __init__(self, folder: Location, database: str | None = None):
        def open_table(name: str, *keys: str) -> AppendOnlyTable:
            if database is None:
                return ParquetAppendTable(folder / f"{name}.parquet", keys)
            return CatalogAppendTable(folder.spark, f"{database}.{name}", keys)

        self.folder = folder
        self.records = open_table("run_meta", "run_id")
        self.parents = open_table("parent_runs", "run_id")
        self.progress = open_table("run_progress", "run_id", "t")
        self.models = open_table("run_centroids", "run_id", "cluster_id")
        self.histories = {
            model_name: open_table(name, "run_id", "t", "cluster_id")
            for model_name, name in (
                ("kmeans", "centroid_history"),
                ("som", "map_history"),
            )
        }
        self.exports = folder / "exports"

    def open_experiment(self, name: str) -> str:
        """Return the id of the experiment `name`, registering it on first use."""
        experiment = (self.folder / "experiments").keep_json(
            f"experiment-{quote(name, safe='')}.json",
            lambda: {"experiment_id": name, "created": datetime.now().isoformat()},
        )
        return experiment["experiment_id"]

    def record(self, runs: Sequence[Run]) -> None:
        """Save the models, exports and records of runs that were trained on the same features."""
        spark = self.folder.spark
        models = [
            ((run.experiment_id, run.run_id), run.centroids)
            for run in runs
            if run.centroids
        ]
        if models:
            centroids_df = build_centroid_table(
                spark, models, ["experiment_id string", "run_id string"]
            )
            self.models.append(centroids_df)
            export_centroids(centroids_df, self.exports)
        self.records.append(
            create_local_dataframe(
                spark, map(_run_to_row, runs), _RECORD_SCHEMA
            ).coalesce(1)
        )

    def record_parent(self, experiment_id: str, run_id: str, params: dict) -> None:
        """Save the parent run that groups the runs of a search or comparison."""
        row = (experiment_id, run_id, json.dumps(params), datetime.now())
        self.parents.append(
            create_local_dataframe(self.folder.spark, [row], _PARENT_SCHEMA).coalesce(1)
        )

    def save_progress(self, checkpoints: Mapping[str, RunCheckpoint]) -> None:
        """Save checkpoints of unfinished runs, keyed by run id."""
        rows = [
            (run_id, t, json.dumps(params), weights.tolist())
            for run_id, (params, t, weights) in checkpoints.items()
        ]
        if rows:
            self.progress.append(
                create_local_dataframe(
                    self.folder.spark, rows, _PROGRESS_SCHEMA
                ).coalesce(1)
            )

    def load_progress(self, run_ids: Sequence[str]) -> dict[str, RunCheckpoint]:
        """Load the latest checkpoint for each run in `run_ids` that has one."""
        if not (run_ids and self.progress.exists()):
            return {}
        saved_df = self.progress.read(_PROGRESS_SCHEMA).filter(
            F.col("run_id").isin(list(run_ids))
        )
        latest_df = saved_df.groupBy("run_id").agg(
            F.expr("max_by(struct(param, t, weights), t)")
        )
        return {
            run_id: RunCheckpoint(json.loads(param), t, np.array(weights))
            for run_id, (param, t, weights) in latest_df.collect()
        }

    def history_log(self, model_name: str) -> AbstractContextManager[Callable]:
        """Return a `buffered` writer that appends (run id, t, centroids) to the model's history."""
        return buffered(partial(self.append_history, model_name))

    def append_history(
        self, model_name: str, steps: Sequence[tuple[str, int, Centroids]]
    ) -> None:
        """Append (run id, t, centroids) entries to the model's history table."""
        if steps:
            models = [((run_id, t), centroids) for run_id, t, centroids in steps]
            history_df = build_centroid_table(
                self.folder.spark, models, ["run_id string", "t int"]
            )
            self.histories[model_name].append(history_df)

    def load(self, run_ids: Sequence[str]) -> dict[str, Run]:
        """Load the recorded runs among `run_ids`, restoring each model's distance metric."""
        if not (run_ids and self.records.exists()):
            return {}
        run_filter = F.col("run_id").isin(list(run_ids))
        records = self.records.read(_RECORD_SCHEMA).filter(run_filter).collect()
        models = {}
        if records and self.models.exists():
            for batch in load_model_batches(
                self.models.read().filter(run_filter), "run_id"
            ):
                models |= batch
        return {row.run_id: _row_to_run(row, models.get(row.run_id)) for row in records}


def _run_to_row(run: Run) -> tuple:
    params = json.dumps(run.params)
    details = json.dumps(run.details, default=str)
    timing = (run.started, run.ended, run.runtime)
    extras = (run.parent_run_id, details, run.error)
    return (
        run.experiment_id,
        run.run_id,
        run.score,
        params,
        *timing,
        RUN_VERSION,
        *extras,
    )


def _row_to_run(row: Row, model: Centroids | None) -> Run:
    params = json.loads(row.param or "{}")
    details = json.loads(row.details or "{}")
    if model is not None:
        model = model.select(details.get("features", model.features))
        model = model.under(params.get("activation_distance", "euclidean"))
    return Run(
        row.experiment_id,
        row.run_id,
        params,
        parent_run_id=row.parent_run_id,
        details=details,
        started=row.start_timestamp,
        ended=row.end_timestamp,
        centroids=model,
        score=row.score,
        error=row.error,
    )
