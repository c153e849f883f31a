"""Convert between centroid tables and in-memory models.

A centroid table has `cluster_id` and one column per feature, plus the columns that identify which
model, run or step a row belongs to.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from os import PathLike

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hearthmap.budget import MODEL_BUDGET
from hearthmap.centroids import Centroids
from hearthmap.errors import InputError
from hearthmap.functions import sql
from hearthmap.sources.tables import create_local_dataframe, read_table

_LABEL_COLUMNS = ("model_name", "experiment_id", "run_id", "t", "cluster_id")

# The partition column used to split a centroid table into export files.
EXPORT_FILE = "export_file"


def require_unreserved_names(features: Sequence[str]) -> None:
    """Reject feature names that collide with reserved centroid table columns."""
    reserved = [
        feature
        for feature in features
        if feature.lower() in (*_LABEL_COLUMNS, EXPORT_FILE)
    ]
    if reserved:
        raise InputError(
            f"rename the features that run tables reserve: {', '.join(reserved)}"
        )


def get_weight_columns(df: DataFrame) -> list[str]:
    """Return the feature columns of a centroid table."""
    return [column for column in df.columns if column not in _LABEL_COLUMNS]


def load_model_batches(
    df: DataFrame, key: str, max_weights: int | None = None
) -> Iterator[dict[str, Centroids]]:
    """Yield batches of models keyed by `key`, limited by `max_weights` or the model budget.

    Duplicate rows are dropped. A table within the limit is collected in one job; a larger one is
    streamed to the driver in key order. A model is never split across batches.
    """
    features = get_weight_columns(df)
    max_rows = max(1, (max_weights or MODEL_BUDGET.weights) // len(features))
    weights_df = df.selectExpr(
        sql.name(key), "cluster_id", f"{sql.feature_vector(features)} AS weights"
    )
    sorted_rows = weights_df.orderBy(key).limit(max_rows + 1).collect()
    if len(sorted_rows) > max_rows:
        sorted_rows = (
            weights_df.dropDuplicates([key, "cluster_id"])
            .orderBy(key)
            .toLocalIterator()
        )

    batch, batch_row_count = {}, 0
    for name, model_rows in groupby(sorted_rows, key=lambda row: row[0]):
        model = _rows_to_model(model_rows, features)
        if batch and batch_row_count + len(model) > max_rows:
            yield batch
            batch, batch_row_count = {}, 0
        batch[name] = model
        batch_row_count += len(model)
    if batch:
        yield batch


def load_model(df: DataFrame, key: str, name: str) -> Centroids:
    """Load the model whose `key` column equals `name` from a centroid table."""
    for batch in load_model_batches(df.filter(F.col(key) == name), key):
        return batch[name]
    raise InputError(f"no centroids are stored for {key} {name!r}")


def load_saved_model(
    spark: SparkSession, data_dir: str | PathLike, name: str
) -> Centroids:
    """Load a model by name from the `saved_models` table."""
    return load_model(read_table(spark, data_dir, "saved_models"), "model_name", name)


def build_centroid_table(
    spark: SparkSession,
    models: Iterable[tuple[Sequence, Centroids]],
    labels: Sequence[str] = (),
) -> DataFrame:
    """Build a centroid table from (label values, model) pairs; `labels` are DDL fields."""
    models = list(models)
    features = models[0][1].features
    rows = [
        (*label_values, cluster_id, *weights)
        for label_values, model in models
        for cluster_id, weights in zip(
            model.ids, model.aligned_with(features).weights.tolist()
        )
    ]
    fields = [
        *labels,
        "cluster_id int",
        *(f"{name} double" for name in sql.names(features)),
    ]
    return create_local_dataframe(spark, rows, ", ".join(fields)).coalesce(1)


def _rows_to_model(rows: Iterable[Row], features: Sequence[str]) -> Centroids:
    """Build a model from its rows, dropping all-null columns, which belong to other models."""
    weights = {row.cluster_id: row.weights for row in rows}
    columns = {
        feature: values
        for feature, values in zip(features, zip(*weights.values()))
        if any(value is not None for value in values)
    }
    return Centroids(list(weights), list(zip(*columns.values())), tuple(columns))
