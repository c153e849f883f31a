"""A small persisted table of counts and means, updated incrementally by each micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthmap.sources.files import Location
from hearthmap.sources.sinks import SnapshotTable
from hearthmap.sources.tables import create_local_dataframe


class RunningMeans:
    """Running counts and means per key.

    In `schema`, the columns before `count_column` are the keys and those after it are the means.
    Every version is labelled with the ID of the batch that wrote it, so a replayed batch is not
    counted twice. A late row simply updates its key's means.
    """

    def __init__(self, folder: Location, schema: StructType, count_column: str):
        self._table = SnapshotTable(folder, schema)
        self._schema = schema
        self._count = count_column

    def start_from(self, initial_df: DataFrame) -> None:
        """Initialize the table with `initial_df` if it does not exist yet."""
        if not self._table.exists():
            self._table.replace(initial_df.select(self._schema.names))

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge in a batch that has the table's schema. A key with a count of 0 keeps its means."""
        if self._table.label() == batch_id:
            return
        columns = self._schema.names
        count_column = self._count
        keys = columns[: columns.index(count_column)]
        mean_columns = columns[columns.index(count_column) + 1 :]
        weighted_means = [
            F.expr(
                f"coalesce(try_divide(sum({count_column} * {mean}), sum({count_column})), max({mean})) AS {mean}"
            )
            for mean in mean_columns
        ]
        grouped = self.read().unionByName(batch_df.select(columns)).groupBy(keys)
        self._table.replace(
            grouped.agg(F.sum(count_column).alias(count_column), *weighted_means),
            batch_id,
        )

    def read(self) -> DataFrame:
        if self._table.exists():
            return self._table.read()
        return create_local_dataframe(self._table.folder.spark, [], self._schema)
