"""A membership history table whose amortized update cost is proportional to the batch size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthmap.operators.periods import (
    PERIOD_FIELDS,
    build_membership_periods,
    revised_periods,
)
from hearthmap.sources.files import Location
from hearthmap.sources.scratch import Stager, Workspace, stage
from hearthmap.sources.sinks import BatchLog, SnapshotTable
from hearthmap.sources.tables import create_local_dataframe


class PeriodHistory:
    """Segment membership periods (SCD Type 2), stored as a snapshot plus a full assignment log.

    A late update can split any earlier period, so updating the snapshot scans the whole log. A batch
    therefore only appends to the log, and the snapshot is updated once pending batches reach
    `merge_share` of the size of those already merged. This keeps the amortized reads per row
    constant however long the stream runs. `read` always applies all pending batches.
    """

    def __init__(
        self,
        folder: Location,
        assignment_schema: StructType,
        id_column: str,
        merge_share: float = 0.1,
    ):
        self._id_column = id_column
        self._schema = StructType(
            [assignment_schema[id_column], *StructType.fromDDL(PERIOD_FIELDS)]
        )
        self._log = BatchLog(folder / "assignments", assignment_schema)
        self._snapshot = SnapshotTable(folder / "history", self._schema)
        self._merge_share = merge_share

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch of new assignments. Idempotent if the batch is replayed."""
        self._log.append(batch_df, batch_id)
        pending_ids = self._pending()
        merged_bytes = (
            self._snapshot.read_notes()["log_bytes"] if self._snapshot.exists() else 0
        )
        pending_bytes = sum(
            self._log.partition(pending_id).size() for pending_id in pending_ids
        )
        if pending_ids and pending_bytes >= self._merge_share * merged_bytes:
            with Workspace(self._log.folder.spark) as workspace:
                metadata = {"log_bytes": merged_bytes + pending_bytes}
                self._snapshot.replace(
                    self._applying(pending_ids, workspace.stage),
                    pending_ids[-1],
                    metadata,
                )

    def read(self) -> DataFrame:
        if pending_ids := self._pending():
            return self._applying(pending_ids, stage)
        if self._snapshot.exists():
            return self._snapshot.read()
        return create_local_dataframe(self._log.folder.spark, [], self._schema)

    def _pending(self) -> list[int]:
        last_merged_id = self._snapshot.label()
        return [
            batch_id
            for batch_id in self._log.batch_ids()
            if last_merged_id is None or batch_id > last_merged_id
        ]

    def _applying(self, pending_ids: Sequence[int], materialize: Stager) -> DataFrame:
        pending_df = self._log.read(with_batch=True).filter(
            F.col("batch") >= pending_ids[0]
        )
        if not self._snapshot.exists():
            initial_df = pending_df.withColumn("periods_before", F.lit(0))
            return build_membership_periods(initial_df, self._id_column)
        snapshot_df = self._snapshot.read()
        with revised_periods(
            snapshot_df, self._log.read(), pending_df, self._id_column
        ) as revised_df:
            revised_df = materialize(revised_df)
        unchanged_df = snapshot_df.join(
            revised_df, [self._id_column, "period_no"], "left_anti"
        )
        return unchanged_df.unionByName(revised_df)
