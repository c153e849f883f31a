"""Parquet sinks that are safe to rerun after an interrupted job.

Every write goes to its own directory and becomes visible only once it is fully computed. Each
table assumes a single writer at a time.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthmap.errors import InputError
from hearthmap.sources.files import Location, OwnFolder

_VERSION_GLOB = "v" + "[0-9]" * 8 + "-*"
_METADATA_FILE = "_about.json"
_COMMIT_MARKER = "_COMMITTED"

# Retain the current version, plus the previous one for in-flight queries.
_RETAINED_VERSIONS = 2


class SnapshotTable:
    """A versioned table, overwritten in full and read from the latest committed `v<number>` folder.

    An overwrite may read from the table it replaces and may change the schema. It is committed with
    a marker file, so no data is moved. Old versions are cleaned up only by the instance that wrote
    them, so versions from earlier jobs are retained.
    """

    def __init__(self, folder: Location, schema: StructType | str | None = None):
        self.folder = folder
        self._schema = schema
        self._written: list[OwnFolder] = []

    def exists(self) -> bool:
        return self._current() is not None

    def location(self) -> Location:
        """Return the directory of the current version."""
        current = self._current()
        if current is None:
            raise InputError(f"no table is stored at {self.folder.path}")
        return current

    def label(self) -> str | int | None:
        """Return the current version's label, which writers use to detect completed work."""
        current = self._current()
        return current and (current / _METADATA_FILE).read_json()["label"]

    def read(self) -> DataFrame:
        reader = self.folder.spark.read
        if self._schema is not None:
            reader = reader.schema(self._schema)
        return reader.parquet(self.location().path)

    def read_notes(self) -> dict | None:
        """Return the custom JSON metadata stored with the current version."""
        return (self.location() / _METADATA_FILE).read_json()["notes"]

    def replace(
        self, rows: DataFrame, label: str | int | None = None, notes=None
    ) -> DataFrame:
        """Commit `rows` as a new version of the table and read it back."""
        version_numbers = [
            int(name[1:].partition("-")[0]) for name in self.folder.names(_VERSION_GLOB)
        ]
        version = OwnFolder(self.folder, f"v{max(version_numbers, default=0) + 1:08}")
        with version.discarded_on_error():
            rows.write.parquet(version.path)
            (version / _METADATA_FILE).write_json({"label": label, "notes": notes})
            (version / _COMMIT_MARKER).write_json(True)
        self._written.append(version)
        while len(self._written) > _RETAINED_VERSIONS:
            self._written.pop(0).discard()
        return self.folder.spark.read.schema(rows.schema).parquet(version.path)

    def _current(self) -> Location | None:
        versions = (
            self.folder / name for name in reversed(self.folder.names(_VERSION_GLOB))
        )
        return next(
            (version for version in versions if (version / _COMMIT_MARKER).exists()),
            None,
        )


class ParquetTable:
    """A flat Parquet directory, overwritten in full and readable by any Parquet reader.

    New data is fully staged first, so it may be derived from the existing data and a failed query
    leaves the table unchanged. Each new file then overwrites an old one, and any remaining old
    files are overwritten with zero-row files; no path is deleted. If the swap is interrupted, the
    table stays marked as incomplete until the next overwrite.
    """

    def __init__(self, folder: Location):
        self.folder = folder

    def label(self) -> str | None:
        """Return the last write's label, which writers use to detect completed work."""
        return self._about().get("label")

    def read_notes(self) -> dict | None:
        """Return the custom JSON metadata stored with the table."""
        return self._about().get("notes")

    def read(self) -> DataFrame:
        if self._about().get("is_incomplete"):
            raise InputError(
                f"replacing {self.folder.path} was stopped halfway; run the job again"
            )
        return self.folder.spark.read.parquet(self.folder.path)

    def replace(
        self, rows: DataFrame, label: str | None = None, notes=None
    ) -> DataFrame:
        """Overwrite the table with `rows` and read it back."""
        spark = self.folder.spark
        old_names = self.folder.names()
        has_subfolders = bool(self.folder.names("[!_.]*/*"))
        is_flat_table = (
            old_names == self.folder.names("*.parquet") and not has_subfolders
        )
        if self.folder.is_file() or not is_flat_table:
            raise InputError(
                f"{self.folder.path} is something else than a folder of Parquet files"
            )
        with self.folder.draft() as staging_dir:
            new_data_dir = staging_dir / "rows"
            empty_data_dir = staging_dir / "blank"
            rows.write.parquet(new_data_dir.path)
            new_names = new_data_dir.names()
            if len(old_names) > len(new_names):
                spark.read.schema(rows.schema).parquet(new_data_dir.path).limit(
                    0
                ).write.parquet(empty_data_dir.path)
            self.folder.put_json(_METADATA_FILE, {"is_incomplete": True})
            for new_name, old_name in zip_longest(new_names, old_names):
                if new_name:
                    (new_data_dir / new_name).move_over(
                        self.folder / (old_name or new_name)
                    )
                else:
                    (empty_data_dir / empty_data_dir.names()[0]).copy_over(
                        self.folder / old_name
                    )
            self.folder.put_json(_METADATA_FILE, {"label": label, "notes": notes})
        spark.catalog.refreshByPath(self.folder.path)
        return spark.read.schema(rows.schema).parquet(self.folder.path)

    def _about(self) -> dict:
        metadata_file = self.folder / _METADATA_FILE
        return metadata_file.read_json() if metadata_file.exists() else {}


class AppendOnlyTable(ABC):
    """An append-only table that is unique on `keys`.

    Appends may add new columns, which read as null in existing rows.
    """

    keys: list[str]

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table has ever been appended to."""

    @abstractmethod
    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read all rows. An explicit `schema` skips inference and lists the required columns."""

    @abstractmethod
    def _add(self, rows: DataFrame) -> None:
        """Write rows whose keys are known to be new."""

    def append(self, rows: DataFrame) -> None:
        """Append only the rows whose key is not in the table yet, so retries are idempotent."""
        if self.exists():
            new_rows = rows.join(
                self.read(rows.select(self.keys).schema), self.keys, "left_anti"
            )
            if new_rows.isEmpty():
                return
            rows = new_rows.to(rows.schema)
        self._add(rows)


class ParquetAppendTable(AppendOnlyTable):
    """An `AppendOnlyTable` backed by a plain Parquet directory."""

    def __init__(self, folder: Location, keys: Sequence[str]):
        self.folder = folder
        self.keys = list(keys)

    def exists(self) -> bool:
        return bool(self.folder.names())

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        if not self.exists():
            raise InputError(f"no table is stored at {self.folder.path}")
        return self.folder.spark.read.load(
            self.folder.path, "parquet", schema, mergeSchema=True
        )

    def _add(self, rows: DataFrame) -> None:
        with self.folder.draft() as staging_dir:
            rows.write.parquet(staging_dir.path)
            for name in staging_dir.names():
                (staging_dir / name).move_to(self.folder / name)


class CatalogAppendTable(AppendOnlyTable):
    """An `AppendOnlyTable` backed by a table in the session catalog."""

    def __init__(self, spark: SparkSession, name: str, keys: Sequence[str]):
        self.spark = spark
        self.name = name
        self.keys = list(keys)

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        return self.spark.read.table(self.name)

    def _add(self, rows: DataFrame) -> None:
        if self.exists():
            existing_df = self.read()
            rows = existing_df.limit(0).unionByName(rows, allowMissingColumns=True)
            if new_columns_ddl := rows.schema[len(existing_df.columns) :].toDDL():
                self.spark.sql(
                    f"ALTER TABLE {self.name} ADD COLUMNS ({new_columns_ddl})"
                )
        rows.write.mode("append").saveAsTable(self.name)


class BatchLog:
    """An idempotent streaming sink that writes one `batch=<id>` partition per micro-batch."""

    def __init__(self, folder: Location, schema: StructType):
        self.folder = folder
        self.schema = schema

    def holds(self, batch_id: int) -> bool:
        return self.partition(batch_id).exists()

    def partition(self, batch_id: int) -> Location:
        return self.folder / f"batch={batch_id}"

    def batch_ids(self) -> list[int]:
        return sorted(int(name.removeprefix("batch=")) for name in self.folder.names())

    def append(self, rows: DataFrame, batch_id: int) -> OwnFolder | None:
        """Write a batch and return its directory, or skip a replayed batch and return None."""
        if self.holds(batch_id):
            return None
        with OwnFolder(self.folder, "_draft").discarded_on_error() as batch_dir:
            rows.select(self.schema.names).write.parquet(batch_dir.path)
            batch_dir.rename(self.partition(batch_id))
        return batch_dir

    def read(self, with_batch: bool = False) -> DataFrame:
        """Read all rows, including the `batch` partition column if `with_batch` is set."""
        spark = self.folder.spark
        schema = StructType(self.schema.fields.copy()).add("batch", "long")
        if self.folder.names():
            rows = spark.read.schema(schema).parquet(self.folder.path)
        else:
            null_struct = F.lit(None).cast(schema).alias("row")
            rows = spark.range(1).select(null_struct).select("row.*").limit(0)
        return rows if with_batch else rows.drop("batch")


class UpsertTable:
    """A merge-on-read table with one row per key, upserted by each micro-batch.

    A batch writes only its own changes. Pending changes are compacted into the snapshot once they
    reach `merge_share` of its size or `max_pending` batches, so a large table is not rewritten for
    every small batch. `read` always applies all pending changes. Keys must be non-null.

    The last write for a key wins or, if `order` is given, the row with the greatest values in those
    columns. This is resolved during reads and compaction, so writing a batch never scans the table.
    """

    def __init__(
        self,
        folder: Location,
        schema: StructType,
        keys: Sequence[str],
        merge_share: float = 0.1,
        max_pending: int = 1024,
        order: Sequence[str] = (),
    ):
        self.keys = list(keys)
        self._order = list(order)
        self._snapshot = SnapshotTable(folder / "snapshot", schema)
        self._changes = BatchLog(folder / "changes", schema)
        self._merge_share = merge_share
        self._max_pending = max_pending
        self._pending_own: list[OwnFolder] = []
        self._merged_own: list[OwnFolder] = []

    def exists(self) -> bool:
        return self._snapshot.exists()

    def start_from(self, rows: DataFrame) -> None:
        """Initialize the table with `rows` if it does not exist yet."""
        if not self.exists():
            self._snapshot.replace(rows.select(self._changes.schema.names))

    def holds(self, batch_id: int) -> bool:
        return batch_id <= self._merged_through() or self._changes.holds(batch_id)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert `rows`, which must have unique keys. Replaying a batch is a no-op."""
        if self.holds(batch_id):
            return
        if not self.exists():
            self._snapshot.replace(rows.select(self._changes.schema.names), batch_id)
            return
        self._pending_own.append(self._changes.append(rows, batch_id))
        if self._merge_is_due():
            self._snapshot.replace(self.read(), batch_id)
            for batch_dir in self._merged_own:
                batch_dir.discard()
            self._merged_own, self._pending_own = self._pending_own, []

    def read(self) -> DataFrame:
        if not self.exists():
            return self._changes.read()
        snapshot_df = self._snapshot.read()
        pending_ids = self._pending()
        if not pending_ids:
            return snapshot_df
        changes_df = self._changes.read(with_batch=True).filter(
            F.col("batch") >= pending_ids[0]
        )
        unchanged_df = snapshot_df.join(changes_df, self.keys, "left_anti")
        if self._order:
            matched_df = snapshot_df.join(changes_df, self.keys, "left_semi")
            changes_df = changes_df.unionByName(matched_df, allowMissingColumns=True)
        latest_row = F.max_by(F.struct("*"), F.struct(*self._order, "batch"))
        latest_df = changes_df.groupBy(self.keys).agg(latest_row.alias("newest"))
        upserted_df = latest_df.select("newest.*").drop("batch")
        return unchanged_df.unionByName(upserted_df).select(snapshot_df.columns)

    def _merged_through(self) -> int:
        batch_id = self._snapshot.label()
        return -1 if batch_id is None else batch_id

    def _pending(self) -> list[int]:
        last_merged_id = self._merged_through()
        return [
            batch_id
            for batch_id in self._changes.batch_ids()
            if batch_id > last_merged_id
        ]

    def _merge_is_due(self) -> bool:
        pending_ids = self._pending()
        if len(pending_ids) >= self._max_pending:
            return True
        pending_bytes = sum(
            self._changes.partition(batch_id).size() for batch_id in pending_ids
        )
        return pending_bytes >= self._merge_share * self._snapshot.location().size()
