"""Path operations and atomic writes on any Hadoop-compatible file system."""

import json
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property
from os import PathLike, fspath
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str | PathLike):
        self.spark = spark
        self.path = fspath(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def __fspath__(self) -> str:
        return self.path

    def qualified(self) -> str:
        """Return the fully qualified path, as it appears in Spark's file listings."""
        return self._system.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def is_file(self) -> bool:
        return self._system.isFile(self._handle)

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        return self._system.getContentSummary(self._handle).getLength()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the non-hidden entries that match a glob pattern."""
        escaped_path = re.sub(r"([\\{}\[\]*?])", r"\\\1", self.path)
        matches = self._system.globStatus(
            Location(self.spark, f"{escaped_path}/{pattern}")._handle
        )
        names = [status.getPath().getName() for status in matches or ()]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move_to(self, target: "Location") -> None:
        """Rename to `target`, which must not already exist."""
        if target.exists() or not self._system.rename(self._handle, target._handle):
            raise FileExistsError(f"cannot move {self.path} to {target.path}")

    def move_over(self, target: "Location") -> None:
        """Rename this file, atomically replacing any file at `target`."""
        if not target.exists():
            self.move_to(target)
            return
        hadoop_fs = self.spark._jvm.org.apache.hadoop.fs
        options = self.spark.sparkContext._gateway.new_array(
            hadoop_fs.Options.Rename, 1
        )
        options[0] = hadoop_fs.Options.Rename.OVERWRITE
        file_context = hadoop_fs.FileContext.getFileContext(
            self._system.getUri(), self._settings
        )
        file_context.rename(self._handle, target._handle, options)

    def copy_over(self, target: "Location") -> None:
        """Overwrite `target` with this file's contents."""
        source = self._system.open(self._handle)
        sink = target._system.create(target._handle, True)
        self.spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
            source, sink, self._settings, True
        )

    def read_json(self) -> Any:
        stream = self._system.open(self._handle)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, document: Any) -> None:
        stream = self._system.create(self._handle, False)
        try:
            stream.write(json.dumps(document, indent=1).encode())
        finally:
            stream.close()

    def put_json(self, name: str, document: Any) -> None:
        """Atomically write or overwrite the JSON file `name` in this directory."""
        with self.draft() as staging_dir:
            (staging_dir / name).write_json(document)
            (staging_dir / name).move_over(self / name)

    def keep_json(self, name: str, default_factory: Callable[[], object]) -> Any:
        """Read the JSON file `name`, first creating it from `default_factory()` if missing."""
        if not (self / name).exists():
            with self.draft() as staging_dir:
                (staging_dir / name).write_json(default_factory())
                (staging_dir / name).move_to(self / name)
        return (self / name).read_json()

    @contextmanager
    def draft(self) -> Iterator["OwnFolder"]:
        """Yield a hidden staging subdirectory, deleted on exit along with anything left in it."""
        staging_dir = OwnFolder(self, "_draft")
        try:
            yield staging_dir
        finally:
            staging_dir.discard()

    @property
    def _settings(self):
        return self.spark._jsparkSession.sessionState().newHadoopConf()

    @cached_property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._handle.getFileSystem(self._settings)


class OwnFolder(Location):
    """A directory owned by this process, with a unique random name.

    This is the only kind of location that the library ever deletes.
    """

    def __init__(self, parent: Location, label: str):
        super().__init__(parent.spark, parent / f"{label}-{uuid.uuid4().hex}")

    @contextmanager
    def discarded_on_error(self) -> Iterator["OwnFolder"]:
        try:
            yield self
        except Exception:
            self.discard()
            raise

    def rename(self, target: Location) -> None:
        """Move the directory to `target`, which must not exist, and update this object's path."""
        self.move_to(target)
        self.path, self._handle = target.path, target._handle

    def discard(self) -> None:
        self._system.delete(self._handle, True)

    def discard_on_exit(self) -> None:
        self._system.deleteOnExit(self._handle)
