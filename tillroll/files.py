"""Utilities for small metadata files on any Hadoop-compatible file system."""

import json
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on the Hadoop file system resolved from its path. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._to_path(path).getFileSystem(hadoop_conf)

    @property
    def uri(self) -> str:
        """The fully qualified URI, for code that does not know Spark's default file system."""
        return self._fs.makeQualified(self._to_path(self.path)).toString()

    def exists(self) -> bool:
        """Return whether the path is an existing directory; False for a file or glob pattern."""
        return self._fs.isDirectory(self._to_path(self.path))

    def create(self) -> None:
        self._fs.mkdirs(self._to_path(self.path))

    def remove_when_spark_ends(self) -> None:
        """Delete on exit. Use only for uniquely named scratch folders created by this run."""
        self._fs.deleteOnExit(self._to_path(self.path))

    def remove(self) -> None:
        """Delete recursively. Use only for uniquely named scratch folders created by this run."""
        self._fs.delete(self._to_path(self.path), True)
        self._fs.cancelDeleteOnExit(self._to_path(self.path))

    def move_to(self, path: str) -> None:
        """Move the folder within the same file system. The target must not exist."""
        target = self._to_path(path)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(
            self._to_path(self.path), target
        ):
            raise OSError(f"could not move {self.path} to {path}")

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        path = self._to_path(self.path)
        if not self._fs.exists(path):
            return []
        names = (status.getPath().getName() for status in self._fs.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has(self, name: str) -> bool:
        return self._fs.exists(self._to_path(self.path, name))

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._to_path(self.path, name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, name: str, content: Any) -> None:
        """Atomically write a new JSON file, failing if it already exists."""
        temp_path = self._to_path(self.path, f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        target = self._to_path(self.path, name)
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            raise FileExistsError(
                f"{self.path}/{name} was already written by another run"
            )


class Journal:
    """An append-only log of JSON entries, one file each, numbered consecutively from 1."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def last_number(self) -> int:
        """Return the latest entry number, or 0 if the journal is empty.

        Uses binary search, since a stream appends an entry with every batch.
        """

        def is_missing(number: int) -> bool:
            return not self._folder.has(self._name(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def read(self, number: int) -> Any:
        return self._folder.read_json(self._name(number))

    def write(self, number: int, entry: Any) -> None:
        self._folder.publish_json(self._name(number), entry)

    @staticmethod
    def _name(number: int) -> str:
        return f"{number:010d}.json"
