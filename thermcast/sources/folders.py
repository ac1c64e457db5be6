"""Directory operations on any Hadoop-compatible file system (local, HDFS, object stores)."""

from __future__ import annotations

import uuid
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession


class PathStats(NamedTuple):
    """File count, size and modification time of a path, used to detect newly arrived data."""

    files: int
    size: int
    modified_millis: int


class Directory:
    """Provides the small-file operations that Spark's readers and writers do not offer."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = str(uri).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path().getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, name: str = ""):
        return self._hadoop_path(f"{self.uri}/{name}")

    def has(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def names(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern, in sorted order."""
        depth = pattern.count("/") + 1
        statuses = self._fs.globStatus(self._path(pattern)) or []
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def extent(self, name: str) -> PathStats:
        path = self._path(name)
        summary = self._fs.getContentSummary(path)
        status = self._fs.getFileStatus(path)
        return PathStats(
            summary.getFileCount(), summary.getLength(), status.getModificationTime()
        )

    def last(self, pattern: str) -> str | None:
        """Return the name of the last glob match without fetching the others from the JVM."""
        statuses = self._fs.globStatus(self._path(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._path(name))) as stream:
            return bytes(stream.readAllBytes()).decode()


class ScratchDirectory(Directory):
    """A new, uniquely named directory. Only these, created by the current run, can be deleted."""

    def __init__(self, spark: SparkSession, parent: Directory, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self._parent = parent
        super().__init__(spark, f"{parent.uri}/{self.name}")

    def write_bytes(self, name: str, content: bytes) -> None:
        with closing(self._fs.create(self._path(name), False)) as stream:
            stream.write(bytearray(content))

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def claim(self, name: str) -> bool:
        """Atomically rename this directory to ``name`` in its parent; return True on success.

        Renaming onto an existing directory either fails or moves the source inside it. Both mean
        that another writer claimed the name first.
        """
        renamed = self._fs.rename(self._path(), self._parent._path(name))
        if self._parent.has(f"{name}/{self.name}"):
            self.uri = f"{self._parent.uri}/{name}/{self.name}"
            return False
        if renamed:
            self.name, self.uri = name, f"{self._parent.uri}/{name}"
        return renamed

    def discard(self) -> None:
        self._fs.delete(self._path(), True)
