"""File utilities for any Hadoop-compatible file system (HDFS, object store, local)."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that do not know the default file system."""
        return (
            self._fs.makeQualified(self._hadoop_path(self.path)).toUri().toASCIIString()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding hidden ones that start with ``_`` or ``.``."""
        if not self.has(""):
            return []
        all_names = (
            entry.getPath().getName() for entry in self._fs.listStatus(self._child(""))
        )
        return sorted(name for name in all_names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, write: Callable[[str], None]) -> None:
        """Call ``write`` with a hidden staging path, then rename that path to ``name``.

        Readers never see partial output, and an existing entry is never overwritten.
        """
        staging_name = f"_draft-{uuid4().hex}"
        write(f"{self.path}/{staging_name}")
        if self.has(name) or not self._fs.rename(
            self._child(staging_name), self._child(name)
        ):
            raise FileExistsError(f"{self.path}/{name} has already been published")

    def publish_text(self, name: str, text: str) -> None:
        def write(path: str) -> None:
            stream = self._fs.create(self._hadoop_path(path), False)
            try:
                stream.write(bytearray(text.encode()))
            finally:
                stream.close()

        self.publish(name, write)


class OwnFolder(Folder):
    """A scratch folder with a unique random name. Only these folders support deletion."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid4().hex}")

    def remove(self) -> None:
        self._fs.delete(self._child(""), True)
