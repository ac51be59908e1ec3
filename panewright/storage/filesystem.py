"""Paths on shared cluster storage, accessed using the session's Hadoop configuration."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class StoragePath:
    """A path on any Hadoop-compatible file system. For housekeeping only; use DataFrames to read and write data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.uri}/{name}")

    def __repr__(self) -> str:
        return self.uri

    @property
    def name(self) -> str:
        """The final path component."""
        return self.uri.rpartition("/")[2]

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is an existing directory."""
        return self.exists() and self._fs.getFileStatus(self._path).isDirectory()

    def matches_anything(self) -> bool:
        """Return whether this path, treated as a glob pattern, has any matches."""
        return bool(self._fs.globStatus(self._path))

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._fs.mkdirs(self._path)

    def children(self) -> dict[str, float]:
        """Map entry names to modification times in Unix seconds. The result is empty if the directory is missing."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        return {
            entry.getPath().getName(): entry.getModificationTime() / 1000
            for entry in entries
        }

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file, creating parent directories if needed."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, creating parent directories if needed."""
        stream = self._fs.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: StoragePath) -> None:
        """Rename this path to ``target``, whose parent directory must exist."""
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")


class OwnedPath(StoragePath):
    """A path with a unique random name. Only these paths support deletion, as they cannot hold pre-existing data."""

    def __init__(self, parent: StoragePath, prefix: str):
        super().__init__(parent.spark, f"{parent.uri}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Recursively delete this path."""
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark this path for deletion when the Spark application ends."""
        self._fs.deleteOnExit(self._path)
