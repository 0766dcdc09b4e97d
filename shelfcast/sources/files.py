"""Small metadata files on any Hadoop-compatible file system: HDFS, object store or local disk."""

import json
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._files.isDirectory(self._path)

    def create(self) -> None:
        """Create the directory and its parents if they don't exist."""
        self._files.mkdirs(self._path)

    @contextmanager
    def temporary_child(self) -> Iterator[str]:
        """Create a temporary subdirectory, yield its path and delete it on exit."""
        name = f"temporary-{uuid4().hex}"
        temp_dir = self._child(name)
        if self.has(name) or not self._files.mkdirs(temp_dir):
            raise OSError(f"{temp_dir} could not be created")
        try:
            yield temp_dir.toString()
        finally:
            self._files.delete(temp_dir, True)

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with the given name."""
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """List the names of all entries in sorted order."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Encode the text and write it with ``create_file``."""
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a small file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._child(f".{name}.{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self._child(name)} was created by another writer")

    def _child(self, name: str) -> JavaObject:
        return self._new_path(self._path, name)


class CommitLog:
    """A log of small JSON commits, numbered from 1. The latest defines a path's current state."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = path
        self._folder = Folder(spark, f"{path}/_commits")

    def last_number(self) -> int:
        """Return the latest commit version, or 0 if the log is empty."""
        # Versions are contiguous, so exponential search finds the latest without listing them all.
        bound = 1
        while not self._is_missing(bound):
            bound *= 2
        return (
            bisect_left(range(bound), True, lo=bound // 2 + 1, key=self._is_missing) - 1
        )

    def read(self, version: int) -> dict:
        """Read the commit with the given version."""
        if not version:
            raise FileNotFoundError(f"nothing was published at {self._path}")
        return json.loads(self._folder.read_text(self._name(version)))

    def add(self, version: int, content: dict) -> None:
        """Write the next commit. Fails if a concurrent writer already committed this version."""
        self._folder.create_text(self._name(version), json.dumps(content))

    def _is_missing(self, version: int) -> bool:
        return not self._folder.has(self._name(version))

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:08d}.json"
