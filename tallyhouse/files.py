"""File utilities for any file system Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``path``. Intended only for metadata and small files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualify(self, path: str) -> str:
        """Return the fully qualified ``path``, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size of a file or folder in bytes."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, excluding those Spark treats as hidden."""
        if not self.exists(folder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def last_match(self, pattern: str) -> str | None:
        """Return the last glob match in name order, or None. Only that path is fetched from the JVM."""
        matches = self._system.globStatus(self._path(pattern))
        return matches[-1].getPath().toString() if matches else None

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._path(f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(f"{path} was written by someone else first.")

    def folder_until_exit(self, parent: str) -> str:
        """Create a temporary folder under ``parent`` that is deleted on application exit."""
        folder = f"{parent}/{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(folder))
        self._system.deleteOnExit(self._path(folder))
        return folder

    def rolling_folders(self, parent: str) -> Iterator[str]:
        """Yield new folders from ``folder_until_exit`` indefinitely, retaining only the latest two."""
        previous_folder = self.folder_until_exit(parent)
        yield previous_folder
        while True:
            current_folder = self.folder_until_exit(parent)
            yield current_folder
            self._system.delete(self._path(previous_folder), True)
            previous_folder = current_folder

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a temporary path under ``parent`` and delete it recursively when the context exits."""
        folder = f"{parent}/{uuid.uuid4().hex}"
        try:
            yield folder
        finally:
            self._system.delete(self._path(folder), True)
