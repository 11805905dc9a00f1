"""File system operations that Spark's readers and writers don't provide, for any Hadoop-compatible storage."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import closing
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class PathStats(NamedTuple):
    """File count, total size and modification time (epoch milliseconds) of a file or directory."""

    files: int
    size_bytes: int
    modified: int


class _LazyFileNames(Sequence[str]):
    """File names in a listing, fetched lazily from the JVM because listings can be large."""

    def __init__(self, statuses: Sequence[Any]) -> None:
        self._statuses = statuses

    def __len__(self) -> int:
        return len(self._statuses)

    def __getitem__(self, index: int) -> str:
        return self._statuses[index].getPath().getName()


class Location:
    """A file, directory or glob pattern, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._store = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._store.exists(self._path)

    def is_folder(self) -> bool:
        return self._store.isDirectory(self._path)

    def footprint(self) -> PathStats:
        summary = self._store.getContentSummary(self._path)
        modified = self._store.getFileStatus(self._path).getModificationTime()
        return PathStats(summary.getFileCount(), summary.getLength(), modified)

    def matching_names(self) -> Sequence[str]:
        """Return the sorted names of the files that match this glob pattern."""
        return _LazyFileNames(self._store.globStatus(self._path) or [])

    def create_empty(self) -> None:
        """Create an empty file, failing if it already exists."""
        self._store.create(self._path, False).close()

    def write_text(self, text: str) -> None:
        """Write a small text file, overwriting any existing one."""
        with closing(self._store.create(self._path, True)) as stream:
            stream.write(text.encode())

    def create_temporary_folder(self) -> Callable[[], object]:
        """Create a directory that is deleted on application exit, failing if the path already exists.

        Returns a cleanup callback that deletes the directory immediately.
        """
        if self.exists():
            raise FileExistsError(str(self))
        self._store.mkdirs(self._path)
        self._store.deleteOnExit(self._path)
        return lambda: self._store.delete(self._path, True)
