"""Lightweight file operations on any Hadoop-compatible file system."""

import hashlib
import math
import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession


class TemporaryFolder(NamedTuple):
    """A temporary directory owned by this application, with a callback to delete it early."""

    path: str
    discard: Callable[[], object]


class File(NamedTuple):
    """A file's path, size in bytes, and modification time in epoch milliseconds."""

    path: str
    size: int
    changed: int


class FileSystem:
    """A wrapper around the Hadoop file system for ``root``: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def is_folder(self, path: str) -> bool:
        """Return whether the path is a directory."""
        return (
            self.exists(path) and self._fs.getFileStatus(self._path(path)).isDirectory()
        )

    def names(self, directory: str) -> list[str]:
        """Return the sorted non-hidden names in a directory, or an empty list if it is missing."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def files(self, path: str) -> Iterator[File]:
        """Recursively yield the non-hidden files at or under ``path``."""
        for status in self._fs.listStatus(self._path(path)):
            entry_path = status.getPath().toString()
            if entry_path.rpartition("/")[2].startswith(("_", ".")):
                continue
            if status.isDirectory():
                yield from self.files(entry_path)
            else:
                yield File(entry_path, status.getLen(), status.getModificationTime())

    def signature(self, path: str, max_mtime: float = math.inf) -> str | None:
        """Hash the metadata of the `files` last modified at or before ``max_mtime``.

        Returns ``None`` if the path does not exist.
        """
        if not self.exists(path):
            return None
        files = sorted(file for file in self.files(path) if file.changed <= max_mtime)
        return hashlib.sha256(repr(files).encode()).hexdigest()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Atomically create a small file."""
        temp_path = f"{path}.unfinished"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Move a file, failing if the target already exists."""
        self._fs.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot move {source} to {target}")

    def make_folder(self, directory: str) -> None:
        """Create a directory if it does not exist."""
        self._fs.mkdirs(self._path(directory))

    def make_temporary(self, parent: str) -> TemporaryFolder:
        """Create a uniquely named directory in ``parent``, deleted when the application exits."""
        temp_dir = f"{parent.rstrip('/')}/intermediate-{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        self._fs.deleteOnExit(self._path(temp_dir))
        return TemporaryFolder(
            temp_dir, lambda: self._fs.delete(self._path(temp_dir), True)
        )
