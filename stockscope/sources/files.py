"""Basic file operations for any file system that Spark can access."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

# Matches a component of a relative path that Spark's file readers treat as hidden.
HIDDEN_PATH_PATTERN = r"(^|/)(\.[^/]*|_[^/=]*|[^/]*\._COPYING_)(/|$)"


class FileInfo(NamedTuple):
    path: str
    size: int
    modified: int
    """Modification time in epoch milliseconds."""
    hidden: bool
    """Whether Spark's readers skip the file because of its name or a parent directory's name."""


class Folder:
    """A directory on HDFS, an object store or a local disk. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._hadoop_path = self._hadoop.Path
        self._settings = spark._jsc.hadoopConfiguration()
        self._system = self._hadoop_path(self.path).getFileSystem(self._settings)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def full_path(self) -> str:
        """Return the fully qualified path, with ``.`` and ``..`` resolved."""
        return (
            self._system.makeQualified(self._hadoop_path(self.path))
            .toString()
            .rstrip("/")
        )

    def has(self, name: str) -> bool:
        """Return whether the file or subdirectory exists."""
        return self._system.exists(self._locate(name))

    def names(self, subdir: str) -> list[str]:
        """Return a subdirectory's sorted entry names, excluding markers such as ``_SUCCESS``."""
        statuses = (
            self._system.listStatus(self._locate(subdir)) if self.has(subdir) else ()
        )
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def is_file(self, name: str) -> bool:
        """Return whether the entry is a file rather than a directory."""
        return self._system.getFileStatus(self._locate(name)).isFile()

    def walk(self, name: str = "") -> Iterator[FileInfo]:
        """Recursively yield the files under ``name``, or just that entry if it is a file."""
        stack = [(self._locate(name), False)]
        while stack:
            directory, parent_hidden = stack.pop()
            for status in self._system.listStatus(directory):
                path = status.getPath().toString()
                hidden = parent_hidden or bool(
                    re.search(HIDDEN_PATH_PATTERN, path.rpartition("/")[2])
                )
                if status.isDirectory():
                    stack.append((status.getPath(), hidden))
                else:
                    yield FileInfo(
                        path, status.getLen(), status.getModificationTime(), hidden
                    )

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a temporary subdirectory, yield its path and delete it on exit."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.make(name)
        try:
            yield self / name
        finally:
            self.remove(name)

    def remove(self, subdir: str) -> None:
        """Recursively delete a subdirectory created by this run."""
        self._system.delete(self._locate(subdir), True)

    def make(self, subdir: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._system.mkdirs(self._locate(subdir))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file. Fails if the file already exists."""
        stream = self._system.create(self._locate(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def copy_in(self, path: str, name: str) -> str:
        """Copy a file from any file system without overwriting and return the copy's full path."""
        source = self._hadoop_path(path)
        target = self._locate(name)
        source_fs = source.getFileSystem(self._settings)
        copy = self._hadoop.FileUtil.copy
        copy(source_fs, source, self._system, target, False, False, self._settings)
        return f"{self.full_path()}/{name}"

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. Fails if the destination already exists."""
        if self.has(new_name):
            raise FileExistsError(self / new_name)
        if not self._system.rename(self._locate(name), self._locate(new_name)):
            raise OSError(f"could not rename {self / name} to {self / new_name}")

    def _locate(self, name: str):
        return self._hadoop_path(self / name)
