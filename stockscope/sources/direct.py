"""Direct file access from Spark tasks through Arrow file systems.

Spark's built-in readers skip empty files and names starting with ``_`` or ``.``, and can't seek in
binary files. Paths must be fully qualified Hadoop URIs: ``file:/a/b``, ``s3a://bucket/a``.
"""

from __future__ import annotations

import re
import sys
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Maps Hadoop URI schemes to their Arrow equivalents.
_SCHEMES = {
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}
_URI_PATTERN = re.compile(r"([^:/]+):(//[^/]*|)(.*)", re.DOTALL)

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class DirectFileClient:
    """File client that caches Arrow file systems by scheme and authority within a task."""

    def __init__(self) -> None:
        self._systems = {("file", ""): (fs.LocalFileSystem(), "")}

    def reaches(self, path: str) -> bool:
        """Return whether the path exists and Arrow has a working driver for it."""
        try:
            filesystem, fs_path = self._locate(path)
            return filesystem.get_file_info(fs_path).type != fs.FileType.NotFound
        except (KeyError, OSError, pa.ArrowException):
            return False

    def open(self, path: str) -> pa.NativeFile:
        """Open the file for random-access reads."""
        filesystem, fs_path = self._locate(path)
        return filesystem.open_input_file(fs_path)

    def read(self, path: str) -> bytes | None:
        """Read the file, or return None if it is missing or access is denied.

        Other errors propagate and fail the task.
        """
        try:
            with self.open(path) as file:
                return file.read()
        except (FileNotFoundError, PermissionError):
            return None

    def explore(self, paths: Iterable[str], max_subdirs: int) -> Iterator[tuple]:
        """Yield ``(path, size, mtime_ms)`` for files at or under ``paths``, breadth-first.

        At most ``max_subdirs`` subdirectories are listed in addition to ``paths``. Unvisited
        directories are yielded last as ``(path, None, None)``.
        """
        pending_dirs = deque()

        def visit_entry(path: str, entry: fs.FileInfo) -> list[tuple]:
            if entry.type == fs.FileType.Directory:
                pending_dirs.append(path)
                return []
            return [(path, entry.size or 0, (entry.mtime_ns or 0) // 10**6)]

        for path in paths:
            filesystem, fs_path = self._locate(path)
            yield from visit_entry(path, filesystem.get_file_info(fs_path))
        for _ in range(len(pending_dirs) + max_subdirs):
            if pending_dirs:
                directory = pending_dirs.popleft()
                filesystem, fs_path = self._locate(directory)
                for entry in filesystem.get_file_info(
                    fs.FileSelector(fs_path, allow_not_found=True)
                ):
                    yield from visit_entry(f"{directory}/{entry.base_name}", entry)
        yield from ((directory, None, None) for directory in pending_dirs)

    def _locate(self, path: str) -> tuple[fs.FileSystem, str]:
        scheme, authority, uri_path = _URI_PATTERN.fullmatch(path).groups()
        if (scheme, authority) not in self._systems:
            self._systems[scheme, authority] = fs.FileSystem.from_uri(
                f"{_SCHEMES[scheme]}:{authority}/"
            )
        filesystem, base_path = self._systems[scheme, authority]
        return filesystem, base_path.rstrip("/") + uri_path
