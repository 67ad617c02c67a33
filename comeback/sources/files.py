"""Small-file I/O and commit markers on any file system that Spark can write to.

A *commit* is a fully written folder. Each attempt writes to a new folder and adds the marker last,
so an interrupted write leaves earlier commits intact and its partial output is never read.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

_COMMIT_MARKER = "_COMMITTED"


def _resolve_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    file_system, path = _resolve_path(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names in a folder that match a glob pattern."""
    file_system, path = _resolve_path(spark, f"{folder}/{pattern}")
    return [entry.getPath().getName() for entry in file_system.globStatus(path) or []]


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small UTF-8 file, creating its folder if needed."""
    file_system, path = _resolve_path(spark, location)
    stream = file_system.create(path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file."""
    file_system, path = _resolve_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class TemporaryFolder:
    """A new, uniquely named folder that is deleted by :meth:`discard` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.location = f"{parent}/comeback-{uuid.uuid4().hex}"
        self._file_system, self._path = _resolve_path(spark, self.location)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the folder immediately."""
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)


def list_commits(spark: SparkSession, root: str) -> dict[str, str]:
    """Return the folder of every commit under ``root``, keyed by commit name."""
    file_system, pattern = _resolve_path(spark, f"{root}/*/{_COMMIT_MARKER}")
    markers = file_system.globStatus(pattern) or []
    folders = sorted(marker.getPath().getParent().getName() for marker in markers)
    return {folder.rpartition(".")[0]: f"{root}/{folder}" for folder in folders}


def commit_once(
    spark: SparkSession, root: str, name: str, write: Callable[[str], object]
) -> str:
    """Return the folder of the commit ``name``, calling ``write(folder)`` if it does not exist."""
    folder = list_commits(spark, root).get(name)
    if folder is None:
        folder = f"{root}/{name}.{uuid.uuid4().hex[:12]}"
        write(folder)
        write_text(spark, f"{folder}/{_COMMIT_MARKER}", "")
    return folder
