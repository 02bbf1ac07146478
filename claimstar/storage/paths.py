"""File and folder utilities built on the Hadoop FileSystem API, so they work on any storage Spark can write to."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path including its scheme, so that it resolves identically on every node."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    return filesystem.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    return filesystem.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    filesystem.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    filesystem, path = _get_filesystem_and_path(spark, source)
    if exists(spark, target) or not filesystem.rename(
        path, _get_filesystem_and_path(spark, target)[1]
    ):
        raise OSError(f"cannot move {source} to {target}")


def create_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    filesystem, path = _get_filesystem_and_path(
        spark, f"{parent}/{prefix}-{uuid.uuid4().hex}"
    )
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return filesystem.makeQualified(path).toString()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named folder that is deleted when the block exits."""
    filesystem, path = _get_filesystem_and_path(
        spark, f"{parent}/{prefix}-{uuid.uuid4().hex}"
    )
    filesystem.mkdirs(path)
    try:
        yield filesystem.makeQualified(path).toString()
    finally:
        filesystem.delete(path, True)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names of the folder entries that match a glob pattern."""
    filesystem, path = _get_filesystem_and_path(spark, folder)
    statuses = filesystem.listStatus(
        path, getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    )
    return sorted(status.getPath().getName() for status in statuses)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _glob_status(spark: SparkSession, folder: str, pattern: str):
    filesystem, path = _get_filesystem_and_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return filesystem.globStatus(path) or []


def has_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any path under a folder matches a glob pattern."""
    return len(_glob_status(spark, folder, pattern)) > 0


def list_matching_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the relative paths of the files under a folder that match a glob pattern."""
    file_paths = (
        status.getPath().toString()
        for status in _glob_status(spark, folder, pattern)
        if status.isFile()
    )
    return ["/".join(path.split("/")[-1 - pattern.count("/") :]) for path in file_paths]


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file atomically. Raises FileExistsError instead of overwriting an existing file."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    _, temp_path = _get_filesystem_and_path(
        spark, f"{location}.{uuid.uuid4().hex}.draft"
    )
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if filesystem.exists(path) or not filesystem.rename(temp_path, path):
        raise FileExistsError(location)
