"""A versioned commit log that tracks which data folders at a location are current.

Jobs write data to new folders and then append one commit record. A job that stops before committing leaves
no changes visible to readers, and nothing is ever overwritten or deleted. Assumes a single writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from claimstar.storage import paths


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the same location first. None of this job's writes are visible; retry the job."""


def _commit_record_path(location: str, version: int) -> str:
    return f"{location}/_commits/{version:010d}.json"


def latest(spark: SparkSession, location: str) -> tuple[int, dict]:
    """Return the latest commit's version and record, or ``(0, {})`` for a new location."""
    # Versions are contiguous, so an exponential search finds the latest without listing every commit.
    version, step = 0, 1
    while step:
        if paths.exists(spark, _commit_record_path(location, version + step)):
            version, step = version + step, step * 2
        else:
            step //= 2
    return version, (
        json.loads(paths.read_text(spark, _commit_record_path(location, version)))
        if version
        else {}
    )


def add(spark: SparkSession, location: str, version: int, record: dict) -> None:
    """Write the commit record for ``version``, which must be the next version in sequence."""
    try:
        paths.create_text_atomically(
            spark, _commit_record_path(location, version), json.dumps(record)
        )
    except FileExistsError as error:
        raise ConcurrentWriteError(
            f"{location} was changed while this job was writing to it"
        ) from error


@contextmanager
def replacing(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a new folder path for CSV files, which replaces the location's previous output if the block succeeds.

    The previous output is archived under ``_replaced`` with an ``.old`` file suffix, so readers see no duplicate rows.
    """
    version, previous_record = latest(spark, location)
    folder = f"run-{version + 1:04d}-{uuid.uuid4().hex[:8]}"
    yield f"{location}/{folder}"
    add(spark, location, version + 1, {"folder": folder})
    previous_folder = previous_record.get("folder", "")
    if re.fullmatch(r"run-\d+-[0-9a-f]{8}", previous_folder) and paths.exists(
        spark, f"{location}/{previous_folder}"
    ):
        _retire_csv_files(spark, location, previous_folder)


def _retire_csv_files(spark: SparkSession, location: str, folder: str) -> None:
    archive_path = f"{location}/_replaced/{folder}"
    pattern = "*"
    paths.make_folder(spark, f"{location}/_replaced")
    paths.move(spark, f"{location}/{folder}", archive_path)
    while paths.has_match(spark, archive_path, pattern):
        for file in paths.list_matching_files(spark, archive_path, f"{pattern}.csv"):
            paths.move(spark, f"{archive_path}/{file}", f"{archive_path}/{file}.old")
        pattern += "/*"


def get_current_folder(spark: SparkSession, location: str) -> str:
    """Return the folder last committed by :func:`replacing`, or the location itself if it is a plain folder."""
    folder = latest(spark, location)[1].get("folder")
    return f"{location}/{folder}" if folder else location
