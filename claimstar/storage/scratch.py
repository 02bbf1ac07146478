"""Intermediate tables stored in the cluster's shared checkpoint folder, so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from claimstar.session import configured, is_local
from claimstar.storage import paths

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# A step's shuffle files are no longer needed once its output is materialized.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_roots: dict[tuple[str, str], str] = {}
_temporary_root: ContextVar[str | None] = ContextVar("temporary_root", default=None)


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
    )


def _get_scratch_root(spark: SparkSession) -> str:
    shared_folder = _get_shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared_folder)
    if key not in _roots:
        _roots[key] = paths.create_temp_folder(spark, shared_folder, "claimstar")
    return _roots[key]


def new_scratch_location(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage. By default, data written there is kept until the application exits."""
    return f"{_temporary_root.get() or _get_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that this thread created in the block. Needed for streaming jobs."""
    with paths.temporary_folder(spark, _get_scratch_root(spark), "batch") as folder:
        token = _temporary_root.set(folder)
        try:
            yield
        finally:
            _temporary_root.reset(token)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back.

    This truncates the lineage, avoids recomputation for multiple consumers, and gives the optimizer
    accurate size statistics.
    """
    spark = df.sparkSession
    location = new_scratch_location(spark, label)
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def materialize_with_aggregate(
    df: DataFrame, label: str, aggregate: Column
) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return an aggregate computed in the same pass over the data."""
    spark = df.sparkSession
    location = new_scratch_location(spark, label)
    value = write_with_metrics(df, location, {"value": aggregate})["value"]
    return spark.read.schema(df.schema).parquet(location), value


def materialize_with_cleanup(
    spark: SparkSession, label: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Write the result of ``build_df`` to a scratch table and free the disk space used by its intermediate steps.

    Shuffle files are deleted as each step finishes, and intermediate scratch tables once the result is written.
    """
    location = new_scratch_location(spark, label)
    with temporary_scratch(spark), configured(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df = build_df()
        df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def write_with_metrics(
    df: DataFrame, location: str, aggregates: Mapping[str, Column]
) -> dict[str, Any]:
    """Write a DataFrame to a new Parquet folder and return the aggregates observed during the write."""
    observation = Observation()
    df.observe(
        observation, *(aggregate.alias(name) for name, aggregate in aggregates.items())
    ).write.parquet(location)
    return observation.get
