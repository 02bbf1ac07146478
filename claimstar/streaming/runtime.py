"""Shared streaming utilities for checkpointed queries and exactly-once batch writes."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from claimstar.session import configured
from claimstar.storage import paths
from claimstar.storage.tables import STREAM_BATCH_PREFIX, KeyedTable, TableSet

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would require a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # With version 3, a stream-stream join uses one state store per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# A foreachBatch callback that takes the micro-batch DataFrame and its batch ID.
BatchWriter = Callable[[DataFrame, int], None]

# A start_* function that takes streams keyed by table name and an output location.
StreamJob = Callable[..., StreamingQuery]


def watch_inbox(
    spark: SparkSession,
    inbox: str,
    schemas: Mapping[str, StructType | str],
    bytes_per_batch: int | None = None,
) -> dict[str, DataFrame]:
    """Return one stream per table, reading Parquet files recursively from ``<inbox>/<table>``.

    ``bytes_per_batch`` limits how much of each table a micro-batch reads. A larger file is read on its own.
    """
    for table in schemas:
        paths.make_folder(spark, f"{inbox}/{table}")
    options = {"recursiveFileLookup": True} | (
        {"maxBytesPerTrigger": bytes_per_batch} if bytes_per_batch else {}
    )
    return {
        table: spark.readStream.load(
            f"{inbox}/{table}", "parquet", schemas[table], **options
        )
        for table in schemas
    }


def start(
    df: DataFrame,
    write_batch: BatchWriter,
    location: str,
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start or resume a query with trigger interval ``every``. If it is None, process the available data and stop."""
    writer = (
        df.writeStream.foreachBatch(write_batch)
        .outputMode(mode)
        .option("checkpointLocation", f"{location}/_progress")
    )
    with configured(df.sparkSession, STATE_SETTINGS):
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()


def batch_name(batch_id: int) -> str:
    """Return a micro-batch's commit name, which serves as an idempotency key if Spark retries the batch."""
    return f"{STREAM_BATCH_PREFIX}{batch_id}"


def append_to(location: str, table: str) -> BatchWriter:
    """Return an idempotent writer that appends each micro-batch to a table."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        tables = TableSet(batch_df.sparkSession, location)
        if batch_name(batch_id) in tables.batches:
            _advance_state(batch_df)
        else:
            tables.append(table, batch_df)
            tables.merge_small_folders()
            tables.commit(batch_name(batch_id))

    return write_batch


def open_keyed_table(
    spark: SparkSession, location: str, table: str, keys: Sequence[str]
) -> KeyedTable:
    """Open a table written by :func:`merge_into`, where each key's current row has the highest ``batch_no``."""
    return KeyedTable(spark, location, table, keys, F.col("batch_no"))


def merge_into(location: str, table: str, keys: Sequence[str]) -> BatchWriter:
    """Return a writer that upserts each micro-batch by key."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = batch_df.withColumn("batch_no", F.lit(batch_id).cast("bigint"))
        if not open_keyed_table(batch_df.sparkSession, location, table, keys).merge(
            changes, batch_name(batch_id)
        ):
            _advance_state(batch_df)

    return write_batch


def _advance_state(batch_df: DataFrame) -> None:
    """Run an already committed batch through the noop sink, as Spark only saves state when a batch is evaluated."""
    batch_df.write.format("noop").mode("append").save()


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``keys``, keeping the first row no matter how late its duplicates arrive.

    Unlike an aggregation, Spark's streaming deduplication has no map-side combine, so it would shuffle all
    duplicates of a row to one task. To limit skew, each Arrow batch of a few thousand rows is deduplicated first.
    Only the key columns are sent to Python.
    """

    def is_first_occurrence(*columns: pa.Array) -> pa.Array:
        indices = np.arange(len(columns[0]))
        first_indices = (
            pa.table([*columns, indices], [*keys, "_place"])
            .group_by(list(keys))
            .aggregate([("_place", "min")])
        )
        return pa.array(np.isin(indices, first_indices["_place_min"]))

    return df.filter(
        F.arrow_udf(is_first_occurrence, "boolean").asNondeterministic()(*keys)
    ).dropDuplicates(list(keys))
