"""Replay archived tables through a streaming job for backfills and testing."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimstar.session import (
    CODEGEN_CACHE_SETTINGS,
    configured,
    get_shuffle_partitions,
    run_concurrently,
)
from claimstar.sources.extracts import union_extracts
from claimstar.storage import paths
from claimstar.storage.scratch import new_scratch_location
from claimstar.streaming.runtime import StreamJob, watch_inbox

PERIODS = 3

# Each partition opens and commits a state store in every micro-batch, so small archives use fewer partitions.
ROWS_PER_STATE_PARTITION = 25_000


def replay(
    archive: Mapping[str, DataFrame],
    job: StreamJob,
    columns: Collection[str] | None = None,
    num_periods: int = PERIODS,
) -> str:
    """Replay tables through a job one ``received_at`` period at a time, and return its scratch output location.

    The job receives one stream per table, with all its raw columns or only those in ``columns``.
    The query stops after each period and restarts from its checkpoint for the next.
    """
    spark = next(iter(archive.values())).sparkSession
    if columns is not None:
        required_columns = {"row_id", "received_at", *columns}
        archive = {
            name: df.drop(*(set(df.columns) - required_columns))
            for name, df in archive.items()
        }

    epoch_day = F.unix_date(F.to_date("received_at"))
    stats = (
        union_extracts(archive, ["received_at"])
        .agg(F.min(epoch_day), F.max(epoch_day), F.count("*"))
        .first()
    )
    min_day, max_day, row_count = (value or 0 for value in stats)
    period_index = F.floor(
        (epoch_day - min_day) * num_periods / (max_day - min_day + 1)
    )
    staging_dir, inbox, location = (
        new_scratch_location(spark, label) for label in ("waiting", "inbox", "stream")
    )

    def partition_by_period(name: str) -> None:
        if row_count:
            archive[name].withColumn("period", period_index).write.partitionBy(
                "period"
            ).parquet(f"{staging_dir}/{name}")
        else:
            # An empty file still triggers a micro-batch, so the job creates its tables.
            archive[name].write.parquet(f"{staging_dir}/{name}/period=0")

    run_concurrently(spark, partition_by_period, archive)
    streams = watch_inbox(
        spark, inbox, {name: df.schema for name, df in archive.items()}
    )
    num_partitions = min(
        get_shuffle_partitions(spark), row_count // ROWS_PER_STATE_PARTITION + 1
    )
    for period in range(num_periods):
        for name in archive:
            if paths.exists(
                spark, partition_path := f"{staging_dir}/{name}/period={period}"
            ):
                paths.move(spark, partition_path, f"{inbox}/{name}/{period}")
        with configured(
            spark,
            {
                **CODEGEN_CACHE_SETTINGS,
                "spark.sql.shuffle.partitions": str(num_partitions),
            },
        ):
            query = job(streams, location)
        query.awaitTermination()
    return location
