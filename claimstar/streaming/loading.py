"""Streaming loads into the star schema and the landing folder's staging table."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimstar.operators.lookup import anti_join_history, skew_join
from claimstar.plans.loading.extracts import EXTRACT_LINEAGE
from claimstar.sources.csv_files import (
    CSV_GLOB,
    cells,
    hidden_files,
    is_landing_file,
    parse_texts,
    read_csv_files,
)
from claimstar.sources.extracts import read_extracts, read_table
from claimstar.sources.named_files import describe_files, percent_decoded_expr
from claimstar.storage.scratch import materialize, temporary_scratch
from claimstar.storage.tables import TableSet
from claimstar.streaming.replay import replay
from claimstar.streaming.runtime import batch_name, start
from claimstar.warehouse.conform import conform, select_source_rows
from claimstar.warehouse.model import NATURAL_COLUMNS, SOURCE_COLUMNS
from claimstar.warehouse.star import Warehouse

LANDING_FILES = "landing_files"

# Folder ingestion tables: all files received, the outcome per content hash, staged records and rejected files.
LEDGER = "ledger"
CONTENTS = "contents"
STAGING = "staging"
QUARANTINE = "quarantine"

FILES_PER_BATCH = 10_000


def start_star_load(
    streams: Mapping[str, DataFrame], location: str, every: str | None = None
) -> StreamingQuery:
    """Stream extracts into the warehouse at ``location``, committing each batch's members and facts atomically."""

    def load_batch(facts: DataFrame, batch_id: int) -> None:
        with temporary_scratch(facts.sparkSession):
            Warehouse(facts.sparkSession, location).load(facts, batch_name(batch_id))

    return start(conform(select_source_rows(streams)), load_batch, location, every)


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the four extracts into an empty warehouse across query restarts and return the denormalized facts."""
    location = replay(read_extracts(spark, data_dir), start_star_load, SOURCE_COLUMNS)
    return Warehouse(spark, location).view(NATURAL_COLUMNS, **EXTRACT_LINEAGE)


def start_folder_watch(
    spark: SparkSession,
    folder: str,
    location: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Stage records from the CSV files that land in a folder, deduplicating files by content.

    Only file names are streamed, at most ``files_per_batch`` at a time, and files of any size are read in splits.
    Unreadable files are recorded in the quarantine table and left in place. Spark ignores files whose names
    begin with an underscore or a dot, so those are listed separately at startup and with every batch.
    """

    def read_records(files: DataFrame) -> DataFrame:
        return read_csv_files(spark, folder, [row.file_path for row in files.collect()])

    def ingest_files(file_names: list[str], batch: str | None) -> None:
        tables = TableSet(spark, location)
        hidden = set(hidden_files(spark, folder))
        if hidden and LEDGER in tables:
            ingested = (
                tables.read(LEDGER)
                .filter(F.col("file_path").isin(hidden))
                .select("file_path")
                .distinct()
            )
            hidden -= {row.file_path for row in ingested.collect()}
        if file_names or hidden:
            _ingest_batch(
                tables,
                batch,
                describe_files(spark, folder, [*file_names, *sorted(hidden)]),
                read_records,
            )

    ingest_files([], None)
    schema = "path string, modificationTime timestamp, length long, content binary"
    options = {"pathGlobFilter": CSV_GLOB, "maxFilesPerTrigger": files_per_batch}
    file_stream = spark.readStream.load(folder, "binaryFile", schema, **options)
    file_stream = file_stream.selectExpr(
        f"{percent_decoded_expr('_metadata.file_name')} AS file_path"
    )

    def process_batch(files: DataFrame, batch_id: int) -> None:
        ingest_files([row.file_path for row in files.collect()], batch_name(batch_id))

    return start(file_stream, process_batch, location, every)


def start_folder_ingest(
    streams: Mapping[str, DataFrame], location: str, every: str | None = None
) -> StreamingQuery:
    """Like :func:`start_folder_watch`, but each file arrives as a row with its text, which is kept if quarantined."""

    def process_batch(files: DataFrame, batch_id: int) -> None:
        metadata = files.selectExpr(
            "file_path",
            "received_at",
            "sha2(file_text, 256) AS content_id",
            "bigint(octet_length(file_text)) AS bytes",
        )
        texts = files.select("file_path", "file_text")
        tables = TableSet(files.sparkSession, location)
        _ingest_batch(
            tables,
            batch_name(batch_id),
            metadata,
            lambda df: parse_texts(texts.join(df, "file_path")),
            texts,
        )

    return start(
        streams[LANDING_FILES].filter(is_landing_file()), process_batch, location, every
    )


def _ingest_batch(
    tables: TableSet,
    batch: str | None,
    file_metadata: DataFrame,
    read_records: Callable[[DataFrame], DataFrame],
    texts: DataFrame | None = None,
) -> None:
    """Ingest a batch of files unless it is already committed. ``read_records`` parses the files with new content."""
    if batch in tables.batches:
        return
    with temporary_scratch(tables.spark):
        ledger = materialize(file_metadata, "ledger")
        # Select one file path per new content hash, so duplicates are never compared in full or parsed.
        new_files = ledger.groupBy("content_id").agg(
            F.min("file_path").alias("file_path")
        )
        new_files = (
            anti_join_history(new_files, tables.read(CONTENTS), "content_id")
            if CONTENTS in tables
            else new_files
        )
        new_files = materialize(new_files, "new-files")

        records = read_records(new_files).select(
            "file_path", "record_no", "problem", cells().alias("cells")
        )
        records = materialize(records, "csv-records")
        file_stats = records.groupBy("file_path").agg(
            F.max("record_no").alias("records"), F.min("problem").alias("problem")
        )
        parse_results = materialize(
            new_files.join(file_stats, "file_path", "left").fillna(0, "records"),
            "verdicts",
        )
        valid_files = parse_results.filter("problem IS NULL").select(
            "file_path", "content_id"
        )
        staged = skew_join(
            records, valid_files, ["file_path"], "inner", spread_by=["record_no"]
        )
        rejected = ledger.join(
            parse_results.filter("problem IS NOT NULL").select("file_path", "problem"),
            "file_path",
        )
        outcome = "CASE WHEN problem IS NOT NULL THEN 'rejected' WHEN records = 0 THEN 'empty' ELSE 'staged' END"
        tables.append_all(
            {
                LEDGER: ledger,
                CONTENTS: parse_results.selectExpr(
                    "content_id", "records", f"{outcome} AS outcome"
                ),
                STAGING: staged.select("content_id", "record_no", "cells"),
                QUARANTINE: (
                    rejected if texts is None else rejected.join(texts, "file_path")
                ),
            }
        )
    tables.merge_small_folders()
    tables.commit(batch)


def summarize_ingestion(spark: SparkSession, location: str) -> DataFrame:
    """Return the delivery count, ingestion outcome and staged record count for each distinct file content."""
    tables = TableSet(spark, location)
    deliveries = (
        tables.read(LEDGER)
        .groupBy("content_id")
        .agg(
            F.min("file_path").alias("file_path"),
            F.count("*").alias("deliveries"),
            F.to_date(F.min("received_at")).alias("first_day"),
        )
    )
    staged_counts = (
        tables.read(STAGING)
        .groupBy("content_id")
        .agg(F.count("*").alias("staged_records"))
    )
    summary = deliveries.join(tables.read(CONTENTS), "content_id").join(
        staged_counts, "content_id", "left"
    )
    return summary.fillna(0, "staged_records").drop("content_id")


def stream_folder_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived landing folder into staging across query restarts and return the ingestion summary."""
    archive = {LANDING_FILES: read_table(spark, data_dir, LANDING_FILES)}
    return summarize_ingestion(spark, replay(archive, start_folder_ingest))
