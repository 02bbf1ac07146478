"""Write, copy and hash individually named files on executors, which Spark's built-in readers and writers cannot do."""

from __future__ import annotations

import hashlib
import os
import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstar.operators.ordered import running_totals
from claimstar.storage import paths
from claimstar.storage.scratch import materialize, new_scratch_location

# Maximum number of chunks in a run: a range of consecutive chunks of a file, written by a single task.
CHUNKS_PER_RUN = 1 << 10

_BLOCK_BYTES = 1 << 22


def escaped_name_expr(name: str) -> str:
    """Return SQL that escapes any string as a single path segment visible to Spark: ``_a/b`` becomes ``~_a%2Fb``."""
    for character in "%/:\\":
        name = f"replace({name}, chr({ord(character)}), '%{ord(character):02X}')"
    return rf"IF({name} RLIKE r'^([._~]|\z)', '~', '') || {name}"


def percent_decoded_expr(text: str) -> str:
    """Return SQL that decodes percent-encoded text, such as the file paths reported by Spark."""
    return f"coalesce(try_url_decode(replace({text}, '+', '%2B')), {text})"


def unescaped_path_expr(path: str) -> str:
    """Return SQL that reverses :func:`escaped_name_expr` for every segment of a path."""
    return percent_decoded_expr(f"regexp_replace({path}, '(^|/)~', '$1')")


def write_files(chunks_df: DataFrame, folder: str) -> int:
    """Write (``file_path``, ``content``) rows as files under a folder, on the executors, and return the file count.

    A file's chunks must be contiguous within one partition. Each file is written to a hidden temporary path
    and then renamed, so a failed or retried task never exposes a partial file.
    """
    paths.make_folder(chunks_df.sparkSession, folder)
    uri = _arrow_uri(chunks_df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        rows = (
            row
            for batch in batches
            for row in zip(batch[0].to_pylist(), batch[1].to_pylist())
        )
        file_count = 0
        for name, chunks in groupby(rows, itemgetter(0)):
            parent = posixpath.dirname(f"{root}/{name}")
            temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
            filesystem.create_dir(parent)
            with filesystem.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 16
            ) as stream:
                for _, content in chunks:
                    stream.write(content)
            filesystem.move(temp_path, f"{root}/{name}")
            file_count += 1
        yield pa.record_batch({"files": [file_count]})

    counts_df = chunks_df.select(
        "file_path", F.col("content").cast("binary")
    ).mapInArrow(write_partition, "files long")
    return counts_df.agg(F.sum("files")).first()[0] or 0


def write_large_files(chunks_df: DataFrame, label: str) -> str:
    """Write (``file_path``, ``number``, ``content``) rows as files in a new scratch folder and return its path.

    Chunks are ordered by ``number``, which must be unique within a file. Each run of chunks gets its byte offset
    from the cumulative run sizes, so many tasks can write to one file concurrently and retries are idempotent.
    This requires a mounted file system. Other storage only supports sequential writes, with one task per file.
    """
    spark = chunks_df.sparkSession
    run_keys = ["file_path", "run"]
    folder = new_scratch_location(spark, label)
    if not folder.startswith("file:"):
        write_files(
            chunks_df.repartition("file_path").sortWithinPartitions(
                "file_path", "number"
            ),
            folder,
        )
        return folder

    def write_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for (name, offset), chunks in groupby(rows, itemgetter(0, 1)):
            path = f"{folder.removeprefix('file:')}/{name}"
            os.makedirs(posixpath.dirname(path), exist_ok=True)
            # Use os.open because open(path, "wb") would truncate data written by other tasks.
            with open(
                os.open(path, os.O_WRONLY | os.O_CREAT, 0o666), "wb", buffering=1 << 16
            ) as stream:
                stream.seek(offset)
                stream.writelines(map(itemgetter(2), chunks))
            yield pa.record_batch({"start": [offset]})

    paths.make_folder(spark, folder)
    columns = [
        "file_path",
        "number",
        f"number div {CHUNKS_PER_RUN} AS run",
        "binary(content) AS content",
    ]
    chunks_df = materialize(chunks_df.selectExpr(*columns), "file-pieces")
    sizes_df = materialize(
        chunks_df.groupBy(*run_keys).agg(
            F.sum(F.octet_length("content")).alias("bytes")
        ),
        "run-sizes",
    )
    end_offsets_df = running_totals(
        sizes_df, ["file_path"], ["run"], {"reached": F.col("bytes")}
    )
    joined_df = chunks_df.join(
        end_offsets_df.selectExpr(*run_keys, "reached - bytes AS start"), run_keys
    )
    sorted_df = (
        joined_df.repartition(*run_keys)
        .sortWithinPartitions(*run_keys, "number")
        .select("file_path", "start", "content")
    )
    sorted_df.mapInArrow(write_runs, "start long").count()
    return folder


def restore_folder(archive_df: DataFrame, folder: str) -> int:
    """Restore an archived drop folder to storage from one (``file_path``, ``file_text``) row per file.

    File names are escaped to prevent path traversal and to stop Spark from treating them as hidden.
    """
    return write_files(
        archive_df.selectExpr(_escaped_path_expr(), "file_text AS content"), folder
    )


def copy_escaped(
    spark: SparkSession,
    source_folder: str,
    file_paths: Sequence[str],
    target_folder: str,
) -> None:
    """Copy the files at the given relative paths to the target folder, escaping their names."""
    uri = _arrow_uri(spark, source_folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for name in (name for batch in batches for name in batch[0].to_pylist()):
            for block in _read_blocks(filesystem, f"{root}/{name}"):
                yield pa.record_batch({"file_path": [name], "content": [block]})

    blocks_df = _named(spark, file_paths).mapInArrow(
        read_partition, "file_path string, content binary"
    )
    write_files(blocks_df.selectExpr(_escaped_path_expr(), "content"), target_folder)


def describe_files(
    spark: SparkSession, folder: str, file_paths: Sequence[str]
) -> DataFrame:
    """Return ``file_path``, ``received_at``, ``content_id`` (SHA-256) and ``bytes`` for files of any size."""
    uri = _arrow_uri(spark, folder)

    def describe_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for name in (name for batch in batches for name in batch[0].to_pylist()):
            info = filesystem.get_file_info(f"{root}/{name}")
            digest = hashlib.sha256()
            for block in _read_blocks(filesystem, info.path):
                digest.update(block)
            row = {
                "file_path": name,
                "nanos": info.mtime_ns,
                "content_id": digest.hexdigest(),
                "bytes": info.size,
            }
            yield pa.RecordBatch.from_pylist([row])

    metadata_df = _named(spark, file_paths).mapInArrow(
        describe_partition,
        "file_path string, nanos long, content_id string, bytes long",
    )
    received_at_expr = (
        "CAST(timestamp_micros(nanos div 1000) AS TIMESTAMP_NTZ) AS received_at"
    )
    return metadata_df.selectExpr("file_path", received_at_expr, "content_id", "bytes")


def _escaped_path_expr() -> str:
    return f"array_join(transform(split(file_path, '/'), segment -> {escaped_name_expr('segment')}), '/') AS file_path"


def _arrow_uri(spark: SparkSession, folder: str) -> str:
    return re.sub(
        r"^s3[an]:", "s3:", quote(paths.qualify_path(spark, folder), safe="/:@")
    )


def _named(spark: SparkSession, file_paths: Sequence[str]) -> DataFrame:
    return spark.createDataFrame(
        pa.table({"file_path": pa.array(file_paths, pa.string())})
    )


def _read_blocks(filesystem: fs.FileSystem, path: str) -> Iterator[bytes]:
    with filesystem.open_input_stream(path, compression=None) as stream:
        while block := stream.read(_BLOCK_BYTES):
            yield block
