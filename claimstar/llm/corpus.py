"""Corpus table readers and shared helpers for text operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimstar.session import get_shuffle_partitions
from claimstar.storage.scratch import materialize_with_aggregate

# Target bytes of text that a Python worker processes at a time. A longer document is processed whole.
SLICE_BYTES = 1 << 21

Measure = Callable[..., Mapping[str, Any]]


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def tokenizer_file(filename: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls as empty strings and invalid UTF-8 bytes as replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def text_digest() -> Column:
    """Return the SHA-256 digest of the text, a compact key for equality comparisons."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def has_words(text: Column | str = "text") -> Column:
    """Return whether the text contains a non-whitespace character."""
    return F.coalesce(F.rlike(text, F.lit(r"[^\x20\x09-\x0D]")), F.lit(False))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if present."""
    docs = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def sample_by_hash(df: DataFrame, sample_size: int) -> DataFrame:
    """Return up to ``sample_size`` distinct rows with the smallest hashes.

    A prefilter limits the input of the final top-k task to about twice the sample size.
    """
    df, row_count = materialize_with_aggregate(df.distinct(), "draw", F.count("*"))
    hash_fraction = F.shiftrightunsigned(F.xxhash64(*df.columns), 1) / 2.0**63
    return (
        df.where(hash_fraction * row_count < 2 * sample_size + 100)
        .orderBy(hash_fraction)
        .limit(sample_size)
    )


def group_count(spark: SparkSession, total: int | None, per_group: int) -> int:
    """Return the number of hash groups needed for ``total`` items, with at most about ``per_group`` in each.

    The result is at least the shuffle partition count, to avoid idle tasks.
    """
    return max(get_shuffle_partitions(spark), (total or 0) // per_group + 1)


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return slices of consecutive texts whose start offsets fall in the same block of ``max_bytes``."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    boundaries = (
        np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // max_bytes)) + 1
    )
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    ]


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of their ``text`` column."""
    return (
        batch[chunk]
        for batch in batches
        if len(batch)
        for chunk in slices(batch["text"])
    )


def compute_text_metrics(metric_fn: Measure, schema: str, *inputs: Column) -> Column:
    """Apply ``metric_fn`` to slices of ``inputs`` and return a struct column. The first input must be the text.

    Only the inputs and the result are serialized between Spark and Python, so other columns may be of any type.
    """
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        parts = (
            metric_fn(*(column[chunk] for column in columns))
            for chunk in slices(columns[0])
        )
        return pa.concat_arrays(
            [
                pa.RecordBatch.from_pydict(part, arrow_schema).to_struct_array()
                for part in parts
            ]
        )

    # Mark the UDF nondeterministic, or a filter on one of its fields would be pushed down and evaluate it twice.
    return F.arrow_udf(apply_to_slices, return_type).asNondeterministic()(*inputs)


def with_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns."""
    name = unique_column_name(docs, "fields")
    docs = docs.withColumn(name, struct_col)
    return docs.withColumns(
        {field: F.col(name)[field] for field in docs.schema[name].dataType.names}
    ).drop(name)
