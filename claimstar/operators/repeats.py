"""Deduplicate rows that were delivered more than once.

A duplicate matches an earlier row in every raw column; only its ``row_id`` and ``received_at`` differ.
Both deduplication functions use aggregation, so heavily duplicated rows are combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimstar.functions.values import digest
from claimstar.sources.extracts import select_non_null

ARRIVAL_COLUMNS = ("row_id", "received_at")


def raw_columns(extract: DataFrame) -> list[str]:
    """Return the names of the source columns, excluding ingestion metadata."""
    return [name for name in extract.columns if name not in ARRIVAL_COLUMNS]


def select_deduplicated(
    extract: DataFrame,
    required: Mapping[str, Column] | None = None,
    optional: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Deduplicate the extract and select ``row_id``, ``received_at`` and the given derived columns.

    Rows with a null ``required`` value are dropped. Only the selected columns and a digest of the raw
    columns are shuffled.
    """
    required = required or {}
    optional = optional or {}
    extra_cols = {"_digest": digest(raw_columns(extract)), **optional}
    valid_rows = select_non_null(
        extract,
        required,
        *ARRIVAL_COLUMNS,
        *(value.alias(name) for name, value in extra_cols.items()),
    )
    return (
        valid_rows.groupBy("_digest", *required, *optional)
        .agg(*_first_arrival_aggregates())
        .drop("_digest")
    )


def collapse_duplicates(extract: DataFrame) -> DataFrame:
    """Deduplicate full rows, adding the duplicate count (``repeats``) and the first and last delivery dates."""
    deduplicated = extract.groupBy(*raw_columns(extract)).agg(
        *_first_arrival_aggregates(),
        (F.count("*") - 1).alias("repeats"),
        F.to_date(F.min("received_at")).alias("first_day"),
        F.to_date(F.max("received_at")).alias("last_day"),
    )
    return deduplicated.select(*extract.columns, "repeats", "first_day", "last_day")


def _first_arrival_aggregates() -> list[Column]:
    return [
        F.min("row_id").alias("row_id"),
        F.min_by("received_at", "row_id").alias("received_at"),
    ]
