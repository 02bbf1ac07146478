"""Streaming jobs for payment deduplication and weekly totals."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimstar.functions.dates import known_day
from claimstar.functions.values import amount, digest, known_or_unknown, total
from claimstar.operators.repeats import raw_columns
from claimstar.sources.extracts import select_non_null, read_extracts
from claimstar.sources.layouts import PAYMENTS
from claimstar.storage.tables import TableSet
from claimstar.streaming.replay import replay
from claimstar.streaming.runtime import (
    append_to,
    open_keyed_table,
    deduplicate_stream,
    merge_into,
    start,
)

DISTINCT_PAYMENTS = "payments"
WEEKLY_PAYMENTS = "agent_weekly_payments"

_AGENT_WEEK_KEYS = ["codeinte", "week_start"]


def start_payment_dedup(
    streams: Mapping[str, DataFrame], location: str, every: str | None = None
) -> StreamingQuery:
    """Append deduplicated payments with all their columns. The state store holds only a hash of each row."""
    payments = streams[PAYMENTS]
    deduplicated = deduplicate_stream(
        payments.withColumn("digest", digest(raw_columns(payments))), ["digest"]
    )
    return start(
        deduplicated.drop("digest"),
        append_to(location, DISTINCT_PAYMENTS),
        location,
        every,
    )


def stream_payment_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay payments across query restarts, dropping duplicates no matter how late they arrive."""
    location = replay(read_extracts(spark, data_dir, [PAYMENTS]), start_payment_dedup)
    deduplicated = TableSet(spark, location).read(DISTINCT_PAYMENTS)
    return deduplicated.select(
        "row_id", "sinistre", "codegara", "datesais", "nom_bene", "mnt_reglement"
    )


def start_weekly_payments(
    streams: Mapping[str, DataFrame], location: str, every: str | None = None
) -> StreamingQuery:
    """Upsert totals per agent and week of entry. Late payments update their week, and duplicates are ignored."""
    payments = streams[PAYMENTS]
    valid_payments = select_non_null(
        payments,
        {
            "week_start": F.trunc(known_day("datesais"), "week"),
            "amount": amount("mnt_reglement"),
        },
        known_or_unknown("codeinte").alias("codeinte"),
        digest(raw_columns(payments)).alias("digest"),
    )
    totals = (
        deduplicate_stream(valid_payments, ["digest"])
        .groupBy(*_AGENT_WEEK_KEYS)
        .agg(
            F.count("*").alias("payments"),
            total("amount").alias("paid"),
            F.max("amount").alias("largest"),
        )
    )
    return start(
        totals,
        merge_into(location, WEEKLY_PAYMENTS, _AGENT_WEEK_KEYS),
        location,
        every,
        mode="update",
    )


def weekly_payments(spark: SparkSession, location: str) -> DataFrame:
    """Read the current totals written to ``location`` by :func:`start_weekly_payments`."""
    return (
        open_keyed_table(spark, location, WEEKLY_PAYMENTS, _AGENT_WEEK_KEYS)
        .read()
        .drop("batch_no")
    )


def stream_agent_weekly_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay payments across query restarts and return the final totals per agent and week."""
    return weekly_payments(
        spark, replay(read_extracts(spark, data_dir, [PAYMENTS]), start_weekly_payments)
    )
