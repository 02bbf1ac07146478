"""Streaming jobs for cover status and alerts on payments made after closure."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimstar.functions.dates import known_day
from claimstar.functions.values import amount
from claimstar.plans.covers import COVER_KEY, EVENT_SOURCES, Event, cover_events
from claimstar.sources.extracts import cover_key_columns, select_non_null, read_extracts
from claimstar.sources.layouts import CLOSURES, PAYMENTS
from claimstar.storage.tables import TableSet
from claimstar.streaming.replay import replay
from claimstar.streaming.runtime import (
    append_to,
    open_keyed_table,
    deduplicate_stream,
    merge_into,
    start,
)

COVER_STATUS = "cover_status"
ALERTS = "payments_after_closure"

ALERT_DAYS = 30

# Number of salt buckets for the payments of each cover and period. Closures are replicated to every bucket.
ALERT_BUCKETS = 4

_COVER_SOURCE_COLUMNS = ("numesini", "sinistre", "codegara")


def start_cover_status(
    streams: Mapping[str, DataFrame], location: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each cover's status from opening, closure and reopening events, which may arrive out of order.

    The state holds each cover's sets of closure and reopening dates. Duplicates have no effect, and the
    state size is bounded by the number of distinct dates rather than the number of rows.
    """

    def count_distinct_days(event: Event) -> Column:
        return F.size(
            F.collect_set(F.when(F.col("event") == event.value, F.col("day")))
        ).cast("bigint")

    event_order = F.unix_date("day") * len(Event) + F.col("event")
    status_names = F.array(*(F.lit(event.name.lower()) for event in Event))
    status = (
        cover_events(streams)
        .groupBy(*COVER_KEY)
        .agg(
            F.element_at(status_names, F.max_by("event", event_order)).alias("status"),
            F.max("day").alias("since"),
            count_distinct_days(Event.CLOSED).alias("times_closed"),
            count_distinct_days(Event.REOPENED).alias("times_reopened"),
        )
    )
    return start(
        status,
        merge_into(location, COVER_STATUS, COVER_KEY),
        location,
        every,
        mode="update",
    )


def cover_status(spark: SparkSession, location: str) -> DataFrame:
    """Read the current status table written to ``location`` by :func:`start_cover_status`."""
    return (
        open_keyed_table(spark, location, COVER_STATUS, COVER_KEY)
        .read()
        .drop("batch_no")
    )


def stream_cover_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay openings, closures and reopenings across query restarts and return each cover's final status."""
    columns = [
        *_COVER_SOURCE_COLUMNS,
        *(date_column for _, date_column in EVENT_SOURCES.values()),
    ]
    return cover_status(
        spark,
        replay(
            read_extracts(spark, data_dir, EVENT_SOURCES), start_cover_status, columns
        ),
    )


def start_closure_alerts(
    streams: Mapping[str, DataFrame], location: str, every: str | None = None
) -> StreamingQuery:
    """Append an alert for each payment entered within 30 days after its cover was closed, regardless of arrival order.

    Both streams are deduplicated before the join to prevent duplicate alerts. The join key includes the cover
    and a 30-day period, so a payment is compared with closures from at most two periods.
    """

    def period_expr(date_expr: str) -> str:
        return f"floor(unix_date({date_expr}) / {ALERT_DAYS})"

    payments = streams[PAYMENTS]
    dedup_keys = {
        **cover_key_columns(payments),
        "paid_on": known_day("datesais"),
        "amount": amount("mnt_reglement"),
    }
    payments = deduplicate_stream(
        select_non_null(payments, dedup_keys).filter("amount > 0"), list(dedup_keys)
    ).selectExpr(
        *dedup_keys,
        f"{period_expr('paid_on')} AS period",
        f"pmod(hash(paid_on, amount), {ALERT_BUCKETS}) AS lane",
    )
    closures = (
        deduplicate_stream(
            cover_events({CLOSURES: streams[CLOSURES]}), [*COVER_KEY, "day"]
        )
        .selectExpr(
            *COVER_KEY,
            "day AS closed_on",
            f"explode(sequence({period_expr('day + 1')}, {period_expr(f'day + {ALERT_DAYS}')})) AS period",
        )
        .selectExpr("*", f"explode(sequence(0, {ALERT_BUCKETS - 1})) AS lane")
    )
    alerts = payments.join(closures, [*COVER_KEY, "period", "lane"]).filter(
        f"datediff(paid_on, closed_on) BETWEEN 1 AND {ALERT_DAYS}"
    )
    return start(
        alerts.select(*COVER_KEY, "closed_on", "paid_on", "amount"),
        append_to(location, ALERTS),
        location,
        every,
    )


def stream_payments_after_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay payments and closures across query restarts and return all alerts."""
    columns = [*_COVER_SOURCE_COLUMNS, "date_cloture", "datesais", "mnt_reglement"]
    location = replay(
        read_extracts(spark, data_dir, [PAYMENTS, CLOSURES]),
        start_closure_alerts,
        columns,
    )
    return TableSet(spark, location).read(ALERTS)
