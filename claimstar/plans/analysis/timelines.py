"""Claim and cover timeline reports: milestones, delays, backlog and survival analysis."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimstar.functions.dates import known_day
from claimstar.functions.values import amount, known, present, total_or_zero
from claimstar.operators.lookup import skew_join, as_of_join, materialize_if_large
from claimstar.operators.ordered import quantile_aggregates
from claimstar.operators.repeats import select_deduplicated
from claimstar.plans.covers import COVER_KEY, EVENT_SOURCES, Event, cover_events
from claimstar.sources.extracts import (
    claim_key_column,
    cover_key_columns,
    select_non_null,
    read_extracts,
    read_table,
    union_by_name,
)
from claimstar.sources.layouts import CLOSURES, OPENINGS, PAYMENTS, REOPENINGS
from claimstar.storage.scratch import materialize_with_aggregate


def settlement_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail loss-to-opening and opening-to-closure delays per cover code and year.

    Delays are whole days, so the size of a group's histogram is bounded by its date range, regardless of row count.
    """
    date_columns = {
        name: known_day(name) for name in ("datesurv", "date_ouverture", "date_cloture")
    }
    closures = select_deduplicated(
        read_table(spark, data_dir, CLOSURES),
        {"codegara": known("codegara"), **date_columns},
    )
    delays = closures.selectExpr(
        "codegara",
        "year(date_cloture) AS annee",
        "datediff(date_ouverture, datesurv) AS to_open",
        "datediff(date_cloture, date_ouverture) AS to_close",
    ).filter("to_open >= 0 AND to_close >= 0")

    group_keys = ["codegara", "annee", "stage"]
    group_window = Window.partitionBy(*group_keys)
    histogram = (
        delays.unpivot(["codegara", "annee"], None, "stage", "days")
        .groupBy(*group_keys, "days")
        .count()
    )
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("count").over(group_window.orderBy("days")),
            "group_size": F.sum("count").over(group_window),
        }
    )
    return cumulative.groupBy(*group_keys).agg(
        F.sum("count").alias("closures"),
        F.expr("sum(days * count) / sum(count) AS mean_days"),
        *quantile_aggregates(
            "days", {"median_days": Fraction(1, 2), "p90_days": Fraction(9, 10)}
        ),
        F.max("days").alias("max_days"),
    )


def policy_claim_history(
    spark: SparkSession, data_dir: str, look_back_days: int = 365
) -> DataFrame:
    """For each claim, return its policy's look-back and same-day claim counts and the days since its previous loss.

    Windows run over distinct loss dates rather than individual claims, so large fleet policies do not cause skew.
    """
    openings = read_table(spark, data_dir, OPENINGS)
    valid_openings = select_non_null(
        openings,
        {
            "claim": claim_key_column(openings),
            "police": known("police"),
            "loss_date": known_day("date_survenance"),
        },
        "row_id",
    )
    claims = valid_openings.groupBy("claim").agg(
        F.min_by(F.struct("police", "loss_date"), "row_id").alias("first")
    )
    claims = materialize_if_large(claims.select("claim", "first.*"), "claims")

    window = Window.partitionBy("police").orderBy(F.unix_date("loss_date"))
    history = (
        claims.groupBy("police", "loss_date")
        .count()
        .select(
            "police",
            "loss_date",
            F.coalesce(
                F.sum("count").over(window.rangeBetween(-look_back_days, -1)), F.lit(0)
            ).alias("claims_before"),
            (F.col("count") - 1).alias("claims_same_day"),
            F.datediff("loss_date", F.lag("loss_date").over(window)).alias(
                "days_since"
            ),
        )
    )
    return skew_join(claims, history, ["police", "loss_date"]).select(
        "claim", *history.columns
    )


def claim_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the four extracts into one row per claim, with event counts, total paid and milestone dates."""

    def select_events(name: str, extract: DataFrame) -> DataFrame:
        columns = {
            "codegara": known("codegara"),
            "day": known_day(
                "datesais" if name == PAYMENTS else EVENT_SOURCES[name][1]
            ),
        }
        if name == PAYMENTS:
            columns["amount"] = amount("mnt_reglement")
        if name == OPENINGS:
            # Openings are not counted, so duplicates are harmless. Skipping deduplication allows column pruning.
            events = select_non_null(
                extract,
                {"claim": claim_key_column(extract)},
                *(expr.alias(column) for column, expr in columns.items()),
            )
        else:
            events = select_deduplicated(
                extract, {"claim": claim_key_column(extract)}, columns
            )
        return events.withColumn("source", F.lit(name))

    def aggregate_source(source: str, aggregate: str, alias: str):
        return F.expr(f"{aggregate} FILTER (WHERE source = '{source}') AS {alias}")

    return (
        union_by_name(
            select_events(*extract)
            for extract in read_extracts(spark, data_dir).items()
        )
        .groupBy("claim")
        .agg(
            F.count_distinct("codegara").alias("covers"),
            aggregate_source(PAYMENTS, "count(*)", "payments"),
            aggregate_source(CLOSURES, "count(*)", "closures"),
            aggregate_source(REOPENINGS, "count(*)", "reopenings"),
            total_or_zero("amount").alias("paid"),
            aggregate_source(OPENINGS, "min(day)", "opened_on"),
            aggregate_source(PAYMENTS, "min(day)", "first_paid_on"),
            aggregate_source(PAYMENTS, "max(day)", "last_paid_on"),
            aggregate_source(CLOSURES, "max(day)", "last_closed_on"),
            aggregate_source(REOPENINGS, "max(day)", "last_reopened_on"),
        )
    )


def reopening_last_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each reopening to its preceding closure, returning the closing user, reason and days closed."""
    reopenings, closures = read_extracts(
        spark, data_dir, [REOPENINGS, CLOSURES]
    ).values()
    reopenings = select_deduplicated(
        reopenings,
        {**cover_key_columns(reopenings), "reopened_on": known_day("date_reouverture")},
    )
    closures = select_deduplicated(
        closures,
        {**cover_key_columns(closures), "closed_on": known_day("date_cloture")},
        {"user_cloture": present("user_cloture"), "motif_cloture": present("motif")},
    )
    latest_closure = F.expr(
        "max(struct(row_id AS closure_row_id, user_cloture, motif_cloture)) AS last"
    )
    history = (
        closures.groupBy(*COVER_KEY, "closed_on")
        .agg(latest_closure)
        .select(*COVER_KEY, "closed_on", "last.*")
    )
    return as_of_join(
        materialize_if_large(reopenings, "reopenings"),
        history,
        COVER_KEY,
        "reopened_on",
        "closed_on",
    ).selectExpr(
        "row_id",
        *COVER_KEY,
        "reopened_on",
        "closure_row_id",
        "closed_on",
        "user_cloture",
        "motif_cloture",
        "datediff(reopened_on, closed_on) AS days_closed",
    )


def open_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the covers that are open at the end of each day, per cover code.

    State transitions become +1/-1 deltas, which are summed per code and day.
    Days without a transition are forward-filled last, to avoid exploding each cover into one row per day.
    """
    events = cover_events(read_extracts(spark, data_dir, EVENT_SOURCES))
    states = events.groupBy(*COVER_KEY, "day").agg(F.max("event").alias("state"))
    states = states.withColumn(
        "before",
        F.lag("state", 1, Event.CLOSED.value).over(
            Window.partitionBy(*COVER_KEY).orderBy("day")
        ),
    )
    conditions = {
        "open_covers": f"!= {Event.CLOSED}",
        "reopened_covers": f"= {Event.REOPENED}",
    }
    deltas = states.groupBy("codegara", "day").agg(
        *(
            F.expr(f"sum(int(state {cond}) - int(before {cond})) AS {name}")
            for name, cond in conditions.items()
        )
    )
    deltas, last_day = materialize_with_aggregate(
        deltas, "backlog-changes", F.max("day").cast("string")
    )

    window = Window.partitionBy("codegara").orderBy("day")
    backlog = deltas.select(
        "codegara",
        "day",
        F.coalesce(F.lead("day").over(window) - 1, F.lit(last_day).cast("date")).alias(
            "until"
        ),
        *(F.sum(name).over(window).alias(name) for name in conditions),
    )
    return backlog.filter("open_covers > 0").selectExpr(
        "codegara", "explode(sequence(day, until)) AS on_day", *conditions
    )


def time_to_close_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of covers still open after each duration (Kaplan-Meier), per cover code.

    Covers that have not closed are right-censored at the latest start or close date of any cover.
    """
    extracts = read_extracts(spark, data_dir, [OPENINGS, CLOSURES])
    start_dates = (
        cover_events({OPENINGS: extracts[OPENINGS]})
        .groupBy(*COVER_KEY)
        .agg(F.min("day").alias("start"))
    )
    close_dates = cover_events({CLOSURES: extracts[CLOSURES]}).distinct()
    intervals = (
        start_dates.join(close_dates, COVER_KEY, "left")
        .groupBy(*COVER_KEY, "start")
        .agg(F.expr("min(day) FILTER (WHERE day >= start) AS close"))
        .groupBy("codegara", "start", "close")
        .count()
    )
    intervals, last_day = materialize_with_aggregate(
        intervals, "cover-spans", F.max(F.coalesce("close", "start")).cast("string")
    )

    duration = F.datediff(F.coalesce("close", F.lit(last_day).cast("date")), "start")
    exit_counts = intervals.groupBy("codegara", duration.alias("days_open")).agg(
        F.sum("count").alias("leaving"),
        F.expr("sum(count) FILTER (WHERE close IS NOT NULL) AS closed"),
    )
    window = Window.partitionBy("codegara")
    risk_table = exit_counts.withColumn(
        "at_risk", F.sum("leaving").over(window.orderBy(F.desc("days_open")))
    ).filter("closed > 0")
    survival = F.product(F.expr("1 - closed / at_risk")).over(
        window.orderBy("days_open")
    )
    return risk_table.select(
        "codegara", "days_open", "at_risk", "closed", survival.alias("still_open")
    )
