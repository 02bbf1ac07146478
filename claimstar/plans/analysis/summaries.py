"""Totals, rankings and shares across the dimensions of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimstar.functions.dates import UNKNOWN_DATE, iso_day, iso_weekday, known_day
from claimstar.functions.values import (
    MONEY_TOTAL,
    UNKNOWN,
    amount,
    known,
    known_or_unknown,
    present,
    total,
)
from claimstar.operators.lookup import skew_join, materialize_if_large
from claimstar.operators.ordered import running_totals
from claimstar.operators.repeats import select_deduplicated
from claimstar.sources.extracts import (
    select_non_null,
    read_extracts,
    read_table,
    union_extracts,
)
from claimstar.sources.layouts import ALIASES, CLOSURES, PAYMENTS
from claimstar.storage.scratch import materialize, materialize_with_aggregate
from claimstar.warehouse.conform import conform, select_source_rows
from claimstar.warehouse.model import DATE, MEASURES


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each extract's facts by month, quarter, year and overall, for the loss, opening and closure dates."""
    facts = conform(select_source_rows(read_extracts(spark, data_dir)))
    date_cols = [column for role in DATE.roles for column in role.columns]
    roles_sql = ", ".join(
        f"struct('{name.removeprefix('date_')}' AS date_role, trunc({name}, 'month') AS month)"
        for name in date_cols
    )
    sum_exprs = [total(name).alias(name) for name in MEASURES]
    monthly_totals = (
        facts.selectExpr(
            "source AS source_table", f"inline(array({roles_sql}))", *MEASURES
        )
        .groupBy("source_table", "date_role", "month")
        .agg(F.count("*").alias("facts"), *sum_exprs)
    )
    labels_sql = "array(date_format(month, 'yyyy-MM'), year(month) || '-Q' || quarter(month), string(year(month)), 'all')"
    periods = monthly_totals.withColumn("period_label", F.explode(F.expr(labels_sql)))
    return periods.groupBy("source_table", "date_role", "period_label").agg(
        F.sum("facts").alias("facts"), *sum_exprs
    )


def cover_channel_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of closures by cover, channel and closing year, with exact distinct policy counts."""
    dimensions = {
        "code_garantie": F.coalesce(present("codegara"), F.lit(UNKNOWN)),
        "libelle_canal": F.coalesce(present("codnatsi"), F.lit(UNKNOWN)),
        "annee": F.coalesce(F.year(iso_day("date_cloture")), F.lit(UNKNOWN_DATE.year)),
    }
    columns = {
        **dimensions,
        "policy": known("numpolice"),
        **{name: amount(source) for name, source in MEASURES.items()},
    }
    closures = select_deduplicated(
        read_table(spark, data_dir, CLOSURES), optional=columns
    )
    return closures.cube(*dimensions).agg(
        F.count("*").alias("facts"),
        F.count_distinct("policy").alias("policies"),
        *(total(name).alias(name) for name in MEASURES),
    )


def top_agents_by_year(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return each year's top agents by amount paid, including ties, with their share and prior-year total."""
    payments = select_deduplicated(
        read_table(spark, data_dir, PAYMENTS),
        {
            "annee": F.year(known_day("datesais")),
            "codeinte": known("codeinte"),
            "amount": amount("mnt_reglement"),
        },
    )
    totals = payments.groupBy("annee", "codeinte").agg(
        F.count("*").alias("payments"), total("amount").alias("paid")
    )
    totals = materialize(totals, "agent-years")

    # Spark also applies the rank limit before the shuffle, so a year's task receives only each partition's top rows.
    rank = F.rank().over(Window.partitionBy("annee").orderBy(F.desc("paid")))
    top_agents = totals.withColumn("agent_rank", rank).filter(
        F.col("agent_rank") <= top
    )
    return (
        top_agents.join(
            totals.groupBy("annee").agg(F.sum("paid").alias("all_paid")), "annee"
        )
        .join(
            totals.selectExpr("annee + 1 AS annee", "codeinte", "paid AS paid_before"),
            ["annee", "codeinte"],
            "left",
        )
        .withColumn("share", F.expr("try_divide(double(paid), all_paid)"))
        .select(
            "annee",
            "codeinte",
            "agent_rank",
            "payments",
            "paid",
            "share",
            "paid_before",
        )
    )


def place_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each place's claims by the weekday of their earliest loss date, from Monday (1) to Sunday (7)."""
    rows = union_extracts(
        read_extracts(spark, data_dir), ["numesini", "lieusini", "datesurv"], ALIASES
    )
    losses = select_non_null(
        rows,
        {
            "claim": known("numesini"),
            "lieusini": known("lieusini"),
            "day": known_day("datesurv"),
        },
    )
    claims = losses.groupBy("lieusini", "claim").agg(
        iso_weekday(F.min("day")).alias("weekday")
    )
    weekday_counts = (
        F.expr(f"count_if(weekday = {weekday}) AS day_{weekday}")
        for weekday in range(1, 8)
    )
    return claims.groupBy("lieusini").agg(F.count("*").alias("claims"), *weekday_counts)


def policy_cost_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank policies by amount paid, with their cumulative share of the total cost."""
    payments = select_deduplicated(
        read_table(spark, data_dir, PAYMENTS),
        {"police": known("police"), "amount": amount("mnt_reglement")},
    )
    costs = (
        payments.groupBy("police").agg(total("amount").alias("paid")).filter("paid > 0")
    )
    costs, total_paid = materialize_with_aggregate(
        costs, "policy-costs", F.sum("paid").cast("double")
    )
    ranked = running_totals(
        costs,
        [],
        [F.desc("paid"), "police"],
        {"cost_rank": F.lit(1), "running_paid": F.col("paid")},
    )
    return ranked.withColumns(
        {
            "running_paid": F.col("running_paid").cast(MONEY_TOTAL),
            "running_share": F.col("running_paid") / (total_paid or 1.0),
        }
    )


def closure_reason_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each closing user's distribution of closure reasons with the overall distribution."""
    closures = select_deduplicated(
        read_table(spark, data_dir, CLOSURES),
        optional={
            "user_cloture": known_or_unknown("user_cloture"),
            "motif_cloture": known_or_unknown("motif"),
            "is_unpaid": amount("mnt_reglement") == 0,
        },
    )
    counts = closures.groupBy("user_cloture", "motif_cloture").agg(
        F.count("*").alias("closures"), F.count_if("is_unpaid").alias("unpaid")
    )
    counts, total_closures = materialize_with_aggregate(
        counts, "closure-reasons", F.sum("closures")
    )

    # Reasons are free text with unbounded cardinality per user, so join the totals instead of using a window.
    with_totals = counts
    for column in ("user_cloture", "motif_cloture"):
        totals = materialize_if_large(
            counts.groupBy(column).agg(F.sum("closures").alias(f"per_{column}")),
            "closure-totals",
        )
        with_totals = skew_join(with_totals, totals, [column], sample_from=counts)
    return with_totals.select(
        *counts.columns,
        F.expr("closures / per_user_cloture AS user_share"),
        (F.col("per_motif_cloture") / (total_closures or 1)).alias("overall_share"),
    )
