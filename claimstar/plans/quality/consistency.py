"""Consistency checks within and across extracts."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstar.functions.dates import known_day
from claimstar.functions.values import MONEY_TOTAL, amount, known, total_or_zero
from claimstar.operators.frequencies import most_frequent
from claimstar.operators.lookup import skew_join, materialize_if_large
from claimstar.operators.repeats import select_deduplicated
from claimstar.plans.covers import COVER_KEY, daily_payments
from claimstar.sources.extracts import (
    cover_key_columns,
    select_non_null,
    read_extracts,
    read_table,
    union_extracts,
    union_by_name,
)
from claimstar.sources.layouts import ALIASES, CLOSURES, OPENINGS, PAYMENTS, REOPENINGS

# Expected chronological order of each extract's date columns, earliest first.
DATE_ORDER = {
    CLOSURES: ["datesurv", "date_ouverture", "date_cloture"],
    OPENINGS: ["date_effet_police", "date_survenance", "date_fin_police"],
    PAYMENTS: ["date_survenance", "date_ouverture", "datesais", "datevali", "datesign"],
    REOPENINGS: ["datesurv", "date_ouverture", "date_cloture", "date_reouverture"],
}


def claim_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims with conflicting policy, agent, plate or loss date values, and report the most frequent value."""
    columns = [
        "numesini",
        "numpolice",
        "codeinte",
        "immatriculation_assure",
        "datesurv",
    ]
    attributes_df = select_non_null(
        union_extracts(read_extracts(spark, data_dir), columns, ALIASES),
        {"claim": known("numesini")},
        known("numpolice").alias("policy"),
        known("codeinte").alias("agent"),
        known("immatriculation_assure").alias("plate"),
        known_day("datesurv").cast("string").alias("loss_date"),
    )
    values_df = attributes_df.unpivot("claim", None, "attribute_name", "value").filter(
        "value IS NOT NULL"
    )
    return (
        values_df.groupBy("claim", "attribute_name", "value")
        .count()
        .groupBy("claim", "attribute_name")
        .agg(
            F.count("*").alias("variants"),
            most_frequent("value").alias("majority_value"),
            F.max("count").alias("majority_rows"),
            (F.sum("count") - F.max("count")).alias("other_rows"),
        )
        .filter("variants > 1")
    )


def orphan_covers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List covers with payments, closures or reopenings but no opening, and flag whether the claim has any opening."""
    source_df = union_extracts(
        read_extracts(spark, data_dir), ["received_at", "numesini", "codegara"], ALIASES
    )
    sources = {
        "openings": OPENINGS,
        "payments": PAYMENTS,
        "closures": CLOSURES,
        "reopenings": REOPENINGS,
    }
    orphans_df = (
        select_non_null(
            source_df, cover_key_columns(source_df), "source_table", "received_at"
        )
        .groupBy(*COVER_KEY)
        .agg(
            *(
                F.expr(f"count_if(source_table = '{source}') AS {name}")
                for name, source in sources.items()
            ),
            F.to_date(F.min("received_at")).alias("first_day"),
        )
        .filter("openings = 0")
    )
    opened_claims_df = select_non_null(
        read_table(spark, data_dir, OPENINGS),
        {"claim": known("sinistre")},
        F.lit(True).alias("opened"),
    )
    return skew_join(
        materialize_if_large(orphans_df, "orphans"),
        opened_claims_df.distinct(),
        ["claim"],
    ).selectExpr(
        *COVER_KEY,
        "payments",
        "closures",
        "reopenings",
        "opened IS NOT NULL AS claim_opened",
        "first_day",
    )


def claim_date_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find adjacent date columns that are out of order, such as a closure before its opening, with the gap in days."""

    def compute_date_gaps(name: str, df: DataFrame) -> DataFrame:
        dates_df = df.select(
            "row_id", *(known_day(column).alias(column) for column in DATE_ORDER[name])
        )
        pairs_sql = ", ".join(
            f"struct('{first}' AS first_column, '{second}' AS second_column, datediff({first}, {second}) AS days_off)"
            for first, second in pairwise(DATE_ORDER[name])
        )
        return dates_df.selectExpr(
            f"'{name}' AS source_table", "row_id", f"inline(array({pairs_sql}))"
        )

    return union_by_name(
        compute_date_gaps(*extract)
        for extract in read_extracts(spark, data_dir).items()
    ).filter("days_off > 0")


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the settlement reported in each cover's latest closure against payments entered up to that date."""
    closures_df = read_table(spark, data_dir, CLOSURES)
    settlements_df = select_deduplicated(
        closures_df,
        {
            **cover_key_columns(closures_df),
            "closed_on": known_day("date_cloture"),
            "stated": amount("mnt_reglement"),
        },
    )
    latest_closure = F.max(F.struct("closed_on", "row_id", "stated")).alias("last")
    latest_df = (
        settlements_df.groupBy(*COVER_KEY)
        .agg(latest_closure)
        .select(*COVER_KEY, "last.*")
    )

    is_paid_by_closure = F.col("paid_on") <= F.col("closed_on")
    return (
        latest_df.join(
            daily_payments(read_table(spark, data_dir, PAYMENTS)), COVER_KEY, "left"
        )
        .groupBy(*COVER_KEY, "closed_on", "stated")
        .agg(
            F.sum(F.when(is_paid_by_closure, F.col("payments")).otherwise(0)).alias(
                "payments"
            ),
            total_or_zero(F.when(is_paid_by_closure, F.col("paid"))).alias("paid"),
        )
        .withColumn("difference", (F.col("stated") - F.col("paid")).cast(MONEY_TOTAL))
    )
