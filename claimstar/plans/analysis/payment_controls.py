"""Payment audit controls: double payment detection, outlier detection and random sampling."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstar.functions.dates import known_day
from claimstar.functions.values import amount, known, known_or_unknown
from claimstar.operators.lookup import skew_join, materialize_if_large
from claimstar.operators.ordered import exact_quantiles, with_previous
from claimstar.operators.repeats import select_deduplicated
from claimstar.operators.sampling import stratified_sample
from claimstar.sources.extracts import cover_key_columns, read_table
from claimstar.sources.layouts import PAYMENTS
from claimstar.storage.scratch import materialize


def double_payments(
    spark: SparkSession, data_dir: str, within_days: int = 7
) -> DataFrame:
    """Flag deduplicated payments made within ``within_days`` of a prior one with the same cover, payee and amount."""
    payments = read_table(spark, data_dir, PAYMENTS)
    match_keys = {
        **cover_key_columns(payments),
        "nom_bene": known("nom_bene"),
        "amount": amount("mnt_reglement"),
    }
    valid_payments = select_deduplicated(
        payments, {**match_keys, "paid_on": known_day("datesais")}
    )
    valid_payments = valid_payments.filter("amount > 0").drop("received_at")
    payment_pairs = with_previous(
        valid_payments, list(match_keys), ["paid_on", "row_id"]
    ).selectExpr(
        "row_id",
        *match_keys,
        "paid_on",
        "previous.row_id AS earlier_row_id",
        "datediff(paid_on, previous.paid_on) AS days_apart",
    )
    return payment_pairs.filter(F.col("days_apart") <= within_days)


def payment_outliers(spark: SparkSession, data_dir: str, spreads: int = 3) -> DataFrame:
    """Return payments more than ``spreads`` interquartile ranges above Q3 for their cover code and category."""
    group_keys = {"codegara": known("codegara"), "rubrique": known("rubrique")}
    payments = select_deduplicated(
        read_table(spark, data_dir, PAYMENTS),
        {**group_keys, "amount": amount("mnt_reglement")},
    )
    payments = materialize(
        payments.filter("amount > 0").select("row_id", *group_keys, "amount"),
        "payments",
    )
    quartiles = exact_quantiles(
        payments,
        list(group_keys),
        "amount",
        {"q1": Fraction(1, 4), "q3": Fraction(3, 4)},
    )
    with_quartiles = skew_join(
        payments,
        materialize_if_large(quartiles, "quartiles"),
        list(group_keys),
        "inner",
    )
    return with_quartiles.filter(f"amount - q3 > {spreads} * (q3 - q1)").select(
        *payments.columns, "q1", "q3"
    )


def payment_audit_sample(
    spark: SparkSession, data_dir: str, one_in: int = 50, seed: int = 0
) -> DataFrame:
    """Return a reproducible sample of payments stratified by agent (2 percent by default, at least one per agent)."""
    payments = select_deduplicated(
        read_table(spark, data_dir, PAYMENTS),
        optional={"codeinte": known_or_unknown("codeinte")},
    )
    sample = stratified_sample(
        payments.select("codeinte", "row_id"), ["codeinte"], "row_id", one_in, seed
    )
    return sample.select("codeinte", "draw_no", "group_size", "row_id")
