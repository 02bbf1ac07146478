"""Loss development and reserve adequacy reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimstar.functions.dates import known_day
from claimstar.functions.values import MONEY_TOTAL, amount, known, total
from claimstar.operators.repeats import select_deduplicated
from claimstar.plans.covers import COVER_KEY, daily_payments
from claimstar.sources.extracts import cover_key_columns, select_non_null, read_table
from claimstar.sources.layouts import OPENINGS, PAYMENTS
from claimstar.storage.scratch import materialize_with_aggregate


def development_triangle(payments: DataFrame, months_per_period: int) -> DataFrame:
    """Aggregate payments by cover code, ``origin`` (the start date of the loss period) and ``age`` in periods.

    Each origin is gap-filled through the period of the latest payment. Each cell holds the payment count
    (``payments``), the incremental amount (``paid``) and the cumulative amount (``paid_to_date``).
    """
    valid_payments = select_deduplicated(
        payments,
        {
            "codegara": known("codegara"),
            "lost_on": known_day("date_survenance"),
            "paid_on": known_day("datesais"),
            "amount": amount("mnt_reglement"),
        },
    ).filter("paid_on >= lost_on")

    def to_period(date_col: str):
        return F.expr(
            f"int((year({date_col}) * 12 + month({date_col}) - 1) div {months_per_period})"
        )

    cells = valid_payments.groupBy(
        "codegara",
        to_period("lost_on").alias("lost_in"),
        to_period("paid_on").alias("paid_in"),
    )
    cells = cells.agg(F.count("*").alias("payments"), total("amount").alias("paid"))
    cells, latest_period = materialize_with_aggregate(
        cells, "triangle-cells", F.max("paid_in")
    )

    origins = cells.select("codegara", "lost_in").distinct()
    grid = origins.withColumn(
        "paid_in", F.explode(F.sequence("lost_in", F.lit(latest_period).cast("int")))
    )
    filled_cells = grid.join(cells, grid.columns, "left").fillna(
        0, ["payments", "paid"]
    )
    return filled_cells.selectExpr(
        "codegara",
        f"make_date(lost_in * {months_per_period} div 12, lost_in * {months_per_period} % 12 + 1, 1) AS origin",
        "paid_in - lost_in AS age",
        "payments",
        "paid",
        f"CAST(sum(paid) OVER (PARTITION BY codegara, lost_in ORDER BY paid_in) AS {MONEY_TOTAL}) AS paid_to_date",
    )


def payment_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment development triangle by cover code, loss quarter and development quarter."""
    triangle = development_triangle(
        read_table(spark, data_dir, PAYMENTS), months_per_period=3
    )
    return triangle.withColumnsRenamed(
        {"origin": "loss_quarter", "age": "quarters_after"}
    )


def chain_ladder_ultimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the ultimate cost per cover code and loss year with the chain-ladder method.

    Each age-to-age factor is computed over the loss years that have reached both ages, and defaults to 1
    if either sum is not positive.
    """
    triangle = development_triangle(
        read_table(spark, data_dir, PAYMENTS), months_per_period=12
    )
    with_next = triangle.selectExpr(
        "*",
        "lead(paid_to_date) OVER (PARTITION BY codegara, origin ORDER BY age) AS next",
    )
    # Per cover code and age, at most one cell has a null `next`: the loss year on the latest diagonal.
    age_totals = with_next.groupBy("codegara", "age").agg(
        F.expr("sum(next) AS after"),
        F.expr("sum(paid_to_date) FILTER (WHERE next IS NOT NULL) AS before"),
        F.expr("max(year(origin)) FILTER (WHERE next IS NULL) AS loss_year"),
        F.expr("max(paid_to_date) FILTER (WHERE next IS NULL) AS paid"),
    )
    age_to_age_factor = F.expr(
        "IF(after > 0 AND before > 0, double(after) / double(before), 1D)"
    )
    cumulative_factors = age_totals.withColumn(
        "development",
        F.product(age_to_age_factor).over(
            Window.partitionBy("codegara").orderBy(F.desc("age"))
        ),
    )
    return cumulative_factors.filter("loss_year IS NOT NULL").selectExpr(
        "codegara", "loss_year", "paid", "development", "paid * development AS ultimate"
    )


def reserve_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find covers whose cumulative payments exceeded their initial reserve, with the date of the first overrun."""
    openings = read_table(spark, data_dir, OPENINGS)
    reserve = (
        amount("montant_reserve_debut_p") + amount("montant_reserve_debut_h")
    ).cast(MONEY_TOTAL)
    reserves = select_non_null(
        openings, {**cover_key_columns(openings), "reserve": reserve}, "row_id"
    )
    reserves = reserves.groupBy(*COVER_KEY).agg(
        F.min_by("reserve", "row_id").alias("reserve")
    )

    running_total = (
        F.sum("paid")
        .over(Window.partitionBy(*COVER_KEY).orderBy("paid_on"))
        .cast(MONEY_TOTAL)
    )
    cumulative_payments = daily_payments(
        read_table(spark, data_dir, PAYMENTS)
    ).withColumn("so_far", running_total)
    return (
        cumulative_payments.join(reserves, COVER_KEY)
        .groupBy(*COVER_KEY, "reserve")
        .agg(
            F.expr("min(paid_on) FILTER (WHERE so_far > reserve) AS overrun_on"),
            F.expr(
                "min_by(so_far, paid_on) FILTER (WHERE so_far > reserve) AS paid_then"
            ),
            total("paid").alias("paid_now"),
        )
        .filter("overrun_on IS NOT NULL")
    )
