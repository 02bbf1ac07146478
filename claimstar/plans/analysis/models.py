"""Models trained on historical claims. The supervised models hold out the latest years for evaluation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstar.functions.dates import known_day
from claimstar.functions.values import amount, known
from claimstar.operators.learning import (
    band,
    with_estimate,
    with_probability,
    with_segments,
)
from claimstar.operators.lookup import as_of_join, materialize_if_large
from claimstar.operators.repeats import select_deduplicated
from claimstar.plans.analysis.networks import PROVEN_FRAUD
from claimstar.plans.covers import COVER_KEY, cover_events
from claimstar.sources.extracts import (
    claim_key_column,
    cover_key_columns,
    select_non_null,
    read_extracts,
    read_table,
)
from claimstar.sources.layouts import CLOSURES, OPENINGS, REOPENINGS

FIRST_HOLDOUT_YEAR = 2025


def _days_between(start_col: str, end_col: str) -> Column:
    return F.datediff(known_day(end_col), known_day(start_col))


def _first_openings(
    openings: DataFrame,
    keys: Mapping[str, Column],
    raw_cols: Sequence[str],
    held_out_from: int,
    *agg_exprs: Column,
) -> DataFrame:
    """Return ``raw_cols`` and a ``held_out`` flag from each key's first opening, plus aggregates over all its rows."""
    keyed_openings = select_non_null(
        openings, keys, *(name for name in openings.columns if name not in keys)
    )
    first_row = F.min_by(
        F.struct((F.year("received_at") >= held_out_from).alias("held_out"), *raw_cols),
        "row_id",
    )
    return (
        keyed_openings.groupBy(*keys)
        .agg(first_row.alias("first"), *agg_exprs)
        .select("*", "first.*")
        .drop("first")
    )


def fraud_score_model(
    spark: SparkSession, data_dir: str, held_out_from: int = FIRST_HOLDOUT_YEAR
) -> DataFrame:
    """Score each claim for fraud from features available at opening, using past investigations as labels."""
    openings = read_table(spark, data_dir, OPENINGS)
    raw_cols = [
        "codnatsi",
        "fait_generateur",
        "date_effet_police",
        "date_survenance",
        "datedecl",
    ]
    is_fraud = F.expr(f"count_if({PROVEN_FRAUD}) > 0 AS is_fraud")
    claims = _first_openings(
        openings,
        {"claim": claim_key_column(openings)},
        raw_cols,
        held_out_from,
        is_fraud,
    )
    features = {
        "nature": known("codnatsi"),
        "cause": known("fait_generateur"),
        "policy_age": _days_between("date_effet_police", "date_survenance"),
        "declaration_delay": _days_between("date_survenance", "datedecl"),
    }
    binned_features = {
        "policy_age": band("policy_age", [0, 15, 30, 45, 60, 90, 180]),
        "declaration_delay": band("declaration_delay", [0, 5, 10, 15, 30, 60, 180]),
    }
    examples = claims.withColumns(features).withColumns(binned_features).drop(*raw_cols)
    predictions = with_probability(
        examples, list(features), "is_fraud", ~F.col("held_out")
    )
    return predictions.select("claim", "held_out", "is_fraud", "score")


def claim_cost_model(
    spark: SparkSession, data_dir: str, held_out_from: int = FIRST_HOLDOUT_YEAR
) -> DataFrame:
    """Predict each cover's final cost from its first opening row, as a check on the handler's initial reserve."""
    openings, closures = read_extracts(spark, data_dir, [OPENINGS, CLOSURES]).values()
    category_cols = ["codnatsi", "type_vehicule", "assuresp", "nbr_victime"]
    covers = _first_openings(
        openings,
        cover_key_columns(openings),
        [*category_cols, "montant_reserve_debut_p"],
        held_out_from,
    )
    costs = select_non_null(
        closures, {**cover_key_columns(closures), "cost": amount("mnt_reglement")}
    ).filter("cost > 0")
    costs = costs.groupBy(*COVER_KEY).agg(F.max("cost").alias("actual_cost"))

    # Costs span orders of magnitude, so the model uses a log scale, centered on a typical reserve.
    # Rounding to one decimal loses negligible information and leaves few distinct training examples.
    log_reserve = F.round(F.log(amount("montant_reserve_debut_p") / 1000), 1)
    features = {
        **{name: known(name) for name in category_cols},
        "log_reserve": log_reserve,
        "cover_without_reserve": F.when(log_reserve.isNull(), F.col("codegara")),
    }
    examples = covers.join(costs, COVER_KEY, "left").withColumns(features)
    predictions = with_estimate(
        examples, ["codegara", *features], F.log("actual_cost"), ~F.col("held_out")
    )
    return predictions.selectExpr(
        *COVER_KEY, "held_out", "actual_cost", "exp(estimate) AS predicted_cost"
    )


def reopening_risk_model(
    spark: SparkSession,
    data_dir: str,
    within_days: int = 180,
    held_out_from: int = FIRST_HOLDOUT_YEAR,
) -> DataFrame:
    """Score each closure, using only its own columns, for the risk that its cover reopens within ``within_days``."""
    closures = read_table(spark, data_dir, CLOSURES)
    features = {
        # Reasons can be very long. A hash works equally well as a category and greatly reduces shuffle size.
        "reason": F.xxhash64(known("motif")).cast("string"),
        "nature": known("codnatsi"),
        "is_unpaid": amount("mnt_reglement") == 0,
        "days_open": _days_between("date_ouverture", "date_cloture"),
    }
    closures = select_deduplicated(
        closures,
        {**cover_key_columns(closures), "closed_on": known_day("date_cloture")},
        features,
    )
    closures = materialize_if_large(
        closures.withColumn("watched_until", F.date_add("closed_on", within_days)),
        "closures",
    )
    reopenings = (
        cover_events(read_extracts(spark, data_dir, [REOPENINGS]))
        .select(*COVER_KEY, "day")
        .distinct()
    )

    # The window contains a reopening if and only if the latest one as of its end is on or after its start.
    examples = as_of_join(
        closures, reopenings, COVER_KEY, "watched_until", "day"
    ).withColumns(
        {
            "reopened": F.expr("(day >= closed_on) IS TRUE"),
            "held_out": F.year("closed_on") >= held_out_from,
            "days_open": band("days_open", [0, 30, 90, 180, 365]),
        }
    )
    predictions = with_probability(
        examples, ["codegara", *features], "reopened", ~F.col("held_out")
    )
    return predictions.select("row_id", "held_out", "reopened", "score")


def agent_segments(
    spark: SparkSession, data_dir: str, segments: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster agents by their covers' days open, reserve amounts and paid amounts."""
    measures = {
        "log_days": _days_between("date_ouverture", "date_cloture"),
        "log_reserve": amount("mnt_reserve"),
        "log_paid": amount("mnt_reglement"),
    }
    closures = select_deduplicated(
        read_table(spark, data_dir, CLOSURES),
        {"codeinte": known("codeinte"), **measures},
    )
    valid_closures = closures.filter(" AND ".join(f"{name} >= 0" for name in measures))
    agent_features = valid_closures.groupBy("codeinte").agg(
        *(F.avg(F.log1p(name)).alias(name) for name in measures)
    )
    return with_segments(agent_features, list(measures), segments, seed)
