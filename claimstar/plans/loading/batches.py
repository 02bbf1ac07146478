"""Atomic batch loads: daily deliveries and yearly backfill batches."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstar.functions.values import amount, digest, present, total_or_zero
from claimstar.operators.lookup import skew_join
from claimstar.plans.loading.extracts import load_extracts
from claimstar.sources.extracts import read_extracts
from claimstar.storage import paths
from claimstar.storage.scratch import materialize, new_scratch_location
from claimstar.warehouse.conform import conform, select_source_rows, is_unknown
from claimstar.warehouse.model import DATE, INSURED, MEASURES, POLICY, SOURCE_COLUMNS
from claimstar.warehouse.star import LoadReport, Warehouse

# Warehouse audit table that records every submitted delivery and whether it was committed.
DELIVERIES = "deliveries"

_DELIVERY_KEY = ["source", "section"]


def has_invalid_amount() -> Column:
    """Return a predicate for extract rows with a measure that is present but cannot be parsed as an amount."""
    return F.greatest(
        *(
            present(name).isNotNull() & amount(name).isNull()
            for name in MEASURES.values()
        )
    )


def load_deliveries(
    extracts: Mapping[str, DataFrame], warehouse: Warehouse, batch: str | None = None
) -> LoadReport:
    """Load each delivery (one extract's rows for one day) unless it has an invalid amount or is already loaded.

    Deliveries are validated before anything is written, and all valid ones are loaded in a single commit.
    Raises ValueError if a committed delivery is resubmitted with different rows, ignoring row order.
    """
    source_rows = select_source_rows(extracts).withColumn(
        "section", F.col("received_on").cast("string")
    )
    deliveries = source_rows.groupBy(*_DELIVERY_KEY).agg(
        F.count("*").alias("rows_read"),
        F.count_if(has_invalid_amount()).alias("bad_rows"),
        F.sum(
            F.xxhash64(digest(["claim", *SOURCE_COLUMNS])).cast("decimal(28,0)")
        ).alias("digest"),
    )
    status_columns = {
        "committed": F.col("bad_rows") == 0,
        "submitted_at": F.current_timestamp(),
    }
    deliveries = materialize(deliveries.withColumns(status_columns), "deliveries")

    tables = warehouse.tables()
    if DELIVERIES in tables:
        committed = (
            tables.read(DELIVERIES)
            .filter("committed")
            .selectExpr(*_DELIVERY_KEY, "digest AS digest_loaded")
        )
        if (
            changed := deliveries.join(committed, _DELIVERY_KEY)
            .filter("digest != digest_loaded")
            .first()
        ):
            raise ValueError(
                f"the delivery of {changed.source} on {changed.section} has changed since it was loaded"
            )
        deliveries = deliveries.join(committed, _DELIVERY_KEY, "left_anti")
    valid_rows = skew_join(
        source_rows,
        deliveries.filter("committed").select(*_DELIVERY_KEY),
        _DELIVERY_KEY,
        "left_semi",
    )
    return warehouse.load(
        conform(valid_rows),
        batch,
        order=("section", "source", "row_no"),
        reports={DELIVERIES: deliveries},
    )


def star_load_atomic(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load each daily delivery atomically and return per-delivery statistics read back from the warehouse."""
    warehouse = Warehouse(spark, location)
    load_deliveries(read_extracts(spark, data_dir), warehouse)

    facts = warehouse.facts()
    fact_counts = facts.groupBy(*_DELIVERY_KEY).agg(F.count("*").alias("facts_written"))
    known_policies = (
        warehouse.dimension(POLICY)
        .filter(~is_unknown(POLICY))
        .selectExpr("id AS fk_police")
    )
    new_policies = (
        facts.groupBy("fk_police")
        .agg(F.min(F.struct("section", "source")).alias("first"))
        .join(known_policies, "fk_police")
        .groupBy("first.source", "first.section")
        .agg(F.count("*").alias("new_policies"))
    )
    last_attempt = F.max(
        F.struct("committed", "submitted_at", "rows_read", "bad_rows")
    ).alias("last")
    return (
        warehouse.tables()
        .read(DELIVERIES)
        .groupBy(*_DELIVERY_KEY)
        .agg(last_attempt)
        .select(*_DELIVERY_KEY, "last.*")
        .join(fact_counts, _DELIVERY_KEY, "left")
        .join(new_policies, _DELIVERY_KEY, "left")
        .selectExpr(
            "source AS source_table",
            "CAST(section AS DATE) AS delivery_day",
            "committed",
            "rows_read",
            "bad_rows",
            "coalesce(facts_written, 0) AS facts_written",
            "coalesce(new_policies, 0) AS new_policies",
        )
    )


def split_by_year(df: DataFrame, skip: Collection[str] = ()) -> dict[str, DataFrame]:
    """Return one DataFrame per ``received_at`` year not in ``skip``, oldest first, with that column dropped.

    The rows are staged in a single pass, partitioned by year, so each batch reads only its own partition.
    """
    spark = df.sparkSession
    with_year = df.withColumn("year", F.year("received_at").cast("string")).drop(
        "received_at"
    )
    staging = new_scratch_location(spark, "years")
    with_year.filter(~F.col("year").isin(*skip)).write.partitionBy("year").parquet(
        staging
    )
    years = sorted(
        (
            name.removeprefix("year=")
            for name in paths.list_names(spark, staging, "year=*")
        ),
        key=int,
    )
    return {
        year: spark.read.schema(with_year.drop("year").schema).parquet(
            f"{staging}/year={year}"
        )
        for year in years
    }


def yearly_batches(
    extracts: Mapping[str, DataFrame], skip: Collection[str] = ()
) -> dict[str, DataFrame]:
    """Return the extracts as batches of conformed facts, keyed by ``received_at`` year."""
    return split_by_year(
        conform(select_source_rows(extracts), keep=["received_at"]), skip
    )


def load_batches(
    batches: Mapping[str, DataFrame],
    warehouse: Warehouse,
    on_members_loaded: Callable[[str], None] | None = None,
) -> list[LoadReport]:
    """Load named batches of conformed facts in order, skipping completed batches.

    ``on_members_loaded`` is called with each batch's name after its dimension members are written and before its facts.
    """
    return [
        warehouse.load_in_two_steps(facts, name, on_members_loaded)
        for name, facts in batches.items()
    ]


def backfill_by_year(
    extracts: Mapping[str, DataFrame], warehouse: Warehouse
) -> list[LoadReport]:
    """Load one batch per ``received_at`` year, oldest first. Rerun to resume an interrupted backfill."""
    return load_batches(
        yearly_batches(extracts, skip=warehouse.tables().batches), warehouse
    )


class _PlannedStop(Exception):
    pass


def star_load_restart(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Simulate recovery: fail a yearly backfill between a batch's dimension and fact writes, restart, and resubmit.

    Returns each batch's fact count, payment total and new member counts, read back from the warehouse.
    These must match the results of an uninterrupted backfill.
    """
    extracts = read_extracts(spark, data_dir)
    warehouse = Warehouse(spark, location)
    batches = yearly_batches(extracts)
    years = list(batches)
    if not years:
        load_extracts(extracts, warehouse)

    def fail_on_middle_batch(year: str) -> None:
        if year == years[len(years) // 2]:
            raise _PlannedStop(year)

    with suppress(_PlannedStop):
        load_batches(batches, warehouse, fail_on_middle_batch)
    load_batches(batches, warehouse)
    load_batches({year: batches[year] for year in years[-1:]}, warehouse)
    return batch_summary(warehouse).selectExpr(
        "try_cast(batch AS INT) AS batch_year", "* EXCEPT (batch)"
    )


def batch_summary(warehouse: Warehouse) -> DataFrame:
    """Return each batch's fact count, payment total, and counts of new date, insured and policy members."""
    summary = warehouse.facts().groupBy("batch")
    summary = summary.agg(
        F.count("*").alias("facts"),
        total_or_zero("montant_reglement").alias("montant_reglement"),
    )
    dimensions_by_metric = {
        "new_dates": DATE,
        "new_insured": INSURED,
        "new_policies": POLICY,
    }
    for metric, dimension in dimensions_by_metric.items():
        members = warehouse.dimension(dimension).filter(~is_unknown(dimension))
        summary = summary.join(
            members.groupBy("batch").agg(F.count("*").alias(metric)), "batch", "left"
        )
    return summary.fillna(0, list(dimensions_by_metric))
