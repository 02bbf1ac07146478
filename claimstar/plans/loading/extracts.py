"""Load the four claim extracts into the star schema, tolerating invalid values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from claimstar.sources.extracts import read_extracts, read_table, union_by_name
from claimstar.sources.layouts import ALIASES
from claimstar.warehouse import members
from claimstar.warehouse.conform import conform, select_source_rows
from claimstar.warehouse.facts import count_key_references
from claimstar.warehouse.model import (
    AGENT,
    DATE,
    FACT_TABLE,
    INSURED,
    NATURAL_COLUMNS,
    PLACE,
    POLICY,
    Dimension,
)
from claimstar.warehouse.star import LoadReport, Warehouse

# Input tables holding the dimensions inherited from the legacy system.
STORED_TABLES = {
    DATE: "stored_date",
    INSURED: "stored_assure",
    AGENT: "stored_intermediaire",
    POLICY: "stored_police",
}

# Lineage column aliases for facts loaded from an extract.
EXTRACT_LINEAGE = {"source_table": "source", "row_id": "row_no"}


def read_stored_dimensions(
    spark: SparkSession, data_dir: str
) -> dict[Dimension, DataFrame]:
    """Read the four dimensions inherited from the legacy system."""
    return {
        dimension: read_table(spark, data_dir, name)
        for dimension, name in STORED_TABLES.items()
    }


def load_extracts(
    extracts: Mapping[str, DataFrame],
    warehouse: Warehouse,
    batch: str | None = None,
    aliases: Mapping[str, str] | None = None,
    ignore_conflicts: bool = False,
) -> LoadReport:
    """Load one fact per extract row. ``aliases`` maps alternative column names to the expected ones."""
    return warehouse.load(
        conform(select_source_rows(extracts, aliases)),
        batch,
        ignore_conflicts=ignore_conflicts,
    )


def star_load_extracts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the four extracts, unioned by column name, and return the facts joined to their dimensions."""
    warehouse = Warehouse(spark, location)
    load_extracts(read_extracts(spark, data_dir), warehouse)
    return warehouse.view(
        [*NATURAL_COLUMNS, AGENT.label, PLACE.label], **EXTRACT_LINEAGE
    )


def star_load_aliased(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    aliases: Mapping[str, str] = ALIASES,
) -> DataFrame:
    """Load the extracts with column aliases mapped to the expected names.

    Without aliases, all openings and payments reference the unknown policy and the unknown loss date.
    Returns the dimension attributes and text column affected by the aliases.
    """
    warehouse = Warehouse(spark, location)
    load_extracts(read_extracts(spark, data_dir), warehouse, aliases=aliases)
    affected_cols = [
        "date_survenance",
        "date_ouverture",
        *AGENT.keys,
        AGENT.label,
        *POLICY.keys,
        "motif_cloture",
    ]
    return warehouse.view(affected_cols, **EXTRACT_LINEAGE)


def fact_conflict_dedup(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the extracts into a deduplicated fact table, counting each fact's source rows in ``attempts``."""
    warehouse = Warehouse(spark, location)
    load_extracts(read_extracts(spark, data_dir), warehouse, ignore_conflicts=True)
    return warehouse.view([*NATURAL_COLUMNS, "attempts"])


def get_or_load_warehouse(
    spark: SparkSession, data_dir: str, location: str | None
) -> Warehouse:
    """Return the warehouse at ``location``, loading the extracts first if it has no fact table."""
    warehouse = Warehouse(spark, location)
    if FACT_TABLE not in warehouse.tables():
        load_extracts(read_extracts(spark, data_dir), warehouse)
    return warehouse


def star_key_audit(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Audit referential integrity: every foreign key must match exactly one dimension member."""
    return get_or_load_warehouse(spark, data_dir, location).key_audit()


def star_load_incremental(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the extracts incrementally, inserting only new members into the stored dimensions.

    Returns every member with its current id, previously stored id and foreign key reference count.
    """
    stored_dims = read_stored_dimensions(spark, data_dir)
    warehouse = Warehouse(spark, location)
    warehouse.adopt(stored_dims)
    load_extracts(read_extracts(spark, data_dir), warehouse)

    stored_ids_df = union_by_name(
        members.from_dimension(df, dimension) for dimension, df in stored_dims.items()
    )
    return (
        warehouse.key_map()
        .join(
            stored_ids_df.selectExpr("dimension", "id", "id AS stored_id"),
            ["dimension", "id"],
            "left",
        )
        .join(count_key_references(warehouse.facts()), ["dimension", "id"], "left")
        .selectExpr(
            "dimension",
            "coalesce(CAST(day AS STRING), key_1) AS member_key",
            "key_2 AS member_key_2",
            "id",
            "stored_id",
            "coalesce(fact_refs, 0) AS fact_refs",
        )
    )
