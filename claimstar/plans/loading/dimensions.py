"""Dimension jobs: builds, upserts, foreign key lookups and history tracking."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimstar.functions.values import known
from claimstar.operators.frequencies import most_frequent
from claimstar.operators.lookup import materialize_if_large
from claimstar.plans.loading.extracts import STORED_TABLES, read_stored_dimensions
from claimstar.sources.extracts import (
    select_non_null,
    read_extracts,
    read_table,
    union_extracts,
)
from claimstar.sources.layouts import CLOSURES, REOPENINGS
from claimstar.storage.tables import TableSet
from claimstar.warehouse.conform import (
    conform,
    select_source_rows,
    is_unknown,
    natural_key_values,
)
from claimstar.warehouse.facts import look_up_ids
from claimstar.warehouse.model import AGENT, DATE, INSURED, Dimension
from claimstar.warehouse.star import Warehouse

AGENT_HISTORY = "dim_intermediaire_historique"


def dim_date_build(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the date dimension: all loss, opening and closure dates plus the unknown date, with calendar attributes."""
    warehouse = Warehouse(spark, location)
    warehouse.add_members(
        conform(select_source_rows(read_extracts(spark, data_dir))), dimensions=[DATE]
    )
    return warehouse.dimension(DATE).drop("batch")


def dim_assure_upsert(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Insert new (insured, license plate) pairs into the stored dimension, skipping incomplete keys."""
    return _upsert(spark, data_dir, location, INSURED)


def dim_intermediaire_upsert(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Insert new agents into the stored dimension. The first name seen for each code is kept and never updated."""
    return _upsert(spark, data_dir, location, AGENT)


def _upsert(
    spark: SparkSession, data_dir: str, location: str | None, dimension: Dimension
) -> DataFrame:
    stored_df = read_table(spark, data_dir, STORED_TABLES[dimension])
    warehouse = Warehouse(spark, location)
    warehouse.adopt({dimension: stored_df})
    warehouse.add_members(
        conform(select_source_rows(read_extracts(spark, data_dir))),
        dimensions=[dimension],
    )
    joined_df = warehouse.dimension(dimension).join(
        stored_df.selectExpr("id", "id AS stored_id"), "id", "left"
    )
    return joined_df.selectExpr(
        "id",
        *dimension.keys,
        *dimension.labels,
        "stored_id IS NULL AS is_new",
        "stored_id",
    )


def resolve_foreign_keys_read_only(
    df: DataFrame, stored_dims: Mapping[Dimension, DataFrame], *keep_cols: str
) -> DataFrame:
    """Resolve the foreign keys of raw rows without adding dimension members, and count ``failed_lookups`` per row.

    A failed lookup falls back to the unknown member's id, or to null if the dimension has no unknown member.
    """
    lookup_tables = {
        dimension: materialize_if_large(
            dim_df.groupBy(*dimension.keys).agg(
                F.min(dimension.id).alias(dimension.id)
            ),
            dimension.table,
        )
        for dimension, dim_df in stored_dims.items()
    }
    unknown_ids = {
        dimension: dim_df.filter(is_unknown(dimension))
        .agg(F.min(dimension.id))
        .scalar()
        for dimension, dim_df in stored_dims.items()
    }
    roles = [role for dimension in stored_dims for role in dimension.roles]
    keys_df = df.select(
        *keep_cols,
        *(
            value.alias(name)
            for role in roles
            for name, value in natural_key_values(role).items()
        ),
    )
    return look_up_ids(keys_df, lookup_tables, spread_by=keep_cols).select(
        *keep_cols,
        *(
            F.coalesce(role.foreign_key, unknown_ids[role.dimension]).alias(
                role.foreign_key
            )
            for role in roles
        ),
        F.expr(
            " + ".join(f"CAST({role.foreign_key} IS NULL AS INT)" for role in roles)
        ).alias("failed_lookups"),
    )


def foreign_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each closure's foreign keys, including the three date roles, without modifying the stored dimensions."""
    return resolve_foreign_keys_read_only(
        read_table(spark, data_dir, CLOSURES),
        read_stored_dimensions(spark, data_dir),
        "row_id",
    )


def agent_name_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of agent names, which the agent dimension does not track.

    Uses the most frequent name in each month so that a typo does not create a new version.
    """
    source_df = union_extracts(
        read_extracts(spark, data_dir, [CLOSURES, REOPENINGS]),
        ["received_at", "codeinte", "intermediaire"],
    )
    month = F.trunc("received_at", "month").alias("month")
    names_df = select_non_null(
        source_df,
        {"codeinte": known("codeinte"), "name": known("intermediaire")},
        month,
    )
    name_counts_df = names_df.groupBy("codeinte", "month", "name").count()
    monthly_names_df = name_counts_df.groupBy("codeinte", "month").agg(
        most_frequent("name").alias("name")
    )

    window = Window.partitionBy("codeinte").orderBy("month")
    changes_df = monthly_names_df.withColumn(
        "before", F.lag("name").over(window)
    ).filter("before IS DISTINCT FROM name")
    versions_df = changes_df.select(
        "codeinte",
        F.row_number().over(window).alias("version_no"),
        F.col("name").alias(AGENT.label),
        F.col("month").alias("valid_from"),
        F.lead("month").over(window).alias("valid_to"),
    )
    return TableSet(spark, location).publish({AGENT_HISTORY: versions_df})[
        AGENT_HISTORY
    ]
