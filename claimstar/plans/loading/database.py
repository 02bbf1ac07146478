"""Load the extracts into a relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimstar.sources.extracts import read_extracts
from claimstar.storage.scratch import new_scratch_location
from claimstar.warehouse.conform import conform, select_source_rows
from claimstar.warehouse.database import Database, DatabaseStar, postgresql, sqlite

DSN_SETTING = "spark.claimstar.postgresql.dsn"


def get_configured_database(spark: SparkSession) -> Database:
    """Return the PostgreSQL database from the session config, or a new scratch SQLite database for trial runs."""
    if dsn := spark.conf.get(DSN_SETTING, None):
        return postgresql(dsn)
    location = new_scratch_location(spark, "star")
    if not location.startswith("file:"):
        raise RuntimeError(
            f"set {DSN_SETTING}: a SQLite file cannot be kept at {location}"
        )
    return sqlite(f"{location.removeprefix('file:')}.sqlite")


def star_load_database(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Load the star schema into a database with parallel writers and return the facts joined to their dimensions.

    The database assigns surrogate keys and ignores existing facts, so each distinct fact appears once.
    """
    star = DatabaseStar(spark, database or get_configured_database(spark))
    star.load(
        conform(select_source_rows(read_extracts(spark, data_dir))),
        ignore_conflicts=True,
    )
    return star.view()
