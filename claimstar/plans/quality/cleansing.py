"""Jobs that produce cleansed copies of the extracts before loading."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstar.functions.dates import iso_day
from claimstar.functions.text import fold_text_columns
from claimstar.functions.values import amount, present
from claimstar.operators.repeats import collapse_duplicates
from claimstar.sources.extracts import (
    read_extracts,
    read_table,
    union_extracts,
    union_by_name,
)
from claimstar.sources.layouts import CLOSURES
from claimstar.storage.tables import TableSet
from claimstar.warehouse.model import CHECKED_DATES, MEASURES


def combine_extracts(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Apply lenient parsing to the extracts and union them by column name, tagging rows with ``source_table``."""

    def clean_extract(name: str, df: DataFrame) -> DataFrame:
        string_cols = (column for column, dtype in df.dtypes if dtype == "string")
        exprs = {
            column: iso_day(column) if column in CHECKED_DATES else present(column)
            for column in string_cols
        }
        return df.withColumns(exprs).select(F.lit(name).alias("source_table"), "*")

    return union_by_name(clean_extract(name, df) for name, df in extracts.items())


def combined_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the four extracts as parsed by the lenient load, with typed dates and missing-value tokens set to null."""
    return combine_extracts(read_extracts(spark, data_dir)).drop("received_at")


def extract_accent_folding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold accents in all closure string columns so they yield the same dimension members as converted workbooks."""
    return fold_text_columns(read_table(spark, data_dir, CLOSURES)).drop("received_at")


def extract_deduplicate(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write deduplicated extracts and return each retained row's duplicate count and first and last received dates."""
    deduplicated = {
        name: collapse_duplicates(df)
        for name, df in read_extracts(spark, data_dir).items()
    }
    return union_extracts(
        TableSet(spark, location).publish(deduplicated),
        ["row_id", "repeats", "first_day", "last_day"],
    )


def _build_invalid_value_checks(df: DataFrame) -> list[tuple[str, str, Column]]:
    """Build (column, reason, condition) checks for values that the lenient load would silently discard."""
    parsers = {
        "bad_date": (CHECKED_DATES, iso_day),
        "bad_amount": (MEASURES.values(), amount),
    }
    checks = [
        (column, reason, present(column).isNotNull() & parse(column).isNull())
        for reason, (columns, parse) in parsers.items()
        for column in columns
        if column in df.columns
    ]
    insured_key_cols = ["assure", "immatriculation_assure"]
    if set(insured_key_cols) <= set(df.columns):
        for column, other_column in (insured_key_cols, reversed(insured_key_cols)):
            checks.append(
                (
                    column,
                    "half_key",
                    present(column).isNull() & present(other_column).isNotNull(),
                )
            )
    return checks


def quarantine(
    extracts: Mapping[str, DataFrame], tables: TableSet
) -> dict[str, DataFrame]:
    """Write valid rows to ``accepted/<extract>`` and invalid rows, with their ``offences``, to ``quarantine/<extract>``.

    Source columns are written unchanged. Returns the quarantined rows of each extract.
    """
    outputs = {}
    for name, df in extracts.items():
        checks = _build_invalid_value_checks(df)
        is_invalid = reduce(
            or_, (condition for _, _, condition in checks), F.lit(False)
        )
        violations = (
            F.when(
                condition,
                F.expr(
                    f"struct('{column}' AS column_name, {column} AS raw_text, '{reason}' AS reason)"
                ),
            )
            for column, reason, condition in checks
        )
        outputs[f"accepted/{name}"] = df.filter(~is_invalid)
        outputs[f"quarantine/{name}"] = df.filter(is_invalid).withColumn(
            "offences", F.array_compact(F.array(*violations))
        )
    published = tables.publish(outputs)
    return {name: published[f"quarantine/{name}"] for name in extracts}


def invalid_value_quarantine(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Quarantine rows with an invalid date, an invalid amount or an incomplete insured key, and list each violation."""
    quarantined = quarantine(read_extracts(spark, data_dir), TableSet(spark, location))
    return union_extracts(quarantined, ["row_id", "offences"]).selectExpr(
        "source_table", "row_id", "inline(offences)"
    )
