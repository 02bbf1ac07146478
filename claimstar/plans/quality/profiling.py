"""Profile the raw extracts and audit how the loads interpret them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstar.functions.dates import (
    any_day,
    parse_date_with_format,
    iso_day,
    known_day,
)
from claimstar.functions.values import sql_literals, present
from claimstar.operators.frequencies import most_frequent
from claimstar.operators.repeats import select_deduplicated, raw_columns
from claimstar.sources.extracts import (
    read_extracts,
    read_table,
    union_extracts,
    union_by_name,
)
from claimstar.sources.layouts import CLOSURES, OPENINGS, PAYMENTS, REOPENINGS
from claimstar.warehouse.conform import (
    conform,
    select_source_rows,
    is_unknown,
    with_inferred_date_formats,
)
from claimstar.warehouse.model import CHECKED_DATES, ROLES

# The column that holds the event date in each extract.
EVENT_DATE_COLUMNS = {
    OPENINGS: "date_dernier_acte",
    PAYMENTS: "datesais",
    CLOSURES: "date_cloture",
    REOPENINGS: "date_reouverture",
}

# Parquet is columnar, so profiling a few columns per task adds no I/O and keeps each task's aggregation state small.
COLUMNS_PER_SCAN = 16

_UNKNOWN_COUNT_COLUMNS = {
    "fk_date_survenance": "unknown_survenance",
    "fk_date_ouverture": "unknown_ouverture",
    "fk_date_cloture": "unknown_cloture",
    "fk_assure": "unknown_assure",
    "fk_intermediaire": "unknown_intermediaire",
    "fk_lieu_survenance": "unknown_lieu",
    "fk_police": "unknown_police",
    "fk_canal": "unknown_canal",
    "fk_garantie": "unknown_garantie",
}


def extract_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every extract column in one pass: null, missing-token and distinct counts, maximum length and mode."""
    # During aggregation, each column is identified by its index across all extracts.
    column_keys: list[tuple[str, str]] = []
    scan_dfs = []
    for source, extract_df in read_extracts(spark, data_dir).items():
        extract_columns = raw_columns(extract_df)
        for start in range(0, len(extract_columns), COLUMNS_PER_SCAN):
            scan_columns = extract_columns[start : start + COLUMNS_PER_SCAN]
            scan_dfs.append(
                extract_df.selectExpr(
                    f"{len(column_keys)} AS first_no",
                    f"array({', '.join(scan_columns)}) AS texts",
                )
            )
            column_keys += [(source, name) for name in scan_columns]
    cells_df = union_by_name(scan_dfs).selectExpr(
        "first_no", "posexplode(texts) AS (place, text)"
    )
    value_counts_df = cells_df.groupBy(
        F.expr("first_no + place AS column_no"), "text"
    ).count()
    # Add a zero count for each column so that the columns of an empty extract still appear in the result.
    zero_counts_df = spark.range(len(column_keys), numPartitions=1).selectExpr(
        "CAST(id AS INT) AS column_no", "0L AS count"
    )

    sources, columns = zip(*column_keys)
    return (
        union_by_name([value_counts_df, zero_counts_df])
        .withColumn("value", present("text"))
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("row_count"),
            F.expr("sum(IF(text IS NULL, count, 0)) AS null_count"),
            F.expr(
                "sum(IF(text IS NOT NULL AND value IS NULL, count, 0)) AS token_count"
            ),
            F.count("value").alias("distinct_count"),
            F.expr("coalesce(max(length(value)), 0) AS max_length"),
            most_frequent("value").alias("top_value"),
            F.expr("max(IF(value IS NULL, 0, count)) AS top_count"),
        )
        .selectExpr(
            f"array({sql_literals(sources)})[column_no] AS source_table",
            f"array({sql_literals(columns)})[column_no] AS column_name",
            "* EXCEPT (column_no)",
        )
    )


def date_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how the lenient and strict loads parse each distinct string in the date columns."""
    dates_df = union_extracts(read_extracts(spark, data_dir), CHECKED_DATES).unpivot(
        "source_table", CHECKED_DATES, "column_name", "raw_text"
    )
    value_counts_df = (
        dates_df.filter("raw_text != ''")
        .groupBy(*dates_df.columns)
        .agg(F.count("*").alias("occurrences"))
    )
    return value_counts_df.withColumns(
        {"lenient_date": iso_day("raw_text"), "strict_date": any_day("raw_text")}
    )


def date_format_guessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each extract's date columns with the format of their first value, as a load with format inference does.

    Returns one row per non-missing value, with the column's ``date_format`` and the ``parsed_date``,
    which is null if the value does not match that format.
    """
    df = union_extracts(
        read_extracts(spark, data_dir), ["row_id", *CHECKED_DATES]
    ).toDF("source", "row_no", *CHECKED_DATES)
    return _infer_dates(df, "source_table")


def branch_date_guessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse branch office dates, inferring the format per load and column."""
    df = read_table(spark, data_dir, "branch_dates").withColumnsRenamed(
        {"load_name": "source", "row_id": "row_no"}
    )
    return _infer_dates(df, "load_name")


def _infer_dates(df: DataFrame, source_column: str) -> DataFrame:
    stack_args = ", ".join(
        f"'{name}', {name}, {name}_spelling" for name in CHECKED_DATES
    )
    dates_df = with_inferred_date_formats(df, CHECKED_DATES).selectExpr(
        f"source AS {source_column}",
        "row_no AS row_id",
        f"stack({len(CHECKED_DATES)}, {stack_args}) AS (column_name, raw_text, spelling)",
    )
    parsed_columns = {
        "date_format": F.col("spelling.name"),
        "parsed_date": parse_date_with_format("raw_text", "spelling"),
    }
    return (
        dates_df.filter(present("raw_text").isNotNull())
        .withColumns(parsed_columns)
        .drop("spelling")
    )


def load_audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows with an unknown dimension member or a null measure, per extract and arrival month."""
    facts_df = conform(
        select_source_rows(read_extracts(spark, data_dir)), keep=["received_at"]
    )
    received_month = F.trunc("received_at", "month").alias("received_month")
    return facts_df.groupBy(F.col("source").alias("source_table"), received_month).agg(
        F.count("*").alias("rows_read"),
        *(
            F.count_if(is_unknown(role.dimension, role.columns)).alias(
                _UNKNOWN_COUNT_COLUMNS[role.foreign_key]
            )
            for role in ROLES
        ),
        F.expr("count_if(montant_reserve IS NULL) AS null_reserve"),
        F.expr("count_if(montant_reglement IS NULL) AS null_reglement"),
    )


def late_arrival_report(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = (7, 30, 90)
) -> DataFrame:
    """Measure each extract's lag in days from event to first arrival, to determine when a month is complete."""
    arrivals_df = union_by_name(
        select_deduplicated(
            extract_df, {"event_day": known_day(EVENT_DATE_COLUMNS[name])}
        ).withColumn("source_table", F.lit(name))
        for name, extract_df in read_extracts(spark, data_dir).items()
    )
    lags_df = arrivals_df.withColumn(
        "lag", F.datediff(F.to_date("received_at"), "event_day")
    )
    return lags_df.groupBy(
        "source_table", F.trunc("event_day", "month").alias("event_month")
    ).agg(
        F.count("*").alias("row_count"),
        *(F.expr(f"count_if(lag <= {days}) AS within_{days}") for days in horizons),
        F.max("lag").alias("max_lag"),
        F.avg("lag").alias("mean_lag"),
    )
