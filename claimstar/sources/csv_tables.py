"""Export tables to CSV and read them back, preserving string values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimstar.functions.values import quoted
from claimstar.storage import commits

# RFC 4180. Spark's defaults would escape quotes with a backslash and trim values on write.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to NUL, which would drop a NUL character that precedes a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A multiline CSV file is read by a single task, so exports are split into multiple files.
ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, folder: str) -> None:
    """Write a DataFrame to a new folder as CSV files with headers. Nulls and empty strings both become empty fields."""
    df.write.options(**CSV_OPTIONS, emptyValue="", maxRecordsPerFile=ROWS_PER_FILE).csv(
        folder
    )


def export_csv(df: DataFrame, location: str) -> str:
    """Export a DataFrame as CSV, replacing the previous export at ``location``, and return the output folder."""
    with commits.replacing(df.sparkSession, location) as folder:
        write_csv(df, folder)
    return folder


def read_csv_export(
    spark: SparkSession, location: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read CSV files that share a header, with all columns as strings. Empty fields are null.

    The read fails if a file's header does not match ``columns`` or the first file's header.
    """
    schema = (
        ", ".join(f"{quoted(name)} string" for name in columns) if columns else None
    )
    reader = spark.read.options(**CSV_OPTIONS, multiLine=True, enforceSchema=False)
    return reader.csv(commits.get_current_folder(spark, location), schema)
