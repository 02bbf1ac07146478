"""Load CSV files into the star schema, with lenient parsing for landing folders and strict parsing for flat files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstar.functions.values import amount, present
from claimstar.operators.lookup import skew_join
from claimstar.sources.csv_files import (
    as_written,
    select_columns,
    read_csv_file,
    read_csv_folder,
    reject_malformed_files,
)
from claimstar.sources.extracts import read_table
from claimstar.sources.layouts import header_name
from claimstar.sources.named_files import restore_folder
from claimstar.storage.scratch import materialize, new_scratch_location
from claimstar.warehouse.conform import (
    INFER_DATES,
    LENIENT,
    STRICT,
    ParsingRules,
    conform,
    with_inferred_date_formats,
)
from claimstar.warehouse.model import (
    AGENT,
    DATE_SOURCE_COLUMNS,
    MEASURES,
    NATURAL_COLUMNS,
    SOURCE_COLUMNS,
)
from claimstar.warehouse.star import LoadReport, Warehouse

# Warehouse tables listing the files excluded from a load.
REJECTED_FILES = "rejected_files"
FAILED_FILES = "failed_files"

_FILE_LINEAGE = {"file_path": "source", "record_no": "row_no"}


class StrictLoadError(ValueError):
    """Raised when a flat file contains unparseable data. Nothing from the file is loaded."""


def restore_landing_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the files archived in ``landing_files`` to a scratch folder, with escaped names, and return its path."""
    folder = new_scratch_location(spark, "drop-folder")
    restore_folder(read_table(spark, data_dir, "landing_files"), folder)
    return folder


def read_folder_facts(
    spark: SparkSession,
    folder: str,
    aliases: Mapping[str, str] | None = None,
    guess_dates: bool = False,
    **options,
) -> tuple[DataFrame, DataFrame]:
    """Read a folder's CSV files, each with its own header, and return the conformed facts and the rejected files.

    Invalid dates map to the unknown date and invalid amounts become null. A file with an overlong record,
    malformed quoting or a non-UTF-8 encoding is rejected entirely. With ``guess_dates``, the format of each date
    column is inferred per file from its first value. ``options`` are passed to ``read_csv_folder``.
    """
    valid_df, rejected_df = _split_valid_rows(
        read_csv_folder(spark, folder, _build_header_aliases(aliases), **options),
        LENIENT,
    )
    if guess_dates:
        return (
            conform(
                with_inferred_date_formats(valid_df, DATE_SOURCE_COLUMNS), INFER_DATES
            ),
            rejected_df,
        )
    return conform(valid_df, LENIENT), rejected_df


def _build_header_aliases(
    aliases: Mapping[str, str] | None = None,
) -> dict[str, list[str]]:
    """Map each source column to its accepted header names."""
    header_aliases = {column: [header_name(column)] for column in SOURCE_COLUMNS}
    for alias, column in (aliases or {}).items():
        if column in header_aliases:
            header_aliases[column].append(header_name(alias))
    return header_aliases


def _split_valid_rows(
    records_df: DataFrame, rules: ParsingRules
) -> tuple[DataFrame, DataFrame]:
    valid_df, rejected_df = reject_malformed_files(
        select_columns(records_df, SOURCE_COLUMNS, rules.missing)
    )
    return valid_df.withColumnsRenamed(_FILE_LINEAGE), rejected_df


def load_folder(
    spark: SparkSession,
    folder: str,
    location: str,
    batch: str | None = None,
    ignore_conflicts: bool = False,
    **options,
) -> LoadReport:
    """Load a folder's CSV files into the warehouse at ``location``, passing ``options`` to :func:`read_folder_facts`.

    Rejected files are recorded in the warehouse's ``rejected_files`` table.
    """
    facts_df, rejected_df = read_folder_facts(spark, folder, **options)
    reports = {REJECTED_FILES: rejected_df}
    return Warehouse(spark, location).load(
        facts_df, batch, ignore_conflicts=ignore_conflicts, reports=reports
    )


def star_load_folder(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the archived landing folder and return the facts joined to their dimensions."""
    warehouse = Warehouse(spark, location)
    load_folder(
        spark,
        restore_landing_folder(spark, data_dir),
        warehouse.location,
        escaped_names=True,
    )
    return warehouse.view(
        [*NATURAL_COLUMNS, AGENT.label], file_path="source", record_no="row_no"
    )


def find_invalid_files(rows: DataFrame) -> DataFrame:
    """Return each ``source`` file with dates or amounts that fail strict parsing, with a sample value and a count."""
    values_df = rows.unpivot(
        "source", [*DATE_SOURCE_COLUMNS, *MEASURES.values()], "column_name", "raw_text"
    )
    is_date = F.col("column_name").isin(DATE_SOURCE_COLUMNS)
    is_invalid = F.when(is_date, STRICT.day("raw_text").isNull()).otherwise(
        amount("raw_text").isNull()
    )
    invalid_df = values_df.filter(
        present("raw_text", STRICT.missing).isNotNull() & is_invalid
    )
    example = F.min(F.struct("column_name", "raw_text")).alias("example")
    summary_df = invalid_df.groupBy("source").agg(
        example, F.count("*").alias("bad_values")
    )
    return summary_df.select("source", "example.*", "bad_values")


def flat_file_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the flat files that would fail the strict load, each with a sample invalid value to report to the sender."""
    return find_invalid_files(_read_flat_rows(spark, data_dir)).withColumnRenamed(
        "source", "file_name"
    )


def _read_flat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "claim_flat").withColumnRenamed(
        "file_name", "source"
    )


def load_flat_rows(
    rows: DataFrame,
    warehouse: Warehouse,
    batch: str | None = None,
    **reports: DataFrame,
) -> LoadReport:
    """Load rows from multiple flat files, identified by ``source``. Each file is loaded in full or skipped.

    Failed files are recorded in the warehouse's ``failed_files`` table, in the same commit as any extra ``reports``.
    """
    failed_df = materialize(find_invalid_files(rows), "failed-files")
    valid_df = skew_join(rows, failed_df.select("source"), ["source"], "left_anti")
    return warehouse.load(
        conform(valid_df, STRICT), batch, reports={FAILED_FILES: failed_df, **reports}
    )


def load_flat_folder(
    spark: SparkSession, folder: str, location: str, batch: str | None = None, **options
) -> LoadReport:
    """Load a folder's CSV files with strict parsing. Each file is loaded in full or skipped.

    Malformed CSV files are recorded in ``rejected_files``, and files with invalid values in ``failed_files``.
    ``options`` are passed to ``read_csv_folder``.
    """
    records_df = read_csv_folder(
        spark, folder, _build_header_aliases(), header_rule=as_written, **options
    )
    valid_df, rejected_df = _split_valid_rows(records_df, STRICT)
    return load_flat_rows(
        valid_df, Warehouse(spark, location), batch, **{REJECTED_FILES: rejected_df}
    )


def read_flat_file(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read the given extract columns as strings from one CSV file of any size, with ``file_path`` and ``record_no``.

    Only empty strings become null. Raises StrictLoadError if the file is not valid CSV.
    """
    records_df = read_csv_file(
        spark, path, {column: [header_name(column)] for column in columns}
    )
    valid_df, rejected_df = reject_malformed_files(
        select_columns(records_df, columns, STRICT.missing)
    )
    if error := rejected_df.first():
        position = f"record {error.record_no}" if error.record_no else "the header"
        raise StrictLoadError(f"{path}: {position} has {error.problem}")
    return valid_df


def read_flat_file_facts(spark: SparkSession, path: str) -> DataFrame:
    """Read conformed facts from one CSV file with strict parsing. Raises StrictLoadError on any parse failure."""
    df = read_flat_file(spark, path, SOURCE_COLUMNS).withColumnsRenamed(_FILE_LINEAGE)
    if error := find_invalid_files(df).first():
        raise StrictLoadError(
            f"{path}: cannot read {error.raw_text!r} in column {error.column_name}"
        )
    return conform(df, STRICT)


def load_flat_file(
    spark: SparkSession,
    path: str,
    location: str,
    batch: str | None = None,
    ignore_conflicts: bool = False,
) -> LoadReport:
    """Load one CSV file strictly into the warehouse at ``location``, or raise StrictLoadError and load nothing."""
    return Warehouse(spark, location).load(
        read_flat_file_facts(spark, path), batch, ignore_conflicts=ignore_conflicts
    )


def star_load_strict(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the flat files with strict parsing and return the facts from those that pass validation.

    Only empty strings count as missing and any common date format is accepted, but a single
    unparseable date or amount fails the entire file.
    """
    warehouse = Warehouse(spark, location)
    load_flat_rows(_read_flat_rows(spark, data_dir), warehouse)
    return warehouse.view(NATURAL_COLUMNS, file_name="source")
