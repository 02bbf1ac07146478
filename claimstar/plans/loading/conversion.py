"""CSV import and export jobs: workbook conversion, exports and synthetic extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstar.operators.sampling import with_random_copies
from claimstar.plans.loading.files import REJECTED_FILES
from claimstar.sources.csv_tables import export_csv, read_csv_export
from claimstar.sources.extracts import (
    read_extracts,
    read_table,
    union_extracts,
    union_by_name,
)
from claimstar.sources.layouts import CLOSURES, EXTRACT_COLUMNS, PAYMENTS
from claimstar.sources.synthetic import (
    generate_synthetic_extract,
    write_synthetic_extracts,
)
from claimstar.sources.workbooks import ConvertedSheets
from claimstar.sources.xlsx import decode_readable_workbooks
from claimstar.storage.scratch import materialize, new_scratch_location
from claimstar.storage.tables import TableSet
from claimstar.warehouse.conform import conform
from claimstar.warehouse.model import NATURAL_COLUMNS, SOURCE_COLUMNS
from claimstar.warehouse.star import LoadReport, Warehouse


def convert_workbooks(sheet_rows: DataFrame, location: str) -> ConvertedSheets:
    """Write each sheet as a CSV extract under ``location``, normalizing headers and stripping accents."""
    sheets = ConvertedSheets(sheet_rows)
    sheets.write(location)
    return sheets


def workbook_to_csv(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Convert the workbooks into one CSV extract per sheet and return each written row with its header."""
    sheet_rows = read_table(spark, data_dir, "workbook_rows")
    return convert_workbooks(
        sheet_rows, location or new_scratch_location(spark, "converted")
    ).rows()


def workbook_files_to_csv(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Convert binary workbooks into one CSV extract per sheet and return each written row with its header.

    Unreadable files are skipped entirely and recorded in the ``rejected_files`` table under ``reports``.
    """
    location = location or new_scratch_location(spark, "converted")
    sheet_rows, rejected_files = decode_readable_workbooks(
        read_table(spark, data_dir, "workbook_files")
    )
    TableSet(spark, f"{location}/reports").publish({REJECTED_FILES: rejected_files})
    return convert_workbooks(sheet_rows, location).rows()


def load_workbooks(
    sheet_rows: DataFrame,
    csv_location: str,
    warehouse: Warehouse,
    batch: str | None = None,
) -> LoadReport:
    """Convert workbooks to CSV and load the converted rows without re-parsing the output files."""
    converted = convert_workbooks(sheet_rows, csv_location).columns(SOURCE_COLUMNS)
    staged = materialize(
        converted.withColumnsRenamed({"workbook": "source", "sheet_name": "section"}),
        "sheet-rows",
    )
    return warehouse.load(conform(staged), batch)


def workbook_to_star(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Convert and load the workbooks in one run, and return the written facts joined to their dimensions."""
    warehouse = Warehouse(spark, location)
    load_workbooks(
        read_table(spark, data_dir, "workbook_rows"),
        f"{warehouse.location}/converted",
        warehouse,
    )
    return warehouse.view(
        NATURAL_COLUMNS, workbook="source", sheet_name="section", row_no="row_no"
    )


def csv_export_round_trip(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Round-trip the payments through CSV to show that codes and free text are preserved."""
    payments = read_table(spark, data_dir, PAYMENTS).drop("received_at")
    export_dir = export_csv(payments, location or new_scratch_location(spark, "export"))
    return read_csv_export(spark, export_dir, payments.columns).withColumn(
        "row_id", F.col("row_id").cast("bigint")
    )


def synthetic_extracts(
    spark: SparkSession, data_dir: str, location: str | None = None, seed: int = 0
) -> DataFrame:
    """Write synthetic extracts with the real extracts' row counts and 20% duplicates, and return the rows."""
    row_counts = (
        union_extracts(read_extracts(spark, data_dir), [])
        .groupBy("source_table")
        .count()
    )
    sizes = dict.fromkeys(EXTRACT_COLUMNS, 0) | dict(row_counts.collect())
    write_synthetic_extracts(
        spark, location or new_scratch_location(spark, "fake-extracts"), sizes, seed
    )
    return union_by_name(
        generate_synthetic_extract(spark, extract, size, seed).selectExpr(
            f"'{extract}' AS source_table",
            "row_no",
            "is_copy",
            "array(* EXCEPT (row_no, is_copy)) AS cells",
        )
        for extract, size in sizes.items()
    )


def duplicate_injection(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return the closures with random exact duplicates added to make up 20% of the rows, as test input for a load."""
    return with_random_copies(
        read_table(spark, data_dir, CLOSURES).drop("received_at"),
        "row_id",
        one_in=4,
        seed=seed,
    )
