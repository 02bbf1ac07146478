"""Parsing and header normalization checks for incoming files and workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstar.functions import csv_text
from claimstar.functions.text import normalize_header_expr, loaded_name_expr
from claimstar.functions.values import sql_literals
from claimstar.plans.loading.files import REJECTED_FILES, restore_landing_folder
from claimstar.sources.csv_files import (
    cells,
    is_landing_file,
    read_csv_folder,
    reject_malformed_files,
)
from claimstar.sources.extracts import read_table
from claimstar.sources.layouts import header_name
from claimstar.sources.workbooks import SHEET_KEYS, sheet_headers
from claimstar.storage.tables import TableSet
from claimstar.warehouse.model import SOURCE_COLUMNS

PREVIEW_RECORDS = 5

# Exceeding this many distinct column names indicates headerless files; use the long format to find them.
MAX_WIDE_COLUMNS = 5000


def check_files(files_df: DataFrame, preview_size: int = PREVIEW_RECORDS) -> DataFrame:
    """Return the header, record counts and a record preview for each (``file_path``, ``file_text``) row."""
    fields_sql = csv_text.fields_expr("record")
    values_sql = f"transform({fields_sql}, field -> IF(field = '', NULL, field))"
    # Keep only field counts beyond the preview to avoid holding all of a large file's parsed fields in memory.
    parsed_df = files_df.selectExpr(
        "file_path", f"{csv_text.records_expr('file_text')} AS records"
    ).selectExpr(
        "file_path",
        f"transform(slice(records, 1, {preview_size + 1}), record -> {values_sql}) AS head",
        f"transform(slice(records, 2, size(records)), record -> size({fields_sql})) AS widths",
    )
    return parsed_df.selectExpr(
        "file_path",
        "coalesce(get(head, 0), array()) AS header",
        "bigint(size(widths)) AS records",
        "bigint(size(filter(widths, width -> width < size(head[0])))) AS short_records",
        "bigint(size(filter(widths, width -> width > size(head[0])))) AS long_records",
        f"slice(head, 2, {preview_size}) AS preview",
    )


def extract_read_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each landing file as CSV and report its header, total and ragged record counts, and a preview."""
    return check_files(read_table(spark, data_dir, "landing_files"))


class CombinedFiles:
    """CSV records unioned by column name, with all values as strings. Malformed files are listed in ``rejected``."""

    def __init__(self, records_df: DataFrame):
        cells_df = records_df.select(
            "file_path", "record_no", "problem", "names", cells().alias("cells")
        )
        self._records, self.rejected = reject_malformed_files(cells_df)

    def long(self) -> DataFrame:
        """Return the long format: one row per non-missing cell."""
        return self._records.selectExpr(
            "file_path", "record_no", "explode(cells) AS (column_name, cell)"
        )

    def wide(self) -> DataFrame:
        """Return the wide format: one row per record and one column per distinct header name, in first-seen order."""
        names_df = self._records.filter("record_no = 1").selectExpr(
            "file_path", "posexplode(names) AS (place, name)"
        )
        first_seen_df = names_df.groupBy("name").agg(
            F.min(F.struct("file_path", "place")).alias("seen")
        )
        columns = [
            row.name for row in first_seen_df.orderBy("seen").take(MAX_WIDE_COLUMNS + 1)
        ]
        if len(columns) > MAX_WIDE_COLUMNS:
            raise ValueError(
                f"the files have more than {MAX_WIDE_COLUMNS} different column names"
            )
        return self._records.select(
            "file_path",
            "record_no",
            *(F.expr(f"cells[{sql_literals([name])}]").alias(name) for name in columns),
        )


def csv_folder_scan(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Read the archived landing folder as (file, record, column name, value) rows, regardless of header layout.

    Rejected files are recorded in the ``rejected_files`` table.
    """
    combined = CombinedFiles(
        read_csv_folder(
            spark, restore_landing_folder(spark, data_dir), escaped_names=True
        )
    )
    TableSet(spark, location).publish({REJECTED_FILES: combined.rejected})
    return combined.long()


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the header layouts in the landing folder, each with its missing source columns and duplicate names."""
    files_df = read_table(spark, data_dir, "landing_files").filter(is_landing_file())
    headers_df = files_df.withColumn(
        "record", F.expr(csv_text.header_record_expr("file_text"))
    ).filter("record != ''")
    header_sql = f"transform({csv_text.fields_expr('record')}, title -> {loaded_name_expr('title')}) AS header"
    by_header = headers_df.selectExpr(
        "to_date(received_at) AS day", header_sql
    ).groupBy("header")
    layouts_df = by_header.agg(
        F.count("*").alias("files"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    return layouts_df.selectExpr(
        "*",
        f"array_except(array({sql_literals(map(header_name, SOURCE_COLUMNS))}), header) AS absent",
        "sort_array(array_distinct(filter(header, (name, place) -> array_position(header, name) <= place))) AS doubled",
    )


def header_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how the converter and the folder load normalize sheet headers, and flag converted names that collide."""
    headers_df = sheet_headers(read_table(spark, data_dir, "workbook_rows"))
    normalized_df = headers_df.selectExpr(
        "*",
        f"transform(titles, title -> {normalize_header_expr('title')}) AS converted",
    )
    return normalized_df.selectExpr(
        "*", "posexplode(titles) AS (place, title)"
    ).selectExpr(
        *SHEET_KEYS,
        "place + 1 AS column_no",
        "coalesce(title, '') AS raw_name",
        "converted[place] AS converted_name",
        f"{loaded_name_expr('title')} AS loaded_name",
        "size(converted) - size(array_remove(converted, converted[place])) > 1 AS collides",
    )
