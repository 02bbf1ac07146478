"""Convert workbook sheets to CSV extracts.

Sheets are represented as (``workbook``, ``sheet_name``, ``row_no``, ``cells``) rows, so that sheets with
different schemas can be converted in one job. The row with the lowest ``row_no`` is the sheet's header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimstar.functions import csv_text
from claimstar.functions.text import normalize_header_expr, fold_accents_expr
from claimstar.functions.values import present_expr
from claimstar.operators.lookup import skew_join, materialize_if_large
from claimstar.sources.layouts import header_name
from claimstar.sources.named_files import escaped_name_expr, write_files
from claimstar.storage import commits

SHEET_KEYS = ["workbook", "sheet_name"]
_ROW_KEYS = [*SHEET_KEYS, "row_no"]

# Split longer sheets into multiple part files, so that no single task has to write the whole sheet.
ROWS_PER_FILE = 100_000


def sheet_headers(sheet_rows_df: DataFrame) -> DataFrame:
    """Return one row per sheet with its ``header_row`` number and its raw header cells as ``titles``."""
    header_aggs = [
        F.min("row_no").alias("header_row"),
        F.min_by("cells", "row_no").alias("titles"),
    ]
    return sheet_rows_df.groupBy(*SHEET_KEYS).agg(*header_aggs)


class ConvertedSheets:
    """Sheets with normalized ``headers`` and accent-folded data rows, padded or truncated to the header width."""

    def __init__(self, sheet_rows_df: DataFrame):
        self._sheet_rows = sheet_rows_df
        header_expr = (
            f"transform(titles, title -> {normalize_header_expr('title')}) AS header"
        )
        self.headers = materialize_if_large(
            sheet_headers(sheet_rows_df).selectExpr(
                *SHEET_KEYS, "header_row", header_expr
            ),
            "sheet-headers",
        )

    def rows(self) -> DataFrame:
        """Return each data row with its sheet's ``header`` and one cell per header column."""
        return self._data_rows(self.headers).select(*_ROW_KEYS, "header", "cells")

    def columns(self, names: Sequence[str]) -> DataFrame:
        """Select the named extract columns from each data row. For duplicate headers, use the first non-empty cell."""
        resolved_names = csv_text.resolve_column_names_expr(
            "header", ([header_name(name)] for name in names)
        )
        data_df = self._data_rows(
            self.headers.withColumn(
                "places",
                F.expr(csv_text.header_positions_expr("header", resolved_names)),
            )
        )
        values_expr = f"{csv_text.values_expr('cells', 'places')} AS picked"
        return data_df.selectExpr(*_ROW_KEYS, values_expr).selectExpr(
            *_ROW_KEYS, *csv_text.as_columns("picked", names)
        )

    def write(self, location: str, rows_per_file: int = ROWS_PER_FILE) -> str:
        """Write ``<workbook>/<sheet>/part-<number>.csv`` files, replacing the previous output at the location.

        Every file starts with the header, and row order is preserved. Returns the output folder.
        """
        part_expr = f"(row_no - header_row - 1) div {rows_per_file} AS part"
        lines_df = self._data_rows(self.headers).selectExpr(
            *_ROW_KEYS, part_expr, f"{csv_text.line_expr('cells')} AS content"
        )
        # The header row is assigned to part 0, so a sheet with no data rows still produces a file.
        parts_df = skew_join(self._sheet_rows, self.headers, SHEET_KEYS).selectExpr(
            *SHEET_KEYS, part_expr, "header_row", "header"
        )
        header_lines_df = (
            parts_df.withColumn("part", F.greatest("part", F.lit(0)))
            .distinct()
            .selectExpr(
                *SHEET_KEYS,
                "part",
                "header_row AS row_no",
                f"{csv_text.line_expr('header')} AS content",
            )
        )
        path_expr = f"format_string('%s/%s/part-%06d.csv', {', '.join(map(escaped_name_expr, SHEET_KEYS))}, part)"
        file_keys = [*SHEET_KEYS, "part"]
        sorted_df = (
            lines_df.unionByName(header_lines_df)
            .repartition(*file_keys)
            .sortWithinPartitions(*file_keys, "row_no")
        )
        with commits.replacing(lines_df.sparkSession, location) as folder:
            write_files(sorted_df.withColumn("file_path", F.expr(path_expr)), folder)
        return folder

    def _data_rows(self, headers_df: DataFrame) -> DataFrame:
        aligned_expr = (
            f"transform(header, (title, place) -> {present_expr('get(cells, place)')})"
        )
        data_df = skew_join(
            self._sheet_rows, headers_df, SHEET_KEYS, spread_by=["row_no"]
        ).filter("row_no > header_row")
        return data_df.withColumn(
            "cells",
            F.expr(f"transform({aligned_expr}, text -> {fold_accents_expr('text')})"),
        )
