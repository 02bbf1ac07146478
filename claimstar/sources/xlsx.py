"""Decode ``.xlsx`` files into sheet rows.

Spark lists the files and distributes them across tasks. Each task parses sheet XML as a stream, so it holds
one file's shared strings in memory but never a whole sheet.
"""

from __future__ import annotations

import datetime
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from claimstar.operators.lookup import skew_join
from claimstar.sources.layouts import SCHEMAS
from claimstar.sources.named_files import percent_decoded_expr
from claimstar.storage.scratch import materialize

_ROW_SCHEMA = pa.schema(
    {
        "workbook": pa.string(),
        "sheet_name": pa.string(),
        "row_no": pa.int64(),
        "cells": pa.list_(pa.string()),
    }
).append(pa.field("problem", pa.string()))
_ROWS_PER_BATCH = 4096

# IDs of the built-in number formats that display a date (ECMA-376, part 1, 18.8.30).
_DATE_FORMAT_IDS = {"14", "15", "16", "17", "22"}


def read_workbooks(spark: SparkSession, location: str) -> DataFrame:
    """Read sheet rows from an ``.xlsx`` file or a folder of workbooks, skipping editor lock files.

    Raises FileNotFoundError if no supported workbook is found, for example when given an ``.xls`` file.
    """
    files_df = spark.read.load(
        location, "binaryFile", pathGlobFilter="*.[xX][lL][sS][xXmM]"
    )
    named_df = files_df.selectExpr(
        f"{percent_decoded_expr('_metadata.file_name')} AS workbook", "content"
    )
    workbooks_df = named_df.filter("NOT startswith(workbook, '~$')")
    if workbooks_df.select("workbook").isEmpty():
        raise FileNotFoundError(f"no .xlsx or .xlsm workbook at {location}")
    return decode_workbooks(workbooks_df)


def decode_workbooks(files_df: DataFrame) -> DataFrame:
    """Decode (``workbook``, ``content``) rows into (``workbook``, ``sheet_name``, ``row_no``, ``cells``) rows.

    Cells are returned as strings: dates as year-month-day, integers without a decimal part, and formulas as
    their cached result. Empty cells are null. A corrupt file fails the job with an error naming the file.
    """
    error_expr = "raise_error(workbook || ' is not a readable workbook: ' || problem)"
    return (
        _decode_files(files_df)
        .filter(f"IF(problem IS NULL, true, {error_expr})")
        .drop("problem")
    )


def decode_readable_workbooks(files_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Like :func:`decode_workbooks`, but skip corrupt files entirely and return them separately with their ``problem``."""
    decoded_df = materialize(_decode_files(files_df), "sheet-rows")
    corrupt_df = materialize(
        decoded_df.filter("problem IS NOT NULL").select("workbook", "problem"),
        "damaged-workbooks",
    )
    return (
        skew_join(decoded_df.drop("problem"), corrupt_df, ["workbook"], "left_anti"),
        corrupt_df,
    )


def _decode_files(files_df: DataFrame) -> DataFrame:
    schema = f"{SCHEMAS['workbook_rows']}, problem string"
    return files_df.select("workbook", "content").mapInArrow(_decode_partition, schema)


def _decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for name, data in zip(*batch.columns)
        for row in _decode_workbook(name.as_py(), data.as_py())
    )
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(
            [list(column) for column in zip(*chunk)], schema=_ROW_SCHEMA
        )


def _decode_workbook(name: str, content: bytes) -> Iterator[tuple]:
    try:
        workbook = _Workbook(content)
        for sheet_name, part in workbook.sheets.items():
            for row_no, cells in workbook.rows(part):
                yield name, sheet_name, row_no, cells, None
    except (
        zipfile.BadZipFile,
        zlib.error,
        EOFError,
        ElementTree.ParseError,
        LookupError,
        ValueError,
    ) as error:
        yield name, None, None, None, repr(error)


class _Workbook:
    """Reader for one workbook, holding the sheet index, shared strings and date styles needed to decode its cells."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        package_rels = (
            self._links("") if "_rels/.rels" in self._archive.namelist() else {}
        )
        workbook_part = package_rels.get("officeDocument", "xl/workbook.xml")
        workbook, parts = self._xml(workbook_part), self._links(workbook_part)
        self.sheets = {
            _unescape_text(sheet.get("name")): parts[rel_id]
            for sheet in workbook.iterfind("{*}sheets/{*}sheet")
            for attribute, rel_id in sheet.items()
            if attribute.endswith("}id")
        }
        uses_1904_epoch = any(
            options.get("date1904") in ("1", "true")
            for options in workbook.iterfind("{*}workbookPr")
        )
        self._day_zero = (
            datetime.datetime(1904, 1, 1)
            if uses_1904_epoch
            else datetime.datetime(1899, 12, 30)
        )
        default_parts = {
            rel_type: f"xl/{rel_type}.xml" for rel_type in ("sharedStrings", "styles")
        }
        parts = {
            rel_type: part
            for rel_type, part in default_parts.items()
            if part in self._archive.namelist()
        } | parts
        string_items = (
            self._elements(parts["sharedStrings"], "si")
            if "sharedStrings" in parts
            else ()
        )
        self._strings = [_parse_rich_text(item) for item in string_items]
        self._date_styles = (
            _date_styles(self._xml(parts["styles"])) if "styles" in parts else set()
        )

    def _links(self, part: str) -> dict[str, str]:
        """Return the targets of a part's relationships, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        return {
            key: posixpath.normpath(
                posixpath.join("/", folder, rel.get("Target"))
            ).lstrip("/")
            for rel in self._xml(posixpath.join(folder, "_rels", f"{name}.rels"))
            for key in (rel.get("Id"), rel.get("Type", "").rpartition("/")[2])
        }

    def rows(self, part: str) -> Iterator[tuple[int, list[str | None]]]:
        row_no = 0
        for row in self._elements(part, "row"):
            row_no = int(row.get("r", row_no + 1))
            cells: list[str | None] = []
            for cell in row.iterfind("{*}c"):
                cells += [None] * (_column_number(cell.get("r", "")) - 1 - len(cells))
                cells.append(self._text(cell))
            yield row_no, cells

    def _text(self, cell: ElementTree.Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(_parse_rich_text(item) for item in cell.iterfind("{*}is"))
        value = cell.findtext("{*}v")
        if not value:
            return None
        if cell_type == "s":
            return self._strings[int(value)]
        if cell_type == "b":
            return str(value == "1")
        if cell_type != "n":
            return _unescape_text(value)
        max_date_serial = (datetime.datetime.max - self._day_zero).days
        if (
            cell.get("s", "0") in self._date_styles
            and 0 <= float(value) <= max_date_serial
        ):
            timestamp = self._day_zero + datetime.timedelta(
                seconds=int(float(value) * 86400 + 0.5)
            )
            return str(timestamp).removesuffix(" 00:00:00")
        return (
            value
            if value.lstrip("-").isdigit()
            else repr(float(value)).removesuffix(".0")
        )

    def _xml(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(part))

    def _elements(self, part: str, tag: str) -> Iterator[ElementTree.Element]:
        with self._archive.open(part) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag.rpartition("}")[2] == tag:
                    yield element
                    element.clear()


def _date_styles(styles: ElementTree.Element) -> set[str]:
    """Return the indices of the cell styles whose number format includes a day or a year."""
    custom_date_ids = {
        number_format.get("numFmtId")
        for number_format in styles.iterfind("{*}numFmts/{*}numFmt")
        if re.search(
            "[dy]",
            re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", number_format.get("formatCode")),
            re.IGNORECASE,
        )
    }
    format_ids = [
        style.get("numFmtId") for style in styles.iterfind("{*}cellXfs/{*}xf")
    ]
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if format_id in custom_date_ids | _DATE_FORMAT_IDS
    }


def _parse_rich_text(item: ElementTree.Element) -> str:
    return _unescape_text(
        "".join(
            run.text or ""
            for path in ("{*}t", "{*}r/{*}t")
            for run in item.iterfind(path)
        )
    )


def _unescape_text(text: str) -> str:
    """Decode escape sequences such as ``_x000D_``, used for characters that XML cannot represent."""
    if "_x" not in text:
        return text
    code_units = re.sub(
        "_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text
    )
    return code_units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _column_number(cell_ref: str) -> int:
    """Return the 1-based column number of a cell reference, e.g. 28 for ``AB12``."""
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
