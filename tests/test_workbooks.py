"""Tests for parsing Excel workbooks and converting their sheets to CSV files."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from claimstar.plans.loading.conversion import workbook_files_to_csv, workbook_to_csv
from claimstar.sources.csv_files import read_csv_folder
from claimstar.sources.layouts import SCHEMAS
from claimstar.sources.workbooks import ConvertedSheets
from claimstar.sources.xlsx import read_workbooks
from claimstar.storage.tables import TableSet
from tests.support import csv_records, create_df, sort_rows, collect_rows
from tests.workbook_files import workbook


def read_output_files(output_dir: str) -> dict[str, list[list[str]]]:
    return {
        str(path.relative_to(output_dir)): csv_records(path.read_bytes().decode())
        for path in Path(output_dir).rglob("*.csv")
    }


def test_all_cell_types_are_read_as_strings(spark, tmp_path):
    (tmp_path / "a b.xlsx").write_bytes(workbook())
    (tmp_path / "~$a b.xlsx").write_bytes(b"an editor's lock file")
    assert collect_rows(read_workbooks(spark, str(tmp_path))) == [
        ("a b.xlsx", "Autre", 1, ["True", None]),
        (
            "a b.xlsx",
            "Clôtures",
            2,
            ["Numpolice", "Date_Cloture", "Mnt Réserve", "Motif"],
        ),
        ("a b.xlsx", "Clôtures", 3, ["007", "2024-01-05", "12.3", "Réglé &\rclos"]),
        ("a b.xlsx", "Clôtures", 5, [None, "2024-01-05 12:00:00", "1000", "#N/A"]),
    ]


def test_supports_1904_date_system(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(workbook(days_from_1904=True))
    assert (
        read_workbooks(spark, f"{tmp_path}/a.xlsx")
        .filter("row_no = 3")
        .first()
        .cells[1]
        == "2028-01-06"
    )


def test_corrupt_workbook_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.xlsx").write_bytes(workbook()[:200])
    with pytest.raises(
        SparkRuntimeException, match="cut.xlsx is not a readable workbook"
    ):
        read_workbooks(spark, str(tmp_path)).count()


def test_conversion_reports_corrupt_workbooks_and_converts_valid_ones(
    spark, tmp_path, odd_dir
):
    result_df = (
        workbook_files_to_csv(spark, odd_dir, str(tmp_path))
        .filter("row_no = 3")
        .select("workbook", "cells")
    )
    assert collect_rows(result_df) == [
        (name, ["007", "2024-01-05", "12.3", "REglE &\rclos"]) for name in ("a", "copy")
    ]
    rejected_df = TableSet(spark, f"{tmp_path}/reports").read("rejected_files")
    assert collect_rows(rejected_df.select("workbook")) == [("cut",), ("empty",)]


def test_legacy_xls_error_includes_file_name(spark, tmp_path):
    (tmp_path / "old.xls").write_bytes(b"not read")
    with pytest.raises(FileNotFoundError, match="old.xls"):
        read_workbooks(spark, f"{tmp_path}/old.xls")


def test_large_sheet_is_split_into_ordered_part_files(spark, tmp_path):
    rows = [
        ("w", "long", 10 + number, [f"é{number}", "NA", "surplus"])
        for number in range(25, 0, -1)
    ]
    rows += [("w", "long", 10, ["Mnt Réserve", None]), ("w", "bare", 1, ["a"])]
    sheets = ConvertedSheets(create_df(spark, SCHEMAS["workbook_rows"], rows))
    data = [[f"E{number}", ""] for number in range(1, 26)]
    assert read_output_files(sheets.write(str(tmp_path), rows_per_file=10)) == {
        "w/bare/part-000000.csv": [["A"]],
        **{
            f"w/long/part-{part:06d}.csv": [
                ["MNTRSERVE", ""],
                *data[part * 10 : part * 10 + 10],
            ]
            for part in range(3)
        },
    }


def test_csv_output_matches_returned_rows_and_is_overwritten_on_rerun(
    spark, tmp_path, sample_dir, odd_dir
):
    workbook_to_csv(spark, sample_dir, str(tmp_path))
    result_rows = collect_rows(workbook_to_csv(spark, odd_dir, str(tmp_path)))
    expected = sort_rows(
        (header or [""], [cell or "" for cell in cells] or [""])
        for *_, header, cells in result_rows
    )
    files = read_output_files(str(tmp_path)).values()
    assert (
        sort_rows((records[0], record) for records in files for record in records[1:])
        == expected
    )
    assert read_csv_folder(spark, str(tmp_path)).count() == len(result_rows)
