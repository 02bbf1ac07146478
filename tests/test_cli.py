"""Test the CLI commands in the shared test Spark session. All files are synthetic."""

import subprocess
import sys
from pathlib import Path

import pytest

from claimstar.cli import main
from claimstar.jobs import JOBS
from claimstar.storage.tables import TableSet
from claimstar.streaming.runtime import batch_name
from claimstar.warehouse.star import Warehouse
from tests.support import day, collect_rows, write_files, write_tables
from tests.workbook_files import workbook


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status: int = 0) -> str:
        assert main(list(map(str, args))) == status
        return "".join(capsys.readouterr())

    return run_command


def test_generate_check_load_and_status(run, tmp_path):
    input_dir = tmp_path / "fake"
    warehouse_dir = tmp_path / "star"
    run("generate", input_dir)
    assert "800 rows\ncolumns: NUMESINI, CODNATSI," in run("check", input_dir)
    assert "rows_read=800, facts_written=640" in run(
        "load-folder", input_dir, warehouse_dir, "--batch", "b", "--ignore-conflicts"
    )
    assert "already_loaded=True" in run(
        "load-folder", input_dir, warehouse_dir, "--batch", "b"
    )
    assert "fait_sinistre: 640 rows" in run("status", warehouse_dir)


def test_convert_then_load(run, spark, tmp_path):
    (tmp_path / "book.xlsx").write_bytes(workbook())
    run("convert", tmp_path / "book.xlsx", tmp_path / "csv")
    run("load-folder", tmp_path / "csv", tmp_path / "star")
    assert collect_rows(
        Warehouse(spark, f"{tmp_path}/star").view(
            ["numero_police", "date_cloture", "motif_cloture"]
        )
    ) == [
        ("007", day("2024-01-05"), "REglE &\rclos"),
        ("UNKNOWN", day("1900-01-01"), None),
    ]


def test_loads_file_into_database(run, tmp_path):
    write_files(tmp_path, {"flat.csv": "NUMPOLICE\nP1\nP1\nP2\n"})
    load_args = ["load-file", tmp_path / "flat.csv", f"sqlite:{tmp_path}/star.db"]
    assert "rows_read=3, facts_written=2" in run(*load_args, "--ignore-conflicts")
    assert "rows_read=3, facts_written=3" in run(*load_args)


def test_errors_print_message_and_exit_with_status_one(run, tmp_path):
    write_files(tmp_path, {"bad.csv": "DATESURV\nsoon\n", "long.csv": "A\n1,2\n"})
    assert "cannot read 'soon'" in run(
        "load-file", tmp_path / "bad.csv", tmp_path / "star", status=1
    )
    assert "more fields than the header" in run(
        "check", tmp_path / "long.csv", status=1
    )
    assert "no folder" in run(
        "load-folder", tmp_path / "absent", tmp_path / "star", status=1
    )
    assert "PATH_NOT_FOUND" in run("load-tables", tmp_path, tmp_path / "star", status=1)
    assert "nothing has been committed" in run("status", tmp_path / "star", status=1)
    assert "takes no --location" in run(
        "run", "orphan_covers", tmp_path, "--location", tmp_path, status=1
    )


@pytest.mark.parametrize("command", ["load-tables", "load-daily", "backfill"])
def test_tables_are_loaded(run, tmp_path, command):
    data_dir = write_tables(tmp_path / "in", claim_payments=[{"police": "P1"}] * 2)
    assert "facts_written=2" in run(command, data_dir, tmp_path / "star")


def test_stream_ingests_available_files_and_sql_queries_output(run, spark, tmp_path):
    source_file = Path(
        write_tables(tmp_path / "in", claim_payments=[{"police": "P1"}] * 2),
        "claim_payments.parquet",
    )
    for weekday in ("monday", "tuesday"):
        landing_dir = tmp_path / "inbox" / "claim_payments" / weekday
        landing_dir.mkdir(parents=True)
        (landing_dir / "part.parquet").write_bytes(source_file.read_bytes())
    run(
        "stream",
        "payment-dedup",
        tmp_path / "inbox",
        tmp_path / "out",
        "--batch-bytes",
        1,
    )
    assert TableSet(spark, f"{tmp_path}/out").batches == [batch_name(1)]
    run(
        "sql",
        tmp_path / "out",
        "SELECT police, count(*) AS n FROM payments GROUP BY 1",
        "--output",
        tmp_path / "n",
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/n")) == [("P1", 1)]


def test_run_writes_job_result_without_overwriting_existing_output(
    run, spark, odd_dir, tmp_path
):
    run(
        "run",
        "dim_date_build",
        odd_dir,
        "--location",
        tmp_path / "star",
        "--output",
        tmp_path / "days",
    )
    assert (
        spark.read.parquet(f"{tmp_path}/days").count()
        == Warehouse(spark, f"{tmp_path}/star").key_map().count()
    )
    assert "already exists" in run(
        "run", "orphan_covers", odd_dir, "--output", tmp_path / "days", status=1
    )


def test_lists_jobs_without_starting_spark():
    output = subprocess.check_output(
        [sys.executable, "-m", "claimstar", "jobs"],
        cwd=Path(__file__).parents[1],
        text=True,
    )
    assert [
        line.split()[0] for line in output.splitlines() if line.startswith(" ")
    ] == list(JOBS)
