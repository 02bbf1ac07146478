"""Test streaming jobs with restarts, lost commits and late-arriving data. All rows and files are synthetic."""

from pathlib import Path

import pytest

from claimstar.functions.rules_sql import deduplicate
from claimstar.sources.extracts import read_extracts
from claimstar.sources.layouts import (
    CLOSURES,
    EXTRACT_COLUMNS,
    OPENINGS,
    PAYMENTS,
    SCHEMAS,
)
from claimstar.storage.tables import TableSet
from claimstar.streaming import covers, loading, payments
from claimstar.streaming.replay import replay
from claimstar.warehouse.model import POLICY
from claimstar.warehouse.star import Warehouse
from tests.support import day, collect_sql_rows, collect_rows, write_files, write_tables


class StreamJobRunner:
    """Send micro-batches to a streaming job, restarting the job for each batch."""

    def __init__(self, spark, folder: Path, job, tables):
        self.folder = folder
        self.job = job
        self.location = str(folder / "out")
        self.batches = 0
        for name in tables:
            (folder / name).mkdir()
        self.streams = {
            name: spark.readStream.schema(SCHEMAS[name]).parquet(str(folder / name))
            for name in tables
        }

    def send(self, **tables) -> None:
        batch_dir = Path(write_tables(self.folder / f"batch{self.batches}", **tables))
        for name in tables:
            (self.folder / name / f"{self.batches}.parquet").write_bytes(
                (batch_dir / f"{name}.parquet").read_bytes()
            )
        self.batches += 1
        self.job(self.streams, self.location).awaitTermination()

    def crash_after_writing(self) -> None:
        """Delete the last batch's checkpoint commit and restart the job so that Spark replays the batch."""
        for commit_file in Path(self.location, "_progress", "commits").glob(
            f"*{self.batches - 1}*"
        ):
            commit_file.unlink()
        self.job(self.streams, self.location).awaitTermination()


@pytest.fixture
def feed(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return lambda job, *tables: StreamJobRunner(session, tmp_path, job, tables)


def make_payment(paid_on: str, amount: str, **overrides) -> dict:
    return {
        "sinistre": "C1",
        "codegara": "G",
        "codeinte": "A",
        "datesais": paid_on,
        "mnt_reglement": amount,
        **overrides,
    }


def make_closure(closed_on: str) -> dict:
    return {"numesini": "C1", "codegara": "G", "date_cloture": closed_on}


def test_replayed_batch_does_not_duplicate_facts(spark, feed):
    runner = feed(loading.start_star_load, CLOSURES)
    warehouse = Warehouse(spark, runner.location)
    runner.send(claim_closures=[{"numpolice": "P1"}])
    members_before = set(collect_rows(warehouse.key_map()))
    runner.crash_after_writing()
    runner.send(claim_closures=[{"numpolice": "P1"}, {"numpolice": "P2"}])
    assert collect_rows(warehouse.view(POLICY.keys)) == [("P1",), ("P1",), ("P2",)]
    assert (
        members_before < set(collect_rows(warehouse.key_map()))
        and warehouse.key_map().count() == len(members_before) + 1
    )


def test_weekly_totals_include_late_payments_and_ignore_duplicates(spark, feed):
    runner = feed(payments.start_weekly_payments, PAYMENTS)
    runner.send(
        claim_payments=[
            make_payment("2024-01-07", "10"),
            make_payment("2025-06-02", "1"),
        ]
    )
    runner.crash_after_writing()
    assert collect_rows(payments.weekly_payments(spark, runner.location))[0] == (
        "A",
        day("2024-01-01"),
        1,
        10,
        10,
    )
    runner.send(
        claim_payments=[
            make_payment("2024-01-01", "-3"),
            make_payment("2024-01-07", "10"),
        ]
    )
    assert collect_rows(payments.weekly_payments(spark, runner.location)) == [
        ("A", day("2024-01-01"), 2, 7, 10),
        ("A", day("2025-06-02"), 1, 1, 1),
    ]


def test_late_opening_does_not_reopen_closed_cover(spark, feed):
    runner = feed(covers.start_cover_status, OPENINGS, CLOSURES)
    runner.send(claim_closures=[make_closure("2024-01-05")] * 2)
    runner.send(
        claim_openings=[
            {"sinistre": "C1", "codegara": "G", "date_creation_ouverture": "2024-01-05"}
        ]
    )
    assert collect_rows(covers.cover_status(spark, runner.location)) == [
        ("C1", "G", "closed", day("2024-01-05"), 1, 0)
    ]


def test_alerts_are_emitted_exactly_once_regardless_of_arrival_order(spark, feed):
    runner = feed(covers.start_closure_alerts, PAYMENTS, CLOSURES)
    runner.send(
        claim_payments=[
            make_payment(paid_on, "5")
            for paid_on in ("2024-01-01", "2024-01-31", "2024-02-01")
        ]
    )
    runner.send(claim_closures=[make_closure("2024-01-01")])
    runner.crash_after_writing()
    runner.send(
        claim_payments=[
            make_payment("2024-01-02", "5"),
            make_payment("2024-01-31", "5.0"),
        ],
        claim_closures=[make_closure("2024-1-1")],
    )
    alerts_df = TableSet(spark, runner.location).read(covers.ALERTS)
    assert collect_rows(alerts_df.select("paid_on")) == [
        (day("2024-01-02"),),
        (day("2024-01-31"),),
    ]


def test_payment_dedup_emits_each_payment_once_with_all_columns(spark, odd_dir):
    location = replay(
        read_extracts(spark, odd_dir, [PAYMENTS]), payments.start_payment_dedup
    )
    output_df = TableSet(spark, location).read(payments.DISTINCT_PAYMENTS)
    expected_sql = (
        f"SELECT {', '.join(EXTRACT_COLUMNS[PAYMENTS])} FROM {deduplicate(PAYMENTS)}"
    )
    assert collect_rows(
        output_df.select(*EXTRACT_COLUMNS[PAYMENTS])
    ) == collect_sql_rows(expected_sql, odd_dir)
    source_rows_by_id = {
        row[0]: row for row in collect_sql_rows(f"FROM {PAYMENTS}", odd_dir)
    }
    assert all(source_rows_by_id[row[0]] == row for row in collect_rows(output_df))


def test_folder_watch_deduplicates_files_by_content(spark, tmp_path):
    folder = tmp_path / "drop"
    location = f"{tmp_path}/out"
    deliveries = [
        {
            "b.csv": "Id,X\n1,a\n",
            "ragged.csv": "ID\n1,2\n",
            "notes.txt": "ID\n9\n",
            "old/c.csv": "ID\n8\n",
        },
        {"again.CSV": "Id,X\n1,a\n", "c d.csv": "X,ID\nb,2\n", "_late.csv": "ID\n3\n"},
        {".title.csv": 'ID,"X\n4,d\n'},
        {},
    ]
    for files in deliveries:
        loading.start_folder_watch(
            spark, write_files(folder, files), location
        ).awaitTermination()
    tables = TableSet(spark, location)
    assert collect_rows(tables.read(loading.STAGING).select("cells.ID", "cells.X")) == [
        ("1", "a"),
        ("2", "b"),
        ("3", None),
    ]
    quarantined = collect_rows(
        tables.read(loading.QUARANTINE).select("file_path", "bytes")
    )
    assert quarantined == [(".title.csv", 10), ("ragged.csv", 7)]
    assert collect_rows(
        loading.summarize_ingestion(spark, location).select(
            "file_path", "deliveries", "outcome"
        )
    ) == [
        (".title.csv", 1, "rejected"),
        ("_late.csv", 1, "staged"),
        ("again.CSV", 2, "staged"),
        ("c d.csv", 1, "staged"),
        ("ragged.csv", 1, "rejected"),
    ]
