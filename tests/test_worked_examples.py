"""Edge-case tests for report jobs, using small inputs and hand-calculated expected results."""

from decimal import Decimal

import pytest

from claimstar.jobs import JOBS
from tests.support import day, parse_timestamp, sort_rows, collect_rows, write_tables


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given tables, returning dates as ISO strings and non-integers rounded to six decimal places."""

    def normalize_value(value):
        if isinstance(value, Decimal | float):
            return round(float(value), 6) if value % 1 else int(value)
        return value.isoformat() if hasattr(value, "isoformat") else value

    def run_job(name: str, **tables) -> list[tuple]:
        return sort_rows(
            map(normalize_value, row)
            for row in collect_rows(JOBS[name](spark, write_tables(tmp_path, **tables)))
        )

    return run_job


def rows(columns: str, *values: tuple, **constant_columns) -> list[dict]:
    return [
        dict(zip(columns.split(), row, strict=True)) | constant_columns
        for row in values
    ]


def test_payment_triangle_fills_gaps_and_excludes_duplicates_and_pre_loss_payments(run):
    payments = rows(
        "date_survenance datesais mnt_reglement",
        ("2023-03-31", "2023-03-31", "100"),
        ("2023-03-31", "2023-03-31", "100"),
        ("2023-01-01", "2023-07-01", "-30"),
        ("2023-06-30", "2023-07-01", "5"),
        ("2024-01-02", "2024-01-01", "999"),
        codegara="G",
    )
    assert run("payment_triangle", claim_payments=payments) == [
        ("G", "2023-01-01", 0, 1, 100, 100),
        ("G", "2023-01-01", 1, 0, 0, 100),
        ("G", "2023-01-01", 2, 1, -30, 70),
        ("G", "2023-04-01", 0, 0, 0, 0),
        ("G", "2023-04-01", 1, 1, 5, 5),
    ]


def test_chain_ladder_multiplies_only_positive_development_factors(run):
    paid = [
        ("G", 2020, 2020, 100),
        ("G", 2020, 2021, 50),
        ("G", 2020, 2022, 30),
        ("G", 2021, 2021, 200),
    ]
    paid += [("G", 2021, 2022, 100), ("G", 2022, 2022, 10)]
    paid += [("N", 2021, 2021, 40), ("N", 2021, 2022, -40), ("N", 2022, 2022, 7)]
    payments = rows(
        "codegara date_survenance datesais mnt_reglement",
        *(
            (code, f"{loss_year}-01-01", f"{entry_year}-06-01", str(amount))
            for code, loss_year, entry_year, amount in paid
        ),
    )
    # Development factors for G: f(0) = (150 + 300) / (100 + 200) and f(1) = 180 / 150.
    assert run("chain_ladder_ultimates", claim_payments=payments) == [
        ("G", 2020, 180, 1, 180),
        ("G", 2021, 300, 1.2, 360),
        ("G", 2022, 10, 1.8, 18),
        ("N", 2021, 0, 1, 0),
        ("N", 2022, 7, 1, 7),
    ]


def test_overrun_requires_end_of_day_total_strictly_above_reserve(run):
    openings = rows(
        "sinistre montant_reserve_debut_p montant_reserve_debut_h",
        *[("A", "1", None), ("A", "90", "10"), ("A", "5", "5"), ("B", "100", "0")],
        codegara="G",
    )
    payments = rows(
        "sinistre datesais mnt_reglement",
        *[
            ("A", "2024-01-01", "100"),
            ("A", "2024-01-02", "0.01"),
            ("A", "2024-01-03", "-50"),
        ],
        *[
            ("B", "2024-01-01", "150"),
            ("B", "2024-01-01", "-60"),
            ("B", "2024-01-02", "10"),
            ("B", "2024-01-02", "10"),
        ],
        codegara="G",
    )
    actual = run("reserve_overruns", claim_openings=openings, claim_payments=payments)
    assert actual == [("A", "G", 100, "2024-01-02", 100.01, 50.01)]


def test_reconciliation_uses_latest_closure_after_deduplication(run):
    closures = rows(
        "numesini date_cloture mnt_reglement",
        *[
            ("A", "2024-02-01", "70"),
            ("A", "2024-02-01", "80"),
            ("A", "2024-02-01", "70"),
            ("A", "2024-03-01", "many"),
        ],
        ("B", "2024-02-01", "5"),
        codegara="G",
    )
    payments = rows(
        "datesais mnt_reglement",
        ("2024-02-01", "60"),
        ("2024-02-02", "20"),
        sinistre="A",
        codegara="G",
    )
    assert run(
        "payment_reconciliation", claim_closures=closures, claim_payments=payments
    ) == [
        ("A", "G", "2024-02-01", 80, 1, 60, 20),
        ("B", "G", "2024-02-01", 5, 0, 0, 5),
    ]


def test_top_agents_includes_ties_at_rank_ten(run):
    paid = [(f"top{number}", 2024, 100) for number in range(9)] + [
        ("x", 2024, 40),
        ("y", 2024, 40),
        ("z", 2024, 20),
    ]
    paid += [("x", 2023, 7), ("z", 2023, -7), ("y", 2022, 3)]
    payments = rows(
        "codeinte datesais mnt_reglement",
        *((code, f"{year}-5-5", str(amount)) for code, year, amount in paid),
    )
    assert run("top_agents_by_year", claim_payments=payments) == [
        (2022, "y", 1, 1, 3, 1, None),
        (2023, "x", 1, 1, 7, None, None),
        (2023, "z", 2, 1, -7, None, None),
        *((2024, f"top{number}", 1, 1, 100, 0.1, None) for number in range(9)),
        (2024, "x", 10, 1, 40, 0.04, 7),
        (2024, "y", 10, 1, 40, 0.04, None),
    ]


def test_policy_history_lookback_is_365_days_inclusive(run):
    losses = [
        ("A", "2021-01-01"),
        ("B", "2022-01-01"),
        ("C", "2022-01-01"),
        ("D", "2022-01-02"),
        ("A", "2021-12-01"),
    ]
    assert run(
        "policy_claim_history",
        claim_openings=rows("sinistre date_survenance", *losses, police="P"),
    ) == [
        ("A", "P", "2021-01-01", 0, 0, None),
        ("B", "P", "2022-01-01", 1, 1, 365),
        ("C", "P", "2022-01-01", 1, 1, 365),
        ("D", "P", "2022-01-02", 2, 0, 1),
    ]


def test_backlog_orders_same_day_events_as_open_close_reopen(run):
    backlog = run(
        "open_backlog_daily",
        claim_openings=rows(
            "sinistre date_creation_ouverture",
            ("A", "2024-01-01"),
            ("B", "2024-01-01"),
            codegara="G",
        ),
        claim_closures=rows(
            "numesini date_cloture",
            ("A", "2024-01-01"),
            ("B", "2024-01-03"),
            ("B", "2024-01-05"),
            codegara="G",
        ),
        claim_reopenings=rows(
            "numesini date_reouverture",
            ("B", "2024-01-03"),
            ("A", "2024-01-06"),
            codegara="G",
        ),
    )
    assert backlog == [
        ("G", f"2024-01-0{d}", 1, reopened)
        for d, reopened in [(1, 0), (2, 0), (3, 1), (4, 1), (6, 1)]
    ]


def test_time_to_close_censors_open_coverages_at_last_observed_date(run):
    openings = [
        ("A", "2024-01-01"),
        ("B", "2024-01-01"),
        ("C", "2024-01-01"),
        ("D", "2024-01-08"),
        ("E", "2024-01-01"),
    ]
    closures = [
        ("A", "2024-01-01"),
        ("B", "2023-12-31"),
        ("B", "2024-01-04"),
        ("B", "2024-01-09"),
        ("C", "2024-01-11"),
    ]
    assert run(
        "time_to_close_curve",
        claim_openings=rows(
            "sinistre date_creation_ouverture", *openings, codegara="G"
        ),
        claim_closures=rows("numesini date_cloture", *closures, codegara="G"),
    ) == sort_rows([("G", 0, 5, 1, 0.8), ("G", 3, 4, 1, 0.6), ("G", 10, 2, 1, 0.3)])


def test_reverted_agent_name_creates_new_version(run):
    observations = [
        (1, "b"),
        (1, "Z"),
        (3, "Z"),
        (4, "b"),
        (4, "b"),
        (4, "Z"),
        (6, "Z"),
        (7, "UNK"),
    ]
    timestamped_names = (
        (parse_timestamp(f"2024-0{month}-15"), name) for month, name in observations
    )
    closures = rows("received_at intermediaire", *timestamped_names, codeinte="7")
    assert run("agent_name_history", claim_closures=closures) == [
        ("7", 1, "Z", "2024-01-01", "2024-04-01"),
        ("7", 2, "b", "2024-04-01", "2024-06-01"),
        ("7", 3, "Z", "2024-06-01", None),
    ]


def test_unmatched_lookup_returns_unknown_member_if_stored_else_null(run):
    matching_row = dict.fromkeys(("datesurv", "date_ouverture"), "2024-1-5") | {
        "date_cloture": "1900-01-01"
    }
    matching_row |= {
        "assure": "Roux",
        "immatriculation_assure": "AB",
        "codeinte": "UNKNOWN",
        "numpolice": "007",
    }
    assert run(
        "foreign_key_lookup",
        claim_closures=[
            matching_row,
            {
                "datesurv": "05/01/2024",
                "assure": "Roux",
                "codeinte": "9",
                "numpolice": "7",
            },
        ],
        stored_date=rows(
            "date_id date_valeur", (1, day("1900-01-01")), (2, day("2024-01-05"))
        ),
        stored_assure=rows(
            "id nom_assure immatriculation", (3, "UNKNOWN", "UNK"), (4, "Roux", "AB")
        ),
        stored_intermediaire=rows("id code_intermediaire", (5, "UNKNOWN")),
        stored_police=rows("id numero_police", (6, "007")),
    ) == [(1, 2, 2, 1, 4, 5, 6, 0), (2, 1, 1, 1, 3, 5, None, 6)]


def test_extract_read_check_counts_records_not_lines(run):
    files = [
        ("a.txt", '﻿a ,,a\r\n\r\n"x\ny","",NA\n007\n1,2,3,\n4\n5\n6\n'),
        ("b.csv", "\n"),
    ]
    assert run(
        "extract_read_check", landing_files=rows("file_path file_text", *files)
    ) == [
        (
            "a.txt",
            ["a ", None, "a"],
            6,
            4,
            1,
            [["x\ny", None, "NA"], ["007"], ["1", "2", "3", None], ["4"], ["5"]],
        ),
        ("b.csv", [], 0, 0, 0, []),
    ]


def test_header_drift_ignores_case_and_whitespace_differences(run):
    files = rows(
        "file_path file_text received_at",
        (
            "a.csv",
            " motif ,Date clôture,MOTIF,date ouverture\n",
            parse_timestamp("2024-01-09"),
        ),
        (
            "b.CSV",
            "MOTIF,DATE_CLÔTURE,Motif,DATE_OUVERTURE\n1\n",
            parse_timestamp("2024-01-02"),
        ),
        *(
            (name, text, parse_timestamp("2020-01-01"))
            for name, text in [("old/c.csv", "X\n"), ("d.csv", ""), ("e.txt", "X\n")]
        ),
    )
    missing_columns = """ASSURE CODEGARA CODEINTE CODNATSI DATESURV DATE_CLOTURE IMMATRICULATION_ASSURE INTERMEDIAIRE LIEUSINI
        MNT_REGLEMENT MNT_RESERVE NUMPOLICE USER_CLOTURE""".split()
    header = ["MOTIF", "DATE_CLÔTURE", "MOTIF", "DATE_OUVERTURE"]
    actual = run("header_drift_report", landing_files=files)
    assert actual == [
        (header, 2, "2024-01-02", "2024-01-09", missing_columns, ["MOTIF"])
    ]
