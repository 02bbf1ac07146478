"""Generate small input tables of edge-case rows.

All data is synthetic, and much of it is deliberately malformed. Values are drawn from very small pools,
so that ties, duplicates and shared keys are common, and each pool is skewed towards one hot value.
"""

from __future__ import annotations

import csv
import datetime
import io
import random
from fnmatch import fnmatchcase
from pathlib import Path

from claimstar.sources.layouts import CLOSURES, EXTRACT_COLUMNS, FLAT_COLUMNS
from tests.support import day, parse_timestamp, write_tables
from tests.workbook_files import workbook

NULL_LIKE_VALUES = [None, "", "NA", "null", "#N/A", "UNKNOWN", "UNK", "0", " ", "Null"]
ALTERNATE_FORMAT_DATES = [
    " 2024-01-05 ",
    "2024-01-05 23:59:59",
    "20240105",
    "2024-02",
    "05/01/2024",
    "13/01/2024",
]
EDGE_CASE_DATES = [
    *ALTERNATE_FORMAT_DATES,
    "2024-1-5",
    "1900-01-01",
    "1900-1-1",
    "2023-02-30",
    "9999-12-31",
    "2024-01-05\n",
    "soon",
]
AMOUNTS = [
    "12",
    "12.00",
    "0",
    "-12",
    "100.005",
    " 250 ",
    "+.5",
    "1e3",
    "7.",
    "99999",
    "-0.005",
    "123456789012.34",
]
INVALID_AMOUNTS = [
    "1,5",
    "12 EUR",
    "1234567890123456789",
    "1e100",
    "\t5",
    "5\n",
    "١٢",
    ".",
]
TEXTS = [
    "Réglé",
    'dit "non", puis\r\noui',
    "a\\",
    " x ",
    "fin\r",
    "\n",
    '"',
    "📎 é",
    "\uffee",
    "long " * 5000,
]
NAMES = [
    "René Dupré",
    "RenE DuprE",
    "RENÉ DUPRÉ",
    "Rene\u0301 Dupre",
    "Renée Dupré",
    "René Durpé",
    "Al",
    "Bo",
    "📎l",
]

_VALUE_POOLS = {
    "*sini": ["C1", "C2", "C3", "c1", "C1 ", "C4", "C5", "C6"],
    "sinistre": ["C1", "C2", "C3", "c1", "C4", "C5", "C7", "C8"],
    "codegara": ["0110", "110", "0120"],
    "codeinte": ["4100", *(f"{i:04d}" for i in range(1, 14))],
    "police": [f"P{i}" for i in range(60)],
    "numpolice": ["P0", "P0", "P1"],
    "assure": NAMES,
    "interm*diaire": NAMES[:3],
    "immatriculation*": ["AB-é", "AB-E", *(f"CD-{i}" for i in range(3000))],
    "tele": [None, *(f"T{i}" for i in range(3000))],
    "cin": [None, *(f"T{i}" for i in range(3000))],
    "decision*": [None] * 20 + ["FRAUDE", "fraude", "CONFORME"],
    "motif*": TEXTS,
    "commentaire": TEXTS,
    "*": ["x", "y"],
}
BRANCH_DATES = [
    "5/1/2024",
    "13-01-2024",
    "2024/01/05",
    "2024-01-05T10:11:12",
    " 5.1.2024",
    "05011012",
    "soon",
    "NA",
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, pool):
        return pool[0] if self.random.random() < 0.4 else self.random.choice(pool)

    def day(self) -> str:
        offset_days = self.pick(
            [0, 0, 1, 2, 7, 8, 30, 31, 95, 180, 181, 365, 366, -400, -800]
        )
        return str(day("2024-01-05") + datetime.timedelta(offset_days))

    def value(self, column: str) -> str | None:
        random_draw = self.random.random()
        if random_draw < 0.06:
            return self.random.choice(NULL_LIKE_VALUES)
        if column.startswith("dat"):
            return (
                self.random.choice(EDGE_CASE_DATES)
                if random_draw < 0.15
                else self.day()
            )
        if column.startswith(("mnt", "montant")):
            return (
                self.random.choice(INVALID_AMOUNTS)
                if random_draw < 0.09
                else self.pick(AMOUNTS)
            )
        return self.pick(
            next(
                pool
                for pattern, pool in _VALUE_POOLS.items()
                if fnmatchcase(column, pattern)
            )
        )

    def arrival(self) -> datetime.datetime:
        offset_days = self.random.choice([-400, -1, 0, 1, 35, 70, 100, 366])
        return parse_timestamp("2024-01-01") + datetime.timedelta(
            offset_days, seconds=self.random.choice([0, 86399])
        )

    def extract(self, table_name: str, num_base_rows: int) -> list[dict]:
        rows = [
            {column: self.value(column) for column in EXTRACT_COLUMNS[table_name]}
            for _ in range(num_base_rows)
        ]
        for row in rows:
            if row.get("numesini") in ("C2", "C3") and row["numpolice"] == "P1":
                row["numpolice"] = None
        rows += [self.pick(rows) for _ in range(num_base_rows // 3)]
        rows += [
            {**row, "assuresp": None if row["assuresp"] is not None else ""}
            for row in rows[:10]
        ]
        row_ids = self.random.sample(range(-50, 10**12), len(rows))
        return [
            {"row_id": row_id, "received_at": self.arrival(), **row}
            for row_id, row in zip(row_ids, rows)
        ]

    def flat_files(self) -> list[dict]:
        def generate_valid_value(column: str) -> str | None:
            if column.startswith("dat"):
                return self.pick([self.day(), None, "", *ALTERNATE_FORMAT_DATES])
            return (
                self.pick([*AMOUNTS, None, ""])
                if column.startswith("mnt")
                else self.value(column)
            )

        rows = [
            {
                "file_name": f"{i % 5}.csv",
                **{name: generate_valid_value(name) for name in FLAT_COLUMNS},
            }
            for i in range(60)
        ]
        rows[0]["datesurv"], rows[1]["mnt_reserve"] = "NA", " "
        return rows + rows[2:12]

    def file_text(self) -> str:
        columns = self.random.choices(
            EXTRACT_COLUMNS[CLOSURES], k=self.random.choice([1, 12, 20])
        )
        header_styles = [
            str.upper,
            str.lower,
            lambda name: f" {name.replace('_', ' ').title()}\xa0",
        ]
        records = [
            [self.pick(header_styles)(name) for name in columns]
            + self.pick([[], ["", "Straße, n°\n2"]])
        ]
        for _ in range(self.random.choice([0, 1, 7])):
            record = [self.value(name) for name in columns] + ["z"] * (
                len(records[0]) - len(columns)
            )
            records.append(self.pick([record] * 12 + [record[:3], [], record + [""]]))
        buffer = io.StringIO()
        for record in records:
            quoting = self.pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            csv.writer(
                buffer, lineterminator=self.pick(["\n", "\r\n"]), quoting=quoting
            ).writerow(record)
        return self.pick(["", "\ufeff", "\n"]) + self.pick(
            [buffer.getvalue(), buffer.getvalue().rstrip("\r\n")]
        )

    def landing_files(self) -> list[dict]:
        edge_case_names = [
            "A b+c%20.CSV",
            "_first.csv",
            ".csv",
            "x:[1]{2}*.csv",
            "é📎.Csv",
            "old/a.csv",
            "../up.csv",
            "a.csv.bak",
        ]
        files = {
            name: self.file_text()
            for name in [*(f"{i}.csv" for i in range(30)), *edge_case_names]
        }
        files |= {
            name: "CODEINTE,INTERMEDIAIRE\n0001,first\n" for name in edge_case_names[:5]
        }
        files |= {
            "empty.csv": "",
            "blank.csv": "\ufeff\r\n\n",
            "again.csv": files["3.csv"],
            "k=v/b.csv": files["4.csv"],
        }
        return [
            {"file_path": name, "received_at": self.arrival(), "file_text": text}
            for name, text in files.items()
        ]

    def workbook_rows(self) -> list[dict]:
        sheets = {
            ("empty", "no header"): [[], ["x"]],
            ("empty", "no data"): [["A"]],
            ("", "one column"): [["Motif"], [], ["Nà"]],
        }
        for sheet_key in [
            ("a.xlsx", "Clôtures"),
            ("a.xlsx", "../_b: 50%"),
            ("b.xlsx", "Clôtures"),
        ]:
            columns = self.random.choices(EXTRACT_COLUMNS[CLOSURES], k=25)
            header = [
                self.pick(
                    [name, name.upper(), f" {name}*", f"{name} é", "Mnt Réserve", None]
                )
                for name in columns
            ]
            rows = [
                [self.value(name) for name in columns + ["x"]][
                    : self.pick([25, 26, 4, 0])
                ]
                for _ in range(25)
            ]
            sheets[sheet_key] = [header, *rows, *rows[:3]]
        rows = [
            {
                "workbook": workbook_name,
                "sheet_name": sheet_name,
                "row_no": 3 * row_index - 2,
                "cells": cells,
            }
            for (workbook_name, sheet_name), sheet_rows in sheets.items()
            for row_index, cells in enumerate(sheet_rows)
        ]
        return self.random.sample(rows, len(rows))


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    """Write all input tables to a folder. The stored dimensions have duplicate keys, and two lack an unknown member."""
    generator = _EdgeCaseGenerator(seed)
    return write_tables(
        folder,
        **{name: generator.extract(name, 150) for name in EXTRACT_COLUMNS},
        claim_flat=generator.flat_files(),
        landing_files=generator.landing_files(),
        workbook_rows=generator.workbook_rows(),
        workbook_files=[
            {"workbook": name, "content": content}
            for name, content in {
                "a": workbook(),
                "copy": workbook(),
                "cut": workbook()[:200],
                "empty": b"",
            }.items()
        ],
        branch_dates=[
            {"row_id": row_id, "load_name": f"load {row_id % 9}", "datesurv": text}
            for row_id, text in enumerate(BRANCH_DATES * 9)
        ],
        stored_date=[
            {"date_id": date_id, "date_valeur": day(text)}
            for date_id, text in [
                (7, "2024-01-05"),
                (3, "2024-01-05"),
                (-1, "1900-01-01"),
                (20240106, "1999-12-31"),
            ]
        ],
        stored_assure=[
            {"id": 5, "nom_assure": NAMES[0], "immatriculation": "AB-é"},
            {"id": 2**63 - 1, "nom_assure": "NA", "immatriculation": "AB-é"},
        ],
        stored_intermediaire=[
            {"id": 1, "code_intermediaire": "UNKNOWN", "nom_intermediaire": "inconnu"},
            {"id": 9, "code_intermediaire": "4100", "nom_intermediaire": None},
        ],
        stored_police=[
            {"id": 0, "numero_police": "P0"},
            {"id": 4, "numero_police": "gone"},
        ],
    )
