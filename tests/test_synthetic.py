"""Test synthetic extract generation and random duplicate injection."""

import re
from collections import Counter

import pytest

from claimstar.plans.loading.conversion import duplicate_injection, synthetic_extracts
from claimstar.plans.loading.files import load_folder
from claimstar.session import configured
from claimstar.sources.extracts import read_extracts, read_table
from claimstar.sources.layouts import CLOSURES, EXTRACT_COLUMNS, header_name
from claimstar.sources.synthetic import (
    generate_synthetic_extract,
    write_synthetic_extracts,
)
from claimstar.storage.commits import get_current_folder
from claimstar.warehouse.model import MEASURES, NATURAL_COLUMNS, TEXTS
from claimstar.warehouse.star import Warehouse
from tests.support import csv_records, sort_rows, collect_rows

NAME = "[A-Z][a-z]+ [A-Z][a-z]+"
WORD = "[a-z]+"
DAY = r"202\d-\d\d-\d\d"

# Expected value patterns for columns that exercise the precedence of the generation rules.
COLUMN_PATTERNS = {
    "numesini": r"[1-9]\d{5}",
    "sinistre": WORD,
    "codeinte": r"[1-9]\d{3}",
    "codnatsi": WORD,
    "ville_intermediaire": "[A-Z][a-z]+",
    "ville_assure": "[A-Z][a-z]+",
    "intermediaire": NAME,
    "intermadiaire": WORD,
    "datesurv": DAY,
    "user_validation_ouverture": WORD,
    "datrecco": WORD,
    "immatriculation_assure": r"[A-Z]{2}-\d{3}-[A-Z]{2}",
    "taux_resp_assure": NAME,
    "type_vehicule": "[1-5]",
    "mnt_reglement_p": r"0|[1-9]\d{0,4}",
    "montant_reserve_p": WORD,
}


@pytest.mark.parametrize("extract", EXTRACT_COLUMNS)
def test_values_match_column_patterns_and_duplicates_are_exact(spark, extract):
    table = generate_synthetic_extract(spark, extract, 201).toArrow().sort_by("row_no")
    assert table["row_no"].to_pylist() == list(range(1, 401))
    assert table["is_copy"].to_pylist() == [False] * 320 + [True] * 80
    for column in COLUMN_PATTERNS.keys() & table.column_names:
        distinct_values = set(table[column].to_pylist())
        assert all(
            re.fullmatch(COLUMN_PATTERNS[column], value) for value in distinct_values
        ), column
        assert (
            len(distinct_values) == 5
            if column == "type_vehicule"
            else len(distinct_values) > 250
        )
    values = table.drop_columns(["row_no", "is_copy"])
    originals = set(collect_rows(values[:320]))
    duplicates = set(collect_rows(values[320:]))
    assert (
        len(originals) == 320 and duplicates <= originals and 60 < len(duplicates) < 80
    )


def test_generation_is_deterministic_per_seed(spark):
    first, same_seed, other_seed = (
        collect_rows(generate_synthetic_extract(spark, CLOSURES, 200, seed))
        for seed in (1, 1, 2)
    )
    assert first == same_seed != other_seed


def test_written_files_match_returned_rows(spark, tmp_path, odd_dir):
    write_synthetic_extracts(spark, str(tmp_path), {CLOSURES: 1000})
    returned_rows = collect_rows(synthetic_extracts(spark, odd_dir, str(tmp_path)))
    for name, extract_df in read_extracts(spark, odd_dir).items():
        paths = (tmp_path / get_current_folder(spark, str(tmp_path)) / name).glob(
            "*.csv"
        )
        files = [csv_records(path.read_text()) for path in paths]
        assert {tuple(records[0]) for records in files} == {
            tuple(map(header_name, EXTRACT_COLUMNS[name]))
        }
        written_rows = sort_rows(record for records in files for record in records[1:])
        assert written_rows == sort_rows(
            cells for source, _, _, cells in returned_rows if source == name
        )
        assert len(written_rows) == -(-extract_df.count() // 200) * 200


def test_loading_synthetic_extracts_uses_defaults_for_missing_columns(spark, tmp_path):
    write_synthetic_extracts(spark, f"{tmp_path}/fake", 200)
    report = load_folder(spark, f"{tmp_path}/fake", f"{tmp_path}/star")
    assert report.rows_read == report.facts_written == 800

    facts = (
        Warehouse(spark, f"{tmp_path}/star").view(NATURAL_COLUMNS).toArrow().to_pylist()
    )
    missing_counts = Counter(
        name
        for fact in facts
        for name, value in fact.items()
        if str(value) in ("None", "UNKNOWN", "1900-01-01")
    )
    unknown_counts = {
        "date_survenance": 400,
        "date_ouverture": 200,
        "nom_assure": 200,
        "numero_police": 400,
    }
    assert missing_counts == unknown_counts | dict(
        zip([*MEASURES, *TEXTS], [400, 200, 400, 600])
    )


def test_injected_duplicates_are_exact_uniform_and_independent_of_partitioning(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    originals = collect_rows(read_table(spark, data_dir, CLOSURES).drop("received_at"))
    rows = collect_rows(duplicate_injection(spark, data_dir))
    duplicates = [row[1:] for row in rows if row[0]]
    assert sort_rows(row[1:] for row in rows if not row[0]) == originals
    assert len(duplicates) == len(originals) // 4 and set(duplicates) <= set(originals)
    assert len(set(duplicates)) < len(duplicates)
    median_id = sorted(row[0] for row in originals)[len(originals) // 2]
    assert 0.43 < sum(row[0] < median_id for row in duplicates) / len(duplicates) < 0.57

    with configured(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        assert collect_rows(duplicate_injection(spark, data_dir)) == rows
