"""Test the tables and reports that load jobs produce in addition to their returned rows. All files are synthetic."""

from collections import Counter

import pytest

from claimstar.functions.rules_sql import ALL_EXTRACTS, natural_fact, present
from claimstar.plans.loading import batches, corrections, dimensions, extracts, files
from claimstar.plans.quality.cleansing import (
    extract_deduplicate,
    invalid_value_quarantine,
)
from claimstar.sources.extracts import read_extracts
from claimstar.sources.layouts import ALIASES, CLOSURES
from claimstar.storage.tables import TableSet
from claimstar.warehouse.model import AGENT, DIMENSIONS, INSURED, POLICY
from claimstar.warehouse.star import Warehouse
from tests.support import (
    day,
    create_df,
    parse_timestamp,
    sort_rows,
    collect_sql_rows,
    collect_rows,
    write_files,
    write_tables,
)

FACTS_SQL = f"(SELECT source_table, row_id, {natural_fact()} FROM {ALL_EXTRACTS})"


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, f"{tmp_path}/star")


def test_folder_load_records_rejected_files(spark, tmp_path, warehouse):
    input_dir = write_files(
        tmp_path / "in",
        {"a.csv": "numpolice\nP1\n", "b.csv": "NUMPOLICE\nP2\nP3,surplus\n"},
    )
    report = files.load_folder(spark, input_dir, warehouse.location)
    assert (
        report.rows_read,
        report.facts_written,
        report.new_members[POLICY.table],
    ) == (1, 1, 2)
    assert collect_rows(
        warehouse.tables().read(files.REJECTED_FILES).select("file_path", "record_no")
    ) == [("b.csv", 2)]


def test_folder_load_resolves_aliases_and_infers_date_format_per_file(spark, tmp_path):
    file_contents = {
        "french.csv": "DATE_SURVENANCE,POLICE\nNA,P1\n25/01/2024,P2\n02/03/2024,P3\n2024-01-01,P4\n",
        "iso.csv": "DATESURV,POLICE,NUMPOLICE\n2024-02-03,ignored,P5\n02/03/2024,ignored,\n",
    }
    facts_df, _ = files.read_folder_facts(
        spark, write_files(tmp_path, file_contents), ALIASES, guess_dates=True
    )
    dates = [
        "1900-01-01",
        "2024-01-25",
        "2024-03-02",
        "1900-01-01",
        "2024-02-03",
        "1900-01-01",
    ]
    policies = ["P1", "P2", "P3", "P4", "P5", "UNKNOWN"]
    assert collect_rows(facts_df.select("numero_police", "date_survenance")) == list(
        zip(policies, map(day, dates))
    )


def test_strict_load_accepts_alternate_formats_and_keeps_tokens_verbatim(
    spark, tmp_path, warehouse
):
    write_files(
        tmp_path,
        {
            "flat.csv": "DATESURV,NUMPOLICE, MOTIF,MNT_RESERVE\n05/01/2024,NA,ignored, 1e3\n,,,\n"
        },
    )
    files.load_flat_file(spark, f"{tmp_path}/flat.csv", warehouse.location)
    assert collect_rows(
        warehouse.view(
            ["date_survenance", "numero_police", "motif_cloture", "montant_reserve"]
        )
    ) == [
        (day("1900-01-01"), "UNKNOWN", None, None),
        (day("2024-05-01"), "NA", None, 1000),
    ]


@pytest.mark.parametrize(
    ("record", "message"),
    [
        ("NA,1", "'NA' in column datesurv"),
        (',"1,5"', "'1,5' in column mnt_reserve"),
        (",1,2", "record 2 has more"),
    ],
)
def test_strict_load_fails_atomically(spark, tmp_path, warehouse, record, message):
    write_files(
        tmp_path, {"flat.csv": f"DATESURV,MNT_RESERVE\n2024-01-05,1\n{record}\n"}
    )
    with pytest.raises(files.StrictLoadError, match=message):
        files.load_flat_file(spark, f"{tmp_path}/flat.csv", warehouse.location)
    assert not list(warehouse.tables())


def test_failed_flat_files_are_reported_and_add_no_dimension_members(
    spark, tmp_path, warehouse
):
    rows = [
        {"file_name": "bad", "numpolice": "P1"},
        {"file_name": "bad", "date_cloture": "soon"},
        {"file_name": "ok"},
    ]
    files.star_load_strict(
        spark, write_tables(tmp_path / "in", claim_flat=rows), warehouse.location
    )
    assert collect_rows(warehouse.tables().read(files.FAILED_FILES).drop("batch")) == [
        ("bad", "date_cloture", "soon", 1)
    ]
    assert collect_rows(warehouse.dimension(POLICY).select(*POLICY.keys)) == [
        ("UNKNOWN",)
    ]


def test_delivery_fails_atomically_and_can_be_retried(spark, tmp_path, warehouse):
    rows = [{"numpolice": "P1"}, {"numpolice": "P2", "mnt_reserve": "12 EUR"}]
    batches.star_load_atomic(
        spark, write_tables(tmp_path / "1", claim_closures=rows), warehouse.location
    )
    assert warehouse.facts().isEmpty() and warehouse.key_map().count() == len(
        DIMENSIONS
    )

    corrected_dir = write_tables(
        tmp_path / "2", claim_closures=[rows[0], {**rows[1], "mnt_reserve": "12"}]
    )
    for _ in range(2):
        report_df = batches.star_load_atomic(spark, corrected_dir, warehouse.location)
    assert collect_rows(report_df) == [(CLOSURES, day("2024-06-01"), True, 2, 0, 2, 2)]
    for name, changed in {"longer": rows[:1] * 3, "as long": rows[:1] * 2}.items():
        with pytest.raises(ValueError, match="has changed since it was loaded"):
            batches.star_load_atomic(
                spark,
                write_tables(tmp_path / name, claim_closures=changed),
                warehouse.location,
            )


def test_interrupted_backfill_resumes_with_same_surrogate_keys(
    spark, tmp_path, warehouse
):
    rows = [
        {"received_at": parse_timestamp(f"{year}-12-31"), "numpolice": f"P{year}"}
        for year in (2021, 2022, 2022, 2024)
    ]
    tables = read_extracts(spark, write_tables(tmp_path / "in", claim_closures=rows))

    def interrupt_at_2022(year: str) -> None:
        if year == "2022":
            raise InterruptedError

    with pytest.raises(InterruptedError):
        batches.load_batches(
            batches.yearly_batches(tables), warehouse, interrupt_at_2022
        )
    members_before = set(collect_rows(warehouse.dimension(POLICY)))
    assert (
        len(members_before) == 3
        and warehouse.tables().batches == ["2021"]
        and warehouse.facts().count() == 1
    )

    assert [report.batch for report in batches.backfill_by_year(tables, warehouse)] == [
        "2022",
        "2024",
    ]
    assert batches.backfill_by_year(tables, warehouse) == []
    assert members_before < set(collect_rows(warehouse.dimension(POLICY)))
    assert collect_rows(warehouse.view(POLICY.keys)) == [
        ("P2021",),
        ("P2022",),
        ("P2022",),
        ("P2024",),
    ]


def test_date_dimension_has_one_row_per_loaded_date(spark, odd_dir):
    rows = collect_rows(dimensions.dim_date_build(spark, odd_dir))
    dates = {
        date
        for row in collect_sql_rows(
            f"SELECT COLUMNS('^date_') FROM {FACTS_SQL}", odd_dir
        )
        for date in row
    }
    assert sorted(row[1] for row in rows) == sorted(dates) and len(
        {row[0] for row in rows}
    ) == len(rows)


@pytest.mark.parametrize("data", ["odd_dir", "sample_dir"])
def test_upserts_insert_only_new_members_and_are_idempotent(
    spark, warehouse, request, data
):
    data_dir = request.getfixturevalue(data)
    agent_rows = collect_sql_rows(
        f"SELECT source_table, row_id, {present('codeinte')}, {present('intermediaire')} FROM {ALL_EXTRACTS}",
        data_dir,
    )
    agents = {
        code: (name, None)
        for _, _, code, name in sorted(agent_rows, reverse=True)
        if code
    }
    agents["UNKNOWN"] = ("UNK", None)
    agents |= {
        code: (name, id_)
        for id_, code, name in collect_sql_rows("FROM stored_intermediaire", data_dir)
    }
    insured = dict.fromkeys(
        collect_sql_rows(
            f"SELECT nom_assure, immatriculation FROM {FACTS_SQL}", data_dir
        )
    )
    insured |= {
        (name, plate): id_
        for id_, name, plate in collect_sql_rows("FROM stored_assure", data_dir)
    }

    expected = {
        dimensions.dim_intermediaire_upsert: [
            (code, name, id_ is None, id_) for code, (name, id_) in agents.items()
        ],
        dimensions.dim_assure_upsert: [
            (*natural_key, id_ is None, id_) for natural_key, id_ in insured.items()
        ],
    }
    for job, members in expected.items():
        rows = collect_rows(job(spark, data_dir, warehouse.location))
        assert sort_rows(row[1:] for row in rows) == sort_rows(members)
        assert len({row[0] for row in rows} - {None}) == len(rows) and all(
            row[4] in (None, row[0]) for row in rows
        )
        assert collect_rows(job(spark, data_dir, warehouse.location)) == rows


def test_incremental_load_preserves_surrogate_keys_and_counts_references(
    spark, odd_dir, warehouse, at_scale
):
    rows = collect_rows(
        extracts.star_load_incremental(spark, odd_dir, warehouse.location)
    )
    expected_counts = Counter()
    for role in (role for dimension in DIMENSIONS for role in dimension.roles):
        natural_keys = collect_sql_rows(
            f"SELECT {', '.join(role.columns)} FROM {FACTS_SQL}", odd_dir
        )
        expected_counts.update(
            (role.dimension.table, *map(str, key), None)[:3] for key in natural_keys
        )
    assert {row[:3]: row[5] for row in rows if row[5]} == expected_counts
    assert (
        len({(row[0], row[3]) for row in rows})
        == len({row[:3] for row in rows})
        == len(rows)
    )
    stored_ids = {
        (row[0], row[1]): row[3]
        for row in rows
        if row[4] is not None and row[3] == row[4]
    }
    assert (
        len(stored_ids) == 9
        and stored_ids["dim_date", "2024-01-05"] == 3
        and stored_ids[INSURED.table, "NA"] == 2**63 - 1
    )
    assert ("UNKNOWN", "inconnu") in collect_rows(
        warehouse.dimension(AGENT).select(*AGENT.keys, AGENT.label)
    )
    assert set(
        extracts.load_extracts(
            read_extracts(spark, odd_dir), warehouse
        ).new_members.values()
    ) == {0}


def test_policy_backfill_updates_only_policy_keys_and_is_idempotent(
    spark, odd_dir, warehouse
):
    tables = read_extracts(spark, odd_dir)
    extracts.load_extracts(tables, warehouse)
    other_columns_before = collect_rows(warehouse.facts().drop("fk_police"))
    keys_before = collect_rows(
        warehouse.facts().select("source", "row_no", "fk_police")
    )
    backfilled = collect_rows(corrections.backfill_unknown_policies(tables, warehouse))
    assert collect_rows(warehouse.facts().drop("fk_police")) == other_columns_before
    changed = set(
        collect_rows(warehouse.facts().select("source", "row_no", "fk_police"))
    ) - set(keys_before)
    assert backfilled and {row[:2] for row in changed} == {
        row[:2] for row in backfilled
    }
    assert corrections.backfill_unknown_policies(tables, warehouse).isEmpty()


def test_withdrawing_delivery_removes_only_orphaned_members_and_allows_reload(
    spark, tmp_path, warehouse
):
    next_day = {"received_at": parse_timestamp("2024-06-02")}
    rows = [
        {"numpolice": "P1", "codegara": "G"},
        {"numpolice": "P1", **next_day},
        {"numpolice": "P2", **next_day},
    ]
    tables = read_extracts(spark, write_tables(tmp_path / "in", claim_closures=rows))
    batches.load_deliveries(tables, warehouse)
    expected_facts = collect_rows(warehouse.facts().filter("row_no = 1"))
    delivery_df = create_df(
        spark, "source string, received_on date", [(CLOSURES, day("2024-06-02"))]
    )
    report_df = corrections.withdraw_deliveries(warehouse, delivery_df).filter(
        "dimension IN ('dim_police', 'dim_garantie')"
    )
    assert collect_rows(report_df.drop("dimension", "member_key_2")) == [
        ("P1", 1, 1, False),
        ("P2", 1, 0, True),
        ("UNKNOWN", 2, 0, False),
    ]
    assert collect_rows(warehouse.facts()) == expected_facts
    assert collect_rows(
        warehouse.tables().read("dim_police").select("numero_police")
    ) == [("P1",), ("UNKNOWN",)]
    assert corrections.withdraw_deliveries(warehouse, delivery_df).isEmpty()
    assert batches.load_deliveries(tables, warehouse).facts_written == 2
    assert warehouse.key_audit().filter("broken_keys > 0").isEmpty()


def test_transitive_name_merge_keeps_most_frequent_spelling_and_is_idempotent(
    spark, tmp_path, warehouse
):
    names = [
        "Rene Roux",
        "RENÉ ROUXXX",
        "RENÉ ROUXXX",
        "rene rouxxxxx",
        "rene rouxxxxx",
        "Zoe Blanc",
    ]
    rows = [{"assure": name, "immatriculation_assure": "AB-1"} for name in names]
    data_dir = write_tables(
        tmp_path / "in",
        claim_closures=[*rows, {**rows[0], "immatriculation_assure": "CD-2"}],
    )
    assert collect_rows(
        corrections.insured_member_merge(spark, data_dir, warehouse.location)
    ) == [
        ("AB-1", names[1], names[1], 2, 5),
        ("AB-1", names[0], names[1], 1, 0),
        ("AB-1", names[3], names[1], 2, 0),
    ]
    audit_df = warehouse.key_audit().filter("dimension = 'dim_assure'")
    assert collect_rows(audit_df.select("members", "foreign_keys", "broken_keys")) == [
        (4, 7, 0)
    ]
    assert corrections.merge_insured_members(warehouse).isEmpty()


def test_opening_snapshot_merge_is_idempotent(spark, odd_dir, tmp_path):
    first, second = (
        collect_rows(corrections.opening_snapshot_merge(spark, odd_dir, str(tmp_path)))
        for _ in range(2)
    )
    assert first == second


def test_every_row_is_either_accepted_or_quarantined(spark, odd_dir, tmp_path):
    invalid_keys = {
        row[:2]
        for row in collect_rows(invalid_value_quarantine(spark, odd_dir, str(tmp_path)))
    }
    tables = TableSet(spark, str(tmp_path))
    for name, extract_df in read_extracts(spark, odd_dir).items():
        rows = collect_rows(extract_df)
        assert collect_rows(tables.read(f"accepted/{name}")) == [
            row for row in rows if (name, row[0]) not in invalid_keys
        ]
        quarantined_df = tables.read(f"quarantine/{name}").drop("offences")
        assert collect_rows(quarantined_df) == [
            row for row in rows if (name, row[0]) in invalid_keys
        ]


def test_deduplicated_extracts_are_written_with_all_columns(spark, odd_dir, tmp_path):
    retained_keys = {
        row[:2]
        for row in collect_rows(extract_deduplicate(spark, odd_dir, str(tmp_path)))
    }
    for name, extract_df in read_extracts(spark, odd_dir).items():
        output_df = (
            TableSet(spark, str(tmp_path)).read(name).select(*extract_df.columns)
        )
        assert collect_rows(output_df) == [
            row for row in collect_rows(extract_df) if (name, row[0]) in retained_keys
        ]
