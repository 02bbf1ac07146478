"""Tests for the star schema tables: dimension members, surrogate keys and commits."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimstar.storage import tables as storage
from claimstar.storage.commits import ConcurrentWriteError
from claimstar.storage.scratch import materialize
from claimstar.storage.tables import KeyedTable, TableSet
from claimstar.streaming.runtime import batch_name
from claimstar.warehouse import members
from claimstar.warehouse.conform import conform
from claimstar.warehouse.model import (
    AGENT,
    DATE,
    DIMENSIONS,
    FACT_COLUMNS,
    FACT_TABLE,
    INSURED,
    PLACE,
    POLICY,
)
from claimstar.warehouse.star import LoadReport, Warehouse
from tests.support import day, create_df, create_raw_df, collect_rows


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path))


def facts(spark, *rows: dict):
    return conform(create_raw_df(spark, rows))


def policies(spark, policy_numbers):
    return facts(spark, *({"numpolice": f"P{number}"} for number in policy_numbers))


def collect_members(warehouse, dimension) -> list[tuple]:
    return collect_rows(warehouse.dimension(dimension).drop(dimension.id, "batch"))


def assert_referential_integrity(warehouse) -> None:
    assert collect_rows(
        warehouse.key_audit().agg(F.count("*"), F.sum("broken_keys"))
    ) == [(len(DIMENSIONS), 0)]


def test_initial_load_writes_all_tables_with_unknown_members(spark, warehouse):
    report = warehouse.load(
        facts(spark, {"datesurv": "2024-1-7", "lieusini": "L1", "assure": "half a key"})
    )
    new_member_counts = {
        dimension.table: 2 if dimension in (DATE, PLACE) else 1
        for dimension in DIMENSIONS
    }
    assert report == LoadReport(
        None, rows_read=1, facts_written=1, new_members=new_member_counts
    )
    assert warehouse.facts().columns[: len(FACT_COLUMNS)] == FACT_COLUMNS
    assert collect_members(warehouse, DATE) == [
        (day("1900-01-01"), 1900, 1, 1, 1, 1),
        (day("2024-01-07"), 2024, 1, 1, 7, 7),
    ]
    assert collect_members(warehouse, PLACE) == [("L1", "L1"), ("UNKNOWN", "UNK")]
    assert (
        collect_members(warehouse, INSURED)
        == collect_members(warehouse, AGENT)
        == [("UNKNOWN", "UNK")]
    )
    assert_referential_integrity(warehouse)


def test_agent_dimension_keeps_first_seen_name(spark, warehouse):
    def create_agent_facts(*pairs):
        return facts(
            spark, *({"codeinte": code, "intermediaire": name} for code, name in pairs)
        )

    warehouse.load(
        create_agent_facts(
            ("1", None), ("1", "X"), ("2", "Y"), ("2", "X"), ("UNKNOWN", "Z")
        )
    )
    warehouse.load(create_agent_facts(("1", "later"), ("2", "later"), ("02", "new")))
    assert collect_members(warehouse, AGENT) == [
        ("02", "new"),
        ("1", None),
        ("2", "Y"),
        ("UNKNOWN", "UNK"),
    ]


def test_reload_appends_only_facts_and_skips_already_loaded_batches(spark, warehouse):
    facts_df = policies(spark, [1, 2, 2])
    warehouse.load(facts_df, "first")
    initial_key_map = collect_rows(warehouse.key_map())
    assert warehouse.load(facts_df, "first").already_loaded
    assert set(warehouse.load(facts_df, "second").new_members.values()) == {0}
    assert collect_rows(warehouse.key_map()) == initial_key_map
    assert warehouse.facts().count() == 6


def test_ignore_conflicts_deduplicates_facts_within_and_across_loads(spark, warehouse):
    first_df = facts(
        spark,
        {"mnt_reserve": "12"},
        {"mnt_reserve": "12.00"},
        {"mnt_reserve": None},
        {"mnt_reserve": "x"},
    )
    second_df = facts(spark, {"mnt_reserve": "NA"}, {"mnt_reserve": "13"})
    reports = [
        warehouse.load(df, ignore_conflicts=True)
        for df in (first_df, first_df, second_df)
    ]
    assert [(report.rows_read, report.facts_written) for report in reports] == [
        (4, 2),
        (4, 0),
        (2, 1),
    ]
    assert {row[0] for row in collect_rows(warehouse.view(["montant_reserve"]))} == {
        Decimal(12),
        Decimal(13),
        None,
    }


def test_hash_collisions_get_distinct_surrogate_keys(
    spark, warehouse, monkeypatch, at_scale
):
    monkeypatch.setattr(members, "HASH_BITS", 4)
    batches = [range(30), range(20, 60)]
    for policy_numbers in batches:
        warehouse.load(policies(spark, policy_numbers))
    assert len({row[0] for row in collect_rows(warehouse.dimension(POLICY))}) == 61
    actual = collect_rows(warehouse.view(POLICY.keys, row_no="row_no"))
    assert sorted(actual) == sorted(
        (row_no, f"P{number}")
        for policy_numbers in batches
        for row_no, number in enumerate(policy_numbers, 1)
    )


def test_imported_surrogate_keys_are_preserved_on_collision(spark, warehouse):
    p2_hash_id = spark.sql(f"SELECT {members.computed_id_expr([repr('P2')])}").first()[
        0
    ]
    existing_members = {
        POLICY: create_df(
            spark,
            "id bigint, numero_police string",
            [(p2_hash_id, "P1"), (7, "UNKNOWN")],
        )
    }
    warehouse.adopt(existing_members)
    warehouse.load(
        facts(spark, {"numpolice": "P1"}, {"numpolice": "P2"}, {"numpolice": None})
    )
    warehouse.adopt(existing_members)
    assert collect_rows(warehouse.facts().select("row_no", "fk_police")) == [
        (1, p2_hash_id),
        (2, p2_hash_id + 1),
        (3, 7),
    ]
    with pytest.raises(ValueError, match="already has members"):
        warehouse.adopt({AGENT: warehouse.dimension(AGENT)})


def test_failed_load_exposes_no_partial_writes(spark, warehouse):
    warehouse.load(policies(spark, [1]))
    failing_df = policies(spark, [2]).withColumn(
        "motif_cloture", F.expr("string(raise_error('disk full'))")
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.load(failing_df, "broken")
    assert collect_members(warehouse, POLICY) == [("P1",), ("UNKNOWN",)]
    assert warehouse.facts().count() == 1 and not warehouse.has_batch("broken")
    assert warehouse.tables().unused_folders()


def test_load_with_join_fan_out_is_not_committed(spark, warehouse):
    warehouse.adopt(
        {POLICY: create_df(spark, "id bigint, numero_police string", [(7, "P1")])}
    )
    tables = warehouse.tables()
    id_table = f"listed_ids/{POLICY.table}"
    tables.publish({id_table: tables.read(id_table).union(tables.read(id_table))})
    with pytest.raises(RuntimeError, match="2 rows gave 3 facts"):
        warehouse.load(policies(spark, [1, 2]))
    assert FACT_TABLE not in warehouse.tables()


def test_key_audit_detects_missing_and_duplicate_members(spark, warehouse):
    warehouse.load(policies(spark, [1, 1, 2, 3]))
    tables = warehouse.tables()
    dim_df = tables.read(POLICY.table)
    tables.publish(
        {
            POLICY.table: dim_df.filter("numero_police != 'P1'").union(
                dim_df.filter("numero_police = 'P2'")
            )
        }
    )
    assert collect_rows(warehouse.key_audit().filter("broken_keys > 0")) == [
        (POLICY.table, 4, 1, 4, 3)
    ]


def test_small_loads_are_compacted(spark, warehouse, monkeypatch):
    monkeypatch.setattr(storage, "MAX_UNMERGED_FOLDERS", 2)
    for number in range(4):
        warehouse.load(policies(spark, [0, number]))
    assert len(warehouse.tables().folders(FACT_TABLE)) == 2
    assert (
        warehouse.facts().count() == 8 and len(collect_members(warehouse, POLICY)) == 5
    )
    assert_referential_integrity(warehouse)


def test_only_first_concurrent_commit_succeeds(spark, tmp_path):
    first_writer = TableSet(spark, str(tmp_path))
    second_writer = TableSet(spark, str(tmp_path))
    first_writer.append("numbers", spark.range(2))
    second_writer.append("numbers", spark.range(5))
    assert "numbers" not in TableSet(spark, str(tmp_path))
    first_writer.commit()
    with pytest.raises(ConcurrentWriteError):
        second_writer.commit()
    assert TableSet(spark, str(tmp_path)).read("numbers").count() == 2


def test_commit_record_prunes_older_streaming_batches(spark, tmp_path):
    for batch in ("march", batch_name(0), "april", batch_name(1), batch_name(2)):
        TableSet(spark, str(tmp_path)).commit(batch)
    assert TableSet(spark, str(tmp_path)).batches == ["march", "april", batch_name(2)]


def test_keyed_table_keeps_highest_version_per_key_across_merges(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "latest", ["key"], F.col("version"))
    expected = {}
    for batch_id, updates in enumerate(
        [{1: 5, 2: 5}, {1: 4}, {2: 6, 3: 1}, {1: 9}, {}, {3: 0}]
    ):
        updates_df = create_df(spark, "key int, version int", updates.items())
        assert table.merge(updates_df, str(batch_id)) and not table.merge(
            updates_df, str(batch_id)
        )
        expected |= {
            key: max(version, expected.get(key, 0)) for key, version in updates.items()
        }
        assert dict(collect_rows(table.read())) == expected


def test_small_merges_do_not_rewrite_keyed_table_base(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "latest", ["key"], F.col("version"))
    table.merge(spark.range(1000).selectExpr("id AS key", "0 AS version"))
    base_folders = TableSet(spark, str(tmp_path)).folders("latest")
    for key in range(40):
        table.merge(
            spark.range(key, key + 1, numPartitions=1).selectExpr(
                "id AS key", "1 AS version"
            )
        )
    folders = TableSet(spark, str(tmp_path)).folders("latest")
    assert base_folders.items() < folders.items() and len(folders) <= 17
    assert collect_rows(table.read().groupBy("version").count()) == [(0, 960), (1, 40)]


def test_delete_rewrites_only_affected_files(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    tables.append("numbers", spark.range(40, numPartitions=4))
    initial_files = set(tables.read("numbers").inputFiles())
    for ids_to_delete, unchanged_file_count in (([3], 3), ([99], 3), ([4, 15], 2)):
        tables.delete(
            "numbers",
            create_df(spark, "id bigint", [(row_id,) for row_id in ids_to_delete]),
        )
        assert (
            len(initial_files & set(tables.read("numbers").inputFiles()))
            == unchanged_file_count
        )
    assert {row_id for row_id, in collect_rows(tables.read("numbers"))} == set(
        range(40)
    ) - {3, 4, 15}
    assert tables.row_count("numbers") == 37 and len(tables.unused_folders()) == 1


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark):
    [file_path, *_] = materialize(spark.range(3), "numbers").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path
