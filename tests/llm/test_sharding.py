"""Test lookup table balance and stability, shard assignment and partitioned writes."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimstar.llm import sharding
from claimstar.llm.corpus import read_corpus_table
from claimstar.llm.sharding import (
    SHARDS,
    assign_shards,
    build_lookup_table,
    lookup_table_sharding,
    write_shards,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import sort_rows, collect_rows


def test_slots_are_assigned_round_robin_by_shard_preference(monkeypatch):
    preferences = {
        "a": [3, 0, 4, 1, 5, 2, 6],
        "b": [0, 2, 4, 6, 1, 3, 5],
        "c": [3, 4, 5, 6, 0, 1, 2],
    }
    monkeypatch.setattr(
        sharding, "_preferences", lambda name, size: iter(preferences[name])
    )
    assert "".join(build_lookup_table("cbaa", 7)) == "babacca"
    assert "".join(build_lookup_table("ac", 7)) == "aaaaccc"


def test_slots_are_balanced_and_removing_a_shard_remaps_few_other_slots():
    before = build_lookup_table(SHARDS)
    after = build_lookup_table(SHARDS[1:])
    assert set(Counter(before).values()) == {1024, 1025}
    assert sum(
        old != new for old, new in zip(before, after) if old != SHARDS[0]
    ) < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "size"), [("ab", 9), ("ab", 1), ("", 7), ("abc", 2)]
)
def test_lookup_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_edge_case_rows_are_sharded_by_lookup_table_and_written(
    spark, tmp_path, at_scale
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 500_000], -4),
        (None, "a"),
        (None, "b"),
        (1, "again"),
        (1, "again"),
    ]
    docs_df = documents(spark, rows).withColumns(
        {"slot": F.lit("old"), "shard": F.lit(0)}
    )
    sharded_df = assign_shards(docs_df, "abc", size=101)
    assert (
        "Exchange hashpartitioning"
        not in sharded_df._jdf.queryExecution().executedPlan().toString()
    )
    written_rows = collect_rows(write_shards(sharded_df, str(tmp_path / "shards")))
    lookup_table = build_lookup_table("abc", 101)
    assert sort_rows(row[:2] for row in written_rows) == sort_rows(rows)
    assert all(shard == lookup_table[slot] for *_, slot, shard in written_rows)
    assert len({(doc_id, slot) for doc_id, _, slot, _ in written_rows}) == len(
        dict(rows)
    )
    assert {folder.name for folder in (tmp_path / "shards").glob("shard=*")} == {
        f"shard={row[3]}" for row in written_rows
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert not write_shards(
        assign_shards(documents(spark, []), "abc"), str(tmp_path / "shards")
    ).collect()


def test_sharding_preserves_all_sample_corpus_rows(spark, sample_dir):
    sharded_df = lookup_table_sharding(spark, sample_dir)
    assert collect_rows(sharded_df.drop("slot", "shard")) == collect_rows(
        read_corpus_table(spark, sample_dir)
    )
