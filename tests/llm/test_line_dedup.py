"""Tests for line deduplication against a brute-force reference that compares each line with all earlier lines."""

import random

import pytest
from pyspark.sql import functions as F

from claimstar.llm import line_dedup as line_removal
from claimstar.llm.bucket_table import NUM_BUCKETS, build_bucket_lookup
from claimstar.llm.corpus import read_corpus_table
from claimstar.llm.line_dedup import line_dedup, remove_repeated_lines
from claimstar.storage.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_text,
    split_words,
)
from tests.support import sort_rows, collect_rows


def brute_force(rows, percent: int) -> list[tuple]:
    seen_word_sets, results = [], {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        retained_lines, removed_line_numbers = [], []
        for line_number, line in enumerate((text or "").split("\n")):
            words = set(split_words(line.lower()))
            if words and any(
                100 * len(words & other) >= percent * len(words | other)
                for other in seen_word_sets
            ):
                removed_line_numbers.append(line_number)
            else:
                retained_lines.append(line)
            seen_word_sets.append(words)
        results[doc_id, text] = (
            doc_id,
            None if text is None else "\n".join(retained_lines),
            removed_line_numbers,
        )
    return sort_rows(results[row] for row in rows)


@pytest.fixture
def written(monkeypatch) -> dict[str, list[int]]:
    """Record the row count of each materialized scratch table, keyed by label."""
    row_counts = {}

    def materialize_and_count(df, label):
        materialized_df = materialize(df, label)
        row_counts.setdefault(label, []).append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(line_removal, "materialize", materialize_and_count)
    return row_counts


@pytest.mark.parametrize("percent", [80, 50])
def test_lines_near_threshold_match_brute_force(spark, at_scale, percent):
    rng = random.Random(percent)
    base_lines = [
        random_text(rng, num_words)
        for num_words in (1, 2, 4, 5, 9, 10, 20, 40, 64, 70, 128, 150, 400)
    ]
    lines = [
        apply_random_edits(rng, line, rng.randint(0, len(line) * 8 // percent))
        for line in base_lines
        for _ in range(25)
    ]
    lines += [
        apply_random_edits(rng, base_lines[7], rng.randint(0, 6)) for _ in range(200)
    ] + ["", " "] * 10
    rng.shuffle(lines)
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)),
    ]
    rows = [
        *enumerate(texts, -3),
        (None, texts[20] + "\nnew at last"),
        (12, texts[15]),
        (12, texts[15]),
    ]
    deduplicated_df = remove_repeated_lines(documents(spark, rows), percent)
    assert collect_rows(deduplicated_df) == brute_force(rows, percent)
    assert (
        "Python" not in deduplicated_df._jdf.queryExecution().executedPlan().toString()
    )


def test_rare_words_are_shuffled_once_and_counted_with_common_words(
    spark, at_scale, monkeypatch
):
    rng, plans = random.Random(0), []

    def sample_words(prefix: str, vocab_size: int, num_words: int) -> list[str]:
        return [f"{prefix}{i}" for i in rng.sample(range(vocab_size), num_words)]

    def capture_plan_and_materialize(df, label):
        if label == "candidate-pairs":
            df.collect()
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, label)

    monkeypatch.setattr(line_removal, "materialize", capture_plan_and_materialize)
    lines = (
        sample_words("common", 76, 66) + sample_words("rare", 40, rng.randrange(16))
        for _ in range(1300)
    )
    rows = list(enumerate(map(" ".join, lines)))
    assert collect_rows(remove_repeated_lines(documents(spark, rows))) == brute_force(
        rows, 80
    )
    assert any(
        "ReusedExchange" in node and "hashpartitioning(key" in node
        for node in plans[-1].splitlines()
    )


def test_frequent_word_is_common_only_if_in_many_prefixes(spark, at_scale, written):
    lines = [f"a b c d first{i} second{i}" for i in range(1000)]
    lines += [f"a b c d only{i}" for i in range(100)]
    lines += [f"s t u v w x y z copy{i}" for i in range(1024)]
    rows = list(enumerate(lines))
    assert collect_rows(remove_repeated_lines(documents(spark, rows))) == brute_force(
        rows, 80
    )
    assert written["common-words"] == [1024]
    assert sum(written["candidate-pairs"]) < 10 * 1024


def test_compares_adjacent_lines_first_only_in_groups_with_more_pairs_than_lines(
    spark, written
):
    templates = [
        " ".join(f"group{group}word{i}" for i in range(20)) for group in range(11)
    ]
    lines = templates[:10] * 3 + templates[10:] * 40
    rows = [(i, f"{line} own{i}") for i, line in enumerate(lines)]
    assert collect_rows(remove_repeated_lines(documents(spark, rows))) == brute_force(
        rows, 80
    )
    assert written["candidate-pairs"] == [39, 30]


def test_skips_common_word_pass_and_text_sort_without_common_words(
    spark, at_scale, written
):
    template = " ".join(f"word{i}" for i in range(20))
    lines = [f"{template} own{i}" for i in range(5)] + [
        f"single{i}" for i in range(200)
    ]
    rows = list(enumerate(lines))
    deduplicated_df = remove_repeated_lines(documents(spark, rows))
    assert collect_rows(deduplicated_df) == brute_force(rows, 80)
    assert not {"common-words", "meetings"} & set(written)
    assert "Sort" not in deduplicated_df._jdf.queryExecution().executedPlan().toString()


def test_verify_pairs_handles_skewed_candidates(spark, at_scale):
    position_expr = "named_struct('is_last', false, 'doc_id', id, 'variant', 0, 'number', 3) AS place"
    text_expr = "IF(id IN (7, 8, 5000), 'a b c d e', 'a b c own' || id || ' more' || id) AS text"
    lines_df = spark.range(5001).selectExpr(
        "id AS line", position_expr, "5 AS size", text_expr
    )
    pairs_df = spark.range(5000).selectExpr(
        "id AS line", "5000L AS other", "array(id, 5000L) AS doc_ids"
    )
    for candidates_df in (pairs_df, pairs_df.filter("line < 9")):
        assert collect_rows(
            line_removal._verify_pairs(candidates_df, lines_df, 80)
        ) == [(5000, 5000, 0, 3)]
        assert not collect_rows(
            line_removal._verify_pairs(
                candidates_df.filter("line NOT IN (7, 8)"), lines_df, 80
            )
        )


def test_bucket_lookup_returns_stored_values_and_defaults_to_zero(spark):
    values = {
        0: 127,
        1: -1,
        6: -128,
        7: -2,
        8: 5,
        1023: 9,
        1024: 1,
        NUM_BUCKETS - 1: 64,
    }
    lookup = build_bucket_lookup(
        spark.createDataFrame(list(values.items()), "bucket int, value int"), "values"
    )
    nonzero_df = (
        spark.range(NUM_BUCKETS)
        .select("id", lookup(F.col("id").cast("int")).alias("value"))
        .filter("value != 0")
    )
    assert dict(collect_rows(nonzero_df)) == values


def test_deduplicates_against_removed_lines_and_preserves_columns(spark):
    docs = documents(
        spark, [(2, "a b c d e f\nA  B\tc d\r"), (1, "a b c d\n\na b c d e\na b c")]
    )
    docs = docs.withColumns(
        {
            name: F.lit(7)
            for name in ("n_chars", "document", "numbers", "line", "removed_lines")
        }
    )
    actual = collect_rows(remove_repeated_lines(docs))
    assert actual == [
        (1, "a b c d\n\na b c", 14, 7, 7, 7, [2]),
        (2, "", 0, 7, 7, 7, [0, 1]),
    ]


def test_handles_many_lines_and_very_long_lines(spark):
    long_line = random_text(random.Random(0), 100_000)
    numbered_lines = "\n".join(f"line{i % 30_000}" for i in range(60_000))
    deduplicated_df = remove_repeated_lines(
        documents(
            spark, [(1, long_line), (2, long_line + " more"), (3, numbered_lines)]
        )
    )
    assert collect_rows(deduplicated_df.select("doc_id", "removed_lines")) == [
        (1, []),
        (2, [0]),
        (3, list(range(30_000, 60_000))),
    ]


def test_empty_input_returns_no_rows(spark):
    assert not remove_repeated_lines(documents(spark, [])).collect()


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = collect_rows(read_corpus_table(spark, sample_dir).select("doc_id", "text"))
    assert collect_rows(
        line_dedup(spark, sample_dir).select("doc_id", "text", "removed_lines")
    ) == brute_force(rows, 80)
