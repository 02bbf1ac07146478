"""Test quality metrics against a Python reference, and compression ratio thresholds on synthetic texts."""

import base64
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from claimstar.llm.corpus import read_corpus_table
from claimstar.llm.quality_rules import (
    evaluate_quality,
    filter_by_quality,
    quality_rules,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, split_words
from tests.support import sort_rows, collect_rows

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(doc_id, text) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(0)
    passage = random_text(rng, 15)
    at_limit, over_limit = (
        f"{passage} {random_text(rng, filler_words)}\n{passage}"
        for filler_words in (70, 69)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        passage,
        at_limit,
        over_limit,
        "a " * 8,
        "a " * 9,
    ]
    texts += [random_text(rng, 19), random_text(rng, 20)]
    rows = [*enumerate(texts), (None, random_text(rng, 400_000)), (3, "one")]
    quality_df = evaluate_quality(documents(spark, rows).coalesce(1))
    assert collect_rows(quality_df.select(COUNT_COLUMNS)) == sort_rows(
        reference_counts(*row) for row in rows
    )
    assert [reference_counts(0, text)[-1] for text in (at_limit, over_limit)] == [
        False,
        True,
    ]


def test_rejects_low_quality_texts_with_expected_reason(spark):
    rng = random.Random(0)

    # Generators for deliberately low-quality synthetic text.
    def repetitive_text(num_rows: int) -> str:
        return "\n".join(
            f"row {i} status unchanged since yesterday" for i in range(num_rows)
        )

    def random_base64(num_bytes: int) -> str:
        return base64.encodebytes(rng.randbytes(num_bytes)).decode()

    cases = [
        *(
            (None, random_text(rng, num_words))
            for num_words in (20, 60, 300, 3000, 50_000)
        ),
        ("too short", None),
        ("too short", random_text(rng, 19)),
        ("repeated words", "again " * 100),
        ("repetitive", repetitive_text(200)),
        ("incompressible", random_base64(3000)),
        ("repetitive chunks", random_text(rng, 2000) + repetitive_text(300)),
        ("incompressible chunks", random_text(rng, 2000) + random_base64(9000)),
    ]
    docs_df = documents(spark, enumerate(text for _, text in cases))
    expected = sort_rows(
        (doc_id, reason, reason is None) for doc_id, (reason, _) in enumerate(cases)
    )
    assert (
        collect_rows(evaluate_quality(docs_df).select("doc_id", "reason", "kept"))
        == expected
    )


def test_preserves_extra_columns_and_overwrites_conflicting_columns(spark):
    docs_df = documents(spark, [(1, random_text(random.Random(0), 50)), (2, None)])
    docs_df = docs_df.withColumns(
        {
            "kept": F.lit("old"),
            "fields": F.create_map(F.lit(1), F.lit(2)),
            "a.b": F.lit(3),
        }
    )
    quality_df = evaluate_quality(docs_df).select(
        "kept", "fields", "`a.b`", F.col("compression_ratio").isNull()
    )
    assert sort_rows(quality_df.collect()) == [
        (False, {1: 2}, 3, True),
        (True, {1: 2}, 3, False),
    ]
    assert (
        filter_by_quality(docs_df).collect() == docs_df.filter("doc_id = 1").collect()
    )


def test_invalid_utf8_byte_counts_as_one_character(spark):
    docs_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF2062' AS string) AS text")
    assert collect_rows(evaluate_quality(docs_df).select("n_words", "word_chars")) == [
        (2, 3)
    ]


def test_empty_input_returns_no_rows(spark):
    assert not evaluate_quality(documents(spark, [])).collect()


def test_compression_thresholds_retain_documents_labelled_good(spark, large_dir):
    labels_df = read_corpus_table(spark, large_dir, "labels")
    high_quality_df = (
        quality_rules(spark, large_dir)
        .join(labels_df, "doc_id")
        .filter("quality = 1 AND NOT base_failed")
    )
    assert high_quality_df.agg(F.avg(F.col("kept").cast("int"))).first()[0] > 0.999
