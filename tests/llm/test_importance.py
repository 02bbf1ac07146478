"""Tests for importance weights, the resampling distribution and selection quality on held-out labels."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimstar.llm.corpus import read_corpus_table
from claimstar.llm.importance import (
    SMOOTHING,
    fit_log_ratios,
    hashed_ngrams,
    importance_resampling,
    select_target_documents,
    resample,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, split_words
from tests.support import collect_rows


def ngram_buckets(text: str | None) -> list[int]:
    words = split_words(text)
    ngrams = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return [hashed_ngrams(pa.array([ngram]), 50)[0][-1] for ngram in ngrams]


def test_weights_match_target_to_raw_log_likelihood_ratio(spark):
    rng = random.Random(0)
    texts = [*(random_text(rng, 30) for _ in range(10)), *EDGE_CASE_TEXTS]
    raw_df = documents(spark, enumerate(texts))
    models = [
        Counter(bucket for text in corpus for bucket in ngram_buckets(text))
        for corpus in (texts[:4], texts)
    ]
    target_probs, raw_probs = (
        [model[bucket] / model.total() + SMOOTHING / 50 for bucket in range(50)]
        for model in models
    )
    ratios = np.divide(target_probs, raw_probs)
    expected = [
        sum(math.log(ratios[bucket]) for bucket in ngram_buckets(text)) or None
        for text in texts
    ]
    actual = sorted(
        collect_rows(
            resample(raw_df, fit_log_ratios(raw_df.filter("doc_id < 4"), raw_df, 50), 5)
        )
    )
    assert [row[2] for row in actual] == pytest.approx(expected)
    assert [row[3] for row in actual if row[2] is None] == [17, 18, 19]


def test_sampling_follows_weights_and_is_independent_of_partitioning(spark, at_scale):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "IF(id % 2 = 0, 'even', 'odd') AS text"
    )
    log_ratios = np.zeros(50)
    log_ratios[ngram_buckets("even")] = math.log(3)
    sample, repartitioned_sample = (
        collect_rows(resample(df, log_ratios, 800).filter("selected"))
        for df in (docs, docs.repartition(3))
    )
    assert sample == repartitioned_sample
    assert sorted(row[3] for row in sample) == list(range(1, 801))
    assert sum(row[0] % 2 == 0 for row in sample) / 800 == pytest.approx(0.75, abs=0.05)


def test_ranks_all_edge_case_rows_with_empty_target(spark):
    rows = [
        (1, "same"),
        (1, "same"),
        (None, random_text(random.Random(0), 400_000)),
        (2, None),
    ]
    docs = documents(spark, rows).withColumns(
        {name: F.lit("old") for name in ("rank", "key", "weights")}
    )
    log_ratios = fit_log_ratios(docs.limit(0), docs)
    assert not log_ratios.any()
    assert collect_rows(resample(docs, log_ratios, 9).select("rank", "selected")) == [
        (rank, True) for rank in (1, 2, 3, 4)
    ]
    assert not resample(docs.limit(0), log_ratios, 9).collect()


def test_sampling_favors_high_quality_held_out_documents(spark, large_dir):
    docs, labels_df = (
        read_corpus_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    resampled_df = resample(
        docs,
        fit_log_ratios(
            select_target_documents(docs, labels_df.filter("doc_id % 2 = 0")), docs
        ),
        8_500,
    )
    held_out_df = resampled_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    selection_rates = dict(
        collect_rows(
            held_out_df.groupBy("quality").agg(F.avg(F.col("selected").cast("int")))
        )
    )
    assert selection_rates[1] > 0.95 and selection_rates[0] < 0.2, selection_rates


def test_sample_corpus_selection_rate_matches_positive_label_rate(spark, sample_dir):
    result = importance_resampling(spark, sample_dir).toArrow()
    [positive_rate] = (
        read_corpus_table(spark, sample_dir, "labels").agg(F.avg("quality")).first()
    )
    assert len(result) == read_corpus_table(spark, sample_dir).count()
    assert sum(result["selected"].to_pylist()) == round(positive_rate * len(result))
