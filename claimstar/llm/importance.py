"""Select documents that resemble a target corpus by importance resampling (Xie et al., "Data selection for language
models via importance resampling", 2023).

The target and raw corpora are each modelled as a distribution over hashed word unigrams and bigrams. A document's
importance weight is its likelihood ratio under the two models. Adding Gumbel noise to the log weights and taking
the top k samples k documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstar.llm.corpus import (
    sample_by_hash,
    compute_text_metrics,
    read_corpus_table,
    slice_batches,
    text_or_empty,
)
from claimstar.llm.words import split_words, hash_windows
from claimstar.operators.ordered import running_totals
from claimstar.storage.scratch import materialize

BUCKETS = 10_000
# Additive smoothing pseudocount, as a fraction of the mean bucket count, so that no bucket has zero probability.
SMOOTHING = 0.01
MAX_TARGET_DOCUMENTS = 100_000


def ngram_counts(docs: DataFrame, n_buckets: int = BUCKETS) -> np.ndarray:
    """Count the unigrams and bigrams in each hash bucket across all documents."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in slice_batches(batches):
            counts += np.bincount(
                hashed_ngrams(batch["text"], n_buckets)[0], minlength=n_buckets
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    subtotals = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, "bucket bigint, count bigint"
    )
    totals = subtotals.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    return np.bincount(
        totals["bucket"].to_numpy(), totals["count"].to_numpy(), n_buckets
    )


def hashed_ngrams(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and row index of every unigram and bigram. Case and punctuation are preserved."""
    words = split_words(texts)
    unigrams = words.hashes()
    starts, bigrams = hash_windows(unigrams, words.rows, 2)
    return (np.concatenate((unigrams, bigrams)) % n_buckets).astype(
        np.int64
    ), np.append(words.rows, words.rows[starts])


def fit_log_ratios(
    target_docs: DataFrame, raw_docs: DataFrame, n_buckets: int = BUCKETS
) -> np.ndarray:
    """Return each bucket's log ratio of target probability to raw probability.

    If either corpus has no words, the two cannot be compared and all log ratios are 0.
    """
    corpus_counts = [ngram_counts(docs, n_buckets) for docs in (target_docs, raw_docs)]
    if not all(counts.any() for counts in corpus_counts):
        return np.zeros(n_buckets)
    target_log_freqs, raw_log_freqs = (
        np.log(counts / counts.mean() + SMOOTHING) for counts in corpus_counts
    )
    return target_log_freqs - raw_log_freqs


def resample(
    docs: DataFrame, log_ratios: np.ndarray, k: int, seed: int = 0
) -> DataFrame:
    """Sample by Gumbel top-k, returning each row's ``doc_id``, ``n_ngrams``, ``log_weight``, ``rank`` and ``selected``.

    Exactly ``k`` rows are selected, or all if there are fewer. The noise depends only on the seed, id and text, so
    the sample is deterministic across clusters and retries. A null or blank text has a null weight and ranks last.
    Ties go to the smaller id, nulls last; duplicate rows get consecutive ranks. Only ``doc_id`` and ``text`` are read.
    """

    def compute_log_weights(texts: pa.Array) -> dict:
        ngrams, rows = hashed_ngrams(texts, len(log_ratios))
        counts = np.bincount(rows, minlength=len(texts))
        log_weights = np.bincount(rows, log_ratios[ngrams], len(texts)).astype(
            np.float64
        )
        return {
            "n_ngrams": counts,
            "log_weight": pa.array(log_weights, mask=counts == 0),
        }

    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2**52
    weights = compute_text_metrics(
        compute_log_weights, "n_ngrams bigint, log_weight double", text_or_empty()
    )
    weighted = docs.select(
        "doc_id", weights.alias("weights"), (-F.log(-F.log(uniform))).alias("noise")
    )
    weighted = materialize(
        weighted.selectExpr("doc_id", "weights.*", "weights.log_weight + noise AS key"),
        "weights",
    )
    ranked = running_totals(
        weighted,
        [],
        [F.desc_nulls_last("key"), F.asc_nulls_last("doc_id")],
        {"rank": F.lit(1)},
    )
    return ranked.select(
        "doc_id",
        "n_ngrams",
        "log_weight",
        "rank",
        (F.col("rank") <= k).alias("selected"),
    )


def select_target_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TARGET_DOCUMENTS
) -> DataFrame:
    """Return the documents with ``quality`` 1, sampling at most ``max_documents`` ids so they can be broadcast."""
    target_ids = sample_by_hash(
        labels.filter("quality = 1").select("doc_id"), max_documents
    )
    return docs.join(F.broadcast(target_ids), "doc_id", "left_semi")


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus with high-quality documents as the target, at the positive rate of the quality labels."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    [fraction] = labels.agg(
        F.coalesce(F.avg((F.col("quality") == 1).cast("int")), F.lit(1.0))
    ).first()
    return resample(
        docs,
        fit_log_ratios(select_target_documents(docs, labels), docs),
        round(fraction * docs.count()),
    )
