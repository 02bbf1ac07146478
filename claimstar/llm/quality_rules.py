"""Filter out documents that are too short, are repetitive, or have a compression ratio atypical of prose.

The zstandard compression ratio of prose lies in a band that decreases with length. Text far below that band is
repetitive, and text far above it is encoded data or noise. The band is applied to the whole document and to each
fixed-size chunk, which catches low-quality sections that the document-level ratio would hide.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession

from claimstar.llm.corpus import (
    compute_text_metrics,
    read_corpus_table,
    text_or_empty,
    with_fields,
)
from claimstar.llm.words import Words, mix64, split_words, hash_windows

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 8

# (UTF-8 bytes, min ratio, max ratio), where the ratio is compressed size over uncompressed size. The bounds allow
# for two-byte scripts, which compress better than Latin ones, and for Chinese, which compresses worse.
PROSE_BANDS = (
    (16, 0.80, 2.00),
    (64, 0.50, 1.25),
    (256, 0.35, 1.05),
    (1_024, 0.25, 0.76),
    (4_096, 0.20, 0.70),
    (65_536, 0.15, 0.65),
)

_SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, reason string, compression_ratio double, n_chunks bigint,
    n_repetitive_chunks bigint, n_incompressible_chunks bigint"""


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Ratio bounds are interpolated on log length between ``bands`` and clamped outside them."""

    min_words: int = 20
    max_repeat_percent: int = 30
    bands: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    chunk_bytes: int = 2_048
    max_odd_chunk_percent: int = 30
    compression_level: int = 3

    def band(self, sizes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum accepted compression ratios for the given text sizes in bytes."""
        lengths, min_ratios, max_ratios = np.array(self.bands).T
        log_sizes = np.log(np.maximum(sizes, 1))
        return np.interp(log_sizes, np.log(lengths), min_ratios), np.interp(
            log_sizes, np.log(lengths), max_ratios
        )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add word counts, compression metrics, a ``kept`` flag and any rejection ``reason`` to each document.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words in
    8-grams that occur more than once. ``base_failed`` indicates too few words or too many repeated words. Text no
    longer than one chunk has no chunks; in longer text, the last chunk overlaps the previous one to stay full size.

    Rows are evaluated independently, so ids and duplicate rows have no effect. Null or empty text gets zero counts
    and a null ratio, and is rejected as too short. A metric exactly at its threshold passes.
    """
    return with_fields(
        docs,
        compute_text_metrics(
            partial(_compute_quality_metrics, rules), _SCHEMA, text_or_empty()
        ),
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with only their original columns."""
    return docs.filter(
        compute_text_metrics(
            partial(_compute_quality_metrics, rules), _SCHEMA, text_or_empty()
        )["kept"]
    )


def _compute_quality_metrics(rules: QualityRules, texts: pa.Array) -> dict:
    words = split_words(texts)
    encoded = texts.cast(pa.binary()).to_pylist()
    n_words = np.bincount(words.rows, minlength=len(texts))
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    n_repeat_words = np.bincount(
        words.rows[_in_repeated_window(words)], minlength=len(texts)
    )

    compress = zstandard.ZstdCompressor(level=rules.compression_level).compress
    sizes = pc.binary_length(texts).to_numpy()
    ratios = np.array([len(compress(text)) for text in encoded]) / np.maximum(sizes, 1)
    min_ratios, max_ratios = rules.band(sizes)
    n_chunks, n_repetitive, n_incompressible = _chunk_counts(rules, compress, encoded)
    too_many_outliers = (
        100 * (n_repetitive + n_incompressible) > rules.max_odd_chunk_percent * n_chunks
    )

    failures = {
        "too short": n_words < rules.min_words,
        "repeated words": 100 * n_repeat_words > rules.max_repeat_percent * n_words,
        "repetitive": ratios < min_ratios,
        "incompressible": ratios > max_ratios,
        "repetitive chunks": too_many_outliers & (n_repetitive >= n_incompressible),
        "incompressible chunks": too_many_outliers,
    }
    reasons = np.select(list(failures.values()), list(failures), "")
    return {
        "n_words": n_words,
        "word_chars": np.bincount(words.rows, word_lengths, len(texts)).astype(
            np.int64
        ),
        "n_symbols": pc.count_substring_regex(texts, SYMBOLS).cast(pa.int64()),
        "n_dup_lines": [_count_duplicate_lines(text) for text in encoded],
        "n_repeat_words": n_repeat_words,
        "base_failed": failures["too short"] | failures["repeated words"],
        "kept": reasons == "",
        "reason": pa.array(reasons, pa.string(), mask=reasons == ""),
        "compression_ratio": pa.array(ratios, mask=sizes == 0),
        "n_chunks": n_chunks,
        "n_repetitive_chunks": n_repetitive,
        "n_incompressible_chunks": n_incompressible,
    }


def _in_repeated_window(words: Words) -> np.ndarray:
    starts, hashes = hash_windows(words.hashes(), words.rows, REPEAT_WINDOW)
    _, ngram_ids, counts = np.unique(
        hashes + mix64(words.rows[starts]), return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(words.rows), bool)
    is_repeated[starts[counts[ngram_ids] > 1, None] + np.arange(REPEAT_WINDOW)] = True
    return is_repeated


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _chunk_counts(
    rules: QualityRules, compress, texts: list[bytes]
) -> list[np.ndarray]:
    """Count each text's chunks: in total, below the minimum compression ratio, and above the maximum."""
    chunk_size, rows, compressed_sizes = rules.chunk_bytes, [], []
    for row, text in enumerate(texts):
        if len(text) > chunk_size:
            starts = [
                *range(0, len(text) - chunk_size, chunk_size),
                len(text) - chunk_size,
            ]
            rows += [row] * len(starts)
            compressed_sizes += [
                len(compress(text[start : start + chunk_size])) for start in starts
            ]
    rows, ratios = np.array(rows, np.int64), np.array(compressed_sizes) / chunk_size
    lower, upper = rules.band(chunk_size)
    return [
        np.bincount(idx, minlength=len(texts))
        for idx in (rows, rows[ratios < lower], rows[ratios > upper])
    ]


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts, compression metrics and quality filter result for every document."""
    return evaluate_quality(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).drop("text")
