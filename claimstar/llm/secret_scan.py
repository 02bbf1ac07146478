"""Detect and redact credentials, using a random forest to filter out false positives.

Broad regex patterns generate candidates. A random forest, trained with Spark ML on labelled findings, classifies each
one by its length, character transitions, dictionary coverage, document path and surrounding words. Inference runs in
the task that reads the text, so scanning and redaction take a single pass with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstar.llm.corpus import (
    compute_text_metrics,
    read_corpus_table,
    replace_text,
    unique_column_name,
    text_or_empty,
)
from claimstar.llm.secret_candidates import (
    CONTEXT_CHARS,
    FEATURES,
    Dictionary,
    features,
    find_candidates,
)
from claimstar.llm.starter_findings import generate_synthetic_findings
from claimstar.storage.scratch import (
    materialize,
    materialize_with_aggregate,
    new_scratch_location,
)

DICTIONARY_WORDS = 20_000
MIN_WORD_COUNT = 3
MAX_TRAINING_FINDINGS = 100_000
TREES = 40
TREE_DEPTH = 10
MIN_PROBABILITY = 0.5
REDACTION = "<REDACTED>"

_SCHEMA = """findings array<struct<start: bigint, stop: bigint, kind: string, probability: double, is_secret: boolean>>,
    redacted string"""


@dataclass(frozen=True)
class Forest:
    """A random forest stored as flat node arrays.

    A leaf's child pointers refer to itself. ``share`` is the fraction of a node's training samples labelled as secrets.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    share: np.ndarray

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Predict the probability that each row is a secret by averaging ``share`` over the leaves it reaches."""
        nodes = np.tile(self.roots, (len(feature_matrix), 1))
        while np.any(self.left[nodes] != nodes):
            goes_left = (
                np.take_along_axis(feature_matrix, self.feature[nodes], axis=1)
                <= self.threshold[nodes]
            )
            nodes = np.where(goes_left, self.left[nodes], self.right[nodes])
        return self.share[nodes].mean(axis=1)


@dataclass(frozen=True)
class Scanner:
    """A trained random forest and the dictionary used to compute its features."""

    forest: Forest
    dictionary: Dictionary


def export_forest(
    spark: SparkSession, model: RandomForestClassificationModel
) -> Forest:
    """Convert a Spark ML model to a ``Forest`` by saving it and reading back its Parquet node table."""
    model_path = new_scratch_location(spark, "forest")
    model.save(model_path)
    nodes_df = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")
    nodes = nodes_df.selectExpr(
        "treeID",
        "id",
        "greatest(split.featureIndex, 0) AS feature",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
        "IF(leftChild < 0, 0, leftChild - id) AS to_left",
        "IF(rightChild < 0, 0, rightChild - id) AS to_right",
        "coalesce(try_divide(impurityStats[1], impurityStats[0] + impurityStats[1]), 0.5) AS share",
    ).toArrow()
    columns = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")]).columns[1:]
    node_ids, feature, threshold, left_offset, right_offset, secret_fraction = (
        column.to_numpy() for column in columns
    )
    indices = np.arange(len(node_ids))
    return Forest(
        indices[node_ids == 0],
        feature,
        threshold,
        indices + left_offset,
        indices + right_offset,
        secret_fraction,
    )


def build_corpus_dictionary(
    docs: DataFrame, max_words: int = DICTIONARY_WORDS
) -> Dictionary:
    """Build a dictionary of the corpus's most frequent ASCII-letter words, breaking ties alphabetically."""
    words = F.regexp_extract_all(
        F.lower(text_or_empty()), F.lit(r"(?<![\p{L}\d])[a-z]{3,20}+(?![\p{L}\d])"), 0
    )
    counts_df = (
        docs.select(F.explode(words).alias("word"))
        .groupBy("word")
        .count()
        .filter(F.col("count") >= MIN_WORD_COUNT)
    )
    # A top-k query collects k words from every task, so first use a histogram of the counts to prune infrequent words.
    counts_df = materialize(
        counts_df.withColumn("level", F.floor(8 * F.log2("count"))), "word-counts"
    )
    histogram = sorted(counts_df.groupBy("level").count().collect(), reverse=True)
    cumulative = zip(histogram, accumulate(num_words for _, num_words in histogram))
    frequent_df = counts_df.filter(
        F.col("level")
        >= next((level for (level, _), total in cumulative if total >= max_words), 0)
    )
    return Dictionary(
        row.word for row in frequent_df.orderBy(F.desc("count"), "word").take(max_words)
    )


def finding_features(findings: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Convert labelled findings to the ``features`` and ``label`` columns used for training."""

    def extract_features(*columns: pa.Array) -> dict:
        rows = zip(*(column.to_pylist() for column in columns))
        return {
            "features": [
                np.array(features(*row, dictionary), np.float64) for row in rows
            ]
        }

    text_cols = map(text_or_empty, ("value", "before", "after", "path"))
    feature_struct = compute_text_metrics(
        extract_features, "features array<double>", *text_cols
    )
    label = F.col("is_secret").cast("double").alias("label")
    return findings.select(
        array_to_vector(feature_struct["features"]).alias("features"), label
    )


def train_scanner(
    findings: DataFrame,
    dictionary: Dictionary,
    max_findings: int = MAX_TRAINING_FINDINGS,
) -> Scanner:
    """Train a scanner on findings with a ``value``, its ``before`` and ``after`` context, ``path`` and ``is_secret``.

    Findings are deduplicated and downsampled to at most ``max_findings`` rows. Rows without a value or label are
    dropped, and other nulls are treated as empty strings. Raises ValueError unless the sample contains both secrets
    and false positives.
    """
    columns = ["value", "before", "after", "path", "is_secret"]
    valid_df = (
        findings.select(columns)
        .filter("value != '' AND is_secret IS NOT NULL")
        .distinct()
    )
    sample_df = valid_df.orderBy(F.xxhash64(*columns)).limit(max_findings)
    train_df, secret_fraction = materialize_with_aggregate(
        finding_features(sample_df, dictionary), "finding-features", F.avg("label")
    )
    if secret_fraction in (None, 0, 1):
        raise ValueError("training needs both secrets and false positives")
    model = RandomForestClassifier(numTrees=TREES, maxDepth=TREE_DEPTH, seed=0).fit(
        train_df
    )
    return Scanner(export_forest(findings.sparkSession, model), dictionary)


def train_default_scanner(docs: DataFrame) -> Scanner:
    """Train a scanner on synthetic findings, using a dictionary built from ``docs``."""
    dictionary = build_corpus_dictionary(docs)
    return train_scanner(
        generate_synthetic_findings(docs.sparkSession, dictionary), dictionary
    )


def redact_secrets(
    docs: DataFrame,
    scanner: Scanner,
    path_col: str = "source",
    findings: str = "findings",
) -> DataFrame:
    """Replace each secret with ``REDACTION`` and add the scan results in the column named by ``findings``.

    Each finding has ``start`` and ``stop`` code point offsets into the original text, a ``kind``, a ``probability``
    and an ``is_secret`` flag, set when the probability is at least ``MIN_PROBABILITY``. It omits the matched value.
    ``path_col`` names the document's source path column; a missing column or null value is treated as an empty path.
    Rows are scanned independently and never dropped, so ids and duplicates do not matter. A null text stays null and
    has no findings.
    """
    scan_col = unique_column_name(docs, "scan")
    paths = text_or_empty(path_col) if path_col in docs.columns else F.lit("")
    docs = docs.withColumn(
        scan_col,
        compute_text_metrics(partial(_scan, scanner), _SCHEMA, text_or_empty(), paths),
    )
    docs = replace_text(docs, F.coalesce(F.col(scan_col)["redacted"], "text"))
    return docs.withColumn(findings, F.col(scan_col)["findings"]).drop(scan_col)


def _scan(scanner: Scanner, texts: pa.Array, paths: pa.Array) -> dict:
    candidates = find_candidates(texts)
    texts_by_row = {
        row: texts[row].as_py() for row, spans in enumerate(candidates) if spans
    }
    feature_rows = [
        features(
            *_with_context(text, start, stop), paths[row].as_py(), scanner.dictionary
        )
        for row, text in texts_by_row.items()
        for start, stop, _ in candidates[row]
    ]
    probs = iter(
        scanner.forest.probabilities(
            np.array(feature_rows, np.float64).reshape(-1, len(FEATURES))
        ).tolist()
    )
    findings = [
        [(*span, prob, prob >= MIN_PROBABILITY) for span, prob in zip(spans, probs)]
        for spans in candidates
    ]
    return {
        "findings": findings,
        "redacted": [
            _redact(texts_by_row.get(row), spans) for row, spans in enumerate(findings)
        ],
    }


def _with_context(text: str, start: int, stop: int) -> tuple[str, str, str]:
    return (
        text[start:stop],
        text[max(start - CONTEXT_CHARS, 0) : start],
        text[stop : stop + CONTEXT_CHARS],
    )


def _redact(text: str | None, findings: list[tuple]) -> str | None:
    """Return the redacted text, or None if it has no secrets, to avoid sending unchanged text back to the JVM."""
    offsets = [
        offset
        for start, stop, *_, is_secret in findings
        if is_secret
        for offset in (start, stop)
    ]
    if not offsets:
        return None
    return REDACTION.join(
        text[start:stop]
        for start, stop in zip([0, *offsets[1::2]], [*offsets[::2], None])
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for secrets and return its findings and redacted text."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text", "source")
    return redact_secrets(docs, train_default_scanner(docs)).selectExpr(
        "doc_id",
        "size(findings) AS n_candidates",
        "size(filter(findings, finding -> finding.is_secret)) AS n_secrets",
        "findings",
        "text",
    )
