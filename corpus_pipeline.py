"""From raw documents to packed training sequences, in five stages.

Each stage takes a Spark session, the previous stage's output and the input data directory. Every stage except the
last preserves its input schema. Null, empty and duplicate rows are handled as documented by each operator, and
empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstar.llm.corpus import has_words, read_corpus_table, unique_column_name
from claimstar.llm.jaccard_join import drop_near_duplicates
from claimstar.llm.line_dedup import remove_repeated_lines
from claimstar.llm.packing import checksummed_pieces, pack_pieces, build_sequences
from claimstar.llm.quality_rules import filter_by_quality
from claimstar.llm.secret_scan import redact_secrets, train_default_scanner
from claimstar.session import build_session
from claimstar.storage.scratch import materialize_with_cleanup

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that are null, too short, repetitive or incompressible."""
    return filter_by_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are near duplicates of earlier ones, and drop documents left with no words as a result."""
    removed_col = unique_column_name(docs, "removed_lines")
    return (
        remove_repeated_lines(docs, removed=removed_col)
        .filter(has_words() | (F.size(removed_col) == 0))
        .drop(removed_col)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def scan_for_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping any documents."""
    findings_col = unique_column_name(docs, "findings")
    return redact_secrets(
        docs, train_default_scanner(docs), findings=findings_col
    ).drop(findings_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 4,096-token sequence."""
    return pack_pieces(checksummed_pieces(docs))


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("ngram_jaccard_join", deduplicate_documents),
    ("secret_scan", scan_for_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_with_cleanup(
            spark, name, partial(stage, spark, docs, sf_dir)
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder with documents.parquet")
    parser.add_argument(
        "output", help="a new folder for the sequences, one Parquet row each"
    )
    args = parser.parse_args()
    build_sequences(run(build_session("corpus pipeline"), args.data_dir)).write.parquet(
        args.output
    )
