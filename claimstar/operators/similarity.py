"""Similarity self-join: find all string pairs within edit distance 2 without a cross join.

Each string is split into segments. Two edits affect at most two segments, so similar strings match on
everything outside some pair of segments. Each string is indexed by a hash of what remains after masking
each pair of segments, and probes the index with the hashes of the strings it could be an edit of. Only
strings that share a bucket are compared, and no pair within two edits is missed.

Three segments are enough for typical names. Strings that share most of their characters can land in an
oversized bucket. These are re-indexed with twice as many segments, so that less of each string is masked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimstar.operators.lookup import skew_join, materialize_if_large
from claimstar.storage.scratch import materialize, materialize_with_aggregate

MAX_DISTANCE = 2
INITIAL_SEGMENTS = 3

# A bucket is oversized when its row count exceeds this factor times the squared segment count. Up to that
# threshold, comparing its strings is cheaper than re-indexing them.
CROWDING = 8

# Length changes two edits can make to the first and second masked segments without shortening the string.
_GROWTHS = [(0, 0), (1, -1), (-1, 1), (1, 0), (0, 1), (2, 0), (1, 1), (0, 2)]


def similar_pairs(
    df: DataFrame, block_col: str, text_col: str, normalized_text: Column
) -> DataFrame:
    """Find pairs of distinct strings that share ``block_col`` and are within two edits on ``normalized_text``.

    Returns ``<block_col>``, ``<text_col>_a`` (sorts first), ``<text_col>_b`` and their Levenshtein ``distance``.
    """
    texts = df.select(
        F.col(block_col).alias("block"),
        F.col(text_col).alias("text"),
        normalized_text.alias("form"),
    )
    texts = materialize_if_large(texts.distinct(), "distinct-texts")
    # Most blocks contain a single string and do not need to be indexed.
    candidate_blocks = (
        texts.groupBy("block").count().filter("count > 1").select("block")
    )
    probes = pending = materialize(
        skew_join(texts, candidate_blocks, ["block"], "left_semi", spread_by=["text"]),
        "texts",
    )
    num_segments, matches = INITIAL_SEGMENTS, []
    while True:
        indexed = _assign_buckets(pending, num_segments, [(0, 0)])
        oversized = (
            indexed.groupBy("bucket")
            .count()
            .filter(F.col("count") > CROWDING * num_segments**2)
            .select("bucket")
        )
        oversized, oversized_count = materialize_with_aggregate(
            oversized, "crowded-buckets", F.count("*")
        )
        if not oversized_count:
            matches.append(_find_matches(indexed, probes, num_segments))
            break
        deferred = (
            skew_join(indexed, oversized, ["bucket"], "left_semi")
            .drop("bucket")
            .distinct()
        )
        deferred = materialize(deferred, "crowded-texts")
        ready = pending.join(deferred, ["block", "text"], "left_anti")
        matches.append(
            _find_matches(
                _assign_buckets(ready, num_segments, [(0, 0)]), probes, num_segments
            )
        )
        probes = materialize(
            skew_join(
                probes, deferred.select("block").distinct(), ["block"], "left_semi"
            ),
            "seekers",
        )
        pending, num_segments = deferred, num_segments * 2
    return (
        reduce(DataFrame.union, matches)
        .distinct()
        .toDF(block_col, f"{text_col}_a", f"{text_col}_b", "distance")
    )


def _assign_buckets(
    texts: DataFrame, num_segments: int, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Expand each string to the ``bucket`` of every string it could be an edit of, given ``length_deltas``."""
    offsets_sql = ", ".join(
        f"struct({first} AS shift, {first + second} AS growth)"
        for first, second in length_deltas
    )

    def boundary(segment: str) -> str:
        return f"CAST(({segment}) * size div {num_segments} AS INT)"

    prefix = f"substr(form, 1, {boundary('first')})"
    middle = f"substr(form, {boundary('first + 1')} + shift + 1, {boundary('second')} - {boundary('first + 1')})"
    suffix = f"substr(form, {boundary('second + 1')} + growth + 1)"
    return (
        texts.selectExpr("*", f"inline(array({offsets_sql}))")
        .selectExpr(
            "*",
            "CAST(length(form) AS BIGINT) - growth AS size",
            f"explode(sequence(0, {num_segments - 2})) AS first",
        )
        .selectExpr("*", f"explode(sequence(first + 1, {num_segments - 1})) AS second")
        .selectExpr(
            "block",
            "text",
            "form",
            f"xxhash64(block, size, first, second, {prefix}, {middle}, {suffix}) AS bucket",
        )
    )


def _find_matches(
    indexed: DataFrame, probes: DataFrame, num_segments: int
) -> DataFrame:
    probe_buckets = _assign_buckets(probes, num_segments, _GROWTHS).toDF(
        "block", "other", "other_form", "bucket"
    )
    # Force a sort-merge join: Spark estimates both sides from their small pre-explode size and might broadcast one.
    candidates = probe_buckets.join(indexed.hint("merge"), ["bucket", "block"]).filter(
        "text != other"
    )
    distances = candidates.select(
        "block",
        F.least("text", "other"),
        F.greatest("text", "other"),
        F.levenshtein("form", "other_form", MAX_DISTANCE).alias("distance"),
    )
    return distances.filter("distance >= 0")
