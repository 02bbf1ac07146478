"""Exact Jaccard similarity join on word shingles, and clustering of the resulting near duplicates.

Identical texts are deduplicated into one shingle set. Equal-sized sets that differ only in shingles unique to them,
such as templated pages, share one representative. Candidate sets are grouped by their most frequent prefix shingle
and partitioned into tiles of bounded size. Each tile is self-joined, and each pair of tiles is joined on the sets that
share a prefix shingle, so every similar pair is compared exactly once. These joins use signature trees and emit only
each set's link count and one set it is connected to, never the pairs themselves.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimstar.functions.values import quoted
from claimstar.llm.corpus import (
    has_words,
    read_corpus_table,
    unique_column_name,
    text_digest,
)
from claimstar.llm.shingle_sets import shingle_sets
from claimstar.llm.signature_tree import Level, similar_sets, token_bitmaps
from claimstar.operators.components import connected_components
from claimstar.operators.lookup import skew_join
from claimstar.session import get_shuffle_partitions
from claimstar.storage.scratch import (
    materialize,
    materialize_with_cleanup,
    materialize_with_aggregate,
)

SHINGLE_WORDS = 5
MIN_JACCARD_PERCENT = 75
# Clusters above these limits are split into multiple tiles, which are joined pairwise.
TILE_SHINGLES = 1 << 18
TILE_SETS = 1 << 10
# Skewed clusters, with over one shuffle partition's share of all pairs, are also split, down to this many sets a tile.
SMALLEST_TILE_SETS = 96


def similarity_classes(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_JACCARD_PERCENT
) -> DataFrame:
    """Cluster near duplicates, returning each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

    Each document is represented by its distinct ``width``-word shingles, with ASCII letters lowercased; a shorter
    text yields one shingle. Two rows are linked if their Jaccard similarity is at least ``percent``. ``component_id``
    is the smallest id in the row's connected component, including its own. Shingles are compared by 64-bit hashes.

    A null or blank text has an empty set and no links. Duplicate rows are linked to each other. A null id is used as
    ``component_id`` only if the component has no other id. Only ``doc_id`` and ``text`` are read.
    """
    clusters = _cluster_texts(docs, width, percent)
    digests = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_digest().alias("digest")
    )
    return skew_join(
        materialize(digests, "digests"), clusters, ["digest"], spread_by=["doc_id"]
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "IF(size = 0, doc_id, leader.first_id) AS component_id",
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_JACCARD_PERCENT
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`similarity_classes` component, preserving all columns.

    Null or blank texts are never near duplicates. Rows with the same id and text are deduplicated by keeping the
    first when ordered by the remaining columns.
    """
    key, rank, is_leader = (
        unique_column_name(docs, name) for name in ("identity", "rank", "is_leader")
    )
    leaders = _cluster_texts(docs, width, percent).filter(
        "size > 0 AND digest = leader.digest"
    )
    leaders = leaders.select(
        F.struct("digest", F.col("first_id").alias("id")).alias(key),
        F.lit(True).alias(is_leader),
    )
    dedup_key = F.struct(
        text_digest().alias("digest"), F.col("doc_id").cast("bigint").alias("id")
    )
    tiebreakers = (
        F.col(quoted(name)).cast("string").asc_nulls_last()
        for name in docs.columns
        if name != "text"
    )
    dedup_window = Window.partitionBy(key).orderBy(*tiebreakers)
    ranked = docs.withColumn(key, dedup_key).withColumn(
        rank, F.row_number().over(dedup_window)
    )
    flagged = ranked.filter(F.col(rank) == 1).join(leaders, key, "left")
    return flagged.filter(F.col(is_leader) | ~has_words()).drop(key, rank, is_leader)


def _cluster_texts(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each distinct text's ``digest``, ``first_id``, ``size``, ``n_links`` and component ``leader``."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive and percent from 1 to 100")
    spark = docs.sparkSession

    def build_clusters() -> DataFrame:
        sets = materialize_with_cleanup(
            spark, "shingle-sets", lambda: shingle_sets(docs, width, percent)
        )
        links = materialize(
            _links(sets.filter("shared IS NOT NULL"), percent), "set-links"
        )
        components = connected_components(
            links.filter("set_id != root_id").selectExpr("set_id AS a", "root_id AS b")
        )
        sets = sets.drop("shared", "prefix").withColumn(
            "own", F.expr("struct(first_id IS NULL, first_id, digest)")
        )
        degrees = links.groupBy("set_id").agg(F.sum("links").alias("links"))
        nodes = (
            components.toDF("set_id", "piece")
            .join(degrees, "set_id")
            .join(sets.select("set_id", "own"), "set_id")
        )
        nodes = materialize(nodes, "linked-sets")
        leaders = nodes.groupBy("piece").agg(F.min("own").alias("leader"))
        linked_sets = skew_join(
            nodes.drop("own"), leaders, ["piece"], spread_by=["set_id"]
        )
        return sets.join(linked_sets, "set_id", "left").selectExpr(
            "digest",
            "first_id",
            "size",
            "IF(size = 0, 0, copies - 1 + coalesce(links, 0)) AS n_links",
            "coalesce(leader, own) AS leader",
        )

    return materialize_with_cleanup(spark, "similarity-classes", build_clusters)


def _assign_tiles(sets: DataFrame) -> DataFrame:
    """Assign a ``tile`` to each set that shares a prefix shingle with another, and drop the rest."""
    postings = sets.selectExpr(
        "set_id",
        f"greatest(size, {TILE_SHINGLES // TILE_SETS}) AS weight",
        "explode(prefix) AS shingle",
    )
    shingle_counts = postings.groupBy("shingle").count().filter("count > 1")
    set_anchors = (
        skew_join(postings, shingle_counts, ["shingle"], "inner", spread_by=["set_id"])
        .groupBy("set_id", "weight")
        .agg(F.max(F.struct("count", "shingle"))["shingle"].alias("anchor"))
    )
    set_anchors = materialize(set_anchors, "anchored-sets")
    clusters = set_anchors.groupBy("anchor").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("sets")
    )
    clusters, n_pairs = materialize_with_aggregate(
        clusters, "clusters", F.sum(F.pow("sets", 2) / 2)
    )
    sets_per_tile = max(
        math.sqrt((n_pairs or 0) / get_shuffle_partitions(sets.sparkSession)),
        SMALLEST_TILE_SETS,
    )
    tile_count_expr = f"greatest(weight div {TILE_SHINGLES} + 1, sets div {int(sets_per_tile)}) AS tiles"
    clusters = clusters.selectExpr("anchor", tile_count_expr)
    tiles = skew_join(set_anchors, clusters, ["anchor"], spread_by=["set_id"])
    return sets.join(
        tiles.selectExpr(
            "set_id", "xxhash64(anchor, pmod(xxhash64(set_id), tiles)) AS tile"
        ),
        "set_id",
    )


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Return edges from ``set_id`` to ``root_id``. Summing ``links`` per set gives its links to other texts.

    Sets with the same size and shared shingles form an equivalence class (``kind``): they link to the same outside
    sets, and either all or none of them link to each other.
    """
    sets = sets.withColumn("kind", F.struct("size", F.unhex(F.sha2("shared", 256))))
    is_similar_expr = f"octet_length(shared) div 8 * {100 + percent} >= size * {2 * percent} AS is_alike"
    members = materialize(
        sets.selectExpr("set_id", "copies", "kind", is_similar_expr), "set-kinds"
    )
    classes = members.groupBy("kind").agg(
        F.min("set_id").alias("first"), F.sum("copies").alias("all_copies")
    )
    representatives = sets.drop("copies").join(
        classes.selectExpr("first AS set_id", "all_copies AS copies"), "set_id"
    )
    tile_edges = materialize(_compare_tile_pairs(representatives, percent), "meetings")
    degrees = tile_edges.groupBy(F.col("set_id").alias("first")).agg(
        F.sum("links").alias("outside")
    )
    class_edges = skew_join(
        members, classes.join(degrees, "first", "left"), ["kind"], spread_by=["set_id"]
    ).selectExpr(
        "set_id",
        "first AS root_id",
        "coalesce(outside, 0) + IF(is_alike, all_copies - copies, 0) AS links",
    )
    return class_edges.filter("links > 0").union(
        tile_edges.withColumn("links", F.lit(0))
    )


def _compare_tile_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Return a row per tile pair and matched set, with its count of similar documents (``links``) and a ``root_id``."""
    sets = materialize(
        _assign_tiles(sets.select("set_id", "copies", "size", "shared", "prefix")),
        "tiled-sets",
    )
    postings = sets.selectExpr("set_id", "explode(prefix) AS shingle")
    tile_index = sets.selectExpr(
        "tile AS other_tile", "explode(prefix) AS shingle"
    ).distinct()
    matches = skew_join(
        postings, tile_index, ["shingle"], "inner", spread_by=["set_id"]
    ).select("set_id", "other_tile")
    pair_rows = sets.drop("prefix").join(matches.distinct(), "set_id")
    pair_rows = pair_rows.withColumns(
        {"low": F.least("tile", "other_tile"), "high": F.greatest("tile", "other_tile")}
    )
    return pair_rows.groupBy("low", "high").applyInArrow(
        lambda tile_pair: _join_tiles(tile_pair, percent),
        "set_id bigint, root_id bigint, links bigint",
    )


def _join_tiles(tile_pair: pa.Table, percent: int) -> pa.Table:
    tile_pair = tile_pair.sort_by([("tile", "ascending"), ("size", "ascending")])
    ids, sizes, copies, tiles = (
        tile_pair[name].to_numpy() for name in ("set_id", "size", "copies", "tile")
    )
    bitmaps = token_bitmaps(
        [np.frombuffer(shared, np.uint64) for shared in tile_pair["shared"].to_pylist()]
    )
    split = np.count_nonzero(tiles == tiles[0])
    left, right = (
        Level(bitmaps[side], sizes[side], sizes[side])
        for side in (slice(split), slice(split, None))
    )
    if split == len(ids):
        a, b = similar_sets(left, None, percent)
    else:
        a, b = similar_sets(left, right, percent)
        b = b + split
    links = (
        np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    ).astype(np.int64)
    return pa.table(
        {"set_id": ids, "root_id": _min_component_ids(ids, a, b), "links": links}
    ).filter(links > 0)


def _min_component_ids(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    roots = ids.copy()
    while np.any(roots[a] != roots[b]):
        np.minimum.at(roots, a, roots[b])
        np.minimum.at(roots, b, roots[a])
    return roots


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate cluster and link count of every document."""
    return similarity_classes(read_corpus_table(spark, data_dir))
