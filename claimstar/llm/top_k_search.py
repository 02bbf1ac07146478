"""Exact top-k maximum inner product search.

Queries and vectors are hash-partitioned into blocks of bounded size, independently of their values. A dual-tree
search runs on every pair of query block and vector block, and only each query's top k per pair are merged. The trees
prune work when the vectors have low intrinsic dimensionality. Without that structure no exact method can prune, and
the cost is one matrix multiplication per block pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimstar.llm.corpus import read_corpus_table
from claimstar.llm.cover_tree import NO_SCORE, TopKSearch
from claimstar.storage.scratch import materialize_with_aggregate

BLOCK_ROWS = 8_192
SCALE = 256
# Squared norms must not overflow a double. Any scaled float32 value is far below this limit.
MAX_COMPONENT = 1e100


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int, scale: int = SCALE
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as ``query_id``, ``rank`` (one-based), ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each component x is quantized to
    floor(scale * x), so scores are exact integers, clamped to the 64-bit range. Vectors with the query's own id
    are excluded, and ties are broken by the smaller id.

    Rows are dropped if their id or vector is null, or if a component is null, non-finite or larger in magnitude than
    ``MAX_COMPONENT``. Shorter vectors are zero-padded. Inputs are not deduplicated: each duplicate query gets its
    own results, and each duplicate vector is a separate candidate.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, num_query_blocks = _assign_blocks(queries, "query_block")
    vectors, num_vector_blocks = _assign_blocks(vectors, "vector_block")
    replicated_queries = queries.withColumn(
        "vector_block", F.explode(F.sequence(F.lit(0), F.lit(num_vector_blocks - 1)))
    )
    replicated_vectors = vectors.withColumn(
        "query_block", F.explode(F.sequence(F.lit(0), F.lit(num_query_blocks - 1)))
    )
    block_pairs = replicated_queries.groupBy("query_block", "vector_block").cogroup(
        replicated_vectors.groupBy("query_block", "vector_block")
    )
    candidates = block_pairs.applyInArrow(
        lambda query_block, vector_block: _search(query_block, vector_block, k, scale),
        "row bigint, query_id bigint, vec_id bigint, score bigint",
    )
    rank = F.row_number().over(
        Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _assign_blocks(rows: DataFrame, block: str) -> tuple[DataFrame, int]:
    """Return the valid rows, each with a unique ``row`` id and a block number, and the number of blocks."""
    rows = rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding")
    valid_rows = rows.filter(
        f"vec_id IS NOT NULL AND forall(embedding, x -> abs(double(x)) <= {MAX_COMPONENT})"
    )
    numbered, row_count = materialize_with_aggregate(
        valid_rows.withColumn("row", F.monotonically_increasing_id()),
        block,
        F.count("*"),
    )
    num_blocks = row_count // BLOCK_ROWS + 1
    return (
        numbered.withColumn(block, F.pmod(F.hash("row"), F.lit(num_blocks))),
        num_blocks,
    )


def _search(queries: pa.Table, vectors: pa.Table, k: int, scale: int) -> pa.Table:
    if not (len(queries) and len(vectors)):
        return pa.table(
            dict.fromkeys(("row", "query_id", "vec_id", "score"), np.empty(0, np.int64))
        )
    dim = max(
        pc.max(pc.list_value_length(table["embedding"])).as_py()
        for table in (queries, vectors)
    )
    query_matrix, vector_matrix = (
        _quantize_embeddings(table["embedding"], dim, scale)
        for table in (queries, vectors)
    )
    search = TopKSearch(
        query_matrix,
        queries["vec_id"].to_numpy(),
        vector_matrix,
        vectors["vec_id"].to_numpy(),
        k,
    )
    hit_indices = np.nonzero(search.scores != NO_SCORE)
    query_rows = (
        queries.select(["row", "vec_id"])
        .take(search.order[hit_indices[0]])
        .rename_columns(["row", "query_id"])
    )
    return query_rows.append_column("vec_id", [search.ids[hit_indices]]).append_column(
        "score", [search.scores[hit_indices]]
    )


def _quantize_embeddings(
    embeddings: pa.ChunkedArray, dim: int, scale: int
) -> np.ndarray:
    padded = np.zeros((len(embeddings), dim))
    value_mask = np.arange(dim) < pc.list_value_length(embeddings).to_numpy()[:, None]
    padded[value_mask] = pc.list_flatten(embeddings).to_numpy()
    return np.floor(scale * padded)


def cover_tree_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five matches by inner product for every embedding whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return top_inner_products(embeddings.filter("vec_id % 50 = 0"), embeddings, 5)
