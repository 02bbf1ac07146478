"""Test top-k search against brute-force integer inner products, and cover tree structure and pruning."""

import math
from operator import mul

import numpy as np
from pyspark.sql import functions as F

from claimstar.llm import top_k_search
from claimstar.llm.corpus import read_corpus_table
from claimstar.llm.cover_tree import CoverTree, TopKSearch
from claimstar.llm.top_k_search import cover_tree_search, top_inner_products
from tests.support import create_df, sort_rows, collect_rows


def brute_force(queries, vectors, k: int) -> list[tuple]:
    def quantize_valid_vectors(rows) -> list[tuple]:
        return [
            (vec_id, [math.floor(256 * x) for x in vector])
            for vec_id, vector in rows
            if vec_id is not None
            and vector is not None
            and all(x is not None and math.isfinite(x) for x in vector)
        ]

    results, vectors = [], quantize_valid_vectors(vectors)
    for query_id, query in quantize_valid_vectors(queries):
        scores = (
            (sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        top_k = sorted(
            (-max(min(score, 2**63 - 1), 1 - 2**63), vec_id) for score, vec_id in scores
        )[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return sort_rows(results)


def embeddings(spark, rows):
    return create_df(spark, "vec_id bigint, embedding array<double>", rows)


def test_every_node_covers_its_points_and_shares_its_centre_with_its_first_child():
    points = np.random.default_rng(0).integers(-9, 9, (500, 3)).astype(float)
    tree = CoverTree(points)
    assert sorted(tree.order) == list(range(500))
    for node, (start, stop) in enumerate(zip(tree.start, tree.stop)):
        assert (
            np.linalg.norm(tree.points[start:stop] - tree.points[start], axis=1).max()
            == tree.radius[node]
        )
        children, _ = tree.children(np.array([node]))
        assert stop - start == 1 or [*tree.start[children], stop] == [
            start,
            *tree.stop[children],
        ]


def test_search_prunes_most_candidates_in_low_dimensions():
    rng = np.random.default_rng(0)
    queries, vectors = (
        np.floor(rng.normal(size=(count, 3)) * 256) for count in (1000, 8000)
    )
    search = TopKSearch(queries, np.full(1000, -1), vectors, np.arange(8000), 5)
    assert np.array_equal(
        search.ids,
        np.argsort(-queries[search.order] @ vectors.T, axis=1, kind="stable")[:, :5],
    )
    assert search.scored < 0.15 * 1000 * 8000


def test_matches_brute_force_on_ties_duplicates_and_edge_cases(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(top_k_search, "BLOCK_ROWS", 70)
    rng = np.random.default_rng(0)
    edge_cases = [
        None,
        [],
        [0.0] * 4,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf],
        [0.5],
        [0.1] * 9,
    ]
    large_norm_vectors = [
        [1e6 + 0.3, -1e6, 7.0],
        [1e6, 1e6 + 0.7, 3.1],
        [3e38, 1.0],
        [-3e38, 1.0],
    ]
    vectors = [
        *(rng.integers(-3, 4, (200, 4)) / 256).tolist(),
        *[[0.01, 0.01, -0.001, 0.0]] * 100,
        *edge_cases,
        *large_norm_vectors,
    ]
    rows = [*enumerate(vectors, -10), (None, [9.0]), (5, vectors[15]), (6, [2.0, 2.0])]
    df = embeddings(spark, rows).withColumns(
        {name: F.lit("old") for name in ("row", "score", "query_block")}
    )
    assert collect_rows(top_inner_products(df, df, 5)) == brute_force(rows, rows, 5)


def test_handles_fewer_than_k_vectors_and_empty_input(spark):
    df = embeddings(spark, [(0, [1.0]), (1, [-1.0])])
    assert collect_rows(top_inner_products(df, df, 5)) == [
        (0, 1, 1, -65536),
        (1, 1, 0, -65536),
    ]
    assert not top_inner_products(df, df.limit(0), 5).collect()
    assert not top_inner_products(df.limit(0), df, 5).collect()
    assert not top_inner_products(
        df.filter("vec_id = 0"), df.filter("vec_id = 0"), 5
    ).collect()


def test_matches_brute_force_on_sample_embeddings(spark, sample_dir):
    rows = collect_rows(
        read_corpus_table(spark, sample_dir, "embeddings").select("vec_id", "embedding")
    )
    queries = [row for row in rows if row[0] % 50 == 0]
    assert collect_rows(cover_tree_search(spark, sample_dir)) == brute_force(
        queries, rows, 5
    )
