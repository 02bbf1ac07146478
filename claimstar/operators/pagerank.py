"""PageRank on a weighted, undirected bipartite graph.

Right-side scores are determined by left-side scores, so only the left side is iterated: each iteration propagates
scores to the right and back. That map has real eigenvalues between 0 and the squared damping factor,
for which Polyak's heavy-ball method needs about a sixth as many iterations as plain power iteration.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimstar.operators.lookup import skew_join
from claimstar.session import get_shuffle_partitions
from claimstar.storage.scratch import materialize, materialize_with_aggregate

# A node's edges are salted into buckets of about this size, each joined in a separate task.
LINKS_PER_SHARE = 100_000
MAX_SWEEPS = 200


def bipartite_pagerank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute PageRank over distinct edges (``left``, ``right``, ``weight``) with positive weights.

    Returns ``side``, ``node``, ``neighbours`` and ``score``. Every score has a relative error of at most
    ``tolerance``, and the exact scores sum to 1.
    """
    links, edge_count = materialize_with_aggregate(
        links, "weighted-links", F.count("*")
    )
    endpoints = links.selectExpr(
        "stack(2, 'left', left, 'right', right) AS (side, node)",
        "CAST(weight AS DOUBLE) AS weight",
    )
    nodes = endpoints.groupBy("side", "node").agg(
        F.count("*").alias("neighbours"), F.sum("weight").alias("strength")
    )
    nodes, node_count = materialize_with_aggregate(nodes, "nodes", F.count("*"))
    teleport = (1 - damping) / max(node_count, 1)

    num_partitions = min(
        get_shuffle_partitions(links.sparkSession), edge_count // LINKS_PER_SHARE + 1
    )
    left_to_right = _cache_directed_edges(links, nodes, "left", "right", num_partitions)
    right_to_left = _cache_directed_edges(links, nodes, "right", "left", num_partitions)

    def compute_right_scores(left_scores: DataFrame) -> DataFrame:
        incoming = _rank_contributions(left_scores, left_to_right).groupBy(
            "node", "neighbours"
        )
        return incoming.agg((teleport + damping * F.sum("flow")).alias("score"))

    root = math.sqrt(1 - damping**2)
    step_size = 4 / (1 + root) ** 2
    momentum = ((1 - root) / (1 + root)) ** 2
    next_score = (
        f"score + {step_size}D * residual + {momentum}D * (score - earlier) AS score"
    )
    aggregates = [
        F.max(name).alias(name) for name in ("neighbours", "score", "earlier")
    ]
    aggregates.append(
        (teleport + damping * F.sum("flow") - F.max("score")).alias("residual")
    )

    error_bound = _error_bound(teleport, damping)
    initial_score = F.lit(teleport / (1 - damping))
    left_scores = nodes.filter("side = 'left'").select(
        "node",
        "neighbours",
        initial_score.alias("score"),
        initial_score.alias("earlier"),
    )
    try:
        for _ in range(MAX_SWEEPS):
            contributions = _rank_contributions(
                compute_right_scores(left_scores), right_to_left
            ).unionByName(left_scores, allowMissingColumns=True)
            left_state, error = materialize_with_aggregate(
                contributions.groupBy("node").agg(*aggregates), "scores", error_bound
            )
            if (error or 0) <= tolerance:
                scores = left_state.selectExpr(
                    "'left' AS side", "node", "neighbours", "score"
                )
                return materialize(
                    scores.union(
                        compute_right_scores(left_state).selectExpr("'right'", "*")
                    ),
                    "ranks",
                )
            left_scores = left_state.selectExpr(
                "node", "neighbours", next_score, "score AS earlier"
            )
        raise RuntimeError(f"scores did not settle within {MAX_SWEEPS} sweeps")
    finally:
        left_to_right.unpersist()
        right_to_left.unpersist()


def _error_bound(teleport: float, damping: float) -> Column:
    """Build an aggregate over each node's ``score`` and ``residual`` that bounds the relative error of every score.

    Residuals propagate like the teleport term, so a residual that is a fraction of that term causes at most that
    relative error. One that is a fraction of the score adds at most that fraction per iteration, until damping takes
    it below the teleport term. Combining both bounds means high-degree nodes need not converge to full precision.
    """
    decay_iterations = math.log(teleport, damping**2) + 1 + 1 / (1 - damping**2)
    return F.max(
        F.abs("residual") / (teleport / 2 + F.abs("score") / (3 * decay_iterations))
    )


def _salt_count_expr(degree_col: str) -> str:
    return f"({degree_col} div {LINKS_PER_SHARE} + 1)"


def _cache_directed_edges(
    links: DataFrame, nodes: DataFrame, origin: str, target: str, num_partitions: int
) -> DataFrame:
    """Cache the edges in one direction, partitioned by origin and salt so that iterations do not reshuffle them."""

    def get_node_stats(side: str) -> DataFrame:
        return (
            nodes.filter(F.col("side") == side)
            .drop("side")
            .toDF(side, f"{side}_neighbours", f"{side}_strength")
        )

    enriched = skew_join(links, get_node_stats(origin), [origin], spread_by=[target])
    enriched = skew_join(
        enriched,
        get_node_stats(target),
        [target],
        sample_from=links,
        spread_by=[origin],
    )
    edges = enriched.selectExpr(
        f"{origin} AS origin",
        f"pmod(xxhash64({target}), {_salt_count_expr(f'{origin}_neighbours')}) AS share",
        f"{target} AS node",
        f"{target}_neighbours AS neighbours",
        f"weight / {origin}_strength AS part",
    )
    return (
        edges.repartition(num_partitions, "origin", "share")
        .sortWithinPartitions("origin", "share")
        .persist()
    )


def _rank_contributions(scores: DataFrame, edges: DataFrame) -> DataFrame:
    replicated_scores = scores.selectExpr(
        "node AS origin",
        f"explode(sequence(0, {_salt_count_expr('neighbours')} - 1)) AS share",
        "score",
    )
    return edges.join(replicated_scores, ["origin", "share"]).selectExpr(
        "node", "neighbours", "score * part AS flow"
    )
