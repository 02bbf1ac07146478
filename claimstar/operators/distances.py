"""Multi-source shortest paths: the distance from every node to its nearest source.

Advancing one hop per Spark job would take as many jobs as the longest path has edges. Instead the graph
is partitioned into bounded subgraphs of nearby nodes, distances propagate through each subgraph within a
task, and another job is needed only where a shortest path crosses a subgraph boundary.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimstar.operators.components import connected_components
from claimstar.operators.lookup import skew_join, materialize_if_large
from claimstar.session import get_shuffle_partitions
from claimstar.storage.scratch import (
    materialize,
    materialize_with_cleanup,
    materialize_with_aggregate,
)

LINKS_PER_PIECE = 200_000


def nearest_sources(
    links: DataFrame, sources: DataFrame, links_per_piece: int = LINKS_PER_PIECE
) -> DataFrame:
    """Return each ``node`` in or reachable from ``sources``, with its ``distance`` and nearest ``source``.

    ``links`` is an undirected edge list (``a``, ``b``). Ties are broken by the smaller source.
    """
    subgraphs = materialize_with_cleanup(
        links.sparkSession,
        "pieces",
        lambda: connected_components(links, links_per_piece),
    )
    edges = skew_join(links, subgraphs.toDF("a", "piece"), ["a"], spread_by=["b"])
    edges = skew_join(
        edges,
        subgraphs.toDF("b", "other_piece"),
        ["b"],
        sample_from=links,
        spread_by=["a"],
    )
    edges, (edge_count, boundary_edge_count) = materialize_with_aggregate(
        edges,
        "placed-links",
        F.expr("struct(count(*), count_if(piece != other_piece))"),
    )
    internal_edges = edges.filter("piece = other_piece").select("piece", "a", "b")
    boundary_edges = edges.filter("piece != other_piece").selectExpr(
        "stack(2, a, b, b, a) AS (node, neighbour)"
    )

    # Small subgraphs share a task. Use enough groups that each holds about links_per_piece edges.
    num_groups = max(
        get_shuffle_partitions(links.sparkSession), edge_count // links_per_piece
    )

    def propagate_distances(offers: DataFrame, local_edges: DataFrame) -> DataFrame:
        group_id = F.pmod(F.xxhash64("piece"), F.lit(num_groups))
        grouped_labels, grouped_edges = (
            df.withColumn("group", group_id).groupBy("group")
            for df in (offers, local_edges)
        )
        return grouped_labels.cogroup(grouped_edges).applyInArrow(
            _run_local_dijkstra, offers.drop("piece").schema
        )

    source_labels = sources.distinct().selectExpr(
        "node", "0 AS distance", "node AS source"
    )
    new_labels = propagate_distances(
        source_labels.join(subgraphs, "node"), internal_edges
    )
    if not boundary_edge_count:
        return new_labels.union(source_labels.join(subgraphs, "node", "left_anti"))

    # Each iteration writes labels for the active subgraphs only. A node's best label is resolved on read.
    labels = source_labels
    while True:
        new_labels = materialize(new_labels, "reached")
        labels = labels.union(new_labels)
        candidates = skew_join(
            boundary_edges, new_labels, ["node"], "inner"
        ).selectExpr("neighbour", "distance + 1", "source")
        candidates = materialize_if_large(
            _select_nearest(candidates.toDF(*labels.columns)), "crossing-labels"
        )
        current_best = _select_nearest(labels.join(candidates, "node", "left_semi"))
        current_best = current_best.selectExpr(
            "node", "struct(distance, source) AS known"
        )
        improved = candidates.join(current_best, "node", "left").filter(
            "known IS NULL OR struct(distance, source) < known"
        )
        frontier, frontier_size = materialize_with_aggregate(
            improved.drop("known").join(subgraphs, "node"), "offers", F.count("*")
        )
        if not frontier_size:
            return _select_nearest(labels)
        active_subgraphs = materialize_if_large(
            frontier.select("piece").distinct(), "active-pieces"
        )
        new_labels = propagate_distances(
            frontier,
            skew_join(internal_edges, active_subgraphs, ["piece"], "left_semi"),
        )


def _select_nearest(labels: DataFrame) -> DataFrame:
    return (
        labels.groupBy("node")
        .agg(F.min(F.struct("distance", "source")).alias("best"))
        .select("node", "best.*")
    )


def _run_local_dijkstra(offers: pa.Table, links: pa.Table) -> pa.Table:
    """Run multi-source Dijkstra over one group of subgraphs, starting from the distance labels in ``offers``."""
    neighbours = defaultdict(list)
    for a, b in zip(links["a"].to_pylist(), links["b"].to_pylist()):
        neighbours[a].append(b)
        neighbours[b].append(a)
    heap = sorted(
        zip(*(offers[name].to_pylist() for name in ("distance", "source", "node")))
    )
    settled = {}
    while heap:
        distance, source, node = heapq.heappop(heap)
        if node not in settled:
            settled[node] = {"node": node, "distance": distance, "source": source}
            for neighbour in neighbours[node]:
                heapq.heappush(heap, (distance + 1, source, neighbour))
    return pa.Table.from_pylist(
        list(settled.values()), offers.select(["node", "distance", "source"]).schema
    )
