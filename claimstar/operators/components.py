"""Connected components by iterative graph contraction.

Each iteration maps every node to the node with the smallest hash among itself and its neighbours, then
rewrites the edges between the remaining nodes. The graph shrinks by a constant factor each time, so even a
long path takes a logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). A high-degree node's neighbours are only aggregated or joined, never collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimstar.operators.lookup import skew_join
from claimstar.storage.scratch import materialize, materialize_with_aggregate


def connected_components(links: DataFrame, max_links: int | None = None) -> DataFrame:
    """Label every node of the undirected edge list (``a``, ``b``) with its connected component id, ``piece``.

    With ``max_links``, large components are split into subgraphs of nearby nodes, each with at most that many
    incident edges. A node whose degree exceeds the limit forms its own subgraph.
    """
    parent_mappings, self_loops = _contract(links)
    components = self_loops.select(
        "a", _piece_id(len(parent_mappings), F.col("a"), max_links)
    )
    for depth, parent_mapping in reversed(list(enumerate(parent_mappings))):
        fallback_id = _piece_id(depth, F.col("node"), max_links if depth else None)
        inherited = skew_join(
            parent_mapping,
            components.toDF("parent", "piece"),
            ["parent"],
            spread_by=["node"],
        )
        components = inherited.select(
            "node", F.coalesce("piece", fallback_id).alias("piece")
        )
    return components


def _contract(links: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Return each iteration's parent mapping and the final self-loops, whose ``links`` counts the edges merged in.

    A mapping row holds a ``node``, its number of incident original edges (``links``) and the ``parent`` it merges into.
    A node without neighbours is a complete component and has no parent.
    """
    edges = links.selectExpr("a", "b", "1L AS links")
    parent_mappings: list[DataFrame] = []
    while True:
        seed = len(parent_mappings)
        min_endpoint_expr = f"IF(a = b, NULL, IF(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)) AS winner"
        parent_expr = f"min_by(winner, xxhash64({seed}, winner)) FILTER (WHERE winner IS NOT NULL) AS parent"
        parent_mapping = materialize(
            _aggregate_nodes(
                edges.selectExpr("*", min_endpoint_expr), F.expr(parent_expr)
            ),
            "contraction",
        )
        parent_mappings.append(parent_mapping)

        parents = parent_mapping.filter("parent IS NOT NULL").select("node", "parent")
        remapped = skew_join(
            edges, parents.toDF("a", "new_a"), ["a"], "inner", spread_by=["b"]
        )
        remapped = skew_join(
            remapped,
            parents.toDF("b", "new_b"),
            ["b"],
            "inner",
            sample_from=edges,
            spread_by=["a"],
        )
        grouped = remapped.groupBy(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        edges, remaining_count = materialize_with_aggregate(
            grouped.agg(F.sum("links").alias("links")),
            "contracted-links",
            F.expr("count_if(a != b)"),
        )
        if not remaining_count:
            return parent_mappings, edges


def _aggregate_nodes(edges: DataFrame, *aggregates: Column) -> DataFrame:
    endpoints = edges.selectExpr("*", "explode(array_distinct(array(a, b))) AS node")
    return endpoints.groupBy("node").agg(F.sum("links").alias("links"), *aggregates)


def _piece_id(depth: int, node: Column, max_links: int | None) -> Column:
    """Return an id for the subgraph contracted into ``node``, or null if its edge count exceeds ``max_links``."""
    subgraph_id = F.concat(F.lit(f"{depth}:"), node.cast("string"))
    return (
        subgraph_id
        if max_links is None
        else F.when(F.col("links") <= max_links, subgraph_id)
    )
