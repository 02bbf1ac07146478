"""Graph analysis of policies that share identifiers, and of payments from agents to payees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstar.functions.values import amount, known, total
from claimstar.operators.components import connected_components
from claimstar.operators.distances import nearest_sources
from claimstar.operators.lookup import skew_join, materialize_if_large
from claimstar.operators.pagerank import bipartite_pagerank
from claimstar.operators.repeats import select_deduplicated
from claimstar.sources.extracts import select_non_null, read_table
from claimstar.sources.layouts import OPENINGS, PAYMENTS
from claimstar.storage.scratch import materialize, materialize_with_cleanup

# Phone number, national ID and license plate.
LINKING_COLUMNS = ("tele", "cin", "immatriculation_assure")
PROVEN_FRAUD = "decision_final_investigation = 'FRAUDE'"

_POLICY_PREFIX = "police:"


def _policy_nodes(openings: DataFrame, *extra_cols) -> DataFrame:
    return select_non_null(
        openings,
        {"node": F.concat(F.lit(_POLICY_PREFIX), known("police"))},
        *extra_cols,
    )


def _policy_of(node_expr: str) -> str:
    return f"substr({node_expr}, {len(_POLICY_PREFIX) + 1})"


def policy_links(openings: DataFrame) -> DataFrame:
    """Build edges from each policy (``a``) to every identifier (``b``) that it shares with another policy.

    Identifiers are modeled as nodes, so one shared by n policies produces n edges rather than n squared.
    """
    identifiers = F.array(
        *(F.concat(F.lit(f"{name}:"), known(name)) for name in LINKING_COLUMNS)
    )
    edges = (
        _policy_nodes(openings, F.explode(identifiers).alias("value"))
        .toDF("a", "b")
        .filter("b IS NOT NULL")
    )
    edges = materialize_if_large(edges.distinct(), "policy-values")
    shared_identifiers = edges.groupBy("b").count().filter("count > 1").select("b")
    return materialize(
        skew_join(edges, shared_identifiers, ["b"], "left_semi"), "policy-links"
    )


def policy_link_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group policies into connected components by shared identifiers, to detect households and fraud rings."""
    openings = read_table(spark, data_dir, OPENINGS)
    is_policy = F.col("node").startswith(_POLICY_PREFIX)
    components = materialize_with_cleanup(
        spark,
        "linked",
        lambda: connected_components(policy_links(openings)).filter(is_policy),
    )
    clusters = components.groupBy("piece").agg(
        F.min("node").alias("first"), F.count("*").alias("size")
    )
    return (
        _policy_nodes(openings)
        .distinct()
        .join(skew_join(components, clusters, ["piece"]), "node", "left")
        .selectExpr(
            f"{_policy_of('node')} AS police",
            f"{_policy_of('coalesce(first, node)')} AS cluster_id",
            "coalesce(size, 1) AS cluster_size",
        )
    )


def fraud_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest policy with proven fraud, and its distance in hops, for each policy connected to one."""
    openings = read_table(spark, data_dir, OPENINGS)
    distances = nearest_sources(
        policy_links(openings), _policy_nodes(openings.filter(PROVEN_FRAUD))
    )
    # One hop between policies spans two edges, via their shared identifier.
    return distances.filter(F.col("node").startswith(_POLICY_PREFIX)).selectExpr(
        f"{_policy_of('node')} AS police",
        "int(distance div 2) AS hops",
        f"{_policy_of('source')} AS nearest_source",
    )


def payee_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for agents and payees on their payment graph, weighted by amount paid."""
    payments = select_deduplicated(
        read_table(spark, data_dir, PAYMENTS),
        {
            "left": known("codeinte"),
            "right": known("nom_bene"),
            "amount": amount("mnt_reglement"),
        },
    )
    edges = (
        payments.filter("amount > 0")
        .groupBy("left", "right")
        .agg(total("amount").alias("weight"))
    )
    ranks = bipartite_pagerank(edges)
    return ranks.selectExpr(
        "IF(side = 'left', 'agent', 'payee') AS node_kind",
        "node AS node_name",
        "neighbours",
        "score",
    )
