"""Jobs that update or delete previously loaded rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstar.functions.dates import known_day
from claimstar.functions.text import normalize_name
from claimstar.functions.values import amount, known, present
from claimstar.operators.components import connected_components
from claimstar.operators.lookup import skew_join
from claimstar.operators.similarity import similar_pairs
from claimstar.plans.loading.batches import (
    DELIVERIES,
    has_invalid_amount,
    split_by_year,
)
from claimstar.plans.loading.extracts import EXTRACT_LINEAGE, get_or_load_warehouse
from claimstar.sources.extracts import (
    cover_key_columns,
    select_non_null,
    read_extracts,
    read_table,
    union_extracts,
)
from claimstar.sources.layouts import OPENINGS
from claimstar.storage.scratch import materialize, materialize_with_cleanup
from claimstar.storage.tables import KeyedTable, TableSet
from claimstar.warehouse.conform import select_source_rows, is_unknown
from claimstar.warehouse.facts import count_key_references
from claimstar.warehouse.members import is_unknown_entry_expr
from claimstar.warehouse.model import FACT_TABLE, INSURED, POLICY
from claimstar.warehouse.star import KEY_MAP, Warehouse, remove_members

CURRENT_COVERS = "current_covers"


def backfill_unknown_policies(
    extracts: Mapping[str, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Reassign facts from the unknown policy to their claim's policy, if the claim has exactly one known policy.

    Facts include the claim key, so this is a join on claim, and only files containing affected facts are
    rewritten. Returns the ``source``, ``row_no`` and ``claim`` of the updated facts.
    """
    source_rows = union_extracts(
        extracts, ["numesini", "numpolice"], {"sinistre": "numesini"}
    )
    tables = warehouse.tables()
    policies = tables.read(POLICY.table)
    unknown_id = policies.filter(is_unknown(POLICY)).select("id").scalar()
    unambiguous_policies = (
        select_non_null(
            source_rows,
            {"claim": known("numesini"), "numero_police": known("numpolice")},
        )
        .groupBy("claim")
        .agg(
            F.min("numero_police").alias("numero_police"),
            F.max("numero_police").alias("other"),
        )
        .filter("numero_police = other")
        .join(policies, "numero_police")
    )
    updates = unambiguous_policies.select(
        "claim", unknown_id.alias("fk_police"), F.col("id").alias("new_id")
    )
    updates = materialize(updates, "repairs")
    affected_facts = skew_join(
        tables.read(FACT_TABLE), updates, ["claim", "fk_police"], "left_semi"
    )
    _update_foreign_keys(tables, updates, "fk_police")
    tables.commit()
    return affected_facts.select("source", "row_no", "claim")


def _update_foreign_keys(
    tables: TableSet, updates: DataFrame, foreign_key: str
) -> None:
    """Set a foreign key to ``new_id`` in matching facts, using the other columns of ``updates`` as the join key."""
    keys = updates.drop("new_id")

    def apply_updates(facts: DataFrame) -> DataFrame:
        return skew_join(facts, updates, keys.columns).withColumn(
            foreign_key, F.coalesce("new_id", foreign_key)
        )

    tables.update(FACT_TABLE, keys, apply_updates)


def unknown_policy_backfill(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Backfill facts that reference the unknown policy and return them with their updated policy.

    An empty warehouse is loaded with the extracts first.
    """
    warehouse = get_or_load_warehouse(spark, data_dir, location)
    updated = backfill_unknown_policies(read_extracts(spark, data_dir), warehouse).toDF(
        *EXTRACT_LINEAGE, "claim"
    )
    return updated.join(
        warehouse.view(POLICY.keys, **EXTRACT_LINEAGE), list(EXTRACT_LINEAGE)
    )


def withdraw_deliveries(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Delete deliveries, keyed by (``source``, ``received_on``), and the dimension members this leaves orphaned.

    Uses a single commit. Unknown members are retained, and a withdrawn delivery can be reloaded. Returns each member
    referenced by a deleted fact, with its removed and remaining reference counts and whether it was ``deleted``.
    """
    tables = warehouse.tables()
    deliveries = materialize(
        deliveries.select("source", "received_on").distinct(), "withdrawn-deliveries"
    )
    flagged_facts = skew_join(
        tables.read(FACT_TABLE),
        deliveries.withColumn("withdrawn", F.lit(True)),
        deliveries.columns,
    )
    ref_counts = (
        count_key_references(flagged_facts, "withdrawn")
        .groupBy("dimension", "id")
        .agg(
            F.expr("sum(IF(withdrawn, fact_refs, 0)) AS refs_removed"),
            F.expr("sum(IF(withdrawn, 0, fact_refs)) AS refs_left"),
        )
    )
    affected_members = (
        ref_counts.filter("refs_removed > 0")
        .join(tables.read(KEY_MAP), ["dimension", "id"])
        .selectExpr(
            "id",
            "dimension",
            "coalesce(string(day), key_1) AS member_key",
            "key_2 AS member_key_2",
            "refs_removed",
            "refs_left",
            f"refs_left = 0 AND NOT {is_unknown_entry_expr()} AS deleted",
        )
    )
    affected_members = materialize(affected_members, "affected-members")
    tables.delete(FACT_TABLE, deliveries)
    tables.delete(
        DELIVERIES, deliveries.selectExpr("source", "string(received_on) AS section")
    )
    remove_members(tables, affected_members.filter("deleted"))
    tables.commit()
    return affected_members.drop("id")


def delivery_withdrawal(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Withdraw deliveries that contain an invalid amount and return the affected dimension members.

    An empty warehouse is loaded with the extracts first.
    """
    invalid_rows = select_source_rows(read_extracts(spark, data_dir)).filter(
        has_invalid_amount()
    )
    return withdraw_deliveries(
        get_or_load_warehouse(spark, data_dir, location), invalid_rows
    )


def merge_insured_members(warehouse: Warehouse) -> DataFrame:
    """Merge insured members that share a license plate and whose names match transitively within edit distance 2.

    Each cluster's survivor is the member with the most facts, with ties broken by smallest name. The other members'
    facts are reassigned to it in one commit. A later load containing a merged spelling recreates that member.
    Returns the clustered members with their ``survivor_name`` and their fact counts before and after the merge.
    """

    def count_facts(facts: DataFrame, alias: str) -> DataFrame:
        return facts.groupBy(F.col("fk_assure").alias("id")).agg(
            F.count("*").alias(alias)
        )

    def find_clusters() -> DataFrame:
        insured = select_non_null(
            tables.read(INSURED.table), {key: known(key) for key in INSURED.keys}, "id"
        )
        edges = similar_pairs(
            insured, "immatriculation", "nom_assure", normalize_name("nom_assure")
        )
        for side in "ab":
            ids = insured.withColumnsRenamed(
                {"nom_assure": f"nom_assure_{side}", "id": side}
            )
            edges = edges.join(ids, ["immatriculation", f"nom_assure_{side}"])
        members = connected_components(
            materialize(edges.select("a", "b"), "insured-links")
        ).toDF("id", "piece")
        members = members.join(insured, "id").join(
            count_facts(tables.read(FACT_TABLE), "facts_before"), "id", "left"
        )
        members = materialize(members.fillna(0, "facts_before"), "linked-insured")
        survivor_expr = F.expr(
            "min(struct(-facts_before, nom_assure AS survivor_name, id AS new_id)) AS best"
        )
        survivors = (
            members.groupBy("piece")
            .agg(survivor_expr)
            .select("piece", "best.survivor_name", "best.new_id")
        )
        return skew_join(members, survivors, ["piece"], spread_by=["id"])

    tables = warehouse.tables()
    clusters = materialize_with_cleanup(
        warehouse.spark, "insured-groups", find_clusters
    )
    duplicates = clusters.filter("id != new_id")
    _update_foreign_keys(
        tables, duplicates.selectExpr("id AS fk_assure", "new_id"), "fk_assure"
    )
    remove_members(
        tables, duplicates.withColumn("dimension", F.lit(INSURED.table)), [INSURED]
    )
    tables.commit()
    summary = clusters.join(
        count_facts(tables.read(FACT_TABLE), "facts_after"), "id", "left"
    ).fillna(0, "facts_after")
    return summary.select(
        "immatriculation", "nom_assure", "survivor_name", "facts_before", "facts_after"
    )


def insured_member_merge(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge insured members that are spelling variants of one person and reassign their facts to the survivor.

    An empty warehouse is loaded with the extracts first.
    """
    return merge_insured_members(get_or_load_warehouse(spark, data_dir, location))


def current_covers(spark: SparkSession, location: str | None) -> KeyedTable:
    """Return the current-state table, which keeps each cover's latest action and breaks ties by lowest row id."""
    # Bitwise NOT reverses the order of row ids and, unlike negation, cannot overflow.
    return KeyedTable(
        spark,
        location,
        CURRENT_COVERS,
        ["claim", "codegara"],
        F.expr("struct(last_action, ~row_id)"),
    )


def build_cover_states(openings: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert opening rows to cover state records for upserting into :func:`current_covers`."""
    return select_non_null(
        openings,
        cover_key_columns(openings),
        "row_id",
        known_day("date_dernier_acte").alias("last_action"),
        present("etape").alias("etape"),
        amount("mnt_reglement_p").alias("paid"),
        amount("montant_reserve_p").alias("reserve"),
        *extra_columns,
    )


def opening_snapshot_merge(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert the openings into the current covers table, one year of deliveries at a time.

    Late or replayed rows never overwrite newer state, so the merge is idempotent and independent of batch order.
    """
    states = build_cover_states(read_table(spark, data_dir, OPENINGS), "received_at")
    table = current_covers(spark, location)
    for batch in list(split_by_year(states).values()) or [states.drop("received_at")]:
        table.merge(batch)
    return table.read()
