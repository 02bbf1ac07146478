"""Star schema warehouse stored as Parquet tables under a single location."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from claimstar.session import run_concurrently
from claimstar.sources.extracts import union_by_name
from claimstar.storage.scratch import new_scratch_location
from claimstar.storage.tables import TableSet
from claimstar.warehouse import members
from claimstar.warehouse.facts import (
    count_key_references,
    with_foreign_keys,
    with_members,
    deduplicate_new_facts,
)
from claimstar.warehouse.model import DIMENSIONS, FACT_TABLE, ROLES, Dimension

log = logging.getLogger(__name__)

KEY_MAP = "key_map"
INPUT_ORDER = ("source", "section", "row_no")


@dataclass(frozen=True)
class LoadReport:
    """Metrics for one load. ``facts_written`` can be less than ``rows_read`` only when conflicts are ignored."""

    batch: str | None
    rows_read: int = 0
    facts_written: int = 0
    new_members: Mapping[str, int] = field(default_factory=dict)
    already_loaded: bool = False


class Warehouse:
    """A star schema with seven dimensions and a fact table. A load commits its members and facts atomically.

    If ``location`` is omitted, a new warehouse is created in the scratch directory for a trial run.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = location or new_scratch_location(spark, "warehouse")

    def load(
        self,
        facts_df: DataFrame,
        batch: str | None = None,
        order: Sequence[str] = INPUT_ORDER,
        ignore_conflicts: bool = False,
        reports: Mapping[str, DataFrame] | None = None,
    ) -> LoadReport:
        """Append conformed facts and insert their new dimension members. Existing members are never updated.

        A ``batch`` that is already loaded is skipped. ``order`` determines the first fact for each key. With
        ``ignore_conflicts``, facts that already exist are skipped. ``reports`` are additional tables to
        append to in the same commit. The facts are scanned once to extract members and again to be
        written, so they should come from Parquet or another source that is cheap to read twice.
        """
        tables = self.tables()
        if batch in tables.batches:
            return LoadReport(batch, already_loaded=True)
        new_member_counts, pending_writes = _register_members(
            tables,
            _find_new_members(tables, facts_df, DIMENSIONS, order),
            DIMENSIONS,
            batch,
        )
        pending_writes |= {
            name: _with_batch(df, batch) for name, df in (reports or {}).items()
        }
        rows_read, facts_written = _write_facts(
            tables, facts_df, batch, pending_writes, ignore_conflicts
        )
        return _commit(
            tables, LoadReport(batch, rows_read, facts_written, new_member_counts)
        )

    def add_members(
        self,
        facts_df: DataFrame,
        batch: str | None = None,
        dimensions: Sequence[Dimension] = DIMENSIONS,
    ) -> dict[str, int]:
        """Commit only the new dimension members found in conformed facts. Return the insert count per dimension."""
        tables = self.tables()
        new_member_counts, pending_writes = _register_members(
            tables,
            _find_new_members(tables, facts_df, dimensions, INPUT_ORDER),
            dimensions,
            batch,
        )
        tables.append_all(pending_writes)
        tables.commit()
        return new_member_counts

    def load_in_two_steps(
        self,
        facts_df: DataFrame,
        batch: str,
        on_members_committed: Callable[[str], None] | None = None,
    ) -> LoadReport:
        """Like :meth:`load`, but commit the members first so that they survive a failure while writing the facts.

        ``on_members_committed`` is called with the batch name between the two steps.
        """
        if self.has_batch(batch):
            return LoadReport(batch, already_loaded=True)
        new_member_counts = self.add_members(facts_df, batch)
        if on_members_committed:
            on_members_committed(batch)
        tables = self.tables()
        rows_read, facts_written = _write_facts(
            tables, facts_df, batch, {}, ignore_conflicts=False
        )
        return _commit(
            tables, LoadReport(batch, rows_read, facts_written, new_member_counts)
        )

    def adopt(self, dimension_dfs: Mapping[Dimension, DataFrame]) -> None:
        """Seed the warehouse with dimensions from another system, preserving their ids and labels.

        Adopting the same dimensions again is a no-op. A dimension already populated by a load cannot be adopted.
        """
        tables = self.tables()
        batch = f"adopted {' '.join(sorted(dimension.table for dimension in dimension_dfs))}"
        if batch in tables.batches:
            return
        if existing_tables := [
            dimension.table for dimension in dimension_dfs if dimension.table in tables
        ]:
            raise ValueError(
                f"{existing_tables[0]} already has members at {self.location}"
            )
        key_map_df = union_by_name(
            members.from_dimension(df, dimension)
            for dimension, df in dimension_dfs.items()
        )
        _, pending_writes = _register_members(
            tables, members.deduplicate_key_map(key_map_df), list(dimension_dfs), batch
        )
        tables.append_all(pending_writes)
        tables.commit(batch)

    def tables(self) -> TableSet:
        """Return the current snapshot of the tables."""
        return TableSet(self.spark, self.location)

    def has_batch(self, batch: str | None) -> bool:
        """Return whether the batch's facts have been committed."""
        return batch in self.tables().batches

    def dimension(self, dimension: Dimension) -> DataFrame:
        """Read a dimension table."""
        return self.tables().read(dimension.table)

    def facts(self) -> DataFrame:
        """Read the fact table."""
        return self.tables().read(FACT_TABLE)

    def view(self, columns: Sequence[str], **lineage: str) -> DataFrame:
        """Return a denormalized view of the facts, joining only the dimensions required for ``columns``.

        ``lineage`` prepends aliased lineage columns, as in ``file_path="source"``.
        """
        tables = self.tables()
        roles = [
            role
            for role in ROLES
            if {*role.columns, *role.dimension.labels} & {*columns}
        ]
        dimension_dfs = {
            dimension: tables.read(dimension.table)
            for dimension in {role.dimension for role in roles}
        }
        denormalized_df = with_members(tables.read(FACT_TABLE), dimension_dfs, roles)
        return denormalized_df.selectExpr(
            *(f"{column} AS {alias}" for alias, column in lineage.items()), *columns
        )

    def key_map(self) -> DataFrame:
        """Read the key map: the members of all dimensions, each with the ``batch`` that inserted it."""
        return self.tables().read(KEY_MAP)

    def key_audit(self) -> DataFrame:
        """Audit referential integrity, counting ``members``, ``unused`` members and ``foreign_keys`` per dimension.

        ``broken_keys`` counts foreign keys that do not match exactly one member, and is 0 in a consistent warehouse.
        """
        tables = self.tables()
        member_dfs = (
            members.from_dimension(tables.read(dimension.table), dimension)
            for dimension in DIMENSIONS
        )
        ids_df = union_by_name(
            [
                *(df.withColumn("members", F.lit(1)) for df in member_dfs),
                count_key_references(self.facts()),
            ]
        )
        id_counts_df = ids_df.groupBy("dimension", "id").agg(
            F.count("members").alias("members"), F.sum("fact_refs").alias("refs")
        )
        return id_counts_df.groupBy("dimension").agg(
            F.sum("members").alias("members"),
            F.expr("sum(IF(refs IS NULL, members, 0)) AS unused"),
            F.expr("coalesce(sum(refs), 0) AS foreign_keys"),
            F.expr("coalesce(sum(refs) FILTER (WHERE members != 1), 0) AS broken_keys"),
        )


def remove_members(
    tables: TableSet,
    members_df: DataFrame,
    dimensions: Sequence[Dimension] = DIMENSIONS,
) -> None:
    """Delete members, given as (``dimension``, ``id``) rows, from the warehouse tables. The caller must commit."""
    delete_keys = {KEY_MAP: members_df.select("dimension", "id")}
    for dimension in dimensions:
        ids_df = members_df.filter(F.col("dimension") == dimension.table).select(
            F.col("id").alias(dimension.id)
        )
        delete_keys |= {
            dimension.table: ids_df,
            _id_overrides_table_name(dimension): ids_df,
        }
    run_concurrently(
        tables.spark,
        lambda table: tables.delete(table, delete_keys[table]),
        delete_keys,
    )


def _id_overrides_table_name(dimension: Dimension) -> str:
    return f"listed_ids/{dimension.table}"


def _with_batch(df: DataFrame, batch: str | None) -> DataFrame:
    return df.withColumn("batch", F.lit(batch).cast("string"))


def _commit(tables: TableSet, report: LoadReport) -> LoadReport:
    tables.merge_small_folders()
    tables.commit(report.batch)
    log.info("%s: %s", tables.location, report)
    return report


def _write_facts(
    tables: TableSet,
    facts_df: DataFrame,
    batch: str | None,
    extra_writes: Mapping[str, DataFrame],
    ignore_conflicts: bool,
) -> tuple[int, int]:
    """Append conformed facts and ``extra_writes`` concurrently. The facts' members must already have ids.

    Return the numbers of rows read and facts written, counted independently to detect data loss.
    """
    id_overrides = {
        dimension: tables.read(_id_overrides_table_name(dimension))
        for dimension in DIMENSIONS
        if _id_overrides_table_name(dimension) in tables
    }
    observation = None if ignore_conflicts else Observation()
    keyed_df = with_foreign_keys(facts_df, id_overrides, observation)
    if ignore_conflicts:
        keyed_df = deduplicate_new_facts(
            keyed_df, tables.read(FACT_TABLE) if FACT_TABLE in tables else None
        )
    facts_written = tables.append_all(
        {FACT_TABLE: _with_batch(keyed_df, batch), **extra_writes}
    )[FACT_TABLE]
    # A task retried upstream of a shuffle double-counts the observed rows, so recount the input on a mismatch.
    rows_read = (
        facts_written
        if observation and facts_written and observation.get["rows"] == facts_written
        else facts_df.count()
    )
    if facts_written != rows_read and not ignore_conflicts:
        raise RuntimeError(
            f"{rows_read} rows gave {facts_written} facts; did the input change during the load?"
        )
    return rows_read, facts_written


def _find_new_members(
    tables: TableSet,
    facts_df: DataFrame,
    dimensions: Sequence[Dimension],
    order: Sequence[str],
) -> DataFrame:
    key_map_df = tables.read(KEY_MAP) if KEY_MAP in tables else None
    has_id_overrides = any(
        _id_overrides_table_name(dimension) in tables for dimension in dimensions
    )
    return members.assign_new_ids(
        members.offered_members(facts_df, dimensions, order),
        key_map_df,
        has_id_overrides,
    )


def _register_members(
    tables: TableSet,
    new_members_df: DataFrame,
    dimensions: Sequence[Dimension],
    batch: str | None,
) -> tuple[dict[str, int], dict[str, DataFrame]]:
    """Append new members to the key map. Return their counts and the rows still to append, by dimension table."""
    metrics = {}
    for dimension in dimensions:
        metrics[dimension.table] = F.expr(f"count_if(dimension = '{dimension.table}')")
        metrics[_id_overrides_table_name(dimension)] = F.expr(
            f"count_if(dimension = '{dimension.table}' AND {members.is_id_override_expr()})"
        )
    existing_folders = tables.folders(KEY_MAP)
    counts = tables.append(KEY_MAP, _with_batch(new_members_df, batch), **metrics)
    inserted_df = tables.read(
        KEY_MAP, tables.folders(KEY_MAP).keys() - existing_folders.keys()
    )

    id_overrides_df = inserted_df.filter(members.is_id_override_expr())
    tables.append_all(
        {
            _id_overrides_table_name(dimension): members.to_dimension(
                id_overrides_df, dimension
            )
            for dimension in dimensions
            if counts[_id_overrides_table_name(dimension)]
        }
    )
    changed_dimensions = [
        dimension
        for dimension in dimensions
        if counts[dimension.table] or dimension.table not in tables
    ]
    return (
        {dimension.table: counts[dimension.table] for dimension in dimensions},
        {
            dimension.table: members.to_dimension(inserted_df, dimension, "batch")
            for dimension in changed_dimensions
        },
    )
