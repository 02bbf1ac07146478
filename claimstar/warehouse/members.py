"""Extract dimension members from a batch and assign their surrogate keys.

Members of all dimensions are processed in one job, as rows of a *key map*: ``dimension``, the natural key
(``day`` for dates, otherwise ``key_1`` and ``key_2``), ``label`` and ``id``.

Ids are computed from the natural key, so facts get their foreign keys without joining to any dimension.
The key's hash selects a block of sixteen ids and the member is assigned the first free one, which is
almost always the first in the block. The few exceptions, caused by hash collisions or by ids assigned
in another system, are *id overrides*, and only those require a lookup.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimstar.functions.dates import calendar_attributes
from claimstar.functions.values import UNKNOWN_LABEL
from claimstar.operators.lookup import is_small, materialize_if_large
from claimstar.warehouse.conform import is_unknown_expr, unknown_key_exprs
from claimstar.warehouse.model import DATE, DIMENSIONS, Dimension, Role

HASH_BITS = 58
SLOT_BITS = 4

# Computed ids start above any value that a database sequence generates in practice.
FIRST_COMPUTED_ID = 1 << 62

_KEY_PARTS = ["day", "key_1", "key_2"]
MEMBER = ["dimension", *_KEY_PARTS]


def computed_id_expr(key_exprs: Sequence[str] = tuple(_KEY_PARTS)) -> str:
    """Return SQL for the first id of the block that a natural key hashes to. Null key parts are ignored."""
    block_expr = (
        f"shiftrightunsigned(xxhash64({', '.join(key_exprs)}), {64 - HASH_BITS})"
    )
    return f"({FIRST_COMPUTED_ID} + shiftleft({block_expr}, {SLOT_BITS}))"


def is_id_override_expr() -> str:
    """Return a SQL predicate matching key map rows whose id differs from the one computed from their key."""
    return f"id != {computed_id_expr()}"


def is_unknown_entry_expr() -> str:
    """Return a SQL predicate matching each dimension's unknown member in the key map."""
    cases = (
        f"WHEN '{dim.table}' THEN {is_unknown_expr(dim, key_part_columns(dim))}"
        for dim in DIMENSIONS
    )
    return f"CASE dimension {' '.join(cases)} END"


def offered_members(
    facts_df: DataFrame, dimensions: Sequence[Dimension], order: Sequence[str]
) -> DataFrame:
    """Extract the distinct members referenced by conformed facts, plus the unknown members, in one pass.

    Each key takes its label from its first fact by ``order``, even if that label is null.
    """
    roles = [role for dimension in dimensions for role in dimension.roles]
    unknown_exprs = [
        _entry_struct_expr(
            dim, unknown_key_exprs(dim), dim.label and f"'{UNKNOWN_LABEL}'"
        )
        for dim in dimensions
    ]
    sort_columns = [f"place_{i}" for i in range(len(order) - 1)]

    def build_member_expr(role: Role) -> str:
        # Most labels are absent or repeat the key. Those need no ordering, so their facts aggregate to one row per key.
        needs_ordering = role.label_source not in (None, *role.sources.values())
        sort_exprs = (
            f"IF({needs_ordering}, {column}, NULL) AS {name}"
            for column, name in zip(order, [*sort_columns, "position"])
        )
        entry_expr = _entry_struct_expr(
            role.dimension, role.columns, role.dimension.label, *sort_exprs
        )
        return (
            f"IF({is_unknown_expr(role.dimension, role.columns)}, NULL, {entry_expr})"
        )

    referenced_df = facts_df.selectExpr(
        _inline_expr([build_member_expr(role) for role in roles])
    ).filter("dimension IS NOT NULL")
    # Pre-aggregate on position: min() over a number needs no sort, unlike min() over a struct.
    labels_df = referenced_df.groupBy(*MEMBER, "label", *sort_columns).agg(
        F.min("position").alias("position")
    )
    first_label = F.min(F.struct(*sort_columns, "position", "label"))["label"].alias(
        "label"
    )
    return facts_df.sparkSession.sql(f"SELECT {_inline_expr(unknown_exprs)}").union(
        labels_df.groupBy(*MEMBER).agg(first_label)
    )


def assign_new_ids(
    candidates_df: DataFrame, key_map_df: DataFrame | None, has_id_overrides: bool
) -> DataFrame:
    """Return the candidate members missing from ``key_map_df``, each with an id unique within its dimension."""
    key_expr = f"struct({', '.join(_KEY_PARTS)})"
    new_members_df = candidates_df.selectExpr("*", f"{computed_id_expr()} AS block")
    last_id_expr = "block - 1"
    if key_map_df is not None:
        # An existing member occupies the block containing its id, but is looked up in the block its key hashes to.
        id_block_expr = f"id & {-1 << SLOT_BITS}"
        blocks_expr = (
            f"explode(array_distinct(array({id_block_expr}, {computed_id_expr()})))"
            if has_id_overrides
            else id_block_expr
        )
        existing_df = key_map_df.selectExpr("*", f"{blocks_expr} AS block")
        if not is_small(existing_df):
            new_members_df = materialize_if_large(new_members_df, "offered-members")
            if is_small(new_members_df):
                # Semi-join on the small batch to filter the large key map during its scan instead of shuffling it.
                existing_df = existing_df.join(
                    new_members_df.select("block"), "block", "left_semi"
                )
        occupied_blocks_df = existing_df.groupBy("dimension", "block").agg(
            F.expr(f"max(id) FILTER (WHERE {id_block_expr} = block) AS last_taken"),
            F.expr(f"collect_list({key_expr}) AS stored_keys"),
        )
        new_members_df = new_members_df.join(
            occupied_blocks_df, ["dimension", "block"], "left"
        ).filter(f"array_contains(stored_keys, {key_expr}) IS NOT TRUE")
        last_id_expr = f"coalesce(last_taken, {last_id_expr})"
    assigned_df = new_members_df.selectExpr(
        "*",
        f"{last_id_expr} + row_number() OVER (PARTITION BY dimension, block ORDER BY {key_expr}) AS id",
    )
    checked_id_expr = f"IF(id - block < {1 << SLOT_BITS}, id, raise_error('no free id in a block of ' || dimension)) AS id"
    return assigned_df.selectExpr(*MEMBER, "label", checked_id_expr)


def from_dimension(dimension_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Convert a dimension table to key map rows."""
    entry_expr = _inline_expr(
        [_entry_struct_expr(dimension, dimension.keys, dimension.label)]
    )
    return dimension_df.selectExpr(entry_expr, f"CAST({dimension.id} AS BIGINT) AS id")


def to_dimension(
    key_map_df: DataFrame, dimension: Dimension, *extra_columns: str
) -> DataFrame:
    """Convert one dimension's key map rows to its table schema, adding the attributes derived from the key."""
    dimension_df = key_map_df.filter(f"dimension = '{dimension.table}'").selectExpr(
        f"id AS {dimension.id}",
        *(
            f"{part} AS {key}"
            for part, key in zip(key_part_columns(dimension), dimension.keys)
        ),
        *(f"label AS {label}" for label in dimension.labels),
        *extra_columns,
    )
    if dimension is not DATE:
        return dimension_df
    calendar_columns = (
        column.alias(name)
        for name, column in calendar_attributes(*dimension.keys).items()
    )
    return dimension_df.select(
        dimension.id, *dimension.keys, *calendar_columns, *extra_columns
    )


def deduplicate_key_map(key_map_df: DataFrame) -> DataFrame:
    """Deduplicate key map rows from another system's tables, keeping the lowest id for each natural key."""
    return key_map_df.groupBy(*MEMBER).agg(
        F.min_by("label", "id").alias("label"), F.min("id").alias("id")
    )


def alias_for_role(
    dimension_df: DataFrame, role: Role, labels: bool = False
) -> DataFrame:
    """Select a dimension's id and natural key, aliased to the role's column names, and optionally its labels."""
    dimension = role.dimension
    key_exprs = (
        f"{key} AS {column}" for key, column in zip(dimension.keys, role.columns)
    )
    return dimension_df.selectExpr(
        f"{dimension.id} AS {role.foreign_key}",
        *key_exprs,
        *(dimension.labels if labels else ()),
    )


def key_part_columns(dimension: Dimension) -> list[str]:
    """Return the key map columns that hold a dimension's natural key."""
    return ["day"] if dimension is DATE else _KEY_PARTS[1 : 1 + len(dimension.keys)]


def _entry_struct_expr(
    dimension: Dimension, key: Sequence[str], label: str | None, *extra_fields: str
) -> str:
    value_exprs = {**dict(zip(key_part_columns(dimension), key)), "label": label}
    field_types = {
        "day": "DATE",
        "key_1": "STRING",
        "key_2": "STRING",
        "label": "STRING",
    }
    fields = [
        f"CAST({value_exprs.get(name) or 'NULL'} AS {data_type}) AS {name}"
        for name, data_type in field_types.items()
    ]
    return f"struct('{dimension.table}' AS dimension, {', '.join([*fields, *extra_fields])})"


def _inline_expr(struct_exprs: Sequence[str]) -> str:
    return f"inline(array({', '.join(struct_exprs)}))"
