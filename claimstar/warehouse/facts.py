"""Map between the natural keys and foreign keys of facts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from claimstar.functions.values import digest
from claimstar.operators.lookup import (
    anti_join_history,
    find_hot_keys,
    is_small,
    skew_join,
)
from claimstar.warehouse.members import computed_id_expr, alias_for_role
from claimstar.warehouse.model import (
    FACT_COLUMNS,
    LINEAGE,
    MEASURES,
    ROLES,
    TEXTS,
    Dimension,
    Role,
)

# These columns nearly always differ between facts that share a dimension member, so they make a good salt.
_SALT_COLUMNS = ("row_no", *MEASURES)


def _join_lookups(
    facts: DataFrame,
    lookups: Sequence[tuple[DataFrame, Sequence[str]]],
    spread_by: Sequence[str],
    counted: Observation | None = None,
) -> DataFrame:
    """Join each lookup table on its keys, sampling the facts once to find the hot keys for all large tables."""
    large_table_keys = [tuple(keys) for table, keys in lookups if not is_small(table)]
    hot_keys = dict(zip(large_table_keys, find_hot_keys(facts, large_table_keys)))
    joined = facts.observe(counted, F.count("*").alias("rows")) if counted else facts
    for table, keys in lookups:
        joined = skew_join(
            joined, table, keys, spread_by=spread_by, hot=hot_keys.get(tuple(keys), {})
        )
    return joined


def look_up_ids(
    facts: DataFrame,
    members: Mapping[Dimension, DataFrame],
    spread_by: Sequence[str] = _SALT_COLUMNS,
    counted: Observation | None = None,
) -> DataFrame:
    """Add the foreign key for every role of the given dimensions, or null where the natural key has no match.

    The ``counted`` observation records the input row count in its ``rows`` metric.
    """
    lookups = [
        (alias_for_role(table, role), role.columns)
        for dimension, table in members.items()
        for role in dimension.roles
    ]
    return _join_lookups(facts, lookups, spread_by, counted)


def with_foreign_keys(
    facts: DataFrame,
    id_overrides: Mapping[Dimension, DataFrame],
    counted: Observation | None = None,
) -> DataFrame:
    """Convert conformed facts to the fact table schema. Foreign keys are computed unless found in ``id_overrides``."""

    def foreign_key_expr(role: Role) -> str:
        computed_id = computed_id_expr(role.columns)
        return (
            f"coalesce({role.foreign_key}, {computed_id})"
            if role.dimension in id_overrides
            else computed_id
        )

    keys = (f"{foreign_key_expr(role)} AS {role.foreign_key}" for role in ROLES)
    return look_up_ids(facts, id_overrides, counted=counted).selectExpr(
        *keys, *MEASURES, *TEXTS, *LINEAGE, "1L AS attempts"
    )


def deduplicate_new_facts(
    facts: DataFrame, existing_facts: DataFrame | None
) -> DataFrame:
    """Return the distinct facts that are not in ``existing_facts``, with their occurrence count in ``attempts``.

    Comparison is null-safe. Lineage is set to null because a deduplicated fact can represent several source rows.
    """
    deduplicated = facts.groupBy(*FACT_COLUMNS).agg(F.count("*").alias("attempts"))
    if existing_facts is not None:
        row_hash = digest(FACT_COLUMNS).alias("digest")
        deduplicated = anti_join_history(
            deduplicated.select("*", row_hash),
            existing_facts.select(row_hash),
            "digest",
        )
    null_lineage = (
        F.lit(None).cast(dtype).alias(name) for name, dtype in LINEAGE.items()
    )
    return deduplicated.select(*FACT_COLUMNS, *null_lineage, "attempts")


def with_members(
    facts: DataFrame,
    members: Mapping[Dimension, DataFrame],
    roles: Sequence[Role] = ROLES,
    spread_by: Sequence[str] = _SALT_COLUMNS,
) -> DataFrame:
    """Join stored facts to their dimensions to add each role's natural key and label.

    Hot keys are salted using the ``spread_by`` columns to distribute their facts across tasks.
    """
    lookups = [
        (alias_for_role(members[role.dimension], role, labels=True), [role.foreign_key])
        for role in roles
    ]
    return _join_lookups(facts, lookups, spread_by)


def count_key_references(facts: DataFrame, *group_by: str) -> DataFrame:
    """Count foreign key references as ``fact_refs`` per ``dimension``, ``id`` and ``group_by`` columns in one pass."""
    key_structs = ", ".join(
        f"struct('{role.dimension.table}' AS dimension, {role.foreign_key} AS id)"
        for role in ROLES
    )
    references = facts.selectExpr(f"inline(array({key_structs}))", *group_by)
    return references.groupBy("dimension", "id", *group_by).agg(
        F.count("*").alias("fact_refs")
    )
