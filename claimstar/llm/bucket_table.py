"""A lookup table with one byte per hash bucket, which any expression can index in constant time without a join."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimstar.storage.scratch import materialize

# Every task gets a copy of the table. Its size is fixed at this many bytes, regardless of the input row count.
NUM_BUCKETS = 1 << 20

_PAGE_SIZE = 1 << 10
# Building a dense array has a high per-segment cost, so adjacent buckets are first packed into one bigint segment.
_RUN_LENGTH = 8


def bucket_of(hash_value: Column) -> Column:
    """Return the bucket index for a 32-bit hash."""
    return hash_value.bitwiseAND(NUM_BUCKETS - 1)


def build_bucket_lookup(df: DataFrame, label: str) -> Callable[[Column], Column]:
    """Build a lookup by hash from rows with a unique ``bucket`` and a one-byte ``value``. Unset buckets return 0."""
    entries = df.selectExpr(
        f"bucket - bucket % {_PAGE_SIZE} AS first",
        f"bucket % {_PAGE_SIZE} - bucket % {_RUN_LENGTH} AS start",
        f"shiftleft(tinyint(value) & 255L, 8 * int(bucket % {_RUN_LENGTH})) AS bits",
    )
    runs = (
        entries.repartition("first")
        .groupBy("first", "start")
        .agg(F.bit_or("bits").alias("bits"))
    )
    values = (
        F.shiftright(F.shiftleft("bits", 56 - 8 * offset), 56).cast("tinyint")
        for offset in range(_RUN_LENGTH)
    )
    pages = (
        runs.withColumn("values", F.array(*values))
        .groupBy("first")
        .agg(_dense_array_agg("start", _PAGE_SIZE))
    )
    table = materialize(pages.agg(_dense_array_agg("first", NUM_BUCKETS)), label)
    return lambda hash_value: table.scalar()[bucket_of(hash_value)]


def build_membership_filter(keys: DataFrame, label: str) -> Callable[[str], Column]:
    """Build a membership predicate with no false negatives and a low false-positive rate for small key sets."""
    occupied_buckets = keys.select(
        bucket_of(F.hash(keys[0])).alias("bucket"), F.lit(1).alias("value")
    ).distinct()
    lookup = build_bucket_lookup(occupied_buckets, label)
    return lambda column: lookup(F.hash(column)) == 1


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is referenced inside a lambda."""
    return F.transform(F.array(value), func)[0]


def _dense_array_agg(position: str, length: int) -> Column:
    """Aggregate rows into a zero-filled dense array, placing each row's ``values`` at its position."""

    def densify(segments: Column) -> Column:
        def pad_segment(segment: Column, index: Column) -> Column:
            previous = F.get(segments, index - 1)
            gap = segment["position"] - F.coalesce(
                previous["position"] + F.size(previous["values"]), F.lit(0)
            )
            return F.concat(
                F.array_repeat(F.lit(0).cast("tinyint"), gap), segment["values"]
            )

        return F.flatten(F.transform(segments, pad_segment))

    segments = f"sort_array(collect_list(struct({position} AS position, values)))"
    end_sentinel = f"array(struct({length} AS position, CAST(array() AS array<tinyint>) AS values))"
    return bind_once(F.expr(f"concat({segments}, {end_sentinel})"), densify).alias(
        "values"
    )
