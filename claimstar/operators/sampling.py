"""Deterministic sampling that depends only on the seed and row keys, not on row order or the cluster."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimstar.operators.lookup import materialize_if_large
from claimstar.operators.ordered import running_totals

# Each group's hash range is split into 2 ** SEGMENT_BITS segments that are ranked separately.
SEGMENT_BITS = 14


def uniform_int_below(bound: int, seed: int, *keys: Column | str) -> Column:
    """Return a uniformly distributed integer in [0, ``bound``) for each distinct combination of ``keys``."""
    return F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(bound))


def stratified_sample(
    df: DataFrame, group_by: Sequence[str], key: str, one_in: int, seed: int
) -> DataFrame:
    """Sample exactly ``ceil(group_size / one_in)`` rows from each group, without replacement.

    Rows are ordered pseudo-randomly by a hash of their unique ``key``. Row counts per hash segment determine
    which segments overlap the sample, and only those are sorted. Adds ``draw_no`` and ``group_size``.
    """
    key_hash = F.xxhash64(F.lit(seed), key)
    hashed = materialize_if_large(df, "population").withColumns(
        {"_ticket": key_hash, "_segment": F.shiftright(key_hash, 64 - SEGMENT_BITS)}
    )
    partition_cols = [*group_by, "_segment"]
    group_window = Window.partitionBy(*group_by)
    segments = (
        hashed.groupBy(*partition_cols)
        .count()
        .select(
            *partition_cols,
            (
                F.sum("count").over(group_window.orderBy("_segment")) - F.col("count")
            ).alias("_before"),
            F.sum("count").over(group_window).alias("group_size"),
        )
        .filter(f"_before * {one_in} < group_size")
    )
    position = F.col("_before") + F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy("_ticket", key)
    )
    numbered = hashed.join(segments, partition_cols).withColumn("draw_no", position)
    return numbered.filter(f"(draw_no - 1) * {one_in} < group_size").drop(
        "_ticket", "_segment", "_before"
    )


def with_random_copies(df: DataFrame, key: str, one_in: int, seed: int) -> DataFrame:
    """Append one exact duplicate per ``one_in`` rows, sampled with replacement and flagged with ``is_copy``."""
    row_count = df.count()
    numbered = running_totals(df.select(key), [], [key], {"position": F.lit(1)})
    sampled_positions = df.sparkSession.range(row_count // one_in).select(
        (uniform_int_below(max(row_count, 1), seed, "id") + 1).alias("position")
    )
    copy_counts = (
        sampled_positions.groupBy("position")
        .agg(F.count("*").alias("_copies"))
        .join(numbered, "position")
        .drop("position")
    )
    replicated = df.join(copy_counts, key, "left").withColumn(
        "_copy", F.expr("explode(sequence(0, coalesce(_copies, 0)))")
    )
    return replicated.select((F.col("_copy") > 0).alias("is_copy"), *df.columns)
