"""Running totals, lag and exact quantiles over groups of any size.

A window function sorts each group in a single task. These operators first range-partition the rows by
(group, order) into partitions of roughly equal size. Windows run within each partition, and a group's carry-over
from earlier partitions is added afterwards. Only a partition's first group can have started earlier, so the
carry-over table has at most one row per shuffle partition and is safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimstar.operators.lookup import skew_join, materialize_if_large
from claimstar.storage.scratch import materialize


def _range_partition(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    # Range boundaries are sampled, so materialize to give every consumer the same partition ids.
    return materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        ),
        "slices",
    )


def running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each entry in ``totals``.

    ``order_by`` must be unique within a group. If ``group_by`` is empty, the whole table is one group.
    """
    return _running_totals(
        _range_partition(df, group_by, order_by), group_by, order_by, totals
    )


def _running_totals(
    partitioned: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
) -> DataFrame:
    partition_cols = [*group_by, "_slice"]
    preceding_window = (
        Window.partitionBy(*group_by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over = (
        partitioned.groupBy(*partition_cols)
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            *partition_cols,
            F.count("*").over(preceding_window).alias("_earlier"),
            F.struct(
                *(F.sum(name).over(preceding_window).alias(name) for name in totals)
            ).alias("_carried"),
        )
        .filter("_earlier > 0")
    )
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        name: F.sum(value).over(running_window)
        + F.coalesce(f"_carried.{name}", F.lit(0))
        for name, value in totals.items()
    }
    return (
        partitioned.join(F.broadcast(carry_over), partition_cols, "left")
        .withColumns(sums)
        .drop("_slice", "_earlier", "_carried")
    )


def with_previous(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the ``order_by`` columns of the group's preceding row (null for the first row)."""
    partitioned = _range_partition(df, group_by, order_by)
    partition_cols = [*group_by, "_slice"]
    sort_key = F.struct(*order_by)
    # Every range boundary is an actual row, so there are no empty partitions between non-empty ones.
    carry_over = (
        partitioned.groupBy("_slice")
        .agg(F.max(F.struct(*group_by, sort_key.alias("_last"))).alias("edge"))
        .select((F.col("_slice") + 1).alias("_slice"), "edge.*")
    )
    previous_key = F.lag(sort_key).over(
        Window.partitionBy(*partition_cols).orderBy(*order_by)
    )
    joined = partitioned.join(F.broadcast(carry_over), partition_cols, "left")
    return joined.withColumn("previous", F.coalesce(previous_key, "_last")).drop(
        "_slice", "_last"
    )


def quantile_aggregates(
    value_col: str, quantiles: Mapping[str, Fraction]
) -> list[Column]:
    """Build quantile aggregates over a histogram with the columns ``reached`` (cumulative count) and ``group_size``.

    Each aggregate selects the value at the one-based rank ``ceil(quantile * group_size)``.
    """
    return [
        F.expr(
            f"min({value_col}) FILTER (WHERE reached * {q.denominator} >= group_size * {q.numerator}) AS {name}"
        )
        for name, q in quantiles.items()
    ]


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return one row per group with the exact quantiles of ``value_col`` (nearest rank, no interpolation)."""
    histogram = _range_partition(
        df.groupBy(*group_by, value_col).count(), group_by, [value_col]
    )
    group_sizes = materialize_if_large(
        histogram.groupBy(*group_by).agg(F.sum("count").alias("group_size")),
        "group-sizes",
    )
    cumulative = _running_totals(
        histogram, group_by, [value_col], {"reached": F.col("count")}
    )
    joined = skew_join(cumulative, group_sizes, group_by, sample_from=histogram)
    return joined.groupBy(*group_by).agg(*quantile_aggregates(value_col, quantiles))
