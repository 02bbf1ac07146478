"""Many-to-one lookup joins that handle skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimstar.functions.values import quoted
from claimstar.session import get_shuffle_partitions
from claimstar.storage.scratch import materialize, materialize_with_aggregate

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 10

# Maps a salt count to the hashes of the hot keys that need that many salts.
HotKeys = dict[int, list[int]]

_SALT = "_lookup_salt"


def size_in_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df``. For a materialized table this is the size of its files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return size_in_bytes(df) <= threshold


def materialize_if_large(df: DataFrame, label: str) -> DataFrame:
    """Return ``df``, materializing it first if its estimated size exceeds the broadcast join threshold.

    Spark estimates an aggregate to be about as large as its input. Materializing it gives an accurate
    size and avoids recomputing it for each consumer.
    """
    return df if is_small(df) else materialize(df, label)


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sample_from: DataFrame | None = None,
    spread_by: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` (left, inner, left_semi or left_anti), salting hot keys to avoid skew.

    Spark broadcasts a small lookup table. With a large one, each hot key is salted across shuffle partitions in
    proportion to its frequency, and its lookup rows are replicated for each salt. If ``hot`` is not given, hot keys
    are detected from a sample of ``df``, or of ``sample_from`` if that has the same keys and is cheaper to read.
    Sampling affects only the partitioning, never the join result.

    The salt is derived from the row's partition id and the ``spread_by`` columns. Set ``spread_by`` when chaining
    joins, because partitions that merge into one task would otherwise never be split again.
    """
    keys = list(keys)
    if is_small(lookup_df):
        return df.join(lookup_df, keys, how)
    if hot is None:
        [hot] = find_hot_keys(df if sample_from is None else sample_from, [keys])
    if not hot:
        return df.join(lookup_df, keys, how)
    cases = (
        f"WHEN {_key_hash(keys)} IN ({'L, '.join(map(str, hashes))}L) THEN {n}"
        for n, hashes in hot.items()
    )
    num_salts = F.expr(f"CASE {' '.join(cases)} ELSE 1 END")
    # Unlike a random salt, this is deterministic across task retries.
    salt = F.pmod(
        F.spark_partition_id() + F.hash(*keys, *spread_by).cast("bigint"), num_salts
    )
    salted = df.withColumn(_SALT, salt.cast("int"))
    replicated = lookup_df.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, _SALT], how).drop(_SALT)


def find_hot_keys(df: DataFrame, key_sets: Sequence[Sequence[str]]) -> list[HotKeys]:
    """Find the keys that would fill more than half a shuffle partition, for each key set, from a single sample.

    Each set has fewer hot keys than twice the number of partitions, regardless of the row count.
    """
    hot_keys: list[HotKeys] = [{} for _ in key_sets]
    if not key_sets or is_small(df):
        return hot_keys
    num_half_partitions = 2 * get_shuffle_partitions(df.sparkSession)
    sample = df.select(
        *dict.fromkeys(quoted(key) for keys in key_sets for key in keys)
    ).sample(SAMPLE_FRACTION, 0)
    # The trailing constant adds a group whose count is the sample size.
    hashes = sample.selectExpr(
        f"posexplode(array({', '.join(map(_key_hash, key_sets))}, 0L)) AS (key_set, hash)"
    )
    counts = (
        hashes.groupBy("key_set", "hash")
        .count()
        .filter(F.col("count") >= MIN_SAMPLED_ROWS)
    )
    counts, sample_size = materialize_with_aggregate(
        counts, "key-counts", F.coalesce(F.max("count"), F.lit(0))
    )
    hot = counts.filter(
        f"key_set < {len(key_sets)} AND count * {num_half_partitions} > {sample_size}"
    )
    for key_set, key_hash, count in hot.collect() if sample_size else ():
        hot_keys[key_set].setdefault(
            2 ** math.ceil(math.log2(count * num_half_partitions / sample_size)), []
        ).append(key_hash)
    return hot_keys


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'CAST({quoted(key)} AS STRING)' for key in keys)})"


def anti_join_history(batch: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``batch`` whose ``key`` is not in ``history``. ``batch`` must have one row per key.

    Spark cannot broadcast the left side of an anti join, so even a tiny batch would shuffle the entire history.
    If the batch's keys are small enough to broadcast, they filter the history during its scan instead.
    """
    existing_keys = history.select(key)
    if not is_small(existing_keys):
        batch = materialize(batch, "batch")
        if is_small(batch.select(key)):
            existing_keys = existing_keys.join(batch.select(key), key, "left_semi")
        # The history may contain any number of duplicates per key.
        existing_keys = existing_keys.distinct()
    return batch.join(existing_keys, key, "left_anti")


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    date_col: str,
    history_date_col: str,
) -> DataFrame:
    """Left join each row to the latest ``history`` row for its key dated on or before ``date_col``.

    ``history`` must have one row per key and date. Lookup dates are also deduplicated before sorting, so
    window size is bounded by the number of distinct dates, however many rows a key has.
    """
    values = F.struct(*(name for name in history.columns if name not in keys))
    timeline = (
        history.select(
            *keys, F.col(history_date_col).alias(date_col), values.alias("_match")
        )
        .unionByName(df.select(*keys, date_col).distinct(), allowMissingColumns=True)
        .withColumn("_asked", F.col("_match").isNull())
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col, "_asked")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matches = timeline.withColumn(
        "_match", F.last("_match", ignorenulls=True).over(running_window)
    ).filter("_asked")
    return skew_join(df, matches.select(*keys, date_col, "_match.*"), [*keys, date_col])
