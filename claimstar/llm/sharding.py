"""Assign documents to shards with Maglev consistent hashing (Eisenbud et al., "Maglev: a fast and reliable
software network load balancer", 2016).

Each shard ranks the slots of a prime-sized lookup table using a permutation derived from its name. Shards claim their
highest-ranked free slot in round-robin order, so slot counts differ by at most one and few slots are reassigned when a
shard is added or removed. Each row is assigned by hashing its key to a slot in the broadcast lookup table.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import cycle, islice

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstar.llm.corpus import read_corpus_table
from claimstar.storage.scratch import new_scratch_location

TABLE_SIZE = 65_537
SHARDS = tuple(f"shard-{number:03}" for number in range(64))


def build_lookup_table(shards: Iterable[str], size: int = TABLE_SIZE) -> list[str]:
    """Return the shard assigned to each slot. Input order and duplicate shard names do not affect the result.

    Keep ``size`` fixed when shards change. Use at least 100 slots per shard to keep the imbalance within 1 percent.
    """
    names = sorted(set(shards))
    if size < 2 or any(size % factor == 0 for factor in range(2, math.isqrt(size) + 1)):
        raise ValueError(f"the table size {size} is not a prime")
    if not 0 < len(names) <= size:
        raise ValueError(f"a table of {size} slots cannot serve {len(names)} shards")
    shard_by_slot: dict[int, str] = {}
    for name, preferred_slots in islice(
        cycle([(name, _preferences(name, size)) for name in names]), size
    ):
        shard_by_slot[
            next(slot for slot in preferred_slots if slot not in shard_by_slot)
        ] = name
    return [shard_by_slot[slot] for slot in range(size)]


def _preferences(name: str, size: int) -> Iterator[int]:
    """Return a shard's slots in preference order. Each appears once, as the step is coprime with the prime size."""
    offset, step = (xxhash.xxh64_intdigest(name.encode(), seed) for seed in (0, 1))
    step = step % (size - 1) + 1
    return ((offset + i * step) % size for i in range(size))


def assign_shards(
    docs: DataFrame, shards: Iterable[str], key: str = "doc_id", size: int = TABLE_SIZE
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns without a shuffle.

    Assignment depends only on the key cast to a string, so 7 and "7" are co-located, as are duplicate rows and all
    null keys.
    """
    lookup = pa.table(
        {
            "slot": pa.array(range(size), pa.int32()),
            "shard": build_lookup_table(shards, size),
        }
    )
    slot = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(size)).cast("int")
    slotted_df = docs.withColumn("slot", slot).drop("shard")
    lookup = docs.sparkSession.createDataFrame(lookup)
    return slotted_df.join(
        F.broadcast(lookup), slotted_df["slot"] == lookup["slot"]
    ).drop(lookup["slot"])


def write_shards(sharded_df: DataFrame, location: str) -> DataFrame:
    """Write Parquet partitioned by shard to a new location, and return a DataFrame that reads it back.

    Oversized shards, including those skewed by a hot key, are split across multiple write tasks.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(location)
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(location)


def lookup_table_sharding(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write all documents to 64 shards and return them with their slot and shard assignments."""
    sharded_df = assign_shards(read_corpus_table(spark, data_dir), SHARDS)
    return write_shards(sharded_df, location or new_scratch_location(spark, "shards"))
