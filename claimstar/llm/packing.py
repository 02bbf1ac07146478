"""Best-fit decreasing packing of documents into training sequences (Ding et al., "Fewer truncations improve
language modeling", 2024).

Pieces are placed longest first, each into the open sequence with the smallest remaining capacity that fits it. A
segment tree over the remaining capacities finds that sequence in logarithmic time. Pieces of equal length are
interchangeable, so the plan is computed from the length histogram, for whole ranges of pieces and sequences at a
time. Spark then ranks the pieces within each length and joins them to the plan. The result matches a single
sequential pass over the whole corpus, regardless of partitioning.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstar.llm.corpus import read_corpus_table, unique_column_name, tokenizer_file
from claimstar.llm.tokens import token_pieces
from claimstar.operators.ordered import running_totals
from claimstar.storage.scratch import materialize

SEQUENCE_LENGTH = 4096
END_ID = 1
TOKENIZER = "word_bpe_49k.json"


class Placement(NamedTuple):
    """Assignment of equal-length pieces with ranks in ``[first_rank, end_rank)`` to consecutive sequences."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _OpenSequences:
    """Ranges of sequence ids grouped by remaining capacity and indexed by a max segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._runs: dict[int, list[range]] = defaultdict(list)

    def add(self, remaining: int, seq_ids: range) -> None:
        if remaining and seq_ids:
            self._runs[remaining].append(seq_ids)
            self._update(remaining)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop a range of sequences with the smallest remaining capacity that is at least ``length``."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._largest[2 * node] >= length else 2 * node + 1
        remaining = node - self._leaves
        seq_ids = self._runs[remaining].pop()
        self._update(remaining)
        return remaining, seq_ids

    def _update(self, remaining: int) -> None:
        node = self._leaves + remaining
        self._largest[node] = remaining if self._runs[remaining] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_plan(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Plan the placement of ``histogram[length]`` pieces of each length using best-fit decreasing.

    A sequence remains the best fit until the next piece no longer fits, so it is filled in one step. Each length
    adds at most two ranges, and filling a range more than halves its remaining capacity. The plan therefore has at
    most ``2 * capacity * (log2(capacity) + 1)`` rows, regardless of the counts.
    """
    plan = []
    sequences = _OpenSequences(capacity)
    next_id = 0
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            if best_fit := sequences.take_tightest(length):
                remaining, seq_ids = best_fit
            else:
                remaining = capacity
                seq_ids = range(
                    next_id, next_id - (rank - count) // (capacity // length)
                )
                next_id = seq_ids.stop
            per_sequence = remaining // length
            n_placed = min(count - rank, per_sequence * len(seq_ids))
            plan.append(
                Placement(
                    length,
                    rank,
                    rank + n_placed,
                    seq_ids.start,
                    per_sequence,
                    capacity - remaining,
                )
            )
            n_filled, n_leftover = divmod(n_placed, per_sequence)
            n_used = n_filled + bool(n_leftover)
            sequences.add(remaining - per_sequence * length, seq_ids[:n_filled])
            sequences.add(remaining - n_leftover * length, seq_ids[n_filled:n_used])
            sequences.add(remaining, seq_ids[n_used:])
            rank += n_placed
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset`` in that sequence.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Pieces of equal length are ordered by
    ``doc_id`` (nulls first) and ``piece``, and duplicate rows are placed separately. Other columns are preserved
    and shuffled once. Raises ValueError if a length is null, below 1 or above the capacity.
    """
    spark = pieces.sparkSession
    key_col = unique_column_name(pieces, "piece_key")
    pieces = materialize(
        pieces.withColumn(key_col, F.monotonically_increasing_id()), "pieces"
    )
    is_valid = F.col("length").between(1, capacity)
    histogram = dict(
        pieces.groupBy(F.when(is_valid, F.col("length"))).count().collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    schema = pa.schema((name, pa.int64()) for name in Placement._fields)
    plan = pa.Table.from_pylist(
        [placement._asdict() for placement in best_fit_plan(histogram, capacity)],
        schema,
    )
    plan = spark.createDataFrame(plan).withColumnRenamed("length", "planned_length")

    order_cols = ["doc_id", "piece", key_col]
    ranked = running_totals(
        pieces.select("length", *order_cols),
        ["length"],
        order_cols,
        {"reached": F.lit(1)},
    )
    join_condition = F.expr(
        "length = planned_length AND reached > first_rank AND reached <= end_rank"
    )
    assignments = ranked.join(F.broadcast(plan), join_condition).selectExpr(
        key_col,
        "first_sequence + (reached - 1 - first_rank) div per_sequence AS sequence_id",
        "first_offset + (reached - 1 - first_rank) % per_sequence * length AS offset",
    )
    return pieces.drop("sequence_id", "offset").join(assignments, key_col).drop(key_col)


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its token ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    parts = packed.groupBy("sequence_id").agg(
        F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts")
    )
    return parts.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (ids, more) -> concat(ids, more)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into pieces of up to 4,096 word-level BPE tokens, each with the CRC-32 of its ``ids``."""
    pieces = token_pieces(docs, tokenizer_file(TOKENIZER), SEQUENCE_LENGTH, END_ID)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus using best-fit decreasing, and return every piece with its placement and checksum."""
    packed = pack_pieces(
        checksummed_pieces(read_corpus_table(spark, data_dir)).drop("ids")
    )
    return packed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
