"""Build prefix-filtered shingle sets for a set similarity join.

Document frequencies are computed for all shingles across distinct texts. Most shingles are unique to one text, so they
count towards its set size but never towards an intersection. With shingles ordered by ascending frequency, two similar
sets must overlap in their prefixes, so a text whose prefix contains only unique shingles has no match.

Texts are processed in blocks of bounded size. Each block sends its distinct shingles as one array per hash range and
receives those that occur in multiple texts. Even a shingle found in every text is thus sent only once per block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimstar.llm.corpus import group_count, text_digest, text_or_empty
from claimstar.llm.words import counts_to_offsets, split_words, hash_windows
from claimstar.storage.scratch import materialize, materialize_with_aggregate

BLOCK_BYTES = 1 << 22
TEXT_BYTES_PER_RANGE = 1 << 23

_COUNTS = pa.schema(
    {
        "target": pa.int64(),
        "sender": pa.int64(),
        "shingles": pa.binary(),
        "counts": pa.binary(),
    }
)
_COUNTS_SCHEMA = "target bigint, sender bigint, shingles binary, counts binary"
_SETS_SCHEMA = """set_id bigint, digest binary, first_id bigint, copies bigint, size bigint, shared binary,
    prefix array<bigint>"""


def shingle_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return one shingle set per distinct text, for a join with a Jaccard threshold of ``percent``.

    Each row has a ``set_id``, the text's ``digest``, its minimum document id (``first_id``), its row count
    (``copies``), the set's ``size``, and the ``prefix`` hashes that also occur in other texts. If ``prefix`` is
    non-empty, ``shared`` holds all shingles shared with other texts as packed 64-bit hashes; otherwise it is null.
    """
    first_id = F.min(F.col("doc_id").cast("bigint")).alias("first_id")
    texts_df = docs.groupBy(text_or_empty().alias("text")).agg(
        first_id, F.count("*").alias("copies")
    )
    local_block_id = F.arrow_udf(_block_numbers, "bigint").asNondeterministic()(
        F.octet_length("text")
    )
    texts_df = texts_df.withColumns(
        {
            "set_id": F.monotonically_increasing_id(),
            "digest": text_digest(),
            "block": F.shiftleft(F.spark_partition_id().cast("bigint"), 32)
            + local_block_id,
        }
    )
    texts_df, total_bytes = materialize_with_aggregate(
        texts_df, "distinct-texts", F.sum(F.octet_length("text"))
    )
    ranges = group_count(docs.sparkSession, total_bytes, TEXT_BYTES_PER_RANGE)

    counts_df = texts_df.select("block", "text").mapInArrow(
        partial(_send_counts, width, ranges), _COUNTS_SCHEMA
    )
    shared_df = materialize(
        counts_df.groupBy("target").applyInArrow(_reply_shared, _COUNTS_SCHEMA),
        "shared-shingles",
    )
    cogrouped = texts_df.groupBy("block").cogroup(shared_df.groupBy("target"))
    return cogrouped.applyInArrow(
        lambda block, replies: _reduced_sets(block, replies, width, percent),
        _SETS_SCHEMA,
    )


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, along with the per-text offsets.

    ASCII letters are lowercased. A text with fewer than ``width`` words yields one shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    counts = np.bincount(words.rows, minlength=len(texts))
    padded_rows = np.repeat(
        np.arange(len(texts)), np.where(counts > 0, np.maximum(width - counts, 0), 0)
    )
    ends = np.cumsum(counts)[padded_rows]
    rows = np.insert(words.rows, ends, padded_rows)
    starts, hashes = hash_windows(np.insert(words.hashes(), ends, 0), rows, width)
    rows = rows[starts]
    for start, stop in pairwise(np.searchsorted(rows, np.arange(len(texts) + 1))):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[is_first], np.searchsorted(rows[is_first], np.arange(len(texts) + 1))


def _block_numbers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    total_bytes = 0
    for lengths in batches:
        offsets = total_bytes + counts_to_offsets(lengths.to_numpy())
        total_bytes = offsets[-1]
        yield pa.array(offsets[:-1] // BLOCK_BYTES)


def _pack_messages(
    targets: np.ndarray, sender: int, hashes: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Serialize hashes and their counts into binary columns, with one row per target."""
    order = np.argsort(targets, kind="stable")
    targets, hashes, counts = (
        targets[order],
        hashes[order],
        np.minimum(counts[order], 2**32 - 1).astype(np.uint32),
    )
    starts = np.flatnonzero(np.diff(targets, prepend=-1))
    segments = [slice(*segment) for segment in pairwise([*starts, len(targets)])]
    packed = [
        [column[segment].tobytes() for segment in segments]
        for column in (hashes, counts)
    ]
    return pa.record_batch(
        [targets[starts], [sender] * len(segments), *packed], _COUNTS
    )


def _unpack_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deserialize messages into parallel arrays of hashes, counts and senders, sorted by hash."""
    packed = messages["shingles"].to_pylist()
    hashes = np.frombuffer(b"".join(packed), np.uint64)
    counts = np.frombuffer(b"".join(messages["counts"].to_pylist()), np.uint32)
    senders = np.repeat(
        messages["sender"].to_numpy(),
        [len(payload) // hashes.itemsize for payload in packed],
    )
    order = np.argsort(hashes, kind="stable")
    return hashes[order], counts[order].astype(np.int64), senders[order]


def _send_counts(
    width: int, ranges: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start = 0
        for block, group in groupby(batch["block"].to_pylist()):
            stop = start + len(list(group))
            hashes, counts = np.unique(
                shingles(batch["text"][start:stop], width)[0], return_counts=True
            )
            yield _pack_messages(
                (hashes // np.uint64((2**64 - 1) // ranges)).astype(np.int64),
                block,
                hashes,
                counts,
            )
            start = stop


def _reply_shared(messages: pa.Table) -> pa.Table:
    hashes, counts, block_ids = _unpack_messages(messages)
    starts = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
    doc_freqs = np.repeat(
        np.add.reduceat(counts, starts), np.diff(starts, append=len(hashes))
    )
    is_shared = doc_freqs > 1
    return pa.table(
        _pack_messages(
            block_ids[is_shared],
            messages["target"][0].as_py(),
            hashes[is_shared],
            doc_freqs[is_shared],
        )
    )


def _reduced_sets(
    block: pa.Table, replies: pa.Table, width: int, percent: int
) -> pa.Table:
    hashes, offsets = shingles(block["text"].combine_chunks(), width)
    shared_hashes, counts, _ = _unpack_messages(replies)
    doc_freqs = np.append(counts, 1)[
        pc.index_in(hashes, pa.array(shared_hashes)).fill_null(-1).to_numpy()
    ]
    packed_shared, prefixes = [], []
    for start, stop in pairwise(offsets):
        set_hashes = hashes[start:stop]
        set_freqs = doc_freqs[start:stop]
        is_shared = set_freqs > 1
        shared_prefix_len = (
            len(set_hashes) * (100 - percent) // 100 + 1 - np.count_nonzero(~is_shared)
        )
        prefix_indices = np.argsort(set_freqs[is_shared], kind="stable")[
            : max(shared_prefix_len, 0)
        ]
        prefixes.append(set_hashes[is_shared][prefix_indices].view(np.int64))
        packed_shared.append(
            set_hashes[is_shared].tobytes() if len(prefix_indices) else None
        )
    return (
        block.select(["set_id", "digest", "first_id", "copies"])
        .append_column("size", pa.array(np.diff(offsets)))
        .append_column("shared", pa.array(packed_shared, pa.binary()))
        .append_column("prefix", pa.array(prefixes, pa.list_(pa.int64())))
    )
