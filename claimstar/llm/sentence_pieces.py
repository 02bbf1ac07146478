"""SentencePiece encoding and decoding, with large documents encoded in parallel across tasks.

Long texts are split into evenly sized chunks, regardless of token boundaries, and each chunk's transfer matrix is
computed independently. A max-plus scan over a document's matrices, which are much smaller than its text, resolves the
piece at each chunk boundary. Each chunk is then backtraced independently between its two boundary pieces. A short
text is a single chunk whose boundary states are already known, so it is never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from claimstar.llm.corpus import (
    read_corpus_table,
    slice_batches,
    text_digest,
    text_or_empty,
    tokenizer_file,
)
from claimstar.llm.piece_lattice import Lattice, best_states
from claimstar.storage.scratch import materialize, materialize_with_cleanup

MODEL = "piece_bpe_32k.model"
CHUNK_CHARS = 16_384

_IDS = pa.list_(pa.int32())
_Step = Callable[[Lattice, pa.RecordBatch], pa.RecordBatch]


def encode(
    docs: DataFrame,
    model_path: str,
    keep_cols: Sequence[str] = ("doc_id",),
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Encode each row's full text and return ``keep_cols`` along with the token ``ids``.

    ``model_path`` must be a driver-local file containing a BPE or unigram model with byte fallback and no user-defined
    symbols. If a unigram model has several best paths, any one of them may be returned. A null or empty text has no
    ids. Rows with null or duplicate values in ``keep_cols`` are not merged, and all other columns are dropped.
    """
    spark = docs.sparkSession
    model = _broadcast_model(spark, model_path)
    if chunk_chars < 4 * Lattice(model.value).longest:
        raise ValueError(
            "a chunk must be four times as long as the model's longest piece"
        )
    texts_df = docs.select(
        F.struct(*keep_cols).alias("kept"), text_or_empty().alias("text")
    )
    is_short = F.octet_length("text") <= chunk_chars
    short_ids_df = _map_batches(
        texts_df.filter(is_short), model, _encode_whole, ["kept"], "ids array<int>"
    )

    def build_chunks_with_matrices() -> DataFrame:
        long_texts_df = texts_df.filter(~is_short).withColumn(
            "document", F.monotonically_increasing_id()
        )
        chunk_ddl = "chunk bigint, text string, start bigint, stop bigint"
        split_df = _map_batches(
            long_texts_df,
            model,
            partial(_split_into_chunks, chunk_chars=chunk_chars),
            ["kept", "document"],
            chunk_ddl,
        )
        # Materialize before the shuffle, because a retried task may generate different document ids.
        repartitioned_df = materialize(split_df, "cut-texts").repartition(
            "document", "chunk"
        )
        return _map_batches(
            repartitioned_df,
            model,
            _transfer,
            split_df.columns,
            "matrix array<array<double>>",
        )

    chunks_df = materialize_with_cleanup(spark, "chunks", build_chunks_with_matrices)
    matrices_by_doc = chunks_df.select("document", "chunk", "matrix").groupBy(
        "document"
    )
    states_df = matrices_by_doc.applyInArrow(
        _resolve_boundary_states,
        "document bigint, chunk bigint, entry bigint, exit bigint",
    )
    chunks_with_states_df = chunks_df.drop("matrix").join(
        states_df, ["document", "chunk"]
    )
    backtraced_df = _map_batches(
        chunks_with_states_df,
        model,
        _backtrace,
        ["kept", "document", "chunk"],
        "ids array<int>",
    )
    sorted_chunks_sql = "array_sort(collect_list(struct(chunk, ids)), (a, b) -> int(sign(a.chunk - b.chunk)))"
    long_ids_df = backtraced_df.groupBy("document").agg(
        F.first("kept").alias("kept"),
        F.expr(f"flatten({sorted_chunks_sql}.ids) AS ids"),
    )
    return short_ids_df.union(long_ids_df.drop("document")).select("kept.*", "ids")


def decode(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, which is null if ``ids`` is null or contains a null or out-of-range id.

    As in the SentencePiece library, the output is the model-normalized text, and U+2581 decodes to a space.
    """
    model = _broadcast_model(encoded_df.sparkSession, model_path)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model.value)

        def decode_ids(ids: pa.Array | None) -> str | None:
            if (
                ids is None
                or ids.null_count
                or np.any(ids.to_numpy().view(np.uint32) >= processor.vocab_size())
            ):
                return None
            return processor.decode(ids.to_numpy().tolist()) if len(ids) else ""

        for batch in batches:
            yield pa.array(
                (decode_ids(ids.values) for ids in batch), pa.string(), size=len(batch)
            )

    decode_udf = F.arrow_udf(decode_batches, "string").asNondeterministic()
    return encoded_df.withColumn("text", decode_udf(F.col("ids").cast("array<int>")))


def _broadcast_model(spark: SparkSession, model_path: str) -> Broadcast:
    return spark.sparkContext.broadcast(Path(model_path).read_bytes())


def _map_batches(
    df: DataFrame,
    model: Broadcast,
    step: _Step,
    keep_cols: Sequence[str],
    added_ddl: str,
) -> DataFrame:
    """Apply ``step`` to sliced Arrow batches, selecting ``keep_cols`` and the new columns declared in ``added_ddl``."""
    schema = StructType([*df.select(*keep_cols).schema, *StructType.fromDDL(added_ddl)])

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lattice = None
        for batch in slice_batches(batches):
            lattice = lattice or Lattice(model.value)
            yield step(lattice, batch).select(schema.names)

    return df.mapInArrow(process_partition, schema)


def _encode_whole(lattice: Lattice, batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = map(lattice.normalize, batch["text"].to_pylist())
    ids = [lattice.backtrace(text, (0, 0), (len(text), len(text))) for text in texts]
    return batch.append_column("ids", pa.array(ids, _IDS))


def _split_into_chunks(
    lattice: Lattice, batch: pa.RecordBatch, chunk_chars: int
) -> pa.RecordBatch:
    """Split each text into evenly sized chunks, with enough overlap to cover pieces that span a boundary."""
    row_indices, chunks = [], []
    for row, text in enumerate(map(lattice.normalize, batch["text"].to_pylist())):
        num_chunks = len(text) // chunk_chars + 1
        for chunk_id, (start, stop) in enumerate(
            pairwise(len(text) * i // num_chunks for i in range(num_chunks + 1))
        ):
            offset = max(start - lattice.longest, 0)
            chunk_text = text[offset : stop + lattice.longest]
            row_indices.append(row)
            chunks.append(
                {
                    "chunk": chunk_id,
                    "text": chunk_text,
                    "start": start - offset,
                    "stop": stop - offset,
                }
            )
    chunk_batch = pa.RecordBatch.from_pylist(chunks)
    return chunk_batch.append_column(
        "kept", batch["kept"].take(row_indices)
    ).append_column("document", batch["document"].take(row_indices))


def _transfer(lattice: Lattice, batch: pa.RecordBatch) -> pa.RecordBatch:
    matrices = [
        lattice.transfer(**chunk).tolist()
        for chunk in batch.select(["text", "start", "stop"]).to_pylist()
    ]
    return batch.append_column("matrix", pa.array(matrices))


def _resolve_boundary_states(chunks: pa.Table) -> pa.Table:
    chunks = chunks.sort_by("chunk")
    states = best_states(list(map(np.array, chunks["matrix"].to_pylist())))
    return (
        chunks.drop_columns("matrix")
        .append_column("entry", [states[:-1]])
        .append_column("exit", [states[1:]])
    )


def _backtrace(lattice: Lattice, batch: pa.RecordBatch) -> pa.RecordBatch:
    columns = (
        batch[name].to_pylist() for name in ("text", "start", "stop", "entry", "exit")
    )
    ids = [
        lattice.backtrace(
            text, lattice.states(text, start)[entry], lattice.states(text, stop)[exit_]
        )
        for text, start, stop, entry, exit_ in zip(*columns)
    ]
    return batch.append_column("ids", pa.array(ids, _IDS))


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and check whether decoding its ids reproduces the original text."""
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", "text", text_digest().alias("digest")
    )
    model_path = tokenizer_file(MODEL)
    decoded_df = decode(encode(docs, model_path, ["doc_id", "digest"]), model_path)
    digest_matches = text_digest() == F.col("digest")
    return decoded_df.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_ids"),
        "ids",
        digest_matches.alias("round_trips"),
    )
