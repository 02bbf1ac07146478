"""Tokenize documents and split them into chunks that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimstar.llm.corpus import slice_batches, text_or_empty
from claimstar.llm.words import counts_to_offsets, split_words

ID_TYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 1_000_000
WORDS_PER_CALL = 256

_SEPARATOR = "^"
_PROBE = " It's  2 o'clock,\n\tΟΔΟΣ é ́ ...\r\n\x0b\x0cend "


def token_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int, eos_token_id: int
) -> DataFrame:
    """Tokenize each row, append ``eos_token_id``, and split the result into chunks of at most ``max_length`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian unsigned 32-bit integers). Null or empty text yields only the EOS token. Rows with a null
    or duplicate ``doc_id`` are processed like any other. All other columns are dropped.

    ``tokenizer_path`` is a ``tokenizers`` JSON file on the machine that submits the job.
    """
    # Python workers reuse broadcast values across tasks, which also preserves the encoder's word cache.
    encoder = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            if "loaded" not in encoder.value:
                encoder.value["loaded"] = _Encoder(encoder.value["definition"])
            ids, offsets = encoder.value["loaded"].encode(batch["text"])
            yield _split_into_pieces(
                batch["doc_id"],
                np.insert(ids, offsets[1:], eos_token_id),
                np.diff(offsets) + 1,
                max_length,
            )

    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_lengths // max_length)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_indices = (
        np.arange(len(doc_indices)) - counts_to_offsets(chunk_counts)[doc_indices]
    )
    chunk_lengths = np.minimum(
        doc_lengths[doc_indices] - chunk_indices * max_length, max_length
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * max_length,
            "length": chunk_lengths,
            "ids": pa.array(
                [
                    ids[start:stop].tobytes()
                    for start, stop in pairwise(counts_to_offsets(chunk_lengths))
                ],
                pa.binary(),
            ),
        }
    )


class _Encoder:
    """Encodes texts to token ids, caching the ids of each distinct word if the tokenizer discards whitespace."""

    def __init__(self, definition: str):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._drops_space = b"".join(self._each([_PROBE])) == b"".join(
            self._each(_PROBE.split())
        )
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets that delimit each text in it."""
        if not self._drops_space:
            return _flatten_ids(
                pa.array(self._each(texts.to_pylist()), pa.large_binary())
            )
        words = split_words(texts)
        ids, word_offsets = _flatten_ids(
            self._of_words(words.vocabulary).take(words.codes)
        )
        return ids, word_offsets[np.searchsorted(words.rows, np.arange(len(texts) + 1))]

    def _of_words(self, vocabulary: pa.Array) -> pa.Array:
        if len(self._known) > MAX_CACHED_WORDS:
            self._known.clear()
        words = vocabulary.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(cache_misses), WORDS_PER_CALL):
            batch_indices = cache_misses[start : start + WORDS_PER_CALL]
            for index, ids in zip(
                batch_indices, self._together([words[index] for index in batch_indices])
            ):
                encoded[index] = self._known[words[index]] = ids
        return pa.array(encoded, pa.large_binary())

    def _together(self, words: list[str]) -> list[bytes]:
        """Encode words as one text and split on a separator token, at half the cost of encoding them separately."""
        joined, separator = self._each([f" {_SEPARATOR} ".join(words), _SEPARATOR])
        separator_indices = np.flatnonzero(
            np.isin(np.frombuffer(joined, ID_TYPE), np.frombuffer(separator, ID_TYPE))
        )
        if len(separator_indices) != len(words) - 1:
            return self._each(words)
        byte_offsets = (separator_indices * ID_TYPE.itemsize).tolist()
        return [
            joined[start + len(separator) : stop]
            for start, stop in pairwise([-len(separator), *byte_offsets, None])
        ]

    def _each(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]


def _flatten_ids(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = counts_to_offsets(
        pc.binary_length(encoded).to_numpy() // ID_TYPE.itemsize
    )
    return np.frombuffer(encoded.buffers()[2] or b"", ID_TYPE, offsets[-1]), offsets
