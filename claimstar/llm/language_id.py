"""Language identification with hyperdimensional vectors (Joshi, Halseth and Kanerva, "Language geometry using random
indexing", 2016).

Each letter, in any script, maps to a fixed random vector of +1 and -1. An n-gram binds its letters by rotating the
accumulated vector, to encode order, and multiplying it by the next letter's vector. A text profile bundles (sums) its
n-gram vectors, and a language prototype bundles its text profiles. The predicted language is the one whose prototype
has the highest cosine similarity to the profile.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstar.llm.corpus import (
    compute_text_metrics,
    read_corpus_table,
    slice_batches,
    text_or_empty,
    with_fields,
)

DIMENSIONS = 2_048
NGRAM_LETTERS = 3
MAX_LANGUAGES = 1_000
UNDETERMINED = "und"

# Batch sizes, in texts and n-grams, for the matrix multiplication used in bundling.
_TEXTS_PER_STEP = 64
_NGRAMS_PER_STEP = 512
# Also cap the characters per batch, since the dense count matrix has a column for every distinct n-gram in the batch.
_CHARS_PER_STEP = 1 << 18


@dataclass(frozen=True)
class Prototypes:
    """Language prototypes: ``languages`` in ascending order, with one row of ``vectors`` per language."""

    languages: tuple[str, ...]
    vectors: np.ndarray
    ngram_letters: int


def learn_languages(
    docs: DataFrame, dimensions: int = DIMENSIONS, ngram_letters: int = NGRAM_LETTERS
) -> Prototypes:
    """Fit language prototypes on rows with a non-null ``lang`` and at least one letter. Duplicates count each time.

    The sums are integers, so the result is independent of row order. Raises ValueError if there are more than
    ``MAX_LANGUAGES`` languages, which bounds the model size.
    """

    def sum_profiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            encoded_langs = batch["lang"].dictionary_encode()
            sums = np.zeros((len(encoded_langs.dictionary), dimensions), np.int64)
            texts = batch["text"].to_pylist()
            for chunk in _text_batch_slices(texts):
                weights, ngrams = _weighted_ngrams(
                    texts[chunk], dimensions, ngram_letters
                )
                lang_ids, inverse = np.unique(
                    encoded_langs.indices[chunk].to_numpy(), return_inverse=True
                )
                sums[lang_ids] += _bundle_vectors(
                    np.eye(len(lang_ids), dtype=np.float32)[inverse].T @ weights, ngrams
                )
            yield pa.record_batch(
                {"lang": encoded_langs.dictionary, "vector": pa.array(list(sums))}
            )

    labelled = docs.select(
        F.col("lang").cast("string").alias("lang"), text_or_empty().alias("text")
    )
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    parts = labelled.mapInArrow(
        sum_profiles, "lang string, vector array<bigint>"
    ).select("lang", F.posexplode("vector"))
    sums = (
        parts.groupBy("lang", "pos")
        .agg(F.sum("col").alias("sum"))
        .limit(MAX_LANGUAGES * dimensions + 1)
        .toArrow()
    )
    if len(sums) > MAX_LANGUAGES * dimensions:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    sums = sums.sort_by([("lang", "ascending"), ("pos", "ascending")])
    languages = tuple(sums["lang"].unique().to_pylist())
    return Prototypes(
        languages,
        sums["sum"].to_numpy().reshape(len(languages), dimensions),
        ngram_letters,
    )


def identify_languages(docs: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Add ``lang_pred``, the language nearest to the full text, and ``score``, its cosine similarity clipped to [0, 1].

    Only ``text`` is read. A text that is null or has no letters gets ``und`` with a score of 0, as does every text if
    there are no prototypes. Ties go to the language that sorts first.
    """
    labels = np.array([*prototypes.languages, UNDETERMINED], object)
    broadcast_prototypes = docs.sparkSession.sparkContext.broadcast(
        _l2_normalize(prototypes.vectors)
    )
    dimensions = prototypes.vectors.shape[1]
    ngram_letters = prototypes.ngram_letters

    def predict(column: pa.Array) -> dict:
        texts = column.to_pylist()
        nearest = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        valid_rows = np.flatnonzero(
            [len(labels) > 1 and any(map(str.isalpha, text)) for text in texts]
        )
        for rows in (
            valid_rows[chunk]
            for chunk in _text_batch_slices([texts[row] for row in valid_rows])
        ):
            profiles = compute_text_profiles(
                [texts[row] for row in rows], dimensions, ngram_letters
            )
            similarities = _l2_normalize(profiles) @ broadcast_prototypes.value.T
            nearest[rows], scores[rows] = similarities.argmax(axis=1), similarities.max(
                axis=1
            ).clip(0, 1)
        return {"lang_pred": labels[nearest], "score": scores}

    return with_fields(
        docs,
        compute_text_metrics(
            predict, "lang_pred string, score double", text_or_empty()
        ),
    )


def compute_text_profiles(
    texts: list[str], dimensions: int, ngram_letters: int
) -> np.ndarray:
    """Return one profile vector per text.

    An n-gram that occurs c times has weight 1 + floor(log2(c)), so frequent n-grams do not dominate.
    """
    return _bundle_vectors(*_weighted_ngrams(texts, dimensions, ngram_letters))


def letter_bits(letter: str, dimensions: int) -> np.ndarray:
    """Return a letter's bit-packed vector. A set bit encodes -1, so XOR is multiplication. Rotation is by one byte."""
    return np.frombuffer(
        hashlib.shake_128(letter.encode()).digest(dimensions // 8), np.uint8
    )


def _weighted_ngrams(
    texts: list[str], dimensions: int, ngram_letters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text-by-n-gram weight matrix and the bit-packed vector of each distinct n-gram."""
    alphabet, letters, rows = _encode_letters(texts)
    letter_vectors = np.stack([letter_bits(letter, dimensions) for letter in alphabet])
    count = max(len(letters) - ngram_letters + 1, 0)
    ngrams, vectors = letters[:count], letter_vectors
    for pos in range(1, ngram_letters):
        extended = pa.array(
            ngrams.astype(np.int64) * len(alphabet) + letters[pos : pos + count]
        ).dictionary_encode()
        prefixes, suffixes = np.divmod(extended.dictionary.to_numpy(), len(alphabet))
        ngrams = extended.indices.to_numpy()
        vectors = np.roll(vectors, 1, axis=1)[prefixes] ^ letter_vectors[suffixes]
    flat_indices = (rows[:count] * len(vectors) + ngrams)[
        rows[:count] == rows[ngram_letters - 1 :][:count]
    ]
    frequencies = np.bincount(
        flat_indices, minlength=len(texts) * len(vectors)
    ).reshape(len(texts), len(vectors))
    return np.frexp(frequencies)[1].astype(np.float32), vectors


def _encode_letters(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the alphabet, the texts encoded as letter ids, and each letter's row index.

    Runs of non-letter characters are collapsed into a single space.
    """
    padded = [f" {unicodedata.normalize('NFC', text.lower())} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    letter_codes = [
        cp
        for cp in np.flatnonzero(np.bincount(code_points))
        if unicodedata.category(chr(cp))[0] in "LM"
    ]
    code_to_id = np.zeros(code_points.max() + 1, np.int32)
    code_to_id[letter_codes] = np.arange(1, len(letter_codes) + 1)
    letters = code_to_id[code_points]
    rows = np.repeat(np.arange(len(texts)), list(map(len, padded)))
    keep_mask = np.ones(len(letters), bool)
    keep_mask[1:] = (letters[1:] > 0) | (letters[:-1] > 0) | (rows[1:] != rows[:-1])
    return [" ", *map(chr, letter_codes)], letters[keep_mask], rows[keep_mask]


def _bundle_vectors(weights: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    negative_sums = np.zeros((len(weights), ngrams.shape[1] * 8), np.int64)
    for start in range(0, len(ngrams), _NGRAMS_PER_STEP):
        chunk = slice(start, start + _NGRAMS_PER_STEP)
        negative_sums += (
            weights[:, chunk] @ np.unpackbits(ngrams[chunk], axis=1).astype(np.float32)
        ).astype(np.int64)
    return weights.sum(axis=1, dtype=np.int64, keepdims=True) - 2 * negative_sums


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _text_batch_slices(texts: list[str]) -> Iterator[slice]:
    start = n_chars = 0
    for stop, text in enumerate(texts):
        n_chars += len(text)
        if stop > start and (
            n_chars > _CHARS_PER_STEP or stop - start == _TEXTS_PER_STEP
        ):
            yield slice(start, stop)
            start, n_chars = stop, len(text)
    if texts:
        yield slice(start, len(texts))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on three quarters of the documents and predict the language of all, including the ``held_out`` split."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)
    )
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", is_held_out.alias("held_out"), "text", "lang"
    )
    return identify_languages(
        docs.drop("lang"), learn_languages(docs.filter("NOT held_out"))
    ).drop("text")
