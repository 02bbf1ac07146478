"""Word splitting and n-gram hashing for a batch of texts, using flat arrays.

A word is a run of characters other than the space and U+0009 to U+000D.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
_SPLITMIX = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class Words(NamedTuple):
    """Dictionary-encoded words in text order: word ``i`` is ``vocabulary[codes[i]]``, from text ``rows[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across machines."""
        unique_words = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )[self.codes]


def split_words(texts: pa.Array) -> Words:
    """Split texts into words. ``texts`` must not contain nulls."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.not_equal(pc.binary_length(tokens), 0)
    encoded = tokens.filter(is_word).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        pc.list_parent_indices(token_lists).filter(is_word).to_numpy(),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a 64-bit bijection in which every output bit depends on every input bit."""
    increment, first_multiplier, second_multiplier = map(np.uint64, _SPLITMIX)
    mixed = values.astype(np.uint64) + increment
    mixed = (mixed ^ (mixed >> 30)) * first_multiplier
    mixed = (mixed ^ (mixed >> 27)) * second_multiplier
    return mixed ^ (mixed >> 31)


def hash_windows(
    hashes: np.ndarray, row_indices: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and 64-bit hash of each word n-gram that lies within a single text."""
    num_windows = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = hashes[:num_windows]
    for offset in range(1, ngram_size):
        ngram_hashes = mix64(ngram_hashes) + hashes[offset : offset + num_windows]
    starts = np.flatnonzero(
        row_indices[:num_windows]
        == row_indices[ngram_size - 1 : ngram_size - 1 + num_windows]
    )
    return starts, ngram_hashes[starts]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))
