"""Tests for tokenization against the ``tokenizers`` library, and packing against sequential best-fit decreasing."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimstar.llm.corpus import read_corpus_table, tokenizer_file
from claimstar.llm.packing import (
    TOKENIZER,
    best_fit_packing,
    best_fit_plan,
    pack_pieces,
    build_sequences,
)
from claimstar.llm.tokens import token_pieces
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tests.support import create_df, sort_rows, collect_rows


def reference_chunks(rows, tokenizer_name: str, max_length: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    chunks = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(token_ids), max_length)):
            chunk = token_ids[start : start + max_length]
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    len(chunk),
                    np.array(chunk, "<u4").tobytes(),
                )
            )
    return chunks


def reference_bin_loads(lengths, capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in loads if load + length <= capacity]
        if candidate_loads:
            loads[loads.index(max(candidate_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


def contiguous_bin_loads(placements) -> list[int]:
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_chunk_token_ids_match_tokenizers_library(spark, name):
    texts = [*EDGE_CASE_TEXTS, "a<|endoftext|>b it's 'S", "2 ^ 3", "a " * 15, "a " * 16]
    texts += ["x" * 5000, random_text(random.Random(0), 3000)]
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    chunks_df = token_pieces(documents(spark, rows), tokenizer_file(name), 16, 1)
    assert collect_rows(chunks_df) == sort_rows(reference_chunks(rows, name, 16))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 32), max_size=120), st.integers(32, 70))
def test_plan_matches_sequential_best_fit_decreasing(lengths, capacity):
    placements = [
        (
            first_sequence + rank // chunks_per_sequence,
            first_offset + rank % chunks_per_sequence * length,
            length,
        )
        for length, first_rank, end_rank, first_sequence, chunks_per_sequence, first_offset in best_fit_plan(
            Counter(lengths), capacity
        )
        for rank in range(end_rank - first_rank)
    ]
    assert sorted(length for *_, length in placements) == sorted(lengths)
    assert contiguous_bin_loads(placements) == reference_bin_loads(lengths, capacity)


def test_plan_size_is_bounded_for_trillions_of_chunks():
    rng = random.Random(0)
    histogram = {length: rng.randrange(10**12 // length) for length in range(1, 4097)}
    plan = best_fit_plan(histogram, 4096)
    assert sum(step.end_rank - step.first_rank for step in plan) == sum(
        histogram.values()
    )
    assert len(plan) <= 2 * 4096 * 13


def test_handles_skewed_lengths_duplicates_and_column_name_collisions(spark, at_scale):
    rng = random.Random(0)
    rows = [
        (rng.choice([None, 7, n]), 0, rng.choice([9, rng.randint(1, 50)]), n, "old")
        for n in range(600)
    ]
    packed_df = pack_pieces(
        create_df(
            spark,
            "doc_id bigint, piece int, length bigint, piece_key int, offset string",
            rows,
        ),
        50,
    )
    actual = collect_rows(
        packed_df.select("piece_key", "sequence_id", "offset", "length")
    )
    assert sorted(row[0] for row in actual) == list(range(600))
    assert contiguous_bin_loads(row[1:] for row in actual) == reference_bin_loads(
        [row[2] for row in rows], 50
    )


def test_sequences_concatenate_chunks_in_offset_order(spark):
    rows = [(1, 0, 1, b"aaaa"), (2, 0, 2, b"bbbbbbbb"), (3, 0, 3, b"c" * 12)]
    packed_df = pack_pieces(
        create_df(spark, "doc_id bigint, piece int, length bigint, ids binary", rows), 3
    )
    assert collect_rows(build_sequences(packed_df)) == [
        (0, b"c" * 12, [3], [0]),
        (1, b"bbbbbbbbaaaa", [2, 1], [0, 2]),
    ]


def test_rejects_invalid_chunk_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            create_df(
                spark,
                "doc_id bigint, piece int, length bigint",
                [(1, 0, 9), (2, 0, 0), (3, 0, None)],
            ),
            8,
        )


def test_empty_input_returns_no_chunks(spark):
    assert not pack_pieces(
        token_pieces(documents(spark, []), tokenizer_file(TOKENIZER), 16, 1), 16
    ).count()


def test_packs_sample_corpus_without_data_loss(spark, sample_dir):
    actual = collect_rows(best_fit_packing(spark, sample_dir))
    expected_chunks = reference_chunks(
        collect_rows(read_corpus_table(spark, sample_dir).select("doc_id", "text")),
        TOKENIZER,
        4096,
    )
    assert sort_rows(row[:5] for row in actual) == sort_rows(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected_chunks
    )
    assert contiguous_bin_loads(
        (*row[5:], row[3]) for row in actual
    ) == reference_bin_loads([chunk[3] for chunk in expected_chunks], 4096)
