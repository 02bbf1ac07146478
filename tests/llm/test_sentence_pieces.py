"""Test chunked encoding against whole-text SentencePiece encoding, and the encode/decode round trip."""

import itertools
import random
import struct
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from claimstar.llm.corpus import read_corpus_table, tokenizer_file
from claimstar.llm.piece_lattice import best_states, max_plus
from claimstar.llm.sentence_pieces import (
    MODEL,
    decode,
    encode,
    sentence_piece_round_trip,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tests.support import create_df, sort_rows, collect_rows


@pytest.fixture(scope="module")
def model_path() -> str:
    return tokenizer_file(MODEL)


def write_unigram_model(path: Path) -> str:
    """Write a unigram model as raw protobuf, with random scores for all strings of a and b up to length four."""

    def serialize_piece(text: str, score: float, piece_type: int) -> bytes:
        fields = (
            bytes([0x0A, len(text.encode())])
            + text.encode()
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        return bytes([0x0A, len(fields)]) + fields

    rng = random.Random(0)
    vocab = [
        "▁",
        *(
            "".join(letters)
            for length in range(1, 5)
            for letters in itertools.product("ab", repeat=length)
        ),
    ]
    normal_pieces = b"".join(
        serialize_piece(text, -rng.randint(8, 40) / 8, 1) for text in vocab
    )
    fallback_pieces = b"".join(
        serialize_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)
    )
    unigram_with_byte_fallback = b"\x12\x05\x18\x01\x98\x02\x01"
    path.write_bytes(
        serialize_piece("<unk>", 0, 2)
        + fallback_pieces
        + normal_pieces
        + unigram_with_byte_fallback
    )
    return str(path)


@pytest.mark.parametrize("count", [1, 2, 3, 6, 7])
def test_scan_finds_highest_scoring_path(count):
    rng = np.random.default_rng(count)
    state_counts = [1, *rng.integers(1, 4, count)]
    matrices = [rng.normal(size=shape) for shape in itertools.pairwise(state_counts)]

    def score_path(path) -> float:
        return sum(
            matrix[transition]
            for matrix, transition in zip(matrices, itertools.pairwise(path))
        )

    assert tuple(best_states(matrices)) == max(
        itertools.product(*map(range, state_counts)), key=score_path
    )


def test_max_plus_product_is_associative():
    a, b, c = np.random.default_rng(0).choice([-np.inf, -3, -1, 0, 2], (3, 4, 4))
    assert np.array_equal(max_plus(max_plus(a, b), c), max_plus(a, max_plus(b, c)))


def test_chunked_encoding_matches_whole_text_encoding(spark, model_path, at_scale):
    rng = random.Random(0)
    long_runs = [
        "a" * 1001,
        "=" * 333,
        "x" + " " * 200 + "y",
        "ab" * 300,
        "漢字😀\U0010fffd" * 60,
        "é" * 40,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *long_runs,
        random_text(rng, 3000),
        random_text(rng, 500).replace(" ", ""),
    ]
    texts.append("\n".join(EDGE_CASE_TEXTS[1:]) * 9)
    rows = [*enumerate(texts), (None, texts[-1]), (9, texts[9])]
    docs_df = documents(spark, rows).withColumns(
        {name: F.lit("old") for name in ("ids", "kept", "chunk")}
    )
    processor = SentencePieceProcessor(model_file=model_path)
    decoded_df = decode(encode(docs_df, model_path, chunk_chars=64), model_path)
    assert collect_rows(decoded_df) == sort_rows(
        (doc_id, processor.encode(text or ""), text or "") for doc_id, text in rows
    )


def test_unigram_encoding_finds_optimal_segmentation(spark, tmp_path):
    path = write_unigram_model(tmp_path / "unigram.model")
    rng = random.Random(0)
    processor = SentencePieceProcessor(model_file=path)
    texts = [
        "".join(rng.choices("ab?", (20, 20, 1), k=length)) for length in (10, 100, 2000)
    ] + ["a" * 999]
    for doc_id, ids in collect_rows(
        encode(documents(spark, enumerate(texts)), path, chunk_chars=16)
    ):
        assert processor.decode(ids) == texts[doc_id]
        assert sum(processor.get_score(ids)) == sum(
            processor.get_score(processor.encode(texts[doc_id]))
        )


def test_large_document_encoding_matches_sentencepiece(spark, model_path):
    text = random_text(random.Random(0), 200_000) + "z" * 100_001
    [(_, ids)] = collect_rows(encode(documents(spark, [(1, text)]), model_path))
    assert ids == SentencePieceProcessor(model_file=model_path).encode(text)


def test_invalid_token_ids_decode_to_null(spark, model_path):
    encoded_df = create_df(
        spark, "ids array<int>", [(None,), ([None],), ([-1],), ([32_000],)]
    )
    assert collect_rows(decode(encoded_df, model_path).select("text")) == [(None,)] * 4


def test_empty_input_returns_no_rows(spark, model_path):
    assert not decode(encode(documents(spark, []), model_path), model_path).collect()


def test_sample_corpus_round_trips(spark, model_path, sample_dir):
    processor = SentencePieceProcessor(model_file=model_path)
    ids_by_doc = {
        row.doc_id: processor.encode(row.text)
        for row in read_corpus_table(spark, sample_dir).collect()
    }
    expected = sort_rows(
        (doc_id, len(ids), ids, True) for doc_id, ids in ids_by_doc.items()
    )
    assert collect_rows(sentence_piece_round_trip(spark, sample_dir)) == expected
