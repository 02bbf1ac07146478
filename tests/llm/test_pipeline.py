"""End-to-end tests for the corpus pipeline, using synthetic documents that exercise all five stages."""

import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimstar.llm.corpus import tokenizer_file
from claimstar.llm.packing import TOKENIZER
from claimstar.storage.scratch import materialize
from corpus_pipeline import STAGES, run
from tests.llm.support import documents, random_text
from tests.support import sort_rows, collect_rows


def with_document_columns(docs):
    return docs.selectExpr(
        "*", "string(NULL) AS lang", "'web' AS source", "0L AS n_chars"
    )


def test_applies_each_stage_and_preserves_clean_documents(spark):
    rng = random.Random(0)
    text_a, text_b, text_c, text_d, long_text = (
        random_text(rng, num_words) for num_words in (200, 200, 200, 200, 6000)
    )
    footer = random_text(rng, 12)
    # The token below is a dummy value, not a real credential.
    secret_template = text_c + ' token = "{}"'
    rows = [
        (1, f"{text_a}\n{footer}"),
        (1, f"{text_a}\n{footer}"),
        (2, f"{text_b}\n{footer} again"),
        (3, text_b),
        (
            4,
            text_b.replace(" ", "\n", 1).replace(
                text_b[600:620], text_b[600:620].replace(" ", "\n", 1)
            ),
        ),
        (5, secret_template.format("9f2c41d07be83a65c1e4f70b2d98a3c5e617b04d")),
        (6, "spam " * 100),
        (7, None),
        (8, long_text),
        (None, text_d),
    ]
    docs = with_document_columns(documents(spark, rows)).withColumns(
        {"findings": F.lit(1), "removed_lines": F.lit(2)}
    )
    input_dtypes, doc_ids_by_stage = docs.dtypes, []
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, "unused"), name)
        assert docs.dtypes == input_dtypes
        doc_ids_by_stage.append(
            [doc_id for doc_id, in collect_rows(docs.select("doc_id"))]
        )
    assert doc_ids_by_stage == [
        [1, 1, 2, 3, 4, 5, 8, None],
        [1, 1, 2, 4, 5, 8, None],
        [1, 2, 5, 8, None],
        [1, 2, 5, 8, None],
    ]
    expected_texts = {
        1: rows[0][1],
        2: text_b,
        5: secret_template.format("<REDACTED>"),
        8: long_text,
        None: text_d,
    }
    assert collect_rows(docs) == sort_rows(
        (doc_id, text, None, "web", len(text), 1, 2)
        for doc_id, text in expected_texts.items()
    )

    tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER))
    chunks = STAGES[-1][1](spark, docs, "unused").orderBy("piece").collect()
    for doc_id, text in expected_texts.items():
        token_ids = np.frombuffer(
            b"".join(chunk.ids for chunk in chunks if chunk.doc_id == doc_id), "<u4"
        )
        assert token_ids.tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            1,
        ]


def test_empty_input_returns_no_chunks(spark, tmp_path):
    with_document_columns(documents(spark, [])).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert not run(spark, str(tmp_path)).collect()
