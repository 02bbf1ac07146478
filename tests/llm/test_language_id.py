"""Tests for text profiles against a per-character reference, and for language prediction on held-out documents."""

from collections import Counter

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from claimstar.llm import language_id
from claimstar.llm.language_id import (
    identify_languages,
    learn_languages,
    letter_bits,
    compute_text_profiles,
)
from tests.support import create_df, collect_rows

SENTENCES = {
    "en": "the weather is nice today and the children are playing in the garden with their friends",
    "de": "das Wetter ist heute schön und die Kinder spielen mit ihren Freunden im Garten",
    "ru": "сегодня хорошая погода и дети играют в саду со своими друзьями",
    "zh": "今天天气很好孩子们和朋友在花园里玩",
}


def reference_profile(text: str) -> np.ndarray:
    normalized = regex.sub(r"[^\p{L}\p{M}]+", " ", f" {text.lower()} ")
    profile = np.zeros(256, np.int64)
    for ngram, count in Counter(
        normalized[start : start + 3] for start in range(len(normalized) - 2)
    ).items():
        first, second, third = (
            1 - 2 * np.unpackbits(letter_bits(letter, 256)).astype(np.int64)
            for letter in ngram
        )
        profile += count.bit_length() * np.roll(first, 16) * np.roll(second, 8) * third
    return profile


def test_text_profiles_match_reference():
    texts = [*SENTENCES.values(), "", "12 !", "a", "abc", "cba", "la, " * 1000]
    assert np.array_equal(
        compute_text_profiles(texts, 256, 3),
        [reference_profile(text) for text in texts],
    )


def test_identifies_languages_across_scripts_and_edge_cases(spark):
    training_rows = [
        *SENTENCES.items(),
        ("en", SENTENCES["en"]),
        (None, "unlabelled"),
        ("xx", None),
        ("yy", "123"),
    ]
    prototypes = learn_languages(
        create_df(spark, "lang string, text string", training_rows)
    )
    assert prototypes.languages == ("de", "en", "ru", "zh")
    cases = [
        ("en", "THE GARDEN! " * 300_000),
        ("de", "die Kinder"),
        ("ru", "дети в саду"),
        ("zh", "天气很好"),
    ]
    cases += [("und", None), ("und", ""), ("und", "12 + 34 😀"), ("und", None)]
    docs = create_df(spark, "wanted string, text string", cases).withColumns(
        {"score": F.lit("old"), "lang": F.lit("de")}
    )
    for expected, predicted, score in collect_rows(
        identify_languages(docs, prototypes).select("wanted", "lang_pred", "score")
    ):
        assert predicted == expected
        assert score == 0 if expected == "und" else 0 < score <= 1


def test_breaks_ties_alphabetically(spark):
    docs = create_df(
        spark, "lang string, text string", [("b", "same text"), ("a", "same text")]
    )
    assert collect_rows(
        identify_languages(docs, learn_languages(docs)).select("lang_pred")
    ) == [("a",), ("a",)]


def test_predicts_undetermined_without_training_data(spark):
    docs = create_df(spark, "lang string, text string", [(None, "some text")])
    prototypes = learn_languages(docs)
    assert collect_rows(
        identify_languages(docs, prototypes).select("lang_pred", "score")
    ) == [("und", 0.0)]
    assert not identify_languages(docs.limit(0), prototypes).collect()


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 3)
    with pytest.raises(ValueError, match="more than 3"):
        learn_languages(create_df(spark, "lang string, text string", SENTENCES.items()))


def test_classifies_held_out_documents_accurately(spark, large_dir):
    docs = spark.read.parquet(f"{large_dir}/documents.parquet")
    held_out_df = (
        language_id.language_id(spark, large_dir)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    count, accuracy = held_out_df.agg(
        F.count("*"), F.avg(F.expr("int(lang = lang_pred)"))
    ).first()
    assert count == pytest.approx(docs.count() / 4, rel=0.05)
    assert accuracy > 0.99
