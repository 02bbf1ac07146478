"""Synthetic document generators and pure Python reference implementations shared by the operator tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

_SYLLABLES = (
    "an be ci do er fu ga hi in jo ka le mo nu or pa qui re st th ul va wo ly".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c\n",
    "one",
    "ONE",
    "  two\twords ",
    "no break space\x1cand\x85controls\x00stay inside",
    "ÉTÉ été İstanbul ΟΔΟΣ 漢字 😀 é ́",
    "#*$%&|<> 12345\r\n#*$%&|<> 12345\r\n\n\n",
]


def random_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate words of one to four syllables, so that short words are frequent and long words are rare."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(random_words(rng, num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with words randomly replaced, inserted or deleted."""
    words = text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = random_words(
            rng, rng.randint(0, 1)
        )
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", rows)
