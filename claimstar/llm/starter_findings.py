"""Synthetic training data to bootstrap the secret scanner before manually labelled findings are available.

Secrets are random strings in common credential formats. Negative examples cover typical false positives: hashes,
identifiers, numbers, placeholders, variable references, and example keys in documentation.
"""

from __future__ import annotations

import random
import string
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from claimstar.llm import secret_candidates as candidates
from claimstar.llm.secret_candidates import Dictionary

_HEX = "0123456789abcdef"
_UPPER_ALPHANUMERIC = string.ascii_uppercase + string.digits
_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"

Setting = tuple[str, str]


class _FindingGenerator:
    def __init__(self, dictionary: Dictionary, seed: int):
        self._chance = random.Random(seed)
        self._words = sorted(
            dictionary.words - {*candidates.SECRET_WORDS, *candidates.PLACEHOLDER_WORDS}
        )

    def finding(self) -> dict:
        is_secret, make_value, make_context, path_words = self._any(
            (True, self._service_key, self._prose, ()),
            (
                True,
                self._service_key,
                self._named_secret,
                candidates.SETTINGS_PATH_WORDS,
            ),
            (True, self._random_key, self._named_secret, ()),
            (
                True,
                self._random_key,
                self._named_secret,
                candidates.SETTINGS_PATH_WORDS,
            ),
            (
                True,
                self._password,
                self._any(self._named_secret, self._url),
                candidates.SETTINGS_PATH_WORDS,
            ),
            (False, self._random_key, self._named_harmless, ()),
            (False, self._random_key, self._prose, ()),
            (
                False,
                self._any(self._random_key, self._password),
                self._shown,
                candidates.SAMPLE_PATH_WORDS,
            ),
            (False, self._number, self._any(self._prose, self._named_harmless), ()),
            (False, self._identifier, self._prose, candidates.SETTINGS_PATH_WORDS),
            (False, self._identifier, self._any(self._prose, self._named_secret), ()),
            (
                False,
                self._placeholder,
                self._any(self._named_secret, self._url),
                candidates.SAMPLE_PATH_WORDS,
            ),
        )
        before, after = make_context()
        path = "/".join(
            self._chance.choice(self._any(path_words or self._words, self._words))
            for _ in range(2)
        )
        return {
            "value": make_value(),
            "before": before,
            "after": after,
            "path": path,
            "is_secret": is_secret,
        }

    def _any(self, *options):
        return self._chance.choice(options)

    def _some(
        self,
        options: Sequence[str],
        min_count: int,
        max_count: int,
        separator: str = "",
    ) -> str:
        return separator.join(
            self._chance.choices(options, k=self._chance.randint(min_count, max_count))
        )

    def _service_key(self) -> str:
        prefix = self._any(*candidates.KEY_PREFIXES)
        key = prefix + (
            self._some(_UPPER_ALPHANUMERIC, 16, 16)
            if prefix.isupper()
            else self._some(_ALPHANUMERIC, 20, 48)
        )
        jwt = ".".join(f"eyJ{self._some(_ALPHANUMERIC, 20, 90)}" for _ in range(3))
        pem_block = f"-----BEGIN PRIVATE KEY-----\n{self._some(_BASE64, 64, 400)}\n-----END PRIVATE KEY-----"
        return self._chance.choices((key, jwt, pem_block), (8, 1, 1))[0]

    def _random_key(self) -> str:
        return self._some(
            self._any(_HEX, _HEX, _HEX.upper(), _ALPHANUMERIC, _BASE64), 16, 64
        )

    def _password(self) -> str:
        return self._some(_ALPHANUMERIC + "!#%*", 8, 20)

    def _number(self) -> str:
        return self._any(
            self._some(string.digits, 16, 24),
            str(uuid.UUID(int=self._chance.getrandbits(128))),
        )

    def _identifier(self) -> str:
        words = self._some(self._any(self._words, candidates.CODE_WORDS), 2, 5, " ")
        return self._any(words, words.title(), words.upper()).replace(
            " ", self._any("", "", "_", "-", "/", ".")
        )

    def _placeholder(self) -> str:
        words = [
            self._any(*candidates.PLACEHOLDER_WORDS),
            self._some(candidates.SECRET_WORDS, 1, 2, "_"),
        ]
        name = "_".join(self._chance.sample(words, 2))
        mask = self._any(*"xX0*") * self._chance.randint(8, 32)
        masked_key = self._any(*candidates.KEY_PREFIXES) + mask
        return self._any(
            name,
            name.upper(),
            f"<{name}>",
            f"${{{words[1].upper()}}}",
            words[1],
            mask,
            masked_key,
        )

    def _prose(self) -> Setting:
        return (
            f"{self._some(self._words, 0, 4, ' ')} ",
            f" {self._some(self._words, 0, 4, ' ')}",
        )

    def _named(self, names: Sequence[str]) -> Setting:
        before, after = self._prose()
        separator = self._any(" = ", " = ", "=", ": ", " ")
        quote = self._any('"', "'", "")
        return (
            f"{before}{self._some(names, 1, 2, '_')}{separator}{quote}",
            quote + after,
        )

    def _named_secret(self) -> Setting:
        return self._named(candidates.SECRET_WORDS)

    def _named_harmless(self) -> Setting:
        return self._named(candidates.HARMLESS_WORDS)

    def _shown(self) -> Setting:
        return (
            f'{self._any(*candidates.PLACEHOLDER_WORDS)}_{self._any(*candidates.SECRET_WORDS)} = "',
            '"',
        )

    def _url(self) -> Setting:
        return (
            f"https://{self._any(*candidates.CODE_WORDS)}:",
            f"@{self._any(*candidates.CODE_WORDS)}.invalid/",
        )


def generate_synthetic_findings(
    spark: SparkSession, dictionary: Dictionary, count: int = 6_000, seed: int = 0
) -> DataFrame:
    """Generate rows of ``value``, ``before``, ``after``, ``path`` and ``is_secret``, with dictionary words as context."""
    generator = _FindingGenerator(dictionary, seed)
    return spark.createDataFrame(
        pa.Table.from_pylist([generator.finding() for _ in range(count)])
    )
