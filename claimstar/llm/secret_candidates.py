"""Detect candidate secrets in text and extract the features used to classify them."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PEM_LABEL = "[A-Z ]{0,20}PRIVATE KEY"

# Group 1 captures the candidate. Earlier patterns take precedence on overlap. Must be valid in both RE2 and Python.
PATTERNS = {
    "private key": rf"(-----BEGIN {_PEM_LABEL}-----[A-Za-z0-9+/=\s\\]{{32,}}-----END {_PEM_LABEL}-----)",
    "URL password": r"://[^\s:/@]{1,64}:([^\s/@]{4,128})@",
    "assigned value": r"""(?i:password|passwd|pwd|secret|token|[a-z]_?key)["']? {0,3}[:=] {0,3}["']?([^\s"',;]{6,})""",
    "long token": r"([A-Za-z0-9_+/-]{16,}(?:\.[A-Za-z0-9_-]{16,}){0,2}={0,2})",
}
CONTEXT_CHARS = 40

# API key prefixes of well-known services, followed by the PEM block and JWT prefixes.
KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "glpat-",
    "hf_",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
_OTHER_PREFIXES = ("-----BEGIN", "eyJ")

SECRET_WORDS = "access api auth authorization bearer credential key passwd password pwd secret token".split()
HARMLESS_WORDS = "build checksum commit digest etag hash id integrity md order revision sha trace uuid version".split()
PLACEHOLDER_WORDS = "change dummy example fake here insert placeholder redacted replace sample todo xxx your".split()
SAMPLE_PATH_WORDS = (
    "demo doc docs example examples fixtures mock readme sample spec test tests".split()
)
SETTINGS_PATH_WORDS = (
    "conf config credentials deploy env prod production secrets settings".split()
)
CODE_WORDS = """account admin application buffer cache class client config connection context controller create data
    database default environ error factory field file get handler index input item list manager message method model
    name none null number object output process provider read request required response result server service
    session set string table type update user value window write""".split()

FEATURES = """length entropy digits capitals small_letters hex_digits class_changes usual_letter_pairs runs
    dictionary_coverage has_placeholder has_key_prefix sample_path settings_path secret_name harmless_name
    placeholder_name secret_word_near harmless_word_near is_assigned is_in_url""".split()

_MAX_WORD_LENGTH = 20
_NUM_COMMON_BIGRAMS = 200


class Candidate(NamedTuple):
    start: int
    stop: int
    kind: str


class Dictionary:
    """Lowercase words of at least three letters, including programming terms, and their most common letter bigrams."""

    def __init__(self, words: Iterable[str] = ()):
        all_words = (
            *words,
            *SECRET_WORDS,
            *HARMLESS_WORDS,
            *PLACEHOLDER_WORDS,
            *CODE_WORDS,
        )
        self.words = frozenset(word for word in all_words if len(word) >= 3)
        bigram_counts = Counter(
            bigram for word in sorted(self.words) for bigram in pairwise(word)
        )
        self.usual_pairs = frozenset(
            bigram for bigram, _ in bigram_counts.most_common(_NUM_COMMON_BIGRAMS)
        )

    def coverage(self, text: str) -> float:
        """Return the fraction of characters in lowercase ``text`` that are covered by dictionary words."""
        num_covered = covered_end = 0
        for start in range(len(text)):
            stops = range(
                min(start + _MAX_WORD_LENGTH, len(text)),
                max(covered_end, start + 2),
                -1,
            )
            covered_end = next(
                (stop for stop in stops if text[start:stop] in self.words), covered_end
            )
            num_covered += covered_end > start
        return num_covered / len(text)


def find_candidates(texts: pa.Array) -> list[list[Candidate]]:
    """Return each text's candidates sorted by code point offset, skipping long tokens that are plain words."""
    candidates: list[list[Candidate]] = [[] for _ in range(len(texts))]
    for kind, pattern in PATTERNS.items():
        for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)):
            text = texts[row].as_py()
            is_matched = np.zeros(len(text), bool)
            for start, stop, _ in candidates[row]:
                is_matched[start:stop] = True
            candidates[row] += (
                Candidate(*match.span(1), kind)
                for match in re.finditer(pattern, text, re.ASCII)
                if not (
                    match[0].isalpha()
                    and match[0][1:].islower()
                    or is_matched[slice(*match.span(1))].any()
                )
            )
    return list(map(sorted, candidates))


def features(
    value: str, before: str, after: str, path: str, dictionary: Dictionary
) -> list[float]:
    """Compute the ``FEATURES`` vector for a non-empty value, given its surrounding text and document path."""
    lowered, length = value.lower(), len(value)
    classes = [
        (
            "9"
            if char.isdigit()
            else "A" if char.isupper() else "a" if char.islower() else "."
        )
        for char in value
    ]
    bigrams = [
        bigram
        for bigram in pairwise(lowered)
        if bigram[0].isalpha() and bigram[1].isalpha()
    ]
    name_words = _words("".join(before.rstrip("\"' :=").split()[-1:]))[-3:]
    context_words = _words(before)[-4:] + _words(after)[:2]
    path_words = _words(path)
    return [
        length,
        -sum(
            count / length * math.log2(count / length)
            for count in Counter(value).values()
        ),
        *(classes.count(char_class) / length for char_class in "9Aa"),
        sum(char in "0123456789abcdef" for char in lowered) / length,
        sum(a != b for a, b in pairwise(classes)) / length,
        sum(bigram in dictionary.usual_pairs for bigram in bigrams)
        / max(len(bigrams), 1),
        sum(0 <= ord(b) - ord(a) <= 1 for a, b in pairwise(value)) / length,
        dictionary.coverage(lowered),
        any(word in lowered for word in PLACEHOLDER_WORDS),
        value.startswith(KEY_PREFIXES + _OTHER_PREFIXES),
        any(word in SAMPLE_PATH_WORDS for word in path_words),
        any(word in SETTINGS_PATH_WORDS for word in path_words),
        *(
            any(word in keywords for word in name_words)
            for keywords in (SECRET_WORDS, HARMLESS_WORDS, PLACEHOLDER_WORDS)
        ),
        *(
            any(word in keywords for word in context_words)
            for keywords in (SECRET_WORDS, HARMLESS_WORDS)
        ),
        before.rstrip("\"' ").endswith((":", "=")),
        before.endswith(":") and after.startswith("@"),
    ]


def _words(text: str) -> list[str]:
    return [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+(?![a-z])", text)]
