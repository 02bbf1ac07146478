"""Tests for the Jaccard join, connected components and signature trees against a brute-force all-pairs reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimstar.llm import jaccard_join, shingle_sets, signature_tree
from claimstar.llm.corpus import read_corpus_table
from claimstar.llm.jaccard_join import (
    drop_near_duplicates,
    ngram_jaccard_join,
    similarity_classes,
)
from claimstar.llm.signature_tree import Level, similar_sets, token_bitmaps
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_text,
    split_words,
)
from tests.support import sort_rows, collect_rows


def reference_shingles(text) -> set:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_pairs(sets, percent: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if set_a and 100 * len(set_a & set_b) >= percent * len(set_a | set_b)
    ]


def brute_force(rows) -> list[tuple]:
    sets = [reference_shingles(text) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in reference_pairs(sets, 75):
        degrees[a] += 1
        degrees[b] += 1
        merged = components[a] | components[b]
        for member in merged:
            components[member] = merged
    component_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return sort_rows(
        zip((doc_id for doc_id, _ in rows), map(len, sets), component_ids, degrees)
    )


def build_leaf_level(sets) -> Level:
    sizes = np.array(list(map(len, sets)))
    return Level(
        token_bitmaps([np.array(sorted(tokens), np.uint64) for tokens in sets]),
        sizes,
        sizes,
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=2, max_size=40),
    st.sampled_from([30, 75, 100]),
)
def test_signature_trees_match_reference_pairs(sets, percent):
    expected = reference_pairs(sets, percent)
    level = build_leaf_level(sets)
    split = len(sets) // 3 + 1
    assert sorted(zip(*similar_sets(level, None, percent))) == expected
    a, b = similar_sets(
        Level(*(array[:split] for array in level)),
        Level(*(array[split:] for array in level)),
        percent,
    )
    assert sorted(zip(a, b + split)) == [(a, b) for a, b in expected if a < split <= b]


def test_signature_trees_prune_most_dissimilar_pairs(monkeypatch):
    comparison_counts = []
    original_filter = signature_tree._may_be_similar
    monkeypatch.setattr(
        signature_tree,
        "_may_be_similar",
        lambda *args: comparison_counts.append(len(args[2])) or original_filter(*args),
    )
    duplicate_sets = [set(range(i // 2 * 20, i // 2 * 20 + 20)) for i in range(512)]
    a, _ = similar_sets(build_leaf_level(duplicate_sets), None, 75)
    assert len(a) == 256
    assert sum(comparison_counts) < 512 * 4


def test_clusters_chains_and_edge_cases_match_brute_force(spark, at_scale, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_SETS", 32)
    monkeypatch.setattr(shingle_sets, "BLOCK_BYTES", 9000)
    rng = random.Random(0)
    base_text = random_text(rng, 120)
    shared_passage = random_text(rng, 80)
    edit_chain = [random_text(rng, 200)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 5))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *edit_chain,
        *(apply_random_edits(rng, base_text, rng.randint(0, 6)) for _ in range(150)),
        *(
            f"{random_text(rng, rng.randint(1, 60))}\n{shared_passage}"
            for _ in range(60)
        ),
        *(
            f"{random_text(rng, prefix_length)} {shared_passage}"
            for prefix_length in (1, 20, 26)
            for _ in range(4)
        ),
        shared_passage,
        *("a b c d e f g", "A B C D E F G H", "p q r s t u", "p q r s t u v"),
        *("two words", "TWO\nwords", "x " * 9, "x " * 5),
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, -5),
        (None, base_text),
        (None, "has no id"),
        (0, texts[5]),
        (0, "shares an id"),
    ]
    assert collect_rows(similarity_classes(documents(spark, rows))) == brute_force(rows)


def test_templated_pages_form_one_component(spark):
    template = random_text(random.Random(0), 40)
    pages_df = spark.range(60_000).selectExpr(
        "id AS doc_id", f"'{template} page' || id AS text"
    )
    assert collect_rows(
        similarity_classes(pages_df).groupBy("component_id", "n_links").count()
    ) == [(0, 59_999, 60_000)]


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    text = random_text(random.Random(0), 300_000)
    rows = [(5, text), (3, text + " more"), (3, text + " more"), (None, text)]
    rows += [(7, None), (8, None), (9, " "), (None, "a")]
    docs = documents(spark, rows).withColumns(
        {name: F.lit(1) for name in ("identity", "rank", "digest", "size")}
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_rows(deduplicated_df) == sort_rows(
        (*row, 1, 1, 1, 1) for row in [rows[1], *rows[4:]]
    )


def test_empty_input_returns_no_rows(spark):
    assert not similarity_classes(documents(spark, [])).collect()


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="percent"):
        similarity_classes(documents(spark, []), percent=0)


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = collect_rows(read_corpus_table(spark, sample_dir).select("doc_id", "text"))
    assert collect_rows(ngram_jaccard_join(spark, sample_dir)) == brute_force(rows)
