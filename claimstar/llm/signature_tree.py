"""Find similar sets within a task by dual-tree traversal of signature trees.

Each leaf represents one set, with a bit for each token it shares with another set in the task. An internal node holds
the bitwise OR of its children's bitmaps and their minimum and maximum set sizes. The overlap of two nodes is an upper
bound on the overlap of any two sets below them, so a node pair is pruned if that bound cannot meet the similarity
threshold. For leaves, the bound is exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

FAN_OUT = 4
# Batch size for node pair comparisons, in 64-bit words.
WORDS_PER_STEP = 1 << 19


class Level(NamedTuple):
    """The nodes at one tree level. The children of node ``i`` start at index ``FAN_OUT * i`` in the level below."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


def token_bitmaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build one bitmap per set, with a dedicated bit for each token that occurs in at least two sets."""
    _, tokens, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    rows = np.repeat(np.arange(len(sets)), [len(tokens) for tokens in sets])
    is_shared = counts[tokens] > 1
    bits = (np.cumsum(counts > 1) - 1)[tokens[is_shared]]
    bitmaps = np.zeros((len(sets), np.count_nonzero(counts > 1) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps,
        (rows[is_shared], bits // 64),
        np.uint64(1) << (bits % 64).astype(np.uint64),
    )
    return bitmaps


def similar_sets(
    left: Level, right: Level | None, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of leaf pairs with a Jaccard similarity of at least ``percent``.

    Each pair has one leaf from each side. If ``right`` is None, self-join ``left`` and return each pair once.
    """
    is_self_join = right is None
    level_pairs = [(left, left if is_self_join else right)]
    while any(len(level.bitmaps) > 1 for level in level_pairs[-1]):
        level_pairs.append(tuple(map(_build_parent_level, level_pairs[-1])))
    batch_size = max(WORDS_PER_STEP // (left.bitmaps.shape[1] * FAN_OUT**2), 1)
    child_offsets_a, child_offsets_b = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)

    def traverse(height: int, a: np.ndarray, b: np.ndarray) -> Iterator[np.ndarray]:
        is_candidate = _may_be_similar(*level_pairs[height], a, b, percent)
        a, b = a[is_candidate], b[is_candidate]
        if not height:
            yield np.stack((a, b))
            return
        left_level, right_level = level_pairs[height - 1]
        for start in range(0, len(a), batch_size):
            children_a = (
                a[start : start + batch_size, None] * FAN_OUT + child_offsets_a
            ).ravel()
            children_b = (
                b[start : start + batch_size, None] * FAN_OUT + child_offsets_b
            ).ravel()
            is_valid = (children_a < len(left_level.bitmaps)) & (
                children_b < len(right_level.bitmaps)
            )
            if is_self_join:
                is_valid &= children_a <= children_b
            yield from traverse(height - 1, children_a[is_valid], children_b[is_valid])

    root = np.zeros(1, np.int64)
    a, b = np.hstack(
        [np.empty((2, 0), np.int64), *traverse(len(level_pairs) - 1, root, root)]
    )
    return (a[a < b], b[a < b]) if is_self_join else (a, b)


def _build_parent_level(level: Level) -> Level:
    group_starts = np.arange(0, len(level.bitmaps), FAN_OUT)
    return Level(
        np.bitwise_or.reduceat(level.bitmaps, group_starts),
        np.minimum.reduceat(level.smallest, group_starts),
        np.maximum.reduceat(level.largest, group_starts),
    )


def _may_be_similar(
    ours: Level, theirs: Level, a: np.ndarray, b: np.ndarray, percent: int
) -> np.ndarray:
    common_bits = np.bitwise_count(ours.bitmaps[a] & theirs.bitmaps[b]).sum(
        axis=1, dtype=np.int64
    )
    overlap = np.minimum(common_bits, np.minimum(ours.largest[a], theirs.largest[b]))
    union = (
        np.maximum(ours.smallest[a], overlap)
        + np.maximum(theirs.smallest[b], overlap)
        - overlap
    )
    return 100 * overlap >= percent * union
