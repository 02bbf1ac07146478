"""Task-local cover trees and dual-tree maximum inner product search (Curtin and Ram, "Dual-tree fast exact
max-kernel search", 2014).

If a query lies within r of the centre q and a vector within s of the centre v, their inner product is at most
<q, v> + r|v| + s|q| + rs. A node pair is pruned if this bound is below the lowest k-th score in the query node.
A query's norm does not affect its ranking, so the query tree holds unit vectors, which cluster much more tightly.
"""

from __future__ import annotations

import math

import numpy as np

# The covering radius shrinks by this factor at each level of the tree.
BASE = 1.3
LEAF_POINTS = 16
SCORES_PER_STEP = 1 << 20
MAX_SCORE = 2**63 - 1
NO_SCORE = -MAX_SCORE - 1

# Floating-point tolerance: bounds are widened by this fraction of the largest possible inner product.
_SLACK = 1e-9


class CoverTree:
    """Array-backed cover tree rooted at node 0. Each node covers ``points[start:stop]``.

    A node's first point is its centre, shared with its first child, and all its points lie within ``radius`` of it.
    ``order`` maps each point to its index in the input.
    """

    def __init__(self, points: np.ndarray):
        self.order = np.arange(len(points))
        spans = [(0, len(points))]
        radii = []
        first_children = []
        for start, stop in spans:
            indices = self.order[start:stop]
            radii.append(_distances(points[indices]).max() if len(indices) > 1 else 0.0)
            first_children.append(len(spans))
            if len(indices) > LEAF_POINTS and radii[-1]:
                balls = _split_into_balls(
                    points,
                    indices,
                    BASE ** (math.ceil(math.log(radii[-1], BASE) - _SLACK) - 1),
                )
                self.order[start:stop] = np.concatenate(balls)
                stops = (start + np.cumsum(list(map(len, balls)))).tolist()
                spans += zip([start, *stops], stops)
            elif len(indices) > 1:
                spans += ((index, index + 1) for index in range(start, stop))
        self.points = points[self.order]
        self.norms = np.linalg.norm(self.points, axis=1)
        self.start, self.stop = np.array(spans).T
        self.radius = np.array(radii)
        self._child_bounds = np.array([*first_children, len(spans)])

    def children(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the children of ``nodes`` and a mask of those that do not share their parent's centre."""
        first_children = self._child_bounds[nodes]
        counts = self._child_bounds[nodes + 1] - first_children
        offsets = np.arange(counts.sum()) - np.repeat(
            np.cumsum(counts) - counts, counts
        )
        return np.repeat(first_children, counts) + offsets, offsets > 0


def _distances(points: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points - points[0], axis=1)


def _split_into_balls(
    points: np.ndarray, indices: np.ndarray, radius: float
) -> list[np.ndarray]:
    """Greedily partition ``indices`` into balls of the given radius, with centres more than ``radius`` apart."""
    balls = []
    while len(indices):
        is_covered = _distances(points[indices]) <= radius
        balls.append(indices[is_covered])
        indices = indices[~is_covered]
    return balls


class TopKSearch:
    """Exact top-k inner product search over integer-valued vectors.

    ``scores`` and ``ids`` hold each query's ``k`` best matches, and ``order`` maps their rows to the input queries.
    Missing matches are padded with ``NO_SCORE``. Vectors with the query's own id are excluded, and ties go to the
    smaller id. ``scored`` counts the inner products computed.
    """

    def __init__(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        data: np.ndarray,
        data_ids: np.ndarray,
        k: int,
    ):
        norms = np.maximum(np.linalg.norm(queries, axis=1), 1)
        self._queries = CoverTree(queries / norms[:, None])
        self._data = CoverTree(data)
        self.order = order = self._queries.order
        self._query_points = queries[order]
        self._query_lengths = norms[order]
        self._query_ids = query_ids[order]
        self._data_ids = data_ids[self._data.order]
        self.scores = np.full((len(query_ids), k), NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        self.scored = 0
        root = np.zeros(1, np.int64)
        self._offer(slice(0, len(query_ids)), root)
        stack = [(0, root)]
        while stack:
            stack += self._visit(*stack.pop())

    def _visit(self, node: int, frontier: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """Descend the data tree until it is finer than the query node, then return (child, frontier) pairs to visit."""
        queries, data = self._queries, self._data
        query_slice = slice(queries.start[node], queries.stop[node])
        is_leaf = query_slice.stop - query_slice.start <= LEAF_POINTS
        while len(frontier := self._promising(node, query_slice, frontier)):
            query_error_bound = queries.radius[node] * data.norms[data.start[frontier]]
            should_expand = is_leaf | (
                data.radius[frontier] * BASE >= query_error_bound
            )
            if not should_expand.any():
                return [
                    (child, frontier) for child in queries.children(np.array([node]))[0]
                ]
            children, has_new_centre = data.children(frontier[should_expand])
            centres = data.start[children[has_new_centre]]
            batch_size = SCORES_PER_STEP // (query_slice.stop - query_slice.start) + 1
            for offset in range(0, len(centres), batch_size):
                self._offer(query_slice, centres[offset : offset + batch_size])
            frontier = np.concatenate((frontier[~should_expand], children))
        return []

    def _promising(
        self, node: int, query_slice: slice, frontier: np.ndarray
    ) -> np.ndarray:
        """Return the data nodes that cannot be pruned, excluding single-point nodes, which are already scored."""
        queries, data = self._queries, self._data
        frontier = frontier[data.stop[frontier] - data.start[frontier] > 1]
        centres = data.start[frontier]
        max_product = (queries.norms[query_slice.start] + queries.radius[node]) * (
            data.norms[centres] + data.radius[frontier]
        )
        norm_product = queries.norms[query_slice.start] * data.norms[centres]
        bounds = (
            data.points[centres] @ queries.points[query_slice.start]
            + max_product * (1 + _SLACK)
            - norm_product
        )
        kth_scores = self.scores[query_slice, -1]
        threshold = np.where(
            kth_scores > -MAX_SCORE,
            kth_scores / self._query_lengths[query_slice],
            -np.inf,
        ).min()
        return frontier[bounds >= threshold]

    def _offer(self, query_slice: slice, candidates: np.ndarray) -> None:
        scores = self._products(query_slice, candidates)
        ids = self._data_ids[candidates]
        self.scored += scores.size
        scores[self._query_ids[query_slice, None] == ids] = NO_SCORE
        n_queries, k = self.scores[query_slice].shape
        thresholds = np.maximum(self.scores[query_slice, -1], -MAX_SCORE)
        if len(candidates) > k:
            thresholds = np.maximum(thresholds, np.partition(scores, -k, axis=1)[:, -k])
        rows, columns = np.nonzero(scores >= thresholds[:, None])
        all_rows = np.append(np.repeat(np.arange(n_queries), k), rows)
        all_scores = np.append(self.scores[query_slice], scores[rows, columns])
        all_ids = np.append(self.ids[query_slice], ids[columns])
        order = np.lexsort((all_ids, ~all_scores, all_rows))
        top_k = order[
            np.searchsorted(all_rows[order], np.arange(n_queries))[:, None]
            + np.arange(k)
        ]
        self.scores[query_slice], self.ids[query_slice] = (
            all_scores[top_k],
            all_ids[top_k],
        )

    def _products(self, query_slice: slice, candidates: np.ndarray) -> np.ndarray:
        queries = self._query_points[query_slice]
        vectors = self._data.points[candidates]
        # Floating-point arithmetic is exact as long as no partial sum can exceed 2**53.
        if (
            self._query_lengths[query_slice].max() * self._data.norms[candidates].max()
            < 2**52
        ):
            return (queries @ vectors.T).astype(np.int64)
        to_python_int = np.frompyfunc(int, 1, 1)
        return (
            (to_python_int(queries) @ to_python_int(vectors).T)
            .clip(-MAX_SCORE, MAX_SCORE)
            .astype(np.int64)
        )
