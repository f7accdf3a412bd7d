"""A ball tree for maximum inner product search over one shard of integer vectors."""

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

LEAF_ROWS = 256
NO_SCORE = -(2**63)

_HIGHEST = 2**63 - 1
_EXACT_IN_FLOATS = 2**53
# Relative tolerance added to the floating-point bounds so that rounding errors never prune a tie.
_SLACK = 1e-9


@dataclass(frozen=True)
class _Ball:
    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: tuple["_Ball", ...]

    def upper_bounds(self, queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's score in this ball: ``query @ centre + norm * radius``."""
        return np.maximum(queries @ self.centre + norms * self.radius, NO_SCORE)


class BestMatches:
    """The running top-k (score, id) pairs per query, best first, and the score threshold for new candidates."""

    def __init__(self, min_scores: np.ndarray, k: int):
        self.floors = min_scores.copy()
        self.scores = np.full((len(min_scores), k), NO_SCORE)
        self.ids = np.full((len(min_scores), k), _HIGHEST)
        self.n_scored = 0

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge a score matrix of queries (rows) by ids (columns) into the top k. Ties go to the smaller id."""
        self.n_scored += scores.size
        kth_score = self.scores[query_indices, -1:]
        kth_id = self.ids[query_indices, -1:]
        is_better = (scores >= self.floors[query_indices, None]) & (
            (scores > kth_score) | (ids < kth_id)
        )
        row_mask = is_better.any(axis=1)
        query_indices = query_indices[row_mask]
        col_mask = is_better.any(axis=0)
        all_scores = np.hstack(
            [
                self.scores[query_indices],
                np.where(is_better, scores, NO_SCORE)[row_mask][:, col_mask],
            ]
        )
        all_ids = np.hstack(
            [self.ids[query_indices], np.tile(ids[col_mask], (len(query_indices), 1))]
        )
        top_k = np.lexsort([all_ids, ~all_scores])[:, : self.scores.shape[1]]
        self.scores[query_indices] = np.take_along_axis(all_scores, top_k, axis=1)
        self.ids[query_indices] = np.take_along_axis(all_ids, top_k, axis=1)
        self.floors[query_indices] = np.maximum(
            self.floors[query_indices], self.scores[query_indices, -1]
        )


class BallTree:
    """A ball tree that splits each node at the median along the axis between two distant vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids = ids
        self._vectors = vectors
        self._points = vectors.astype(np.float64)
        self._root = self._build(np.arange(len(ids)))

    def search(
        self, queries: np.ndarray, excluded_ids: np.ndarray | None, top_k: BestMatches
    ) -> None:
        """Update ``top_k`` with every vector that could rank in a query's top k, except its excluded id.

        Uses best-first branch and bound: the ball with the highest upper bound is expanded next, and
        only for queries whose bound is still at least their k-th best score.
        """
        points = queries.astype(np.float64)
        norms = np.linalg.norm(points, axis=1)
        is_float_exact = (
            2 * norms.max() * np.linalg.norm(self._points, axis=1).max()
            < _EXACT_IN_FLOATS
        )
        heap, tiebreaker = [], count()

        def enqueue(ball: _Ball, active: np.ndarray) -> None:
            bounds = ball.upper_bounds(points[active], norms[active])
            heapq.heappush(
                heap, (-bounds.max(), next(tiebreaker), ball, active, bounds)
            )

        enqueue(self._root, np.arange(len(queries), dtype=np.int32))
        while heap:
            *_, ball, active, bounds = heapq.heappop(heap)
            if not len(active := active[bounds >= top_k.floors[active]]):
                continue
            for child in ball.children:
                enqueue(child, active)
            if not ball.children:
                if is_float_exact:
                    scores = (points[active] @ self._points[ball.rows].T).astype(
                        np.int64
                    )
                else:
                    exact_scores = queries[active].astype(object) @ self._vectors[
                        ball.rows
                    ].T.astype(object)
                    scores = exact_scores.clip(-_HIGHEST, _HIGHEST).astype(np.int64)
                if excluded_ids is not None:
                    scores[excluded_ids[active, None] == self._ids[ball.rows]] = (
                        NO_SCORE
                    )
                top_k.offer(active, self._ids[ball.rows], scores)

    def _build(self, rows: np.ndarray) -> _Ball:
        points = self._points[rows]
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        radius = distances.max() + _SLACK * (distances.max() + np.linalg.norm(centre))
        if len(rows) <= LEAF_ROWS:
            return _Ball(centre, radius, rows, ())
        pivot = points[distances.argmax()]
        split_axis = points[np.linalg.norm(points - pivot, axis=1).argmax()] - pivot
        child_rows = np.array_split(rows[(points @ split_axis).argsort()], 2)
        return _Ball(centre, radius, rows, tuple(map(self._build, child_rows)))
