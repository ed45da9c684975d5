"""An M-tree (Ciaccia, Patella and Zezula, VLDB 1997) for maximum inner product search.

Vectors are augmented with an extra coordinate so that all have the same norm M; queries use 0 for
that coordinate. The squared distance from a query q to a vector x is then
|q|^2 + M^2 - 2 * dot(q, x), so the nearest neighbors have the highest inner products.

Each page holds entries consisting of a vector, its distance to the routing vector of the page's
parent entry and, in internal nodes, a child page and the covering radius of that subtree.
"""

import heapq
from itertools import count
from typing import NamedTuple

import numpy as np

# Lower bounds are bucketed by this fraction of M; queries in one bucket visit a page as a batch.
_BOUND_STEP = 1 / 16
# Distances are rounded but scores are exact, so pruning needs a margin of this fraction of M + |q|.
_TOLERANCE = 1e-6
_NO_SCORE = np.iinfo(np.int64).min


class Page(NamedTuple):
    """The entries of one node. A leaf has no children, and its radii are zero."""

    ids: np.ndarray
    vectors: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: np.ndarray


def build_pages(ids: np.ndarray, vectors: np.ndarray, capacity: int) -> list[Page]:
    """Bulk-load a balanced tree bottom-up. The root is the last page."""
    squared_norms = _squared_norms(vectors)
    points = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    pages: list[Page] = []
    entries = np.arange(len(ids))
    radii = np.zeros(len(ids))
    children = np.empty(0, int)
    descendants = entries[:, None]
    while not pages or len(entries) > 1:
        parents = []
        for group in _split_into_clusters(points[entries], capacity):
            members = entries[group]
            covered = np.concatenate([descendants[entry] for entry in group])
            routing_index = members[
                _distances(points[members], points[members].mean(axis=0)).argmin()
            ]
            radius = _distances(points[covered], points[routing_index]).max()
            parents.append((routing_index, radius, len(pages), covered))
            parent_distances = _distances(points[members], points[routing_index])
            page_children = children[group] if len(children) else children
            pages.append(
                Page(
                    ids[members],
                    vectors[members],
                    parent_distances,
                    radii[group],
                    page_children,
                )
            )
        *columns, descendants = zip(*parents)
        entries, radii, children = map(np.array, columns)
    return pages


class KnnSearch:
    """Best-first k-NN search for a batch of queries, excluding each query's own id.

    `scores` and `ids` hold each query's current top k, with ties broken by the smaller id.
    `computed` counts the inner products evaluated after pruning.
    """

    def __init__(
        self, pages: list[Page], query_ids: np.ndarray, queries: np.ndarray, k: int
    ):
        self.scores = np.full((len(queries), k), _NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.computed = 0
        self._pages, self._query_ids = pages, query_ids

        self._norm = np.sqrt(max(_squared_norms(page.vectors).max() for page in pages))
        query_norms = np.sqrt(_squared_norms(queries))
        max_score = self._norm * query_norms.max()
        if max_score >= 2**62:
            raise OverflowError(
                "the inner products of these vectors do not fit 64 bits"
            )
        # Doubles multiply much faster than integers, and are exact up to 2**53.
        self._queries = queries.astype(float if max_score < 2**52 else np.int64)
        self._squares = query_norms**2 + self._norm**2
        self._slack = _TOLERANCE * (self._norm + query_norms)
        self._reach = np.full(len(queries), np.inf)

    def run(self) -> np.ndarray:
        """Search until no page can improve a result; return a mask of the filled top-k slots."""
        all_queries = np.arange(len(self._queries))
        tiebreaker = count()
        heap = [
            (0, 0.0, next(tiebreaker), len(self._pages) - 1, all_queries, None, 0.0)
        ]
        while heap:
            *_, page_index, queries, parent_distances, radius = heapq.heappop(heap)
            page = self._pages[page_index]
            queries, entries = self._survivors(page, queries, parent_distances, radius)
            if not len(queries):
                continue
            scores = (self._queries[queries] @ page.vectors[entries].T).astype(np.int64)
            self.computed += scores.size
            if not len(page.children):
                self._offer(queries, page.ids[entries], scores)
                continue
            for entry, distances in zip(entries, self._distances(queries, scores.T)):
                child = page.children[entry]
                radius = page.radii[entry]
                lower_bounds = np.maximum(distances - radius, 0)
                buckets = lower_bounds // (_BOUND_STEP * max(self._norm, 1))
                in_range = lower_bounds <= self._reach[queries]
                for bucket in np.unique(buckets[in_range]):
                    in_bucket = in_range & (buckets == bucket)
                    priority = bucket, distances[in_bucket].mean(), next(tiebreaker)
                    visit = child, queries[in_bucket], distances[in_bucket], radius
                    heapq.heappush(heap, priority + visit)
        return self.scores != _NO_SCORE

    def _survivors(
        self,
        page: Page,
        queries: np.ndarray,
        parent_distances: np.ndarray | None,
        radius: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the queries and entries that remain after triangle inequality pruning."""
        if parent_distances is None:
            return queries, np.arange(len(page.ids))
        in_range = parent_distances - radius <= self._reach[queries]
        lower_bounds = (
            np.abs(parent_distances[in_range, None] - page.parent_distances)
            - page.radii
        )
        is_candidate = lower_bounds <= self._reach[queries[in_range], None]
        return queries[in_range][is_candidate.any(axis=1)], np.flatnonzero(
            is_candidate.any(axis=0)
        )

    def _offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        kth_score = self.scores[queries, -1:]
        kth_id = self.ids[queries, -1:]
        is_better = (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))
        is_better &= ids != self._query_ids[queries, None]
        rows = np.flatnonzero(is_better.any(axis=1))
        queries = queries[rows]
        scores = np.hstack(
            [self.scores[queries], np.where(is_better[rows], scores[rows], _NO_SCORE)]
        )
        ids = np.hstack([self.ids[queries], np.tile(ids, (len(rows), 1))])
        top_k = np.lexsort((ids, ~scores))[:, : self.scores.shape[1]]
        self.scores[queries] = np.take_along_axis(scores, top_k, axis=1)
        self.ids[queries] = np.take_along_axis(ids, top_k, axis=1)

        filled = queries[self.scores[queries, -1] != _NO_SCORE]
        self._reach[filled] = (
            self._distances(filled, self.scores[filled, -1]) + self._slack[filled]
        )

    def _distances(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self._squares[queries] - 2.0 * scores, 0))


def _split_into_clusters(points: np.ndarray, capacity: int) -> list[np.ndarray]:
    """Repeatedly split the points between two distant pivots until every group fits in a page.

    Each side gets at least an eighth of the group, so identical points are split too.
    """
    groups, stack = [], [np.arange(len(points))]
    while stack:
        group = stack.pop()
        if len(group) <= capacity:
            groups.append(group)
            continue
        members = points[group]
        pivot_distances = _distances(
            members, members[_distances(members, members[0]).argmax()]
        )
        margins = pivot_distances - _distances(
            members, members[pivot_distances.argmax()]
        )
        min_size = max(len(group) // 8, 1)
        split_index = np.clip((margins < 0).sum(), min_size, len(group) - min_size)
        stack += np.split(group[np.argsort(margins, kind="stable")], [split_index])
    return groups


def _distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(_squared_norms(points - point))


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors, dtype=float)
