"""An M-tree index for maximum inner product search over one block of integer vectors.

See Ciaccia, Patella and Zezula, "M-tree", 1997. An extra coordinate maps all vectors onto a sphere, where a higher
inner product with a query means a smaller Euclidean distance to it (Bachrach et al., 2014).
"""

import heapq
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np

_NO_SCORE = np.iinfo(np.int64).min
_EXACT_DOUBLE_LIMIT = 2.0**52

# Tolerance on the pruning bounds, relative to the vector norms. Far larger than any rounding error.
_TOLERANCE = 1e-6


class _Page(NamedTuple):
    """A tree node. Each entry has an object, its distance from the page's routing object, and a covering radius."""

    objects: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: list["_Page"]


@dataclass
class Neighbours:
    """Top-k ``ids`` and ``scores`` (one row per query, best first) and the number of inner products computed."""

    ids: np.ndarray
    scores: np.ndarray
    products: int = 0

    @property
    def found(self) -> np.ndarray:
        """Boolean mask of the filled result slots."""
        return self.scores > _NO_SCORE

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge (query, id, score) candidates into the top-k results, breaking ties by smaller id."""
        k = self.ids.shape[1]
        affected_rows = np.unique(query_indices)
        query_indices = np.concatenate([np.repeat(affected_rows, k), query_indices])
        ids = np.concatenate([self.ids[affected_rows].ravel(), ids])
        scores = np.concatenate([self.scores[affected_rows].ravel(), scores])
        order = np.lexsort((ids, ~scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], affected_rows)[:, None] + np.arange(k)
        ]
        self.ids[affected_rows], self.scores[affected_rows] = ids[top_k], scores[top_k]


class MTree:
    """A bulk-loaded M-tree. Pages assign each object to the nearest of up to ``fanout`` farthest-first pivots."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        leaf_size: int = 256,
        fanout: int = 16,
    ):
        self._ids = ids
        self._vectors = vectors
        self._leaf_size = leaf_size
        self._fanout = fanout
        squared_norms = np.square(vectors, dtype=float).sum(axis=1)
        self._sphere_square = squared_norms.max()
        self._points = np.column_stack(
            [vectors, np.sqrt(self._sphere_square - squared_norms)]
        )
        self._root = self._load(np.arange(len(ids)), np.zeros(len(ids)))

    def _load(self, members: np.ndarray, parent_distances: np.ndarray) -> _Page:
        if len(members) <= self._leaf_size:
            return _Page(members, parent_distances, np.zeros(len(members)), [])
        points = self._points[members]
        num_entries = min(self._fanout, 2 * len(members) // self._leaf_size)
        pivots = np.zeros(num_entries, int)
        distances = np.full((num_entries, len(members)), np.inf)
        for entry in range(num_entries):
            pivots[entry] = distances.min(axis=0).argmax()
            offsets = points - points[pivots[entry]]
            distances[entry] = np.sqrt(np.einsum("ij,ij->i", offsets, offsets))

        # Split oversized clusters, such as duplicates of one vector, across entries to keep the tree shallow.
        nearest = distances.argmin(axis=0)
        max_subtree_size = max(self._leaf_size, len(members) // 2)
        clusters = [np.flatnonzero(nearest == entry) for entry in range(num_entries)]
        subtrees = [
            (entry, cluster[start : start + max_subtree_size])
            for entry, cluster in enumerate(clusters)
            for start in range(0, len(cluster), max_subtree_size)
        ]
        subtree_pivots = pivots[[entry for entry, _ in subtrees]]
        radii = np.array(
            [distances[entry, cluster].max() for entry, cluster in subtrees]
        )
        children = [
            self._load(members[cluster], distances[entry, cluster])
            for entry, cluster in subtrees
        ]
        return _Page(
            members[subtree_pivots], parent_distances[subtree_pivots], radii, children
        )

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Neighbours:
        """Return each query's top k matches by inner product, excluding objects with the query's own id.

        Each priority queue item holds a page and the queries that may still find a match in its subtree, keyed by
        their smallest distance bound. Stored distances prune entries before any inner product is computed.
        """
        top_k = Neighbours(
            np.zeros((len(queries), k), np.int64), np.full((len(queries), k), _NO_SCORE)
        )
        squared_norm_sums = (
            np.square(queries, dtype=float).sum(axis=1) + self._sphere_square
        )
        tolerance = _TOLERANCE * np.sqrt(squared_norm_sums)
        exact_dtype = (
            float if squared_norm_sums.max() < _EXACT_DOUBLE_LIMIT else np.int64
        )
        queries = queries.astype(exact_dtype)
        vectors = self._vectors.astype(exact_dtype)

        def to_distances(query_indices: np.ndarray, scores: np.ndarray) -> np.ndarray:
            return np.sqrt(
                np.maximum(0, squared_norm_sums[query_indices, None] - 2.0 * scores)
            )

        tiebreaker = count()
        queue = [
            (
                0.0,
                False,
                next(tiebreaker),
                self._root,
                np.arange(len(queries)),
                np.zeros(len(queries)),
            )
        ]
        while queue:
            *_, page, active, dist_to_parent = heapq.heappop(queue)
            kth_scores = top_k.scores[active, -1:]
            radius = (
                np.where(
                    kth_scores > _NO_SCORE, to_distances(active, kth_scores), np.inf
                )
                + tolerance[active, None]
            )
            is_candidate = (
                np.abs(dist_to_parent[:, None] - page.parent_distances) - page.radii
                <= radius
            )
            rows = np.flatnonzero(is_candidate.any(axis=1))
            entries = np.flatnonzero(is_candidate.any(axis=0))
            if not len(rows):
                continue
            active = active[rows]
            objects = page.objects[entries]
            scores = (queries[active] @ vectors[objects].T).astype(np.int64)
            top_k.products += scores.size

            if not page.children:
                row, column = np.nonzero(
                    (scores >= kth_scores[rows])
                    & (query_ids[active, None] != self._ids[objects])
                )
                top_k.offer(
                    active[row], self._ids[objects[column]], scores[row, column]
                )
                continue
            distances = to_distances(active, scores)
            lower_bounds = np.maximum(0, distances - page.radii[entries])
            in_range = lower_bounds <= radius[rows]
            nearest = distances.argmin(axis=1)
            for column, entry in enumerate(entries):
                # On equal bounds, visit a query's nearest subtree first to shrink its search radius early.
                for is_secondary in (False, True):
                    visit_mask = in_range[:, column] & (
                        (nearest != column) == is_secondary
                    )
                    if visit_mask.any():
                        priority = (
                            lower_bounds[visit_mask, column].min(),
                            is_secondary,
                            next(tiebreaker),
                        )
                        visit = (
                            page.children[entry],
                            active[visit_mask],
                            distances[visit_mask, column],
                        )
                        heapq.heappush(queue, priority + visit)
        return top_k
