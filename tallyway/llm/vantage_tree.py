"""A vantage-point tree (Yianilos, 1993) for cosine similarity search over one shard's vectors.

The tree is stored implicitly as a row ordering. Each node is a contiguous range of rows: the
vantage point, then the nearer half of the remaining rows, then the farther half. The metric is the
chord distance between unit vectors, which decreases as cosine similarity increases.
"""

from __future__ import annotations

import numpy as np

LEAF_ROWS = 128
# Upper bounds on the rounding error of a cosine and of a chord distance (the former's square root).
_COSINE_ERROR, _CHORD_ERROR = 1e-12, 1e-6


def build_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the tree's row order and the split radius (chord distance) at each vantage point."""
    unit_vectors = _ScaledVectors(vectors).units
    order = np.arange(len(unit_vectors))
    radii = np.zeros(len(unit_vectors))
    stack = [(0, len(unit_vectors))]
    while stack:
        start, end = stack.pop()
        if end - start <= LEAF_ROWS:
            continue
        rows = order[start:end]
        node_vectors = unit_vectors[rows]
        # A point far from the centroid gives the widest spread of distances to the other points.
        vantage = np.argmin(node_vectors @ node_vectors.mean(axis=0))
        distances = _chord_distances(node_vectors @ node_vectors[vantage])
        distances[vantage] = -1
        by_distance = np.argsort(distances, kind="stable")
        order[start:end], middle = rows[by_distance], _split_index(start, end)
        radii[start] = distances[by_distance[middle - start]]
        stack += [(start + 1, middle), (middle, end)]
    return order, radii


class KnnSearch:
    """Batched ``k``-nearest-neighbour search over a shard whose rows are in tree order.

    A query visits the subtree on the other side of a split only if, by the triangle inequality, it
    could contain a row ``relax`` times closer than the current k-th best. ``relax=1`` is exact.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        radii: np.ndarray,
        k: int,
        relax: float,
    ):
        self.ids = ids
        self.rows = _ScaledVectors(vectors)
        self.radii = radii
        self.k, self.relax = k, relax
        self.eligible = _rank_duplicates(ids, vectors) <= k

    def nearest(
        self,
        query_ids: np.ndarray,
        vectors: np.ndarray,
        rivals: np.ndarray | int = 0,
        to_beat: np.ndarray | float = -np.inf,
    ) -> list[np.ndarray]:
        """Return the query id, row id and cosine columns. A query never matches its own id.

        Each query can be given a cutoff row from another shard, with its id in ``rivals`` and its
        cosine in ``to_beat``. Only rows that rank ahead of the cutoff are then returned.
        """
        self.query_ids, self.queries = query_ids, _ScaledVectors(vectors)
        rivals = np.reshape(rivals, (-1, 1))
        to_beat = np.reshape(to_beat, (-1, 1))
        self.best = np.full((len(query_ids), self.k), to_beat)
        self.found = np.full((len(query_ids), self.k), rivals, np.int64)
        self.compared = 0
        all_queries = np.arange(len(query_ids))
        self._descend(0, len(self.ids), all_queries)
        self._explore(0, len(self.ids), all_queries, np.ones(len(all_queries), bool))
        query_idx, rank = np.nonzero((self.best > to_beat) | (self.found != rivals))
        return [
            query_ids[query_idx],
            self.found[query_idx, rank],
            self.best[query_idx, rank],
        ]

    def _descend(self, start: int, end: int, queries: np.ndarray) -> None:
        """Search the leaf that contains each query to get an initial pruning bound."""
        if end - start <= LEAF_ROWS:
            self._offer(start, end, queries)
        elif len(queries):
            margin = self._beyond(start, queries)
            middle = _split_index(start, end)
            self._descend(start + 1, middle, queries[margin < 0])
            self._descend(middle, end, queries[margin >= 0])

    def _explore(
        self, start: int, end: int, queries: np.ndarray, on_descent_path: np.ndarray
    ) -> None:
        if end - start <= LEAF_ROWS:
            self._offer(start, end, queries[~on_descent_path])
        elif len(queries):
            self._offer(start, start + 1, queries)
            margin = self._beyond(start, queries)
            middle = _split_index(start, end)
            for subtree, inside in ((start + 1, middle), margin < 0), (
                (middle, end),
                margin >= 0,
            ):
                lower_bound = (np.abs(margin) - _CHORD_ERROR) * self.relax
                should_visit = inside | (
                    lower_bound <= _chord_distances(self.best[queries, -1])
                )
                self._explore(
                    *subtree,
                    queries[should_visit],
                    (on_descent_path & inside)[should_visit],
                )

    def _beyond(self, vantage: int, queries: np.ndarray) -> np.ndarray:
        cosines = np.einsum(
            "ij,j->i", self.queries.units[queries], self.rows.units[vantage]
        )
        return _chord_distances(cosines) - self.radii[vantage]

    def _offer(self, start: int, end: int, queries: np.ndarray) -> None:
        """Merge a range of rows into each query's top k.

        A matrix product selects the candidates. Their cosines are then recomputed pair by pair, so
        that rounding doesn't depend on a row's position in the matrix.
        """
        approx_cosines = self.queries.units[queries] @ self.rows.units[start:end].T
        self.compared += approx_cosines.size
        allowed = self.eligible[start:end] & (
            self.ids[start:end] != self.query_ids[queries, None]
        )
        threshold = self.best[queries, -1]
        if end - start > self.k and np.isinf(threshold).any():
            leaf_kth_best = np.partition(
                np.where(allowed, approx_cosines, -np.inf), -self.k
            )[:, -self.k]
            threshold = np.maximum(threshold, leaf_kth_best)
        query_idx, row_idx = np.nonzero(
            allowed & (approx_cosines >= threshold[:, None] - _COSINE_ERROR)
        )
        if not len(query_idx):
            return
        query_idx = queries[query_idx]
        row_idx = row_idx + start
        dot_products = (self.queries.scaled[query_idx] * self.rows.scaled[row_idx]).sum(
            axis=1
        )
        cosines = dot_products / (
            self.queries.norms[query_idx] * self.rows.norms[row_idx]
        )
        updated = np.unique(query_idx)
        query_idx = np.concatenate([query_idx, np.repeat(updated, self.k)])
        cosines = np.concatenate([cosines, self.best[updated].ravel()])
        ids = np.concatenate([self.ids[row_idx], self.found[updated].ravel()])
        order = np.lexsort([ids, -cosines, query_idx])
        top_k = order[
            np.searchsorted(query_idx[order], updated)[:, None] + np.arange(self.k)
        ]
        self.best[updated], self.found[updated] = cosines[top_k], ids[top_k]


class _ScaledVectors:
    """Vectors scaled by powers of two, which preserves cosines and avoids overflow and underflow."""

    def __init__(self, vectors: np.ndarray):
        vectors = vectors.astype(np.float64)
        self.scaled = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt((self.scaled * self.scaled).sum(axis=1))
        self.units = self.scaled / self.norms[:, None]


def _rank_duplicates(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Count each row's duplicate vectors with a smaller id, which outrank it for every query."""
    row_bytes = np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
    groups = np.unique(row_bytes, return_inverse=True)[1]
    order = np.lexsort([ids, groups])
    ranks = np.empty(len(ids), np.int64)
    ranks[order] = np.arange(len(ids)) - np.searchsorted(groups[order], groups[order])
    return ranks


def _chord_distances(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _split_index(start: int, end: int) -> int:
    return (start + 1 + end) // 2
