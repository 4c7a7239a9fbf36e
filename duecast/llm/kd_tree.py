"""KD-tree for maximum inner product search over one shard of integer vectors."""

import heapq
from dataclasses import dataclass, field
from itertools import count

import numpy as np

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max


class TopKHits:
    """Running top-k hits per query, ordered by score descending and then by id ascending.

    Each list is prefilled with a threshold: the kth hit already known from another shard. Only hits
    that outrank it are admitted, and from then on the list's last entry acts as the threshold.
    """

    def __init__(self, threshold_scores: np.ndarray, threshold_ids: np.ndarray, k: int):
        self._bar = threshold_scores[:, None], threshold_ids[:, None]
        self._scores, self._ids = (np.repeat(values, k, axis=1) for values in self._bar)

    def would_admit(
        self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the hits (one row per query) that outrank their query's kth hit."""
        return _ranks_higher(
            scores, ids, self._scores[query_idx, -1:], self._ids[query_idx, -1:]
        )

    def add(self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge individual hits into their queries' top-k lists."""
        affected = np.unique(query_idx)
        k = self._ids.shape[1]
        query_idx = np.append(np.repeat(affected, k), query_idx)
        scores = np.append(self._scores[affected], scores)
        ids = np.append(self._ids[affected], ids)
        order = np.lexsort((ids, ~scores, query_idx))
        top_idx = order[
            np.searchsorted(query_idx[order], affected)[:, None] + np.arange(k)
        ]
        self._scores[affected], self._ids[affected] = scores[top_idx], ids[top_idx]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and score of every hit, excluding prefilled entries."""
        is_hit = _ranks_higher(self._scores, self._ids, *self._bar)
        return np.nonzero(is_hit)[0], self._ids[is_hit], self._scores[is_hit]


@dataclass
class Node:
    rows: slice
    box: np.ndarray
    least_id: int
    children: list["Node"] = field(default_factory=list)


class KdTree:
    """KD-tree split at the median of the widest dimension, with a tight bounding box per node."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_rows: int):
        self._ids = ids.copy()
        self._points = points.copy()
        self._leaf_rows = leaf_rows
        self._root = self._build(0, len(ids))
        self.n_scored = 0

    def search(
        self, queries: np.ndarray, query_ids: np.ndarray | None, hits: TopKHits
    ) -> None:
        """Add each query's top-k points to ``hits``, excluding the query's own id.

        Each query first descends greedily to its most promising leaf to get a kth score for
        pruning. All queries then share one best-first traversal, so a leaf is scored with a single
        matrix product. A heap entry holds a node and the queries that have not yet pruned it.
        """
        dtype = _select_exact_dtype(queries, self._root.box)
        vectors = queries.astype(dtype)
        # Within a box, the inner product peaks at the upper bound wherever the query is positive.
        sign_split = np.hstack([np.minimum(vectors, 0), np.maximum(vectors, 0)])
        first_leaf = np.full(len(queries), -1)

        def compute_child_bounds(node: Node, active: np.ndarray) -> np.ndarray:
            return _inner_products(
                sign_split[active],
                np.array([c.box for c in node.children]).astype(dtype),
            )

        def score_leaf(leaf: Node, active: np.ndarray) -> None:
            ids = self._ids[leaf.rows]
            scores = _inner_products(
                vectors[active], self._points[leaf.rows].astype(dtype)
            )
            self.n_scored += scores.size
            admitted = hits.would_admit(active, scores, ids)
            if query_ids is not None:
                admitted &= ids != query_ids[active, None]
            query_idx, point_idx = np.nonzero(admitted)
            hits.add(active[query_idx], scores[query_idx, point_idx], ids[point_idx])

        def descend(node: Node, active: np.ndarray) -> None:
            if not node.children:
                score_leaf(node, active)
                first_leaf[active] = node.rows.start
                return
            best_child = compute_child_bounds(node, active).argmax(axis=1)
            for child_idx in np.unique(best_child):
                descend(node.children[child_idx], active[best_child == child_idx])

        all_queries = np.arange(len(queries))
        tiebreaker = count()
        descend(self._root, all_queries)
        heap = [
            (
                0,
                next(tiebreaker),
                self._root,
                all_queries,
                np.full(len(queries), HIGHEST),
            )
        ]
        while heap:
            _, _, node, active, bound = heapq.heappop(heap)
            active = active[
                hits.would_admit(active, bound[:, None], node.least_id)[:, 0]
            ]
            if not len(active):
                continue
            if not node.children:
                score_leaf(node, active[first_leaf[active] != node.rows.start])
                continue
            for child, bound in zip(
                node.children, compute_child_bounds(node, active).T
            ):
                heapq.heappush(
                    heap, (-int(bound.max()), next(tiebreaker), child, active, bound)
                )

    def _build(self, start: int, end: int) -> Node:
        ids = self._ids[start:end]
        points = self._points[start:end]
        low, high = points.min(axis=0), points.max(axis=0)
        node = Node(slice(start, end), np.append(low, high), ids.min())
        if end - start > self._leaf_rows:
            # Sort equal points by id so that ties can also be pruned.
            order = np.lexsort((ids, points[:, np.argmax(high.astype(float) - low)]))
            ids[:], points[:] = ids[order], points[order]
            middle = (start + end) // 2
            node.children = [self._build(start, middle), self._build(middle, end)]
        return node


def _ranks_higher(scores, ids, other_scores, other_ids) -> np.ndarray:
    return (scores > other_scores) | ((scores == other_scores) & (ids < other_ids))


def _select_exact_dtype(queries: np.ndarray, box: np.ndarray) -> type:
    """Return ``float`` if every sum is exact in float64, otherwise ``object`` for Python ints."""
    max_magnitude = (
        np.abs(queries.astype(float)).sum(axis=1).max()
        * np.abs(box.astype(float)).max()
    )
    return float if max_magnitude < 2**52 else object


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    products = left @ right.T
    if products.dtype == object:
        products = products.clip(LOWEST + 1, HIGHEST)
    return products.astype(np.int64)
