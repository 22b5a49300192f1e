"""A KD-tree over integer vectors, for exact maximum inner product search on batches of queries."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from slotcast.llm.kernels.arrays import ranges, runs

LEAF_POINTS = 256
LOWEST = -np.iinfo(np.int64).max
HIGHEST = np.iinfo(np.int64).max

_MAX_LEAVES_PER_STEP = 16


class Matches(NamedTuple):
    """Parallel arrays holding the query index, point id and score of each match."""

    query: np.ndarray
    id: np.ndarray
    score: np.ndarray


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the inner product of every row of ``left`` with every row of ``right``.

    Very large components require Python integers, whose products are clipped to 64 bits.
    """
    products = left @ right.T
    if products.dtype == object:
        products = products.clip(LOWEST, HIGHEST)
    return products.astype(np.int64)


class KdTree:
    """A KD-tree that splits each node at the median of its widest axis.

    Node ``n`` has children ``2n`` and ``2n + 1``. Each node stores the tight bounding box and the
    minimum id of its points.
    """

    def __init__(
        self, ids: np.ndarray, points: np.ndarray, leaf_size: int = LEAF_POINTS
    ):
        self._leaves = 1 << ((len(ids) - 1) // max(leaf_size, 2)).bit_length()
        self._ids, self._points = ids, points
        self._members = {1: np.arange(len(ids))}
        self._boxes = np.zeros((2 * self._leaves, 2 * points.shape[1]), np.int64)
        self._least_ids = np.zeros(2 * self._leaves, np.int64)
        self.leaf_visits = 0
        for node in range(1, 2 * self._leaves):
            members = self._members[node]
            node_points = points[members]
            low = node_points.min(axis=0)
            high = node_points.max(axis=0)
            self._boxes[node], self._least_ids[node] = (
                np.append(low, high),
                ids[members].min(),
            )
            if node < self._leaves:
                order = np.lexsort(
                    (ids[members], node_points[:, np.argmax(high - low)])
                )
                halves = np.array_split(self._members.pop(node)[order], 2)
                self._members[2 * node], self._members[2 * node + 1] = halves

    def search(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        kth_score: np.ndarray,
        kth_id: np.ndarray,
    ) -> Matches:
        """Return each query's top ``k`` points that beat its current kth match.

        Points with the query's own id are excluded. A bounding box's upper bound is the score of
        the corner selected by the query's signs. The descent prunes subtrees that cannot improve
        any query. Each query then visits leaves in descending order of upper bound, updating its
        kth score, until no remaining leaf can beat it.
        """
        max_score = (
            int(np.abs(queries).max())
            * int(np.abs(self._boxes[1]).max())
            * queries.shape[1]
        )
        exact_dtype = np.float64 if max_score < 2**53 else object
        corner_weights = np.hstack([queries.clip(max=0), queries.clip(min=0)]).astype(
            exact_dtype
        )
        queries, kth_score, kth_id = (
            queries.astype(exact_dtype),
            kth_score.copy(),
            kth_id.copy(),
        )
        all_queries = np.arange(len(ids))

        def beats_kth(
            query_idx: np.ndarray, score: np.ndarray, point_id: np.ndarray
        ) -> np.ndarray:
            threshold = kth_score[query_idx, None]
            return (score > threshold) | (
                (score == threshold) & (point_id < kth_id[query_idx, None])
            )

        nodes = np.array([1])
        while True:
            bounds = inner_products(
                corner_weights, self._boxes[nodes].astype(exact_dtype)
            )
            can_improve = beats_kth(all_queries, bounds, self._least_ids[nodes]).any(
                axis=0
            )
            nodes = nodes[can_improve]
            bounds = bounds[:, can_improve]
            if not len(nodes) or nodes[0] >= self._leaves:
                break
            nodes = (2 * nodes[:, None] + [0, 1]).ravel()
        order = np.argsort(-bounds, axis=1, kind="stable")
        queues = nodes[order]
        bounds = np.take_along_axis(bounds, order, axis=1)

        top_k = Matches(*np.empty((3, 0), np.int64))
        cursor = 0
        while cursor < len(nodes) and (bounds[:, cursor] >= kth_score).any():
            step = slice(cursor, cursor + min(max(cursor, 1), _MAX_LEAVES_PER_STEP))
            should_visit = beats_kth(
                all_queries, bounds[:, step], self._least_ids[queues[:, step]]
            )
            active_queries = np.nonzero(should_visit)[0]
            leaves = queues[:, step][should_visit]
            candidates = [top_k]
            for leaf in np.unique(leaves):
                query_idx, members = active_queries[leaves == leaf], self._members[leaf]
                scores = inner_products(
                    queries[query_idx], self._points[members].astype(exact_dtype)
                )
                point_ids = self._ids[members]
                hits = np.nonzero(
                    beats_kth(query_idx, scores, point_ids)
                    & (point_ids != ids[query_idx, None])
                )
                candidates.append(
                    Matches(query_idx[hits[0]], point_ids[hits[1]], scores[hits])
                )
            top_k, ranks = _select_top_k(candidates, k)
            is_kth = ranks == k - 1
            kth_score[top_k.query[is_kth]], kth_id[top_k.query[is_kth]] = (
                top_k.score[is_kth],
                top_k.id[is_kth],
            )
            cursor, self.leaf_visits = step.stop, self.leaf_visits + len(leaves)
        return top_k


def _select_top_k(candidates: list[Matches], k: int) -> tuple[Matches, np.ndarray]:
    query, point_id, score = map(np.concatenate, zip(*candidates, strict=True))
    order = np.lexsort((point_id, -score, query))
    ranks = ranges(0, runs(query[order])[1])
    order = order[ranks < k]
    return Matches(query[order], point_id[order], score[order]), ranks[ranks < k]
