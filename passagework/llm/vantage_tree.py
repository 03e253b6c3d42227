"""A vantage-point tree (Yianilos, 1993) for maximum inner product search over one vector shard.

The tree is stored implicitly in the vector order. Each node is a contiguous range: the vantage
point, then the half of the vectors within the node's radius, then the half outside it.

Inner products do not satisfy the triangle inequality, so vectors are scaled into the unit ball and
projected onto a sphere with one extra dimension, where a larger inner product with a query means a
smaller distance.
"""

import numpy as np

from passagework.functions.arrow import iter_row_slices, squared_norms, normalize_rows

# Floating-point tolerances for inner products and distances on the unit sphere.
_PRODUCT_SLACK, _DISTANCE_SLACK = 1e-12, 1e-6

_SENTINEL_ID = np.iinfo(np.int64).max

Node = tuple[int, int]


def build_tree(vectors: np.ndarray, leaf_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the permutation into tree order, and the vantage point radii in that order."""
    points, _ = _project_to_unit_sphere(vectors)
    order = np.arange(len(points))
    radii = np.zeros(len(points))
    stack = [(0, len(points))]
    while stack:
        start, end = node = stack.pop()
        if end - start <= leaf_size:
            continue
        node_points = points[order[start:end]]
        # A point far from the centroid separates the others better than a central one.
        vantage = (node_points @ node_points.mean(axis=0)).argmin()
        distances = _distances(node_points @ node_points[vantage])
        distances[vantage] = -1
        distance_order = distances.argsort(kind="stable")
        order[start:end] = order[start:end][distance_order]
        inner, outer = _children(node)
        radii[start] = distances[distance_order[outer[0] - start]]
        stack += inner, outer
    return order, radii


def _project_to_unit_sphere(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    sq_norms = squared_norms(vectors)
    scale = np.sqrt(sq_norms.max())
    return (
        np.column_stack([vectors / scale, np.sqrt(1 - sq_norms / sq_norms.max())]),
        scale,
    )


def _distances(products: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * products, 0))


def _children(node: Node) -> tuple[Node, Node]:
    start, end = node
    middle = (start + 1 + end) // 2
    return (start + 1, middle), (middle, end)


class TreeSearch:
    """Batched top-k search over one shard of vectors stored in tree order."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, radii: np.ndarray, leaf_size: int
    ):
        self._ids = ids
        self._vectors = vectors
        self._radii = radii
        self._leaf_size = leaf_size
        self._points, self._scale = _project_to_unit_sphere(vectors)
        self.comparisons = 0

    def run(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        prune_factor: float,
        skip_own: bool,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(query ids, vector ids, inner products)`` for the top-k hits of each query.

        A subtree is pruned if ``prune_factor`` times its triangle-inequality lower bound exceeds
        the distance to the query's current k-th best hit.
        """
        top_k = _TopKHits(len(queries), k)
        unit_queries = np.column_stack(
            [normalize_rows(queries), np.zeros(len(queries))]
        )
        score_scales = np.sqrt(squared_norms(queries)) * self._scale

        def score_range(rows: np.ndarray, start: int, end: int) -> np.ndarray:
            self.comparisons += len(rows) * (end - start)
            products = unit_queries[rows] @ self._points[start:end].T
            thresholds = top_k.scores[rows, -1] / score_scales[rows]
            if end - start > k + 1 and np.isinf(thresholds).any():
                thresholds = np.maximum(
                    thresholds, np.partition(products, -k - 1)[:, -k - 1]
                )
            query_idx, vector_idx = np.nonzero(
                products >= thresholds[:, None] - _PRODUCT_SLACK
            )
            query_idx = rows[query_idx]
            vector_idx = vector_idx + start
            is_eligible = (self._ids[vector_idx] != query_ids[query_idx]) | (
                not skip_own
            )
            query_idx = query_idx[is_eligible]
            vector_idx = vector_idx[is_eligible]
            for batch in iter_row_slices(len(query_idx), queries.shape[1]):
                # Sum sequentially so that identical vectors tie exactly, regardless of position.
                scores = (
                    queries[query_idx[batch]] * self._vectors[vector_idx[batch]]
                ).cumsum(axis=1)[:, -1]
                top_k.offer(query_idx[batch], self._ids[vector_idx[batch]], scores)
            return products

        def backtrack(node: Node, rows: np.ndarray, lower_bounds: np.ndarray) -> None:
            """Search a subtree for queries outside it, pruning by their distance ``lower_bounds``."""
            search_radii = _distances(top_k.scores[rows, -1] / score_scales[rows])
            in_range = (lower_bounds - _DISTANCE_SLACK) * prune_factor <= search_radii
            rows = rows[in_range]
            lower_bounds = lower_bounds[in_range]
            if (margins := visit(node, rows)) is not None:
                inner, outer = _children(node)
                backtrack(inner, rows, np.maximum(lower_bounds, margins))
                backtrack(outer, rows, np.maximum(lower_bounds, -margins))

        def descend(node: Node, rows: np.ndarray) -> None:
            """Search the child containing each query first, to tighten the bound for its sibling."""
            if (margins := visit(node, rows)) is not None:
                (inner, outer), inside = _children(node), margins < 0
                descend(inner, rows[inside])
                descend(outer, rows[~inside])
                backtrack(outer, rows[inside], -margins[inside])
                backtrack(inner, rows[~inside], margins[~inside])

        def visit(node: Node, rows: np.ndarray) -> np.ndarray | None:
            """Scan a leaf, or return each query's distance to the vantage point minus the radius."""
            start, end = node
            if not len(rows):
                return None
            if end - start <= self._leaf_size:
                score_range(rows, start, end)
                return None
            return (
                _distances(score_range(rows, start, start + 1)[:, 0])
                - self._radii[start]
            )

        descend((0, len(self._ids)), np.arange(len(queries)))
        is_hit = np.isfinite(top_k.scores)
        return query_ids[np.nonzero(is_hit)[0]], top_k.ids[is_hit], top_k.scores[is_hit]


class _TopKHits:
    """Running top-k hits per query, ordered by descending score, then ascending id."""

    def __init__(self, queries: int, k: int):
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.full((queries, k), _SENTINEL_ID)

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        affected_rows = np.unique(rows)
        k = self.ids.shape[1]
        rows = np.append(rows, np.repeat(affected_rows, k))
        ids = np.append(ids, self.ids[affected_rows])
        scores = np.append(scores, self.scores[affected_rows])
        order = np.lexsort((ids, -scores, rows))
        top_k_idx = order[
            rows[order].searchsorted(affected_rows)[:, None] + np.arange(k)
        ]
        self.ids[affected_rows], self.scores[affected_rows] = (
            ids[top_k_idx],
            scores[top_k_idx],
        )
