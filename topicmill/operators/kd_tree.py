"""A k-d tree over points on the unit sphere, using dot product similarity.

A global tree partitions the table into cells, and each Spark task builds a local tree for its cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Similarity improvements below this tolerance are floating-point noise, so the search skips them.
RESOLUTION = 1e-12
NO_SIMILARITY = -1.0
POINTS_PER_LEAF = 768

_SPLIT_REFINEMENTS = 3
_SCORES_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class KdTree:
    """A leaf with ID ``number``, or a node split into two ``halves`` at ``cut`` along ``axis``."""

    number: int
    n_leaves: int = 1
    axis: int = 0
    cut: float = 0.0
    halves: tuple[KdTree, ...] = ()

    @classmethod
    def grow(cls, points: np.ndarray, leaf_size: int, first_leaf_id: int = 0) -> KdTree:
        """Build a tree by 2-means splits on the highest-variance axis, down to ``leaf_size``."""
        if len(points) <= leaf_size:
            return cls(first_leaf_id)
        axis = int(points.var(axis=0).argmax())
        values = points[:, axis]
        if np.ptp(values) < RESOLUTION:
            return cls(first_leaf_id)
        split = (values.min() + values.max()) / 2
        for _ in range(_SPLIT_REFINEMENTS):
            split = (values[values <= split].mean() + values[values > split].mean()) / 2
        left = cls.grow(points[values <= split], leaf_size, first_leaf_id)
        right = cls.grow(
            points[values > split], leaf_size, first_leaf_id + left.n_leaves
        )
        return cls(
            first_leaf_id,
            left.n_leaves + right.n_leaves,
            axis,
            float(split),
            (left, right),
        )

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the leaf containing each point."""
        leaf_ids = np.full(len(points), self.number, np.int32)
        if self.halves and len(points):
            is_right = points[:, self.axis] > self.cut
            for child, mask in zip(self.halves, (~is_right, is_right)):
                leaf_ids[mask] = child.leaves_of(points[mask])
        return leaf_ids

    def reachable(
        self, points: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield leaf IDs with the indices of points that may have a match above threshold there.

        For a bounding box at distance d from a point, similarity is at most ``1 - d * d / 2``.
        """
        root_box = np.tile([0.0, 1.0], (points.shape[1], 1))
        stack = [(self, root_box, np.arange(len(points)), np.ones(len(points)))]
        while stack:
            node, box, rows, upper_bounds = stack.pop()
            can_improve = upper_bounds > thresholds[rows] + RESOLUTION
            if not can_improve.any():
                continue
            rows = rows[can_improve]
            upper_bounds = upper_bounds[can_improve]
            if not node.halves:
                yield node.number, rows
            values = points[rows, node.axis]
            offsets = values - values.clip(*box[node.axis])
            for side, child in enumerate(node.halves):
                child_box = box.copy()
                child_box[node.axis, 1 - side] = node.cut
                child_offsets = values - values.clip(*child_box[node.axis])
                stack.append(
                    (
                        child,
                        child_box,
                        rows,
                        upper_bounds - (child_offsets**2 - offsets**2) / 2,
                    )
                )


def find_most_similar(
    queries: np.ndarray, thresholds: np.ndarray, points: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and similarities of each query's top ``n`` points; lower indices win ties.

    Points below a query's similarity threshold may be missed. Unfilled slots have ``NO_SIMILARITY``.
    """
    indices = np.zeros((len(queries), n), np.intp)
    similarities = np.full((len(queries), n), NO_SIMILARITY)
    thresholds = thresholds.copy()
    tree = KdTree.grow(points, POINTS_PER_LEAF)
    point_leaves = tree.leaves_of(points)
    query_leaves = tree.leaves_of(queries)

    def search_leaf(leaf: int, query_idx: np.ndarray) -> None:
        point_idx = np.flatnonzero(point_leaves == leaf)
        for rows in np.array_split(
            query_idx, len(query_idx) * len(point_idx) // _SCORES_PER_BATCH + 1
        ):
            scores = queries[rows] @ points[point_idx].T
            can_improve = scores.max(axis=1) >= thresholds[rows]
            rows, (columns, top_scores) = rows[can_improve], _pop_top_n(
                scores[can_improve], n
            )
            candidate_idx = np.hstack([indices[rows], point_idx[columns]])
            candidate_scores = np.hstack([similarities[rows], top_scores])
            order = np.lexsort((candidate_idx, -candidate_scores))[:, :n]
            indices[rows] = np.take_along_axis(candidate_idx, order, axis=1)
            similarities[rows] = np.take_along_axis(candidate_scores, order, axis=1)
            thresholds[rows] = np.maximum(thresholds[rows], similarities[rows, -1])

    for leaf in np.unique(query_leaves):
        search_leaf(leaf, np.flatnonzero(query_leaves == leaf))
    for leaf, query_idx in tree.reachable(queries, thresholds):
        search_leaf(leaf, query_idx[query_leaves[query_idx] != leaf])
    return indices, similarities


def _pop_top_n(scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the columns and values of each row's top ``n`` scores, overwriting them in place."""
    rows = np.arange(len(scores))
    columns = []
    values = []
    for _ in range(n):
        columns.append(scores.argmax(axis=1))
        values.append(scores[rows, columns[-1]])
        scores[rows, columns[-1]] = NO_SIMILARITY
    return np.column_stack(columns), np.column_stack(values)
