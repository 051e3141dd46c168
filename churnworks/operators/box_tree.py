"""A k-d tree (Bentley, 1975) for nearest-neighbour search over points with missing values.

The neighbour search uses it twice: to route each row to the relevant Spark tasks, and within a task to prune
most of that task's donors. Distances are mean squared differences over the columns present in both points,
which ranks neighbours exactly as the NaN-aware Euclidean distance does.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Relative tolerance on distance bounds, so that floating-point rounding never prunes a tied donor.
ROUNDING_TOLERANCE = 1e-9


class BoxTree(NamedTuple):
    """A tree stored as arrays indexed by node. An internal node has three adjacent children: below, above and missing.

    Points with a missing value in the split column get their own child. They can be near any value of that
    column, so mixing them with the other points would prevent pruning any bounding box. The arrays may hold
    several trees, in which case ``roots`` gives the root node for each point.
    """

    column: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    size: np.ndarray
    known: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def grow(cls, sample: np.ndarray, leaf_size: int) -> "BoxTree":
        """Build a tree by splitting nodes larger than ``leaf_size`` at the mean of the column with the largest spread.

        Bounding boxes are left empty until ``add_boxes`` is called.
        """
        splits, queue = [], [sample]
        while len(splits) < len(queue):
            points, queue[len(splits)] = queue[len(splits)], None
            split = _choose_split(points) if len(points) > leaf_size else None
            splits.append((*split, len(queue)) if split else (0, 0.0, -1))
            if split:
                values = points[:, split[0]]
                queue += [
                    points[values <= split[1]],
                    points[values > split[1]],
                    points[np.isnan(values)],
                ]
        shape = (len(splits), sample.shape[1])
        empty_stats = (
            np.zeros(len(splits)),
            np.zeros(shape),
            np.full(shape, np.nan),
            np.full(shape, np.nan),
        )
        return cls(*map(np.array, zip(*splits)), *empty_stats)

    def add_boxes(self, leaves, size, known, low, high) -> None:
        """Set each leaf's point count and per-column non-missing counts and bounds, then aggregate up to the root."""
        self.size[leaves], self.known[leaves], self.low[leaves], self.high[leaves] = (
            size,
            known,
            low,
            high,
        )
        for node in np.flatnonzero(self.child >= 0)[::-1]:
            children = slice(self.child[node], self.child[node] + 3)
            self.size[node], self.known[node] = self.size[children].sum(), self.known[
                children
            ].sum(axis=0)
            self.low[node] = np.fmin.reduce(self.low[children])
            self.high[node] = np.fmax.reduce(self.high[children])

    def locate(self, points: np.ndarray, roots: np.ndarray | int = 0) -> np.ndarray:
        """Return the leaf index for each point."""
        nodes = np.full(len(points), roots, dtype=np.int32)
        while len(rows := np.flatnonzero(self.child[nodes] >= 0)):
            parents = nodes[rows]
            values = points[rows, self.column[parents]]
            nodes[rows] = (
                self.child[parents]
                + (values > self.threshold[parents])
                + 2 * np.isnan(values)
            )
        return nodes

    def floor(self, points: np.ndarray, nodes: np.ndarray | int) -> np.ndarray:
        """Return a lower bound on the distance from each point to a node's points, or NaN if they share no column."""
        deltas = np.fmax(
            np.maximum(self.low[nodes] - points, points - self.high[nodes]), 0.0
        )
        deltas = np.where(self.known[nodes] == self.size[nodes, None], deltas, 0.0)
        shared_counts = ((self.known[nodes] > 0) & ~np.isnan(points)).sum(axis=1)
        return np.einsum("ij,ij->i", deltas, deltas) / np.where(
            shared_counts > 0, shared_counts, np.nan
        )

    def home(
        self,
        points: np.ndarray,
        target_cols: np.ndarray,
        min_donors: int,
        roots: np.ndarray | int = 0,
    ) -> np.ndarray:
        """Find a nearby leaf for each point, preferring one with at least ``min_donors`` values of its target column."""
        nodes = np.full(len(points), roots, dtype=np.int32)
        while len(rows := np.flatnonzero(self.child[nodes] >= 0)):
            parents = nodes[rows]
            left = self.child[parents]
            values = points[rows, self.column[parents]]
            go_right = values > self.threshold[parents]
            missing = np.flatnonzero(np.isnan(values))
            nan_points = points[rows[missing]]
            go_right[missing] = self.floor(nan_points, left[missing] + 1) < self.floor(
                nan_points, left[missing]
            )
            candidates = np.stack([left + go_right, left + ~go_right, left + 2])
            has_enough_donors = self.known[candidates, target_cols[rows]] >= min_donors
            nodes[rows] = candidates[
                has_enough_donors.argmax(axis=0), np.arange(len(rows))
            ]
        return nodes

    def leaves_within(
        self,
        points: np.ndarray,
        target_cols: np.ndarray,
        radius: np.ndarray,
        eps: float,
        roots: np.ndarray | int = 0,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the points for which it may contain a donor within ``radius``.

        The caller may shrink ``radius`` in place between leaves. With ``eps`` above 0 the search is approximate:
        a leaf is pruned unless it could be closer by a factor of ``1 + eps`` (Arya et al., 1998).
        """
        roots = np.full(len(points), roots)
        stack = [(root, np.flatnonzero(roots == root)) for root in np.unique(roots)]
        while stack:
            node, rows = stack.pop()
            rows = rows[self.known[node, target_cols[rows]] > 0]
            if len(rows):
                rows = rows[
                    self.floor(points[rows], node) * (1 + eps) ** 2
                    <= radius[rows] * (1 + ROUNDING_TOLERANCE)
                ]
            if len(rows) and self.child[node] < 0:
                yield node, rows
            elif len(rows):
                stack += [(self.child[node] + branch, rows) for branch in range(3)]


def _choose_split(points: np.ndarray) -> tuple[int, float] | None:
    """Return the column with the largest spread and its mean, or None if no column has two distinct values."""
    low = np.fmin.reduce(points)
    high = np.fmax.reduce(points)
    if not (low < high).any():
        return None
    is_present = ~np.isnan(points)
    count = np.maximum(is_present.sum(axis=0), 1)
    offsets = np.where(is_present, points - low, 0.0)
    sums = offsets.sum(axis=0)
    spread = np.einsum("ij,ij->j", offsets, offsets) - sums**2 / count
    column = int(np.where(low < high, spread, -np.inf).argmax())
    mean = low[column] + sums[column] / count[column]
    return column, float(mean if mean < high[column] else low[column])
