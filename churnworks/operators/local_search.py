"""Task-local nearest-neighbour search over the donors of a single region."""

import numpy as np

from churnworks.operators.box_tree import ROUNDING_TOLERANCE, BoxTree

LEAF_ROWS = 384

# Rows compared with a leaf per tile, sized to keep the distance matrix in the CPU cache.
TILE_ROWS = 512


def _group_row_indices(labels: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return dict(zip(unique_labels.tolist(), np.split(order, starts[1:])))


def _top_k_per_row(
    rows: np.ndarray, donors: np.ndarray, distances: np.ndarray, k: int
) -> list[np.ndarray]:
    """Return each row's ``k`` nearest candidates, sorted by row, distance and donor."""
    order = np.lexsort((donors, distances, rows))
    in_top_k = np.ones(len(order), dtype=bool)
    in_top_k[k:] = rows[order[k:]] != rows[order[:-k]]
    return [values[order[in_top_k]] for values in (rows, donors, distances)]


def _exact_distances(points: np.ndarray, donors: np.ndarray) -> np.ndarray:
    """Compute the row-wise mean squared difference over columns present on both sides, summed in column order."""
    squared_diffs = np.square(points - donors)
    return sum(np.fmax(squared_diffs, 0.0).T) / (~np.isnan(squared_diffs)).sum(axis=1)


def _approximate_distances(
    points: np.ndarray, donors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise distances via matrix products (NaN if no shared column) and per-row rounding error bounds."""
    origin = np.nan_to_num(np.fmin.reduce(donors))
    x, y = points - origin, donors - origin
    has_x, has_y = ~np.isnan(x), ~np.isnan(y)
    x = np.where(has_x, x, 0.0)
    y = np.where(has_y, y, 0.0)
    error_bound = 1e-13 * (
        np.einsum("ij,ij->i", x, x) + np.einsum("ij,ij->i", y, y).max()
    )
    distances = np.hstack([x * x, -2 * x, has_x]) @ np.hstack([has_y, y, y * y]).T
    if not np.isfinite(error_bound).all():
        distances = np.nan_to_num(distances)
    distances /= has_x.astype(np.float32) @ has_y.T.astype(np.float32)
    return distances, error_bound


def find_nearest_donors(
    donors: np.ndarray,
    points: np.ndarray,
    target_cols: np.ndarray,
    reach: np.ndarray,
    k: int,
    slack: float,
) -> list[np.ndarray]:
    """Find each point's ``k`` nearest donors within radius ``reach`` that have a value in its target column.

    Returns point indices, donor indices and distances, nearest first per point; ties go to the lower donor index.
    Matrix products are only used to select candidates. Their distances are then recomputed from element-wise
    differences, so the result does not depend on which rows share a task.
    """
    matches = [[np.empty(0, dtype=int), np.empty(0, dtype=int), np.empty(0)]]
    if not len(donors) or not len(points):
        return matches[0]
    tree = BoxTree.grow(donors, LEAF_ROWS)
    indices_by_leaf = _group_row_indices(tree.locate(donors))
    blocks = {leaf: donors[rows] for leaf, rows in indices_by_leaf.items()}
    boxes = [
        (len(b), (~np.isnan(b)).sum(axis=0), np.fmin.reduce(b), np.fmax.reduce(b))
        for b in blocks.values()
    ]
    tree.add_boxes(list(blocks), *zip(*boxes))
    reach = reach.copy()

    def search_tile(leaf: int, rows: np.ndarray) -> None:
        block = blocks[leaf]
        approx_distances, error_bound = _approximate_distances(points[rows], block)
        # NaN marks a donor as ineligible: it fails every comparison and sorts last.
        approx_distances += np.where(np.isnan(block.T), np.nan, 0.0)[target_cols[rows]]
        if len(block) >= k:
            rows_with_k = np.flatnonzero(
                (approx_distances <= reach[rows, None]).sum(axis=1) >= k
            )
            kth_distance = np.partition(approx_distances[rows_with_k], k - 1, axis=1)[
                :, k - 1
            ]
            reach[rows[rows_with_k]] = np.fmin(
                reach[rows[rows_with_k]], kth_distance + error_bound[rows_with_k]
            )
        row_idx, donor_idx = np.nonzero(
            approx_distances
            <= (reach[rows] * (1 + ROUNDING_TOLERANCE) + error_bound)[:, None]
        )
        candidates = (
            rows[row_idx],
            indices_by_leaf[leaf][donor_idx],
            _exact_distances(points[rows[row_idx]], block[donor_idx]),
        )
        matches.append(
            _top_k_per_row(*candidates, k)
            if len(row_idx) > 2 * k * len(rows)
            else candidates
        )

    def search_leaf(leaf: int, rows: np.ndarray) -> None:
        for start in range(0, len(rows) if leaf in blocks else 0, TILE_ROWS):
            search_tile(leaf, rows[start : start + TILE_ROWS])

    with np.errstate(all="ignore"):
        home_leaves = np.full(len(points), -1)
        unbounded = np.flatnonzero(np.isinf(reach))
        home_leaves[unbounded] = tree.home(points[unbounded], target_cols[unbounded], k)
        for leaf, rows in _group_row_indices(home_leaves).items():
            search_leaf(leaf, rows)
        for leaf, rows in tree.leaves_within(points, target_cols, reach, slack):
            search_leaf(leaf, rows[home_leaves[rows] != leaf])

    rows, donor_idx, distances = map(np.concatenate, zip(*matches))
    in_radius = distances <= reach[rows] * (1 + ROUNDING_TOLERANCE)
    return _top_k_per_row(
        rows[in_radius], donor_idx[in_radius], distances[in_radius], k
    )
