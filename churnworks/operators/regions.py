"""Donor partitioning and query routing for the nearest-neighbour search.

A query that is missing a partitioning column would have to probe every partition along that column. So the donors
are partitioned again without each such column, if that saves enough probes. Each partitioning is a *view*.
Donors that are missing a split column end up in many tiny leaves, which are pooled so that one probe covers several.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from churnworks.operators.box_tree import BoxTree
from churnworks.operators.matrices import from_matrix, to_matrix

# Each view replicates the donors. A probe costs far more than a replica, so saving this many per donor justifies it.
MIN_VISITS_SAVED_PER_DONOR = 0.02
MIN_VISITS_SAVED_PER_MISSING_VALUE = 4
MOST_EXTRA_VIEWS = 4

# A pool holds about as many donors as this many regular regions.
REGIONS_PER_POOL = 4


def _mask_column(points: np.ndarray, column: int) -> np.ndarray:
    return np.where(np.arange(points.shape[1]) == column, np.nan, points)


def _count_leaf_visits(tree: BoxTree, points: np.ndarray, blind_to: int) -> np.ndarray:
    """Return (leaf, point count) in depth-first order, following both branches at splits on column ``blind_to``."""
    leaf_counts, stack = [], [(0, points)]
    while stack:
        node, node_points = stack.pop()
        if tree.child[node] < 0:
            leaf_counts.append((node, len(node_points)))
            continue
        values = node_points[:, tree.column[node]]
        is_ignored = tree.column[node] == blind_to
        masks = [
            is_ignored | (values <= tree.threshold[node]),
            is_ignored | (values > tree.threshold[node]),
            np.isnan(values),
        ]
        stack += [
            (tree.child[node] + branch, node_points[mask])
            for branch, mask in enumerate(masks)
        ]
    return np.array(leaf_counts)


def _select_view_columns(tree: BoxTree, sample: np.ndarray) -> list[int]:
    """Select the columns that justify a view, in descending order of the extra probes needed when they are missing."""
    probes_by_column = {}
    for column in np.unique(tree.column[tree.child >= 0]).tolist():
        extra_probes = (
            _count_leaf_visits(tree, sample, column)[:, 1].sum() / len(sample) - 1
        )
        missing_rate = np.isnan(sample[:, column]).mean()
        if (
            extra_probes >= MIN_VISITS_SAVED_PER_MISSING_VALUE
            and extra_probes * missing_rate >= MIN_VISITS_SAVED_PER_DONOR
        ):
            probes_by_column[column] = extra_probes
    return sorted(probes_by_column, key=probes_by_column.get, reverse=True)[
        :MOST_EXTRA_VIEWS
    ]


def _assign_pooled_regions(
    tree: BoxTree, sample: np.ndarray, rows_per_pool: int
) -> np.ndarray:
    """Map each node to a region ID: its own index, or its pool's first leaf if under a missing-value branch."""
    in_missing_branch = np.zeros(len(tree.child), bool)
    for node in np.flatnonzero(tree.child >= 0):
        in_missing_branch[tree.child[node] : tree.child[node] + 3] = (
            in_missing_branch[node],
            in_missing_branch[node],
            True,
        )
    regions = np.arange(len(tree.child))
    pool_id = 0
    pool_size = rows_per_pool
    for leaf, num_rows in _count_leaf_visits(tree, sample, blind_to=-1):
        if in_missing_branch[leaf]:
            pool_id, pool_size = (
                (leaf, num_rows)
                if pool_size >= rows_per_pool
                else (pool_id, pool_size + num_rows)
            )
            regions[leaf] = pool_id
    return regions


class RegionMap(NamedTuple):
    """The trees of all views, concatenated into shared arrays, and the ``region`` of each leaf.

    For each root, ``ignored`` holds the column its view excludes, or -1 for the last (main) view; other nodes have -2.
    """

    tree: BoxTree
    region: np.ndarray
    ignored: np.ndarray

    @classmethod
    def draw(cls, sample: np.ndarray, rows_per_region: int) -> "RegionMap":
        """Build regions of about ``rows_per_region`` sample rows each. Their bounding boxes are not yet populated."""
        main_tree = BoxTree.grow(sample, rows_per_region)
        views = {
            c: BoxTree.grow(_mask_column(sample, c), rows_per_region)
            for c in _select_view_columns(main_tree, sample)
        }
        parts, offset = [], 0
        for column, tree in (views | {-1: main_tree}).items():
            shifted_tree = tree._replace(
                child=np.where(tree.child < 0, -1, tree.child + offset)
            )
            ignored = np.append(column, np.full(len(tree.child) - 1, -2))
            parts.append(
                (
                    *shifted_tree,
                    _assign_pooled_regions(
                        tree, sample, REGIONS_PER_POOL * rows_per_region
                    )
                    + offset,
                    ignored,
                )
            )
            offset += len(tree.child)
        *tree, region, ignored = map(np.concatenate, zip(*parts))
        return cls(BoxTree(*tree), region.astype(np.int32), ignored)

    def to_table(self) -> pa.Table:
        arrays = self.tree._asdict()
        arrays |= {
            "node": np.arange(len(self.region)),
            "region": self.region,
            "ignored": self.ignored,
        }
        return pa.table(
            {
                name: from_matrix(array) if array.ndim == 2 else array
                for name, array in arrays.items()
            }
        )

    @classmethod
    def from_table(cls, nodes: pa.Table) -> "RegionMap":
        """Deserialize the output of ``to_table``. Rows must be sorted by ``node``."""
        width = len(nodes["known"][0])
        columns = [nodes[name] for name in (*BoxTree._fields, "region", "ignored")]
        *tree, region, ignored = (
            to_matrix(c, width) if pa.types.is_list(c.type) else c.to_numpy()
            for c in columns
        )
        return cls(BoxTree(*tree), region, ignored)

    @property
    def roots(self) -> np.ndarray:
        return np.flatnonzero(self.ignored > -2)

    @property
    def sizes(self) -> np.ndarray:
        """The donor count of each region, indexed by region ID."""
        return np.bincount(
            self.region, self.tree.size * (self.tree.child < 0), len(self.region)
        )

    def leaves(self, donors: np.ndarray) -> np.ndarray:
        """Return each donor's leaf in each view."""
        return np.column_stack([self.tree.locate(donors, root) for root in self.roots])

    def _roots_for(self, points: np.ndarray) -> np.ndarray:
        is_missing = np.column_stack([np.isnan(points), np.ones(len(points), bool)])
        return self.roots[is_missing[:, self.ignored[self.roots]].argmax(axis=1)]

    def home(
        self, points: np.ndarray, target_cols: np.ndarray, min_donors: int
    ) -> np.ndarray:
        """Return the region that each query probes first."""
        return self.region[
            self.tree.home(points, target_cols, min_donors, self._roots_for(points))
        ]

    def further(
        self,
        points: np.ndarray,
        target_cols: np.ndarray,
        home_regions: np.ndarray,
        reach: np.ndarray,
        slack: float,
        max_probes: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find each query's ``max_probes`` nearest non-home regions that may contain a donor within ``reach``.

        Returns parallel arrays of query indices and region IDs.
        """
        rows = [np.empty(0, int)]
        regions = [np.empty(0, np.int32)]
        lower_bounds = [np.empty(0)]
        for leaf, query_idx in self.tree.leaves_within(
            points, target_cols, reach, slack, self._roots_for(points)
        ):
            rows.append(query_idx[home_regions[query_idx] != self.region[leaf]])
            regions.append(np.full(len(rows[-1]), self.region[leaf]))
            lower_bounds.append(self.tree.floor(points[rows[-1]], leaf))
        rows, regions, lower_bounds = map(np.concatenate, (rows, regions, lower_bounds))
        order = np.lexsort([regions, lower_bounds, rows])
        order = order[
            np.sort(
                np.unique(
                    rows[order] * len(self.region) + regions[order], return_index=True
                )[1]
            )
        ]
        order = order[
            np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
            < max_probes
        ]
        return rows[order], regions[order]
