"""Task-level steps of tree training: building histograms per block, and splitting nodes on the aggregated counts.

A tree's histogram holds the counts of both classes for each bin of each candidate feature of each open node.
Large nodes also cache a full histogram over all dense features. Only their smaller child is then scanned, and its
sibling is derived by histogram subtraction (Ke et al., 2017).
"""

import math
from collections.abc import Buffer, Callable, Iterable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np

from churnworks.operators.forest import ForestSettings

BIN_BITS = 5
BINS = 2**BIN_BITS
ROW_BITS = 26

# Rows routed through a tree per chunk, sized to keep the working arrays in the CPU cache.
CHUNK_ROWS = 32_768

# Minimum fraction of a tree's rows for a node to count as large.
LARGE_NODE_FRACTION = 1 / 128

# Maximum number of large nodes routed with bitsets, so that a row's exit node index fits in a byte.
MAX_LARGE_NODES = 254

# Floating-point error can give a useless split a tiny positive gain.
MIN_GAIN = 2e-12

# Rows up to ``bin`` of feature index ``place`` go to node ``left``, the rest to ``left + 1``; a leaf's ``left`` is 0.
# ``twin`` is the open node with the same rows in the leader tree (see ``TreeVariants``), or -1.
NODE_DTYPE = np.dtype(
    {
        "names": ["draw", "counts", "decrease", "place", "left", "twin", "bin", "open"],
        "formats": ["u8", ("i8", 2), "f8", "i4", "i4", "i4", "u1", "?"],
    }
)

# Maps 16 random bits to a row's bootstrap count, using the inverse CDF of a Poisson distribution with mean 1.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_BOOTSTRAP_COUNT_TABLE = _POISSON_CDF.searchsorted(
    (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)

# Lookup tables by byte value: its bits unpacked into eight bytes, and the positions of its set bits.
_UNPACKED_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)).view(np.uint64)
_SET_BITS = [[bit for bit in range(8) if byte >> bit & 1] for byte in range(256)]


def _splitmix64(seeds: np.ndarray, step: np.ndarray | int) -> np.ndarray:
    """Return the ``step``-th SplitMix64 output (Steele et al., 2014) for each seed."""
    mixed = seeds + np.atleast_1d(step).astype(np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> shift)) * np.uint64(factor)
    return mixed ^ (mixed >> 31)


def new_tree(seed: int, tree_index: int, follows: bool = False) -> np.ndarray:
    """Create a tree with one open root. A node's seed depends only on the root seed and the path to the node."""
    root = np.zeros(1, NODE_DTYPE)
    root["draw"], root["open"] = (
        _splitmix64(np.array([seed % 2**64], np.uint64), tree_index + 1),
        True,
    )
    root["twin"] = 0 if follows else -1
    return root


def bootstrap_counts(tree: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the number of times each row appears in the tree's bootstrap sample."""
    return _BOOTSTRAP_COUNT_TABLE.take(
        (hashes * (tree["draw"][0] | np.uint64(1)) >> 48).view(np.int64), mode="wrap"
    )


def assign_bins(
    thresholds: np.ndarray, features: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return each value's bin, the number of its feature's thresholds below it, using binary search."""
    positions = features * BINS
    for bit in reversed(range(BIN_BITS)):
        positions += (
            values > thresholds.take(positions + (2**bit - 1), mode="wrap")
        ) * 2**bit
    return (positions - features * BINS).astype(np.uint8)


def pack_cells(
    features: np.ndarray | int, rows: np.ndarray | int, bins: np.ndarray | int = 0
) -> np.ndarray:
    """Pack each (feature, row, bin) cell into one integer that sorts by feature and then by row."""
    return (((features << ROW_BITS) + rows) << BIN_BITS) + bins


def _expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    return np.arange(sizes.sum()) + np.repeat(starts + sizes - sizes.cumsum(), sizes)


class BinnedBlock(NamedTuple):
    """A block of binned rows. Each dense feature is a byte array in ``dense``, with ``2 * bin + label`` per row.

    Sparse features, such as the one-hot indicators of a large vocabulary, store only their nonzero ``cells``,
    packed and sorted, so the block size does not depend on the number of sparse features.
    """

    dense: np.ndarray
    cells: np.ndarray
    hashes: np.ndarray

    @classmethod
    def from_bytes(cls, *buffers: Buffer) -> Self:
        dense, cells, hashes = map(
            np.frombuffer, buffers, (np.uint8, np.int64, np.uint64)
        )
        return cls(dense.reshape(-1, len(hashes)), cells, hashes)

    @classmethod
    def joined(cls, blocks: Sequence[Self]) -> Self:
        dense, cells, hashes = zip(*blocks)
        shifted_cells = map(
            np.add, cells, pack_cells(0, np.cumsum([0, *map(len, hashes)]))
        )
        return cls(
            np.hstack(dense),
            np.sort(np.concatenate(list(shifted_cells))),
            np.concatenate(hashes),
        )

    def cells_of(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the feature index, row and bin of each nonzero cell of the given sparse features."""
        features = np.unique(features)
        starts, ends = self.cells.searchsorted(
            pack_cells(np.stack([features, features + 1]), 0)
        )
        sizes = ends - starts
        cells = self.cells[_expand_ranges(starts, sizes)]
        return features.repeat(sizes), (cells >> BIN_BITS) % 2**ROW_BITS, cells % BINS


def _find_in_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``queries`` found in ``sorted_values``, and the positions of their matches."""
    positions = sorted_values.searchsorted(queries)
    found = np.flatnonzero(sorted_values.take(positions, mode="clip") == queries)
    return found, positions[found]


def _large_splits(tree: np.ndarray) -> np.ndarray:
    """Return the large internal nodes, largest first."""
    sizes = tree["counts"][:, 0] + tree["counts"][:, 1]
    large = np.flatnonzero(
        (sizes >= LARGE_NODE_FRACTION * sizes[0]) & (tree["left"] > 0)
    )
    return large[np.argsort(-sizes[large], kind="stable")]


def _find_sibling_pairs(tree: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return large nodes with an open child, and their smaller and larger children. An open root counts as smaller."""
    parents = _large_splits(tree)
    if len(tree) == 1:
        return parents, np.flatnonzero(tree["open"]), parents
    parents = parents[
        tree["open"][tree["left"][parents]] | tree["open"][tree["left"][parents] + 1]
    ]
    left = tree["left"][parents]
    right_is_smaller = tree["counts"][left + 1].sum(axis=1) < tree["counts"][left].sum(
        axis=1
    )
    return parents, left + right_is_smaller, left + ~right_is_smaller


def _ancestor_mask(tree: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return a mask of ``nodes`` and their ancestors. All ``nodes`` must be at the same depth."""
    internal = np.flatnonzero(tree["left"] > 0)
    parent = np.zeros(len(tree), np.int64)
    mask = np.zeros(len(tree), bool)
    parent[tree["left"][internal]] = parent[tree["left"][internal] + 1] = internal
    while len(nodes) and not mask[0]:
        mask[nodes], nodes = True, parent[nodes]
    return mask


class TreeVariants(NamedTuple):
    """Variants of one tree, one per minimum leaf size, with the first variant's cached full histograms in ``kept``.

    The first variant is the leader. The others follow it and reuse its counts until the leaf size constraint
    makes their splits diverge.
    """

    trees: list[np.ndarray]
    kept: np.ndarray


class FeaturePacking(NamedTuple):
    """Dense features grouped into ``packs`` whose bin combinations fit in a byte and are counted in one pass.

    A full histogram has ``size`` bins, ordered by pack. ``start`` is the offset of each feature's first bin.
    """

    packs: list[list[int]]
    start: np.ndarray
    size: int

    @classmethod
    def of(cls, bins: np.ndarray, is_dense: np.ndarray) -> Self:
        packs, features = [], np.flatnonzero(is_dense)
        for feature in features[np.argsort(-bins[features], kind="stable")].tolist():
            pack = next(
                (pack for pack in packs if bins[pack].prod() * bins[feature] <= 256),
                None,
            )
            if pack is None:
                packs.append(pack := [])
            pack.append(feature)
        order = np.concatenate(packs)
        start = np.zeros_like(bins)
        start[order] = bins[order].cumsum() - bins[order]
        return cls(packs, start, int(bins[order].sum()))


class Splitter(NamedTuple):
    """Finds splits, sampling ``tries`` candidates per node from the ``usable`` features and applying class ``weights``.

    For each feature, ``bins`` is its number of bins, ``zero_bin`` the bin of the value 0, and ``column`` its index
    among the dense features, or -1 if it is sparse.
    """

    bins: np.ndarray
    zero_bin: np.ndarray
    column: np.ndarray
    packing: FeaturePacking
    usable: np.ndarray
    tries: int
    weights: tuple[float, float]
    settings: ForestSettings

    def tried(self, seeds: np.ndarray) -> np.ndarray:
        """Sample candidate features without replacement using Floyd's algorithm, returning one column per node."""
        steps = np.arange(self.tries)[:, None]
        upper_bounds = len(self.usable) - self.tries + steps
        sampled = (
            _splitmix64(seeds, steps + 3) % (upper_bounds + 1).astype(np.uint64)
        ).astype(np.int64)
        for step in range(1, self.tries):
            np.copyto(
                sampled[step],
                upper_bounds[step],
                where=(sampled[:step] == sampled[step]).any(axis=0),
            )
        return self.usable[sampled]

    def layout(
        self, tree: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nodes' candidate features and the histogram offset of each candidate's bins."""
        features = self.tried(tree["draw"][nodes])
        return features, np.append(0, np.cumsum(self.bins[features.T]))

    def _split(
        self, tree: np.ndarray, depth: int, counts: np.ndarray, layout: tuple
    ) -> np.ndarray:
        """Return the tree with each open node split to minimise weighted Gini impurity, or else closed as a leaf."""
        nodes, (features, starts) = np.flatnonzero(tree["open"]), layout
        if not len(nodes):
            return tree
        if len(
            sparse := np.flatnonzero(
                (self.column[features.T] < 0) & (tree["twin"][nodes, None] < 0)
            )
        ):
            zero_bins = starts[sparse] + self.zero_bin[features.T.ravel()[sparse]]
            counts[zero_bins] += (
                tree["counts"][nodes[sparse // self.tries]]
                - np.add.reduceat(counts, starts[:-1])[sparse]
            )
        cumulative = np.zeros((2, starts[-1] + 1), np.int64)
        np.cumsum(counts.T, axis=1, out=cumulative[:, 1:])
        node_starts = starts[: -1 : self.tries]
        bins_per_node = np.diff(starts[:: self.tries])
        totals = cumulative[:, starts[1 :: self.tries]] - cumulative[:, node_starts]
        candidate_by_bin = np.arange(len(starts) - 1).repeat(np.diff(starts))

        def get_child_counts(split_bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            candidates = candidate_by_bin[split_bins]
            left = cumulative.take(split_bins + 1, 1, mode="wrap") - cumulative.take(
                starts[candidates], 1, mode="wrap"
            )
            return left, totals.take(candidates // self.tries, 1, mode="wrap") - left

        # A split after an empty bin duplicates an earlier one, and a split after the last bin separates no rows.
        is_split_point = counts[:, 0] + counts[:, 1] > 0
        is_split_point[starts[1:] - 1] = False
        left, right = get_child_counts(split_bins := np.flatnonzero(is_split_point))
        meets_min_leaf = np.minimum(left[0] + left[1], right[0] + right[1]) >= max(
            self.settings.min_leaf, 1
        )
        child_impurity = np.full(len(is_split_point), np.inf)
        child_impurity[split_bins] = np.where(
            meets_min_leaf, self._impurity(left) + self._impurity(right), np.inf
        )
        min_impurity = np.minimum.reduceat(child_impurity, node_starts)
        ties = np.flatnonzero(child_impurity == min_impurity.repeat(bins_per_node))
        gain = self._impurity(totals) - min_impurity
        is_split = self._may_split(totals, depth) & (
            gain > MIN_GAIN * (self.weights @ totals)
        )
        best_bins = ties[ties.searchsorted(node_starts)][is_split]
        parents = nodes[is_split]
        chosen = candidate_by_bin[best_bins]

        children = np.zeros((len(parents), 2), NODE_DTYPE)
        for side, sizes in enumerate(get_child_counts(best_bins)):
            children["draw"][:, side], children["twin"][:, side] = (
                _splitmix64(tree["draw"][parents], side + 1),
                -1,
            )
            children["counts"][:, side], children["open"][:, side] = (
                sizes.T,
                self._may_split(sizes, depth + 1),
            )
        grown = np.concatenate(
            [tree.view(np.uint8), children.ravel().view(np.uint8)]
        ).view(NODE_DTYPE)
        grown["open"][nodes], grown["counts"][nodes] = False, totals.T
        grown["place"][parents], grown["bin"][parents] = (
            features.T.ravel()[chosen],
            best_bins - starts[chosen],
        )
        grown["left"][parents], grown["decrease"][parents] = (
            len(tree) + 2 * np.arange(len(parents)),
            gain[is_split],
        )
        return grown

    def grow_level(
        self,
        variants: TreeVariants,
        min_leaf_sizes: Sequence[int],
        depth: int,
        counts: Sequence[np.ndarray],
    ) -> TreeVariants:
        """Grow each leaf-size variant of a tree by one level, using its ``counts`` summed over all blocks."""
        leader_nodes = np.flatnonzero(variants.trees[0]["open"])
        leader, cached_hists, leader_counts = self._lead(
            variants.trees[0], depth, counts[0], variants.kept
        )
        grown = [leader]
        for tree, min_leaf, own_counts in zip(
            variants.trees[1:], min_leaf_sizes[1:], counts[1:]
        ):
            splitter = self._replace(settings=self.settings._replace(min_leaf=min_leaf))
            grown.append(
                splitter._follow(
                    tree,
                    depth,
                    np.vstack([leader_counts, own_counts.reshape(-1, 2)]),
                    leader,
                    leader_nodes,
                )
            )
        return TreeVariants(grown, cached_hists)

    def _lead(
        self, tree: np.ndarray, depth: int, counts: np.ndarray, parent_hists: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the grown leader, the full histograms to cache for the next level, and the histogram used to split."""
        nodes, (_, smaller, larger), size = (
            np.flatnonzero(tree["open"]),
            _find_sibling_pairs(tree),
            self.packing.size,
        )
        features, starts = layout = self.layout(tree, nodes)
        counts, full_hists = np.split(counts.reshape(-1, 2), [starts[-1]])
        if len(tree) > 1:
            full_hists = np.vstack(
                [full_hists, parent_hists.reshape(-1, 2) - full_hists]
            )
        elif len(nodes):
            tree = tree.copy()
            tree["counts"] = full_hists[: self.bins[self.packing.packs[0][0]]].sum(
                axis=0
            )
        hist_idx = np.full(len(tree), -1)
        hist_idx[np.append(smaller, larger)] = np.arange(len(full_hists) // size)
        node_idx, candidate_idx = np.nonzero(
            (hist_idx[nodes, None] >= 0) & (self.column[features.T] >= 0)
        )
        selected = features[candidate_idx, node_idx]
        src_bins = _expand_ranges(
            hist_idx[nodes[node_idx]] * size + self.packing.start[selected],
            self.bins[selected],
        )
        counts[
            _expand_ranges(
                starts[node_idx * self.tries + candidate_idx], self.bins[selected]
            )
        ] = full_hists[src_bins]
        grown = self._split(tree, depth, counts, layout)
        return (
            grown,
            full_hists.reshape(-1, size, 2)[hist_idx[_find_sibling_pairs(grown)[0]]],
            counts,
        )

    def _follow(
        self,
        tree: np.ndarray,
        depth: int,
        counts: np.ndarray,
        leader: np.ndarray,
        leader_nodes: np.ndarray,
    ) -> np.ndarray:
        """Grow a follower of ``leader``. ``counts`` holds the histogram of ``leader_nodes``, then the tree's own."""
        nodes = np.flatnonzero(tree["open"])
        diverged = tree["twin"][nodes] < 0
        layout = self.layout(tree, nodes)
        sizes = np.diff(layout[1][:: self.tries])
        leader_starts = self.layout(leader, leader_nodes)[1][:: self.tries]
        starts = leader_starts[leader_nodes.searchsorted(tree["twin"][nodes])]
        starts[diverged] = (
            leader_starts[-1] + sizes[diverged].cumsum() - sizes[diverged]
        )
        grown = self._split(
            tree, depth, counts.take(_expand_ranges(starts, sizes), axis=0), layout
        )

        shared = grown.take(nodes[~diverged])
        leader_shared = leader.take(shared["twin"])
        same_split = (shared["left"] > 0) & (leader_shared["left"] > 0)
        same_split &= (shared["place"] == leader_shared["place"]) & (
            shared["bin"] == leader_shared["bin"]
        )
        for side in (0, 1) if same_split.any() else ():
            children = leader_shared["left"][same_split] + side
            grown["twin"][shared["left"][same_split] + side] = np.where(
                leader["open"][children], children, -1
            )
        return grown

    def _may_split(self, counts: np.ndarray, depth: int) -> np.ndarray:
        min_rows = max(self.settings.min_split, 2 * self.settings.min_leaf)
        return (
            (counts.sum(axis=0) >= min_rows)
            & (counts > 0).all(axis=0)
            & (depth < self.settings.max_depth)
        )

    def _impurity(self, counts: np.ndarray) -> np.ndarray:
        """Return each node's Gini impurity multiplied by its total weight, given its class counts."""
        retained = counts[0] * self.weights[0]
        churned = counts[1] * self.weights[1]
        return (
            2
            * retained
            * churned
            / np.maximum(retained + churned, np.finfo(float).tiny)
        )

    def churn_shares(self, tree: np.ndarray) -> np.ndarray:
        retained, churned = (tree["counts"] * self.weights).T
        return np.divide(
            churned,
            retained + churned,
            out=np.full(len(tree), 0.5),
            where=retained + churned > 0,
        )

    def cut_shares(
        self, tree: np.ndarray, prune_settings: Sequence[ForestSettings]
    ) -> np.ndarray:
        """Return, per node and pruning setting, the churn probability of the pruned-tree leaf that its rows reach."""
        _, max_depths, min_splits, _ = np.array(prune_settings).T
        left = tree["left"].astype(np.int64)
        sizes = tree["counts"] @ [1, 1]
        node_probs = self.churn_shares(tree)[:, None]
        probs = node_probs.repeat(len(prune_settings), axis=1)
        level = np.zeros(1, np.int64)
        depth = 0
        while len(level := level[left[level] > 0]):
            parents = np.tile(level, 2)
            level = np.append(left[level], left[level] + 1)
            is_pruned = (depth >= max_depths) | (sizes[parents, None] < min_splits)
            probs[level], depth = (
                np.where(is_pruned, probs[parents], node_probs[level]),
                depth + 1,
            )
        return probs


class _RoutedRows(NamedTuple):
    """Rows of a tree's bootstrap sample, with their bootstrap counts (``times``) and current nodes (``at``)."""

    rows: np.ndarray
    times: np.ndarray
    at: np.ndarray


def _filter_to_nodes(
    chunks: Iterable[_RoutedRows], nodes: np.ndarray, tree_size: int
) -> Iterator[_RoutedRows]:
    """Keep the rows routed to ``nodes``, replacing each node ID with its index in ``nodes``."""
    index_by_node = np.full(tree_size, -1)
    index_by_node[nodes] = np.arange(len(nodes))
    for rows, weights, row_nodes in chunks:
        if not (
            is_selected := (row_nodes := index_by_node.take(row_nodes, mode="wrap"))
            >= 0
        ).all():
            selected = np.flatnonzero(is_selected)
            rows, weights, row_nodes = (
                array.take(selected, mode="wrap")
                for array in (rows, weights, row_nodes)
            )
        yield _RoutedRows(rows, weights.astype(float), row_nodes)


class BlockScanner:
    """Routes the rows of one block through any number of trees."""

    def __init__(self, splitter: Splitter, block: BinnedBlock):
        self.splitter = splitter
        self.block = block
        self._bit_sets = {}

    def _above(self, feature: int, split_bin: int) -> np.ndarray:
        """Return the bitset of rows whose bin for ``feature`` is greater than ``split_bin``."""
        if (feature, split_bin) not in self._bit_sets:
            if self.splitter.column[feature] < 0:
                _, rows, bins = self.block.cells_of(np.array([feature]))
                is_above = np.full(
                    len(self.block.hashes), self.splitter.zero_bin[feature] > split_bin
                )
                is_above[rows] = bins > split_bin
                return np.packbits(is_above)
            self._bit_sets[feature, split_bin] = np.packbits(
                self.block.dense[self.splitter.column[feature]] > 2 * split_bin + 1
            )
        return self._bit_sets[feature, split_bin]

    def _pass_large_nodes(
        self, tree: np.ndarray, node_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route rows through the large nodes using bitsets.

        Return the exit nodes (those in ``node_mask`` just below the large nodes), listed from index 1, and each
        row's index in that list, or 0 if it reaches none.
        """
        large = _large_splits(tree)
        large = large[node_mask[large]][:MAX_LARGE_NODES]
        splits = dict(
            zip(large.tolist(), tree.take(large)[["left", "place", "bin"]].tolist())
        )
        bits = np.zeros(
            ((len(large) + 1).bit_length(), (len(self.block.hashes) + 7) // 8), np.uint8
        )
        exits = [0]
        stack = [(0, ~bits[0])]
        planes = list(bits)
        while stack:
            node, rows = stack.pop()
            if node in splits:
                left, feature, split_bin = splits[node]
                right_rows = rows & self._above(feature, split_bin)
                rows ^= right_rows
                stack += (left, rows), (left + 1, right_rows)
            elif node_mask[node]:
                for bit in _SET_BITS[len(exits)]:
                    planes[bit] |= rows
                exits.append(node)
        exit_idx = sum(
            (_UNPACKED_BITS << bit).take(plane, mode="wrap")
            for bit, plane in enumerate(planes)
        )
        return np.array(exits), exit_idx.view(np.uint8)[: len(self.block.hashes)]

    def _rare_bins(self, features: np.ndarray, rows: np.ndarray) -> np.ndarray:
        keys = pack_cells(features, rows)
        cells = self.block.cells
        bins = (
            cells.take(cells.searchsorted(keys), mode="clip") ^ keys
            if len(cells)
            else BINS
        )
        return np.where(bins < BINS, bins, self.splitter.zero_bin[features])

    def _walker(
        self, tree: np.ndarray, node_mask: np.ndarray
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Build a function that routes rows from their current nodes until they reach a leaf or leave ``node_mask``."""
        feature = tree["place"].astype(np.int64)
        left = tree["left"].astype(np.int64)
        column = self.splitter.column[feature]
        is_internal = node_mask & (left > 0)
        starts = np.maximum(column, 0) * len(self.block.hashes)
        is_sparse = is_internal & (column < 0)
        # Adding a row's byte to its node's entry carries into the node ID if and only if the row goes right.
        transitions = 2 * np.where(
            is_internal,
            (left + 1) * BINS - 1 - tree["bin"],
            np.arange(len(tree)) * BINS,
        )
        has_sparse = is_sparse.any()

        def step(rows: np.ndarray, row_nodes: np.ndarray) -> np.ndarray:
            values = self.block.dense.take(
                starts.take(row_nodes, mode="wrap") + rows, mode="wrap"
            )
            if has_sparse:
                sparse = np.flatnonzero(is_sparse.take(row_nodes, mode="wrap"))
                values[sparse] = 2 * self._rare_bins(
                    feature[row_nodes[sparse]], rows[sparse]
                )
            row_nodes = transitions.take(row_nodes, mode="wrap")
            row_nodes += values
            row_nodes >>= BIN_BITS + 1
            return row_nodes

        def walk(rows: np.ndarray, row_nodes: np.ndarray) -> np.ndarray:
            active = np.flatnonzero(is_internal.take(row_nodes, mode="wrap"))
            while len(active):
                active_rows = rows.take(active, mode="wrap")
                row_nodes[active] = reached = step(
                    active_rows, step(active_rows, row_nodes.take(active, mode="wrap"))
                )
                active = active.compress(is_internal.take(reached, mode="wrap"))
            return row_nodes

        return walk

    def leaves(self, tree: np.ndarray) -> np.ndarray:
        """Return the leaf node of each row."""
        all_nodes = np.ones(len(tree), bool)
        exits, exit_idx = self._pass_large_nodes(tree, all_nodes)
        return self._walker(tree, all_nodes)(np.arange(len(exit_idx)), exits[exit_idx])

    def count(self, tree: np.ndarray) -> np.ndarray:
        """Return this block's histogram for the open nodes not shared with a leader, followed by any full histograms.

        Counts derived after aggregation stay 0: those covered by full histograms, and the zero bins of sparse features.
        """
        nodes = np.flatnonzero(tree["open"] & (tree["twin"] < 0))
        if not len(nodes):
            return np.zeros(0, np.uint32)
        features, starts = self.splitter.layout(tree, nodes)
        offsets = 2 * starts[:-1].reshape(len(nodes), -1).T
        is_sparse = self.splitter.column[features] < 0
        smaller, larger = (
            _find_sibling_pairs(tree)[1:]
            if tree["twin"][0] < 0
            else (nodes[:0], nodes[:0])
        )
        needs_scan = ~np.isin(nodes, np.append(smaller, larger)) & ~is_sparse.all(
            axis=0
        )

        dense_mask = _ancestor_mask(tree, np.append(smaller, nodes[needs_scan]))
        node_mask = (
            dense_mask | _ancestor_mask(tree, nodes) if is_sparse.any() else dense_mask
        )
        (exits, exit_idx), walk = self._pass_large_nodes(tree, node_mask), self._walker(
            tree, node_mask
        )
        exit_mask = np.append(False, dense_mask[exits[1:]])
        scan_rows = np.flatnonzero(
            exit_idx > 0
            if exit_mask[1:].all()
            else exit_mask.take(exit_idx, mode="wrap")
        )

        def sample_and_route(rows: np.ndarray) -> tuple[np.ndarray, _RoutedRows]:
            weights = bootstrap_counts(tree, self.block.hashes.take(rows, mode="wrap"))
            in_bag = np.flatnonzero(weights > 0)
            rows = rows.take(in_bag, mode="wrap")
            weights = weights.take(in_bag, mode="wrap")
            return in_bag, _RoutedRows(
                rows,
                weights,
                walk(rows, exits.take(exit_idx.take(rows, mode="wrap"), mode="wrap")),
            )

        chunks = [
            sample_and_route(scan_rows[i : i + CHUNK_ROWS])[1]
            for i in range(0, len(scan_rows), CHUNK_ROWS)
        ]
        counts = np.zeros(2 * starts[-1], np.uint32)
        if needs_scan.any():
            self._count_tried(
                counts,
                features[:, needs_scan],
                offsets[:, needs_scan],
                _filter_to_nodes(chunks, nodes[needs_scan], len(tree)),
            )
        if is_sparse.any():
            cell_features, rows, bins = self.block.cells_of(features[is_sparse])
            active = np.flatnonzero(exit_idx[rows])
            in_bag, (rows, weights, row_nodes) = sample_and_route(rows[active])
            num_features = len(self.splitter.bins)
            cells = active[in_bag]
            order = np.argsort(
                candidate_keys := (nodes * num_features + features)[is_sparse]
            )
            found, key_idx = _find_in_sorted(
                candidate_keys[order], row_nodes * num_features + cell_features[cells]
            )
            labels = self.block.dense[0, rows[found]] % 2
            np.add.at(
                counts,
                offsets[is_sparse][order[key_idx]] + 2 * bins[cells[found]] + labels,
                np.uint32(weights[found]),
            )
        return np.append(
            counts,
            self._count_all(len(smaller), _filter_to_nodes(chunks, smaller, len(tree))),
        )

    def _count_tried(
        self,
        counts: np.ndarray,
        features: np.ndarray,
        offsets: np.ndarray,
        chunks: Iterable[_RoutedRows],
    ) -> None:
        """Write the histograms of the nodes' dense candidate features into ``counts`` at their ``offsets``."""
        dense = self.block.dense
        column = self.splitter.column[features]
        # Each pass counts one dense feature per node. Nodes with none left write to padding bins, which are discarded.
        order = np.argsort(column < 0, axis=0)[
            : (column >= 0).sum(axis=0).max()
        ], np.arange(features.shape[1])
        sizes = np.where(column < 0, 0, 2 * self.splitter.bins[features])[order]
        ends = sizes.cumsum(axis=1)
        starts = np.maximum(column[order], 0) * dense.shape[1]
        targets = np.where(sizes, ends - sizes, ends[:, -1:])
        sums = [np.zeros(size + 2 * BINS) for size in ends[:, -1]]
        for rows, weights, row_nodes in chunks:
            for start, target, total in zip(starts, targets, sums):
                bin_idx = target.take(row_nodes, mode="wrap")
                bin_idx += dense.take(
                    start.take(row_nodes, mode="wrap") + rows, mode="wrap"
                )
                total += np.bincount(bin_idx, weights, len(total))
        counts[_expand_ranges(offsets[order].ravel(), sizes.ravel())] = np.concatenate(
            [total[: -2 * BINS] for total in sums]
        )

    @cached_property
    def _packed(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each row's pack values, eight per 64-bit word, and a matrix per pack that decodes its values into bins."""
        packs, decoders = self.splitter.packing.packs, []
        words = np.zeros(
            (math.ceil(len(packs) / 8), len(self.block.hashes), 8), np.uint8
        )
        for pack_idx, pack in enumerate(packs):
            values = np.zeros(words.shape[1], np.uint8)
            codes = np.arange(256)
            indicators = []
            for feature in reversed(pack):
                values *= int(self.splitter.bins[feature])
                values += self.block.dense[self.splitter.column[feature]] // 2
            for num_bins in self.splitter.bins[pack]:
                codes, bin_idx = np.divmod(codes, num_bins)
                indicators.append(np.eye(num_bins)[bin_idx])
            words[pack_idx // 8, :, pack_idx % 8] = values
            decoders.append(np.hstack(indicators))
        return words.view(np.uint64)[:, :, 0], decoders

    def _count_all(self, num_nodes: int, chunks: Iterable[_RoutedRows]) -> np.ndarray:
        """Build the full histograms of ``num_nodes`` nodes."""
        if not num_nodes:
            return np.zeros(0, np.uint32)
        words, decoders = self._packed
        sums = np.zeros((len(decoders), 2 * num_nodes * 256))
        for rows, weights, row_nodes in chunks:
            bin_idx = (
                (2 * row_nodes + (self.block.dense[0].take(rows, mode="wrap") & 1)) << 8
            ).astype("<i8", copy=False)
            for pack_idx, total in enumerate(sums):
                if pack_idx % 8 == 0:
                    values = words[pack_idx // 8].take(rows, mode="wrap").view(np.uint8)
                # Overwrite the lowest byte of each histogram index with the current pack's value.
                bin_idx.view(np.uint8)[::8] = values[pack_idx % 8 :: 8]
                total += np.bincount(bin_idx, weights, len(total))
        counts = np.hstack(
            [total.reshape(-1, 256) @ decoder for total, decoder in zip(sums, decoders)]
        )
        return (
            counts.astype(np.uint32)
            .reshape(num_nodes, 2, -1)
            .transpose(0, 2, 1)
            .ravel()
        )
