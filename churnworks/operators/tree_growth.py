"""Level-wise training of the churn random forest using repeated aggregations over all rows (Panda et al., 2009).

Rows are binned and stored in blocks, and the partially grown trees are also stored as a table. At each level, the
blocks are cross-joined with the tree groups to compute histograms, which are shuffled by group and summed to choose
the splits. Counts are integers and all sampling is hash-based, so the forest is independent of storage layout and
cluster configuration. With a single block there is nothing to merge, so each group grows all levels without a shuffle.
"""

import itertools
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from churnworks.functions.values import quote
from churnworks.operators.encoding import CELLS_COLUMN, Encoder
from churnworks.operators.features import filter_labelled
from churnworks.operators.forest import NODES_SCHEMA, Forest, ForestSettings
from churnworks.operators.histograms import (
    BINS,
    LARGE_NODE_FRACTION,
    NODE_DTYPE,
    BinnedBlock,
    FeaturePacking,
    BlockScanner,
    Splitter,
    TreeVariants,
    assign_bins,
    pack_cells,
    new_tree,
)
from churnworks.operators.matrices import select_cells, from_matrix
from churnworks.operators.sampling import ClassSizes, class_sizes
from churnworks.runtime import materialize, small_table, repartition_if_small
from churnworks.schema import KEY, LABEL, SEED
from churnworks.sources.store import Store

VECTOR = "_vector"
ROW_HASH = "_row_hash"

# Sample size for estimating the quantile bin thresholds. All rows are then binned and counted.
THRESHOLD_ROWS = 10_000

# Target block size. A task processes one block at a time.
BLOCK_BYTES = 24 * 2**20

# The COMMON_FEATURES most frequent features are stored densely, plus any that are nonzero in at least COMMON_SHARE of rows.
COMMON_FEATURES = 64
COMMON_SHARE = 1 / 16

# Workload (rows x trees) that justifies separate tasks for a tree group.
GROUP_VISITS = 10_000_000

# Target rows per block when scoring held-out data.
SCORED_ROWS = 100_000

BLOCK_SCHEMA = "dense binary, cells binary, hashes binary"
PARTIAL_BLOCK_SCHEMA = f"{BLOCK_SCHEMA}, part bigint, retained bigint, churned bigint"
TREE_GROUP_SCHEMA = "group int, trees array<binary>"
GROWTH_STATE_SCHEMA = f"{TREE_GROUP_SCHEMA}, kept array<binary>"
COUNTS_SCHEMA = "group int, member int, counts binary, dtype string"
GRID_PREDICTIONS_SCHEMA = f"{LABEL} int, probabilities array<double>"
TREE_NODES_SCHEMA = """tree_no int, node_no int, slot int, threshold double, left_no int, right_no int,
                  churn_share double, row_count bigint, decrease double"""

_Batches = Iterator[pa.RecordBatch]


class ResourceConfig(NamedTuple):
    """Controls how trees are partitioned into groups. Does not affect the trained forest.

    Given enough work, ``parallel_fits`` groups are trained in parallel. More are used if cores would be idle, or if a
    group's histograms would exceed ``memory_mb`` per task.
    """

    parallel_fits: int = 4
    memory_mb: int = 1_024


class _TaskLayout(NamedTuple):
    """The number of tree ``groups`` and the number of tasks (``readers``) that scan each block."""

    groups: int
    readers: int


def _sparse_vector(slots: np.ndarray) -> Column:
    """Convert a row's encoded cells to a sparse vector indexed by position in ``slots``."""

    @arrow_udf("indices array<int>, values array<double>")
    def reindex(cells: pa.Array) -> pa.Array:
        row_ids, feature_ids, values = select_cells(cells, slots)
        order = np.argsort(row_ids * len(slots) + feature_ids, kind="stable")
        offsets = np.searchsorted(row_ids, np.arange(len(cells) + 1)).astype(np.int32)
        list_arrays = [
            pa.ListArray.from_arrays(offsets, array[order])
            for array in (feature_ids.astype(np.int32), values)
        ]
        return pa.StructArray.from_arrays(list_arrays, ["indices", "values"])

    return reindex(CELLS_COLUMN)


def _extract_nonzero_entries(
    vectors: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the nonzero entries in COO format: row indices, feature indices and values."""
    feature_ids, values = vectors.flatten()
    row_ids = np.repeat(np.arange(len(vectors)), feature_ids.value_lengths())
    return (
        row_ids,
        feature_ids.flatten().to_numpy().astype(np.int64),
        values.flatten().to_numpy(),
    )


def _find_thresholds(rows: DataFrame, width: int) -> np.ndarray:
    """Return ascending bin thresholds per feature, padded with infinity.

    Thresholds are midpoints between distinct sampled values, chosen by quantile if there are more values than bins.
    """
    sample = (
        rows.select(ROW_HASH, VECTOR).orderBy(ROW_HASH).limit(THRESHOLD_ROWS).toArrow()
    )
    _, feature_ids, values = _extract_nonzero_entries(sample[VECTOR].combine_chunks())
    order = np.argsort(feature_ids)
    thresholds = np.full((width, BINS), np.inf)
    sampled_features, offsets = np.unique(feature_ids[order], return_index=True)
    for feature_id, nonzero in zip(
        sampled_features, np.split(values[order], offsets[1:])
    ):
        distinct, counts = np.unique(np.append(nonzero, 0.0), return_counts=True)
        counts[distinct == 0] = len(sample) - len(nonzero)
        distinct = distinct[counts > 0]
        counts = counts[counts > 0]
        cuts = np.arange(len(distinct) - 1)
        if len(distinct) > BINS:
            cuts = _equal_frequency_cuts(counts)
        low, high = distinct[cuts], distinct[cuts + 1]
        thresholds[feature_id, : len(cuts)] = np.where(
            low / 2 + high / 2 < high, low / 2 + high / 2, low
        )
    return thresholds


def _equal_frequency_cuts(counts: np.ndarray) -> np.ndarray:
    """Return the value indices to cut after for equal-frequency bins. Duplicate cuts shift to the following values."""
    ranks = np.arange(BINS - 1)
    nearest = (np.cumsum(counts) - counts / 2)[1:].searchsorted(
        (ranks + 1) * counts.sum() / BINS
    )
    cuts = np.maximum.accumulate(nearest - ranks) + ranks
    return cuts[cuts < len(counts) - 1]


def _zero_bins(thresholds: np.ndarray) -> np.ndarray:
    return (thresholds < 0).sum(axis=1, dtype=np.uint8)


def _to_record_batch(block: BinnedBlock, **numbers: int) -> pa.RecordBatch:
    values = {
        name: array.tobytes() for name, array in block._asdict().items()
    } | numbers
    return pa.record_batch({name: [value] for name, value in values.items()})


def _bin_rows(
    column: np.ndarray, thresholds: np.ndarray, batches: _Batches
) -> _Batches:
    """Bin rows into partial blocks, each containing a single ``part`` value."""
    zero_bin = _zero_bins(thresholds)
    dense_zero_bins = zero_bin[column >= 0]
    chunk_size = max(BLOCK_BYTES // 16 // (len(dense_zero_bins) + 8), 1)
    parts = (
        batch.filter(batch["part"].to_numpy() == part)
        for batch in batches
        for part in np.unique(batch["part"])
    )
    for chunk in (
        part.slice(offset, chunk_size)
        for part in parts
        for offset in range(0, len(part), chunk_size)
    ):
        (row_ids, feature_ids, values), labels = _extract_nonzero_entries(
            chunk[VECTOR]
        ), chunk[LABEL].to_numpy().astype(np.uint8)
        bins = assign_bins(thresholds, feature_ids, values)
        dense_mask = column[feature_ids] >= 0
        dense = np.tile(dense_zero_bins[:, None], len(chunk))
        dense[column[feature_ids[dense_mask]], row_ids[dense_mask]] = bins[dense_mask]
        sparse_mask = ~dense_mask & (bins != zero_bin[feature_ids])
        cells = pack_cells(
            feature_ids[sparse_mask], row_ids[sparse_mask], bins[sparse_mask]
        )
        block = BinnedBlock(2 * dense + labels, cells, chunk[ROW_HASH].to_numpy())
        retained, churned = np.bincount(labels, minlength=2).tolist()
        yield _to_record_batch(
            block, part=chunk["part"][0].as_py(), retained=retained, churned=churned
        )


def _merge_partial_blocks(batches: _Batches) -> _Batches:
    """Merge a partition's partial blocks into one block, or several if they are well over the target size."""
    pending_blocks, pending_bytes = [], 0
    for buffers in (row.values() for batch in batches for row in batch.to_pylist()):
        if pending_bytes > 1.25 * BLOCK_BYTES:
            yield _to_record_batch(BinnedBlock.joined(pending_blocks))
            pending_blocks, pending_bytes = [], 0
        pending_blocks.append(BinnedBlock.from_bytes(*buffers))
        pending_bytes += sum(map(len, buffers))
    if pending_blocks:
        yield _to_record_batch(BinnedBlock.joined(pending_blocks))


def _deserialize_trees(group: pa.ListScalar) -> list[np.ndarray]:
    return [np.frombuffer(tree.as_buffer(), NODE_DTYPE) for tree in group]


def _leaf_sizes(grid: Sequence[ForestSettings]) -> list[int]:
    return sorted({settings.min_leaf for settings in grid})


def _count_blocks(splitter: Splitter, batches: _Batches) -> _Batches:
    """Yield one row of histogram counts per block and tree. A block is deserialised once for all groups in its row."""
    for *buffers, groups in (row for batch in batches for row in zip(*batch.columns)):
        scanner = BlockScanner(
            splitter,
            BinnedBlock.from_bytes(*[buffer.as_buffer() for buffer in buffers]),
        )
        for group, trees in zip(*groups.values.flatten()):
            for member, tree in enumerate(_deserialize_trees(trees)):
                counts = scanner.count(tree)
                counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
                key_arrays = [
                    pa.array([key], pa.int32()) for key in (group.as_py(), member)
                ]
                value_arrays = [
                    pa.array([counts.tobytes()], pa.binary()),
                    pa.array([counts.dtype.str], pa.string()),
                ]
                yield pa.record_batch(
                    [*key_arrays, *value_arrays], ["group", "member", "counts", "dtype"]
                )


def _split_nodes(
    splitter: Splitter, leaves: Sequence[int], depth: int, batches: _Batches
) -> _Batches:
    """Incrementally sum one tree group's histogram counts, then grow each tree by one level.

    The group holds one variant of each tree per minimum leaf size, stored consecutively.
    """
    trees, histograms, totals = {}, {}, {}
    for batch in batches:
        for group, member, counts, dtype, tree, histogram_bytes in (
            [cell.as_py() for cell in row] for row in zip(*batch.columns)
        ):
            if tree is not None:
                trees[member] = np.frombuffer(tree, NODE_DTYPE)
                histograms[member] = np.frombuffer(
                    histogram_bytes, _count_dtype(trees[member])
                )
                continue
            counts = np.frombuffer(counts, dtype)
            if member not in totals:
                totals[member] = np.zeros(len(counts), np.int64)
            totals[member] += counts
    grown_trees, cached_histograms = [], []
    for members in itertools.batched(sorted(trees), len(leaves)):
        variants = TreeVariants(
            [trees.pop(member) for member in members], histograms.pop(members[0])
        )
        variants = splitter.grow_level(
            variants, leaves, depth, [totals.pop(member) for member in members]
        )
        grown_trees += [tree.tobytes() for tree in variants.trees]
        cached_histograms += [
            variants.kept.astype(_count_dtype(variants.trees[0])).tobytes()
        ] + [b""] * (len(leaves) - 1)
    if grown_trees:
        yield pa.record_batch(
            {
                "group": pa.array([group], pa.int32()),
                "trees": [grown_trees],
                "kept": [cached_histograms],
            }
        )


def _count_dtype(tree: np.ndarray) -> type:
    return np.int32 if tree["counts"][0].max() < 2**31 else np.int64


def _grow_on_one_block(
    splitter: Splitter, leaves: Sequence[int], batches: _Batches
) -> _Batches:
    for *buffers, group, trees in (
        row for batch in batches for row in zip(*batch.columns)
    ):
        scanner, grown_trees = (
            BlockScanner(
                splitter,
                BinnedBlock.from_bytes(*[buffer.as_buffer() for buffer in buffers]),
            ),
            [],
        )
        for roots in itertools.batched(_deserialize_trees(trees), len(leaves)):
            variants, depth = TreeVariants(list(roots), np.zeros(0, np.int64)), 0
            while any(tree["open"].any() for tree in variants.trees):
                counts = [
                    scanner.count(tree).astype(np.int64) for tree in variants.trees
                ]
                variants, depth = (
                    splitter.grow_level(variants, leaves, depth, counts),
                    depth + 1,
                )
            grown_trees += [tree.tobytes() for tree in variants.trees]
        yield pa.record_batch(
            {"group": pa.array([group.as_py()], pa.int32()), "trees": [grown_trees]}
        )


def _score_blocks(
    splitter: Splitter, cuts: Sequence[ForestSettings], groups: int, batches: _Batches
) -> _Batches:
    """Yield each row's label and one probability per setting in ``cuts``.

    A task must receive every tree group for each of its blocks, and processes them one at a time.
    """
    (tree_counts, _, _, min_leaf), leaf_sizes = np.array(cuts).T, _leaf_sizes(cuts)
    # Accumulate probabilities as fixed-point integers so the result does not depend on group order.
    scale = 2.0 ** (int(tree_counts.max()).bit_length() - 63)
    partial_sums = {}
    for *buffers, block_id, group, trees in (
        row for batch in batches for row in zip(*batch.columns)
    ):
        block = BinnedBlock.from_bytes(*[buffer.as_buffer() for buffer in buffers])
        groups_seen, sums = partial_sums.pop(block_id.as_py(), None) or (
            0,
            np.zeros((len(cuts), len(block.hashes)), np.int64),
        )
        scanner = BlockScanner(splitter, block)
        for member, tree in enumerate(_deserialize_trees(trees)):
            leaf_size = leaf_sizes[member % len(leaf_sizes)]
            tree_no = member // len(leaf_sizes) * groups + group.as_py()
            if len(
                grid_indices := np.flatnonzero(
                    (min_leaf == leaf_size) & (tree_no < tree_counts)
                )
            ):
                leaf_ids = scanner.leaves(tree)
                probabilities = splitter.cut_shares(
                    tree, [cuts[index] for index in grid_indices]
                )
                for index, fixed_point_values in zip(
                    grid_indices, np.rint(probabilities / scale).astype(np.int64).T
                ):
                    sums[index] += fixed_point_values.take(leaf_ids, mode="wrap")
        if groups_seen + 1 < groups:
            partial_sums[block_id.as_py()] = groups_seen + 1, sums
        else:
            labels = (block.dense[0] % 2).astype(np.int32)
            yield pa.record_batch(
                {
                    LABEL: labels,
                    "probabilities": from_matrix(sums.T * scale / tree_counts),
                }
            )
    if partial_sums:
        raise RuntimeError("A block of rows did not meet all trees")


def _flatten_tree_nodes(
    splitter: Splitter,
    slots: np.ndarray,
    bounds: np.ndarray,
    groups: int,
    batches: _Batches,
) -> _Batches:
    for group, trees in (row for batch in batches for row in zip(*batch.columns)):
        for member, tree in enumerate(_deserialize_trees(trees)):
            is_internal = tree["left"] > 0
            columns = {
                "tree_no": np.full(
                    len(tree), member * groups + group.as_py(), np.int32
                ),
                "node_no": np.arange(len(tree), dtype=np.int32),
                "slot": np.append(slots, -1).astype(np.int32)[
                    np.where(is_internal, tree["place"], -1)
                ],
                "threshold": np.where(
                    is_internal, bounds[tree["place"], tree["bin"]], 0.0
                ),
                "left_no": np.where(is_internal, tree["left"], -1),
                "right_no": np.where(is_internal, tree["left"] + 1, -1),
                "churn_share": splitter.churn_shares(tree),
                "row_count": tree["counts"].sum(axis=1),
                "decrease": tree["decrease"].copy(),
            }
            yield pa.record_batch(columns)


def _assign_groups_to_readers(trees: DataFrame, layout: _TaskLayout) -> DataFrame:
    """Return one row per reader task, containing its assigned tree ``groups``."""
    if layout.readers == layout.groups:
        return trees.selectExpr("array(struct(group, trees)) AS groups")
    partitioned_df = trees.withColumn(
        "reader", col("group") % layout.readers
    ).repartitionById(layout.readers, "reader")
    return (
        partitioned_df.groupBy("reader")
        .agg(expr("collect_list(struct(group, trees)) AS groups"))
        .drop("reader")
    )


def _grow_by_levels(
    temp_store: Store,
    splitter: Splitter,
    leaves: Sequence[int],
    blocks_df: DataFrame,
    trees: DataFrame,
    layout: _TaskLayout,
) -> DataFrame:
    """Return the fully grown tree groups, using one block scan and one histogram shuffle per level."""
    for depth in range(max(splitter.settings.max_depth, 1)):
        joined_df = blocks_df.crossJoin(
            _assign_groups_to_readers(trees, layout).hint("shuffle_replicate_nl")
        )
        counts_df = joined_df.mapInArrow(
            partial(_count_blocks, splitter), COUNTS_SCHEMA
        )
        members_df = trees.selectExpr(
            "group", "posexplode_outer(arrays_zip(trees, kept)) AS (member, own)"
        )
        combined_df = counts_df.unionByName(
            members_df.select("group", "member", "own.*"), allowMissingColumns=True
        )
        partitioned_df = combined_df.repartitionById(layout.groups, "group")
        grown_df = partitioned_df.mapInArrow(
            partial(_split_nodes, splitter, leaves, depth), GROWTH_STATE_SCHEMA
        )
        trees = temp_store.child(f"depth_{depth}").write("trees", grown_df)
        if depth:
            temp_store.child(f"depth_{depth - 1}").discard()
    return trees


@dataclass(frozen=True)
class TrainingTable:
    """Labelled rows, encoded and materialised once for reuse across forests.

    The feature vectors contain the encoder features listed in ``slots``. For each feature, ``thresholds`` holds the
    bin thresholds and ``shares`` the fraction of nonzero rows. ``pieces`` holds the same rows as partial blocks,
    if they were pre-binned.
    """

    rows: DataFrame
    encoder: Encoder
    slots: np.ndarray
    thresholds: np.ndarray
    shares: np.ndarray
    pieces: DataFrame | None = None

    @classmethod
    def of(
        cls,
        train: DataFrame,
        encoder: Encoder,
        min_leaf: int,
        key: str = KEY,
        keep: Sequence[str] = (),
    ) -> Self:
        """Materialise the vectors, label and ``keep`` columns for forests with a leaf size of at least ``min_leaf``.

        A feature that is nonzero in just one row could only isolate that row, so it is dropped unless single-row
        leaves are allowed. This removes the one-hot indicators for IDs and free text.

        Sampling uses a hash of each row's key and features, so rows that match on all of them are sampled together.
        """
        num_rows = filter_labelled(train).count()
        if not num_rows or not encoder.width:
            raise ValueError("A forest needs at least one labelled row and one feature")
        encoded_df = encoder.with_cells(repartition_if_small(filter_labelled(train)))
        slot_counts_df = (
            encoded_df.selectExpr(f"inline_outer({CELLS_COLUMN})")
            .where("slot >= 0 AND value != 0")
            .groupBy("slot")
            .count()
        )
        selected = (
            slot_counts_df.where(col("count") >= min(min_leaf, 2))
            .toArrow()
            .sort_by("slot")
        )
        slots = selected["slot"].to_numpy()
        densities = (
            selected["count"].to_numpy() / num_rows if len(selected) else np.zeros(1)
        )
        vectors_df = encoded_df.select(
            quote(key), LABEL, *keep, _sparse_vector(slots).alias(VECTOR)
        )
        hashed_df = materialize(
            vectors_df.withColumn(ROW_HASH, xxhash64(quote(key), VECTOR))
        )
        return cls(
            hashed_df,
            encoder,
            slots,
            _find_thresholds(hashed_df, len(densities)),
            densities,
        )

    def binned_by(self, column_name: str) -> Self:
        """Pre-bin the rows for reuse across forests. Subsequent filters may only reference this integer column."""
        partial_blocks_df = self._binned(self._columns(), col(column_name))
        return replace(
            self,
            pieces=materialize(
                partial_blocks_df.withColumnRenamed("part", column_name)
            ),
        )

    def where(self, condition: Column) -> Self:
        partial_blocks_df = (
            None if self.pieces is None else self.pieces.where(condition)
        )
        return replace(self, rows=self.rows.where(condition), pieces=partial_blocks_df)

    def grow(
        self,
        settings: ForestSettings,
        resources: ResourceConfig = ResourceConfig(),
        seed: int = SEED,
    ) -> Forest:
        """Train a class-balanced forest that considers ``sqrt(encoder.width)`` features at each split."""
        with self._growing([settings], resources, seed) as (
            _,
            splitter,
            trees_df,
            num_groups,
        ):
            nodes_df = trees_df.mapInArrow(
                partial(
                    _flatten_tree_nodes,
                    splitter,
                    self.slots,
                    self.thresholds,
                    num_groups,
                ),
                TREE_NODES_SCHEMA,
            )
            named_nodes_df = nodes_df.join(self.encoder.names, "slot", "left").fillna(
                "", "feature"
            )
            return Forest(
                materialize(
                    named_nodes_df.select(StructType.fromDDL(NODES_SCHEMA).names)
                )
            )

    @contextmanager
    def trial(
        self,
        is_holdout: Column,
        grid: Sequence[ForestSettings],
        resources: ResourceConfig = ResourceConfig(),
        seed: int = SEED,
    ) -> Iterator[DataFrame]:
        """Train on the non-holdout rows and yield the holdout rows' label and ``probabilities``, one per grid setting.

        The forests are never collected to the driver, and the result is only readable inside the ``with`` block.
        """
        with self.where(~is_holdout)._growing(grid, resources, seed) as (
            temp_store,
            splitter,
            trees_df,
            num_groups,
        ):
            holdout = self.where(is_holdout)
            num_rows = sum(holdout._class_sizes().values())
            num_blocks = max(
                math.ceil(num_rows / SCORED_ROWS),
                self._block_count(splitter, num_rows),
                1,
            )
            blocks_df = holdout._write_blocks(
                temp_store.child("held_out"), splitter, num_blocks
            )
            indexed_df = blocks_df.withColumn("number", monotonically_increasing_id())
            joined_df = trees_df.coalesce(1).crossJoin(
                indexed_df.hint("shuffle_replicate_nl")
            )
            score_batches = partial(_score_blocks, splitter, grid, num_groups)
            yield joined_df.select(*indexed_df.columns, *trees_df.columns).mapInArrow(
                score_batches, GRID_PREDICTIONS_SCHEMA
            )

    @contextmanager
    def _growing(
        self, grid: Sequence[ForestSettings], resources: ResourceConfig, seed: int
    ) -> Iterator[tuple[Store, Splitter, DataFrame, int]]:
        """Train the grid's largest forest per leaf size. Yield the temp store, splitter, tree groups and group count."""
        for settings in grid:
            if settings.trees < 1 or settings.max_depth < 0 or settings.min_leaf < 1:
                raise ValueError(f"No forest can be grown with {settings}")
        spark = self.rows.sparkSession
        class_counts = self._class_sizes()
        if not class_counts:
            raise ValueError("A forest needs at least one labelled row and one feature")
        (tree_counts, depths, split_sizes, _), leaf_sizes = zip(*grid), _leaf_sizes(
            grid
        )
        settings = ForestSettings(
            max(tree_counts), max(depths), min(split_sizes), leaf_sizes[0]
        )
        num_rows = sum(class_counts.values())
        splitter = self.splitter(settings, class_counts)
        num_blocks = self._block_count(splitter, num_rows)
        num_groups, _ = layout = self._deal(
            splitter, leaf_sizes, num_rows, num_blocks, resources
        )
        group_roots = [[] for _ in range(num_groups)]
        for tree_no, leaf_size in itertools.product(range(settings.trees), leaf_sizes):
            group_roots[tree_no % num_groups].append(
                new_tree(seed, tree_no, follows=leaf_size != leaf_sizes[0]).tobytes()
            )
        trees_df = small_table(
            spark,
            [
                (group, roots, [b""] * len(roots))
                for group, roots in enumerate(group_roots)
            ],
            GROWTH_STATE_SCHEMA,
        )
        trees_df = trees_df.repartitionById(num_groups, "group")

        with Store.temporary(spark, "trees") as temp_store:
            blocks_df = self._write_blocks(temp_store, splitter, num_blocks)
            if num_blocks == 1 and blocks_df.count() == 1:
                joined_df = blocks_df.crossJoin(
                    trees_df.drop("kept").hint("shuffle_replicate_nl")
                )
                grown_df = joined_df.mapInArrow(
                    partial(_grow_on_one_block, splitter, leaf_sizes), TREE_GROUP_SCHEMA
                )
                trees_df = temp_store.write("trees", grown_df)
            else:
                trees_df = _grow_by_levels(
                    temp_store, splitter, leaf_sizes, blocks_df, trees_df, layout
                )
            yield temp_store, splitter, trees_df.drop("kept"), num_groups

    def splitter(self, settings: ForestSettings, class_counts: ClassSizes) -> Splitter:
        """Build the node splitter, excluding features with no threshold from the split candidates."""
        bins = (self.thresholds < np.inf).sum(axis=1) + 1
        zero_bin = _zero_bins(self.thresholds)
        candidate_features = np.flatnonzero(bins >= min(bins.max(), 2))
        class_weights = tuple(
            sum(class_counts.values())
            / (len(class_counts) * class_counts.get(label, 1))
            for label in (0, 1)
        )
        max_features = min(math.isqrt(self.encoder.width), len(candidate_features))
        dense_index = self._columns()
        return Splitter(
            bins,
            zero_bin,
            dense_index,
            FeaturePacking.of(bins, dense_index >= 0),
            candidate_features,
            max_features,
            class_weights,
            settings,
        )

    def _columns(self) -> np.ndarray:
        """Return each feature's index in the dense matrix, or -1 if it is stored sparsely."""
        dense_mask = self.shares >= COMMON_SHARE
        dense_mask[np.argsort(-self.shares)[:COMMON_FEATURES]] = True
        return np.where(dense_mask, dense_mask.cumsum() - 1, -1)

    def _class_sizes(self) -> ClassSizes:
        if self.pieces is None:
            return class_sizes(self.rows)
        class_counts = self.pieces.agg(F.sum("retained"), F.sum("churned")).first()
        return {label: count for label, count in enumerate(class_counts) if count}

    def _block_count(self, splitter: Splitter, rows: int) -> int:
        return math.ceil(
            rows
            * (8 + np.where(splitter.column >= 0, 1, 8 * self.shares).sum())
            / BLOCK_BYTES
        )

    def _deal(
        self,
        splitter: Splitter,
        leaves: Sequence[int],
        rows: int,
        num_blocks: int,
        resources: ResourceConfig,
    ) -> _TaskLayout:
        """Plan the task layout. A block is read more than once per level only to use idle cores or to save memory."""
        num_trees, max_depth, _, _ = splitter.settings
        num_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        target_groups = max(
            resources.parallel_fits, math.ceil(num_cores / num_blocks)
        ) * len(leaves)
        open_nodes = sum(
            min(2 ** (max_depth - 1), rows / (2 * min_leaf)) for min_leaf in leaves
        )
        full_histogram_bins = (
            min(2 ** (max_depth - 1), 2 / LARGE_NODE_FRACTION) * splitter.packing.size
        )
        histogram_bytes = (
            num_trees
            * (open_nodes * splitter.tries * splitter.bins.mean() + full_histogram_bins)
            * 16
        )
        min_groups = math.ceil(histogram_bytes / (resources.memory_mb * 2**20))
        num_groups = min(
            max(
                min(
                    target_groups,
                    math.ceil(rows * num_trees * len(leaves) / GROUP_VISITS),
                ),
                min_groups,
            ),
            num_trees,
        )
        return _TaskLayout(
            num_groups, min(max(num_cores // num_blocks, min_groups), num_groups)
        )

    def _binned(self, column: np.ndarray, part: Column) -> DataFrame:
        label = col(LABEL).cast("double").alias(LABEL)
        input_df = self.rows.select(
            VECTOR, label, ROW_HASH, part.cast("bigint").alias("part")
        )
        return input_df.mapInArrow(
            partial(_bin_rows, column, self.thresholds), PARTIAL_BLOCK_SCHEMA
        )

    def _write_blocks(
        self, temp_store: Store, splitter: Splitter, count: int
    ) -> DataFrame:
        """Write the binned rows as approximately ``count`` blocks and return the written table."""
        partial_blocks_df = (
            self._binned(splitter.column, lit(0))
            if self.pieces is None
            else self.pieces
        )
        partitioned_df = partial_blocks_df.select(*BinnedBlock._fields).repartition(
            count
        )
        return temp_store.write(
            "blocks", partitioned_df.mapInArrow(_merge_partial_blocks, BLOCK_SCHEMA)
        )
