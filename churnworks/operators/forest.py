"""Scoring of encoded rows with a random forest stored as a node table. See ``tree_growth`` for training.

In each tree, a row starts at node 0 and moves to ``left_no`` if its feature value is at most ``threshold``,
otherwise to ``right_no``. Both are -1 for a leaf. The predicted probability is the mean ``churn_share`` of the leaves
reached. The node table can be queried with SQL and can be exported from any tool that trains such trees.
"""

import itertools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from churnworks.functions.values import (
    array_of,
    number_literal,
    quote,
    with_sql_columns,
    with_sql_columns_once,
)
from churnworks.operators.encoding import CELLS_COLUMN, Encoder
from churnworks.operators.matrices import select_cells, from_matrix, to_matrix
from churnworks.operators.numbering import rank_top_n
from churnworks.runtime import materialize
from churnworks.sources.store import Store

TOP_IMPORTANCES = 20

# Maximum number of nodes per broadcast. Larger forests are applied in batches of trees.
BROADCAST_NODES = 2_000_000

# Number of (row, tree) pairs traversed at once, sized to keep the working arrays in the CPU cache.
TRAVERSAL_BATCH_SIZE = 32_768

# Maximum dense matrix size (rows x features). Only features used in splits are densified.
MAX_DENSE_CELLS = 2**22

# The last two columns are optional: the node's bootstrap sample count and its split's weighted Gini decrease.
NODES_SCHEMA = """tree_no int, node_no int, feature string, threshold double, left_no int, right_no int,
                  churn_share double, row_count bigint, decrease double"""


class ForestSettings(NamedTuple):
    """Forest hyperparameters. ``min_split`` and ``min_leaf`` are the minimum row counts for a split and a leaf."""

    trees: int = 100
    max_depth: int = 10
    min_split: int = 2
    min_leaf: int = 5


class _TreeArrays(NamedTuple):
    """A batch of whole trees stored as arrays indexed by node. Both child pointers of a leaf refer to itself.

    ``slots`` lists the split features, ``sources`` lists their source columns, and ``place`` indexes into both.
    """

    tree_no: np.ndarray
    roots: np.ndarray
    slots: np.ndarray
    sources: list[str]
    place: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    churn_share: np.ndarray
    row_count: np.ndarray
    depth: int

    def _descend(
        self, matrix: np.ndarray, roots: np.ndarray, children: np.ndarray, depth: int
    ) -> Iterator[np.ndarray]:
        """Traverse all trees for all rows at once, yielding the node index per row and tree at each level."""
        row_offsets = np.arange(len(matrix))[:, None] * matrix.shape[1]
        nodes = np.tile(roots, (len(matrix), 1))
        yield nodes
        for _ in range(depth):
            # All indices are valid, and mode="wrap" is much faster than bounds checking.
            indices = self.place.take(nodes, mode="wrap")
            indices += row_offsets
            goes_right = matrix.take(indices, mode="wrap") > self.threshold.take(
                nodes, mode="wrap"
            )
            np.add(nodes, nodes, out=indices)
            indices += goes_right
            nodes = children.take(indices, mode="wrap")
            yield nodes

    def share_sums(
        self, configs: Sequence[ForestSettings | None]
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Build a function that sums leaf probabilities per row and config, traversing once per ``min_split``."""
        configs = [
            cfg or ForestSettings(self.tree_no.max() + 1, self.depth, 0)
            for cfg in configs
        ]
        node_indices = np.arange(len(self.children))[:, None]
        pruned = {
            cfg.min_split: np.where(
                self.row_count[:, None] < cfg.min_split, node_indices, self.children
            )
            for cfg in configs
        }

        def sum_probabilities(matrix: np.ndarray) -> np.ndarray:
            sums = np.zeros((len(matrix), len(configs)))
            for min_split, children in pruned.items():
                for level, nodes in enumerate(
                    self._descend(matrix, self.roots, children, self.depth)
                ):
                    for i, cfg in enumerate(configs):
                        if (cfg.min_split, min(cfg.max_depth, self.depth)) == (
                            min_split,
                            level,
                        ):
                            leaves = nodes[:, : self.tree_no.searchsorted(cfg.trees)]
                            sums[:, i] = self.churn_share.take(leaves).sum(axis=1)
            return sums

        return sum_probabilities

    def credit_sums(
        self, source_columns: Sequence[str]
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Build a function that sums each row's contributions per source column, followed by its leaf probabilities."""
        column_indices = {name: i for i, name in enumerate(source_columns)}
        width = len(source_columns) + 1
        split_columns = np.array(
            [column_indices[name] for name in self.sources] or [0]
        )[self.place]

        def sum_contributions(matrix: np.ndarray) -> np.ndarray:
            sums = np.zeros(len(matrix) * width)
            row_offsets = np.arange(len(matrix))[:, None] * width
            path = list(self._descend(matrix, self.roots, self.children, self.depth))
            for parent, child in itertools.pairwise(path):
                delta = self.churn_share.take(child) - self.churn_share.take(parent)
                sums += np.bincount(
                    (row_offsets + split_columns.take(parent)).ravel(),
                    delta.ravel(),
                    len(sums),
                )
            sums[width - 1 :: width] = self.churn_share.take(path[-1]).sum(axis=1)
            return sums.reshape(-1, width)

        return sum_contributions


def _to_tree_arrays(nodes: pa.Table, encoder: Encoder) -> _TreeArrays:
    nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
    tree, node, left, right = (
        nodes[name].to_numpy().astype(np.int64)
        for name in ("tree_no", "node_no", "left_no", "right_no")
    )
    is_leaf = left < 0
    roots = np.flatnonzero(node == 0)
    node_ids = (tree << 32) + node
    child_ids = (tree[:, None] << 32) + np.where(
        is_leaf[:, None], node[:, None], np.column_stack([left, right])
    )
    children = np.searchsorted(node_ids, child_ids)
    in_degree = np.bincount(np.concatenate([roots, children[~is_leaf].ravel()]))
    if (node_ids.take(children, mode="clip") != child_ids).any() or (
        in_degree > 1
    ).any():
        raise ValueError("The forest's nodes do not form whole trees")

    features = nodes["feature"].filter(~is_leaf).combine_chunks().dictionary_encode()
    names = features.dictionary.to_pylist()
    locations = encoder.locate(names)
    if not locations.keys() >= set(names):
        raise ValueError("The forest splits on features that the encoder does not have")
    sources = dict(sorted(locations[name] for name in names))
    slots = np.array(list(sources), int)
    slot_indices = np.zeros(len(nodes), int)
    slot_indices[~is_leaf] = np.searchsorted(
        slots, [locations[name][0] for name in names]
    )[features.indices.to_numpy()]

    depth, frontier = 0, roots
    while len(frontier := children[frontier[~is_leaf[frontier]]].ravel()):
        depth += 1
    stats = [
        nodes[name].to_numpy() for name in ("threshold", "churn_share", "row_count")
    ]
    return _TreeArrays(
        tree[roots],
        roots,
        slots,
        list(sources.values()),
        slot_indices,
        stats[0],
        children,
        *stats[1:],
        depth,
    )


# Takes a batch of trees and returns a function mapping a feature matrix to per-row sums over those trees.
_SumFunctionFactory = Callable[[_TreeArrays], Callable[[np.ndarray], np.ndarray]]


def _make_accumulator_udf(
    broadcast_trees: Broadcast, make_sum_fn: _SumFunctionFactory, width: int
) -> Callable:
    """Build a UDF that adds the output of the broadcast trees to each row's running sums."""

    @arrow_udf("array<double>")
    def accumulate_sums(cells: pa.Array, running_sums: pa.Array) -> pa.Array:
        trees = _TreeArrays(*broadcast_trees.value)
        sums = to_matrix(running_sums, width).copy()
        sum_fn = make_sum_fn(trees)
        num_features = max(len(trees.slots), 1)
        row_indices, column_indices, values = select_cells(cells, trees.slots)
        batch_size = max(
            min(
                TRAVERSAL_BATCH_SIZE // len(trees.roots),
                MAX_DENSE_CELLS // num_features,
            ),
            1,
        )
        for start in range(0, len(sums), batch_size):
            batch_slice = slice(*row_indices.searchsorted([start, start + batch_size]))
            matrix = np.zeros((min(batch_size, len(sums) - start), num_features))
            matrix[row_indices[batch_slice] - start, column_indices[batch_slice]] = (
                values[batch_slice]
            )
            sums[start : start + batch_size] += sum_fn(matrix)
        return from_matrix(sums)

    return accumulate_sums


@dataclass(frozen=True)
class Forest:
    nodes: DataFrame

    def save(self, store: Store) -> None:
        store.write("saved_forest", self.nodes)

    @classmethod
    def load(cls, store: Store) -> Self:
        return cls(store.read("saved_forest", NODES_SCHEMA))

    def with_probability(
        self, df: DataFrame, encoder: Encoder, column: str = "probability"
    ) -> DataFrame:
        """Replace ``CELLS_COLUMN`` with the churn probability."""
        return with_sql_columns(
            self.with_probabilities(df, encoder, [None], column),
            {column: f"{quote(column)}[0]"},
        )

    def with_probabilities(
        self,
        df: DataFrame,
        encoder: Encoder,
        configs: Sequence[ForestSettings | None],
        column: str,
    ) -> DataFrame:
        """Replace ``CELLS_COLUMN`` with an array holding one probability per entry in ``configs``.

        Each config uses the first ``trees`` trees, pruned by ``max_depth`` and ``min_split``; None uses the full forest.
        """
        sums_df, baselines = self._with_sums(
            df, encoder, lambda trees: trees.share_sums(configs), len(configs)
        )
        tree_counts = [
            sum(cfg is None or tree_no < cfg.trees for tree_no in baselines)
            for cfg in configs
        ]
        means = array_of(f"_sums[{i}] / {count}" for i, count in enumerate(tree_counts))
        return with_sql_columns_once(sums_df, {column: means}).drop("_sums")

    def with_contributions(
        self, df: DataFrame, encoder: Encoder, sources: Sequence[str]
    ) -> DataFrame:
        """Replace ``CELLS_COLUMN`` with ``baseline``, ``probability`` and the ``contributions`` per source column.

        At each split on the decision path, the change in probability is attributed to the split column (Saabas, 2014).
        """
        sums_df, baselines = self._with_sums(
            df, encoder, lambda trees: trees.credit_sums(sources), len(sources) + 1
        )
        *contributions, probability = (
            f"_sums[{i}] / {len(baselines)}" for i in range(len(sources) + 1)
        )
        baseline = number_literal(sum(baselines.values()) / len(baselines))
        output_exprs = {
            "baseline": baseline,
            "probability": probability,
            "contributions": array_of(contributions),
        }
        return with_sql_columns_once(sums_df, output_exprs).drop("_sums")

    def _with_sums(
        self,
        df: DataFrame,
        encoder: Encoder,
        make_sum_fn: _SumFunctionFactory,
        width: int,
    ) -> tuple[DataFrame, dict]:
        """Replace ``CELLS_COLUMN`` with ``_sums`` over all trees, and also return each tree's root probability."""
        if df.isStreaming and self._small_enough is None:
            raise ValueError(
                "The forest is applied in instalments, so score each micro-batch and not the stream"
            )
        df = with_sql_columns(df, {"_sums": f"array_repeat(0D, {width})"})
        baselines = {}
        for nodes in self._instalments():
            if baselines:
                # Materialize the previous batch so executors can release its trees before loading the next.
                df = materialize(df)
            trees = _to_tree_arrays(nodes, encoder)
            baselines.update(
                zip(trees.tree_no.tolist(), trees.churn_share[trees.roots])
            )
            sum_udf = _make_accumulator_udf(
                df.sparkSession.sparkContext.broadcast(tuple(trees)), make_sum_fn, width
            )
            df = df.withColumn("_sums", sum_udf(CELLS_COLUMN, "_sums"))
        return df.drop(CELLS_COLUMN), baselines

    @cached_property
    def _small_enough(self) -> pa.Table | None:
        nodes = self.nodes.limit(BROADCAST_NODES + 1).toArrow()
        if not len(nodes):
            raise ValueError("The forest has no trees")
        return nodes if len(nodes) <= BROADCAST_NODES else None

    def _instalments(self) -> Iterator[pa.Table]:
        """Yield the nodes in batches of whole trees, each small enough to broadcast."""
        if self._small_enough is not None:
            yield self._small_enough
            return
        node_counts = dict(self.nodes.groupBy("tree_no").count().collect())
        for tree_ids in itertools.batched(
            sorted(node_counts), max(1, BROADCAST_NODES // max(node_counts.values()))
        ):
            yield self.nodes.where(
                col("tree_no").between(tree_ids[0], tree_ids[-1])
            ).toArrow()

    def importances(self, names: DataFrame, top_n: int = TOP_IMPORTANCES) -> DataFrame:
        """Rank the ``top_n`` features in ``names`` by mean decrease in Gini impurity, normalized per tree."""
        splits_df = self.nodes.where("decrease > 0")
        num_trees = max(splits_df.select("tree_no").distinct().count(), 1)
        share_sql = f"decrease / sum(decrease) OVER (PARTITION BY tree_no) / {num_trees} AS share"
        shares_df = splits_df.selectExpr("feature", share_sql).unionByName(
            names.selectExpr("feature", "0D AS share")
        )
        importances_df = shares_df.groupBy("feature").agg(
            F.sum("share").alias("importance")
        )
        return rank_top_n(importances_df, ["-importance", "feature"], top_n)
