from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col

from churnworks.operators import histograms, tree_growth
from churnworks.operators.encoding import Encoder
from churnworks.operators.forest import ForestSettings
from churnworks.operators.sampling import class_sizes
from churnworks.operators.tree_growth import (
    ROW_HASH,
    VECTOR,
    ResourceConfig,
    TrainingTable,
)
from churnworks.runtime import small_table
from tests.helpers import collect_as_dict

SETTINGS = ForestSettings(trees=4, max_depth=4, min_split=10, min_leaf=3)


@pytest.fixture(scope="module")
def customers(spark):
    """Generate synthetic customers whose churn depends on a numeric signal, a sparse balance and their region."""
    rng, num_rows = np.random.default_rng(1), 20_000
    signal = rng.normal(size=num_rows)
    region = rng.integers(12, size=num_rows)
    balance = rng.normal(size=num_rows) * (rng.random(num_rows) < 0.05)
    churn = (
        signal - 4 * balance + 2 * (region < 3) + rng.normal(size=num_rows) > 1.5
    ).astype(int)
    rows = zip(range(num_rows), signal, balance, map(str, region), churn)
    return small_table(
        spark,
        rows,
        "customerid bigint, signal double, balance double, region string, churn int",
    )


@pytest.fixture(scope="module")
def table(customers):
    return TrainingTable.of(customers, Encoder.fit(customers), SETTINGS.min_leaf)


@pytest.fixture(scope="module")
def nodes(table):
    return sorted(table.grow(SETTINGS).nodes.collect())


def test_node_statistics_and_splits_match_brute_force_search(table, nodes):
    rows, nodes = table.rows.collect(), {
        (node.tree_no, node.node_no): node for node in nodes
    }
    matrix = np.zeros((len(rows), len(table.slots)))
    labels = np.array([row.churn for row in rows])
    for values, row in zip(matrix, rows):
        values[row[VECTOR].indices] = row[VECTOR].values
    hashes = np.array([row[ROW_HASH] for row in rows]).view(np.uint64)
    weights = len(rows) / (2 * np.bincount(labels))
    slots = collect_as_dict(table.encoder.names, "feature", "slot")
    splitter = table.splitter(SETTINGS, class_sizes(table.rows))

    def impurity(counts: np.ndarray) -> float:
        totals = np.bincount(labels, counts) * weights
        return (
            totals.sum() - totals @ totals / totals.sum()
            if counts.sum() >= SETTINGS.min_leaf
            else np.inf
        )

    def check_subtree(node, seed: np.ndarray, counts: np.ndarray, depth: int) -> None:
        totals = np.bincount(labels, counts) * weights
        candidates = set(splitter.tried(seed).ravel())
        assert node.row_count == counts.sum() and node.churn_share == pytest.approx(
            totals[1] / totals.sum()
        )
        masks = {
            (idx, cutoff): matrix[:, idx] <= cutoff
            for idx in candidates
            for cutoff in set(table.thresholds[idx])
        }
        gains = {
            k: impurity(counts) - impurity(counts * left) - impurity(counts * ~left)
            for k, left in masks.items()
        }
        can_split = (
            depth < SETTINGS.max_depth
            and counts.sum() >= SETTINGS.min_split
            and max(gains.values()) > 1e-7
        )
        assert len(candidates) == 3 and (node.left_no >= 0) == can_split
        if can_split:
            split = slots[node.feature], node.threshold
            assert [node.decrease, gains[split]] == pytest.approx(
                [max(gains.values())] * 2
            )
            for step, child, mask in [
                (1, node.left_no, masks[split]),
                (2, node.right_no, ~masks[split]),
            ]:
                check_subtree(
                    nodes[node.tree_no, child],
                    histograms._splitmix64(seed, step),
                    counts * mask,
                    depth + 1,
                )

    for tree_no in range(SETTINGS.trees):
        root = histograms.new_tree(42, tree_no)
        counts = histograms.bootstrap_counts(root, hashes)
        assert [counts.mean(), counts.var()] == pytest.approx([1, 1], abs=0.05)
        check_subtree(nodes[tree_no, 0], root["draw"], counts, 0)


def test_forest_is_independent_of_storage_layout(table, nodes, monkeypatch):
    for name, value in {
        "BLOCK_BYTES": 100_000,
        "GROUP_VISITS": 1,
        "COMMON_FEATURES": 1,
        "COMMON_SHARE": 2,
    }.items():
        monkeypatch.setattr(tree_growth, name, value)
    assert (
        sorted(table.grow(SETTINGS, ResourceConfig(parallel_fits=3)).nodes.collect())
        == nodes
    )


def test_constant_features_are_excluded_from_split_candidates(spark):
    constants = [f"1 AS constant{i}" for i in range(8)]
    df = spark.range(200).selectExpr(
        "id AS customerid", "id % 2 AS signal", *constants, "int(id % 2) AS churn"
    )
    stumps = TrainingTable.of(df, Encoder.fit(df), min_leaf=5).grow(
        ForestSettings(trees=20, max_depth=1)
    )
    assert stumps.nodes.where("feature = 'remainder__signal'").count() == 20


def test_smaller_forest_matches_pruned_larger_forest(table, nodes):
    small_settings = SETTINGS._replace(trees=2, max_depth=2, min_split=9_000)

    def prune(forest: list, tree: int, node_no: int = 0, depth: int = 0) -> tuple:
        [node] = [
            node for node in forest if (node.tree_no, node.node_no) == (tree, node_no)
        ]
        if (
            node.left_no < 0
            or depth == small_settings.max_depth
            or node.row_count < small_settings.min_split
        ):
            return node.row_count, node.churn_share
        return (
            node.feature,
            node.threshold,
            [prune(forest, tree, n, depth + 1) for n in (node.left_no, node.right_no)],
        )

    small_forest_nodes = table.grow(small_settings).nodes.collect()
    assert all(
        prune(small_forest_nodes, tree) == prune(nodes, tree)
        for tree in range(small_settings.trees)
    )


def test_blocks_store_each_row_once_with_one_byte_per_feature(table, store):
    blocks_df = table._write_blocks(
        store, table.splitter(SETTINGS, class_sizes(table.rows)), count=2
    )
    sizes = blocks_df.selectExpr("sum(length(dense))", "sum(length(cells))").first()
    assert sizes == (table.rows.count() * len(table.slots), 0)


def test_grid_search_scores_match_separately_trained_forests(
    customers, table, monkeypatch
):
    grid = [
        ForestSettings(3, 9, 5, 3),
        ForestSettings(2, 5, 900, 3),
        ForestSettings(3, 8, 5, 40),
    ]
    is_holdout = col("customerid") % 50 == 0
    expected = []
    encoded_df = table.encoder.with_cells(customers.where(is_holdout))
    for settings in grid:
        scored_df = (
            table.where(~is_holdout)
            .grow(settings)
            .with_probability(encoded_df, table.encoder)
        )
        expected.append(
            sorted((row.churn, row.probability) for row in scored_df.collect())
        )
    for overrides in [
        {},
        {
            "BLOCK_BYTES": 200_000,
            "SCORED_ROWS": 200,
            "COMMON_FEATURES": 3,
            "COMMON_SHARE": 2,
        },
    ]:
        for name, value in (overrides | {"GROUP_VISITS": 60_000}).items():
            monkeypatch.setattr(tree_growth, name, value)
        with table.trial(is_holdout, grid) as scored_df:
            rows = scored_df.collect()
        actual = [
            sorted((row.churn, row.probabilities[idx]) for row in rows)
            for idx in range(len(grid))
        ]
        np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-12)


def test_histograms_cover_only_smaller_child_of_large_node_for_one_leaf_size(
    table, store
):
    splitter = table.splitter(SETTINGS, class_sizes(table.rows))
    scanner = histograms.BlockScanner(
        splitter,
        histograms.BinnedBlock.from_bytes(
            *table._write_blocks(store, splitter, 1).first()
        ),
    )
    roots = [histograms.new_tree(42, 0, is_follower) for is_follower in (False, True)]
    counts = [scanner.count(root).astype(np.int64) for root in roots]
    leader, follower = splitter.grow_level(
        histograms.TreeVariants(roots, np.zeros(0)), [3, 5], 0, counts
    ).trees
    assert scanner.count(leader).sum() == leader["counts"][1:].sum(axis=1).min() * len(
        table.slots
    )
    assert follower["open"].any() and not len(scanner.count(follower))


def test_prebinned_folds_produce_same_forest_without_rereading_rows(table):
    with_folds = replace(
        table, rows=table.rows.withColumn("fold", col("customerid") % 3)
    )
    is_train = col("fold") != 1
    binned = replace(with_folds.binned_by("fold"), rows=with_folds.rows.limit(0))
    actual, expected = (
        sorted(source.where(is_train).grow(SETTINGS).nodes.collect())
        for source in (binned, with_folds)
    )
    assert actual == expected


def test_many_blocks_are_read_once_per_level_across_tree_groups(
    spark, table, nodes, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    count_blocks = tree_growth._count_blocks

    def count_blocks_spy(splitter, batches):
        for batch in batches:
            rows_read.add(sum(map(len, batch["hashes"].to_pylist())) // 8)
            yield from count_blocks(splitter, [batch])

    block_bytes = 400_000 // (spark.sparkContext.defaultParallelism + 1)
    for name, value in {
        "BLOCK_BYTES": block_bytes,
        "GROUP_VISITS": 1,
        "_count_blocks": count_blocks_spy,
    }.items():
        monkeypatch.setattr(tree_growth, name, value)
    assert sorted(table.grow(SETTINGS).nodes.collect()) == nodes
    assert rows_read.value == table.rows.count() * SETTINGS.max_depth
