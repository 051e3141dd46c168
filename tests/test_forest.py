import numpy as np
import pytest

from churnworks.operators import forest, layout, metrics
from churnworks.operators.classifier import ChurnClassifier
from churnworks.operators.encoding import FEATURES_COLUMN, Encoder
from churnworks.operators.forest import Forest, ForestSettings
from churnworks.operators.tree_growth import VECTOR, ResourceConfig, TrainingTable
from churnworks.runtime import get_checkpoint_dir, small_table
from churnworks.sources.store import Store
from tests.helpers import collect_as_dict, rows_of

SETTINGS = ForestSettings(trees=12, max_depth=6, min_split=20, min_leaf=2)


@pytest.fixture(scope="module")
def customers(spark):
    """Return synthetic customers with a churn rate of about 20%, driven mostly by a high ``signal``."""
    rng = np.random.default_rng(0)
    signal, noise = rng.normal(size=(2, 600))
    churn = (signal + 0.4 * rng.normal(size=600) > 0.9).astype(int)
    rows = zip(
        range(600), signal, noise, rng.choice(["a", "b"], 600), churn * 1.0, churn
    )
    schema = "customerid bigint, signal double, noise double, region string, recencyratio double, churn int"
    return small_table(spark, rows, schema)


@pytest.fixture(scope="module")
def classifier(customers):
    return ChurnClassifier.fit(customers, SETTINGS)


@pytest.fixture(scope="module")
def nodes(classifier):
    return {
        (node.tree_no, node.node_no): node for node in classifier.forest.nodes.collect()
    }


def predict_by_tree_traversal(
    nodes: dict, features: dict, settings: ForestSettings
) -> float:
    tree_probabilities = []
    for tree in range(settings.trees):
        node, depth = nodes[tree, 0], 0
        while (
            node.left_no >= 0
            and depth < settings.max_depth
            and node.row_count >= settings.min_split
        ):
            node = nodes[
                tree,
                (
                    node.left_no
                    if features[node.feature] <= node.threshold
                    else node.right_no
                ),
            ]
            depth += 1
        tree_probabilities.append(node.churn_share)
    return float(np.mean(tree_probabilities))


def test_trees_are_well_formed_class_balanced_and_respect_settings(nodes):
    visited_count, level = 0, [nodes[tree, 0] for tree in range(SETTINGS.trees)]
    assert np.mean([root.churn_share for root in level]) == pytest.approx(0.5, abs=0.05)
    assert len({(root.row_count, root.churn_share) for root in level}) == SETTINGS.trees
    for _ in range(SETTINGS.max_depth + 1):
        internal_nodes = [node for node in level if node.left_no >= 0]
        assert all(node.row_count >= SETTINGS.min_leaf for node in level)
        assert all(node.row_count >= SETTINGS.min_split for node in internal_nodes)
        visited_count += len(level)
        level = [
            nodes[node.tree_no, child]
            for node in internal_nodes
            for child in (node.left_no, node.right_no)
        ]
    assert not level and visited_count == len(nodes)


@pytest.mark.parametrize(
    "broadcast_nodes", [forest.BROADCAST_NODES, 150], ids=["at once", "in instalments"]
)
def test_pruned_forest_probabilities_match_tree_traversal(
    customers, classifier, nodes, monkeypatch, broadcast_nodes
):
    monkeypatch.setattr(forest, "BROADCAST_NODES", broadcast_nodes)
    settings_grid = [
        SETTINGS,
        ForestSettings(5, 2, 20, 2),
        ForestSettings(12, 6, 200, 2),
    ]
    encoder = classifier.encoder
    slots = collect_as_dict(encoder.names, "feature", "slot")
    encoded_df = encoder.with_cells(
        encoder.with_vector(customers).withColumnRenamed(FEATURES_COLUMN, "vector")
    )
    for row in (
        Forest(classifier.forest.nodes)
        .with_probabilities(encoded_df, encoder, settings_grid, "scores")
        .collect()
    ):
        features = {name: row.vector[slot] for name, slot in slots.items()}
        assert row.scores == pytest.approx(
            [
                predict_by_tree_traversal(nodes, features, settings)
                for settings in settings_grid
            ]
        )


def test_forest_is_independent_of_storage_parallelism_and_leakage_columns(
    customers, classifier, store, monkeypatch
):
    monkeypatch.setattr(layout, "INLINE_CATEGORIES", 1)
    repartitioned_df = customers.repartition(5).drop("recencyratio")
    ChurnClassifier.fit(
        repartitioned_df, SETTINGS, resources=ResourceConfig(parallel_fits=1)
    ).save(store)
    retrained_scores = collect_as_dict(
        ChurnClassifier.load(store).score(customers), "customerid", "probability"
    )
    assert retrained_scores == collect_as_dict(
        classifier.score(customers), "customerid", "probability"
    )


def test_same_class_sibling_leaves_are_not_merged_and_temp_model_is_removed(
    spark, nodes
):
    internal_nodes = [node for node in nodes.values() if node.left_no >= 0]
    siblings = [
        (nodes[node.tree_no, node.left_no], nodes[node.tree_no, node.right_no])
        for node in internal_nodes
    ]
    assert any(
        a.left_no == b.left_no == -1 and (a.churn_share > 0.5) == (b.churn_share > 0.5)
        for a, b in siblings
    )
    assert not any(
        name.startswith("trees-")
        for name in Store(spark, get_checkpoint_dir(spark)).children()
    )


def test_high_cardinality_features_train_and_score_with_sparse_vectors(spark):
    df = spark.range(210_000).selectExpr(
        "id AS customerid",
        "'note ' || id AS note",
        "IF(id % 3 = 0, 'a', 'b') AS region",
        "int(id % 3 = 0) AS churn",
    )
    encoder = Encoder.fit(df)
    training_table = TrainingTable.of(df, encoder, min_leaf=5)
    assert (
        encoder.width == 210_002
        and len(training_table.rows.first()[VECTOR].values) == 1
    )
    scored_df = ChurnClassifier(
        encoder, training_table.grow(ForestSettings(trees=1, max_depth=2))
    ).score(df)
    assert scored_df.where("prediction = churn").count() == 210_000


def test_batched_contributions_sum_to_probability_and_rank_signal_first(
    customers, classifier, monkeypatch
):
    monkeypatch.setattr(forest, "BROADCAST_NODES", 150)
    contributions = (
        ChurnClassifier(classifier.encoder, Forest(classifier.forest.nodes))
        .explain(customers)
        .toPandas()
    )
    expected = [
        probability
        for probability, in rows_of(classifier.score(customers), "probability")
    ]
    totals = (
        contributions.groupby("customerid").contribution.sum()
        + contributions.baseline[0]
    )
    np.testing.assert_allclose(totals, expected, atol=1e-12)
    assert (
        contributions.contribution.abs()
        .groupby(contributions.source_column)
        .sum()
        .idxmax()
        == "signal"
    )


def test_signal_has_highest_feature_importance(classifier):
    ranks, features, importances = zip(*rows_of(classifier.importances()))
    assert ranks == (1, 2, 3, 4) and features[0] == "remainder__signal"
    assert sum(importances) == pytest.approx(1) and importances[0] > 0.7


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_gives_constant_probability(customers, label):
    classifier = ChurnClassifier.fit(
        customers.where(f"churn = {label}"), ForestSettings(trees=1)
    )
    assert set(rows_of(classifier.score(customers), "probability")) == {(label,)}


def test_rejects_missing_or_mismatched_models(customers, classifier, store):
    classifier.encoder.save(store)
    with pytest.raises(FileNotFoundError, match="saved_forest"):
        ChurnClassifier.load(store)
    with pytest.raises(ValueError, match="encoder does not have"):
        ChurnClassifier(Encoder.fit(customers.drop("signal")), classifier.forest).score(
            customers
        )
    with pytest.raises(ValueError, match="whole trees"):
        ChurnClassifier(
            classifier.encoder, Forest(classifier.forest.nodes.where("node_no != 2"))
        ).score(customers)


def test_metrics_match_known_values(spark):
    outcomes = [(0, 0)] * 5 + [(0, 1)] + [(1, 0)] * 2 + [(1, 1)] * 2
    counts = metrics.confusion_counts(
        small_table(spark, outcomes, "churn int, prediction int")
    )
    assert metrics.summary_metrics(counts).first() == pytest.approx(
        (10, 4, 0.7, 2 / 3, 0.5, 0.571429)
    )
    assert collect_as_dict(metrics.per_class_report(counts), "label", "f1")[
        "weighted avg"
    ] == pytest.approx(0.690110)


def test_metrics_handle_empty_input(spark):
    counts = metrics.confusion_counts(
        small_table(spark, [], "churn int, prediction int")
    )
    assert metrics.summary_metrics(counts).first() == (0, 0, None, 0, 0, 0)
    assert {row[1:] for row in metrics.per_class_report(counts).collect()} == {
        (0, 0, 0, 0)
    }
