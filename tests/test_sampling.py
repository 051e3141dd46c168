from collections import Counter

import pytest

from churnworks.operators import sampling
from churnworks.queries.splitting import stratified_folds, stratified_split
from tests.helpers import collect_as_dict, physical_plan, rows_of, run_sql


def customers(spark, retained: int, churned: int):
    return spark.range(retained + churned).selectExpr(
        "id AS customerid", f"int(id >= {retained}) AS churn"
    )


@pytest.mark.parametrize(
    "sizes, quotas",
    [
        ({0: 2918, 1: 1454}, {0: 2334, 1: 1163}),
        ({1: 2, 0: 2}, {0: 2, 1: 1}),
        ({0: 10, 1: 5}, {0: 8, 1: 4}),
        ({1: 1}, {1: 0}),
        ({}, {}),
    ],
)
def test_allocates_train_counts_per_class(sizes, quotas):
    assert sampling.allocate_train_counts(sizes) == quotas


def test_split_randomly_samples_exact_class_counts_without_shuffle(spark):
    split_df = sampling.with_split(customers(spark, 2918, 1454))
    assert "Exchange" not in physical_plan(split_df)
    rows = split_df.collect()
    counts = Counter((row.split, row.churn) for row in rows)
    assert counts == {
        ("train", 0): 2334,
        ("train", 1): 1163,
        ("test", 0): 584,
        ("test", 1): 291,
    }
    assert sum(
        row.split == "test" for row in rows if row.customerid < 1459
    ) == pytest.approx(292, abs=40)


def test_split_depends_only_on_seed(spark, monkeypatch):
    df = customers(spark, 3000, 1000)
    baseline = collect_as_dict(sampling.with_split(df), "customerid", "split")
    assert (
        collect_as_dict(sampling.with_split(df, seed=7), "customerid", "split")
        != baseline
    )
    monkeypatch.setattr(sampling, "RANKED_ROWS", 1)
    assert (
        collect_as_dict(sampling.with_split(df.repartition(5)), "customerid", "split")
        == baseline
    )


@pytest.mark.parametrize("retained, churned", [(1003, 499), (7, 3), (1, 0), (0, 0)])
def test_fold_sizes_within_a_class_differ_by_at_most_one(spark, retained, churned):
    counts = Counter(
        rows_of(
            sampling.with_folds(customers(spark, retained, churned)), "churn", "fold"
        )
    )
    for label, total in enumerate((retained, churned)):
        sizes = [counts[label, fold] for fold in range(5)]
        assert sum(sizes) == total and max(sizes) - min(sizes) <= 1


def test_unlabelled_customers_are_reported_and_excluded(spark, odd_tables, scratch):
    labels = run_sql("SELECT churn FROM retail_customers", odd_tables)[
        "churn"
    ].to_pylist()
    labelled_count = sum(label in (0, 1) for label in labels)
    split_counts = Counter(
        row.split for row in stratified_split(spark, odd_tables).collect()
    )
    assert split_counts == {
        "train": labelled_count * 4 // 5,
        "test": labelled_count - labelled_count * 4 // 5,
    }
    assert scratch["split-report"].read("label_counts").collect() == [
        (labelled_count, len(labels) - labelled_count)
    ]


def test_every_training_customer_is_assigned_a_fold(spark, small_tables):
    folds = collect_as_dict(stratified_folds(spark, small_tables), "customerid", "fold")
    assert set(folds) == set(
        run_sql("FROM cohort_train", small_tables)["customerid"].to_pylist()
    )
    assert set(folds.values()) == set(range(5))
