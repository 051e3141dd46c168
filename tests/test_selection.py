import logging

import numpy as np
import pytest

from churnworks.operators import correlation, profiling
from churnworks.operators.leaks import (
    PREPARATION_LEAKS,
    TRAINING_LEAKS,
    drop_leaks,
    separate_label,
)
from churnworks.queries.selection import column_profile_approx
from churnworks.runtime import small_table
from tests.helpers import collect_as_dict, matrix_to_df, rows_of, run_sql


def test_training_leakage_rules_are_stricter_than_preparation_rules(spark):
    columns = [
        "CustomerID",
        "Recency",
        "RecencyRatio",
        "SpendPerDay",
        "BriskWalks",
        "Churn",
    ]
    df = spark.range(1).selectExpr(*[f"1 AS {name}" for name in columns])
    assert drop_leaks(df, PREPARATION_LEAKS).columns == [
        "CustomerID",
        "RecencyRatio",
        "SpendPerDay",
        "Churn",
    ]
    assert drop_leaks(df, TRAINING_LEAKS).columns == [
        "CustomerID",
        "SpendPerDay",
        "Churn",
    ]
    assert drop_leaks(df, TRAINING_LEAKS.plus("SpendPerDay"), keep=()).columns == []


def test_separate_label_fails_on_missing_label_column(spark):
    with pytest.raises(ValueError, match="no column 'churn'"):
        separate_label(spark.range(1).toDF("customerid"))


def test_constant_and_mostly_missing_columns_are_dropped(spark):
    columns = {
        "sevens": [7.0, 7.0, None, np.inf, 7.0, 7.0],
        "zeros": [0.0, -0.0] * 3,
        "nothing": [None] * 6,
        "half.full": [1.0, 2.0, 3.0, None, None, None],
        "sparse": [1.0, 2.0, np.nan, None, None, None],
    }
    df = small_table(
        spark, zip(*columns.values()), ", ".join(f"`{name}` double" for name in columns)
    )
    profile_df = profiling.screen_low_information_columns(df, df.columns)
    expected = dict(
        zip(columns, ["constant", "constant", "constant", "kept", "sparse"])
    )
    assert collect_as_dict(profile_df, "column_name", "verdict") == expected
    assert profiling.drop_uninformative(df, profile_df).columns == ["half.full"]


def test_string_columns_are_cast_only_when_all_values_are_numeric_or_blank(spark):
    df = small_table(
        spark, [(1, " 2 ", "2"), (2, "", "2x")], "id int, clean string, mixed string"
    )
    profile_df = profiling.profile_numeric_text(df, ["clean", "mixed"])
    assert rows_of(profiling.convert_numeric_text(df, profile_df)) == [
        (1, 2.0, "2"),
        (2, None, "2x"),
    ]


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_approximate_distinct_counts_are_within_five_percent(spark, request, tables):
    folder = request.getfixturevalue(tables)
    [distinct_counts] = run_sql(
        "SELECT count(DISTINCT COLUMNS(*)) FROM form_requests", folder
    ).to_pylist()
    [null_rates] = run_sql(
        "SELECT avg((COLUMNS(*) IS NULL)::INT) FROM form_requests", folder
    ).to_pylist()
    rows = column_profile_approx(spark, folder).collect()
    assert sorted(row.column_name for row in rows) == sorted(distinct_counts)
    for name, null_rate, approx_distinct, status in rows:
        assert abs(approx_distinct - distinct_counts[name]) <= max(
            1, 0.05 * distinct_counts[name]
        )
        assert null_rate == pytest.approx(null_rates[name])
        assert status == (
            "constant"
            if distinct_counts[name] <= 1
            else "sparse" if null_rates[name] > 0.5 else "kept"
        )


def test_columns_collinear_with_already_dropped_column_are_also_dropped(spark):
    matrix = np.array(
        [[1, 2, 3, 4, 5], [2, 1, 3, 4, 5], [2, 1, 3, 5, 4]], dtype=float
    ).T
    df, columns = matrix_to_df(spark, matrix)
    collinearity_df = correlation.flag_collinear_columns(
        correlation.compute_correlations(df, columns)
    )
    assert collect_as_dict(collinearity_df, "column_name", "dropped_for") == {
        "x0": None,
        "x1": "x0",
        "x2": "x1",
    }
    assert correlation.drop_collinear(df, collinearity_df).columns == [
        "customerid",
        "x0",
    ]


def test_correlations_handle_large_offsets_outliers_and_pairwise_constant_columns(
    spark,
):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(400, 6)) + rng.normal(size=(400, 1))
    matrix[:, 0] += 1e7
    matrix[rng.random(matrix.shape) < 0.3] = np.nan
    matrix[:, 1] = np.where(np.isnan(matrix[:, 2]), 1e12, matrix[:, 1])
    matrix[:, 3] = np.where(np.isnan(matrix[:, 4]), matrix[:, 3], 0.1)
    matrix[:, 5] = np.nan
    df, columns = matrix_to_df(spark, matrix, partitions=7)

    pairs = correlation.compute_correlations(df, columns).collect()
    assert len(pairs) == 21
    for pair in pairs:
        pair_values = matrix[:, [pair.a, pair.b]]
        pair_values = pair_values[~np.isnan(pair_values).any(axis=1)]
        is_defined = len(pair_values) > 1 and np.ptp(pair_values, axis=0).all()
        assert pair.n == len(pair_values)
        assert pair.r == (
            pytest.approx(np.corrcoef(pair_values.T)[0, 1], abs=1e-8)
            if is_defined
            else None
        )


def test_feature_perfectly_correlated_with_label_logs_leakage_warning(spark, caplog):
    df = spark.range(20).selectExpr(
        "int(id % 2) AS churn", "id % 2 * -3 AS giveaway", "id AS other", "1 AS flat"
    )
    ranking_df = correlation.rank_label_correlations(
        correlation.label_correlations(df, ["flat", "other", "giveaway"])
    )
    assert rows_of(ranking_df.drop("abs_r")) == [
        ("flat", 3, False),
        ("giveaway", 1, True),
        ("other", 2, False),
    ]
    with caplog.at_level(logging.WARNING):
        correlation.warn_about_leak(ranking_df)
    assert "Possible leak: giveaway" in caplog.text
