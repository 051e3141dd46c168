import numpy as np
import pytest

from churnworks.operators.components import PrincipalComponents
from churnworks.operators.scaling import Scaler
from churnworks.queries import transforms
from churnworks.queries.common_sql import COHORT_NUMERIC_COLUMNS
from tests.helpers import df_to_matrix, matrix_to_df, physical_plan, rows_of, run_sql

CROSS_POINTS = np.array([[12.0, 11], [8, 9], [10, 11], [10, 9]])


def test_scaler_uses_population_stddev_and_only_centres_constant_columns(spark, store):
    train_df, columns = matrix_to_df(
        spark, np.array([[1, 0.1], [2, 0.1], [3, 0.1]]), partitions=3
    )
    Scaler.fit(train_df, columns).save(store)
    test_df, _ = matrix_to_df(spark, np.array([[1, 0.1], [3, 2.1]]))
    scaled = df_to_matrix(Scaler.load(store).transform(test_df), columns)
    np.testing.assert_allclose(scaled, [[-(1.5**0.5), 0], [1.5**0.5, 2]])


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_pca_matches_numpy_svd(spark, request, tables):
    folder = request.getfixturevalue(tables)
    train, test = (
        run_sql(f"FROM cohort_{split} ORDER BY customerid", folder)
        .to_pandas()[COHORT_NUMERIC_COLUMNS]
        .to_numpy()
        for split in ("train", "test")
    )
    _, singular_values, components = np.linalg.svd(
        (train - train.mean(0)) / train.std(0), full_matrices=False
    )
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    n_components = int(np.searchsorted(variance_ratios.cumsum(), 0.95)) + 1
    components = np.array(
        [
            vector * np.sign(vector[np.abs(vector).argmax()])
            for vector in components[:n_components]
        ]
    )

    expected = np.column_stack(
        [
            np.arange(1, 17),
            variance_ratios,
            variance_ratios.cumsum(),
            np.arange(16) < n_components,
        ]
    )
    np.testing.assert_allclose(
        rows_of(transforms.pca_variance(spark, folder)), expected, atol=1e-10
    )

    loadings = (
        transforms.pca_loadings(spark, folder)
        .toPandas()
        .pivot(index="component", columns="feature")
    )
    np.testing.assert_allclose(
        loadings["loading"][COHORT_NUMERIC_COLUMNS], components, atol=1e-8
    )

    scores = (
        transforms.pca_project(spark, folder)
        .toPandas()
        .pivot(index=["split", "customerid"], columns="component")
    )
    standardised = (np.vstack([test, train]) - train.mean(0)) / train.std(0)
    np.testing.assert_allclose(scores, standardised @ components.T, atol=1e-7)


@pytest.mark.parametrize(
    "options, kept",
    [
        ({}, 2),
        ({"variance_target": 0.75}, 1),
        ({"variance_target": 1.5}, 2),
        ({"count": 1}, 1),
    ],
)
def test_pca_selects_components_by_variance_target_or_count(spark, options, kept):
    assert (
        PrincipalComponents.fit(*matrix_to_df(spark, CROSS_POINTS), **options).kept
        == kept
    )


def test_pca_makes_first_tied_loading_positive(spark):
    directions = PrincipalComponents.fit(*matrix_to_df(spark, CROSS_POINTS)).directions
    np.testing.assert_allclose(directions * 2**0.5, [[1, 1], [1, -1]])


def test_pca_on_constant_data_keeps_all_components_with_null_variance_ratios(spark):
    pca = PrincipalComponents.fit(
        *matrix_to_df(spark, np.full((7, 2), 0.1), partitions=3)
    )
    assert rows_of(pca.explained_variance(spark)) == [
        (1, None, None, True),
        (2, None, None, True),
    ]


def test_pca_projection_avoids_python_udfs_and_returns_null_for_missing_values(spark):
    df, columns = matrix_to_df(spark, np.array([[1.0, 2], [2, 1], [4, 5], [np.nan, 3]]))
    projected_df = PrincipalComponents.fit(df, columns).transform(df)
    assert "Python" not in physical_plan(projected_df)
    assert [score is None for score, in rows_of(projected_df, "PC1")] == [
        False,
        False,
        False,
        True,
    ]
