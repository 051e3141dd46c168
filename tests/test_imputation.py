import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from churnworks.operators import joins, local_search, neighbours, regions
from churnworks.operators.imputation import Imputer, ModeImputer, NeighbourImputer
from churnworks.queries.transforms import APPROX_SEARCH_PARAMS, knn_impute_approx
from churnworks.runtime import small_table
from churnworks.schema import NUMERIC_FEATURES
from tests.helpers import df_to_matrix, matrix_to_df, rows_of, run_sql

nan = np.nan


def rank_donors(
    donors: np.ndarray, point: np.ndarray, column: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of all eligible donors for a missing value, nearest first."""
    squared_diffs = np.square(donors - point)
    shared_counts = (~np.isnan(squared_diffs)).sum(axis=1)
    eligible = np.flatnonzero((shared_counts > 0) & ~np.isnan(donors[:, column]))
    distances = (
        np.nancumsum(squared_diffs[eligible], axis=1)[:, -1] / shared_counts[eligible]
    )
    order = np.argsort(distances, kind="stable")
    return eligible[order], distances[order]


def brute_force_knn_impute(donors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    imputed = rows.copy()
    for row, column in zip(*np.nonzero(np.isnan(rows))):
        nearest = rank_donors(donors, rows[row], column)[0][:5]
        values = donors[
            nearest if len(nearest) else ~np.isnan(donors[:, column]), column
        ]
        imputed[row, column] = values.mean() if len(values) else nan
    return imputed


def make_edge_case_matrix(seed: int, row_count: int) -> np.ndarray:
    """Build a matrix with long tails, many ties, all-NaN rows, a mostly-NaN and an all-NaN column, and one-third duplicate rows."""
    rng = np.random.default_rng(seed)
    matrix = rng.integers(0, 4, (row_count, 6)).astype(float)
    matrix[:, 0] = np.round(rng.lognormal(3, 1.5, row_count))
    matrix[:, 1] += 1e9
    matrix[rng.random(matrix.shape) < [0.2, 0.3, 0.3, 0.1, 0.995, 1]] = nan
    matrix[::50] = nan
    matrix[rng.random(row_count) < 1 / 3] = [20, 1e9, nan, 2, nan, nan]
    return matrix


def test_knn_imputation_matches_known_values(spark):
    train = np.array(
        [[1, 10], [2, 20], [3, 30], [4, 40], [5, 50], [100, 600], [2.4, nan]]
    )
    train_df, columns = matrix_to_df(spark, train)
    test_df, _ = matrix_to_df(
        spark, np.array([[2.4, np.inf], [99, nan], [nan, nan], [7, 8]])
    )
    imputed = df_to_matrix(
        NeighbourImputer.fit(train_df, columns).transform(test_df), columns
    )
    np.testing.assert_allclose(
        imputed, [[2.4, 30], [99, 148], [16.771429, 125], [7, 8]]
    )


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"REGION_DONORS": 30, "SAMPLE_PER_REGION": 6},
        {"MAX_REGIONS": 2, "TASK_DONORS": 200, "TASK_GAPS": 900},
    ],
    ids=["default", "many regions", "shards and lanes"],
)
def test_knn_imputation_matches_brute_force(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(neighbours, name, value)
    if "TASK_GAPS" in limits:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(joins, "HOT_KEY_ROWS", 50)
    train = make_edge_case_matrix(1, 1200)
    rows = np.vstack([train[:500], make_edge_case_matrix(2, 300)])
    train_df, columns = matrix_to_df(spark, train, partitions=3)
    imputed_df = NeighbourImputer.fit(train_df, columns).transform(
        matrix_to_df(spark, rows, partitions=4)[0]
    )
    np.testing.assert_allclose(
        df_to_matrix(imputed_df, columns),
        brute_force_knn_impute(train, rows),
        rtol=1e-13,
    )


@settings(max_examples=150, deadline=None, database=None)
@given(
    arrays(
        float,
        st.tuples(st.integers(1, 60), st.just(3)),
        elements=st.sampled_from([nan, 0, 0.1, 1, 2, -3, 1e9]),
    ),
    arrays(
        float,
        (8, 3),
        elements=st.just(nan) | st.integers(-3, 3) | st.floats(-1e10, 1e10, width=32),
    ),
)
def test_local_search_is_exact(donors, points):
    target_columns = np.arange(len(points)) % 3
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(local_search, "LEAF_ROWS", 6)
        point_indices, donor_indices, _ = local_search.find_nearest_donors(
            donors, points, target_columns, np.full(len(points), np.inf), 5, 0.0
        )
    for idx, point in enumerate(points):
        assert list(donor_indices[point_indices == idx]) == list(
            rank_donors(donors, point, target_columns[idx])[0][:5]
        )


def test_empty_training_set_leaves_values_missing(spark):
    df, columns = matrix_to_df(spark, np.array([[1.0, nan]]))
    assert rows_of(NeighbourImputer.fit(df.limit(0), columns).transform(df)) == [
        (0, 1.0, None)
    ]


def test_input_without_missing_values_is_unchanged(spark):
    df, columns = matrix_to_df(spark, np.array([[1.0, 2.0], [3.0, 4.0]]))
    assert rows_of(NeighbourImputer.fit(df, columns).transform(df)) == rows_of(df)


def count_region_probes_per_missing_value(
    donors: np.ndarray, region_count: int, budget: neighbours.SearchBudget
) -> np.ndarray:
    """Count the regions probed per missing value in the first column, using its exact fifth-neighbour distance as the bound."""
    region_map = regions.RegionMap.draw(donors[: 48 * region_count], 48)
    for leaves in region_map.leaves(donors).T:
        donors_by_leaf = {leaf: donors[leaves == leaf] for leaf in np.unique(leaves)}
        bounding_boxes = [
            (len(b), (~np.isnan(b)).sum(axis=0), np.fmin.reduce(b), np.fmax.reduce(b))
            for b in donors_by_leaf.values()
        ]
        region_map.tree.add_boxes(list(donors_by_leaf), *zip(*bounding_boxes))
    points = donors[np.isnan(donors[:, 0])][:100]
    target_columns = np.zeros(len(points), int)
    distance_bounds = np.array(
        [rank_donors(donors, point, 0)[1][4] for point in points]
    )
    point_indices, _ = region_map.further(
        points,
        target_columns,
        region_map.home(points, target_columns, 5),
        distance_bounds,
        budget.slack,
        budget.probes - 1,
    )
    return 1 + np.bincount(point_indices, minlength=len(points))


def test_missing_values_in_dominant_column_probe_few_regions_regardless_of_region_count(
    monkeypatch,
):
    donors = np.random.default_rng(0).normal(size=(60_000, 3)) * [100, 10, 1]
    donors[::50, 0] = nan
    coarse_probes, fine_probes = (
        count_region_probes_per_missing_value(
            donors, count, neighbours.SearchBudget()
        ).mean()
        for count in (10, 500)
    )
    assert fine_probes < coarse_probes + 2 < 4
    monkeypatch.setattr(regions, "MOST_EXTRA_VIEWS", 0)
    assert (
        count_region_probes_per_missing_value(
            donors, 500, neighbours.SearchBudget()
        ).mean()
        > 50
    )
    assert (
        count_region_probes_per_missing_value(donors, 500, APPROX_SEARCH_PARAMS).max()
        == APPROX_SEARCH_PARAMS.probes
    )


@pytest.mark.parametrize(
    "region_donors, least",
    [(neighbours.REGION_DONORS, 0.97), (60, 0.9)],
    ids=["few", "many"],
)
def test_approximate_search_meets_minimum_recall(
    spark, medium_tables, monkeypatch, region_donors, least
):
    monkeypatch.setattr(neighbours, "REGION_DONORS", region_donors)
    customers = run_sql(
        "FROM retail_customers ORDER BY customerid", medium_tables
    ).to_pandas()
    matrix = customers[list(NUMERIC_FEATURES)].to_numpy(float)
    customer_ids = customers.customerid.to_numpy()
    imputations = knn_impute_approx(spark, medium_tables).collect()
    assert len(imputations) == np.isnan(matrix).sum()

    recall_hits = []
    for row in imputations:
        column = NUMERIC_FEATURES.index(row.column_name)
        eligible, distances = rank_donors(
            matrix, matrix[customer_ids.searchsorted(row.customerid)], column
        )
        donor_indices = customer_ids.searchsorted(
            [int(donor_id) for donor_id in row.donor_ids.split(",") if donor_id]
        )
        assert list(donor_indices) == sorted(
            set(donor_indices) & set(eligible)
        ) and len(donor_indices) == min(5, len(eligible))
        assert row.value == pytest.approx(
            np.nanmean(
                matrix[donor_indices if len(donor_indices) else slice(None), column]
            )
        )
        recall_hits += [
            distances[eligible == donor][0] <= distances[:5].max()
            for donor in donor_indices
        ]
    assert np.mean(recall_hits) >= least


def test_mode_imputer_breaks_ties_by_smallest_value(spark):
    values = ["b", "a", "b", "a", "", None]
    df = small_table(
        spark,
        [(key, value, None) for key, value in enumerate(values)],
        "id int, x string, y string",
    )
    imputed_df = ModeImputer.fit(df, ["x", "y"]).transform(df)
    assert rows_of(imputed_df, "x", "y") == [
        (value, None) for value in ["b", "a", "b", "a", "", "a"]
    ]


def test_loaded_imputer_fills_columns_missing_from_input(spark, store):
    train_df = spark.range(12).selectExpr(
        "'key' || id AS name", "id AS x", "id * 10 AS y", "'UK' AS region"
    )
    Imputer.fit(train_df, ["x", "y"], ["region"], key="name").save(store)
    imputed_df = Imputer.load(store).transform(
        small_table(spark, [("0.2",)], "x string")
    )
    assert imputed_df.first().asDict() == {"x": 0.2, "y": 20.0, "region": "UK"}
