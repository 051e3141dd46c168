import math
import re

import numpy as np
import pytest
from churnworks.operators.segments import Centres
from churnworks.queries.common_sql import MODEL_NUMERIC_COLUMNS
from tests.helpers import matrix_to_df, rows_of, run_sql

TWO_CLUSTER_POINTS = np.array(
    [[1.0, 10], [2, 14], [3, 12], [9, 30], [10, 31], [12, 29]]
)


def pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.column_stack([np.linalg.norm(points - other, axis=1) for other in others])


def recompute_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    labels = pairwise_distances(points, centroids).argmin(axis=1)
    return np.array(
        [
            points[labels == i].mean(0) if i in labels else centroid
            for i, centroid in enumerate(centroids)
        ]
    )


def best_kmeans_cost(points: np.ndarray, n_clusters: int) -> float:
    """Return the lowest within-cluster sum of squares from ten fully converged runs of standard k-means++."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        centroids = rng.choice(points, 1)
        while len(centroids) < n_clusters:
            squared_distances = pairwise_distances(points, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=squared_distances / squared_distances.sum()),
                ]
            )
        while not np.array_equal(
            centroids, centroids := recompute_centroids(points, centroids)
        ):
            pass
        costs.append((pairwise_distances(points, centroids).min(axis=1) ** 2).sum())
    return min(costs)


def load_training_points(folder: str) -> np.ndarray:
    return (
        run_sql("FROM cohort_train ORDER BY customerid", folder)
        .to_pandas()[MODEL_NUMERIC_COLUMNS]
        .to_numpy()
    )


def assert_good_clustering(
    points: np.ndarray, segments: np.ndarray, centroid_distances: np.ndarray
) -> np.ndarray:
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    assert (
        pairwise_distances(points, centroids).argmin(axis=1) == segments
    ).mean() >= 0.98
    assert np.square(points - centroids[segments]).sum() == pytest.approx(
        np.square(centroid_distances).sum(), rel=0.01
    )
    assert np.square(centroid_distances).sum() <= 1.05 * best_kmeans_cost(points, 4)
    return centroids


def compute_refresh_centroid_history(folder: str) -> list[np.ndarray]:
    """Return the saved centroids, followed by the centroids after each k-means iteration of a refresh."""
    points, saved_centroids = (
        load_training_points(folder),
        run_sql("FROM saved_centroids", folder).to_pandas(),
    )
    history = [
        saved_centroids.pivot(
            index="segment", columns="source_column", values="coordinate"
        )[MODEL_NUMERIC_COLUMNS].to_numpy()
    ]
    while (
        len(history) < 2
        or np.square(history[-1] - history[-2]).sum() > 1e-4 * points.var(axis=0).mean()
    ):
        history.append(recompute_centroids(points, history[-1]))
    return history


def test_assignment_breaks_ties_by_lowest_segment_and_treats_missing_values_as_zero(
    spark, store
):
    Centres(("x1", "x0", "absent"), (2, 5), np.array([[0.0, 4, 0], [0, 0, 0]])).save(
        store
    )
    df, _ = matrix_to_df(spark, np.array([[2.0, 0], [np.nan, 3]]))
    assert rows_of(Centres.load(store).assign(df), "segment", "distance") == [
        (2, 2.0),
        (5, 3.0),
    ]
