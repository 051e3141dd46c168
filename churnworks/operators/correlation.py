"""Pearson correlations between features and against the label, using pairwise-complete rows.

A correlation is undefined (null) if there are fewer than two such rows or either column is constant over them.
"""

import logging
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, min_by, when

from churnworks.functions.outcomes import round_half_even
from churnworks.functions.values import array_of, text_literal
from churnworks.operators.columnwise import aggregate_cells
from churnworks.operators.features import filter_labelled
from churnworks.operators.matrices import point_sql, to_matrix
from churnworks.operators.numbering import rank_top_n
from churnworks.runtime import small_table
from churnworks.schema import LABEL

log = logging.getLogger(__name__)

REPORT_THRESHOLD = 0.8
COLLINEARITY_THRESHOLD = 0.85
LEAK_THRESHOLD = 0.7
TOP_CORRELATIONS = 15

# Per column pair (a, b): complete row count, means, sums of squared deviations and sum of cross products.
MOMENTS = ("n", "mean_a", "mean_b", "squares_a", "squares_b", "products")

# Aggregates of a feature's ``value`` and the label. The min/max check keeps a constant's variance at exactly 0.
LABEL_MOMENTS = (
    "count(value) AS n",
    "avg(value) AS mean",
    "IF(min(value) = max(value), 0D, var_pop(value)) AS variance",
    f"avg({LABEL}) AS churn_rate",
    f"covar_pop(value, {LABEL}) AS covariance",
)


def _centre_values(values: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the mean and the deviations from it. Both are exact for constant input."""
    offsets = values - values[0]
    return values[0] + offsets.mean(), offsets - offsets.mean()


def _batch_moments(matrix: np.ndarray) -> np.ndarray:
    """Compute ``MOMENTS`` for every column pair in a batch using four matrix products."""
    is_present = ~np.isnan(matrix)
    mask = is_present.astype(float)
    first_values = matrix[is_present.argmax(axis=0), np.arange(matrix.shape[1])]
    offsets = np.where(is_present, matrix - first_values, 0.0)

    n = mask.T @ mask
    mean_offsets = (offsets.T @ mask) / np.maximum(n, 1)
    raw_squares = (offsets * offsets).T @ mask
    means = np.where(n > 0, first_values[:, None] + mean_offsets, 0.0)
    squares = raw_squares - n * mean_offsets**2
    products = offsets.T @ offsets - n * mean_offsets * mean_offsets.T

    # Recompute pairs affected by catastrophic cancellation, centring each pair on its own means.
    is_unstable = squares < 1e-4 * raw_squares
    for a, b in zip(*np.nonzero(np.triu(is_unstable | is_unstable.T))):
        complete = is_present[:, a] & is_present[:, b]
        (means[a, b], x), (means[b, a], y) = _centre_values(
            matrix[complete, a]
        ), _centre_values(matrix[complete, b])
        squares[a, b], squares[b, a] = x @ x, y @ y
        products[a, b] = products[b, a] = x @ y
    return np.stack([n, means, means.T, squares, squares.T, products])


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    weight = right[0] / np.maximum(left[0] + right[0], 1)
    delta_a, delta_b = delta = right[1:3] - left[1:3]
    correction = (
        left[0]
        * weight
        * np.stack([delta_a * delta_a, delta_b * delta_b, delta_a * delta_b])
    )
    return np.concatenate(
        [
            left[:1] + right[:1],
            left[1:3] + weight * delta,
            left[3:] + right[3:] + correction,
        ]
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the upper triangle of the correlation matrix, the input to the reports below.

    Each index pair ``a <= b`` has ``column_a``, ``column_b``, the ``MOMENTS`` and ``r``. All pairs are computed
    in a single scan: each task aggregates its partition with matrix products and emits one row per pair.
    """
    num_columns = len(columns)
    schema = "a int, b int, " + ", ".join(f"{name} double" for name in MOMENTS)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((len(MOMENTS), num_columns, num_columns))
        for batch in batches:
            moments = _merge_moments(
                moments, _batch_moments(to_matrix(batch["point"], num_columns))
            )
        a, b = np.triu_indices(num_columns)
        pairs = {"a": a.astype(np.int32), "b": b.astype(np.int32)}
        yield pa.record_batch({**pairs, **dict(zip(MOMENTS, moments[:, a, b]))})

    # Add zero-count moments so that every pair appears even if the input has no partitions.
    pairs = [(a, b) for b in range(num_columns) for a in range(b + 1)]
    zeros_df = small_table(
        df.sparkSession, [(*pair, *[0.0] * len(MOMENTS)) for pair in pairs], schema
    )
    partials_df = df.selectExpr(f"{point_sql(df, columns)} AS point").mapInArrow(
        aggregate_partition, schema
    )

    def build_mean_sql(side: str) -> str:
        mean = f"IF(n > 0, mean_{side}, NULL)"
        over = "OVER (PARTITION BY a, b)"
        weighted_mean = f"try_divide(sum(n * {mean}) {over}, sum(n) {over})"
        return f"IF(min({mean}) {over} = max({mean}) {over}, min({mean}) {over}, {weighted_mean}) AS centre_{side}"

    with_means_df = partials_df.unionByName(zeros_df).selectExpr(
        "*", build_mean_sql("a"), build_mean_sql("b")
    )
    moments_df = with_means_df.groupBy("a", "b").agg(
        expr("bigint(sum(n)) AS n"),
        expr("max(centre_a) AS mean_a"),
        expr("max(centre_b) AS mean_b"),
        expr("sum(squares_a + n * pow(mean_a - centre_a, 2)) AS squares_a"),
        expr("sum(squares_b + n * pow(mean_b - centre_b, 2)) AS squares_b"),
        expr(
            "sum(products + n * (mean_a - centre_a) * (mean_b - centre_b)) AS products"
        ),
    )
    r = "IF(a = b, 1D, greatest(-1D, least(1D, products / sqrt(squares_a) / sqrt(squares_b))))"
    names = array_of(map(text_literal, columns), "string")
    return moments_df.selectExpr(
        "*",
        f"{names}[a] AS column_a",
        f"{names}[b] AS column_b",
        f"CASE WHEN squares_a > 0 AND squares_b > 0 THEN {r} END AS r",
    )


def to_full_matrix(correlations_df: DataFrame) -> DataFrame:
    """Expand the upper triangle to one row per ordered column pair, for use in a heat map."""
    symmetric_pairs = "array(struct(column_a, column_b), struct(column_b AS column_a, column_a AS column_b))"
    return correlations_df.selectExpr(
        f"inline(array_distinct({symmetric_pairs}))", "n AS pair_count", "r"
    )


def find_correlated_pairs(
    correlations_df: DataFrame, threshold: float = REPORT_THRESHOLD
) -> DataFrame:
    """Return the pairs of distinct columns whose absolute correlation exceeds the threshold."""
    correlated_df = correlations_df.where(
        (col("a") < col("b")) & (F.abs("r") > threshold)
    )
    return correlated_df.select(
        "column_a", "column_b", round_half_even(col("r"), 3).alias("r")
    )


def flag_collinear_columns(
    correlations_df: DataFrame, threshold: float = COLLINEARITY_THRESHOLD
) -> DataFrame:
    """Flag each column that is collinear with an earlier one, even if the earlier column is also flagged."""
    abs_r = when(col("a") < col("b"), F.abs("r"))
    dropped_for = min_by("column_a", when(abs_r > threshold, col("a")))
    return correlations_df.groupBy(col("column_b").alias("column_name")).agg(
        F.max(abs_r).alias("max_abs_r"),
        dropped_for.isNotNull().alias("dropped"),
        dropped_for.alias("dropped_for"),
    )


def drop_collinear(df: DataFrame, flags_df: DataFrame) -> DataFrame:
    """Drop the columns flagged by ``flag_collinear_columns``."""
    dropped_columns = {
        row.column_name: row.dropped_for for row in flags_df.collect() if row.dropped
    }
    log.info(
        "Collinear columns removed, with the column each repeats: %s",
        dropped_columns or "none",
    )
    return df.drop(*dropped_columns)


def _abs_correlation(moments_df: DataFrame) -> DataFrame:
    stddev_product = "sqrt(variance * churn_rate * (1 - churn_rate))"
    return moments_df.selectExpr(
        "feature",
        f"CASE WHEN {stddev_product} > 0 THEN least(1D, abs(covariance) / {stddev_product}) END AS abs_r",
    )


def label_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each numeric column's absolute correlation with the label, as ``feature, abs_r``."""
    cells_df = filter_labelled(df).selectExpr(
        LABEL, f"posexplode({point_sql(df, columns)}) AS (place, value)"
    )
    moments_df = aggregate_cells(
        cells_df.where("value IS NOT NULL"), columns, *LABEL_MOMENTS
    )
    return _abs_correlation(moments_df.withColumnRenamed("column_name", "feature"))


def sparse_label_correlations(
    df: DataFrame, cells_df: DataFrame, features_df: DataFrame
) -> DataFrame:
    """Compute ``label_correlations`` for an encoded table using only its nonzero cells.

    ``cells_df`` holds ``slot``, ``value`` and the label, and ``features_df`` maps slots to names. Implicit zeros
    are derived from the totals of ``df``, so the cost does not grow with the number of one-hot features.
    """
    row_count, churn_rate = df.selectExpr(
        "count(*)", f"coalesce(avg({LABEL}), 0D)"
    ).first()
    density = col("n") / max(row_count, 1)
    mean = col("mean")
    nonzero_moments_df = cells_df.groupBy("slot").agg(*map(expr, LABEL_MOMENTS))
    moments_df = features_df.join(nonzero_moments_df, "slot", "left").withColumns(
        {
            "variance": density * (col("variance") + (1 - density) * mean * mean),
            "covariance": density
            * (col("covariance") + mean * (col("churn_rate") - churn_rate)),
            "churn_rate": lit(churn_rate),
        }
    )
    return _abs_correlation(moments_df)


def rank_label_correlations(
    correlations_df: DataFrame,
    top_n: int = TOP_CORRELATIONS,
    threshold: float = LEAK_THRESHOLD,
) -> DataFrame:
    """Rank the ``top_n`` label correlations, flagging the first as ``suspected`` leakage if above the threshold.

    Correlations equal to 12 decimal places, such as those of complementary one-hot features, are ordered by name.
    """
    ranked_df = rank_top_n(
        correlations_df, ["abs_r IS NULL", "-round(abs_r, 12)", "feature"], top_n
    )
    suspected_sql = f"rank = 1 AND coalesce(abs_r > {threshold}, false) AS suspected"
    return ranked_df.selectExpr("feature", "rank", "abs_r", suspected_sql)


def warn_about_leak(ranked_df: DataFrame) -> None:
    """Log a warning if ``rank_label_correlations`` flagged possible target leakage."""
    for row in ranked_df.collect():
        if row.suspected:
            log.warning(
                "Possible leak: %s has a correlation of %.3f with the label",
                row.feature,
                row.abs_r,
            )
