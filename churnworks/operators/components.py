"""Principal component analysis (PCA) of standardised numeric features."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from churnworks.functions.values import as_number, number_literal, with_sql_columns_once
from churnworks.operators.correlation import compute_correlations
from churnworks.operators.scaling import ColumnScale, Scaler
from churnworks.runtime import run_concurrently, small_table
from churnworks.sources.store import Store

VARIANCE_TARGET = 0.95

COMPONENTS_SCHEMA = (
    "component int, variance double, kept boolean, loadings array<double>"
)


def _scale_from_moments(moments: Row) -> ColumnScale:
    return (
        ColumnScale(moments.mean_a, (moments.squares_a / moments.n) ** 0.5)
        if moments.n
        else ColumnScale(0.0, 0.0)
    )


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA model. ``directions`` has one component per row by descending variance; the first ``kept`` are used."""

    scaler: Scaler
    variances: np.ndarray
    directions: np.ndarray
    kept: int

    @property
    def names(self) -> list[str]:
        return [f"PC{number}" for number in range(1, self.kept + 1)]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        columns: Sequence[str],
        count: int | None = None,
        variance_target: float = VARIANCE_TARGET,
    ) -> Self:
        """Fit PCA, keeping ``count`` components or the fewest that reach ``variance_target`` (all if unreachable)."""
        return cls.from_correlations(
            compute_correlations(train, columns), columns, count, variance_target
        )

    @classmethod
    def from_correlations(
        cls,
        correlations: DataFrame,
        columns: Sequence[str],
        count: int | None = None,
        variance_target: float = VARIANCE_TARGET,
    ) -> Self:
        """Fit PCA from precomputed correlations, which may cover a superset of ``columns``.

        The covariance of standardised columns equals their correlation, so no further scan is needed.
        """
        pairs = {
            frozenset((row.column_a, row.column_b)): row
            for row in correlations.collect()
        }
        covariance = np.array(
            [pairs[frozenset((a, b))].r or 0.0 for a in columns for b in columns]
        )
        scales = {
            name: _scale_from_moments(pairs[frozenset([name])]) for name in columns
        }

        eigenvalues, eigenvectors = np.linalg.eigh(
            covariance.reshape(len(columns), len(columns))
        )
        variances = np.maximum(eigenvalues[::-1], 0.0)
        directions = eigenvectors.T[::-1].copy()
        for direction in directions:
            # Eigenvector signs are arbitrary, so make the largest-magnitude entry (the first on ties) positive.
            magnitudes = np.abs(direction)
            direction *= np.sign(
                direction[np.argmax(magnitudes >= magnitudes.max() - 1e-12)]
            )

        if count is None:
            below_target = (
                np.cumsum(variances) < (variance_target - 1e-12) * variances.sum()
            )
            count = int(below_target.sum()) + 1 if variances.any() else len(columns)
        return cls(Scaler(scales), variances, directions, min(count, len(columns)))

    def save(self, store: Store) -> None:
        rows = [
            (number, variance, number <= self.kept, direction)
            for number, (variance, direction) in enumerate(
                zip(self.variances, self.directions.tolist()), 1
            )
        ]
        table = small_table(store.spark, rows, COMPONENTS_SCHEMA)
        run_concurrently(
            store.spark,
            [
                partial(store.write, "saved_components", table),
                partial(self.scaler.save, store),
            ],
        )

    @classmethod
    def load(cls, store: Store) -> Self:
        rows = sorted(store.read("saved_components", COMPONENTS_SCHEMA).collect())
        variances = np.array([row.variance for row in rows])
        directions = np.array([row.loadings for row in rows])
        return cls(
            Scaler.load(store), variances, directions, sum(row.kept for row in rows)
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with the scores ``PC1`` to ``PCk``, which are null if any input is missing."""
        # Encoding missing values as NaN avoids null checks, which keeps the generated code small enough to compile.
        scaled = {
            f"_z{index}": f"coalesce({scale.applied_to(as_number(df, name))}, double('NaN'))"
            for index, (name, scale) in enumerate(self.scaler.scales.items())
        }

        def build_score_sql(direction: np.ndarray) -> str:
            terms = [
                f"{column} * {number_literal(weight)}"
                for column, weight in zip(scaled, direction)
            ]
            return f"nanvl({' + '.join(terms)}, NULL)"

        scores = dict(zip(self.names, map(build_score_sql, self.directions)))
        return with_sql_columns_once(
            with_sql_columns_once(df, scaled).drop(*self.scaler.scales), scores
        ).drop(*scaled)

    def explained_variance(self, spark: SparkSession) -> DataFrame:
        """Return each component's explained variance ratio and cumulative ratio, as used in a scree plot."""
        ratios = [(None, None)] * len(self.variances)
        if self.variances.any():
            cumulative_variance = np.cumsum(self.variances)
            ratios = zip(
                self.variances / cumulative_variance[-1],
                cumulative_variance / cumulative_variance[-1],
            )
        rows = [
            (number, *pair, number <= self.kept)
            for number, pair in enumerate(ratios, 1)
        ]
        return small_table(
            spark,
            rows,
            "component int, variance_ratio double, cumulative_ratio double, kept boolean",
        )

    def loadings(self, spark: SparkSession) -> DataFrame:
        """Return the loading of each feature on each retained component."""
        rows = [
            (number, feature, loading)
            for number, direction in enumerate(self.directions[: self.kept], 1)
            for feature, loading in zip(self.scaler.scales, direction)
        ]
        return small_table(spark, rows, "component int, feature string, loading double")
