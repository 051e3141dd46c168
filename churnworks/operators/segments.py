"""Centroid-based customer segmentation: segment assignment and profiling."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from churnworks.functions.outcomes import segment_name
from churnworks.functions.values import (
    as_number,
    number_literal,
    with_sql_columns,
    with_sql_columns_once,
)
from churnworks.runtime import cache_statistics, small_table
from churnworks.schema import LABEL
from churnworks.sources.store import Store

CENTRES_SCHEMA = "source_column string, segment int, coordinate double"

PROFILED_COLUMNS = ("frequency", "monetarytotal", "customertenure")


@dataclass(frozen=True)
class Centres:
    """Segment centroids. ``coordinates`` has shape ``(len(segments), len(columns))``."""

    columns: tuple[str, ...]
    segments: tuple[int, ...]
    coordinates: np.ndarray

    @classmethod
    def numbered(cls, columns, coordinates: np.ndarray) -> Self:
        return cls(tuple(columns), tuple(range(len(coordinates))), coordinates)

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (column, segment, coordinate)
            for segment, centroid in zip(self.segments, self.coordinates)
            for column, coordinate in zip(self.columns, centroid)
        ]
        return small_table(spark, rows, CENTRES_SCHEMA)

    def save(self, store: Store) -> None:
        store.write("saved_centroids", self.table(store.spark))

    @classmethod
    def load(cls, store: Store) -> Self:
        rows = store.read("saved_centroids", CENTRES_SCHEMA).collect()
        coordinates = {(row.segment, row.source_column): row.coordinate for row in rows}
        segments, columns = (tuple(sorted(set(axis))) for axis in zip(*coordinates))
        return cls(
            columns,
            segments,
            np.array([[coordinates[s, c] for c in columns] for s in segments]),
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Append the nearest centroid's ``segment`` and the Euclidean ``distance`` to it.

        Missing values and missing columns are treated as 0, and ties resolve to the lowest segment ID. Terms are
        summed in column name order, so results are bit-identical after saving and reloading the centroids.
        """
        return self._assign(df, [as_number(df, name) for name in self.columns])

    def assign_points(self, df: DataFrame) -> DataFrame:
        """Like ``assign``, but read the features from a single array column named ``point``."""
        return self._assign(
            df, [f"get(point, {index})" for index in range(len(self.columns))]
        )

    def _assign(self, df: DataFrame, value_exprs: list[str]) -> DataFrame:
        # Non-nullable doubles keep the generated code small enough for the JVM to compile.
        feature_exprs = {
            f"_x{i}": f"coalesce({expr}, 0D)" for i, expr in enumerate(value_exprs)
        }

        def build_distance_struct(segment: int, centroid: np.ndarray) -> str:
            terms = [
                f"pow(_x{i} - {number_literal(centroid[i])}, 2D)"
                for i in np.argsort(self.columns)
            ]
            return f"struct({' + '.join(terms)} AS square, {segment} AS segment)"

        candidates = ", ".join(
            map(build_distance_struct, self.segments, self.coordinates)
        )
        nearest_df = with_sql_columns_once(
            with_sql_columns_once(df, feature_exprs),
            {"_nearest": f"array_min(array({candidates}))"},
        )
        assigned_df = with_sql_columns(
            nearest_df,
            {"segment": "_nearest.segment", "distance": "sqrt(_nearest.square)"},
        )
        return assigned_df.drop("_nearest", *feature_exprs)

    def migration_to(self, new_centroids: "Centres", df: DataFrame) -> DataFrame:
        """Count ``customers`` per (``from_segment``, ``to_segment``) pair, with their share of the source segment."""
        baseline_df = self.assign(df).withColumnRenamed("segment", "from_segment")
        transitions = new_centroids.assign(baseline_df).groupBy(
            "from_segment", col("segment").alias("to_segment")
        )
        counts_df = transitions.agg(count("*").alias("customers"))
        return counts_df.selectExpr(
            "*", "customers / sum(customers) OVER (PARTITION BY from_segment) AS share"
        )

    def profile(self, df: DataFrame) -> DataFrame:
        """Return each segment's size, churn rate and mean purchasing metrics, including empty segments."""
        mean_columns = {
            "churn_rate": LABEL,
            **{f"mean_{name}": name for name in PROFILED_COLUMNS},
        }
        aggregates = [
            F.expr(f"avg({as_number(df, column)}) AS {name}")
            for name, column in mean_columns.items()
        ]
        placeholders_df = small_table(
            df.sparkSession, zip(self.segments), "segment int"
        )
        assigned_df = self.assign(df).unionByName(
            placeholders_df, allowMissingColumns=True
        )
        stats_df = cache_statistics(
            assigned_df.groupBy("segment").agg(
                count("distance").alias("customers"), *aggregates
            )
        )
        total_customers = max(sum(row.customers for row in stats_df.collect()), 1)
        name = segment_name(col("segment")).alias("segment_name")
        return stats_df.select(
            "segment",
            name,
            "customers",
            F.expr(f"customers / {total_customers} AS customer_share"),
            *mean_columns,
        )
