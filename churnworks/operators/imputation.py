"""Missing value imputation fitted on training data: k-nearest neighbours for numbers, the mode for categories."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, get, lit, xxhash64

from churnworks.functions.values import (
    array_of,
    as_number,
    as_text,
    number_literal,
    quote,
    with_sql_columns,
)
from churnworks.operators.joins import Lookup
from churnworks.operators.matrices import point_sql
from churnworks.operators.neighbours import DonorIndex, SearchBudget
from churnworks.runtime import run_concurrently, materialize, small_table
from churnworks.schema import KEY
from churnworks.sources.store import Store

NEIGHBOURS = 5

MEANS_SCHEMA = "place int, source_column string, mean double"
MODES_SCHEMA = "source_column string, mode string"


def _join_on_point(df: DataFrame, fill_values: DataFrame, on: list[str]) -> DataFrame:
    """Left join the fill values with a hash as the first join key, so a shuffle join sorts by a number, not arrays."""
    df, fill_values = (
        side.withColumn("_hash", xxhash64(*on)) for side in (df, fill_values)
    )
    return Lookup(materialize(fill_values), ["_hash", *on]).attach(df).drop("_hash")


@dataclass(frozen=True)
class NeighbourImputer:
    """Imputes a missing numeric value with the mean of the k nearest training rows (Troyanskaya et al., 2001).

    Donors are training rows that have a value in the target column and share another non-null column with the row.
    Distance is Euclidean over the columns present in both rows, scaled up to the full column count, on original,
    unscaled values; ties go to the lower key. If there is no donor, the column's training mean is used.
    """

    means: dict[str, float | None]
    index: DonorIndex

    @property
    def columns(self) -> list[str]:
        return list(self.means)

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        columns: Sequence[str],
        key: str = KEY,
        k: int = NEIGHBOURS,
    ) -> Self:
        row_count, *means = train.selectExpr(
            "count(*)", *[f"avg({as_number(train, c)})" for c in columns]
        ).first()
        points = train.selectExpr(
            f"{quote(key)} AS donor", f"{point_sql(train, columns)} AS point"
        )
        return cls(
            dict(zip(columns, means)),
            DonorIndex.build(points, row_count, len(columns), k),
        )

    def save(self, store: Store) -> None:
        means = small_table(
            store.spark,
            [(i, *item) for i, item in enumerate(self.means.items())],
            MEANS_SCHEMA,
        )
        run_concurrently(
            store.spark,
            [
                partial(store.write, "saved_means", means),
                partial(self.index.save, store),
            ],
        )

    @classmethod
    def load(cls, store: Store) -> Self:
        means = sorted(store.read("saved_means", MEANS_SCHEMA).collect())
        return cls(
            {row.source_column: row.mean for row in means}, DonorIndex.load(store)
        )

    def transform(
        self, df: DataFrame, effort: SearchBudget = SearchBudget()
    ) -> DataFrame:
        """Impute the fitted columns, casting them to double. Only rows with missing values are joined."""
        points_df = with_sql_columns(df, {"_point": point_sql(df, self.columns)})
        has_missing = " OR ".join(
            ["false", *[f"{as_number(df, name)} IS NULL" for name in self.columns]]
        )
        fill_values = (
            self._fills(self._gaps(df), effort)
            .groupBy(col("point").alias("_point"))
            .agg(
                expr("map_from_entries(collect_list(struct(wanted, value))) AS _fills")
            )
        )
        joined_df = _join_on_point(
            points_df.where(has_missing), fill_values, ["_point"]
        )
        combined_df = points_df.where(f"NOT ({has_missing})").unionByName(
            joined_df, allowMissingColumns=True
        )
        fill_exprs = {
            name: f"coalesce({as_number(df, name)}, _fills[{i}])"
            for i, name in enumerate(self.columns)
        }
        return with_sql_columns(combined_df, fill_exprs).drop("_point", "_fills")

    def explain(
        self, df: DataFrame, key: str = KEY, effort: SearchBudget = SearchBudget()
    ) -> DataFrame:
        """Return one row per missing value: its key, ``column_name``, sorted ``donors`` keys and imputed ``value``."""
        missing_df = self._gaps(df, key)
        joined_df = _join_on_point(
            missing_df, self._fills(missing_df, effort), ["point", "wanted"]
        )
        column_name = get(lit(self.columns), "wanted").alias("column_name")
        return joined_df.select(quote(key), column_name, "donors", "value")

    def _gaps(self, df: DataFrame, *keep_columns: str) -> DataFrame:
        points = df.selectExpr(
            *map(quote, keep_columns), f"{point_sql(df, self.columns)} AS point"
        )
        return (
            points.selectExpr("*", "posexplode(point) AS (wanted, value)")
            .where("value IS NULL")
            .drop("value")
        )

    def _fills(self, missing_df: DataFrame, effort: SearchBudget) -> DataFrame:
        """Compute fill values, deduplicating so that each (point, target column) pair is searched only once."""
        means_sql = array_of(
            "NULL" if mean is None else number_literal(mean)
            for mean in self.means.values()
        )
        sum_sql = "aggregate(nearest.value, 0D, (total, value) -> total + value)"
        return self.index.search(
            missing_df.select("point", "wanted").distinct(), effort
        ).selectExpr(
            "point",
            "wanted",
            "sort_array(nearest.donor) AS donors",
            f"coalesce(try_divide({sum_sql}, size(nearest)), {means_sql}[wanted]) AS value",
        )


@dataclass(frozen=True)
class ModeImputer:
    """Imputes a missing category with the column's most frequent training value; ties go to the smallest value."""

    modes: dict[str, str | None]

    @classmethod
    def fit(cls, train: DataFrame, columns: Sequence[str]) -> Self:
        values_sql = array_of([as_text(train, name) for name in columns], "string")
        exploded_df = train.selectExpr(f"posexplode({values_sql}) AS (place, value)")
        counts = (
            exploded_df.where("value IS NOT NULL").groupBy("place", "value").count()
        )
        modes = dict(
            counts.groupBy("place")
            .agg(expr("min(struct(-count, value)).value"))
            .collect()
        )
        return cls({name: modes.get(i) for i, name in enumerate(columns)})

    def save(self, store: Store) -> None:
        store.write(
            "saved_modes", small_table(store.spark, self.modes.items(), MODES_SCHEMA)
        )

    @classmethod
    def load(cls, store: Store) -> Self:
        return cls(dict(store.read("saved_modes", MODES_SCHEMA).collect()))

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: coalesce(expr(as_text(df, name)), lit(mode))
                for name, mode in self.modes.items()
            }
        )


@dataclass(frozen=True)
class Imputer:
    """Fits, saves and applies the numeric and categorical imputers together."""

    numbers: NeighbourImputer
    categories: ModeImputer

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        numeric: Sequence[str],
        text: Sequence[str],
        key: str = KEY,
    ) -> Self:
        fit_tasks = [
            partial(NeighbourImputer.fit, train, numeric, key),
            partial(ModeImputer.fit, train, text),
        ]
        return cls(*run_concurrently(train.sparkSession, fit_tasks))

    def save(self, store: Store) -> None:
        run_concurrently(
            store.spark,
            [partial(self.numbers.save, store), partial(self.categories.save, store)],
        )

    @classmethod
    def load(cls, store: Store) -> Self:
        load_tasks = [
            partial(NeighbourImputer.load, store),
            partial(ModeImputer.load, store),
        ]
        return cls(*run_concurrently(store.spark, load_tasks))

    def transform(self, df: DataFrame) -> DataFrame:
        return self.categories.transform(self.numbers.transform(df))
