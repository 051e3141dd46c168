"""Standard scaling using the training split's means and population standard deviations."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame

from churnworks.functions.values import as_number, number_literal, with_sql_columns
from churnworks.operators.columnwise import aggregate_per_column
from churnworks.runtime import small_table
from churnworks.sources.store import Store

SCALER_SCHEMA = "place int, source_column string, mean double, deviation double"


class ColumnScale(NamedTuple):
    mean: float
    deviation: float

    def applied_to(self, value_expr: str) -> str:
        """Return a SQL expression that standardises the value. A constant column is only centred."""
        return f"({value_expr} - {number_literal(self.mean)}) / {number_literal(self.deviation or 1.0)}"


def _mean_and_stddev(value_expr: str) -> tuple[str, str]:
    """Return SQL aggregates for the mean and population standard deviation.

    Both are exact for a constant column, where scaling would otherwise amplify floating-point error.
    """
    is_constant = f"min({value_expr}) = max({value_expr})"
    return (
        f"IF({is_constant}, double(min({value_expr})), avg({value_expr}))",
        f"IF({is_constant}, 0D, stddev_pop({value_expr}))",
    )


@dataclass(frozen=True)
class Scaler:
    scales: dict[str, ColumnScale]

    @classmethod
    def fit(cls, train: DataFrame, columns: Sequence[str]) -> Self:
        stats_df = aggregate_per_column(
            train,
            columns,
            lambda _, expr: dict(zip(ColumnScale._fields, _mean_and_stddev(expr))),
        )
        return cls(
            {
                name: ColumnScale(mean or 0.0, stddev or 0.0)
                for name, mean, stddev in stats_df.collect()
            }
        )

    def save(self, store: Store) -> None:
        rows = [
            (index, name, *scale)
            for index, (name, scale) in enumerate(self.scales.items())
        ]
        store.write("saved_scaler", small_table(store.spark, rows, SCALER_SCHEMA))

    @classmethod
    def load(cls, store: Store) -> Self:
        rows = sorted(store.read("saved_scaler", SCALER_SCHEMA).collect())
        return cls(
            {row.source_column: ColumnScale(row.mean, row.deviation) for row in rows}
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return with_sql_columns(
            df,
            {
                name: scale.applied_to(as_number(df, name))
                for name, scale in self.scales.items()
            },
        )

    def drift(self, df: DataFrame) -> DataFrame:
        """Return each feature's scaled mean and standard deviation. Values far from 0 and 1 indicate drift."""

        def build_aggregates(name: str, value_expr: str) -> dict[str, str]:
            mean, stddev = _mean_and_stddev(value_expr)
            return {
                "train_mean": number_literal(self.scales[name].mean),
                "train_deviation": number_literal(self.scales[name].deviation),
                "present_count": f"count({value_expr})",
                "scaled_mean": mean,
                "scaled_deviation": stddev,
            }

        return aggregate_per_column(
            self.transform(df), list(self.scales), build_aggregates
        ).withColumnRenamed("column_name", "feature")
