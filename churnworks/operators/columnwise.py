"""Compute per-column statistics in a single scan, from wide or long-format data."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from churnworks.functions.values import array_of, null_if_missing, text_literal
from churnworks.runtime import small_table


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[str, str], dict[str, str]],
) -> DataFrame:
    """Aggregate the columns in wide format, then unpivot the result to one row per ``column_name``.

    ``build_aggs`` takes a column's name and SQL expression, and returns SQL aggregates keyed by output name.
    """

    def build_struct(name: str, value_sql: str) -> str:
        fields = {"column_name": text_literal(name), **build_aggs(name, value_sql)}
        return (
            f"struct({', '.join(f'{sql} AS {field}' for field, sql in fields.items())})"
        )

    if not columns:
        return df.selectExpr(
            f"inline(array({build_struct('', 'double(NULL)')}))"
        ).limit(0)
    return df.selectExpr(
        f"inline(array({', '.join(build_struct(name, null_if_missing(df, name)) for name in columns)}))"
    )


def aggregate_cells(
    cells: DataFrame, columns: Sequence[str], *aggregates: str
) -> DataFrame:
    """Aggregate a long-format table to one row per ``column_name``, where ``place`` is an index into ``columns``.

    Use this for expensive aggregates, since their code is generated once rather than per column. A placeholder row
    of nulls is added for each column so that it always appears in the output; ``aggregates`` must ignore nulls.
    """
    placeholders = small_table(
        cells.sparkSession, zip(range(len(columns))), "place int"
    )
    name_sql = f"{array_of(map(text_literal, columns), 'string')}[place] AS column_name"
    grouped = cells.unionByName(placeholders, allowMissingColumns=True).groupBy("place")
    return grouped.agg(*map(expr, [name_sql, *aggregates])).drop("place")
