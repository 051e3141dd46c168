"""Helpers for building small DataFrames and comparing results."""

from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def matrix_to_df(
    spark: SparkSession, matrix: np.ndarray, partitions: int = 1
) -> tuple[DataFrame, list[str]]:
    """Return the matrix as a DataFrame keyed by row index, along with its feature column names."""
    columns = {f"x{index}": column for index, column in enumerate(matrix.T)}
    df = spark.createDataFrame(
        pa.table({"customerid": np.arange(len(matrix)), **columns})
    )
    return df.repartition(partitions), list(columns)


def df_to_matrix(df: DataFrame, columns: list[str]) -> np.ndarray:
    return np.array(rows_of(df, *columns), dtype=float)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str):
    previous = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous)


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted by the DataFrame's first column."""
    sorted_rows = sorted(df.collect(), key=lambda row: row[0])
    return [tuple(row[name] for name in columns or df.columns) for row in sorted_rows]


def collect_as_dict(df: DataFrame, key: str, value: str) -> dict:
    return {row[key]: row[value] for row in df.collect()}


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def compute_f1(actual, predicted) -> float:
    actual = np.asarray(actual, dtype=int)
    predicted = np.asarray(predicted, dtype=int)
    return 2 * (actual & predicted).sum() / (actual.sum() + predicted.sum())


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query with the folder's Parquet tables registered as views."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point summation error."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    actual, expected = (
        t.sort_by([(field.name, "ascending") for field in sort_fields])
        for t in (actual, expected)
    )
    for field in sort_fields:
        left, right = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(right.is_null()), field.name
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=field.name,
            )
        else:
            mismatches = [
                pair
                for pair in zip(left.to_pylist(), right.to_pylist())
                if pair[0] != pair[1]
            ]
            assert not mismatches[:5], field.name
