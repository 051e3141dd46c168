"""Column profiling and removal of low-information columns."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, IntegralType

from churnworks.functions.values import (
    array_of,
    is_blank,
    parse_number,
    null_if_missing,
    quote,
    with_sql_columns,
)
from churnworks.operators.columnwise import aggregate_cells, aggregate_per_column
from churnworks.schema import KEY, numeric_columns

log = logging.getLogger(__name__)

SPARSE_THRESHOLD = 0.5

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
SKETCH_BITS = 14


def _classify_columns_by_hash(
    df: DataFrame, columns: Sequence[str], sparse_threshold: float, *extra_aggs: str
) -> DataFrame:
    """Compute each column's ``verdict`` and ``missing_share``, plus any extra aggregates of its values' ``hash``.

    Values are compared by their 64-bit hash, so that one fixed-width aggregation handles all column types.
    """
    values = [null_if_missing(df, name) for name in columns]
    hashes = array_of(
        [f"IF({value} IS NULL, NULL, xxhash64({value}))" for value in values], "bigint"
    )
    cells_df = df.selectExpr(f"posexplode({hashes}) AS (place, hash)").selectExpr(
        "*", "int(hash IS NULL) AS gap"
    )
    status_sql = f"""CASE
        WHEN min(hash) <=> max(hash) THEN 'constant'
        WHEN avg(gap) > {sparse_threshold} THEN 'sparse'
        ELSE 'kept'
    END"""
    return aggregate_cells(
        cells_df,
        columns,
        f"{status_sql} AS verdict",
        "avg(gap) AS missing_share",
        *extra_aggs,
    )


def _count_values(df: DataFrame) -> DataFrame:
    """Compute each column's exact row count, missing count and distinct count of non-missing values.

    All columns share one shuffle, keyed by column and value, with map-side aggregation of duplicates.
    """
    storage_types = ("bigint", "double", "string")

    def build_cell_sql(position: int, name: str) -> str:
        data_type = df.schema[name].dataType
        is_float = isinstance(data_type, (DoubleType, FloatType))
        target_type = (
            "bigint"
            if isinstance(data_type, IntegralType)
            else "double" if is_float else "string"
        )
        fields = [
            f"{dtype}({null_if_missing(df, name) if dtype == target_type else 'NULL'}) AS as_{dtype}"
            for dtype in storage_types
        ]
        return f"struct({position} AS place, {', '.join(fields)})"

    cells_df = df.selectExpr(
        f"inline(array({', '.join(build_cell_sql(*column) for column in enumerate(df.columns))}))"
    )
    is_missing = " AND ".join(f"as_{dtype} IS NULL" for dtype in storage_types)
    value_counts_df = cells_df.groupBy(*cells_df.columns).count()
    return aggregate_cells(
        value_counts_df,
        df.columns,
        "coalesce(sum(count), 0) AS row_count",
        f"coalesce(sum(count) FILTER (WHERE {is_missing}), 0) AS missing_count",
        f"count_if(NOT ({is_missing})) AS distinct_count",
    )


def profile_columns(df: DataFrame, key: str = KEY) -> DataFrame:
    """Compute each column's row, missing and exact distinct counts, plus population variance for numeric columns."""
    variances_df = aggregate_per_column(
        df,
        numeric_columns(df, [key]),
        lambda _, value: {"variance": f"var_pop({value})"},
    )
    profile_df = _count_values(df).join(variances_df, "column_name", "left")
    return profile_df.selectExpr(
        "column_name",
        "row_count",
        "missing_count",
        "try_divide(missing_count, row_count) AS missing_share",
        "distinct_count",
        "IF(distinct_count = 1 AND variance IS NOT NULL, 0D, variance) AS variance",
    )


def profile_columns_approx(
    df: DataFrame, sparse_threshold: float = SPARSE_THRESHOLD
) -> DataFrame:
    """Profile columns in a single scan without shuffling input rows. Only the distinct counts are approximate."""
    estimate_sql = (
        f"hll_sketch_estimate(hll_sketch_agg(hash, {SKETCH_BITS})) AS distinct_estimate"
    )
    profile_df = _classify_columns_by_hash(
        df, df.columns, sparse_threshold, estimate_sql
    )
    return profile_df.select(
        "column_name", "missing_share", "distinct_estimate", "verdict"
    )


def screen_low_information_columns(
    df: DataFrame, columns: Sequence[str], sparse_threshold: float = SPARSE_THRESHOLD
) -> DataFrame:
    """Classify each column as ``constant`` (at most one distinct value), ``sparse`` (mostly missing) or ``kept``."""
    return _classify_columns_by_hash(df, columns, sparse_threshold)


def drop_uninformative(df: DataFrame, screening_df: DataFrame) -> DataFrame:
    """Drop the columns that ``screen_low_information_columns`` did not mark as ``kept``."""
    dropped_cols = {
        row.column_name: row.verdict
        for row in screening_df.collect()
        if row.verdict != "kept"
    }
    log.info("Uninformative columns removed: %s", dropped_cols or "none")
    return df.drop(*dropped_cols)


def profile_numeric_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each string column's blank, numeric and other values; ``converted`` is true if there are no others."""
    texts_df = df.selectExpr(
        f"posexplode({array_of(map(quote, columns), 'string')}) AS (place, text)"
    )
    cells_df = texts_df.selectExpr(
        "place", f"{is_blank('text')} AS blank", f"{parse_number('text')} AS number"
    )
    non_numeric_count = "count_if(NOT blank) - count(number)"
    return aggregate_cells(
        cells_df,
        columns,
        "count_if(blank) AS blank_count",
        "count(number) AS numeric_count",
        f"{non_numeric_count} AS other_count",
        f"{non_numeric_count} = 0 AS converted",
        "min(number) AS min_value",
        "max(number) AS max_value",
    )


def convert_numeric_text(df: DataFrame, profile_df: DataFrame) -> DataFrame:
    """Cast the columns that ``profile_numeric_text`` marked as convertible to numeric; blanks become null."""
    convertible_cols = [
        row.column_name for row in profile_df.collect() if row.converted
    ]
    return with_sql_columns(
        df, {name: parse_number(quote(name)) for name in convertible_cols}
    )
