"""Distributed row numbering and ranking that avoid shuffling a whole group into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from churnworks.operators.joins import Lookup
from churnworks.runtime import materialize


def number_presorted_rows(
    df: DataFrame, output_col: str, run: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Number rows from 1 within each ``by`` group. The input must already be sorted.

    A run is a contiguous block of rows in one partition, and runs are ordered by ``run``.
    Only one row per run is shuffled, to compute the run's starting offset.
    """
    row_id = monotonically_increasing_id()
    indexed_df = materialize(
        df.withColumns({"_run": struct(*by, run.alias("_place")), output_col: row_id})
    )
    runs_df = indexed_df.groupBy("_run").agg(
        F.min(output_col).alias("first"), count("*").alias("size")
    )
    cumulative_window = Window.partitionBy(
        *[f"_run.{column}" for column in by]
    ).orderBy("_run._place")
    offset = F.sum("size").over(cumulative_window) - col("size") - col("first") + 1
    offset_lookup = Lookup(
        materialize(runs_df.select("_run", offset.alias("_shift"))), ["_run"]
    )
    return (
        offset_lookup.attach(indexed_df)
        .withColumn(output_col, col(output_col) + col("_shift"))
        .drop("_run", "_shift")
    )


def number_rows(
    df: DataFrame, output_col: str, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Compute ``row_number() OVER (PARTITION BY by ORDER BY order)`` with each group distributed across tasks.

    Range partitioning reads ``df`` twice, so materialize it first if it is expensive to compute.
    """
    sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    return number_presorted_rows(sorted_df, output_col, run=spark_partition_id(), by=by)


def rank_top_n(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows, sorted ascending by the SQL expressions in ``order``, with a 1-based ``rank``."""
    top_df = (
        df.selectExpr(f"struct({', '.join(order)}) AS key", "struct(*) AS row")
        .orderBy("key")
        .limit(n)
    )
    ranked_df = top_df.selectExpr(
        "posexplode(sort_array(collect_list(struct(key, row)))) AS (place, entry)"
    )
    return ranked_df.selectExpr("place + 1 AS rank", "entry.row.*")
