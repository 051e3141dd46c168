"""Shared helpers for building corpus operator query plans."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, lit, pmod, transform, xxhash64


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def to_utf8(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return or_empty(text).cast("binary")


def let(value: Column | str, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it for each array element."""
    return transform(array(value), body)[0]


def draw(*columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1) that is deterministic across task retries."""
    return pmod(xxhash64(*columns), lit(2**52)) / 2**52


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. Pass it to ``repartition`` to stop AQE coalescing small, costly inputs."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
