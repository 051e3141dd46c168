"""Synthetic texts and DataFrames for the corpus tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from churnworks.runtime import small_table
from tests.helpers import physical_plan

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "word",
    "12 + 34",
    "Ünïcode \U0001f600 日本語。 end",
    "a\x00b\x1cc\u00a0d",
    "x" * 70_000,
]


def words(count: int, seed: object, vocabulary: int = 100_000) -> list[str]:
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def make_prose(word_count: int, seed: object, sentence_words: int = 8) -> str:
    return " ".join(
        word + "." * (i % sentence_words == 0)
        for i, word in enumerate(words(word_count, seed), 1)
    )


def replace_random_words(original: list[str], count: int, seed: object) -> list[str]:
    replacements = dict(
        zip(
            random.Random(str(seed)).sample(range(len(original)), count),
            words(count, (seed, "new")),
        )
    )
    return [replacements.get(i, word) for i, word in enumerate(original)]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    return small_table(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )


def with_invalid_utf8(df: DataFrame, *columns: str) -> DataFrame:
    """Append an invalid UTF-8 byte and a truncated multi-byte sequence to each value in the given columns."""
    suffix = lit(b" \xff \xe2\x82")
    return df.withColumns(
        {
            name: concat(col(name).cast("binary"), suffix).cast("string")
            for name in columns
        }
    )


def with_conflicting_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses."""
    return df.withColumns({name: lit("unrelated") for name in columns})


def uses_python_udf(df: DataFrame) -> bool:
    return any(
        marker in physical_plan(df) for marker in ("Python", "InArrow", "InPandas")
    )
