"""Exact-size stratified splits and folds, and class weights.

Rows are ordered pseudo-randomly by a seeded hash of their key, and each class is divided into consecutive
splits of the requested sizes. Ranking a whole class would sort half the table in one task, so only the
boundary rows are located, by iteratively refining histograms of the hash. Each row is then assigned to a split
by comparing it with those few boundaries, so the table itself is never shuffled.
"""

import math
from collections import Counter
from collections.abc import Callable
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, col, expr, lit, shiftright, struct, when

from churnworks.functions.values import quote
from churnworks.operators.features import filter_labelled, with_clean_label
from churnworks.schema import KEY, LABEL, SEED, SPLIT

TEST_FRACTION = 0.2
NUM_FOLDS = 5

# Each histogram pass resolves this many more bits of the hash, until a boundary's bucket is small enough to rank.
BITS_PER_PASS = 8
RANKED_ROWS = 1_000_000

ClassSizes = dict[int, int]

# Maps class sizes to the per-class start offsets of every split after the first.
SplitOffsetsFn = Callable[[ClassSizes], dict[int, list[int]]]


class _Cut(NamedTuple):
    """A split boundary at zero-based offset ``place`` among a class's ``size`` rows with hash prefix ``bucket``."""

    label: int
    bucket: int
    place: int
    size: int

    def narrowed(self, histogram: Counter) -> "_Cut":
        bucket = self.bucket << BITS_PER_PASS
        offset = self.place
        while offset >= histogram[self.label, bucket]:
            offset -= histogram[self.label, bucket]
            bucket += 1
            if bucket >> BITS_PER_PASS != self.bucket:
                raise RuntimeError("The table changed while it was being split")
        return _Cut(self.label, bucket, offset, histogram[self.label, bucket])


def _find_boundary_rows(hashed_df: DataFrame, get_offsets: SplitOffsetsFn) -> list[Row]:
    """Find the ``label, draw`` of the first row after each boundary, skipping boundaries at the end of a class."""

    def with_bucket(bits: int, df: DataFrame) -> DataFrame:
        """Add a ``bucket`` column from the hash prefix, numbered from 0 in signed hash order."""
        return df.withColumn(
            "bucket", shiftright("draw.hash", 64 - bits) + 2 ** (bits - 1)
        )

    def collect_histogram(df: DataFrame) -> Counter:
        return Counter(
            {
                (label, bucket): n
                for label, bucket, n in df.groupBy("label", "bucket").count().collect()
            }
        )

    bits = BITS_PER_PASS
    candidates_df = with_bucket(bits, hashed_df)
    histogram = collect_histogram(candidates_df)
    sizes = Counter()
    for (label, _), n in histogram.items():
        sizes[label] += n
    sizes.pop(None, None)

    split_offsets = [
        (label, offset)
        for label, offsets in get_offsets(dict(sizes)).items()
        for offset in offsets
    ]
    boundaries = [
        _Cut(label, 0, offset, sizes[label])
        for label, offset in split_offsets
        if offset < sizes[label]
    ]
    if not boundaries:
        return []
    while True:
        boundaries = [boundary.narrowed(histogram) for boundary in boundaries]
        candidates_df = candidates_df.where(
            col("bucket").isin({boundary.bucket for boundary in boundaries})
        )
        if (
            max(boundary.size for boundary in boundaries) <= RANKED_ROWS
            or bits + BITS_PER_PASS >= 64
        ):
            break
        bits += BITS_PER_PASS
        candidates_df = with_bucket(bits, candidates_df)
        histogram = collect_histogram(candidates_df)

    ranked_df = candidates_df.selectExpr(
        "*", "row_number() OVER (PARTITION BY label, bucket ORDER BY draw) - 1 AS place"
    )
    rows = ranked_df.where(
        col("place").isin({boundary.place for boundary in boundaries})
    ).collect()
    rows_by_position = {(row.label, row.bucket, row.place): row for row in rows}
    return [
        rows_by_position[boundary.label, boundary.bucket, boundary.place]
        for boundary in boundaries
    ]


def _split_index(
    df: DataFrame, key: str, seed: int, get_offsets: SplitOffsetsFn
) -> Column:
    """Build an expression for each row's zero-based split index within its class."""
    key_type = df.selectExpr(quote(key)).schema[0].dataType
    sort_key = expr(
        f"struct(xxhash64({seed}L, {quote(key)}) AS hash, {quote(key)} AS key)"
    )
    hashed_df = with_clean_label(df).select(
        col(LABEL).alias("label"), sort_key.alias("draw")
    )
    split_idx = lit(0)
    for row in _find_boundary_rows(hashed_df, get_offsets):
        boundary = struct(
            lit(row.draw.hash).cast("bigint"), lit(row.draw.key).cast(key_type)
        )
        split_idx += ((col(LABEL) == row.label) & (sort_key >= boundary)).cast("int")
    return split_idx


def allocate_train_counts(
    sizes: ClassSizes, test_share: float = TEST_FRACTION
) -> ClassSizes:
    """Allocate training rows to classes by the largest remainder method. The test set size is rounded up."""
    total = sum(sizes.values())
    train_size = total - math.ceil(total * Fraction(str(test_share)))
    train_counts = {label: size * train_size // total for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(sizes[label] * train_size % total), label)
    )
    for label in by_remainder[: train_size - sum(train_counts.values())]:
        train_counts[label] += 1
    return train_counts


def with_split(
    df: DataFrame, key: str = KEY, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Return the labelled rows with a ``split`` column of 'train' or 'test'. Keys must be unique."""
    if not 0 < test_share < 1:
        raise ValueError(
            f"The test share must lie between 0 and 1, not at {test_share}"
        )

    def get_offsets(sizes: ClassSizes) -> dict[int, list[int]]:
        return {
            label: [train_count]
            for label, train_count in allocate_train_counts(sizes, test_share).items()
        }

    is_train = _split_index(df, key, seed, get_offsets) == 0
    return filter_labelled(df).withColumn(
        SPLIT, when(is_train, "train").otherwise("test")
    )


def with_folds(
    df: DataFrame, key: str = KEY, num_folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Return the labelled rows with a zero-based ``fold`` column. Within a class, fold sizes differ by at most 1."""

    def get_offsets(sizes: ClassSizes) -> dict[int, list[int]]:
        return {
            label: [size * fold // num_folds for fold in range(1, num_folds)]
            for label, size in sizes.items()
        }

    return filter_labelled(df).withColumn(
        "fold", _split_index(df, key, seed, get_offsets)
    )


def label_report(df: DataFrame) -> DataFrame:
    """Count ``labelled`` and ``unlabelled`` rows. Unlabelled rows are excluded from splits and folds."""
    return with_clean_label(df).selectExpr(
        f"count({LABEL}) AS labelled", f"count_if({LABEL} IS NULL) AS unlabelled"
    )


def class_sizes(df: DataFrame) -> ClassSizes:
    return {
        int(label): size
        for label, size in filter_labelled(df).groupBy(LABEL).count().collect()
    }


def class_weight(sizes: ClassSizes) -> Column:
    """Return balanced class weights: every class has the same total weight, and the weights sum to the row count."""
    total = sum(sizes.values())
    weights = [
        when(col(LABEL) == label, total / (len(sizes) * size))
        for label, size in sizes.items()
    ]
    return coalesce(*weights, lit(None).cast("double"))
