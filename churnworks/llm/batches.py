"""Helpers for processing Arrow batches inside a task with bounded memory."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from xxhash import xxh3_64_intdigest

# Spark's default batch sizes suit narrow rows. Text uses twenty times as much memory once it is split into words.
TEXT_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def use_small_batches(spark: SparkSession) -> None:
    """Apply ``TEXT_BATCH_SETTINGS`` to the session without overriding values that are already set."""
    for name, value in TEXT_BATCH_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def hash_words(text: bytes) -> np.ndarray:
    """Split the text on ASCII whitespace and return a 64-bit hash of each word."""
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def to_list_array(arrays: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Convert NumPy arrays to an Arrow list array with one row per input array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, dtype), *arrays])
    )


def assign_group_ids(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return a zero-based group id for each row. Rows must be sorted by the non-null integer ``keys``."""
    key_changed = np.zeros(len(table), bool)
    for key in keys:
        key_changed[1:] |= np.diff(table[key].to_numpy()) != 0
    return np.cumsum(key_changed)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``keys`` so that no group is split across batches.

    Unlike a grouped map, this yields thousands of small groups at a time.
    """
    pending_batches = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending_batches, batch])
        group_ids = assign_group_ids(table, keys)
        last_group_start = int(np.searchsorted(group_ids, group_ids[-1]))
        pending_batches = table.slice(last_group_start).to_batches()
        if last_group_start:
            yield table.slice(0, last_group_start)
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)
