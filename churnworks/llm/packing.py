"""Pack documents into fixed-length token sequences, splitting only documents that exceed that length.

Uses bounded-space best-fit bin packing (Csirik and Johnson, 2001). Each piece in turn is assigned to the fullest open
sequence that can hold it. If none can, a new one is opened, and the fullest is closed if too many are open.
Pieces are hashed into buckets (lanes) that are packed independently, so the result does not depend on partitioning.
"""

import math
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from churnworks.llm.batches import use_small_batches
from churnworks.llm.columns import unique_column_name, or_empty, get_shuffle_partitions
from churnworks.llm.document_tokens import ID_TYPE, DocumentTokenizer

# Each lane ends with a few partially filled sequences; at this size they waste well under 1% of its capacity.
DOCUMENTS_PER_LANE = 4_096


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    capacity: int,
    key: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents into ``(key, piece, start, length, ids)`` rows of at most ``capacity`` tokens each.

    ``ids`` holds little-endian uint32 token ids, and ``start`` is the piece's token offset in its document.
    Null or empty text yields only the end-of-document token. Duplicate rows and rows with a null key are included;
    other columns are ignored.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, step = None, capacity * ID_TYPE.itemsize
        for batch in filter(len, batches):
            encode = encode or tokenizer.encoder()
            documents = enumerate(encode(batch["text"]).to_pylist())
            records = [
                (row, pos // step, ids[pos : pos + step])
                for row, ids in documents
                for pos in range(0, len(ids), step)
            ]
            rows, indices, pieces = zip(*records)
            columns = [
                batch["key"].take(pa.array(rows)),
                pa.array(indices, pa.int32()),
                pa.array(pieces, pa.binary()),
            ]
            yield pa.record_batch(columns, ["key", "piece", "ids"])

    use_small_batches(docs.sparkSession)
    texts = docs.select(col(key).alias("key"), or_empty(text_col).alias("text"))
    return texts.mapInArrow(
        tokenize_batches, f"key {texts.dtypes[0][1]}, piece int, ids binary"
    ).select(
        col("key").alias(key),
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        (F.length("ids") / ID_TYPE.itemsize).cast("long").alias("length"),
        "ids",
    )


class OpenBins:
    """The open bins (sequences) of one lane. Bit ``f`` of ``spaces`` is set if a bin has exactly ``f`` free slots."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.spaces = 0
        self.by_space = defaultdict(deque)
        self.open = self.opened = 0

    def _take_fullest(self, min_space: int) -> tuple[int, int]:
        """Pop the fullest bin with at least ``min_space`` free slots (FIFO on ties); return its id and free space."""
        fit_mask = self.spaces >> min_space
        free_space = min_space + (fit_mask & -fit_mask).bit_length() - 1
        bin_id = self.by_space[free_space].popleft()
        if not self.by_space[free_space]:
            self.spaces ^= 1 << free_space
        self.open -= 1
        return bin_id, free_space

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a bin and return the bin id and the piece's offset in it."""
        if length > self.capacity:
            raise ValueError(
                f"A piece of {length} tokens does not fit a sequence of {self.capacity}"
            )
        if self.spaces >> length:
            bin_id, free_space = self._take_fullest(length)
        else:
            bin_id, free_space = self.opened, self.capacity
            self.opened += 1
        if free_space > length:
            if self.open == self.limit:
                self._take_fullest(0)
            self.by_space[free_space - length].append(bin_id)
            self.spaces |= 1 << (free_space - length)
            self.open += 1
        return bin_id, self.capacity - free_space


def compute_lane_count(docs: DataFrame) -> int:
    return max(1, math.ceil(docs.count() / DOCUMENTS_PER_LANE))


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    lanes: int,
    open_bins: int = 256,
    key: str = "doc_id",
) -> DataFrame:
    """Add ``sequence_id`` and a contiguous, zero-based ``offset`` to rows with ``key``, ``piece`` and ``length``.

    Other columns pass through the single shuffle. Duplicate rows are packed separately. Rows with a null or
    non-positive length have no tokens and are dropped. Empty input returns no rows.
    """
    pieces = pieces.drop("sequence_id", "offset").where(col("length") > 0)
    lane_col = unique_column_name(pieces, "lane")
    row_hash = xxhash64(key, "piece", "length")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_lane, bins = None, None
        for batch in batches:
            assignments = np.empty((2, len(batch)), np.int64)
            for row, (lane, length) in enumerate(
                zip(batch[lane_col].to_pylist(), batch["length"].to_pylist())
            ):
                if lane != current_lane:
                    current_lane = lane
                    bins = OpenBins(capacity, open_bins)
                bin_id, offset = bins.place(length)
                assignments[:, row] = bin_id * lanes + lane, offset
            packed = batch.drop_columns(lane_col).append_column(
                "sequence_id", pa.array(assignments[0])
            )
            yield packed.append_column("offset", pa.array(assignments[1]))

    use_small_batches(pieces.sparkSession)
    tasks = math.ceil(
        lanes / max(1, lanes // get_shuffle_partitions(pieces.sparkSession))
    )
    bucketed = pieces.withColumn(
        lane_col, pmod(row_hash, lit(lanes)).cast("int")
    ).repartitionById(tasks, lane_col)
    schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )
    return bucketed.sortWithinPartitions(lane_col, row_hash).mapInArrow(
        pack_partition, schema
    )


def assemble_sequences(packed: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per sequence, with ``ids`` and ``parts`` ``(offset, length, key, piece)`` for attention masks."""
    part = struct("offset", "length", key, "piece", "ids")
    grouped = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(part)).alias("parts")
    )
    return grouped.select(
        "sequence_id",
        aggregate("parts", lit(b""), lambda ids, part: concat(ids, part.ids)).alias(
            "ids"
        ),
        transform("parts", lambda part: part.dropFields("ids")).alias("parts"),
    )
