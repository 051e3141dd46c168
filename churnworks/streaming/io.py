"""Streaming sources and sinks.

Every job stores its checkpoint next to its output table, in ``<table>.checkpoint``. Restarting a job with the
same output resumes it; if the checkpoint has been lost, the job fails to start. Without an ``interval``, a
job processes all available data and then stops.
"""

import re
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from churnworks.sources.store import Store, exists, is_file, require_path

# Cap the micro-batch size, so that little work is lost if a job stops while processing a backlog.
SOURCE_OPTIONS = {"maxBytesPerTrigger": str(16 * 2**30)}

# Deduplication has no watermark, so state grows with the number of ids. RocksDB keeps it on
# disk rather than on the heap. These defaults apply unless the session overrides them.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

STREAM_ID = "_STREAM_ID"

_start_lock = threading.Lock()


def stream_parquet(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read a directory of incoming Parquet files, or a single file, as a stream."""
    require_path(spark, path, "Stream input")
    if is_file(spark, path):
        # Spark's file source accepts a single file only as a glob pattern.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    return spark.readStream.schema(schema).options(**SOURCE_OPTIONS).parquet(path)


def _bind_to_checkpoint(table: Store, checkpoint: Store) -> None:
    """Bind a table to one checkpoint. A new one would restart batch ids at 0, and lose or duplicate rows."""
    table_stream_id = table.note(STREAM_ID)
    checkpoint_stream_id = checkpoint.note(STREAM_ID)
    was_reset = "offsets" not in checkpoint.children() and len(table.children()) > 1
    if table_stream_id and (table_stream_id != checkpoint_stream_id or was_reset):
        raise FileExistsError(
            f"{table.folder} was written under another checkpoint than {checkpoint.folder}. "
            "Restore that checkpoint, or write to a new folder."
        )
    if not checkpoint_stream_id:
        checkpoint.mark(STREAM_ID, checkpoint_stream_id := uuid.uuid4().hex)
    if not table_stream_id:
        table.mark(STREAM_ID, checkpoint_stream_id)


def _start_query(
    writer: DataStreamWriter, output: Store, table: str, interval: str | None
) -> StreamingQuery:
    checkpoint = output.child(f"{table}.checkpoint")
    _bind_to_checkpoint(Store(output.spark, output.table_path(table)), checkpoint)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    conf = output.spark.conf
    # A query copies the session config on start, so the defaults can be unset right afterwards.
    with _start_lock:
        unset_keys = [key for key in STATE_SETTINGS if conf.get(key, None) is None]
        for key in unset_keys:
            conf.set(key, STATE_SETTINGS[key])
        try:
            return writer.option("checkpointLocation", checkpoint.folder).start()
        finally:
            for key in unset_keys:
                conf.unset(key)


def append(
    stream: DataFrame,
    output: Store,
    table: str,
    interval: str | None,
    *partition_by: str,
) -> StreamingQuery:
    """Append a stream to a table with exactly-once semantics, using Spark's file sink."""
    writer = stream.writeStream.format("parquet").option(
        "path", output.table_path(table)
    )
    return _start_query(
        writer.partitionBy(*partition_by) if partition_by else writer,
        output,
        table,
        interval,
    )


def append_batches(
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    output: Store,
    table: str,
    interval: str | None,
) -> StreamingQuery:
    """Append ``transform`` of each micro-batch, for work that only a batch DataFrame allows.

    Each micro-batch has its own partition of the table, so one that is replayed replaces its first attempt.
    """
    table_store = Store(output.spark, output.table_path(table))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if exists(output.spark, table_store.path(f"batch={batch_id + 1}")):
            raise FileExistsError(
                f"{table_store.folder} is ahead of its checkpoint, which is back at batch {batch_id}"
            )
        transform(batch_df).write.parquet(
            table_store.path(f"batch={batch_id}"), mode="overwrite"
        )

    return _start_query(
        stream.writeStream.foreachBatch(write_batch), output, table, interval
    )


def read_batches(output: Store, table: str) -> DataFrame:
    """Read a table written by ``append_batches``."""
    return output.read(table).drop("batch")


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    output: Store,
    table: str,
    interval: str | None,
) -> StreamingQuery:
    """Hand each micro-batch and its number to ``handle``, which must tolerate replays."""
    return _start_query(
        stream.writeStream.foreachBatch(handler), output, table, interval
    )
