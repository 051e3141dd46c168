"""Write web pages to dictionary-compressed WARC archives and read them back.

Each record is a separate Zstandard frame, which allows random access. Small frames compress poorly on their own, so
a dictionary is trained on a sample of the records and stored at the start of every file.

Each task writes one file under a hidden temporary name and then renames it. The file name and content are determined
by the task's partition, so task retries are idempotent. Tasks access the folder through ``pyarrow.fs``, which
supports mounted disks, HDFS and the common object stores.
"""

import io
import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    make_valid_utf8,
    sha2,
    struct,
    substring,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from churnworks.llm import warc_records
from churnworks.llm.batches import use_small_batches
from churnworks.llm.columns import draw, to_utf8
from churnworks.operators.joins import Lookup
from churnworks.runtime import materialize
from churnworks.sources.store import Store

SUFFIX = ".warc.zst"
INDEX_FOLDER = "index"
INDEX_SCHEMA = "page_id long, url string, file string, offset long, length long"

DICTIONARY_BYTES = 112_640

# Train on record prefixes: a dictionary helps at the start of a frame, before back-references are available.
MAX_SAMPLE_BYTES = 16_384

# Zstandard cannot train on very few samples, so records from a small table are repeated to reach this count.
MIN_DICTIONARY_SAMPLES = 64

ROWS_PER_BATCH = 128

# Hadoop URI schemes mapped to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def to_arrow_uri(uri: str) -> str:
    """Convert a Spark (Hadoop) URI to its Arrow equivalent."""
    scheme, colon, rest = uri.partition(":")
    return ARROW_SCHEMES.get(scheme, scheme) + colon + rest


def _open(uri: str) -> BinaryIO:
    fs, path = FileSystem.from_uri(to_arrow_uri(uri))
    return fs.open_input_file(path)


@contextmanager
def _atomic_write(folder: str, name: str) -> Iterator[BinaryIO]:
    """Yield a temporary file that is renamed to ``name`` on success and deleted if writing fails."""
    fs, root = FileSystem.from_uri(to_arrow_uri(folder))
    fs.create_dir(root)
    temp_path = f"{root}/.{name}.{uuid.uuid4().hex}"
    file = fs.open_output_stream(temp_path, compression=None, buffer_size=2**20)
    try:
        with file:
            yield file
    except BaseException:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, f"{root}/{name}")


def _map_rows(df: DataFrame, func, schema: str) -> DataFrame:
    """Apply ``func``, which takes and returns an iterator of dicts, to each partition in small Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(
            func(row for batch in batches for row in batch.to_pylist()), ROWS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    use_small_batches(df.sparkSession)
    return df.mapInArrow(map_batches, schema)


def _with_original_refs(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original``: the page that stores a duplicate row's payload, or null if the row stores its own."""
    hashed = pages.withColumn("content", unhex(sha2("payload", 256)))
    duplicates = (
        hashed.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"), count("*").alias("pages")
        )
        .where("pages > 1")
    )
    joined = Lookup(materialize(duplicates.drop("pages")), ["content"]).attach(hashed)
    original_ref = when(col("original") != struct("page_id", "url"), col("original"))
    return joined.select("page_id", "url", "payload", original_ref.alias("original"))


def _train_dictionary(pages: DataFrame, date: str, sample_rows: int) -> bytes:
    """Train a Zstandard dictionary on at most ``sample_rows`` records. Return empty bytes for an empty table."""
    prefix = substring("payload", 1, MAX_SAMPLE_BYTES).alias("payload")
    candidates = pages.select(
        "page_id", "url", prefix, draw("page_id", "url").alias("draw")
    )
    sample = candidates.where(
        col("draw") < 2 * sample_rows / max(pages.count(), 1)
    ).dropDuplicates(["draw"])
    # The sample can only be empty if nearly all rows are duplicates, in which case any rows are representative.
    rows = sample.orderBy("draw").take(sample_rows) or candidates.take(sample_rows)
    if not rows:
        return b""
    samples = [
        warc_records.build_page_record(date, row.page_id, row.url, bytes(row.payload))
        for row in rows
    ]
    samples *= math.ceil(MIN_DICTIONARY_SAMPLES / len(samples))
    return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8).as_bytes()


def _write_file(
    rows: Iterator[dict], folder: str, dictionary: bytes, date: str, level: int
) -> Iterator[dict]:
    """Write a partition to one archive file and yield an index entry per record. An empty partition writes no file."""
    first_row = next(rows, None)
    if first_row is None:
        return
    name = f"pages-{TaskContext.get().partitionId():06}{SUFFIX}"
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    with _atomic_write(folder, name) as file:
        file.write(warc_records.build_dictionary_frame(dictionary))
        file.write(compressor.compress(warc_records.build_info_record(name, date)))
        for row in chain([first_row], rows):
            offset = file.tell()
            length = file.write(
                compressor.compress(warc_records.build_page_record(date, **row))
            )
            yield {
                "page_id": row["page_id"],
                "url": row["url"],
                "file": name,
                "offset": offset,
                "length": length,
            }


def write_archives(
    pages: DataFrame,
    archive: Store,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    dictionary_rows: int = 1_000,
    level: int = 3,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row to an empty folder, and return the index saved with them.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID (then URL) is written as
    a response and the others as revisits. Duplicate rows produce duplicate records. Null HTML becomes an empty
    payload, a null URL is archived as ``about:blank`` and a null ID sorts lowest. Invalid UTF-8 bytes are preserved in
    payloads and replaced with U+FFFD in URLs. Other columns are ignored. An empty table produces an empty index and no
    archive files. The dictionary is trained on at most ``dictionary_rows`` records.
    """
    if archive.children():
        raise FileExistsError(
            f"Not writing archives into {archive.folder}: it is not empty"
        )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    url = make_valid_utf8("url").alias("url")
    payload = to_utf8("html").alias("payload")
    pages = pages.select(col("page_id").cast("long"), url, payload)
    dictionary = _train_dictionary(pages, date, dictionary_rows)
    records = _with_original_refs(pages, min_revisit_bytes).sortWithinPartitions(
        "page_id", "url", "payload"
    )
    write_partition = partial(
        _write_file, folder=archive.uri, dictionary=dictionary, date=date, level=level
    )
    return archive.write(
        INDEX_FOLDER, _map_rows(records, write_partition, INDEX_SCHEMA)
    )


def _read_frames(file: BinaryIO) -> Iterator[bytes]:
    """Yield each decompressed frame of an archive. Raise ``ValueError`` if the file is truncated mid-frame."""
    decompressor = warc_records.read_dictionary_frame(file)
    read_chunk = partial(io.BufferedReader(file, 2**20).read, 2**14)
    chunk = read_chunk()
    while chunk:
        decoder = decompressor.decompressobj()
        parts = [decoder.decompress(chunk)]
        while not decoder.eof:
            if not (chunk := read_chunk()):
                raise ValueError("The archive is cut off inside a record")
            parts.append(decoder.decompress(chunk))
        yield b"".join(parts)
        chunk = decoder.unused_data or read_chunk()


def read_archives(archive: Store) -> DataFrame:
    """Read all response and revisit records in the archive folder as ``warc_records.RECORD_SCHEMA``.

    Files are streamed, and every payload is validated against its digest. A revisit has a null ``payload`` but carries
    the size and digest of the referenced payload. The index is optional, but if present, every file it lists must
    exist.
    """

    def read_partition(files: Iterable[dict]) -> Iterator[dict]:
        for entry in files:
            with _open(entry["file_path"]) as file:
                for frame in _read_frames(file):
                    yield from warc_records.parse_records(io.BytesIO(frame))

    files = archive.spark.read.load(
        str(archive.folder), "binaryFile", pathGlobFilter=f"*{SUFFIX}"
    )
    if archive.has(INDEX_FOLDER):
        indexed_files = (
            archive.read(INDEX_FOLDER, INDEX_SCHEMA).select("file").distinct()
        )
        if missing := indexed_files.subtract(
            files.select("_metadata.file_name")
        ).first():
            raise FileNotFoundError(
                f"The archive at {archive.folder} has lost its file {missing.file}"
            )
    return _map_rows(
        files.select("_metadata.file_path"), read_partition, warc_records.RECORD_SCHEMA
    )


def fetch_records(archive: Store, entries: DataFrame) -> DataFrame:
    """Fetch the records for the given index entries, reading only their frames and each file's dictionary."""
    folder = archive.uri

    def fetch_partition(rows: Iterable[dict]) -> Iterator[dict]:
        for file_name, file_entries in groupby(rows, itemgetter("file")):
            with _open(f"{folder}/{file_name}") as file:
                decompressor = warc_records.read_dictionary_frame(file)
                for entry in file_entries:
                    frame = decompressor.decompress(
                        file.read_at(entry["length"], entry["offset"])
                    )
                    yield from warc_records.parse_records(io.BytesIO(frame))

    byte_ranges = (
        entries.select("file", "offset", "length")
        .repartition("file")
        .sortWithinPartitions("file", "offset")
    )
    return _map_rows(byte_ranges, fetch_partition, warc_records.RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload from the referenced response, or with null if that response is not in ``records``."""
    is_revisit = col("record_type") == "revisit"
    responses = records.where(~is_revisit)
    revisits = materialize(records.where(is_revisit).drop("payload"))
    referenced_ids = Lookup(
        revisits.select("refers_to_record").distinct(), ["refers_to_record"]
    )
    payloads = referenced_ids.attach(
        responses.select(col("record_id").alias("refers_to_record"), "payload"), "inner"
    )
    return responses.unionByName(
        Lookup(materialize(payloads.distinct()), ["refers_to_record"]).attach(revisits)
    )
