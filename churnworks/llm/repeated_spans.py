"""Deduplicate passages by hashing sliding windows of sentences (based on Raffel et al., 2020).

A span starts at every sentence. Spans are matched across the whole corpus, and the sentences of every occurrence
except the first are removed.

Quoted passages often begin mid-sentence, and some text has no punctuation at all. Long sentences are therefore
split further, at boundaries that depend only on nearby words (winnowing; Schleimer, Wilkerson and Aiken, 2003).
A passage is then split the same way wherever it appears, except near its edges.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    crc32,
    get,
    length,
    rank,
    size,
    sort_array,
    struct,
    substr,
    when,
    zip_with,
)
from xxhash import xxh3_128_digest

from churnworks.functions.values import quote
from churnworks.llm.batches import use_small_batches, hash_words
from churnworks.llm.columns import let, to_utf8

# Span hashes use 96 bits (``high`` and ``low``) to avoid collisions across trillions of spans.
SPAN_SCHEMA = "high long, low int, doc_id long, checksum long, start int, end int, known_repeat boolean"

IS_SENTENCE_END = np.isin(np.arange(256), list(b".!?"))

# The full stop, exclamation mark and question mark of scripts that are written without spaces.
CJK_SENTENCE_TERMINATORS = "。！？"

# In those scripts, each run of this many bytes counts as an additional word.
BYTES_PER_UNSPACED_WORD = 16


@dataclass(frozen=True)
class SpanRule:
    """Defines a span as the shortest run of at least ``sentences`` sentences and ``words`` words.

    A sentence ends at terminal punctuation or a line break, and is split if it exceeds ``longest_sentence`` words.
    Every duplicate passage of ``words + 2 * longest_sentence`` words (49 by default) contains a duplicate span,
    provided ``words > (sentences - 1) * longest_sentence``. Common phrases shorter than ``words`` words never do.
    """

    sentences: int = 3
    words: int = 25
    longest_sentence: int = 12

    def _sentence_bounds(self, hashes: np.ndarray, is_end: np.ndarray) -> np.ndarray:
        """Return each sentence's first word index, then the word count. ``is_end`` marks sentence-ending words."""
        if len(hashes) > self.longest_sentence:
            # In any window without a sentence boundary, add one after the word with the smallest hash.
            windows = sliding_window_view(
                np.where(is_end, 0, hashes | 1), self.longest_sentence
            )
            is_end[windows.argmin(axis=1) + np.arange(len(windows))] = True
        return np.append(0, np.flatnonzero(is_end) + 1)

    def spans(self, text: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Return the concatenated 16-byte hashes of the text's spans, and their start and end byte offsets.

        Only words are hashed. A span includes trailing spaces, but not a trailing line break.
        """
        if not text.isascii():
            for terminator in CJK_SENTENCE_TERMINATORS:
                text = text.replace(terminator.encode(), b".  ")
        data = np.frombuffer(text, np.uint8)
        is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
        starts, ends = (
            np.flatnonzero(np.diff(is_space, prepend=True, append=True))
            .reshape(-1, 2)
            .T
        )
        line_ends = np.append(
            np.flatnonzero((data == ord("\n")) | (data == ord("\r"))), len(data)
        )
        next_line_end = line_ends[np.searchsorted(line_ends, ends)]
        next_start = np.append(starts, len(data))[1:]

        hashes = hash_words(text)
        bounds = self._sentence_bounds(
            hashes, IS_SENTENCE_END[data[ends - 1]] | (next_line_end <= next_start)
        )
        word_offsets = np.append(
            0,
            np.cumsum(
                1 + (ends - starts) // BYTES_PER_UNSPACED_WORD * (data[starts] >= 0xE0)
            ),
        )
        offsets = word_offsets[bounds]
        end_idx = np.maximum(
            np.arange(len(bounds)) + self.sentences,
            np.searchsorted(offsets, offsets + self.words),
        )
        start_word = bounds[end_idx < len(bounds)]
        end_word = bounds[end_idx[end_idx < len(bounds)]]

        packed = hashes.tobytes()
        digests = [
            xxh3_128_digest(packed[a:b])
            for a, b in zip((8 * start_word).tolist(), (8 * end_word).tolist())
        ]
        return (
            b"".join(digests),
            starts[start_word],
            np.minimum(next_line_end, next_start)[end_word - 1],
        )


def _hash_spans(
    batches: Iterator[pa.RecordBatch], rule: SpanRule
) -> Iterator[pa.RecordBatch]:
    """Hash documents into ``SPAN_SCHEMA`` rows. ``known_repeat`` flags spans seen earlier in the same batch."""
    for batch in filter(len, batches):
        ids, checksums, texts = zip(*sorted(set(zip(*batch.to_pydict().values()))))
        digests, starts, ends = zip(*map(rule.spans, texts))
        high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T

        order = np.argsort(high, kind="stable")
        known_repeat = np.zeros(len(order), bool)
        known_repeat[order[1:]] = (np.diff(high[order]) == 0) & (
            np.diff(low[order]) == 0
        )
        span_counts = [len(doc_starts) for doc_starts in starts]
        yield pa.record_batch(
            {
                "high": np.ascontiguousarray(high),
                "low": low.astype(np.int32),
                "doc_id": np.repeat(ids, span_counts),
                "checksum": np.repeat(checksums, span_counts),
                "start": np.concatenate(starts).astype(np.int32),
                "end": np.concatenate(ends).astype(np.int32),
                "known_repeat": known_repeat,
            }
        )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into ranges. Spans must be sorted, and none may contain another."""
    firsts = F.filter(
        spans, lambda span, i: (i == 0) | (span.start > get(spans, i - 1).end)
    )
    lasts = F.filter(
        spans,
        lambda span, i: (i == size(spans) - 1) | (get(spans, i + 1).start > span.end),
    )
    return zip_with(
        firsts,
        lasts,
        lambda first, last: struct(first.start.alias("start"), last.end.alias("end")),
    )


def _remove_ranges(ranges: Column, data: Column) -> Column:
    starts = array_prepend(ranges.end, 0)
    ends = array_append(ranges.start, length(data))
    segments = zip_with(
        starts,
        ends,
        lambda start, end: substr(data, start + 1, end - start).cast("string"),
    )
    return array_join(segments, "")


def remove_repeated_spans(
    docs: DataFrame,
    rule: SpanRule = SpanRule(),
    key: str = "doc_id",
    text: str = "text",
    removed: str = "removed",
) -> DataFrame:
    """Remove duplicate spans from ``text`` and list them in ``removed`` as ``(start, end)`` UTF-8 byte offsets.

    The first occurrence by key, then by position in the text, is kept, so duplicates within a document are removed
    too. Every row is returned, even if its text becomes empty. Null, empty and short texts are unchanged, as are rows
    with a null key, which are excluded from matching. Rows with the same key and text are treated as one document.
    """
    use_small_batches(docs.sparkSession)
    doc_id = docs[key].cast("long")
    checksum = crc32(to_utf8(docs[text]))
    valid_docs = docs.select(
        doc_id.alias("doc_id"), checksum.alias("checksum"), to_utf8(text).alias("text")
    ).dropna()
    spans = valid_docs.mapInArrow(partial(_hash_spans, rule=rule), SPAN_SCHEMA)

    # Known duplicates need no ranking, so salt them to avoid skew. At most one row per span and batch is unsalted.
    salt = when(col("known_repeat"), col("doc_id"))
    occurrence = rank().over(
        Window.partitionBy("high", "low", salt).orderBy("doc_id", "checksum", "start")
    )
    duplicates = spans.withColumn("occurrence", occurrence).where(
        "known_repeat OR occurrence > 1"
    )
    sorted_spans = sort_array(collect_set(struct("start", "end")))
    removals = duplicates.groupBy("doc_id", "checksum").agg(sorted_spans.alias("spans"))
    removals = removals.select(
        "doc_id", "checksum", let(col("spans"), _merge_spans).alias("ranges")
    )

    joined = docs.join(
        removals, (doc_id == removals.doc_id) & (checksum == removals.checksum), "left"
    )
    deduplicated_text = let(
        docs[text].cast("binary"), lambda data: _remove_ranges(removals.ranges, data)
    )
    output_text = when(removals.ranges.isNull(), docs[text]).otherwise(
        deduplicated_text
    )
    columns = {name.lower(): docs[quote(name)] for name in docs.columns}
    columns[text.lower()] = output_text.alias(text)
    columns[removed.lower()] = coalesce(removals.ranges, array()).alias(removed)
    return joined.select(*columns.values())
