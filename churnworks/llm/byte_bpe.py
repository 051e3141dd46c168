"""Byte-level BPE for texts of any length, using overlapping chunks.

A regex splits text into pre-tokens, and merges never cross their boundaries. Boundaries depend on the preceding
text, so a chunk that starts mid-text may be misaligned at first. Once it shares a boundary with the previous chunk,
both split identically from there on. Chunks are therefore pre-tokenised in parallel, trimmed at their first shared
boundary, and then encoded in parallel. The concatenated ids are identical to those from encoding the whole text.

Most texts fit in a single chunk. They need no alignment and are encoded in the task that reads them.
"""

import base64
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    arrow_udf,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    lag,
    lead,
    left,
    length,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_extract_all,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from churnworks.llm.batches import to_list_array, use_small_batches
from churnworks.llm.columns import unique_column_name, let, or_empty

# The split pattern of the published 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# About 50 MB per task.
PRE_TOKEN_CACHE_SIZE = 300_000

# No version of Unicode will assign this code point.
NONCHARACTER = 0xFFFF


class PreTokeniser:
    """Reproduces tiktoken's pre-tokenisation, since tiktoken does not expose pre-token boundaries.

    ``regex`` may support a newer Unicode version than tiktoken, which would not recognise newly added letters and
    digits. tiktoken is probed once for the characters it lacks, and those are split as unassigned code points.
    """

    def __init__(self, pattern: str):
        self.pattern = regex.compile(pattern)
        all_chars = (
            np.arange(sys.maxunicode + 1, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "ignore")
        )
        assigned_chars = regex.sub(r"[\p{Cn}\p{Co}]+", "", all_chars)
        byte_ranks = {bytes([value]): value for value in range(256)}
        probe_encoding = tiktoken.Encoding(
            "unassigned",
            pat_str=r"\p{Cn}",
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        self.too_new = np.array(
            [
                ord(char)
                for char in probe_encoding.decode(
                    probe_encoding.encode_ordinary(assigned_chars)
                )
            ],
            np.uint32,
        )
        self.first_too_new = self.too_new.min(initial=sys.maxunicode)

    def split(self, text: str) -> list[str]:
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        if code_points.max(initial=0) < self.first_too_new:
            return self.pattern.findall(text)
        masked_text = (
            np.where(
                np.isin(code_points, self.too_new, kind="table"),
                NONCHARACTER,
                code_points,
            )
            .tobytes()
            .decode("utf-32-le")
        )
        return [
            text[start:end]
            for start, end in pairwise(
                accumulate(map(len, self.pattern.findall(masked_text)), initial=0)
            )
        ]


@dataclass(frozen=True)
class Vocabulary:
    """BPE token ranks and a split pattern, which must match all text with no lookbehind and only short lookahead."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Self:
        """Read a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @cached_property
    def pre_tokeniser(self) -> PreTokeniser:
        return PreTokeniser(self.pattern)


class _PreTokenCache(dict):
    """Cache of packed token ids by pre-token. A pre-token is BPE-encoded on a cache miss."""

    def __init__(self, vocabulary: Vocabulary):
        self.merger = tiktoken.Encoding(
            "merges",
            pat_str="(?s).+",
            mergeable_ranks=vocabulary.ranks,
            special_tokens={},
        )

    def __missing__(self, pre_token: str) -> bytes:
        if len(self) >= PRE_TOKEN_CACHE_SIZE:
            self.clear()
        self[pre_token] = packed_ids = np.array(
            self.merger.encode_ordinary(pre_token), np.int32
        ).tobytes()
        return packed_ids


def _pre_token_boundaries(chunk: Column, pre_tokeniser: PreTokeniser) -> Column:
    """Return the start offset of each pre-token in code points, followed by the chunk length."""

    @arrow_udf("array<int>")
    def pre_tokenise(chunks: pa.Array) -> pa.Array:
        lengths_per_chunk = (
            [0, *map(len, pre_tokeniser.split(text))] for text in chunks.to_pylist()
        )
        return to_list_array(
            [np.cumsum(lengths, dtype=np.int32) for lengths in lengths_per_chunk],
            np.int32,
        )

    return pre_tokenise(chunk)


def _encode_chunk(chunk: Column, bounds: Column, vocabulary: Vocabulary) -> Column:
    """Encode the pre-tokens delimited by ``bounds``. If ``bounds`` is null, pre-tokenise and encode the whole chunk."""
    split = vocabulary.pre_tokeniser.split

    @arrow_udf("array<int>")
    def encode_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        cache = None
        for chunks, batch_bounds in batches:
            cache = _PreTokenCache(vocabulary) if cache is None else cache
            token_ids = []
            for text, offsets in zip(
                chunks.to_pylist(), batch_bounds.to_numpy(zero_copy_only=False)
            ):
                pre_tokens = (
                    split(text)
                    if offsets is None
                    else [text[start:end] for start, end in pairwise(offsets.tolist())]
                )
                token_ids.append(
                    np.frombuffer(
                        b"".join(map(cache.__getitem__, pre_tokens)), np.int32
                    )
                )
            yield to_list_array(token_ids, np.int32)

    return encode_batches(chunk, bounds)


def _encode_in_chunks(
    texts: DataFrame, vocabulary: Vocabulary, chunk_chars: int, overlap: int
) -> DataFrame:
    """Encode ``(document, text)`` rows as ``(document, ids)``, omitting documents whose chunks do not all align."""

    def add_overlap(blocks: Column) -> Column:
        return transform(
            blocks,
            lambda block, i: concat(
                block, left(or_empty(get(blocks, i + 1)), lit(overlap))
            ),
        )

    blocks = regexp_extract_all("text", lit(f"(?s).{{1,{chunk_chars}}}+"), 0)
    chunks = texts.select(
        "document", posexplode(let(blocks, add_overlap)).alias("number", "chunk")
    ).distinct()
    chunks = chunks.withColumn(
        "bounds", _pre_token_boundaries(col("chunk"), vocabulary.pre_tokeniser)
    )

    # Ignore boundaries in the second half of the overlap, which may be artifacts of truncating the chunk.
    chunk_window = Window.partitionBy("document").orderBy("number")
    leading_bounds = transform(
        F.filter("bounds", lambda offset: offset <= overlap // 2),
        lambda offset: offset + chunk_chars,
    )
    chunks = chunks.withColumn(
        "following",
        coalesce(lead(leading_bounds).over(chunk_window), array(length("chunk"))),
    )
    chunks = chunks.withColumn("end", array_min(array_intersect("bounds", "following")))
    chunks = chunks.withColumns(
        {
            "start": lag("end", default=chunk_chars).over(chunk_window) - chunk_chars,
            "in_step": bool_and(col("end").isNotNull()).over(
                Window.partitionBy("document")
            ),
        }
    )
    trimmed_bounds = F.filter(
        "bounds", lambda offset: offset.between(col("start"), col("end"))
    ).alias("bounds")
    aligned_chunks = chunks.where("in_step").select(
        "document", "number", "chunk", trimmed_bounds
    )
    aligned_chunks = aligned_chunks.repartition("document", "number")
    aligned_chunks = aligned_chunks.select(
        "document",
        "number",
        _encode_chunk(col("chunk"), col("bounds"), vocabulary).alias("ids"),
    )
    sorted_chunks = sort_array(collect_list(struct("number", "ids")))
    return aligned_chunks.groupBy("document").agg(
        flatten(sorted_chunks["ids"]).alias("ids")
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 32_768,
    overlap: int = 512,
    key: str = "doc_id",
    text_col: str = "text",
    output_col: str = "token_ids",
) -> DataFrame:
    """Tokenise each text, without special tokens, and add its token ids as the array column ``output_col``.

    Null or empty text yields an empty array, and invalid UTF-8 is replaced with U+FFFD. All rows are preserved,
    including duplicates and null keys. If adjacent chunks share no boundary (e.g. inside a word longer than the
    overlap), the text is encoded as a single chunk, so the ids never depend on ``chunk_chars`` or ``overlap``.
    """
    if not 16 <= overlap <= chunk_chars:
        raise ValueError(
            "The overlap must be at least 16 characters and at most one chunk"
        )
    use_small_batches(docs.sparkSession)
    join_key_col = unique_column_name(docs, "document")
    chunked_ids_col = unique_column_name(docs, "stitched")
    null_bounds = lit(None).cast("array<int>")
    is_long = length(or_empty(text_col)) > chunk_chars

    # The key distributes duplicate texts across tasks, and the digest distinguishes texts that share a key.
    join_key = struct(col(key).alias("key"), sha2(text_col, 256).alias("digest"))
    long_docs = docs.where(is_long).withColumn(join_key_col, join_key)
    texts = long_docs.select(
        col(join_key_col).alias("document"), make_valid_utf8(text_col).alias("text")
    )
    encoded_docs = _encode_in_chunks(texts, vocabulary, chunk_chars, overlap).toDF(
        join_key_col, chunked_ids_col
    )
    all_docs = docs.where(~is_long).unionByName(
        long_docs.join(encoded_docs, join_key_col, "left").drop(join_key_col),
        allowMissingColumns=True,
    )

    single_chunk = or_empty(
        when(col(chunked_ids_col).isNull(), make_valid_utf8(text_col))
    )
    return all_docs.withColumn(
        output_col,
        coalesce(chunked_ids_col, _encode_chunk(single_chunk, null_bounds, vocabulary)),
    ).drop(chunked_ids_col)


def decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Decode token ids into ``output_col``. The column is binary because a slice of ids may end mid-character.

    The result is null if the array is null or contains a null or out-of-vocabulary id.
    """
    tokens_by_rank = {rank: token for token, rank in vocabulary.ranks.items()}
    tokens = pa.array(
        [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
        pa.binary(),
    )

    @arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        in_range = pc.and_(
            pc.greater_equal(id_lists.values, 0), pc.less(id_lists.values, len(tokens))
        )
        token_lists = pa.ListArray.from_arrays(
            id_lists.offsets, tokens.take(pc.if_else(in_range, id_lists.values, None))
        )
        return pc.if_else(id_lists.is_valid(), pc.binary_join(token_lists, b""), None)

    use_small_batches(docs.sparkSession)
    return docs.withColumn(output_col, decode_batch(ids_col))
