import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from churnworks.llm import document_tokens, packing, queries
from churnworks.llm.document_tokens import DocumentTokenizer
from churnworks.llm.packing import OpenBins
from churnworks.runtime import small_table
from tests.helpers import run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_prose,
    with_conflicting_columns,
)


def pack_with_reference_library(
    rows: list[tuple], vocab_file: str, capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(queries.get_vocabulary_path(vocab_file)))
    pieces = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        chunks = [
            (start, token_ids[start : start + capacity])
            for start in range(0, len(token_ids), capacity)
        ]
        pieces += [
            (doc_id, start // capacity, start, len(chunk), chunk.tobytes())
            for start, chunk in chunks
        ]
    return pieces


def get_contiguous_sequence_lengths(packed_rows: list) -> dict[int, int]:
    lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    return lengths


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 12), max_size=80), st.integers(1, 5))
def test_bitset_bin_selection_matches_naive_best_fit(lengths, max_open_bins):
    bins = OpenBins(12, max_open_bins)
    open_bin_usage = {}
    next_bin_id = 0
    for length in lengths:
        bin_id = max(
            (n for n, used in open_bin_usage.items() if used + length <= 12),
            key=open_bin_usage.get,
            default=next_bin_id,
        )
        next_bin_id, used = max(next_bin_id, bin_id + 1), open_bin_usage.pop(bin_id, 0)
        if used + length < 12:
            if len(open_bin_usage) == max_open_bins:
                del open_bin_usage[max(open_bin_usage, key=open_bin_usage.get)]
            open_bin_usage[bin_id] = used + length
        assert bins.place(length) == (bin_id, used)


def test_rejects_piece_exceeding_sequence_capacity():
    with pytest.raises(ValueError, match="does not fit"):
        OpenBins(12, 2).place(13)


def test_per_word_encoding_preserves_ids_and_rejects_incompatible_tokenizer(
    monkeypatch,
):
    monkeypatch.setattr(document_tokens, "REMEMBERED_WORDS", 2_000)
    tokenizer = queries.load_word_tokenizer()
    encode_by_word = tokenizer.encoder()
    encode_full_text = DocumentTokenizer(tokenizer.definition).encoder()
    fragments = [
        *map(chr, range(0x180)),
        *" .,!'s" * 40,
        "\u0301",
        "Σ",
        "\u2003",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    rng = random.Random(0)
    for batch_size in (1_000, 1, 0, 1_000):
        texts = pa.array(
            [
                "".join(rng.choices(fragments, k=rng.randrange(60)))
                for _ in range(batch_size)
            ],
            pa.string(),
        )
        assert encode_by_word(texts) == encode_full_text(texts)
    with pytest.raises(ValueError, match="word by word"):
        DocumentTokenizer.from_file(
            queries.get_vocabulary_path("byte_bpe_50k.json"), by_word=True
        ).encoder()


@pytest.mark.parametrize(
    "file, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_documents_round_trip_through_packed_sequences(spark, file, by_word):
    edge_case_text = (
        "It's  ΟΔΟΣ e \u0301e\u0301 <|endoftext|> a<|startoftext|>b \u2003 x\x0by 1234"
    )
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, edge_case_text, make_prose(700, 0)]),
        (3, "word"),
        (None, "no key"),
    ]
    tokenizer = DocumentTokenizer.from_file(
        queries.get_vocabulary_path(file), by_word=by_word
    )
    pieces_df = packing.tokenize_into_pieces(
        with_conflicting_columns(make_documents_df(spark, rows), "piece", "key"),
        tokenizer,
        64,
    )
    sequences_df = packing.assemble_sequences(
        packing.pack_pieces(
            with_conflicting_columns(pieces_df, "lane", "offset"), 64, lanes=3
        )
    )
    unpacked_pieces = [
        (
            doc_id,
            piece,
            piece * 64,
            length,
            bytes(sequence.ids[4 * offset : 4 * (offset + length)]),
        )
        for sequence in sequences_df.where("length(ids) <= 4 * 64").collect()
        for offset, length, doc_id, piece in sequence.parts
    ]
    assert sorted(unpacked_pieces, key=str) == sorted(
        pack_with_reference_library(rows, file, 64), key=str
    )


def test_packing_is_independent_of_partitioning_and_handles_empty_input(spark):
    rows = [
        *((doc_id, 0, 1 + doc_id * 7 % 50) for doc_id in range(500)),
        (500, 0, None),
        (501, 0, 0),
    ]
    pieces_df = small_table(spark, rows, "doc_id long, piece int, length long")
    baseline, repartitioned = (
        sorted(packing.pack_pieces(df, 50, lanes=4).collect())
        for df in (pieces_df, pieces_df.repartition(5))
    )
    assert baseline == repartitioned and len(baseline) == 500
    empty_df = make_documents_df(spark, [])
    empty_pieces_df = packing.tokenize_into_pieces(
        empty_df, queries.load_word_tokenizer(), 50
    )
    assert packing.pack_pieces(
        empty_pieces_df, 50, packing.compute_lane_count(empty_df)
    ).isEmpty()


def test_packed_pieces_query_is_lossless_and_space_efficient(spark, medium_tables):
    rows = list(
        zip(
            *run_sql("SELECT doc_id, text FROM documents", medium_tables)
            .to_pydict()
            .values()
        )
    )
    packed_rows = queries.packed_pieces(spark, medium_tables).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in pack_with_reference_library(rows, "word_bpe_49k.json", 2_048)
    ]
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    lengths = get_contiguous_sequence_lengths(packed_rows).values()
    assert max(lengths) <= 2_048 and len(lengths) <= 1.03 * math.ceil(
        sum(lengths) / 2_048
    )
