import hashlib
import random
import sys
from itertools import batched

import pytest
import regex
import tiktoken

from churnworks.llm import byte_bpe, queries
from churnworks.runtime import small_table
from tests.helpers import collect_as_dict, rows_of, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_prose,
    with_invalid_utf8,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.Vocabulary.from_file(
        queries.get_vocabulary_path("byte_bpe_50k.tiktoken")
    )


@pytest.fixture(scope="module")
def encode_whole(vocabulary):
    encoding = tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


def make_chunk_boundary_texts() -> list[str]:
    rng = random.Random(0)
    whitespace = [" ", "  ", "\n", "\n\n", " "]
    fragments = [
        "'ll",
        "'",
        "l",
        "s",
        *whitespace,
        "word",
        "12",
        "?!",
        "é",
        "日本",
        "\U0001f600",
        "<|endoftext|>",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(300)
    ]
    return [
        *random_texts,
        " " * 100 + "a",
        "a " * 16,
        "a " * 16 + "b",
        "ab " * 20 + "c" * 50 + " de" * 20,
    ]


@pytest.mark.parametrize("chunk_chars, overlap", [(16, 16), (37, 24), (32_768, 512)])
def test_chunked_encoding_matches_unchunked_and_round_trips(
    spark, vocabulary, encode_whole, chunk_chars, overlap
):
    long_text = make_prose(6_000 if chunk_chars > 100 else 60, 0)
    rows = [
        *enumerate(make_chunk_boundary_texts() + EDGE_CASE_TEXTS),
        (-1, long_text),
        (-1, long_text),
        (-1, long_text + "!"),
        (None, long_text),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "document", "stitched", "token_ids", "chunk"
    )
    results = byte_bpe.decode(
        byte_bpe.encode(docs_df, vocabulary, chunk_chars, overlap), vocabulary
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        assert (row.token_ids, row.decoded) == (
            encode_whole(row.text),
            (row.text or "").encode(),
        )
        assert row.document == row.stitched == "unrelated"


def test_pretokenization_matches_tiktoken_for_all_assigned_code_points(
    spark, vocabulary, encode_whole
):
    assigned_chars = regex.sub(
        r"[\p{Cn}\p{Co}\p{Cs}]+", "", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # An apostrophe starts a new pre-token after a letter or digit, but extends the current one after any other symbol.
    texts = [
        "".join(f"{char}'s {char} " for char in batch)
        for batch in batched(assigned_chars, 3_000)
    ]
    docs_df = make_documents_df(spark, enumerate([*texts, "".join(texts)]))
    assert all(
        row.token_ids == encode_whole(row.text)
        for row in byte_bpe.encode(docs_df, vocabulary).collect()
    )


def test_chunks_merge_for_normal_text_but_not_for_oversized_word(
    spark, vocabulary, encode_whole
):
    texts_df = small_table(
        spark, [(1, make_prose(500, 0)), (2, "a" * 500)], "document int, text string"
    )
    encoded_df = byte_bpe._encode_in_chunks(
        texts_df, vocabulary, chunk_chars=100, overlap=32
    )
    assert collect_as_dict(encoded_df, "document", "ids") == {
        1: encode_whole(make_prose(500, 0))
    }


def test_decode_returns_raw_bytes_or_null(spark, vocabulary, encode_whole):
    first_id, second_id = encode_whole("\U0001f600")
    token_id_lists = [
        [first_id],
        None,
        [second_id],
        [],
        [-1],
        [50_256],
        [first_id, None],
    ]
    tokens_df = small_table(
        spark, enumerate(token_id_lists), "doc_id long, token_ids array<int>"
    )
    decoded = [
        value for value, in rows_of(byte_bpe.decode(tokens_df, vocabulary), "decoded")
    ]
    assert decoded == [b"\xf0\x9f\x98", None, b"\x80", b"", None, None, None]


def test_handles_empty_input_and_rejects_insufficient_overlap(spark, vocabulary):
    assert (
        byte_bpe.decode(
            byte_bpe.encode(make_documents_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="overlap"):
        byte_bpe.encode(make_documents_df(spark, []), vocabulary, overlap=2)


def test_token_round_trip_query_matches_reference_digests(
    spark, small_tables, encode_whole
):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    rows = zip(
        *run_sql("SELECT doc_id, text FROM documents ORDER BY 1", small_tables)
        .to_pydict()
        .values()
    )
    encoded = [(doc_id, text, encode_whole(text)) for doc_id, text in rows]
    expected = [
        (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(text))
        for doc_id, text, ids in encoded
    ]
    assert rows_of(queries.token_round_trip(spark, small_tables)) == expected


def test_invalid_utf8_is_encoded_as_replacement_characters(
    spark, vocabulary, encode_whole
):
    texts = dict(enumerate(["", "short", make_prose(60, 0)]))
    encoded_df = byte_bpe.encode(
        with_invalid_utf8(make_documents_df(spark, texts.items()), "text"),
        vocabulary,
        64,
        32,
    )
    expected = {
        doc_id: encode_whole(f"{text} \ufffd \ufffd") for doc_id, text in texts.items()
    }
    assert dict(encoded_df.select("doc_id", "token_ids").collect()) == expected
