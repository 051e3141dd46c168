import random

import pytest

from churnworks.llm import queries
from churnworks.llm.repeated_spans import SpanRule, remove_repeated_spans
from tests.helpers import collect_as_dict, rows_of, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_prose,
    with_conflicting_columns,
    words,
)


def word_ngrams(text: str, n: int) -> set[tuple]:
    tokens = text.split()
    return set(zip(*(tokens[offset:] for offset in range(n))))


@pytest.mark.parametrize("partitions", [1, 7])
def test_span_removal_matches_sequential_reference(spark, partitions):
    rng = random.Random(0)
    sentence_pool = [
        " ".join(words(3, seed)) + "é" + ".!?"[seed % 3] for seed in range(7)
    ]
    texts = [rng.choices(sentence_pool, k=rng.randrange(12)) for _ in range(80)]
    seen_spans, expected = set(), []
    for sentences in texts:
        duplicate_indices = set()
        for i, span in enumerate(zip(sentences, sentences[1:], sentences[2:])):
            duplicate_indices |= {i, i + 1, i + 2} if span in seen_spans else set()
            seen_spans.add(span)
        expected.append(
            " ".join(
                sentence
                for i, sentence in enumerate(sentences)
                if i not in duplicate_indices
            )
        )
    cleaned_df = remove_repeated_spans(
        make_documents_df(spark, enumerate(map(" ".join, texts)), partitions),
        SpanRule(words=1),
    )
    assert [text.strip() for text, in rows_of(cleaned_df, "text")] == expected


def test_detects_repeated_passage_regardless_of_offset_and_punctuation(spark):
    passages = [
        make_prose(49, ("passage", seed), sentence_words=3 + seed) for seed in range(60)
    ]
    contexts = [
        (make_prose(20 + seed % 37, seed, 11), make_prose(30, -seed, 11))
        for seed in range(1, 301)
    ]
    texts = [
        f"{prefix} {passages[doc_id % 60]} {suffix}"
        for doc_id, (prefix, suffix) in enumerate(contexts)
    ]
    cleaned = collect_as_dict(
        remove_repeated_spans(make_documents_df(spark, enumerate(texts))),
        "doc_id",
        "text",
    )
    assert [cleaned[doc_id] for doc_id in range(60)] == texts[:60]
    for doc_id in range(60, 300):
        assert cleaned[doc_id].startswith(contexts[doc_id][0]) and cleaned[
            doc_id
        ].endswith(contexts[doc_id][1])
        assert len(cleaned[doc_id].split()) <= len(texts[doc_id].split()) - 25


def test_handles_line_breaks_common_phrases_and_unspaced_scripts(spark):
    passage = make_prose(40, "passage")
    phrase = "Thank you. Good luck. See you. Bye."
    cjk_text = "".join(chr(0x4E00 + i) + "。" * (i % 30 == 29) for i in range(180))
    double_spaced = passage.replace(" ", "  ")
    rows = [
        (1, f"{passage}\n{phrase}\n{cjk_text}"),
        (2, f"Öne\r\n{double_spaced}\r\nTwo {phrase} Three\n{cjk_text}"),
    ]
    first, second = rows_of(
        remove_repeated_spans(make_documents_df(spark, rows)), "text", "removed"
    )
    assert first == (rows[0][1], [])
    assert second[0] == f"Öne\r\n\r\nTwo {phrase} Three\n"
    assert [rows[1][1].encode()[start:end].decode() for start, end in second[1]] == [
        double_spaced,
        cjk_text,
    ]


def test_handles_edge_cases_duplicates_and_intra_document_repeats(spark):
    text = make_prose(40, "copied")
    repetitive_text = "again " * 100_000
    duplicate_rows = [(doc_id, text) for doc_id in (50, *range(50, 99), None)]
    rows = [*enumerate(EDGE_CASE_TEXTS * 2), *duplicate_rows, (99, repetitive_text)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "checksum", "ranges", "start", "removed"
    )
    cleaned_df = remove_repeated_spans(docs_df)
    assert cleaned_df.columns == docs_df.columns and cleaned_df.where(
        "checksum = ranges"
    ).count() == len(rows)
    expected = dict(rows) | dict.fromkeys(range(51, 99), "") | {99: "again "}
    assert collect_as_dict(cleaned_df, "doc_id", "text") == expected
    assert remove_repeated_spans(docs_df.limit(0)).isEmpty()


def test_query_removes_only_repeated_spans(spark, medium_tables):
    originals = run_sql("SELECT text FROM documents ORDER BY doc_id", medium_tables)[
        "text"
    ].to_pylist()
    results = rows_of(
        queries.documents_without_repeats(spark, medium_tables), "text", "removed_chars"
    )
    seen_long_ngrams, seen_short_ngrams = set(), set()
    for original, (text, removed_chars) in zip(originals, results, strict=True):
        short_ngrams = word_ngrams(original, 25)
        assert (
            removed_chars == len(original) - len(text)
            and not word_ngrams(text, 49) & seen_long_ngrams
        )
        if (
            not short_ngrams & seen_short_ngrams
            and len(short_ngrams) >= len(original.split()) - 24
        ):
            assert text == original
        seen_long_ngrams |= word_ngrams(original, 49)
        seen_short_ngrams |= short_ngrams
    assert any(removed_chars for _, removed_chars in results)
