import pytest
from pyspark.sql.functions import size

from churnworks.llm import fingerprints
from churnworks.llm.fingerprints import (
    ScaledSketch,
    containment,
    jaccard_similarity,
    with_sketches,
)
from churnworks.runtime import small_table
from tests.helpers import collect_as_dict, physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    uses_python_udf,
    with_conflicting_columns,
    words,
)

LONG_DOC_WORDS = words(40_000, "long")
PAIRS = [
    (LONG_DOC_WORDS[5_000:6_500], LONG_DOC_WORDS),
    (LONG_DOC_WORDS[:750] + words(750, "half"), LONG_DOC_WORDS),
    (replace_random_words(LONG_DOC_WORDS[:4_000], 100, "near"), LONG_DOC_WORDS[:4_000]),
    (words(1_500, "apart"), LONG_DOC_WORDS),
]


def shingles(text: list[str]) -> set[tuple]:
    return set(zip(*(text[offset:] for offset in range(5))))


@pytest.mark.parametrize("scale, error", [(1, 1e-12), (8, 0.08)])
def test_estimates_are_accurate_for_texts_of_very_different_lengths(
    spark, scale, error
):
    texts_df = small_table(
        spark, [map(" ".join, pair) for pair in PAIRS], "one string, other string"
    )
    sketches_df = with_sketches(
        texts_df, {"a": "one", "b": "other"}, ScaledSketch(scale=scale)
    )
    for row, pair in zip(
        sketches_df.select(
            containment("a", "b"), jaccard_similarity("a", "b"), size("b")
        ).collect(),
        PAIRS,
    ):
        a, b = map(shingles, pair)
        assert row[:2] == pytest.approx(
            (len(a & b) / len(a), len(a & b) / len(a | b)), abs=error
        )
        assert row[2] * scale == pytest.approx(len(b), rel=0.15)
    assert not uses_python_udf(sketches_df) and "Exchange" not in physical_plan(
        sketches_df
    )


def test_sketches_support_merging_downsampling_and_serialization(spark):
    fine = ScaledSketch(scale=4)
    coarse = ScaledSketch(scale=32)
    segments = [
        LONG_DOC_WORDS[:1_000],
        LONG_DOC_WORDS[996:2_000],
        LONG_DOC_WORDS[:2_000],
    ]
    texts_df = small_table(
        spark, [map(" ".join, segments)], "front string, back string, whole string"
    )
    fine_sketch, merged, deserialized, coarse_sketch, downsampled = texts_df.select(
        fine.of("whole"),
        fingerprints.merged(fine.of("front"), fine.of("back")),
        fingerprints.from_fingerprint(fingerprints.to_fingerprint(fine.of("whole"))),
        coarse.of("whole"),
        coarse.thinned(fine.of("whole")),
    ).first()
    assert (
        fine_sketch == merged == deserialized
        and coarse_sketch == downsampled
        and 0 < len(coarse_sketch) < len(fine_sketch)
    )


def test_short_text_sketches_are_distinct_and_merge_and_downsample_exactly(spark):
    fine = ScaledSketch(scale=4)
    coarse = ScaledSketch(scale=32)
    segments = [
        (
            LONG_DOC_WORDS[i : i + 6],
            LONG_DOC_WORDS[i + 2 : i + 8],
            LONG_DOC_WORDS[i : i + 8],
        )
        for i in range(0, 1_600, 8)
    ]
    texts_df = small_table(
        spark,
        [map(" ".join, row) for row in segments],
        "front string, back string, whole string",
    )
    sketches_df = with_sketches(
        texts_df, {"a": "front", "b": "back", "both": "whole"}, fine
    )
    rows = sketches_df.select(
        "*",
        fingerprints.merged("a", "b").alias("merged"),
        fingerprints.from_fingerprint(fingerprints.to_fingerprint("both")).alias(
            "restored"
        ),
        (coarse.of("whole") == coarse.thinned("both")).alias("thins_alike"),
        jaccard_similarity("a", "b").alias("likeness"),
        containment("a", "both").alias("contained"),
    ).collect()
    assert {(row.a[0] < 0, row.b[0] < 0) for row in rows} == {
        (a, b) for a in (True, False) for b in (True, False)
    }
    for row in rows:
        assert row.both == row.merged == row.restored and row.thins_alike
        assert (row.likeness, row.contained) == (0, None if row.a[0] < 0 else 1)
    assert (
        fingerprints.build_corpus_sketch(sketches_df, "a").where("hash < 0").isEmpty()
    )


def test_containment_in_corpus(spark):
    def build_sketches(texts: list[list[str]]):
        return with_sketches(
            make_documents_df(spark, enumerate(map(" ".join, texts))),
            {"sketch": "text"},
        )

    corpus_df = fingerprints.build_corpus_sketch(
        build_sketches(
            [LONG_DOC_WORDS[:900], LONG_DOC_WORDS[800:2_000], LONG_DOC_WORDS[:900], []]
        )
    )
    containment_df = fingerprints.containment_in_corpus(
        build_sketches([LONG_DOC_WORDS[500:1_500], words(900, "new"), []]), corpus_df
    )
    assert collect_as_dict(containment_df, "doc_id", "containment") == {
        0: 1,
        1: 0,
        2: None,
    }


def test_edge_case_rows_produce_valid_sketches(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "word"), (None, " WORD\n")]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows), "sketch")
    sketches_df = with_sketches(docs_df, {"sketch": "text"}, ScaledSketch(scale=1))
    sketches = collect_as_dict(sketches_df, "doc_id", "sketch")
    assert (
        sketches[0] == sketches[1] == sketches[2] == []
        and sketches[3] == sketches[None]
    )
    assert all(len(sketches[doc_id]) == 1 for doc_id in range(3, len(EDGE_CASE_TEXTS)))
    assert [
        row[0]
        for row in sketches_df.select(jaccard_similarity("sketch", "sketch")).collect()
    ] == [1] * len(rows)
    assert with_sketches(docs_df.limit(0), {"sketch": "text"}).isEmpty()
