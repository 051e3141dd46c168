import json
from functools import partial

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

import corpus_pipeline
from churnworks.llm import queries
from churnworks.runtime import small_table
from churnworks.sources.store import Store
from tests.helpers import collect_as_dict
from tests.llm.corpus import with_invalid_utf8, with_conflicting_columns
from tests.llm.test_language_id import make_language_text
from tests.test_lost_executors import simulate_executor_data_loss

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

CLEAN_DOCS = {
    doc_id: make_language_text("aa" if doc_id % 2 else "bb", 300, doc_id)
    for doc_id in range(12)
}
SHARED_PASSAGE = " ".join(CLEAN_DOCS[1].split()[100:160])
DIRTY_DOCS = {
    20: None,
    21: "12 34 !",
    22: CLEAN_DOCS[0],
    23: CLEAN_DOCS[2] + " schung",
    24: f"{make_language_text('aa', 200, 24)} {SHARED_PASSAGE} {make_language_text('aa', 200, 25)}",
}


def test_stages_clean_expected_documents_and_pipeline_tolerates_executor_loss(
    spark, store: Store, monkeypatch
):
    texts = [*(CLEAN_DOCS | DIRTY_DOCS).items(), (3, CLEAN_DOCS[3])]
    rows = [
        (
            doc_id,
            text,
            ["bb", "aa"][doc_id % 2] if doc_id < 12 else None,
            None,
            text and len(text),
        )
        for doc_id, text in texts
    ]
    input_df = with_conflicting_columns(
        small_table(spark, rows, SCHEMA), "score", "kept", "cuts", "row"
    )
    docs_df = original_df = store.write("documents", input_df)

    doc_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store.write(name, stage(spark, docs_df, store.folder))
        assert docs_df.dtypes == original_df.dtypes
        doc_ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert doc_ids_by_stage == [
        sorted([*CLEAN_DOCS, 3, 22, 23, 24]),
        [*CLEAN_DOCS, 24],
        [*CLEAN_DOCS, 24],
    ]
    cleaned_texts = collect_as_dict(
        docs_df.where("n_chars = length(text)"), "doc_id", "text"
    )
    assert (
        CLEAN_DOCS.items() <= cleaned_texts.items()
        and SHARED_PASSAGE not in cleaned_texts[24]
    )

    def write_then_simulate_data_loss(
        *args, write=DataFrameWriter.parquet, **kwargs
    ) -> None:
        write(*args, **kwargs)
        simulate_executor_data_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_then_simulate_data_loss)
    packed_ids = collect_as_dict(
        corpus_pipeline.run(spark, store.folder), "doc_id", "ids"
    )
    tokenizer = Tokenizer.from_str(queries.load_word_tokenizer().definition)
    expected = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in cleaned_texts.items()
    }
    assert {
        doc_id: np.frombuffer(ids, "<u4").tolist() for doc_id, ids in packed_ids.items()
    } == expected


def test_all_stages_handle_invalid_utf8_and_special_characters_in_column_names(
    spark, store
):
    rows = [
        (doc_id, CLEAN_DOCS[doc_id], ["bb", "aa"][doc_id % 2], None, None)
        for doc_id in (0, 1, 1, 2)
    ]
    input_df = with_conflicting_columns(
        with_invalid_utf8(small_table(spark, rows, SCHEMA), "text"),
        "meta.kind",
        "a `b`",
    )
    docs_df = original_df = store.write("documents", input_df)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store.write(name, stage(spark, docs_df, store.folder))
    assert (
        docs_df.dtypes == original_df.dtypes
        and docs_df.count() == 3
        and original_df.subtract(docs_df).isEmpty()
    )
    pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, store.folder)
    assert sorted(row.doc_id for row in pieces_df.collect()) == [0, 1, 2]


def test_empty_corpus_produces_empty_output(spark, store):
    store.write("documents", small_table(spark, [], SCHEMA))
    assert corpus_pipeline.run(spark, store.folder).isEmpty()


def test_resumes_after_failure_and_restarts_when_input_changes(
    spark, store, monkeypatch
):
    started_stages, failing_stages = [], {3}

    def drop_multiples(factor: int, spark, docs, sf_dir):
        started_stages.append(factor)
        if factor in failing_stages:
            raise ConnectionError
        return docs.where(f"doc_id % {factor} != 0")

    def run_pipeline() -> list[int]:
        started_stages.clear()
        return sorted(
            doc_id
            for doc_id, in corpus_pipeline.run_resumably(
                spark, store.folder, store.path("out")
            ).collect()
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(f"by_{n}", partial(drop_multiples, n)) for n in (2, 3, 5)],
    )
    store.write("documents", spark.range(12).toDF("doc_id"))
    with pytest.raises(ConnectionError):
        run_pipeline()
    failing_stages.clear()
    assert run_pipeline() == [1, 7, 11] and started_stages == [3, 5]
    assert run_pipeline() == [1, 7, 11] and started_stages == []
    store.write("documents", spark.range(14).toDF("doc_id"))
    assert run_pipeline() == [1, 7, 11, 13] and started_stages == [2, 3, 5]
    assert [json.loads(store.note(f"out/by_{n}.json"))["rows"] for n in (2, 3, 5)] == [
        7,
        5,
        4,
    ]


def test_cli_prints_stage_name_row_count_and_table_path(
    spark, store, monkeypatch, capsys
):
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("early", lambda spark, docs, sf_dir: docs.where("doc_id < 3"))],
    )
    store.write("documents", spark.range(12).toDF("doc_id"))
    corpus_pipeline.main(["--tables", store.folder, "--output", store.path("out")])
    stage_name, row_count, table_path = capsys.readouterr().out.split()
    assert (stage_name, row_count, spark.read.parquet(table_path).count()) == (
        "early",
        "3",
        3,
    )
