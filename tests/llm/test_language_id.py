import random
import zlib

import numpy as np
import pytest

from churnworks.llm import queries
from churnworks.llm.language_id import LanguageModel, SpectrumKernel
from churnworks.runtime import small_table
from tests.helpers import collect_as_dict, physical_plan, rows_of, run_sql
from tests.llm.corpus import with_invalid_utf8, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ki ku ta ti mo",
    "bb": "sch ung ber ich ein st",
    "cc": "ло ми на ст во ре",
}


def make_language_text(language: str, word_count: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=rng.randint(1, 3)))
        for _ in range(word_count)
    )


TRAINING_ROWS = [
    (doc_id, make_language_text(language, 30, doc_id), language)
    for doc_id, language in enumerate([*SYLLABLES] * 8)
]


@pytest.fixture(scope="module")
def model(spark):
    dirty_rows = [
        (None, None, None),
        (100, None, "dd"),
        (101, "123", "ee"),
        (102, "kaki", None),
        TRAINING_ROWS[0],
    ]
    return LanguageModel.fit(
        with_conflicting_columns(
            small_table(spark, TRAINING_ROWS + dirty_rows, SCHEMA),
            "label",
            "rank",
            "draw",
        )
    )


def test_feature_dot_products_match_blended_presence_kernel():
    texts = ["abcabcabd", "bcab \U0001f600", "z", "abcabcabd"]
    ngram_sets = [
        {text[i : i + n] for n in range(1, 5) for i in range(len(text) - n + 1)}
        for text in texts
    ]
    features = SpectrumKernel(slot_bits=20).features(texts)
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets] for a in ngram_sets
    ]
    np.testing.assert_allclose(features @ features.T, expected, atol=1e-6)


def test_windows_cover_the_whole_text():
    text = make_language_text("aa", 50, 0)
    windows = [
        window
        for _, window in SpectrumKernel(window_chars=37).windows([None, "", text])
    ]
    assert "".join(windows) == text and max(map(len, windows)) <= 37


def test_matches_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    fitted_model = LanguageModel.fit(
        small_table(spark, TRAINING_ROWS, SCHEMA).repartition(3), ridge=0.3
    )
    test_texts = [make_language_text(language, 9, 99) for language in SYLLABLES]
    x_train, x_test = (
        fitted_model.kernel.features(texts)
        for texts in ([row[1] for row in TRAINING_ROWS], test_texts)
    )
    y_train = np.array(
        [[row[2] == language for language in SYLLABLES] for row in TRAINING_ROWS], float
    )
    coefficients = np.linalg.solve(
        x_train @ x_train.T + 0.3 * np.eye(len(x_train)), y_train
    )
    np.testing.assert_allclose(
        fitted_model.responses(test_texts), x_test @ x_train.T @ coefficients, atol=1e-4
    )


def test_predict_handles_edge_cases_and_scores_full_text(spark, model):
    mixed_text = (
        make_language_text("aa", 1_000, 1) + " " + make_language_text("bb", 40_000, 2)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, " 12 + 3.4 !"),
        *[(4, "МИНА СТВО")] * 2,
        (5, mixed_text),
        (None, "kaki"),
    ]
    docs_df = with_conflicting_columns(
        small_table(spark, rows, "doc_id long, text string"), "score", "found", "lang"
    )
    predictions_df = model.predict(docs_df)
    assert model.languages == ("aa", "bb", "cc") and "Exchange" not in physical_plan(
        predictions_df
    )
    results = predictions_df.collect()
    assert [row.lang_pred for row in results] == [
        "und",
        "und",
        "und",
        "cc",
        "cc",
        "bb",
        "aa",
    ]
    assert [row.score for row in results[:3]] == [0, 0, 0] and all(
        0.5 < row.score <= 1 for row in results[3:]
    )
    assert {row.found for row in results} == {"unrelated"}
    assert model.keep_identified(docs_df).collect() == docs_df.collect()[3:]
    assert model.predict(docs_df.limit(0)).isEmpty()


def test_filters_out_text_with_ambiguous_language(spark, model):
    mixed_text = " ".join(
        make_language_text(language, 3_000, 0)[:12_000] for language in SYLLABLES
    )
    assert model.keep_identified(
        small_table(spark, [(1, mixed_text)], "doc_id long, text string")
    ).isEmpty()


def test_model_without_training_rows_predicts_undetermined(spark, store):
    docs_df = small_table(spark, [(1, "kaki", None), (2, "42", None)], SCHEMA)
    LanguageModel.fit(docs_df).save(store)
    empty_model = LanguageModel.load(store)
    assert (
        rows_of(empty_model.predict(docs_df), "lang_pred", "score") == [("und", 0)] * 2
    )
    assert rows_of(empty_model.keep_identified(docs_df), "doc_id") == [(1,)]


def test_learns_rare_language_despite_class_imbalance(spark):
    rows = [
        (doc_id, make_language_text("aa", 10, doc_id), "aa") for doc_id in range(600)
    ] + [(600, make_language_text("bb", 30, 0), "bb")]
    fitted_model = LanguageModel.fit(
        small_table(spark, rows, SCHEMA), documents_per_language=10, landmarks=4
    )
    assert list(
        fitted_model.responses(
            [make_language_text("aa", 20, -1), make_language_text("bb", 20, -1)]
        ).argmax(axis=1)
    ) == [0, 1]


def test_model_save_load_round_trip(model, store):
    model.save(store)
    loaded_model = LanguageModel.load(store)
    assert (loaded_model.languages, loaded_model.kernel) == (
        model.languages,
        model.kernel,
    )
    np.testing.assert_array_equal(loaded_model.weights, model.weights)


def test_accuracy_on_held_out_documents(spark, medium_tables):
    labels = dict(
        zip(
            *run_sql("SELECT doc_id, lang FROM documents", medium_tables)
            .to_pydict()
            .values()
        )
    )
    predictions = collect_as_dict(
        queries.document_languages(spark, medium_tables).where("held_out"),
        "doc_id",
        "lang_pred",
    )
    assert set(predictions) == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert (
        np.mean(
            [language == labels[doc_id] for doc_id, language in predictions.items()]
        )
        >= 0.99
    )


def test_fit_and_predict_handle_invalid_utf8(spark):
    docs_df = with_invalid_utf8(small_table(spark, TRAINING_ROWS, SCHEMA), "text")
    assert LanguageModel.fit(docs_df).predict(docs_df).where(
        "lang_pred = lang"
    ).count() == len(TRAINING_ROWS)
