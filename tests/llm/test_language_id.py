"""Test language identification on held-out texts."""

import zlib

import pytest

from paysift.llm import queries
from paysift.llm.corpus import read_documents
from paysift.llm.language_id import (
    LanguageModel,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.texts import (
    SYLLABLES,
    make_document,
    create_documents_df,
    make_edge_case_documents,
    make_prose,
)
from tests.support import assert_rows_equal

# Imbalanced training set: one language has 30 times as much text as each of the others.
TRAINING_DOCS = [
    make_document(100 * lang_index + i, make_prose(i, 200, language), language)
    for lang_index, language in enumerate(SYLLABLES)
    for i in range(90 if language == "north" else 3)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        create_documents_df(
            spark,
            TRAINING_DOCS + make_edge_case_documents(),
            ("draw", "place", "passage"),
        )
    )


def test_identifies_unseen_short_texts_regardless_of_label_or_case(spark, model):
    expected_langs = [language for language in SYLLABLES for _ in range(60)]
    rows = [
        make_document(i, make_prose(f"new {i}", 8, language).upper() + "!!", "wrong")
        for i, language in enumerate(expected_langs)
    ]
    predictions = identify_languages(create_documents_df(spark, rows), model).collect()
    assert sum(
        row.lang_pred == expected_langs[row.doc_id] and row.score > 0.9
        for row in predictions
    ) >= 0.98 * len(expected_langs)


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    rows = [
        make_document(
            1, make_prose(1, 2_000, "south") + " " + make_prose(2, 5_000, "east")
        )
    ]
    assert (
        identify_languages(create_documents_df(spark, rows), model).first().lang_pred
        == "east"
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    documents = create_documents_df(
        spark, make_edge_case_documents(), ("lang_pred", "score")
    )
    predictions = identify_languages(documents, model).collect()
    assert len(predictions) == len(make_edge_case_documents())
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            (row.lang_pred in SYLLABLES and 0 < row.score <= 1)
            if has_letter
            else row[-2:] == ("und", 0)
        )
    assert_rows_equal(
        filter_by_language_score(documents, model),
        [(*row[:5], "extra", "extra") for row in predictions if row.score > 0.6],
    )


def test_tie_predicts_first_language_and_is_filtered_out(spark):
    tied_model = LanguageModel({"a": b"same words", "b": b"same words"})
    documents = create_documents_df(spark, TRAINING_DOCS[:1])
    assert_rows_equal(
        identify_languages(documents, tied_model).select("lang_pred", "score"),
        [("a", 0.5)],
    )
    assert_rows_equal(filter_by_language_score(documents, tied_model), [])


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    documents = create_documents_df(spark, TRAINING_DOCS)
    baseline_model = train_language_model(documents, sample_size=5)
    coalesced_model = train_language_model(documents.coalesce(1), max_passages=15)
    assert (
        baseline_model == coalesced_model
        and max(len(text.decode()) for text in baseline_model.exemplars.values())
        <= 5 * 257
    )
    with pytest.raises(ValueError, match="more languages"):
        train_language_model(documents, max_passages=2)


def test_model_without_training_data_predicts_undetermined(spark):
    empty_model = train_language_model(create_documents_df(spark, []))
    assert_rows_equal(
        identify_languages(
            create_documents_df(spark, TRAINING_DOCS[:1]), empty_model
        ).select("lang_pred"),
        [("und",)],
    )
    assert_rows_equal(
        identify_languages(create_documents_df(spark, []), empty_model), []
    )


def test_query_is_accurate_on_held_out_split(spark, larger_sample_dir):
    predictions = queries.language_predictions(spark, larger_sample_dir)
    rows = predictions.join(
        read_documents(spark, larger_sample_dir).drop("text"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.95 * len(is_correct)
