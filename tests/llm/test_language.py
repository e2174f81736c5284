"""Tests for language identification with a mixture model."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    SYLLABLES,
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    write_source,
)
from tillroll.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tillroll.llm.queries import document_languages, read_table

TRAINING_ROWS = [
    (seed, generate_text(seed, 300, lang), lang)
    for seed, lang in enumerate([*SYLLABLES] * 8)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (90, None, "dd"),
        (91, "123", "ee"),
        (92, "some words", None),
        (93, "x", "und"),
    ]
    return train_language_model(documents(spark, TRAINING_ROWS + invalid_rows))


def predict_languages(spark, model, *texts):
    return (
        identify_languages(documents(spark, enumerate(texts)), model)
        .sort("doc_id")
        .collect()
    )


def test_predicts_language_of_held_out_documents(spark, sample_corpus):
    labeled_df = read_table(spark, sample_corpus, "documents")
    held_out_df = (
        document_languages(spark, sample_corpus)
        .filter("held_out")
        .join(labeled_df, "doc_id")
    )
    accuracy_expr = F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))
    accuracy, count = held_out_df.agg(accuracy_expr, F.count("*")).first()
    assert accuracy >= 0.99 and 200 < count < 300


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = documents(spark, TRAINING_ROWS)
    docs = docs.withColumn(
        "lang", F.when(is_held_out, "secret").otherwise(F.col("lang"))
    )
    predictions_df = document_languages(spark, write_source(tmp_path, documents=docs))
    expected = [(doc_id, lang) for doc_id, _, lang in TRAINING_ROWS]
    assert to_sorted_tuples(
        predictions_df.select("doc_id", "lang_pred")
    ) == to_sorted_tuples(expected)


def test_training_ignores_rows_without_label_or_letters(model):
    assert model.languages == ["aa", "bb", "cc", "und"]


def test_estimates_language_proportions_in_multilingual_text(spark, model):
    monolingual, bilingual, trilingual = predict_languages(
        spark,
        model,
        generate_text(50, 500, "bb"),
        f"{generate_text(51, 140, 'cc')} {generate_text(52, 60, 'aa')}",
        f"{generate_text(53, 100, 'aa')} {generate_text(54, 250, 'bb')} {generate_text(55, 150, 'cc')}",
    )
    assert monolingual.languages == {"bb": 1.0}
    assert bilingual.languages == pytest.approx({"cc": 0.7, "aa": 0.3}, abs=0.02)
    assert trilingual.languages == pytest.approx(
        {"aa": 0.2, "bb": 0.5, "cc": 0.3}, abs=0.02
    )
    assert (bilingual.lang_pred, bilingual.score) == ("cc", bilingual.languages["cc"])


def test_single_foreign_word_does_not_add_a_language(spark, model):
    (prediction,) = predict_languages(
        spark, model, f"{generate_text(56, 300)} schungkeit"
    )
    assert prediction.languages == {"aa": 1.0}


def test_long_text_is_not_truncated(spark, model):
    (prediction,) = predict_languages(
        spark,
        model,
        f"{generate_text(57, 20_000, 'aa')} {generate_text(58, 30_000, 'bb')}",
    )
    assert (prediction.lang_pred, round(prediction.score, 1)) == ("bb", 0.6)


def test_unknown_script_predicts_known_language_with_zero_score(spark, model):
    (prediction,) = predict_languages(
        spark, model, "совершенно незнакомый язык без примеров"
    )
    assert (
        prediction.lang_pred in SYLLABLES
        and prediction.score == 0
        and prediction.languages == {"und": 1.0}
    )


def test_returns_prediction_for_every_edge_case_row(odd_docs, model):
    predictions = identify_languages(odd_docs, model).collect()
    assert to_sorted_tuples(row[:2] for row in predictions) == to_sorted_tuples(
        make_edge_case_rows()
    )
    for row in predictions:
        assert (row.lang_pred != "und") == any(map(str.isalpha, row.text or ""))
        assert 0 <= row.score <= 1 and row.key == "extra"


def test_filter_keeps_rows_in_requested_languages_unchanged(spark, odd_docs, model):
    filtered_df = filter_by_language(odd_docs, model)
    assert filtered_df.columns == odd_docs.columns
    assert to_sorted_tuples(filtered_df.select("doc_id", "text")) == to_sorted_tuples(
        make_edge_case_rows()[-7:]
    )
    single_language_df = filter_by_language(
        documents(spark, TRAINING_ROWS), model, wanted=["cc"]
    )
    assert [row.lang for row in single_language_df.collect()] == ["cc"] * 8


def test_predicts_undetermined_without_training_data(spark, no_docs):
    empty_model = train_language_model(no_docs)
    (prediction,) = predict_languages(spark, empty_model, "some words")
    assert (prediction.lang_pred, prediction.score) == ("und", 0)
    assert filter_by_language(no_docs, empty_model).collect() == []
