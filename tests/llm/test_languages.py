import random

import pytest

from seriesmart.llm import jobs
from seriesmart.llm.languages import fit_languages, identify_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_input_rows,
    random_words,
    with_conflicting_columns,
)
from tests.support import collect_rows

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi nu pe ra",
    "bb": "sch ung ter ka ein ber",
    "cc": "ño qué ra dí lo ez",
}


def make_multilingual_text(rng, **lengths):
    return " ".join(
        word
        for lang, n in lengths.items()
        for word in random_words(rng, n, SYLLABLES[lang])
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    langs = [*["aa"] * 40, *["bb", "cc"] * 8]
    texts = [
        *(make_multilingual_text(rng, **{lang: 200}) for lang in langs),
        "no label",
        None,
        "123",
    ]
    return fit_languages(
        with_conflicting_columns(
            make_documents(spark, texts, lang=[*langs, None, "aa", "digits"])
        )
    )


def test_detects_languages_and_proportions_in_mixed_text(spark, model):
    rng = random.Random(2)
    expected = [{"bb": 100}, {"aa": 70, "cc": 30}, {"cc": 50, "bb": 30, "aa": 20}]
    result = identify_languages(
        make_documents(spark, [make_multilingual_text(rng, **mix) for mix in expected]),
        model,
    )
    for row, lengths in zip(result.orderBy("doc_id").collect(), expected, strict=True):
        assert [entry.lang for entry in row.languages] == list(lengths)
        assert row.lang_pred == row.languages[0].lang
        assert [100 * entry.share for entry in row.languages] == pytest.approx(
            [*lengths.values()], abs=8
        )


def test_penalty_controls_detection_of_short_foreign_spans(spark, model):
    docs = make_documents(
        spark, [make_multilingual_text(random.Random(3), aa=200, bb=5)]
    )
    language_counts = [
        len(identify_languages(docs, model, penalty).first().languages)
        for penalty in (2, 30)
    ]
    assert language_counts == [2, 1]


def test_long_text_is_not_truncated(spark, model):
    docs = make_documents(
        spark, [make_multilingual_text(random.Random(4), aa=50_000, bb=200_000)]
    )
    assert identify_languages(docs, model).first().lang_pred == "bb"


def test_texts_without_letters_are_undetermined(spark, model):
    result = identify_languages(
        with_conflicting_columns(
            make_documents(spark, EDGE_CASE_TEXTS, score=EDGE_CASE_TEXTS)
        ),
        model,
    )
    rows = collect_rows(result, "doc_id", "lang_pred", "score")
    assert model.languages == ("aa", "bb", "cc")
    assert [row[1:] for row in rows[:5]] == [("und", 0.0)] * 5
    assert all(
        lang in model.languages and 0 < score <= 1 for _, lang, score in rows[5:]
    )


def test_language_is_undetermined_without_training_labels(spark):
    docs = make_documents(spark, ["some words"], lang=[None])
    assert identify_languages(docs, fit_languages(docs)).first().lang_pred == "und"


@pytest.mark.parametrize("data", ["medium", "odd"])
def test_held_out_accuracy(spark, data_dirs, data):
    docs = read_input_rows(data_dirs[data], "documents")
    labels = {doc["doc_id"]: doc["lang"] for doc in docs if doc["lang"] and doc["text"]}
    predictions = jobs.document_languages(spark, data_dirs[data]).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id]
        for row in predictions
        if row.held_out and row.doc_id in labels
    ]
    assert (
        len(predictions) == len(docs)
        and sum(is_correct) >= 0.98 * len(is_correct) > 150
    )
