"""Tests for language identification, using synthetic languages and held-out accuracy."""

import random

import numpy as np
import pytest

from musterline.llm import language
from musterline.llm.queries import predicted_languages, read_table
from tests.llm.support import make_df, make_edge_case_documents, generate_text
from tests.support import to_multiset, to_sorted_rows

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiouy"]
LANGUAGES = {
    f"l{n}": " ".join(random.Random(n).sample(SYLLABLES, 14)) for n in range(9)
}


def generate_labeled_texts(seed, docs_per_language, num_words):
    return [
        (n * 100 + lang_index, generate_text((seed, n), num_words, syllables), lang)
        for n in range(docs_per_language)
        for lang_index, (lang, syllables) in enumerate(LANGUAGES.items())
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(1, "123", "digits"), (2, None, "l0"), (3, "unlabelled", None)]
    return language.fit_language_model(
        make_df(spark, generate_labeled_texts("train", 60, 40) + invalid_rows), 30
    )


@pytest.mark.parametrize(
    ("languages", "distance"), [(2, 1), (4, 4), (6, 16), (7, 10), (100, 15)]
)
def test_codewords_meet_minimum_hamming_distance(languages, distance):
    codewords = language.make_codewords(languages)
    hamming_distances = (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(languages, 1)
    ]
    assert hamming_distances.min() >= distance
    assert (np.ptp(codewords, axis=0) == 2).all()


def test_decoding_corrects_flipped_bits(model):
    margins = model.codewords.astype(float)
    margins[:, :4] *= -1
    assert language.decoding_losses(model, margins).argmin(axis=1).tolist() == list(
        range(9)
    )


def test_decoding_downweights_unreliable_bits_per_language():
    codewords = np.array([[1, 1, 1], [-1, -1, -1]])
    margins = np.array([[1.0, -0.8, -0.8]])
    for bit_weights, expected_index in (([1 / 3] * 3, 1), ([0.9, 0.05, 0.05], 0)):
        model = language.LanguageModel(
            ("a", "b"), codewords, None, np.array([bit_weights, [1 / 3] * 3])
        )
        assert language.decoding_losses(model, margins).argmin() == expected_index


def test_identifies_language_of_unseen_texts(spark, model):
    rows = generate_labeled_texts("test", 20, 6)
    noisy_rows = [(doc_id, f"{text.upper()}!! 42") for doc_id, text, _ in rows]
    predictions_df = language.identify_languages(make_df(spark, noisy_rows), model)
    assert model.languages == tuple(LANGUAGES)
    assert to_sorted_rows(predictions_df, "doc_id", "lang_pred") == sorted(
        (doc_id, lang) for doc_id, _, lang in rows
    )
    assert to_multiset(
        predictions_df.selectExpr("ambiguous", "score BETWEEN 0.5 AND 1")
    ) == {(False, True): 180}


def test_rejects_texts_without_letters_or_in_unknown_language(spark, model):
    docs_df = make_df(
        spark,
        enumerate(
            [None, "", "1 + 2 \u0301", "ж", generate_text(0, 30, LANGUAGES["l4"])]
        ),
    )
    predictions = to_sorted_rows(language.identify_languages(docs_df, model))
    assert predictions[:3] == [(n, "und", 0.0, 0.0, True) for n in range(3)]
    assert predictions[3][1] in LANGUAGES and predictions[3][4]
    assert to_multiset(
        language.drop_ambiguous_documents(docs_df, model)
    ) == to_multiset(docs_df.where("doc_id = 4"))


def test_long_text_is_not_classified_by_prefix_alone(spark, model):
    text = f"{generate_text(0, 2000, LANGUAGES['l1'])} {generate_text(0, 200_000, LANGUAGES['l2'])}"
    assert (
        language.identify_languages(make_df(spark, [(1, text)]), model)
        .first()
        .lang_pred
        == "l2"
    )


def test_single_language_and_empty_models_handle_edge_cases(spark):
    edge_case_df = make_df(spark, make_edge_case_documents())
    empty_df = make_df(spark, [])
    predictions_df = language.identify_languages(
        edge_case_df, language.fit_language_model(edge_case_df)
    )
    assert to_multiset(predictions_df, "lang_pred", "score") == {
        ("xx", 1.0): 10,
        ("und", 0.0): 5,
    }
    empty_model = language.fit_language_model(empty_df)
    assert to_multiset(
        language.identify_languages(edge_case_df, empty_model), "lang_pred"
    ) == {("und",): 15}
    assert language.drop_ambiguous_documents(edge_case_df, empty_model).count() == 10
    assert language.identify_languages(empty_df, empty_model).isEmpty()


def test_held_out_accuracy_on_corpus(spark, medium_export):
    docs_df = read_table(spark, medium_export, "documents")
    held_out_df = (
        predicted_languages(spark, medium_export)
        .where("held_out")
        .join(docs_df, "doc_id")
    )
    metrics_df = held_out_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(int(ambiguous))"
    )
    accuracy, ambiguous_rate = metrics_df.first()
    assert accuracy >= 0.97 and ambiguous_rate <= 0.02
