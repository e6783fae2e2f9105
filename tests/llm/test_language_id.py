"""Tests for forward-backward against brute force, and for the fitted model on held-out and code-switched text."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.support import DOCS_SCHEMA
from topicloom.llm.crf import forward_backward
from topicloom.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from topicloom.llm.plans import language_id, read_corpus_table

# Syllables of three synthetic languages, which all share the word "so".
SYLLABLES = {"aa": "ka ri mo tan", "bb": "zu pé lix vo", "cc": "ще да ну бо"}
LABELLED_SCHEMA = f"{DOCS_SCHEMA}, lang string"


def generate_text(lang: str, seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "so" if i % 5 == 2 else "".join(rng.choices(syllables, k=3))
        for i in range(n_words)
    )


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (n, generate_text(lang, n, 300), lang)
        for n, lang in enumerate([*SYLLABLES] * 40)
    ]
    return spark.createDataFrame(
        rows + [(None, None, "dd"), (1, "42", "dd"), (2, "unlabelled", None)],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training, documents_per_language=30)


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 2, 2, 7, 8, 11])
    scores = rng.normal(size=(11, 3))
    transitions = rng.normal(size=(3, 3))
    expected_marginals = np.zeros((11, 3))
    expected_counts = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        positions = np.arange(start, end)
        paths = [
            np.array(path, int) for path in product(range(3), repeat=len(positions))
        ]
        weights = np.exp(
            [
                scores[positions, path].sum() + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            expected_marginals[positions, path] += probability
            np.add.at(expected_counts, (path[:-1], path[1:]), probability)
    marginals, transition_counts = forward_backward(scores, offsets, transitions)
    assert np.allclose(marginals, expected_marginals) and np.allclose(
        transition_counts, expected_counts
    )


def test_detects_code_switching_and_labels_shared_word_from_context(spark, model):
    text = " ".join(
        [
            generate_text("aa", 500, 10),
            generate_text("cc", 501, 30),
            generate_text("bb", 502, 20),
        ]
    )
    prediction = identify_languages(
        spark.createDataFrame([(1, text)], DOCS_SCHEMA), model
    ).first()
    assert [tuple(segment) for segment in prediction.segments] == [
        ("aa", 0, 10),
        ("cc", 10, 40),
        ("bb", 40, 60),
    ]
    assert prediction.lang_pred == "cc" and prediction.score == pytest.approx(
        0.5, abs=0.03
    )


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, model
):
    long_text = f"{generate_text('aa', 1, 20_000)} {generate_text('bb', 2, 30_000)}"
    texts = [None, "", " 12 … 😀 !", generate_text("cc", 3, 5).upper(), long_text]
    predictions = sorted(
        identify_languages(
            spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA), model
        ).collect()
    )
    assert [row.lang_pred for row in predictions] == ["und", "und", "und", "cc", "bb"]
    assert [(row.score, row.segments) for row in predictions[:3]] == [(0, [])] * 3


def test_labels_all_rows_when_partition_exceeds_batch_size(spark, model):
    docs = spark.createDataFrame(
        [(n, generate_text(lang, n, 900), lang) for n, lang in enumerate(SYLLABLES)],
        LABELLED_SCHEMA,
    )
    replicated_docs = docs.coalesce(1).selectExpr("*", "explode(sequence(1, 300))")
    assert (
        identify_languages(replicated_docs, model)
        .filter("lang_pred = lang AND score > 0.99")
        .count()
        == 900
    )


def test_fit_is_independent_of_partitioning(training, model):
    refitted = fit_language_model(training.repartition(3), documents_per_language=30)
    assert refitted.languages == ["aa", "bb", "cc"] and np.array_equal(
        refitted.weights, model.weights
    )


@pytest.mark.parametrize("learned", [True, False])
def test_save_and_load_preserve_predictions(spark, tmp_path, training, model, learned):
    fitted = model if learned else fit_language_model(training.limit(0))
    path = str(tmp_path / "model")
    fitted.save(spark, path)
    loaded = LanguageModel.load(spark, path)
    assert (
        identify_languages(training, loaded).collect()
        == identify_languages(training, fitted).collect()
    )


def test_model_fitted_without_labels_predicts_undetermined(spark):
    docs = spark.createDataFrame([(1, "some words", None)], LABELLED_SCHEMA)
    assert identify_languages(docs, fit_language_model(docs)).first().lang_pred == "und"


def test_accuracy_on_held_out_documents(spark, sample_source):
    predictions = language_id(spark, sample_source).filter("held_out")
    rows = predictions.join(
        read_corpus_table(spark, sample_source, "documents").select("doc_id", "lang"),
        "doc_id",
    ).collect()
    assert len(rows) > 250 and sum(
        row.lang_pred == row.lang for row in rows
    ) >= 0.98 * len(rows)
