"""Tests for lattice sums against brute-force segmentation, and for language ID on held-out documents."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.building import make_df, collect_sorted
from tests.llm.corpus import random_text
from tillroll.llm.language_id import train_language_model, with_language
from tillroll.llm.lattice import Lattice, Vocabulary
from tillroll.llm.queries import document_languages
from tillroll.llm.tokens import vocabulary_file
from tillroll.queries.inputs import load

VOCABULARY = Vocabulary([b" a", b"ab", b" aba", b"bab", "é".encode(), b"abbb"])
WORDS = ["a", "abab", "ababbbab", "éa", "\0"]
# Syllables for three synthetic languages, two of which share an alphabet.
SYLLABLES = {"aa": "ta ki ro ne", "bb": "at ik or en", "cc": "да ки ро 語"}


def segmentations(word: bytes) -> list[list[int]]:
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(VOCABULARY.pieces)
        if word.startswith(piece)
    ]
    return (
        [
            [piece_id, *rest]
            for piece_id, piece in prefixes
            for rest in segmentations(word[len(piece) :])
        ]
        if word
        else [[]]
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (random_text(seed, 40, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(10)
    ]
    training_docs = make_df(
        spark,
        [*rows, (None, "aa"), ("", "bb"), ("ta ki", None)],
        "text string, lang string",
    )
    return train_language_model(
        training_docs, vocabulary_file("byte_bpe_multi_50k.tiktoken")
    )


def test_forward_algorithm_sums_over_all_segmentations():
    probs = np.random.default_rng(0).random((len(VOCABULARY.pieces), 3))
    expected = [
        sum(probs[pieces].prod(axis=0) for pieces in segmentations(f" {word}".encode()))
        for word in WORDS
    ]
    np.testing.assert_allclose(
        Lattice(VOCABULARY, pa.array(WORDS)).log_likelihoods(np.log(probs)),
        np.log(expected),
    )


def test_expected_piece_counts_match_brute_force():
    probs = np.random.default_rng(1).random(len(VOCABULARY.pieces))
    expected = Counter()
    for word in WORDS:
        paths = segmentations(f" {word}".encode())
        for pieces in paths:
            for piece in pieces:
                expected[piece] += probs[pieces].prod() / sum(
                    probs[path].prod() for path in paths
                )
    lattice = Lattice(VOCABULARY, pa.array(WORDS))
    counts = np.bincount(
        lattice.piece, lattice.posteriors(np.log(probs)[lattice.piece])
    )
    assert {piece: counts[piece] for piece in np.flatnonzero(counts)} == pytest.approx(
        expected
    )


def test_piece_probabilities_sum_to_one_per_language(model):
    assert model.languages == ("aa", "bb", "cc")
    np.testing.assert_allclose(
        np.exp(model.log_probabilities.astype(float)).sum(axis=0), 1, rtol=1e-4
    )


def test_prediction_uses_full_text(spark, model):
    rows = [
        (random_text(99, 5, syllables).upper(), lang)
        for lang, syllables in SYLLABLES.items()
    ]
    rows.append(
        (
            random_text(1, 2000, SYLLABLES["aa"])
            + " "
            + random_text(2, 9000, SYLLABLES["bb"]),
            "bb",
        )
    )
    rows.append(
        ("ta" * 500 + random_text(3, 300_000, SYLLABLES["cc"]).replace(" ", ""), "cc")
    )
    predictions = with_language(make_df(spark, rows, "text string, lang string"), model)
    for lang, lang_pred, score in collect_sorted(
        predictions, "lang", "lang_pred", "score"
    ):
        assert lang_pred == lang and 0.9 < score <= 1


def test_texts_without_letters_are_undetermined(odd_docs, model):
    predictions = with_language(odd_docs, model)
    assert predictions.columns == odd_docs.columns
    assert collect_sorted(
        predictions.filter("lang_pred = 'und'"), "doc_id", "score"
    ) == [(0, 0.0), (1, 0.0), (2, 0.0), (7, 0.0)]
    assert predictions.filter(F.col("score").between(0, 1)).count() == odd_docs.count()


def test_model_trained_without_labels_predicts_undetermined(odd_docs, model):
    empty_model = train_language_model(
        odd_docs.filter("lang IS NULL"), model.vocabulary_file
    )
    assert collect_sorted(
        with_language(odd_docs, empty_model).select("lang_pred").distinct()
    ) == [("und",)]


def test_accuracy_on_held_out_documents(spark, medium_tables):
    predictions = document_languages(spark, medium_tables).join(
        load(spark, medium_tables, "documents"), "doc_id"
    )
    is_correct = [
        lang_pred == lang
        for lang_pred, lang in collect_sorted(
            predictions.filter("held_out"), "lang_pred", "lang"
        )
    ]
    assert len(is_correct) > 100 and np.mean(is_correct) > 0.98
