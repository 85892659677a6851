"""Test the lattice against brute-force segmentation, and the language model for held-out accuracy."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sparkmarts.llm import language, queries
from sparkmarts.llm.language import (
    filter_by_language,
    train_language_model,
    with_language,
)
from sparkmarts.llm.lattice import Lattice, Vocabulary
from tests.comparing import assert_same_rows, rows
from tests.llm.corpora import make_corpus_df, read_rows, write_corpus

VOCABULARY = Vocabulary([b"ab", b"ba", b"aba", b"abab", b"bbb", b" a"])


def iter_segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(VOCABULARY.pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest] for rest in iter_segmentations(word[len(piece) :])
            )


def is_held_out(doc_id):
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_lattice_sums_over_all_segmentations():
    words = [b"a", b"ababab", b" abbba", b"\xff\0b", b"babababa"]
    weights = np.array([1, 2, 3, 4, 5])
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(VOCABULARY)), 2).T
    lattice = Lattice(pa.array(words), VOCABULARY)
    expected_counts = np.zeros(len(VOCABULARY))
    likelihoods = np.array(
        [
            sum(probabilities[path].prod(axis=0) for path in iter_segmentations(word))
            for word in words
        ]
    )
    for word, weight, likelihood in zip(words, weights, likelihoods[:, 0]):
        for path in iter_segmentations(word):
            np.add.at(
                expected_counts,
                path,
                weight * probabilities[path, 0].prod() / likelihood,
            )
    assert lattice.log_likelihoods(np.log(probabilities)) == pytest.approx(
        np.log(likelihoods)
    )
    assert lattice.expected_counts(
        np.log(probabilities[:, 0]), weights
    ) == pytest.approx(expected_counts)


def test_predicts_trained_language_unless_text_has_no_letters(spark, corpus):
    docs = read_rows(corpus, "documents")
    result = rows(queries.document_languages(spark, corpus))
    expected = Counter(
        (doc_id, is_held_out(doc_id), not any(map(str.isalpha, text or "")))
        for doc_id, text, *_ in docs
    )
    assert (
        Counter(
            (doc_id, held_out, pred == "und") for doc_id, held_out, pred, _ in result
        )
        == expected
    )
    train_langs = {lang for doc_id, _, lang, *_ in docs if is_held_out(doc_id) is False}
    assert all(
        score == 0 if pred == "und" else pred in train_langs and 0 < score <= 1
        for *_, pred, score in result
    )


def test_held_out_accuracy(spark, large_data):
    labels = dict(read_rows(large_data, "documents", "doc_id", "lang"))
    predictions = rows(
        queries.document_languages(spark, large_data)
        .filter("held_out")
        .select("doc_id", "lang_pred")
    )
    assert (
        sum(labels[doc_id] == pred for doc_id, pred in predictions)
        >= 0.98 * len(predictions)
        > 1000
    )


def test_held_out_labels_and_sources_do_not_affect_predictions(
    spark, sample_data, tmp_path
):
    docs = read_rows(sample_data, "documents")
    masked_docs = [
        (doc_id, text, "xx" if is_held_out(doc_id) else lang)
        for doc_id, text, lang, *_ in docs
    ]
    original_df, masked_df = (
        queries.document_languages(spark, path).selectExpr(
            "doc_id", "lang_pred", "round(score, 3) AS score"
        )
        for path in (sample_data, write_corpus(tmp_path, documents=masked_docs))
    )
    assert_same_rows(original_df, masked_df)


def test_scores_full_text_breaks_ties_by_name_and_filters_low_confidence(spark):
    examples = [
        (1, "bbb bbb", "bee"),
        (2, "aaa aaa", "ay"),
        (3, "aaa aaa", "aye"),
        (4, "aaa aaa", "ayy"),
        (5, "c"),
    ]
    model = train_language_model(
        make_corpus_df(spark, "documents", examples), VOCABULARY
    )
    docs_df = make_corpus_df(
        spark,
        "documents",
        enumerate(["aaa " * 2000 + "bbb " * 9000, "b" * 5000, "aaa " * 9, "12"]),
    )
    predictions = rows(with_language(docs_df, model).select("lang_pred", "score"))
    assert predictions == [
        ("bee", 1),
        ("bee", 1),
        ("ay", pytest.approx(1 / 3)),
        ("und", 0),
    ]
    assert rows(filter_by_language(docs_df, model)) == rows(docs_df)[:2]
    assert (
        rows(filter_by_language(docs_df, model, min_score=0, languages=["ay"]))
        == rows(docs_df)[2:3]
    )
    assert all(
        math.isclose(total, 1) for total in np.exp(model.log_probabilities).sum(axis=0)
    )


def test_model_without_labelled_examples_predicts_undetermined(spark):
    docs_df = make_corpus_df(spark, "documents", [(1, "unlabelled")])
    model = train_language_model(docs_df, VOCABULARY)
    assert rows(with_language(docs_df, model).select("lang_pred", "score")) == [
        ("und", 0)
    ]
    assert filter_by_language(docs_df, model).isEmpty()


def test_rejects_model_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_MODEL_BYTES", 8 * len(VOCABULARY))
    with pytest.raises(ValueError, match="at most 1 languages"):
        train_language_model(
            make_corpus_df(spark, "documents", [(1, "a", "x"), (2, "b", "y")]),
            VOCABULARY,
        )
