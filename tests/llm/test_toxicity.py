from __future__ import annotations

import random

import numpy as np
import pytest

from colsift.frames import create_local_df
from colsift.llm.ordinal import SparseRows, fit_ordinal
from colsift.llm.toxicity import fit_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    replace_random_words,
    generate_prose,
    words_of,
)
from tests.support.frames import sorted_rows

# Nonsense words used as placeholders for abusive language.
INSULTS = ("Zorblax", "quuxwit!", "“snarfgob”", "BLYGGÖ")
LABELS_SCHEMA = "doc_id long, toxic int"
LABELLED_TEXTS_SCHEMA = "doc_id long, text string, toxic int"


def generate_graded_text(rng, grade):
    words = words_of(generate_prose(rng, 100)) + rng.choices(INSULTS, k=3 * grade)
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def graded():
    rng = random.Random(19)
    grades = rng.choices(range(4), [7, 1, 1, 1], k=600)
    return [
        (doc_id, generate_graded_text(rng, grade), grade)
        for doc_id, grade in enumerate(grades)
    ]


def test_regression_recovers_weights_and_thresholds():
    rng = np.random.default_rng(20)
    dense = rng.standard_normal((20_000, 3)) * (rng.random((20_000, 3)) < 0.5)
    weights = np.array([2, -1, 0])
    thresholds = np.array([-1, 0.5, 3])
    grades = 10 * np.searchsorted(
        thresholds, dense @ weights + rng.logistic(size=len(dense))
    )
    features = SparseRows(*np.nonzero(dense), dense[dense != 0], dense.shape)
    model = fit_ordinal(features, grades, penalty=0.1)
    assert model.weights == pytest.approx(weights, abs=0.08)
    assert model.thresholds == pytest.approx(thresholds, abs=0.08)
    assert model.grades.tolist() == [0, 10, 20, 30]
    assert model.probabilities(features).sum(axis=1) == pytest.approx(1)


@pytest.mark.parametrize("highest_label", [3, 1])
def test_predicts_grades_of_held_out_documents(spark, graded, highest_label):
    docs = documents(spark, graded, "doc_id long, text string, grade int")
    labels = [(doc_id, min(grade, highest_label)) for doc_id, _, grade in graded[:400]]
    labels += [*labels[:50], (None, 1), (401, None), (10**9, 1)]
    model = fit_toxicity(
        docs.union(docs.limit(20)), create_local_df(spark, labels, LABELS_SCHEMA)
    )
    held_out = model.score(docs.filter("doc_id >= 400")).collect()
    assert len(model.regression.thresholds) == 3
    assert all(row.toxic == (row.grade > 0) for row in held_out)
    assert (
        np.mean([abs(row.severity - row.grade) for row in held_out if row.grade]) < 0.4
    )


def test_model_fit_on_capped_label_sample_handles_edge_cases(spark, graded):
    rng = random.Random(21)
    docs = documents(spark, graded, LABELLED_TEXTS_SCHEMA)
    model = fit_toxicity(docs, docs, max_labelled=300)
    clean_text = generate_prose(rng, 50_000)
    texts = [*EDGE_CASE_TEXTS, clean_text, clean_text + " zorblax" * 1500]
    edge_case_docs = documents(
        spark, [(None, text, 7) for text in texts * 2], LABELLED_TEXTS_SCHEMA
    )
    assert [row.severity for row in model.score(edge_case_docs).collect()[:3]] == [
        0,
        0,
        0,
    ]
    filtered_df = model.drop_toxic(edge_case_docs)
    assert [(row.text, row.toxic) for row in filtered_df.collect()] == [
        (t, 7) for t in texts[:-1] * 2
    ]
    assert_extra_columns_preserved(filtered_df)


def test_duplicated_toxic_text_does_not_bias_benign_words(spark, graded):
    rng = random.Random(27)
    greeting = " good morning to you all"
    base_rows = [
        (doc_id, text + greeting * (doc_id % 3 == 0), grade)
        for doc_id, text, grade in graded
    ]
    toxic_text = generate_graded_text(rng, 2) + greeting
    duplicate_rows = [
        (i, replace_random_words(rng, toxic_text, i % 2), 2) for i in range(1000, 1400)
    ]
    docs = documents(spark, base_rows + duplicate_rows, LABELLED_TEXTS_SCHEMA)
    test_docs = documents(
        spark, enumerate([greeting * 20, "unseen " * 100, toxic_text])
    )
    greeting_row, neutral_row, toxic_row = sorted(
        fit_toxicity(docs, docs).score(test_docs).collect()
    )
    assert greeting_row.severity == pytest.approx(neutral_row.severity)
    assert toxic_row.toxic and not greeting_row.toxic


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)], [(2, 1)]])
def test_predicts_non_toxic_with_empty_or_single_class_labels(spark, labels):
    docs = documents(spark, enumerate(["fine", None, INSULTS[0]]))
    model = fit_toxicity(docs, create_local_df(spark, labels, LABELS_SCHEMA))
    assert sorted_rows(model.score(docs), "severity", "toxic") == [(0, False)] * 3
    assert model.score(documents(spark, [])).collect() == []
