from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from colsift.llm import mixing
from colsift.llm.mixing import mix_documents, rake, with_tokens_and_topic
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    replace_random_words,
    generate_prose,
    words_of,
)
from tests.support.frames import sorted_rows

SCHEMA = "doc_id long, source string, lang string, topic int, n_tokens long"
TARGETS = {
    "source": {"web": 2, "books": 1, None: 1},
    "lang": {"en": 1, "fr": 1, "absent": 5},
    "topic": {0: 1, 1: 1, 2: 2},
}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(15)
    sources = rng.choices(["web", "books", None, "spam"], [6, 2, 1, 1], k=20_000)
    langs = [rng.choices(["en", "fr"], [3 if s == "web" else 1, 1])[0] for s in sources]
    pairs = enumerate(zip(sources, langs))
    return [
        (doc_id, *pair, rng.randrange(3), rng.randrange(200)) for doc_id, pair in pairs
    ]


def compute_shares(records, dimension, weight_col):
    totals = Counter()
    for row in records:
        totals[row[dimension]] += row.n_tokens * row[weight_col]
    return {
        level: amount / totals.total() for level, amount in totals.items() if amount
    }


def test_expected_and_sampled_marginals_are_within_tolerance(spark, rows):
    docs = documents(spark, rows, SCHEMA)
    mixture = rake(docs, TARGETS, keep_share=0.33)
    result = mixture.draw(docs).collect()
    assert mixture.error < 1e-3
    assert max(row.probability for row in result) == 1
    target_shares = {
        "source": {"web": 0.5, "books": 0.25, None: 0.25},
        "lang": {"en": 0.5, "fr": 0.5},
        "topic": {0: 0.25, 1: 0.25, 2: 0.5},
    }
    for dimension, expected in target_shares.items():
        assert compute_shares(result, dimension, "probability") == pytest.approx(
            expected, abs=1e-3
        )
        assert compute_shares(result, dimension, "sampled") == pytest.approx(
            expected, abs=0.02
        )
    assert set(mixture.draw(docs.repartition(5)).collect()) == set(result)
    assert_extra_columns_preserved(mixture.draw(docs))


@pytest.mark.parametrize("max_local_cells", [0, 1000])
def test_probabilities_match_reference_raking(
    spark, monkeypatch, rows, max_local_cells
):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_ROWS", max_local_cells)
    sources = ["web", "books", None, "spam"]
    langs = ["en", "fr"]
    tokens = np.zeros((4, 2))
    for _, source, lang, _, n_tokens in rows:
        tokens[sources.index(source), langs.index(lang)] += n_tokens
    fitted = tokens.copy()
    for axis in [0, 1] * 50:
        target = np.sqrt(tokens.sum(axis, keepdims=True))
        fitted *= (
            0.2 * tokens.sum() * target / target.sum() / fitted.sum(axis, keepdims=True)
        )
    docs = documents(spark, rows, SCHEMA)
    result = rake(docs, {"source": 0.5, "lang": 0.5}, keep_share=0.2).draw(docs)
    for source, lang, probability in set(
        sorted_rows(result, "source", "lang", "probability")
    ):
        expected = (fitted / tokens)[sources.index(source), langs.index(lang)]
        assert probability == pytest.approx(expected, rel=2e-3)


def test_small_levels_are_fully_sampled_and_shortfall_is_redistributed(spark):
    rows = [
        (1, "big", "en", 0, 900),
        (2, "small", "en", 0, 100),
        (3, "middle", "en", 0, 500),
    ]
    docs = documents(spark, rows, SCHEMA)
    mixture = rake(docs, {"source": 0.0}, keep_share=0.9)
    result = sorted_rows(mixture.draw(docs), "doc_id", "probability")
    assert [p for _, p in result] == pytest.approx([750 / 900, 1, 1])
    assert mixture.shortfall == {"source": 350}


@pytest.mark.parametrize("max_local_cells", [0, 1000])
def test_token_budget_is_met_with_single_document_level(
    spark, monkeypatch, caplog, rows, max_local_cells
):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_ROWS", max_local_cells)
    docs = documents(spark, [*rows, (-1, "web", None, 0, 100)], SCHEMA)
    mixture = rake(docs)
    result = sorted_rows(mixture.draw(docs), "doc_id", "n_tokens", "probability")
    _, n_tokens, probabilities = zip(*result)
    assert np.average(probabilities, weights=n_tokens) == pytest.approx(0.5, rel=1e-3)
    assert probabilities[0] == 1 and mixture.error < 1e-3
    assert [name for name, tokens in mixture.shortfall.items() if tokens] == ["lang"]
    assert "levels of lang are taken whole" in caplog.text


def test_levels_without_weights_are_excluded_even_when_under_budget(spark, caplog):
    rows = [
        (1, "web", "en", 0, 100),
        (2, "web", "fr", 0, 10),
        (3, "spam", "fr", 0, 890),
    ]
    docs = documents(spark, rows, SCHEMA)
    result = rake(docs, {"source": {"web": 1}, "lang": 0.7}).draw(docs)
    assert sorted_rows(result, "doc_id", "probability") == [(1, 1), (2, 1), (3, 0)]
    assert "only 110 of 500 tokens" in caplog.text


def test_conflicting_targets_are_reported(spark, caplog):
    rows = [(1, "a", "en", 0, 100), (2, "b", "fr", 0, 100), (3, "b", "fr", 0, None)]
    targets = {"source": {"a": 3, "b": 1}, "lang": {"en": 1, "fr": 3}}
    assert rake(documents(spark, rows, SCHEMA), targets, max_sweeps=4).error > 0.5
    assert "cannot all be met" in caplog.text


def test_similar_texts_share_a_topic(spark):
    rng = random.Random(16)
    originals = [generate_prose(rng, 400) for _ in range(60)]
    texts = [
        *originals,
        *(replace_random_words(rng, text, 2) for text in originals),
        *EDGE_CASE_TEXTS,
    ]
    tagged = with_tokens_and_topic(documents(spark, enumerate(texts)))
    _, n_tokens, topics = zip(*sorted_rows(tagged, "doc_id", "n_tokens", "topic"))
    assert list(n_tokens) == [len(words_of(text)) for text in texts]
    assert set(topics) == set(range(8))
    assert sum(a == b for a, b in zip(topics[:60], topics[60:])) > 45


def test_sampled_documents_are_unchanged(spark):
    rng = random.Random(17)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 30_000),
        *(generate_prose(rng, 300) for _ in range(300)),
    ]
    rows = [
        (i or None, text, ["a", None][i % 2], "en", "own")
        for i, text in enumerate(texts)
    ]
    schema = "doc_id long, text string, source string, lang string, topic string"
    docs = documents(spark, rows * 2, schema)
    sampled = Counter(mix_documents(docs).collect())
    assert set() < set(sampled) < set(docs.collect())
    assert set(sampled.values()) == {2}
    assert mix_documents(documents(spark, [], schema)).collect() == []
