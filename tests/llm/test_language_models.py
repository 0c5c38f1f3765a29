from __future__ import annotations

import random
from collections import Counter
from itertools import product
from math import exp, isfinite, log2, log10

import numpy as np
import pytest

from colsift.llm.bit_mixer import GatedMixer
from colsift.llm.context_mixing import MAX_ORDER, ContextMixingModel, fit_context_mixing
from colsift.llm.unigram import unigram_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_prose,
    words_of,
)

# A synthetic word has 1-4 two-byte syllables (mean 2.5), each drawn from 20, plus a separator.
SEPARATOR_BITS = -(20 / 22) * log2(20 / 22) - (2 / 22) * log2(1 / 22)
PROSE_ENTROPY = (2 + 2.5 * log2(20) + SEPARATOR_BITS) / (5 + 24 / 22)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(6)
    texts = [*EDGE_CASE_TEXTS[:5], *(generate_prose(rng, 300) for _ in range(200))]
    return fit_context_mixing(documents(spark, enumerate(texts)), table_bits=20)


def scores(spark, model, texts):
    return sorted(model.score(documents(spark, enumerate(texts))).collect())


def test_bits_per_byte_is_low_for_held_out_prose_and_high_for_noise(spark, model):
    rng = random.Random(7)
    text = generate_prose(rng, 2000)
    held_out, shuffled = scores(
        spark, model, [text, "".join(rng.sample(text, len(text)))]
    )
    assert PROSE_ENTROPY < held_out.bits_per_byte < 1.05 * PROSE_ENTROPY
    assert shuffled.bits_per_byte > 4
    untrained = ContextMixingModel(model.predictors, GatedMixer(MAX_ORDER).parameters)
    assert held_out.bits < scores(spark, untrained, [text])[0].bits


def test_final_mixer_adapts_within_document(spark, model):
    out_of_domain = "zyx wq 0123 " * 10
    short, long = scores(spark, model, [out_of_domain, out_of_domain * 50])
    assert long.bits_per_byte < 8 < short.bits_per_byte


def test_scores_match_bitwise_reference_coder(spark, model):
    text = generate_prose(random.Random(10), 60) + " 0123456789" * 20
    predictors = model.predictors.value
    mixer = GatedMixer(MAX_ORDER, model.mixer_parameters)
    data = b"\xfe" * MAX_ORDER + text.encode() + b"\xff"
    weights = np.array([1.0, 0, 0])
    gradient = np.zeros(3)
    bits = 0.0
    for i in range(len(data) - MAX_ORDER):
        ngram = int.from_bytes(data[i : i + MAX_ORDER + 1], "little")
        evidence = predictors.evidence(np.array([ngram]))
        (first, second), refined = mixer.logits(evidence)
        mixer_inputs = np.column_stack([refined, first - second, evidence.inputs[0]])
        for bit, inputs in zip(f"{data[i + MAX_ORDER]:08b}", mixer_inputs):
            p_one = 1 / (1 + exp(-weights @ inputs))
            bits -= log2(p_one if bit == "1" else 1 - p_one)
            gradient += (int(bit) - p_one) * inputs
        if i % 128 == 127:
            weights = weights + np.clip(0.0003 * gradient, -0.1, 0.1)
            gradient = np.zeros(3)
    assert scores(spark, model, [text])[0].bits == pytest.approx(bits, rel=1e-4)


def test_probabilities_of_all_texts_sum_to_at_most_one(spark):
    texts = ["".join(letters) for n in range(4) for letters in product("ab", repeat=n)]
    small_model = fit_context_mixing(
        documents(spark, enumerate(texts * 200)), table_bits=16
    )
    assert (
        0.8 < sum(2**-row.bits for row in scores(spark, small_model, texts)) <= 1.0001
    )


def test_score_depends_only_on_document_text(spark, model):
    rng = random.Random(8)
    text = generate_prose(rng, 500)
    long_text = generate_prose(rng, 2000) * 500
    (single,) = scores(spark, model, [text])
    upper = text.upper().replace("É", "é")
    batch = scores(spark, model, [*EDGE_CASE_TEXTS, text, long_text, upper])
    assert [batch[-3].bits, batch[-1].bits] == pytest.approx(
        [single.bits] * 2, rel=1e-6
    )
    assert batch[-2].n_bytes == len(long_text.encode()) + 1
    assert PROSE_ENTROPY < batch[-2].bits_per_byte < 1.05 * PROSE_ENTROPY
    assert (batch[0].n_bytes, batch[0].bits) == (1, batch[1].bits)
    assert all(isfinite(row.bits) and row.bits > 0 for row in batch)
    assert_extra_columns_preserved(model.score(documents(spark, [(None, text)])))


def test_untrained_model_scores_eight_bits_per_byte(spark):
    untrained = fit_context_mixing(documents(spark, []), table_bits=8)
    assert scores(spark, untrained, ["some text"])[0].bits_per_byte == pytest.approx(
        8, rel=1e-4
    )
    assert scores(spark, untrained, []) == []


@pytest.mark.parametrize(
    ("max_common_words", "n_training"), [(30, 25), (10_000, 25), (30, 0)]
)
def test_unigram_scores_match_brute_force(spark, max_common_words, n_training):
    rng = random.Random(9)
    texts = [*EDGE_CASE_TEXTS, *(generate_prose(rng, 80).title() for _ in range(30))]
    rows = [
        (None if i % 9 == 0 else i // 2, text, text) for i, text in enumerate(texts * 2)
    ]
    schema = "doc_id long, text string, original string"
    docs = documents(spark, rows, schema)
    training = documents(spark, rows[:n_training], schema)
    counts = Counter(
        t for text in texts[:n_training] for t in [*words_of(text, True), None]
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    result = unigram_scores(docs, training, max_common_words=max_common_words).collect()
    assert len(result) == len(rows)
    for row in result:
        token_counts = [
            counts[token] for token in [*words_of(row.original, True), None]
        ]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row.train_tokens == counts.total()
        assert row.base_score == pytest.approx(
            sum(log10((n + 0.1) / total) for n in token_counts)
        )
