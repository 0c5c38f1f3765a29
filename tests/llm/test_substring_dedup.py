from __future__ import annotations

import random
from collections import Counter

import pytest

from colsift.llm.common import exchange, postings
from colsift.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    replace_random_words,
    brute_force_substring_dedup,
    generate_prose,
    words_of,
)


def assert_matches_brute_force(spark, rows, window_size):
    result = remove_repeated_passages(documents(spark, rows), window_size)
    actual = Counter(
        (row.doc_id, row.n_words, row.n_removed, *words_of(row.kept_text))
        for row in result.collect()
    )
    expected = Counter(
        (
            doc_id,
            len(words_of(text)),
            len(words_of(text)) - len(kept_words),
            *kept_words,
        )
        for (doc_id, text), kept_words in zip(
            rows, brute_force_substring_dedup(rows, window_size)
        )
    )
    assert actual == expected
    return result


def test_dedup_matches_brute_force_on_duplicates_and_edge_cases(spark):
    rng = random.Random(1)
    passage = generate_prose(rng, 70)
    long_text = generate_prose(rng, 60_000)
    texts = [
        f"{generate_prose(rng, rng.randint(0, 90))} {passage} {generate_prose(rng, 20)}"
        for _ in range(40)
    ]
    texts += [replace_random_words(rng, text, 3) for text in texts[:10]] + [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 500),
        "again " * 300,
        "again " * 13,
        "again " * 12,
    ]
    ids = rng.sample(range(-50, 50), len(texts) - 2) + [-(2**63), 2**63 - 1]
    rows = list(zip(ids, texts))
    rows += [
        rows[0],
        (ids[1], "too short"),
        (ids[2], long_text),
        (None, passage),
        (None, passage),
    ]
    assert_extra_columns_preserved(assert_matches_brute_force(spark, rows, 13))


@pytest.mark.parametrize("max_hot", [0, 20, 10_000])
def test_finds_windows_across_factor_boundaries(spark, monkeypatch, max_hot):
    # A three-word vocabulary makes short matches overlap in every possible way.
    monkeypatch.setattr(postings, "MAX_HOT_FINGERPRINTS", max_hot)
    monkeypatch.setattr(exchange, "BUCKET_RECORDS", 200)
    rng = random.Random(max_hot)
    texts = [" ".join(rng.choices("abc", k=rng.randint(1, 200))) for _ in range(60)]
    assert_matches_brute_force(spark, list(zip(rng.sample(range(60), 60), texts)), 7)


def test_large_corpus_shuffles_one_third_of_windows_per_pass(spark, monkeypatch):
    shuffle_counts = []
    original_reduce = exchange.Exchange.reduce

    def spy_reduce(self, packets, compute, schema):
        shuffle_counts.append(packets.selectExpr("sum(length(f0)) div 8").first()[0])
        return original_reduce(self, packets, compute, schema)

    monkeypatch.setattr(exchange.Exchange, "reduce", spy_reduce)
    monkeypatch.setattr(postings, "PASS_POSTINGS", 1000)
    rng = random.Random(3)
    passage = generate_prose(rng, 13)
    texts = [
        f"{generate_prose(rng, 100)} {passage} {generate_prose(rng, 100)}"
        for _ in range(40)
    ]
    texts += [replace_random_words(rng, text, 10) for text in texts[:10]] + texts[:5]
    assert_matches_brute_force(spark, list(zip(rng.sample(range(55), 55), texts)), 13)
    n_windows = sum(len(words_of(text)) - 12 for text in texts)
    assert sum(shuffle_counts[0::2]) == n_windows
    assert max(shuffle_counts) < 0.4 * n_windows


def test_reports_duplicate_spans_and_preserves_whitespace(spark):
    rows = [(1, "a b c d", "old"), (2, "Title\n\nb c\td then\nmore a b c", "old")]
    docs = documents(spark, rows, "number int, body string, KEPT_TEXT string")
    result = remove_repeated_passages(docs, 3, id_col="number", text_col="body")
    first, second = result.orderBy("number").collect()
    assert (first.kept_text, first.duplicate_spans) == ("a b c d", [])
    assert second.kept_text == "Title\n\nthen\nmore "
    assert [tuple(span) for span in second.duplicate_spans] == [(1, 4), (6, 9)]


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
