from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from colsift.frames import create_local_df
from colsift.llm.common import steps
from colsift.llm.quality_outliers import evaluate_quality
from colsift.llm.robust_scatter import chi_square_quantile, fit_mcd
from colsift.llm.text_statistics import STATISTICS, with_text_statistics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_prose,
    words_of,
)
from tests.support.frames import executed_plan, sorted_rows


def statistics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines),
        n_dup_lines,
        len(repeated),
    )


def test_statistics_match_brute_force_without_python_udf_or_shuffle(spark):
    rng = random.Random(11)
    texts = [*EDGE_CASE_TEXTS, "a a a a", "a b", generate_prose(rng, 20_000) * 5]
    texts += ["".join(rng.choices("ab#<😀  \n\r", k=80)) for _ in range(100)]
    stats_df = with_text_statistics(documents(spark, enumerate(texts)))
    expected = [(i, *statistics(text)) for i, text in enumerate(texts)]
    assert sorted_rows(stats_df, "doc_id", *STATISTICS) == expected
    assert not re.search(
        "Python|Arrow|Exchange", executed_plan(stats_df.filter("doc_id < 5"))
    )


def test_mcd_is_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(12)
    covariance = np.array([[1, 0.8, 0], [0.8, 1, 0.2], [0, 0.2, 4]])
    rows = []
    for group, centre in enumerate([np.zeros(3), np.array([10, -5, 3])]):
        inliers = rng.multivariate_normal(centre, covariance, 4000)
        # These outliers violate the correlation without being extreme in any single dimension.
        outliers = centre + [2, -2, 0] + 0.3 * rng.standard_normal((1000, 3))
        rows += [(group, point.tolist()) for point in (*inliers, *outliers)]
    points = create_local_df(
        spark, [*rows, (2, [0.0] * 3)], "group long, point array<double>"
    )
    estimates = dict(fit_mcd(points, [1e-3] * 3, min_points=10).collect())
    assert set(estimates) == {0, 1}
    assert estimates[1].centre == pytest.approx([10, -5, 3], abs=0.12)
    precision = np.linalg.inv(covariance)[np.triu_indices(3)]
    assert estimates[0].precision == pytest.approx(precision, rel=0.15, abs=0.05)


def test_chi_square_quantiles():
    assert chi_square_quantile(0.975, 4) == pytest.approx(11.143287)
    assert chi_square_quantile(1 - 1e-6, 2) == pytest.approx(-2 * np.log(1e-6))


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_outliers_are_detected_per_source(spark, monkeypatch, max_broadcast_rows):
    monkeypatch.setattr(steps, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    rng = random.Random(13)

    def make_table_text():
        return " | ".join(words_of(generate_prose(rng, 150)))

    cases = [("en", "web", generate_prose(rng, 200), True) for _ in range(80)]
    cases += [("en", "web", make_table_text(), False) for _ in range(10)]
    cases += [cases[-1]] * 200
    cases += [(None, "tables", make_table_text(), True) for _ in range(60)]
    cases += [
        ("en", None, generate_prose(rng, 30_000), True),
        ("en", "tiny", make_table_text(), False),
    ]
    cases += [
        ("en", "web", text, False) for text in (*EDGE_CASE_TEXTS, "over and over " * 50)
    ]
    schema = "lang string, source string, text string, sound boolean, kept string"
    quality_df = evaluate_quality(
        documents(spark, [(*case, "old") for case in cases], schema)
    )
    results = quality_df.collect()
    assert len(results) == len(cases)
    assert all(row.kept == row.sound for row in results)
    assert sum(row.base_failed for row in results) == len(EDGE_CASE_TEXTS) + 1
    assert_extra_columns_preserved(quality_df)


def test_distinct_texts_with_equal_statistics_are_not_deduplicated(spark):
    rng = random.Random(26)
    # Synthetic data: clean texts that differ only in word order, and symbol-heavy noisy texts.
    vocabularies = [words_of(generate_prose(rng, 100 + i)) for i in range(20)]
    clean_texts = [
        " ".join(rng.sample(words, len(words))) for words in vocabularies * 25
    ]
    noisy_texts = [
        " | ".join(words_of(generate_prose(rng, 100 + i))) for i in range(50)
    ]
    rows = [
        ("en", "web", text, text not in noisy_texts)
        for text in clean_texts + noisy_texts
    ]
    schema = "lang string, source string, text string, sound boolean"
    results = sorted_rows(
        evaluate_quality(documents(spark, rows, schema)), "sound", "kept"
    )
    assert Counter(results) == {(True, True): 500, (False, False): 50}


def test_repetition_alone_rejects_a_document(spark):
    rng = random.Random(27)
    clean_texts = [generate_prose(rng, 200) for _ in range(80)]
    # Synthetic data: one page of mostly duplicate short lines, and one with 48% repeated words.
    menu_text = "\nclick\n".join(
        f"{generate_prose(rng, 25).replace('\n', ' ')}\nshare" for _ in range(20)
    )
    passage = generate_prose(rng, 48).replace("\n", " ")
    repetitive_text = f"{passage} {generate_prose(rng, 104)} {passage}"
    rows = [
        (i, "en", "web", text)
        for i, text in enumerate([menu_text, repetitive_text, *clean_texts])
    ]
    docs = documents(
        spark, rows, "doc_id long, lang string, source string, text string"
    )
    results = sorted_rows(evaluate_quality(docs), "doc_id", "base_failed", "kept")
    assert results == [(i, False, i >= 2) for i in range(len(rows))]


def test_only_base_rules_apply_with_too_few_documents(spark):
    schema = "lang string, source string, text string"
    rows = [
        ("en", "web", generate_prose(random.Random(14), n_words))
        for n_words in (49, 50)
    ]
    quality_df = evaluate_quality(documents(spark, rows, schema))
    results = sorted_rows(quality_df, "n_words", "distance", "kept")
    assert results == [(49, None, False), (50, None, True)]
    assert evaluate_quality(documents(spark, [], schema)).collect() == []
