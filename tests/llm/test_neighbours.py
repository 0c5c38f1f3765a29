from __future__ import annotations

import numpy as np
import pytest

from colsift.llm import neighbours
from colsift.llm.neighbours import Quantizer, build_index
from tests.llm.corpus import documents
from tests.support.frames import INF, NAN, sorted_rows

SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_estimates_are_unbiased_with_calibrated_standard_deviations():
    vectors = np.random.default_rng(23).standard_normal((2000, 48)) + 0.5
    quantizer = Quantizer(l2_normalize(vectors).mean(axis=0))
    result = quantizer.estimates(vectors[:100], *quantizer.encode(vectors[100:]))
    estimates, std_devs = map(np.array, zip(*result))
    z_scores = (
        estimates - l2_normalize(vectors[:100]) @ l2_normalize(vectors[100:]).T
    ) / std_devs
    assert abs(z_scores.mean()) < 0.02
    assert z_scores.std() == pytest.approx(1, abs=0.05)


@pytest.mark.parametrize(("dimension", "offset"), [(32, 0), (300, 2)])
def test_recall_against_brute_force_across_multiple_blocks(
    spark, monkeypatch, dimension, offset
):
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", 400 * max(dimension, 64))
    rng = np.random.default_rng(dimension)
    vectors = (rng.standard_normal((2000, dimension)) + offset) * rng.uniform(
        0.1, 9, (2000, 1)
    )
    df = documents(spark, enumerate(vectors.tolist()), SCHEMA)
    result = sorted_rows(build_index(df).search(df.filter("vec_id % 4 = 0")))
    cosines = l2_normalize(vectors) @ l2_normalize(vectors).T
    np.fill_diagonal(cosines, -2)
    queries = range(0, 2000, 4)
    nearest = {
        (query, vec_id) for query in queries for vec_id in cosines[query].argsort()[-5:]
    }
    assert [row[:2] for row in result] == [
        (q, rank) for q in queries for rank in range(1, 6)
    ]
    assert len(
        nearest & {(query, vec_id) for query, _, vec_id, _ in result}
    ) >= 0.99 * len(nearest)
    assert all(
        abs(score - cosines[query, vec_id]) < 1e-12
        for query, _, vec_id, score in result
    )


def test_ties_between_identical_vectors_are_broken_by_smallest_id(spark):
    df = documents(
        spark, [(vec_id, [0.3, -0.7, 0.1]) for vec_id in range(1500)], SCHEMA
    )
    result = build_index(df).search(df.filter("vec_id IN (1, 700)"), k=3)
    expected = [(1, 1, 0), (1, 2, 2), (1, 3, 3), (700, 1, 0), (700, 2, 1), (700, 3, 2)]
    assert sorted_rows(result, "query_id", "rank", "vec_id") == expected


def test_invalid_rows_are_ignored(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [NAN, 1.0],
        [-INF, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (1, [1e300, 0.0]),
        (2, [1e-300, 1e-300]),
        (3, [-1.0, 0.0]),
        (3, [-1.0, 0.0]),
    ]
    df = documents(spark, [*rows, (None, [1.0, 0.0]), *enumerate(invalid, 10)], SCHEMA)
    index = build_index(df)
    result = sorted_rows(index.search(df.filter("vec_id NOT IN (2, 3)")))
    assert result == [(1, 1, 2, pytest.approx(0.5**0.5)), (1, 2, 3, -1)]
    self_match = index.search(df.filter("vec_id = 3"), k=1, skip_own_id=False)
    assert sorted_rows(self_match) == [(3, 1, 3, 1)]


def test_empty_table(spark):
    df = documents(spark, [], SCHEMA)
    assert build_index(df).search(df).collect() == []
