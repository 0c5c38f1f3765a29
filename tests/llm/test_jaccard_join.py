from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from colsift.frames import create_local_df
from colsift.llm import shingle_cells
from colsift.llm.common.components import find_connected_components
from colsift.llm.count_tree import CountTree
from colsift.llm.jaccard_join import (
    drop_near_duplicates,
    similar_pairs,
    similarity_components,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    brute_force_components,
    documents,
    replace_random_words,
    generate_prose,
    shingles,
)
from tests.support.frames import rows as collected
from tests.support.frames import sorted_rows


def numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{i}" for i in range(start, end))


def test_components_match_brute_force_on_duplicates_chains_and_edge_cases(spark):
    rng = random.Random(2)
    originals = [generate_prose(rng, rng.randint(3, 300)) for _ in range(30)] + [
        generate_prose(rng, 50_000)
    ]
    texts = [
        replace_random_words(rng, text, rng.randint(0, 6))
        for text in originals
        for _ in range(3)
    ]
    texts += [numbered_words(8 * step, 8 * step + 100) for step in range(12)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "Élan",
        "élan",
        "a b c d",
        "a b c",
    ]
    texts += ["la " * 99, "la " * 5]
    rows = list(zip(rng.sample(range(-200, 200), len(texts)), texts))
    rows += [rows[0], (rows[3][0], texts[9]), (rows[6][0], None), (None, texts[0])]
    result = similarity_components(documents(spark, rows))
    assert Counter(collected(result)) == Counter(brute_force_components(rows))


def test_similarity_threshold_is_inclusive(spark):
    # 75 of 100 shingles are shared in the first pair, and 74 of 100 in the second.
    texts = [
        numbered_words(*bounds)
        for bounds in [(0, 104), (0, 79), (200, 304), (200, 278)]
    ]
    result = similarity_components(documents(spark, enumerate(texts)))
    assert sorted_rows(result) == [(0, 100, 0), (1, 75, 0), (2, 100, 2), (3, 74, 3)]


@pytest.mark.parametrize(("percent", "width"), [(75, 5), (60, 2)])
def test_splitting_buckets_preserves_components(spark, monkeypatch, percent, width):
    monkeypatch.setattr(shingle_cells, "PART_SETS", 6)
    rng = random.Random(percent)
    template = generate_prose(rng, 60)
    texts = [
        replace_random_words(rng, template, rng.randint(1, 20 // width))
        for _ in range(120)
    ]
    texts += [replace_random_words(rng, text, 1) for text in texts[:60]] + [
        texts[0]
    ] * 50
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    result = similarity_components(documents(spark, rows), percent / 100, width)
    assert Counter(collected(result)) == Counter(
        brute_force_components(rows, percent, width)
    )


def test_prunes_templated_pages_that_cannot_reach_threshold(spark):
    def make_page(doc_id, n_unique_words):
        unique_text = numbered_words(1000 * doc_id, 1000 * doc_id + n_unique_words)
        return doc_id, f"{numbered_words(0, 104)} {unique_text}"

    # Two pages match if they have at most 33 non-template words combined.
    rows = [
        make_page(1, 14),
        make_page(2, 19),
        *(make_page(i, 20) for i in range(3, 300)),
    ]
    docs = documents(spark, [*rows, (300, numbered_words(0, 20))]).select(
        "doc_id", "text"
    )
    points = shingle_cells.build_shingle_buckets(docs, 5, Fraction(3, 4)).points
    assert {row.doc_id for row in points.collect()} - {300} == {1, 2}
    assert collected(similarity_components(docs).filter("doc_id != component_id")) == [
        (2, 119, 1)
    ]


def test_similar_pairs_include_all_matches_between_distinct_sets(spark, monkeypatch):
    monkeypatch.setattr(shingle_cells, "PART_SETS", 10)
    rng = random.Random(26)
    template = generate_prose(rng, 80)
    texts = [
        None,
        "",
        "",
        *(replace_random_words(rng, template, rng.randint(0, 2)) for _ in range(80)),
    ]
    first_ids, expected = {}, []
    for doc_id, shingle_set in enumerate(map(frozenset, map(shingles, texts))):
        if shingle_set and first_ids.setdefault(shingle_set, doc_id) != doc_id:
            expected.append((doc_id, first_ids[shingle_set], 1))
    for left, right in combinations(first_ids, 2):
        if (jaccard := len(left & right) / len(left | right)) >= 0.75:
            expected.append((first_ids[right], first_ids[left], jaccard))
    assert sorted_rows(similar_pairs(documents(spark, enumerate(texts)))) == sorted(
        expected
    )


def test_deduplication_keeps_one_document_per_component(spark):
    text = numbered_words(0, 100)
    rows = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (7, "other"),
        (8, ""),
        (9, ""),
    ]
    deduplicated = drop_near_duplicates(
        documents(spark, [*rows, (None, text), (None, text)])
    )
    assert sorted_rows(deduplicated, "doc_id") == [
        (3,),
        (7,),
        (8,),
        (9,),
        (None,),
        (None,),
    ]
    assert_extra_columns_preserved(deduplicated)


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_count_tree_returns_similar_sets_and_prunes_dissimilar_sets():
    rng = np.random.default_rng(3)
    sets = [rng.integers(-(2**62), 2**62, rng.integers(80, 120)) for _ in range(300)]
    sets += [tokens[: int(0.8 * len(tokens))] for tokens in sets[:100]]
    tree = CountTree(sets)
    for probe in range(100):
        assert set(tree.candidates(probe, Fraction(3, 4))) == {probe, probe + 300}


def test_long_chain_forms_one_component(spark):
    nodes = random.Random(4).sample(range(40), 40)
    edges = create_local_df(
        spark, [*zip(nodes, nodes[1:]), (50, 50), (61, 60)], "a long, b long"
    )
    assert sorted_rows(find_connected_components(edges)) == [
        *((n, 0) for n in range(1, 40)),
        (61, 60),
    ]
