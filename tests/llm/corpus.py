"""Small test corpora and pure Python reference implementations of the exact operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from colsift.frames import create_local_df

# Names that could collide with an operator's temporary columns.
CLASHING_NAMES = (
    "n",
    "key",
    "word",
    "value",
    "cell",
    "bucket",
    "rank",
    "c0",
    "c1",
    "x0",
    "a.b",
)

# Synthetic texts covering word tokenization edge cases.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Ünï\u00a0cödé\u2003stays \x1c joined\x85 😀 İ ẞ ΑΣ",
    "nul\x00byte " + "x" * 5000,
    "\n\nline\r\nline\r\n\nline\n",
)

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
_SYLLABLES = "an be co da el fi go hu in jo ka lu me no pa ri so tu ve é".split()


def words_of(text: str | None, lower: bool = False) -> list[str]:
    """Split ``text`` on ASCII whitespace, optionally lowercasing A-Z."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate ``n_words`` synthetic words with random punctuation and line breaks."""
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [20, 1, 1])[0] for word in words
    ).strip()


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` after ``n_edits`` random word replacements."""
    words = words_of(text)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(1000)}"
    return " ".join(words)


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame of ``rows`` with extra :data:`CLASHING_NAMES` columns."""
    extra_columns = (f"'mine' AS `{name}`" for name in CLASHING_NAMES)
    return (
        create_local_df(spark, rows, schema).selectExpr("*", *extra_columns).coalesce(3)
    )


def assert_extra_columns_preserved(result: DataFrame) -> None:
    """Assert that the extra columns added by :func:`documents` are unchanged in the first row."""
    row = result.first()
    assert [row[name] for name in CLASHING_NAMES] == ["mine"] * len(CLASHING_NAMES)


def brute_force_substring_dedup(rows: Sequence[tuple], width: int) -> list[list[str]]:
    """Return each row's words after removing n-grams that also occur in a row with a smaller id."""
    tokenized = [words_of(text) for _, text in rows]
    ngrams_by_row = [
        [tuple(w[i : i + width]) for i in range(len(w) - width + 1)] for w in tokenized
    ]
    min_ids = {}
    for (doc_id, _), ngrams in zip(rows, ngrams_by_row):
        for ngram in ngrams if doc_id is not None else ():
            min_ids[ngram] = min(min_ids.get(ngram, doc_id), doc_id)
    deduplicated = []
    for (doc_id, _), words, ngrams in zip(rows, tokenized, ngrams_by_row):
        dup_starts = [
            i
            for i, g in enumerate(ngrams)
            if doc_id is not None and min_ids[g] < doc_id
        ]
        dup_positions = {
            start + offset for start in dup_starts for offset in range(width)
        }
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in dup_positions]
        )
    return deduplicated


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    """Return distinct lowercased ``width``-word shingles; shorter non-empty text yields one."""
    words = words_of(text, lower=True)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_components(
    rows: Sequence[tuple], percent: int = 75, width: int = 5
) -> list[tuple]:
    """Return each row's id, shingle count and component id using all-pairs Jaccard similarity."""
    sets = [(doc_id, set(map(hash, shingles(text, width)))) for doc_id, text in rows]
    parents = {doc_id: doc_id for doc_id, _ in rows}

    def find_root(node: int | None) -> int | None:
        while parents[node] != node:
            node = parents[node]
        return node

    candidates = sorted(
        (s for s in sets if s[0] is not None and s[1]), key=lambda s: len(s[1])
    )
    for (left, small), (right, large) in combinations(candidates, 2):
        if 100 * len(small) >= percent * len(large):
            overlap = len(small & large)
            if 100 * overlap >= percent * (len(small) + len(large) - overlap):
                low, high = sorted((find_root(left), find_root(right)))
                parents[high] = low
    return [
        (doc_id, len(shingle_set), find_root(doc_id)) for doc_id, shingle_set in sets
    ]
