"""Tests for secret scanning and redaction. All credentials here are fake."""

from __future__ import annotations

import random
import re

import pytest

from colsift.llm.secret_scan import (
    STRONG_PATTERNS,
    find_spans,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_extra_columns_preserved, documents
from tests.support.frames import rows

ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"
SECRET_KEY = "madeUpKey0/" * 4
HEX_TOKEN = "0123456789abcdef" * 2
LONG_SECRET = "madeUp!7q." * 100


def reference_strong_spans(text):
    """Return greedy strong-pattern matches that meet the minimum length, sorted by start offset."""
    label = "(?ai)(password|passwd|secret|token|api_?key)"
    rules = [
        ("assign", label + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span(group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_secret_parts(text, max_distance=300):
    return [
        (kind, text[start:end]) for kind, start, end in find_spans(text, max_distance)
    ]


@pytest.mark.parametrize(
    ("text", "parts"),
    [
        (
            f"id {ACCESS_KEY_ID} and {SECRET_KEY} .",
            [("access", ACCESS_KEY_ID), ("key", SECRET_KEY)],
        ),
        ("user=ada\npwd=x!7q", [("identifier", "ada"), ("password", "x!7q")]),
        (
            "host: db.test:80; DB_PASS='x!7q'",
            [("endpoint", "db.test:80"), ("password", "x!7q")],
        ),
        (
            "pg://ada:x!7q@db.test/main",
            [("identifier", "ada"), ("password", "x!7q"), ("endpoint", "db.test")],
        ),
        (
            "login: ada password: hunter22",
            [("identifier", "ada"), ("assign", "hunter22")],
        ),
        (f'😀 TOKEN = "{HEX_TOKEN}"', [("assign", HEX_TOKEN), ("hex", HEX_TOKEN)]),
    ],
)
def test_complementary_credential_parts_are_linked(text, parts):
    assert find_secret_parts(text) == parts


@pytest.mark.parametrize(
    "text",
    [
        SECRET_KEY,
        f"see https://files.test/page and {SECRET_KEY}",
        "user=ada and login=bob at https://db.test",
        "user=ada\n \npwd=x!7q",
        "user=ada\n[other]\npwd=x!7q",
        "user=ada" + " " * 297 + "pwd=x!7q",
    ],
)
def test_unlinked_weak_matches_are_not_reported(text):
    assert find_secret_parts(text) == []


@pytest.mark.parametrize(
    ("text", "left"),
    [
        ("user=ada pwd={} end", "user=[REDACTED] pwd=[REDACTED] end"),
        ("auth={} login=ada", "auth=[REDACTED] login=[REDACTED]"),
        ("https://ada:{}@db.test", "https://[REDACTED]:[REDACTED]@db.test"),
        ("https://{}:x!7q@db.test", "https://[REDACTED]:[REDACTED]@db.test"),
        ("pwd={}|user=ada end", "pwd=[REDACTED] end"),
    ],
)
def test_long_values_are_fully_redacted(spark, text, left):
    assert (
        redact_secrets(documents(spark, [(1, text.format(LONG_SECRET))])).first().text
        == left
    )


def test_max_link_distance_is_inclusive():
    assert len(find_secret_parts("user=ada" + " " * 296 + "pwd=x!7q")) == 2


def test_with_labels_extends_and_reorders_spans_without_affecting_links():
    nested_text = "user=token=hunter22 pwd=x!7q"
    assert find_spans(nested_text)[:2] == [("identifier", 5, 19), ("assign", 11, 19)]
    assert find_spans(nested_text, with_labels=True)[:2] == [
        ("assign", 5, 19),
        ("identifier", 5, 19),
    ]
    text_with_gap = "user=ada" + " " * 298 + "token=hunter22"
    assert find_spans(text_with_gap, with_labels=True) == [("assign", 306, 320)]


def test_spark_scan_matches_local_scan_and_finds_all_strong_spans(spark):
    rng = random.Random(22)
    fragments = [
        "token",
        "PassWD",
        "api_key",
        "ſecret",
        "user",
        "pwd",
        "host",
        "://",
        "@",
        "AKIA",
    ]
    fragments += [
        *"=:=: \"'\n\x0b😀",
        "abc",
        "X9",
        ACCESS_KEY_ID,
        HEX_TOKEN[:12],
        SECRET_KEY,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"user=ada pwd=x!7q {HEX_TOKEN} " * 5000,
        "a" * 10**6,
        "://a" * 50_000,
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(3000)
    ]
    scanned_df = scan_secrets(documents(spark, [(None, text) for text in texts]))
    for text, spans in rows(scanned_df, "text", "secret_spans"):
        assert spans == find_spans(text or "")
        assert [
            span for span in spans if span.kind in STRONG_PATTERNS
        ] == reference_strong_spans(text or "")
    assert_extra_columns_preserved(scanned_df)


def test_redaction_removes_all_detected_secrets(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f'é token = "{HEX_TOKEN}" end',
        "pg://ada:x!7q@db.test/main",
        "user=ada alone",
    ]
    redacted_df = redact_secrets(documents(spark, enumerate(texts)))
    assert [text for (text,) in rows(redacted_df, "text")] == [
        *EDGE_CASE_TEXTS,
        'é token = "[REDACTED]" end',
        "pg://[REDACTED]:[REDACTED]@db.test/main",
        "user=ada alone",
    ]
    assert scan_secrets(redacted_df).filter("size(secret_spans) > 0").count() == 0
    assert_extra_columns_preserved(redacted_df)
    assert redact_secrets(scan_secrets(documents(spark, []))).collect() == []
