"""Detect credentials in text, including those whose parts look harmless in isolation.

Three kinds of span are secrets on their own. User names, loosely matched passwords, random-looking
keys and endpoints are common, so these *weak* candidates are reported only when an interval join
finds a complementary part nearby, in the same paragraph or configuration section. Scopes never
cross documents, so the join runs within each row and needs no shuffle.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from functools import partial
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colsift.llm.common.batches import Columns, with_computed_columns
from colsift.llm.common.columns import column, private_name, text_column

CONTEXT_WINDOW = 300
REDACTION_PLACEHOLDER = "[REDACTED]"

_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_PATTERN = r"""([^\s"',;&]{3,})"""
_HOST_PATTERN = r"([A-Za-z0-9][A-Za-z0-9.-]{1,252}[A-Za-z0-9](?::[0-9]{2,5})?)"
# A URL part cannot extend past the next "://", so the search stays linear without a length limit.
_URL_PART_PATTERN = r"[^\s:/@]+"

# The span is the last matched capture group, or the whole match if there is none.
STRONG_PATTERNS = {
    "assign": rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
WEAK_PATTERNS = {
    "identifier": rf"(?i:user(?:_?name|_?id)?|login|(?:client|app|key|account)_?s?id){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}"
    rf"|://({_URL_PART_PATTERN}):{_URL_PART_PATTERN}@",
    "password": r"(?i:pass(?:word|wd|phrase)|(?:\b|_)(?:pass|pwd|pin|auth|key)|secret)"
    rf"{_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}|://{_URL_PART_PATTERN}:({_URL_PART_PATTERN})@",
    "key": r"[A-Za-z0-9+/_-]{32,}={0,2}",
    "endpoint": rf"(?i:host(?:name)?|server){_ASSIGNMENT_PATTERN}{_HOST_PATTERN}(?![A-Za-z0-9]*://)"
    rf"|://(?:{_URL_PART_PATTERN}(?::{_URL_PART_PATTERN})?@)?{_HOST_PATTERN}",
}
KINDS = (*STRONG_PATTERNS, *WEAK_PATTERNS)
# The kinds that confirm a weak candidate as part of a credential.
COMPLEMENTARY_KINDS = {
    "identifier": ("assign", "hex", "password", "key"),
    "password": ("access", "identifier", "endpoint"),
    "key": ("access", "identifier"),
    "endpoint": ("assign", "access", "password"),
}
REDACTED_KINDS = frozenset(KINDS) - {"endpoint"}

_MIN_ASSIGNED_VALUE_LENGTH = 6
# A value can match across separators such as "|", so it may contain its own complementary span.
_NESTED_KIND_PAIRS = {"identifier": "password", "password": "identifier"}
_PATTERNS = {
    kind: re.compile(p, re.ASCII)
    for kind, p in (STRONG_PATTERNS | WEAK_PATTERNS).items()
}
# Keys and endpoints do not confirm each other, so a text that matches no other kind has no spans.
_PREFILTER_PATTERN = "|".join(
    _PATTERNS[kind].pattern for kind in KINDS if kind not in ("key", "endpoint")
)
_SCOPE_DELIMITER = re.compile(r"\n(?=[ \t\r]*\n|\[[^\]\n]{1,80}\][ \t\r]*\n)")
_CHARACTER_CLASSES = tuple(map(re.compile, ("[a-z]", "[A-Z]", "[0-9]")))
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


class Span(NamedTuple):
    """A detected span with zero-based, end-exclusive code point offsets."""

    kind: str
    start: int
    end: int


def scan_secrets(
    docs: DataFrame,
    context_window: int = CONTEXT_WINDOW,
    *,
    text_col: str = "text",
    with_labels: bool = False,
) -> DataFrame:
    """Add ``secret_spans`` (kind, start, end), sorted by start and then by :data:`KINDS` order.

    The parts of a credential may be up to ``context_window`` characters apart. Each row is scanned
    independently and in full, regardless of length or duplicates. Empty input gives an empty
    result, and null or empty text has no spans. Other columns pass through unless the output column
    has the same name.

    An ``assign`` span covers the value, or all of ``token = value`` if ``with_labels`` is set.
    """

    def scan_batch(texts: pa.Array) -> Columns:
        spans = [[] for _ in range(len(texts))]
        for row, text in _prefilter_texts(texts):
            spans[row] = find_spans(text, context_window, with_labels=with_labels)
        return [pa.array(spans, _SPANS_TYPE)]

    schema = "secret_spans array<struct<kind: string, start: long, end: long>>"
    return with_computed_columns(docs, [text_column(text_col)], scan_batch, schema)


def redact_secrets(
    docs: DataFrame,
    context_window: int = CONTEXT_WINDOW,
    kinds: Collection[str] = REDACTED_KINDS,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Replace spans of the given ``kinds`` with a placeholder, merging overlapping spans.

    All rows and columns are preserved. Null text and text without secrets are left unchanged.
    """
    redacted_col = private_name("redacted")
    redact = partial(_redact_batch, context_window, kinds)
    redacted = with_computed_columns(
        docs, [text_column(text_col)], redact, f"{redacted_col} string"
    )
    return redacted.withColumn(
        text_col, F.coalesce(redacted_col, column(text_col))
    ).drop(redacted_col)


def find_spans(
    text: str, context_window: int = CONTEXT_WINDOW, *, with_labels: bool = False
) -> list[Span]:
    """Return all strong spans in ``text``, plus confirmed weak spans that no strong span covers.

    If ``with_labels`` is set, a strong span covers its whole match. Proximity is always measured
    between values.
    """
    scope_boundaries = [match.end() for match in _SCOPE_DELIMITER.finditer(text)]
    candidates: dict[tuple[int, str], list[Span]] = defaultdict(list)
    match_starts = dict(_find_candidate_spans(text))
    for span in match_starts:
        candidates[bisect_right(scope_boundaries, span.start), span.kind].append(span)

    def should_report(scope: int, span: Span) -> bool:
        if span.kind in STRONG_PATTERNS:
            return True
        complements = (
            candidates.get((scope, kind), ()) for kind in COMPLEMENTARY_KINDS[span.kind]
        )
        strong_spans = (candidates.get((scope, kind), ()) for kind in STRONG_PATTERNS)
        is_confirmed = any(
            _has_neighbour(others, span, context_window) for others in complements
        )
        is_confirmed = is_confirmed or _is_nested(
            candidates.get((scope, _NESTED_KIND_PAIRS.get(span.kind)), ()), span
        )
        return is_confirmed and not any(
            _covers(others, span) for others in strong_spans
        )

    def to_output_span(span: Span) -> Span:
        include_label = with_labels and span.kind in STRONG_PATTERNS
        return span._replace(start=match_starts[span]) if include_label else span

    scoped_spans = (
        (scope, span) for (scope, _), spans in candidates.items() for span in spans
    )
    findings = (
        to_output_span(span)
        for scope, span in scoped_spans
        if should_report(scope, span)
    )
    return sorted(findings, key=lambda span: (span.start, KINDS.index(span.kind)))


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Return the index and text of rows that may contain a secret, using one linear-time pass."""
    rows = pc.indices_nonzero(pc.match_substring_regex(texts, _PREFILTER_PATTERN))
    return zip(rows.to_pylist(), texts.take(rows).to_pylist())


def _find_candidate_spans(text: str) -> Iterator[tuple[Span, int]]:
    """Yield candidate spans of every kind, each with the start offset of its full match."""
    for kind, pattern in _PATTERNS.items():
        for match in pattern.finditer(text):
            value = match[match.lastindex or 0]
            if (
                kind == "assign"
                and len(value) < _MIN_ASSIGNED_VALUE_LENGTH
                or value.startswith(REDACTION_PLACEHOLDER)
            ):
                continue
            if kind != "key" or all(
                char_class.search(value) for char_class in _CHARACTER_CLASSES
            ):
                yield Span(kind, *match.span(match.lastindex or 0)), match.start()


def _has_neighbour(
    sorted_spans: Sequence[Span], span: Span, context_window: int
) -> bool:
    """Check for a span within ``context_window`` characters of ``span`` that does not overlap it.

    ``sorted_spans`` must be disjoint.
    """
    before = bisect_right(sorted_spans, span.start, key=attrgetter("end")) - 1
    after = bisect_left(sorted_spans, span.end, key=attrgetter("start"))
    return (
        before >= 0 and span.start - sorted_spans[before].end <= context_window
    ) or (
        after < len(sorted_spans)
        and sorted_spans[after].start - span.end <= context_window
    )


def _is_nested(sorted_spans: Sequence[Span], span: Span) -> bool:
    """Check whether ``span`` starts inside one of the disjoint ``sorted_spans``, or vice versa."""
    before = bisect_left(sorted_spans, span.start, key=attrgetter("start")) - 1
    after = bisect_right(sorted_spans, span.start, key=attrgetter("start"))
    return (before >= 0 and span.start < sorted_spans[before].end) or (
        after < len(sorted_spans) and sorted_spans[after].start < span.end
    )


def _covers(sorted_spans: Sequence[Span], span: Span) -> bool:
    index = bisect_right(sorted_spans, span.start, key=attrgetter("start")) - 1
    return index >= 0 and sorted_spans[index].end >= span.end


def _redact_batch(
    context_window: int, kinds: Collection[str], texts: pa.Array
) -> Columns:
    """Redact a batch of texts, returning null for rows that the prefilter rules out."""
    results = [None] * len(texts)
    for row, text in _prefilter_texts(texts):
        segments, position = [], 0
        for span in find_spans(text, context_window):
            if span.kind in kinds:
                segments += [text[position : span.start], REDACTION_PLACEHOLDER] * (
                    span.start >= position
                )
                position = max(position, span.end)
        results[row] = "".join([*segments, text[position:]])
    return [pa.array(results, pa.string())]
