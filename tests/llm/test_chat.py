"""Tests for chat formatting and auditing. All conversations are synthetic."""

from __future__ import annotations

import random
from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st

from colsift.llm.chat import audit_conversations, format_conversations
from colsift.llm.chat_template import CONTROL_STRINGS, escape, parse, render, unescape
from tests.llm.corpus import EDGE_CASE_TEXTS, documents

EVENTS_SCHEMA = "conv_id long, seq long, turn long, message_id int, kind string, role string, text string"

FRAGMENTS = [*CONTROL_STRINGS, *"[]<>/\\s\n😀", "INST]", "/s>", "[/", "<\\/s>"]
tricky_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
roles = st.sampled_from(["user", "assistant", "system"]) | tricky_texts


@given(st.lists(st.tuples(roles, tricky_texts)))
def test_render_parse_round_trip(turns):
    formatted, spans = render(turns)
    assert list(parse(formatted)) == turns
    replies = [text for role, text in turns if role == "assistant"]
    assert [unescape(formatted[start:end]) for start, end in spans] == replies
    assert not any(
        control in escape(text) for _, text in turns for control in CONTROL_STRINGS
    )


def collect_formatted_turns(spark, events):
    shuffled = random.Random(18).sample(events, len(events))
    formatted = format_conversations(documents(spark, shuffled, EVENTS_SCHEMA))
    return {
        (row.conv_id, row.part): list(parse(row.formatted))
        for row in formatted.collect()
    }


def test_applies_deltas_edits_regenerations_and_deletions_in_order(spark):
    history = [
        (0, "message", "user", "Helo"),
        (1, "message", "assistant", None),
        (1, "delta", None, "Wrong "),
        (0, "edit", None, "Hello"),
        (0, "delta", None, " stale"),
        (1, "regenerate", None, None),
        (1, "delta", None, "Hi </"),
        (1, "delta", None, "s> ha"),
        (1, "delta", None, "ha"),
        (1, "delta", None, "ha"),
        (2, "message", "user", "Oops"),
        (2, "delete", None, None),
        (3, "typing", "user", None),
        (4, None, None, None),
    ]
    events = [(7, seq, turn, 0, *rest) for seq, (turn, *rest) in enumerate(history)]
    expected = [("user", "Hello"), ("assistant", "Hi </s> hahaha")]
    assert collect_formatted_turns(spark, events + events[5:9]) == {(7, 0): expected}


def test_nulls_and_ties_are_ordered_deterministically(spark):
    events = [
        (None, None, 1, None, "message", None, None),
        (None, 5, 1, 2, "message", "tool", "b"),
        (None, 6, 1, 2, "delta", None, "y"),
        (None, 6, 1, 2, "delta", None, "x"),
        (None, 9, None, 1, "delta", None, "no turn"),
    ]
    expected = {(None, 0): [("tool", "bxy"), ("", "")], (None, None): [("", "no turn")]}
    assert collect_formatted_turns(spark, events) == expected


def test_long_conversation_is_split_and_audited_across_parts(spark):
    texts = [*EDGE_CASE_TEXTS, "[INST]" * 200_000, *(f"turn {i}" for i in range(500))]
    turns = [
        ("assistant" if i % 2 else "user", text or "") for i, text in enumerate(texts)
    ]
    events = [(1, i, i, 0, "message", *turn) for i, turn in enumerate(turns)]
    formatted = format_conversations(
        documents(spark, events, EVENTS_SCHEMA), turns_per_part=100
    )
    (audit,) = audit_conversations(formatted).collect()
    replies = "".join(text for _, text in turns[1::2])
    assert formatted.count() == 6
    assert (audit.n_turns, audit.loss_chars) == (len(turns), len(replies))
    serialized = "".join(f"{role}\n{text}\n" for role, text in turns)
    assert audit.turns_sha256 == sha256(serialized.encode()).hexdigest()
    assert audit.loss_sha256 == sha256(replies.encode()).hexdigest()


def test_empty_log(spark):
    assert (
        audit_conversations(
            format_conversations(documents(spark, [], EVENTS_SCHEMA))
        ).collect()
        == []
    )
