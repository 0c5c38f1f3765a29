"""Rebuild conversations from a chat service's event log and render them for training.

Each event has ``conv_id``, ``seq`` (its sequence number), ``turn`` and ``message_id`` (identifying
the target message), ``kind``, ``role`` and ``text``. The event kinds are:

- ``message``: starts the message with its role and any initial text;
- ``delta``: appends streamed text;
- ``edit``: replaces the text and ignores further deltas from any in-progress stream;
- ``regenerate``: discards the text and starts a new stream;
- ``delete``: removes the message, unless it is later restarted or regenerated.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame

from colsift.llm.chat_template import parse, render, unescape
from colsift.llm.common.batches import map_rows
from colsift.llm.common.columns import text_sql

TURNS_PER_PART = 1024

_EVENT_KINDS = frozenset(("message", "delta", "edit", "regenerate", "delete"))
_FORMATTED_SCHEMA = """conv_id long, part long, n_turns long, formatted string,
    loss_spans array<struct<start: long, end: long>>"""
_AUDIT_SCHEMA = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long"""


def format_conversations(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Replay the event log and render the final messages of each conversation.

    Returns ``conv_id``, ``part``, ``n_turns``, ``formatted`` and ``loss_spans``. The spans cover
    the assistant's text and are end-exclusive code point offsets.

    Events are partitioned by conversation, sorted by sequence number and replayed in one pass.
    Conversations are split into parts of ``turns_per_part`` turns, each processed and returned
    separately, so a very long conversation cannot cause a skewed task or an oversized row.

    Messages are ordered by turn, then message id, nulls last. Identical events are deduplicated;
    other ties in ``seq`` are broken by the remaining columns. Null text and roles default to empty,
    null conversation ids form one conversation, and unknown kinds and extra columns are ignored.
    Text is never truncated, and an empty log produces no rows.
    """
    if turns_per_part < 1:
        raise ValueError("a part holds at least one turn")
    log_df = events.selectExpr(
        "bigint(conv_id) AS conv_id",
        f"bigint(turn) div {turns_per_part} AS part",
        "seq",
        "bigint(turn) AS turn",
        "message_id",
        "kind",
        "make_valid_utf8(role) AS role",
        f"{text_sql('text')} AS text",
    )
    sorted_df = log_df.repartition("conv_id", "part").sortWithinPartitions(
        *log_df.columns
    )
    return map_rows(sorted_df, _replay_and_render, _FORMATTED_SCHEMA)


def audit_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse the output of :func:`format_conversations` into one audit row per conversation.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text in the loss spans. Parts are read one at a time.
    """
    parts = formatted_df.select(
        "conv_id", "part", "formatted", "loss_spans"
    ).repartition("conv_id")
    sorted_df = parts.sortWithinPartitions("conv_id", parts["part"].asc_nulls_last())
    return map_rows(sorted_df, _audit_partition, _AUDIT_SCHEMA)


@dataclass
class _Message:
    role: str = ""
    pieces: list[str] = field(default_factory=list)
    streaming: bool = True
    deleted: bool = False

    def apply(self, kind: str, role: str | None, text: str) -> None:
        self.role = self.role if role is None else role
        match kind:
            case "message" | "regenerate":
                self.pieces, self.streaming, self.deleted = [text], True, False
            case "delta" if self.streaming:
                self.pieces.append(text)
            case "edit":
                self.pieces, self.streaming = [text], False
            case "delete":
                self.pieces, self.streaming, self.deleted = [], False, True


def _replay_and_render(events: Iterable[tuple]) -> Iterator[tuple]:
    for (conv_id, part), part_events in groupby(events, itemgetter(0, 1)):
        messages: dict[tuple, _Message] = {}
        for (*_, turn, message_id, kind, role, text), _ in groupby(part_events):
            if kind in _EVENT_KINDS:
                sort_key = (turn is None, turn, message_id is None, message_id)
                messages.setdefault(sort_key, _Message()).apply(kind, role, text)
        final_messages = (
            messages[key] for key in sorted(messages) if not messages[key].deleted
        )
        turns = [(message.role, "".join(message.pieces)) for message in final_messages]
        yield conv_id, part, len(turns), *render(turns)


def _audit_partition(parts: Iterable[tuple]) -> Iterator[tuple]:
    for conv_id, conv_parts in groupby(parts, itemgetter(0)):
        turns_hash, loss_hash = sha256(), sha256()
        n_turns = loss_chars = formatted_chars = 0
        for *_, formatted, spans in conv_parts:
            formatted_chars += len(formatted)
            for role, text in parse(formatted):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in spans:
                text = unescape(formatted[span["start"] : span["end"]])
                loss_hash.update(text.encode())
                loss_chars += len(text)
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars
