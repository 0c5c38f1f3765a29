"""A chat template that escapes control strings to prevent injection and round-trips losslessly."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

BOS_TOKEN = "<s>"
# Opening and closing markers per role. Other roles are written between ROLE_OPEN and ROLE_CLOSE.
TURN_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
ROLE_OPEN = "[ROLE]"
ROLE_CLOSE = "[/ROLE]"
OTHER_CLOSE = "[/TURN]"
CONTROL_STRINGS = (
    BOS_TOKEN,
    *(marker for pair in TURN_MARKERS.values() for marker in pair),
    ROLE_OPEN,
    ROLE_CLOSE,
    OTHER_CLOSE,
)

_ROLE_BY_OPEN_MARKER = {opener: role for role, (opener, _) in TURN_MARKERS.items()}


def _compile_control_pattern(backslashes: str) -> re.Pattern:
    patterns = (
        re.escape(text[0]) + backslashes + re.escape(text[1:])
        for text in CONTROL_STRINGS
    )
    return re.compile(f"({'|'.join(patterns)})")


_CONTROL, _ESCAPABLE, _ESCAPED = map(_compile_control_pattern, ("", r"\\*", r"\\+"))


def escape(text: str) -> str:
    r"""Escape control strings: ``</s>`` becomes ``<\/s>``, and ``<\/s>`` becomes ``<\\/s>``."""
    return _ESCAPABLE.sub(lambda match: match[0][0] + "\\" + match[0][1:], text)


def unescape(text: str) -> str:
    """Remove the backslashes added by :func:`escape`."""
    return _ESCAPED.sub(lambda match: match[0][0] + match[0][2:], text)


def render(turns: Iterable[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Render ``(role, text)`` turns, returning the text and the spans of assistant messages."""
    segments = [BOS_TOKEN]
    loss_spans = []
    length = len(BOS_TOKEN)
    for role, text in turns:
        fallback_markers = (ROLE_OPEN + escape(role) + ROLE_CLOSE, OTHER_CLOSE)
        (opener, closer), body = TURN_MARKERS.get(role, fallback_markers), escape(text)
        if role == "assistant":
            loss_spans.append((length + len(opener), length + len(opener) + len(body)))
        segments += [opener, body, closer]
        length += len(opener) + len(body) + len(closer)
    return "".join(segments), loss_spans


def parse(formatted: str) -> Iterator[tuple[str, str]]:
    """Parse text produced by :func:`render` back into ``(role, text)`` turns."""
    segments = _CONTROL.split(formatted)
    for before, marker, after in zip(segments[0::2], segments[1::2], segments[2::2]):
        if marker in _ROLE_BY_OPEN_MARKER:
            yield _ROLE_BY_OPEN_MARKER[marker], unescape(after)
        elif marker == ROLE_CLOSE:
            yield unescape(before), unescape(after)
