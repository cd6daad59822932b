"""Chat turn markers, and escaping that prevents message text from injecting them."""

from __future__ import annotations

import re
from collections.abc import Iterator

# Opening and closing markers for the standard roles. Other roles are written out by name.
MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
BEGIN = "<s>"
ROLE_OPEN = "[ROLE]"
ROLE_CLOSE = "[/ROLE]"
TURN_CLOSE = "[/TURN]"
END_OF_TEXT = "<|endoftext|>"

CONTROL_STRINGS = (
    *(marker for pair in MARKERS.values() for marker in pair),
    *(BEGIN, ROLE_OPEN, ROLE_CLOSE, TURN_CLOSE, END_OF_TEXT),
)

# A control string has an opening bracket as its first character and nowhere else, so one backslash
# after that bracket escapes it and control strings cannot overlap.
_CONTROL_SUFFIXES = "|".join(re.escape(control[1:]) for control in CONTROL_STRINGS)
_ESCAPE_PATTERN = re.compile(rf"([<\[])(?=\\*(?:{_CONTROL_SUFFIXES}))")
_UNESCAPE_PATTERN = re.compile(rf"([<\[])\\(?=\\*(?:{_CONTROL_SUFFIXES}))")
_CONTROL_PATTERN = re.compile("(" + "|".join(map(re.escape, CONTROL_STRINGS)) + ")")
_ROLE_BY_MARKER = {opening: role for role, (opening, _) in MARKERS.items()}


def escape(text: str) -> str:
    """Escape every control string with a backslash, adding another if it already looks escaped."""
    return _ESCAPE_PATTERN.sub(r"\1\\", text)


def unescape(text: str) -> str:
    """Undo `escape`."""
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def render(role: str, text: str) -> tuple[str, str, str]:
    """Return a turn's opening marker, escaped body and closing marker."""
    opening, closing = MARKERS.get(role) or (
        ROLE_OPEN + escape(role) + ROLE_CLOSE,
        TURN_CLOSE,
    )
    return opening, escape(text), closing


def parse(window_text: str) -> Iterator[tuple[str, str]]:
    """Yield the role and original text of each turn in a formatted window."""
    parts = _CONTROL_PATTERN.split(window_text)
    for before, control, after in zip(parts[::2], parts[1::2], parts[2::2]):
        if control in _ROLE_BY_MARKER:
            yield _ROLE_BY_MARKER[control], unescape(after)
        elif control == ROLE_CLOSE:
            yield unescape(before), unescape(after)
