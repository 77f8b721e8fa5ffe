"""A chat template that escapes message content to prevent control token injection."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

# Control tokens: beginning of sequence, turn delimiters for each known role, and delimiters for custom roles.
_BOS_TOKEN = "<s>"
_ROLE_TOKENS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
_ROLE = "[ROLE]"
_ROLE_END = "[/ROLE]"
_TURN_END = "[/TURN]"

_ROLE_BY_OPENING_TOKEN = {opening: role for role, (opening, _) in _ROLE_TOKENS.items()}
_CONTROL_TOKEN_PATTERN = "|".join(
    map(
        re.escape,
        [_BOS_TOKEN, *sum(_ROLE_TOKENS.values(), ()), _ROLE, _ROLE_END, _TURN_END],
    )
)
_ESCAPE_PATTERN = re.compile(f"&#|{_CONTROL_TOKEN_PATTERN}")
_UNESCAPE_PATTERN = re.compile(r"&#([0-9]+);")
_TOKEN_SPLIT_PATTERN = re.compile(f"({_CONTROL_TOKEN_PATTERN})")


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


def escape(text: str) -> str:
    """Escape each control token and each ``&#`` by replacing its first character with ``&#<code>;``."""
    if "<" not in text and "[" not in text and "&" not in text:
        return text
    return _ESCAPE_PATTERN.sub(
        lambda match: f"&#{ord(match[0][0])};{match[0][1:]}", text
    )


def unescape(text: str) -> str:
    """Decode the escape sequences produced by :func:`escape`."""
    return _UNESCAPE_PATTERN.sub(lambda match: chr(int(match[1])), text)


def render(turns: Sequence[Turn]) -> str:
    """Render a conversation as a single string, such as ``<s>[INST]Hello[/INST][REPLY]Hi</s>``."""
    parts = [_BOS_TOKEN]
    for role, text in turns:
        opening, closing = _ROLE_TOKENS.get(role) or (
            f"{_ROLE}{escape(role)}{_ROLE_END}",
            _TURN_END,
        )
        parts += opening, escape(text), closing
    return "".join(parts)


def parse(rendered: str) -> list[Turn]:
    """Parse the output of :func:`render` back into turns."""
    _, *parts = _TOKEN_SPLIT_PATTERN.split(rendered)
    turns, custom_role = [], ""
    for token, content in zip(parts[::2], map(unescape, parts[1::2])):
        if token == _ROLE:
            custom_role = content
        elif token == _ROLE_END or token in _ROLE_BY_OPENING_TOKEN:
            turns.append(Turn(_ROLE_BY_OPENING_TOKEN.get(token, custom_role), content))
    return turns
