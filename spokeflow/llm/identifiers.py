"""Detect identifiers in a text and extract their context. Every search runs in time linear in the text length."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

FORMATS = ("email", "ip", "card", "phone")
MIN_IDENTIFIER_LENGTH = 6

_Span = tuple[int, int]

_EMAIL_LOCAL = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Any token with a digit, "@" or "_" is a candidate. Space-separated digit groups form a single candidate.
_IDENTIFIER_CANDIDATE = re.compile(
    r"[0-9@_](?:[A-Za-z0-9_@.+/-]|(?<=[0-9]) (?=[0-9]))*+"
)
_CONNECTORS = ".+/-"
_CONTEXT_CHARS = 64
_CONTEXT_TOKEN = re.compile(r"\w+|[^\w\s]")
_NUMBER = re.compile(r"[0-9]+")


class Mention(NamedTuple):
    """An identifier occurrence. ``kind`` is one of ``FORMATS``, or None for a candidate with no known format."""

    kind: str | None
    start: int
    end: int
    instance: str
    patterns: list[str]


def mentions(text: str) -> list[Mention]:
    """Return known-format identifiers, ordered by format and offset, then the candidates that do not overlap them."""
    if not _IDENTIFIER_CANDIDATE.search(text):
        return []
    spans = list(find_formatted_spans(text))
    covered = bytearray(len(text))
    for _, start, end in spans:
        covered[start:end] = b"\1" * (end - start)
    spans += [
        (None, start, end)
        for start, end in _candidates(text)
        if covered.find(1, start, end) < 0
    ]
    return [
        Mention(
            kind,
            start,
            end,
            text[start:end].lower(),
            _extract_context_patterns(text, start, end),
        )
        for kind, start, end in spans
    ]


def find_formatted_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each format. Invalid matches are dropped, not shortened."""
    yield from (("email", *span) for span in _find_email_spans(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def redact_spans(text: str, spans: Iterable[Mapping]) -> str:
    """Replace each span with a ``[KIND]`` placeholder. Overlapping spans are merged and use the first span's kind."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]


def _is_ip(match: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))


def _is_card(match: str) -> bool:
    digits = "".join(_NUMBER.findall(match))
    luhn_terms = (
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )
    return 16 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= sum(map(len, _NUMBER.findall(match))) <= 15


def _find_email_spans(text: str) -> Iterator[_Span]:
    """Yield email spans by scanning back from each "@". A forward search would be quadratic on long words."""
    cursor = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_EMAIL_LOCAL))
        if start < domain.start():
            yield start, domain.end()
        cursor = domain.end() if start < domain.start() else domain.start()


def _candidates(text: str) -> Iterator[_Span]:
    cursor = 0
    for match in _IDENTIFIER_CANDIDATE.finditer(text):
        start = cursor + len(
            text[cursor : match.start()].rstrip(string.ascii_letters + _CONNECTORS)
        )
        cursor = match.end()
        start = cursor - len(text[start:cursor].lstrip(_CONNECTORS))
        if (
            length := len(text[start:cursor].rstrip(_CONNECTORS))
        ) >= MIN_IDENTIFIER_LENGTH:
            yield start, start + length


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return a span's context patterns: one, two and three tokens before it, two after it, and one on each side.

    Patterns with no letters, such as end-of-text padding, are uninformative and are dropped.
    """
    before = ["^"] * 3 + _tokenize_context(text[max(0, start - _CONTEXT_CHARS) : start])
    after = _tokenize_context(text[end : end + _CONTEXT_CHARS]) + ["$"] * 2
    window_sizes = ((1, 0), (2, 0), (3, 0), (0, 2), (1, 1))
    patterns = (
        " ".join([*before[len(before) - left :], "<>", *after[:right]])
        for left, right in window_sizes
    )
    return [pattern for pattern in patterns if any(map(str.isalpha, pattern))]


def _tokenize_context(context: str) -> list[str]:
    return _CONTEXT_TOKEN.findall(_NUMBER.sub("0", context.lower()))
