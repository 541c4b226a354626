"""Detect direct personal identifiers (PII) in text. Every scan runs in linear time."""

import re
from collections.abc import Iterator
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")
# Every identifier contains a match for this pattern, so texts without one can be skipped.
PREFILTER_PATTERN = r"@|[0-9][\x20().0-9-]"

# The lookbehinds stop a failed match from being retried at every later character of the same run.
_LOCAL_PART_PATTERN = "[A-Za-z0-9._%+-]"
_EMAIL_PATTERN = rf"{_LOCAL_PART_PATTERN}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_EMAIL_MATCH_RE = re.compile(_EMAIL_PATTERN)
_EMAIL_SEARCH_RE = re.compile(f"(?<!{_LOCAL_PART_PATTERN}){_EMAIL_PATTERN}")
_IP_RE = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_RE = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


class Span(NamedTuple):
    """An identifier's kind and its half-open code point range ``[start, end)``."""

    kind: str
    start: int
    end: int


def find_identifiers(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, grouped by kind.

    IPv4 octets must be at most 255, card numbers need 14 to 19 digits and a valid Luhn checksum,
    and international phone numbers need 10 to 15 digits. Substrings of an invalid match are not
    retried.
    """
    matches_by_kind = (
        _find_emails(text),
        (
            match
            for match in _IP_RE.finditer(text)
            if all(map(_is_valid_octet, match[0].split(".")))
        ),
        (
            match
            for match in _CARD_RE.finditer(text)
            if _is_valid_card_number(_extract_digits(match[0]))
        ),
        (
            match
            for match in _PHONE_RE.finditer(text)
            if 10 <= len(_extract_digits(match[0])) <= 15
        ),
    )
    return [
        Span(kind, *match.span())
        for kind, matches in zip(IDENTIFIER_KINDS, matches_by_kind)
        for match in matches
    ]


def canonicalise_identifier(text: str, span: Span) -> str:
    """Return a canonical key shared by all formatting variants of an identifier."""
    value = text[span.start : span.end]
    return f"{span.kind}:{_extract_digits(value) if span.kind in ('card', 'phone') else value.lower()}"


def _find_emails(text: str) -> Iterator[re.Match]:
    pos, last_at_sign = 0, text.rfind("@")
    while pos < last_at_sign and (
        match := _EMAIL_MATCH_RE.match(text, pos) or _EMAIL_SEARCH_RE.search(text, pos)
    ):
        yield match
        pos = match.end()


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_valid_octet(part: str) -> bool:
    part = part.lstrip("0")
    return (len(part), part) <= (3, "255")


def _is_valid_card_number(digits: str) -> bool:
    if not 14 <= len(digits) <= 19:
        return False
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2] + doubled)) % 10 == 0
