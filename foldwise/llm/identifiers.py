"""Detect PII in a text: email addresses, IP addresses, card numbers and phone numbers.

Matches of the same kind are leftmost and non-overlapping. A match that fails validation is dropped
without trying a shorter one. Every search runs in linear time on any input.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A range of code points (`end` exclusive) and its replacement text."""

    kind: str
    start: int
    end: int
    replacement: str


def find_identifiers(text: str) -> list[Span]:
    """Return all spans, sorted by start, then `IDENTIFIER_KINDS`. Different kinds may overlap."""
    matches_by_kind = (
        _find_emails(text),
        (match.span() for match in _IP_PATTERN.finditer(text) if _is_ip(match[0])),
        (match.span() for match in _CARD_PATTERN.finditer(text) if _is_card(match[0])),
        (
            match.span()
            for match in _PHONE_PATTERN.finditer(text)
            if 10 <= len(_extract_digits(match[0])) <= 15
        ),
    )
    spans = [
        Span(kind, start, end, f"[{kind.upper()}]")
        for kind, matches in zip(IDENTIFIER_KINDS, matches_by_kind)
        for start, end in matches
    ]
    return sorted(spans, key=lambda span: span.start)


def normalise_identifier(text: str, span: Span) -> str:
    """Return the canonical form of an identifier, prefixed with its kind."""
    value = text[span.start : span.end]
    return f"{span.kind}:{_extract_digits(value) if span.kind in ('card', 'phone') else value.lower()}"


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Match each domain, then scan backwards for the local part to avoid rescanning long words."""
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start() + 1


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in value.split("."))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(value: str) -> bool:
    """Return whether the value has 14 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(value)[::-1]
    if not 14 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    return (sum(map(int, digits[::2])) + sum(doubled)) % 10 == 0
