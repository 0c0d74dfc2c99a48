"""Rules for standard PII formats. Each finds leftmost, non-overlapping matches in linear time."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")
SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Each digit's contribution to the Luhn checksum when it is in a doubled position.
_LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


class Span(NamedTuple):
    """A PII span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_candidate_spans(text: str) -> list[Span]:
    """Return all pattern matches, ordered by kind and then by start. Card checksums are not validated."""
    spans = list(_find_emails(text))
    if any(digit in text for digit in string.digits):
        spans += (
            Span("ip", *match.span())
            for match in _IP_PATTERN.finditer(text)
            if _has_valid_octets(match[0])
        )
        spans += (
            Span("card", *match.span())
            for match in _CARD_PATTERN.finditer(text)
            if 16 <= len(_extract_digits(match[0])) <= 19
        )
        spans += (
            Span("phone", *match.span())
            for match in _PHONE_PATTERN.finditer(text)
            if 8 <= len(_extract_digits(match[0])) <= 15
        )
    return spans


def rule_spans(text: str) -> list[Span]:
    """Return the candidate spans, excluding card numbers that fail the Luhn check."""
    return [
        span
        for span in find_candidate_spans(text)
        if span.kind != "card" or _passes_luhn(text[span.start : span.end])
    ]


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by matching the domain and extending left; trying every start position would be quadratic."""
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        min_start = domain.start()
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _has_valid_octets(address: str) -> bool:
    octets = (octet.lstrip("0") for octet in address.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _passes_luhn(number: str) -> bool:
    digits = _extract_digits(number)[::-1]
    return (
        sum(digits[::2]) + sum(_LUHN_DOUBLED_DIGITS[digit] for digit in digits[1::2])
    ) % 10 == 0
