"""Linear-time regex detection of PII with a fixed format."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind skips start positions inside a digit run, which would only repeat a failed match.
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A labelled text span with zero-based code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Find email addresses, IPv4 addresses, card numbers and international phone numbers.

    Returns the leftmost non-overlapping matches of each kind, sorted by start, then kind. Matches
    that fail validation are dropped entirely: IPv4 octets must be at most 255, card numbers must
    have 14 to 19 digits and pass the Luhn check, and phone numbers must have 10 to 15 digits.
    """
    spans = list(_find_emails(text))
    if any(digit in text for digit in string.digits):
        spans += [
            Span("ip", *m.span())
            for m in _IP_PATTERN.finditer(text)
            if _is_valid_ipv4(m[0])
        ]
        spans += [
            Span("card", *m.span())
            for m in _CARD_PATTERN.finditer(text)
            if _is_valid_card(m[0])
        ]
        spans += [
            Span("phone", *m.span())
            for m in _PHONE_PATTERN.finditer(text)
            if _is_valid_phone(m[0])
        ]
    return sorted(spans, key=lambda span: span.start)


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning outward from each @; a forward scan is quadratic on long tokens."""
    cursor = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_EMAIL_LOCAL_CHARS))
        if start < domain.start():
            yield Span("email", start, domain.end())
            cursor = domain.end()
        else:
            cursor = domain.start()


def _is_valid_ipv4(candidate: str) -> bool:
    octets = (octet.lstrip("0") for octet in candidate.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_valid_card(candidate: str) -> bool:
    digits = [int(char) for char in reversed(candidate) if char.isdigit()]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_valid_phone(candidate: str) -> bool:
    return 10 <= sum(map(str.isdigit, candidate)) <= 15
