"""Detect PII in standard formats using regexes and validation rules.

Matches of each kind are leftmost and non-overlapping. A match that fails validation is dropped
without trying a shorter one. Every search runs in time linear in the length of the text.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII kind and its code point offsets, from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return all matches that pass validation, ordered by kind and then by start."""
    rules = (
        ("ip", _IP_PATTERN, _is_valid_ip),
        ("card", _CARD_PATTERN, _is_valid_card),
        ("phone", _PHONE_PATTERN, _is_valid_phone),
    )
    return [
        *_find_emails(text),
        *(
            Span(kind, *match.span())
            for kind, pattern, is_valid in rules
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ),
    ]


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by matching each domain and scanning left for the local part.

    Trying every start position instead would take quadratic time on a long word.
    """
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        at_index = domain.start()
        start = min_start + len(text[min_start:at_index].rstrip(_LOCAL_PART_CHARACTERS))
        if start < at_index:
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < at_index else at_index + 1


def _is_valid_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_valid_card(match: str) -> bool:
    digits = [int(character) for character in reversed(match) if character.isdigit()]
    luhn_sum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_valid_phone(match: str) -> bool:
    return 8 <= sum(map(str.isdigit, match)) <= 15
