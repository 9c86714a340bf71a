"""Regex detection of PII whose format can be validated. Every search runs in linear time."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

Span = tuple[str, int, int]
"""A PII kind, with its start and exclusive end offsets in code points."""

PATTERN_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IPV4_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGIT_GROUPS_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMERIC_RUN_PATTERN = re.compile(r"[+0-9][ ().0-9-]*")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]")


def find_pattern_spans(text: str) -> list[Span]:
    """Return the valid leftmost non-overlapping matches of each kind, ordered by kind and start.

    A match that fails validation is discarded entirely; its substrings are not retried.
    """
    numeric_runs = [match.span() for match in _NUMERIC_RUN_PATTERN.finditer(text)]
    numeric_rules = (
        ("ip", _IPV4_PATTERN, _is_ipv4_address),
        ("card", _DIGIT_GROUPS_PATTERN, is_card_number),
        ("phone", _INTERNATIONAL_PHONE_PATTERN, _is_phone_number),
    )
    return [
        *_find_emails(text),
        *(
            (kind, *match.span())
            for kind, pattern, is_valid in numeric_rules
            for start, end in numeric_runs
            for match in pattern.finditer(text, start, end)
            if is_valid(match[0])
        ),
    ]


def is_card_number(candidate: str) -> bool:
    """Return whether the string has 16 to 19 digits that pass the Luhn check."""
    digits = _NON_DIGIT_PATTERN.sub("", candidate)[::-1]
    weighted = (int(digit) * (1 + index % 2) for index, digit in enumerate(digits))
    return (
        16 <= len(digits) <= 19 and sum(sum(divmod(n, 10)) for n in weighted) % 10 == 0
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Find email addresses by scanning outwards from each @.

    A left-to-right search would take quadratic time on a long run of characters without an @.
    """
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARACTERS)
        )
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield "email", start, domain.end()


def _is_ipv4_address(candidate: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in candidate.split("."))


def _is_phone_number(candidate: str) -> bool:
    return 8 <= len(_NON_DIGIT_PATTERN.sub("", candidate)) <= 15
