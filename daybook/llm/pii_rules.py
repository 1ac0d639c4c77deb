"""Rule-based PII detection. Rule matches are always redacted, regardless of classifier scores."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

RULE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*RULE_KINDS, "iban", "ssn", "secret")

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@([A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
# Match only from the first digit of a run to avoid quadratic time on long runs.
_DOTTED_QUAD = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A text span with code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int


def extract_digits(value: str) -> str:
    return _NOT_DIGITS.sub("", value)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 remainder of an IBAN without spaces. Valid check digits give 1."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def find_rule_spans(text: str) -> Iterator[Span]:
    """Yield each kind's leftmost non-overlapping matches that pass validation, ordered by kind and start.

    IP address octets must be at most 255, card numbers need 13 to 19 digits that pass the Luhn check, and
    phone numbers need a leading plus and 9 to 15 digits.
    """
    yield from _find_emails(text)
    for match in _DOTTED_QUAD.finditer(text):
        if all(
            not octet[:-3].strip("0") and int(octet[-3:]) <= 255
            for octet in match[0].split(".")
        ):
            yield Span("ip", *match.span())
    for match in _CARD.finditer(text):
        if 13 <= len(digits := extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span())
    for match in _PHONE.finditer(text):
        if 9 <= len(extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span())


def _find_emails(text: str) -> Iterator[Span]:
    """Find email addresses by scanning backwards from each @, which avoids attempting a match at every letter."""
    lower_bound = 0
    for match in _AT_DOMAIN.finditer(text):
        start = lower_bound + len(text[lower_bound : match.start()].rstrip(_LOCAL_PART))
        lower_bound = match.start() + 1
        if match[1] and start < match.start():
            yield Span("email", start, match.end())
            lower_bound = match.end()
