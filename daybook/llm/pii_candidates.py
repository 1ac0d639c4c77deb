"""PII candidate span generation and extraction of format and context features.

The generators optimise for recall only. Candidates overlap, and most are not PII.
"""

from __future__ import annotations

import ipaddress
import math
import re
from collections import Counter, deque
from collections.abc import Iterator
from itertools import chain

from daybook.llm.pii_rules import (
    KINDS,
    Span,
    extract_digits,
    iban_remainder,
    passes_luhn,
)

# Access key prefixes of widely used services.
KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
    "hf_",
)

_SECRET_NAMES = r"password|passwd|passwort|pwd|secret|token|api[_-]?key|access[_-]?key"
_AT = r"[\[({](?:at|AT)[\])}]"
_DOT = r"(?:\.| ?[\[({](?:dot|DOT)[\])}] ?)"

# Texts that do not match this pattern have no candidates or rule matches. Evaluated per batch with RE2.
PREFILTER_PATTERN = rf"[0-9@:=]|{_AT}|{'|'.join(KEY_PREFIXES)}"

_MAIL_DOMAIN = re.compile(rf"(?:@|{_AT} ?)[\w-]+(?:{_DOT}[\w-]+)*")
_REVERSED_MAILBOX = re.compile(r" ?[\w.%+-]+")
_NUMBER = re.compile(r"[0-9]+")
_NUMBER_RUN = re.compile(r"[0-9][0-9]*(?:(?:[ ./-]|\) ?| ?\()[0-9]+)*")
_COLON_GROUPS = re.compile(
    r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"
)
# Consume only the country code and check digits, since another IBAN may start within the following groups.
_IBAN = re.compile(
    r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?=((?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b)"
)
_LONG_TOKEN = re.compile(r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{20,}={0,2}")
_ASSIGNED_VALUE = re.compile(
    r"(?:[:=] ?(?![Bb]earer )|[Bb]earer )[\"']?([^\s\"',;]{6,})"
)
_SECRET_ASSIGNMENT = re.compile(rf"(?:{_SECRET_NAMES})[\"']? ?[:=] ?[\"']?$|bearer $")

# Valid digit counts for each numeric PII kind.
_DIGIT_COUNTS = {"phone": range(7, 16), "card": range(13, 20), "ssn": range(9, 10)}
_MIN_DIGITS = min(counts[0] for counts in _DIGIT_COUNTS.values())
_MAX_DIGITS = max(counts[-1] for counts in _DIGIT_COUNTS.values())

# Context keywords that indicate each PII kind, followed by those that indicate a non-PII value.
CUES = {
    "email": ("mail", "contact", "write to", "correo", "courriel"),
    "ip": ("ip", "address", "host", "server", "client"),
    "card": ("card", "visa", "amex", "karte", "carte", "tarjeta"),
    "phone": ("phone", "tel", "call", "mobile", "fax", "tél"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "ssn": ("ssn", "social security"),
    "secret": ("password", "pwd", "secret", "token", "key", "bearer"),
}
NON_PII_CUES = (
    "order",
    "invoice",
    "isbn",
    "version",
    "commit",
    "sha",
    "md5",
    "ref",
    "serial",
    "tracking",
    "total",
)

_CUE_PATTERNS = {
    kind: re.compile(rf"\b(?:{'|'.join(words)})\b") for kind, words in CUES.items()
}
_NON_PII_CUE_PATTERN = re.compile(rf"\b(?:{'|'.join(NON_PII_CUES)})\b")
_CONTEXT_CHARACTERS = 24

_STANDARD_FORMATS = {
    "email": re.compile(rf".*{_DOT}[^\W\d_]{{2,}}"),
    "ip": re.compile(r"[23fF][0-9A-Fa-f]{3}:.*"),
    "card": re.compile(
        r"\d{13,19}|\d{4}([ .-])\d{4}\1\d{4}\1\d{4}|\d{4}([ .-])\d{6}\2\d{5}"
    ),
    "phone": re.compile(
        r"(?:\+?1[ -])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|(?:0|\+33 )\d(?:[ .]\d\d){4}"
    ),
    "iban": re.compile(
        r"DE\d\d(?: ?\d){18}|ES\d\d(?: ?\d){20}|FR\d\d(?: ?\w){23}|GB\d\d(?: ?\w){18}"
    ),
    "ssn": re.compile(r"\d{3}-\d\d-\d{4}"),
    "secret": re.compile(rf"(?:{'|'.join(KEY_PREFIXES)}).*"),
}
_CARD_ISSUER = re.compile(r"4|5[1-5]|2[2-7]|3[47]|6[025]")
_ISSUED_SSN = re.compile(r"(?!000|666|9)\d{3}(?!00)\d\d(?!0000)\d{4}")
_DATE = re.compile(
    r"\b(?:19|20)\d\d[./-](?:[01]\d[./-]|(?:19|20)\d\d\b)|\b[0-3]?\d[./-][0-3]?\d[./-](?:19|20)\d\d\b"
)


def find_candidates(text: str) -> list[Span]:
    """Return the sorted, deduplicated candidates from all generators. Their count is linear in the text length."""
    return sorted(set(iter_candidates(text)))


def iter_candidates(text: str) -> Iterator[Span]:
    """Yield candidates lazily, since a numeric table produces several per cell. May yield duplicates."""
    return chain(
        _iter_address_candidates(text),
        _iter_numeric_candidates(text),
        _iter_iban_and_secret_candidates(text),
    )


def _iter_address_candidates(text: str) -> Iterator[Span]:
    """Yield email and IPv6-like candidates. Emails may be in any script, lack a dot, or use "[at]" and "[dot]"."""
    lower_bound = 0
    for match in _MAIL_DOMAIN.finditer(text):
        if local_part := _REVERSED_MAILBOX.match(
            text[lower_bound : match.start()][::-1]
        ):
            yield Span("email", match.start() - local_part.end(), match.end())
        # A local part cannot contain "@" or a bracket, so each text segment is scanned backwards only once.
        lower_bound = match.start()
    if ":" in text:
        yield from (Span("ip", *match.span()) for match in _COLON_GROUPS.finditer(text))


def _iter_numeric_candidates(text: str) -> Iterator[Span]:
    """Yield every sequence of consecutive digit groups with a valid digit count, since numbers may be adjacent."""
    for run in _NUMBER_RUN.finditer(text):
        if run.end() - run.start() >= _MIN_DIGITS:
            # Each group has at least one digit, so a candidate spans at most _MAX_DIGITS groups.
            recent_groups = deque(maxlen=_MAX_DIGITS)
            for group in _NUMBER.finditer(text, *run.span()):
                recent_groups.appendleft(group.span())
                yield from _match_by_digit_count(text, recent_groups)


def _match_by_digit_count(text: str, groups: deque[tuple[int, int]]) -> Iterator[Span]:
    """Yield numeric candidates ending with ``groups[0]``. ``groups`` is in reverse text order."""
    end, digit_count = groups[0][1], 0
    for start, group_end in groups:
        digit_count += group_end - start
        if digit_count > _MAX_DIGITS:
            return
        for kind, valid_counts in _DIGIT_COUNTS.items():
            if digit_count in valid_counts:
                yield Span(
                    kind,
                    start - (kind == "phone" and text[start - 1 : start] in ("+", "(")),
                    end,
                )


def _iter_iban_and_secret_candidates(text: str) -> Iterator[Span]:
    """Yield IBAN-like spans, long tokens with a digit or known key prefix, and assigned values."""
    for match in _IBAN.finditer(text):
        ends = [
            position
            for position in range(match.start() + 15, match.end(1))
            if text[position] == " "
        ]
        yield from (Span("iban", match.start(), end) for end in (*ends, match.end(1)))
    for match in _LONG_TOKEN.finditer(text):
        if match[0].startswith(KEY_PREFIXES) or _NUMBER.search(match[0]):
            yield Span("secret", *match.span())
    yield from (
        Span("secret", *match.span(1)) for match in _ASSIGNED_VALUE.finditer(text)
    )


def extract_features(text: str, span: Span) -> list[float]:
    return [
        *(span.kind == kind for kind in KINDS),
        *_extract_format_features(text, span),
        *_extract_context_features(text, span),
    ]


def _extract_format_features(text: str, span: Span) -> list[float]:
    value = text[span.start : span.end]
    group_lengths = [len(group) for group in _NUMBER.findall(value)] or [0]
    length = len(value)
    return [
        length,
        sum(group_lengths),
        len(group_lengths),
        min(group_lengths),
        max(group_lengths),
        group_lengths[-1],
        sum(map(str.isupper, value)) / length,
        sum(map(str.islower, value)) / length,
        -sum(
            count / length * math.log2(count / length)
            for count in Counter(value).values()
        ),
        *(value.count(separator) for separator in " .-/"),
        value.count("(") != value.count(")"),
        value[0] == "+",
        value[0] == "0",
        bool(_CARD_ISSUER.match(value)),
        bool(_DATE.search(value)),
        bool(_STANDARD_FORMATS[span.kind].fullmatch(value)),
        _passes_validation(span.kind, value),
    ]


def _extract_context_features(text: str, span: Span) -> list[float]:
    before = (
        text[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start].lower().rjust(2)
    )
    after = text[span.end : span.end + 2].ljust(2)
    return [
        bool(_CUE_PATTERNS[span.kind].search(before)),
        bool(_NON_PII_CUE_PATTERN.search(before)),
        bool(_SECRET_ASSIGNMENT.search(before)),
        before[-1].isalnum() or after[0].isalnum(),
        before[-1] in "/#$€£",
        before[-2].isdigit() and before[-1] != " ",
        ")" in before[-2:],
        after[1].isdigit() and after[0] != " ",
    ]


def _passes_validation(kind: str, value: str) -> bool:
    """Return whether the value passes its kind's checksum or range check, or False if the kind has none."""
    if kind == "card":
        return passes_luhn(extract_digits(value))
    if kind == "iban":
        return iban_remainder(value.replace(" ", "")) == 1
    if kind == "ip":
        try:
            return not ipaddress.IPv6Address(value).is_reserved
        except ValueError:
            return False
    return kind == "ssn" and bool(_ISSUED_SSN.fullmatch(extract_digits(value)))
