"""Split CSV lines into fields and strictly parse them into typed values.

Spark's built-in casts are lenient: they trim whitespace, drop extra decimal places and accept exponents.
Ledger data must not be silently coerced, so a value is accepted only if it matches the expected format exactly.

A ``text`` argument passed as a string is a column name or an arbitrary SQL expression.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    translate,
    when,
)

from daybook.schemas import Field

SEPARATOR = ";"

# Date formats used by the source systems.
ISO_DATE = "YYYY-MM-DD"
DOTTED_DATE = "DD.MM.YYYY"
DASHED_DATE = "DD-MM-YYYY"

# Regexes for the year and for (day, month) pairs: any two-digit values, or only those valid in every year.
_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_ANY_DAY_MONTH_PATTERNS = [("[0-9]{2}", "[0-9]{2}")]
_VALID_DAY_MONTH_PATTERNS = [
    ("(?:0[1-9]|1[0-9]|2[0-8])", "(?:0[1-9]|1[0-2])"),
    ("(?:29|30)", "(?:0[13-9]|1[0-2])"),
    ("31", "(?:0[13578]|1[02])"),
]

# A separator plus a quoted or unquoted field. Possessive quantifiers prevent backtracking on long malformed lines.
_FIELD_PATTERN = rf'{SEPARATOR}(?:"([^"]*+(?:""[^"]*+)*+)"|([^{SEPARATOR}"]*+))'


def split_line(text: Column) -> Column:
    """Split a CSV line into an array of unquoted fields.

    A line with malformed quoting is split at every separator, and its quotes are kept as literal text.
    """
    prefixed_line = concat(lit(SEPARATOR), text)
    has_valid_quotes = text.contains('"') & prefixed_line.rlike(
        rf"\A(?:{_FIELD_PATTERN})++\z"
    )
    # Fields never contain a newline, so it is a safe delimiter once the quotes are removed.
    unquoted = replace(
        regexp_replace(prefixed_line, _FIELD_PATTERN, "\n$1$2"), lit('""'), lit('"')
    )
    return when(has_valid_quotes, split(substr(unquoted, lit(2)), "\n")).otherwise(
        split(text, SEPARATOR)
    )


def fold_case(text: str) -> Column:
    """Lowercase the ASCII letters in ``text`` for comparison with a column name or a status."""
    return translate(expr(text), string.ascii_uppercase, string.ascii_lowercase)


def parse_field(
    text: str, field: Field, date_formats: Sequence[str], known_good: str = "false"
) -> Column:
    """Parse ``text`` as the type of ``field``, returning null if it is empty, malformed or too long.

    Format validation is skipped for rows where the SQL predicate ``known_good`` is true.
    """
    if field.type == "string":
        is_valid = (
            f"length({text}) <= {field.max_length}" if field.max_length else "true"
        )
    else:
        is_valid = (
            rf"{text} RLIKE r'\A(?:{_build_exact_cast_pattern(field, date_formats)})\z'"
        )
    value = _as_iso_date(text) if field.type == "date" else text
    return expr(
        f"CASE WHEN {text} != '' AND ({known_good} OR {is_valid}) THEN try_cast({value} AS {field.type}) END"
    )


def parse_date(text: str, *formats: str) -> Column:
    """Parse ``text`` as a zero-padded date in one of ``formats``, returning null if it is invalid."""
    return parse_field(text, Field("day", "date"), formats)


def build_fast_path_pattern(field: Field, date_formats: Sequence[str]) -> str:
    """Build a regex matching the common representations of a ``field`` value, quoted or unquoted.

    Every match is valid. Rare valid values, such as 29 February, fall back to :func:`parse_field`.
    """
    if field.type == "string":
        pattern = rf'[^{SEPARATOR}"\x{{FFFD}}]{{1,{field.max_length or ""}}}+'
    elif field.type == "date":
        pattern = _build_date_pattern(date_formats, _VALID_DAY_MONTH_PATTERNS)
    elif field.type == "bigint":
        pattern = "-?[0-9]{1,18}+"
    else:
        integer_digits, scale = _get_decimal_digits(field)
        pattern = rf"-?[0-9]{{1,{integer_digits}}}+(?:\.[0-9]{{1,{scale}}}+)?+"
    return f'(?:{pattern}|"(?:{pattern})"' + (")" if field.required else '|""|)')


def _build_exact_cast_pattern(field: Field, date_formats: Sequence[str]) -> str:
    """Build a regex matching strings that a cast either converts losslessly or rejects."""
    if field.type == "date":
        return _build_date_pattern(date_formats, _ANY_DAY_MONTH_PATTERNS)
    if field.type == "bigint":
        return "-?[0-9]++"
    integer_digits, scale = _get_decimal_digits(field)
    return rf"-?0*[0-9]{{1,{integer_digits}}}+(?:\.[0-9]{{1,{scale}}}+0*+)?"


def _build_date_pattern(
    formats: Sequence[str], day_month_patterns: Sequence[tuple[str, str]]
) -> str:
    return "|".join(
        re.escape(date_format)
        .replace("YYYY", _YEAR_PATTERN)
        .replace("MM", month)
        .replace("DD", day)
        for date_format in formats
        for day, month in day_month_patterns
    )


def _as_iso_date(text: str) -> str:
    year_first = (
        f"concat_ws('-', substr({text}, 7), substr({text}, 4, 2), substr({text}, 1, 2))"
    )
    return f"if(substr({text}, 5, 1) = '-', {text}, {year_first})"


def _get_decimal_digits(field: Field) -> tuple[int, int]:
    """Return the maximum number of digits before and after the decimal point for a decimal field."""
    match = re.fullmatch(r"decimal\((\d+),(\d+)\)", field.type)
    if not match:
        raise ValueError(
            f"column {field.name}: files cannot hold values of type {field.type}"
        )
    precision, scale = map(int, match.groups())
    return precision - scale, scale
