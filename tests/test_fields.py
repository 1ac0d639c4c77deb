"""Tests for line splitting, field parsing and character decoding. The malformed inputs are synthetic."""

import re
from datetime import date, timedelta
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col

from daybook.functions.encoding import decode_windows_1252, is_utf8
from daybook.functions.fields import (
    DASHED_DATE,
    DOTTED_DATE,
    ISO_DATE,
    parse_date,
    parse_field,
    build_fast_path_pattern,
    split_line,
)
from daybook.ingest.inspection import find_constraint_violations
from daybook.ingest.layouts import FileLayout
from daybook.ingest.parsing import Delivery
from daybook.schemas import AMOUNT, Field, TableSpec

FORMATS = [DOTTED_DATE, ISO_DATE]

# For each field: valid inputs mapped to their parsed values, and invalid inputs mapped to the rules they violate.
CASES = {
    Field("key", "bigint", required=True): (
        {
            "7": 7,
            "-007": -7,
            "-0": 0,
            str(2**63 - 1): 2**63 - 1,
            str(-(2**63)): -(2**63),
            "0" * 30 + "5": 5,
        },
        {"": "not_null"}
        | dict.fromkeys(
            ["+1", " 1", "1 ", "1\n", "1.0", "1e3", "-", "٣", str(2**63)], "type"
        ),
    ),
    Field("amount", AMOUNT): (
        {"": None}
        | {
            text: Decimal(text)
            for text in ["5", "-0.5", "1.2300", "0" * 20 + "1.25", "9" * 16 + ".99"]
        },
        dict.fromkeys(
            ["1.005", "1,5", "1.", ".5", "+1", "1e2", "NaN", " 1", "1" + "0" * 16],
            "type",
        ),
    ),
    Field("day", "date"): (
        {
            "": None,
            "31.12.2017": date(2017, 12, 31),
            "2016-02-29": date(2016, 2, 29),
            "0001-01-01": date.min,
        },
        dict.fromkeys(
            [
                "29.02.2018",
                "1.1.2018",
                "31-12-2017",
                "2018-13-01",
                "2018-01-01 ",
                "01.01.0000",
            ],
            "type",
        ),
    ),
    Field("code", "string", max_length=3): (
        {"": None} | {text: text for text in ["036", " ", "РУБ", "\U0001f4b0" * 3]},
        dict.fromkeys(["0036", "643 "], "length"),
    ),
}


def reference_split_line(line: str) -> list[str]:
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += "" if character == '"' else character
        elif character == ";":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == '"' or state == "closed":
            return line.split(";")
        else:
            fields[-1], state = fields[-1] + character, "bare"
    return line.split(";") if state == "quoted" else fields


def evaluate_column(spark, texts, column):
    return dict(
        spark.createDataFrame([(text,) for text in texts], ["text"])
        .select("text", column)
        .collect()
    )


def test_split_line_matches_reference_implementation(spark):
    lines = [
        "".join(characters)
        for length in range(8)
        for characters in product('я;"', repeat=length)
    ]
    lines += ['"$1\\";\\', '" a ";\r; b', '"a"' + ';"b""c"' * 5000, '"' + "x" * 50_000]
    assert evaluate_column(spark, lines, split_line(col("text"))) == {
        line: reference_split_line(line) for line in lines
    }


@pytest.mark.side_by_side
@pytest.mark.parametrize("field", CASES, ids=lambda field: field.type)
def test_parses_valid_inputs_and_returns_null_for_invalid_inputs(spark, field):
    valid, invalid = CASES[field]
    assert evaluate_column(
        spark, valid | invalid, parse_field("text", field, FORMATS)
    ) == valid | dict.fromkeys(invalid)


@pytest.mark.side_by_side
@pytest.mark.parametrize("field", CASES, ids=lambda field: field.type)
def test_invalid_inputs_report_expected_constraint_violations(spark, field):
    valid, invalid = CASES[field]
    spec = TableSpec("ds", "pairs", (field, Field("other", "string")))
    lines_df = spark.createDataFrame(
        [(text, 2, f"{text};") for text in valid | invalid],
        ["file_name", "line_no", "line"],
    )
    violations_df = find_constraint_violations(
        Delivery(lines_df, FileLayout("load", spec, spec.fields))
    )
    assert dict(violations_df.select("file_name", "rule").collect()) == invalid


@pytest.mark.side_by_side
@pytest.mark.parametrize("field", CASES, ids=lambda field: field.type)
def test_fast_path_pattern_rejects_invalid_inputs(spark, field):
    _, invalid = CASES[field]
    matches_fast_path = col("text").rlike(
        rf"\A{build_fast_path_pattern(field, FORMATS)}\z"
    )
    assert not any(
        evaluate_column(
            spark, [*invalid, *(f'"{text}"' for text in invalid)], matches_fast_path
        ).values()
    )


def test_leap_year_dates_parse_and_all_but_leap_day_match_fast_path(spark):
    texts = [f"{day:02}-{month:02}-2016" for day in range(33) for month in range(14)]
    valid_dates = {
        f"{day:%d-%m-%Y}": day
        for day in (date(2016, 1, 1) + timedelta(offset) for offset in range(366))
    }
    assert (
        evaluate_column(spark, texts, parse_date("text", DASHED_DATE))
        == dict.fromkeys(texts) | valid_dates
    )
    fast_path_pattern = re.compile(
        build_fast_path_pattern(Field("day", "date"), [DASHED_DATE])
    )
    assert set(filter(fast_path_pattern.fullmatch, texts)) == set(valid_dates) - {
        "29-02-2016"
    }


def test_every_byte_decodes_as_windows_1252(spark):
    line = bytes(range(256))
    assert evaluate_column(spark, [line], decode_windows_1252(col("text"))) == {
        line: line.decode("cp1252", "replace")
    }


def test_is_utf8_rejects_overlong_truncated_and_surrogate_sequences(spark):
    expected = {
        b"": True,
        "П\ufffd".encode(): True,
        b"\xc0\x80": False,
        b"\xd0": False,
        b"\xed\xa0\x80": False,
    }
    assert evaluate_column(spark, expected, is_utf8(col("text"))) == expected
