"""Validate the lines of delivered files, accept or reject each file, and parse accepted files into typed rows.

Lines are never grouped by file, since one file can be most of a delivery. File-level metadata
(encoding, column order, validation result) is aggregated into one row per file and joined back.
A load scans the lines once to validate them and once to parse them, and neither pass shuffles them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    desc,
    explode,
    lit,
    negative,
    replace,
    when,
)

from daybook.functions.encoding import (
    UTF_8,
    WINDOWS_1252,
    decode_utf8,
    decode_windows_1252,
    is_utf8,
)
from daybook.functions.fields import (
    SEPARATOR,
    fold_case,
    parse_field,
    build_fast_path_pattern,
    split_line,
)
from daybook.ingest.layouts import HeaderPolicy, FileLayout
from daybook.operators.joins import join_skewed, broadcast_if_small
from daybook.operators.merge import deduplicate_by_precedence
from daybook.operators.sizes import is_small, materialise_for_sizing
from daybook.operators.skew import HotKeys

# Line-level error codes. Any other ``fault`` value is the name of the first column with an invalid value.
HEADER = "header"
ENCODING = "encoding"
FIELD_COUNT = "field_count"

_IS_HEADER_LINE = "line_no = 1"
_IS_DATA_LINE = "line_no > 1 AND octet_length(line) > 0"

# Only the most common column orders get a fast-path regex. Other files are fully parsed, with the same result.
_MAX_PATTERNS = 32


def raw_column_name(column: str) -> str:
    """Return the name of the column that holds the raw text of ``column`` in parsed lines."""
    return f"{column}_text"


def deduplicate_lines(lines: DataFrame, key: list[str]) -> DataFrame:
    """Deduplicate by key, keeping the first line from the latest file that contains the key."""
    return deduplicate_by_precedence(lines, key, "file_name", negative("line_no"))


def _evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a single-row generator so Spark does not inline it into every downstream filter."""
    return explode(array(expr))


def _is_full_match(pattern: str) -> Column:
    return col("text").rlike(rf"\A{pattern}\z").eqNullSafe(True)


class Delivery:
    """The files delivered for one table, as rows of ``file_name``, ``line_no`` and ``line``."""

    def __init__(self, lines: DataFrame, layout: FileLayout) -> None:
        self.lines = lines
        self.layout = layout
        self._is_small = is_small(lines)
        self._large_files = HotKeys(lines, "file_name")
        self._by_name = layout.header is not HeaderPolicy.ALL_IN_ORDER

    def join_files(
        self, lines: DataFrame, files: DataFrame, how: str, *extra_keys: str
    ) -> DataFrame:
        """Join lines to file-level metadata, broadcasting the metadata only if it is small enough."""
        join_keys = ["file_name", *extra_keys]
        if self._is_small:
            return lines.join(broadcast_if_small(files), join_keys, how)
        return join_skewed(
            lines, materialise_for_sizing(files), join_keys, how, busy=self._large_files
        )

    @cached_property
    def decoded(self) -> DataFrame:
        """All lines with their file's ``encoding`` and their decoded ``text``."""
        if not self.layout.encoding_fallback:
            return self.lines.withColumns({"encoding": lit(UTF_8), "text": self._text})
        non_utf8_lines = self.lines.where(~is_utf8(col("line")))
        legacy_files = non_utf8_lines.groupBy("file_name").agg(
            lit(WINDOWS_1252).alias("encoding")
        )
        with_encoding = self.join_files(self.lines, legacy_files, "left").fillna(
            UTF_8, subset="encoding"
        )
        return with_encoding.withColumn("text", self._text)

    @cached_property
    def headers(self) -> DataFrame:
        """One row per file that has a first line, with its lowercased column names as ``header``."""
        headers = self.decoded.where(_IS_HEADER_LINE).select(
            "file_name", _evaluate_once(self._names).alias("header")
        )
        return headers if self._is_small else materialise_for_sizing(headers)

    @cached_property
    def split(self) -> DataFrame:
        """The decoded data lines with their ``fields``."""
        return self.decoded.where(_IS_DATA_LINE).withColumn("fields", self._fields)

    @cached_property
    def parsed(self) -> DataFrame:
        """Data lines with raw and typed columns, and the first error, if any, as ``fault``. Invalid values are null."""
        return self._judged(self._screened.where(_IS_DATA_LINE))

    def doubtful_lines(self) -> DataFrame:
        """Parse and return only the data lines that miss the fast path and so may have a ``fault``."""
        return self._judged(self._screened.where(f"{_IS_DATA_LINE} AND NOT is_plain"))

    def verdicts(self) -> DataFrame:
        """Validate each file, returning ``header_ok``, ``data_lines``, ``bad_lines`` and any rejection ``reason``.

        Each row also has the metadata needed to read the file: its ``encoding``, and its ``header`` if
        columns are matched by name.
        """
        header_names = when(F.expr(_IS_HEADER_LINE), self._names)
        to_parse = F.expr(
            "text" if self.layout.unique_keys else "if(is_plain, NULL, text)"
        )
        error_codes = f"array{(HEADER, ENCODING, FIELD_COUNT, *self.layout.columns)}"
        # A numeric error index allows hash aggregation; a string error code would make Spark sort all lines first.
        agg_exprs = [
            f"bool_or(names IS NOT NULL AND {self._accepts('names')}) AS header_ok",
            "count_if(is_data) AS data_lines",
            "count(bad_line) AS bad_lines",
            "min(bad_line) AS first_bad_line",
            f"min_by(array_position({error_codes}, fault) - 1, bad_line) AS fault_no",
            f"{self._repeats_key()} AS repeats_key",
        ]
        reason_expr = f"""CASE
            WHEN NOT header_ok THEN 'bad header'
            WHEN bad_lines > 0 THEN concat('line ', first_bad_line, ': bad ', {error_codes}[fault_no])
            WHEN repeats_key THEN 'repeated key'
        END AS reason"""
        validation_results = (
            self._judged(
                self._screened.withColumns({"names": header_names, "text": to_parse})
            )
            .selectExpr(
                "*",
                f"{_IS_DATA_LINE} AS is_data",
                "if(is_data AND isnotnull(fault), line_no, NULL) bad_line",
            )
            .groupBy("file_name", "encoding")
            .agg(*map(F.expr, agg_exprs))
            .selectExpr(
                "file_name",
                "encoding",
                "header_ok",
                "data_lines",
                "bad_lines",
                reason_expr,
            )
        )
        if self._by_name:
            return validation_results.join(self.headers, "file_name", "left")
        return validation_results.selectExpr(
            "*", "CAST(NULL AS array<string>) AS header"
        )

    def accepted_lines(self, validation_results: DataFrame | None = None) -> DataFrame:
        """Return the typed data lines of the files that pass validation, with ``file_name`` and ``line_no``.

        If the layout allows files to omit columns, ``header`` lists the columns present in each line's file.
        """
        accepted = (
            self.verdicts() if validation_results is None else validation_results
        ).where("reason IS NULL")
        files = accepted.selectExpr("file_name", "encoding", "header", self._places)
        text = self._text
        if all(field.type != "string" for field in self.layout.fields):
            # Valid dates and numbers can only have enclosing quotes, so it is safe to strip them all.
            text = replace(text, lit('"'))
        lines = self.join_files(self.lines.where(_IS_DATA_LINE), files, "inner")
        typed = self._typed(lines.withColumns({"text": text, "is_plain": lit(True)}))
        header_columns = (
            ["header"] if self.layout.header is HeaderPolicy.KEY_AND_ANY_OTHERS else []
        )
        return typed.selectExpr(
            "file_name", "line_no", *self.layout.columns, *header_columns
        )

    @cached_property
    def _screened(self) -> DataFrame:
        """All decoded lines. Nearly all are ``is_plain``: a fast-path regex validates them without splitting."""
        patterns = {
            field.name: build_fast_path_pattern(field, self.layout.date_formats)
            for field in self.layout.fields
        }
        if not self._by_name:
            return self.decoded.withColumn(
                "is_plain", _is_full_match(SEPARATOR.join(patterns.values()))
            )
        map_entries = ", ".join(
            f"'{name}', r'{field_pattern}'" for name, field_pattern in patterns.items()
        )
        line_pattern = F.expr(
            f"array_join(transform(header, name -> map({map_entries})[name]), '{SEPARATOR}')"
        )
        files = self.headers.where(self._accepts("header"))
        # Spark compiles a literal regex once, but recompiles one from a column whenever it changes between rows.
        top_patterns = [
            row[0]
            for row in files.groupBy(line_pattern)
            .count()
            .orderBy(desc("count"))
            .take(_MAX_PATTERNS)
        ]
        pattern_index = array_position(
            lit(top_patterns).cast("array<string>"), line_pattern
        ).alias("pattern")
        matches = (
            when(col("pattern") == i, _is_full_match(pattern))
            for i, pattern in enumerate(top_patterns, 1)
        )
        lines = self.join_files(
            self.decoded, files.select("*", F.expr(self._places), pattern_index), "left"
        )
        return lines.withColumn("is_plain", coalesce(*matches, lit(False)))

    def _typed(self, lines: DataFrame) -> DataFrame:
        """Add ``fields``, and each column's raw text and typed value."""
        index_sql = "places[{}]" if self._by_name else "{}"
        raw_exprs = (
            f"get(fields, {index_sql.format(i)}) AS {raw_column_name(name)}"
            for i, name in enumerate(self.layout.columns)
        )
        return (
            lines.withColumn("fields", self._fields)
            .selectExpr("*", *raw_exprs)
            .withColumns(self._values)
        )

    def _judged(self, lines: DataFrame) -> DataFrame:
        """Parse lines from ``_screened`` and add their first validation error as ``fault``."""
        num_fields = "array_size(header)" if self._by_name else len(self.layout.fields)
        invalid_value_cases = " ".join(
            f"WHEN {field.name} IS NULL AND ({field.required} OR {raw_column_name(field.name)} != '') THEN '{field.name}'"
            for field in self.layout.fields
        )
        error_expr = f"""CASE
            WHEN is_plain THEN NULL
            WHEN {num_fields} IS NULL THEN '{HEADER}'
            WHEN NOT is_valid_utf8(text) THEN '{ENCODING}'
            WHEN size(fields) != {num_fields} THEN '{FIELD_COUNT}'
            {invalid_value_cases}
        END AS fault"""
        return self._typed(lines).selectExpr("*", error_expr)

    @cached_property
    def _text(self) -> Column:
        line = col("line")
        as_utf8 = decode_utf8(line, F.expr(_IS_HEADER_LINE))
        if not self.layout.encoding_fallback:
            return as_utf8
        return when(
            col("encoding") == WINDOWS_1252, decode_windows_1252(line)
        ).otherwise(as_utf8)

    @cached_property
    def _names(self) -> Column:
        return split_line(fold_case("text"))

    @cached_property
    def _fields(self) -> Column:
        return _evaluate_once(split_line(col("text")))

    @cached_property
    def _values(self) -> dict[str, Column]:
        return {
            field.name: parse_field(
                raw_column_name(field.name),
                field,
                self.layout.date_formats,
                known_good="is_plain",
            )
            for field in self.layout.fields
        }

    @property
    def _places(self) -> str:
        """SQL for the zero-based index of each layout column in ``header``, or -1 if the column is missing."""
        index_exprs = (
            f"int(array_position(header, '{name}')) - 1" for name in self.layout.columns
        )
        return f"array({', '.join(index_exprs)}) AS places"

    def _accepts(self, header: str) -> str:
        """Build a SQL predicate that checks whether an array of column names is a valid header."""
        columns = f"array{tuple(self.layout.columns)}"
        if self.layout.header is HeaderPolicy.ALL_IN_ORDER:
            return f"{header} = {columns}"
        required = (
            self.layout.columns
            if self.layout.header is HeaderPolicy.ALL_IN_ANY_ORDER
            else self.layout.table.key
        )
        known_and_unique = (
            f"size(array_intersect({header}, {columns})) = size({header})"
        )
        return " AND ".join(
            [
                known_and_unique,
                *(f"array_contains({header}, '{name}')" for name in required),
            ]
        )

    def _repeats_key(self) -> str:
        """Build a SQL aggregate that detects duplicate keys in data lines if the layout requires unique keys."""
        if not self.layout.unique_keys:
            return "false"
        return f"count_if(is_data) > count(DISTINCT if(is_data, struct({', '.join(self.layout.table.key)}), NULL))"
