"""Validate and profile a delivery without loading it."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    every,
    expr,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    min_by,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from daybook.functions.accounting import sum_or_zero
from daybook.functions.fields import DASHED_DATE, DOTTED_DATE, ISO_DATE, parse_date
from daybook.ingest.parsing import (
    FIELD_COUNT,
    Delivery,
    deduplicate_lines,
    raw_column_name,
)
from daybook.operators.merge import union_all
from daybook.schemas import AMOUNT_TOTAL, POSTING_COLUMNS, Field

KNOWN_DATE_FORMATS = (DOTTED_DATE, DASHED_DATE, ISO_DATE)


def precheck_files(delivery: Delivery) -> DataFrame:
    """Report whether each file would pass validation, with any missing or unknown header columns."""
    expected_columns = lit(delivery.layout.columns)
    header = coalesce("header", array())
    unknown_columns = F.filter(
        header, lambda name: (name != "") & ~array_contains(expected_columns, name)
    )
    return (
        delivery.verdicts()
        .drop("header")
        .join(delivery.headers, "file_name", "left")
        .select(
            "file_name",
            "header_ok",
            array_join(array_except(expected_columns, header), ",").alias(
                "missing_columns"
            ),
            array_join(transform(unknown_columns, lambda name: lower(name)), ",").alias(
                "unknown_columns"
            ),
            "data_lines",
            when(col("header_ok"), col("bad_lines")).alias("bad_lines"),
            isnull("reason").alias("accepted"),
        )
    )


def find_constraint_violations(delivery: Delivery) -> DataFrame:
    """Return one row per field that violates a ``rule``: "not_null", "type" or "length".

    A line with the wrong field count is reported once, under column ``*``.
    """

    def build_stack_row(field: Field) -> str:
        raw_column = raw_column_name(field.name)
        empty_rule = "'not_null'" if field.required else "NULL"
        invalid_rule = "'length'" if field.type == "string" else "'type'"
        rule = f"CASE WHEN {raw_column} = '' THEN {empty_rule} WHEN {field.name} IS NULL THEN {invalid_rule} END"
        return f"'{field.name}', {rule}, {raw_column}"

    stack_rows = [
        f"'*', '{FIELD_COUNT}', ''",
        *map(build_stack_row, delivery.layout.fields),
    ]
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (column_name, rule, value)"
    return (
        delivery.doubtful_lines()
        .selectExpr(
            "file_name",
            "line_no",
            f"size(fields) = {len(delivery.layout.fields)} AS is_complete",
            stack_expr,
        )
        .where("rule IS NOT NULL AND is_complete = (column_name != '*')")
        .selectExpr(
            "file_name", "line_no", "column_name", "rule", "nullif(value, '') AS value"
        )
    )


def parse_typed_lines(delivery: Delivery) -> DataFrame:
    """Return data lines with the expected field count, cast where possible, with a ``loadable`` flag."""
    columns = delivery.layout.columns
    return delivery.parsed.where(size("fields") == len(columns)).select(
        "file_name", "line_no", *columns, col("fault").isNull().alias("loadable")
    )


def summarize_duplicate_keys(delivery: Delivery) -> DataFrame:
    """Return the first valid line per file and key, with a ``dropped`` duplicate count and a ``conflicting`` flag."""
    spec = delivery.layout.table

    def has_conflicting_values(name: str) -> Column:
        return ~F.min(name).eqNullSafe(F.max(name)) | ~count(name).isin(
            lit(0), count("*")
        )

    return (
        delivery.parsed.where("fault IS NULL")
        .groupBy("file_name", *spec.key)
        .agg(
            F.min("line_no").alias("line_no"),
            *(min_by(name, "line_no").alias(name) for name in spec.value_columns),
            (count("*") - 1).alias("dropped"),
            reduce(operator.or_, map(has_conflicting_values, spec.value_columns)).alias(
                "conflicting"
            ),
        )
        .select("file_name", "line_no", *spec.columns, "dropped", "conflicting")
    )


def convert_date_columns(delivery: Delivery) -> DataFrame:
    """Explode data lines into one row per field, converting DD.MM.YYYY dates to ISO using the legacy rules.

    Conversion is all or nothing per file and column: one value in another format leaves the column unchanged.
    """
    fields_df = delivery.split.select("file_name", "line_no", posexplode("fields"))
    fields_df = fields_df.selectExpr(
        "file_name", "line_no", "pos + 1 AS position", "nullif(col, '') AS value"
    )
    parsed_date = parse_date("value", DOTTED_DATE)
    is_date_column = every(when(isnotnull("value"), isnotnull(parsed_date)))
    date_columns_df = (
        fields_df.groupBy("file_name", "position")
        .agg(is_date_column.alias("converted"))
        .where("converted")
    )
    is_converted = coalesce("converted", lit(False))
    return delivery.join_files(fields_df, date_columns_df, "left", "position").select(
        "file_name",
        "line_no",
        "position",
        when(is_converted, parsed_date.cast("string"))
        .otherwise(col("value"))
        .alias("value"),
        is_converted.alias("converted"),
    )


def date_formats(delivery: Delivery, column: str) -> DataFrame:
    """Return the line count and date range for each format of ``column``, per file that has the column."""
    position = array_position("header", column).cast("int") - 1
    positions_df = delivery.headers.select("file_name", position.alias("place")).where(
        "place >= 0"
    )
    value, parsed_date = col("value"), col("day")
    # The third character identifies the format of a valid date, so there is no need to parse it again.
    date_format = (
        when(value == "", "empty")
        .when(parsed_date.isNull(), "invalid")
        .when(value.substr(3, 1) == ".", DOTTED_DATE)
        .when(value.substr(3, 1) == "-", DASHED_DATE)
        .otherwise(ISO_DATE)
    )
    return (
        delivery.join_files(delivery.split, positions_df, "inner")
        .withColumn("value", coalesce(get("fields", "place"), lit("")))
        .withColumn("day", parse_date("value", *KNOWN_DATE_FORMATS))
        .groupBy("file_name", date_format.alias("format"))
        .agg(
            count("*").alias("line_count"),
            F.min(parsed_date).alias("first_date"),
            F.max(parsed_date).alias("last_date"),
        )
    )


def compute_change_set(delivery: Delivery, existing_df: DataFrame) -> DataFrame:
    """Classify each line an upsert would apply as insert, update or unchanged, and list the changed columns."""
    spec = delivery.layout.table
    key = list(spec.key)
    old_values_df = existing_df.select(
        *key, struct(*spec.value_columns).alias("stored")
    )
    is_matched = col("stored").isNotNull()
    changed_columns = (
        when(is_matched & expr(f"NOT {name} <=> stored.{name}"), name)
        for name in spec.value_columns
    )
    action = (
        when(~is_matched, "insert")
        .when(col("changed_columns") != "", "update")
        .otherwise("unchanged")
    )
    return (
        deduplicate_lines(delivery.accepted_lines(), key)
        .join(old_values_df, key, "left")
        .withColumn("changed_columns", concat_ws(",", *changed_columns))
        .select(*key, action.alias("action"), "changed_columns", "file_name", "line_no")
    )


def diff_full_refresh(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Count the postings a full refresh would keep, add and remove per day, including duplicates."""
    combined_df = union_all(
        existing_df.select(*POSTING_COLUMNS, lit(False).alias("is_new")),
        incoming_df.select(*POSTING_COLUMNS, lit(True).alias("is_new")),
    )
    old_count = col("old_copies")
    new_count = col("new_copies")
    return (
        combined_df.groupBy(*POSTING_COLUMNS)
        .agg(
            count_if(~col("is_new")).alias("old_copies"),
            count_if("is_new").alias("new_copies"),
        )
        .groupBy("oper_date")
        .agg(
            F.sum(least(old_count, new_count)).alias("kept"),
            F.sum(new_count - least(old_count, new_count)).alias("added"),
            F.sum(old_count - least(old_count, new_count)).alias("removed"),
            sum_or_zero(
                col("credit_amount") * (new_count - old_count), AMOUNT_TOTAL
            ).alias("credit_change"),
        )
    )
