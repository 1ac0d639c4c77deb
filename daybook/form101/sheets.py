"""Read and write form 101 as a CSV sheet, and apply corrections from other offices.

A sheet has only a few rows per ledger account and month, regardless of how many accounts the bank has,
so it is small enough to be a single file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    map_from_arrays,
    posexplode,
    regexp_extract_all,
    when,
)

from daybook.functions.fields import ISO_DATE, SEPARATOR, parse_field
from daybook.ingest.parsing import deduplicate_lines
from daybook.operators.merge import deduplicate_by_precedence
from daybook.paths import StoragePath, TemporaryFolder
from daybook.schemas import FORM101, FORM101_AMOUNTS, MART_TOTAL, Field

_KEY = list(FORM101.key)

# Preserve strings exactly, including whitespace, and escape quotes by doubling them.
_CSV_OPTIONS = {
    "sep": SEPARATOR,
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_AMOUNT_FORMAT = "0.00000000"

# A record ends at a line break outside quotes.
_CSV_RECORD_PATTERN = r'((?:"[^"]*+"|[^"\n]++)*+)\n'


def write_sheet(report_df: DataFrame, path: StoragePath) -> None:
    """Write the report as a single UTF-8 CSV file with a header, overwriting any existing file."""
    amount_exprs = (
        f"format_number({name}, '{_AMOUNT_FORMAT}') AS {name}"
        for name in FORM101_AMOUNTS
    )
    sheet_df = (
        report_df.repartition(1)
        .sortWithinPartitions(*_KEY)
        .selectExpr(*_KEY, *amount_exprs)
    )
    with TemporaryFolder(path.parent, "draft") as staging_dir:
        sheet_df.write.mode("append").options(**_CSV_OPTIONS, emptyValue="").csv(
            str(staging_dir)
        )
        (part_file,) = (name for name in staging_dir.names() if name.endswith(".csv"))
        (staging_dir / part_file).move_over(path)


def read_sheet(path: StoragePath) -> DataFrame:
    """Read a CSV file in the format produced by :func:`write_sheet`. An invalid header or value fails the job."""
    string_schema = ", ".join(f"{name} string" for name in FORM101.columns)
    reader = path.spark.read.schema(string_schema).options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )

    def parse_or_raise(field: Field) -> Column:
        is_empty = isnull(field.name)
        error = expr(
            f"raise_error(concat_ws(' ', 'the sheet has a bad {field.name}:', {field.name}))"
        )
        value = coalesce(parse_field(field.name, field, [ISO_DATE]), error)
        if field.type == "string":
            # The report's string columns are never null, but empty strings are written the same way as nulls.
            return when(is_empty, "").otherwise(value)
        return value if field.required else when(~is_empty, value)

    return reader.csv(str(path)).withColumns(
        {field.name: parse_or_raise(field) for field in FORM101.fields}
    )


def read_sheet_lines(path: StoragePath) -> DataFrame:
    """Return the raw CSV records of a sheet, flagging the first with ``is_header``."""
    records = regexp_extract_all("value", lit(_CSV_RECORD_PATTERN))
    indexed_df = path.spark.read.text(str(path), wholetext=True).select(
        posexplode(records).alias("index", "line")
    )
    return indexed_df.select((col("index") == 0).alias("is_header"), "line")


def extract_corrections(lines_df: DataFrame) -> DataFrame:
    """Return the offices' proposed ``copy_value`` and its source line for each report row and ``measure``.

    Each file is deduplicated to its first line per key. Null amounts are ignored, and later files take precedence.
    """
    deduplicated_df = deduplicate_lines(lines_df, ["file_name", *_KEY])
    amounts_df = deduplicated_df.unpivot(
        [*_KEY, "file_name", "line_no"], FORM101_AMOUNTS, "measure", "copy_value"
    )
    return deduplicate_by_precedence(
        amounts_df.dropna(subset="copy_value"), [*_KEY, "measure"], "file_name"
    )


def apply_corrections(report_df: DataFrame, corrections_df: DataFrame) -> DataFrame:
    """Apply the output of :func:`extract_corrections` to the report. Totals are not recomputed."""
    correction_maps_df = corrections_df.groupBy(*_KEY).agg(
        expr("map_from_entries(collect_list((measure, copy_value))) AS edits")
    )
    return report_df.join(correction_maps_df, _KEY, "left").select(
        *_KEY,
        *(coalesce(col("edits")[name], name).alias(name) for name in FORM101_AMOUNTS),
    )


def find_effective_corrections(
    report_df: DataFrame, corrections_df: DataFrame
) -> DataFrame:
    """Return the rows from :func:`extract_corrections` that change a report amount, with the old and new values."""
    amounts_by_measure = map_from_arrays(lit(FORM101_AMOUNTS), array(*FORM101_AMOUNTS))
    return (
        report_df.join(corrections_df, _KEY)
        .withColumn("report_value", amounts_by_measure[col("measure")])
        .where("copy_value != report_value")
        .withColumn(
            "difference", (col("copy_value") - col("report_value")).cast(MART_TOTAL)
        )
        .select(
            *_KEY,
            "measure",
            "report_value",
            "copy_value",
            "difference",
            "file_name",
            "line_no",
        )
    )
