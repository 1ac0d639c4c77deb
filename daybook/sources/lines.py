"""Read source files as rows of ``file_name``, ``line_no`` and ``line``."""

from __future__ import annotations

import os
from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    replace,
    row_number,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from daybook.operators.sizes import is_small
from daybook.paths import FileInfo, StoragePath
from daybook.schemas import POSTINGS
from daybook.scratch import stage


class LineSource(Protocol):
    """An interface for listing source files and reading their lines."""

    def lines(self, table_name: str) -> DataFrame:
        """Read the lines of a table's source files, numbered from 1 within each file."""

    def files(self, table_name: str) -> list[FileInfo]:
        """List the files that contain a table's lines. A resumed run uses them to detect changed inputs."""


class CsvFolder:
    """A folder of CSV files, each named ``<table>*<suffix>`` after its target table.

    ``line_sep`` is the line separator. By default, all standard line endings are accepted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | os.PathLike,
        suffix: str = ".csv",
        line_sep: str | None = None,
    ) -> None:
        self.path = StoragePath(spark, folder)
        self._spark = spark
        self._suffix = suffix
        self._line_end = line_sep

    def __str__(self) -> str:
        return str(self.path)

    def lines(self, table_name: str) -> DataFrame:
        """Read the lines of a table's files. Postings require a file, since a load without one would truncate the table."""
        if (
            table_name == POSTINGS.name
            and self._scan(self._spark.read, table_name).isEmpty()
        ):
            raise FileNotFoundError(
                f"{self} has no {table_name}*{self._suffix} with at least a header"
            )
        return self.any_lines(table_name)

    def any_lines(self, table_name: str) -> DataFrame:
        """Read the lines of a table's files, allowing missing or empty files."""
        lines_df = self._scan(self._spark.read, table_name)
        # Spark skips zero-byte files. Add an empty first line for each so that it fails header validation.
        if empty_file_names := [
            file.name for file in self.files(table_name) if not file.size
        ]:
            empty_files_df = self._spark.range(1, numPartitions=1).select(
                explode(lit(empty_file_names)).alias("file_name")
            )
            lines_df = lines_df.union(
                empty_files_df.selectExpr("file_name", "0L AS block", "X'' AS line")
            )
        return add_line_numbers(lines_df)

    def files(self, table_name: str) -> list[FileInfo]:
        return self.path.files(f"{table_name}*{self._suffix}")

    def stream(self, table_name: str, files_per_batch: int = 1000) -> DataFrame:
        """Stream the lines of a table's files as they arrive. Apply :func:`add_line_numbers` to each micro-batch."""
        return self._scan(
            self._spark.readStream.option("maxFilesPerTrigger", files_per_batch),
            table_name,
        )

    def _scan(
        self, reader: DataFrameReader | DataStreamReader, table_name: str
    ) -> DataFrame:
        text_df = reader.option("pathGlobFilter", f"{table_name}*{self._suffix}").text(
            str(self), lineSep=self._line_end
        )
        return text_df.select(
            scanned_file_name(),
            col("_metadata.file_block_start").alias("block"),
            col("value").cast("binary").alias("line"),
        )


def scanned_file_name() -> Column:
    """Return the ``file_name`` column from a file scan's metadata, with Spark's URL encoding decoded."""
    return url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
        "file_name"
    )


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add per-file line numbers to a text scan. Input that already has ``line_no`` is returned unchanged.

    Spark reads large files in blocks. A line's number is its position in its block plus the line count of
    the preceding blocks, so no file has to pass through a single task. The scan is staged because both
    terms must come from the same read. Block offsets are staged so that they are not recomputed each
    time the result is read. A scan small enough for a single task is numbered directly and then staged.
    """
    if "line_no" in lines_df.columns:
        return lines_df
    indexed_df = lines_df.withColumn("place", monotonically_increasing_id())
    if is_small(lines_df):
        line_no = (
            row_number()
            .over(Window.partitionBy("file_name").orderBy("block", "place"))
            .cast("bigint")
        )
        return stage(
            indexed_df.select("file_name", line_no.alias("line_no"), "line")
        ).rows
    staged_df = stage(indexed_df).rows
    preceding_line_count = F.sum("line_count").over(
        Window.partitionBy("file_name").orderBy("block")
    ) - col("line_count")
    block_offsets_df = (
        staged_df.groupBy("file_name", "block")
        .agg(F.min("place").alias("first_place"), count("*").alias("line_count"))
        .select(
            "file_name",
            "block",
            (preceding_line_count - col("first_place") + 1).alias("shift"),
        )
    )
    joined_df = staged_df.join(stage(block_offsets_df).rows, ["file_name", "block"])
    return joined_df.select(
        "file_name", (col("place") + col("shift")).alias("line_no"), "line"
    )
