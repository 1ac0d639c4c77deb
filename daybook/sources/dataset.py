"""A folder of Parquet tables named ``<table>.parquet``, used as input to the predefined queries."""

from __future__ import annotations

from contextlib import AbstractContextManager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daybook.paths import FileInfo, StoragePath
from daybook.periods import Period
from daybook.runs import Run, logged_run
from daybook.schemas import (
    ACCOUNTS,
    DETAIL_TABLES,
    FORM101,
    POSTINGS,
    SOURCE_BALANCES,
    TableSpec,
)
from daybook.scratch import scratch_folder
from daybook.sources.warehouse import Warehouse

# The reporting month that the predefined queries close, and the following month.
REPORT_DATE = date(2018, 2, 1)
NEXT_REPORT_DATE = date(2018, 3, 1)
REPORT_MONTH = Period.reported_on(REPORT_DATE)
NEXT_MONTH = Period.reported_on(NEXT_REPORT_DATE)
PREVIOUS_MONTH = Period.reported_on(REPORT_MONTH.first)
BOTH_MONTHS = Period(REPORT_MONTH.first, NEXT_MONTH.last)
MID_MONTH = date(2018, 1, 15)

# Tables of raw source file contents (one row per line), mapped to the data type of their line column.
_LINE_TYPES = {
    "posting_lines": "string",
    "balance_lines": "string",
    "account_lines": "binary",
    "lookup_lines": "binary",
    "f101_lines": "string",
}

# The raw line table for each target table. All other targets share lookup_lines.
_LINE_TABLE_BY_TARGET = {
    POSTINGS.name: "posting_lines",
    SOURCE_BALANCES.name: "balance_lines",
    ACCOUNTS.name: "account_lines",
    FORM101.name: "f101_lines",
}


def get_opening_day(period: Period) -> date:
    """Return the date of the source balances that seed ``period``. Later months roll forward from the closed month."""
    return min(REPORT_MONTH.opening_day, Period.reported_on(period.first).last)


class Dataset:
    """Read-only access to the stored detail layer, the step log and the source files."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def __str__(self) -> str:
        return str(self.folder)

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def read(self, spec: TableSpec, period: Period | None = None) -> DataFrame:
        df = self.spark.read.schema(spec.schema).parquet(self.path(spec.name))
        return df.where(period.holds(spec.partition)) if period else df

    def line_table(self, table_name: str) -> DataFrame:
        schema = f"file_name string, line_no bigint, line {_LINE_TYPES[table_name]}"
        return self.spark.read.schema(schema).parquet(self.path(table_name))

    def lines(self, table_name: str) -> DataFrame:
        if table_name in _LINE_TABLE_BY_TARGET:
            return self.line_table(_LINE_TABLE_BY_TARGET[table_name])
        return self.line_table("lookup_lines").where(
            col("file_name").startswith(table_name)
        )

    def files(self, table_name: str) -> list[FileInfo]:
        return StoragePath(
            self.spark, self.path(_LINE_TABLE_BY_TARGET.get(table_name, "lookup_lines"))
        ).files()

    def warehouse(self, *extra_specs: TableSpec) -> Warehouse:
        """Create a temporary warehouse seeded with this dataset's detail layer and the tables in ``extra_specs``."""
        warehouse = Warehouse(self.spark, scratch_folder(self.spark, "warehouse"))
        warehouse.attach(
            {spec.name: self.path(spec.name) for spec in (*DETAIL_TABLES, *extra_specs)}
        )
        return warehouse

    def run(self, job: str) -> AbstractContextManager[Run]:
        """Return a context manager for a logged run against a new temporary warehouse."""
        return logged_run(self.warehouse(), job)
