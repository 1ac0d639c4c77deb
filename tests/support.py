"""Test helpers for building small inputs, injecting faults, and comparing results with DuckDB."""

from collections import Counter
from contextlib import redirect_stdout
from datetime import date
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from daybook.ingest.layouts import FileLayout
from daybook.schemas import TableSpec
from daybook.sources.table import Commit, Table
from daybook.sources.warehouse import Warehouse


class FaultInjectingWarehouse(Warehouse):
    """A warehouse that injects failures into one table's commits.

    Each commit consumes the next entry in ``crashes``: "before" or "after" raises ``error`` before or after
    the commit is published, and None lets it succeed.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        spec: TableSpec,
        crashes: list[str | None],
        error: BaseException,
    ) -> None:
        super().__init__(warehouse.spark, warehouse.root)
        self.crashes = crashes
        self._name = spec.name
        self._error = error

    def table(self, spec: TableSpec) -> Table:
        patched_table = super().table(spec)

        def publish(commit: Commit) -> None:
            crash_point = (
                self.crashes.pop(0)
                if self.crashes and spec.name == self._name
                else None
            )
            if crash_point != "before":
                Table._publish(patched_table, commit)
            if crash_point:
                raise self._error

        patched_table._publish = publish
        return patched_table


def jan(day: int) -> date:
    return date(2018, 1, day)


def table(spark: SparkSession, spec: TableSpec, *rows: tuple) -> DataFrame:
    """Create a DataFrame with the schema of ``spec``. Values may be strings; omitted trailing columns are null."""
    records = [
        {
            name: str(value)
            for name, value in zip(spec.columns, row)
            if value is not None
        }
        for row in rows
    ]
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            records, pa.schema(dict.fromkeys(spec.columns, pa.string()))
        )
    )
    return df.selectExpr(
        *(f"CAST({field.name} AS {field.type})" for field in spec.fields)
    )


def header(layout: FileLayout) -> str:
    return ";".join(layout.columns).upper()


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as plan:
        df.explain()
    return plan.getvalue()


def count_file_scans(df: DataFrame) -> int:
    """Return the number of file scans in the physical plan of ``df``."""
    return get_query_plan(df).count("FileScan")


def to_multiset(rows: DataFrame | list[tuple]) -> Counter:
    """Convert rows to a multiset for comparisons that ignore order but count duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def run_sql(data_dir: str | Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect(config={"threads": 2}) as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = conn.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_equals_sql(actual_df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that ``actual_df`` matches the DuckDB result, comparing only doubles with a relative tolerance."""
    columns, expected = run_sql(data_dir, sql)
    assert actual_df.columns == columns
    double_mask = [dtype == "double" for _, dtype in actual_df.dtypes]

    def select_values(row: tuple, select_doubles: bool) -> tuple:
        return tuple(
            value
            for value, is_double in zip(row, double_mask)
            if is_double == select_doubles
        )

    actual = actual_df.collect()
    actual_keys, expected_keys = (
        to_multiset([select_values(row, False) for row in rows])
        for rows in (actual, expected)
    )
    assert (list(actual_keys - expected_keys), list(expected_keys - actual_keys)) == (
        [],
        [],
    ), f"surplus and missing rows in {data_dir}"
    if any(double_mask):
        expected_doubles = {
            select_values(row, False): select_values(row, True) for row in expected
        }
        for row in actual:
            assert select_values(row, True) == pytest.approx(
                expected_doubles[select_values(row, False)], rel=1e-9
            ), row
