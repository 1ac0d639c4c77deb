"""Table-level counts and control totals for comparing loads or runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from daybook import schemas
from daybook.functions.accounting import sum_or_zero
from daybook.operators.merge import union_all
from daybook.runs import Run, step
from daybook.schemas import (
    DETAIL_TABLES,
    MART_TABLES,
    MART_TOTAL,
    POSTING_COLUMNS,
    Field,
    TableSpec,
)
from daybook.sources.warehouse import TableSource

# The column summed to produce each table's control total.
_CONTROL_COLUMNS = {
    schemas.POSTINGS: "credit_amount",
    schemas.SOURCE_BALANCES: "balance_out",
    schemas.RATES: "reduced_cource",
    schemas.TURNOVER_MART: "credit_amount_rub",
    schemas.BALANCE_MART: "balance_out_rub",
    schemas.FORM101: "balance_out_total",
}

TABLE_STATISTICS = TableSpec(
    "logs",
    "table_statistics",
    (
        Field("run_id", "bigint"),
        Field("table_name", "string"),
        *(
            Field(name, "bigint")
            for name in ("row_count", "distinct_keys", "repeated_rows", "null_cells")
        ),
        Field("first_date", "date"),
        Field("last_date", "date"),
    ),
    key=("run_id", "table_name"),
    partition="run_id",
)


def profile_table(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row of exact counts and the key's date range. Postings are keyed by their five value columns."""
    key_cols = spec.key or POSTING_COLUMNS
    date_col = next(
        field.name
        for field in spec.fields
        if field.name in key_cols and field.type == "date"
    )
    null_count = expr(" + ".join(f"int({name} IS NULL)" for name in spec.columns))
    return (
        df.groupBy(*key_cols)
        .agg(count("*").alias("copies"), F.sum(null_count).alias("nulls"))
        .agg(
            lit(spec.name).alias("table_name"),
            sum_or_zero("copies", "bigint").alias("row_count"),
            count("*").alias("distinct_keys"),
            sum_or_zero(col("copies") - 1, "bigint").alias("repeated_rows"),
            sum_or_zero("nulls", "bigint").alias("null_cells"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
        )
    )


@step("profile_tables")
def profile_detail_tables(run: Run) -> int:
    """Profile the six detail tables and write the results to this run's partition of the statistics log."""
    profiles = union_all(
        *(profile_table(run.warehouse.read(spec), spec) for spec in DETAIL_TABLES)
    )
    stats_table = run.warehouse.table(TABLE_STATISTICS)
    return stats_table.replace(
        profiles.withColumn("run_id", lit(run.run_id)), [run.run_id], gather=False
    )


def compute_control_totals(tables: TableSource) -> DataFrame:
    """Return the ``row_count`` of each detail table, mart and report, and the ``control_total`` of its main amount."""
    table_totals = (
        tables.read(spec).agg(
            lit(spec.name).alias("table_name"),
            count("*").alias("row_count"),
            sum_or_zero(_CONTROL_COLUMNS.get(spec, lit(0)), MART_TOTAL).alias(
                "control_total"
            ),
        )
        for spec in (*DETAIL_TABLES, *MART_TABLES)
    )
    return union_all(*table_totals)
