"""Load delivered files into their target tables. All loads are idempotent."""

from __future__ import annotations

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from daybook.functions.accounting import sum_or_zero
from daybook.ingest.layouts import (
    DETAIL_LAYOUTS,
    POSTING_FILES,
    HeaderPolicy,
    FileLayout,
)
from daybook.ingest.parsing import Delivery, deduplicate_lines
from daybook.operators.merge import (
    deduplicate_by_precedence,
    merge_partial_updates,
    union_all,
)
from daybook.runs import Run, StepError, step
from daybook.schemas import POSTING_COLUMNS, POSTINGS_WITH_LINEAGE, Field, TableSpec
from daybook.scratch import observe_metrics, stage, staging_scope
from daybook.sources.lines import LineSource
from daybook.sources.table import Table
from daybook.sources.warehouse import Warehouse

QUARANTINE = TableSpec(
    "ds",
    "ft_posting_f_quarantine",
    (
        Field("file_name", "string"),
        Field("line_no", "bigint"),
        Field("line", "string"),
        Field("reason", "string"),
    ),
)

_QUARANTINE_REASONS = {
    "oper_date": "date",
    "credit_account_rk": "account",
    "debet_account_rk": "account",
    "credit_amount": "amount",
    "debet_amount": "amount",
}

LOAD_METRICS = [
    "files_loaded",
    "files_refused",
    "lines_loaded",
    "rows_before",
    "rows_after",
]


class LoadResult(NamedTuple):
    """File validation results (``verdicts``), applied typed rows (``lines``) and step log metrics (``figures``)."""

    verdicts: DataFrame
    lines: DataFrame
    figures: dict[str, Any]


def get_file_log_spec(load_name: str) -> TableSpec:
    """Return the spec of the table that logs each file processed by ``load_name`` and any rejection reason."""
    fields = (
        Field("load_id", "bigint"),
        Field("file_name", "string"),
        Field("encoding", "string"),
        Field("header", "array<string>"),
        Field("data_lines", "bigint"),
        Field("bad_lines", "bigint"),
        Field("reason", "string"),
    )
    return TableSpec(
        "logs",
        f"{load_name}_files",
        fields,
        key=("load_id", "file_name"),
        partition="load_id",
    )


def log_validation_results(
    file_log: Table, load_id: int, validation_df: DataFrame
) -> tuple[DataFrame, dict[str, Any]]:
    """Write a load's validation results to its file log and return the stored rows and summary metrics."""
    is_accepted = col("reason").isNull()
    validation_df, observation = observe_metrics(
        validation_df,
        files_loaded=count_if(is_accepted),
        files_refused=count_if(~is_accepted),
        lines_loaded=sum_or_zero(when(is_accepted, col("data_lines")), "bigint"),
        refused_file=F.min(when(~is_accepted, col("file_name"))),
    )
    file_log.replace(
        validation_df.withColumn("load_id", lit(load_id)), [load_id], gather=False
    )
    return file_log.read([load_id]), observation.get


def load_files(
    run: Run, source: LineSource, layout: FileLayout, strict: bool = False
) -> None:
    """Load one table's files from ``source`` as a step of ``run``.

    Any validation error rejects the whole file, so none of its rows are written. If ``strict``, the load also fails.
    """

    @staging_scope()
    def attempt_load() -> dict[str, Any]:
        return load_delivery(
            run, Delivery(source.lines(layout.file_prefix), layout), strict
        ).figures

    run.step(layout.step, attempt_load, reads=source.files(layout.file_prefix))


def load_delivery(
    run: Run, delivery: Delivery, strict: bool, keep_winners: bool = False
) -> LoadResult:
    """Log each file's validation result and load the accepted files.

    With ``keep_winners``, the deduplicated upsert rows stay staged so they can be reused without reparsing.
    """
    layout = delivery.layout
    validation_df, metrics = log_validation_results(
        run.warehouse.table(get_file_log_spec(layout.step)),
        run.run_id,
        delivery.verdicts(),
    )
    if strict and metrics["files_refused"]:
        message = f"{metrics['files_refused']} file(s) refused, the first of them {metrics['refused_file']}"
        raise StepError(message, refused_file=metrics["refused_file"])
    table = run.warehouse.table(layout.table)
    rows_before = table.count()
    applied_df, rows_written = _write_to_table(
        table, delivery.accepted_lines(validation_df), layout, keep_winners
    )
    row_counts = {
        "row_count": rows_written,
        "rows_before": rows_before,
        "rows_after": table.count(),
    }
    return LoadResult(
        validation_df,
        applied_df,
        {"table_name": layout.table.name, **metrics, **row_counts},
    )


def _write_to_table(
    table: Table, lines_df: DataFrame, layout: FileLayout, keep_winners: bool
) -> tuple[DataFrame, int]:
    """Overwrite, upsert or partially update ``table``, depending on its key and the file layout.

    Return the applied lines and the number of rows written.
    """
    spec = table.spec
    if not spec.key:
        return lines_df, table.overwrite(add_missing_columns(lines_df, spec))
    if layout.header is not HeaderPolicy.KEY_AND_ANY_OTHERS:
        deduplicated_df = deduplicate_lines(lines_df, list(spec.key)).select(
            "file_name", *spec.columns
        )
        if not keep_winners:
            return deduplicated_df, table.upsert(deduplicated_df)
        staged = stage(deduplicated_df, **table.merge_figures())
        return staged.rows, table.upsert(staged.rows, figures=staged.figures)
    # Treat existing rows as a file that has the lowest precedence and supplies every column.
    existing_df = table.read().withColumns(
        {"file_name": lit(""), "header": lit(spec.columns)}
    )
    merged_df = merge_partial_updates(
        union_all(existing_df, lines_df),
        spec.key,
        spec.value_columns,
        "file_name",
        "header",
    )
    return lines_df, table.overwrite(merged_df)


def add_missing_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add a null column for each table column missing from ``df``."""
    return df.withColumns(
        {name: lit(None) for name in spec.columns if name not in df.columns}
    )


def load_detail_tables(run: Run, source: LineSource, strict: bool = False) -> None:
    """Load the six detail tables in parallel."""
    side_by_side(run, lambda layout: load_files(run, source, layout, strict))


def side_by_side(
    run: Run,
    load_fn: Callable[[FileLayout], None],
    layouts: Collection[FileLayout] = DETAIL_LAYOUTS,
) -> None:
    """Run ``load_fn`` for all layouts concurrently. Each load runs to completion even if another fails."""
    thread_target = inheritable_thread_target(run.warehouse.spark)(load_fn)
    with ThreadPoolExecutor(len(layouts)) as pool:
        futures = [pool.submit(thread_target, layout) for layout in layouts]
    for future in futures:
        future.result()


def read_load_metrics(warehouse: Warehouse, run_id: int) -> DataFrame:
    """Return the metrics logged by each table's latest load attempt in a run."""
    metric_exprs = (f"bigint(details.{name}) AS {name}" for name in LOAD_METRICS)
    attempts_df = (
        warehouse.log.read(run_id)
        .coalesce(1)
        .selectExpr("details.table_name", "attempt", *metric_exprs)
    )
    return deduplicate_by_precedence(
        attempts_df.dropna(subset="table_name"), ["table_name"], "attempt"
    ).drop("attempt")


@step(POSTING_FILES.step)
@staging_scope()
def load_valid_postings(run: Run, source: LineSource) -> dict[str, int]:
    """Overwrite the postings table with the valid lines and quarantine the invalid ones."""
    parsed_df = Delivery(source.lines(POSTING_FILES.file_prefix), POSTING_FILES).parsed
    raw_line_expr = "if(fault IS NULL, NULL, make_valid_utf8(text)) AS line"
    lines_df = stage(
        parsed_df.selectExpr(
            "file_name", "line_no", "fault AS reason", raw_line_expr, *POSTING_COLUMNS
        )
    ).rows
    invalid_df = lines_df.where("reason IS NOT NULL").replace(
        _QUARANTINE_REASONS, subset="reason"
    )
    valid_df = add_missing_columns(
        lines_df.where("reason IS NULL"), POSTINGS_WITH_LINEAGE
    )
    return {
        "quarantined": run.warehouse.table(QUARANTINE).overwrite(invalid_df),
        "row_count": run.warehouse.table(POSTINGS_WITH_LINEAGE).overwrite(valid_df),
    }
