"""Pipeline steps that store form 101 and export, correct and import its CSV sheets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from daybook.form101.report import build_form101
from daybook.form101.sheets import (
    apply_corrections,
    extract_corrections,
    read_sheet,
    write_sheet,
)
from daybook.ingest.layouts import FORM101_FILES
from daybook.ingest.loads import get_file_log_spec, log_validation_results
from daybook.ingest.parsing import Delivery
from daybook.marts.turnover import TurnoverRules
from daybook.marts.views import Marts, StoredMarts
from daybook.paths import StoragePath
from daybook.periods import Period
from daybook.runs import StepResult, Run, StepError, step
from daybook.schemas import FORM101, FORM101_FULL_COPY
from daybook.sources.lines import LineSource
from daybook.sources.warehouse import Warehouse


def get_sheet_path(warehouse: Warehouse, name: str = FORM101.name) -> StoragePath:
    return warehouse.root / "reports" / f"{name}.csv"


@step("fill_f101")
def fill_form101(
    run: Run,
    report_date: date,
    rules: TurnoverRules = TurnoverRules.WRITTEN,
    source: Marts | None = None,
) -> int:
    """Overwrite the month before ``report_date`` in the report table, using ``source`` (default: the stored marts)."""
    period = Period.reported_on(report_date)
    report_df = build_form101(source or StoredMarts(run.warehouse), period, rules)
    return run.warehouse.table(FORM101).replace(report_df, [period.first], gather=False)


@step("export_f101")
def export_form101(run: Run, path: StoragePath | None = None) -> None:
    """Export the report table as a CSV sheet, by default to the warehouse's ``reports`` folder."""
    write_sheet(run.warehouse.read(FORM101), path or get_sheet_path(run.warehouse))


@step("correct_f101")
def correct_sheet(
    run: Run, sheet: StoragePath, source: LineSource, target: StoragePath
) -> StepResult:
    """Apply corrections from the accepted form 101 files in ``source`` to ``sheet`` and write it to ``target``."""
    delivery = Delivery(source.lines(FORM101_FILES.file_prefix), FORM101_FILES)
    validation_results, metrics = log_validation_results(
        run.warehouse.table(get_file_log_spec("correct_f101")),
        run.run_id,
        delivery.verdicts(),
    )
    write_sheet(
        apply_corrections(
            read_sheet(sheet),
            extract_corrections(delivery.accepted_lines(validation_results)),
        ),
        target,
    )
    return metrics


@step("import_f101")
def import_sheet(run: Run, sheet: StoragePath, afresh: bool = False) -> int:
    """Upsert a sheet into the copy table that uses the full report key, or overwrite that table if ``afresh`` is set.

    The report table is not modified.
    """
    copy_table = run.warehouse.table(FORM101_FULL_COPY)
    sheet_df = read_sheet(sheet)
    return copy_table.overwrite(sheet_df) if afresh else copy_table.upsert(sheet_df)


@step("verify_f101_copy")
def verify_copy(run: Run) -> None:
    """Raise ``StepError`` unless the copy and the report contain exactly the same rows."""
    report_df = run.warehouse.read(FORM101)
    copy_df = run.warehouse.read(FORM101_FULL_COPY)
    combined_df = report_df.withColumn("side", lit(1)).union(
        copy_df.withColumn("side", lit(-1))
    )
    mismatch_count = (
        combined_df.groupBy(*FORM101.columns)
        .agg(F.sum("side").alias("surplus"))
        .where("surplus != 0")
        .count()
    )
    if mismatch_count:
        raise StepError(
            f"the report and its copy differ in {mismatch_count} row(s)",
            differing_rows=mismatch_count,
        )
