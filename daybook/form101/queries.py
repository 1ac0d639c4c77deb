"""Predefined form 101 jobs that run on a dataset folder. Jobs that write data use a temporary warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.form101 import analysis, bridge, sheets
from daybook.form101.jobs import (
    correct_sheet,
    export_form101,
    fill_form101,
    import_sheet,
    get_sheet_path,
    verify_copy,
)
from daybook.form101.report import build_form101
from daybook.ingest.layouts import FORM101_FILES
from daybook.ingest.parsing import Delivery
from daybook.ingest.queries import load_and_read_table
from daybook.marts.jobs import fill_marts
from daybook.marts.turnover import TurnoverRules
from daybook.marts.views import MartViews
from daybook.periods import ONE_DAY, Period
from daybook.runs import Run, logged_run
from daybook.schemas import ACCOUNTS, CHART_OF_ACCOUNTS, FORM101, FORM101_FULL_COPY
from daybook.sources.dataset import (
    BOTH_MONTHS,
    REPORT_MONTH,
    NEXT_MONTH,
    NEXT_REPORT_DATE,
    REPORT_DATE,
    Dataset,
    get_opening_day,
)


def _build_report(
    dataset: Dataset, rules: TurnoverRules = TurnoverRules.WRITTEN
) -> DataFrame:
    return build_form101(MartViews(dataset, REPORT_MONTH, rules), REPORT_MONTH, rules)


def _read_corrections(dataset: Dataset) -> DataFrame:
    return sheets.extract_corrections(
        Delivery(dataset.lines(FORM101.name), FORM101_FILES).accepted_lines()
    )


def _store_report(
    run: Run,
    dataset: Dataset,
    report_date: date = REPORT_DATE,
    rules: TurnoverRules = TurnoverRules.WRITTEN,
) -> None:
    month = Period.reported_on(report_date)
    mart_period = Period(get_opening_day(month) + ONE_DAY, month.last)
    fill_form101(run, report_date, rules, MartViews(dataset, mart_period, rules))


def f101_month(
    spark: SparkSession, folder: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Populate and return the report table for the month before ``report_date``."""
    dataset = Dataset(spark, folder)
    with dataset.run("form101") as run:
        _store_report(run, dataset, report_date)
    return run.warehouse.read(FORM101)


def f101_as_coded(
    spark: SparkSession, folder: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Populate and return the report table using the legacy rules, for comparison with the legacy system's output."""
    dataset = Dataset(spark, folder)
    with dataset.run("form101") as run:
        _store_report(run, dataset, report_date, TurnoverRules.LEGACY)
    return run.warehouse.read(FORM101)


def f101_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill two months, rerun the first, and return the report table."""
    with Dataset(spark, folder).run("marts") as run:
        fill_marts(run, BOTH_MONTHS)
    for report_date in (REPORT_DATE, NEXT_REPORT_DATE, REPORT_DATE):
        with logged_run(run.warehouse, "form101", {"report_date": report_date}) as run:
            fill_form101(run, report_date)
    return run.warehouse.read(FORM101)


def f101_export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the monthly report to CSV and return the lines of the file."""
    dataset = Dataset(spark, folder)
    with dataset.run("export") as run:
        _store_report(run, dataset)
        export_form101(run)
    return sheets.read_sheet_lines(get_sheet_path(run.warehouse))


def f101_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export and re-import the monthly report, verify that the copy matches it, and return the copy."""
    dataset = Dataset(spark, folder)
    with dataset.run("export_and_import") as run:
        _store_report(run, dataset)
        export_form101(run)
        import_sheet(run, get_sheet_path(run.warehouse))
        verify_copy(run)
    return run.warehouse.read(FORM101_FULL_COPY)


def f101_v2_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import the offices' sheets and return the copy table, with one row per ledger account and period."""
    return load_and_read_table(Dataset(spark, folder), FORM101_FILES)


def f101_v2_edited(spark: SparkSession, folder: str) -> DataFrame:
    """Export the monthly report, apply the offices' corrections to the file, and return the imported copy."""
    dataset = Dataset(spark, folder)
    with dataset.run("correction") as run:
        corrected_path = get_sheet_path(run.warehouse, f"{FORM101.name}_edited")
        _store_report(run, dataset)
        export_form101(run)
        correct_sheet(run, get_sheet_path(run.warehouse), dataset, corrected_path)
        import_sheet(run, corrected_path)
    return run.warehouse.read(FORM101_FULL_COPY)


def f101_v2_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each monthly report amount changed by the offices' corrections, with the correction's source line."""
    dataset = Dataset(spark, folder)
    return sheets.find_effective_corrections(
        _build_report(dataset), _read_corrections(dataset)
    ).drop("from_date", "to_date", "chapter")


def f101_v2_total_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly report totals that differ from the sum of their components after the offices' corrections."""
    dataset = Dataset(spark, folder)
    return analysis.find_unbalanced_totals(
        sheets.apply_corrections(_build_report(dataset), _read_corrections(dataset))
    )


def f101_account_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly report per account, reconciling opening balance plus turnover against closing balance."""
    return analysis.build_account_detail(
        MartViews(Dataset(spark, folder), REPORT_MONTH), REPORT_MONTH
    )


def f101_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the monthly report into subtotals along the chart of accounts hierarchy."""
    dataset = Dataset(spark, folder)
    return analysis.compute_subtotals(
        _build_report(dataset), dataset.read(CHART_OF_ACCOUNTS), REPORT_MONTH
    )


def f101_period_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the report month with the next, showing where opening balances differ from prior closing balances."""
    marts = MartViews(Dataset(spark, folder), BOTH_MONTHS)
    reports_df = build_form101(marts, REPORT_MONTH).union(
        build_form101(marts, NEXT_MONTH)
    )
    return analysis.compare_periods(reports_df, REPORT_MONTH, NEXT_MONTH)


def f101_restatement_bridge(
    spark: SparkSession, folder: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Load the delivered files and show how each load changes each amount in the filed report."""
    dataset = Dataset(spark, folder)
    with dataset.run("bridge") as run:
        return bridge.load_and_build_bridge(
            run, dataset, report_date, get_opening_day(Period.reported_on(report_date))
        )


def f101_rules_compared(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly report amounts that differ between the written and legacy rules."""
    dataset = Dataset(spark, folder)
    return analysis.find_rule_differences(
        _build_report(dataset), _build_report(dataset, TurnoverRules.LEGACY)
    )


def ledger_of_account(spark: SparkSession, folder: str) -> DataFrame:
    """Map each of the month's accounts to the chart of accounts, or give the reason the report excludes it."""
    dataset = Dataset(spark, folder)
    return analysis.map_accounts_to_chart(
        dataset.read(ACCOUNTS), dataset.read(CHART_OF_ACCOUNTS), REPORT_MONTH
    )
