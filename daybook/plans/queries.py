"""Predefined queries that run the daily job on a dataset folder in a temporary warehouse or report on its log."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daybook.controls.statistics import compute_control_totals
from daybook.form101.jobs import fill_form101
from daybook.marts.jobs import fill_marts
from daybook.marts.turnover import TurnoverRules
from daybook.plans import monitoring
from daybook.plans.daily import run_daily
from daybook.plans.month_end import close_month
from daybook.runs import RunStopped, StepError
from daybook.schemas import BALANCE_MART, FORM101, FORM101_FULL_COPY, STEP_LOG
from daybook.sources.dataset import REPORT_MONTH, NEXT_REPORT_DATE, REPORT_DATE, Dataset

HALF_MONTH_DAYS = 16


def daily_etl_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job from source files to the form 101 export, and return the stored report."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse()
    run_daily(dataset, warehouse, REPORT_DATE)
    return warehouse.read(FORM101)


def daily_etl_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the daily job with half the balance mart written, resume it, and return each table's control totals."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse()

    def has_first_partition() -> bool:
        return (
            str(REPORT_MONTH.first) in warehouse.table(BALANCE_MART).filled_partitions()
        )

    with suppress(RunStopped):
        run_daily(
            dataset,
            warehouse,
            REPORT_DATE,
            days_per_commit=HALF_MONTH_DAYS,
            should_stop=has_first_partition,
        )
    run_daily(dataset, warehouse, REPORT_DATE)
    return compute_control_totals(warehouse)


def daily_etl_strict_log(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job in strict mode, failing on any rejected file, and return the run's logged attempts."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse(STEP_LOG)
    with suppress(StepError):
        run_daily(dataset, warehouse, REPORT_DATE, strict=True)
    return warehouse.log.read(warehouse.log.run_ids()[-1]).select(
        "run_id",
        "event_name",
        "attempt",
        "event_status",
        col("details")["refused_file"].alias("refused_file"),
        "error_message",
        "execution_datetime",
        "event_datetime",
    )


def legacy_month_close(spark: SparkSession, folder: str) -> DataFrame:
    """Build one month and close the next using the legacy rules, and return both reports as exported."""
    with Dataset(spark, folder).run("first_month") as run:
        fill_marts(run, REPORT_MONTH, TurnoverRules.LEGACY)
        fill_form101(run, REPORT_DATE, TurnoverRules.LEGACY)
    close_month(run.warehouse, NEXT_REPORT_DATE, TurnoverRules.LEGACY)
    return run.warehouse.read(FORM101_FULL_COPY)


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each logged run's start time, end time, duration, outcome and processed row count."""
    return monitoring.summarize_runs(Dataset(spark, folder).read(STEP_LOG))


def step_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Return failure counts, duration quantiles and the most frequent error per step and month."""
    return monitoring.summarize_steps(Dataset(spark, folder).read(STEP_LOG))


def restart_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return the steps from which each unfinished run will resume, with their remaining attempts."""
    return monitoring.find_pending_steps(Dataset(spark, folder).read(STEP_LOG))
