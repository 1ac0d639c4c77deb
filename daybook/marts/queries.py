"""Predefined mart queries over a dataset folder. Queries that populate a mart use a temporary warehouse."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from daybook.ingest.layouts import ACCOUNT_FILES, POSTING_FILES, RATE_FILES
from daybook.ingest.loads import load_files
from daybook.marts import restatement, valuation
from daybook.marts.jobs import (
    catch_up,
    fill_balances,
    fill_marts,
    fill_turnover,
    open_balances,
)
from daybook.marts.turnover import (
    SIDE_AMOUNT_COLUMNS,
    TurnoverRules,
    compute_daily_turnover,
)
from daybook.marts.views import MartViews
from daybook.operators.merge import union_all
from daybook.periods import Period
from daybook.runs import logged_run
from daybook.schemas import (
    ACCOUNTS,
    BALANCE_MART,
    CURRENCIES,
    POSTINGS,
    RATES,
    TURNOVER_MART,
)
from daybook.sources.dataset import (
    MID_MONTH,
    REPORT_MONTH,
    NEXT_MONTH,
    REPORT_DATE,
    Dataset,
    get_opening_day,
)

RECALCULATED_DAYS = Period(date(2018, 1, 5), date(2018, 1, 9))
CATCH_UP_PAUSE = date(2018, 2, 10)
MONTH_CLOSED_AT = datetime.combine(REPORT_DATE, time.min)


def _fill_and_read_turnover(
    dataset: Dataset, period: Period, rules: TurnoverRules
) -> DataFrame:
    with dataset.run("turnover") as run:
        fill_turnover(run, period, rules)
    return run.warehouse.read(TURNOVER_MART)


def _fill_and_read_balances(dataset: Dataset, rules: TurnoverRules) -> DataFrame:
    with dataset.run("balances") as run:
        open_balances(run, REPORT_MONTH.opening_day)
        fill_balances(run, REPORT_MONTH, MartViews(dataset, REPORT_MONTH, rules))
    return run.warehouse.read(BALANCE_MART)


def turnover_day(spark: SparkSession, folder: str, day: date = MID_MONTH) -> DataFrame:
    """Build the turnover mart for one day."""
    return _fill_and_read_turnover(
        Dataset(spark, folder), Period.of_day(day), TurnoverRules.WRITTEN
    )


def turnover_day_as_coded(
    spark: SparkSession, folder: str, day: date = MID_MONTH
) -> DataFrame:
    """Build the turnover mart for one day using the legacy rules."""
    return _fill_and_read_turnover(
        Dataset(spark, folder), Period.of_day(day), TurnoverRules.LEGACY
    )


def turnover_month(
    spark: SparkSession, folder: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Build the turnover mart for every day of the month."""
    return _fill_and_read_turnover(
        Dataset(spark, folder), period, TurnoverRules.WRITTEN
    )


def turnover_month_as_coded(
    spark: SparkSession, folder: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Build the turnover mart for every day of the month using the legacy rules."""
    return _fill_and_read_turnover(Dataset(spark, folder), period, TurnoverRules.LEGACY)


def turnover_replace_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the month's turnover mart after recalculating five days from the new posting extract."""
    dataset = Dataset(spark, folder)
    with dataset.run("turnover") as run:
        fill_turnover(run, REPORT_MONTH)
    with logged_run(run.warehouse, "recalculation") as run:
        load_files(run, dataset, POSTING_FILES)
        fill_turnover(run, RECALCULATED_DAYS)
    return run.warehouse.read(TURNOVER_MART)


def balance_seed(
    spark: SparkSession, folder: str, day: date = REPORT_MONTH.opening_day
) -> DataFrame:
    """Return the balance mart seeded with the source system's opening balances."""
    with Dataset(spark, folder).run("opening") as run:
        open_balances(run, day)
    return run.warehouse.read(BALANCE_MART)


def balance_day(
    spark: SparkSession, folder: str, day: date = REPORT_MONTH.first
) -> DataFrame:
    """Build one day of the balance mart from the previous day's stored balances and the stored turnover."""
    period = Period.of_day(day)
    with Dataset(spark, folder).run("balances") as run:
        open_balances(run, get_opening_day(period))
        catch_up(run, period.opening_day)
        fill_turnover(run, period)
        fill_balances(run, period)
    return run.warehouse.read(BALANCE_MART, period)


def balance_month(spark: SparkSession, folder: str) -> DataFrame:
    """Build the balance mart for the opening day and every day of the month."""
    return _fill_and_read_balances(Dataset(spark, folder), TurnoverRules.WRITTEN)


def balance_month_as_coded(spark: SparkSession, folder: str) -> DataFrame:
    """Build the month's balance mart from turnover computed with the legacy rules."""
    return _fill_and_read_balances(Dataset(spark, folder), TurnoverRules.LEGACY)


def balance_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows that two incremental runs add to a balance mart populated through month end."""
    dataset = Dataset(spark, folder)
    with dataset.run("balances") as run:
        open_balances(run, REPORT_MONTH.opening_day)
        fill_balances(run, REPORT_MONTH, MartViews(dataset, REPORT_MONTH))
    for end_date in (CATCH_UP_PAUSE, NEXT_MONTH.last):
        with logged_run(run.warehouse, "catch_up") as run:
            catch_up(run, end_date)
    return run.warehouse.read(BALANCE_MART, NEXT_MONTH)


def late_posting_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Close the month without late-arriving postings, restate it, and return the changed balances."""
    dataset = Dataset(spark, folder)
    on_time_postings = dataset.read(POSTINGS).where(
        ~restatement.is_late(MONTH_CLOSED_AT)
    )
    turnover_at_close = compute_daily_turnover(
        on_time_postings, dataset.read(ACCOUNTS), dataset.read(RATES), REPORT_MONTH
    )
    with dataset.run("close") as run:
        open_balances(run, REPORT_MONTH.opening_day)
        run.step(
            "fill_turnover",
            lambda: run.warehouse.table(TURNOVER_MART).replace(
                turnover_at_close, REPORT_MONTH.days()
            ),
        )
        fill_balances(run, REPORT_MONTH)
    with logged_run(run.warehouse, "restatement") as run:
        restatement.restate_late_postings(run, REPORT_MONTH, MONTH_CLOSED_AT)
    return run.warehouse.read(restatement.RESTATED_BALANCES_LOG).drop(
        *restatement.LINEAGE_COLUMNS
    )


def rate_correction_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Build the month's turnover, load the corrected rates, revalue the turnover, and return the changed rows."""
    dataset = Dataset(spark, folder)
    with dataset.run("turnover") as run:
        fill_turnover(run, REPORT_MONTH)
    with logged_run(run.warehouse, "revaluation") as run:
        earlier_rates = run.warehouse.read(RATES)
        load_files(run, dataset, RATE_FILES)
        restatement.revalue_turnover(run, REPORT_MONTH, earlier_rates)
    return run.warehouse.read(restatement.REVALUED_TURNOVER_LOG).drop(
        *restatement.LINEAGE_COLUMNS, *SIDE_AMOUNT_COLUMNS
    )


def account_change_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Close the month, load the incoming account versions, and return the inserted, deleted and updated mart rows."""
    dataset = Dataset(spark, folder)
    with dataset.run("close") as run:
        fill_marts(run, REPORT_MONTH)
    with logged_run(run.warehouse, "restatement") as run:
        earlier_accounts = run.warehouse.read(ACCOUNTS)
        load_files(run, dataset, ACCOUNT_FILES)
        restatement.restate_account_changes(run, REPORT_MONTH.first, earlier_accounts)
    changes = (
        run.warehouse.read(restatement.row_change_log_spec(mart)).selectExpr(
            f"'{name}' AS mart", "*"
        )
        for name, mart in (("turnover", TURNOVER_MART), ("balance", BALANCE_MART))
    )
    return union_all(*changes).drop(*restatement.LINEAGE_COLUMNS)


def accounts_valid_on(
    spark: SparkSession, folder: str, day: date = MID_MONTH
) -> DataFrame:
    """Return the accounts effective on ``day``, with their currency and exchange rate as of that day."""
    dataset = Dataset(spark, folder)
    return valuation.build_account_snapshot(
        dataset.read(ACCOUNTS), dataset.read(CURRENCIES), dataset.read(RATES), day
    )


def fx_rate_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return one rate per currency and day, from the opening day to the end of the next month."""
    dataset = Dataset(spark, folder)
    return valuation.build_rate_calendar(
        dataset.read(RATES),
        dataset.read(ACCOUNTS),
        Period(REPORT_MONTH.opening_day, NEXT_MONTH.last),
    )


def posting_legs_in_roubles(spark: SparkSession, folder: str) -> DataFrame:
    """Return both legs of every posting, converted to roubles as of the posting date."""
    dataset = Dataset(spark, folder)
    return valuation.value_posting_legs(
        dataset.read(POSTINGS), dataset.read(ACCOUNTS), dataset.read(RATES)
    )
