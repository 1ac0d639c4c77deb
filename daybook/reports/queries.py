"""Predefined reports on a dataset folder. Required marts are computed on demand and are not persisted."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.marts.turnover import TurnoverRules, compute_daily_turnover
from daybook.marts.views import MartViews
from daybook.periods import Period
from daybook.reports import accounts, balances, turnover
from daybook.schemas import ACCOUNTS, CURRENCIES, POSTINGS, RATES, SOURCE_BALANCES
from daybook.sources.dataset import REPORT_MONTH, NEXT_MONTH, Dataset, get_opening_day

DORMANT_AFTER_DAYS = 60


def _build_mart_views(
    dataset: Dataset, period: Period, rules: TurnoverRules = TurnoverRules.WRITTEN
) -> MartViews:
    return MartViews(dataset, period, rules, get_opening_day(period))


def trial_balance_daily(
    spark: SparkSession, folder: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Compute the daily trial balance: turnover and closing balance in roubles per ledger account."""
    return balances.compute_trial_balance(
        _build_mart_views(Dataset(spark, folder), period).stretches
    )


def currency_position(
    spark: SparkSession, folder: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Compute the bank's daily position in each currency and its value in roubles."""
    dataset = Dataset(spark, folder)
    intervals_df = _build_mart_views(dataset, period).stretches
    return balances.compute_currency_positions(
        intervals_df, dataset.read(CURRENCIES), dataset.read(RATES), period
    )


def fx_revaluation(
    spark: SparkSession, folder: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Revalue foreign-currency balances at the month-end rate and report the difference from their rouble book value."""
    dataset = Dataset(spark, folder)
    return balances.revalue_balances(
        _build_mart_views(dataset, period).stretches, dataset.read(RATES), period.last
    )


def average_daily_balance(
    spark: SparkSession, folder: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Compute each account's average, minimum and maximum daily rouble balance, used for interest and reserves."""
    return balances.compute_average_balances(
        _build_mart_views(Dataset(spark, folder), period).stretches, period
    )


def negative_balance_spells(
    spark: SparkSession, folder: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Find the periods of consecutive days on which an account had a negative balance."""
    return balances.find_negative_balance_periods(
        _build_mart_views(Dataset(spark, folder), period).stretches, period
    )


def balance_ageing(
    spark: SparkSession, folder: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Break down each positive month-end balance by the age of its inflows to identify long-outstanding amounts."""
    return balances.compute_balance_ageing(
        _build_mart_views(Dataset(spark, folder), period).stretches, period
    )


def balance_rules_compared(
    spark: SparkSession, folder: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Find the accounts whose month-end balance differs between the written rules and the legacy system."""
    dataset = Dataset(spark, folder)
    written_views = _build_mart_views(dataset, period)
    legacy_views = _build_mart_views(dataset, period, TurnoverRules.LEGACY)
    return balances.compare_rules(
        written_views.account_totals(period), legacy_views.account_totals(period)
    )


def turnover_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each account's turnover by reporting period, across all months with postings."""
    dataset = Dataset(spark, folder)
    return turnover.compute_monthly_turnover(
        compute_daily_turnover(
            dataset.read(POSTINGS), dataset.read(ACCOUNTS), dataset.read(RATES)
        )
    )


def turnover_rules_compared(
    spark: SparkSession, folder: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Compare each account's turnover under the written rules and the legacy rules."""
    dataset = Dataset(spark, folder)
    return turnover.compare_rules(
        _build_mart_views(dataset, period).turnover,
        _build_mart_views(dataset, period, TurnoverRules.LEGACY).turnover,
    )


def top_accounts_by_turnover(
    spark: SparkSession, folder: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Return the top ten accounts by turnover in each ledger account, with their share of its total."""
    return turnover.get_top_accounts(
        _build_mart_views(Dataset(spark, folder), period).turnover
    )


def ledger_correspondence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly matrix of flows between ledger accounts."""
    dataset = Dataset(spark, folder)
    return turnover.compute_ledger_correspondence(
        dataset.read(POSTINGS), dataset.read(ACCOUNTS), dataset.read(RATES)
    )


def account_statement(
    spark: SparkSession, folder: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Build each account's monthly statement, with a running balance after each entry."""
    dataset = Dataset(spark, folder)
    return accounts.build_account_statements(
        dataset.read(POSTINGS), _build_mart_views(dataset, period).runs, period
    )


def dormant_accounts(
    spark: SparkSession, folder: str, day: date = NEXT_MONTH.last
) -> DataFrame:
    """Find the open accounts with no postings in the 60 days ending on ``day``, along with their balances."""
    dataset = Dataset(spark, folder)
    lookback_period = Period.ending_on(day, DORMANT_AFTER_DAYS)
    return accounts.find_dormant_accounts(
        dataset.read(POSTINGS),
        dataset.read(ACCOUNTS),
        dataset.read(SOURCE_BALANCES),
        lookback_period,
    )
