"""Entry points for running the controls on a dataset folder."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from daybook.controls import coverage, histories, postings, reconciliation
from daybook.controls.statistics import TABLE_STATISTICS, profile_detail_tables
from daybook.schemas import (
    ACCOUNT_ATTRIBUTES,
    ACCOUNT_HISTORY,
    ACCOUNTS,
    POSTINGS,
    RATES,
    SOURCE_BALANCES,
)
from daybook.sources.dataset import REPORT_MONTH, PREVIOUS_MONTH, Dataset

COMPACTED_ACCOUNTS = replace(ACCOUNTS, name="md_account_d_compacted")


def load_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Log and return the row, key, duplicate and null counts and the date range of each detail table."""
    with Dataset(spark, folder).run("profile") as run:
        profile_detail_tables(run)
    return run.warehouse.read(TABLE_STATISTICS).drop("run_id")


def account_version_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps, overlaps and inverted intervals in the account histories."""
    return histories.find_version_issues(
        Dataset(spark, folder).read(ACCOUNTS), ACCOUNT_HISTORY
    )


def rate_version_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps, overlaps and inverted intervals in the exchange rates, with the number of accounts each can affect."""
    dataset = Dataset(spark, folder)
    return histories.find_rate_version_issues(
        dataset.read(RATES), dataset.read(ACCOUNTS)
    )


def account_history_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the account histories as non-overlapping intervals, merging identical adjacent versions."""
    dataset = Dataset(spark, folder)
    table = dataset.warehouse().table(COMPACTED_ACCOUNTS)
    table.overwrite(
        histories.compact_history(
            dataset.read(ACCOUNTS), ACCOUNT_HISTORY, ACCOUNT_ATTRIBUTES
        )
    )
    return table.read()


def orphan_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the legs that the turnover mart drops because their account is unknown or has no effective version."""
    dataset = Dataset(spark, folder)
    return coverage.find_orphan_legs(dataset.read(POSTINGS), dataset.read(ACCOUNTS))


def rate_fallback_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Return the foreign-currency turnover converted at the default rate of 1 because no rate is available."""
    dataset = Dataset(spark, folder)
    return coverage.compute_default_rate_turnover(
        dataset.read(POSTINGS), dataset.read(ACCOUNTS), dataset.read(RATES)
    )


def opening_balance_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """Find opening balances that the balance mart drops on its first day or carries forward in the wrong currency."""
    dataset = Dataset(spark, folder)
    balances = dataset.read(SOURCE_BALANCES)
    return coverage.find_opening_exceptions(
        balances, dataset.read(ACCOUNTS), dataset.read(RATES), REPORT_MONTH.opening_day
    )


def balance_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts whose source balances at two month ends do not reconcile with the postings between them."""
    dataset = Dataset(spark, folder)
    balances = dataset.read(SOURCE_BALANCES)
    return reconciliation.find_balance_breaks(
        balances, dataset.read(POSTINGS), dataset.read(ACCOUNTS), PREVIOUS_MONTH
    )


def double_entry_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare daily debit and credit totals and count the postings that can cause an imbalance."""
    dataset = Dataset(spark, folder)
    return reconciliation.compute_double_entry_totals(
        dataset.read(POSTINGS), dataset.read(ACCOUNTS), dataset.read(RATES)
    )


def duplicate_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate postings. The table has no primary key, and the marts count every duplicate."""
    return postings.find_duplicate_postings(Dataset(spark, folder).read(POSTINGS))


def reversal_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match postings one-to-one with their reversals within five days."""
    return postings.match_reversals(Dataset(spark, folder).read(POSTINGS))


def unusual_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Find debits of more than twenty times their account's median debit."""
    return postings.find_outlier_debits(Dataset(spark, folder).read(POSTINGS))


def audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic monetary unit sample of postings, with one hit per million roubles debited."""
    dataset = Dataset(spark, folder)
    return postings.sample_monetary_units(
        dataset.read(POSTINGS), dataset.read(ACCOUNTS), dataset.read(RATES)
    )


def posting_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Return the arrival lag of each day's postings, used to decide when a day can be closed."""
    return postings.compute_arrival_lags(Dataset(spark, folder).read(POSTINGS))
