"""Predefined analytics queries over the postings in a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from daybook.analytics import estimates, network
from daybook.analytics.account_types import predict_account_types
from daybook.analytics.anomalies import compute_anomaly_scores
from daybook.analytics.forecast import forecast_debits
from daybook.analytics.segments import cluster_accounts_by_usage
from daybook.marts.turnover import compute_daily_turnover
from daybook.periods import Period
from daybook.schemas import ACCOUNTS, POSTINGS, RATES
from daybook.sources.dataset import REPORT_MONTH, NEXT_MONTH, PREVIOUS_MONTH, Dataset


def account_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of accounts linked by recurring postings."""
    return network.find_connected_components(Dataset(spark, folder).read(POSTINGS))


def account_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute PageRank on the payment graph to identify accounts critical to settlement."""
    return network.compute_pagerank(Dataset(spark, folder).read(POSTINGS))


def funds_trace(
    spark: SparkSession, folder: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Find the accounts reachable from the period's largest payment, following postings forward in time."""
    return network.trace_largest_payment(Dataset(spark, folder).read(POSTINGS), period)


def approx_counterparties(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct counterparties per account."""
    return estimates.estimate_counterparty_counts(Dataset(spark, folder).read(POSTINGS))


def approx_active_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate active account counts over trailing 1, 7 and 30-day windows for each day of three months."""
    period = Period(PREVIOUS_MONTH.first, NEXT_MONTH.last)
    return estimates.estimate_active_accounts(
        Dataset(spark, folder).read(POSTINGS), period
    )


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of debits per currency and month, for setting review thresholds."""
    dataset = Dataset(spark, folder)
    return estimates.estimate_debit_quantiles(
        dataset.read(POSTINGS), dataset.read(ACCOUNTS)
    )


def approx_busiest_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts with at least 0.5% of all postings on the debit or credit side."""
    return estimates.find_busiest_accounts(Dataset(spark, folder).read(POSTINGS))


def turnover_forecast(
    spark: SparkSession, folder: str, month: Period = NEXT_MONTH
) -> DataFrame:
    """Forecast each ledger account's daily debit turnover for ``month``, with actuals for comparison."""
    dataset = Dataset(spark, folder)
    return forecast_debits(
        compute_daily_turnover(
            dataset.read(POSTINGS), dataset.read(ACCOUNTS), dataset.read(RATES)
        ),
        month,
    )


def account_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster accounts into five segments by usage."""
    return cluster_accounts_by_usage(Dataset(spark, folder).read(POSTINGS))


def account_type_suggestion(spark: SparkSession, folder: str) -> DataFrame:
    """Predict active or passive from posting patterns, to help fix accounts whose invalid type yields a null balance."""
    dataset = Dataset(spark, folder)
    return predict_account_types(dataset.read(POSTINGS), dataset.read(ACCOUNTS))


def posting_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all postings by how anomalous their amount, counterparty and timing are for the debited account."""
    dataset = Dataset(spark, folder)
    return compute_anomaly_scores(
        dataset.read(POSTINGS), dataset.read(ACCOUNTS), dataset.read(RATES)
    )
