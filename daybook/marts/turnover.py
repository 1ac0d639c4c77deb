"""Compute turnover per account and day, using either the documented or the legacy rules."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from daybook.functions.accounting import DEFAULT_RATE, to_roubles, sum_or_zero
from daybook.marts.legs import (
    group_by_account_day,
    aggregate_daily_legs,
    explode_posting_legs,
    explode_posting_accounts,
)
from daybook.marts.valuation import (
    CURRENCY_DAY_KEY,
    BookedAccounts,
    build_daily_rates,
    with_rate,
)
from daybook.operators.sizes import estimate_size_bytes
from daybook.operators.versions import join_as_of, build_monthly_timeline
from daybook.periods import Period
from daybook.schemas import ACCOUNT_HISTORY, DAILY_TOTAL, MART_AMOUNT, TURNOVER_MART

SIDE_AMOUNT_COLUMNS = ("credit_amount", "debet_amount")

_VERSION_COLUMNS = ("account_number", "currency_rk")


class TurnoverRules(Enum):
    """Turnover rule sets. The legacy rules deviate from the documented ones and are used to validate a migration."""

    WRITTEN = "written"
    LEGACY = "legacy"


def compute_daily_turnover(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    period: Period | None = None,
) -> DataFrame:
    """Compute turnover mart rows for ``period``, or for all posting dates if it is omitted.

    An account gets a row for each day on which it has postings and an effective version. Each side sums the
    account's own legs and is converted at that day's rate. The result has the mart's columns, the version's
    ``account_number`` and ``currency_rk``, and the ``rate``.
    """
    if period:
        return value_turnover(
            aggregate_daily_legs(postings.where(period.holds("oper_date"))),
            accounts,
            rates,
            period,
        )
    booked_accounts = BookedAccounts(explode_posting_legs(postings), accounts)
    enriched_totals = join_as_of(
        aggregate_daily_legs(postings),
        booked_accounts.timeline,
        "account_rk",
        _VERSION_COLUMNS,
    )
    return _to_turnover_rows(
        enriched_totals, build_daily_rates(rates, booked_accounts.currency_days)
    )


def value_turnover(
    daily_totals: DataFrame, accounts: DataFrame, rates: DataFrame, period: Period
) -> DataFrame:
    """Convert the daily credit and debit totals of ``period`` to roubles, dropping rows with no effective account version."""
    daily_totals = daily_totals.select(*TURNOVER_MART.key, *SIDE_AMOUNT_COLUMNS)
    timeline = build_monthly_timeline(accounts, ACCOUNT_HISTORY, period)
    timeline_bytes = estimate_size_bytes(accounts) * len(period.months())
    return _to_turnover_rows(
        join_as_of(
            daily_totals, timeline, "account_rk", _VERSION_COLUMNS, size=timeline_bytes
        ),
        build_daily_rates(rates, period),
    )


def _to_turnover_rows(enriched_totals: DataFrame, daily_rates: DataFrame) -> DataFrame:
    return with_rouble_amounts(with_rate(enriched_totals, daily_rates)).selectExpr(
        *TURNOVER_MART.columns, *_VERSION_COLUMNS, "rate"
    )


def with_rouble_amounts(totals: DataFrame) -> DataFrame:
    """Cast the credit and debit totals to the mart's amount type and add their rouble values at the row's ``rate``."""
    original_amounts = {
        name: col(name).cast(MART_AMOUNT) for name in SIDE_AMOUNT_COLUMNS
    }
    return totals.withColumns(
        original_amounts
        | {f"{name}_rub": to_roubles(name) for name in SIDE_AMOUNT_COLUMNS}
    )


def compute_legacy_turnover(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame, period: Period
) -> DataFrame:
    """Compute turnover mart rows for ``period``, reproducing the legacy system's three deviations.

    Both amounts of a posting count towards each of its accounts. They are counted once per account version,
    regardless of its dates, and once per rate covering the day. This join fan-out is applied as multipliers;
    the duplicate rows are never materialised.
    """
    account_postings = explode_posting_accounts(
        postings.where(period.holds("oper_date"))
    )
    daily_totals = group_by_account_day(account_postings).agg(
        *(sum_or_zero(name, DAILY_TOTAL).alias(name) for name in SIDE_AMOUNT_COLUMNS)
    )
    version_counts = accounts.groupBy("account_rk", "currency_rk").agg(
        count("*").cast("int").alias("versions")
    )
    totals_with_multipliers = (
        daily_totals.join(version_counts, "account_rk")
        .join(build_daily_rates(rates, period), CURRENCY_DAY_KEY, "left")
        .groupBy(*daily_totals.columns)
        .agg(
            expr("int(sum(versions * coalesce(covering_rows, 1))) AS copies"),
            expr(f"sum(versions * coalesce(rate_sum, {DEFAULT_RATE})) AS rate"),
        )
    )
    scaled_amounts = {
        name: expr(f"CAST({name} * copies AS {MART_AMOUNT})")
        for name in SIDE_AMOUNT_COLUMNS
    }
    rouble_amounts = {f"{name}_rub": to_roubles(name) for name in SIDE_AMOUNT_COLUMNS}
    return totals_with_multipliers.withColumns(
        scaled_amounts | rouble_amounts
    ).selectExpr(*TURNOVER_MART.columns)
