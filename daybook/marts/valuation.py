"""Point-in-time lookups of account versions, exchange rates and ISO currency codes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, count, explode, expr, lit, when

from daybook.functions.accounting import DEFAULT_RATE, to_roubles, ledger_account
from daybook.marts.legs import explode_posting_legs
from daybook.operators.joins import broadcast_if_small
from daybook.operators.sizes import estimate_size_bytes
from daybook.operators.skew import HotKeys
from daybook.operators.versions import (
    Days,
    clip_to_months,
    overlaps_period,
    each_day,
    full_timeline,
    get_versions_as_of,
    join_as_of,
    build_monthly_timeline,
    get_monthly_date_ranges,
)
from daybook.periods import Period
from daybook.schemas import ACCOUNT_ATTRIBUTES, ACCOUNT_HISTORY, CURRENCY_HISTORY, RATE
from daybook.scratch import stage

CURRENCY_DAY_KEY = ["currency_rk", "on_date"]


def _hint_daily_lookup(lookup: DataFrame, versions: DataFrame, days: Days) -> DataFrame:
    """Broadcast a daily lookup if small. For a period, its size is bounded by versions times days; otherwise it is measured."""
    if isinstance(days, Period):
        return broadcast_if_small(lookup, estimate_size_bytes(versions) * len(days))
    return broadcast_if_small(stage(lookup).rows)


def build_daily_rates(rates: DataFrame, days: Days) -> DataFrame:
    """Build a lookup with one row per currency and day covered by at least one rate.

    ``reduced_cource`` and ``rate_date`` come from the effective rate. ``covering_rows`` counts all rates
    covering the day, and ``rate_sum`` sums them, treating nulls as 1.
    """
    daily_rates = (
        each_day(clip_to_months(rates, CURRENCY_HISTORY, days))
        .groupBy(*CURRENCY_DAY_KEY)
        .agg(
            expr("max_by(reduced_cource, data_actual_date) AS reduced_cource"),
            expr("max(data_actual_date) AS rate_date"),
            expr("count(*) AS covering_rows"),
            expr(
                f"CAST(sum(coalesce(reduced_cource, {DEFAULT_RATE})) AS {RATE}) AS rate_sum"
            ),
        )
    )
    return _hint_daily_lookup(daily_rates, rates, days)


def with_rate(
    facts: DataFrame,
    daily_rates: DataFrame,
    currency: str = "currency_rk",
    day: str = "on_date",
    name: str = "rate",
) -> DataFrame:
    """Add the effective rate from :func:`build_daily_rates`, defaulting to 1. Expired rates are not forward-filled."""
    rate_lookup = daily_rates.selectExpr(
        f"currency_rk AS {currency}", f"on_date AS {day}", "reduced_cource AS _rate"
    )
    joined_df = facts.join(rate_lookup, [currency, day], "left")
    return joined_df.selectExpr(
        "* EXCEPT (_rate)", f"coalesce(_rate, {DEFAULT_RATE}) AS {name}"
    )


def with_currency_column(
    facts: DataFrame, versions: DataFrame, days: Days, column: str
) -> DataFrame:
    """Add ``column`` from the effective row of a table versioned by currency, or null if there is none."""
    daily_lookup = each_day(
        build_monthly_timeline(versions, CURRENCY_HISTORY, days)
    ).select(*CURRENCY_DAY_KEY, column)
    return facts.join(
        _hint_daily_lookup(daily_lookup, versions, days), CURRENCY_DAY_KEY, "left"
    )


class BookedAccounts:
    """Version lookup for the accounts in ``legs`` (``account_rk``, ``oper_date``), built in a single pass over it.

    Accounts get validity intervals only for the months in which they have postings, so an outlier posting
    date adds a month to that posting's accounts rather than to every account.
    """

    def __init__(self, legs: DataFrame, accounts: DataFrame) -> None:
        self._months = stage(
            get_monthly_date_ranges(legs, "account_rk", "oper_date")
        ).rows
        self.timeline = stage(
            build_monthly_timeline(accounts, ACCOUNT_HISTORY, self._months)
        ).rows
        self.currency_days = get_monthly_date_ranges(
            self.timeline, "currency_rk", "valid_from", "valid_to"
        )

    def describe(
        self,
        facts: DataFrame,
        columns: Sequence[Column | str],
        account: str = "account_rk",
    ) -> DataFrame:
        """Add ``columns`` from the version of ``account`` effective on ``oper_date``, or nulls if there is none."""
        timeline, months = (
            df.withColumnRenamed("account_rk", account)
            for df in (self.timeline, self._months)
        )
        hot_keys = HotKeys(months, account, counted="row_count")
        return join_as_of(
            facts,
            timeline,
            account,
            columns,
            day="oper_date",
            how="left",
            busy=hot_keys,
        )


def stage_account_intervals(accounts: DataFrame, *columns: str) -> DataFrame:
    """Stage every account's validity intervals with the effective version's ``columns``, for reuse by a stream."""
    return stage(
        full_timeline(accounts, ACCOUNT_HISTORY).select(
            "account_rk", "valid_from", "valid_to", *columns
        )
    ).rows


def enrich_postings(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame, sides: Sequence[str]
) -> DataFrame:
    """Add ``<side>_ledger``, ``<side>_currency_rk`` and ``<side>_rate`` to each posting as of its posting date.

    ``sides`` contains "credit", "debet" or both. The columns are null if the side's account has no effective version.
    """
    account_key = explode(array(*(f"{side}_account_rk" for side in sides))).alias(
        "account_rk"
    )
    booked_accounts = BookedAccounts(
        postings.select("oper_date", account_key), accounts
    )
    daily_rates = build_daily_rates(rates, booked_accounts.currency_days)
    enriched_df = postings
    for side in sides:
        account_col = f"{side}_account_rk"
        currency_col = f"{side}_currency_rk"
        rate_col = f"{side}_rate"
        columns = [
            ledger_account().alias(f"{side}_ledger"),
            col("currency_rk").alias(currency_col),
        ]
        enriched_df = with_rate(
            booked_accounts.describe(enriched_df, columns, account_col),
            daily_rates,
            currency_col,
            "oper_date",
            rate_col,
        )
        enriched_df = enriched_df.withColumn(
            rate_col, when(col(currency_col).isNotNull(), col(rate_col))
        )
    return enriched_df


def value_posting_legs(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return each leg with its currency, rate and rouble amount, which are null if the account has no effective version."""
    legs = explode_posting_legs(postings)
    booked_accounts = BookedAccounts(legs, accounts)
    return (
        with_rate(
            booked_accounts.describe(legs, ["currency_rk"]),
            build_daily_rates(rates, booked_accounts.currency_days),
            day="oper_date",
        )
        .withColumn("rate", when(col("currency_rk").isNotNull(), col("rate")))
        .select(
            "oper_date",
            "side",
            "account_rk",
            "counter_account_rk",
            "amount",
            "currency_rk",
            "rate",
        )
        .withColumn("amount_rub", to_roubles("amount"))
    )


def build_account_snapshot(
    accounts: DataFrame, currencies: DataFrame, rates: DataFrame, day: date
) -> DataFrame:
    """Return the accounts effective on ``day``, with their ISO currency code and exchange rate as of that day."""
    period = Period.of_day(day)
    covering_versions = accounts.where(overlaps_period(ACCOUNT_HISTORY, period))
    versions_with_count = covering_versions.withColumn(
        "covering_versions", count("*").over(Window.partitionBy("account_rk"))
    )
    effective_versions = get_versions_as_of(
        versions_with_count, ACCOUNT_HISTORY, day
    ).withColumn("on_date", lit(day))
    enriched_df = with_currency_column(
        effective_versions, currencies, period, "code_iso_char"
    )
    return with_rate(enriched_df, build_daily_rates(rates, period)).select(
        "account_rk",
        "data_actual_date",
        *ACCOUNT_ATTRIBUTES,
        "covering_versions",
        "code_iso_char",
        "rate",
    )


def build_rate_calendar(
    rates: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Return the daily rate of every currency in use, showing where rates overlap or default to 1."""
    currencies = (
        rates.select("currency_rk").union(accounts.select("currency_rk")).distinct()
    )
    return (
        currencies.withColumn("on_date", period.each_day())
        .join(build_daily_rates(rates, period), CURRENCY_DAY_KEY, "left")
        .selectExpr(
            *CURRENCY_DAY_KEY,
            "coalesce(covering_rows, 0) AS covering_rows",
            "rate_date",
            f"coalesce(reduced_cource, {DEFAULT_RATE}) AS rate",
            "reduced_cource IS NULL AS defaulted",
        )
    )
