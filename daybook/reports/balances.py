"""Balance reports.

Most take the output of :func:`daybook.marts.balances.compute_balance_intervals` rather than one row per
account and day, so an account with no activity needs one row per month instead of thirty.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    expr,
    first,
    lead,
    lit,
    min_by,
    struct,
    when,
)

from daybook.functions.accounting import (
    ACTIVE,
    PASSIVE,
    to_roubles,
    is_rouble,
    ledger_account,
    coalesce_zero,
    sum_or_zero,
)
from daybook.marts.valuation import build_daily_rates, with_currency_column, with_rate
from daybook.operators.versions import each_day, with_run_start
from daybook.periods import Period
from daybook.schemas import MART_AMOUNT, MART_TOTAL


def _interval_days() -> Column:
    return datediff("valid_to", "valid_from") + 1


def _sum_intervals_by_day(
    intervals: DataFrame, keys: Sequence[Column | str], *amount_cols: str
) -> DataFrame:
    """Aggregate account counts and amounts by ``keys`` and date range, then explode them into daily rows.

    Pre-aggregating intervals with the same dates leaves only a few hundred rows per group to explode.
    """
    sums = (F.sum(name).alias(name) for name in amount_cols)
    return each_day(
        intervals.groupBy(*keys, "valid_from", "valid_to").agg(
            count("*").alias("accounts"), *sums
        )
    )


def compute_trial_balance(intervals: DataFrame) -> DataFrame:
    """Compute rouble turnover and closing balances per day, ledger account and account type.

    Ledger accounts missing from the chart of accounts are included.
    """
    keys = [
        ledger_account().alias("ledger_account"),
        col("char_type").alias("characteristic"),
    ]
    is_first_day = col("on_date") == col("valid_from")
    return (
        _sum_intervals_by_day(
            intervals, keys, "debet_amount_rub", "credit_amount_rub", "balance_out_rub"
        )
        .groupBy("on_date", "ledger_account", "characteristic")
        .agg(
            F.sum("accounts").alias("accounts"),
            sum_or_zero(when(is_first_day, col("debet_amount_rub"))).alias("debit_rub"),
            sum_or_zero(when(is_first_day, col("credit_amount_rub"))).alias(
                "credit_rub"
            ),
            sum_or_zero("balance_out_rub").alias("balance_rub"),
        )
    )


def compute_currency_positions(
    intervals: DataFrame, currencies: DataFrame, rates: DataFrame, period: Period
) -> DataFrame:
    """Compute each currency's daily net position (assets minus liabilities) and its rouble value at that day's rate."""

    def sum_balances(char_type: str) -> Column:
        return sum_or_zero(when(col("char_type") == char_type, col("balance_out")))

    positions = (
        _sum_intervals_by_day(
            intervals.dropna(subset="balance_out"),
            ["currency_rk", "char_type"],
            "balance_out",
        )
        .groupBy("on_date", "currency_rk")
        .agg(
            sum_balances(ACTIVE).alias("assets"),
            sum_balances(PASSIVE).alias("liabilities"),
        )
        .withColumn(
            "net_position", (col("assets") - col("liabilities")).cast(MART_AMOUNT)
        )
    )
    positions_with_iso_code = with_currency_column(
        positions, currencies, period, "code_iso_char"
    )
    return with_rate(positions_with_iso_code, build_daily_rates(rates, period)).select(
        "on_date",
        "currency_rk",
        "code_iso_char",
        "assets",
        "liabilities",
        "net_position",
        to_roubles("net_position").alias("net_position_rub"),
    )


def revalue_balances(intervals: DataFrame, rates: DataFrame, day: date) -> DataFrame:
    """Revalue foreign-currency balances at the rate on ``day`` and compare them with their rouble book values."""
    fx_balances = (
        intervals.withColumn("on_date", lit(day))
        .where(
            col("on_date").between(col("valid_from"), col("valid_to")) & ~is_rouble()
        )
        .dropna(subset="balance_out")
    )
    return (
        with_rate(fx_balances, build_daily_rates(rates, Period.of_day(day)))
        .select(
            "account_rk",
            "currency_rk",
            "balance_out",
            col("balance_out_rub").alias("booked_rub"),
            "rate",
        )
        .withColumn("revalued_rub", to_roubles("balance_out"))
        .withColumn(
            "difference", (col("revalued_rub") - col("booked_rub")).cast(MART_AMOUNT)
        )
    )


def compute_average_balances(intervals: DataFrame, period: Period) -> DataFrame:
    """Compute each account's average, minimum and maximum daily rouble balance.

    Days without a balance count as zero in the average.
    """
    balance = col("balance_out_rub")
    return (
        intervals.dropna(subset="balance_out_rub")
        .groupBy("account_rk")
        .agg(
            F.sum(_interval_days()).alias("days"),
            (F.sum(balance * _interval_days()).cast("double") / len(period)).alias(
                "average_rub"
            ),
            F.min(balance).alias("lowest_rub"),
            min_by("valid_from", struct(balance, "valid_from")).alias("lowest_on"),
            F.max(balance).alias("highest_rub"),
            min_by("valid_from", struct(-balance, "valid_from")).alias("highest_on"),
        )
    )


def find_negative_balance_periods(intervals: DataFrame, period: Period) -> DataFrame:
    """Return each account's periods of consecutive negative-balance days, with the minimum balance in each."""
    return (
        with_run_start(intervals.where("balance_out < 0"), "account_rk")
        .groupBy("account_rk", col("run_start").alias("first_day"))
        .agg(
            F.max("valid_to").alias("last_day"),
            F.sum(_interval_days()).alias("days"),
            F.min("balance_out").alias("lowest_balance"),
            min_by("valid_from", struct("balance_out", "valid_from")).alias(
                "lowest_on"
            ),
            (F.max("valid_to") == period.last).alias("still_open"),
        )
    )


def compute_balance_ageing(intervals: DataFrame, period: Period) -> DataFrame:
    """Break down each positive closing balance for ``period`` by inflow date (``origin_date``).

    Outflows are applied FIFO, so the balance consists of the most recent inflows. Any remainder is brought
    forward from the day before the period. Daily inflow includes any debit or credit that increases the balance,
    including negative amounts on the side that normally reduces it. Amounts are in the account's currency.

    The intervals are already partitioned by account, with at most one interval per account and day.
    """
    account_window = Window.partitionBy("account_rk").orderBy(desc("valid_from"))
    inflow = expr(f"""CASE char_type
        WHEN '{ACTIVE}' THEN greatest(debet_amount, 0) - least(credit_amount, 0)
        WHEN '{PASSIVE}' THEN greatest(credit_amount, 0) - least(debet_amount, 0)
        ELSE 0 END""")
    closing_balance = first(
        when(col("valid_to") == period.last, col("balance_out"))
    ).over(account_window)
    later_inflows = coalesce_zero(
        F.sum(inflow).over(account_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    allocation_expr = f"""stack(2,
        valid_from, CAST(least(inflow, uncovered) AS {MART_AMOUNT}),
        DATE'{period.opening_day}', CAST(if(is_earliest, greatest(uncovered - inflow, 0), 0) AS {MART_AMOUNT})
    ) AS (origin_date, open_amount)"""
    age_expr = f"datediff(DATE'{period.last}', origin_date) AS age_days"
    return (
        intervals.select(
            "account_rk",
            "valid_from",
            inflow.alias("inflow"),
            closing_balance.alias("closing_balance"),
            (closing_balance - later_inflows).alias("uncovered"),
            lead("valid_from").over(account_window).isNull().alias("is_earliest"),
        )
        .where("uncovered > 0")
        .selectExpr("account_rk", "closing_balance", allocation_expr)
        .where("open_amount > 0")
        .selectExpr(
            "account_rk", "origin_date", age_expr, "open_amount", "closing_balance"
        )
    )


def compare_rules(written_totals: DataFrame, legacy_totals: DataFrame) -> DataFrame:
    """Return accounts whose rouble closing balance differs between the written rules and the legacy system.

    Both arguments are results of :meth:`daybook.marts.views.MartViews.account_totals`.
    """
    return (
        written_totals.selectExpr(
            "account_rk", "account_number", "balance_out AS written_rub"
        )
        .join(
            legacy_totals.selectExpr("account_rk", "balance_out AS coded_rub"),
            "account_rk",
        )
        .selectExpr("*", f"CAST(coded_rub - written_rub AS {MART_TOTAL}) AS difference")
        .where("difference != 0")
    )
