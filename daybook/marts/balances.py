"""Daily account balances.

Each day's balance is the previous day's balance plus that day's turnover, signed by account type. A missing
or null previous balance counts as 0, so an account resets to 0 after a day on which it had no effective
version or no valid type.

This recurrence is a running sum between resets, so any number of days takes a single pass. The sum
covers only days with events; days without activity are forward-filled after the last shuffle.
The data is partitioned by account once, and each account contributes at most two rows per day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    desc,
    expr,
    greatest,
    lead,
    least,
    lit,
    when,
)

from daybook.functions.accounting import (
    balance_change,
    to_roubles,
    is_valid_account_type,
    coalesce_zero,
)
from daybook.marts.valuation import build_daily_rates, with_rate
from daybook.operators.joins import join_on
from daybook.operators.versions import (
    each_day,
    build_monthly_timeline,
    lag_sql,
    with_run_start,
)
from daybook.periods import Period
from daybook.schemas import (
    ACCOUNT_ATTRIBUTES,
    ACCOUNT_HISTORY,
    AMOUNT,
    BALANCE_MART,
    MART_AMOUNT,
    TURNOVER_AMOUNTS,
)


def build_opening_balances(
    source_balances: DataFrame, rates: DataFrame, day: date
) -> DataFrame:
    """Convert the source system's balances for ``day`` to mart rows, valuing each using its own row's currency."""
    period = Period.of_day(day)
    return with_rate(
        source_balances.where(period.holds("on_date")), build_daily_rates(rates, period)
    ).select(
        *BALANCE_MART.key,
        col("balance_out").cast(MART_AMOUNT),
        to_roubles("balance_out").alias("balance_out_rub"),
    )


def build_balance_runs(
    accounts: DataFrame, opening: DataFrame, period: Period
) -> DataFrame:
    """Return each account version's validity intervals within ``period``, joined to the account's opening balances.

    ``opening`` holds the mart rows for the day before the period. ``run_start`` is the date from which
    the balance has been carried forward without a reset. Only a run that starts on the period's first day
    uses ``opening`` and ``opening_rub``.
    """
    intervals = build_monthly_timeline(accounts, ACCOUNT_HISTORY, period)
    runs = with_run_start(
        intervals,
        "account_rk",
        is_valid_account_type(lag_sql("char_type", "account_rk")),
    )
    prior_balances = opening.selectExpr(
        "account_rk",
        f"CAST(balance_out AS {AMOUNT}) opening",
        "balance_out_rub opening_rub",
    )
    return runs.join(prior_balances.hint("merge"), "account_rk", "left")


def build_balance_events(runs: DataFrame, turnover: DataFrame) -> DataFrame:
    """Return balance events dated ``on_date``: each interval's start (``is_start``) and each turnover row within it."""
    in_interval = expr("NOT is_start AND on_date BETWEEN valid_from AND valid_to")
    exploded_runs = runs.selectExpr("*", "explode(array(true, false)) AS is_start")
    return (
        join_on(
            exploded_runs, turnover.hint("merge"), ["account_rk"], "left", in_interval
        )
        .where("is_start OR on_date IS NOT NULL")
        .withColumn("on_date", coalesce("on_date", "valid_from"))
    )


def balance_delta(period: Period, suffix: str = "") -> Column:
    """Return the balance change for an event in ``period``, in account currency or, with suffix "_rub", in roubles."""
    is_opening = expr(f"is_start AND on_date = DATE'{period.first}'")
    net_debit = f"debet_amount{suffix} - credit_amount{suffix}"
    return when(is_opening, col(f"opening{suffix}")).otherwise(
        balance_change(net_debit)
    )


def compute_balance_intervals(events: DataFrame, period: Period) -> DataFrame:
    """Compute the balances for ``period`` as date intervals over which the balance is constant.

    Each interval also includes the effective account version's attributes and the turnover of its
    first day, if any. Its remaining days have no turnover.
    """
    run_window = Window.partitionBy("account_rk", "run_start").orderBy(
        "on_date", desc("is_start")
    )
    cumulative_window = run_window.rowsBetween(Window.unboundedPreceding, 0)
    deltas = {
        "balance_out": balance_delta(period).cast(AMOUNT),
        "balance_out_rub": balance_delta(period, "_rub"),
    }
    balances = {
        name: when(
            is_valid_account_type(), coalesce_zero(F.sum(delta).over(cumulative_window))
        ).cast(MART_AMOUNT)
        for name, delta in deltas.items()
    }
    interval_end = least("valid_to", date_sub(lead("on_date").over(run_window), 1))
    interval_columns = ["account_rk", "on_date AS valid_from", "valid_to"]
    return (
        events.withColumns(balances | {"valid_to": interval_end})
        .where("on_date <= valid_to")
        .selectExpr(
            *interval_columns, *balances, *ACCOUNT_ATTRIBUTES, *TURNOVER_AMOUNTS
        )
    )


def roll_forward(
    accounts: DataFrame, opening: DataFrame, turnover: DataFrame, period: Period
) -> DataFrame:
    """Run :func:`compute_balance_intervals` from the previous day's balance mart rows and the turnover mart rows."""
    return compute_balance_intervals(
        build_balance_events(build_balance_runs(accounts, opening, period), turnover),
        period,
    )


def expand_daily_balances(intervals: DataFrame, period: Period) -> DataFrame:
    """Expand balance intervals into daily balance mart rows, clipped to ``period``."""
    clipped = {
        "valid_from": greatest("valid_from", lit(period.first)),
        "valid_to": least("valid_to", lit(period.last)),
    }
    return each_day(
        intervals.withColumns(clipped).where("valid_from <= valid_to")
    ).selectExpr(*BALANCE_MART.columns)
