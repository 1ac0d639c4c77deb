"""Account-level reports: statements and dormant accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, max_by, when

from daybook.functions.accounting import (
    balance_change,
    is_valid_account_type,
    coalesce_zero,
)
from daybook.marts.legs import explode_posting_legs
from daybook.operators.joins import join_on, broadcast_if_small
from daybook.operators.running import running_totals_sliced, running_totals_windowed
from daybook.operators.skew import HotKeys
from daybook.operators.versions import overlaps_period
from daybook.periods import Period
from daybook.schemas import ACCOUNT_HISTORY, MART_AMOUNT

_BALANCE_RUN_BYTES = 64


def build_account_statements(
    postings: DataFrame, runs: DataFrame, period: Period
) -> DataFrame:
    """Return each account's posting legs in ``period`` with running balances, numbered by posting date and arrival.

    ``runs`` comes from :func:`daybook.marts.balances.build_balance_runs`, so each day's last ``running_balance``
    matches the balance mart. To mitigate skew, hot accounts are split into slices that are processed in parallel.
    """
    legs = explode_posting_legs(postings.where(period.holds("oper_date"))).withColumn(
        "amount", coalesce_zero("amount")
    )
    legs = legs.selectExpr(
        "account_rk", "oper_date", "received_at", "side", "counter_account_rk", "amount"
    )
    opening_balance_expr = (
        f"if(run_start = DATE'{period.first}', coalesce(opening, 0), 0) AS carried_in"
    )
    runs = runs.selectExpr(
        "account_rk",
        "valid_from",
        "valid_to",
        "run_start",
        "char_type",
        opening_balance_expr,
    )

    def join_balance_runs(legs_df: DataFrame, runs_df: DataFrame) -> DataFrame:
        is_effective = expr("oper_date BETWEEN valid_from AND valid_to")
        return join_on(legs_df, runs_df, ["account_rk"], where=is_effective).drop(
            "valid_from", "valid_to"
        )

    window_kwargs = {
        "keys": ["account_rk"],
        "order": [
            "oper_date",
            asc_nulls_last("received_at"),
            "side",
            "counter_account_rk",
            "amount",
        ],
        "totals": {"moved": balance_change("if(side = 'credit', -amount, amount)")},
        "restart_on": ["run_start"],
    }
    hot_keys = HotKeys(legs, "account_rk")
    non_skewed_legs = (
        legs.where(~hot_keys.is_busy) if hot_keys.overfill_a_task else legs
    )
    entries = running_totals_windowed(
        join_balance_runs(non_skewed_legs, runs.hint("merge")), **window_kwargs
    )
    if hot_keys.overfill_a_task:
        hot_runs = broadcast_if_small(
            runs.where(hot_keys.is_busy),
            size=len(hot_keys.keys) * len(period) * _BALANCE_RUN_BYTES,
        )
        entries = entries.union(
            running_totals_sliced(
                join_balance_runs(legs.where(hot_keys.is_busy), hot_runs),
                **window_kwargs,
            )
        )
    return entries.select(
        "account_rk",
        col("place").alias("entry_no"),
        "oper_date",
        "side",
        "counter_account_rk",
        "amount",
        when(is_valid_account_type(), expr("carried_in + moved"))
        .cast(MART_AMOUNT)
        .alias("running_balance"),
    )


def find_dormant_accounts(
    postings: DataFrame, accounts: DataFrame, source_balances: DataFrame, period: Period
) -> DataFrame:
    """Return accounts opened by the start of ``period`` that have no postings in it and are still valid at its end."""
    start = col(ACCOUNT_HISTORY.start)
    start_if_effective = when(
        overlaps_period(ACCOUNT_HISTORY, Period.of_day(period.last)), start
    )
    eligible_accounts = (
        accounts.groupBy("account_rk")
        .agg(
            F.min(start).alias("opened_on"),
            *(
                max_by(name, start_if_effective).alias(name)
                for name in ("account_number", "currency_code")
            ),
        )
        .where(col("opened_on") <= period.first)
        .dropna(subset="account_number")
    )
    last_postings = (
        explode_posting_legs(postings.where(col("oper_date") <= period.last))
        .groupBy("account_rk")
        .agg(F.max("oper_date").alias("last_posting_date"))
    )
    last_balances = (
        source_balances.where(col("on_date") <= period.last)
        .groupBy("account_rk")
        .agg(max_by("balance_out", "on_date").alias("last_balance"))
    )
    last_posting_date = col("last_posting_date")
    return (
        eligible_accounts.join(last_postings, "account_rk", "left")
        .where(last_posting_date.isNull() | (last_posting_date < period.first))
        .join(last_balances, "account_rk", "left")
        .drop("opened_on")
    )
