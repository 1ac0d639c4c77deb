"""Form 101: opening balance, turnover and closing balance per second-order ledger account."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from daybook.functions.accounting import is_rouble, ledger_account
from daybook.marts.turnover import TurnoverRules
from daybook.marts.views import Marts
from daybook.operators.joins import broadcast_if_small
from daybook.operators.versions import get_versions_as_of
from daybook.periods import Period
from daybook.schemas import (
    ACCOUNTS,
    CHART_OF_ACCOUNTS,
    CHART_HISTORY,
    FORM101_MEASURES,
    MART_AMOUNT,
)

REPORT_LINE_KEY = ["chapter", "ledger_account", "characteristic"]


def build_form101(
    marts: Marts, period: Period, rules: TurnoverRules = TurnoverRules.WRITTEN
) -> DataFrame:
    """Build the report for ``period`` from the accounts, the chart of accounts and the turnover and balance marts."""
    lines_df = (
        _build_written_rule_lines(marts, period)
        if rules is TurnoverRules.WRITTEN
        else _build_legacy_lines(marts, period)
    )
    return lines_df.selectExpr(
        f"DATE'{period.first}' AS from_date", f"DATE'{period.last}' AS to_date", "*"
    )


def cast_chart_numbers_to_string(chart_df: DataFrame) -> DataFrame:
    """Cast ``ledger_account`` to string so it can be joined to account number prefixes."""
    return chart_df.withColumn("ledger_account", col("ledger_account").cast("string"))


def get_chart_at_period_end(chart_df: DataFrame, period: Period) -> DataFrame:
    """Return the chart of accounts as of the last day of ``period``."""
    return cast_chart_numbers_to_string(
        get_versions_as_of(chart_df, CHART_HISTORY, period.last)
    )


def compute_account_measures(marts: Marts, period: Period) -> DataFrame:
    """Return each reported account with its report line key, ``is_rub`` and its four measures in roubles.

    An account is reported if its ledger account has a chapter in the chart of accounts.
    """
    chapters_df = (
        get_chart_at_period_end(marts.tables.read(CHART_OF_ACCOUNTS), period)
        .selectExpr("ledger_account", "chapter")
        .dropna()
    )
    return (
        marts.account_totals(period)
        .withColumns(
            {
                "ledger_account": ledger_account(),
                "characteristic": col("char_type"),
                "is_rub": is_rouble(),
            }
        )
        .join(broadcast_if_small(chapters_df), "ledger_account")
        .selectExpr("account_rk", *REPORT_LINE_KEY, "is_rub", *FORM101_MEASURES)
    )


def _build_amount_columns(build_agg_sql: Callable[[str, str], str]) -> Iterator[Column]:
    """Yield the twelve amount columns, calling ``build_agg_sql`` for each measure and suffix ("rub" or "val")."""
    for measure in FORM101_MEASURES:
        rub, val = (
            f"CAST({build_agg_sql(measure, suffix)} AS {MART_AMOUNT})"
            for suffix in ("rub", "val")
        )
        yield expr(f"{rub} AS {measure}_rub")
        yield expr(f"{val} AS {measure}_val")
        yield expr(f"CAST({rub} + {val} AS {MART_AMOUNT}) AS {measure}_total")


def _build_written_rule_lines(marts: Marts, period: Period) -> DataFrame:
    """Build report lines with all amounts in roubles: ``_rub`` sums the rouble accounts, ``_val`` the others."""

    def build_agg_sql(measure: str, suffix: str) -> str:
        return f"coalesce(sum({measure}) FILTER (WHERE is_rub = {suffix == 'rub'}), 0)"

    return (
        compute_account_measures(marts, period)
        .groupBy(*REPORT_LINE_KEY)
        .agg(*_build_amount_columns(build_agg_sql))
    )


def _build_legacy_lines(marts: Marts, period: Period) -> DataFrame:
    """Build report lines that reproduce the legacy system's deviations from the written rules.

    ``_val`` is the unconverted amount, and ``_total`` adds it to the rouble amount. Only accounts with both
    an opening balance and turnover are included. All stored turnover is summed regardless of date, and
    balances are counted once per turnover row. The joins also fan out, repeating every amount for each
    version of the account and of its chart row.
    """

    def get_balances(measure: str, on_date: date) -> DataFrame:
        amount_exprs = [
            f"balance_out_rub AS {measure}_rub",
            f"balance_out AS {measure}_val",
        ]
        return (
            marts.balances_on(on_date)
            .selectExpr("account_rk", *amount_exprs)
            .hint("merge")
        )

    def build_agg_sql(measure: str, suffix: str) -> str:
        return (
            f"sum({measure}_{suffix} * turnover_rows)"
            if measure.startswith("balance")
            else f"sum({measure}_{suffix})"
        )

    chapters_df = (
        cast_chart_numbers_to_string(marts.tables.read(CHART_OF_ACCOUNTS))
        .selectExpr("ledger_account", "chapter")
        .dropna()
    )
    return (
        marts.turnover.groupBy("account_rk")
        .agg(
            count("*").cast("int").alias("turnover_rows"),
            F.sum("debet_amount_rub").alias("turn_deb_rub"),
            F.sum("debet_amount").alias("turn_deb_val"),
            F.sum("credit_amount_rub").alias("turn_cre_rub"),
            F.sum("credit_amount").alias("turn_cre_val"),
        )
        .join(get_balances("balance_in", period.opening_day), "account_rk")
        .join(get_balances("balance_out", period.last), "account_rk", "left")
        .join(marts.tables.read(ACCOUNTS), "account_rk")
        .withColumns(
            {"ledger_account": ledger_account(), "characteristic": col("char_type")}
        )
        .join(broadcast_if_small(chapters_df), "ledger_account")
        .groupBy(*REPORT_LINE_KEY)
        .agg(*_build_amount_columns(build_agg_sql))
    )
