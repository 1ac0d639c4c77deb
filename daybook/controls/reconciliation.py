"""Reconcile debits against credits, and postings against the source system's balances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, when

from daybook.functions.accounting import (
    balance_change,
    to_roubles_exact,
    coalesce_zero,
    sum_or_zero,
)
from daybook.marts.legs import explode_posting_legs
from daybook.marts.valuation import enrich_postings
from daybook.operators.merge import union_all
from daybook.operators.versions import get_versions_as_of
from daybook.periods import Period
from daybook.schemas import ACCOUNT_HISTORY, AMOUNT_TOTAL, MART_AMOUNT


def compute_double_entry_totals(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return daily debit and credit totals in roubles, with counts of the postings that can cause an imbalance.

    An ``incomplete`` posting lacks an amount or an effective account version, and is excluded from the totals.
    """
    is_complete = expr(
        "debet_amount IS NOT NULL AND credit_amount IS NOT NULL AND debet_rate IS NOT NULL AND credit_rate IS NOT NULL"
    )
    is_same_currency = col("debet_currency_rk") == col("credit_currency_rk")

    def sum_in_roubles(side: str) -> Column:
        return sum_or_zero(
            when(is_complete, to_roubles_exact(f"{side}_amount", f"{side}_rate"))
        )

    return (
        enrich_postings(postings, accounts, rates, ["debet", "credit"])
        .groupBy("oper_date")
        .agg(
            count("*").alias("postings"),
            count_if(~is_complete).alias("incomplete"),
            count_if(
                is_complete
                & is_same_currency
                & (col("debet_amount") != col("credit_amount"))
            ).alias("unequal"),
            count_if(is_complete & ~is_same_currency).alias("cross_currency"),
            sum_in_roubles("debet").alias("debit_rub"),
            sum_in_roubles("credit").alias("credit_rub"),
        )
        .withColumn(
            "imbalance_rub", (col("debit_rub") - col("credit_rub")).cast(MART_AMOUNT)
        )
    )


def find_balance_breaks(
    source_balances: DataFrame, postings: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Return accounts whose opening and closing source balances for ``period`` do not reconcile with the postings.

    ``status`` indicates either a mismatch or which input is missing for the comparison.
    """
    balances = source_balances.where(
        col("on_date").isin(period.opening_day, period.last)
    )
    legs = explode_posting_legs(postings.where(period.holds("oper_date"))).select(
        "account_rk", "is_credit", "amount"
    )
    account_totals = (
        union_all(balances, legs)
        .groupBy("account_rk")
        .agg(
            count("on_date").alias("balance_rows"),
            F.max(when(col("on_date") == period.opening_day, col("balance_out"))).alias(
                "opening"
            ),
            F.max(when(col("on_date") == period.last, col("balance_out"))).alias(
                "closing"
            ),
            coalesce_zero(F.sum(when(~col("is_credit"), col("amount")))).alias("debit"),
            coalesce_zero(F.sum(when(col("is_credit"), col("amount")))).alias("credit"),
        )
        .where("balance_rows > 0")
    )
    status = (
        when(isnull("opening"), "no_opening")
        .when(isnull("closing"), "no_closing")
        .when(isnull("expected"), "no_type")
        .when(col("difference") != 0, "differs")
    )
    return (
        account_totals.join(
            get_versions_as_of(accounts, ACCOUNT_HISTORY, period.last),
            "account_rk",
            "left",
        )
        .withColumn("expected", col("opening") + balance_change("debit - credit"))
        .withColumn("difference", col("closing") - col("expected"))
        .select(
            "account_rk",
            status.alias("status"),
            "opening",
            "debit",
            "credit",
            "expected",
            "closing",
            "difference",
        )
        .dropna(subset="status")
        .withColumns(
            {
                name: col(name).cast(AMOUNT_TOTAL)
                for name in ("debit", "credit", "expected", "difference")
            }
        )
    )
