"""Turnover reports. ``turnover_df`` is the output of :func:`daybook.marts.turnover.compute_daily_turnover`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    last_day,
    lit,
    row_number,
    spark_partition_id,
    struct,
    trunc,
    when,
)

from daybook.functions.accounting import (
    UNKNOWN,
    to_roubles_exact,
    ledger_account,
    sum_or_zero,
)
from daybook.marts.valuation import enrich_postings
from daybook.schemas import TURNOVER_AMOUNTS, TURNOVER_MART


def compute_monthly_turnover(turnover_df: DataFrame) -> DataFrame:
    """Aggregate turnover by account and calendar month, with each day valued at that day's exchange rate."""
    monthly_df = turnover_df.groupBy(
        "account_rk", trunc("on_date", "month").alias("from_date")
    ).agg(
        count("*").alias("active_days"),
        *(sum_or_zero(name).alias(name) for name in TURNOVER_AMOUNTS),
    )
    return monthly_df.select(
        "account_rk",
        "from_date",
        last_day("from_date").alias("to_date"),
        add_months("from_date", 1).alias("report_date"),
        "active_days",
        *TURNOVER_AMOUNTS,
    )


def compare_rules(written_df: DataFrame, legacy_df: DataFrame) -> DataFrame:
    """Compare each account's turnover under the written rules with the legacy system's (the ``coded_*`` columns)."""
    join_keys = list(TURNOVER_MART.key)

    def pack_amounts(turnover_df: DataFrame, struct_name: str) -> DataFrame:
        return turnover_df.select(
            *join_keys, struct(*TURNOVER_AMOUNTS).alias(struct_name)
        )

    return (
        pack_amounts(written_df, "written")
        .join(pack_amounts(legacy_df, "coded"), join_keys, "full")
        .groupBy("account_rk")
        .agg(
            count("written").alias("written_days"),
            count("coded").alias("coded_days"),
            count_if(~col("written").eqNullSafe(col("coded"))).alias("differing_days"),
            sum_or_zero("written.credit_amount_rub").alias("written_credit_rub"),
            sum_or_zero("coded.credit_amount_rub").alias("coded_credit_rub"),
            sum_or_zero("written.debet_amount_rub").alias("written_debit_rub"),
            sum_or_zero("coded.debet_amount_rub").alias("coded_debit_rub"),
        )
    )


def get_top_accounts(turnover_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top accounts by debit plus credit turnover in each ledger account, with their share of its total.

    The data can be heavily skewed towards one ledger account. Each Spark partition therefore computes its
    local top N and subtotals first, and only those rows are shuffled by ledger account for the final ranking.
    """
    amount = col("turnover_rub")
    order_by = [amount.desc(), "account_rk"]
    partition_window = Window.partitionBy("ledger_account", "_part")
    ledger_window = Window.partitionBy("ledger_account")
    candidates_df = (
        turnover_df.groupBy(ledger_account().alias("ledger_account"), "account_rk")
        .agg(
            sum_or_zero(col("credit_amount_rub") + col("debet_amount_rub")).alias(
                "turnover_rub"
            )
        )
        .where(amount > 0)
        .withColumn("_part", spark_partition_id())
        .withColumn("_part_total", F.sum(amount).over(partition_window))
        .withColumn("place", row_number().over(partition_window.orderBy(*order_by)))
        .where(col("place") <= top_n)
    )
    ledger_total = F.sum(when(col("place") == 1, col("_part_total"))).over(
        ledger_window
    )
    return candidates_df.select(
        "ledger_account",
        row_number().over(ledger_window.orderBy(*order_by)).alias("place"),
        "account_rk",
        amount,
        (amount.cast("double") / ledger_total.cast("double")).alias("share"),
    ).where(col("place") <= top_n)


def compute_ledger_correspondence(
    postings_df: DataFrame, accounts_df: DataFrame, rates_df: DataFrame
) -> DataFrame:
    """Aggregate monthly flows for each pair of debit and credit ledger accounts."""

    def get_ledger_account(side: str) -> Column:
        return coalesce(f"{side}_ledger", lit(UNKNOWN))

    def sum_in_roubles(side: str) -> Column:
        return sum_or_zero(to_roubles_exact(f"{side}_amount", f"{side}_rate"))

    return (
        enrich_postings(postings_df, accounts_df, rates_df, ["debet", "credit"])
        .groupBy(
            trunc("oper_date", "month").alias("from_date"),
            get_ledger_account("debet").alias("debit_ledger"),
            get_ledger_account("credit").alias("credit_ledger"),
        )
        .agg(
            count("*").alias("postings"),
            sum_in_roubles("debet").alias("debit_rub"),
            sum_in_roubles("credit").alias("credit_rub"),
        )
    )
