"""Split postings into credit and debit legs and aggregate them by account.

Daily aggregation reduces even the highest-volume account to one row per day before any shuffle or join.
"""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col

from daybook.functions.accounting import sum_or_zero
from daybook.schemas import DAILY_TOTAL


def explode_posting_legs(postings: DataFrame) -> DataFrame:
    """Explode each posting into one row per ``side``, with its ``account_rk``, ``amount`` and ``counter_account_rk``.

    This allows an equi-join to accounts instead of an OR condition on the posting's two account columns.
    """
    return postings.selectExpr(
        "*", "explode(array(true, false)) AS is_credit"
    ).selectExpr(
        "*",
        "if(is_credit, 'credit', 'debit') AS side",
        "if(is_credit, credit_account_rk, debet_account_rk) AS account_rk",
        "if(is_credit, debet_account_rk, credit_account_rk) AS counter_account_rk",
        "if(is_credit, credit_amount, debet_amount) AS amount",
    )


def explode_posting_accounts(postings: DataFrame) -> DataFrame:
    """Explode each posting into one row per distinct ``account_rk``: a single row if both sides share an account."""
    return explode_posting_legs(postings).where(
        "is_credit OR account_rk != counter_account_rk"
    )


def group_by_account_day(legs: DataFrame) -> GroupedData:
    return legs.groupBy("account_rk", col("oper_date").alias("on_date"))


def aggregate_daily_legs(postings: DataFrame) -> DataFrame:
    """Sum the credit and debit legs for each ``account_rk`` and ``on_date`` with postings.

    The totals use a wider decimal type than mart amounts, so accounts excluded from the marts cannot overflow and fail the job.
    """
    return group_by_account_day(explode_posting_legs(postings)).agg(
        sum_or_zero("if(is_credit, credit_amount, NULL)", DAILY_TOTAL).alias(
            "credit_amount"
        ),
        sum_or_zero("if(is_credit, NULL, debet_amount)", DAILY_TOTAL).alias(
            "debet_amount"
        ),
    )
