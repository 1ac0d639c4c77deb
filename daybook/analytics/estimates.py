"""Approximate aggregates using sketches: bounded-size summaries built per task and merged by Spark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
)

from daybook.functions.accounting import coalesce_zero
from daybook.marts.legs import explode_posting_legs
from daybook.marts.valuation import BookedAccounts
from daybook.periods import Period
from daybook.schemas import AMOUNT

# A theta sketch is exact up to 2**14 distinct values and has a standard error of 0.8% beyond that.
# Its result depends only on the set of values, not on input order or duplicates.
THETA_LOG_SIZE = 14

# A KLL sketch of this size has a rank error of about 0.02%.
KLL_SIZE = 8192

ACTIVITY_WINDOWS = (1, 7, 30)
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_counterparty_counts(postings: DataFrame) -> DataFrame:
    """Return each account's exact number of ``legs`` and approximate distinct counterparty count, excluding itself."""
    counterparty = when(
        col("counter_account_rk") != col("account_rk"), col("counter_account_rk")
    )
    distinct_count = theta_sketch_estimate(
        theta_sketch_agg(counterparty, THETA_LOG_SIZE)
    )
    legs_by_account = explode_posting_legs(postings).groupBy("account_rk")
    return legs_by_account.agg(
        count("*").alias("legs"), distinct_count.alias("counterparties")
    )


def estimate_active_accounts(postings: DataFrame, period: Period) -> DataFrame:
    """Return daily posting counts and approximate active account counts over trailing 1, 7 and 30-day windows.

    The postings are scanned once to build one sketch per day; each window is a union of daily sketches.
    """
    max_window_days = max(ACTIVITY_WINDOWS)
    day_offset = col("age")
    scan_period = Period(
        Period.ending_on(period.first, max_window_days).first, period.last
    )

    def estimate_active_count(window_days: int) -> Column:
        return theta_sketch_estimate(
            theta_union_agg(
                when(day_offset < window_days, col("accounts")), THETA_LOG_SIZE
            )
        )

    counts = (
        explode_posting_legs(postings.where(scan_period.holds("oper_date")))
        .groupBy("oper_date")
        .agg(
            count_if("is_credit").alias("postings"),
            theta_sketch_agg("account_rk", THETA_LOG_SIZE).alias("accounts"),
        )
        .withColumn("age", explode(sequence(lit(0), lit(max_window_days - 1))))
        .groupBy(date_add("oper_date", day_offset).alias("on_date"))
        .agg(
            F.sum(when(day_offset == 0, col("postings"))).alias("postings"),
            *(
                estimate_active_count(days).alias(f"active_{days}d")
                for days in ACTIVITY_WINDOWS
            ),
        )
    )
    calendar = postings.sparkSession.range(1, numPartitions=1).select(
        period.each_day().alias("on_date")
    )
    return calendar.join(counts, "on_date", "left").withColumns(
        {name: coalesce_zero(name) for name in counts.columns[1:]}
    )


def estimate_debit_quantiles(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the exact count, min and max and three approximate quantiles of debits per currency and month.

    The sketch stores integer cents rather than doubles, so each estimate is an amount present in the data.
    """
    debits = postings.dropna(subset="debet_amount").withColumnRenamed(
        "debet_account_rk", "account_rk"
    )
    debits_with_currency = (
        BookedAccounts(debits, accounts)
        .describe(debits, ["currency_rk"])
        .where("currency_rk IS NOT NULL")
    )
    monthly_sketches = debits_with_currency.groupBy(
        "currency_rk", trunc("oper_date", "month").alias("from_date")
    ).agg(
        count("*").alias("postings"),
        F.min("debet_amount").alias("least_amount"),
        F.max("debet_amount").alias("greatest_amount"),
        kll_sketch_agg_bigint(
            (col("debet_amount") * 100).cast("bigint"), KLL_SIZE
        ).alias("cents"),
    )
    quantiles = {
        name: (
            kll_sketch_get_quantile_bigint("cents", lit(rank)).cast("decimal(18,0)")
            / 100
        ).cast(AMOUNT)
        for name, rank in QUANTILES.items()
    }
    return monthly_sketches.withColumns(quantiles).drop("cents")


def find_busiest_accounts(postings: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the heavy hitters on each side: accounts with at least ``min_share`` of all postings.

    The first pass builds a frequent-items summary with about 1 / ``min_share`` candidates and no false
    negatives. The second pass counts the candidates exactly. Neither pass shuffles the postings.
    """
    credit_candidates, debit_candidates = postings.freqItems(
        ["credit_account_rk", "debet_account_rk"], min_share
    ).first()
    total_postings = lit(postings.count()).cast("bigint")
    return (
        explode_posting_legs(postings)
        .where(col("account_rk").isin(sorted({*credit_candidates, *debit_candidates})))
        .groupBy("side", "account_rk")
        .agg(count("*").alias("postings"), total_postings.alias("all_postings"))
        .where(col("postings") >= total_postings * lit(min_share).cast("decimal(10,9)"))
    )
