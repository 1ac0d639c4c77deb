"""Flag postings for review: duplicates, reversals, outliers and an audit sample."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    count_if,
    datediff,
    explode,
    greatest,
    least,
    struct,
    unix_date,
    when,
)

from daybook.functions.accounting import to_roubles
from daybook.marts.valuation import enrich_postings
from daybook.operators.joins import join_skewed
from daybook.operators.running import explode_range, exact_quantiles, running_totals
from daybook.operators.sizes import materialise_for_sizing
from daybook.operators.skew import HotKeys
from daybook.schemas import MART_TOTAL, POSTING_COLUMNS

_REVERSAL_MATCH_KEY = ["low_account_rk", "high_account_rk", "low_amount", "high_amount"]


def find_duplicate_postings(postings: DataFrame) -> DataFrame:
    """Return each duplicated posting with its number of ``copies`` and of distinct arrival timestamps."""
    return (
        postings.groupBy(*POSTING_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            count_distinct("received_at").alias("arrivals"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where("copies > 1")
    )


def match_reversals(postings: DataFrame, max_days_apart: int = 5) -> DataFrame:
    """Match postings to their reversals, keeping pairs at most ``max_days_apart`` days apart.

    Among postings with the same accounts and amounts, the nth in one direction matches the nth in the
    other. Instead of numbering every row, each day gets a range of sequence numbers, and two days match
    where their ranges overlap. Each window partition therefore holds at most one row per day.
    """
    match_window = Window.partitionBy(*_REVERSAL_MATCH_KEY).orderBy(
        unix_date("oper_date")
    )
    full_window = match_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_both_directions = (
        least(
            F.max("low_debits").over(full_window),
            F.max("high_debits").over(full_window),
        )
        > 0
    )

    def build_sequence_range(count_col: str) -> Column:
        last = F.sum(count_col).over(match_window)
        first = last - col(count_col) + 1
        return when(
            col(count_col) > 0,
            struct("oper_date", first.alias("first"), last.alias("last")),
        )

    matched_ranges = (
        _count_by_direction(postings)
        .withColumn("mirrored", has_both_directions)
        .where("mirrored")
        .withColumns(
            {
                "low": build_sequence_range("low_debits"),
                "high": build_sequence_range("high_debits"),
            }
        )
        .withColumn(
            "nearby",
            collect_list("high").over(
                match_window.rangeBetween(-max_days_apart, max_days_apart)
            ),
        )
        .dropna(subset="low")
        .withColumn("high", explode("nearby"))
        .select(
            *_REVERSAL_MATCH_KEY,
            greatest("low.first", "high.first").alias("first"),
            least("low.last", "high.last").alias("last"),
            col("low.oper_date").alias("low_debited_on"),
            col("high.oper_date").alias("high_debited_on"),
        )
        .where(col("first") <= col("last"))
    )
    pairs = explode_range(matched_ranges, "first", "last", "pair_no")
    return pairs.select(
        *_REVERSAL_MATCH_KEY, "pair_no", "low_debited_on", "high_debited_on"
    )


def _count_by_direction(postings: DataFrame) -> DataFrame:
    """Count the postings in each direction per account pair, amount pair and day."""
    debit_account = col("debet_account_rk")
    credit_account = col("credit_account_rk")
    debit_amount = col("debet_amount")
    credit_amount = col("credit_amount")
    is_low_debited = debit_account < credit_account
    return (
        postings.where(
            (debit_account != credit_account)
            & (debit_amount != 0)
            & (credit_amount != 0)
        )
        .groupBy(
            least(debit_account, credit_account).alias("low_account_rk"),
            greatest(debit_account, credit_account).alias("high_account_rk"),
            when(is_low_debited, debit_amount)
            .otherwise(credit_amount)
            .alias("low_amount"),
            when(is_low_debited, credit_amount)
            .otherwise(debit_amount)
            .alias("high_amount"),
            "oper_date",
        )
        .agg(
            count_if(is_low_debited).alias("low_debits"),
            count_if(~is_low_debited).alias("high_debits"),
        )
    )


def find_outlier_debits(
    postings: DataFrame, median_multiplier: int = 20, min_debits: int = 20
) -> DataFrame:
    """Return debits above ``median_multiplier`` times their account's exact median, for accounts with enough debits."""
    account_col = "debet_account_rk"
    amount_col = "debet_amount"
    debits = postings.where(col(amount_col) > 0)
    hot_keys = HotKeys(debits, account_col)
    threshold = col("median_amount") * median_multiplier
    account_stats = (
        exact_quantiles(
            debits,
            [account_col],
            amount_col,
            {"median_amount": Fraction(1, 2), "greatest": Fraction(1)},
            hot_keys,
        )
        .where((col("group_size") >= min_debits) & (col("greatest") > threshold))
        .select(account_col, "median_amount", col("group_size").alias("debit_count"))
    )
    return join_skewed(
        debits,
        materialise_for_sizing(account_stats),
        [account_col],
        where=col(amount_col) > threshold,
        busy=hot_keys,
    ).select(
        "oper_date",
        account_col,
        "credit_account_rk",
        amount_col,
        "median_amount",
        "debit_count",
    )


def sample_monetary_units(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    interval: int = 1_000_000,
) -> DataFrame:
    """Sample the postings at which the running total of all debits in roubles reaches a multiple of ``interval``.

    A fixed sort order makes the sample deterministic, and every posting of at least ``interval``
    roubles is included. ``hits`` is the number of multiples that a posting covers.
    """
    sort_cols = ["oper_date", "debet_account_rk", "credit_account_rk", "debet_amount"]
    debits = (
        enrich_postings(postings, accounts, rates, ["debet"])
        .select(
            *sort_cols, to_roubles("debet_amount", "debet_rate").alias("amount_rub")
        )
        .where("amount_rub > 0")
    )
    # Truncating to whole roubles gives the same hits, and integer division is much faster than decimal division.
    hits_sql = f"bigint(cumulative_rub) div {interval:d} - bigint(cumulative_rub - amount_rub) div {interval:d}"
    return (
        running_totals(debits, [], sort_cols, {"cumulative_rub": col("amount_rub")})
        .selectExpr(
            "place AS sequence_no",
            *sort_cols[:-1],
            "amount_rub",
            f"CAST(cumulative_rub AS {MART_TOTAL})",
            f"{hits_sql} AS hits",
        )
        .where("hits > 0")
    )


def compute_arrival_lags(postings: DataFrame) -> DataFrame:
    """Return the arrival lag distribution per posting date, with the maximum and 99th percentile in days."""
    lag, count = col("lag"), col("count")
    known_lag_count = F.sum(when(lag.isNotNull(), count))
    day_window = Window.partitionBy("oper_date")
    lag_buckets = {
        "no_time": lag.isNull(),
        "early": lag < 0,
        "same_day": lag == 0,
        "within_3_days": lag.between(1, 3),
        "later": lag > 3,
    }
    return (
        postings.groupBy(
            "oper_date",
            datediff(col("received_at").cast("date"), "oper_date").alias("lag"),
        )
        .count()
        .withColumn(
            "nearly_all_in",
            100 * known_lag_count.over(day_window.orderBy(lag))
            >= 99 * known_lag_count.over(day_window),
        )
        .groupBy("oper_date")
        .agg(
            F.sum(count).alias("postings"),
            *(
                F.sum(when(in_bucket, count).otherwise(0)).alias(name)
                for name, in_bucket in lag_buckets.items()
            ),
            F.max(lag).alias("max_lag"),
            F.min(when(col("nearly_all_in"), lag)).alias("days_to_99"),
        )
    )
