"""Anomaly scores for postings, relative to the debited account's history.

Each account is profiled by the amount, counterparty and timing of its debits. A posting gets one
component score for each, its negative log-likelihood (the ``*_surprise`` columns), and its total score
is the sum of the three. Account statistics are leave-one-out, excluding the posting being scored, and
are shrunk towards a bank-wide prior for accounts with few debits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    dayofweek,
    expr,
    greatest,
    hour,
    lit,
    log,
    log1p,
    rint,
    var_pop,
    when,
)

from daybook.functions.accounting import DEFAULT_RATE, to_roubles_exact
from daybook.marts.valuation import enrich_postings
from daybook.operators.joins import hint_join_strategy, join_skewed, broadcast_if_small
from daybook.operators.running import running_totals
from daybook.operators.sizes import is_small, materialise_for_sizing
from daybook.operators.skew import HotKeys
from daybook.schemas import MART_TOTAL, POSTINGS
from daybook.scratch import stage

# Weight of the bank-wide prior, as a pseudo-count of debits.
PRIOR_DEBITS = 5

# Log amounts are heavy-tailed, so they are modelled with a Student's t-distribution.
AMOUNT_DEGREES_OF_FREEDOM = 8

OFFICE_HOURS = (7, 19)
LATE_AFTER_DAYS = 3

# Fixed-point scale for scores. Digits beyond four decimal places would depend on Spark's summation order.
_SCORE_SCALE = 10_000

_ACCOUNT = "debet_account_rk"
_PARTNER = "credit_account_rk"
_RATE = "debet_rate"


def _build_timing_flags() -> dict[str, Column]:
    received_at = col("received_at")
    lag_days = datediff(received_at.cast("date"), "oper_date")
    return {
        "on_weekend": dayofweek("oper_date").isin(1, 7),
        "after_hours": coalesce(~hour(received_at).between(*OFFICE_HOURS), lit(False)),
        "out_of_time": coalesce(~lag_days.between(0, LATE_AFTER_DAYS), lit(True)),
    }


def compute_anomaly_scores(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return every posting with its three component scores, total ``score``, ``rank`` and ``main_reason``.

    To keep staged and shuffled rows narrow, postings carry only their exchange rate and, once computed,
    their component scores as scaled integers. Derived columns are recomputed where needed.
    """
    timing_flags = _build_timing_flags()
    log_amount = _log_debit_amount()
    staged_debits = stage(
        enrich_postings(postings, accounts, rates, ["debet"]).select(
            *POSTINGS.columns, _RATE
        ),
        mean=avg(log_amount),
        variance=var_pop(log_amount),
        **{name: avg(flag.cast("int")) for name, flag in timing_flags.items()},
    )
    debits = staged_debits.rows
    global_stats = {name: value or 0.0 for name, value in staged_debits.figures.items()}
    feature_columns = {"size": log_amount} | timing_flags

    account_stats = (
        debits.withColumns(feature_columns)
        .groupBy(_ACCOUNT)
        .agg(
            count("*").alias("debits"),
            count("size").alias("sizes"),
            F.sum("size").alias("size_sum"),
            F.sum(col("size") ** 2).alias("size_squares"),
            *(count_if(name).alias(f"debits_{name}") for name in timing_flags),
        )
    )
    debits_with_stats = _add_account_stats(
        debits, materialise_for_sizing(account_stats)
    ).withColumns(feature_columns)

    component_scores = {
        "amount": _score_amount(global_stats["mean"], global_stats["variance"]),
        "partner": log(col("debits") / greatest("debits_to_partner", lit(1))),
        "timing": sum(
            _score_timing_flag(name, global_stats[name]) for name in timing_flags
        ),
    }
    scored_debits = debits_with_stats.select(
        *debits.columns,
        *(
            _to_scaled_score(value).alias(name)
            for name, value in component_scores.items()
        ),
    )
    scaled_total = sum(map(col, component_scores))
    top_component = greatest(
        *(expr(f"({name} AS points, '{name}' AS respect)") for name in component_scores)
    )
    return running_totals(
        scored_debits, [], [scaled_total.desc(), *POSTINGS.columns]
    ).select(
        col("place").alias("rank"),
        *POSTINGS.columns,
        _debit_in_roubles().alias("amount_rub"),
        *(
            (col(name) / _SCORE_SCALE).alias(f"{name}_surprise")
            for name in component_scores
        ),
        (scaled_total / _SCORE_SCALE).alias("score"),
        top_component["respect"].alias("main_reason"),
    )


def _add_account_stats(debits: DataFrame, account_stats: DataFrame) -> DataFrame:
    """Join ``account_stats`` and add ``debits_to_partner``, which may be 0 or null for a pair with a single debit.

    Each debit is shuffled once: by account if all of the account's debits fit in one task, otherwise by account pair.
    """
    hot_accounts = HotKeys(account_stats, _ACCOUNT, counted="debits")
    if is_small(debits) or not hot_accounts.keys:
        return _join_stats_by_account(debits, account_stats)
    return _join_stats_by_account(
        debits.where(~hot_accounts.is_busy), account_stats
    ).unionByName(
        _join_stats_by_pair(
            debits.where(hot_accounts.is_busy),
            account_stats.where(hot_accounts.is_busy),
        )
    )


def _join_stats_by_account(debits: DataFrame, account_stats: DataFrame) -> DataFrame:
    """Add statistics, partitioning by account so the window and the join share one shuffle and one sort."""
    pair_count = count(_PARTNER).over(Window.partitionBy(_ACCOUNT, _PARTNER))
    return (
        debits.repartition(_ACCOUNT)
        .withColumn("debits_to_partner", pair_count)
        .join(hint_join_strategy(account_stats), _ACCOUNT)
    )


def _join_stats_by_pair(debits: DataFrame, account_stats: DataFrame) -> DataFrame:
    """Add statistics for hot accounts. These are few but have many counterparties, so the skew join splits hot pairs."""
    keyed_debits = debits.withColumn("pair", F.hash(_ACCOUNT, _PARTNER))
    join_keys = ["pair", _ACCOUNT, _PARTNER]
    pair_counts = (
        keyed_debits.groupBy(*join_keys)
        .agg(count("*").alias("debits_to_partner"))
        .where("debits_to_partner > 1")
    )
    return (
        join_skewed(keyed_debits, pair_counts, join_keys, "left")
        .drop("pair")
        .join(broadcast_if_small(account_stats), _ACCOUNT)
    )


def _debit_in_roubles() -> Column:
    return to_roubles_exact("debet_amount", f"coalesce({_RATE}, {DEFAULT_RATE})").cast(
        MART_TOTAL
    )


def _log_debit_amount() -> Column:
    return log1p(F.abs(_debit_in_roubles()).cast("double"))


def _to_scaled_score(score: Column) -> Column:
    return rint(score * _SCORE_SCALE).cast("int")


def _score_amount(global_mean: float, global_variance: float) -> Column:
    log_amount = col("size")
    weight = col("sizes") - 1 + PRIOR_DEBITS
    mean = (col("size_sum") - log_amount + PRIOR_DEBITS * global_mean) / weight
    mean_square = (
        col("size_squares")
        - log_amount**2
        + PRIOR_DEBITS * (global_variance + global_mean**2)
    ) / weight
    variance = greatest(mean_square - mean**2, lit(0.01))
    return coalesce(
        (AMOUNT_DEGREES_OF_FREEDOM + 1)
        / 2
        * log1p((log_amount - mean) ** 2 / variance / AMOUNT_DEGREES_OF_FREEDOM),
        lit(0.0),
    )


def _score_timing_flag(flag_name: str, global_share: float) -> Column:
    share = (col(f"debits_{flag_name}") - 1 + PRIOR_DEBITS * global_share) / (
        col("debits") - 1 + PRIOR_DEBITS
    )
    return when(col(flag_name), -log(share)).otherwise(0.0)
