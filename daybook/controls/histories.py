"""Detect and repair validity interval issues in versioned tables, which can reset or multiply mart amounts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    datediff,
    least,
    lit,
    struct,
    when,
)

from daybook.operators.versions import (
    max_prior_end,
    full_timeline,
    merge_adjacent_intervals,
)
from daybook.periods import day_literal
from daybook.schemas import CURRENCY_HISTORY, HistorySpec


def find_version_issues(versions: DataFrame, history: HistorySpec) -> DataFrame:
    """Return each version that has a validity interval ``issue``, with the number of ``days`` affected.

    An "inverted" version ends before it starts and is excluded from the other checks. An "overlap" shares
    days with earlier versions. A "gap" leaves uncovered days between the earlier versions and its start.
    """
    start = col(history.start)
    end = col(history.end)
    prior_end = col("_reach")
    bounded_versions = versions.withColumn(
        history.end, coalesce(end, day_literal(date.max))
    )
    issue = (
        when(end < start, struct(lit("inverted"), datediff(start, end)))
        .when(
            start <= prior_end,
            struct(lit("overlap"), datediff(least(end, prior_end), start) + 1),
        )
        .when(
            datediff(start, prior_end) > 1,
            struct(lit("gap"), datediff(start, prior_end) - 1),
        )
    )
    return (
        bounded_versions.withColumn("_reach", max_prior_end(history))
        .withColumn("_fault", issue.cast("struct<issue: string, days: int>"))
        .dropna(subset="_fault")
        .select(history.entity, history.start, "_fault.*")
    )


def find_rate_version_issues(rates: DataFrame, accounts: DataFrame) -> DataFrame:
    """Run :func:`find_version_issues` on the rates and add the number of ``accounts`` ever held in each currency."""
    account_counts = accounts.groupBy("currency_rk").agg(
        count_distinct("account_rk").alias("accounts")
    )
    return (
        find_version_issues(rates, CURRENCY_HISTORY)
        .join(account_counts, "currency_rk", "left")
        .fillna(0, subset="accounts")
    )


def compact_history(
    versions: DataFrame, history: HistorySpec, attributes: Sequence[str]
) -> DataFrame:
    """Merge versions into the fewest non-overlapping intervals that preserve each entity's daily ``attributes``."""
    merged = merge_adjacent_intervals(
        full_timeline(versions, history), history.entity, attributes
    )
    return merged.select(
        col("valid_from").alias(history.start),
        col("valid_to").alias(history.end),
        history.entity,
        *attributes,
    )
