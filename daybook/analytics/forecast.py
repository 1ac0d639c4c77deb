"""Forecast each ledger account's daily debit turnover.

Daily totals are dominated by a few large payments, so the mean is a poor estimate of a typical day. The
model uses medians, which minimise the absolute error:

* The bank's *activity* is the number of accounts debited on a day. Expected activity is the median for
  the same weekday over the last four weeks.
* A ledger account's *level* is its median daily turnover per unit of activity, computed separately for
  weekdays and weekends. Normalising by activity makes low- and high-volume months comparable.
* The forecast is level times expected activity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    get,
    median,
    sort_array,
    weekday,
)

from daybook.functions.accounting import ledger_account, coalesce_zero, sum_or_zero
from daybook.periods import Period
from daybook.schemas import MART_AMOUNT
from daybook.scratch import stage

RECENT_DAYS = 28
SATURDAY = 5


def _is_weekend() -> Column:
    return (weekday("on_date") >= SATURDAY).alias("is_weekend")


def forecast_debits(turnover: DataFrame, month: Period) -> DataFrame:
    """Return ``forecast_rub`` for each day of ``month`` and each ledger account debited in the previous month.

    The model is fitted only on turnover before ``month``. For evaluation, ``actual_rub`` is the day's
    actual turnover and ``baseline_rub`` is the previous month's daily mean.
    """
    # Aggregate to one row per ledger account and day, so all downstream DataFrames are small.
    daily_totals = stage(
        turnover.where(col("on_date") <= month.last)
        .groupBy(ledger_account().alias("ledger_account"), "on_date")
        .agg(
            sum_or_zero("debet_amount_rub").alias("debit"),
            count_if(col("debet_amount") != 0).alias("debited"),
        )
    ).rows
    history = daily_totals.where(col("on_date") < month.first)
    activity = (
        history.groupBy("on_date")
        .agg(F.sum("debited").alias("activity"))
        .where("activity > 0")
    )
    expected_activity = (
        activity.where(
            Period.ending_on(month.opening_day, RECENT_DAYS).holds("on_date")
        )
        .groupBy(weekday("on_date").alias("weekday"))
        .agg(median("activity").alias("activity"))
    )
    previous_month = Period.reported_on(month.first)
    targets = (
        history.where(previous_month.holds("on_date"))
        .groupBy("ledger_account")
        .agg(
            (F.sum("debit").cast("double") / len(previous_month)).alias("baseline_rub")
        )
        .where("baseline_rub > 0")
        .withColumn("on_date", month.each_day())
        .select("*", _is_weekend(), weekday("on_date").alias("weekday"))
    )
    return (
        targets.join(
            _compute_baseline_levels(history, activity),
            ["ledger_account", "is_weekend"],
            "left",
        )
        .join(expected_activity, "weekday", "left")
        .join(daily_totals, ["ledger_account", "on_date"], "left")
        .select(
            "ledger_account",
            "on_date",
            coalesce_zero("debit").cast(MART_AMOUNT).alias("actual_rub"),
            "baseline_rub",
            coalesce_zero(col("level") * col("activity")).alias("forecast_rub"),
        )
    )


def _compute_baseline_levels(history: DataFrame, activity: DataFrame) -> DataFrame:
    """Compute the median turnover per unit of activity, treating days without positive turnover as zero."""
    day_counts = activity.groupBy(_is_weekend()).agg(count("*").alias("days"))
    levels_desc = sort_array(
        collect_list(col("debit").cast("double") / col("activity")), asc=False
    )
    return (
        history.where("debit > 0")
        .join(activity, "on_date")
        .groupBy("ledger_account", _is_weekend())
        .agg(levels_desc.alias("daily_levels"))
        .join(day_counts, "is_weekend")
        .select(
            "ledger_account",
            "is_weekend",
            get("daily_levels", (col("days") / 2).cast("int")).alias("level"),
        )
    )
