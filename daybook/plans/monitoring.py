"""Run and step metrics derived from the step log.

Entries written by other schedulers can be inconsistent, so rows are deduplicated, statuses are
matched case-insensitively, and the error message "None" is treated as null.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    greatest,
    isnotnull,
    lit,
    map_from_entries,
    min_by,
    regexp_replace,
    size,
    struct,
    substring_index,
    trunc,
    when,
)

from daybook.functions.accounting import coalesce_zero, sum_or_zero
from daybook.functions.clock import seconds_between
from daybook.functions.fields import fold_case
from daybook.operators.running import exact_quantiles
from daybook.operators.skew import HotKeys
from daybook.plans.daily import STAGES
from daybook.runs import MAX_ATTEMPTS, RUN_FINISHED
from daybook.sources.steplog import FAILED, SUCCESS, UP_FOR_RETRY


def _attempts(log: DataFrame) -> DataFrame:
    status = col("status")
    attempts = log.distinct().withColumn("status", fold_case("event_status"))
    return attempts.withColumns(
        {
            "succeeded": status.eqNullSafe(SUCCESS),
            "gave_up": status.eqNullSafe(FAILED),
            "went_wrong": status.eqNullSafe(FAILED) | status.eqNullSafe(UP_FOR_RETRY),
            "error": when(col("error_message") != "None", col("error_message")),
        }
    )


def summarize_runs(log: DataFrame) -> DataFrame:
    """Return each run's timing, attempt and row counts, and outcome ("finished", "failed" or "open")."""
    succeeded = col("succeeded")
    started_at = F.min("execution_datetime")
    ended_at = F.max("event_datetime")
    is_finished = bool_or(succeeded & (col("event_name") == RUN_FINISHED))
    return (
        _attempts(log)
        .groupBy("run_id")
        .agg(
            started_at.alias("started_at"),
            ended_at.alias("ended_at"),
            seconds_between(started_at, ended_at).cast("double").alias("seconds"),
            count("*").alias("attempts"),
            count_if("went_wrong").alias("failed_attempts"),
            count_distinct(when(succeeded, col("event_name"))).alias("steps_done"),
            sum_or_zero(when(succeeded, col("row_count")), "bigint").alias(
                "rows_handled"
            ),
            when(is_finished, "finished")
            .when(bool_or("gave_up"), "failed")
            .otherwise("open")
            .alias("outcome"),
        )
    )


def summarize_steps(log: DataFrame) -> DataFrame:
    """Return attempt and failure counts, duration quantiles and the most frequent error per step and month.

    Quantiles are exact and cover successful attempts only. Errors are grouped by first line, with numbers masked.
    """
    keys = ["event_name", "month_start"]
    attempts = _attempts(log).withColumns(
        {
            "month_start": trunc(col("execution_datetime").cast("date"), "month"),
            "seconds": seconds_between(
                col("execution_datetime"), col("event_datetime")
            ).cast("double"),
        }
    )
    counts = attempts.groupBy(*keys).agg(
        count("*").alias("attempts"), count_if("went_wrong").alias("failures")
    )
    quantiles = {"median_seconds": Fraction(1, 2), "p95_seconds": Fraction(95, 100)}
    successful_attempts = attempts.where("succeeded AND seconds >= 0")
    durations = exact_quantiles(
        successful_attempts, keys, "seconds", quantiles, HotKeys(log, keys[0])
    )
    top_errors = (
        attempts.where("went_wrong AND error IS NOT NULL")
        .groupBy(
            *keys,
            regexp_replace(substring_index("error", "\n", 1), "[0-9]+", "#").alias(
                "kind"
            ),
        )
        .count()
        .groupBy(*keys)
        .agg(min_by("kind", struct(-col("count"), "kind")).alias("top_error"))
    )
    return counts.join(durations.drop("group_size"), keys, "left").join(
        top_errors, keys, "left"
    )


def find_pending_steps(log: DataFrame) -> DataFrame:
    """Return the steps from which each unfinished daily run will resume, with their remaining attempts."""
    step, state = col("event_name"), col("state")
    last_error = F.max(when(isnotnull("error"), struct("event_datetime", "error")))[
        "error"
    ]
    # Collect only the daily job's steps to bound the size of each run's array and map.
    is_daily_step = step.isin([name for stage in STAGES for name in stage])
    unfinished_runs = (
        _attempts(log)
        .groupBy("run_id", step)
        .agg(
            bool_or("succeeded").alias("done"),
            struct(count("*").alias("attempts"), last_error.alias("error")).alias(
                "state"
            ),
        )
        .groupBy("run_id")
        .agg(
            collect_list(when(is_daily_step & col("done"), step)).alias("done"),
            map_from_entries(
                collect_list(when(is_daily_step, struct(step, state)))
            ).alias("states"),
        )
        .where(~array_contains("done", RUN_FINISHED))
    )
    pending_by_stage = array(
        *(array_except(lit(list(stage)), "done") for stage in STAGES)
    )
    first_pending_stage = get(
        F.filter(pending_by_stage, lambda stage: size(stage) > 0), 0
    )
    attempts = coalesce_zero(state["attempts"])
    return (
        unfinished_runs.withColumn("event_name", explode(first_pending_stage))
        .withColumn("state", col("states")[step])
        .select(
            "run_id",
            step,
            attempts.alias("attempts"),
            greatest(MAX_ATTEMPTS - attempts, lit(0)).alias("attempts_left"),
            state["error"].alias("last_error"),
        )
    )
