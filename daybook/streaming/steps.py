"""A live status table for each step in each run, built from the step log stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, expr, lit
from pyspark.sql.streaming import StreamingQuery

from daybook.operators.joins import hint_join_strategy
from daybook.schemas import Field, MergeSpec, TableSpec
from daybook.scratch import stage
from daybook.sources.warehouse import Warehouse
from daybook.streaming.batches import MicroBatch, start

_STEP_KEY_FIELDS = (Field("run_id", "bigint"), Field("event_name", "string"))

# Select the latest attempt by start time, breaking ties by end time and then status, regardless of arrival order.
_LATEST_ATTEMPT_SQL = "max(struct(last_started, last_ended, status))"

STEP_BOARD = TableSpec(
    "logs",
    "step_board",
    (
        *_STEP_KEY_FIELDS,
        Field("attempts", "bigint"),
        Field("first_started", "timestamp_ntz"),
        Field("last_started", "timestamp_ntz"),
        Field("last_ended", "timestamp_ntz"),
        Field("status", "string"),
    ),
    key=("run_id", "event_name"),
    fold=MergeSpec(
        (
            "sum(attempts) AS attempts",
            "min(first_started) AS first_started",
            *(
                f"{_LATEST_ATTEMPT_SQL}.{name} AS {name}"
                for name in ("last_started", "last_ended", "status")
            ),
        )
    ),
)
COUNTED_ATTEMPTS = TableSpec(
    "logs",
    "step_board_attempts",
    (
        *_STEP_KEY_FIELDS,
        Field("execution_datetime", "timestamp_ntz"),
        Field("week", "int"),
    ),
    partition="week",
)


def maintain_step_board(
    log: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain each step's attempt count and latest status.

    An attempt is identified by its start time. A second table tracks the attempts already counted, to
    deduplicate log rows across batches. Each batch reads only the week partitions its own attempts fall in.
    """
    board_table = warehouse.table(STEP_BOARD)
    attempts_table = warehouse.table(COUNTED_ATTEMPTS)
    attempt_key = COUNTED_ATTEMPTS.columns
    started_at = col("execution_datetime")

    def process_batch(batch: MicroBatch) -> None:
        # The board is written first. After a failure between the two writes, it skips the replayed batch.
        if not batch.is_new_to(attempts_table):
            return
        latest_event = expr(
            "max((event_datetime AS last_ended, lower(event_status) AS status)) AS latest"
        )
        events_df = batch.rows.withColumn(
            "week", expr("int(unix_date(date(execution_datetime)) div 7)")
        )
        staged = stage(
            events_df.groupBy(*attempt_key).agg(latest_event), weeks=collect_set("week")
        )
        duplicates_df = attempts_table.read(staged.figures["weeks"]).join(
            hint_join_strategy(staged.rows), attempt_key, "left_semi"
        )
        attempts_df = (
            staged.rows.join(
                duplicates_df.withColumn("attempts", lit(0)), attempt_key, "left"
            )
            .select(
                *attempt_key, coalesce("attempts", lit(1)).alias("attempts"), "latest.*"
            )
            .withColumns({"first_started": started_at, "last_started": started_at})
        )
        if batch.is_new_to(board_table):
            board_table.append(
                attempts_df.groupBy(*STEP_BOARD.key).agg(
                    *map(expr, STEP_BOARD.fold.aggregates)
                ),
                batch.marks,
            )
        attempts_table.append(attempts_df.where("attempts = 1"), batch.marks)

    return start(log, warehouse, "step_board", process_batch, interval)
