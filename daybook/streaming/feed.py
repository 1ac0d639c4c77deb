"""Posting feed monitoring by arrival time: hourly volume and deduplication of resent postings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    isnull,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from daybook.functions.accounting import UNKNOWN, sum_or_zero
from daybook.functions.clock import epoch_seconds
from daybook.marts.valuation import stage_account_intervals
from daybook.operators.versions import join_intervals
from daybook.schemas import (
    ACCOUNTS,
    AMOUNT_TOTAL,
    POSTING_COLUMNS,
    POSTING_FIELDS,
    Field,
    MergeSpec,
    TableSpec,
)
from daybook.scratch import stage
from daybook.sources.warehouse import Warehouse
from daybook.streaming.batches import MicroBatch, start

ALLOWED_LATENESS = timedelta(hours=1)
RESEND_GAP = timedelta(hours=2)

OPEN = "open"
CLOSED = "closed"

HOURLY_INTAKE = TableSpec(
    "dm",
    "dm_posting_intake_h",
    (
        Field("window_start", "timestamp_ntz"),
        Field("currency_code", "string"),
        Field("postings", "bigint"),
        Field("back_dated", "bigint"),
        Field("debet_amount", AMOUNT_TOTAL),
    ),
    key=("window_start", "currency_code"),
    fold=MergeSpec(
        tuple(
            f"sum({name}) AS {name}"
            for name in ("postings", "back_dated", "debet_amount")
        )
    ),
)
BURSTS = TableSpec(
    "ds",
    "ft_posting_burst_f",
    (
        *POSTING_FIELDS,
        Field("first_received", "timestamp_ntz"),
        Field("last_received", "timestamp_ntz"),
        Field("copies", "bigint"),
        Field("state", "string"),
    ),
    partition="state",
)
UNTIMED_POSTINGS = TableSpec("ds", "ft_posting_untimed_f", POSTING_FIELDS)


def monitor_intake(
    postings: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Count postings by arrival hour and debit account currency.

    Each batch's aggregates are added to the stored totals, so every posting with an arrival time is counted,
    regardless of ordering or clock skew. Accounts are read once at startup.
    """
    intake_table = warehouse.table(HOURLY_INTAKE)
    currency_intervals = stage_account_intervals(
        warehouse.read(ACCOUNTS), "currency_code"
    )
    window_start = expr(
        "timestampadd(HOUR, hour(received_at), CAST(date(received_at) AS timestamp_ntz)) AS window_start"
    )

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(intake_table):
            return
        totals_df = batch.rows.groupBy(
            col("debet_account_rk").alias("account_rk"), "oper_date", window_start
        ).agg(
            count("*").alias("postings"),
            sum_or_zero("debet_amount", AMOUNT_TOTAL).alias("debet_amount"),
        )
        hourly_df = (
            join_intervals(
                stage(totals_df).rows,
                currency_intervals,
                "account_rk",
                "oper_date",
                "left",
            )
            .withColumn(
                "back_dated", expr("if(oper_date < date(window_start), postings, 0)")
            )
            .groupBy(
                "window_start",
                coalesce("currency_code", lit(UNKNOWN)).alias("currency_code"),
            )
            .agg(*map(expr, HOURLY_INTAKE.fold.aggregates))
        )
        intake_table.append(hourly_df, batch.marks)

    return start(
        postings.dropna(subset="received_at"),
        warehouse,
        "hourly_intake",
        process_batch,
        interval,
    )


def deduplicate_resent_postings(
    postings: DataFrame,
    warehouse: Warehouse,
    gap: timedelta = RESEND_GAP,
    lateness: timedelta = ALLOWED_LATENESS,
    interval: str | None = None,
) -> StreamingQuery:
    """Store one row per burst: a session of identical postings, each within ``gap`` of the previous one.

    Postings are expected in ``received_at`` order, with a tolerance of ``lateness``. A posting that arrives
    later than that starts a separate burst.

    Active bursts are stored in the "open" partition, which each batch overwrites. Expired bursts are
    appended to "closed" in the same commit and never updated. Unlike Spark's built-in session windows,
    this exposes open bursts to readers and never drops late data. Postings with no arrival time are
    written to a separate table.
    """
    bursts_table = warehouse.table(BURSTS)
    untimed_table = warehouse.table(UNTIMED_POSTINGS)

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(untimed_table):
            untimed_table.append(batch.rows.where(isnull("received_at")), batch.marks)
        if batch.is_new_to(bursts_table):
            timestamped_df = batch.rows.dropna(subset="received_at")
            max_received_at = lit(
                timestamped_df.agg(F.max("received_at").cast("string")).first()[0]
            ).cast("timestamp_ntz")
            state = when(
                col("last_received") + (gap + lateness) < max_received_at, CLOSED
            ).otherwise(OPEN)
            merged_df = merge_into_bursts(
                bursts_table.read([OPEN]).drop("state"), timestamped_df, gap
            )
            bursts_table.replace(
                merged_df.withColumn("state", state), [OPEN], batch.marks, gather=False
            )

    return start(postings, warehouse, "resent_postings", process_batch, interval)


def merge_into_bursts(
    bursts: DataFrame, postings: DataFrame, gap: timedelta
) -> DataFrame:
    """Sessionize new postings and merge them with the existing bursts.

    Identical postings in the same time bucket of length ``gap`` always belong to one burst. Pre-aggregating
    them before the shuffle limits skew: even a hot key sends only one row per bucket to the window function.
    """
    time_bucket = floor(epoch_seconds(col("received_at")) / int(gap.total_seconds()))
    partial_bursts_df = postings.groupBy(
        *POSTING_COLUMNS, time_bucket.alias("slot")
    ).agg(
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        count("*").alias("copies"),
    )
    window = Window.partitionBy(*POSTING_COLUMNS).orderBy("first_received")
    prev_session_end = (
        F.max("last_received").over(window.rowsBetween(Window.unboundedPreceding, -1))
        + gap
    )
    return (
        bursts.unionByName(partial_bursts_df.drop("slot"))
        .withColumn("starts_burst", col("first_received") > prev_session_end)
        .withColumn("burst", count_if("starts_burst").over(window))
        .groupBy(*POSTING_COLUMNS, "burst")
        .agg(
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
            F.sum("copies").alias("copies"),
        )
        .drop("burst")
    )
