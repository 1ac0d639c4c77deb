"""Entry points that run the streaming jobs against a dataset directory.

Each function replays a full table as a stream, stopping and restarting the job between deliveries, and
returns the job's output table from a temporary warehouse.
"""

from pyspark.sql import DataFrame, SparkSession

from daybook.schemas import (
    ACCOUNTS,
    POSTING_COLUMNS,
    POSTINGS,
    STEP_LOG,
    POSTINGS_WITH_LINEAGE,
    TURNOVER_MART,
)
from daybook.scratch import scratch_folder
from daybook.sources.dataset import REPORT_MONTH, Dataset
from daybook.sources.warehouse import Warehouse
from daybook.streaming.feed import (
    BURSTS,
    HOURLY_INTAKE,
    deduplicate_resent_postings,
    monitor_intake,
)
from daybook.streaming.files import append_posting_files, upsert_account_files
from daybook.streaming.marts import LIVE_BALANCES, maintain_balances, maintain_turnover
from daybook.streaming.replay import (
    assign_deliveries_by_key,
    assign_deliveries_by_time,
    replay,
)
from daybook.streaming.steps import STEP_BOARD, maintain_step_board


def stream_posting_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return a new posting table built by appending each extract file exactly once, in arbitrary order."""
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    lines_df = Dataset(spark, folder).lines(POSTINGS.name)
    replay(
        lines_df,
        assign_deliveries_by_key("file_name"),
        lambda stream: append_posting_files(stream, warehouse),
    )
    return warehouse.read(POSTINGS_WITH_LINEAGE).select(
        "file_name", "line_no", *POSTING_COLUMNS
    )


def stream_account_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the account table after upserting its files in arbitrary order. The result matches the batch load."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse()
    replay(
        dataset.lines(ACCOUNTS.name),
        assign_deliveries_by_key("file_name"),
        lambda stream: upsert_account_files(stream, warehouse),
    )
    return warehouse.read(ACCOUNTS)


def stream_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Return the turnover mart after streaming all postings, including late arrivals."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse()
    postings_df = dataset.read(POSTINGS)
    replay(
        postings_df,
        assign_deliveries_by_time(postings_df, "received_at"),
        lambda stream: maintain_turnover(stream, warehouse),
    )
    return warehouse.read(TURNOVER_MART)


def stream_live_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's current balance after streaming all postings booked after the opening day."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse()
    postings_df = dataset.read(POSTINGS)
    delivery_expr = assign_deliveries_by_key(*postings_df.columns)
    replay(
        postings_df,
        delivery_expr,
        lambda stream: maintain_balances(stream, warehouse, REPORT_MONTH.opening_day),
    )
    return warehouse.read(LIVE_BALANCES)


def stream_resent_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the postings, deduplicating those resent within two hours."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse()
    postings_df = dataset.read(POSTINGS)
    replay(
        postings_df,
        assign_deliveries_by_time(postings_df, "received_at"),
        lambda stream: deduplicate_resent_postings(stream, warehouse),
    )
    return warehouse.read(BURSTS).drop("state")


def stream_hourly_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Return posting counts, backdated counts and debit totals by arrival hour and currency."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse()
    postings_df = dataset.read(POSTINGS)
    replay(
        postings_df,
        assign_deliveries_by_time(postings_df, "received_at"),
        lambda stream: monitor_intake(stream, warehouse),
    )
    return warehouse.read(HOURLY_INTAKE)


def stream_step_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest status of each step in each run after streaming the log in arbitrary order."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse()
    log_df = dataset.read(STEP_LOG)
    replay(
        log_df,
        assign_deliveries_by_key(*log_df.columns),
        lambda stream: maintain_step_board(stream, warehouse),
    )
    return warehouse.read(STEP_BOARD).drop("last_started")
