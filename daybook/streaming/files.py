"""Streaming ingestion of delivered files.

``lines`` must be a stream whose micro-batches contain whole files, such as :meth:`daybook.sources.lines.CsvFolder.stream`.
Every file is recorded in the stream's file log, along with its rejection reason, if any.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from daybook.ingest.layouts import ACCOUNT_FILES, POSTING_FILES
from daybook.ingest.loads import get_file_log_spec, add_missing_columns
from daybook.ingest.parsing import Delivery, deduplicate_lines
from daybook.operators.joins import hint_join_strategy
from daybook.schemas import ACCOUNTS, POSTINGS_WITH_LINEAGE
from daybook.scratch import stage
from daybook.sources.lines import add_line_numbers
from daybook.sources.table import Table
from daybook.sources.warehouse import Warehouse
from daybook.streaming.batches import MicroBatch, start

# Partitioning by load, as the nightly logs do, would create a new partition for every micro-batch.
POSTING_FILE_LOG = replace(get_file_log_spec("stream_postings"), partition=None)
ACCOUNT_FILE_LOG = replace(get_file_log_spec("stream_accounts"), partition=None)


def _log_file_results(
    results_df: DataFrame, file_log: Table, batch: MicroBatch
) -> DataFrame:
    results_df = stage(batch.stamped(results_df)).rows
    if batch.is_new_to(file_log):
        file_log.append(results_df, batch.marks)
    return results_df


def append_posting_files(
    lines: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append each accepted file's postings exactly once, rejecting files whose name has already been loaded."""
    postings_table = warehouse.table(POSTINGS_WITH_LINEAGE)
    file_log = warehouse.table(POSTING_FILE_LOG)

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(postings_table):
            return
        delivery = Delivery(add_line_numbers(batch.rows), POSTING_FILES)
        validation_df = stage(delivery.verdicts()).rows
        already_loaded_df = (
            file_log.read()
            .where(isnull("reason") & (col("load_id") < batch.batch_id))
            .join(hint_join_strategy(validation_df), "file_name", "left_semi")
            .select("file_name", lit("loaded before").alias("repeat"))
        )
        results_df = validation_df.join(
            already_loaded_df, "file_name", "left"
        ).withColumn("reason", coalesce("repeat", "reason"))
        accepted_df = delivery.accepted_lines(
            _log_file_results(results_df, file_log, batch)
        )
        postings_table.append(
            add_missing_columns(accepted_df, POSTINGS_WITH_LINEAGE), batch.marks
        )

    return start(lines, warehouse, "posting_files", process_batch, interval)


def upsert_account_files(
    lines: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert each accepted file into the account table.

    For each key, the file whose name sorts last takes precedence, regardless of arrival order. A batch
    appends only its own rows with their source file names, and conflicts are resolved by merge-on-read.
    """
    accounts_table = warehouse.table(ACCOUNTS)
    file_log = warehouse.table(ACCOUNT_FILE_LOG)

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(accounts_table):
            return
        delivery = Delivery(add_line_numbers(batch.rows), ACCOUNT_FILES)
        accepted_df = delivery.accepted_lines(
            _log_file_results(delivery.verdicts(), file_log, batch)
        )
        accounts_table.append(
            batch.stamped(deduplicate_lines(accepted_df, list(ACCOUNTS.key))),
            batch.marks,
        )

    return start(lines, warehouse, "account_files", process_batch, interval)
