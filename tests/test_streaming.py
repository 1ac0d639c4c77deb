"""Streaming jobs produce the same tables regardless of micro-batch boundaries or failure points."""

from datetime import datetime
from pathlib import Path
from unittest.mock import Mock, patch

import pyarrow.dataset
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from daybook import scratch
from daybook.ingest.crosscheck import LOADED_ACCOUNTS_SQL
from daybook.ingest.layouts import POSTING_FILES
from daybook.marts import valuation
from daybook.schemas import (
    ACCOUNTS,
    POSTINGS,
    RATES,
    SOURCE_BALANCES,
    STEP_LOG,
    POSTINGS_WITH_LINEAGE,
    TURNOVER_MART,
)
from daybook.sources.dataset import REPORT_MONTH, Dataset
from daybook.sources.table import MAX_FOLDERS
from daybook.sources.warehouse import Warehouse
from daybook.streaming import crosscheck
from daybook.streaming.feed import (
    BURSTS,
    HOURLY_INTAKE,
    UNTIMED_POSTINGS,
    deduplicate_resent_postings,
    monitor_intake,
)
from daybook.streaming.files import (
    POSTING_FILE_LOG,
    append_posting_files,
    upsert_account_files,
)
from daybook.streaming.marts import LIVE_BALANCES, maintain_balances, maintain_turnover
from daybook.streaming.replay import (
    assign_deliveries_by_key,
    assign_deliveries_by_time,
    replay,
)
from daybook.streaming.steps import STEP_BOARD, maintain_step_board
from tests.support import (
    FaultInjectingWarehouse,
    assert_equals_sql,
    to_multiset,
    header,
    jan,
    run_sql,
    count_file_scans,
    table,
)


def maintain_live_balances(postings, warehouse):
    return maintain_balances(postings, warehouse, REPORT_MONTH.opening_day)


# Maps each job to its source (read as files or rows), its target table, and the SQL for the expected result.
FILE_JOBS = {
    append_posting_files: (
        POSTINGS,
        POSTINGS_WITH_LINEAGE,
        crosscheck.INGESTED_POSTINGS_SQL,
    ),
    upsert_account_files: (ACCOUNTS, ACCOUNTS, LOADED_ACCOUNTS_SQL),
}
JOBS = FILE_JOBS | {
    maintain_turnover: (POSTINGS, TURNOVER_MART, crosscheck.ALL_TURNOVER_SQL),
    maintain_live_balances: (POSTINGS, LIVE_BALANCES, crosscheck.LIVE_BALANCES_SQL),
    deduplicate_resent_postings: (POSTINGS, BURSTS, crosscheck.BURSTS_SQL),
    monitor_intake: (POSTINGS, HOURLY_INTAKE, crosscheck.HOURLY_INTAKE_SQL),
    maintain_step_board: (STEP_LOG, STEP_BOARD, crosscheck.STEP_BOARD_SQL),
}


@pytest.mark.side_by_side
@pytest.mark.parametrize("job", JOBS)
def test_writes_exactly_once_despite_crashes_before_and_after_commit(
    spark, awkward_folder, job
):
    source, target, expected_sql = JOBS[job]
    dataset = Dataset(spark, awkward_folder)
    base_warehouse = dataset.warehouse()
    if target is POSTINGS_WITH_LINEAGE:
        base_warehouse.table(POSTINGS).overwrite(table(spark, POSTINGS))
    warehouse = FaultInjectingWarehouse(
        base_warehouse, target, [None, "before", "after"], OSError("power cut")
    )

    def run_with_restarts(stream):
        while True:
            query = job(stream, warehouse)
            try:
                query.awaitTermination()
                return query
            except StreamingQueryException as error:
                assert "power cut" in str(error)

    source_df = dataset.lines(source.name) if job in FILE_JOBS else dataset.read(source)
    if "received_at" in source_df.columns:
        delivery = assign_deliveries_by_time(
            source_df.where(REPORT_MONTH.holds("oper_date")),
            "received_at",
            deliveries=3,
        )
    else:
        delivery = assign_deliveries_by_key(
            "file_name" if job in FILE_JOBS else "event_datetime", deliveries=3
        )
    replay(source_df, delivery, run_with_restarts)

    assert not warehouse.crashes
    columns, _ = run_sql(awkward_folder, expected_sql)
    assert_equals_sql(
        warehouse.read(target).select(*columns), awkward_folder, expected_sql
    )


def test_landing_files_are_ingested_exactly_once(warehouse, deliver):
    # The second file is intentionally malformed.
    for suffix, line in [
        ("b", "09-01-2018;1;2;3;4"),
        ("c", "09-01-2018;1;2;3"),
        ("a", "09-01-2018;5;6;7;8"),
    ]:
        source = deliver(f"ft_posting_f_{suffix}.csv", header(POSTING_FILES), line)
        append_posting_files(source.stream(POSTINGS.name), warehouse).awaitTermination()

    loaded_df = warehouse.read(POSTINGS_WITH_LINEAGE).select(
        "file_name", "line_no", "credit_account_rk"
    )
    assert to_multiset(loaded_df) == to_multiset(
        [("ft_posting_f_b.csv", 2, 1), ("ft_posting_f_a.csv", 2, 5)]
    )
    rejected_df = (
        warehouse.read(POSTING_FILE_LOG).select("file_name", "reason").dropna()
    )
    assert to_multiset(rejected_df) == to_multiset(
        [("ft_posting_f_c.csv", "line 2: bad field_count")]
    )


def test_burst_extends_across_batches_within_two_hour_session_gap(spark, warehouse):
    timestamps = [datetime(2018, 1, 9, hour) for hour in (0, 0, 2, 4)] + [
        datetime(2018, 1, 9, 6, microsecond=1),
        None,
    ]
    postings = table(
        spark, POSTINGS, *((jan(9), 1, 2, None, 5, ts) for ts in timestamps)
    )
    replay(
        postings,
        assign_deliveries_by_time(postings, "received_at", 4),
        lambda stream: deduplicate_resent_postings(stream, warehouse),
    )

    bursts = warehouse.read(BURSTS).select("first_received", "last_received", "copies")
    assert to_multiset(bursts) == to_multiset(
        [(timestamps[0], timestamps[3], 4), (timestamps[4], timestamps[4], 1)]
    )
    assert to_multiset(warehouse.read(UNTIMED_POSTINGS)) == to_multiset(
        [(jan(9), 1, 2, None, 5)]
    )


def test_intake_counts_postings_arriving_after_far_future_timestamp(spark, warehouse):
    timestamps = [
        datetime(2018, 1, 9, 10),
        datetime(2031, 5, 1),
        datetime(2018, 1, 9, 10, 59),
        datetime(2018, 1, 2),
        None,
    ]
    postings = table(
        spark,
        POSTINGS,
        *((jan(9), index // 2, 2, None, 5, ts) for index, ts in enumerate(timestamps)),
    )
    replay(
        postings,
        col("credit_account_rk"),
        lambda stream: monitor_intake(stream, warehouse),
    )

    hourly_df = warehouse.read(HOURLY_INTAKE).select(
        "window_start", "postings", "back_dated", "debet_amount"
    )
    assert to_multiset(hourly_df) == to_multiset(
        [
            (datetime(2018, 1, 9, 10), 2, 0, 10),
            (timestamps[1], 1, 1, 5),
            (timestamps[3], 1, 0, 5),
        ]
    )


def test_micro_batch_writes_only_changed_keys(spark, warehouse, tmp_path, monkeypatch):
    num_accounts = 50_000
    num_batches = 20
    landing_path = str(tmp_path / "landing")
    opening_balance_exprs = [
        f"DATE'{REPORT_MONTH.opening_day}' on_date",
        "id account_rk",
        "1 currency_rk",
        "hash(id) balance_out",
    ]
    warehouse.table(SOURCE_BALANCES).overwrite(
        spark.range(3, num_accounts).selectExpr(*opening_balance_exprs)
    )
    versions = [
        (jan(1), jan(31), account, "40702", "П", 1, "810") for account in (1, 2)
    ]
    warehouse.table(ACCOUNTS).overwrite(table(spark, ACCOUNTS, *versions))
    table(spark, POSTINGS, *[(jan(9), 1, 2, 5, 5)] * num_batches).write.option(
        "maxRecordsPerFile", 1
    ).parquet(landing_path)
    monkeypatch.setattr(valuation, "full_timeline", Mock(wraps=valuation.full_timeline))

    stream = (
        spark.readStream.schema(POSTINGS.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(landing_path)
    )
    maintain_live_balances(stream, warehouse).awaitTermination()

    balances_table = warehouse.table(LIVE_BALANCES)
    write_dirs = Path(
        warehouse.root, LIVE_BALANCES.layer, LIVE_BALANCES.name, "data"
    ).iterdir()
    assert sorted(
        pyarrow.dataset.dataset(write_dir).count_rows() for write_dir in write_dirs
    ) == [2] * 21 + [num_accounts - 3]
    assert valuation.full_timeline.call_count == 1
    assert len(balances_table.last_commit().folders[""]) <= MAX_FOLDERS
    assert to_multiset(balances_table.read().where("legs > 0")) == to_multiset(
        [(1, 100, num_batches, jan(9)), (2, -100, num_batches, jan(9))]
    )


def run_turnover_batches(warehouse, *batches):
    """Stream the posting batches and return the turnover mart. Account 1 always has a rate of 3; account 2 has none."""
    spark = warehouse.spark
    landing_path = str(warehouse.root / "landing")
    versions = [
        ("0001-01-01", "9999-12-31", account, "40702", "П", account, "840")
        for account in (1, 2)
    ]
    warehouse.table(ACCOUNTS).overwrite(table(spark, ACCOUNTS, *versions))
    warehouse.table(RATES).overwrite(
        table(spark, RATES, ("0001-01-01", None, 1, 3), (jan(1), None, 7, 5))
    )
    for batch in batches:
        table(spark, POSTINGS, *batch).coalesce(1).write.mode("append").parquet(
            landing_path
        )
    stream = (
        spark.readStream.schema(POSTINGS.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(landing_path)
    )
    maintain_turnover(stream, warehouse).awaitTermination()
    return warehouse.read(TURNOVER_MART)


def test_turnover_stages_each_batch_once_and_is_read_in_one_pass(
    shuffling_spark, tmp_path
):
    batches = 2 * [[(jan(9), 1, 2, 5, 7)]]
    with patch.object(
        scratch, "scratch_folder", wraps=scratch.scratch_folder
    ) as scratch_folder_spy:
        mart = run_turnover_batches(Warehouse(shuffling_spark, tmp_path), *batches)

    # One call stages the account timeline, then two per batch stage its sums and rates.
    assert scratch_folder_spy.call_count == 1 + 2 * len(batches)
    assert count_file_scans(mart) == 2
    assert to_multiset(mart) == to_multiset(
        [(jan(9), 1, 10, 30, 0, 0), (jan(9), 2, 0, 0, 14, 14)]
    )


def test_streaming_turnover_handles_nulls_duplicates_and_outlier_dates(
    either_spark, tmp_path
):
    normal_rows = [(jan(9), 1, 2, 5, None)] * 2
    outlier_row = ("9018-01-09", 1, None, 2, 2)
    mart = run_turnover_batches(
        Warehouse(either_spark, tmp_path),
        normal_rows,
        [(None, 1, 2, 4, 4)],
        [*normal_rows, outlier_row],
    )
    expected = [
        (jan(9), 1, 20, 60, 0, 0),
        (jan(9), 2, 0, 0, 0, 0),
        ("9018-01-09", 1, 2, 6, 0, 0),
    ]
    assert to_multiset(mart) == to_multiset(
        table(either_spark, TURNOVER_MART, *expected)
    )
