"""End-to-end tests of the daily job, from CSV files to the exported report, covering the CLI and crash recovery."""

from pathlib import Path

import pytest

from daybook.cli import main
from daybook.controls.statistics import compute_control_totals
from daybook.ingest.layouts import (
    ACCOUNT_FILES,
    BALANCE_FILES,
    DETAIL_LAYOUTS,
    POSTING_FILES,
    RATE_FILES,
)
from daybook.ingest.loads import get_file_log_spec, load_files, read_load_metrics
from daybook.plans.daily import STAGES, run_daily
from daybook.plans.queries import daily_etl_strict_log
from daybook.runs import StepError, logged_run
from daybook.schemas import BALANCE_MART, FORM101, FORM101_COPY
from daybook.sources.dataset import REPORT_DATE
from tests.support import FaultInjectingWarehouse, to_multiset, header

# A customer deposits 1,200 RUB and buys 10 USD at a rate of 60. The opening balance of 2 USD was booked at 50.
EXPECTED_REPORT = {
    ("30102", "А"): [1000, 0, 1000, 1200, 0, 1200, 0, 0, 0, 2200, 0, 2200],
    ("40702", "П"): [900, 100, 1000, 600, 0, 600, 1200, 600, 1800, 1500, 700, 2200],
}
EXPECTED_CSV_LINES = [";".join(FORM101.columns)] + [
    ";".join(
        [
            "2018-01-01",
            "2018-01-31",
            "А",
            *key,
            *(f"{amount:.8f}" for amount in amounts),
        ]
    )
    for key, amounts in EXPECTED_REPORT.items()
]


class SimulatedCrash(BaseException):
    """Simulates a process crash by aborting the run without triggering a retry."""


@pytest.fixture
def source(deliver):
    accounts = [
        "1;30102810000000000001;А;34;643",
        "2;40702810000000000002;П;34;810",
        "3;40702840000000000003;П;35;840",
    ]
    deliver(
        "md_account_d.csv",
        header(ACCOUNT_FILES),
        *(f"2018-01-01;2018-01-31;{row}" for row in accounts),
    )
    balances = ["1;34;1000", "2;34;900", "3;35;2"]
    deliver(
        "ft_balance_f.csv",
        header(BALANCE_FILES),
        *(f"31.12.2017;{row}" for row in balances),
    )
    deliver(
        "ft_posting_f.csv",
        header(POSTING_FILES),
        "09-01-2018;2;1;1200;1200",
        "25-01-2018;3;2;10;600",
    )
    deliver(
        "md_exchange_rate_d.csv",
        header(RATE_FILES),
        "2017-12-01;2017-12-31;35;50;840",
        "2018-01-01;;35;60;840",
    )
    chart_of_accounts = [
        "CHAPTER;LEDGER_ACCOUNT;START_DATE",
        "А;30102;2014-01-01",
        "А;40702;2014-01-01",
    ]
    return deliver("md_ledger_account_s.csv", *chart_of_accounts)


def read_exported_report(warehouse) -> list[str]:
    return (
        Path(warehouse.root, "reports", "dm_f101_round_f.csv")
        .read_text("utf-8")
        .splitlines()
    )


def test_daily_command_exports_report_and_is_idempotent(warehouse, source):
    command = [
        "daily",
        "--source",
        str(source),
        "--warehouse",
        str(warehouse.root),
        "--report-date",
        "2018-02-01",
    ]
    main(command)
    first_run_totals = to_multiset(compute_control_totals(warehouse))
    main(command)

    assert read_exported_report(warehouse) == EXPECTED_CSV_LINES
    assert to_multiset(compute_control_totals(warehouse)) == first_run_totals
    steps = [
        (run_id, name, "success")
        for run_id in (1, 2)
        for stage in STAGES
        for name in stage
    ]
    assert to_multiset(
        warehouse.log.read().select("run_id", "event_name", "event_status")
    ) == to_multiset(steps)


def test_individual_commands_produce_same_report_as_daily_job(
    warehouse, source, capsys
):
    commands = [
        ["load", "--source", str(source), "--strict"],
        ["open", "--day", "2017-12-31"],
        ["turnover", "--day", "2018-01-01", "--through", "2018-01-10"],
        ["balances", "--day", "2018-01-01"],
        ["catch-up", "--day", "2018-01-31"],
        ["report", "--report-date", "2018-02-01"],
        ["export"],
        ["import", "--source", str(warehouse.root / "reports"), "--short-key"],
        ["runs"],
    ]
    for command in commands:
        main([*command, "--warehouse", str(warehouse.root)])

    assert read_exported_report(warehouse) == EXPECTED_CSV_LINES
    assert to_multiset(warehouse.read(FORM101_COPY)) == to_multiset(
        warehouse.read(FORM101)
    )
    assert capsys.readouterr().out.count("finished") == len(commands) - 1


def test_crash_between_write_and_commit_resumes_from_uncommitted_batch(
    warehouse, source
):
    on_create = None
    on_seed = None
    on_first_batch = None
    on_second_batch = "before"
    faulty_warehouse = FaultInjectingWarehouse(
        warehouse,
        BALANCE_MART,
        [on_create, on_seed, on_first_batch, on_second_batch],
        SimulatedCrash(),
    )
    with pytest.raises(SimulatedCrash):
        run_daily(source, faulty_warehouse, REPORT_DATE, days_per_commit=20)
    assert warehouse.read(BALANCE_MART).count() == 3 * 21
    assert run_daily(source, warehouse, REPORT_DATE) == 1

    assert read_exported_report(warehouse) == EXPECTED_CSV_LINES
    assert warehouse.read(BALANCE_MART).count() == 3 * 32
    attempts_df = warehouse.log.read().where("attempt > 1 OR event_status != 'success'")
    expected = [
        ("fill_balances", 1, "failed", None),
        ("fill_balances", 2, "success", 3 * 11),
    ]
    assert to_multiset(
        attempts_df.select("event_name", "attempt", "event_status", "row_count")
    ) == to_multiset(expected)


def test_resumed_run_includes_late_arriving_file_in_report(warehouse, source, deliver):
    deliver("ft_posting_f.csv", header(POSTING_FILES), "25-01-2018;3;2;10;600")
    with pytest.raises(SimulatedCrash):
        faulty_warehouse = FaultInjectingWarehouse(
            warehouse, BALANCE_MART, [None, None, None, "before"], SimulatedCrash()
        )
        run_daily(source, faulty_warehouse, REPORT_DATE, days_per_commit=20)
    deliver("ft_posting_f_late.csv", header(POSTING_FILES), "09-01-2018;2;1;1200;1200")
    assert run_daily(source, warehouse, REPORT_DATE) == 1

    assert read_exported_report(warehouse) == EXPECTED_CSV_LINES
    rerun_steps = {
        row.event_name for row in warehouse.log.read().where("attempt > 1").collect()
    }
    assert rerun_steps == {
        "load_postings",
        "open_balances",
        "fill_turnover",
        "fill_balances",
    }
    metrics_df = read_load_metrics(warehouse, 1).where("table_name = 'ft_posting_f'")
    assert to_multiset(metrics_df.select("files_loaded")) == to_multiset([(2,)])


def test_zero_byte_file_is_rejected_and_fails_strict_load(warehouse, source, deliver):
    deliver("ft_posting_f_cut_off.csv")
    with pytest.raises(StepError, match="ft_posting_f_cut_off.csv"), logged_run(
        warehouse, "load"
    ) as run:
        load_files(run, source, POSTING_FILES, strict=True)
    file_log_df = warehouse.read(get_file_log_spec(POSTING_FILES.step)).select(
        "file_name", "reason"
    )
    assert to_multiset(file_log_df) == to_multiset(
        [("ft_posting_f.csv", None), ("ft_posting_f_cut_off.csv", "bad header")]
    )


def test_strict_run_aborts_after_three_attempts_per_failing_load(spark, awkward_folder):
    attempts = daily_etl_strict_log(spark, awkward_folder).collect()
    statuses = enumerate(["up_for_retry", "up_for_retry", "failed"], 1)
    expected = [
        (layout.step, attempt, status)
        for attempt, status in statuses
        for layout in DETAIL_LAYOUTS
    ]
    expected += [("run_started", 1, "success"), ("prepare_tables", 1, "success")]

    assert to_multiset(
        [(row.event_name, row.attempt, row.event_status) for row in attempts]
    ) == to_multiset(expected)
    for row in attempts:
        assert row.run_id == 100 and row.execution_datetime <= row.event_datetime
        if row.event_status == "success":
            assert (row.refused_file, row.error_message) == (None, None)
        else:
            assert row.refused_file in row.error_message


def test_strict_run_without_rejected_files_runs_each_step_once(spark, empty_folder):
    attempts_df = daily_etl_strict_log(spark, empty_folder).select(
        "run_id", "event_name", "attempt", "event_status"
    )
    assert to_multiset(attempts_df) == to_multiset(
        [(1, name, 1, "success") for stage in STAGES for name in stage]
    )
