"""Command-line interface for running the daily job or its individual steps."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from datetime import date

from daybook.form101.bridge import load_and_build_bridge
from daybook.form101.jobs import export_form101, fill_form101
from daybook.ingest.intake import read_file_registry, ingest_changed_files
from daybook.ingest.layouts import ACCOUNT_FILES, FORM101_FILES, FORM101_FULL_FILES
from daybook.ingest.loads import load_detail_tables, load_files, read_load_metrics
from daybook.marts.jobs import catch_up, fill_balances, fill_turnover, open_balances
from daybook.marts.restatement import restate_account_changes
from daybook.marts.turnover import TurnoverRules
from daybook.paths import StoragePath
from daybook.periods import Period
from daybook.plans.daily import run_daily
from daybook.plans.monitoring import summarize_runs
from daybook.plans.month_end import close_month
from daybook.runs import Run, logged_run
from daybook.schemas import ACCOUNTS, STEP_LOG
from daybook.session import start_session
from daybook.sources.lines import CsvFolder
from daybook.sources.warehouse import Warehouse

_DATE_ARGUMENT = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "--warehouse": {"required": True, "help": "folder of the tables and logs"},
    "--source": {"required": True, "help": "folder of the delivered CSV files"},
    "--strict": {
        "action": "store_true",
        "help": "fail on a refused file instead of skipping it",
    },
    "--rehash": {
        "action": "store_true",
        "help": "also compare the content of files whose size and time are known",
    },
    "--all-accounts": {
        "action": "store_true",
        "help": "recompute every account, as after a restatement that failed",
    },
    "--rules": {
        "type": TurnoverRules,
        "default": TurnoverRules.WRITTEN,
        "metavar": "written|legacy",
        "help": "default: written",
    },
    "--report-date": {
        **_DATE_ARGUMENT,
        "required": True,
        "help": "the month before this day's is reported",
    },
    "--opening-day": {
        **_DATE_ARGUMENT,
        "help": "day of the opening balances; default: the eve of the reported month",
    },
    "--start-over": {
        "action": "store_true",
        "help": "start a new run even if the last one is unfinished",
    },
    "--day": {**_DATE_ARGUMENT, "required": True},
    "--through": {**_DATE_ARGUMENT, "help": "the last day, if there are several"},
    "--file": {"help": "default: a file in the warehouse's reports folder"},
    "--short-key": {
        "action": "store_true",
        "help": "fill the v2 copy, which has one line per ledger account",
    },
    "--last": {
        "type": int,
        "default": 20,
        "help": "how many runs to show; default: 20",
    },
}


def _log_command_run(
    warehouse: Warehouse, options: Namespace
) -> AbstractContextManager[Run]:
    return logged_run(warehouse, options.command, vars(options))


def _get_period(options: Namespace) -> Period:
    return Period(options.day, options.through or options.day)


def _run_daily(warehouse: Warehouse, options: Namespace) -> None:
    """Load the source files, populate both marts, and build and export form 101."""
    run_id = run_daily(
        CsvFolder(warehouse.spark, options.source),
        warehouse,
        options.report_date,
        opening_day=options.opening_day,
        rules=options.rules,
        strict=options.strict,
        resume=not options.start_over,
    )
    read_load_metrics(warehouse, run_id).show(truncate=False)


def _run_load(warehouse: Warehouse, options: Namespace) -> None:
    """Load the source files into the six detail tables."""
    with _log_command_run(warehouse, options) as run:
        load_detail_tables(
            run, CsvFolder(warehouse.spark, options.source), options.strict
        )
    read_load_metrics(warehouse, run.run_id).show(truncate=False)


def _run_intake(warehouse: Warehouse, options: Namespace) -> None:
    """Load tables with new or changed files in the landing folder, and register those files."""
    run_id = ingest_changed_files(
        CsvFolder(warehouse.spark, options.source),
        warehouse,
        options.strict,
        options.rehash,
    )
    read_file_registry(warehouse).where(f"run_id = {run_id}").groupBy(
        "table_name", "accepted"
    ).count().show(truncate=False)


def _run_open(warehouse: Warehouse, options: Namespace) -> None:
    """Seed the balance mart with the source system's balances for the given date."""
    with _log_command_run(warehouse, options) as run:
        open_balances(run, options.day)


def _run_turnover(warehouse: Warehouse, options: Namespace) -> None:
    """Recompute and overwrite a date range in the turnover mart."""
    with _log_command_run(warehouse, options) as run:
        fill_turnover(run, _get_period(options), options.rules)


def _run_balances(warehouse: Warehouse, options: Namespace) -> None:
    """Recompute and overwrite a date range in the balance mart, starting from the previous day's balances."""
    with _log_command_run(warehouse, options) as run:
        fill_balances(run, _get_period(options))


def _run_catch_up(warehouse: Warehouse, options: Namespace) -> None:
    """Backfill both marts from their last complete day through the given date."""
    with _log_command_run(warehouse, options) as run:
        catch_up(run, options.day, options.rules)


def _run_restate_accounts(warehouse: Warehouse, options: Namespace) -> None:
    """Load account versions from the source files, and restate both marts from the given date onwards."""
    with _log_command_run(warehouse, options) as run:
        previous_accounts = None if options.all_accounts else warehouse.read(ACCOUNTS)
        load_files(
            run,
            CsvFolder(warehouse.spark, options.source),
            ACCOUNT_FILES,
            options.strict,
        )
        restate_account_changes(run, options.day, previous_accounts)


def _run_report(warehouse: Warehouse, options: Namespace) -> None:
    """Recompute and overwrite a month in the form 101 table."""
    with _log_command_run(warehouse, options) as run:
        fill_form101(run, options.report_date, options.rules)


def _run_close(warehouse: Warehouse, options: Namespace) -> None:
    """Backfill both marts through month end, build the month's report, and export and verify all reports."""
    close_month(warehouse, options.report_date, options.rules)


def _run_bridge(warehouse: Warehouse, options: Namespace) -> None:
    """Load the source files, and record how each load changes a month's form 101."""
    source = CsvFolder(warehouse.spark, options.source)
    with _log_command_run(warehouse, options) as run:
        bridge = load_and_build_bridge(
            run, source, options.report_date, options.opening_day
        )
    bridge.groupBy("step", "cause").count().orderBy("step").show(truncate=False)


def _run_export(warehouse: Warehouse, options: Namespace) -> None:
    """Export the form 101 table as a single CSV file."""
    with _log_command_run(warehouse, options) as run:
        export_form101(run, options.file and StoragePath(warehouse.spark, options.file))


def _run_import(warehouse: Warehouse, options: Namespace) -> None:
    """Import edited form 101 files into a copy of the report table."""
    layout = FORM101_FILES if options.short_key else FORM101_FULL_FILES
    with _log_command_run(warehouse, options) as run:
        load_files(
            run, CsvFolder(warehouse.spark, options.source), layout, options.strict
        )
    read_load_metrics(warehouse, run.run_id).show(truncate=False)


def _show_runs(warehouse: Warehouse, options: Namespace) -> None:
    """Show a summary of the latest runs and any errors."""
    summarize_runs(warehouse.read(STEP_LOG)).orderBy("run_id", ascending=False).show(
        options.last, truncate=False
    )
    for run_id in warehouse.log.run_ids()[-options.last :]:
        for outcome in warehouse.log.endings(run_id)[-1:]:
            if outcome.error:
                print(
                    f"run {run_id} {outcome.status} at {outcome.ended}: {outcome.error.splitlines()[0]}"
                )


_COMMANDS: dict[str, tuple[Callable[[Warehouse, Namespace], None], list[str]]] = {
    "daily": (
        _run_daily,
        [
            "--source",
            "--report-date",
            "--opening-day",
            "--rules",
            "--strict",
            "--start-over",
        ],
    ),
    "load": (_run_load, ["--source", "--strict"]),
    "intake": (_run_intake, ["--source", "--strict", "--rehash"]),
    "open": (_run_open, ["--day"]),
    "turnover": (_run_turnover, ["--day", "--through", "--rules"]),
    "balances": (_run_balances, ["--day", "--through"]),
    "catch-up": (_run_catch_up, ["--day", "--rules"]),
    "restate-accounts": (
        _run_restate_accounts,
        ["--source", "--day", "--strict", "--all-accounts"],
    ),
    "report": (_run_report, ["--report-date", "--rules"]),
    "close": (_run_close, ["--report-date", "--rules"]),
    "bridge": (_run_bridge, ["--source", "--report-date", "--opening-day"]),
    "export": (_run_export, ["--file"]),
    "import": (_run_import, ["--source", "--strict", "--short-key"]),
    "runs": (_show_runs, ["--last"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        "daybook", description="A bank's ledger on Spark, from CSV files to form 101."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, option_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in ("--warehouse", *option_names):
            subparser.add_argument(option, **_OPTIONS[option])

    options = parser.parse_args(argv)
    handler, _ = _COMMANDS[options.command]
    handler(Warehouse(start_session(), options.warehouse), options)
