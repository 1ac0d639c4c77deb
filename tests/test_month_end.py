"""Tests for month-end close, restatement, bridge and ageing on a dataset small enough to verify by hand."""

from datetime import date

import pytest

from daybook.cli import main
from daybook.controls.statistics import compute_control_totals
from daybook.form101.bridge import BRIDGE
from daybook.ingest.layouts import ACCOUNT_FILES, POSTING_FILES
from daybook.marts.jobs import fill_marts
from daybook.marts.restatement import find_changed_accounts, row_change_log_spec
from daybook.marts.views import MartViews
from daybook.reports.balances import compute_balance_ageing
from daybook.runs import logged_run
from daybook.schemas import (
    ACCOUNTS,
    BALANCE_MART,
    CHART_OF_ACCOUNTS,
    FORM101,
    FORM101_FULL_COPY,
    POSTINGS,
    SOURCE_BALANCES,
    TURNOVER_MART,
)
from daybook.sources.dataset import REPORT_MONTH
from tests.support import to_multiset, header, jan, get_query_plan, table

EVE = REPORT_MONTH.opening_day
FAR = date(2099, 12, 31)
ACCOUNT_VERSIONS = [
    (jan(1), FAR, 1, "30102810", "А", 34, "810"),
    (jan(1), FAR, 2, "40702810", "П", 34, "810"),
]


@pytest.fixture
def bank(spark, warehouse):
    """Seed a warehouse where account 2 receives 50, plus 5 via a negative debit, and pays 30 to account 3 (not yet in ACCOUNTS)."""
    postings = [
        (jan(9), 2, 1, 50, 50),
        (jan(20), 1, 2, -5, -5),
        (jan(30), 3, 2, 30, 30),
    ]
    chart = [
        ("А", *6 * [None], ledger_account, *10 * [None], EVE)
        for ledger_account in (30102, 40702)
    ]
    opening_balances = [(EVE, 1, 34, 100), (EVE, 2, 34, 10)]
    for spec, rows in {
        ACCOUNTS: ACCOUNT_VERSIONS,
        POSTINGS: postings,
        CHART_OF_ACCOUNTS: chart,
        SOURCE_BALANCES: opening_balances,
    }.items():
        warehouse.table(spec).overwrite(table(spark, spec, *rows))
    return warehouse


@pytest.fixture
def closed(bank):
    with logged_run(bank, "close") as run:
        fill_marts(run, REPORT_MONTH)
    return bank


def command(warehouse, *args):
    main([*map(str, args), "--warehouse", str(warehouse.root)])


def test_ageing_allocates_balance_to_latest_inflows_without_extra_shuffle(bank):
    intervals_df = MartViews(bank, REPORT_MONTH).stretches
    ageing_df = compute_balance_ageing(intervals_df, REPORT_MONTH)
    assert get_query_plan(ageing_df).count(
        "Exchange hashpartitioning"
    ) <= get_query_plan(intervals_df).count("Exchange hashpartitioning")
    account_1_rows = [
        (1, jan(20), 11, 5, 155),
        (1, jan(9), 22, 50, 155),
        (1, EVE, 31, 100, 155),
    ]
    assert to_multiset(ageing_df) == to_multiset(
        [*account_1_rows, (2, jan(20), 11, 5, 35), (2, jan(9), 22, 30, 35)]
    )


def test_change_detection_ignores_account_number_and_end_date_beyond_period(spark):
    current_versions = [
        (jan(1), jan(31), 1, "99999810", "А", 34, "643"),
        (jan(1), FAR, 2, "40702810", "П", 35, "810"),
    ]
    changed_df = find_changed_accounts(
        table(spark, ACCOUNTS, *ACCOUNT_VERSIONS),
        table(spark, ACCOUNTS, *current_versions),
        REPORT_MONTH,
    )
    assert to_multiset(changed_df) == to_multiset([(2,)])


def test_account_restatement_matches_full_recalculation_and_is_idempotent(
    closed, deliver
):
    versions = [
        "2018-01-01;2018-01-29;2;40702810;П;34;810",
        "2018-01-30;2018-01-30;3;40702810;П;34;810",
    ]
    source = deliver(
        "md_account_d.csv",
        header(ACCOUNT_FILES),
        *versions,
        "2018-01-20;2018-01-20;1;30102810;П;34;810"
    )
    command(closed, "restate-accounts", "--source", source, "--day", REPORT_MONTH.first)
    command(
        closed,
        "restate-accounts",
        "--source",
        source,
        "--day",
        REPORT_MONTH.first,
        "--all-accounts",
    )

    def collect_changes(mart):
        return to_multiset(
            closed.read(row_change_log_spec(mart)).select(
                "run_id", "account_rk", "change"
            )
        )

    recalculated = MartViews(closed, REPORT_MONTH)
    assert to_multiset(closed.read(TURNOVER_MART)) == to_multiset(
        recalculated.turnover.select(*TURNOVER_MART.columns)
    )
    assert to_multiset(closed.read(BALANCE_MART, REPORT_MONTH)) == to_multiset(
        recalculated.new_balances(REPORT_MONTH)
    )
    assert collect_changes(TURNOVER_MART) == {
        (2, 2, "vanished"): 1,
        (2, 3, "appeared"): 1,
    }
    assert collect_changes(BALANCE_MART) == {
        (2, 1, "changed"): 12,
        (2, 2, "vanished"): 2,
        (2, 3, "appeared"): 1,
    }


def test_bridge_reports_chapter_reclassification_without_modifying_marts(
    closed, deliver
):
    postings = ["09-01-2018;2;1;50;50", "20-01-2018;1;2;-5;-5"]
    deliver("ft_posting_f.csv", header(POSTING_FILES), *postings)
    source = deliver(
        "md_ledger_account_s.csv",
        "CHAPTER;LEDGER_ACCOUNT;START_DATE",
        "Б;40702;2017-12-31",
    )
    commit_before = closed.table(BALANCE_MART).last_commit()
    command(closed, "bridge", "--source", source, "--report-date", "2018-02-01")

    closing_df = closed.read(BRIDGE).where("measure = 'balance_out_total'")
    assert to_multiset(
        closing_df.select("cause", "chapter", "value_before", "value_after")
    ) == to_multiset(
        [
            ("load_postings", "А", 35, 65),
            ("load_ledger_accounts", "А", 65, 0),
            ("load_ledger_accounts", "Б", 0, 65),
        ]
    )
    assert closed.table(BALANCE_MART).last_commit() == commit_before


def test_close_is_idempotent_and_preserves_existing_partitions(closed):
    january_folders = closed.table(BALANCE_MART).last_commit().folders
    command(closed, "close", "--report-date", "2018-03-01")
    totals = to_multiset(compute_control_totals(closed))
    command(closed, "close", "--report-date", "2018-03-01")

    assert to_multiset(compute_control_totals(closed)) == totals
    assert (
        january_folders.items()
        <= closed.table(BALANCE_MART).last_commit().folders.items()
    )
    assert to_multiset(closed.read(FORM101_FULL_COPY)) == to_multiset(
        closed.read(FORM101)
    )
    assert to_multiset(
        closed.read(FORM101).select("balance_in_total", "balance_out_total")
    ) == to_multiset([(155, 155), (35, 35)])
