"""Tests for mart calculations against hand-computed results and for the steps that populate the marts."""

from datetime import date, datetime
from decimal import Decimal
from unittest.mock import patch

import pytest

from daybook.cli import main
from daybook.form101.jobs import fill_form101
from daybook.form101.queries import f101_month
from daybook.ingest.layouts import RATE_FILES
from daybook.ingest.loads import load_files
from daybook.marts.balances import expand_daily_balances, roll_forward
from daybook.marts.crosscheck import (
    LEGACY_MONTH_BALANCES_SQL,
    MONTH_BALANCES_SQL,
    NEXT_MONTH_BALANCES_SQL,
)
from daybook.marts.jobs import catch_up, fill_balances, fill_turnover, open_balances
from daybook.marts.queries import balance_day
from daybook.marts.restatement import (
    RESTATED_BALANCES_LOG,
    is_late,
    restate_late_postings,
    revalue_turnover,
)
from daybook.marts.turnover import compute_daily_turnover, compute_legacy_turnover
from daybook.marts.views import MartViews, StoredMarts
from daybook.periods import Period
from daybook.reports.queries import average_daily_balance
from daybook.runs import logged_run
from daybook.schemas import (
    ACCOUNTS,
    BALANCE_MART,
    FORM101,
    POSTINGS,
    RATES,
    TURNOVER_AMOUNTS,
    TURNOVER_MART,
)
from daybook.scratch import stage
from daybook.sources.dataset import (
    BOTH_MONTHS,
    REPORT_MONTH,
    NEXT_MONTH,
    REPORT_DATE,
    Dataset,
)
from daybook.sources.warehouse import Warehouse
from tests.support import assert_equals_sql, to_multiset, jan, run_sql, table

OPENING_DAY = REPORT_MONTH.opening_day


def version(account_rk, start_day, end_day, char_type="А", currency=1):
    return (
        jan(start_day),
        jan(end_day),
        account_rk,
        "40702810",
        char_type,
        currency,
        "810",
    )


def figures(turnover_df):
    return {
        row[0]: tuple(row[1:])
        for row in turnover_df.select("account_rk", *TURNOVER_AMOUNTS).collect()
    }


@pytest.fixture
def bank(spark, awkward_folder):
    return Dataset(spark, awkward_folder)


def test_legacy_rules_count_both_sides_and_every_account_version_and_rate(spark):
    versions = [
        version(1, 1, 31),
        version(1, 20, 31),
        version(2, 1, 31, currency=2),
        version(3, 1, 2),
    ]
    accounts_df = table(spark, ACCOUNTS, *versions)
    rates_df = table(spark, RATES, (jan(1), jan(9), 2, 10), (jan(9), None, 2, 20))
    postings_df = table(
        spark,
        POSTINGS,
        (jan(9), 1, 2, 100, 5),
        (jan(9), 1, 1, 7, None),
        (jan(9), 3, 4, 1, 1),
    )

    assert figures(
        compute_daily_turnover(postings_df, accounts_df, rates_df, REPORT_MONTH)
    ) == {1: (107, 107, 0, 0), 2: (0, 0, 5, 100)}
    assert figures(
        compute_legacy_turnover(postings_df, accounts_df, rates_df, REPORT_MONTH)
    ) == {
        1: (214, 214, 10, 10),
        2: (200, 3000, 10, 150),
        3: (1, 1, 1, 1),
    }


@pytest.mark.parametrize(
    ("amounts", "rate", "roubles"),
    [
        (["0.25", "0.25"], "0.00000001", "0.00000001"),
        (["-0.25", "-0.25"], "0.00000001", "-0.00000001"),
        (["0.49"], "0.00000001", "0"),
        (["9999999999999.99"], "99.99999999", "999999999899999.00000000"),
        (["9999999999999999.99", "-9999999999999999.98"], "3", "0.03"),
    ],
)
def test_currency_conversion_is_exact_and_rounds_once_after_summing(
    spark, amounts, rate, roubles
):
    postings_df = table(
        spark, POSTINGS, *((jan(9), 1, 2, amount) for amount in amounts)
    )
    accounts_df = table(spark, ACCOUNTS, version(1, 1, 31))
    rates_df = table(spark, RATES, (jan(1), None, 1, rate))
    assert compute_daily_turnover(
        postings_df, accounts_df, rates_df, REPORT_MONTH
    ).first().credit_amount_rub == Decimal(roubles)


def test_turnover_overflow_raises_only_for_accounts_effective_on_posting_date(
    either_spark, tmp_path
):
    def compute_turnover_and_balances(*overflow_accounts):
        warehouse = Warehouse(either_spark, tmp_path / str(overflow_accounts[0]))
        overflow_postings = [
            (jan(9), account, 8, "9000000000000000.00") for account in overflow_accounts
        ] * 12
        warehouse.table(POSTINGS).overwrite(
            table(either_spark, POSTINGS, (jan(9), 1, 8, 5), *overflow_postings)
        )
        warehouse.table(ACCOUNTS).overwrite(
            table(either_spark, ACCOUNTS, version(1, 1, 31), version(2, 1, 8))
        )
        marts = MartViews(warehouse, REPORT_MONTH)
        return figures(marts.turnover), to_multiset(marts.balances_on(jan(9)))

    assert compute_turnover_and_balances(2, 3) == (
        {1: (5, 5, 0, 0)},
        to_multiset([(jan(9), 1, -5, -5)]),
    )
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        compute_turnover_and_balances(1)


def test_balance_resets_after_gap_or_invalid_account_type_but_not_after_type_change(
    spark,
):
    period = Period(jan(1), jan(4))
    histories = [
        [version(0, 1, 4, "П")],
        [version(1, 1, 1), version(1, 3, 4)],
        [version(2, 1, 4), version(2, 2, 2, "A")],
        [version(3, 1, 2), version(3, 3, 4, "П")],
        [version(4, 2, 4)],
    ]
    accounts_df = table(
        spark,
        ACCOUNTS,
        *(row for history in histories for row in history),
        version(5, 4, 4),
    )
    opening_df = table(
        spark,
        BALANCE_MART,
        *((OPENING_DAY, account, 100, 200) for account in (0, 1, 2, 3, 4, 9)),
    )
    turnover_df = table(
        spark,
        TURNOVER_MART,
        *((day, account, 2, 4, 3, 6) for day in period.days() for account in range(5)),
    )

    rows = expand_daily_balances(
        roll_forward(accounts_df, opening_df, turnover_df, period), period
    ).collect()
    assert all(
        row.balance_out_rub == (row.balance_out and 2 * row.balance_out) for row in rows
    )
    assert [
        {row.on_date.day: row.balance_out for row in rows if row.account_rk == key}
        for key in (*range(6), 9)
    ] == [
        {1: 99, 2: 98, 3: 97, 4: 96},
        {1: 101, 3: 1, 4: 2},
        {1: 101, 2: None, 3: 1, 4: 2},
        {1: 101, 2: 102, 3: 101, 4: 100},
        {2: 1, 3: 2, 4: 3},
        {4: 0},
        {},
    ]


def test_daily_incremental_fill_matches_single_pass(bank):
    period = Period(jan(1), jan(4))
    with bank.run("marts") as run:
        open_balances(run, OPENING_DAY)
        fill_turnover(run, period)
        fill_balances(run, period, days_per_commit=1)
    assert to_multiset(run.warehouse.read(BALANCE_MART, period)) == to_multiset(
        MartViews(bank, period).new_balances(period)
    )


def test_step_fails_on_missing_upstream_partitions(warehouse):
    with logged_run(warehouse, "marts") as run:
        with pytest.raises(
            ValueError, match="balance_f has not been filled for 2017-12-31"
        ):
            fill_balances(run, REPORT_MONTH)
        open_balances(run, OPENING_DAY)
        fill_turnover(run, REPORT_MONTH)
        with pytest.raises(
            ValueError, match="turnover_f has not been filled for 2018-02-01"
        ):
            fill_balances(run, BOTH_MONTHS)
        with pytest.raises(
            ValueError, match="balance_f has not been filled for 2018-01-31"
        ):
            fill_form101(run, REPORT_DATE)


def test_catch_up_preserves_existing_partitions_and_matches_views(bank):
    with bank.run("marts") as run:
        open_balances(run, OPENING_DAY)
        catch_up(run, jan(20))
    mart = run.warehouse.table(BALANCE_MART)
    stored_days = Period(OPENING_DAY, jan(20)).days()
    files_before = sorted(mart.read(stored_days).inputFiles())
    for _ in range(2):
        with logged_run(run.warehouse, "marts") as run:
            catch_up(run, NEXT_MONTH.last)

    assert StoredMarts(run.warehouse).last_complete_day() == date(2018, 2, 28)
    assert sorted(mart.read(stored_days).inputFiles()) == files_before
    stored = StoredMarts(run.warehouse)
    computed = MartViews(bank, BOTH_MONTHS)
    assert to_multiset(stored.account_totals(NEXT_MONTH)) == to_multiset(
        computed.account_totals(NEXT_MONTH)
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("day", [jan(2), jan(15), jan(31)])
def test_single_day_balances_match_full_month_calculation(spark, awkward_folder, day):
    expected = [
        row for row in run_sql(awkward_folder, MONTH_BALANCES_SQL)[1] if row[0] == day
    ]
    assert expected and to_multiset(
        balance_day(spark, awkward_folder, day)
    ) == to_multiset(expected)


def test_later_month_reports_roll_forward_from_opening_day(spark, awkward_folder):
    min_balance_sql = f"""SELECT account_rk, min(balance_out_rub) FROM ({NEXT_MONTH_BALANCES_SQL})
        WHERE balance_out_rub IS NOT NULL GROUP BY account_rk"""
    report_df = average_daily_balance(spark, awkward_folder, NEXT_MONTH).select(
        "account_rk", "lowest_rub"
    )
    assert to_multiset(report_df) == to_multiset(
        run_sql(awkward_folder, min_balance_sql)[1]
    )


def test_earlier_month_report_uses_its_own_opening_balances(spark, samples):
    dataset = Dataset(spark, str(samples / "sf0.001"))
    december = Period.reported_on(jan(1))
    with dataset.run("marts") as run:
        open_balances(run, december.opening_day)
        catch_up(run, december.last)
        fill_form101(run, jan(1))
    report_df = f101_month(spark, dataset.folder, jan(1))
    assert to_multiset(report_df) == to_multiset(run.warehouse.read(FORM101))
    assert not report_df.where(
        "balance_in_total != 0 AND turn_deb_total != 0"
    ).isEmpty()


def test_opening_day_without_source_balances_raises_and_writes_no_partitions(bank):
    period = Period(jan(20), jan(31))
    with pytest.raises(ValueError, match="no balances of 2018-01-19"):
        MartViews(bank, period).new_balances(period)
    with pytest.raises(ValueError, match="no balances of 2018-01-19"), bank.run(
        "opening"
    ) as run:
        open_balances(run, period.opening_day)
    assert not run.warehouse.table(BALANCE_MART).filled_partitions()


def test_catch_up_with_legacy_rules_matches_single_legacy_run(bank):
    with bank.run("marts") as run:
        open_balances(run, OPENING_DAY)
    for day in ("2018-01-12", "2018-01-31"):
        main(
            [
                "catch-up",
                "--day",
                day,
                "--rules",
                "legacy",
                "--warehouse",
                str(run.warehouse.root),
            ]
        )
    assert_equals_sql(
        run.warehouse.read(BALANCE_MART), bank.folder, LEGACY_MONTH_BALANCES_SQL
    )


def test_views_reject_dates_outside_their_period(bank):
    with pytest.raises(ValueError, match="does not hold"):
        MartViews(bank, REPORT_MONTH).account_totals(NEXT_MONTH)


def test_restated_marts_match_full_recalculation(bank):
    closed_at = datetime(2018, 1, 20)
    warehouse = bank.warehouse()
    with logged_run(warehouse, "close") as run:
        warehouse.table(POSTINGS).overwrite(
            bank.read(POSTINGS, REPORT_MONTH).where(~is_late(closed_at))
        )
        open_balances(run, OPENING_DAY)
        catch_up(run, REPORT_MONTH.last)
    with logged_run(warehouse, "restatement") as run:
        warehouse.table(POSTINGS).append(
            bank.read(POSTINGS, REPORT_MONTH).where(is_late(closed_at))
        )
        for period in reversed(REPORT_MONTH.split(16)):
            restate_late_postings(run, period, closed_at)

    recalculated = MartViews(bank, REPORT_MONTH)
    assert to_multiset(warehouse.read(TURNOVER_MART)) == to_multiset(
        recalculated.turnover.select(*TURNOVER_MART.columns)
    )
    assert to_multiset(warehouse.read(BALANCE_MART, REPORT_MONTH)) == to_multiset(
        recalculated.new_balances(REPORT_MONTH)
    )


def test_balance_restatement_from_log_handles_nulls_and_duplicates_and_is_idempotent(
    spark, warehouse
):
    closed_at = datetime(2018, 2, 1)
    period = Period(jan(1), jan(3))
    on_time_postings = [
        (jan(1), 2, 1, 5, 5, None),
        (jan(2), 2, 1, 1, 1, "2018-01-31 23:59:59.999999"),
    ]
    late_postings = [
        *2 * [(jan(2), None, 1, 10, 10, closed_at)],
        (jan(3), 2, 1, None, None, closed_at),
    ]
    warehouse.table(ACCOUNTS).overwrite(
        table(spark, ACCOUNTS, version(1, 1, 3), version(2, 1, 3))
    )
    warehouse.table(POSTINGS).overwrite(table(spark, POSTINGS, *on_time_postings))
    with logged_run(warehouse, "close") as run:
        open_balances(run, OPENING_DAY)
        catch_up(run, period.last)
    warehouse.table(POSTINGS).append(table(spark, POSTINGS, *late_postings))
    assert warehouse.read(POSTINGS).where(~is_late(closed_at)).count() == len(
        on_time_postings
    )

    for _ in range(2):
        with patch("daybook.sources.table.stage", wraps=stage) as stage_spy, logged_run(
            warehouse, "restatement"
        ) as run:
            restate_late_postings(run, period, closed_at)
        assert [call.args[0].columns for call in stage_spy.call_args_list] == [
            TURNOVER_MART.columns
        ]
        log_df = warehouse.read(RESTATED_BALANCES_LOG).select(
            "on_date", "account_rk", "balance_before", "balance_after"
        )
        assert to_multiset(log_df) == to_multiset(
            [(jan(2), 1, 6, 26), (jan(3), 1, 6, 26)]
        )
        assert to_multiset(warehouse.read(BALANCE_MART, period)) == to_multiset(
            MartViews(warehouse, period).new_balances(period)
        )


def test_revalued_marts_match_full_recalculation(bank):
    with bank.run("revaluation") as run:
        open_balances(run, OPENING_DAY)
        catch_up(run, REPORT_MONTH.last)
        load_files(run, bank, RATE_FILES)
        revalue_turnover(run, REPORT_MONTH, bank.read(RATES))
    expected_df = MartViews(run.warehouse, REPORT_MONTH).turnover.select(
        *TURNOVER_MART.columns
    )
    assert to_multiset(run.warehouse.read(TURNOVER_MART)) == to_multiset(expected_df)
    assert to_multiset(run.warehouse.read(BALANCE_MART, REPORT_MONTH)) == to_multiset(
        StoredMarts(run.warehouse).new_balances(REPORT_MONTH)
    )
