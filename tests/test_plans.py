"""Tests for the jobs' physical plans when no input is small enough to broadcast."""

import re

import pytest

from daybook.controls.queries import (
    double_entry_check,
    orphan_postings,
    rate_fallback_exposure,
)
from daybook.form101.report import build_form101
from daybook.marts.turnover import TurnoverRules
from daybook.marts.views import MartViews
from daybook.sources.dataset import REPORT_MONTH, Dataset
from tests.support import get_query_plan


@pytest.fixture
def bank(shuffling_spark, awkward_folder):
    return Dataset(shuffling_spark, awkward_folder)


def get_shuffle_keys(df) -> list[str]:
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", get_query_plan(df))
    return sorted(re.sub(r"#\d+L?|_right_", "", columns) for columns in keys)


@pytest.mark.parametrize("rules", TurnoverRules)
def test_marts_and_report_use_equi_joins_and_avoid_single_partition(bank, rules):
    marts = MartViews(bank, REPORT_MONTH, rules)
    for df in (
        marts.turnover,
        marts.new_balances(REPORT_MONTH),
        build_form101(marts, REPORT_MONTH, rules),
    ):
        assert not re.search(
            "NestedLoop|Cartesian|SinglePartition|Python", get_query_plan(df)
        )


def test_turnover_scan_pushes_down_date_filter_and_prunes_columns(bank):
    (scan,) = re.findall(
        r"FileScan parquet \[oper_date.*",
        get_query_plan(MartViews(bank, REPORT_MONTH).turnover),
    )
    assert "GreaterThanOrEqual(oper_date,2018-01-01)" in scan
    assert "received_at" not in scan


def test_balances_shuffle_each_input_by_account_once(bank):
    keys = [
        keys
        for keys in get_shuffle_keys(
            MartViews(bank, REPORT_MONTH).new_balances(REPORT_MONTH)
        )
        if "account_rk" in keys
    ]
    assert keys == ["account_rk"] * 3 + ["account_rk, oper_date"]


@pytest.mark.parametrize(
    "query", [orphan_postings, rate_fallback_exposure, double_entry_check]
)
def test_posting_level_account_joins_are_salted(shuffling_spark, awkward_folder, query):
    monthly_join_keys = [
        keys
        for keys in get_shuffle_keys(query(shuffling_spark, awkward_folder))
        if "_month" in keys
    ]
    assert monthly_join_keys
    assert all(keys.endswith("_lane") for keys in monthly_join_keys)


def test_turnover_is_aggregated_by_day_before_joining_accounts(
    either_spark, awkward_folder
):
    plan = get_query_plan(
        MartViews(Dataset(either_spark, awkward_folder), REPORT_MONTH).turnover
    )
    assert (
        "Join"
        not in plan[
            plan.index("partial_sum(") : plan.index("FileScan parquet [oper_date")
        ]
    )
