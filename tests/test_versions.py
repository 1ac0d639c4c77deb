"""Timelines of versioned tables match a brute-force, day-by-day lookup."""

import re
from datetime import date, timedelta
from random import Random

import pytest

from daybook.controls.histories import compact_history
from daybook.operators.skew import HotKeys
from daybook.operators.versions import (
    each_day,
    full_timeline,
    join_as_of,
    join_intervals,
    build_monthly_timeline,
    get_monthly_date_ranges,
)
from daybook.periods import Period
from daybook.schemas import HistorySpec
from tests.support import to_multiset, get_query_plan

HISTORY = HistorySpec("id", "first", "last")
SCHEMA = "id int, first date, last date, label int"
TEST_PERIOD = Period(date(2015, 12, 20), date(2016, 4, 10))


def random_versions() -> list[tuple]:
    rng = Random(3)
    rows = [(0, date.min, date.max, 0)]
    for entity_id in range(25):
        for start_date in rng.sample(
            TEST_PERIOD.days(), 90 if entity_id == 0 else rng.randrange(7)
        ):
            offset_days = rng.choice([None, -2, -1, 0, 0, 0, 1, 3, 10, 31, 60])
            rows.append(
                (
                    entity_id,
                    start_date,
                    (
                        None
                        if offset_days is None
                        else start_date + timedelta(offset_days)
                    ),
                    rng.randrange(3),
                )
            )
    return rows


def get_effective_label(entity_id: int, day: date) -> int | None:
    active_versions = [
        row
        for row in VERSIONS
        if row[0] == entity_id and row[1] <= day <= (row[2] or date.max)
    ]
    return max(active_versions, key=lambda row: row[1])[3] if active_versions else None


VERSIONS = random_versions()
EXPECTED_DAILY_LABELS = [
    (entity_id, day, get_effective_label(entity_id, day))
    for entity_id in range(26)
    for day in TEST_PERIOD.days()
]
EXPECTED_EFFECTIVE_LABELS = to_multiset(
    [row for row in EXPECTED_DAILY_LABELS if row[2] is not None]
)


def expand_intervals_to_days(intervals_df):
    return to_multiset(
        [
            (row[0], day, row[3])
            for row in intervals_df.collect()
            for day in TEST_PERIOD.days()
            if row[1] <= day <= row[2]
        ]
    )


def test_monthly_timeline_resolves_effective_version_per_day(spark):
    timeline = build_monthly_timeline(
        spark.createDataFrame(VERSIONS, SCHEMA), HISTORY, TEST_PERIOD
    )
    assert (
        to_multiset(each_day(timeline).select("id", "on_date", "label"))
        == EXPECTED_EFFECTIVE_LABELS
    )


def test_full_timeline_resolves_effective_version_per_day(spark):
    timeline = full_timeline(spark.createDataFrame(VERSIONS, SCHEMA), HISTORY)
    assert (
        expand_intervals_to_days(
            timeline.select("id", "valid_from", "valid_to", "label")
        )
        == EXPECTED_EFFECTIVE_LABELS
    )


def test_each_fact_joins_only_to_its_effective_version(either_spark):
    versions = either_spark.createDataFrame(VERSIONS, SCHEMA)
    facts = either_spark.createDataFrame(
        [row[:2] for row in EXPECTED_DAILY_LABELS], "id int, on_date date"
    )
    timeline = build_monthly_timeline(
        versions, HISTORY, get_monthly_date_ranges(facts, "id", "on_date")
    )
    as_of_join_df = join_as_of(
        facts, timeline, "id", ["label"], how="left", busy=HotKeys(facts, "id")
    )
    interval_join_df = join_intervals(
        facts, full_timeline(versions, HISTORY), "id", "on_date", "left"
    )
    for joined_df in (as_of_join_df, interval_join_df):
        assert to_multiset(joined_df.select("id", "on_date", "label")) == to_multiset(
            EXPECTED_DAILY_LABELS
        )


def test_interval_join_prefilters_timeline_only_with_broadcast_semi_join(
    spark, shuffling_spark
):
    def get_semi_join_strategies(session):
        facts = session.range(9).selectExpr("id", "DATE'2016-01-05' AS on_date")
        intervals_df = facts.selectExpr(
            "id", "on_date AS valid_from", "on_date AS valid_to"
        )
        plan = get_query_plan(join_intervals(facts, intervals_df, "id", "on_date"))
        return re.findall(r"(\w+Join) .*LeftSemi", plan)

    assert (
        get_semi_join_strategies(spark),
        get_semi_join_strategies(shuffling_spark),
    ) == (["BroadcastHashJoin"], [])


def test_outlier_dates_add_intervals_only_for_affected_entities(spark):
    versions = spark.createDataFrame(
        [(entity_id, date(2000, 1, 1), None, entity_id) for entity_id in range(100)],
        SCHEMA,
    )
    normal_rows = [(entity_id, date(2016, 1, 5)) for entity_id in range(100)]
    outlier_rows = [
        (month % 100, date(2017 + month // 12, 1 + month % 12, 9))
        for month in range(300)
    ]
    facts = spark.createDataFrame(normal_rows + outlier_rows, "id int, on_date date")
    timeline = build_monthly_timeline(
        versions, HISTORY, get_monthly_date_ranges(facts, "id", "on_date")
    )

    assert timeline.count() == len(normal_rows) + len(outlier_rows)
    joined_df = join_as_of(facts, timeline, "id", ["label"]).select("label", "on_date")
    assert to_multiset(joined_df) == to_multiset(normal_rows + outlier_rows)


def test_history_compaction_preserves_effective_labels_and_is_idempotent(spark):
    def compact_rows(rows):
        history = compact_history(
            spark.createDataFrame(rows, SCHEMA), HISTORY, ["label"]
        )
        return history.select("id", "first", "last", "label")

    compacted_df = compact_rows(VERSIONS)
    assert expand_intervals_to_days(compacted_df) == EXPECTED_EFFECTIVE_LABELS
    assert to_multiset(compact_rows(compacted_df.collect())) == to_multiset(
        compacted_df
    )


@pytest.mark.parametrize(
    ("report_date", "first", "last"),
    [
        (date(2018, 2, 1), date(2018, 1, 1), date(2018, 1, 31)),
        (date(2018, 1, 31), date(2017, 12, 1), date(2017, 12, 31)),
        (date(2016, 3, 15), date(2016, 2, 1), date(2016, 2, 29)),
    ],
)
def test_report_date_maps_to_previous_month(report_date, first, last):
    assert Period.reported_on(report_date) == Period(first, last)


def test_subperiods_cover_each_day_exactly_once():
    for subperiods in (TEST_PERIOD.months(), TEST_PERIOD.split(7)):
        assert [
            day for subperiod in subperiods for day in subperiod.days()
        ] == TEST_PERIOD.days()
    with pytest.raises(ValueError, match="before it starts"):
        Period(TEST_PERIOD.last, TEST_PERIOD.first)
