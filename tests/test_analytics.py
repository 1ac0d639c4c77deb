"""Tests that approximate aggregates stay within their error bounds and models beat baselines on held-out data."""

import math
import re
from collections import Counter
from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from daybook.analytics import estimates, queries
from daybook.analytics.account_types import predict_account_types
from daybook.analytics.anomalies import compute_anomaly_scores
from daybook.analytics.forecast import forecast_debits
from daybook.analytics.segments import USAGE_FEATURES, cluster_accounts_by_usage
from daybook.functions.accounting import ACTIVE, PASSIVE
from daybook.marts.crosscheck import LEGS_SQL, turnover, version
from daybook.marts.turnover import compute_daily_turnover
from daybook.operators.running import running_totals
from daybook.periods import Period
from daybook.schemas import ACCOUNTS, POSTINGS, RATES
from daybook.sources.dataset import NEXT_MONTH, Dataset
from tests.support import assert_equals_sql, to_multiset, jan, run_sql, table

USAGE_SQL = f"""
SELECT account_rk, count(*) FILTER (side = 'credit') AS credit_legs, count(*) FILTER (side = 'debit') AS debit_legs,
       count(DISTINCT nullif(counter_account_rk, account_rk)) AS counterparties,
       count(DISTINCT oper_date) AS active_days
FROM {LEGS_SQL} GROUP BY account_rk"""

parametrize_scales = pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "query",
    [
        queries.approx_counterparties,
        queries.approx_amount_quantiles,
        queries.turnover_forecast,
        queries.account_segments,
        queries.account_type_suggestion,
        queries.posting_anomaly_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []


def test_small_distinct_counts_are_exact(spark, awkward_folder):
    counterparties_sql = f"SELECT account_rk, credit_legs + debit_legs AS legs, counterparties FROM ({USAGE_SQL})"
    assert_equals_sql(
        queries.approx_counterparties(spark, awkward_folder),
        awkward_folder,
        counterparties_sql,
    )

    count_exprs = (
        f"count(DISTINCT account_rk) FILTER (on_date - oper_date < {n}) AS active_{n}d"
        for n in (1, 7, 30)
    )
    active_accounts_sql = f"""
        SELECT on_date, count(*) FILTER (oper_date = on_date) // 2 AS postings, {", ".join(count_exprs)}
        FROM (SELECT DATE '2017-12-01' + range::INTEGER AS on_date FROM range(90))
        LEFT JOIN {LEGS_SQL} ON oper_date <= on_date GROUP BY on_date"""
    assert_equals_sql(
        queries.approx_active_accounts(spark, awkward_folder),
        awkward_folder,
        active_accounts_sql,
    )


def test_large_distinct_counts_are_within_three_percent(spark):
    postings_df = spark.range(400_000).selectExpr(
        "DATE'2018-01-01' + int(id % 2) AS oper_date",
        "-1L AS credit_account_rk",
        "id % 200000 AS debet_account_rk",
        "1 AS credit_amount",
        "1 AS debet_amount",
    )
    hub_account = (
        estimates.estimate_counterparty_counts(postings_df)
        .where("account_rk = -1")
        .first()
    )
    assert (hub_account.legs, hub_account.counterparties) == (
        400_000,
        pytest.approx(200_000, rel=0.03),
    )
    second_day = estimates.estimate_active_accounts(
        postings_df, Period.of_day(jan(2))
    ).first()
    assert second_day[1:] == pytest.approx(
        (200_000, 100_001, 200_001, 200_001), rel=0.03
    )


def test_quantiles_are_observed_values_within_rank_tolerance(
    spark, samples, awkward_folder
):
    sql = f"""
        SELECT v.currency_rk, date_trunc('month', oper_date)::DATE, list(debet_amount ORDER BY debet_amount)
        FROM ft_posting_f p JOIN {version("p.debet_account_rk", "p.oper_date")} v ON true
        WHERE debet_amount IS NOT NULL GROUP BY ALL"""
    for data_dir in (awkward_folder, str(samples / "sf0.1")):
        groups = {
            (currency, month): amounts
            for currency, month, amounts in run_sql(data_dir, sql)[1]
        }
        rows = queries.approx_amount_quantiles(spark, data_dir).collect()
        assert sorted(row[:2] for row in rows) == sorted(groups)
        for row in rows:
            amounts = groups[row[:2]]
            assert (row.postings, row.least_amount, row.greatest_amount) == (
                len(amounts),
                amounts[0],
                amounts[-1],
            )
            for name, quantile in estimates.QUANTILES.items():
                rank = amounts.index(row[name])
                tolerance = 0.002 * len(amounts) + 1
                assert (
                    rank + 1 - tolerance
                    <= quantile * len(amounts)
                    <= rank + amounts.count(row[name]) + tolerance
                )


@pytest.mark.side_by_side
@parametrize_scales
def test_forecast_beats_prior_month_mean_and_zero_baselines(spark, samples, scale):
    data_dir = str(samples / scale)
    rows = queries.turnover_forecast(spark, data_dir).collect()
    actual, baseline, forecast = np.array([row[2:] for row in rows], dtype=float).T
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    assert np.abs(forecast - actual).sum() < min(
        np.abs(baseline - actual).sum(), np.abs(actual).sum()
    )


def test_forecast_reports_actuals_without_data_leakage(spark, awkward_folder):
    dataset = Dataset(spark, awkward_folder)
    forecast_df = queries.turnover_forecast(spark, awkward_folder)
    sql = f"""
        WITH debits AS (SELECT left(account_number, 5) AS ledger_account, * FROM {turnover("IS NOT NULL")})
        SELECT ledger_account, on_date, coalesce(sum(debet_amount_rub), 0) AS actual_rub, baseline_rub
        FROM (SELECT ledger_account, sum(debet_amount_rub)::DOUBLE / 31 AS baseline_rub,
                     DATE '2018-02-01' + unnest(range(28))::INTEGER AS on_date
              FROM debits WHERE strftime(debits.on_date, '%Y-%m') = '2018-01' GROUP BY ledger_account)
        LEFT JOIN debits USING (ledger_account, on_date) WHERE baseline_rub > 0 GROUP BY ALL"""
    assert_equals_sql(forecast_df.drop("forecast_rub"), awkward_folder, sql)

    history_df = dataset.read(POSTINGS).where(col("oper_date") < NEXT_MONTH.first)
    history_only_forecast_df = forecast_debits(
        compute_daily_turnover(history_df, dataset.read(ACCOUNTS), dataset.read(RATES)),
        NEXT_MONTH,
    )
    assert to_multiset(history_only_forecast_df.drop("actual_rub")) == to_multiset(
        forecast_df.drop("actual_rub")
    )


@pytest.mark.side_by_side
@parametrize_scales
def test_segments_are_compact_and_accounts_map_to_nearest_centroid(
    spark, samples, scale
):
    data_dir = str(samples / scale)
    segments_df = queries.account_segments(spark, data_dir)
    assert_equals_sql(segments_df.drop("segment"), data_dir, USAGE_SQL)
    rows = segments_df.collect()
    features = np.log1p([[row[name] for name in USAGE_FEATURES] for row in rows])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(5))

    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert distances[np.arange(len(rows)), segments].sum() <= 0.25 * (features**2).sum()


def test_segments_are_independent_of_partitioning(spark, awkward_folder):
    postings_df = Dataset(spark, awkward_folder).read(POSTINGS)
    segments_df = cluster_accounts_by_usage(postings_df)
    assert_equals_sql(segments_df.drop("segment"), awkward_folder, USAGE_SQL)
    assert to_multiset(
        cluster_accounts_by_usage(postings_df.repartition(5))
    ) == to_multiset(segments_df)


def test_five_distinct_points_get_five_segments(spark):
    rows = [
        (jan(1), account, account)
        for account in range(200)
        for _ in range(max(1, account - 194))
    ]
    assert {
        row.segment
        for row in cluster_accounts_by_usage(table(spark, POSTINGS, *rows)).collect()
    } == set(range(5))


@pytest.mark.side_by_side
@parametrize_scales
def test_predicted_account_types_beat_majority_class_baseline(spark, samples, scale):
    data_dir = str(samples / scale)
    rows = queries.account_type_suggestion(spark, data_dir).collect()
    assert all(
        row.legs >= 10 and (row.suggested_type == ACTIVE) == (row.p_active >= 0.5)
        for row in rows
    )
    labelled = [row for row in rows if row.char_type in (ACTIVE, PASSIVE)]
    majority_count = max(Counter(row.char_type for row in labelled).values())
    assert sum(
        row.suggested_type == row.char_type for row in labelled
    ) >= majority_count + 0.05 * len(labelled)


def test_account_label_does_not_leak_into_its_own_prediction(spark, awkward_folder):
    dataset = Dataset(spark, awkward_folder)

    def predict_with_label(char_type):
        accounts_df = dataset.read(ACCOUNTS).withColumn(
            "char_type", expr(f"if(account_rk = 1, '{char_type}', char_type)")
        )
        return (
            predict_account_types(dataset.read(POSTINGS), accounts_df)
            .where("account_rk = 1")
            .first()
            .p_active
        )

    assert predict_with_label(ACTIVE) == predict_with_label(PASSIVE)


def test_injected_anomalies_rank_highest_with_expected_reasons(either_spark):
    rng = Random(2)

    def make_posting(account, day=jan(10), counterparty=None, amount=None, hour=10):
        amount = amount or rng.randint(900, 1100)
        return (
            day,
            counterparty or account + 100,
            account,
            amount,
            amount,
            datetime(day.year, day.month, day.day, hour),
        )

    normal_rows = [
        make_posting(account, jan(8) + timedelta(i % 5))
        for account in range(1, 11)
        for i in range(60)
    ]
    anomalous_rows = [
        make_posting(1, amount=900_000),
        make_posting(2, counterparty=999),
        make_posting(3, date(2018, 1, 14), hour=3),
    ]
    postings_df = table(either_spark, POSTINGS, *normal_rows, *anomalous_rows)
    rows = (
        compute_anomaly_scores(
            postings_df, table(either_spark, ACCOUNTS), table(either_spark, RATES)
        )
        .orderBy("rank")
        .collect()
    )

    assert [row["rank"] for row in rows] == list(range(1, 604))
    assert {row.debet_account_rk: row.main_reason for row in rows[:3]} == {
        1: "amount",
        2: "partner",
        3: "timing",
    }


def generate_skewed_debits(hot_key_share: float) -> list[tuple]:
    """Generate skewed debit postings, including duplicate rows and null values.

    Account 0 gets about ``hot_key_share`` of the debits, half of them with a single counterparty.
    """
    rng, rows = Random(3), []
    for _ in range(2000):
        account = 0 if rng.random() < hot_key_share else rng.randint(1, 200)
        counterparty = rng.choice(
            (500, 500, 500, None, rng.randint(1, 5), rng.randint(1, 400))
        )
        amount = rng.choice((None, 0, -5, *rng.sample(range(10**6), 7)))
        received_at = rng.choice((None, datetime(2018, 1, 15, rng.randrange(24))))
        rows.append(
            (
                jan(rng.randint(10, 16)),
                counterparty,
                account,
                amount,
                amount,
                received_at,
            )
        )
    return rows + rows[:50]


@pytest.mark.parametrize(
    ("share", "branches"), [(0, 1), (0.4, 2)], ids=["even", "busy account"]
)
def test_scoring_shuffles_each_posting_once_with_minimal_columns(
    shuffling_spark, monkeypatch, capsys, share, branches
):
    def running_totals_spy(df, *args):
        df.explain("formatted")
        return running_totals(df, *args)

    monkeypatch.setattr(
        "daybook.analytics.anomalies.running_totals", running_totals_spy
    )
    postings_df = table(shuffling_spark, POSTINGS, *generate_skewed_debits(share))
    compute_anomaly_scores(
        postings_df, table(shuffling_spark, ACCOUNTS), table(shuffling_spark, RATES)
    )
    plan = re.sub(r"#\d+L?", "", capsys.readouterr().out)
    scans, shuffles = (
        re.findall(rf"{plan_node} ?\n.*: \[(.*credit_amount.*)\]", plan)
        for plan_node in ("parquet", "Exchange")
    )

    assert len(scans) == len(shuffles) == branches
    assert set(", ".join(shuffles).split(", ")) <= {
        *POSTINGS.columns,
        "debet_rate",
        "pair",
        "_lane",
    }


def test_splitting_hot_key_preserves_scores_and_ranks(spark, shuffling_spark):
    debits = generate_skewed_debits(0.4)
    unsplit_rows, split_rows = (
        compute_anomaly_scores(
            table(session, POSTINGS, *debits),
            table(session, ACCOUNTS),
            table(session, RATES),
        ).collect()
        for session in (spark, shuffling_spark)
    )
    assert to_multiset(unsplit_rows) == to_multiset(split_rows)
    assert to_multiset([row[1:7] for row in split_rows]) == to_multiset(debits)

    account_counts = Counter(row[2] for row in debits)
    pair_counts = Counter(row[1:3] for row in debits if row[1] is not None)
    expected = [
        math.log(account_counts[row.debet_account_rk] / pair_counts.get(row[2:4], 1))
        for row in split_rows
    ]
    assert [row.partner_surprise for row in split_rows] == [
        round(surprisal, 4) for surprisal in expected
    ]
