"""Tests every query that has an exact result against a straightforward reference implementation in DuckDB SQL."""

import pytest

from daybook.analytics import crosscheck as analytics_sql
from daybook.analytics import queries as analytics
from daybook.controls import crosscheck as controls_sql
from daybook.controls import queries as controls
from daybook.form101 import crosscheck as form101_sql
from daybook.form101 import queries as form101
from daybook.ingest import crosscheck as ingest_sql
from daybook.ingest import queries as ingest
from daybook.marts import crosscheck as marts_sql
from daybook.marts import queries as marts
from daybook.plans import crosscheck as plans_sql
from daybook.plans import queries as plans
from daybook.reports import crosscheck as reports_sql
from daybook.reports import queries as reports
from daybook.streaming import crosscheck as streaming_sql
from daybook.streaming import queries as streaming
from tests.support import assert_equals_sql

REFERENCE_SQL_BY_QUERY = {
    plans.daily_etl_run: plans_sql.REPORT_FROM_FILES_SQL,
    plans.daily_etl_restart: plans_sql.CONTROL_TOTALS_SQL,
    plans.legacy_month_close: form101_sql.TWO_LEGACY_REPORTS_SQL,
    plans.run_summary: plans_sql.RUN_SUMMARIES_SQL,
    plans.step_statistics: plans_sql.STEP_SUMMARIES_SQL,
    plans.restart_points: plans_sql.PENDING_STEPS_SQL,
    ingest.load_detail_layer: ingest_sql.LOAD_METRICS_SQL,
    ingest.load_postings: ingest_sql.LOADED_POSTINGS_SQL,
    ingest.load_balances: ingest_sql.LOADED_BALANCES_SQL,
    ingest.load_accounts: ingest_sql.LOADED_ACCOUNTS_SQL,
    ingest.load_currencies: ingest_sql.LOADED_CURRENCIES_SQL,
    ingest.load_exchange_rates: ingest_sql.LOADED_RATES_SQL,
    ingest.load_ledger_accounts: ingest_sql.LOADED_CHART_SQL,
    ingest.load_postings_with_quarantine: ingest_sql.QUARANTINED_LINES_SQL,
    ingest.encoding_fallback: ingest_sql.DECODED_LINES_SQL,
    ingest.dates_column_mode: ingest_sql.CONVERTED_DATE_COLUMNS_SQL,
    ingest.dates_value_mode: ingest_sql.DATE_FORMATS_SQL,
    ingest.delivery_precheck: ingest_sql.PRECHECK_SQL,
    ingest.constraint_violations: ingest_sql.VIOLATIONS_SQL,
    ingest.align_by_position: ingest_sql.TYPED_BY_POSITION_SQL,
    ingest.dedupe_keep_first: ingest_sql.DEDUPLICATED_LINES_SQL,
    ingest.upsert_change_set: ingest_sql.CHANGE_SET_SQL,
    ingest.posting_refresh_diff: ingest_sql.REFRESH_DIFFERENCES_SQL,
    marts.turnover_day: marts_sql.DAY_TURNOVER_SQL,
    marts.turnover_day_as_coded: marts_sql.LEGACY_DAY_TURNOVER_SQL,
    marts.turnover_month: marts_sql.MONTH_TURNOVER_SQL,
    marts.turnover_month_as_coded: marts_sql.LEGACY_MONTH_TURNOVER_SQL,
    marts.turnover_replace_days: marts_sql.RECALCULATED_TURNOVER_SQL,
    marts.balance_seed: marts_sql.OPENING_BALANCES_SQL,
    marts.balance_day: marts_sql.DAY_BALANCES_SQL,
    marts.balance_month: marts_sql.MONTH_BALANCES_SQL,
    marts.balance_month_as_coded: marts_sql.LEGACY_MONTH_BALANCES_SQL,
    marts.balance_catch_up: marts_sql.NEXT_MONTH_BALANCES_SQL,
    marts.late_posting_restatement: marts_sql.RESTATED_BALANCES_SQL,
    marts.rate_correction_restatement: marts_sql.REVALUED_TURNOVER_SQL,
    marts.account_change_restatement: marts_sql.CHANGED_MART_ROWS_SQL,
    marts.accounts_valid_on: marts_sql.ACCOUNT_SNAPSHOT_SQL,
    marts.fx_rate_calendar: marts_sql.RATE_CALENDAR_SQL,
    marts.posting_legs_in_roubles: marts_sql.VALUED_LEGS_SQL,
    form101.f101_month: form101_sql.REPORT_SQL,
    form101.f101_as_coded: form101_sql.LEGACY_REPORT_SQL,
    form101.f101_backfill: form101_sql.TWO_REPORTS_SQL,
    form101.f101_export_csv: form101_sql.SHEET_LINES_SQL,
    form101.f101_csv_round_trip: form101_sql.REPORT_SQL,
    form101.f101_v2_import: form101_sql.IMPORTED_SHEETS_SQL,
    form101.f101_v2_edited: form101_sql.CORRECTED_REPORT_SQL,
    form101.f101_v2_differences: form101_sql.EFFECTIVE_CORRECTIONS_SQL,
    form101.f101_v2_total_check: form101_sql.UNBALANCED_TOTALS_SQL,
    form101.f101_account_detail: form101_sql.ACCOUNT_DETAIL_SQL,
    form101.f101_rollup: form101_sql.SUBTOTALS_SQL,
    form101.f101_period_change: form101_sql.PERIOD_CHANGE_SQL,
    form101.f101_restatement_bridge: plans_sql.REPORT_BRIDGE_SQL,
    form101.f101_rules_compared: form101_sql.RULE_DIFFERENCES_SQL,
    form101.ledger_of_account: form101_sql.CHART_MAPPING_SQL,
    controls.load_stats: controls_sql.TABLE_PROFILES_SQL,
    controls.account_version_audit: controls_sql.ACCOUNT_VERSION_ISSUES_SQL,
    controls.rate_version_audit: controls_sql.RATE_VERSION_ISSUES_SQL,
    controls.account_history_compaction: controls_sql.COMPACTED_HISTORY_SQL,
    controls.orphan_postings: controls_sql.ORPHAN_LEGS_SQL,
    controls.rate_fallback_exposure: controls_sql.DEFAULT_RATE_TURNOVER_SQL,
    controls.opening_balance_exceptions: controls_sql.OPENING_EXCEPTIONS_SQL,
    controls.balance_reconciliation: controls_sql.BALANCE_BREAKS_SQL,
    controls.double_entry_check: controls_sql.DOUBLE_ENTRY_SQL,
    controls.duplicate_postings: controls_sql.DUPLICATE_POSTINGS_SQL,
    controls.reversal_matching: controls_sql.REVERSALS_SQL,
    controls.unusual_postings: controls_sql.OUTLIER_DEBITS_SQL,
    controls.audit_sample: controls_sql.MONETARY_UNIT_SAMPLE_SQL,
    controls.posting_arrival_lag: controls_sql.ARRIVAL_LAGS_SQL,
    reports.trial_balance_daily: reports_sql.TRIAL_BALANCE_SQL,
    reports.currency_position: reports_sql.CURRENCY_POSITIONS_SQL,
    reports.fx_revaluation: reports_sql.REVALUATION_SQL,
    reports.average_daily_balance: reports_sql.AVERAGE_BALANCES_SQL,
    reports.negative_balance_spells: reports_sql.NEGATIVE_BALANCE_PERIODS_SQL,
    reports.balance_ageing: reports_sql.AGED_BALANCES_SQL,
    reports.balance_rules_compared: reports_sql.BALANCE_RULES_SQL,
    reports.turnover_by_period: reports_sql.MONTHLY_TURNOVER_SQL,
    reports.turnover_rules_compared: reports_sql.TURNOVER_RULES_SQL,
    reports.top_accounts_by_turnover: reports_sql.TOP_ACCOUNTS_SQL,
    reports.ledger_correspondence: reports_sql.CORRESPONDENCE_SQL,
    reports.account_statement: reports_sql.STATEMENTS_SQL,
    reports.dormant_accounts: reports_sql.DORMANT_ACCOUNTS_SQL,
    streaming.stream_posting_ingest: streaming_sql.INGESTED_POSTINGS_SQL,
    streaming.stream_account_upsert: ingest_sql.LOADED_ACCOUNTS_SQL,
    streaming.stream_turnover: streaming_sql.ALL_TURNOVER_SQL,
    streaming.stream_live_balances: streaming_sql.LIVE_BALANCES_SQL,
    streaming.stream_resent_postings: streaming_sql.BURSTS_SQL,
    streaming.stream_hourly_intake: streaming_sql.HOURLY_INTAKE_SQL,
    streaming.stream_step_status: streaming_sql.STEP_BOARD_SQL,
    analytics.account_clusters: analytics_sql.CLUSTERS_SQL,
    analytics.account_flow_rank: analytics_sql.FLOW_RANKS_SQL,
    analytics.funds_trace: analytics_sql.PAYMENT_TRACE_SQL,
    analytics.approx_busiest_accounts: analytics_sql.BUSIEST_ACCOUNTS_SQL,
}

pytestmark = [
    pytest.mark.side_by_side,
    pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY),
]


def test_matches_sql_on_sample_data(spark, samples, query):
    data_dir = str(samples / "sf0.001")
    assert_equals_sql(query(spark, data_dir), data_dir, REFERENCE_SQL_BY_QUERY[query])


def test_matches_sql_on_edge_cases_without_broadcast_joins(
    shuffling_spark, awkward_folder, query
):
    assert_equals_sql(
        query(shuffling_spark, awkward_folder),
        awkward_folder,
        REFERENCE_SQL_BY_QUERY[query],
    )


def test_matches_sql_on_empty_tables(spark, empty_folder, query):
    assert_equals_sql(
        query(spark, empty_folder), empty_folder, REFERENCE_SQL_BY_QUERY[query]
    )
