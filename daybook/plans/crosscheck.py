"""DuckDB reference queries for the daily job and log reports, used in tests to validate the Spark results."""

from collections.abc import Collection

from daybook.form101.crosscheck import REPORT_SQL
from daybook.ingest.crosscheck import DETAIL_LOADS
from daybook.marts.crosscheck import MONTH_BALANCES_SQL, MONTH_TURNOVER_SQL
from daybook.schemas import FORM101_AMOUNTS

_LOAD_SQL_BY_TABLE = {
    layout.table.name: statement for _, layout, statement in DETAIL_LOADS
}
_TABLE_BY_LOAD_STEP = {
    "load_balances": "ft_balance_f",
    "load_postings": "ft_posting_f",
    "load_accounts": "md_account_d",
    "load_exchange_rates": "md_exchange_rate_d",
    "load_ledger_accounts": "md_ledger_account_s",
}


def _with_loaded_tables(
    statement: str, tables: Collection[str] = _LOAD_SQL_BY_TABLE
) -> str:
    """Wrap ``statement`` in CTEs that shadow the given detail tables with their post-load state."""
    load_ctes = ", ".join(
        f"loaded_{name} AS MATERIALIZED ({_LOAD_SQL_BY_TABLE[name]})" for name in tables
    )
    alias_ctes = ", ".join(f"{name} AS (FROM loaded_{name})" for name in tables)
    return (
        f"WITH {load_ctes} FROM (WITH {alias_ctes} FROM ({statement}))"
        if tables
        else statement
    )


def _report_state_cte(step: int) -> str:
    return f"""state_{step} AS MATERIALIZED (
    SELECT chapter, ledger_account, characteristic, unnest({FORM101_AMOUNTS}) AS measure,
           unnest([{", ".join(FORM101_AMOUNTS)}]) AS amount
    FROM ({_with_loaded_tables(REPORT_SQL, list(_TABLE_BY_LOAD_STEP.values())[:step])}))"""


def _bridge_step_sql(step: int, cause: str) -> str:
    return f"""
    SELECT {step} AS step, '{cause}' AS cause, chapter, ledger_account, characteristic, measure,
           coalesce(b.amount, 0) AS value_before, coalesce(a.amount, 0) AS value_after,
           (value_after - value_before)::DECIMAL(38,8) AS difference
    FROM state_{step - 1} b FULL JOIN state_{step} a USING (chapter, ledger_account, characteristic, measure)
    WHERE difference <> 0"""


def _control_totals_sql(
    table_name: str, amount_expr: str = "0", subquery: str | None = None
) -> str:
    return f"""
    SELECT '{table_name}' AS table_name, count(*) AS row_count, coalesce(sum({amount_expr}), 0)::DECIMAL(38,8) AS control_total
    FROM {f"({subquery})" if subquery else table_name}"""


REPORT_FROM_FILES_SQL = _with_loaded_tables(REPORT_SQL)

REPORT_BRIDGE_SQL = f"""
WITH {", ".join(map(_report_state_cte, range(len(_TABLE_BY_LOAD_STEP) + 1)))}
{" UNION ALL ".join(_bridge_step_sql(step, cause) for step, cause in enumerate(_TABLE_BY_LOAD_STEP, 1))}"""

CONTROL_TOTALS_SQL = _with_loaded_tables(
    " UNION ALL ".join(
        [
            _control_totals_sql("ft_posting_f", "credit_amount"),
            _control_totals_sql("ft_balance_f", "balance_out"),
            _control_totals_sql("md_account_d"),
            _control_totals_sql("md_currency_d"),
            _control_totals_sql("md_exchange_rate_d", "reduced_cource"),
            _control_totals_sql("md_ledger_account_s"),
            _control_totals_sql(
                "dm_account_turnover_f", "credit_amount_rub", MONTH_TURNOVER_SQL
            ),
            _control_totals_sql(
                "dm_account_balance_f", "balance_out_rub", MONTH_BALANCES_SQL
            ),
            _control_totals_sql("dm_f101_round_f", "balance_out_total", REPORT_SQL),
        ]
    )
)

_ATTEMPTS_CTE = """attempts AS (
    SELECT *, lower(event_status) AS status, nullif(error_message, 'None') AS error
    FROM (SELECT DISTINCT * FROM etl_log)
)"""

RUN_SUMMARIES_SQL = f"""
WITH {_ATTEMPTS_CTE}
SELECT run_id, min(execution_datetime) AS started_at, max(event_datetime) AS ended_at,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS seconds, count(*) AS attempts,
       count(*) FILTER (status IN ('failed', 'up_for_retry')) AS failed_attempts,
       count(DISTINCT event_name) FILTER (status = 'success') AS steps_done,
       coalesce(sum(row_count) FILTER (status = 'success'), 0)::BIGINT AS rows_handled,
       CASE WHEN bool_or(status = 'success' AND event_name = 'run_finished') THEN 'finished'
            WHEN bool_or(status = 'failed') THEN 'failed' ELSE 'open' END AS outcome
FROM attempts GROUP BY run_id"""

STEP_SUMMARIES_SQL = f"""
WITH {_ATTEMPTS_CTE}, described AS (
    SELECT event_name, date_trunc('month', execution_datetime)::DATE AS month_start,
           status IN ('failed', 'up_for_retry') AS went_wrong,
           if(status = 'success' AND event_datetime >= execution_datetime,
              (epoch_us(event_datetime) - epoch_us(execution_datetime)) / 1e6, NULL) AS seconds,
           if(went_wrong, regexp_replace(split_part(error, chr(10), 1), '[0-9]+', '#', 'g'), NULL) AS kind, error
    FROM attempts
), counted AS (
    SELECT *, count(error) OVER (PARTITION BY event_name, month_start, kind) AS occurrences FROM described
)
SELECT event_name, month_start, count(*) AS attempts, count(*) FILTER (went_wrong) AS failures,
       list(seconds ORDER BY seconds NULLS LAST)[(count(seconds) + 1) // 2] AS median_seconds,
       list(seconds ORDER BY seconds NULLS LAST)[(95 * count(seconds) + 99) // 100] AS p95_seconds,
       first(kind ORDER BY occurrences DESC, kind) FILTER (went_wrong AND error IS NOT NULL) AS top_error
FROM counted GROUP BY event_name, month_start"""

PENDING_STEPS_SQL = f"""
WITH {_ATTEMPTS_CTE}, steps(stage, event_name) AS (
    VALUES (1, 'run_started'), (2, 'prepare_tables'), (3, 'load_balances'), (3, 'load_postings'), (3, 'load_accounts'),
           (3, 'load_currencies'), (3, 'load_rates'), (3, 'load_ledger'), (4, 'open_balances'), (5, 'fill_turnover'),
           (6, 'fill_balances'), (7, 'fill_f101'), (8, 'export_f101'), (9, 'run_finished')
), done AS (
    SELECT run_id, event_name FROM attempts WHERE status = 'success'
), pending AS (
    SELECT run_id, event_name
    FROM (FROM (SELECT run_id FROM attempts EXCEPT SELECT run_id FROM done WHERE event_name = 'run_finished'), steps)
    ANTI JOIN done USING (run_id, event_name)
    QUALIFY stage = min(stage) OVER (PARTITION BY run_id)
)
SELECT run_id, event_name, count(event_datetime) AS attempts, greatest(3 - count(event_datetime), 0) AS attempts_left,
       last(error ORDER BY event_datetime, error) FILTER (error IS NOT NULL) AS last_error
FROM pending LEFT JOIN attempts USING (run_id, event_name) GROUP BY run_id, event_name"""
