"""DuckDB batch queries for the expected final output of the streaming jobs. Tests compare Spark results to these."""

from daybook.ingest.crosscheck import POSTING_DELIVERY_CTES, POSTING_VALUE_COLUMNS
from daybook.marts.crosscheck import LEGS_SQL, TURNOVER_COLUMNS, turnover, version

INGESTED_POSTINGS_SQL = f"WITH {POSTING_DELIVERY_CTES} SELECT file_name, line_no, {POSTING_VALUE_COLUMNS} FROM new_accepted"

ALL_TURNOVER_SQL = f"SELECT {TURNOVER_COLUMNS} FROM {turnover('IS NOT NULL')}"

LIVE_BALANCES_SQL = f"""
SELECT account_rk, coalesce(sum(change), 0)::DECIMAL(38,2) AS balance, count(oper_date) AS legs,
       max(oper_date) AS last_oper_date
FROM (
    SELECT l.account_rk, if((char_type = 'А') = (side = 'debit'), amount, -amount) AS change, oper_date
    FROM {LEGS_SQL} l JOIN {version("l.account_rk", "l.oper_date")} v ON true
    WHERE oper_date >= DATE '2018-01-01' AND char_type IN ('А', 'П')
    UNION ALL
    SELECT account_rk, balance_out, NULL FROM ft_balance_f WHERE on_date = DATE '2017-12-31'
) GROUP BY account_rk"""

BURSTS_SQL = f"""
WITH arrivals AS (
    SELECT {POSTING_VALUE_COLUMNS}, received_at, count(*) AS copies FROM ft_posting_f
    WHERE received_at IS NOT NULL GROUP BY ALL
), marked AS (
    SELECT *, received_at > lag(received_at) OVER (PARTITION BY {POSTING_VALUE_COLUMNS} ORDER BY received_at) + INTERVAL 2 HOUR
        AS after_pause
    FROM arrivals
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY {POSTING_VALUE_COLUMNS} ORDER BY received_at) AS burst
    FROM marked
)
SELECT {POSTING_VALUE_COLUMNS}, min(received_at) AS first_received, max(received_at) AS last_received,
       sum(copies)::BIGINT AS copies
FROM numbered GROUP BY {POSTING_VALUE_COLUMNS}, burst"""

HOURLY_INTAKE_SQL = f"""
SELECT date_trunc('hour', received_at) AS window_start, coalesce(v.currency_code, '?') AS currency_code,
       count(*) AS postings, count(*) FILTER (oper_date < received_at::DATE) AS back_dated,
       coalesce(sum(debet_amount), 0) AS debet_amount
FROM ft_posting_f p LEFT JOIN {version("p.debet_account_rk", "p.oper_date")} v ON true
WHERE received_at IS NOT NULL GROUP BY ALL"""

STEP_BOARD_SQL = """
SELECT run_id, event_name, count(DISTINCT execution_datetime) OVER step AS attempts,
       min(execution_datetime) OVER step AS first_started, event_datetime AS last_ended, lower(event_status) AS status
FROM etl_log WINDOW step AS (PARTITION BY run_id, event_name)
QUALIFY row_number() OVER (step ORDER BY execution_datetime DESC, event_datetime DESC, status DESC NULLS LAST) = 1"""
