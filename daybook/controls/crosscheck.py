"""Reference implementations of the controls in DuckDB SQL, used by the tests to verify the Spark jobs."""

from daybook import schemas
from daybook.ingest.crosscheck import POSTING_VALUE_COLUMNS
from daybook.marts.crosscheck import (
    LEGS_SQL,
    VALUED_POSTINGS_JOIN_SQL,
    rate,
    roubles_sql,
    version,
)
from daybook.schemas import TableSpec


def _build_profile_sql(spec: TableSpec, date_col: str) -> str:
    null_count_sql = " + ".join(f"count(*) - count({name})" for name in spec.columns)
    return f"""
    SELECT '{spec.name}' AS table_name, count(*) AS row_count,
           count(DISTINCT ({", ".join(spec.key) or POSTING_VALUE_COLUMNS})) AS distinct_keys,
           row_count - distinct_keys AS repeated_rows, {null_count_sql} AS null_cells,
           min({date_col}) AS first_date, max({date_col}) AS last_date
    FROM {spec.name}"""


def _build_version_issues_sql(table: str, key_col: str) -> str:
    return f"""
    WITH spans AS (
        SELECT {key_col}, data_actual_date AS first_day, coalesce(data_actual_end_date, DATE '9999-12-31') AS last_day
        FROM {table}
    ), reached AS (
        SELECT *, (SELECT max(e.last_day) FROM spans e
                   WHERE e.{key_col} = s.{key_col} AND e.first_day < s.first_day AND e.first_day <= e.last_day) AS reach
        FROM spans s
    )
    SELECT {key_col}, first_day AS data_actual_date,
           CASE WHEN last_day < first_day THEN 'inverted' WHEN first_day <= reach THEN 'overlap'
                WHEN first_day > reach + 1 THEN 'gap' END AS issue,
           CASE issue WHEN 'inverted' THEN first_day - last_day
               WHEN 'overlap' THEN least(last_day, reach) - first_day + 1
                ELSE first_day - reach - 1 END::INTEGER AS days
    FROM reached WHERE issue IS NOT NULL"""


TABLE_PROFILES_SQL = " UNION ALL ".join(
    [
        _build_profile_sql(schemas.POSTINGS, "oper_date"),
        _build_profile_sql(schemas.SOURCE_BALANCES, "on_date"),
        _build_profile_sql(schemas.ACCOUNTS, "data_actual_date"),
        _build_profile_sql(schemas.CURRENCIES, "data_actual_date"),
        _build_profile_sql(schemas.RATES, "data_actual_date"),
        _build_profile_sql(schemas.CHART_OF_ACCOUNTS, "start_date"),
    ]
)

ACCOUNT_VERSION_ISSUES_SQL = _build_version_issues_sql("md_account_d", "account_rk")

RATE_VERSION_ISSUES_SQL = f"""
SELECT *, (SELECT count(DISTINCT account_rk) FROM md_account_d a WHERE a.currency_rk = f.currency_rk) AS accounts
FROM ({_build_version_issues_sql("md_exchange_rate_d", "currency_rk")}) f"""

COMPACTED_HISTORY_SQL = f"""
WITH cuts AS (
    SELECT account_rk, data_actual_date AS day FROM md_account_d
    UNION SELECT account_rk, data_actual_end_date + 1 FROM md_account_d
), pieces AS (
    SELECT account_rk, day AS first_day, lead(day) OVER (PARTITION BY account_rk ORDER BY day) - 1 AS last_day FROM cuts
), described AS (
    SELECT p.*, account_number, char_type, currency_rk, currency_code,
           last_day - (sum(last_day - first_day + 1) OVER (
               PARTITION BY p.account_rk, account_number, char_type, currency_rk, currency_code ORDER BY first_day
           ))::INTEGER AS island
    FROM pieces p JOIN {version("p.account_rk", "p.first_day")} v ON true
)
SELECT min(first_day) AS data_actual_date, max(last_day) AS data_actual_end_date,
       account_rk, account_number, char_type, currency_rk, currency_code
FROM described GROUP BY account_rk, account_number, char_type, currency_rk, currency_code, island"""

ORPHAN_LEGS_SQL = f"""
SELECT account_rk, if(account_rk IN (SELECT account_rk FROM md_account_d), 'not_in_force', 'unknown') AS reason,
       count(*) FILTER (side = 'credit') AS credit_legs, count(*) FILTER (side = 'debit') AS debit_legs,
       coalesce(sum(amount) FILTER (side = 'credit'), 0) AS credit_amount,
       coalesce(sum(amount) FILTER (side = 'debit'), 0) AS debet_amount,
       min(oper_date) AS first_date, max(oper_date) AS last_date
FROM {LEGS_SQL} l
WHERE NOT EXISTS (
    FROM md_account_d a WHERE a.account_rk = l.account_rk AND oper_date BETWEEN data_actual_date
        AND data_actual_end_date
)
GROUP BY account_rk"""

DEFAULT_RATE_TURNOVER_SQL = f"""
WITH exposed AS (
    SELECT oper_date AS on_date, v.currency_rk, if(r.currency_rk IS NULL, 'missing', 'null_rate') AS reason,
           count(*) AS legs, count(DISTINCT l.account_rk) AS accounts, coalesce(sum(abs(amount)), 0) AS amount
    FROM {LEGS_SQL} l
    JOIN {version("l.account_rk", "l.oper_date")} v ON true
    LEFT JOIN {rate("v.currency_rk", "l.oper_date")} r ON true
    WHERE v.currency_code NOT IN ('810', '643') AND r.reduced_cource IS NULL GROUP BY ALL
)
SELECT *, (SELECT arg_max(reduced_cource, data_actual_date) FROM md_exchange_rate_d k
           WHERE k.currency_rk = e.currency_rk AND data_actual_date <= on_date AND reduced_cource IS NOT NULL
          ) AS last_known_rate
FROM exposed e"""

OPENING_EXCEPTIONS_SQL = f"""
FROM (
    SELECT b.account_rk,
           CASE WHEN b.account_rk NOT IN (SELECT account_rk FROM md_account_d) THEN 'unknown'
                WHEN v.account_rk IS NULL THEN 'not_in_force'
                WHEN v.char_type NOT IN ('А', 'П') THEN 'no_type'
                WHEN b.currency_rk IS DISTINCT FROM v.currency_rk THEN 'other_currency' END AS reason,
           b.currency_rk, v.currency_rk AS account_currency_rk, b.balance_out,
           ({roubles_sql("b.balance_out")})::DECIMAL(23,8) AS balance_out_rub
    FROM ft_balance_f b
    LEFT JOIN {version("b.account_rk", "b.on_date + 1")} v ON true
    LEFT JOIN {rate("b.currency_rk", "b.on_date")} r ON true
    WHERE b.on_date = DATE '2017-12-31' AND b.balance_out <> 0
) WHERE reason IS NOT NULL"""

BALANCE_BREAKS_SQL = f"""
WITH ends AS (
    SELECT account_rk, DATE '2017-12-31' AS day, o.balance_out AS opening, c.balance_out AS closing
    FROM (FROM ft_balance_f WHERE on_date = DATE '2017-11-30') o
    FULL JOIN (FROM ft_balance_f WHERE on_date = DATE '2017-12-31') c USING (account_rk)
), moved AS (
    SELECT account_rk, sum(amount) FILTER (side = 'debit') AS debits, sum(amount) FILTER (side = 'credit') AS credits
    FROM {LEGS_SQL} WHERE oper_date BETWEEN DATE '2017-12-01' AND DATE '2017-12-31' GROUP BY account_rk
), figures AS (
    SELECT e.account_rk, opening, coalesce(debits, 0) AS debit, coalesce(credits, 0) AS credit,
           CASE char_type WHEN 'А' THEN opening + debit - credit WHEN 'П' THEN opening - debit + credit END AS expected,
           closing, closing - expected AS difference
    FROM ends e LEFT JOIN moved m ON m.account_rk = e.account_rk LEFT JOIN {version("e.account_rk", "e.day")} v ON true
)
SELECT account_rk,
       CASE WHEN opening IS NULL THEN 'no_opening' WHEN closing IS NULL THEN 'no_closing'
            WHEN expected IS NULL THEN 'no_type' WHEN difference <> 0 THEN 'differs' END AS status,
       * EXCLUDE (account_rk)
FROM figures WHERE status IS NOT NULL"""

DOUBLE_ENTRY_SQL = f"""
WITH valued AS (
    SELECT oper_date, debet_amount, credit_amount, d.currency_rk = c.currency_rk AS one_currency,
           one_currency IS NOT NULL AND debet_amount IS NOT NULL AND credit_amount IS NOT NULL AS complete,
           {roubles_sql("debet_amount", "dr.reduced_cource")} AS debit,
           {roubles_sql("credit_amount", "cr.reduced_cource")} AS credit
    FROM {VALUED_POSTINGS_JOIN_SQL}
)
SELECT oper_date, count(*) AS postings, count(*) FILTER (NOT complete) AS incomplete,
       count(*) FILTER (complete AND one_currency AND debet_amount <> credit_amount) AS unequal,
       count(*) FILTER (complete AND NOT one_currency) AS cross_currency,
       coalesce(sum(debit) FILTER (complete), 0)::DECIMAL(23,8) AS debit_rub,
       coalesce(sum(credit) FILTER (complete), 0)::DECIMAL(23,8) AS credit_rub,
       (debit_rub - credit_rub)::DECIMAL(23,8) AS imbalance_rub
FROM valued GROUP BY oper_date"""

DUPLICATE_POSTINGS_SQL = f"""
SELECT {POSTING_VALUE_COLUMNS}, count(*) AS copies, count(DISTINCT received_at) AS arrivals,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM ft_posting_f GROUP BY ALL HAVING copies > 1"""

REVERSALS_SQL = """
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY debet_account_rk, credit_account_rk, debet_amount, credit_amount ORDER BY oper_date) AS pair_no
    FROM ft_posting_f WHERE debet_amount <> 0 AND credit_amount <> 0
)
SELECT l.debet_account_rk AS low_account_rk, l.credit_account_rk AS high_account_rk,
       l.debet_amount AS low_amount, l.credit_amount AS high_amount, l.pair_no,
       l.oper_date AS low_debited_on, h.oper_date AS high_debited_on
FROM numbered l JOIN numbered h
  ON h.debet_account_rk = l.credit_account_rk AND h.credit_account_rk = l.debet_account_rk
 AND h.debet_amount = l.credit_amount AND h.credit_amount = l.debet_amount AND h.pair_no = l.pair_no
WHERE l.debet_account_rk < l.credit_account_rk AND abs(l.oper_date - h.oper_date) <= 5"""

OUTLIER_DEBITS_SQL = """
WITH debits AS (FROM ft_posting_f WHERE debet_amount > 0), usual AS (
    SELECT debet_account_rk, count(*) AS debit_count,
           list(debet_amount ORDER BY debet_amount)[(count(*) + 1) // 2] AS median_amount
    FROM debits GROUP BY debet_account_rk
)
SELECT oper_date, debet_account_rk, credit_account_rk, debet_amount, median_amount, debit_count
FROM debits JOIN usual USING (debet_account_rk)
WHERE debit_count >= 20 AND debet_amount > 20 * median_amount::DECIMAL(22,2)"""

MONETARY_UNIT_SAMPLE_SQL = f"""
WITH debits AS (
    SELECT p.*, ({roubles_sql("debet_amount", "dr.reduced_cource")})::DECIMAL(23,8) AS amount_rub
    FROM {VALUED_POSTINGS_JOIN_SQL} WHERE d.account_rk IS NOT NULL
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY oper_date, debet_account_rk, credit_account_rk, debet_amount) AS sequence_no
    FROM debits WHERE amount_rub > 0
)
SELECT sequence_no, oper_date, debet_account_rk, credit_account_rk, amount_rub,
       sum(amount_rub) OVER (ORDER BY sequence_no) AS cumulative_rub,
       (floor(cumulative_rub)::HUGEINT // 1000000 - floor(cumulative_rub - amount_rub)::HUGEINT // 1000000)::BIGINT
           AS hits
FROM numbered QUALIFY hits > 0"""

ARRIVAL_LAGS_SQL = """
SELECT oper_date, count(*) AS postings, count(*) - count(lag) AS no_time, count(*) FILTER (lag < 0) AS early,
       count(*) FILTER (lag = 0) AS same_day, count(*) FILTER (lag BETWEEN 1 AND 3) AS within_3_days,
       count(*) FILTER (lag > 3) AS later, max(lag) AS max_lag,
       list(lag ORDER BY lag NULLS LAST)[(99 * count(lag) + 99) // 100] AS days_to_99
FROM (SELECT oper_date, (received_at::DATE - oper_date)::INTEGER AS lag FROM ft_posting_f) GROUP BY oper_date"""
