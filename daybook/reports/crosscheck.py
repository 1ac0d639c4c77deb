"""DuckDB reference queries for the reports, used in tests to validate the Spark results."""

from daybook.marts.crosscheck import (
    JANUARY_FILTER,
    LEGS_SQL,
    VALUED_POSTINGS_JOIN_SQL,
    balances_sql,
    as_of_sql,
    legacy_turnover_sql,
    rate,
    roubles_sql,
    turnover,
    version,
)

_MONTH_BALANCES_SQL = f"(FROM {balances_sql()} WHERE on_date {JANUARY_FILTER})"

TRIAL_BALANCE_SQL = f"""
SELECT on_date, left(b.account_number, 5) AS ledger_account, char_type AS characteristic, count(*) AS accounts,
       coalesce(sum(debet_amount_rub), 0)::DECIMAL(23,8) AS debit_rub,
       coalesce(sum(credit_amount_rub), 0)::DECIMAL(23,8) AS credit_rub,
       coalesce(sum(balance_out_rub), 0)::DECIMAL(23,8) AS balance_rub
FROM {_MONTH_BALANCES_SQL} b LEFT JOIN {turnover()} t USING (on_date, account_rk) GROUP BY ALL"""

CURRENCY_POSITIONS_SQL = f"""
WITH positions AS (
    SELECT on_date, currency_rk,
           coalesce(sum(balance_out) FILTER (char_type = 'А'), 0)::DECIMAL(23,8) AS assets,
           coalesce(sum(balance_out) FILTER (char_type = 'П'), 0)::DECIMAL(23,8) AS liabilities
    FROM {_MONTH_BALANCES_SQL} WHERE balance_out IS NOT NULL GROUP BY ALL
)
SELECT on_date, p.currency_rk, code_iso_char, assets, liabilities,
       (assets - liabilities)::DECIMAL(23,8) AS net_position,
       ({roubles_sql("assets - liabilities")})::DECIMAL(23,8) AS net_position_rub
FROM positions p
LEFT JOIN {as_of_sql("md_currency_d", "currency_rk", "p.currency_rk", "p.on_date")} c ON true
LEFT JOIN {rate("p.currency_rk", "p.on_date")} r ON true"""

REVALUATION_SQL = f"""
SELECT account_rk, b.currency_rk, balance_out, balance_out_rub AS booked_rub,
       coalesce(r.reduced_cource, 1)::DECIMAL(18,8) AS rate, ({roubles_sql("balance_out")})::DECIMAL(23,8) AS revalued_rub,
       (revalued_rub - booked_rub)::DECIMAL(23,8) AS difference
FROM {_MONTH_BALANCES_SQL} b LEFT JOIN {rate("b.currency_rk", "b.on_date")} r ON true
WHERE on_date = DATE '2018-01-31' AND balance_out IS NOT NULL AND currency_code NOT IN ('810', '643')"""

AVERAGE_BALANCES_SQL = f"""
SELECT account_rk, count(*) AS days, sum(balance_out_rub)::DOUBLE / 31 AS average_rub,
       min(balance_out_rub) AS lowest_rub, first(on_date ORDER BY balance_out_rub, on_date) AS lowest_on,
       max(balance_out_rub) AS highest_rub, first(on_date ORDER BY balance_out_rub DESC, on_date) AS highest_on
FROM {_MONTH_BALANCES_SQL} WHERE balance_out_rub IS NOT NULL GROUP BY account_rk"""

NEGATIVE_BALANCE_PERIODS_SQL = f"""
WITH negative AS (
    SELECT *, on_date - (row_number() OVER (PARTITION BY account_rk ORDER BY on_date))::INTEGER AS island
    FROM {_MONTH_BALANCES_SQL} WHERE balance_out < 0
)
SELECT account_rk, min(on_date) AS first_day, max(on_date) AS last_day, count(*) AS days,
       min(balance_out) AS lowest_balance, first(on_date ORDER BY balance_out, on_date) AS lowest_on,
       max(on_date) = DATE '2018-01-31' AS still_open
FROM negative GROUP BY account_rk, island"""

BALANCE_RULES_SQL = f"""
WITH described AS (
    SELECT account_rk, arg_max(account_number, data_actual_date) AS account_number, DATE '2018-01-31' AS on_date
    FROM {_MONTH_BALANCES_SQL} GROUP BY account_rk
)
SELECT account_rk, d.account_number, coalesce(w.balance_out_rub, 0) AS written_rub,
       coalesce(c.balance_out_rub, 0) AS coded_rub, (coded_rub - written_rub)::DECIMAL(38,8) AS difference
FROM described d
LEFT JOIN {balances_sql()} w USING (account_rk, on_date)
LEFT JOIN {balances_sql(legacy_turnover_sql())} c USING (account_rk, on_date)
WHERE difference <> 0"""

MONTHLY_TURNOVER_SQL = f"""
SELECT account_rk, date_trunc('month', on_date)::DATE AS from_date, last_day(on_date) AS to_date,
       last_day(on_date) + 1 AS report_date, count(*) AS active_days,
       sum(credit_amount)::DECIMAL(23,8) AS credit_amount, sum(credit_amount_rub)::DECIMAL(23,8) AS credit_amount_rub,
       sum(debet_amount)::DECIMAL(23,8) AS debet_amount, sum(debet_amount_rub)::DECIMAL(23,8) AS debet_amount_rub
FROM {turnover("IS NOT NULL")} GROUP BY ALL"""

TURNOVER_RULES_SQL = f"""
SELECT account_rk, count(w.credit_amount) AS written_days, count(c.credit_amount) AS coded_days,
       count(*) FILTER ((w.credit_amount, w.credit_amount_rub, w.debet_amount, w.debet_amount_rub)
           IS DISTINCT FROM (c.credit_amount, c.credit_amount_rub, c.debet_amount, c.debet_amount_rub)
       ) AS differing_days,
       coalesce(sum(w.credit_amount_rub), 0)::DECIMAL(23,8) AS written_credit_rub,
       coalesce(sum(c.credit_amount_rub), 0)::DECIMAL(23,8) AS coded_credit_rub,
       coalesce(sum(w.debet_amount_rub), 0)::DECIMAL(23,8) AS written_debit_rub,
       coalesce(sum(c.debet_amount_rub), 0)::DECIMAL(23,8) AS coded_debit_rub
FROM {turnover()} w FULL JOIN {legacy_turnover_sql()} c USING (on_date, account_rk) GROUP BY account_rk"""

TOP_ACCOUNTS_SQL = f"""
WITH sums AS (
    SELECT left(account_number, 5) AS ledger_account, account_rk,
           sum(credit_amount_rub + debet_amount_rub)::DECIMAL(23,8) AS turnover_rub
    FROM {turnover()} GROUP BY ALL HAVING turnover_rub > 0
)
SELECT ledger_account,
       (row_number() OVER (PARTITION BY ledger_account ORDER BY turnover_rub DESC, account_rk))::INTEGER AS place,
       account_rk, turnover_rub,
       turnover_rub::DOUBLE / (sum(turnover_rub) OVER (PARTITION BY ledger_account))::DOUBLE AS share
FROM sums QUALIFY place <= 10"""

CORRESPONDENCE_SQL = f"""
SELECT date_trunc('month', oper_date)::DATE AS from_date,
       coalesce(left(d.account_number, 5), '?') AS debit_ledger,
       coalesce(left(c.account_number, 5), '?') AS credit_ledger,
       count(*) AS postings,
       coalesce(sum({roubles_sql("debet_amount", "dr.reduced_cource")}) FILTER (d.account_rk IS NOT NULL), 0)
           ::DECIMAL(23,8) AS debit_rub,
       coalesce(sum({roubles_sql("credit_amount", "cr.reduced_cource")}) FILTER (c.account_rk IS NOT NULL), 0)
           ::DECIMAL(23,8) AS credit_rub
FROM {VALUED_POSTINGS_JOIN_SQL} GROUP BY ALL"""

STATEMENTS_SQL = f"""
WITH mart AS MATERIALIZED {balances_sql()}, entries AS (
    SELECT l.account_rk, oper_date, side, counter_account_rk, coalesce(l.amount, 0) AS amount, today.char_type,
           coalesce(eve.balance_out, 0) AS brought_forward,
           row_number() OVER (PARTITION BY l.account_rk
               ORDER BY oper_date, received_at NULLS LAST, side, counter_account_rk, coalesce(l.amount, 0)) AS entry_no
    FROM {LEGS_SQL} l
    JOIN mart today ON today.account_rk = l.account_rk AND today.on_date = oper_date
    LEFT JOIN mart eve ON eve.account_rk = l.account_rk AND eve.on_date = oper_date - 1
    WHERE oper_date {JANUARY_FILTER}
)
SELECT account_rk, entry_no, oper_date, side, counter_account_rk, amount,
       (brought_forward + sum(amount::DECIMAL(20,2) * if(side = 'debit', 1, -1)::TINYINT
                              * CASE char_type WHEN 'А' THEN 1 WHEN 'П' THEN -1 END::TINYINT)
           OVER (PARTITION BY account_rk, oper_date ORDER BY entry_no))::DECIMAL(23,8) AS running_balance
FROM entries"""

DORMANT_ACCOUNTS_SQL = f"""
WITH legs AS {LEGS_SQL}, established AS (
    SELECT account_rk, DATE '2018-02-28' AS day FROM md_account_d
    GROUP BY account_rk HAVING min(data_actual_date) <= DATE '2017-12-31'
)
SELECT a.account_rk, account_number, currency_code,
       (SELECT max(oper_date) FROM legs l WHERE l.account_rk = a.account_rk AND oper_date < DATE '2017-12-31')
           AS last_posting_date,
       (SELECT balance_out FROM ft_balance_f b WHERE b.account_rk = a.account_rk AND on_date <= day
        ORDER BY on_date DESC LIMIT 1) AS last_balance
FROM established a JOIN {version("a.account_rk", "a.day")} v ON true
WHERE a.account_rk NOT IN (
    SELECT account_rk FROM legs WHERE oper_date BETWEEN DATE '2017-12-31' AND DATE '2018-02-28'
)"""

AGED_BALANCES_SQL = f"""
WITH days AS MATERIALIZED {_MONTH_BALANCES_SQL}, closing AS (
    SELECT account_rk, balance_out AS closing_balance FROM days WHERE on_date = DATE '2018-01-31' AND balance_out > 0
), sides AS (
    SELECT account_rk, on_date, if(char_type = 'А', debet_amount, credit_amount) AS raising,
           if(char_type = 'А', credit_amount, debet_amount) AS lowering
    FROM days JOIN {turnover()} t USING (on_date, account_rk) WHERE char_type IN ('А', 'П')
), inflows AS (
    SELECT account_rk, on_date, if(raising > 0, raising, 0) + if(lowering < 0, abs(lowering), 0) AS inflow FROM sides
    UNION ALL SELECT account_rk, DATE '2017-12-31', closing_balance FROM closing
), covering AS (
    SELECT *, (SELECT coalesce(sum(l.inflow), 0) FROM inflows l
               WHERE l.account_rk = i.account_rk AND l.on_date > i.on_date) AS later
    FROM inflows i
)
SELECT account_rk, on_date AS origin_date, (DATE '2018-01-31' - on_date)::INTEGER AS age_days,
       least(inflow, greatest(closing_balance - later, 0))::DECIMAL(23,8) AS open_amount, closing_balance
FROM covering JOIN closing USING (account_rk) WHERE open_amount > 0"""
