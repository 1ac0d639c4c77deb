"""Reference DuckDB SQL for the marts, used by the tests to validate the Spark jobs.

The queries implement the business rules literally, joining on either side of a posting and computing
balances one day at a time. They share none of the optimisations of the jobs under test.
"""

from daybook.ingest.crosscheck import (
    LOADED_ACCOUNTS_SQL,
    LOADED_POSTINGS_SQL,
    LOADED_RATES_SQL,
)

JANUARY_FILTER = "BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'"
TURNOVER_COLUMNS = "on_date, account_rk, credit_amount, credit_amount_rub, debet_amount, debet_amount_rub"
BALANCE_COLUMNS = "on_date, account_rk, balance_out, balance_out_rub"

LEGS_SQL = """(
    SELECT oper_date, received_at, 'credit' AS side, credit_account_rk AS account_rk,
           debet_account_rk AS counter_account_rk, credit_amount AS amount
    FROM ft_posting_f
    UNION ALL
    SELECT oper_date, received_at, 'debit', debet_account_rk, credit_account_rk, debet_amount FROM ft_posting_f
)"""


def as_of_sql(table: str, key: str, value: str, day: str) -> str:
    """Build a lateral subquery selecting the row of ``table`` effective on ``day`` for ``key = value``."""
    return f"""LATERAL (
        SELECT * FROM {table} candidate
        WHERE candidate.{key} = {value} AND candidate.data_actual_date <= {day}
          AND (candidate.data_actual_end_date IS NULL OR candidate.data_actual_end_date >= {day})
        ORDER BY candidate.data_actual_date DESC LIMIT 1)"""


def version(account: str, day: str) -> str:
    return as_of_sql("md_account_d", "account_rk", account, day)


def rate(currency: str, day: str, rates: str = "md_exchange_rate_d") -> str:
    return as_of_sql(rates, "currency_rk", currency, day)


def roubles_sql(amount_expr: str, rate_expr: str = "r.reduced_cource") -> str:
    """Build an exact decimal conversion to roubles, treating a null rate as 1."""
    return f"({amount_expr})::DECIMAL(20,2) * coalesce({rate_expr}, 1)"


def turnover(
    date_filter: str = JANUARY_FILTER,
    postings: str = "ft_posting_f",
    rates: str = "md_exchange_rate_d",
) -> str:
    return f"""(
    SELECT s.on_date, s.account_rk, v.account_number, v.currency_rk, coalesce(r.reduced_cource, 1) AS rate,
           credit::DECIMAL(23,8) AS credit_amount, ({roubles_sql("credit")})::DECIMAL(23,8) AS credit_amount_rub,
           debit::DECIMAL(23,8) AS debet_amount, ({roubles_sql("debit")})::DECIMAL(23,8) AS debet_amount_rub
    FROM (
        SELECT oper_date AS on_date, account_rk,
               coalesce(sum(credit_amount) FILTER (account_rk = credit_account_rk), 0) AS credit,
               coalesce(sum(debet_amount) FILTER (account_rk = debet_account_rk), 0) AS debit
        FROM (SELECT *, unnest(list_distinct([credit_account_rk, debet_account_rk])) AS account_rk FROM {postings})
        WHERE oper_date {date_filter} GROUP BY ALL
    ) s
    JOIN {version("s.account_rk", "s.on_date")} v ON true
    LEFT JOIN {rate("v.currency_rk", "s.on_date", rates)} r ON true)"""


def legacy_turnover_sql(date_filter: str = JANUARY_FILTER) -> str:
    return f"""(
    SELECT p.oper_date AS on_date, a.account_rk,
           coalesce(sum(credit_amount), 0)::DECIMAL(23,8) AS credit_amount,
           coalesce(sum({roubles_sql("credit_amount")}), 0)::DECIMAL(23,8) AS credit_amount_rub,
           coalesce(sum(debet_amount), 0)::DECIMAL(23,8) AS debet_amount,
           coalesce(sum({roubles_sql("debet_amount")}), 0)::DECIMAL(23,8) AS debet_amount_rub
    FROM (SELECT *, unnest(list_distinct([credit_account_rk, debet_account_rk])) AS account_rk FROM ft_posting_f) p
    JOIN md_account_d a USING (account_rk)
    LEFT JOIN md_exchange_rate_d r ON r.currency_rk = a.currency_rk
         AND p.oper_date BETWEEN r.data_actual_date AND coalesce(r.data_actual_end_date, DATE '9999-12-31')
    WHERE p.oper_date {date_filter} GROUP BY ALL)"""


OPENING_BALANCES_SQL = f"""
SELECT b.on_date, b.account_rk, b.balance_out::DECIMAL(23,8) AS balance_out,
       ({roubles_sql("b.balance_out")})::DECIMAL(23,8) AS balance_out_rub
FROM ft_balance_f b LEFT JOIN {rate("b.currency_rk", "b.on_date")} r ON true
WHERE b.on_date = DATE '2017-12-31'"""


def balances_sql(turnover_sql: str = turnover(), last_day: str = "2018-01-31") -> str:
    """Build the balance mart query from the opening day on, including the effective account version's attributes."""

    def closing_balance_sql(suffix: str) -> str:
        net_debit = f"(coalesce(t.debet_amount{suffix}, 0) - coalesce(t.credit_amount{suffix}, 0))"
        sign = "CASE v.char_type WHEN 'А' THEN 1 WHEN 'П' THEN -1 END"
        return f"(coalesce(b.balance_out{suffix}, 0) + {sign} * {net_debit})::DECIMAL(23,8)"

    return f"""(
    WITH RECURSIVE moves AS MATERIALIZED {turnover_sql}, opening AS ({OPENING_BALANCES_SQL}),
    versions_by_day AS MATERIALIZED (
        SELECT day::DATE AS on_date, a.*
        FROM generate_series(DATE '2018-01-01', DATE '{last_day}', INTERVAL 1 DAY) days(day)
        JOIN md_account_d a ON day BETWEEN data_actual_date AND data_actual_end_date
        QUALIFY row_number() OVER (PARTITION BY account_rk, day ORDER BY data_actual_date DESC) = 1
    ), day_by_day AS (
        SELECT DATE '2017-12-31' AS on_date, account_rk, balance_out, balance_out_rub
        FROM (SELECT DISTINCT account_rk FROM md_account_d) LEFT JOIN opening USING (account_rk)
        UNION ALL
        SELECT b.on_date + 1, b.account_rk, {closing_balance_sql("")}, {closing_balance_sql("_rub")}
        FROM day_by_day b
        LEFT JOIN versions_by_day v ON v.account_rk = b.account_rk AND v.on_date = b.on_date + 1
        LEFT JOIN moves t ON t.account_rk = b.account_rk AND t.on_date = b.on_date + 1
        WHERE b.on_date < DATE '{last_day}'
    )
    FROM day_by_day JOIN versions_by_day USING (on_date, account_rk) UNION ALL BY NAME FROM opening)"""


_MID_MONTH_FILTER = "= DATE '2018-01-15'"
_RECALCULATED_DAYS_FILTER = "BETWEEN DATE '2018-01-05' AND DATE '2018-01-09'"
_ON_TIME_POSTINGS_SQL = "(FROM ft_posting_f WHERE received_at IS NULL OR received_at < TIMESTAMP '2018-02-01 00:00:00')"

DAY_TURNOVER_SQL = f"SELECT {TURNOVER_COLUMNS} FROM {turnover(_MID_MONTH_FILTER)}"
MONTH_TURNOVER_SQL = f"SELECT {TURNOVER_COLUMNS} FROM {turnover()}"
LEGACY_DAY_TURNOVER_SQL = (
    f"SELECT {TURNOVER_COLUMNS} FROM {legacy_turnover_sql(_MID_MONTH_FILTER)}"
)
LEGACY_MONTH_TURNOVER_SQL = f"SELECT {TURNOVER_COLUMNS} FROM {legacy_turnover_sql()}"

RECALCULATED_TURNOVER_SQL = f"""
SELECT {TURNOVER_COLUMNS} FROM {turnover()} WHERE on_date NOT {_RECALCULATED_DAYS_FILTER}
UNION ALL
SELECT {TURNOVER_COLUMNS} FROM {turnover(_RECALCULATED_DAYS_FILTER, f"({LOADED_POSTINGS_SQL})")}"""

DAY_BALANCES_SQL = f"SELECT {BALANCE_COLUMNS} FROM {balances_sql(last_day='2018-01-01')} WHERE on_date = DATE '2018-01-01'"
MONTH_BALANCES_SQL = f"SELECT {BALANCE_COLUMNS} FROM {balances_sql()}"
LEGACY_MONTH_BALANCES_SQL = (
    f"SELECT {BALANCE_COLUMNS} FROM {balances_sql(legacy_turnover_sql())}"
)

NEXT_MONTH_BALANCES_SQL = f"""
SELECT {BALANCE_COLUMNS} FROM {balances_sql(turnover("IS NOT NULL"), "2018-02-28")} WHERE on_date >= DATE '2018-02-01'"""

RESTATED_BALANCES_SQL = f"""
SELECT on_date, account_rk, closed.balance_out AS balance_before, restated.balance_out AS balance_after,
       closed.balance_out_rub AS balance_rub_before, restated.balance_out_rub AS balance_rub_after
FROM {balances_sql(turnover(postings=_ON_TIME_POSTINGS_SQL))} closed JOIN {balances_sql()} restated USING (on_date, account_rk)
WHERE balance_before IS DISTINCT FROM balance_after OR balance_rub_before IS DISTINCT FROM balance_rub_after"""

REVALUED_TURNOVER_SQL = f"""
WITH corrected_rates AS MATERIALIZED ({LOADED_RATES_SQL})
SELECT on_date, account_rk, b.currency_rk, b.rate::DECIMAL(18,8) AS rate_before, a.rate::DECIMAL(18,8) AS rate_after,
       b.credit_amount_rub AS credit_rub_before, a.credit_amount_rub AS credit_rub_after,
       b.debet_amount_rub AS debit_rub_before, a.debet_amount_rub AS debit_rub_after
FROM {turnover()} b JOIN {turnover(rates="corrected_rates")} a USING (on_date, account_rk)
WHERE credit_rub_before <> credit_rub_after OR debit_rub_before <> debit_rub_after"""

_BOTH_MARTS_SQL = f"""
SELECT 'turnover' AS mart, * FROM ({MONTH_TURNOVER_SQL})
UNION ALL BY NAME SELECT 'balance' AS mart, * FROM ({MONTH_BALANCES_SQL})"""
_AMOUNT_COLUMNS = [
    f"{name}{suffix}"
    for name in ("credit_amount", "debet_amount", "balance_out")
    for suffix in ("", "_rub")
]

CHANGED_MART_ROWS_SQL = f"""
WITH loaded_accounts AS MATERIALIZED ({LOADED_ACCOUNTS_SQL})
SELECT mart, on_date, account_rk,
       CASE WHEN b.mart IS NULL THEN 'appeared' WHEN a.mart IS NULL THEN 'vanished' ELSE 'changed' END AS change,
       {", ".join(f"b.{name} AS {name}_before, a.{name} AS {name}_after" for name in _AMOUNT_COLUMNS)}
FROM ({_BOTH_MARTS_SQL}) b
FULL JOIN (WITH md_account_d AS (FROM loaded_accounts) FROM ({_BOTH_MARTS_SQL})) a USING (mart, on_date, account_rk)
WHERE {" OR ".join(f"b.{name} IS DISTINCT FROM a.{name}" for name in ["mart", *_AMOUNT_COLUMNS])}"""

ACCOUNT_SNAPSHOT_SQL = f"""
SELECT a.account_rk, v.data_actual_date, v.account_number, v.char_type, v.currency_rk, v.currency_code,
       a.covering_versions, c.code_iso_char, coalesce(r.reduced_cource, 1)::DECIMAL(18,8) AS rate
FROM (
    SELECT account_rk, DATE '2018-01-15' AS day, count(*) AS covering_versions
    FROM md_account_d WHERE day BETWEEN data_actual_date AND data_actual_end_date GROUP BY account_rk
) a
JOIN {version("a.account_rk", "a.day")} v ON true
LEFT JOIN {as_of_sql("md_currency_d", "currency_rk", "v.currency_rk", "a.day")} c ON true
LEFT JOIN {rate("v.currency_rk", "a.day")} r ON true"""

RATE_CALENDAR_SQL = """
WITH grid AS (
    SELECT currency_rk, unnest(generate_series(DATE '2017-12-31', DATE '2018-02-28', INTERVAL 1 DAY))::DATE AS on_date
    FROM (SELECT currency_rk FROM md_exchange_rate_d UNION SELECT currency_rk FROM md_account_d)
), covered AS (
    SELECT g.currency_rk, on_date, count(data_actual_date) AS covering_rows, max(data_actual_date) AS rate_date,
           last(reduced_cource ORDER BY data_actual_date) AS latest
    FROM grid g LEFT JOIN md_exchange_rate_d r ON r.currency_rk = g.currency_rk
         AND on_date BETWEEN data_actual_date AND coalesce(data_actual_end_date, DATE '9999-12-31')
    GROUP BY ALL
)
SELECT * EXCLUDE (latest), coalesce(latest, 1)::DECIMAL(18,8) AS rate, latest IS NULL AS defaulted FROM covered"""

VALUED_LEGS_SQL = f"""
SELECT oper_date, side, l.account_rk, counter_account_rk, amount, v.currency_rk,
       if(v.account_rk IS NULL, NULL, coalesce(r.reduced_cource, 1))::DECIMAL(18,8) AS rate,
       if(v.account_rk IS NULL, NULL, {roubles_sql("amount")})::DECIMAL(23,8) AS amount_rub
FROM {LEGS_SQL} l
LEFT JOIN {version("l.account_rk", "l.oper_date")} v ON true
LEFT JOIN {rate("v.currency_rk", "l.oper_date")} r ON true"""

# Join each posting to the effective account version (d, c) and rate (dr, cr) of its debit and credit sides.
VALUED_POSTINGS_JOIN_SQL = f"""ft_posting_f p
LEFT JOIN {version("p.debet_account_rk", "p.oper_date")} d ON true
LEFT JOIN {version("p.credit_account_rk", "p.oper_date")} c ON true
LEFT JOIN {rate("d.currency_rk", "p.oper_date")} dr ON true
LEFT JOIN {rate("c.currency_rk", "p.oper_date")} cr ON true"""
