"""Reference DuckDB SQL for form 101 and its CSV sheets. Tests compare the Spark jobs against these queries."""

from daybook.ingest.crosscheck import build_delivery_ctes, build_dedup_sql
from daybook.ingest.layouts import FORM101_FILES
from daybook.marts.crosscheck import balances_sql, legacy_turnover_sql, turnover
from daybook.schemas import FORM101, FORM101_AMOUNTS, FORM101_COPY, FORM101_MEASURES

_COLUMNS = ", ".join(FORM101.columns)
_KEY = ", ".join(FORM101.key)
_SHEET_CTES = build_delivery_ctes("sheet", "f101_lines", FORM101_FILES)


def _render_per_amount(template: str, separator: str = ", ") -> str:
    return separator.join(
        template.replace("{amount}", name) for name in FORM101_AMOUNTS
    )


def _build_accounts_sql(from_date: str, to_date: str) -> str:
    return f"""(
    SELECT *, left(account_number, 5) AS ledger_account FROM md_account_d
    WHERE greatest(data_actual_date, DATE '{from_date}') <= least(data_actual_end_date, DATE '{to_date}')
    QUALIFY row_number() OVER (PARTITION BY account_rk ORDER BY data_actual_date DESC) = 1)"""


def _build_chart_sql(as_of_date: str) -> str:
    return f"""(
    SELECT * REPLACE (ledger_account::VARCHAR AS ledger_account) FROM md_ledger_account_s
    WHERE DATE '{as_of_date}' BETWEEN start_date AND coalesce(end_date, DATE '9999-12-31')
    QUALIFY row_number() OVER (PARTITION BY ledger_account ORDER BY start_date DESC) = 1)"""


def _build_account_measures_sql(
    from_date: str = "2018-01-01", to_date: str = "2018-01-31"
) -> str:
    def build_sum_sql(column: str, table: str, date_filter: str) -> str:
        subquery = f"SELECT sum({column}) FROM {table} m WHERE m.account_rk = a.account_rk AND m.on_date {date_filter}"
        return f"coalesce(({subquery}), 0)::DECIMAL(23,8)"

    period_filter = f"BETWEEN DATE '{from_date}' AND DATE '{to_date}'"
    return f"""(
    WITH turnover_mart AS MATERIALIZED {turnover("IS NOT NULL")},
    balance_mart AS MATERIALIZED {balances_sql("(FROM turnover_mart)", to_date)}
    SELECT account_rk, chapter, ledger_account, char_type AS characteristic, currency_code IN ('810', '643') AS is_rub,
           {build_sum_sql("balance_out_rub", "balance_mart", f"= DATE '{from_date}' - 1")} AS balance_in,
           {build_sum_sql("debet_amount_rub", "turnover_mart", period_filter)} AS turn_deb,
           {build_sum_sql("credit_amount_rub", "turnover_mart", period_filter)} AS turn_cre,
           {build_sum_sql("balance_out_rub", "balance_mart", f"= DATE '{to_date}'")} AS balance_out
    FROM {_build_accounts_sql(from_date, to_date)} a JOIN {_build_chart_sql(to_date)} c USING (ledger_account) WHERE chapter IS NOT NULL)"""


def _build_report_sql(from_date: str, to_date: str) -> str:
    amounts = ", ".join(
        f"coalesce(sum({measure}) FILTER ({predicate}), 0)::DECIMAL(23,8) AS {measure}_{suffix}"
        for measure in FORM101_MEASURES
        for suffix, predicate in (
            ("rub", "is_rub"),
            ("val", "NOT is_rub"),
            ("total", "true"),
        )
    )
    return f"""
    SELECT DATE '{from_date}' AS from_date, DATE '{to_date}' AS to_date, chapter, ledger_account, characteristic, {amounts}
    FROM {_build_account_measures_sql(from_date, to_date)} GROUP BY chapter, ledger_account, characteristic"""


def _build_legacy_amounts_sql(measure: str, column: str) -> str:
    exprs_by_suffix = {
        "rub": f"{column}_rub",
        "val": column,
        "total": f"{column}_rub + {column}",
    }
    return ", ".join(
        f"sum({expr})::DECIMAL(23,8) AS {measure}_{suffix}"
        for suffix, expr in exprs_by_suffix.items()
    )


def _build_legacy_report_sql(from_date: str, to_date: str) -> str:
    stored_dates_filter = f"BETWEEN DATE '2018-01-01' AND DATE '{to_date}'"
    return f"""
    WITH turnover_mart AS MATERIALIZED {legacy_turnover_sql(stored_dates_filter)},
    balance_mart AS MATERIALIZED {balances_sql("(FROM turnover_mart)", to_date)},
    lines AS (
        SELECT account_rk, chapter, left(account_number, 5) AS ledger_account, char_type AS characteristic
        FROM md_account_d, md_ledger_account_s c
        WHERE c.ledger_account::VARCHAR = left(account_number, 5) AND chapter IS NOT NULL
    )
    SELECT DATE '{from_date}' AS from_date, DATE '{to_date}' AS to_date, chapter, ledger_account, characteristic,
           {_build_legacy_amounts_sql("balance_in", "opening.balance_out")}, {_build_legacy_amounts_sql("turn_deb", "debet_amount")},
           {_build_legacy_amounts_sql("turn_cre", "credit_amount")}, {_build_legacy_amounts_sql("balance_out", "closing.balance_out")}
    FROM lines
    JOIN turnover_mart USING (account_rk)
    JOIN (FROM balance_mart WHERE on_date = DATE '{from_date}' - 1) opening USING (account_rk)
    LEFT JOIN (FROM balance_mart WHERE on_date = DATE '{to_date}') closing USING (account_rk)
    GROUP BY chapter, ledger_account, characteristic"""


def _build_csv_field_sql(name: str) -> str:
    text = f"{name}::VARCHAR"
    return f"""if(regexp_matches({text}, '[;"\\r\\n]'), '"' || replace({text}, '"', '""') || '"', {text})"""


REPORT_SQL = _build_report_sql("2018-01-01", "2018-01-31")
_NEXT_REPORT_SQL = _build_report_sql("2018-02-01", "2018-02-28")
TWO_REPORTS_SQL = f"{REPORT_SQL} UNION ALL {_NEXT_REPORT_SQL}"

LEGACY_REPORT_SQL = _build_legacy_report_sql("2018-01-01", "2018-01-31")
TWO_LEGACY_REPORTS_SQL = f"({LEGACY_REPORT_SQL}) UNION ALL ({_build_legacy_report_sql('2018-02-01', '2018-02-28')})"

SHEET_LINES_SQL = f"""
SELECT true AS is_header, '{";".join(FORM101.columns)}' AS line
UNION ALL
SELECT false, concat_ws(';', {", ".join(map(_build_csv_field_sql, FORM101.columns))}) FROM ({REPORT_SQL})"""

IMPORTED_SHEETS_SQL = f"WITH {_SHEET_CTES} SELECT {_COLUMNS} FROM {build_dedup_sql('sheet', FORM101_COPY.key)}"

_CORRECTION_CTES = f"""{_SHEET_CTES}, report AS ({REPORT_SQL}), counting AS (
    FROM sheet_accepted QUALIFY row_number() OVER (PARTITION BY file_name, {_KEY} ORDER BY line_no) = 1
)"""

CORRECTED_REPORT_SQL = f"""
WITH {_CORRECTION_CTES}
SELECT {_KEY}, {_render_per_amount("coalesce(arg_max(e.{amount}, file_name), any_value(r.{amount})) AS {amount}")}
FROM report r LEFT JOIN counting e USING ({_KEY}) GROUP BY {_KEY}"""

_TOTAL_COMPONENTS_SQL = " UNION ALL ".join(
    f"""SELECT from_date, chapter, ledger_account, characteristic, '{measure}' AS figure,
               {measure}_rub AS rub, {measure}_val AS val, {measure}_total AS total FROM edited"""
    for measure in FORM101_MEASURES
)

UNBALANCED_TOTALS_SQL = f"""
WITH edited AS MATERIALIZED ({CORRECTED_REPORT_SQL})
SELECT *, (total - rub - val)::DECIMAL(38,8) AS gap FROM ({_TOTAL_COMPONENTS_SQL}) WHERE rub + val <> total"""

_PROPOSED_CORRECTION_TEMPLATE = f"""
    SELECT ledger_account, characteristic, '{{amount}}' AS measure, r.{{amount}} AS report_value,
           e.{{amount}} AS copy_value, (copy_value - report_value)::DECIMAL(38,8) AS difference, file_name, line_no
    FROM report r JOIN counting e USING ({_KEY}) WHERE copy_value IS NOT NULL"""

EFFECTIVE_CORRECTIONS_SQL = f"""
WITH {_CORRECTION_CTES}
FROM ({_render_per_amount(_PROPOSED_CORRECTION_TEMPLATE, " UNION ALL ")})
QUALIFY file_name = max(file_name) OVER (PARTITION BY ledger_account, characteristic, measure) AND difference <> 0"""

ACCOUNT_DETAIL_SQL = f"""
SELECT *, (balance_out - CASE characteristic WHEN 'А' THEN balance_in + turn_deb - turn_cre
                                             WHEN 'П' THEN balance_in - turn_deb + turn_cre END)::DECIMAL(23,8)
                                                 AS unexplained
FROM {_build_account_measures_sql()}"""

SUBTOTALS_SQL = f"""
WITH lines AS (
    SELECT r.*, ledger1_account, section_number FROM ({REPORT_SQL}) r JOIN {_build_chart_sql("2018-01-31")} USING (ledger_account)
), levels AS (
    SELECT 'ledger1' AS level, coalesce(ledger1_account::VARCHAR, '?') AS code, * FROM lines
    UNION ALL SELECT 'section', coalesce(section_number::VARCHAR, '?'), * FROM lines
    UNION ALL SELECT 'chapter', '*', * FROM lines
    UNION ALL SELECT 'all', '*', * REPLACE ('*' AS chapter) FROM lines
)
SELECT level, chapter, code, characteristic, count(*) AS report_rows, {_render_per_amount("sum({amount}) AS {amount}")}
FROM levels GROUP BY ALL"""

PERIOD_CHANGE_SQL = f"""
SELECT ledger_account, characteristic,
       CASE WHEN f.chapter IS NULL THEN 'january' WHEN j.chapter IS NULL THEN 'february' ELSE 'both' END AS presence,
       coalesce(j.balance_out_total, 0) AS closing_january,
       coalesce(f.balance_in_total, 0) AS opening_february,
       coalesce(f.balance_out_total, 0) AS closing_february,
       (opening_february - closing_january)::DECIMAL(23,8) AS carry_gap,
       (coalesce(f.turn_deb_total, 0) - coalesce(j.turn_deb_total, 0))::DECIMAL(23,8) AS debit_change,
       (coalesce(f.turn_cre_total, 0) - coalesce(j.turn_cre_total, 0))::DECIMAL(23,8) AS credit_change
FROM ({REPORT_SQL}) j FULL JOIN ({_NEXT_REPORT_SQL}) f USING (ledger_account, characteristic)"""

_MEASURES = f"""chapter, ledger_account, characteristic,
    unnest({FORM101_AMOUNTS}) AS measure, unnest([{_render_per_amount("{amount}")}])"""

RULE_DIFFERENCES_SQL = f"""
SELECT chapter, ledger_account, characteristic, measure,
       coalesce(written, 0) AS written_value, coalesce(coded, 0) AS coded_value,
       (coded_value - written_value)::DECIMAL(38,8) AS difference
FROM (SELECT {_MEASURES} AS written FROM ({REPORT_SQL}))
FULL JOIN (SELECT {_MEASURES} AS coded FROM ({LEGACY_REPORT_SQL}))
    USING (chapter, ledger_account, characteristic, measure)
WHERE difference <> 0"""

CHART_MAPPING_SQL = f"""
SELECT account_rk, ledger_account,
       CASE WHEN ledger_account NOT IN (SELECT k.ledger_account::VARCHAR FROM md_ledger_account_s k) THEN 'unknown'
            WHEN start_date IS NULL THEN 'not_in_force'
            WHEN chapter IS NULL THEN 'no_chapter'
            ELSE 'mapped' END AS status,
       chapter, ledger_account_name, char_type <> characteristic AS type_differs
FROM {_build_accounts_sql("2018-01-01", "2018-01-31")} LEFT JOIN {_build_chart_sql("2018-01-31")} USING (ledger_account)"""
