"""DuckDB SQL reference implementations of the loads and delivery checks, used in tests to verify the Spark jobs."""

from daybook.ingest import layouts
from daybook.ingest.layouts import HeaderPolicy, FileLayout
from daybook.schemas import Field

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^;"]*'
_UPPER_HALF_OF_1252 = bytes(range(128, 256)).decode("windows-1252", errors="replace")


def _build_lines_cte(cte_name: str, source: str, fallback: bool = False) -> str:
    """Build a CTE that decodes the lines of ``source`` and splits them into fields. Empty fields become null."""
    decode_1252_sql = f"""array_to_string(list_transform(
        list_transform(regexp_extract_all(hex(line), '..'), lambda pair: ('0x' || pair)::INTEGER),
        lambda byte: if(byte < 128, chr(byte), '{_UPPER_HALF_OF_1252}'[byte - 127])), '')"""
    return f"""
    {cte_name} AS (
        WITH checked AS (
            SELECT *, try(decode(unhex(hex(line)))) AS as_utf8,
                   bool_and(as_utf8 IS NOT NULL) OVER (PARTITION BY file_name) AS utf8
            FROM {source}
        ), texts AS (
            SELECT file_name, line_no, utf8, line_no > 1 AND hex(line) <> '' AS is_data,
                   CASE WHEN {fallback} AND NOT utf8 THEN coalesce({decode_1252_sql}, '')
                        WHEN line_no = 1 AND starts_with(as_utf8, chr(65279)) THEN substr(as_utf8, 2)
                        ELSE as_utf8 END AS text
            FROM checked
        )
        SELECT *, list_transform(
            CASE WHEN regexp_full_match(text, '({_FIELD_PATTERN})(;({_FIELD_PATTERN}))*')
                 THEN list_transform(regexp_extract_all(text || ';', '({_FIELD_PATTERN});', 1),
                                     lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f))
                 ELSE string_split(text, ';') END,
            lambda f: nullif(f, '')) AS fields
        FROM texts
    )"""


def _build_parse_date_sql(raw_expr: str, *formats: str) -> str:
    when_clauses = []
    for date_format in formats:
        pattern = date_format.replace(".", "[.]").translate(
            str.maketrans(dict.fromkeys("DMY", "[0-9]"))
        )
        strptime_format = (
            date_format.replace("YYYY", "%Y").replace("MM", "%m").replace("DD", "%d")
        )
        when_clauses.append(
            f"WHEN regexp_full_match({raw_expr}, '{pattern}') THEN try_strptime({raw_expr}, '{strptime_format}')::DATE"
        )
    return (
        f"CASE WHEN contains({raw_expr}, '0000') THEN NULL {' '.join(when_clauses)} END"
    )


def _build_parse_field_sql(raw_expr: str, field: Field, layout: FileLayout) -> str:
    """Build an expression that parses a field, yielding null if it is empty, malformed or too long."""
    if field.type == "date":
        return _build_parse_date_sql(raw_expr, *layout.date_formats)
    if field.type == "string":
        return f"if(length({raw_expr}) <= {field.max_length}, {raw_expr}, NULL)"
    fraction_pattern = (
        "" if field.type == "bigint" else f"([.][0-9]{{1,{field.type[-2]}}}0*)?"
    )
    return f"if(regexp_full_match({raw_expr}, '-?[0-9]+{fraction_pattern}'), try_cast({raw_expr} AS {field.type}), NULL)"


def build_delivery_ctes(prefix: str, source: str, layout: FileLayout) -> str:
    """Build CTEs ``<prefix>_lines``, ``_typed`` (data lines), ``_files`` (validation) and ``_accepted`` (lines to load)."""
    columns = layout.columns
    key = list(layout.table.key)
    match_by_name = layout.header is not HeaderPolicy.ALL_IN_ORDER
    positions = [
        f"list_position(header, '{name}')" if match_by_name else n
        for n, name in enumerate(columns, 1)
    ]
    raw_exprs = [f"fields[{position}]" for position in positions]
    typed_columns = ", ".join(
        f"{_build_parse_field_sql(raw_expr, field, layout)} AS {field.name}"
        for raw_expr, field in zip(raw_exprs, layout.fields)
    )
    fields_valid = " AND ".join(
        f"({field.name} IS NOT NULL OR {raw_expr} IS NULL AND {not field.required})"
        for raw_expr, field in zip(raw_exprs, layout.fields)
    )
    header_ok = {
        HeaderPolicy.ALL_IN_ORDER: f"header = {columns}",
        HeaderPolicy.ALL_IN_ANY_ORDER: f"list_sort(header) = {sorted(columns)}",
        HeaderPolicy.KEY_AND_ANY_OTHERS: (
            f"len(list_intersect(header, {columns})) = len(header) AND list_has_all(header, {key})"
        ),
    }[layout.header]
    duplicate_count = (
        f"count(*) - count(DISTINCT ({', '.join(key)}))" if layout.unique_keys else "0"
    )
    return f"""{_build_lines_cte(f"{prefix}_lines", source, layout.encoding_fallback)},
    {prefix}_headers AS (
        SELECT file_name, list_transform(fields, lambda f: coalesce(lower(f), '')) AS header
        FROM {prefix}_lines WHERE line_no = 1
    ), {prefix}_typed AS (
        SELECT file_name, line_no, fields, header, {typed_columns},
               coalesce(len(fields) = {"len(header)" if match_by_name else len(columns)} AND {fields_valid}, false) AS good
        FROM {prefix}_lines LEFT JOIN {prefix}_headers USING (file_name) WHERE is_data
    ), {prefix}_files AS (
        SELECT file_name, header, coalesce({header_ok}, false) AS header_ok,
               coalesce(total, 0) AS data_lines, coalesce(bad, 0) AS bad_lines,
               header_ok AND bad_lines = 0 AND coalesce(repeats, 0) = 0 AND (utf8 OR {layout.encoding_fallback})
                   AS accepted
        FROM (SELECT DISTINCT file_name, utf8 FROM {prefix}_lines)
        LEFT JOIN {prefix}_headers USING (file_name)
        LEFT JOIN (SELECT file_name, count(*) AS total, count(*) FILTER (NOT good) AS bad, {duplicate_count} AS repeats
                   FROM {prefix}_typed GROUP BY file_name) USING (file_name)
    ), {prefix}_accepted AS (
        SELECT * FROM {prefix}_typed WHERE file_name IN (SELECT file_name FROM {prefix}_files WHERE accepted)
    )"""


def build_dedup_sql(prefix: str, key: tuple[str, ...]) -> str:
    return f"""(SELECT * FROM {prefix}_accepted
        QUALIFY row_number() OVER (PARTITION BY {", ".join(key)} ORDER BY file_name DESC, line_no) = 1)"""


def _build_lookup_files_sql(layout: FileLayout) -> str:
    return f"(FROM lookup_lines WHERE starts_with(file_name, '{layout.file_prefix}'))"


def _build_upsert_sql(source: str, layout: FileLayout) -> str:
    columns = ", ".join(layout.columns)
    spec = layout.table
    return f"""
    WITH {build_delivery_ctes("new", source, layout)}, winning AS {build_dedup_sql("new", spec.key)}
    SELECT {columns} FROM winning
    UNION ALL
    SELECT {columns} FROM {spec.name} ANTI JOIN winning USING ({", ".join(spec.key)})"""


def _build_partial_upsert_sql(layout: FileLayout) -> str:
    spec = layout.table
    latest_values = ", ".join(
        f"last({name} ORDER BY file_name) FILTER (list_contains(header, '{name}')) AS {name}"
        for name in spec.columns
    )
    return f"""
    WITH {build_delivery_ctes("new", _build_lookup_files_sql(layout), layout)}
    SELECT {latest_values}
    FROM (SELECT *, '' AS file_name, {spec.columns} AS header FROM {spec.name} UNION ALL BY NAME FROM new_accepted)
    GROUP BY {", ".join(spec.key)}"""


def _build_date_formats_sql(source: str, column: str) -> str:
    formats = ("DD.MM.YYYY", "DD-MM-YYYY", "YYYY-MM-DD")
    when_clauses = " ".join(
        f"WHEN {_build_parse_date_sql('value', date_format)} IS NOT NULL THEN '{date_format}'"
        for date_format in formats
    )
    return f"""(
    WITH {_build_lines_cte("split", source)},
    places AS (
        SELECT file_name, list_position(list_transform(fields, lambda f: lower(f)), '{column}') AS place
        FROM split WHERE line_no = 1
    ), found AS (
        SELECT file_name, fields[place] AS value FROM split JOIN places USING (file_name) WHERE is_data AND place > 0
    )
    SELECT '{source}' AS source, file_name, CASE WHEN value IS NULL THEN 'empty' {when_clauses} ELSE 'invalid' END AS format,
           count(*) AS line_count,
           min({_build_parse_date_sql("value", *formats)}) AS first_date, max({_build_parse_date_sql("value", *formats)}) AS last_date
    FROM found GROUP BY ALL)"""


def _build_precheck_sql(source: str, layout: FileLayout) -> str:
    return f"""(
    WITH {build_delivery_ctes("new", source, layout)}
    SELECT '{source}' AS source, file_name, header_ok,
           coalesce(array_to_string(list_filter({layout.columns},
               lambda name: header IS NULL OR NOT list_contains(header, name)), ','), '') AS missing_columns,
           coalesce(array_to_string(list_filter(header,
               lambda name: name <> '' AND NOT list_contains({layout.columns}, name)), ','), '') AS unknown_columns,
           data_lines, if(header_ok, bad_lines, NULL) AS bad_lines, accepted
    FROM new_files)"""


def _build_violations_sql(layout: FileLayout) -> str:
    return " UNION ALL ".join(
        f"""SELECT file_name, line_no, '{field.name}',
                   if(fields[{n}] IS NULL, 'not_null', '{"length" if field.max_length else "type"}'), fields[{n}]
            FROM new_typed WHERE len(fields) = {len(layout.fields)} AND {field.name} IS NULL"""
        for n, field in enumerate(layout.fields, 1)
    )


POSTING_VALUE_COLUMNS = (
    "oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount"
)
POSTING_DELIVERY_CTES = build_delivery_ctes(
    "new", "posting_lines", layouts.POSTING_FILES
)
_BALANCE_DELIVERY_CTES = build_delivery_ctes(
    "new", "balance_lines", layouts.BALANCE_FILES
)
_ACCOUNT_DELIVERY_CTES = build_delivery_ctes(
    "new", "account_lines", layouts.ACCOUNT_FILES
)

LOADED_POSTINGS_SQL = (
    f"WITH {POSTING_DELIVERY_CTES} SELECT {POSTING_VALUE_COLUMNS} FROM new_accepted"
)
LOADED_BALANCES_SQL = _build_upsert_sql("balance_lines", layouts.BALANCE_FILES)
LOADED_ACCOUNTS_SQL = _build_upsert_sql("account_lines", layouts.ACCOUNT_FILES)
LOADED_CURRENCIES_SQL = _build_upsert_sql(
    _build_lookup_files_sql(layouts.CURRENCY_FILES), layouts.CURRENCY_FILES
)
LOADED_RATES_SQL = _build_upsert_sql(
    _build_lookup_files_sql(layouts.RATE_FILES), layouts.RATE_FILES
)
LOADED_CHART_SQL = _build_partial_upsert_sql(layouts.CHART_FILES)

# One entry per detail table: (source relation, file layout, query for the expected table after the load).
DETAIL_LOADS = (
    ("posting_lines", layouts.POSTING_FILES, LOADED_POSTINGS_SQL),
    ("balance_lines", layouts.BALANCE_FILES, LOADED_BALANCES_SQL),
    ("account_lines", layouts.ACCOUNT_FILES, LOADED_ACCOUNTS_SQL),
    (
        _build_lookup_files_sql(layouts.CURRENCY_FILES),
        layouts.CURRENCY_FILES,
        LOADED_CURRENCIES_SQL,
    ),
    (_build_lookup_files_sql(layouts.RATE_FILES), layouts.RATE_FILES, LOADED_RATES_SQL),
    (
        _build_lookup_files_sql(layouts.CHART_FILES),
        layouts.CHART_FILES,
        LOADED_CHART_SQL,
    ),
)

LOAD_METRICS_SQL = " UNION ALL ".join(
    f"""(WITH {build_delivery_ctes("new", source, layout)}
    SELECT '{layout.table.name}' AS table_name,
           count(*) FILTER (accepted) AS files_loaded, count(*) FILTER (NOT accepted) AS files_refused,
           coalesce(sum(data_lines) FILTER (accepted), 0)::BIGINT AS lines_loaded,
           (SELECT count(*) FROM {layout.table.name}) AS rows_before, (SELECT count(*) FROM ({loaded_sql})) AS rows_after
    FROM new_files)""" for source, layout, loaded_sql in DETAIL_LOADS
)

QUARANTINED_LINES_SQL = f"""
WITH {POSTING_DELIVERY_CTES}, judged AS (
    SELECT *, CASE WHEN NOT header_ok THEN 'header'
                   WHEN len(fields) <> 5 THEN 'field_count'
                   WHEN oper_date IS NULL THEN 'date'
                   WHEN credit_account_rk IS NULL OR debet_account_rk IS NULL THEN 'account'
                   WHEN NOT good THEN 'amount' END AS reason
    FROM new_typed JOIN (SELECT file_name, header_ok FROM new_files) USING (file_name)
)
SELECT file_name, line_no, reason, {POSTING_VALUE_COLUMNS} FROM judged WHERE reason IS NULL
UNION ALL BY NAME
SELECT file_name, line_no, reason FROM judged WHERE reason IS NOT NULL"""

DECODED_LINES_SQL = " UNION ALL ".join(
    f"""(WITH {_build_lines_cte("decoded", source, fallback=True)}
    SELECT '{source}' AS source, file_name, line_no, if(utf8, 'utf-8', 'windows-1252') AS encoding, text
    FROM decoded)""" for source in ("account_lines", "lookup_lines")
)

CONVERTED_DATE_COLUMNS_SQL = f"""
WITH {_build_lines_cte("split", "balance_lines")}, cells AS (
    SELECT file_name, line_no, generate_subscripts(fields, 1)::INTEGER AS position, unnest(fields) AS written
    FROM split WHERE is_data
), judged AS (
    SELECT *, {_build_parse_date_sql("written", "DD.MM.YYYY")} AS day,
           count(written) OVER file_column > 0 AND count(day) OVER file_column = count(written) OVER file_column
               AS converted
    FROM cells WINDOW file_column AS (PARTITION BY file_name, position)
)
SELECT file_name, line_no, position, if(converted, strftime(day, '%Y-%m-%d'), written) AS value, converted
FROM judged"""

DATE_FORMATS_SQL = f"""
{_build_date_formats_sql("posting_lines", "oper_date")} UNION ALL {_build_date_formats_sql("balance_lines", "on_date")}"""

PRECHECK_SQL = " UNION ALL ".join(
    _build_precheck_sql(source, layout) for source, layout, _ in DETAIL_LOADS[:3]
)

VIOLATIONS_SQL = f"""
WITH {_ACCOUNT_DELIVERY_CTES}
SELECT file_name, line_no, '*' AS column_name, 'field_count' AS rule, NULL::VARCHAR AS value
FROM new_typed WHERE len(fields) <> 7
UNION ALL {_build_violations_sql(layouts.ACCOUNT_FILES)}"""

TYPED_BY_POSITION_SQL = f"""
WITH {_BALANCE_DELIVERY_CTES}
SELECT file_name, line_no, on_date, account_rk, currency_rk, balance_out, good AS loadable
FROM new_typed WHERE len(fields) = 4"""

DEDUPLICATED_LINES_SQL = f"""
WITH {_BALANCE_DELIVERY_CTES}
SELECT file_name, min(line_no) AS line_no, on_date, account_rk,
       first(currency_rk ORDER BY line_no) AS currency_rk, first(balance_out ORDER BY line_no) AS balance_out,
       count(*) - 1 AS dropped, count(DISTINCT (currency_rk, balance_out)) > 1 AS conflicting
FROM new_typed WHERE good GROUP BY file_name, on_date, account_rk"""

CHANGE_SET_SQL = f"""
WITH {_ACCOUNT_DELIVERY_CTES}, compared AS (
    SELECT n.*, s.account_rk IS NULL AS is_new, concat_ws(',',
        if(n.data_actual_end_date <> s.data_actual_end_date, 'data_actual_end_date', NULL),
        if(n.account_number <> s.account_number, 'account_number', NULL),
        if(n.char_type <> s.char_type, 'char_type', NULL),
        if(n.currency_rk <> s.currency_rk, 'currency_rk', NULL),
        if(n.currency_code <> s.currency_code, 'currency_code', NULL)) AS changed_columns
    FROM {build_dedup_sql("new", ("data_actual_date", "account_rk"))} n
    LEFT JOIN md_account_d s ON s.data_actual_date = n.data_actual_date AND s.account_rk = n.account_rk
)
SELECT data_actual_date, account_rk,
       CASE WHEN is_new THEN 'insert' WHEN changed_columns <> '' THEN 'update' ELSE 'unchanged' END AS action,
       changed_columns, file_name, line_no
FROM compared"""

REFRESH_DIFFERENCES_SQL = f"""
WITH delivered AS ({LOADED_POSTINGS_SQL}), stored AS (SELECT {POSTING_VALUE_COLUMNS} FROM ft_posting_f), fates AS (
    SELECT *, 0 AS change FROM (FROM stored INTERSECT ALL FROM delivered)
    UNION ALL SELECT *, 1 FROM (FROM delivered EXCEPT ALL FROM stored)
    UNION ALL SELECT *, -1 FROM (FROM stored EXCEPT ALL FROM delivered)
)
SELECT oper_date, count(*) FILTER (change = 0) AS kept, count(*) FILTER (change = 1) AS added,
       count(*) FILTER (change = -1) AS removed,
       coalesce(sum(credit_amount::DECIMAL(28,2) * change), 0)::DECIMAL(38,2) AS credit_change
FROM fates GROUP BY oper_date"""
