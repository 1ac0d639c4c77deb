"""Tests for loading CSV files from disk. All files, including malformed ones, are synthetic."""

from datetime import date

import pytest

from daybook.ingest.layouts import (
    ACCOUNT_FILES,
    BALANCE_FILES,
    CHART_FILES,
    CURRENCY_FILES,
    POSTING_FILES,
)
from daybook.ingest.loads import (
    QUARANTINE,
    get_file_log_spec,
    load_files,
    load_valid_postings,
    read_load_metrics,
)
from daybook.runs import StepError, logged_run
from daybook.schemas import (
    ACCOUNTS,
    CHART_OF_ACCOUNTS,
    CURRENCIES,
    POSTINGS,
    SOURCE_BALANCES,
)
from daybook.sources.lines import CsvFolder
from tests.support import to_multiset, header, get_query_plan, count_file_scans, table

OPENING_DAY = date(2017, 12, 31)


def load(warehouse, source, layout, strict=False):
    with logged_run(warehouse, "load") as run:
        load_files(run, source, layout, strict)
    return run.run_id


def collect_rejection_reasons(warehouse, layout):
    return dict(
        warehouse.read(get_file_log_spec(layout.step))
        .select("file_name", "reason")
        .collect()
    )


def test_line_numbers_are_preserved_across_file_splits(either_spark, tmp_path):
    files = {
        "t_1 a+b%.csv": [f"line {index}" if index % 7 else "" for index in range(3000)],
        "t_2.csv": ["only"],
    }
    for name, lines in {**files, "other.csv": ["not wanted"]}.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    session = either_spark.newSession()
    threshold_key = "spark.sql.autoBroadcastJoinThreshold"
    session.conf.set(threshold_key, either_spark.conf.get(threshold_key))
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    expected = [
        (name, line_no, line.encode())
        for name in files
        for line_no, line in enumerate(files[name], 1)
    ]
    assert to_multiset(CsvFolder(session, tmp_path).lines("t_")) == to_multiset(
        expected
    )


def test_numbered_lines_of_small_input_are_read_in_one_scan_without_shuffle(deliver):
    lines_df = deliver("t.csv", "first", "", "first").lines("t")
    assert count_file_scans(lines_df) == 1 and "Exchange" not in get_query_plan(
        lines_df
    )
    assert lines_df.dtypes == [
        ("file_name", "string"),
        ("line_no", "bigint"),
        ("line", "binary"),
    ]


def test_upsert_keeps_first_row_per_key_from_latest_file_and_is_idempotent(
    spark, warehouse, deliver
):
    warehouse.table(SOURCE_BALANCES).overwrite(
        table(spark, SOURCE_BALANCES, (OPENING_DAY, 1, 5, 10), (OPENING_DAY, 4, 5, 40))
    )
    deliver(
        "ft_balance_f_1.csv",
        header(BALANCE_FILES),
        "31.12.2017;1;5;11",
        "31.12.2017;2;5;21",
        "2017-12-31;02;5;22",
    )
    source = deliver(
        "ft_balance_f_2.csv",
        "\ufeff" + header(BALANCE_FILES),
        "",
        '"2017-12-31";1;"";',
        "30.11.2017;3;;",
    )
    expected = to_multiset(
        [
            (OPENING_DAY, 1, None, None),
            (OPENING_DAY, 2, 5, 21),
            (date(2017, 11, 30), 3, None, None),
            (OPENING_DAY, 4, 5, 40),
        ]
    )

    for rows_before in (2, 4):
        run_id = load(warehouse, source, BALANCE_FILES)
        assert to_multiset(warehouse.read(SOURCE_BALANCES)) == expected
        assert to_multiset(read_load_metrics(warehouse, run_id)) == to_multiset(
            [("ft_balance_f", 2, 0, 5, rows_before, 4)]
        )


def test_malformed_file_is_rejected_entirely_with_first_error(warehouse, deliver):
    valid_line = "31.12.2017;1;5;10"
    deliver(
        "ft_balance_f_amount.csv",
        header(BALANCE_FILES),
        valid_line,
        "31.12.2017;2;5;1,5",
        "x",
    )
    deliver(
        "ft_balance_f_short.csv", header(BALANCE_FILES), "31.12.2017;2;5", valid_line
    )
    deliver(
        "ft_balance_f_order.csv",
        "account_rk;on_date;currency_rk;balance_out",
        valid_line,
    )
    deliver(
        "ft_balance_f_bytes.csv",
        header(BALANCE_FILES),
        valid_line + "é",
        encoding="cp1252",
    )
    load(
        warehouse,
        deliver("ft_balance_f_bare.csv", header(BALANCE_FILES)),
        BALANCE_FILES,
    )

    assert warehouse.read(SOURCE_BALANCES).isEmpty()
    assert collect_rejection_reasons(warehouse, BALANCE_FILES) == {
        "ft_balance_f_amount.csv": "line 3: bad balance_out",
        "ft_balance_f_short.csv": "line 2: bad field_count",
        "ft_balance_f_order.csv": "bad header",
        "ft_balance_f_bytes.csv": "line 2: bad encoding",
        "ft_balance_f_bare.csv": None,
    }


def test_strict_load_fails_on_rejected_file_and_loads_nothing(warehouse, deliver):
    deliver("ft_balance_f_1.csv", header(BALANCE_FILES), "31.12.2017;1;5;10")
    source = deliver("ft_balance_f_2.csv", header(BALANCE_FILES), "31.12.2017;;5;10")
    with pytest.raises(StepError, match="ft_balance_f_2.csv"):
        load(warehouse, source, BALANCE_FILES, strict=True)
    assert warehouse.read(SOURCE_BALANCES).isEmpty()


def test_whole_file_falls_back_to_windows_1252_on_invalid_utf8_line(warehouse, deliver):
    lines = ["1;01.01.2018;;036;€", "2;01.01.2018;;;Ã©"]
    deliver("md_currency_d_1.csv", header(CURRENCY_FILES), *lines, encoding="cp1252")
    load(
        warehouse,
        deliver("md_currency_d_2.csv", header(CURRENCY_FILES), "3;01.01.2018;;008;é"),
        CURRENCY_FILES,
    )
    codes_df = warehouse.read(CURRENCIES).select(
        "currency_rk", "currency_code", "code_iso_char"
    )
    assert to_multiset(codes_df) == to_multiset(
        [(1, "036", "€"), (2, None, "Ã©"), (3, "008", "é")]
    )


def test_account_numbers_are_loaded_as_strings(warehouse, deliver):
    source = deliver(
        "md_account_d.csv",
        header(ACCOUNT_FILES),
        "2016-02-29;31.12.2017;1;00102810900000002185;П;34;643",
    )
    load(warehouse, source, ACCOUNT_FILES)
    assert to_multiset(warehouse.read(ACCOUNTS)) == to_multiset(
        [(date(2016, 2, 29), OPENING_DAY, 1, "00102810900000002185", "П", 34, "643")]
    )


def test_chart_file_updates_only_columns_in_its_header(warehouse, deliver):
    deliver(
        "md_ledger_account_s_1.csv",
        "ledger_account;start_date;chapter;chapter_name",
        '1;2014-01-01;А;"a;""b"',
    )
    deliver(
        "md_ledger_account_s_2.csv",
        "CHAPTER;start_date;ledger_account;is_loan",
        ";2014-01-01;1;1",
    )
    source = deliver(
        "md_ledger_account_s_3.csv",
        "ledger_account;start_date",
        "2;2014-01-01",
        "02;2014-01-01",
    )
    load(warehouse, source, CHART_FILES)
    chart_df = warehouse.read(CHART_OF_ACCOUNTS).select(
        "ledger_account", "chapter", "chapter_name", "is_loan", "end_date"
    )
    assert to_multiset(chart_df) == to_multiset([(1, None, 'a;"b', 1, None)])
    assert (
        collect_rejection_reasons(warehouse, CHART_FILES)["md_ledger_account_s_3.csv"]
        == "repeated key"
    )


def test_postings_load_overwrites_table_and_preserves_duplicates(
    spark, warehouse, deliver
):
    warehouse.table(POSTINGS).overwrite(
        table(spark, POSTINGS, ("2017-01-01", 8, 9, 1, 1))
    )
    deliver(
        "ft_posting_f_1.csv",
        header(POSTING_FILES),
        "31-12-2017;1;2;3;",
        "31-12-2017;1;2;3;",
    )
    source = deliver(
        "ft_posting_f_2.csv",
        ";".join(reversed(POSTING_FILES.columns)),
        ";3;2;1;31-12-2017",
    )
    load(warehouse, source, POSTING_FILES)
    assert to_multiset(warehouse.read(POSTINGS)) == to_multiset(
        [(OPENING_DAY, 1, 2, 3, None, None)] * 3
    )


def test_quarantine_preserves_raw_text_of_invalid_lines(warehouse, deliver):
    reasons_by_line = {
        "31.12.2017;1;2;3;4": "date",
        "31-12-2017;1;x;3;y": "account",
        "31-12-2017;1;2;3;y": "amount",
    }
    source = deliver(
        "ft_posting_f.csv",
        header(POSTING_FILES),
        "31-12-2017;1;2;3;4",
        *reasons_by_line,
    )
    with logged_run(warehouse, "load") as run:
        load_valid_postings(run, source)
    assert to_multiset(warehouse.read(POSTINGS)) == to_multiset(
        [(OPENING_DAY, 1, 2, 3, 4, None)]
    )
    assert (
        dict(warehouse.read(QUARANTINE).select("line", "reason").collect())
        == reasons_by_line
    )


def test_missing_extract_fails_without_truncating_postings(spark, warehouse, deliver):
    warehouse.table(POSTINGS).overwrite(
        table(spark, POSTINGS, (OPENING_DAY, 8, 9, 1, 1))
    )
    with pytest.raises(FileNotFoundError):
        load(warehouse, deliver("ft_posting_f.csv"), POSTING_FILES)
    assert warehouse.read(POSTINGS).count() == 1
