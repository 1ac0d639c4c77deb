"""Tests for Form 101 CSV export and import. The edge-case strings and malformed files are synthetic."""

from pathlib import Path

import pytest

from daybook.cli import main
from daybook.form101.jobs import (
    export_form101,
    import_sheet,
    get_sheet_path,
    verify_copy,
)
from daybook.form101.sheets import read_sheet, read_sheet_lines, write_sheet
from daybook.runs import StepError, logged_run
from daybook.schemas import FORM101, FORM101_FULL_COPY
from tests.support import to_multiset, jan, table

HEADER = ";".join(FORM101.columns)


def make_report_row(ledger_account="00102", characteristic="П", *amounts):
    return jan(1), jan(31), "А", ledger_account, characteristic, *amounts


def test_sheet_uses_plain_decimal_notation_and_minimal_quoting(spark, warehouse):
    path = get_sheet_path(warehouse)
    write_sheet(
        table(
            spark,
            FORM101,
            make_report_row("0;1", " ", 0, "-0.00000001", "999999999999999.99999999"),
        ),
        path,
    )
    amounts = "0.00000000;-0.00000001;999999999999999.99999999" + ";" * 9
    assert (
        Path(path).read_bytes().decode()
        == f'{HEADER}\n2018-01-01;2018-01-31;А;"0;1"; ;{amounts}\n'
    )


def test_export_overwrites_existing_file_even_with_empty_report(spark, warehouse):
    path = get_sheet_path(warehouse)
    write_sheet(table(spark, FORM101, make_report_row()), path)
    write_sheet(table(spark, FORM101), path)
    assert to_multiset(read_sheet_lines(path)) == to_multiset([(True, HEADER)])
    assert [file.name for file in Path(path).parent.iterdir()] == [
        "dm_f101_round_f.csv"
    ]


def test_round_trip_preserves_edge_case_strings(spark, warehouse):
    texts = [
        " ",
        ";",
        '"',
        "\\",
        "\n",
        "\r",
        "#",
        ",",
        "'",
        "",
        'a""b',
        " 01 ",
        "a\r\nb",
        "\\N",
        "null",
    ]
    report_df = table(
        spark, FORM101, *(make_report_row(text, text[:1], "1.5") for text in texts)
    )
    warehouse.table(FORM101).overwrite(report_df)
    with logged_run(warehouse, "exchange") as run:
        export_form101(run)
        for _ in range(2):
            import_sheet(run, get_sheet_path(warehouse))
        verify_copy(run)
    assert to_multiset(warehouse.read(FORM101_FULL_COPY)) == to_multiset(report_df)


def test_export_and_import_commands_preserve_all_rows(spark, warehouse):
    report_df = table(
        spark,
        FORM101,
        make_report_row("30102", "А", 5),
        make_report_row("30102", "П", 7),
    )
    warehouse.table(FORM101).overwrite(report_df)
    for command in (
        ["export"],
        ["import", "--source", str(warehouse.root / "reports"), "--strict"],
    ):
        main([*command, "--warehouse", str(warehouse.root)])
    assert to_multiset(warehouse.read(FORM101_FULL_COPY)) == to_multiset(report_df)


def test_importing_edited_sheet_updates_copy_but_not_report(spark, warehouse):
    warehouse.table(FORM101).overwrite(
        table(spark, FORM101, make_report_row("30102", "А", 5))
    )
    path = Path(get_sheet_path(warehouse))
    with pytest.raises(StepError, match="differ in 2 row"), logged_run(
        warehouse, "exchange"
    ) as run:
        export_form101(run)
        path.write_bytes(path.read_bytes().replace(b"5.00000000", b"6"))
        import_sheet(run, get_sheet_path(warehouse))
        verify_copy(run)
    assert [
        warehouse.read(spec).first().balance_in_rub
        for spec in (FORM101, FORM101_FULL_COPY)
    ] == [5, 6]


@pytest.mark.parametrize(
    ("good", "bad", "message"),
    [
        (b"chapter", b"part", "header does not conform"),
        (b"5.00000000", b"5.000000001", "bad balance_in_rub"),
        (b"2018-01-31", b"2018-01-32", "bad to_date"),
        (b"30102", b"301020", "bad ledger_account"),
        (b";;\n", b";\n", "MALFORMED"),
    ],
)
def test_import_fails_on_malformed_sheet(spark, warehouse, good, bad, message):
    path = get_sheet_path(warehouse)
    write_sheet(table(spark, FORM101, make_report_row("30102", "А", 5)), path)
    Path(path).write_bytes(Path(path).read_bytes().replace(good, bad))
    with pytest.raises(Exception, match=message):
        read_sheet(path).collect()
