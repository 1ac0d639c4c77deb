"""Tests for incremental ingestion from a landing folder. All files, including malformed ones, are synthetic."""

import os
from codecs import BOM_UTF8
from hashlib import sha256
from pathlib import Path
from unittest.mock import patch

import pytest

from daybook.cli import main
from daybook.ingest.intake import (
    read_file_registry,
    get_file_registry_spec,
    ingest_changed_files,
)
from daybook.ingest.layouts import BALANCE_FILES, CHART_FILES, POSTING_FILES
from daybook.paths import StoragePath
from daybook.runs import StepError
from daybook.schemas import POSTINGS, SOURCE_BALANCES
from daybook.sources.digests import MAX_WHOLE_FILE_BYTES, compute_file_digests
from daybook.sources.lines import CsvFolder
from daybook.sources.table import Table
from daybook.sources.warehouse import Warehouse
from tests.support import FaultInjectingWarehouse, to_multiset, header, get_query_plan


def make_balance_lines(*rows: tuple[int, int]) -> list[str]:
    return [
        header(BALANCE_FILES),
        *(f"31.12.2017;{account};5;{amount}" for account, amount in rows),
    ]


def collect_register_rows(warehouse):
    return to_multiset(
        read_file_registry(warehouse).select(
            "run_id", "file_name", "reason", "rows_won", "table_rows"
        )
    )


def collect_stored_balances(warehouse):
    return to_multiset(
        warehouse.read(SOURCE_BALANCES).select("account_rk", "balance_out")
    )


@pytest.mark.parametrize("whole_file_bytes", [0, MAX_WHOLE_FILE_BYTES])
def test_digests_match_sha256_for_streamed_and_whole_file_reads(
    spark, tmp_path, whole_file_bytes
):
    long_content = b"".join(
        b"\xc0;%d\r\n" % index if index % 7 else b"\n" for index in range(3000)
    )
    contents = [b"", b"\n", b"\n\n", b"a", b"a\rb\r", long_content, long_content[:-1]]
    files = {
        f"t[{index}] {{{len(bom)}}}+%.csv": bom + content
        for index, content in enumerate(contents)
        for bom in (b"", BOM_UTF8, 2 * BOM_UTF8)
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "700")
    folder = StoragePath(session, tmp_path)

    digests_df = compute_file_digests(folder, folder.files(), whole_file_bytes).select(
        "file_name", "size_bytes", "sha256"
    )
    assert to_multiset(digests_df) == to_multiset(
        [
            (name, len(content), sha256(content).hexdigest())
            for name, content in files.items()
        ]
    )


def test_redelivered_file_respects_file_name_precedence_and_rerun_is_idempotent(
    warehouse, deliver
):
    deliver("ft_balance_f_1.csv")
    deliver("ft_balance_f_2.csv", *make_balance_lines((1, 12), (2, 22), (2, 23)))
    deliver("notes.csv", "for no table")
    source = deliver(
        "ft_posting_f.csv", header(POSTING_FILES), *2 * ["09-01-2018;2;1;7;7"]
    )
    command = ["intake", "--source", str(source), "--warehouse", str(warehouse.root)]
    main(command)
    deliver("ft_balance_f_1.csv", *make_balance_lines((1, 11), (3, 31)))
    main(command)
    versions = [
        warehouse.table(spec).last_commit().version
        for spec in (POSTINGS, SOURCE_BALANCES)
    ]
    deliver("ft_balance_f_1.csv", *make_balance_lines((1, 11), (3, 31)))
    main(command)

    assert collect_stored_balances(warehouse) == to_multiset(
        [(1, 12), (2, 22), (3, 31)]
    )
    assert [
        warehouse.table(spec).last_commit().version
        for spec in (POSTINGS, SOURCE_BALANCES)
    ] == versions
    assert collect_register_rows(warehouse) == to_multiset(
        [
            (1, "ft_balance_f_1.csv", "no bytes", 0, 2),
            (1, "ft_balance_f_2.csv", None, 2, 2),
            (1, "ft_posting_f.csv", None, 2, 2),
            (2, "ft_balance_f_1.csv", None, 1, 3),
        ]
    )


def test_rehash_detects_changed_file_with_same_size_and_mtime(warehouse, deliver):
    source = deliver("ft_balance_f.csv", *make_balance_lines((1, 11)))
    path = Path(str(source), "ft_balance_f.csv")
    ingest_changed_files(source, warehouse)
    mtime_ns = path.stat().st_mtime_ns
    deliver(path.name, *make_balance_lines((1, 99)))
    os.utime(path, ns=(mtime_ns, mtime_ns))

    ingest_changed_files(source, warehouse, rehash=True)
    assert collect_stored_balances(warehouse) == to_multiset([(1, 99)])


@pytest.mark.parametrize(("crash", "run_id"), [("before", 2), ("after", 1)])
def test_file_is_registered_exactly_once_after_crash(warehouse, deliver, crash, run_id):
    source = deliver("ft_balance_f.csv", *make_balance_lines((1, 11)))
    with pytest.raises(SystemExit):
        ingest_changed_files(
            source,
            FaultInjectingWarehouse(
                warehouse, get_file_registry_spec(BALANCE_FILES), [crash], SystemExit()
            ),
        )
    ingest_changed_files(source, warehouse)

    assert collect_stored_balances(warehouse) == to_multiset([(1, 11)])
    assert collect_register_rows(warehouse) == to_multiset(
        [(run_id, "ft_balance_f.csv", None, 1, 1)]
    )


def test_strict_ingestion_fails_on_empty_file_and_loads_nothing(warehouse, deliver):
    deliver("ft_balance_f_1.csv")
    with pytest.raises(StepError, match="ft_balance_f_1.csv"):
        ingest_changed_files(
            deliver("ft_balance_f_2.csv", *make_balance_lines((1, 11))),
            warehouse,
            strict=True,
        )
    assert not collect_stored_balances(warehouse) and not collect_register_rows(
        warehouse
    )


def test_registry_counts_rows_without_rescanning_lines(warehouse, deliver):
    source = deliver("ft_balance_f.csv", *make_balance_lines((1, 11), (1, 12), (2, 21)))
    with patch.object(
        Table, "append", autospec=True, side_effect=Table.append
    ) as append_spy:
        ingest_changed_files(source, warehouse)

    _, entries_df = append_spy.call_args.args
    assert "line:binary" not in get_query_plan(entries_df)
    assert collect_register_rows(warehouse) == to_multiset(
        [(1, "ft_balance_f.csv", None, 2, 2)]
    )


def test_registry_row_counts_handle_duplicates_nulls_and_files_contributing_no_rows(
    either_spark, tmp_path, deliver
):
    deliver("ft_balance_f_1.csv", *make_balance_lines((1, 11)))
    deliver(
        "ft_balance_f_2.csv",
        *make_balance_lines((1, 12), (1, 12), (1, 13)),
        "",
        "31.12.2017;2;;",
    )
    deliver("ft_balance_f_3.csv", *make_balance_lines((2, 23)), "31.12.2017;;5;1")
    deliver("ft_balance_f_4.csv", *make_balance_lines())
    deliver("ft_posting_f_1.csv", header(POSTING_FILES), *2 * ["09-01-2018;2;1;;"])
    deliver(
        "ft_posting_f_2.csv",
        header(POSTING_FILES),
        "09-01-2018;2;1;7;7",
        "09-01-2018;2",
    )
    deliver(
        "md_ledger_account_s_1.csv",
        "ledger_account;start_date;chapter",
        "1;2014-01-01;А",
        "2;2014-01-01;",
    )
    source = deliver(
        "md_ledger_account_s_2.csv", ";".join(CHART_FILES.table.key), "2;2014-01-01"
    )
    warehouse = Warehouse(either_spark, tmp_path / "warehouse")
    ingest_changed_files(CsvFolder(either_spark, source.path), warehouse)

    assert collect_stored_balances(warehouse) == to_multiset([(1, 12), (2, None)])
    assert collect_register_rows(warehouse) == to_multiset(
        [
            (1, "ft_balance_f_1.csv", None, 0, 2),
            (1, "ft_balance_f_2.csv", None, 2, 2),
            (1, "ft_balance_f_3.csv", "line 3: bad account_rk", 0, 2),
            (1, "ft_balance_f_4.csv", None, 0, 2),
            (1, "ft_posting_f_1.csv", None, 2, 2),
            (1, "ft_posting_f_2.csv", "line 3: bad field_count", 0, 2),
            (1, "md_ledger_account_s_1.csv", None, 1, 2),
            (1, "md_ledger_account_s_2.csv", None, 1, 2),
        ]
    )
