"""Ingest a landing folder where files are added or replaced between runs.

A registry tracks every version of each file and how many rows it contributed. A table is loaded only if
one of its files is new or has changed. It is then reloaded from all its files, because a late-arriving file
must not override files whose names sort after it, and postings are loaded by full refresh.

Files are registered after their table is committed. If a run fails in between, the next run reprocesses
them, which is safe because loads are idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit, when

from daybook.ingest.layouts import DETAIL_LAYOUTS, HeaderPolicy, FileLayout
from daybook.ingest.loads import load_delivery, side_by_side
from daybook.ingest.parsing import Delivery
from daybook.operators.merge import deduplicate_by_precedence, union_all
from daybook.paths import FileInfo, StoragePath
from daybook.runs import Run, logged_run, prepare_tables
from daybook.schemas import DETAIL_TABLES, Field, TableSpec
from daybook.scratch import stage, staging_scope
from daybook.sources.digests import build_file_listing, compute_file_digests
from daybook.sources.lines import CsvFolder
from daybook.sources.warehouse import Warehouse

_FILE_REGISTRY_FIELDS = (
    Field("run_id", "bigint"),
    Field("file_name", "string"),
    Field("table_name", "string"),
    Field("size_bytes", "bigint"),
    Field("modified", "bigint"),
    Field("sha256", "string"),
    Field("accepted", "boolean"),
    Field("reason", "string"),
    Field("rows_won", "bigint"),
    Field("table_rows", "bigint"),
)


def get_file_registry_spec(layout: FileLayout) -> TableSpec:
    """Return the spec of the file registry table for one load step."""
    return TableSpec(
        "logs",
        f"{layout.step}_register",
        _FILE_REGISTRY_FIELDS,
        key=("run_id", "file_name"),
    )


def read_file_registry(warehouse: Warehouse) -> DataFrame:
    """Return one row per run and new or changed file, with the rejection ``reason``, if any.

    ``rows_won`` counts the file's keys that are not superseded by an accepted file whose name sorts later.
    For posting files it counts all rows. ``table_rows`` is the target table's row count after that run.
    """
    return union_all(
        *(warehouse.read(get_file_registry_spec(layout)) for layout in DETAIL_LAYOUTS)
    )


def ingest_changed_files(
    folder: CsvFolder, warehouse: Warehouse, strict: bool = False, rehash: bool = False
) -> int:
    """Load tables with new or changed files in ``folder``, register those files and return the run id.

    Unless ``rehash`` is set, a file whose size and modification time match the registry is assumed unchanged
    without being read. A corrupt or empty file is rejected, which fails its load if ``strict``.
    Deleting a file does not trigger a load.
    """
    with logged_run(warehouse, "intake", {"source": folder, "strict": strict}) as run:

        def run_load_step(layout: FileLayout) -> None:
            run.step(
                layout.step,
                lambda: _load_if_changed(run, folder, layout, strict, rehash),
            )

        prepare_tables(run, *DETAIL_TABLES)
        side_by_side(run, run_load_step)
    return run.run_id


@staging_scope()
def _load_if_changed(
    run: Run, folder: CsvFolder, layout: FileLayout, strict: bool, rehash: bool
) -> dict[str, Any]:
    registry = run.warehouse.table(get_file_registry_spec(layout))
    registered_df = deduplicate_by_precedence(registry.read(), ["file_name"], "run_id")
    changed_files = stage(
        _find_changed_files(
            folder.path, folder.files(layout.file_prefix), registered_df, rehash
        ),
        files=count("*"),
    )
    if not changed_files.figures["files"]:
        return {"row_count": 0, "files_changed": 0}

    result = load_delivery(
        run,
        Delivery(folder.any_lines(layout.file_prefix), layout),
        strict,
        keep_winners=True,
    )
    entries_df = _add_applied_row_counts(
        changed_files.rows.join(result.verdicts, "file_name"), result.lines, layout
    )
    audit_columns = {
        "run_id": lit(run.run_id),
        "table_name": lit(layout.table.name),
        "accepted": isnull("reason"),
        "reason": expr("if(size_bytes = 0, 'no bytes', reason)"),
        "rows_won": coalesce("rows_won", lit(0)),
        "table_rows": lit(result.figures["rows_after"]),
    }
    return result.figures | {
        "files_changed": registry.append(entries_df.withColumns(audit_columns))
    }


def _find_changed_files(
    folder: StoragePath,
    files: Sequence[FileInfo],
    registered_df: DataFrame,
    rehash: bool,
) -> DataFrame:
    """Return the ``files`` that are new or whose content differs from ``registered_df``, with their digests."""
    if not rehash:
        # Safe to collect: this is a subset of the folder listing, which is already on the driver.
        candidates_df = build_file_listing(folder, files).join(
            registered_df, ["file_name", "size_bytes", "modified"], "left_anti"
        )
        files = [FileInfo(*row) for row in candidates_df.collect()]
    return compute_file_digests(folder, files).join(
        registered_df, ["file_name", "sha256"], "left_anti"
    )


def _add_applied_row_counts(
    validation_df: DataFrame, applied_df: DataFrame, layout: FileLayout
) -> DataFrame:
    """Add ``rows_won``, the number of rows applied from each file, or null if the file contributed none."""
    key = layout.table.key
    if not key:
        return validation_df.withColumn(
            "rows_won", when(isnull("reason"), col("data_lines"))
        )
    if layout.header is HeaderPolicy.KEY_AND_ANY_OTHERS:
        # Partial updates can merge several files into one row, whereas upsert input is already deduplicated by key.
        applied_df = applied_df.groupBy(*key).agg(F.max("file_name").alias("file_name"))
    return validation_df.join(
        applied_df.groupBy("file_name").agg(count("*").alias("rows_won")),
        "file_name",
        "left",
    )
