"""Table writes are atomic and affect only the targeted partitions or keys."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from daybook.paths import StoragePath
from daybook.schemas import TURNOVER_MART, Field, TableSpec
from daybook.scratch import CHECKPOINT_DIR_KEY, stage, staging_scope
from daybook.sources.table import Commit
from daybook.sources.warehouse import Warehouse
from tests.support import to_multiset, jan, table

DAILY_SPEC = TableSpec(
    "ds",
    "daily",
    (Field("day", "date"), Field("id", "bigint"), Field("value", "string")),
    key=("day", "id"),
    partition="day",
)
INITIAL_ROWS = [(jan(1), 1, "a"), (jan(2), 1, "b"), (jan(2), 2, "c"), (jan(3), 1, "d")]


@pytest.fixture
def daily(spark, warehouse):
    daily_table = warehouse.table(DAILY_SPEC)
    assert daily_table.overwrite(table(spark, DAILY_SPEC, *INITIAL_ROWS)) == len(
        INITIAL_ROWS
    )
    return daily_table


def test_missing_table_reads_as_empty_with_schema(warehouse):
    df = warehouse.read(DAILY_SPEC)
    assert (df.dtypes, df.count()) == (
        [("day", "date"), ("id", "bigint"), ("value", "string")],
        0,
    )


def test_replace_clears_partition_without_new_rows_and_preserves_other_partition_files(
    spark, daily
):
    original_files = daily.read([jan(1)]).inputFiles()
    daily.replace(table(spark, DAILY_SPEC, (jan(2), 3, "e")), [jan(2), jan(3)])
    assert to_multiset(daily.read()) == to_multiset(
        [(jan(1), 1, "a"), (jan(2), 3, "e")]
    )
    assert daily.read([jan(1)]).inputFiles() == original_files
    assert daily.filled_partitions() == ["2018-01-01", "2018-01-02", "2018-01-03"]
    assert sorted(folder[-10:] for folder in daily.unused_folders()) == [
        "2018-01-02",
        "2018-01-03",
    ]


@pytest.mark.parametrize(
    "spec",
    [DAILY_SPEC, replace(DAILY_SPEC, partition=None)],
    ids=["partitioned", "whole"],
)
def test_upsert_is_idempotent(spark, warehouse, spec):
    daily_table = warehouse.table(spec)
    daily_table.upsert(table(spark, spec, *INITIAL_ROWS))
    changes = [(jan(2), 1, None), (jan(4), 1, "new")]
    for _ in range(2):
        assert daily_table.upsert(table(spark, spec, *changes)) == 2
        assert to_multiset(daily_table.read()) == to_multiset(
            [INITIAL_ROWS[0], *INITIAL_ROWS[2:], *changes]
        )
    assert daily_table.count() == 5


def test_failed_write_leaves_table_unchanged(daily):
    failing_df = daily.read().withColumn(
        "value", when(col("id") == 2, raise_error("disk full"))
    )
    with pytest.raises(Exception, match="disk full"):
        daily.replace(failing_df, [jan(1), jan(2), jan(3)], gather=False)
    assert to_multiset(daily.read()) == to_multiset(INITIAL_ROWS)


def test_reads_use_snapshot_isolation(daily):
    snapshot_df = daily.read()
    daily.overwrite(snapshot_df.where("id = 2"))
    assert (snapshot_df.count(), daily.read().count()) == (4, 1)


def test_stale_writer_fails_instead_of_overwriting_concurrent_commit(spark, daily):
    def merge_with_concurrent_append(existing_df, changes_df):
        daily.append(table(spark, DAILY_SPEC, (jan(9), 9, "first")))
        return changes_df

    with pytest.raises(FileExistsError):
        daily.merge(
            table(spark, DAILY_SPEC, (jan(1), 1, "second")),
            merge_with_concurrent_append,
        )
    assert to_multiset(daily.read()) == to_multiset(
        [*INITIAL_ROWS, (jan(9), 9, "first")]
    )


def test_attached_data_seeds_table_and_is_not_modified(spark, warehouse, tmp_path):
    path = str(tmp_path / "earlier")
    table(spark, DAILY_SPEC, *INITIAL_ROWS).write.parquet(path)
    warehouse.attach({DAILY_SPEC.name: path})
    warehouse.table(DAILY_SPEC).replace(table(spark, DAILY_SPEC), [jan(2)])
    assert to_multiset(warehouse.read(DAILY_SPEC)) == to_multiset(
        [INITIAL_ROWS[0], INITIAL_ROWS[3]]
    )
    assert to_multiset(spark.read.parquet(path)) == to_multiset(INITIAL_ROWS)


def test_staged_rows_remain_in_checkpoint_dir_until_cleanup(spark):
    with stage(spark.range(10), total=F.sum("id")) as staged:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert str(staged.folder.parent) == str(StoragePath(spark, checkpoint_dir))
        assert (staged.figures, staged.rows.count()) == ({"total": 45}, 10)
    assert not staged.folder.exists()


def test_staging_scope_cleans_up_only_its_own_data(spark):
    before = stage(spark.range(1))
    with staging_scope():
        within = stage(before.rows)
    after = stage(before.rows)
    assert [staged.folder.exists() for staged in (before, within, after)] == [
        True,
        False,
        True,
    ]


def test_last_commit_returns_latest_version(warehouse):
    daily_table = warehouse.table(DAILY_SPEC)
    for version in range(20):
        assert daily_table.last_commit().version == version
        daily_table._publish(Commit(version + 1))


def test_compaction_limits_folder_count_and_preserves_columns_outside_writer_schema(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("daybook.sources.table.MAX_FOLDERS", 2)
    extended_spec = DAILY_SPEC.with_fields(Field("origin", "string"))
    warehouse.table(extended_spec).append(
        table(spark, extended_spec, (jan(1), 0, "a", "file"))
    )
    for row_id in range(1, 5):
        warehouse.table(DAILY_SPEC).append(
            table(spark, DAILY_SPEC, (jan(1), row_id, "a"))
        )
        assert len(warehouse.table(DAILY_SPEC).last_commit().folders["2018-01-01"]) <= 2
    assert dict(
        warehouse.read(extended_spec).select("id", "origin").collect()
    ) == dict.fromkeys(range(5)) | {0: "file"}


def test_appended_changes_merge_by_key_before_and_after_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("daybook.sources.table.MAX_FOLDERS", 2)
    spec = DAILY_SPEC.where_latest_wins(Field("version", "int"))
    daily_table = warehouse.table(spec)
    daily_table.overwrite(table(spark, spec, *INITIAL_ROWS))
    for version, value, expected in [
        (2, "two", "two"),
        (3, None, None),
        (1, "one", None),
        (4, "four", "four"),
    ]:
        daily_table.append(
            table(spark, spec.with_helpers(), (jan(2), 1, value, version))
        )
        assert to_multiset(daily_table.read()) == to_multiset(
            [INITIAL_ROWS[0], (jan(2), 1, expected), *INITIAL_ROWS[2:]]
        )


def test_merge_on_read_preserves_base_rows_alongside_appended_rows(
    shuffling_spark, tmp_path
):
    mart = Warehouse(shuffling_spark, tmp_path).table(TURNOVER_MART)
    append_spec = TURNOVER_MART.with_helpers()
    rows = [(jan(1), 1, 1, 2, 0, 0), (jan(2), 1, 5, 15, 0, 0), (jan(2), 2, 1, 2, 0, 0)]
    mart.append(table(shuffling_spark, append_spec, (*rows[0], 2, 0)))
    mart.replace(table(shuffling_spark, TURNOVER_MART, rows[1], rows[1]), [jan(2)])
    mart.append(table(shuffling_spark, append_spec, (*rows[2], 2, 1)))
    assert to_multiset(mart.read()) == to_multiset([*rows, rows[1]])


def test_rows_with_null_keys_are_not_merged(shuffling_spark, tmp_path):
    spec = DAILY_SPEC.where_latest_wins(Field("version", "int"))
    rows = [(jan(1), None, "a"), (jan(1), None, "b")]
    daily_table = Warehouse(shuffling_spark, tmp_path).table(spec)
    for version, row in enumerate(rows):
        daily_table.append(table(shuffling_spark, spec.with_helpers(), (*row, version)))
    assert to_multiset(daily_table.read()) == to_multiset(rows)
