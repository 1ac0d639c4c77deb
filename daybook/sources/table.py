"""Parquet tables with atomic commits.

Overwriting a Parquet directory in place exposes partial writes to readers, and the job cannot read the
rows it is replacing. Instead, Spark writes each change to a new directory, and a small commit file then
lists the directories that make up the table::

    <table>/data/write=<id>/[<partition>=<value>/]part-*.parquet
    <table>/commits/<version>.json

A job that fails before committing leaves the table unchanged. Data files are never modified or
deleted, so in-flight reads of an older snapshot can finish. Concurrent writers are not supported.

Streaming writes are append-only. Tables with a :class:`daybook.schemas.MergeSpec` are merge-on-read: a
partition's first (base) directory has unique keys, and later (delta) directories hold the changes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr

from daybook.operators.merge import merge_changes, upsert
from daybook.paths import StoragePath
from daybook.schemas import Field, TableSpec
from daybook.scratch import observe_metrics, stage

CommitMarkers = Mapping[str, Any]
Metrics = Mapping[str, Any]
PartitionFolders = dict[str, list[str]]
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

_UNPARTITIONED = ""

# Commit marker holding the last version at which all of the table's rows came from appends.
_APPENDED_THROUGH = "appended_through"

# A partition is compacted when it has more directories than this.
MAX_FOLDERS = 16


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version. Version 0 means the table has never been written.

    ``folders`` maps each partition to its data directories; a partition written with no rows has an
    empty list. ``marks`` records writer progress atomically with the corresponding data.
    ``row_count`` is set only if the commit wrote the entire table.
    """

    version: int = 0
    folders: PartitionFolders = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)
    row_count: int | None = None

    @property
    def is_all_appended(self) -> bool:
        return (
            not any(self.folders.values())
            or self.marks.get(_APPENDED_THROUGH) == self.version
        )


class Table:
    """A versioned Parquet table. Each write method returns the number of input rows.

    ``attached_path`` points to external Parquet data that backs the table until its first commit.
    """

    def __init__(
        self, spec: TableSpec, path: StoragePath, attached_path: str | None = None
    ) -> None:
        self.spec = spec
        self._spark = path.spark
        self._data = path / "data"
        self._commits = path / "commits"
        self._attached = attached_path

    def last_commit(self) -> Commit:
        # Streaming creates too many commits to list. Versions are contiguous, so use an exponential search.
        upper_bound = 1
        while self._commit_path(upper_bound).exists():
            upper_bound *= 2
        next_version = bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2 + 1,
            key=lambda n: not self._commit_path(n).exists(),
        )
        return (
            Commit(**self._commit_path(next_version - 1).read_json())
            if next_version > 1
            else Commit()
        )

    def create_if_missing(self) -> None:
        if not self._attached and not self.last_commit().version:
            self._publish(Commit(version=1))

    def filled_partitions(self) -> list[str]:
        """Return the values of all written partitions, including empty ones."""
        return sorted(self.last_commit().folders)

    def read(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``. Later commits are not visible."""
        return self._read(self.last_commit(), _names(partitions))

    def count(self) -> int:
        row_count = self.last_commit().row_count
        return self.read().count() if row_count is None else row_count

    def overwrite(self, df: DataFrame, markers: CommitMarkers | None = None) -> int:
        """Overwrite the entire table."""
        return self._change(self.last_commit(), self._gathered(df), None, markers)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[Any],
        markers: CommitMarkers | None = None,
        gather: bool = True,
    ) -> int:
        """Overwrite ``partitions``, clearing any with no new rows. Rows for other partitions are appended.

        For merge-on-read tables, rows for other partitions must go through :meth:`append` instead.
        Disable ``gather`` to skip the rebalance shuffle when every task holds a large share of every partition.
        """
        df = self._gathered(df) if gather else df
        return self._change(self._own_commit(), df, _names(partitions), markers)

    def append(self, df: DataFrame, markers: CommitMarkers | None = None) -> int:
        """Append without reading existing rows. Merge-on-read input needs helper columns and unique keys."""
        commit = self._own_commit()
        if self.spec.fold and commit.is_all_appended:
            markers = {**(markers or {}), _APPENDED_THROUGH: commit.version + 1}
        return self._change(
            commit, self._gathered(df), [], markers, self.spec.with_helpers()
        )

    def upsert(
        self,
        df: DataFrame,
        markers: CommitMarkers | None = None,
        figures: Metrics | None = None,
    ) -> int:
        """Insert rows with new keys and update rows with existing keys. Keys in ``df`` must be unique."""
        changes_df = df.select(*self.spec.columns)
        return self.merge(
            changes_df,
            lambda target, source: upsert(target, source, self.spec.key),
            markers,
            figures,
        )

    def merge(
        self,
        df: DataFrame,
        merge_fn: MergeFunction,
        markers: CommitMarkers | None = None,
        figures: Metrics | None = None,
    ) -> int:
        """Rewrite the partitions affected by ``df`` as ``merge_fn(existing_df, df)``.

        If the table is empty, ``df`` is written as is. Otherwise it is staged first, unless the caller has
        already materialized it and passes the observed :meth:`merge_figures` metrics as ``figures``.
        """
        commit = self.last_commit()
        if not self._is_attached(commit) and not any(commit.folders.values()):
            return self._change(commit, self._gathered(df), [], markers)

        def rewrite_partitions(changes_df: DataFrame, metrics: Metrics) -> int:
            partitions = _names(metrics.get("touched")) if commit.version else None
            self._change(
                commit,
                self._gathered(merge_fn(self._read(commit, partitions), changes_df)),
                partitions,
                markers,
            )
            return metrics["row_count"]

        if figures is not None:
            return rewrite_partitions(df, figures)
        with stage(df, **self.merge_figures()) as staged:
            return rewrite_partitions(staged.rows, staged.figures)

    def merge_figures(self) -> dict[str, Column]:
        """Return aggregates for the metrics a merge needs: the input row count and the affected partitions."""
        metrics = {"row_count": F.count("*")}
        if self.spec.partition:
            metrics["touched"] = collect_set(col(self.spec.partition).cast("string"))
        return metrics

    def unused_folders(self) -> list[str]:
        """List data directories not referenced by the latest commit, for external retention tooling."""
        referenced = {
            folder
            for folders in self.last_commit().folders.values()
            for folder in folders
        }
        all_folders = [
            folder
            for write_dir in self._data.names()
            for folder in self._folders_of(write_dir).values()
        ]
        return [
            str(self._data / folder)
            for folder in all_folders
            if folder not in referenced
        ]

    def _is_attached(self, commit: Commit) -> bool:
        return bool(self._attached) and not commit.version

    def _own_commit(self) -> Commit:
        """Return the latest commit, first importing any attached data so that a partial write can preserve it."""
        commit = self.last_commit()
        if self._is_attached(commit):
            self.overwrite(self.read())
            return self.last_commit()
        return commit

    def _read(self, commit: Commit, partitions: list[str] | None) -> DataFrame:
        if self._is_attached(commit):
            df = self._spark.read.schema(self.spec.schema).parquet(self._attached)
            return (
                df
                if partitions is None
                else df.where(col(self.spec.partition).isin(partitions))
            )
        dir_lists = [
            commit.folders.get(name, [])
            for name in (commit.folders if partitions is None else partitions)
        ]
        base_dirs = [dirs[0] for dirs in dir_lists if dirs]
        delta_dirs = [folder for dirs in dir_lists for folder in dirs[1:]]
        if not (self.spec.fold and delta_dirs):
            return self._scan(base_dirs + delta_dirs, self.spec)
        unchanged_bases = [dirs[0] for dirs in dir_lists if len(dirs) == 1]
        changed_bases = [dirs[0] for dirs in dir_lists if len(dirs) > 1]
        base_df, changes_df = (
            self._scan(folders, self.spec.with_helpers())
            for folders in (changed_bases, delta_dirs)
        )
        # Rows that were not appended lack the merge helper columns, and base rows with null keys never match a change.
        can_reaggregate = commit.is_all_appended and self.spec.requires_key
        merged_df = merge_changes(
            base_df, changes_df, self.spec.key, self._fold, can_reaggregate
        ).select(*self.spec.columns)
        return merged_df.unionByName(self._scan(unchanged_bases, self.spec))

    def _scan(self, folders: list[str], spec: TableSpec) -> DataFrame:
        reader = self._spark.read.schema(spec.schema)
        paths = [str(self._data / folder) for folder in folders]
        if not paths:
            return reader.parquet().limit(0)
        return (
            reader.option("basePath", str(self._data))
            .parquet(*paths)
            .selectExpr(*spec.columns)
        )

    def _fold(self, grouped: GroupedData) -> DataFrame:
        return _typed(
            grouped.agg(*map(expr, self.spec.fold.aggregates)), self.spec.with_helpers()
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column to avoid writing many small files. Spark splits skewed partitions."""
        return (
            df.hint("rebalance", col(self.spec.partition))
            if self.spec.partition
            else df
        )

    def _change(
        self,
        commit: Commit,
        df: DataFrame,
        replaced_partitions: list[str] | None,
        markers: CommitMarkers | None,
        spec: TableSpec | None = None,
    ) -> int:
        """Write and commit ``df``, overwriting ``replaced_partitions``, or the entire table if None."""
        if replaced_partitions and not self.spec.partition:
            raise ValueError(f"table {self.spec.name} has no partitions to replace")
        folders = (
            {}
            if replaced_partitions is None
            else commit.folders | {name: [] for name in replaced_partitions}
        )
        updated_folders, rows_written = self._write(df, spec or self.spec, folders)
        row_count = None if any(folders.values()) else rows_written
        markers = commit.marks | dict(markers or {})
        self._publish(
            Commit(
                commit.version + 1, self._compacted(updated_folders), markers, row_count
            )
        )
        return rows_written

    def _write(
        self, df: DataFrame, spec: TableSpec, folders: PartitionFolders
    ) -> tuple[PartitionFolders, int]:
        """Write ``df`` to a new directory. Return ``folders`` with that directory added, and the row count."""
        typed_df = _typed(df, spec)
        if spec.partition:
            # The writer requires this ordering. Sorting before counting avoids unpacking every row a second time.
            typed_df = typed_df.sortWithinPartitions(spec.partition)
        typed_df, observation = observe_metrics(typed_df, row_count=F.count("*"))
        write_dir = f"write=w{uuid4().hex}"
        typed_df.write.parquet(str(self._data / write_dir), partitionBy=spec.partition)
        updates = {
            name: [*folders.get(name, []), folder]
            for name, folder in self._folders_of(write_dir).items()
        }
        return folders | updates, observation.get["row_count"]

    def _compacted(self, folders: PartitionFolders) -> PartitionFolders:
        """Compact the newest directories of each partition that exceeds ``MAX_FOLDERS`` into one.

        An older directory is included only if it is at most twice the combined size of the newer ones. Each row
        is thus rewritten O(log n) times, and a large partition only once its deltas reach a comparable size.
        """
        retained, to_compact = dict(folders), []
        for name, dirs in folders.items():
            if len(dirs) > MAX_FOLDERS:
                sizes = [(self._data / folder).size() for folder in dirs]
                start_idx = len(dirs) - 2
                while start_idx and sizes[start_idx - 1] <= 2 * sum(sizes[start_idx:]):
                    start_idx -= 1
                retained[name], to_compact = (
                    dirs[:start_idx],
                    to_compact + dirs[start_idx:],
                )
        if not to_compact:
            return folders
        # The files may contain columns missing from this writer's schema, and compaction must preserve them.
        paths = [str(self._data / folder) for folder in to_compact]
        file_dtypes = (
            self._spark.read.options(mergeSchema=True, recursiveFileLookup=True)
            .parquet(*paths)
            .dtypes
        )
        spec = self.spec.with_helpers()
        spec = spec.with_fields(
            *(
                Field(name, dtype)
                for name, dtype in file_dtypes
                if name not in spec.columns
            )
        )
        df = self._scan(to_compact, spec)
        df = self._fold(df.groupBy(*spec.key)) if spec.fold else df
        return self._write(self._gathered(df), spec, retained)[0]

    def _folders_of(self, write_dir: str) -> dict[str, str]:
        if not self.spec.partition:
            return {_UNPARTITIONED: write_dir}
        prefix = f"{self.spec.partition}="
        names = [
            name for name in (self._data / write_dir).names() if name.startswith(prefix)
        ]
        return {name.removeprefix(prefix): f"{write_dir}/{name}" for name in names}

    def _publish(self, commit: Commit) -> None:
        self._commit_path(commit.version).publish_json(asdict(commit))

    def _commit_path(self, version: int) -> StoragePath:
        return self._commits / f"{version:012d}.json"


def _typed(df: DataFrame, spec: TableSpec) -> DataFrame:
    return df.selectExpr(
        *(f"CAST({column.name} AS {column.type})" for column in spec.fields)
    )


def _names(partitions: Iterable[Any] | None) -> list[str] | None:
    return None if partitions is None else sorted({str(value) for value in partitions})
