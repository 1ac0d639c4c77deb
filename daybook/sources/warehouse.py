"""Access to the warehouse directory, which holds the detail layer, data marts and logs."""

from __future__ import annotations

import os
from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from daybook.paths import StoragePath
from daybook.periods import Period
from daybook.schemas import STEP_LOG, TableSpec
from daybook.sources.steplog import StepLog
from daybook.sources.table import Table


class TableSource(Protocol):
    """Interface for reading tables."""

    def read(self, spec: TableSpec, period: Period | None = None) -> DataFrame:
        """Read a table, optionally limited to ``period`` if it is partitioned by date."""


class Snapshot(dict[TableSpec, DataFrame]):
    """A point-in-time view of tables, unaffected by writes made after each was read."""

    def read(self, spec: TableSpec, period: Period | None = None) -> DataFrame:
        return self[spec].where(period.holds(spec.partition)) if period else self[spec]


class Warehouse:
    """Tables stored under ``<root>/<layer>/<name>``. A table that has never been written reads as empty."""

    def __init__(self, spark: SparkSession, root: str | os.PathLike) -> None:
        self.spark = spark
        self.root = StoragePath(spark, root)
        self._attachments = self.root / "attached.json"
        self._attached = (
            self._attachments.read_json() if self._attachments.exists() else {}
        )

    def attach(self, paths: Mapping[str, str]) -> None:
        """Initialize a new warehouse from Parquet paths keyed by table name. The source data is never modified."""
        self._attachments.publish_json(paths)
        self._attached = dict(paths)

    @property
    def log(self) -> StepLog:
        return StepLog(
            self.root / STEP_LOG.layer / STEP_LOG.name,
            self._attached.get(STEP_LOG.name),
        )

    def table(self, spec: TableSpec) -> Table:
        return Table(
            spec, self.root / spec.layer / spec.name, self._attached.get(spec.name)
        )

    def read(self, spec: TableSpec, period: Period | None = None) -> DataFrame:
        if spec == STEP_LOG:
            return self.log.read().select(*STEP_LOG.columns)
        return self.table(spec).read(period.days() if period else None)
