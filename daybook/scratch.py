"""Staging of intermediate results in the cluster's shared storage, so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from daybook.paths import StoragePath, TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scope", default=None)


def scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """Return a new temporary folder under ``spark.checkpoint.dir``, which may be unset only in local mode."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark_context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not spark_context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="daybook-"))
        checkpoint_dir = spark_context.getCheckpointDir()
    return TemporaryFolder(StoragePath(spark, checkpoint_dir), f"daybook-{purpose}")


def observe_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Return ``rows`` and an attached observation that computes ``aggregates`` during the next action."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        ),
        observation,
    )


@dataclass(frozen=True)
class StagedData:
    """A DataFrame materialized in shared storage, with the metrics observed during the write."""

    rows: DataFrame
    figures: dict[str, Any]
    folder: TemporaryFolder

    def __enter__(self) -> StagedData:
        return self

    def __exit__(self, *_: object) -> None:
        self.discard()

    def discard(self) -> None:
        self.folder.remove()


def stage(rows: DataFrame, **aggregates: Column) -> StagedData:
    """Materialize ``rows`` as Parquet and read them back.

    This truncates the lineage and gives Spark accurate size statistics for join planning. The files are kept
    until they are discarded, the enclosing :func:`staging_scope` exits, or the application ends.
    """
    folder = scratch_folder(rows.sparkSession, "stage")
    if scope := _scope.get():
        scope.push(folder)
    rows, observation = (
        observe_metrics(rows, **aggregates) if aggregates else (rows, None)
    )
    rows.write.mode("append").parquet(str(folder))
    staged_df = rows.sparkSession.read.schema(rows.schema).parquet(str(folder))
    return StagedData(staged_df, observation.get if observation else {}, folder)


@contextmanager
def staging_scope() -> Iterator[None]:
    """On exit, delete the data that this thread staged inside the block. No result may depend on it afterwards."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield
