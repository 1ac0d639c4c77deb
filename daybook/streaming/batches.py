"""Exactly-once micro-batch writes to the warehouse.

Spark's checkpoint records which input belongs to each batch, and the last batch is replayed after a
failure. Each table commits the last processed batch ID atomically with that batch's rows, so a replayed
batch can be detected and skipped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from daybook.scratch import staging_scope
from daybook.sources.table import CommitMarkers, Table
from daybook.sources.warehouse import Warehouse


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch from the stream named by ``stream``."""

    stream: str
    batch_id: int
    rows: DataFrame

    @property
    def marks(self) -> CommitMarkers:
        """Commit markers to include with every write made by this batch."""
        return {self.stream: self.batch_id}

    def stamped(self, df: DataFrame) -> DataFrame:
        """Add the batch ID to ``df`` as the ``load_id`` column."""
        return df.withColumn("load_id", lit(self.batch_id))

    def is_new_to(self, table: Table) -> bool:
        last_batch_id = table.last_commit().marks.get(self.stream, -1)
        if self.batch_id < last_batch_id:
            raise RuntimeError(
                f"table {table.spec.name} is ahead of the checkpoint of stream {self.stream}"
            )
        return self.batch_id > last_batch_id


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[MicroBatch], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, resuming from the warehouse checkpoint for ``name``.

    With a trigger ``interval`` such as "1 minute", the query runs until stopped. Otherwise it processes
    all available data and terminates.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staging_scope():
            process_batch(MicroBatch(name, batch_id, batch_df))

    checkpoint_path = str(warehouse.root / "checkpoints" / name)
    writer = stream_df.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(on_batch)
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()
