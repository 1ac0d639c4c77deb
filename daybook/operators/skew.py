"""Hot key detection for skewed data."""

import math
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, when

from daybook.operators.sizes import (
    estimate_size_bytes,
    is_small,
    get_shuffle_partitions,
)
from daybook.scratch import observe_metrics

# Sample this fraction of the rows, capped at the given number of bytes per shuffle partition.
SAMPLE_FRACTION = 0.02
SAMPLED_BYTES_PER_PARTITION = 1024**2


class HotKeys:
    """Detects values of ``column`` that would overload a shuffle partition. ``df`` should be cheap to read.

    A key is hot if it has more than half the rows of an average partition, so there are at most twice as
    many hot keys as partitions, regardless of data volume. They are detected lazily from a sample. The
    result only controls partitioning: a bad estimate affects load balance, never correctness.

    ``df`` may also be pre-aggregated, in which case ``counted`` names its row count column.
    """

    def __init__(self, df: DataFrame, column: str, counted: str | None = None) -> None:
        self.column = column
        self._rows = df
        self._counted = counted

    @cached_property
    def _parts(self) -> dict[Any, int]:
        """The number of salt buckets for each hot key, rounded up to a power of two."""
        num_partitions = get_shuffle_partitions(self._rows.sparkSession)
        counts, observation = observe_metrics(
            self._counts(num_partitions), size=F.sum("count")
        )
        top_counts = counts.orderBy(desc("count")).take(2 * num_partitions)
        threshold = observation.get["size"] / (2 * num_partitions) if top_counts else 0
        return {
            key: 2 ** math.ceil(math.log2(count / threshold))
            for key, count in top_counts
            if count > threshold
        }

    def _counts(self, num_partitions: int) -> DataFrame:
        if self._counted:
            return self._rows.groupBy(self.column).agg(
                F.sum(self._counted).alias("count")
            )
        keys = self._rows.select(self.column)
        fraction = min(
            SAMPLE_FRACTION,
            num_partitions
            * SAMPLED_BYTES_PER_PARTITION
            / (estimate_size_bytes(keys) + 1),
        )
        return keys.sample(fraction, seed=0).groupBy(self.column).count()

    @property
    def keys(self) -> list[Any]:
        return list(self._parts)

    @property
    def overfill_a_task(self) -> bool:
        return not is_small(self._rows) and bool(self._parts)

    @cached_property
    def is_busy(self) -> Column:
        return coalesce(col(self.column).isin(self.keys), lit(False))

    @cached_property
    def lanes(self) -> Column:
        """The number of salt buckets for a row's key; 1 unless the key is hot."""
        buckets_expr = when(~self.is_busy, 1)
        for num_buckets in sorted(set(self._parts.values()), reverse=True):
            keys = [
                key
                for key, key_buckets in self._parts.items()
                if key_buckets == num_buckets
            ]
            buckets_expr = buckets_expr.when(col(self.column).isin(keys), num_buckets)
        return buckets_expr
