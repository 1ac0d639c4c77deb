"""DataFrame size estimates and related Spark session settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.scratch import stage


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df``: file sizes for a scan, an overestimate after a join or aggregation.

    The estimate excludes rows added by an explode. Callers that explode should scale their input's
    size accordingly and pass the result as ``size``.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(df: DataFrame, size: int | None = None) -> bool:
    """Return whether ``df`` is within the session's broadcast threshold, and therefore also fits in a single task."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (estimate_size_bytes(df) if size is None else size) <= threshold


def materialise_for_sizing(df: DataFrame) -> DataFrame:
    """Stage ``df`` for an accurate size unless it is already small. Aggregates of large inputs often prove small."""
    return df if is_small(df) else stage(df).rows


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
