"""Replay historical data through a streaming job to backfill its tables before it goes live."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, least, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from daybook.functions.clock import epoch_seconds
from daybook.scratch import scratch_folder

NUM_DELIVERIES = 2


def assign_deliveries_by_key(
    *key_cols: str, deliveries: int = NUM_DELIVERIES
) -> Column:
    """Assign delivery IDs by hashing ``key_cols``, so rows with the same key share a delivery."""
    return pmod(xxhash64(*key_cols), lit(deliveries))


def assign_deliveries_by_time(
    df: DataFrame, time_col: str, deliveries: int = NUM_DELIVERIES
) -> Column:
    """Assign delivery IDs by equal-width ranges of ``time_col``. Null timestamps go to the first delivery."""
    seconds = epoch_seconds(col(time_col)).cast("double")
    min_seconds, max_seconds = df.agg(
        epoch_seconds(F.min(time_col)), epoch_seconds(F.max(time_col))
    ).first()
    if min_seconds is None:
        return lit(0)
    delivery_id = floor(
        (seconds - float(min_seconds))
        * deliveries
        / float(max_seconds - min_seconds + 1)
    )
    return least(greatest(delivery_id, lit(0)), lit(deliveries - 1))


def replay(
    df: DataFrame,
    delivery_expr: Column,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Split ``df`` by ``delivery_expr`` and stream the deliveries in order through a landing directory.

    The query terminates after each delivery, and ``start_query`` restarts it from its checkpoint for the next.
    """
    spark = df.sparkSession
    with scratch_folder(spark, "replay") as temp_dir:
        pending_dir = temp_dir / "waiting"
        landing_dir = temp_dir / "landing"
        df.withColumn("delivery", delivery_expr).write.parquet(
            str(pending_dir), partitionBy="delivery"
        )
        delivery_ids = sorted(
            int(name.partition("=")[2])
            for name in pending_dir.names()
            if name.startswith("delivery=")
        )
        landing_dir.make_folder()
        stream_df = (
            spark.readStream.schema(df.schema)
            .option("recursiveFileLookup", True)
            .parquet(str(landing_dir))
        )
        for delivery_id in delivery_ids or [None]:
            if delivery_id is not None:
                (pending_dir / f"delivery={delivery_id}").move_to(
                    landing_dir / str(delivery_id)
                )
            start_query(stream_df).awaitTermination()
