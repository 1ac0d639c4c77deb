"""Join helpers that broadcast only after a size check and otherwise salt hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
)

from daybook.operators.sizes import estimate_size_bytes, is_small
from daybook.operators.skew import HotKeys
from daybook.scratch import stage

# Rates, currencies and the chart of accounts do not grow with business volume, so they have their own
# broadcast threshold. Everything else uses spark.sql.autoBroadcastJoinThreshold.
LOOKUP_LIMIT_BYTES = 32 * 1024**2


def broadcast_if_small(df: DataFrame, size: int | None = None) -> DataFrame:
    """Mark a lookup table for broadcast if its size allows; otherwise the join shuffles."""
    if (estimate_size_bytes(df) if size is None else size) > LOOKUP_LIMIT_BYTES:
        df = stage(df).rows
        if estimate_size_bytes(df) > LOOKUP_LIMIT_BYTES:
            return df
    return broadcast(df)


def hint_join_strategy(dimension: DataFrame, size: int | None = None) -> DataFrame:
    """Hint a broadcast join if the dimension is small, otherwise a sort-merge join."""
    return (
        broadcast(dimension) if is_small(dimension, size) else dimension.hint("merge")
    )


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Equi-join on same-named key columns, with an optional extra join condition ``where``."""
    if where is None:
        return left.join(right, list(keys), how)
    right_aliases = {key: f"_right_{key}" for key in keys}
    keys_match = expr(
        " AND ".join(f"{key} = {alias}" for key, alias in right_aliases.items())
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), keys_match & where, how
    ).drop(*right_aliases.values())


def join_skewed(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    *,
    size: int | None = None,
    busy: HotKeys | None = None,
) -> DataFrame:
    """Join facts that may be skewed on the first join key to a dimension with few rows per key.

    A small dimension is broadcast. A larger one uses a shuffle join: fact rows with a hot key are
    salted, and the matching dimension rows are replicated for each salt value. Pass ``busy`` to avoid
    sampling the facts when a cheaper DataFrame has the same hot keys.
    """
    if is_small(dimension, size):
        return join_on(facts, broadcast(dimension), keys, how, where)
    busy = busy or HotKeys(facts, keys[0])
    if not busy.keys:
        return join_on(facts, dimension.hint("merge"), keys, how, where)
    # Salt by partition ID: it spreads even identical rows and is stable across task retries.
    salted_facts = facts.withColumn("_lane", spark_partition_id() % busy.lanes)
    replicated_dimension = dimension.withColumn(
        "_lane", explode(sequence(lit(0), busy.lanes - 1))
    )
    return join_on(
        salted_facts, replicated_dimension.hint("merge"), [*keys, "_lane"], how, where
    ).drop("_lane")
