"""Row numbers, running totals and exact quantiles over groups of any size.

A window function sorts each group in a single task. Groups too large for that are range-partitioned into
slices. Each slice is counted and summed independently, then offset by the totals of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    sequence,
    spark_partition_id,
)

from daybook.operators.joins import broadcast_if_small
from daybook.operators.sizes import get_shuffle_partitions
from daybook.operators.skew import HotKeys
from daybook.scratch import stage

_NUMBERS_PER_TASK = 100_000


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    totals: Mapping[str, Column] | None = None,
    *,
    restart_on: Sequence[str] = (),
    busy: HotKeys | None = None,
) -> DataFrame:
    """Add the row number within each group (``place``), the ``group_size``, and a running sum for each of ``totals``.

    Without ``keys``, all rows form one group. The sums, but not the row numbers, reset for each value
    of the ``restart_on`` columns, whose rows must be contiguous. Neither these columns nor the keys may
    be null. An all-null sum is 0. Pass ``busy`` when the hot values of the first key can be detected
    from a DataFrame that is cheaper to read than ``df``.
    """
    args = (keys, order, totals or {}, restart_on)
    if not keys:
        return running_totals_sliced(df, *args)
    busy = busy or HotKeys(df, keys[0])
    if not busy.overfill_a_task:
        return running_totals_windowed(df, *args)
    return running_totals_windowed(df.where(~busy.is_busy), *args).union(
        running_totals_sliced(df.where(busy.is_busy), *args)
    )


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _running_sums(
    totals: Mapping[str, Column], window: WindowSpec
) -> dict[str, Column]:
    return {
        name: coalesce(F.sum(value).over(_cumulative_frame(window)), lit(0))
        for name, value in totals.items()
    }


def running_totals_windowed(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    totals: Mapping[str, Column],
    restart_on: Sequence[str],
) -> DataFrame:
    """Compute :func:`running_totals` for groups that each fit in a single task."""
    group_window = Window.partitionBy(*keys).orderBy(*order)
    count = F.count("*")
    numbered = df.withColumns(
        {
            "place": count.over(_cumulative_frame(group_window)),
            "group_size": count.over(_unbounded_frame(group_window)),
        }
    )
    return numbered.withColumns(
        _running_sums(totals, Window.partitionBy(*keys, *restart_on).orderBy("place"))
    )


def running_totals_sliced(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    totals: Mapping[str, Column],
    restart_on: Sequence[str],
) -> DataFrame:
    """Compute :func:`running_totals` for a small number of arbitrarily large groups."""
    slices, slice_count = _sort_into_slices(df, [*keys, *order])
    slice_keys = ["_slice", *keys, *restart_on]
    group_window = Window.partitionBy(*keys).orderBy("_first_row")
    prior_window = (
        Window.partitionBy(*keys, *restart_on)
        .orderBy("_first_row")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summed = slices
    if totals:
        slice_window = Window.partitionBy(*slice_keys).orderBy("_row")
        summed = slices.repartitionById(slice_count, "_slice").withColumns(
            _running_sums(totals, slice_window)
        )

    # One row per slice and large group, so this scales with the partition count rather than the data volume.
    offsets = (
        slices.groupBy(*slice_keys)
        .agg(
            expr("min(_row) AS _first_row"),
            expr("count(*) AS _rows"),
            *(F.sum(value).alias(name) for name, value in totals.items()),
        )
        .select(
            *slice_keys,
            (
                F.sum("_rows").over(_cumulative_frame(group_window))
                - expr("_rows + _first_row - 1")
            ).alias("_shift"),
            F.sum("_rows").over(_unbounded_frame(group_window)).alias("group_size"),
            *(
                F.sum(name)
                .over(prior_window)
                .cast(summed.schema[name].dataType)
                .alias(f"_{name}")
                for name in totals
            ),
        )
    )
    return summed.join(broadcast_if_small(offsets), slice_keys).selectExpr(
        *df.columns,
        "_row + _shift AS place",
        "group_size",
        *(f"{name} + coalesce(_{name}, 0) AS {name}" for name in totals),
    )


def _sort_into_slices(
    df: DataFrame, order: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Range-partition ``df`` into sorted, evenly sized slices and return them with the slice count.

    ``_slice`` identifies the slice and ``_row`` increments within it. The source partition ID breaks ties,
    so rows with equal sort keys can be split too. The slices are staged because recomputing them would
    sample different range boundaries.
    """
    partitioned = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *order, "_origin"
    )
    numbered = partitioned.sortWithinPartitions(*order).selectExpr(
        *df.columns,
        "spark_partition_id() AS _slice",
        "monotonically_increasing_id() AS _row",
    )
    slices = stage(numbered, last=F.max("_slice"))
    return slices.rows, (slices.figures["last"] or 0) + 1


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, Fraction],
    busy: HotKeys | None = None,
) -> DataFrame:
    """Return each group's ``group_size`` n and, for each probability q, the value at the lowest rank >= q * n.

    Null values are ignored.
    """
    ranked = running_totals(
        df.select(*keys, value_col).dropna(subset=value_col),
        keys,
        [value_col],
        busy=busy,
    )
    quantiles = (
        expr(
            f"min({value_col}) FILTER (WHERE place * {q.denominator} >= group_size * {q.numerator}) AS {name}"
        )
        for name, q in probabilities.items()
    )
    return ranked.groupBy(*keys).agg(
        F.max("group_size").alias("group_size"), *quantiles
    )


def explode_range(
    df: DataFrame, start_col: str, end_col: str, output_col: str
) -> DataFrame:
    """Emit one row per integer from ``start_col`` to ``end_col`` inclusive, splitting long ranges across tasks."""
    chunks = df.withColumn(
        "_start", explode(sequence(start_col, end_col, lit(_NUMBERS_PER_TASK)))
    )
    numbers = sequence(
        "_start", least(col(end_col), col("_start") + (_NUMBERS_PER_TASK - 1))
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks.columns
    )
    return repartitioned.withColumn(output_col, explode(numbers)).drop("_start")
