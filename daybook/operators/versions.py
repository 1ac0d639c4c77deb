"""Timelines and point-in-time lookups for versioned (SCD Type 2) tables.

An *interval* is a row valid from ``valid_from`` to ``valid_to``, inclusive. An entity has at most one
version per start date, so every window here is bounded by the number of calendar days. No operator
compares an entity's versions pairwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    lead,
    least,
    length,
    lit,
    sequence,
    trunc,
    when,
)

from daybook.operators.joins import hint_join_strategy, join_on, join_skewed
from daybook.operators.merge import union_all
from daybook.operators.sizes import is_small
from daybook.operators.skew import HotKeys
from daybook.periods import Period, day_literal
from daybook.schemas import HistorySpec

# The dates a timeline should cover: one period for all entities, or per-entity ranges from get_monthly_date_ranges.
Days = Period | DataFrame

# Day numbers from year 1 to year 9999 fit in this many bits.
_DAY_BITS = 22


def overlaps_period(history: HistorySpec, period: Period) -> Column:
    """Return a predicate for versions that cover at least one day of ``period``."""
    start, end = history.start, history.end
    end_condition = (
        f"{end} IS NULL OR {end} >= DATE'{period.first}' AND {end} >= {start}"
    )
    return expr(f"{start} <= DATE'{period.last}' AND ({end_condition})")


def get_latest_versions(
    versions: DataFrame, history: HistorySpec, period: Period
) -> DataFrame:
    """Return each entity's latest-starting version that overlaps ``period``."""
    recency = f"row_number() OVER (PARTITION BY {history.entity} ORDER BY {history.start} DESC) AS _recency"
    return (
        versions.where(overlaps_period(history, period))
        .selectExpr("*", recency)
        .where("_recency = 1")
        .drop("_recency")
    )


def get_versions_as_of(
    versions: DataFrame, history: HistorySpec, day: date
) -> DataFrame:
    return get_latest_versions(versions, history, Period.of_day(day))


def max_prior_end(history: HistorySpec) -> Column:
    """Return the latest end date among the entity's earlier-starting versions, ignoring empty date ranges."""
    start = col(history.start)
    end = col(history.end)
    prior_window = (
        Window.partitionBy(history.entity)
        .orderBy(start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.max(when(start <= end, end)).over(prior_window)


def each_day(intervals: DataFrame) -> DataFrame:
    """Explode each interval into one row per day, with the date in ``on_date``."""
    exploded = intervals.selectExpr(
        "*", "explode(sequence(0, datediff(valid_to, valid_from))) AS _offset"
    )
    return exploded.selectExpr("* EXCEPT (_offset)", "valid_from + _offset AS on_date")


def get_monthly_date_ranges(
    df: DataFrame, entity: str, start_col: str, end_col: str | None = None
) -> DataFrame:
    """Return the :data:`Days` that ``df`` spans per entity and month, from min ``start_col`` to max ``end_col``.

    ``row_count`` is the number of input rows in each range.
    """
    aggregates = [
        F.min(start_col).alias("_first"),
        F.max(end_col or start_col).alias("_last"),
        count("*").alias("row_count"),
    ]
    return (
        df.groupBy(entity, trunc(start_col, "month").alias("_month"))
        .agg(*aggregates)
        .drop("_month")
    )


def clip_to_months(versions: DataFrame, history: HistorySpec, days: Days) -> DataFrame:
    """Split each version into one interval per month, clipped to ``days``."""
    start, end = history.start, history.end
    if isinstance(days, Period):
        first = f"DATE'{days.first}'"
        last = f"DATE'{days.last}'"
        covered_months = f"sequence(trunc(greatest({start}, {first}), 'month'), least({end}, {last}), INTERVAL 1 MONTH)"
        month = first if len(days.months()) == 1 else f"explode({covered_months})"
        by_month = versions.where(overlaps_period(history, days)).selectExpr(
            "*", f"{month} AS _month"
        )
        with_ranges = by_month.selectExpr(
            "*",
            f"greatest(_month, {first}) _first",
            f"least(last_day(_month), {last}) _last",
        )
    else:
        with_ranges = versions.join(days, history.entity)
    bounds = [
        f"greatest({start}, _first) AS valid_from",
        f"least({end}, _last) AS valid_to",
    ]
    return with_ranges.selectExpr(*versions.columns, *bounds).where(
        "valid_from <= valid_to"
    )


def build_monthly_timeline(
    versions: DataFrame, history: HistorySpec, days: Days
) -> DataFrame:
    """Return the intervals within ``days`` during which each version is effective, partitioned by entity.

    Intervals do not overlap or cross month boundaries, so an entity has at most 31 per month.
    Each month's days are encoded as a bitmask: a version keeps the bits that it covers and no later
    version does, and each run of consecutive set bits becomes an interval.
    """
    later_versions = f"""PARTITION BY {history.entity}, _month ORDER BY {history.start} DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
    start_bit_range = (
        "sequence(bit_count((_starts & -_starts) - 1), length(bin(_starts)) - 1)"
    )
    return (
        clip_to_months(versions.repartition(history.entity), history, days)
        .selectExpr(
            *versions.columns,
            "trunc(valid_from, 'month') AS _month",
            "shiftleft(2L, datediff(valid_to, _month)) - shiftleft(1L, datediff(valid_from, _month)) AS _covered",
        )
        .selectExpr(
            "*",
            f"_covered & ~coalesce(bit_or(_covered) OVER ({later_versions}), 0) AS _won",
        )
        .selectExpr("*", "_won & ~shiftleft(_won, 1) AS _starts")
        .where("_won != 0")
        .selectExpr("*", f"explode({start_bit_range}) AS _bit")
        .where("getbit(_starts, _bit) = 1")
        .selectExpr(
            *versions.columns,
            "_month + _bit AS valid_from",
            # Adding the lowest bit of a run of set bits clears exactly that run.
            "_month + _bit + bit_count(_won & ~(_won + shiftleft(1L, _bit))) - 1 AS valid_to",
        )
    )


def join_as_of(
    facts: DataFrame,
    timeline: DataFrame,
    entity: str,
    columns: Sequence[Column | str],
    *,
    day: str = "on_date",
    how: str = "inner",
    size: int | None = None,
    busy: HotKeys | None = None,
) -> DataFrame:
    """Join ``columns`` from a :func:`build_monthly_timeline` result to each fact by ``entity``, as of its ``day``.

    The join keys are entity and month, so a fact is compared with at most 31 intervals regardless of history length.
    Facts with one row per entity and day cannot be skewed; otherwise, pass the hot entities to salt as ``busy``.
    """
    keys = [entity, "_month"]
    is_effective = expr(f"{day} BETWEEN _from AND _to")
    bounds = [
        "trunc(valid_from, 'month') AS _month",
        "valid_from AS _from",
        "valid_to AS _to",
    ]
    intervals = timeline.select(entity, *map(expr, bounds), *columns)
    facts = facts.selectExpr("*", f"trunc({day}, 'month') AS _month")
    if busy:
        joined = join_skewed(
            facts, intervals, keys, how, is_effective, size=size, busy=busy
        )
    else:
        joined = join_on(
            facts, hint_join_strategy(intervals, size), keys, how, is_effective
        )
    return joined.drop("_month", "_from", "_to")


def join_intervals(
    batch_totals: DataFrame,
    intervals: DataFrame,
    entity: str,
    day: str,
    how: str = "inner",
) -> DataFrame:
    """Join each row of a streaming micro-batch to the :func:`full_timeline` interval effective on its ``day``.

    ``batch_totals`` is aggregated by entity and time, so the date range bounds the rows per entity on both sides.
    Stage it first so that its size is known: for a small batch, the timeline is scanned but not shuffled.
    For a large batch, pre-filtering the timeline by entity would cause the very shuffle it is meant to avoid.
    """
    if is_small(entities := batch_totals.select(entity)):
        intervals = intervals.join(hint_join_strategy(entities), entity, "left_semi")
    return join_on(
        batch_totals,
        intervals,
        [entity],
        how,
        expr(f"{day} BETWEEN valid_from AND valid_to"),
    )


def full_timeline(versions: DataFrame, history: HistorySpec) -> DataFrame:
    """Return each version's effective intervals over the full history. Open-ended intervals end on 9999-12-31.

    An interval begins when a version starts, or when an older version resumes because a later one
    nested in it has ended. It lasts until its version ends or the next interval begins.
    """
    entity = history.entity
    start = col(history.start)
    end = col(history.end)
    spans = versions.withColumn(
        history.end, coalesce(end, day_literal(date.max))
    ).where(start <= end)
    resume_dates = (
        spans.withColumn("_reach", max_prior_end(history))
        .where(end < col("_reach"))
        .select(entity, date_add(end, 1).alias("valid_from"))
    )
    resumed = _find_effective_start(resume_dates, spans, history).where(
        start < col("valid_from")
    )
    interval_starts = union_all(
        spans.withColumn("valid_from", start),
        resumed.join(spans, [entity, history.start]),
    )
    next_start = lead("valid_from").over(
        Window.partitionBy(entity).orderBy("valid_from")
    )
    return interval_starts.withColumn("valid_to", least(end, date_sub(next_start, 1)))


def _find_effective_start(
    query_dates: DataFrame, spans: DataFrame, history: HistorySpec
) -> DataFrame:
    """For each entity and ``valid_from`` date, find the latest start among the spans that cover it.

    Uses the relational interval tree of Kriegel, Pötke and Seidl (2000). The date range is bisected
    recursively, and each span is assigned to the level where a split point first separates its endpoints.
    Left of the split a span covers the days from its start, and right of it the days up to its end, so one
    running maximum towards the split resolves all dates on each side. Each date is queried at every level.
    """
    entity = history.entity
    start = history.start
    origin = day_literal(date.min)
    start_offset = datediff(start, origin)
    end_offset = datediff(history.end, origin) + 1
    endpoints = spans.select(
        entity,
        start,
        (length(F.bin(start_offset.bitwiseXOR(end_offset))) - 1).alias("_level"),
        explode(array(start_offset, end_offset)).alias("_day"),
    )
    queries = query_dates.select(
        entity,
        "valid_from",
        datediff("valid_from", origin).alias("_day"),
        explode(sequence(lit(0), lit(_DAY_BITS - 1))).alias("_level"),
    )
    # Break same-day ties by placing span endpoints at 2 * day and queries at 2 * day + 1.
    towards_split = expr(
        "if(getbit(_day, _level) = 0, 1, -1) * (2 * _day + int(valid_from IS NOT NULL))"
    )
    subtree_window = Window.partitionBy(
        entity, "_level", expr("shiftright(_day, _level)")
    ).orderBy(towards_split)
    candidates = union_all(endpoints, queries).withColumn(
        start, F.max(start).over(subtree_window)
    )
    return (
        candidates.dropna(subset="valid_from")
        .groupBy(entity, "valid_from")
        .agg(F.max(start).alias(start))
    )


def with_run_start(
    intervals: DataFrame, entity: str, run_condition: Column | None = None
) -> DataFrame:
    """Add ``run_start``, the first day of the contiguous run that each interval belongs to (gaps and islands).

    A new run starts after a gap or where ``run_condition`` is not met. An entity's intervals
    must not overlap.
    """
    continues_run = expr(f"datediff(valid_from, {lag_sql('valid_to', entity)}) = 1")
    if run_condition is not None:
        continues_run &= run_condition
    cumulative_window = (
        f"PARTITION BY {entity} ORDER BY valid_from ROWS UNBOUNDED PRECEDING"
    )
    return intervals.withColumn("_joins", continues_run).selectExpr(
        "* EXCEPT (_joins)",
        f"max(if(_joins, NULL, valid_from)) OVER ({cumulative_window}) AS run_start",
    )


def lag_sql(value: str, entity: str) -> str:
    """Return a SQL expression for ``value`` in the entity's previous interval."""
    return f"lag({value}) OVER (PARTITION BY {entity} ORDER BY valid_from)"


def merge_adjacent_intervals(
    intervals: DataFrame, entity: str, attributes: Sequence[str]
) -> DataFrame:
    """Merge an entity's adjacent intervals that have identical ``attributes``."""
    values = f"struct({', '.join(attributes)})"
    return (
        with_run_start(intervals, entity, expr(f"{lag_sql(values, entity)} = {values}"))
        .groupBy(entity, *attributes, col("run_start").alias("valid_from"))
        .agg(F.max("valid_to").alias("valid_to"))
    )
