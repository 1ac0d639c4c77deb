"""Union, upsert, merge and deduplication operators."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import array_contains, col, max_by, struct, when

from daybook.operators.sizes import is_small


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``changes`` into ``target`` by key. A small change set does not shuffle ``target``."""
    unchanged = target.join(changes.select(*keys), list(keys), "left_anti")
    return changes.select(*target.columns).unionByName(unchanged)


def merge_changes(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[[GroupedData], DataFrame],
    can_reaggregate: bool = False,
) -> DataFrame:
    """Merge ``changes`` into ``target``, using ``aggregate`` to combine each changed key's old and new rows into one.

    Separating changed from unchanged rows takes two scans of ``target``, and two shuffles unless the change set is
    small. Set ``can_reaggregate`` if ``aggregate`` preserves unchanged rows, allowing one aggregation over all rows.
    """
    if can_reaggregate and not is_small(changes.select(*keys)):
        return aggregate(union_all(target, changes).groupBy(*keys)).select(
            *target.columns
        )
    matched = target.join(changes, list(keys), "left_semi")
    unchanged = target.join(changes, list(keys), "left_anti")
    return (
        aggregate(union_all(matched, changes).groupBy(*keys))
        .select(*target.columns)
        .unionByName(unchanged)
    )


def deduplicate_by_precedence(
    df: DataFrame, keys: Sequence[str], *precedence: Column | str
) -> DataFrame:
    """Keep the row with the highest ``precedence`` values for each key.

    Uses an aggregation rather than a window so that duplicates are combined before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*precedence)).alias("_winner")
    )
    return deduplicated.select(*keys, "_winner.*")


def merge_partial_updates(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    precedence_col: str,
    update_mask_col: str,
) -> DataFrame:
    """For each key, take each of ``value_cols`` from the highest-precedence row that sets it.

    The array column ``update_mask_col`` lists the columns a row sets. An explicit null overwrites like any value.
    """
    precedence = col(precedence_col)
    latest_values = (
        max_by(name, when(array_contains(update_mask_col, name), precedence)).alias(
            name
        )
        for name in value_cols
    )
    return df.groupBy(*keys).agg(*latest_values)
