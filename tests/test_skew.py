"""Tests for operator correctness and partition balance when one hot key holds a third of the rows."""

from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    row_number,
    spark_partition_id,
)

from daybook.operators.joins import join_skewed, broadcast_if_small
from daybook.operators.running import explode_range, exact_quantiles, running_totals
from daybook.operators.skew import HotKeys
from tests.support import to_multiset, get_query_plan

NUM_ROWS = 30_000


@pytest.fixture(scope="session")
def facts(shuffling_spark):
    """Return a skewed DataFrame where key 0 has a third of the rows, half of which are identical."""
    return shuffling_spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS key",
        "if(id % 6 = 0, 5, hash(id) % 40) AS value",
    )


def largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_detects_only_hot_key(facts):
    assert HotKeys(facts, "key").keys == [0]
    assert HotKeys(facts.groupBy("key").count(), "key", counted="count").keys == [0]
    assert HotKeys(facts.where("key > 0"), "key").keys == []
    assert HotKeys(facts.where("key < 0"), "key").keys == []


@pytest.mark.side_by_side
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(shuffling_spark, facts, how):
    dimension_df = shuffling_spark.range(600).selectExpr(
        "id div 2 AS key", "id AS label"
    )
    assert to_multiset(join_skewed(facts, dimension_df, ["key"], how)) == to_multiset(
        facts.join(dimension_df, "key", how)
    )


def test_skew_join_spreads_hot_key_across_partitions(shuffling_spark):
    session = shuffling_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    facts_df = session.range(NUM_ROWS, numPartitions=32).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    dimension_df = session.range(NUM_ROWS).toDF("key")
    assert largest_task_share(facts_df.join(dimension_df, "key")) > 1 / 3
    assert largest_task_share(join_skewed(facts_df, dimension_df, ["key"])) < 1 / 8


def test_lookup_above_size_limit_is_not_broadcast(shuffling_spark, facts, monkeypatch):
    lookup_df = shuffling_spark.range(500).toDF("key")
    assert "Broadcast" in get_query_plan(
        facts.join(broadcast_if_small(lookup_df), "key")
    )
    monkeypatch.setattr("daybook.operators.joins.LOOKUP_LIMIT_BYTES", 100)
    assert "Broadcast" not in get_query_plan(
        facts.join(broadcast_if_small(lookup_df), "key")
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("keys", [["key"], []], ids=["by key", "overall"])
def test_running_totals_match_plain_window(facts, keys):
    df = facts.withColumn("part", floor(col("value") / 25))
    value_col = expr("nullif(value, -39)")
    actual_df = running_totals(
        df, keys, ["value"], {"total": value_col}, restart_on=["part"]
    )
    expected_df = (
        df.withColumn(
            "place", row_number().over(Window.partitionBy(*keys).orderBy("value"))
        )
        .withColumn("group_size", count("*").over(Window.partitionBy(*keys)))
        .withColumn(
            "total",
            F.sum(value_col).over(Window.partitionBy(*keys, "part").orderBy("place")),
        )
        .fillna(0, subset="total")
    )
    assert to_multiset(actual_df) == to_multiset(expected_df)


def test_exact_quantiles_match_sorted_reference(facts):
    values_by_key = {}
    for key, value in facts.collect():
        values_by_key.setdefault(key, []).append(value)
    expected = [
        (key, len(values), sorted(values)[(len(values) - 1) // 2], max(values))
        for key, values in values_by_key.items()
    ]
    quantiles = {"median": Fraction(1, 2), "top": Fraction(1)}
    assert to_multiset(
        exact_quantiles(facts, ["key"], "value", quantiles)
    ) == to_multiset(expected)


def test_exploding_large_range_spreads_all_values_across_partitions(spark):
    numbers_df = explode_range(
        spark.sql("SELECT 5L AS first, 2000004L AS last"), "first", "last", "number"
    )
    assert tuple(numbers_df.selectExpr("count(*)", "sum(number)").first()) == (
        2_000_000,
        sum(range(5, 2_000_005)),
    )
    assert largest_task_share(numbers_df) < 1 / 2
