"""Graph analyses of postings, with edges directed from the debited to the credited account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    lit,
)

from daybook.operators.graphs import (
    connected_components,
    find_earliest_arrivals,
    page_rank,
)
from daybook.operators.joins import join_skewed
from daybook.operators.sizes import materialise_for_sizing
from daybook.periods import Period
from daybook.scratch import stage


def _exclude_self_postings(postings: DataFrame) -> DataFrame:
    return postings.where("debet_account_rk != credit_account_rk")


def find_connected_components(postings: DataFrame, min_days: int = 5) -> DataFrame:
    """Find connected components, linking account pairs that have postings on at least ``min_days`` distinct days.

    ``cluster_id`` is the smallest account key in the component, and ``links`` is the account's degree.
    """
    account_columns = ("debet_account_rk", "credit_account_rk")
    edges = stage(
        _exclude_self_postings(postings)
        .groupBy(
            least(*account_columns).alias("low"),
            greatest(*account_columns).alias("high"),
        )
        .agg(count_distinct("oper_date").alias("days"))
        .where(col("days") >= min_days)
    ).rows
    components = connected_components(edges).toDF("account_rk", "cluster_id")
    component_sizes = components.groupBy("cluster_id").agg(
        count("*").alias("cluster_size")
    )
    degrees = (
        edges.select(explode(array("low", "high")).alias("account_rk"))
        .groupBy("account_rk")
        .count()
    )
    return (
        join_skewed(components, materialise_for_sizing(component_sizes), ["cluster_id"])
        .join(degrees, "account_rk")
        .select("account_rk", "cluster_id", "cluster_size", col("count").alias("links"))
    )


def compute_pagerank(postings: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each account's PageRank, treating each posting between two accounts as one edge. Scores sum to 1."""
    edges = (
        _exclude_self_postings(postings)
        .groupBy("debet_account_rk", "credit_account_rk")
        .count()
    )
    ranks = page_rank(edges.toDF("source", "target", "weight"), iterations)
    return ranks.withColumnsRenamed(
        {"node": "account_rk", "out_weight": "out_postings", "in_weight": "in_postings"}
    )


def trace_largest_payment(postings: DataFrame, period: Period) -> DataFrame:
    """Return every account reachable from the period's largest credit, with its earliest arrival date.

    Funds can leave an account through any positive debit booked on or after their arrival date.
    """
    largest_credit = (
        postings.where(period.holds("oper_date"))
        .dropna(subset="credit_amount")
        .orderBy(desc("credit_amount"), "oper_date", "credit_account_rk")
        .select(
            col("credit_account_rk").alias("node"), col("oper_date").alias("arrival")
        )
        .limit(1)
    )
    start = stage(
        largest_credit, account=F.min("node"), day=F.min("arrival").cast("string")
    )
    payments = (
        _exclude_self_postings(postings)
        .where(
            (col("debet_amount") > 0)
            & (col("oper_date") >= lit(start.figures["day"]).cast("date"))
        )
        .select("debet_account_rk", "credit_account_rk", "oper_date")
    )
    return find_earliest_arrivals(
        payments.toDF("source", "target", "time"), start.rows
    ).select(
        col("node").alias("account_rk"),
        col("arrival").alias("reached_on"),
        (col("node") == lit(start.figures["account"])).alias("is_start"),
    )
