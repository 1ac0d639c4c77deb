"""Account segmentation using k-means clustering on usage features."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    expr,
    greatest,
    least,
    lit,
    log1p,
    stddev_pop,
)

from daybook.marts.legs import explode_posting_legs
from daybook.operators.merge import union_all
from daybook.scratch import stage

USAGE_FEATURES = ["credit_legs", "debit_legs", "counterparties", "active_days"]

_ACCOUNTS_PER_PARTITION = 2_000_000


def compute_account_usage(postings: DataFrame) -> DataFrame:
    """Return exact counts of credit legs, debit legs, counterparties and active days per account."""
    # Aggregate each unordered account pair once, then unpivot to one row per account in the pair.
    pair_counts = postings.groupBy(
        least("credit_account_rk", "debet_account_rk").alias("low"),
        greatest("credit_account_rk", "debet_account_rk").alias("high"),
    ).agg(
        expr("count_if(credit_account_rk <= debet_account_rk) AS to_low"),
        expr("count_if(credit_account_rk > debet_account_rk) AS to_high"),
    )
    leg_counts = pair_counts.selectExpr(
        "stack(2, low, to_low, to_high, high, to_high, to_low) AS (account_rk, credit_legs, debit_legs)",
        "int(low != high) AS counterparties",
    )
    # Count distinct days with bitmaps, each covering a 64-day block.
    day_counts = (
        explode_posting_legs(postings)
        .groupBy("account_rk", expr("shiftright(unix_date(oper_date), 6) AS block"))
        .agg(
            expr(
                "bit_count(bit_or(shiftleft(1L, unix_date(oper_date) & 63))) AS active_days"
            )
        )
    )
    return (
        union_all(leg_counts, day_counts)
        .groupBy("account_rk")
        .agg(*(F.sum(name).alias(name) for name in USAGE_FEATURES))
    )


def cluster_accounts_by_usage(postings: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each account's usage and ``segment``, assigned by k-means on standardised log-transformed features.

    The model is fitted on distinct feature vectors, weighted by account count. The vectors are partitioned
    and sorted by value, so the segments do not depend on the input's partitioning or row order.
    """
    usage = stage(
        compute_account_usage(postings),
        accounts=count("*"),
        **{name: F.round(stddev_pop(log1p(name)), 9) for name in USAGE_FEATURES},
    )
    if not any(usage.figures[name] for name in USAGE_FEATURES):
        return usage.rows.withColumn("segment", lit(0))
    # Distances are translation-invariant, so the features need scaling but not centring.
    feature_vector = array_to_vector(
        array(*(log1p(name) / (usage.figures[name] or 1.0) for name in USAGE_FEATURES))
    )
    distinct_points = (
        usage.rows.groupBy(*USAGE_FEATURES)
        .count()
        .repartition(
            math.ceil(usage.figures["accounts"] / _ACCOUNTS_PER_PARTITION) + 1,
            *USAGE_FEATURES,
        )
        .sortWithinPartitions(*USAGE_FEATURES)
        .withColumn("features", feature_vector)
    )
    k_means = KMeans(
        k=num_segments,
        weightCol="count",
        predictionCol="segment",
        maxIter=50,
        tol=0.01,
        seed=0,
    )
    return (
        k_means.fit(distinct_points)
        .transform(usage.rows.withColumn("features", feature_vector))
        .drop("features")
    )
