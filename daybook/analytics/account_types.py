"""Classify accounts as active or passive from their posting patterns.

Uses linear discriminant analysis (LDA). Its sufficient statistics are counts, sums and cross products of
the features, so a single aggregation is enough to fit the models for all cross-validation folds.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    max_by,
    pmod,
    try_divide,
    when,
)

from daybook.functions.accounting import ACTIVE, PASSIVE, is_valid_account_type
from daybook.marts.legs import explode_posting_legs
from daybook.scratch import stage

FEATURES = [
    "debit_share_of_legs",
    "debit_share_of_partners",
    "debit_share_of_amounts",
    "log_legs",
]

_RIDGE_PENALTY = 1e-4


def build_account_features(postings: DataFrame) -> DataFrame:
    """Return each account's leg count, its logarithm, and the debit share of legs, counterparties and amounts."""

    def debit_share(value: Column) -> Column:
        debit_total = F.sum(when(col("is_credit"), 0).otherwise(value)).cast("double")
        return coalesce(try_divide(debit_total, F.sum(value).cast("double")), lit(0.5))

    pair_totals = postings.groupBy("credit_account_rk", "debet_account_rk").agg(
        count("*").alias("legs"),
        *(F.sum(F.abs(name)).alias(name) for name in ("credit_amount", "debet_amount")),
    )
    return (
        explode_posting_legs(pair_totals)
        .groupBy("account_rk")
        .agg(
            F.sum("legs").alias("legs"),
            debit_share(col("legs")).alias("debit_share_of_legs"),
            debit_share(lit(1)).alias("debit_share_of_partners"),
            debit_share(col("amount")).alias("debit_share_of_amounts"),
            log(F.sum("legs")).alias("log_legs"),
        )
    )


def predict_account_types(
    postings: DataFrame, accounts: DataFrame, min_legs: int = 10, num_folds: int = 10
) -> DataFrame:
    """Predict the probability ``p_active`` and a ``suggested_type`` for known accounts with at least ``min_legs`` legs.

    The training set consists of accounts whose latest version has a valid type. Predictions are
    out-of-fold, so an account's own label never leaks into its score.
    """
    latest_types = accounts.groupBy("account_rk").agg(
        max_by("char_type", "data_actual_date").alias("char_type")
    )
    samples = stage(
        build_account_features(postings)
        .where(col("legs") >= min_legs)
        .join(latest_types, "account_rk")
        .withColumn("fold", pmod(F.hash("account_rk"), lit(num_folds)))
    ).rows

    terms = [lit(1.0), *map(col, FEATURES)]
    cross_products = array(
        *(F.sum(left * right) for left in terms for right in terms)
    ).alias("products")
    moments = (
        samples.where(is_valid_account_type())
        .groupBy("fold", "char_type")
        .agg(cross_products)
        .collect()
    )
    fold_weights = [
        _fit_linear_discriminant([row for row in moments if row.fold != fold])
        for fold in range(num_folds)
    ]

    weights = lit(fold_weights)[col("fold")]
    log_odds = sum(weights[index] * term for index, term in enumerate(terms))
    return samples.select(
        "account_rk", "legs", "char_type", (1 / (1 + exp(-log_odds))).alias("p_active")
    ).withColumn(
        "suggested_type", when(col("p_active") >= 0.5, ACTIVE).otherwise(PASSIVE)
    )


def _fit_linear_discriminant(moments: Sequence[Row]) -> list[float]:
    """Return the intercept and feature weights for the log odds of the active class."""
    num_terms = len(FEATURES) + 1
    counts = {}
    means = {}
    scatter = np.zeros((num_terms - 1, num_terms - 1))
    for char_type in (ACTIVE, PASSIVE):
        sums = np.reshape(
            [row.products for row in moments if row.char_type == char_type],
            (-1, num_terms, num_terms),
        ).sum(axis=0)
        counts[char_type] = sums[0, 0]
        means[char_type] = sums[0, 1:] / max(sums[0, 0], 1)
        scatter += sums[1:, 1:] - counts[char_type] * np.outer(
            means[char_type], means[char_type]
        )

    prior_log_odds = np.log((counts[ACTIVE] + 1) / (counts[PASSIVE] + 1))
    weights = np.zeros(num_terms - 1)
    if all(counts.values()):
        covariance = scatter / sum(counts.values()) + _RIDGE_PENALTY * np.eye(
            num_terms - 1
        )
        weights = np.linalg.solve(covariance, means[ACTIVE] - means[PASSIVE])
    intercept = prior_log_odds - weights @ (means[ACTIVE] + means[PASSIVE]) / 2
    # Round because the last digits depend on Spark's floating-point summation order.
    return np.round([intercept, *weights], 5).tolist()
