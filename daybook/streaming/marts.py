"""Incremental turnover and balance updates from the posting stream.

These jobs accept arbitrarily late postings, so there is no watermark to bound Spark's state store. The
target table holds the state instead: each batch is aggregated and appended, and totals are merged on read.
A batch therefore writes one row per changed key, regardless of table size. Accounts are read once at
startup.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode, expr, lit
from pyspark.sql.streaming import StreamingQuery

from daybook.functions.accounting import balance_change, is_valid_account_type
from daybook.marts.legs import (
    group_by_account_day,
    aggregate_daily_legs,
    explode_posting_legs,
)
from daybook.marts.turnover import with_rouble_amounts
from daybook.marts.valuation import (
    stage_account_intervals,
    build_daily_rates,
    with_rate,
)
from daybook.operators.versions import join_intervals, get_monthly_date_ranges
from daybook.periods import Period
from daybook.schemas import (
    ACCOUNTS,
    AMOUNT_TOTAL,
    RATES,
    SOURCE_BALANCES,
    TURNOVER_MART,
    Field,
    MergeSpec,
    TableSpec,
)
from daybook.scratch import stage
from daybook.sources.warehouse import Warehouse
from daybook.streaming.batches import MicroBatch, start

LIVE_BALANCES = TableSpec(
    "dm",
    "dm_account_balance_live",
    (
        Field("account_rk", "bigint"),
        Field("balance", AMOUNT_TOTAL),
        Field("legs", "bigint"),
        Field("last_oper_date", "date"),
    ),
    key=("account_rk",),
    fold=MergeSpec(
        (
            "sum(balance) AS balance",
            "sum(legs) AS legs",
            "max(last_oper_date) AS last_oper_date",
        )
    ),
)


def maintain_turnover(
    postings: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Add incoming postings to the turnover mart, regardless of their booking date."""
    turnover_table = warehouse.table(TURNOVER_MART)
    currency_intervals = stage_account_intervals(
        warehouse.read(ACCOUNTS), "currency_rk"
    )

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(turnover_table):
            return
        staged_totals = stage(
            aggregate_daily_legs(batch.rows),
            days=collect_set(col("on_date").cast("string")),
        )
        with_currency_df = join_intervals(
            staged_totals.rows, currency_intervals, "account_rk", "on_date"
        )
        daily_rates = _get_rates_for_days(
            warehouse.read(RATES), staged_totals.figures["days"]
        )
        turnover_table.append(
            batch.stamped(
                with_rouble_amounts(with_rate(with_currency_df, daily_rates))
            ),
            batch.marks,
        )

    return start(postings, warehouse, "turnover", process_batch, interval)


def _get_rates_for_days(rates_df: DataFrame, days: Iterable[str]) -> DataFrame:
    """Return :func:`build_daily_rates` for ``days``. An outlier date adds its own month, not the months in between."""
    on_date = explode(lit(sorted(days)).cast("array<date>"))
    currency_days_df = (
        rates_df.select("currency_rk").distinct().withColumn("on_date", on_date)
    )
    return build_daily_rates(
        rates_df, get_monthly_date_ranges(currency_days_df, "currency_rk", "on_date")
    )


def maintain_balances(
    postings: DataFrame,
    warehouse: Warehouse,
    opening_day: date,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each account's running balance, starting from the source balances on ``opening_day``.

    A leg booked after that date is applied only if its account has an effective version with a valid type
    on the booking date. Unlike the balance mart, this balance never resets to 0.
    """
    balances_table = warehouse.table(LIVE_BALANCES)
    type_intervals = stage_account_intervals(warehouse.read(ACCOUNTS), "char_type")
    if not balances_table.last_commit().version:
        opening_df = warehouse.read(SOURCE_BALANCES, Period.of_day(opening_day))
        balances_table.overwrite(
            opening_df.selectExpr(
                "*", "coalesce(balance_out, 0) balance", "0 legs", "NULL last_oper_date"
            )
        )

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(balances_table):
            return
        daily_totals_df = group_by_account_day(explode_posting_legs(batch.rows)).agg(
            expr("coalesce(sum(if(is_credit, -amount, amount)), 0) AS net_debit"),
            expr("count(*) AS legs"),
        )
        changes_df = (
            join_intervals(
                stage(daily_totals_df).rows, type_intervals, "account_rk", "on_date"
            )
            .where(is_valid_account_type())
            .withColumns(
                {
                    "balance": balance_change("net_debit"),
                    "last_oper_date": col("on_date"),
                }
            )
        )
        balances_table.append(
            changes_df.groupBy("account_rk").agg(
                *map(expr, LIVE_BALANCES.fold.aggregates)
            ),
            batch.marks,
        )

    return start(
        postings.where(col("oper_date") > opening_day),
        warehouse,
        "live_balances",
        process_batch,
        interval,
    )
