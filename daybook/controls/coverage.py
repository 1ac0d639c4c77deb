"""Coverage checks for records the marts silently drop or convert at rate 1 due to a missing account version or rate."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    max_by,
    when,
)

from daybook.functions.accounting import (
    to_roubles,
    is_rouble,
    is_valid_account_type,
    sum_or_zero,
)
from daybook.marts.legs import explode_posting_legs
from daybook.marts.valuation import (
    CURRENCY_DAY_KEY,
    BookedAccounts,
    build_daily_rates,
    with_currency_column,
    with_rate,
)
from daybook.operators.versions import overlaps_period
from daybook.periods import ONE_DAY, Period
from daybook.schemas import ACCOUNT_HISTORY, AMOUNT_TOTAL, CURRENCY_HISTORY


def find_orphan_legs(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate, per account, the legs whose account is "unknown" or was "not_in_force" on the posting date."""
    legs = explode_posting_legs(postings)
    orphans = (
        BookedAccounts(legs, accounts)
        .describe(legs, ["currency_rk"])
        .where("currency_rk IS NULL")
        .groupBy("account_rk")
        .agg(
            count_if("is_credit").alias("credit_legs"),
            count_if(~col("is_credit")).alias("debit_legs"),
            sum_or_zero("if(is_credit, amount, NULL)", AMOUNT_TOTAL).alias(
                "credit_amount"
            ),
            sum_or_zero("if(is_credit, NULL, amount)", AMOUNT_TOTAL).alias(
                "debet_amount"
            ),
            F.min("oper_date").alias("first_date"),
            F.max("oper_date").alias("last_date"),
        )
    )
    known_accounts = accounts.groupBy("account_rk").agg(
        lit("not_in_force").alias("reason")
    )
    return orphans.join(known_accounts, "account_rk", "left").select(
        "account_rk",
        coalesce("reason", lit("unknown")).alias("reason"),
        *orphans.columns[1:],
    )


def compute_default_rate_turnover(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return turnover converted at the default rate of 1 per day and foreign currency, with the last known rate."""
    legs = explode_posting_legs(postings)
    booked_accounts = BookedAccounts(legs, accounts)
    default_rate_turnover = (
        booked_accounts.describe(legs, ["currency_rk", "currency_code"])
        .where(~is_rouble())
        .withColumnRenamed("oper_date", "on_date")
        .join(
            build_daily_rates(rates, booked_accounts.currency_days),
            CURRENCY_DAY_KEY,
            "left",
        )
        .where("reduced_cource IS NULL")
        .groupBy(
            *CURRENCY_DAY_KEY,
            when(isnull("rate_date"), "missing").otherwise("null_rate").alias("reason"),
        )
        .agg(
            count("*").alias("legs"),
            count_distinct("account_rk").alias("accounts"),
            sum_or_zero("abs(amount)", AMOUNT_TOTAL).alias("amount"),
        )
    )
    open_ended_rates = rates.dropna(subset="reduced_cource").withColumns(
        {
            CURRENCY_HISTORY.end: lit(None).cast("date"),
            "last_known_rate": col("reduced_cource"),
        }
    )
    return with_currency_column(
        default_rate_turnover,
        open_ended_rates,
        booked_accounts.currency_days,
        "last_known_rate",
    ).select(
        "on_date",
        "currency_rk",
        "reason",
        "legs",
        "accounts",
        "amount",
        "last_known_rate",
    )


def find_opening_exceptions(
    source_balances: DataFrame, accounts: DataFrame, rates: DataFrame, day: date
) -> DataFrame:
    """Return the non-zero source balances on ``day`` that do not carry forward correctly to the next day.

    The balance mart drops balances whose account is "unknown", "not_in_force" or has "no_type" on the next
    day. Balances whose currency differs from the account's ("other_currency") carry forward unconverted.
    """
    start_if_effective = when(
        overlaps_period(ACCOUNT_HISTORY, Period.of_day(day + ONE_DAY)),
        col(ACCOUNT_HISTORY.start),
    )
    next_day_accounts = accounts.groupBy("account_rk").agg(
        count("*").alias("versions"),
        max_by("currency_rk", start_if_effective).alias("account_currency_rk"),
        max_by(is_valid_account_type(), start_if_effective).alias("is_typed"),
    )
    reason = (
        when(isnull("versions"), "unknown")
        .when(isnull("account_currency_rk"), "not_in_force")
        .when(~col("is_typed"), "no_type")
        .when(
            ~col("currency_rk").eqNullSafe(col("account_currency_rk")), "other_currency"
        )
    )
    balances = source_balances.where(
        (col("on_date") == day) & (col("balance_out") != 0)
    )
    return (
        with_rate(
            balances.join(next_day_accounts, "account_rk", "left"),
            build_daily_rates(rates, Period.of_day(day)),
        )
        .select(
            "account_rk",
            reason.alias("reason"),
            "currency_rk",
            "account_currency_rk",
            "balance_out",
            "rate",
        )
        .dropna(subset="reason")
        .withColumn("balance_out_rub", to_roubles("balance_out"))
        .drop("rate")
    )
