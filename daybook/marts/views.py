"""Data mart access: read the materialised marts, or compute them from the detail layer for ad hoc queries."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, when

from daybook.functions.accounting import (
    is_valid_account_type,
    coalesce_zero,
    sum_or_zero,
)
from daybook.marts.balances import (
    build_balance_events,
    build_balance_runs,
    compute_balance_intervals,
    balance_delta,
    expand_daily_balances,
    build_opening_balances,
    roll_forward,
)
from daybook.marts.legs import aggregate_daily_legs
from daybook.marts.turnover import (
    TurnoverRules,
    compute_daily_turnover,
    compute_legacy_turnover,
    with_rouble_amounts,
)
from daybook.marts.valuation import build_daily_rates, with_rate
from daybook.operators.merge import union_all
from daybook.operators.versions import get_latest_versions
from daybook.periods import ONE_DAY, Period
from daybook.schemas import (
    ACCOUNT_ATTRIBUTES,
    ACCOUNT_HISTORY,
    ACCOUNTS,
    BALANCE_MART,
    FORM101_MEASURES,
    MART_AMOUNT,
    POSTINGS,
    RATES,
    SOURCE_BALANCES,
    TURNOVER_MART,
    TableSpec,
)
from daybook.sources.warehouse import TableSource, Warehouse


def require_source_balances(tables: TableSource, day: date) -> None:
    """Raise if the source has balances but none for ``day``, since every account would then open at 0."""
    if (
        tables.read(SOURCE_BALANCES, Period.of_day(day)).isEmpty()
        and not tables.read(SOURCE_BALANCES).isEmpty()
    ):
        raise ValueError(
            f"{SOURCE_BALANCES.name} has no balances of {day}; open on a day that it has"
        )


class StoredMarts:
    """Marts materialised in a warehouse. Reading a day that was never loaded raises instead of returning zeros."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.tables = warehouse

    @property
    def turnover(self) -> DataFrame:
        return self.tables.read(TURNOVER_MART)

    def read(self, mart: TableSpec, period: Period) -> DataFrame:
        loaded_partitions = set(self.tables.table(mart).filled_partitions())
        if missing_days := [
            day for day in period.days() if str(day) not in loaded_partitions
        ]:
            raise ValueError(f"{mart.name} has not been filled for {missing_days[0]}")
        return self.tables.read(mart, period)

    def last_complete_day(self, since: date | None = None) -> date | None:
        """Return the balance mart's last contiguously loaded day, starting from ``since`` or its first day."""
        days = {
            date.fromisoformat(name)
            for name in self.tables.table(BALANCE_MART).filled_partitions()
        }
        first = since or min(days, default=None)
        return (
            min(day for day in days if day >= first and day + ONE_DAY not in days)
            if first in days
            else None
        )

    def balances_on(self, day: date) -> DataFrame:
        return self.read(BALANCE_MART, Period.of_day(day))

    def new_balances(self, period: Period, only: DataFrame | None = None) -> DataFrame:
        """Compute daily balances for ``period`` from the preceding day's balances and the period's turnover.

        ``only`` restricts the result to the accounts in its ``account_rk`` column.
        """
        inputs = [
            self.tables.read(ACCOUNTS),
            self.balances_on(period.opening_day),
            self.read(TURNOVER_MART, period),
        ]
        if only is not None:
            inputs = [df.join(only, "account_rk", "left_semi") for df in inputs]
        return expand_daily_balances(roll_forward(*inputs, period), period)

    def account_totals(self, month: Period) -> DataFrame:
        """Return totals for each account effective during ``month``, with its latest attributes in that month.

        ``balance_in``, ``turn_deb``, ``turn_cre`` and ``balance_out`` are in roubles and default to 0.
        """
        turnover = self.read(TURNOVER_MART, month)
        measures = union_all(
            self.balances_on(month.opening_day).selectExpr(
                "account_rk", "balance_out_rub AS balance_in"
            ),
            turnover.selectExpr(
                "account_rk",
                "debet_amount_rub AS turn_deb",
                "credit_amount_rub AS turn_cre",
            ),
            self.balances_on(month.last).selectExpr(
                "account_rk", "balance_out_rub AS balance_out"
            ),
        )
        totals = measures.groupBy("account_rk").agg(
            *(F.sum(name).alias(name) for name in FORM101_MEASURES)
        )
        return (
            get_latest_versions(self.tables.read(ACCOUNTS), ACCOUNT_HISTORY, month)
            .selectExpr("account_rk", *ACCOUNT_ATTRIBUTES)
            .join(totals.hint("merge"), "account_rk", "left")
            .withColumns(
                {
                    name: coalesce_zero(name).cast(MART_AMOUNT)
                    for name in FORM101_MEASURES
                }
            )
        )


class MartViews:
    """Marts for ``period``, computed on demand from the detail-layer ``tables``.

    Opening balances come from the source balances of ``opening_day``, by default the day before the period.
    Pass the period's ``aggregate_daily_legs`` result as ``sums``, if available, to avoid rereading the postings.
    """

    def __init__(
        self,
        tables: TableSource,
        period: Period,
        rules: TurnoverRules = TurnoverRules.WRITTEN,
        opening_day: date | None = None,
        sums: DataFrame | None = None,
    ) -> None:
        self.tables = tables
        self._period = period
        self._rules = rules
        self._sums = sums
        self._opening_day = opening_day or period.opening_day
        if self._opening_day > period.opening_day:
            raise ValueError(f"the opening day {opening_day} must lie before {period}")

    @cached_property
    def turnover(self) -> DataFrame:
        compute = (
            compute_daily_turnover
            if self._rules is TurnoverRules.WRITTEN
            else compute_legacy_turnover
        )
        read = self.tables.read
        return compute(
            read(POSTINGS, self._period), read(ACCOUNTS), read(RATES), self._period
        )

    @cached_property
    def opening(self) -> DataFrame:
        """The balance mart rows for the day before the period."""
        day = self._period.opening_day
        if self._opening_day < day:
            return MartViews(
                self.tables, Period(self._opening_day + ONE_DAY, day), self._rules
            ).balances_on(day)
        require_source_balances(self.tables, day)
        return build_opening_balances(
            self.tables.read(SOURCE_BALANCES, Period.of_day(day)),
            self.tables.read(RATES),
            day,
        )

    @cached_property
    def runs(self) -> DataFrame:
        return build_balance_runs(
            self.tables.read(ACCOUNTS), self.opening, self._period
        )

    @cached_property
    def stretches(self) -> DataFrame:
        return compute_balance_intervals(self._events(self.runs), self._period)

    def balances_on(self, day: date) -> DataFrame:
        return (
            self.opening
            if day == self._period.opening_day
            else self.new_balances(Period.of_day(day))
        )

    def new_balances(self, period: Period) -> DataFrame:
        self._require(period)
        return expand_daily_balances(self.stretches, period)

    def account_totals(self, month: Period) -> DataFrame:
        """See :meth:`StoredMarts.account_totals`. A day's balance is a plain sum over the run containing that day."""
        self._require(month)
        account_window = Window.partitionBy("account_rk")
        start_if_in_month = when(month.holds("valid_from"), col(ACCOUNT_HISTORY.start))
        latest = {
            f"latest_{name}": max_by(name, start_if_in_month).over(account_window)
            for name in ACCOUNT_ATTRIBUTES
        }

        def run_start_as_of(day: date) -> Column:
            has_balance = (
                expr(f"DATE'{day}' BETWEEN valid_from AND valid_to")
                & is_valid_account_type()
            )
            return F.max(when(has_balance, col("run_start"))).over(account_window)

        def balance_as_of(day: date, run_col: str) -> Column:
            return sum_or_zero(
                when(
                    expr(f"run_start = {run_col} AND on_date <= DATE'{day}'"),
                    balance_delta(self._period, "_rub"),
                )
            )

        def sum_turnover(amount_col: str) -> Column:
            return sum_or_zero(when(month.holds("on_date"), col(amount_col)))

        if month.first == self._period.first:
            balance_in = coalesce_zero(F.first("opening_rub")).cast(MART_AMOUNT)
        else:
            balance_in = balance_as_of(month.opening_day, "eve_run")
        runs = self.runs.withColumns(
            latest
            | {
                "eve_run": run_start_as_of(month.opening_day),
                "last_run": run_start_as_of(month.last),
            }
        )
        return (
            self._events(runs.where("latest_char_type IS NOT NULL"))
            .groupBy(
                "account_rk",
                *(col(f"latest_{name}").alias(name) for name in ACCOUNT_ATTRIBUTES),
            )
            .agg(
                balance_in.alias("balance_in"),
                sum_turnover("debet_amount_rub").alias("turn_deb"),
                sum_turnover("credit_amount_rub").alias("turn_cre"),
                balance_as_of(month.last, "last_run").alias("balance_out"),
            )
        )

    def _events(self, runs: DataFrame) -> DataFrame:
        if self._rules is TurnoverRules.LEGACY:
            return build_balance_events(runs, self.turnover)
        # Runs already carry each day's currency, so converting to roubles here avoids a second join to accounts.
        sums = (
            aggregate_daily_legs(self.tables.read(POSTINGS, self._period))
            if self._sums is None
            else self._sums
        )
        events = build_balance_events(runs, sums)
        return with_rouble_amounts(
            with_rate(events, build_daily_rates(self.tables.read(RATES), self._period))
        )

    def _require(self, period: Period) -> None:
        if period.first < self._period.first or period.last > self._period.last:
            raise ValueError(
                f"the marts are computed for {self._period}, which does not hold {period}"
            )


Marts = StoredMarts | MartViews
