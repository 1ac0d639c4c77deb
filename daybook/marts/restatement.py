"""Restate the marts for closed periods. Only affected rows are recomputed, and every changed value is logged."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, when

from daybook.functions.accounting import to_roubles
from daybook.marts.legs import aggregate_daily_legs
from daybook.marts.turnover import value_turnover
from daybook.marts.valuation import build_daily_rates, with_rate
from daybook.marts.views import StoredMarts
from daybook.operators.sizes import materialise_for_sizing
from daybook.operators.versions import overlaps_period
from daybook.periods import Period
from daybook.runs import Run, step
from daybook.schemas import (
    ACCOUNT_HISTORY,
    ACCOUNTS,
    BALANCE_MART,
    MART_AMOUNT,
    POSTINGS,
    RATE,
    RATES,
    TURNOVER_MART,
    Field,
    TableSpec,
)
from daybook.scratch import observe_metrics, stage, staging_scope

ACCOUNT_DAY_KEY = list(TURNOVER_MART.key)
LINEAGE_COLUMNS = ["run_id", "mart_version"]


def _change_log_spec(table_name: str, *fields: Field) -> TableSpec:
    lineage_fields = [Field(name, "bigint") for name in LINEAGE_COLUMNS]
    key_fields = [Field("on_date", "date"), Field("account_rk", "bigint")]
    return TableSpec(
        "logs",
        table_name,
        (*lineage_fields, *key_fields, *fields),
        partition="mart_version",
    )


def _amount_fields(*names: str) -> list[Field]:
    return [Field(name, MART_AMOUNT) for name in names]


RESTATED_BALANCES_LOG = _change_log_spec(
    "restated_balances",
    *_amount_fields(
        "balance_before", "balance_after", "balance_rub_before", "balance_rub_after"
    ),
)
REVALUED_TURNOVER_LOG = _change_log_spec(
    "revalued_turnover",
    Field("currency_rk", "bigint"),
    Field("rate_before", RATE),
    Field("rate_after", RATE),
    *_amount_fields(
        "credit_rub_before", "credit_rub_after", "debit_rub_before", "debit_rub_after"
    ),
    *_amount_fields("credit_amount", "debet_amount"),
)

# Maps mart columns to the columns that hold their new values in the two change logs above.
_LOG_COLUMN_MAPPING = {
    "balance_out": "balance_after",
    "balance_out_rub": "balance_rub_after",
    "rate": "rate_after",
    "credit_amount_rub": "credit_rub_after",
    "debet_amount_rub": "debit_rub_after",
}


def row_change_log_spec(mart: TableSpec) -> TableSpec:
    """Return the change log spec for mart rows marked "appeared", "vanished" or "changed" after account changes."""
    amount_fields = _amount_fields(
        *(
            f"{name}_{suffix}"
            for name in mart.value_columns
            for suffix in ("before", "after")
        )
    )
    return _change_log_spec(
        f"{mart.name}_changes", Field("change", "string"), *amount_fields
    )


def is_late(closed_at: datetime) -> Column:
    """Return whether a posting arrived at or after the period close. A null ``received_at`` counts as on time."""
    return coalesce(
        col("received_at") >= lit(closed_at.isoformat()).cast("timestamp_ntz"),
        lit(False),
    )


@step("restate_late_postings")
@staging_scope()
def restate_late_postings(
    run: Run, period: Period, closed_at: datetime
) -> dict[str, int]:
    """Restate both marts to include the late-arriving postings of ``period``."""
    warehouse = run.warehouse
    postings = warehouse.read(POSTINGS, period)
    affected_keys = materialise_for_sizing(
        aggregate_daily_legs(postings.where(is_late(closed_at))).select(
            *ACCOUNT_DAY_KEY
        )
    )
    daily_totals = aggregate_daily_legs(postings).join(
        affected_keys, ACCOUNT_DAY_KEY, "left_semi"
    )
    turnover = value_turnover(
        daily_totals, warehouse.read(ACCOUNTS), warehouse.read(RATES), period
    )
    return {
        "row_count": warehouse.table(TURNOVER_MART).upsert(turnover),
        "restated_balances": _restate_balances(run, affected_keys, period.first),
    }


@step("revalue_turnover")
def revalue_turnover(
    run: Run, period: Period, earlier_rates: DataFrame
) -> dict[str, int]:
    """Revalue the stored turnover of ``period`` using the current rate table, and restate the affected balances.

    ``earlier_rates`` are the rates the mart was built with. Postings are not reread.
    """
    warehouse = run.warehouse
    stored_turnover = warehouse.read(TURNOVER_MART, period)
    revalued_turnover = value_turnover(
        stored_turnover, warehouse.read(ACCOUNTS), warehouse.read(RATES), period
    )
    changes = (
        with_rate(
            revalued_turnover,
            build_daily_rates(earlier_rates, period),
            name="rate_before",
        )
        .where("rate != rate_before")
        .withColumn("credit_rub_before", to_roubles("credit_amount", "rate_before"))
        .withColumn("debit_rub_before", to_roubles("debet_amount", "rate_before"))
        .where(
            "credit_rub_before != credit_amount_rub OR debit_rub_before != debet_amount_rub"
        )
    )
    logged_changes, row_count = _log_and_upsert_changes(
        run, TURNOVER_MART, REVALUED_TURNOVER_LOG, changes
    )
    return {
        "row_count": row_count,
        "restated_balances": _restate_balances(run, logged_changes, period.first),
    }


def find_changed_accounts(
    earlier_accounts: DataFrame, current_accounts: DataFrame, period: Period
) -> DataFrame:
    """Return the accounts whose versions in ``period`` differ in a column the marts use: dates, type or currency."""
    end_date_expr = f"least({ACCOUNT_HISTORY.end}, DATE'{period.last}') AS last_day"
    tracked_columns = [
        "account_rk",
        ACCOUNT_HISTORY.start,
        end_date_expr,
        "char_type",
        "currency_rk",
    ]
    old, new = (
        df.where(overlaps_period(ACCOUNT_HISTORY, period)).selectExpr(*tracked_columns)
        for df in (earlier_accounts, current_accounts)
    )
    return (
        old.union(new)
        .groupBy(*old.columns)
        .count()
        .where("count = 1")
        .select("account_rk")
        .distinct()
    )


@step("restate_account_changes")
@staging_scope()
def restate_account_changes(
    run: Run, first: date, earlier_accounts: DataFrame | None = None
) -> dict[str, int]:
    """Restate both marts using the current account table, from ``first`` through the last complete day.

    ``earlier_accounts`` are the accounts the marts were built with. If given, only changed accounts are
    recomputed; otherwise all are. Every changed row is written to its mart's log (:func:`row_change_log_spec`).
    """
    warehouse = run.warehouse
    marts = StoredMarts(run.warehouse)
    period = Period(first, marts.last_complete_day(since=first) or first)
    affected_accounts = None
    if earlier_accounts is not None:
        affected_accounts = stage(
            find_changed_accounts(earlier_accounts, warehouse.read(ACCOUNTS), period)
        ).rows

    def filter_affected(df: DataFrame) -> DataFrame:
        return (
            df
            if affected_accounts is None
            else df.join(affected_accounts, "account_rk", "left_semi")
        )

    daily_totals = filter_affected(
        aggregate_daily_legs(warehouse.read(POSTINGS, period))
    )
    turnover = value_turnover(
        daily_totals,
        filter_affected(warehouse.read(ACCOUNTS)),
        warehouse.read(RATES),
        period,
    )
    row_count = _replace_rows(
        run, TURNOVER_MART, filter_affected(marts.read(TURNOVER_MART, period)), turnover
    )
    balances = marts.new_balances(period, only=affected_accounts)
    restated_count = _replace_rows(
        run, BALANCE_MART, filter_affected(marts.read(BALANCE_MART, period)), balances
    )
    return {"row_count": row_count, "restated_balances": restated_count}


def _replace_rows(
    run: Run, mart: TableSpec, stored_df: DataFrame, recomputed_df: DataFrame
) -> int:
    """Replace the mart rows in ``stored_df`` with ``recomputed_df`` and return the number of rows that differ."""
    amount_columns = mart.value_columns

    def suffix_amounts(df: DataFrame, suffix: str) -> DataFrame:
        return df.selectExpr(
            *ACCOUNT_DAY_KEY,
            f"true AS {suffix}",
            *(f"{name} AS {name}_{suffix}" for name in amount_columns),
        )

    def apply_changes(target_df: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged_df = target_df.join(
            changes.select(*ACCOUNT_DAY_KEY), ACCOUNT_DAY_KEY, "left_anti"
        )
        return unchanged_df.unionByName(
            changes.where("change != 'vanished'").select(*mart.columns)
        )

    is_equal = expr(
        " AND ".join(f"{name}_before <=> {name}_after" for name in amount_columns)
    )
    change_type = (
        when(isnull("before"), "appeared")
        .when(isnull("after"), "vanished")
        .when(~is_equal, "changed")
    )
    joined_df = suffix_amounts(stored_df, "before").join(
        suffix_amounts(recomputed_df, "after"), ACCOUNT_DAY_KEY, "full"
    )
    logged_changes = _write_change_log(
        run,
        mart,
        row_change_log_spec(mart),
        joined_df.withColumn("change", change_type).dropna(subset="change"),
    )
    source_df = logged_changes.selectExpr(
        *ACCOUNT_DAY_KEY,
        "change",
        *(f"{name}_after AS {name}" for name in amount_columns),
    )
    return run.warehouse.table(mart).merge(source_df, apply_changes)


def _restate_balances(run: Run, affected_accounts: DataFrame, first: date) -> int:
    """Recompute the balances of ``affected_accounts`` from ``first`` through the mart's last complete day."""
    marts = StoredMarts(run.warehouse)
    last_complete_day = marts.last_complete_day(since=first)
    if last_complete_day is None:
        return 0
    period = Period(first, last_complete_day)
    changes = (
        marts.read(BALANCE_MART, period)
        .join(affected_accounts, "account_rk", "left_semi")
        .selectExpr(
            *ACCOUNT_DAY_KEY,
            "balance_out AS balance_before",
            "balance_out_rub AS balance_rub_before",
        )
        .join(marts.new_balances(period, only=affected_accounts), ACCOUNT_DAY_KEY)
        .where(
            "NOT (balance_before <=> balance_out AND balance_rub_before <=> balance_out_rub)"
        )
    )
    _, restated_count = _log_and_upsert_changes(
        run, BALANCE_MART, RESTATED_BALANCES_LOG, changes
    )
    return restated_count


def _log_and_upsert_changes(
    run: Run, mart: TableSpec, log_spec: TableSpec, changes: DataFrame
) -> tuple[DataFrame, int]:
    """Log changed mart rows, then upsert them directly from the log. Return the logged rows and their count."""
    table = run.warehouse.table(mart)
    columns = [name for name in log_spec.columns if name not in LINEAGE_COLUMNS]
    log_entries, observation = observe_metrics(
        changes.withColumnsRenamed(_LOG_COLUMN_MAPPING).select(*columns),
        **table.merge_figures(),
    )
    logged_changes = _write_change_log(
        run, mart, log_spec, log_entries
    ).withColumnsRenamed(
        {log_name: name for name, log_name in _LOG_COLUMN_MAPPING.items()}
    )
    return logged_changes, table.upsert(logged_changes, figures=observation.get)


def _write_change_log(
    run: Run, mart: TableSpec, log_spec: TableSpec, changes: DataFrame
) -> DataFrame:
    """Write a mart's pending changes to its change log and read them back.

    Changes are logged under the mart's next version, so if an attempt fails before the mart commits,
    the next attempt overwrites its log partition.
    """
    log_table = run.warehouse.table(log_spec)
    next_version = run.warehouse.table(mart).last_commit().version + 1
    lineage = {"run_id": lit(run.run_id), "mart_version": lit(next_version)}
    log_table.replace(changes.withColumns(lineage), [next_version], gather=False)
    return log_table.read([next_version])
