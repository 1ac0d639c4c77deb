"""Pipeline steps that populate the stored marts. Each overwrites whole date partitions, so reruns are idempotent."""

from __future__ import annotations

from datetime import date

from daybook.marts.balances import build_opening_balances
from daybook.marts.turnover import TurnoverRules
from daybook.marts.views import Marts, MartViews, StoredMarts, require_source_balances
from daybook.operators.sizes import get_shuffle_partitions
from daybook.periods import ONE_DAY, Period
from daybook.runs import Run, step
from daybook.schemas import BALANCE_MART, RATES, SOURCE_BALANCES, TURNOVER_MART

DAYS_PER_COMMIT = 92

_MAX_FILES_WITHOUT_SHUFFLE = 1000


def _should_repartition(run: Run, period: Period) -> bool:
    """Return whether to repartition by date before writing. Without that shuffle, each task writes one file per day."""
    return (
        len(period) > 1
        and get_shuffle_partitions(run.warehouse.spark) * len(period)
        > _MAX_FILES_WITHOUT_SHUFFLE
    )


@step("fill_turnover")
def fill_turnover(
    run: Run, period: Period, rules: TurnoverRules = TurnoverRules.WRITTEN
) -> int:
    """Overwrite the turnover mart's partitions for ``period``. Days without postings are cleared."""
    turnover = MartViews(run.warehouse, period, rules).turnover
    return run.warehouse.table(TURNOVER_MART).replace(
        turnover, period.days(), gather=_should_repartition(run, period)
    )


@step("open_balances")
def open_balances(run: Run, day: date) -> int:
    """Upsert the source system's balances for ``day`` into the balance mart as opening balances.

    Fails if neither the mart nor the source has that day, unless the source has no balances at all.
    """
    warehouse = run.warehouse
    balances = build_opening_balances(
        warehouse.read(SOURCE_BALANCES, Period.of_day(day)), warehouse.read(RATES), day
    )
    mart = warehouse.table(BALANCE_MART)
    if str(day) in mart.filled_partitions():
        return mart.upsert(balances)
    require_source_balances(warehouse, day)
    return mart.replace(balances, [day], gather=False)


@step("fill_balances")
def fill_balances(
    run: Run,
    period: Period,
    source: Marts | None = None,
    days_per_commit: int = DAYS_PER_COMMIT,
) -> int:
    """Overwrite the balance mart's partitions for ``period``, rolling forward from the previous day's balances.

    Those balances and the turnover are read from ``source``, which defaults to the stored marts. Long periods
    are committed in batches, and a retried or resumed run continues after its last committed batch.
    """
    mart = run.warehouse.table(BALANCE_MART)
    checkpoint_key = f"run {run.run_id}: {period} {run.inputs}"
    next_day = (
        mart.last_commit()
        .marks.get("next_day", {})
        .get(checkpoint_key, str(period.first))
    )

    rows_written = 0
    for batch in Period(date.fromisoformat(next_day), period.last).split(
        days_per_commit
    ):
        run.stop_if_asked()
        balances = (source or StoredMarts(run.warehouse)).new_balances(batch)
        checkpoint = (
            {checkpoint_key: str(batch.last + ONE_DAY)}
            if batch.last < period.last
            else {}
        )
        rows_written += mart.replace(
            balances,
            batch.days(),
            {"next_day": checkpoint},
            gather=_should_repartition(run, batch),
        )
    return rows_written


def fill_marts(
    run: Run, period: Period, rules: TurnoverRules = TurnoverRules.WRITTEN
) -> None:
    """Seed the source balances from the day before ``period``, then populate both marts for the period."""
    open_balances(run, period.opening_day)
    fill_turnover(run, period, rules)
    fill_balances(run, period)


def catch_up(
    run: Run, end_date: date, rules: TurnoverRules = TurnoverRules.WRITTEN
) -> None:
    """Extend both marts from their last complete day through ``end_date``. Earlier days are neither read nor written."""
    last_complete_day = StoredMarts(run.warehouse).last_complete_day()
    if last_complete_day is None:
        raise ValueError("the balance mart has not been opened")
    if last_complete_day < end_date:
        missing_period = Period(last_complete_day + ONE_DAY, end_date)
        fill_turnover(run, missing_period, rules)
        fill_balances(run, missing_period)
