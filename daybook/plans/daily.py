"""The daily job: load source files into the detail layer, populate the marts, then build and export form 101."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from daybook.form101.jobs import export_form101, fill_form101
from daybook.ingest.layouts import DETAIL_LAYOUTS
from daybook.ingest.loads import load_detail_tables
from daybook.marts.jobs import (
    DAYS_PER_COMMIT,
    fill_balances,
    fill_turnover,
    open_balances,
)
from daybook.marts.turnover import TurnoverRules
from daybook.periods import ONE_DAY, Period
from daybook.runs import RUN_FINISHED, RUN_STARTED, logged_run, prepare_tables
from daybook.schemas import DETAIL_TABLES, MART_TABLES
from daybook.sources.lines import LineSource
from daybook.sources.warehouse import Warehouse

# Step names as recorded in the log, grouped by stage. Steps within a stage run in parallel.
STAGES = (
    (RUN_STARTED,),
    ("prepare_tables",),
    tuple(layout.step for layout in DETAIL_LAYOUTS),
    ("open_balances",),
    ("fill_turnover",),
    ("fill_balances",),
    ("fill_f101",),
    ("export_f101",),
    (RUN_FINISHED,),
)


def run_daily(
    source: LineSource,
    target: Warehouse,
    report_date: date,
    *,
    opening_day: date | None = None,
    rules: TurnoverRules = TurnoverRules.WRITTEN,
    strict: bool = False,
    resume: bool = True,
    days_per_commit: int = DAYS_PER_COMMIT,
    should_stop: Callable[[], bool] | None = None,
) -> int:
    """Load ``source`` files into ``target``, report on the month before ``report_date``, and return the run ID.

    The marts are seeded with the source balances for ``opening_day`` (by default, the day before the reporting
    month) and populated through month end. A rejected file is skipped, or fails the run if ``strict`` is set.
    Each step is attempted up to three times before its error fails the run. Calling again with the same
    arguments resumes an unfinished run where it stopped, unless ``resume`` is False.
    """
    month = Period.reported_on(report_date)
    if opening_day and opening_day > month.opening_day:
        raise ValueError(
            f"the opening day {opening_day} must lie before the reported month"
        )
    load_period = Period(opening_day + ONE_DAY, month.last) if opening_day else month

    parameters = {
        "source": source,
        "days": load_period,
        "rules": rules.value,
        "strict": strict,
    }
    with logged_run(
        target, "daily", parameters, resume=resume, should_stop=should_stop
    ) as run:
        prepare_tables(run, *DETAIL_TABLES, *MART_TABLES)
        load_detail_tables(run, source, strict)
        open_balances(run, load_period.opening_day)
        fill_turnover(run, load_period, rules)
        fill_balances(run, load_period, days_per_commit=days_per_commit)
        fill_form101(run, report_date, rules)
        export_form101(run)
    return run.run_id
