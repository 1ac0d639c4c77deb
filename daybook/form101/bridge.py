"""Bridge analysis from the filed form 101 to the report after a delivery, attributing each change to a load."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from daybook.form101.report import REPORT_LINE_KEY, build_form101
from daybook.functions.accounting import sum_or_zero
from daybook.ingest.layouts import (
    ACCOUNT_FILES,
    BALANCE_FILES,
    CHART_FILES,
    POSTING_FILES,
    RATE_FILES,
)
from daybook.ingest.loads import load_files, side_by_side
from daybook.marts.legs import aggregate_daily_legs
from daybook.marts.views import MartViews
from daybook.operators.merge import union_all
from daybook.periods import ONE_DAY, Period
from daybook.runs import Run, step
from daybook.schemas import (
    FORM101_AMOUNTS,
    MART_AMOUNT,
    MART_TOTAL,
    POSTINGS,
    Field,
    TableSpec,
)
from daybook.scratch import stage, staging_scope
from daybook.sources.lines import LineSource
from daybook.sources.warehouse import Snapshot

# The loads that can change the report. Order matters: each load's impact is measured on top of the preceding loads.
LAYOUTS_BY_CAUSE = {
    "load_balances": BALANCE_FILES,
    "load_postings": POSTING_FILES,
    "load_accounts": ACCOUNT_FILES,
    "load_exchange_rates": RATE_FILES,
    "load_ledger_accounts": CHART_FILES,
}

BRIDGE = TableSpec(
    "dm",
    "dm_f101_bridge",
    (
        Field("run_id", "bigint"),
        Field("step", "int"),
        *(Field(name, "string") for name in ("cause", *REPORT_LINE_KEY, "measure")),
        Field("value_before", MART_AMOUNT),
        Field("value_after", MART_AMOUNT),
        Field("difference", MART_TOTAL),
    ),
    key=("run_id", "step", *REPORT_LINE_KEY, "measure"),
    partition="run_id",
)


def load_and_build_bridge(
    run: Run, source: LineSource, report_date: date, opening_day: date | None = None
) -> DataFrame:
    """Load a delivery, then write and return each load's impact on the report for the month before ``report_date``.

    Balances start from the source balances on ``opening_day``, by default the day before that month. The stored
    marts and report are not modified. Each load writes to a separate table, so the loads run in parallel,
    and the intermediate states are reconstructed from the pre-load and post-load tables.
    """
    month = Period.reported_on(report_date)
    warehouse = run.warehouse
    if opening_day and opening_day > month.opening_day:
        raise ValueError(
            f"the opening day {opening_day} must lie before the reported month"
        )
    filed = Snapshot(
        {
            layout.table: warehouse.read(layout.table)
            for layout in LAYOUTS_BY_CAUSE.values()
        }
    )
    side_by_side(
        run, lambda layout: load_files(run, source, layout), LAYOUTS_BY_CAUSE.values()
    )
    _fill_bridge(
        run,
        filed,
        month,
        Period((opening_day or month.opening_day) + ONE_DAY, month.last),
    )
    return warehouse.table(BRIDGE).read([run.run_id]).drop("run_id")


@step("fill_f101_bridge")
@staging_scope()
def _fill_bridge(run: Run, filed: Snapshot, month: Period, days: Period) -> int:
    """Build and write the bridge. Its six reports need only two scans of the postings: pre-load and post-load."""
    snapshot, reports = filed, []
    for loaded_table in (None, *(layout.table for layout in LAYOUTS_BY_CAUSE.values())):
        if loaded_table:
            snapshot = Snapshot(
                snapshot | {loaded_table: run.warehouse.read(loaded_table)}
            )
        if loaded_table in (None, POSTINGS):
            daily_leg_totals = stage(
                aggregate_daily_legs(snapshot.read(POSTINGS, days))
            ).rows
        reports.append(
            build_form101(MartViews(snapshot, days, sums=daily_leg_totals), month)
        )
    bridge = diff_consecutive_reports(reports, list(LAYOUTS_BY_CAUSE)).withColumn(
        "run_id", lit(run.run_id)
    )
    return run.warehouse.table(BRIDGE).replace(bridge, [run.run_id], gather=False)


def diff_consecutive_reports(
    reports: Sequence[DataFrame], causes: Sequence[str]
) -> DataFrame:
    """Return each amount that differs between consecutive reports. A line missing from a report counts as 0.

    ``causes`` labels the change that produced each report after the first.
    """
    combined = union_all(
        *(
            report.withColumn("state", lit(index))
            for index, report in enumerate(reports)
        )
    )
    value_exprs = (
        sum_or_zero(f"if(state = {index}, value, NULL)").alias(f"value_{index}")
        for index in range(len(reports))
    )
    step_structs = (
        struct(
            lit(index).alias("step"),
            lit(cause).alias("cause"),
            col(f"value_{index - 1}").alias("value_before"),
            col(f"value_{index}").alias("value_after"),
        )
        for index, cause in enumerate(causes, 1)
    )
    difference_sql = f"CAST(value_after - value_before AS {MART_TOTAL}) AS difference"
    return (
        combined.unpivot(
            [*REPORT_LINE_KEY, "state"], FORM101_AMOUNTS, "measure", "value"
        )
        .groupBy(*REPORT_LINE_KEY, "measure")
        .agg(*value_exprs)
        .select(*REPORT_LINE_KEY, "measure", inline(array(*step_structs)))
        .where("value_before != value_after")
        .selectExpr(
            "step",
            "cause",
            *REPORT_LINE_KEY,
            "measure",
            "value_before",
            "value_after",
            difference_sql,
        )
    )
