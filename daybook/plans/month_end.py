"""The month-end job for a warehouse with initialized marts: backfill missing days, then build and export form 101."""

from __future__ import annotations

from datetime import date

from daybook.form101.jobs import (
    export_form101,
    fill_form101,
    import_sheet,
    get_sheet_path,
    verify_copy,
)
from daybook.marts.jobs import catch_up
from daybook.marts.turnover import TurnoverRules
from daybook.periods import Period
from daybook.runs import logged_run
from daybook.sources.warehouse import Warehouse


def close_month(
    warehouse: Warehouse,
    report_date: date,
    rules: TurnoverRules = TurnoverRules.WRITTEN,
) -> int:
    """Close the month before ``report_date`` and return the run ID. ``rules`` must match those used for the marts.

    Backfill missing mart days and build the month's report, leaving existing days and other reports unchanged.
    All reports are exported to one file, which is reimported to overwrite the copy table and reconciled with
    the originals, so the run fails if any row is lost. The operation is idempotent.
    """
    month = Period.reported_on(report_date)
    with logged_run(
        warehouse, "month_close", {"month": month, "rules": rules.value}
    ) as run:
        catch_up(run, month.last, rules)
        fill_form101(run, report_date, rules)
        export_form101(run)
        import_sheet(run, get_sheet_path(warehouse), afresh=True)
        verify_copy(run)
    return run.run_id
