"""Form 101 analysis: account drill-down, subtotal rollups and report comparisons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from daybook.form101.report import (
    REPORT_LINE_KEY,
    compute_account_measures,
    cast_chart_numbers_to_string,
    get_chart_at_period_end,
)
from daybook.functions.accounting import (
    UNKNOWN,
    balance_change,
    ledger_account,
    sum_or_zero,
)
from daybook.marts.views import Marts
from daybook.operators.joins import broadcast_if_small
from daybook.operators.versions import get_latest_versions
from daybook.periods import Period
from daybook.schemas import (
    ACCOUNT_HISTORY,
    FORM101_AMOUNTS,
    FORM101_MEASURES,
    MART_AMOUNT,
    MART_TOTAL,
)

ROLLUP_WILDCARD = "*"


def build_account_detail(marts: Marts, period: Period) -> DataFrame:
    """Return the report's accounts with the closing balance amount ``unexplained`` by opening balance and turnover.

    This residual is non-zero where the balance was reset or the account type changed within the period.
    """
    expected_closing = col("balance_in") + balance_change(
        "turn_deb - turn_cre", "characteristic"
    )
    unexplained = (col("balance_out") - expected_closing).cast(MART_AMOUNT)
    return compute_account_measures(marts, period).withColumn(
        "unexplained", unexplained
    )


def map_accounts_to_chart(
    accounts: DataFrame, chart: DataFrame, period: Period
) -> DataFrame:
    """Join the period's accounts to the chart of accounts. Only those with ``status`` "mapped" are reported."""
    chart_counts = (
        cast_chart_numbers_to_string(chart)
        .groupBy("ledger_account")
        .agg(count("*").alias("chart_rows"))
    )
    status = (
        when(isnull("chart_rows"), "unknown")
        .when(isnull("start_date"), "not_in_force")
        .when(isnull("chapter"), "no_chapter")
        .otherwise("mapped")
    )
    return (
        get_latest_versions(accounts, ACCOUNT_HISTORY, period)
        .withColumn("ledger_account", ledger_account())
        .join(broadcast_if_small(chart_counts), "ledger_account", "left")
        .join(
            broadcast_if_small(get_chart_at_period_end(chart, period)),
            "ledger_account",
            "left",
        )
        .select(
            "account_rk",
            "ledger_account",
            status.alias("status"),
            "chapter",
            "ledger_account_name",
            (col("char_type") != col("characteristic")).alias("type_differs"),
        )
    )


def compute_subtotals(report: DataFrame, chart: DataFrame, period: Period) -> DataFrame:
    """Roll up a period's report to first-order account, section, chapter and bank level, by characteristic."""

    def build_rollup_key(level_name: str, chapter: Column, code: Column) -> Column:
        code = coalesce(code.cast("string"), lit(UNKNOWN))
        return struct(
            lit(level_name).alias("level"), chapter.alias("chapter"), code.alias("code")
        )

    chapter = col("chapter")
    wildcard = lit(ROLLUP_WILDCARD)
    rollup_keys = array(
        build_rollup_key("ledger1", chapter, col("ledger1_account")),
        build_rollup_key("section", chapter, col("section_number")),
        build_rollup_key("chapter", chapter, wildcard),
        build_rollup_key("all", wildcard, wildcard),
    )
    hierarchy = get_chart_at_period_end(chart, period).select(
        "ledger_account", "ledger1_account", "section_number"
    )
    return (
        report.join(broadcast_if_small(hierarchy), "ledger_account")
        .select(inline(rollup_keys), "characteristic", *FORM101_AMOUNTS)
        .groupBy("level", "chapter", "code", "characteristic")
        .agg(
            count("*").alias("report_rows"),
            *(F.sum(name).cast(MART_TOTAL).alias(name) for name in FORM101_AMOUNTS),
        )
    )


def compare_periods(reports: DataFrame, earlier: Period, later: Period) -> DataFrame:
    """Compare two consecutive reports. Balance columns and ``presence`` values are named after their months.

    ``carry_gap`` is non-zero where a line's opening and prior closing balances differ because accounts closed or moved.
    """
    in_earlier, in_later = (
        col("from_date") == period.first for period in (earlier, later)
    )

    def sum_amount(amount_col: str, in_report: Column) -> Column:
        return sum_or_zero(when(in_report, col(amount_col)))

    def compute_change(later_col: str, earlier_col: str) -> Column:
        return (
            sum_amount(later_col, in_later) - sum_amount(earlier_col, in_earlier)
        ).cast(MART_AMOUNT)

    presence = when(~bool_or(in_later), earlier.month_name).when(
        ~bool_or(in_earlier), later.month_name
    )
    return (
        reports.where(in_earlier | in_later)
        .groupBy("ledger_account", "characteristic")
        .agg(
            presence.otherwise("both").alias("presence"),
            sum_amount("balance_out_total", in_earlier).alias(
                f"closing_{earlier.month_name}"
            ),
            sum_amount("balance_in_total", in_later).alias(
                f"opening_{later.month_name}"
            ),
            sum_amount("balance_out_total", in_later).alias(
                f"closing_{later.month_name}"
            ),
            compute_change("balance_in_total", "balance_out_total").alias("carry_gap"),
            compute_change("turn_deb_total", "turn_deb_total").alias("debit_change"),
            compute_change("turn_cre_total", "turn_cre_total").alias("credit_change"),
        )
    )


def find_unbalanced_totals(report: DataFrame) -> DataFrame:
    """Return each ``figure`` whose total is not its rouble plus foreign amount. Only editing a report causes this."""
    stack_args = ", ".join(
        f"'{measure}', {measure}_rub, {measure}_val, {measure}_total"
        for measure in FORM101_MEASURES
    )
    gap_sql = "coalesce(total, 0) - coalesce(rub, 0) - coalesce(val, 0)"
    return (
        report.selectExpr(
            "from_date",
            *REPORT_LINE_KEY,
            f"stack({len(FORM101_MEASURES)}, {stack_args}) AS (figure, rub, val, total)",
        )
        .selectExpr("*", f"CAST({gap_sql} AS {MART_TOTAL}) AS gap")
        .where("gap != 0")
    )


def find_rule_differences(
    documented_report: DataFrame, legacy_report: DataFrame
) -> DataFrame:
    """Return each amount where the legacy report differs from the documented rules. Missing amounts count as 0."""
    combined = documented_report.withColumn("is_legacy", lit(False)).union(
        legacy_report.withColumn("is_legacy", lit(True))
    )
    is_legacy = col("is_legacy")
    value = col("value")
    return (
        combined.unpivot(
            [*REPORT_LINE_KEY, "is_legacy"], FORM101_AMOUNTS, "measure", "value"
        )
        .groupBy(*REPORT_LINE_KEY, "measure")
        .agg(
            sum_or_zero(when(~is_legacy, value)).alias("written_value"),
            sum_or_zero(when(is_legacy, value)).alias("coded_value"),
        )
        .withColumn(
            "difference", (col("coded_value") - col("written_value")).cast(MART_TOTAL)
        )
        .where("difference != 0")
    )
