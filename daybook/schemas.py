"""Warehouse table definitions: columns, constraints, keys and partitioning.

The ``ds`` layer holds detail data as delivered, ``dm`` holds the marts and the report, and ``logs``
holds the job logs. Schemas are never inferred from data, so codes keep their leading zeros.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

AMOUNT = "decimal(18,2)"
RATE = "decimal(18,8)"
MART_AMOUNT = "decimal(23,8)"
DAILY_TOTAL = "decimal(28,2)"
AMOUNT_TOTAL = "decimal(38,2)"
MART_TOTAL = "decimal(38,8)"


@dataclass(frozen=True)
class Field:
    """A column with its Spark type and the constraints enforced on load."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class HistorySpec:
    """The entity key and validity columns of a versioned (SCD Type 2) table.

    A row is valid from ``start`` to ``end`` inclusive; a null end date means it is open-ended. If several
    versions of an ``entity`` cover a date, the one with the latest start is the *effective* version.
    """

    entity: str
    start: str = "data_actual_date"
    end: str = "data_actual_end_date"


@dataclass(frozen=True)
class MergeSpec:
    """Rules for merging rows appended by a stream with other rows that have the same key.

    ``aggregates`` holds a SQL expression for each non-key column. Results must not depend on how rows are
    grouped in intermediate merges. ``helpers`` are columns that exist only on appended rows and are hidden from readers.
    """

    aggregates: tuple[str, ...]
    helpers: tuple[Field, ...] = ()


@dataclass(frozen=True)
class TableSpec:
    """The definition of a stored table. ``partition`` is the partition column; each partition is overwritten as a unit."""

    layer: str
    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    partition: str | None = None
    fold: MergeSpec | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def value_columns(self) -> list[str]:
        return [name for name in self.columns if name not in self.key]

    @property
    def requires_key(self) -> bool:
        """Whether all key columns are non-nullable."""
        return all(field.required for field in self.fields if field.name in self.key)

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def with_fields(self, *fields: Field) -> TableSpec:
        """Return a copy with additional columns. They read as null in rows that were written without them."""
        return replace(self, fields=(*self.fields, *fields))

    def with_helpers(self) -> TableSpec:
        """Return the physical table spec, including any merge helper columns."""
        return self.with_fields(*self.fold.helpers) if self.fold else self

    def where_latest_wins(self, *ordering_fields: Field) -> TableSpec:
        """Return a copy that deduplicates appended rows by key, keeping the latest according to ``ordering_fields``."""
        order_by = ", ".join(field.name for field in ordering_fields)
        aggregates = (
            f"max_by({name}, struct({order_by})) AS {name}"
            for name in self.with_fields(*ordering_fields).value_columns
        )
        return replace(self, fold=MergeSpec(tuple(aggregates), ordering_fields))


def _text(name: str, max_length: int, required: bool = False) -> Field:
    return Field(name, "string", required, max_length)


POSTING_FIELDS = (
    Field("oper_date", "date", required=True),
    Field("credit_account_rk", "bigint", required=True),
    Field("debet_account_rk", "bigint", required=True),
    Field("credit_amount", AMOUNT),
    Field("debet_amount", AMOUNT),
)
POSTING_COLUMNS = [field.name for field in POSTING_FIELDS]

POSTINGS = TableSpec(
    "ds",
    "ft_posting_f",
    (*POSTING_FIELDS, Field("received_at", "timestamp_ntz")),
    partition="oper_date",
)

# The postings table for loads that record each posting's source file and line number.
POSTINGS_WITH_LINEAGE = POSTINGS.with_fields(
    Field("file_name", "string"), Field("line_no", "bigint")
)

SOURCE_BALANCES = TableSpec(
    "ds",
    "ft_balance_f",
    (
        Field("on_date", "date", required=True),
        Field("account_rk", "bigint", required=True),
        Field("currency_rk", "bigint"),
        Field("balance_out", AMOUNT),
    ),
    key=("on_date", "account_rk"),
    partition="on_date",
)

ACCOUNTS = TableSpec(
    "ds",
    "md_account_d",
    (
        Field("data_actual_date", "date", required=True),
        Field("data_actual_end_date", "date", required=True),
        Field("account_rk", "bigint", required=True),
        _text("account_number", 20, required=True),
        _text("char_type", 1, required=True),
        Field("currency_rk", "bigint", required=True),
        _text("currency_code", 3, required=True),
    ),
    key=("data_actual_date", "account_rk"),
).where_latest_wins(Field("file_name", "string"), Field("load_id", "bigint"))
ACCOUNT_HISTORY = HistorySpec("account_rk")
ACCOUNT_ATTRIBUTES = ["account_number", "char_type", "currency_rk", "currency_code"]

CURRENCIES = TableSpec(
    "ds",
    "md_currency_d",
    (
        Field("currency_rk", "bigint", required=True),
        Field("data_actual_date", "date", required=True),
        Field("data_actual_end_date", "date"),
        _text("currency_code", 25),
        _text("code_iso_char", 3),
    ),
    key=("currency_rk", "data_actual_date"),
)

RATES = TableSpec(
    "ds",
    "md_exchange_rate_d",
    (
        Field("data_actual_date", "date", required=True),
        Field("data_actual_end_date", "date"),
        Field("currency_rk", "bigint", required=True),
        Field("reduced_cource", RATE),
        _text("code_iso_num", 3),
    ),
    key=("data_actual_date", "currency_rk"),
)
CURRENCY_HISTORY = HistorySpec("currency_rk")

CHART_OF_ACCOUNTS = TableSpec(
    "ds",
    "md_ledger_account_s",
    (
        _text("chapter", 1),
        _text("chapter_name", 16),
        Field("section_number", "bigint"),
        _text("section_name", 22),
        _text("subsection_name", 21),
        Field("ledger1_account", "bigint"),
        _text("ledger1_account_name", 47),
        Field("ledger_account", "bigint", required=True),
        _text("ledger_account_name", 153),
        _text("characteristic", 1),
        Field("is_resident", "bigint"),
        Field("is_reserve", "bigint"),
        Field("is_reserved", "bigint"),
        Field("is_loan", "bigint"),
        Field("is_reserved_assets", "bigint"),
        Field("is_overdue", "bigint"),
        Field("is_interest", "bigint"),
        _text("pair_account", 5),
        Field("start_date", "date", required=True),
        Field("end_date", "date"),
        Field("is_rub_only", "bigint"),
        _text("min_term", 1),
        _text("min_term_measure", 1),
        _text("max_term", 1),
        _text("max_term_measure", 1),
        _text("ledger_acc_full_name_translit", 1),
        _text("is_revaluation", 1),
        _text("is_correct", 1),
    ),
    key=("ledger_account", "start_date"),
)
CHART_HISTORY = HistorySpec("ledger_account", "start_date", "end_date")

DETAIL_TABLES = (
    POSTINGS,
    SOURCE_BALANCES,
    ACCOUNTS,
    CURRENCIES,
    RATES,
    CHART_OF_ACCOUNTS,
)

_ACCOUNT_DAY_FIELDS = (
    Field("on_date", "date", required=True),
    Field("account_rk", "bigint", required=True),
)
TURNOVER_AMOUNTS = [
    "credit_amount",
    "credit_amount_rub",
    "debet_amount",
    "debet_amount_rub",
]

# Sum streamed turnover before converting at the latest rate, so rounding does not depend on batch boundaries.
_TURNOVER_MERGE_SPEC = MergeSpec(
    (
        "sum(credit_amount) AS credit_amount",
        "sum(debet_amount) AS debet_amount",
        "CAST(sum(credit_amount) AS decimal(19,2)) * max_by(rate, load_id) AS credit_amount_rub",
        "CAST(sum(debet_amount) AS decimal(19,2)) * max_by(rate, load_id) AS debet_amount_rub",
        "max_by(rate, load_id) AS rate",
        "max(load_id) AS load_id",
    ),
    (Field("rate", RATE), Field("load_id", "bigint")),
)

TURNOVER_MART = TableSpec(
    "dm",
    "dm_account_turnover_f",
    (*_ACCOUNT_DAY_FIELDS, *(Field(name, MART_AMOUNT) for name in TURNOVER_AMOUNTS)),
    key=("on_date", "account_rk"),
    partition="on_date",
    fold=_TURNOVER_MERGE_SPEC,
)

BALANCE_MART = TableSpec(
    "dm",
    "dm_account_balance_f",
    (
        *_ACCOUNT_DAY_FIELDS,
        Field("balance_out", MART_AMOUNT),
        Field("balance_out_rub", MART_AMOUNT),
    ),
    key=("on_date", "account_rk"),
    partition="on_date",
)

FORM101_MEASURES = ["balance_in", "turn_deb", "turn_cre", "balance_out"]
FORM101_AMOUNTS = [
    f"{measure}_{suffix}"
    for measure in FORM101_MEASURES
    for suffix in ("rub", "val", "total")
]

FORM101 = TableSpec(
    "dm",
    "dm_f101_round_f",
    (
        Field("from_date", "date", required=True),
        Field("to_date", "date", required=True),
        _text("chapter", 1, required=True),
        _text("ledger_account", 5, required=True),
        _text("characteristic", 1, required=True),
        *(Field(name, MART_AMOUNT) for name in FORM101_AMOUNTS),
    ),
    key=("from_date", "to_date", "chapter", "ledger_account", "characteristic"),
    partition="from_date",
)

# FORM101_COPY is the import target for edited sheets. Its key is a subset of the report's, so rows for
# the same ledger account and period collide. FORM101_FULL_COPY uses the full key and keeps them distinct.
FORM101_COPY = replace(
    FORM101,
    name="dm_f101_round_f_v2",
    key=("ledger_account", "from_date", "to_date"),
    partition=None,
)
FORM101_FULL_COPY = replace(FORM101, name="dm_f101_round_f_copy", partition=None)

MART_TABLES = (TURNOVER_MART, BALANCE_MART, FORM101)

STEP_LOG = TableSpec(
    "logs",
    "etl_log",
    (
        Field("run_id", "bigint", required=True),
        Field("execution_datetime", "timestamp_ntz", required=True),
        Field("event_datetime", "timestamp_ntz", required=True),
        Field("event_name", "string", required=True),
        Field("event_status", "string"),
        Field("error_message", "string"),
        Field("row_count", "bigint"),
    ),
)
