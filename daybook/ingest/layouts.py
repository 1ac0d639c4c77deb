"""Expected input file layouts for each table."""

from __future__ import annotations

from dataclasses import dataclass, replace
from enum import Enum, auto

from daybook import schemas
from daybook.functions.fields import DASHED_DATE, DOTTED_DATE, ISO_DATE
from daybook.schemas import Field, TableSpec


class HeaderPolicy(Enum):
    """Which columns a file header must contain. Matching is always case-insensitive."""

    ALL_IN_ORDER = auto()
    ALL_IN_ANY_ORDER = auto()
    KEY_AND_ANY_OTHERS = auto()


@dataclass(frozen=True)
class FileLayout:
    """Input file format and validation rules for one load, identified by ``step`` in the step log.

    A file that is not valid UTF-8 is decoded as Windows-1252 if ``encoding_fallback`` is set, and rejected
    otherwise. For duplicate keys the first line is kept, or the file is rejected if ``unique_keys`` is set.
    """

    step: str
    table: TableSpec
    fields: tuple[Field, ...]
    header: HeaderPolicy = HeaderPolicy.ALL_IN_ORDER
    date_formats: tuple[str, ...] = (DOTTED_DATE, ISO_DATE)
    encoding_fallback: bool = False
    unique_keys: bool = False
    named_after: TableSpec | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def file_prefix(self) -> str:
        return (self.named_after or self.table).name


POSTING_FILES = FileLayout(
    "load_postings",
    schemas.POSTINGS,
    schemas.POSTING_FIELDS,
    HeaderPolicy.ALL_IN_ANY_ORDER,
    date_formats=(DASHED_DATE,),
)
BALANCE_FILES = FileLayout(
    "load_balances", schemas.SOURCE_BALANCES, schemas.SOURCE_BALANCES.fields
)
ACCOUNT_FILES = FileLayout(
    "load_accounts", schemas.ACCOUNTS, schemas.ACCOUNTS.fields, encoding_fallback=True
)
CURRENCY_FILES = FileLayout(
    "load_currencies",
    schemas.CURRENCIES,
    schemas.CURRENCIES.fields,
    encoding_fallback=True,
)
RATE_FILES = FileLayout(
    "load_rates", schemas.RATES, schemas.RATES.fields, encoding_fallback=True
)
CHART_FILES = FileLayout(
    "load_ledger",
    schemas.CHART_OF_ACCOUNTS,
    schemas.CHART_OF_ACCOUNTS.fields,
    HeaderPolicy.KEY_AND_ANY_OTHERS,
    date_formats=(ISO_DATE,),
    unique_keys=True,
)
FORM101_FILES = FileLayout(
    "import_f101",
    schemas.FORM101_COPY,
    schemas.FORM101.fields,
    named_after=schemas.FORM101,
)
FORM101_FULL_FILES = replace(FORM101_FILES, table=schemas.FORM101_FULL_COPY)

DETAIL_LAYOUTS = (
    BALANCE_FILES,
    POSTING_FILES,
    ACCOUNT_FILES,
    CURRENCY_FILES,
    RATE_FILES,
    CHART_FILES,
)
