"""Synthetic data for a small bank, covering the edge cases that its schemas allow.

All data, including the corrupted files, is made up for the tests. The data is skewed: one account has a third of the
postings, one account a third of the versions, one file a third of the lines and one run a third of the log.
"""

from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from daybook import schemas
from daybook.plans.daily import STAGES

HOT_ACCOUNT = 1
FREQUENTLY_UPDATED_ACCOUNT = 2
ACCOUNT_KEYS = [-7, 0, *range(1, 50), 2**63 - 1]
INACTIVE_ACCOUNTS = list(range(100, 112))
UNKNOWN_ACCOUNTS = [900, -(2**63)]
CURRENCY_CODES = {1: "810", 2: "643", 3: "036", 4: "840", 5: "978", 6: "008"}
LEDGER_ACCOUNTS = [30102, 30110, 30233, 40702, 40817, 45201, 4070, 60301]
VALID_ACCOUNT_TYPES = ["А", "П"]
INVALID_ACCOUNT_TYPES = ["A", "п", " ", ";", '"', "\n", "\\"]

_FIRST_DAY = date(2017, 12, 1)
_DOTTED = "{d:02}.{m:02}.{y:04}"
_ISO = "{y:04}-{m:02}-{d:02}"
_DASHED = "{d:02}-{m:02}-{y:04}"
_BAD_FIELDS = [
    "",
    " 1",
    "1 ",
    "+1",
    "1e3",
    "1,5",
    "1.",
    ".5",
    "1.005",
    "٣",
    "9" * 19,
    "9" * 30,
    'a"b',
    '"x',
    "x" * 200,
    "29.02.2018",
    "29-02-2018",
    "2018-02-29",
    "1.1.2018",
    "2018-1-1",
    "00.01.2018",
    "01.01.0000",
    "2018-01-01 ",
]

_ARROW_TYPES = {
    "date": pa.date32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    schemas.AMOUNT: pa.decimal128(18, 2),
    schemas.RATE: pa.decimal128(18, 8),
}
_LINE_TYPES = {
    "posting_lines": pa.string(),
    "balance_lines": pa.string(),
    "account_lines": pa.binary(),
    "lookup_lines": pa.binary(),
    "f101_lines": pa.string(),
}


def write_dataset(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table to the folder as Parquet. Omitted tables are written empty."""
    fields = {
        spec.name: [(field.name, _ARROW_TYPES[field.type]) for field in spec.fields]
        for spec in (*schemas.DETAIL_TABLES, schemas.STEP_LOG)
    }
    for name, line_type in _LINE_TYPES.items():
        fields[name] = [
            ("file_name", pa.string()),
            ("line_no", pa.int64()),
            ("line", line_type),
        ]
    for name, columns in fields.items():
        schema = pa.schema(columns)
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate shuffled rows for every table, keyed by table name."""
    rng = Random(seed)
    postings = _generate_postings(rng)
    accounts = _generate_accounts(rng)
    chart = _generate_chart_of_accounts(rng)
    extract = [
        row[:5] for row in rng.choices(postings, k=900) + _generate_postings(rng)[:300]
    ]
    tables = {
        schemas.POSTINGS.name: postings,
        schemas.SOURCE_BALANCES.name: _generate_balances(rng),
        schemas.ACCOUNTS.name: accounts,
        schemas.CURRENCIES.name: _generate_currencies(rng),
        schemas.RATES.name: _generate_rates(rng),
        schemas.CHART_OF_ACCOUNTS.name: chart,
        schemas.STEP_LOG.name: _log(rng),
        "posting_lines": _generate_csv_files(
            rng,
            schemas.POSTINGS,
            [row for row in extract if row[0] != date(2018, 1, 8)],
        ),
        "balance_lines": _generate_csv_files(
            rng,
            schemas.SOURCE_BALANCES,
            _generate_balances(rng) + _generate_balances(rng),
        ),
        "account_lines": _generate_csv_files(
            rng,
            schemas.ACCOUNTS,
            accounts + _generate_accounts(rng),
            code_page="cp1251",
        ),
        "lookup_lines": [
            *_generate_csv_files(
                rng,
                schemas.CURRENCIES,
                _generate_currencies(rng) * 3,
                code_page="cp1251",
            ),
            *_generate_csv_files(
                rng, schemas.RATES, _generate_rates(rng), code_page="cp1251"
            ),
            *_generate_csv_files(
                rng,
                schemas.CHART_OF_ACCOUNTS,
                chart
                + _generate_chart_of_accounts(rng)
                + _generate_chart_of_accounts(rng),
                code_page="cp1251",
            ),
            ("notes.csv", 1, b"\x81\x80\xff"),
        ],
        "f101_lines": _generate_csv_files(
            rng, schemas.FORM101, _generate_form101_rows(rng)
        ),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _random_day(rng: Random) -> date:
    return _FIRST_DAY + timedelta(rng.randrange(90))


def _random_amount(rng: Random) -> Decimal | None:
    cents = rng.choice(
        [0, 1, 50, 10_000, -10_000, rng.randrange(10**4), int(10 ** rng.uniform(1, 11))]
    )
    return None if rng.random() < 0.04 else Decimal(cents) / 100


def _end(rng: Random, start: date, open_end: date | None) -> date | None:
    return (
        open_end
        if rng.random() < 0.3
        else start + timedelta(rng.choice([-3, -1, 0, 0, 1, 2, 6, 20, 45]))
    )


def _generate_accounts(rng: Random) -> list[tuple]:
    def random_attributes() -> tuple:
        account_number = rng.choice(
            [
                *(f"{ledger}810{rng.randrange(9)}" for ledger in LEDGER_ACCOUNTS),
                "4070",
                "TMP 1",
            ]
        )
        char_type = rng.choice(
            VALID_ACCOUNT_TYPES if rng.random() < 0.8 else INVALID_ACCOUNT_TYPES
        )
        return account_number, char_type, *rng.choice(list(CURRENCY_CODES.items()))

    rows = {}
    for account in ACCOUNT_KEYS + INACTIVE_ACCOUNTS:
        base_attributes = random_attributes()
        if account == HOT_ACCOUNT or rng.random() < 0.7:
            start = rng.choice(
                [date.min, date(2015, 6, 1), date(2017, 12, 31), date(2018, 1, 1)]
            )
            rows[account, start] = (
                start,
                rng.choice([date(2099, 12, 31), date.max]),
                account,
                *base_attributes,
            )
        for _ in range(
            150 if account == FREQUENTLY_UPDATED_ACCOUNT else rng.randrange(5)
        ):
            start = _random_day(rng)
            version_attributes = (
                base_attributes if rng.random() < 0.5 else random_attributes()
            )
            rows[account, start] = (
                start,
                _end(rng, start, date(2099, 12, 31)),
                account,
                *version_attributes,
            )
    return list(rows.values())


def _generate_postings(rng: Random) -> list[tuple]:
    def random_account() -> int:
        return (
            HOT_ACCOUNT
            if rng.random() < 1 / 3
            else rng.choice(ACCOUNT_KEYS + UNKNOWN_ACCOUNTS)
        )

    def random_arrival_time(day: date) -> datetime | None:
        lag = timedelta(
            rng.choice([0, 0, 0, 1, 3, 4, 30, -1]), minutes=rng.randrange(0, 1440, 30)
        )
        return None if rng.random() < 0.03 else datetime.combine(day, time.min) + lag

    rows = [(_FIRST_DAY, INACTIVE_ACCOUNTS[0], INACTIVE_ACCOUNTS[1], None, None, None)]
    for day in [
        date(2016, 2, 29),
        date(2019, 1, 15),
        *(_random_day(rng) for _ in range(1500)),
    ]:
        credit = random_account()
        debit = random_account()
        amount = _random_amount(rng)
        received_at = random_arrival_time(day)
        other_amount = amount if rng.random() < 0.8 else _random_amount(rng)
        rows.append((day, credit, debit, amount, other_amount, received_at))
        while received_at and rng.random() < 0.2:
            received_at += timedelta(
                hours=rng.choice([0, 2, 2]), microseconds=rng.choice([0, 0, 1])
            )
            rows.append((day, credit, debit, amount, other_amount, received_at))
        if rng.random() < 0.1:
            rows.append(
                (
                    day + timedelta(rng.randint(-6, 6)),
                    debit,
                    credit,
                    other_amount,
                    amount,
                    random_arrival_time(day),
                )
            )
    duplicate_posting = (
        date(2018, 1, 15),
        HOT_ACCOUNT,
        3,
        Decimal(100),
        Decimal(100),
        datetime(2018, 2, 1),
    )
    return [row for row in rows if row[0] != date(2018, 1, 7)] + [
        duplicate_posting
    ] * 200


def _generate_balances(rng: Random) -> list[tuple]:
    return [
        (day, account, rng.choice([None, *CURRENCY_CODES]), _random_amount(rng))
        for day in (
            date(2017, 11, 30),
            date(2017, 12, 31),
            date(2018, 1, 31),
            date(2018, 3, 31),
        )
        for account in ACCOUNT_KEYS + INACTIVE_ACCOUNTS + UNKNOWN_ACCOUNTS
        if rng.random() < 0.8
    ]


def _generate_currencies(rng: Random) -> list[tuple]:
    return [
        (
            currency,
            start,
            _end(rng, start, None),
            code,
            rng.choice([None, "USD", "РУБ", ' ;"']),
        )
        for currency, code in list(CURRENCY_CODES.items())[1:]
        for start in sorted({date(2010, 1, 1), _random_day(rng), _random_day(rng)})
    ]


def _generate_rates(rng: Random) -> list[tuple]:
    def random_rate() -> Decimal | None:
        return (
            None
            if rng.random() < 0.1
            else Decimal(rng.randrange(1, 7 * 10**9, 2)) / 10**8
        )

    return [
        (
            start,
            _end(rng, start, None if currency == 3 else start),
            currency,
            random_rate(),
            CURRENCY_CODES[currency],
        )
        for currency in (3, 4, 5)
        for start in sorted({_random_day(rng) for _ in range(10 * currency - 20)})
    ]


def _generate_chart_of_accounts(rng: Random) -> list[tuple]:
    rows = []
    for ledger in LEDGER_ACCOUNTS[:-1]:
        for start in sorted({date(2014, 1, 1), _random_day(rng)}):
            values = {
                "chapter": rng.choice(["А", "А", "А", "Б", None]),
                "section_number": rng.choice([3, 4, None]),
                "ledger1_account": rng.choice([ledger // 100, None]),
                "ledger_account": ledger,
                "ledger_account_name": rng.choice(['Счета "А; Б" ', "Loans", None]),
                "characteristic": rng.choice([*VALID_ACCOUNT_TYPES, None]),
                "start_date": start,
                "end_date": (
                    None
                    if start.year == 2014 and ledger != 45201
                    else _end(rng, start, start)
                ),
            }
            rows.append(
                tuple(values.get(name) for name in schemas.CHART_OF_ACCOUNTS.columns)
            )
    return rows


def _generate_form101_rows(rng: Random) -> list[tuple]:
    periods = [(date(2018, 1, 1), date(2018, 1, 31))] * 3 + [
        (date(2017, 12, 1), date(2017, 12, 31))
    ]
    return [
        (
            *rng.choice(periods),
            rng.choice("АБ"),
            str(rng.choice(LEDGER_ACCOUNTS)),
            rng.choice([*VALID_ACCOUNT_TYPES, " ", ";"]),
            *(
                _random_amount(rng) if rng.random() < 0.3 else None
                for _ in schemas.FORM101_AMOUNTS
            ),
        )
        for _ in range(250)
    ]


def _log(rng: Random) -> list[tuple]:
    steps = [name for stage in STAGES for name in stage]
    statuses = ["success"] * 12 + [
        "SUCCESS",
        "failed",
        "Failed",
        "up_for_retry",
        "success ",
        None,
    ]
    errors = [
        None,
        "None",
        "",
        "timeout after 30 s",
        "timeout after 5 s\nat line 2",
        "диск 1",
        "\U0001f4a5",
        "\uffee",
    ]
    rows = [
        (
            99,
            datetime(2018, 1, 1),
            datetime(2018, 1, 1),
            "Run_Started",
            "success",
            None,
            None,
        )
    ]
    for run_id in [*range(1, 41), *[7] * 20]:
        for name in steps[: rng.randint(1, len(steps) + 5)]:
            for _ in range(rng.choice([1, 1, 2, 3])):
                started_at = datetime.combine(_random_day(rng), time(rng.randrange(2)))
                ended_at = started_at + timedelta(
                    seconds=rng.choice([0, -1.5, 60, rng.uniform(0, 9000)])
                )
                row = (
                    run_id,
                    started_at,
                    ended_at,
                    name,
                    rng.choice(statuses),
                    rng.choice(errors),
                    run_id * 7 % 5 or None,
                )
                rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _generate_csv_files(
    rng: Random,
    spec: schemas.TableSpec,
    rows: list[tuple],
    code_page: str | None = None,
) -> list[tuple]:
    """Sample the rows into 24 CSV files and return their lines. Every second file is corrupted."""
    lines = []
    for number in range(24):
        sampled_rows = rng.choices(
            rows,
            k=len(rows) // 2 if number == 4 else rng.randrange(len(rows) // 12 + 3),
        )
        file_lines = _generate_csv_lines(
            rng, spec, sampled_rows, damaged=number % 2 == 1
        )
        encoding = code_page if number % 5 == 1 else "utf-8"
        for line_no, text in enumerate(file_lines, start=2 if number == 9 else 1):
            line = text.encode(encoding, "ignore") if code_page else text
            lines.append(
                (f"{spec.name}_{'ZaЯ'[number % 3]}{number}.csv", line_no, line)
            )
    return lines


def _generate_csv_lines(
    rng: Random, spec: schemas.TableSpec, rows: list[tuple], damaged: bool
) -> list[str]:
    columns, date_formats = spec.columns, [_DOTTED, _ISO]
    if spec is schemas.POSTINGS:
        columns, date_formats = rng.sample(schemas.POSTING_COLUMNS, 5), [_DASHED]
    if spec is schemas.CHART_OF_ACCOUNTS:
        columns, date_formats = rng.sample(
            [*spec.key, *rng.sample(spec.value_columns, 14)], 16
        ), [_ISO]

    def format_value(value: object) -> str:
        if isinstance(value, date):
            return rng.choice(date_formats).format(
                d=value.day, m=value.month, y=value.year
            )
        if isinstance(value, Decimal) and value >= 0 and rng.random() < 0.1:
            return f"00{value:.12f}"
        return (
            ""
            if value is None
            else (
                f"{value:f}"
                if isinstance(value, Decimal)
                else str(value).replace("\n", "n")
            )
        )

    records = [[rng.choice([name, name.upper()]) for name in columns]]
    records += [
        [format_value(row[spec.columns.index(name)]) for name in columns]
        for row in rows
    ]
    quote_probability = rng.choice([0, 0, 0.5, 1])
    for record in records:
        for index, field in enumerate(record):
            if rng.random() < quote_probability or set(field) & set(';"'):
                record[index] = '"' + field.replace('"', '""') + '"'
    for _ in range(rng.choice([1, 1, 8]) if damaged else 0):
        _corrupt_record(rng, records[0] if rng.random() < 0.15 else rng.choice(records))
    lines = [";".join(record) for record in records]
    lines.insert(rng.randint(1, len(lines)), "")
    return [rng.choice(["", "\ufeff"]) + lines[0], *lines[1:]]


def _corrupt_record(rng: Random, record: list[str]) -> None:
    index = rng.randrange(len(record))
    corruption_type = rng.randrange(8)
    if corruption_type == 0:
        record.append(record[index])
    elif corruption_type == 1 and index:
        del record[index]
    elif corruption_type == 2:
        record.reverse()
    else:
        record[index] = rng.choice(_BAD_FIELDS)
