"""Predefined loads and delivery checks for a dataset folder. Loads write to a temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from daybook.ingest import inspection
from daybook.ingest.layouts import (
    ACCOUNT_FILES,
    BALANCE_FILES,
    CHART_FILES,
    CURRENCY_FILES,
    POSTING_FILES,
    RATE_FILES,
    FileLayout,
)
from daybook.ingest.loads import (
    QUARANTINE,
    load_detail_tables,
    load_files,
    load_valid_postings,
    read_load_metrics,
)
from daybook.ingest.parsing import Delivery
from daybook.operators.merge import union_all
from daybook.runs import prepare_tables
from daybook.schemas import (
    ACCOUNTS,
    DETAIL_TABLES,
    POSTING_COLUMNS,
    POSTINGS,
    POSTINGS_WITH_LINEAGE,
    Field,
    TableSpec,
)
from daybook.sources.dataset import Dataset

DECODED_LINES = TableSpec(
    "ds",
    "decoded_lines",
    (
        Field("source", "string"),
        Field("file_name", "string"),
        Field("line_no", "bigint"),
        Field("encoding", "string"),
        Field("text", "string"),
    ),
)


def load_and_read_table(dataset: Dataset, layout: FileLayout) -> DataFrame:
    """Load a dataset's files into one table, and return the columns that they populate."""
    with dataset.run(layout.step) as run:
        load_files(run, dataset, layout)
    return run.warehouse.read(layout.table).select(*layout.columns)


def _get_delivery(dataset: Dataset, layout: FileLayout) -> Delivery:
    return Delivery(dataset.lines(layout.file_prefix), layout)


def _union_with_source(**dfs_by_source: DataFrame) -> DataFrame:
    return union_all(
        *(
            df.select(lit(source).alias("source"), "*")
            for source, df in dfs_by_source.items()
        )
    )


def load_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the postings after a full refresh from the delivered extract. Duplicate postings are kept."""
    return load_and_read_table(Dataset(spark, folder), POSTING_FILES)


def load_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the delivered files and return the source balances, keeping the latest file's first line per key."""
    return load_and_read_table(Dataset(spark, folder), BALANCE_FILES)


def load_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the delivered files, in either UTF-8 or Windows-1252, and return the account versions."""
    return load_and_read_table(Dataset(spark, folder), ACCOUNT_FILES)


def load_currencies(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the delivered files and return the currencies. Codes remain strings to preserve leading zeros."""
    return load_and_read_table(Dataset(spark, folder), CURRENCY_FILES)


def load_exchange_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the delivered files and their corrections, and return the exchange rates."""
    return load_and_read_table(Dataset(spark, folder), RATE_FILES)


def load_ledger_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return the chart of accounts. Each delivered file updates only the columns in its header."""
    return load_and_read_table(Dataset(spark, folder), CHART_FILES)


def load_detail_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Run all six loads, and return the file, line and row counts logged for each table."""
    dataset = Dataset(spark, folder)
    with dataset.run("load") as run:
        prepare_tables(run, *DETAIL_TABLES)
        load_detail_tables(run, dataset)
    return read_load_metrics(run.warehouse, run.run_id)


def load_postings_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load postings with line-level validation, and return each line as a posting or with its quarantine reason."""
    dataset = Dataset(spark, folder)
    with dataset.run("load_good_postings") as run:
        load_valid_postings(run, dataset)
    lines = union_all(
        run.warehouse.read(POSTINGS_WITH_LINEAGE), run.warehouse.read(QUARANTINE)
    )
    return lines.select("file_name", "line_no", "reason", *POSTING_COLUMNS)


def encoding_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Store the account and lookup files as UTF-8 text, and return their lines with the source encoding."""
    dataset = Dataset(spark, folder)
    table = dataset.warehouse().table(DECODED_LINES)
    table.overwrite(
        _union_with_source(
            account_lines=Delivery(
                dataset.line_table("account_lines"), ACCOUNT_FILES
            ).decoded,
            lookup_lines=Delivery(
                dataset.line_table("lookup_lines"), CURRENCY_FILES
            ).decoded,
        )
    )
    return table.read()


def dates_column_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fields of the balance files, converting a column to ISO dates only if all its values parse."""
    return inspection.convert_date_columns(
        _get_delivery(Dataset(spark, folder), BALANCE_FILES)
    )


def dates_value_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date formats and date ranges of each posting and balance file."""
    dataset = Dataset(spark, folder)
    return _union_with_source(
        posting_lines=inspection.date_formats(
            _get_delivery(dataset, POSTING_FILES), "oper_date"
        ),
        balance_lines=inspection.date_formats(
            _get_delivery(dataset, BALANCE_FILES), "on_date"
        ),
    )


def delivery_precheck(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each posting, balance and account file would pass load validation."""
    dataset = Dataset(spark, folder)
    return _union_with_source(
        posting_lines=inspection.precheck_files(_get_delivery(dataset, POSTING_FILES)),
        balance_lines=inspection.precheck_files(_get_delivery(dataset, BALANCE_FILES)),
        account_lines=inspection.precheck_files(_get_delivery(dataset, ACCOUNT_FILES)),
    )


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each field of the account files that violates the table's type, length or not-null constraints."""
    return inspection.find_constraint_violations(
        _get_delivery(Dataset(spark, folder), ACCOUNT_FILES)
    )


def align_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the lines of the balance files by column position, ignoring their headers."""
    return inspection.parse_typed_lines(
        _get_delivery(Dataset(spark, folder), BALANCE_FILES)
    )


def dedupe_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate each balance file to the first line per key, with a summary of the dropped duplicates."""
    return inspection.summarize_duplicate_keys(
        _get_delivery(Dataset(spark, folder), BALANCE_FILES)
    )


def upsert_change_set(spark: SparkSession, folder: str) -> DataFrame:
    """Return the account versions that the delivery would insert, update or leave unchanged."""
    dataset = Dataset(spark, folder)
    return inspection.compute_change_set(
        _get_delivery(dataset, ACCOUNT_FILES), dataset.read(ACCOUNTS)
    )


def posting_refresh_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per day, the postings that a full refresh from the delivered extract would keep, add and remove."""
    dataset = Dataset(spark, folder)
    return inspection.diff_full_refresh(
        dataset.read(POSTINGS), _get_delivery(dataset, POSTING_FILES).accepted_lines()
    )
