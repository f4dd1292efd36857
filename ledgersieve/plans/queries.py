"""Batch jobs over a folder of input tables. Each job returns the main table it wrote.

Without an ``output`` folder, written tables last only as long as the Spark application. They
retain the exports' extra columns; the returned DataFrames have only the standard columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersieve.cleaning.books import ENTRY_COLUMNS, Books
from ledgersieve.configuration import DEFAULTS, Configuration
from ledgersieve.functions.literals import literal
from ledgersieve.operators.relational import join_lookup, create_local_df
from ledgersieve.operators.staging import short_lived_stages
from ledgersieve.plans import loading, validation
from ledgersieve.plans.archive import LedgerArchive
from ledgersieve.plans.deliveries import MergedLedger
from ledgersieve.plans.register import AlertRegister
from ledgersieve.settings import DEFAULT_RUN_TIME
from ledgersieve.sources import extras
from ledgersieve.sources.inbox import ExportInbox
from ledgersieve.sources.inputs import find_input_tables
from ledgersieve.sources.layouts import ExportStyle
from ledgersieve.sources.outputs import OutputFolder
from ledgersieve.sources.trees import ExportFiles
from ledgersieve.sources.workbooks import list_workbook_files

DEFAULT_REPORT_DATE = date(2026, 1, 5)
DEFAULT_RUN_TIMES = tuple(DEFAULT_RUN_TIME - timedelta(days=days) for days in (2, 1, 0))
DEFAULT_DELIVERY_CUTS = (
    datetime(2025, 11, 1),
    datetime(2025, 12, 1),
    datetime(2026, 1, 1),
)
DEFAULT_SEARCH_TEXTS = ("waived", "café", "货款")
STRICT_EXPORTS = Configuration(exports=ExportStyle(strict=True))

# Extra entry and account columns returned when screening an export directory tree.
OUTPUT_ENTRY_EXTRAS = {
    "branch": "string",
    "fx_rate": "double",
    "cleared_at": "timestamp_ntz",
    "terminal_no": "bigint",
}
OUTPUT_ACCOUNT_EXTRAS = {
    "region": "string",
    "referrals": "double",
    "verified_at": "timestamp_ntz",
}

_MERGED_COLUMNS = (*ENTRY_COLUMNS, "category", "status", "delivery", "first_status")


def alert_register_merge(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_times: Sequence[datetime] = DEFAULT_RUN_TIMES,
    config: Configuration = DEFAULTS,
) -> DataFrame:
    """Merge the hits of overlapping daily runs into a single alert register."""
    register = AlertRegister(OutputFolder(spark, output))
    register.catch_up(config.books(spark, folder), run_times, config.rules)
    return register.alerts()


def load_transactions(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    config: Configuration = DEFAULTS,
) -> DataFrame:
    """Write the accounts and the cleaned entries, enriched with account opening time and tier."""
    books = config.books(spark, folder, keep_extras=True)
    return extras.drop_extra_columns(loading.load(books, OutputFolder(spark, output)))


def workbook_ingest(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    config: Configuration = DEFAULTS,
) -> DataFrame:
    """Parse the ledger's spreadsheet exports into one typed table."""
    inputs = config.master(spark, folder).inputs
    output_folder = OutputFolder(spark, output)
    files = ExportFiles.in_table(inputs["ledger_workbooks"])
    return loading.ingest_workbooks(files, output_folder, inputs.layout("ledger"))


def input_validation(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    config: Configuration = DEFAULTS,
) -> DataFrame:
    """Validate the inputs and report how many records fail each check."""
    return validation.validate(config.books(spark, folder), OutputFolder(spark, output))


def incremental_transactions_merge(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cuts: Sequence[datetime] = DEFAULT_DELIVERY_CUTS,
    config: Configuration = DEFAULTS,
) -> DataFrame:
    """Merge the ledger incrementally, split into deliveries at the ``recorded_at`` cutoffs."""
    books = config.books(spark, folder, keep_extras=True)
    merged_ledger = _merged(books, OutputFolder(spark, output), cuts)
    return merged_ledger.entries().select(*_MERGED_COLUMNS)


def export_inbox_merge(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    config: Configuration = STRICT_EXPORTS,
) -> DataFrame:
    """Ingest the ledger exports added since the last run and merge them as deliveries.

    Head office files in ``export_files`` are processed before the branches' ``ledger_workbooks``.
    An entry that appears in several files is taken from the first. Returns all merged entries.
    """
    master = config.books(spark, folder, keep_extras=True).master
    output_folder = OutputFolder(spark, output)
    inbox = ExportInbox(
        OutputFolder(spark, output_folder / "inbox"), master.inputs.layout("ledger")
    )
    for source, prefix in {"export_files": "ledger/", "ledger_workbooks": ""}.items():
        files = ExportFiles.in_table(master.inputs[source])
        inbox.collect(files.where(f"startswith(file_path, '{prefix}')"), source)
    merged_ledger = MergedLedger(output_folder)
    merged_ledger.catch_up(inbox, master)
    return merged_ledger.entries().select(*_MERGED_COLUMNS)


def account_day_totals_merge(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cuts: Sequence[datetime] = DEFAULT_DELIVERY_CUTS,
    config: Configuration = DEFAULTS,
) -> DataFrame:
    """Merge the deliveries and return each account's daily totals and previous active day."""
    books = config.books(spark, folder, keep_extras=True)
    return _merged(books, OutputFolder(spark, output), cuts).account_days().totals()


def ledger_lookup(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    texts: Iterable[str] | None = None,
    txn_ids: Iterable[int] | None = None,
    cuts: Sequence[datetime] = DEFAULT_DELIVERY_CUTS,
    config: Configuration = DEFAULTS,
) -> DataFrame:
    """Archive the deliveries, then look up entries by narration substring and transaction id.

    If neither is given, search for the tokens and ids referenced by the archived reversals, plus
    ``DEFAULT_SEARCH_TEXTS``.
    """
    books = config.books(spark, folder)
    archive = LedgerArchive(OutputFolder(spark, output))
    for delivery_number, delivery in _split_deliveries(books, cuts):
        archive.add(delivery_number, delivery)
    if texts is not None or txn_ids is not None:
        return archive.find(texts or (), txn_ids or ())
    reversals = Books(archive.entries(), books.master).reversals
    default_tokens = create_local_df(spark, zip(DEFAULT_SEARCH_TEXTS), "token string")
    reversed_txn_ids = reversals.system.select("reversed_txn_id")
    return archive.find(
        reversals.quoting.select("token").union(default_tokens), reversed_txn_ids
    )


def _merged(
    books: Books, output: OutputFolder, cuts: Sequence[datetime]
) -> MergedLedger:
    merged_ledger = MergedLedger(output)
    for delivery_number, delivery in _split_deliveries(books, cuts):
        merged_ledger.merge(delivery_number, delivery)
    return merged_ledger


def _split_deliveries(
    books: Books, cuts: Sequence[datetime]
) -> Iterator[tuple[int, Books]]:
    """Split the ledger into numbered deliveries, starting a new one at each ``recorded_at`` cutoff."""
    lower_bounds = ["true", *(f"recorded_at >= {literal(cutoff)}" for cutoff in cuts)]
    upper_bounds = [*(f"recorded_at < {literal(cutoff)}" for cutoff in cuts), "true"]
    for delivery_number, (lower, upper) in enumerate(
        zip(lower_bounds, upper_bounds), start=1
    ):
        yield delivery_number, books.narrowed(f"{lower} AND {upper}")
