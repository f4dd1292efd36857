"""Load jobs that turn raw exports into stored, typed tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ledgersieve.cleaning.account_days import AccountDailyTotals
from ledgersieve.cleaning.books import (
    ENTRY_KIND_CONDITIONS,
    TRANSACTION_COLUMNS,
    Books,
    CleanedBooks,
)
from ledgersieve.cleaning.master_data import MasterData
from ledgersieve.operators.concurrency import run_concurrently
from ledgersieve.operators.relational import summarize
from ledgersieve.settings import Period
from ledgersieve.sources import extras
from ledgersieve.sources.layouts import LEDGER, Layout
from ledgersieve.sources.outputs import (
    OutputFolder,
    load_schema,
    list_partition_values,
    read_parquet,
)
from ledgersieve.sources.trees import ExportFiles
from ledgersieve.sources.versions import VersionedTableSet
from ledgersieve.sources.workbooks import read_workbooks

# Name of the versioned table set that each load replaces atomically.
_LOAD_PUBLICATION = "load"


def load(books: Books, output: OutputFolder) -> DataFrame:
    """Write ``transactions``, ``accounts`` and the ``quarantine`` tables; return the transactions.

    Transactions are partitioned by booking date. The daily totals in ``account_days`` let
    screenings skip older partitions. All tables replace their previous versions atomically, and
    only after every write has completed.
    """
    master = books.master
    tables = {
        "accounts": master.accounts,
        "quarantine/ledger": master.inputs["ledger"].where("entry_id IS NULL"),
        "quarantine/loans": master.rejected_loans(),
        "quarantine/signups": master.rejected_account_rows("signups"),
        "quarantine/account_info": master.rejected_account_rows("account_info"),
    }
    if (export_errors := master.inputs.problems()) is not None:
        tables["quarantine/exports"] = export_errors

    def write_transactions() -> StructType:
        entries = books.entries([*TRANSACTION_COLUMNS, *books.carried], by_day=True)
        sorted_entries = entries.sortWithinPartitions("txn_date", "entry_id")
        schema = draft.write("transactions", sorted_entries, dealt_by="txn_date")
        transactions = read_parquet(books.spark, draft.place("transactions"), schema)
        daily_totals = AccountDailyTotals(books.spark, draft.place("account_days"))
        daily_totals.add(
            0,
            transactions,
            is_new="true",
            was_out="false",
            is_out=ENTRY_KIND_CONDITIONS["is_out"],
        )
        return schema

    with output.replacing(_LOAD_PUBLICATION) as draft:
        schema, _ = run_concurrently(
            books.spark, [write_transactions, lambda: draft.write_all(tables)]
        )
    return read_parquet(books.spark, output / "transactions", schema)


def read_loaded_books(store: OutputFolder, master: MasterData) -> CleanedBooks:
    """Read the tables written by ``load`` as books ready for screening.

    If a later load replaces the tables, the books raise ``RuntimeError`` rather than mix versions.
    """
    spark = store.spark
    table_set = VersionedTableSet(store.spark, store.path, _LOAD_PUBLICATION)
    version = table_set.version()
    path = table_set.locate("transactions")
    if (schema := load_schema(spark, path)) is None:
        raise FileNotFoundError(f"Nothing has been loaded into {store.path}")

    def read_transactions(period: Period | None) -> DataFrame:
        if table_set.version() != version:
            raise RuntimeError(
                f"{store.path} was loaded again after these books were opened"
            )
        days = period and period.days_among(
            list_partition_values(spark, path, "txn_date")
        )
        partition_dirs = period and [f"txn_date={day}" for day in days]
        return extras.restore_encoded_names(
            read_parquet(spark, path, schema, partition_dirs)
        )

    empty_df = extras.restore_encoded_names(
        read_parquet(spark, path, schema, folders=[])
    )
    daily_totals = AccountDailyTotals(spark, table_set.locate("account_days"))
    return CleanedBooks(empty_df, master, days=daily_totals, stored=read_transactions)


def ingest_workbooks(
    files: ExportFiles, output: OutputFolder, layout: Layout = LEDGER
) -> DataFrame:
    """Write the typed ``workbook_rows`` and the list of unreadable files; return the rows.

    Args:
        files: The workbook files to read.
        output: The destination folder for the tables.
        layout: The ledger layout, including any additional headers.
    """
    workbooks = read_workbooks(files, _to_workbook_layout(layout))
    tables = {
        "workbook_rows": workbooks.rows,
        "quarantine/unreadable_workbooks": workbooks.unreadable,
    }
    return output.write_all(tables)["workbook_rows"]


def append_workbook_entries(
    books: Books, files: ExportFiles, output: OutputFolder
) -> Books:
    """Return the books with the entries from branch workbooks appended.

    Entries are deduplicated by keeping the whole ledger row if there is one, otherwise the first
    by file path and row number. Unreadable files and rows without an entry id are quarantined.
    Rows with invalid cells are also listed in quarantine.
    """
    layout = _to_workbook_layout(books.master.inputs.layout("ledger"))
    workbooks = read_workbooks(files, layout)
    output.write_all(
        {
            "quarantine/unreadable_workbooks": workbooks.unreadable,
            "quarantine/workbook_rows": workbooks.rows.where("entry_id IS NULL"),
            "quarantine/misfit_workbook_rows": workbooks.rows.where("bad_cells > 0"),
        }
    )
    columns = [*layout.types, *extras.filter_extra_columns(workbooks.rows.columns)]
    deduplicated = summarize(
        workbooks.rows.where("entry_id IS NOT NULL"),
        ["entry_id"],
        entry=f"min_by(struct({', '.join(columns)}), struct(file_path, sheet_row))",
    )
    value_columns = (f"entry.{column}" for column in columns if column != "entry_id")
    return books.appended(deduplicated.select("entry_id", *value_columns))


def _to_workbook_layout(layout: Layout) -> Layout:
    """Adapt a layout to branch workbooks, which lack ``recorded_at`` and use export headers only."""
    return replace(layout.without("recorded_at"), accepts_names=False)
