"""Tests that appending rows also indexes the ledger by day. All entries are synthetic."""

from dataclasses import replace

import pytest

from ledgersieve import Books
from ledgersieve.plans import loading
from ledgersieve.settings import Period
from ledgersieve.sources.layouts import LEDGER
from ledgersieve.sources.outputs import OutputFolder
from ledgersieve.sources.trees import ExportFiles
from tests.plans import NO_BROADCAST_CONF, with_row_counter
from tests.rows import DAY, HOUR, NOON, configured, entry, write_tables
from tests.spreadsheets import build_export_workbook


def appended(spark, folder, ledger_rows, branch_rows):
    """Return the books with a branch workbook appended, and a counter of ledger rows read."""
    workbooks = [("a.xlsx", build_export_workbook(LEDGER, branch_rows))]
    books = Books.in_folder(
        spark, write_tables(folder, ledger=ledger_rows, ledger_workbooks=workbooks)
    )
    ledger_df, rows_read = with_row_counter(books.ledger)
    workbook_files = ExportFiles.in_table(books.master.inputs["ledger_workbooks"])
    return (
        loading.append_workbook_entries(
            replace(books, ledger=ledger_df), workbook_files, OutputFolder(spark)
        ),
        rows_read,
    )


def test_duplicate_detection_and_period_indexing_share_one_scan(spark, tmp_path):
    ledger_rows = [entry(at=n * DAY) for n in range(3)]
    books, rows_read = appended(spark, tmp_path, ledger_rows, [ledger_rows[0], entry()])
    for start in (NOON, NOON + DAY):
        books.entries(["ts"], Period(start, start + HOUR))
    assert rows_read.value == len(ledger_rows)


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF])
def test_period_includes_both_sources_despite_nulls_and_duplicates(
    spark, tmp_path, settings
):
    low_id = entry()
    early = entry(at=-HOUR)
    original = entry()
    null_ts = entry(at=None)
    sparse = entry(None, at=HOUR, txn_id=None, notes=None)
    late = entry(at=2 * HOUR)
    high_id = entry()
    reversal = entry(at=9 * DAY, notes=f"RVSL_TRF_{original['txn_id']}")
    ledger_rows = [early, original, original, null_ts, sparse, late]
    branch_rows = [
        low_id,
        high_id,
        high_id,
        reversal,
        entry(entry_id=None),
        {**null_ts, "ts": NOON},
        original,
    ]
    with configured(spark, settings):
        books, _ = appended(spark, tmp_path, ledger_rows, branch_rows)
        actual = books.entries(["status"], Period(NOON, NOON + HOUR)).collect()
        assert books.entries(["ts"], Period(NOON + DAY, NOON + 2 * DAY)).isEmpty()
    assert sorted(actual) == [
        (row["entry_id"], "reversed" if row is original else "successful")
        for row in (low_id, original, sparse, high_id)
    ]


@pytest.mark.parametrize("in_ledger", [0, 1])
def test_either_source_may_be_empty(spark, tmp_path, in_ledger):
    rows = [entry()]
    books, _ = appended(spark, tmp_path, rows[:in_ledger], rows[in_ledger:])
    assert books.entries(["ts"], Period(NOON, NOON)).collect() == [
        (rows[0]["entry_id"], NOON)
    ]
