"""Tests that merging a delivery avoids redundant scans. All entries are synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter

from ledgersieve import Books
from ledgersieve.cleaning import reversal_log
from ledgersieve.cleaning.account_days import AccountDailyTotals
from ledgersieve.cleaning.reversal_log import ReversalLog
from ledgersieve.operators.staging import stage
from ledgersieve.plans.deliveries import MergedLedger
from ledgersieve.sources.outputs import OutputFolder
from tests.plans import NO_BROADCAST_CONF, with_row_counter
from tests.rows import DAY, NOON, configured, entry, write_tables


def create_delivery(spark, folder, rows):
    return Books.in_folder(spark, write_tables(folder, ledger=rows))


def test_finds_new_reversals_in_one_scan_of_delivery(spark, tmp_path):
    logged, new = (entry(notes=f"RVSL_TRF_{n}") for n in (1, 2))
    log = ReversalLog(spark, f"{tmp_path}/log")
    log.add(1, create_delivery(spark, tmp_path / "1", [logged]))
    books = create_delivery(spark, tmp_path / "2", [logged, new, new, entry(), entry()])
    ledger_df, rows_read = with_row_counter(books.ledger)
    reversals_df = (
        log.add(2, replace(books, ledger=ledger_df)).concerning(books.kept()).entries
    )
    assert rows_read.value == 5
    assert sorted(row.reversed_txn_id for row in reversals_df.collect()) == [1, 2]


def test_prunes_large_reversal_log_in_one_scan_of_entries(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(reversal_log, "_ROWS_ALWAYS_SIFTED", 2)
    reversal_target = entry(txn_id=7)
    null_ts = entry(at=None)
    null_txn_id = entry(txn_id=None)
    rows = [
        entry(notes="RVSL_TRF_7"),
        entry(amount=100, at=None, txn_type="Adjustment"),
    ]
    rows += [
        entry(notes="RVSL_TRF_900000000"),
        entry(at=9 * DAY, txn_type="Adjustment"),
    ]
    entries_df = stage(
        create_delivery(
            spark, tmp_path / "kept", [reversal_target, null_ts, null_txn_id]
        ).kept()
    )
    entries_df, rows_read = with_row_counter(entries_df)
    with configured(spark, NO_BROADCAST_CONF):
        logged_reversals = ReversalLog(spark, f"{tmp_path}/log").add(
            1, create_delivery(spark, tmp_path, rows)
        )
        actual = sorted(
            row.entry_id
            for row in logged_reversals.concerning(entries_df).entries.collect()
        )
    assert rows_read.value == 3
    assert actual == [row["entry_id"] for row in rows[:2]]


def test_snapshots_are_derived_from_totals_without_rescanning(spark, tmp_path):
    rows = [entry(at=-n * 40 * DAY) for n in (0, 0, 1, 2)]
    entries_df, rows_read = with_row_counter(
        stage(create_delivery(spark, tmp_path, rows).kept())
    )
    daily_totals = AccountDailyTotals(spark, f"{tmp_path}/days")
    daily_totals.add(1, entries_df, is_new="true", was_out="false", is_out="true")
    # One scan for the totals and one for the payments.
    assert rows_read.value == 2 * len(rows)
    assert daily_totals.last_active(NOON).collect() == [("A", (NOON - 40 * DAY).date())]


def test_narrations_are_staged_once_before_final_write(spark, tmp_path, monkeypatch):
    books = create_delivery(spark, tmp_path, [entry()])
    written_columns = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        written_columns.append(writer._df.columns)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    MergedLedger(OutputFolder(spark, tmp_path / "store")).merge(1, books)
    assert sum("notes" in columns for columns in written_columns) == 2


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF])
def test_merge_handles_nulls_duplicates_and_empty_deliveries(spark, tmp_path, settings):
    low_id = entry()
    null_ts = entry(at=None)
    null_account = entry(None)
    sparse = entry("B", txn_id=None)
    sparse["notes"], reversal = None, entry(notes=f"RVSL_TRF_{null_ts['txn_id']}")
    deliveries = [
        [null_ts, null_account, sparse, sparse],
        [],
        [sparse, low_id, reversal, null_ts],
    ]
    merged = MergedLedger(OutputFolder(spark, tmp_path / "store"))
    with configured(spark, settings):
        for delivery_id, rows in enumerate(deliveries):
            merged.merge(
                delivery_id, create_delivery(spark, tmp_path / str(delivery_id), rows)
            )
    result_df = (
        merged.entries()
        .orderBy("entry_id")
        .select("delivery", "first_status", "status")
    )
    assert result_df.collect() == [
        (2, "successful", "successful"),
        (0, "successful", "reversed"),
        (0, "successful", "successful"),
        (0, "successful", "successful"),
    ]
    totals_df = merged.account_days().totals().select("account_id", "entry_count")
    assert sorted(totals_df.collect()) == [("A", 1), ("B", 1)]
