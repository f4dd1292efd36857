"""Tests for batch job outputs and for rerunning jobs after an interruption."""

import logging
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgersieve import Books, rules
from ledgersieve.cleaning import history
from ledgersieve.plans import queries
from ledgersieve.plans.deliveries import MergedLedger
from ledgersieve.sources.outputs import OutputFolder
from tests.rows import entry, write_tables

RUN_TIMES = queries.DEFAULT_RUN_TIMES


def stored(spark, folder, table_name):
    return spark.read.parquet(str(Path(folder, table_name)))


def test_late_adjustment_cancels_system_reversal(spark, tmp_path):
    original = entry("A", -10)
    reversal = entry("B", 7, notes=f"RVSL_TRF_{original['txn_id']}")
    adjustment = entry("B", -7, txn_type="Adjustment")
    merged = MergedLedger(OutputFolder(spark, str(tmp_path / "merged")))
    for delivery_id, rows in {
        1: [reversal],
        3: [original],
        4: [],
        5: [adjustment, original],
    }.items():
        books = Books.in_folder(
            spark, write_tables(tmp_path / str(delivery_id), ledger=rows)
        )
        merged.merge(delivery_id, books)
    actual = merged.entries().select("status", "delivery", "first_status").collect()
    assert actual == [("successful", 3, "reversed")]
    with pytest.raises(ValueError, match="Delivery 2 cannot follow delivery 5"):
        merged.merge(2, books)


def test_every_sample_workbook_is_ingested_or_quarantined(spark, sample, tmp_path):
    rows = queries.workbook_ingest(spark, sample.folder, str(tmp_path)).collect()
    unreadable = stored(spark, tmp_path, "quarantine/unreadable_workbooks").collect()
    input_files = pq.read_table(f"{sample.folder}/ledger_workbooks.parquet").to_pylist()
    zip_end_signature = b"PK\x05\x06"
    assert {row.file_path for row in unreadable} == {
        file["file_path"]
        for file in input_files
        if ".xls" in file["file_path"] and zip_end_signature not in file["content"]
    }
    # Structured narrations repeat the amount, so use them to cross-check the decoded cell.
    structured_rows = [
        row
        for row in rows
        if row.signed_amount and (row.notes or "").count("\\|") == 13
    ]
    assert len(structured_rows) > 100
    assert all(
        f"{abs(row.signed_amount)}" == row.notes.split("\\|")[6]
        for row in structured_rows
    )


def test_validation_writes_failed_records(spark, dense, tmp_path):
    counts = queries.input_validation(spark, dense.folder, str(tmp_path)).collect()
    failures_df = spark.read.schema("check_name string").parquet(
        str(tmp_path / "failures/*")
    )
    assert dict(failures_df.groupBy("check_name").count().collect()) == {
        row.check_name: row.failed for row in counts if row.failed
    }
