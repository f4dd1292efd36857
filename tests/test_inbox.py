"""Tests for incremental ingestion of export directories. Corruption and failures are simulated."""

import os

import pytest

from ledgersieve import Books
from ledgersieve.cli import main
from ledgersieve.plans.deliveries import MergedLedger
from ledgersieve.sources import extras, files
from ledgersieve.sources.inbox import ExportInbox
from ledgersieve.sources.layouts import LAYOUTS, LEDGER
from ledgersieve.sources.outputs import OutputFolder
from ledgersieve.sources.trees import ExportFiles
from tests.rows import DAY, entry, parquet, write_tables
from tests.spreadsheets import build_export_workbook, put


def ids(rows):
    return sorted(row["entry_id"] for row in rows)


def test_reads_only_new_and_modified_files(spark, tmp_path):
    source_dir = tmp_path / "tree"
    inbox = ExportInbox(OutputFolder(spark, tmp_path / "in [1]"))
    existing, appended, late, hidden = (entry() for _ in range(4))

    def ingest():
        return inbox.collect(ExportFiles.below(spark, str(source_dir)))

    put(source_dir / "day.parquet", parquet([existing, existing, entry(entry_id=None)]))
    put(source_dir / "_late/half.parquet", parquet([late])[:-9])
    put(source_dir / ".branch.xlsx", build_export_workbook(LEDGER, [hidden]))
    assert ingest() == 1 and ids(inbox.records(1).collect()) == ids([existing, hidden])
    assert sorted(row.reason for row in inbox.problems().collect()) == [
        "no_key",
        "unreadable",
    ]

    original_stat = (source_dir / ".branch.xlsx").stat()
    put(source_dir / ".branch.xlsx", bytes(original_stat.st_size))
    os.utime(
        source_dir / ".branch.xlsx",
        ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns),
    )
    assert ingest() is None

    put(source_dir / "day.parquet", parquet([existing, appended]))
    put(source_dir / "_late/half.parquet", parquet([late]))
    assert ingest() == 2 and ids(inbox.records(2).collect()) == ids([appended, late])
    assert inbox.problems().isEmpty() and inbox.manifest().count() == 5

    os.utime(source_dir / ".branch.xlsx")
    assert ingest() == 3 and inbox.records(3).isEmpty()
    assert [row.file_path for row in inbox.problems().collect()] == [".branch.xlsx"]


def test_min_age_defers_recent_files_and_ingested_bad_cells_stay_reported(
    spark, tmp_path
):
    path, row = tmp_path / "tree/a.parquet", entry()
    inbox = ExportInbox(OutputFolder(spark, tmp_path / "inbox"))
    command = ["collect", "ledger", str(path.parent), "--output", f"{tmp_path}/inbox"]
    put(path, parquet([row], balance=["?"]))
    main([*command, "--min-age", "3600"])
    assert inbox.deliveries() == []
    main(command)
    put(path, parquet([row]))
    main(command)
    assert [inbox.records(n).select("balance").collect() for n in (1, 2)] == [
        [(None,)],
        [],
    ]
    assert inbox.problems().select("delivery", "reason").collect() == [(1, "bad_cell")]


def test_failure_before_commit_rename_loses_no_files(spark, tmp_path, monkeypatch):
    inbox = ExportInbox(OutputFolder(spark, tmp_path / "inbox"), LAYOUTS["loans"])
    put(tmp_path / "tree/a.parquet", parquet([(1, "Nano")], "loans"))

    def fail_move(*_):
        raise OSError("made-up stop")

    with monkeypatch.context() as patched, pytest.raises(OSError, match="made-up stop"):
        patched.setattr(files, "move", fail_move)
        inbox.collect(ExportFiles.below(spark, f"{tmp_path}/tree"))
    with pytest.raises(FileNotFoundError):
        inbox.manifest()

    put(tmp_path / "tree/b.parquet", parquet([(1, "Staff Loan")], "loans"))
    assert inbox.collect(ExportFiles.below(spark, f"{tmp_path}/tree")) == 1
    assert sorted(row.loan_category for row in inbox.records(1).collect()) == [
        "Nano",
        "Staff Loan",
    ]


def test_merge_and_stream_consume_exports_of_any_format_and_name(spark, tmp_path):
    tables_dir = write_tables(tmp_path / "tables")
    original = entry("A")
    unrelated = entry("B")
    reversal = entry(at=DAY, notes=f"RVSL_TRF_{original['txn_id']}")
    incoming_files = {
        "_first.parquet": parquet([original], branch=["north"]),
        "late/second.xlsx": build_export_workbook(LEDGER, [reversal, unrelated]),
    }
    inbox_dir, store_dir, stream_dir = (
        f"{tmp_path}/{name}" for name in ("inbox", "store", "live")
    )
    for path, content in incoming_files.items():
        put(tmp_path / "tree" / path, content)
        main(["collect", "ledger", f"{tmp_path}/tree", "--output", inbox_dir])
        main(
            [
                "merge",
                "--inbox",
                inbox_dir,
                "--tables",
                tables_dir,
                "--output",
                store_dir,
            ]
        )
    merged = MergedLedger(OutputFolder(spark, store_dir))
    result_df = extras.rename_to_headers(merged.entries()).select(
        "account_id", "delivery", "status", "branch"
    )
    assert sorted(result_df.collect()) == [
        ("A", 1, "reversed", "north"),
        ("B", 2, "successful", None),
    ]
    with pytest.raises(ValueError, match="takes its deliveries from"):
        merged.merge(3, Books.in_folder(spark, tables_dir))
    with pytest.raises(ValueError, match="not from"):
        main(
            [
                "merge",
                "--inbox",
                stream_dir,
                "--tables",
                tables_dir,
                "--output",
                store_dir,
            ]
        )

    main(
        [
            "stream",
            "ledger",
            "--tables",
            tables_dir,
            "--ledger",
            f"{inbox_dir}/records",
            "--output",
            stream_dir,
        ]
    )
    assert ids(spark.read.parquet(f"{stream_dir}/entries").collect()) == ids(
        [original, unrelated]
    )
