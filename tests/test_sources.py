"""Tests for export readers and table storage. Corrupt files and edge-case strings are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgersieve import Inputs
from ledgersieve.plans.loading import ingest_workbooks
from ledgersieve.sources import files
from ledgersieve.sources.batches import AppendOnlyTable, UpsertTable
from ledgersieve.sources.layouts import LEDGER, ExportStyle
from ledgersieve.sources.outputs import OutputFolder
from ledgersieve.sources.workbooks import read_workbooks, list_workbook_files
from tests.rows import NOON
from tests.spreadsheets import RawCell, put, workbook

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    '"',
    '""',
    '"a" b',
    "a,b",
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\n",
]
EDGE_CASE_TEXTS += [
    "\r",
    "\tpadded\u00a0",
    "#1",
    "null",
    "\\N",
    "é😀",
    "\ufeffmark",
    "x" * 30_000,
]


def test_reads_directory_with_mixed_formats_and_headers(spark, tmp_path):
    put(
        tmp_path / "a.csv",
        '\ufeff"Desk, floor",category,"Core Id"\r\n1,Nano,1\r\n2,,oops\r\n',
    )
    put(
        tmp_path / "deep/er/b.xlsx",
        workbook([["txn_id", "category"], [2, "Staff Loan"]]),
    )
    pq.write_table(
        pa.table({"txn_id": [3], "loan_category": ["x"]}), tmp_path / "deep/c.parquet"
    )
    inputs = Inputs(
        spark, {"loans": str(tmp_path)}, headers={"loans": {"Core Id": "txn_id"}}
    )
    assert dict(inputs["loans"].collect()) == {
        1: "Nano",
        None: None,
        2: "Staff Loan",
        3: "x",
    }


def test_discovers_partition_columns_and_casts_compatible_types(spark, tmp_path):
    limits_df = spark.sql(
        "VALUES ('Retail', 5, 'extra') AS t(wallet, txn_limit, remark)"
    )
    limits_df.write.partitionBy("wallet").parquet(str(tmp_path / "limits"))
    result_df = Inputs(spark, {"wallet_limits": str(tmp_path / "limits")})[
        "wallet_limits"
    ]
    assert result_df.dtypes == [("wallet", "string"), ("txn_limit", "decimal(18,2)")]
    assert result_df.collect() == [("Retail", 5)]


def test_workbook_cells_are_typed_by_header(spark, tmp_path):
    header = ["Notes (Transaction)", "Desk", "Entry ID", "Booking Date (Entry Date)"]
    header.append("Amount (Transaction)")
    rich_text = RawCell(
        '<c t="inlineStr"><is><r><t>a</t></r><r><t>b</t></r><rPh><t>x</t></rPh></is></c>'
    )
    rows = [
        [
            " é\r\n<&> ",
            1,
            1,
            datetime(2025, 10, 5, 2, 30, 0, 600_000),
            "45916.199999999997",
        ],
        [],
        ["", None, "5.0E1", "2025-10-05 02:30:00", -0.005],
        [rich_text, None, 1.5, "2025-02-30 00:00:00", "pending"],
        [7, None, 1e30, 1e30, 1e30],
        [None, "footer"],
    ]
    put(tmp_path / "branch [1]/a (copy).xlsx", workbook([header, *rows]))
    put(
        tmp_path / "b.xlsm",
        workbook([header[3:], [NOON, 2]], inline=True, from_1904=True),
    )
    put(tmp_path / "empty.xlsx", workbook([header]))
    put(tmp_path / "~$a.xlsx", b"\x06lock")
    put(tmp_path / "cut.xlsx", workbook([header, *rows])[:700])
    put(tmp_path / "broken.xlsx", workbook([header, rows[0], [RawCell("<c><v>")]]))
    put(tmp_path / "old.xls/memo.txt", "ignored")

    result = read_workbooks(list_workbook_files(spark, str(tmp_path)), LEDGER)
    columns = ["sheet_row", "notes", "entry_id", "ts", "signed_amount", "bad_cells"]
    actual = result.rows.orderBy("file_path", "sheet_row").collect()
    assert {row.file_path for row in actual} == {"b.xlsm", "branch [1]/a (copy).xlsx"}
    assert [tuple(row[column] for column in columns) for row in actual] == [
        (2, None, None, NOON, 2, 0),
        (2, " é\r\n<&> ", 1, datetime(2025, 10, 5, 2, 30, 1), Decimal("45916.20"), 0),
        (4, None, 50, datetime(2025, 10, 5, 2, 30), Decimal("-0.01"), 0),
        (5, "ab", None, None, None, 3),
        (6, "7", None, None, None, 3),
        (7, None, None, None, None, 0),
    ]
    assert dict(result.unreadable.collect()).keys() == {
        "~$a.xlsx",
        "cut.xlsx",
        "broken.xlsx",
    }


def test_export_header_takes_precedence_over_column_name(spark, tmp_path):
    rows = [
        ["Entry ID", "notes", "Notes (Transaction)", "balance"],
        [1, "remark", "real", "n/a"],
    ]
    put(tmp_path / "ledger/a.xlsx", workbook(rows))
    ingested_df = ingest_workbooks(
        list_workbook_files(spark, f"{tmp_path}/ledger"), OutputFolder(spark)
    )
    assert ingested_df.select("notes", "balance", "bad_cells").collect() == [
        ("real", None, 0)
    ]

    put(tmp_path / "loans/a.csv", "txn_id,loan_category,category\n1,remark,Nano\n")
    rows = [["txn_id", "loan_category", "category"], [2, "remark", "Nano"]]
    put(tmp_path / "loans/b.xlsx", workbook(rows))
    loans_df = Inputs(spark, {"loans": f"{tmp_path}/loans"})["loans"]
    assert dict(loans_df.collect()) == {1: "Nano", 2: "Nano"}


def test_files_are_read_or_reported_regardless_of_name_and_size(spark, tmp_path):
    header = ["txn_id", "category"]
    for txn_id, name in enumerate(["_march", "_archive/b", "_archive/x [1]/_c"]):
        put(
            tmp_path / f"{name}.xlsx",
            workbook([header, [txn_id, "sheet"], ["?", "sheet"]]),
        )
        put(tmp_path / f"{name}.csv", f"txn_id,category\n{txn_id},text\n")
    put(tmp_path / "_temporary/0/unfinished.csv", "txn_id,category\n9,text\n")
    put(
        tmp_path / "long.xlsx",
        workbook([header, *[[9, "sheet"]] * 12_000, [RawCell("<c><v>")]]),
    )
    for name, content in {
        "none.xlsx": "",
        "none.csv": "",
        "other.csv": "a,b\n1,2\n",
    }.items():
        put(tmp_path / name, content)

    inputs = Inputs(spark, {"loans": str(tmp_path)})
    assert sorted(inputs["loans"].dropna().collect()) == [
        (txn_id, category) for txn_id in range(3) for category in ("sheet", "text")
    ]
    reported_files = {
        row.file_path.removeprefix(f"file:{tmp_path}/")
        for row in inputs.problems().collect()
    }
    bad_cell_files = {"_march.xlsx", "_archive/b.xlsx", "_archive/x [1]/_c.xlsx"}
    assert reported_files == {
        "none.xlsx",
        "long.xlsx",
        "none.csv",
        "other.csv",
        *bad_cell_files,
    }


@pytest.mark.parametrize("line_breaks", [True, False])
def test_invalid_csv_cells_are_reported(spark, tmp_path, monkeypatch, line_breaks):
    lines = [
        "Account ID,Created,Balance",
        'A,10/11/2025 12:00,"-2,000,000.00"',
        "B,2025-11-10 12:00:00,",
        'C,yesterday,"1,50"',
        "D,,1,000.00",
    ]
    put(tmp_path / "signups/a.csv", "\n".join(lines))
    put(tmp_path / "loans.csv", "txn_id,category\n2.0,Nano\n")
    paths = {"signups": tmp_path / "signups", "loans": tmp_path / "loans.csv"}
    inputs = Inputs(spark, paths, style=ExportStyle("dd/MM/yyyy HH:mm", line_breaks))
    monkeypatch.setattr("ledgersieve.sources.splits._BYTES_PER_TASK", 40)
    staged_df = spark.read.schema("_start bigint").parquet(
        *inputs["signups"].inputFiles()
    )
    assert sorted(staged_df.dropna().distinct().collect()) == [(0,), (40,), (80,)]
    assert inputs["loans"].collect() == [(2, "Nano")]
    assert sorted(
        inputs["signups"].select("account_id", "created_at", "balance").collect()
    ) == [
        ("A", NOON, -2_000_000),
        ("B", NOON, None),
        ("C", None, None),
    ]
    assert sorted(
        row[2:] for row in inputs.problems().where("file_row > 0").collect()
    ) == [
        (4, "balance", "bad_cell", "1,50"),
        (4, "created_at", "bad_cell", "yesterday"),
        (5, None, "malformed_record", f"4 of 3 fields: {lines[4]}"),
    ]


def test_batches_are_compacted_despite_interrupted_writes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("ledgersieve.sources.batches._FAN_IN", 3)
    original_write_note = files.write_note

    def interrupt_write(spark, path, text):
        original_write_note(spark, path, text[:20])
        raise KeyboardInterrupt

    def append_batch(batch_id):
        batch_df = spark.sql(f"SELECT {batch_id} AS id, {batch_id % 2} AS side")
        AppendOnlyTable(spark, str(tmp_path), "id", partition="side").write(
            batch_id, batch_df
        )

    table = AppendOnlyTable(spark, str(tmp_path))
    batch_ids = [*range(7), *range(20, 26)]
    for index, batch_id in enumerate(batch_ids):
        if index in (3, 9):
            with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
                patch.setattr(files, "write_note", interrupt_write)
                append_batch(batch_id)
            append_batch(batch_id)
        append_batch(batch_id)

    active_dirs = {
        path.partition("/side=")[0].rpartition("/")[2]
        for path in table.read().inputFiles()
    }
    assert active_dirs == {"0-21", "22-24", "batch=25"}
    assert len(table.superseded()) == 12 + 2
    assert (
        table.batches() == sorted(row.id for row in table.read().collect()) == batch_ids
    )
    assert sorted(table.read(before=3, with_batch=True).collect()) == [
        (n, n % 2, n) for n in range(3)
    ]


def test_upsert_table_reads_only_committed_changes(spark, tmp_path):
    def create_df(values):
        return spark.sql(f"VALUES {values} AS t(id, value)")

    table = UpsertTable(spark, str(tmp_path), ["id"])
    assert table.read() is None
    table.upsert(1, create_df("(1, 'a'), (2, 'b'), (3, 'c')"), is_new="true")
    for _ in range(2):
        table.upsert(
            10, create_df("(1, 'x'), (2, NULL), (4, 'y')"), is_deleted="value IS NULL"
        )
    table.upsert(11, create_df("(1, 'stopped midway')"))
    (tmp_path / "batch=11/_SUCCESS").unlink()

    reopened = UpsertTable(spark, str(tmp_path), ["id"])
    assert reopened.batches() == [1, 10]
    assert sorted(reopened.read().collect()) == [(1, "x"), (3, "c"), (4, "y")]
    assert sorted(reopened.read(before=10).collect()) == [(1, "a"), (2, "b"), (3, "c")]
