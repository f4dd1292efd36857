"""Tests that every export file is read or reported. Corrupt files and edge cases are synthetic."""

import csv
import io
import random
from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgersieve import Books, Inputs
from ledgersieve.plans import queries
from ledgersieve.sources import extras, files, formats, trees
from ledgersieve.sources.exports import ExportDataset
from ledgersieve.sources.layouts import LEDGER, ExportStyle
from ledgersieve.sources.trees import ExportFiles
from ledgersieve.streaming.queries import stream_ledger_ingest
from tests.expected import SqlOracle, assert_tables_equal
from tests.plain_exports import parse_export
from tests.rows import NOON, to_arrow_table, configured, entry, parquet, write_tables
from tests.spreadsheets import build_export_workbook, put

EDGE_CASE_DIR_LAYOUTS = [
    ["a.parquet", "_b.parquet", "_archive/c.parquet"],
    ["year=2025/a.parquet", "late.parquet"],
    [
        "year=2025/a.parquet",
        "late/b.parquet",
        "x [1]/.sync/year=2024/month=1/a+b %41.parquet",
    ],
]


def collect_sample_files(sample, source="export_files"):
    rows = pq.read_table(f"{sample.folder}/{source}.parquet").to_pylist()
    return sorted((row["file_path"], row["content"]) for row in rows)


@pytest.fixture(scope="module")
def plainly_read(sample):
    parsed_exports = {}
    for source in ("export_files", "ledger_workbooks"):
        for path, content in collect_sample_files(sample, source):
            table_name = path.split("/")[0] if source == "export_files" else "ledger"
            parsed_exports[source, path, table_name] = parse_export(
                table_name, path, content
            )
    return parsed_exports


@pytest.mark.parametrize("paths", EDGE_CASE_DIR_LAYOUTS)
def test_reads_parquet_files_regardless_of_name_or_directory_layout(
    spark, tmp_path, paths
):
    rows_by_path = {path: [entry() for _ in range(10)] for path in paths}
    for path, rows in rows_by_path.items():
        put(tmp_path / path, parquet(rows))
    dataset = ExportDataset(ExportFiles.below(spark, str(tmp_path)), LEDGER)
    assert sorted(
        dataset.rows.select("file_path", "file_row", "entry_id").collect()
    ) == sorted(
        (path, row_number, row["entry_id"])
        for path, rows in rows_by_path.items()
        for row_number, row in enumerate(rows, start=1)
    )
    assert dataset.problems.isEmpty()


def test_stream_ingests_or_quarantines_every_file(spark, tmp_path):
    paths = sorted(
        {path for dir_layout in EDGE_CASE_DIR_LAYOUTS for path in dir_layout}
    )
    folder = write_tables(tmp_path / "tables")
    (tmp_path / "tables/ledger.parquet").unlink()
    for path in paths:
        put(tmp_path / "tables/ledger.parquet" / path, parquet([entry(path)]))
    ingested = (
        stream_ledger_ingest(spark, folder, str(tmp_path))
        .select("account_id")
        .collect()
    )
    quarantined = spark.read.parquet(f"{tmp_path}/quarantine/unread_ledger").collect()
    assert (
        sorted(row[0] for row in ingested + quarantined) == paths
        and len(quarantined) == 3
    )


@pytest.mark.parametrize("names", [("1", "2", "3"), ("3", "_2", "1")])
def test_merges_schemas_regardless_of_file_order(spark, tmp_path, names):
    for name, extra_columns in zip(
        names, [{}, {"desk": [7], "branch": ["north"]}, {"branch": ["south"]}]
    ):
        put(tmp_path / f"{name}.parquet", parquet([entry()], **extra_columns))
    ledger_df = extras.rename_to_headers(
        Inputs(spark, {"ledger": tmp_path})["ledger"]
    ).orderBy("entry_id")
    assert ledger_df.dtypes[len(LEDGER.types) :] == [
        ("branch", "string"),
        ("desk", "bigint"),
    ]
    assert [row[-2:] for row in ledger_df.collect()] == [
        (None, None),
        ("north", 7),
        ("south", None),
    ]


def test_decoded_parquet_values_match_native_scan(spark, tmp_path):
    timestamp = datetime(2025, 10, 5, 2, 30, 0, 123_456)
    rows = [
        entry(at=timestamp, notes="", amount="-0.01"),
        entry(notes="é\r\n"),
        entry(entry_id=None),
    ]
    values = [
        0.1 + 0.2,
        Decimal("1E-8"),
        True,
        date(2025, 1, 2),
        timestamp.replace(tzinfo=UTC),
    ]
    values += [b"\xff", [1], {"a": 2}]
    extra_columns = {f"x{n}": [value, None, None] for n, value in enumerate(values)}
    dfs = []
    for name in ("a", "_a"):
        put(
            tmp_path / name / f"{name}.parquet",
            parquet(rows, recorded_at=extra_columns["x4"], **extra_columns),
        )
        dfs.append(
            Inputs(spark, {"ledger": tmp_path / name})["ledger"].orderBy("txn_id")
        )
    assert (
        dfs[0].dtypes == dfs[1].dtypes and len(dfs[0].columns) == len(LEDGER.types) + 8
    )
    assert dfs[0].toArrow().to_pylist() == dfs[1].toArrow().to_pylist()
    assert dfs[0].count() == 3 and any(
        f.endswith("/a.parquet") for f in dfs[0].inputFiles()
    )


def test_invalid_parquet_files_are_converted_or_reported(spark, tmp_path):
    valid_row = entry()
    put(tmp_path / "good.parquet", parquet([valid_row, {}, entry(entry_id=None)]))
    put(tmp_path / "cut.parquet", parquet([valid_row])[:-9])
    put(tmp_path / "other.parquet", parquet([(1, "Nano")], "loans"))
    string_columns = {"entry_id": ["77", "78"], "balance": ["1", "?"]}
    put(tmp_path / "texts.parquet", parquet([valid_row, valid_row], **string_columns))
    put(
        tmp_path / "nanos.parquet",
        parquet([valid_row], ts=pa.array([NOON], pa.timestamp("ns"))),
    )
    dataset = ExportDataset(ExportFiles.below(spark, str(tmp_path)), LEDGER)
    assert sorted(dataset.rows.select("entry_id", "ts").dropna().collect()) == sorted(
        (entry_id, NOON)
        for entry_id in (77, 78, valid_row["entry_id"], valid_row["entry_id"])
    )
    assert sorted(row[:4] for row in dataset.problems.collect()) == [
        ("cut.parquet", None, None, "unreadable"),
        ("good.parquet", 3, None, "no_key"),
        ("other.parquet", None, None, "no_key_column"),
        ("texts.parquet", 2, "balance", "bad_cell"),
    ]
    assert (
        dataset.manifest.where("file_path = 'good.parquet'").first().record_count == 2
    )


def test_strict_mode_detects_corrupt_data_with_valid_footer(spark, tmp_path):
    content = parquet([entry() for _ in range(50)])
    put(tmp_path / "a.parquet", content)
    put(tmp_path / "b.parquet", content[:4] + bytes(200) + content[204:])
    inputs = Inputs(spark, {"ledger": tmp_path}, style=ExportStyle(strict=True))
    assert len(inputs["ledger"].collect()) == 50
    assert inputs.problems().select("file_path", "reason").first() == (
        "b.parquet",
        "unreadable",
    )


def test_preserves_partition_pruning(spark, tmp_path):
    rows = [entry(wallet=wallet) for wallet in ("007", "a/b c", None)]
    ledger_df = spark.createDataFrame(to_arrow_table("ledger", rows), LEDGER.schema)
    ledger_df.write.partitionBy("wallet").parquet(f"{tmp_path}/by [wallet]")
    put(tmp_path / "late.parquet", parquet([entry(wallet="007")]))
    inputs = Inputs(spark, {"ledger": tmp_path})
    assert {row.wallet for row in inputs["ledger"].collect()} == {"007", "a/b c", None}
    assert inputs.problems().isEmpty()
    for path in tmp_path.glob("*/wallet=[!0]*/*.parquet"):
        path.write_bytes(b"made-up damage")
    assert len(inputs["ledger"].where("wallet = '007'").collect()) == 2


def test_distributed_listing_traverses_large_tree_in_multiple_passes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(trees, "_FOLDERS_PER_WALK", 2)
    monkeypatch.delattr(files, "leaves")
    paths = sorted(
        f"{a}/_{b}/.{c}/file" for a in range(4) for b in range(3) for c in range(2)
    )
    for path in paths:
        put(tmp_path / path, path)
    listing_df = ExportFiles.below(spark, str(tmp_path)).table.select(
        "file_path", "size"
    )
    assert sorted(listing_df.collect()) == [(path, len(path)) for path in paths]


@pytest.mark.parametrize(
    "paths", [["a.parquet", "b.parquet"], *EDGE_CASE_DIR_LAYOUTS[::2]]
)
def test_reads_from_hadoop_only_filesystem(spark, tmp_path, paths):
    for index, path in enumerate(paths):
        put(tmp_path / path, parquet([entry(path)], **{f"extra{index}": [1]}))
    mount = f"mount{abs(hash(tmp_path))}"
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set(f"fs.viewfs.mounttable.{mount}.link./exports", tmp_path.as_uri())
    ledger_df = Inputs(spark, {"ledger": f"viewfs://{mount}/exports"})["ledger"]
    assert sorted(row.account_id for row in ledger_df.collect()) == sorted(paths)
    assert {f"extra{n}" for n in range(len(paths))} <= set(
        extras.rename_to_headers(ledger_df).columns
    )


@pytest.mark.parametrize("seed", range(20))
def test_csv_records_and_row_numbers_match_stdlib_csv(seed, monkeypatch):
    monkeypatch.setattr(formats, "_CSV_BLOCK_BYTES", 101)
    rng = random.Random(seed)
    buffer = io.StringIO(newline="")
    cells = ["", "", "x", 'a "b"', "c,d", "\r\n", "é\n", "\\", "\r"]
    rows = [rng.choices(cells, k=rng.choice([3, 3, 3, 0, 1, 4])) for _ in range(400)]
    writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
    writer.writerows([["a", "b", "c"], *rows])
    content = buffer.getvalue().encode(rng.choice(["utf-8", "utf-8-sig"]))

    csv_file = formats.CsvFile(pa.BufferReader(content), 0, len(content), False)
    actual = {}
    for batch in csv_file.lots(range(3)):
        columns = (
            batch.cells[index]["string"].fill_null("").to_pylist()
            for index in batch.cells
        )
        actual.update(
            zip(
                batch.numbers,
                [None] * len(batch.numbers) if batch.faults else zip(*columns),
            )
        )
    numbered_rows = enumerate(rows, start=2)
    assert actual == {
        n: tuple(row) if len(row) == 3 else None for n, row in numbered_rows if any(row)
    }


def test_reads_long_csv_header_without_truncation(spark, tmp_path):
    put(tmp_path / "a.csv", f"{'x' * 200_000},txn_id,category\n,1,Nano\n")
    assert Inputs(spark, {"loans": tmp_path})["loans"].collect() == [(1, "Nano")]


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_deduplication_keeps_entire_first_record_by_file_and_row(
    spark, tmp_path, threshold
):
    first, second, unique = (
        entry(notes="first", wallet=wallet) for wallet in (None, "a", "b")
    )
    duplicates = [
        {**row, "notes": "later", "wallet": "later"} for row in (first, second)
    ]
    put(tmp_path / "B.xlsx", build_export_workbook(LEDGER, [first, duplicates[0]]))
    put(tmp_path / "a.parquet", parquet([duplicates[0], second, duplicates[1]]))
    put(tmp_path / "b.xlsx", build_export_workbook(LEDGER, [*duplicates, unique]))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        ledger_df = Books.of(Inputs(spark, {"ledger": tmp_path})).ledger
        actual = sorted(ledger_df.select("entry_id", "notes", "wallet").collect())
    assert actual == [
        (row["entry_id"], "first", row["wallet"]) for row in (first, second, unique)
    ]


def test_inbox_merge_matches_ledger_from_reference_parser(
    spark, sample, plainly_read, tmp_path
):
    ledger_files = (
        file
        for (_, _, table_name), file in plainly_read.items()
        if table_name == "ledger"
    )
    records = [record for file in ledger_files for record in file.records]
    entries_by_id = {row["entry_id"]: row for row in reversed(records)}
    loans = pq.read_table(f"{sample.folder}/loans.parquet").to_pylist()
    expected = SqlOracle(
        write_tables(tmp_path / "plain", ledger=entries_by_id.values(), loans=loans)
    )
    for _ in range(2):
        merged_df = queries.export_inbox_merge(
            spark, sample.folder, f"{tmp_path}/store"
        )
    assert sorted(merged_df.select("delivery").distinct().collect()) == [(1,), (2,)]
    cleaned_df = merged_df.drop("delivery", "first_status")
    assert_tables_equal(cleaned_df, expected["clean_ledger"].select(cleaned_df.columns))
