"""Tests that split reads match whole-file reads. Edge-case strings and corruption are synthetic."""

import csv
import io
import random
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgersieve.sources import quoting, splits
from ledgersieve.sources.exports import ExportDataset
from ledgersieve.sources.formats import CsvFile
from ledgersieve.sources.layouts import LEDGER, ExportStyle
from ledgersieve.sources.trees import ExportFiles
from tests.rows import to_arrow_table, entry
from tests.spreadsheets import put


class CountingReader:
    def __init__(self, content):
        self._file = pa.BufferReader(content)
        self.fetched = 0
        self.size = self._file.size

    def read_at(self, size, offset):
        data = self._file.read_at(size, offset)
        self.fetched += len(data)
        return data


def get_expected_record_offsets(text, offset):
    """Return 0 and the byte offset of each record following a line feed, per csv.reader."""
    lines = io.StringIO(text, newline="").readlines()
    reader = csv.reader(lines)
    prefixes = ("".join(lines[: reader.line_num]) for _ in reader)
    return [
        0,
        *(
            offset + len(prefix.encode())
            for prefix in prefixes
            if prefix.endswith("\n")
        ),
    ]


def to_parquet_bytes(rows, row_group_size):
    sink = io.BytesIO()
    pq.write_table(to_arrow_table("ledger", rows), sink, row_group_size=row_group_size)
    return sink.getvalue()


@pytest.mark.parametrize("seed", range(12))
def test_record_offsets_match_stdlib_csv_parser(seed, monkeypatch):
    rng = random.Random(seed)
    for _ in range(60):
        monkeypatch.setattr(quoting, "_BLOCK_BYTES", rng.choice([1, 2, 5, 1000]))
        tokens = ['"', '"', '""', ",", ',"', '",', "\n", "\n", "\r\n", "\r", "é", "\\"]
        text = "".join(rng.choices(tokens, k=rng.randint(1, 40)))
        content = text.encode(rng.choice(["utf-8", "utf-8-sig"]))
        record_offsets = get_expected_record_offsets(
            text, len(content) - len(text.encode())
        )
        file = pa.BufferReader(content)
        split_size = rng.randint(1, 12)
        is_quoted = False
        for start in range(0, len(content), split_size):
            byte_range = range(start, min(start + split_size, len(content)))
            expected = min(
                (offset for offset in record_offsets if offset in byte_range),
                default=None,
            )
            assert (
                quoting.find_record_start(file, start, start + split_size, is_quoted)
                == expected
            ), text
            closes_quote, toggle_count = quoting.compute_quote_transition(
                file, start, start + split_size
            )
            is_quoted = (is_quoted and not closes_quote) != (toggle_count % 2 == 1)


def test_backward_scan_stops_at_last_closing_quote(monkeypatch):
    monkeypatch.setattr(quoting, "_BLOCK_BYTES", 100)
    file = CountingReader(b'1,"a\nb"\n' * 10_000)
    assert quoting.compute_quote_transition(file, 0, 40_004) == (True, 1)
    assert file.fetched < 300


def test_unterminated_quote_scan_stops_at_range_end():
    file = CountingReader(b'1,"' + b"a\n" * 10_000)
    assert quoting.find_record_start(file, 100, 200, True) is None
    assert file.fetched < 300


def test_mid_file_bom_is_preserved_at_every_split_offset():
    content = "\ufeffa\nb\n\ufeffc\nd".encode()
    for split_offset in range(1, len(content)):
        ranges = (0, split_offset), (split_offset, len(content))
        readers = (
            CsvFile(pa.BufferReader(content), *bounds, False, (False, False))
            for bounds in ranges
        )
        batches = (
            batch.cells[0]["string"].to_pylist()
            for reader in readers
            for batch in reader.lots([0])
        )
        assert sum(batches, []) == ["b", "\ufeffc", "d"]


@pytest.mark.parametrize("strict", [False, True])
def test_split_reads_return_same_rows_and_problems(
    spark, tmp_path, monkeypatch, strict
):
    rng, long_note = random.Random(1), "x\n" * 3000
    notes = [
        "plain",
        '12" pipe',
        '"a\n7,forged,1\n"',
        '"""\n"""',
        '","',
        '""',
        f'"{long_note}"',
    ]
    records = [f"{n},{rng.choices(notes, [9] * 6 + [1])[0]},{n}" for n in range(1, 601)]
    records[100::100] = ["", "8,short", ",keyless,1", "401,bad cell,?", "9,a,1,long"]
    put(tmp_path / "a.csv", "\n".join(["entry_id,notes,balance", *records]))
    put(
        tmp_path / "latin.csv", b"entry_id,notes\n" + b"1,fine\n" * 900 + b"2,caf\xe9\n"
    )
    rows = [entry(entry_id=None) if n == 33 else entry() for n in range(40)]
    content = to_parquet_bytes(rows, 7)
    last_group_offset = (
        pq.read_metadata(io.BytesIO(content)).row_group(5).column(0).data_page_offset
    )
    put(tmp_path / "scanned.parquet", content)
    put(tmp_path / "_decoded.parquet", content)
    corrupt_file = "damaged.parquet" if strict else "_damaged.parquet"
    put(
        tmp_path / corrupt_file,
        content[:last_group_offset] + bytes(100) + content[last_group_offset + 100 :],
    )

    export_files = ExportFiles.below(spark, str(tmp_path))
    style = ExportStyle(strict=strict)

    def read_dataset():
        dataset = ExportDataset(export_files, replace(LEDGER, style=style))
        dfs = dataset.rows, dataset.problems.drop("detail"), dataset.manifest
        return [sorted(df.collect(), key=str) for df in dfs]

    unsplit_result = read_dataset()
    monkeypatch.setattr(splits, "_BYTES_PER_TASK", 5_000)
    file_splits = splits.split_into_ranges(export_files, style).collect()
    assert len({split.file_path for split in file_splits if split.start}) == 5
    assert {split.starts_quoted for split in file_splits} == {None, False, True}
    assert read_dataset() == unsplit_result
    assert {row.file_path: row.record_count for row in unsplit_result[2]} == {
        "a.csv": 599,
        "latin.csv": None,
        "scanned.parquet": 40,
        "_decoded.parquet": 40,
        corrupt_file: None,
    }
