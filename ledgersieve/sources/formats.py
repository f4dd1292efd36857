"""Read the header and records of a single workbook, CSV or Parquet file. Runs on executors.

All three readers return string columns, so that Spark can apply the same casts to every format.
"""

from __future__ import annotations

import csv
import io
import json
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv as arrow_csv
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_type

from ledgersieve.sources.quoting import find_record_start
from ledgersieve.sources.xlsx import FirstSheetReader

_ROWS_PER_CHUNK = 10_000
# A CSV file with a record larger than this may be reported as unreadable.
_CSV_BLOCK_BYTES = 1 << 24
# Parquet logical types that Spark cannot read.
_UNSUPPORTED_TYPES = ("nanoseconds", "Time(")


class RecordChunk(NamedTuple):
    """A chunk of records read from a file.

    Attributes:
        numbers: The row number of each record.
        cells: String values, keyed by column index and then by their Spark type in the source file.
        faults: For a chunk of malformed records, the parse error of each record.
    """

    numbers: np.ndarray
    cells: Mapping[int, Mapping[str, pa.Array]]
    faults: list[str] | None = None


class ExportFile(ABC):
    """Base class for an open export file.

    Attributes:
        titles: Headers by column index.
        from_1904: Whether serial dates use the 1904 date system.
        row_count: The number of rows scanned, including blank ones, when reading a file split.
    """

    titles: dict[int, str]
    from_1904 = False
    row_count = 0

    @abstractmethod
    def lots(self, places: Collection[int]) -> Iterator[RecordChunk]:
        """Yield chunks of non-blank data rows, projected to the column indices in ``places``."""


class WorkbookFile(ExportFile):
    """Reader for the first sheet of a workbook, with row 1 as the header."""

    def __init__(self, file: pa.NativeFile):
        self._sheet = FirstSheetReader(file.read())
        self.from_1904 = self._sheet.counts_from_1904
        row_number, cells, cell_types = next(self._sheet.rows(), (0, {}, {}))
        header = cells if row_number == 1 else {}
        self.titles = {
            idx: text for idx, text in header.items() if cell_types[idx] == "string"
        }

    def lots(self, places: Collection[int]) -> Iterator[RecordChunk]:
        records = (row for row in self._sheet.rows() if row[0] > 1)
        while rows := list(islice(records, _ROWS_PER_CHUNK)):
            buffers = {
                col_idx: defaultdict(lambda: [None] * len(rows)) for col_idx in places
            }
            for row_idx, (_, cells, cell_types) in enumerate(rows):
                for col_idx in buffers.keys() & cells.keys():
                    buffers[col_idx][cell_types[col_idx]][row_idx] = cells[col_idx]
            columns = {
                col_idx: {
                    dtype: pa.array(values, pa.string())
                    for dtype, values in by_type.items()
                }
                for col_idx, by_type in buffers.items()
            }
            yield RecordChunk(np.array([row[0] for row in rows]), columns)


class CsvFile(ExportFile):
    """Reader for the records of a UTF-8 CSV file that start within a byte range.

    Args:
        file: The whole file.
        start: The start offset of the range (inclusive). Row numbers are relative to it.
        stop: The end offset of the range (exclusive).
        quotes_make_text: Whether a quoted empty field is read as an empty string rather than null.
        quoted: Whether ``start`` and ``stop`` each fall inside a quoted field. If unknown, a new
            line is assumed to start a record.
    """

    def __init__(
        self,
        file: pa.NativeFile,
        start: int,
        stop: int,
        quotes_make_text: bool,
        quoted: tuple[bool | None, bool | None] = (None, None),
    ):
        self._lines = _ByteRangeReader(file, 0, 0)
        if (split_start := find_record_start(file, start, stop, quoted[0])) is not None:
            split_end = find_record_start(file, stop, file.size(), quoted[1])
            self._lines = _ByteRangeReader(file, split_start, split_end or file.size())
        self._quotes_make_text = quotes_make_text
        csv.field_size_limit(2**31 - 1)
        stream = io.TextIOWrapper(
            _ByteRangeReader(file, 0, file.size()), "utf-8-sig", newline=""
        )
        non_empty_rows = (
            row for row in enumerate(csv.reader(stream), start=1) if row[1]
        )
        header_row, header = next(non_empty_rows, (0, []))
        self.titles = dict(enumerate(header))
        self._header_row = 0 if start else header_row

    def lots(self, places: Collection[int]) -> Iterator[RecordChunk]:
        if not self.titles or self._lines.is_exhausted:
            return
        invalid_rows, valid_count = [], 0
        # For each invalid row, the 1-based rank of the next valid row among all valid rows.
        gap_ranks = np.empty(0, np.int64)
        for columns in self._blocks(invalid_rows):
            skipped = [invalid_rows.pop() for _ in range(len(invalid_rows))][::-1]
            row_numbers = np.array([row.number for row in skipped], np.int64)
            gap_ranks = np.append(
                gap_ranks, row_numbers - np.arange(len(skipped)) - len(gap_ranks)
            )
            ranks = np.arange(len(columns[0])) + valid_count + 1
            valid_count += len(ranks)
            if malformed := list(filter(_has_text, skipped)):
                errors = list(map(_fault, malformed))
                yield RecordChunk(
                    np.array([row.number for row in malformed]), {}, errors
                )
            row_numbers = ranks + np.searchsorted(gap_ranks, ranks, "right")
            mask = _non_empty_row_mask(columns) & (row_numbers > self._header_row)
            cells = {
                col_idx: {"string": columns[col_idx].filter(mask)} for col_idx in places
            }
            yield RecordChunk(row_numbers[mask], cells)
        self.row_count = valid_count + len(gap_ranks)

    def _blocks(self, invalid_rows: list) -> Iterator[list[pa.Array]]:
        """Yield the columns of each batch of valid rows, followed by one empty batch.

        Rows with the wrong number of fields are appended to ``invalid_rows``.
        """
        names = list(map(str, self.titles))
        reader = arrow_csv.open_csv(
            self._lines,
            arrow_csv.ReadOptions(
                column_names=names, block_size=_CSV_BLOCK_BYTES, use_threads=False
            ),
            arrow_csv.ParseOptions(
                newlines_in_values=True,
                ignore_empty_lines=False,
                invalid_row_handler=lambda row: invalid_rows.append(row) or "skip",
            ),
            arrow_csv.ConvertOptions(
                column_types=dict.fromkeys(names, pa.string()),
                null_values=[""],
                strings_can_be_null=True,
                quoted_strings_can_be_null=not self._quotes_make_text,
            ),
        )
        yield from (batch.columns for batch in reader)
        yield [pa.array([], pa.string())] * len(names)


class ParquetFile(ExportFile):
    """Reader for a Parquet file. Only the footer is read until records are requested.

    Args:
        file: The whole file.
        start: The start offset of a byte range (inclusive). Only row groups that start within the
            range are read, and row numbers are relative to it.
        stop: The end offset of the range (exclusive).
        partition_values: Constant partition column values, parsed from the file's folder names.

    Attributes:
        kinds: Spark types by column index.
        is_foreign: Whether the file has a type that Spark's native reader does not support.
    """

    def __init__(
        self,
        file: pa.NativeFile,
        start: int,
        stop: int,
        partition_values: Mapping[str, str | None],
    ):
        self._file = pq.ParquetFile(file, coerce_int96_timestamp_unit="us")
        self._groups = _select_row_groups(
            self._file.metadata, file.size(), range(start, stop)
        )
        self.size = self.row_count = sum(
            group.num_rows for group in self._groups.values()
        )
        schema = self._file.schema_arrow
        self.constants = {
            name: partition_values[name]
            for name in partition_values
            if name not in schema.names
        }
        self.titles = dict(enumerate([*schema.names, *self.constants]))

        leaf_columns = [
            self._file.schema.column(i) for i in range(self._file.metadata.num_columns)
        ]
        self._leaves = [leaf.path for leaf in leaf_columns]
        int96_paths = {
            leaf.path for leaf in leaf_columns if leaf.physical_type == "INT96"
        }
        spark_types = [
            "timestamp" if f.name in int96_paths else _to_spark_type(f.type)
            for f in schema
        ]
        self.kinds = dict(enumerate(spark_types + ["string"] * len(self.constants)))
        logical_types = " ".join(str(leaf.logical_type) for leaf in leaf_columns)
        self.is_foreign = any(name in logical_types for name in _UNSUPPORTED_TYPES)

    def is_filled(self, place: int) -> bool:
        """Return whether the footer statistics prove that a column has no null or empty values."""
        name = self.titles[place]
        row_groups = self._groups.values()
        if name in self.constants:
            return bool(self.constants[name])
        stats = (
            group.column(self._leaves.index(name)).statistics for group in row_groups
        )
        return all(s and s.null_count == 0 and s.min not in ("", None) for s in stats)

    def lots(
        self, places: Collection[int], lacking: int | None = None
    ) -> Iterator[RecordChunk]:
        """Yield chunks of non-blank rows, subtracting any blank rows from ``size``.

        If ``lacking`` is set, only rows that are null or empty at that column index are included.
        """
        if not self._groups:
            return
        row_offset = 0
        for batch in self._file.iter_batches(
            _ROWS_PER_CHUNK, list(self._groups), use_threads=False
        ):
            columns = list(map(_cast_to_string, batch.columns, self.kinds.values()))
            partition_values = (
                pa.scalar(value, pa.string()) for value in self.constants.values()
            )
            columns += [pa.repeat(value, len(batch)) for value in partition_values]
            mask = _non_empty_row_mask(columns)
            self.size -= int((~mask).sum())
            if lacking is not None:
                mask &= ~_non_empty_row_mask([columns[lacking]])
            cells = {
                idx: {self.flat_kind(idx): columns[idx].filter(mask)} for idx in places
            }
            yield RecordChunk(np.flatnonzero(mask) + row_offset + 1, cells)
            row_offset += len(batch)

    def flat_kind(self, place: int) -> str:
        """Return a column's Spark type, treating nested types as strings."""
        return "string" if "<" in self.kinds[place] else self.kinds[place]


class _ByteRangeReader(io.RawIOBase):
    """Stream over a byte range. Reads never split a carriage return from the byte after it."""

    def __init__(self, file: pa.NativeFile, start: int, stop: int):
        self._file = file
        self._at = start
        self._stop = stop

    @property
    def is_exhausted(self) -> bool:
        return self._at >= self._stop

    def readable(self) -> bool:
        return True

    def read(self, size: int) -> bytes:
        data = self._file.read_at(min(size, self._stop - self._at), self._at)
        # Arrow's parser would drop a line feed at the start of the next block, even inside quotes.
        if self._at + len(data) < self._stop:
            data = data.rstrip(b"\r") or data
        self._at += len(data)
        return data


def _select_row_groups(
    footer: pq.FileMetaData, size: int, byte_range: range
) -> dict[int, pq.RowGroupMetaData]:
    """Return the row groups that start within a byte range, keyed by index.

    Offsets are taken modulo the file size, so an out-of-bounds offset never drops a row group.
    """
    row_groups = enumerate(map(footer.row_group, range(footer.num_row_groups)))
    return {
        idx: group
        for idx, group in row_groups
        if group.num_columns and group.column(0).data_page_offset % size in byte_range
    }


def _has_text(row: arrow_csv.InvalidRow) -> bool:
    return any(next(csv.reader(io.StringIO(row.text, newline=None))))


def _fault(row: arrow_csv.InvalidRow) -> str:
    return f"{row.actual_columns} of {row.expected_columns} fields: {row.text}"


def _non_empty_row_mask(columns: list[pa.Array]) -> np.ndarray:
    return (
        sum(pc.binary_length(column).fill_null(0).to_numpy() for column in columns) > 0
    )


def _to_spark_type(kind: pa.DataType) -> str:
    if pa.types.is_unsigned_integer(kind):
        return {8: "smallint", 16: "int", 32: "bigint", 64: "decimal(20,0)"}[
            kind.bit_width
        ]
    try:
        type_name = from_arrow_type(kind, prefer_timestamp_ntz=True).simpleString()
    except TypeError:
        return "string"
    return "string" if type_name.startswith(("time(", "interval")) else type_name


def _cast_to_string(column: pa.Array, kind: str) -> pa.Array:
    if kind.startswith("timestamp"):
        naive = column.cast(pa.timestamp("us"), safe=False).cast(pa.string())
        return (
            naive
            if kind == "timestamp_ntz"
            else pc.binary_join_element_wise(naive, "Z", "")
        )
    if kind == "binary":
        strings = (
            None if value is None else value.hex() for value in column.to_pylist()
        )
    elif "<" in kind:
        encoder = json.JSONEncoder(
            separators=(",", ":"), ensure_ascii=False, default=str
        )
        strings = (
            None if value is None else encoder.encode(value)
            for value in column.to_pylist()
        )
    else:
        return column.cast(pa.string())
    return pa.array(strings, pa.string())
