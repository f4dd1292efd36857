"""Inspect export files and decode those that Spark cannot scan natively. Runs on executors."""

from __future__ import annotations

import csv
import json
import re
from collections.abc import Iterator, Mapping
from dataclasses import replace
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgersieve.sources.formats import (
    CsvFile,
    ExportFile,
    RecordChunk,
    ParquetFile,
    WorkbookFile,
)
from ledgersieve.sources.layouts import Layout
from ledgersieve.sources.storage import HIDDEN_PREFIXES, NULL_PARTITION, Storage
from ledgersieve.sources.xlsx import READ_ERRORS

_STRING_LIST_TYPE = pa.list_(pa.string())
# Metadata for a file or split. ``kinds`` has a "<type> <header>" entry for each data type found in
# each extra column. Files with the same ``scan`` key are read together in one Spark scan.
_SUMMARY_TYPE = pa.struct(
    {
        "status": pa.string(),
        "detail": pa.string(),
        "rows": pa.int64(),
        "records": pa.int64(),
        "columns": _STRING_LIST_TYPE,
        "extras": _STRING_LIST_TYPE,
        "kinds": _STRING_LIST_TYPE,
        "scan": pa.string(),
    }
)
_DECODE_ERRORS = (*READ_ERRORS, csv.Error, pa.ArrowTypeError)
# Hive-style partition directories (column=value) directly above a file.
_PARTITION_FOLDERS_PATTERN = re.compile(r"(?<![^/])(?:[^/=]+=[^/]+/)+(?=[^/]*\Z)")


class FileDecoder:
    """Decodes each input file or split into records, followed by a ``_summary`` row.

    Declared columns are stored as strings in ``_cells``. Extra columns go in ``_further``, keyed
    like the summary's ``kinds``. Records emitted before a file fails are not rolled back.
    """

    def __init__(self, layout: Layout, needs_key: bool):
        self._layout, self._needs_key = layout, needs_key
        self.schema = pa.schema(
            {
                "file_path": pa.string(),
                "_format": pa.string(),
                "_start": pa.int64(),
                "file_row": pa.int64(),
                "_cells": pa.struct(dict.fromkeys(layout.types, pa.string())),
                "_further": pa.map_(pa.string(), pa.string()),
                "_from_1904": pa.bool_(),
                "_fault": pa.string(),
                "_summary": _SUMMARY_TYPE,
            }
        )

    def decode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage_cache = {}
        for batch in batches:
            for offset in range(len(batch)):
                (split,) = batch.slice(offset, 1).to_pylist()
                yield from self._file(split, storage_cache)

    def _file(
        self, split: dict, storage_cache: dict[str, Storage]
    ) -> Iterator[pa.RecordBatch]:
        metadata = {
            "file_path": split["file_path"],
            "_format": split["format"],
            "_start": split["start"],
        }
        summary = {
            "status": "ignored",
            "detail": "This is no workbook, CSV or Parquet export",
        }
        if split["format"]:
            # A failure to open is a storage error, not a bad file, so let Spark retry the task.
            with _opened(split, storage_cache) as file:
                try:
                    yield from self._records(
                        self._export(file, split), split, metadata, summary
                    )
                except _DECODE_ERRORS as error:
                    summary.update(
                        status="unreadable", detail=f"{type(error).__name__}: {error}"
                    )
        yield pa.RecordBatch.from_pylist(
            [{**metadata, "_summary": summary}], self.schema
        )

    def _export(self, file: pa.NativeFile, split: dict) -> ExportFile:
        is_strict = self._layout.style.strict
        if not file.size():
            raise EOFError("The file has no bytes")
        if split["format"] == "workbook":
            return WorkbookFile(file)
        # The last split also covers any bytes appended since the file was listed.
        start = split["start"]
        stop = split["stop"] if split["stop"] < split["size"] else file.size()
        if split["format"] == "csv":
            quote_state = split["starts_quoted"], split["stops_quoted"]
            return CsvFile(
                file, start, stop, quotes_make_text=not is_strict, quoted=quote_state
            )
        partition_values = (
            {} if is_strict else _parse_partition_path(split["file_path"])[1]
        )
        return ParquetFile(file, start, stop, partition_values)

    def _records(
        self, reader: ExportFile, split: dict, known: dict, summary: dict
    ) -> Iterator[pa.RecordBatch]:
        """Yield the records not covered by a native Spark scan, updating ``summary`` in place."""
        layout, headers = self._layout, reader.titles
        positions = layout.places(headers)
        extra_positions = layout.extra_places(headers)
        if self._needs_key and layout.key not in positions:
            count = sum(len(chunk.numbers) for chunk in reader.lots([]))
            detail = f"{count} records under headers without {layout.key}: {list(headers.values())}"
            if split["stop"] - split["start"] < split["size"]:
                detail = f"At least {detail}"
            summary.update(status="no_key_column", detail=detail)
            return

        projection = [*positions.values(), *extra_positions.values()]
        extra_keys = set()
        if scan_key := self._scan(reader, positions, split):
            key_position = positions[layout.key]
            can_skip_decoding = (
                reader.is_filled(key_position) and not layout.style.strict
            )
            chunks = (
                []
                if can_skip_decoding
                else reader.lots(projection, lacking=key_position)
            )
        else:
            chunks = reader.lots(projection)
        summary["records"] = 0
        for chunk in chunks:
            extra_values = {
                f"{data_type} {header}": values
                for header, position in extra_positions.items()
                for data_type, values in chunk.cells.get(position, {}).items()
            }
            extra_keys.update(extra_values)
            summary["records"] += len(chunk.numbers)
            if len(chunk.numbers):
                yield self._batch(
                    chunk,
                    positions,
                    extra_values,
                    {**known, "_from_1904": reader.from_1904},
                )
        if isinstance(reader, ParquetFile):
            extra_keys = {
                f"{reader.flat_kind(position)} {header}"
                for header, position in extra_positions.items()
            }
            summary["records"] = reader.size
        extra_headers = (
            replace(layout, keeps_extras=True).extra_places(headers).keys()
            - layout.types
        )
        summary.update(
            status="read", detail=None, scan=scan_key, columns=list(positions)
        )
        summary.update(
            rows=reader.row_count,
            extras=sorted(extra_headers),
            kinds=sorted(extra_keys),
        )

    def _scan(
        self, reader: ExportFile, places: Mapping[str, int], split: dict
    ) -> str | None:
        """Return the key that groups Parquet files into one Spark scan, or None if unscannable."""
        is_visible = split["root"] and not split["file_path"].rpartition("/")[
            2
        ].startswith(HIDDEN_PREFIXES)
        if not (isinstance(reader, ParquetFile) and is_visible) or reader.is_foreign:
            return None
        base_path, partition_values = _parse_partition_path(split["file_path"])
        file_types = {
            header: reader.kinds[position] for position, header in reader.titles.items()
        }
        declared = {
            reader.titles[position]: column for column, position in places.items()
        }
        partition_types = {
            name: self._layout.types.get(declared.get(name), "string")
            for name in partition_values
        }
        if not reader.constants:
            base_path, partition_types = "", {}
        has_unique_headers = len({header.lower() for header in file_types}) == len(
            reader.titles
        )
        is_compatible = all(
            self._layout.accepts(declared[h], (file_types | partition_types)[h])
            for h in declared
        )
        if not (
            has_unique_headers
            and is_compatible
            and partition_types.keys() == reader.constants.keys()
        ):
            return None
        return json.dumps(
            [split["root"], base_path, partition_types, sorted(file_types.items())]
        )

    def _batch(
        self,
        chunk: RecordChunk,
        places: Mapping[str, int],
        extra_values: Mapping[str, pa.Array],
        constants: dict,
    ) -> pa.RecordBatch:
        size = len(chunk.numbers)
        names = list(self._layout.types)
        nulls = pa.nulls(size, pa.string())
        cells = [
            pc.coalesce(*chunk.cells.get(places.get(n), {}).values(), nulls)
            for n in names
        ]
        columns = {
            **{name: pa.repeat(value, size) for name, value in constants.items()},
            "file_row": chunk.numbers,
            "_cells": pa.StructArray.from_arrays(cells, names),
            "_further": _build_map_array(extra_values, size),
            "_fault": chunk.faults or nulls,
            "_summary": pa.nulls(size, _SUMMARY_TYPE),
        }
        return pa.RecordBatch.from_pydict(columns, self.schema)


def _opened(split: dict, storage_cache: dict[str, Storage]) -> pa.NativeFile:
    if split["content"] is not None:
        return pa.BufferReader(split["content"])
    if split["root"] not in storage_cache:
        storage_cache[split["root"]] = Storage(split["root"])
    return storage_cache[split["root"]].open(split["file_path"])


def _parse_partition_path(file_path: str) -> tuple[str, dict[str, str | None]]:
    """Return the base path above a file's partition directories, and its partition values."""
    match = _PARTITION_FOLDERS_PATTERN.search(file_path)
    if not match:
        return "", {}
    pairs = (map(unquote, folder.split("=", 1)) for folder in match[0].split("/")[:-1])
    partition_values = {
        name: None if value == NULL_PARTITION else value for name, value in pairs
    }
    return file_path[: match.start()], partition_values


def _build_map_array(columns: Mapping[str, pa.Array], size: int) -> pa.MapArray:
    """Build one map of column name to value per row, omitting nulls."""
    values = pa.concat_arrays([pa.array([], pa.string()), *columns.values()])
    row_indices, column_indices = np.nonzero(
        np.asarray(values.is_valid()).reshape(len(columns), size).T
    )
    keys = pa.array(list(columns), pa.string()).take(column_indices)
    offsets = np.searchsorted(row_indices, np.arange(size + 1))
    return pa.MapArray.from_arrays(
        offsets, keys, values.take(column_indices * size + row_indices)
    )
