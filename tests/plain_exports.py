"""Plain-Python, record-by-record export parser used as a reference for the library's readers."""

from __future__ import annotations

import csv
import io
import re
import zipfile
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from xml.etree import ElementTree

import pyarrow.parquet as pq

from ledgersieve.sources.layouts import LAYOUTS

_CENT = Decimal("0.01")


@dataclass
class ParsedFile:
    format: str | None
    status: str = "ignored"
    figures: tuple = (None, None, None)
    problems: list[tuple] = field(default_factory=list)
    records: list[dict] = field(default_factory=list)


def parse_export(input_name: str, path: str, content: bytes) -> ParsedFile:
    filename = path.split("/")[-1]
    extension = next(
        (e for e in ("csv", "parquet") if filename.endswith(f".{e}")), None
    )
    file = ParsedFile("workbook" if ".xls" in filename else extension)
    if file.format:
        try:
            rows = _READERS[file.format](content) if content else None
        except (
            ValueError,
            OSError,
            KeyError,
            zipfile.BadZipFile,
            ElementTree.ParseError,
        ):
            rows = None
        file.status = (
            "unreadable" if rows is None else _judge(file, LAYOUTS[input_name], rows)
        )
    if file.status != "read":
        file.problems = [(None, None, file.status)]
    return file


def _judge(file: ParsedFile, layout, rows: list[tuple[int, list]]) -> str:
    expected = [column for column in layout.types if column != "recorded_at"]
    header = [layout.headers.get(name, name) for name in rows[0][1]] if rows else []
    if expected[0] not in header:
        return "no_key_column"
    records = [
        row for row in rows[1:] if any(cell not in (None, "") for cell in row[1])
    ]
    missing = sorted({*expected} - {*header})
    extra = sorted({*header} - {*expected, None, ""})
    file.figures = len(records), ",".join(missing), ",".join(extra)
    file.problems += [(None, column, "missing_column") for column in missing]
    for row_num, cells in records:
        if file.format == "csv" and len(cells) != len(header):
            file.problems.append((row_num, None, "malformed_record"))
            continue
        record = dict(zip(header, cells))
        for column in expected:
            if record.get(column) not in (None, ""):
                record[column] = _cast_value(record[column], layout.types[column])
                if record[column] is None:
                    file.problems.append((row_num, column, "bad_cell"))
        if record.get(expected[0]) in (None, ""):
            file.problems.append((row_num, None, "no_key"))
        else:
            file.records.append(record)
    return "read"


def _cast_value(value, dtype: str):
    if dtype == "string":
        return str(value)
    with suppress(ArithmeticError, ValueError):
        if dtype == "timestamp_ntz":
            if isinstance(value, datetime) or re.fullmatch(
                r"[\d-]{10} [\d:]{8}", str(value)
            ):
                return datetime.fromisoformat(str(value))
            return _from_excel_serial(Decimal(value))
        number = Decimal(str(value))
        if dtype.startswith("decimal") and abs(number) < 10**16:
            return number.quantize(_CENT, ROUND_HALF_UP)
        if dtype == "double":
            return float(number)
        if number == int(number) and abs(number) < 2 ** (31 if dtype == "int" else 63):
            return int(number)
    return None


def _from_excel_serial(days: Decimal) -> datetime:
    return datetime(1899, 12, 30) + timedelta(
        seconds=int(days * 86400 + Decimal("0.5"))
    )


def _read_csv_rows(content: bytes):
    reader = csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
    return [
        (i, [cell or None for cell in row]) for i, row in enumerate(reader, start=1)
    ]


def _read_parquet_rows(content: bytes):
    table = pq.ParquetFile(io.BytesIO(content)).read()
    return list(enumerate([table.column_names, *zip(*table.to_pydict().values())]))


def _read_sheet_rows(content: bytes):
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_all(part: str, xpath: str) -> list:
        should_read = (
            part in archive.namelist() or "sheet" in part or "workbook" in part
        )
        return (
            ElementTree.fromstring(archive.read(part)).findall(xpath)
            if should_read
            else []
        )

    def extract_text(item) -> str:
        joined = "".join(
            t.text or "" for t in item.findall("{*}t") + item.findall("{*}r/{*}t")
        )
        return re.sub(
            "_x(00[0-9A-F]{2})_", lambda match: chr(int(match[1], 16)), joined
        )

    sheet = find_all("xl/workbook.xml", ".//{*}sheet")[0]
    relationships = find_all("xl/_rels/workbook.xml.rels", "*")
    (sheet_rel,) = (
        rel for rel in relationships if rel.get("Id") in sheet.attrib.values()
    )
    shared_strings = list(map(extract_text, find_all("xl/sharedStrings.xml", "{*}si")))
    formats = {
        f.get("numFmtId"): f.get("formatCode")
        for f in find_all("xl/styles.xml", ".//{*}numFmt")
    }
    styles = [
        xf.get("numFmtId") for xf in find_all("xl/styles.xml", "{*}cellXfs/{*}xf")
    ] or ["0"]
    rows = {1: [None] * 26}
    for row in find_all(
        "xl/" + sheet_rel.get("Target").removeprefix("/xl/"), ".//{*}row"
    ):
        cells = rows.setdefault(int(row.get("r")), [None] * 26)
        for cell in row:
            dtype = cell.get("t", "n")
            value = cell.findtext("{*}v")
            style = int(cell.get("s", 0))
            if dtype == "inlineStr":
                value = extract_text(cell.find("{*}is"))
            elif dtype == "s":
                value = shared_strings[int(value)]
            elif dtype == "n" and value:
                is_date = styles[style] in ("14", "22") or "yy" in formats.get(
                    styles[style], ""
                )
                value = (
                    _from_excel_serial(Decimal(value)) if is_date else Decimal(value)
                )
            cells[ord(cell.get("r")[0]) - ord("A")] = None if value == "" else value
    return sorted(rows.items())


_READERS = {
    "csv": _read_csv_rows,
    "parquet": _read_parquet_rows,
    "workbook": _read_sheet_rows,
}
