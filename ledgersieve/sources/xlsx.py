"""Extract cell text from a workbook's first sheet. Runs on executors, one file at a time."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import suppress
from datetime import datetime, timedelta
from string import digits
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Exceptions raised when reading corrupt, encrypted or non-XLSX files.
READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    LookupError,
    ValueError,
    EOFError,
    OSError,
    RuntimeError,
)

_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")
# IDs of the built-in date and time number formats.
_DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# Matches literal text and colour, currency or condition specifiers in a format code.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]')


class FirstSheetReader:
    """Reads the first worksheet, in tab order, of an Office Open XML workbook."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_part = list(self._related("", "officeDocument").values())[0]
        workbook = ElementTree.fromstring(self._archive.read(workbook_part))
        # The namespace differs between the format's transitional and strict variants.
        self._prefix = workbook.tag.removesuffix("workbook")

        sheet_parts = self._related(workbook_part, "worksheet")
        sheet_rel_ids = [
            rel_id
            for sheet in workbook.iterfind("{*}sheets/{*}sheet")
            for attribute, rel_id in sheet.items()
            if attribute.endswith("}id") and rel_id in sheet_parts
        ]
        self._part = sheet_parts[sheet_rel_ids[0]]
        self._shared = [
            self._rich_text(item)
            for part in self._related(workbook_part, "sharedStrings").values()
            for item in self._elements(part, "si")
        ]
        self._date_styles = {
            style
            for part in self._related(workbook_part, "styles").values()
            for style in self._styles_of_dates(part)
        }
        self.counts_from_1904 = any(
            properties.get("date1904") in ("1", "true")
            for properties in workbook.iterfind("{*}workbookPr")
        )

    def rows(self) -> Iterator[tuple[int, dict[int, str], dict[int, str]]]:
        """Yield each row's number and its non-empty cells' text and Spark types, by column number.

        Blank rows are skipped.
        """
        row_number = 0
        for row in self._elements(self._part, "row"):
            row_number = int(row.get("r", row_number + 1))
            values, spark_types, column = {}, {}, 0
            for cell in row:
                column = _column_number(cell.get("r", "").rstrip(digits)) or column + 1
                if text := self._text(cell):
                    values[column], spark_types[column] = text, self._kind(cell)
            if values:
                yield row_number, values, spark_types

    def _kind(self, cell: Element) -> str:
        cell_type = cell.get("t", "n")
        if (
            cell_type == "d"
            or cell_type == "n"
            and cell.get("s", "0") in self._date_styles
        ):
            return "timestamp_ntz"
        return "double" if cell_type == "n" else "string"

    def _styles_of_dates(self, part: str) -> Iterator[str]:
        """Yield the indices of date styles, ignoring errors as values can be read without them."""
        with suppress(*READ_ERRORS):
            styles = ElementTree.fromstring(self._archive.read(part))
            custom_formats = styles.iterfind("{*}numFmts/{*}numFmt")
            format_codes = {
                int(fmt.attrib["numFmtId"]): fmt.attrib["formatCode"]
                for fmt in custom_formats
            }
            date_format_ids = _DATE_FORMATS.difference(format_codes).union(
                format_id
                for format_id, code in format_codes.items()
                if re.search("[dhmsy]", _FORMAT_LITERALS.sub("", code).lower())
            )
            for index, style in enumerate(styles.iterfind("{*}cellXfs/{*}xf")):
                if int(style.get("numFmtId", 0)) in date_format_ids:
                    yield str(index)

    def _text(self, cell: Element) -> str:
        cell_type = cell.get("t")
        if cell_type == "inlineStr":
            return "".join(map(self._rich_text, cell.findall(self._prefix + "is")))
        value = cell.findtext(self._prefix + "v", "")
        if value and cell_type == "s":
            return self._shared[int(value)]
        if value and cell_type == "b":
            return "TRUE" if value == "1" else "FALSE"
        if value and cell_type == "d":
            with suppress(ValueError):
                rounded = datetime.fromisoformat(value) + timedelta(milliseconds=500)
                return rounded.replace(tzinfo=None).isoformat(" ", "seconds")
        return value

    def _rich_text(self, item: Element) -> str:
        """Return an item's plain text or concatenated rich text runs, without phonetic guides."""
        text = item.findtext(self._prefix + "t", "")
        for run in item.findall(self._prefix + "r"):
            text += run.findtext(self._prefix + "t", "")
        return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)

    def _related(self, part: str, rel_type: str) -> dict[str, str]:
        """Return the targets of a part's relationships of a given type, by relationship ID."""
        folder, name = posixpath.split(part)
        rels_xml = self._archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        targets = {
            rel.get("Id"): posixpath.join("/", folder, rel.attrib["Target"])
            for rel in ElementTree.fromstring(rels_xml)
            if rel.get("Type", "").endswith(f"/{rel_type}")
        }
        return {
            rel_id: posixpath.normpath(target).lstrip("/")
            for rel_id, target in targets.items()
        }

    def _elements(self, part: str, tag: str) -> Iterator[Element]:
        """Stream the elements with the given tag, clearing each one after use."""
        qualified_tag = self._prefix + tag
        with self._archive.open(part) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag == qualified_tag:
                    yield element
                    element.clear()


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
