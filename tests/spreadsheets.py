"""Builders for small, synthetic Excel workbooks used in tests."""

from __future__ import annotations

import io
import zipfile
from datetime import datetime, timedelta
from xml.sax.saxutils import escape

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


class RawCell(str):
    """Raw cell XML that is written to the sheet verbatim."""


def workbook(rows, inline: bool = False, from_1904: bool = False) -> bytes:
    """Build a two-sheet workbook with ``rows`` on the first sheet, stored second in the archive."""
    shared_strings: list[str] = []
    epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)

    def render_cell(value, address: str) -> str:
        if value is None or isinstance(value, RawCell):
            return value or ""
        if isinstance(value, datetime):
            return f'<c r="{address}" s="1"><v>{(value - epoch) / timedelta(days=1)}</v></c>'
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{escape(value)}</t>'.replace("\r", "_x000D_")
        if inline:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_sheet(sheet_rows) -> str:
        lines = []
        for row_num, row in enumerate(sheet_rows, start=1):
            cells = (
                render_cell(value, f"{chr(65 + i)}{row_num}")
                for i, value in enumerate(row)
            )
            lines.append(f'<row r="{row_num}">{"".join(cells)}</row>')
        return f"<worksheet {_MAIN_XMLNS}><sheetData>{''.join(lines)}</sheetData></worksheet>"

    def render_relationships(*targets) -> str:
        items = (
            f'<Relationship Id="id{i}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{''.join(items)}</Relationships>"

    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{int(from_1904)}"/>'
            '<sheets><sheet r:id="id1"/><sheet r:id="id0"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
            ("styles", "styles.xml"),
        ),
        "xl/styles.xml": (
            f'<styleSheet {_MAIN_XMLNS}><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
            '<numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;"/></numFmts><cellXfs>'
            '<xf numFmtId="165"/><xf numFmtId="22"/><xf numFmtId="164"/></cellXfs></styleSheet>'
        ),
        "xl/worksheets/sheet1.xml": render_sheet([["Entry ID"], [999]]),
        "xl/worksheets/sheet2.xml": render_sheet(rows),
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{''.join(shared_strings)}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def build_export_workbook(layout, records) -> bytes:
    """Build a workbook from dict records, using the layout's export headers."""
    rows = [
        [record.get(column) for column in layout.headers.values()] for record in records
    ]
    return workbook([list(layout.headers), *rows])


def put(path, content: bytes | str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content if isinstance(content, bytes) else content.encode())
