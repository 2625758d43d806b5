"""Builders for synthetic workbooks, archives and quote files used in tests."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

HEADER = [
    "year",
    "month_code",
    "state",
    "sector",
    "group",
    "subgroup",
    "index",
    "inflation",
]

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_archive(members: dict[str, bytes | str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_workbook(
    rows: list[list], use_shared_strings: bool = True, trailing_xml: str = ""
) -> bytes:
    """Build an XLSX workbook whose first tab, stored as ``sheet2.xml``, holds ``rows`` followed by ``trailing_xml``."""
    shared_strings: list[str] = []

    def render_cell(address: str, value: object) -> str:
        if value is None:
            return ""
        if not isinstance(value, str):
            return f'<c r="{address}" t="{"b" if isinstance(value, bool) else "n"}"><v>{value * 1}</v></c>'
        if not use_shared_strings:
            return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        shared_strings.append(f'<si><t xml:space="preserve">{escape(value)}</t></si>')
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_number: int, row: list) -> str:
        cells = [
            render_cell(f"{'A' * (i // 26)}{chr(65 + i % 26)}{row_number}", value)
            for i, value in enumerate(row)
        ]
        return f'<row r="{row_number}">{"".join(cells)}</row>' if row else ""

    rows_xml = "".join(
        render_row(row_number, row) for row_number, row in enumerate(rows, start=1)
    )
    targets = {
        "a": "worksheets/sheet1.xml",
        "b": "/xl/worksheets/sheet2.xml",
        "c": "sharedStrings.xml",
    }
    relationships = [
        f'<Relationship Id="{rel_id}" Target="{target}" '
        f'Type="{_RELATIONSHIPS_NAMESPACE}/{"sharedStrings" if rel_id == "c" else "worksheet"}"/>'
        for rel_id, target in targets.items()
    ]
    sheets_xml = '<sheet name="Data" sheetId="2" r:id="b"/><sheet name="About" sheetId="1" r:id="a"/>'
    return make_archive(
        {
            "xl/workbook.xml": f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>{sheets_xml}</sheets></workbook>',
            "xl/_rels/workbook.xml.rels": f"<Relationships>{''.join(relationships)}</Relationships>",
            "xl/sharedStrings.xml": f"<sst {_SPREADSHEET_XMLNS}>{''.join(shared_strings)}</sst>",
            "xl/worksheets/sheet1.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData/></worksheet>",
            "xl/worksheets/sheet2.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows_xml}{trailing_xml}</sheetData></worksheet>",
        }
    )


def make_quote_file(prices: dict[str, object]) -> bytes:
    lines = [
        '"Date","Price","Open"',
        *[f'"{date_text}","{price}","1"' for date_text, price in prices.items()],
    ]
    return "\r\n".join(lines).encode("utf-8-sig")


def make_source_file_rows(files_by_folder: dict[int, dict[str, bytes]]) -> list[dict]:
    """Build rows for the ``source_files`` table. Files in folder 3, for example, get IDs 30, 31 and so on."""
    return [
        {
            "file_id": 10 * folder_id + i,
            "folder_id": folder_id,
            "file_name": name,
            "file_bytes": content,
        }
        for folder_id, files in files_by_folder.items()
        for i, (name, content) in enumerate(files.items())
    ]
