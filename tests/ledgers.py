"""Helpers for building small synthetic xlsx workbooks in tests."""

import io
import zipfile
from datetime import datetime, timedelta
from string import ascii_uppercase
from xml.sax.saxutils import escape

from worthcast.sources.schema import HEADERS

HEADER = list(HEADERS.values())

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


class RawCellXml(str):
    """A cell given as the XML that follows its address, such as ``t="e"><v>#N/A</v>``."""


def build_workbook(
    rows,
    from_1904: bool = False,
    cut_sheet: bool = False,
    compression: int = zipfile.ZIP_DEFLATED,
) -> bytes:
    """Build a workbook with ``rows`` in its first sheet. An empty second sheet uses the first sheet's usual file name."""
    epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)
    shared_strings = {}

    def serialize_cell(value) -> str:
        if isinstance(value, RawCellXml):
            return value
        if isinstance(value, str):
            return (
                f't="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v>'
            )
        return f"><v>{(value - epoch) / timedelta(days=1) if isinstance(value, datetime) else value}</v>"

    def serialize_row(row_number: int, values) -> str:
        non_null_cells = [
            (column, value)
            for column, value in zip(ascii_uppercase, values, strict=False)
            if value is not None
        ]
        cells_xml = "".join(
            f'<c r="{column}{row_number}" {serialize_cell(value)}</c>'
            for column, value in non_null_cells
        )
        return f'<row r="{row_number}">{cells_xml}</row>'

    sheet = _sheet_xml(
        "".join(
            serialize_row(row_number, values)
            for row_number, values in enumerate(rows, start=1)
        )
    )
    shared_strings_xml = "".join(
        f"<si><t>{escape(text)}</t></si>" for text in shared_strings
    )
    parts = {
        "_rels/.rels": _links(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{int(from_1904)}"/>'
            '<sheets><sheet name="Lines" r:id="link1"/><sheet name="Notes" r:id="link0"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _links(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": _sheet_xml(""),
        "xl/worksheets/sheet2.xml": sheet[:-30] if cut_sheet else sheet,
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings_xml}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text, compression)
    return buffer.getvalue()


def _sheet_xml(rows: str) -> str:
    return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>'


def _links(*targets: tuple[str, str]) -> str:
    relationships = [
        f'<Relationship Id="link{index}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{part}"/>'
        for index, (rel_type, part) in enumerate(targets)
    ]
    return f"<Relationships>{''.join(relationships)}</Relationships>"
