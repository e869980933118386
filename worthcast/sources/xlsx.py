"""Read cell values from the first sheet of an xlsx file. Runs on executors; casting and validation are left to Spark."""

import io
import lzma
import math
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import suppress
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache
from string import digits
from xml.etree import ElementTree

# Exceptions raised when decompressing and parsing a truncated, encrypted or non-xlsx file.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

_TAG_NAMES = ("sst", "sheetData", "v", "is", "r", "t")
_CHUNK_BYTES = 16_384
_MAX_EXPONENT = 308
# Excel's 1900 date system includes the nonexistent date 29 February 1900.
_EXCEL_1900_LEAP_DAY_SERIAL = 60
# Matches xlsx escape sequences for UTF-16 code units that XML cannot preserve, such as a carriage return.
_ESCAPE_PATTERN = re.compile("(?:_x[0-9A-Fa-f]{4}_)+")

Cell = tuple[str, bool]
"""A cell's raw text and whether the cell is numeric."""


class FirstSheetReader:
    """Reader for a workbook's first sheet in tab order, regardless of its part name in the archive."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_part = self._links("")["officeDocument"]
        workbook = ElementTree.fromstring(self._archive.read(workbook_part))
        rels = self._links(workbook_part)
        sheet_attrs = {
            name.rpartition("}")[2]: value
            for name, value in workbook.findall("{*}sheets/{*}sheet")[0].items()
        }
        self._part = rels[sheet_attrs["id"]]
        self._tags = {
            name: workbook.tag.removesuffix("workbook") + name for name in _TAG_NAMES
        }
        self._shared = [
            self._joined_text(item)
            for item in self._children(rels.get("sharedStrings"), "sst")
        ]
        self._from_1904 = any(
            item.get("date1904") in ("1", "true")
            for item in workbook.findall("{*}workbookPr")
        )

    def rows(self) -> Iterator[tuple[int, dict[int, Cell]]]:
        """Yield each row's number and its cells keyed by column number, skipping empty and error cells."""
        row_no = 0
        value_tag = self._tags["v"]
        parse_column = cache(_parse_column_number)
        for row in self._children(self._part, "sheetData"):
            row_no = int(row.get("r", row_no + 1))
            if not 0 < row_no < 2**31:
                raise ValueError(f"{row_no} is no row number")
            cells, column_no = {}, 0
            for cell in row:
                cell_ref = cell.get("r")
                cell_type = cell.get("t", "n")
                column_no = (
                    parse_column(cell_ref.rstrip(digits)) if cell_ref else column_no + 1
                )
                text = (
                    cell.findtext(value_tag)
                    if cell_type == "n"
                    else self._cell_text(cell, cell_type)
                )
                if text:
                    cells[column_no] = (text, cell_type == "n")
            yield row_no, cells

    def date_text(self, serial: str) -> str:
        """Format an Excel date serial as a timestamp rounded to the second. Invalid serials are returned unchanged."""
        try:
            days = float(serial)
            if days < 0 or (
                not self._from_1904 and math.floor(days) == _EXCEL_1900_LEAP_DAY_SERIAL
            ):
                return serial
            if self._from_1904:
                epoch = datetime(1904, 1, 1)
            else:
                epoch = datetime(
                    1899, 12, 31 if days < _EXCEL_1900_LEAP_DAY_SERIAL else 30
                )
            return str(epoch + timedelta(seconds=math.floor(days * 86_400 + 0.5)))
        except (ValueError, OverflowError):
            return serial

    def _links(self, part: str) -> dict[str, str]:
        """Return the relationship targets of ``part``, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        targets = {}
        for rel in ElementTree.fromstring(
            self._archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        ):
            target = posixpath.normpath(
                posixpath.join(folder, rel.attrib["Target"])
            ).lstrip("/")
            targets[rel.attrib["Id"]] = targets[
                posixpath.basename(rel.attrib["Type"])
            ] = target
        return targets

    def _children(
        self, part: str | None, parent_name: str
    ) -> Iterator[ElementTree.Element]:
        """Stream the children of the ``parent_name`` element in ``part``, freeing them after they are yielded.

        Draining the partially built tree after each chunk is much faster than handling an event per element.
        """
        if part is None:
            return
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        parent = []
        with self._archive.open(part) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                parser.feed(chunk)
                parent = next(document.iter(self._tags[parent_name]), [])
                yield from parent[:-1]
                del parent[:-1]
        parser.close()
        yield from parent

    def _joined_text(self, element: ElementTree.Element) -> str:
        text = _unescape(element.findtext(self._tags["t"], ""))
        for text_run in element.findall(self._tags["r"]):
            text += _unescape(text_run.findtext(self._tags["t"], ""))
        return text

    def _cell_text(self, cell: ElementTree.Element, cell_type: str) -> str | None:
        if cell_type == "inlineStr":
            return "".join(map(self._joined_text, cell.findall(self._tags["is"])))
        raw_value = cell.findtext(self._tags["v"])
        if not raw_value or cell_type == "e":
            return None
        if cell_type == "s":
            return self._shared[int(raw_value)]
        if cell_type == "b":
            return "TRUE" if raw_value == "1" else "FALSE"
        if cell_type == "d":
            return _format_iso_date(raw_value)
        return _unescape(raw_value)


def plain_digits(number: str) -> str:
    """Format a whole number without a decimal point or exponent, so ``3.0E7`` becomes the code ``30000000``."""
    if not number.isdigit():
        with suppress(ArithmeticError, ValueError):
            value = Decimal(number)
            if abs(value.adjusted()) <= _MAX_EXPONENT and value == int(value):
                return str(int(value))
    return number


def _unescape(text: str) -> str:
    if "_x" not in text:
        return text
    return _ESCAPE_PATTERN.sub(
        lambda m: bytes.fromhex(re.sub("[_x]", "", m[0])).decode(
            "utf-16-be", "replace"
        ),
        text,
    )


def _format_iso_date(raw_value: str) -> str:
    try:
        timestamp = datetime.fromisoformat(raw_value.removesuffix("Z")) + timedelta(
            milliseconds=500
        )
    except (ValueError, OverflowError):
        return raw_value
    return str(timestamp.replace(microsecond=0))


def _parse_column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
