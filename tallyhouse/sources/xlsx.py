"""Read cell values from an Excel workbook (Office Open XML) row by row. Formulas return their cached result."""

import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import date, timedelta
from decimal import Decimal
from typing import BinaryIO
from xml.etree import ElementTree

CORRUPT_WORKBOOK_ERRORS = (
    EOFError,
    LookupError,
    ValueError,
    ArithmeticError,
    RuntimeError,
    SyntaxError,
    zipfile.BadZipFile,
    zlib.error,
)
"""Exceptions that can be raised when a file is corrupt or is not a workbook."""

# Dates are stored as days since one of two epochs, depending on the workbook's date system.
_EXCEL_EPOCH = date(1899, 12, 30)
_EXCEL_EPOCH_1904 = date(1904, 1, 1)
_MAX_DATE_SERIAL = 100_000
# Built-in OOXML number formats that display dates.
_DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), *range(34, 37), *range(50, 59)}
_LITERAL_IN_FORMAT = re.compile(r'"[^"]*"|\[[^]]*]|[\\_*].')


class Workbook:
    """An open workbook; `sheets` maps each sheet name to its part name in the archive."""

    def __init__(self, file: BinaryIO):
        self._archive = zipfile.ZipFile(file)
        root = ElementTree.fromstring(self._archive.read("xl/workbook.xml"))
        self._namespace = root.tag.removesuffix("workbook")
        relationships = ElementTree.fromstring(
            self._archive.read("xl/_rels/workbook.xml.rels")
        )
        parts = {
            rel.attrib["Id"]: _resolve_part_name(rel.attrib["Target"])
            for rel in relationships
        }
        self.sheets = {
            sheet.attrib["name"]: parts[rel_id]
            for sheet in root.iterfind(".//{*}sheet")
            for attribute, rel_id in sheet.items()
            if attribute.endswith("}id")
        }
        uses_1904_epoch = any(
            props.get("date1904") in ("1", "true")
            for props in root.iterfind("{*}workbookPr")
        )
        self._day_zero = _EXCEL_EPOCH_1904 if uses_1904_epoch else _EXCEL_EPOCH
        shared_string_parts = [
            part
            for part in parts.values()
            if part.lower().endswith("sharedstrings.xml")
        ]
        self._strings = [
            self._text_of(item)
            for part in shared_string_parts
            for item in self._elements(part, "si")
        ]
        stylesheets = [
            self._archive.read(part)
            for part in parts.values()
            if part.lower().endswith("styles.xml")
        ]
        self._date_styles = {
            style
            for part in stylesheets
            for style in _date_styles(ElementTree.fromstring(part))
        }

    def rows(self, sheet: str) -> Iterator[list[str]]:
        """Yield the sheet's non-empty rows as lists of strings. Dates and date-formatted numbers become YYYY-MM-DD."""
        for row in self._elements(self.sheets[sheet], "row"):
            values: list[str] = []
            for cell in row.findall(self._namespace + "c"):
                values += [""] * (
                    _parse_column_number(cell.get("r", "")) - 1 - len(values)
                )
                values.append(self._value(cell))
            if any(values):
                yield values

    def _value(self, cell: ElementTree.Element) -> str:
        cell_type = cell.get("t", "n")
        raw = cell.findtext(self._namespace + "v", "")
        if cell_type == "inlineStr":
            return "".join(map(self._text_of, cell.findall(self._namespace + "is")))
        if not raw or cell_type not in ("s", "n"):
            return raw[:10] if cell_type == "d" else raw
        if cell_type == "s":
            return self._strings[int(raw)]
        if (
            cell.get("s", "0") in self._date_styles
            and 0 <= float(raw) < _MAX_DATE_SERIAL
        ):
            return (self._day_zero + timedelta(days=float(raw))).isoformat()
        # Numbers are stored with 17 digits or an exponent: 0.28499999999999998 and 2.85E-1 both represent 0.285.
        return (
            raw
            if raw.lstrip("-").isdigit()
            else format(Decimal(repr(float(raw))).normalize(), "f")
        )

    def _elements(self, part: str, tag: str) -> Iterator[ElementTree.Element]:
        qualified_tag = self._namespace + tag
        with self._archive.open(part) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag == qualified_tag:
                    yield element
                    element.clear()

    def _text_of(self, item: ElementTree.Element) -> str:
        """Return the plain text of a string item, concatenating any rich text runs."""
        return "".join(
            run.findtext(self._namespace + "t", "")
            for run in [item, *item.findall(self._namespace + "r")]
        )


def _resolve_part_name(target: str) -> str:
    return posixpath.normpath(posixpath.join("/xl", target))[1:]


def _date_styles(styles: ElementTree.Element) -> Iterator[str]:
    codes = {
        int(fmt.attrib["numFmtId"]): fmt.get("formatCode", "")
        for fmt in styles.iterfind("{*}numFmts/{*}numFmt")
    }
    for style_index, cell_format in enumerate(styles.iterfind("{*}cellXfs/{*}xf")):
        format_id = int(cell_format.get("numFmtId", 0))
        format_code = codes.get(format_id, "d" if format_id in _DATE_FORMAT_IDS else "")
        if re.search("[dy]|mmm", _LITERAL_IN_FORMAT.sub("", format_code).lower()):
            yield str(style_index)


def _parse_column_number(address: str) -> int:
    """Return the 1-based column number of a cell address such as `AB7`, or 0 if the address is empty."""
    number = 0
    for letter in address.rstrip("0123456789")[:3]:
        number = number * 26 + int(letter, 36) - 9
    return number
