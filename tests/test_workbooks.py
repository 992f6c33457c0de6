"""Tests for reading and loading Excel workbooks. All workbooks, including the corrupt ones, are synthetic."""

import io
import zipfile

import pytest

from tallyhouse.plans.ingest import load_bronze, get_load_failures
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.landing import list_files
from tallyhouse.sources.workbooks import convert_sheets_to_csv
from tallyhouse.sources.xlsx import Workbook
from tests.builders import write_files
from tests.comparison import collect_sorted_rows

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_XMLNS = (
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)
# Style 1 is a built-in date format, 2 is a custom date format, and 3 is a number format with a unit suffix.
STYLES_XML = """<numFmts><numFmt numFmtId="164" formatCode="[$-409]mmmm\\ yyyy"/>
            <numFmt numFmtId="165" formatCode="0&quot; days&quot;"/></numFmts>
            <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>"""


def make_workbook(
    sheets: dict[str, str], shared_strings: str = "", settings: str = ""
) -> bytes:
    """Build an XLSX workbook from a mapping of sheet names to row XML."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        sheets_xml = "".join(
            f'<sheet name="{name}" r:id="{i}"/>' for i, name in enumerate(sheets)
        )
        parts = [*range(len(sheets)), "sharedStrings", "styles"]
        relationships_xml = "".join(
            f'<Relationship Id="{part}" Target="{part}.xml"/>' for part in parts
        )
        archive.writestr(
            "xl/workbook.xml",
            f"<workbook {MAIN_XMLNS} {RELATIONSHIPS_XMLNS}>{settings}<sheets>{sheets_xml}</sheets></workbook>",
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships_xml}</Relationships>",
        )
        archive.writestr(
            "xl/sharedStrings.xml", f"<sst {MAIN_XMLNS}>{shared_strings}</sst>"
        )
        archive.writestr(
            "xl/styles.xml", f"<styleSheet {MAIN_XMLNS}>{STYLES_XML}</styleSheet>"
        )
        for i, rows_xml in enumerate(sheets.values()):
            archive.writestr(
                f"xl/{i}.xml",
                f"<worksheet {MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
            )
    return buffer.getvalue()


def make_text_rows_xml(*texts: str) -> str:
    return "".join(
        f'<row><c t="inlineStr"><is><t>{text}</t></is></c></row>' for text in texts
    )


def read_sheet(rows_xml: str, **workbook_kwargs: str) -> list[list[str]]:
    return list(
        Workbook(
            io.BytesIO(make_workbook({"Sheet1": rows_xml}, **workbook_kwargs))
        ).rows("Sheet1")
    )


def test_cells_keep_column_positions_and_match_excel_display_values():
    shared_strings_xml = "<si><t>plain</t></si><si><r><t>two </t></r><r><t>runs</t></r><rPh><t>reading aid</t></rPh></si>"
    rows_xml = """<row><c r="A1" t="s"><v>1</v></c><c r="C1" t="s"><v>0</v></c></row>
              <row><c r="B2"/></row>
              <row><c><v>0.28499999999999998</v></c><c><v>1E-3</v></c><c><f>1+1</f><v>2</v></c></row>"""
    assert read_sheet(rows_xml, shared_strings=shared_strings_xml) == [
        ["two runs", "", "plain"],
        ["0.285", "0.001", "2"],
    ]


@pytest.mark.parametrize(
    ("settings", "day_no"), [("", 46082), ('<workbookPr date1904="1"/>', 44620)]
)
def test_only_date_formatted_numbers_are_parsed_as_dates(settings, day_no):
    cells_xml = "".join(f'<c s="{style}"><v>{day_no}.5</v></c>' for style in range(4))
    raw_value = f"{day_no}.5"
    assert read_sheet(f"<row>{cells_xml}</row>", settings=settings) == [
        [raw_value, "2026-03-01", "2026-03-01", raw_value]
    ]


def test_sheets_load_as_labs_and_corrupt_workbooks_load_no_rows(warehouse, tmp_path):
    single_lab_workbook = make_workbook(
        {
            "Notes": make_text_rows_xml("Hello"),
            "Sheet1": make_text_rows_xml("Entity", "two\nlines"),
            "Sheet2": "",
        }
    )
    files = {
        "May/_Use-Oslo.xlsx": single_lab_workbook,
        "May/All labs.xlsx": make_workbook(
            {
                "Rome": make_text_rows_xml("Entity", "a,b"),
                "QA - lima ": make_text_rows_xml("Entity", "c"),
            }
        ),
        "May/torn.xlsx": make_workbook(
            {"Good": make_text_rows_xml("Entity", "lost"), "Torn": "<row>"}
        ),
        "May/cut.xlsx": single_lab_workbook[:200],
        "May/noise.xlsx": b"\xff\x00",
    }
    load_bronze(warehouse, write_files(tmp_path / "in", files), ["May"], repair=True)
    bronze_df = warehouse.bronze.read()["source_lab", "entity"]
    assert collect_sorted_rows(bronze_df) == [
        ("LIMA", "c"),
        ("OSLO", "two lines"),
        ("ROME", "a,b"),
    ]
    assert collect_sorted_rows(
        get_load_failures(warehouse).where("message != ''")[
            "file_name", "sheet_name", "reason"
        ]
    ) == [
        ("_Use-Oslo.xlsx", "Notes", "no_known_header"),
        ("_Use-Oslo.xlsx", "Sheet2", "empty"),
        ("cut.xlsx", None, "damaged_workbook"),
        ("noise.xlsx", None, "unreadable"),
        ("torn.xlsx", None, "damaged_workbook"),
    ]
    report_df = warehouse.load_report.read().groupBy("status").sum("row_count")
    assert collect_sorted_rows(report_df) == [
        ("bad_header", None),
        ("loaded", 3),
        ("unreadable", None),
    ]


def test_long_sheet_is_split_into_csv_parts_with_repeated_header(spark, tmp_path):
    base_dir = Location(
        spark,
        write_files(
            tmp_path,
            {
                "May/oslo.xlsx": make_workbook(
                    {"Sheet1": make_text_rows_xml("Entity", *"abc")}
                )
            },
        ),
    )
    assert collect_sorted_rows(
        convert_sheets_to_csv(list_files(base_dir), base_dir, lines_per_part=2)[
            "sheet_name", "part", "content"
        ]
    ) == [
        ("Sheet1", 0, "Entity\r\na\r\nb\r\n"),
        ("Sheet1", 1, "Entity\r\nc\r\n"),
    ]
