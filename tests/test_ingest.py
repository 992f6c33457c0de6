"""Tests for ingesting files on disk from month folders. All files, including the corrupt ones, are synthetic."""

import re

import pytest

from tallyhouse.operators.bronze import bronze_rows, unpivot_unknown_fields
from tallyhouse.operators.repair import repair_extracts
from tallyhouse.plans import ingest
from tallyhouse.plans.ingest import (
    NoLoadableFilesError,
    load_bronze,
    get_load_failures,
    prepare_files,
)
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.landing import scan_folders
from tallyhouse.sources.scratch import Scratch
from tests.builders import (
    make_extract_text,
    make_df,
    make_bronze_row,
    to_quoted_tsv,
    write_files,
)
from tests.comparison import get_physical_plan, collect_sorted_rows

NOT_UTF8 = b"Entity\n\xff\xfe\n"


def test_each_file_is_parsed_with_its_own_header(warehouse, tmp_path):
    files = {
        "March/Use -Oslo.csv": "Entity,UserExecCount\nOSLO,1\nOSLO,n/a,surplus\n",
        "March/a+b 5% 12:30-rome.csv": '﻿ userexeccount ,Note,ENTITY\r\n\r\n2.0,"x, ""y""",ROME\r\n',
        "k=v [1]/lima.csv": "Entity,Source_Lab\nLIMA,own\n,",
    }
    assert (
        load_bronze(
            warehouse, write_files(tmp_path / "in", files), ["March", "k=v [1]"]
        )
        == 5
    )
    bronze = warehouse.bronze.read(extra_columns=True)
    assert collect_sorted_rows(
        bronze[
            "source_lab",
            "source_month",
            "entity",
            "user_exec_count",
            "note",
            "extra_source_lab",
        ]
    ) == [
        ("LIMA", "k=v [1]", None, None, None, None),
        ("LIMA", "k=v [1]", "LIMA", None, None, "own"),
        ("OSLO", "March", "OSLO", None, None, None),
        ("OSLO", "March", "OSLO", 1, None, None),
        ("ROME", "March", "ROME", 2, 'x, "y"', None),
    ]


def test_unknown_headers_become_columns_that_are_null_for_other_files(
    warehouse, tmp_path
):
    extra_headers = [f"h{i}" for i in range(201)]
    files = {
        "March/oslo.csv": f"Entity,{','.join(extra_headers)},\nOSLO,{','.join(extra_headers)},nameless\n",
        "March/rome.csv": "Shift,Entity,a.`b`,_c,Extra_d\nday,ROME,1,2,3\n",
    }
    load_bronze(warehouse, write_files(tmp_path / "in", files), ["March"])
    bronze = warehouse.bronze.read(extra_columns=True)
    assert len(bronze.columns) == 17 + 201 + 4
    assert collect_sorted_rows(bronze["entity", "shift", "h200"]) == [
        ("OSLO", None, "h200"),
        ("ROME", "day", None),
    ]
    unpivoted_df = (
        unpivot_unknown_fields(bronze, ["entity"])
        .where("entity = 'ROME'")
        .drop("entity")
    )
    assert collect_sorted_rows(unpivoted_df) == [
        ("_c", "2"),
        ("a.`b`", "1"),
        ("extra_d", "3"),
        ("shift", "day"),
    ]


def test_bad_files_and_missing_folders_are_reported_without_failing_the_load(
    warehouse, tmp_path
):
    valid_csv = make_extract_text(make_bronze_row(), make_bronze_row())
    files = {
        "March/good.csv": valid_csv,
        "March/header.csv": make_extract_text(),
        "March/empty.csv": "",
        "March/twice.csv": "Entity,entity\na,b\n",
        "March/binary.csv": NOT_UTF8,
        "March/_hidden.csv": valid_csv,
        "March/.dot.csv": valid_csv,
        "March/notes.csv": "Dear all\n",
        "March/upper.CSV": valid_csv,
        "March/old/nested.csv": valid_csv,
        "Drafts/good.csv": valid_csv,
    }
    assert (
        load_bronze(warehouse, write_files(tmp_path / "in", files), ["March", "April"])
        == 6
    )
    assert collect_sorted_rows(
        get_load_failures(warehouse)["file_name", "reason", "message"]
    ) == [
        (None, "missing_folder", "no file was found in this folder"),
        ("binary.csv", "unreadable", "the text is not UTF-8 at byte 7"),
        ("empty.csv", "empty", "there is no header"),
        ("notes.csv", "no_known_header", "no expected name is in the header: Dear all"),
        ("twice.csv", "repeated_header", "the header repeats: entity"),
    ]
    assert collect_sorted_rows(
        warehouse.load_report.read()[
            "folder_name", "file_name", "status", "row_count", "column_count"
        ]
    ) == [
        ("April", None, "missing_folder", None, None),
        ("Drafts", "good.csv", "unlisted_folder", None, None),
        ("March", ".dot.csv", "loaded", 2, 15),
        ("March", "_hidden.csv", "loaded", 2, 15),
        ("March", "binary.csv", "unreadable", None, None),
        ("March", "empty.csv", "bad_header", None, None),
        ("March", "good.csv", "loaded", 2, 15),
        ("March", "header.csv", "loaded", 0, 15),
        ("March", "notes.csv", "bad_header", None, None),
        ("March", "twice.csv", "bad_header", None, None),
        ("March", "upper.CSV", "not_csv", None, None),
    ]


@pytest.mark.parametrize("folder", ["April", "Nowhere"])
def test_load_without_valid_files_raises_and_leaves_bronze_unchanged(
    spark, warehouse, tmp_path, folder
):
    warehouse.bronze.overwrite(make_df(spark, [make_bronze_row()]))
    with pytest.raises(NoLoadableFilesError):
        load_bronze(
            warehouse,
            write_files(tmp_path / "in", {"April/a.csv": "x;y\n1;2\n"}),
            [folder],
        )
    assert warehouse.bronze.read().count() == 1


def test_lines_and_file_status_are_independent_of_block_size(spark, tmp_path):
    large_csv = make_extract_text(
        *(
            make_bronze_row(user_exec_count=i, report_name="Rédacteur, 集")
            for i in range(300)
        )
    )
    files = {
        "May 5%/a+b -Oslo.csv": "\n" * 5000 + large_csv + " \r\nROME",
        "May 5%/b.csv": large_csv.encode() + NOT_UTF8,
        "May 5%/x [1] 12:30-c.csv": "\ufeffEntity\nC\n",
        "May 5%/d.csv": "\ufeff\nEntity\nD\n",
    }
    base = Location(spark, write_files(tmp_path, files))
    (tmp_path / "May 5%/gone.csv").symlink_to(tmp_path / "nowhere")
    status_columns = ["source_lab", "is_readable", "header_line", "error"]
    with Scratch(spark) as scratch:
        single_block_scan, multi_block_scan = (
            scan_folders(base, ["May 5%"], scratch, block_bytes)
            for block_bytes in (10**6, 7)
        )
        assert bronze_rows(single_block_scan).count() == 302
        assert collect_sorted_rows(
            bronze_rows(multi_block_scan)
        ) == collect_sorted_rows(bronze_rows(single_block_scan))
        assert collect_sorted_rows(
            multi_block_scan.lines["line_no", "line"]
        ) == collect_sorted_rows(single_block_scan.lines["line_no", "line"])
        assert collect_sorted_rows(
            multi_block_scan.files[status_columns]
        ) == collect_sorted_rows(single_block_scan.files[status_columns])
        assert collect_sorted_rows(
            multi_block_scan.files.where("NOT is_readable").select("source_lab")
        ) == [("B",), ("GONE",)]


def test_file_contents_are_not_shuffled(spark, tmp_path):
    base = Location(
        spark,
        write_files(tmp_path, {"May/oslo.csv": make_extract_text(make_bronze_row())}),
    )
    with Scratch(spark) as scratch:
        plan = get_physical_plan(bronze_rows(scan_folders(base, ["May"], scratch)))
    (exchange_input,) = re.findall(r"\) Exchange\nInput .*", plan)
    assert "path#" in exchange_input and not re.search(
        r"\b(text|line|entity)#", exchange_input
    )


def test_file_deleted_during_load_does_not_affect_other_files(
    warehouse, tmp_path, monkeypatch
):
    base = write_files(
        tmp_path / "in",
        {
            "May/oslo.csv": make_extract_text(make_bronze_row()),
            "May/rome.csv": make_extract_text(make_bronze_row()),
        },
    )

    def delete_file_then_parse(*args, **kwargs):
        (tmp_path / "in/May/rome.csv").unlink(missing_ok=True)
        return bronze_rows(*args, **kwargs)

    monkeypatch.setattr(ingest, "bronze_rows", delete_file_then_parse)
    assert load_bronze(warehouse, base, ["May"]) == 1
    assert collect_sorted_rows(
        warehouse.load_report.read()["file_name", "row_count"]
    ) == [("oslo.csv", 1)]


def test_repair_loads_copies_without_modifying_source_files(spark, warehouse, tmp_path):
    rows = {
        lab: make_bronze_row(report_name='Yield, "net"', source_lab=lab)
        for lab in ("OSLO", "ROME", "LIMA")
    }
    files = {
        "March/Use-Oslo.csv": to_quoted_tsv(make_extract_text(rows["OSLO"])),
        f"March/{'x' * 240}-Rome.xlsx": make_extract_text(rows["ROME"]),
        "March/Use-Lima.csv": make_extract_text(rows["LIMA"]),
    }
    load_bronze(warehouse, write_files(tmp_path / "in", files), ["March"], repair=True)
    assert collect_sorted_rows(warehouse.bronze.read()) == collect_sorted_rows(
        make_df(spark, rows.values())
    )
    assert {
        f"March/{path.name}": path.read_bytes().decode()
        for path in (tmp_path / "in/March").iterdir()
    } == files
    with Scratch(spark) as scratch:
        base = Location(spark, tmp_path / "in")
        prepare_files(
            scan_folders(base, ["March"], scratch),
            base,
            Location(spark, tmp_path / "prepared"),
            scratch,
        )
    repaired_contents = [
        path.read_bytes().decode()
        for path in (tmp_path / "prepared").glob("March/*.csv")
    ]
    assert repaired_contents == [files["March/Use-Lima.csv"]] * 2


def test_large_file_is_repaired_in_parts_that_each_include_the_header(spark, tmp_path):
    base = Location(
        spark, write_files(tmp_path, {"March/oslo.xlsx": "Entity\na\nb\nc\nd\n"})
    )
    with Scratch(spark) as scratch:
        repaired_df = repair_extracts(
            scan_folders(base, ["March"], scratch, block_bytes=9)
        )
        assert collect_sorted_rows(repaired_df.select("content")) == [
            ("Entity\r\na\r\n",),
            ("Entity\r\nb\r\nc\r\nd\r\n",),
        ]
