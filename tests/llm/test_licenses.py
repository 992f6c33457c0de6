"""Tests for license scanning on reworded and reformatted texts. The copyright holders are fictional."""

import textwrap
from importlib.resources import files
from pathlib import Path

import pytest

from tallyhouse.llm.known_licenses import (
    ALL_RIGHTS_RESERVED_ID,
    GENERIC_BSD_ID,
    WHOLE_TEXT_DIGESTS,
    common_licenses,
    read_licenses,
)
from tallyhouse.llm.licenses import scan_licenses
from tests.builders import write_files
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm.builders import PYTHON_OPERATORS, make_documents

SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


def read_license_text(license_id: str) -> str:
    return (
        files("tallyhouse.llm").joinpath(f"license_texts/{license_id}.txt").read_text()
    )


def format_as_comment(text: str) -> str:
    wrapped = "\n\n".join(
        textwrap.fill(paragraph, 47) for paragraph in text.split("\n\n")
    )
    return "".join(f" * {line}\r\n" for line in wrapped.split("\n"))


def test_matches_licenses_by_wording_regardless_of_formatting(spark):
    mit = read_license_text("MIT")
    bsd = read_license_text("BSD-3-Clause")
    apache_variant = (
        read_license_text("Apache-2.0")
        .replace("License", "Licence")
        .replace("http", "https")
        .replace(" and ", " & ")
    )
    cases = {
        f"The MIT License (MIT)\n\nCopyright (c) 2031 Ada Example\n\n{mit}": (
            True,
            ["MIT"],
            "permissive",
        ),
        format_as_comment(f"© 2030 Example Ltd\n\n{mit.upper()}"): (
            True,
            ["MIT"],
            "permissive",
        ),
        f"Copyright 1999 Someone. All rights reserved.\n{bsd.replace('holder', 'owner').replace('2. ', '* ')}": (
            True,
            ["BSD-3-Clause"],
            "permissive",
        ),
        apache_variant: (True, ["Apache-2.0"], "permissive"),
        format_as_comment(read_license_text("GPL-3.0"))
        + "\nint main() {}": (False, ["GPL-3.0"], "copyleft"),
        format_as_comment(f"Copyright 2031 Ada Example\nAll rights reserved.\n\n{bsd}")
        + "int main() {}": (
            False,
            [GENERIC_BSD_ID],
            "permissive",
        ),
        "Hi\n// SPDX-License-Identifier: MIT\nLicensed under CC BY-NC 4.0.": (
            False,
            ["CC-BY-NC-4.0", "MIT"],
            "non_commercial",
        ),
        "Released under the Apache Licence, v2": (True, ["Apache-2.0"], "permissive"),
        "words " * 200_000
        + "\nAll rights reserved.": (False, [ALL_RIGHTS_RESERVED_ID], "proprietary"),
        mit.replace("free of charge", "for a fee"): (False, [], None),
        "This is not released under the MIT License.": (False, [], None),
        "Licensed under the GNU General Public License, version 4.": (False, [], None),
    }
    scan_df = scan_licenses(
        make_documents(spark, list(enumerate(cases))), common_licenses(spark)
    )
    assert not any(
        operator in get_physical_plan(scan_df) for operator in PYTHON_OPERATORS
    )
    assert [row[2:] for row in collect_sorted_rows(scan_df)] == list(cases.values())


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(),
    reason="needs the licence texts that Debian installs",
)
def test_matches_long_licenses_by_digest(spark):
    license_by_text = {}
    for license_id in dict(WHOLE_TEXT_DIGESTS):
        paths = (
            SYSTEM_LICENSES_DIR / license_id,
            SYSTEM_LICENSES_DIR / license_id.removesuffix(".0"),
        )
        full_text = next(filter(Path.exists, paths)).read_text()
        terms_text = "".join(full_text.partition("END OF TERMS AND CONDITIONS")[:2])
        reformatted_text = textwrap.indent(
            full_text.upper().replace(" LICENSE ", " LICENCE "), "# "
        )
        license_by_text |= dict.fromkeys(
            [full_text, terms_text, reformatted_text], license_id
        )
    scan_rows = (
        scan_licenses(
            make_documents(spark, list(enumerate(license_by_text))),
            common_licenses(spark),
        )
        .sort("doc_id")
        .collect()
    )
    assert [(row.is_license_text, row.licenses) for row in scan_rows] == [
        (True, [license_id]) for license_id in license_by_text.values()
    ]
    assert {(*row.licenses, row.digest) for row in scan_rows} == set(WHOLE_TEXT_DIGESTS)


def test_scans_edge_case_rows_against_custom_license_directory(spark, tmp_path):
    licenses_df = read_licenses(
        spark,
        write_files(tmp_path, {"Own-1.0.txt": "Do as\nyou like.", "Blank.txt": "..."}),
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "do as you like"),
        (3, "do as you like"),
        (None, "DO, AS YOU LIKE!"),
    ]
    scan_rows = collect_sorted_rows(
        scan_licenses(make_documents(spark, rows), licenses_df)
    )
    assert [(row[0], *row[3:]) for row in scan_rows] == [
        (None, ["Own-1.0"], "other"),
        (1, [], None),
        (2, [], None),
        (3, ["Own-1.0"], "other"),
    ]
    assert scan_rows[0][1] == scan_rows[3][1] != scan_rows[1][1] == scan_rows[2][1]
    assert scan_licenses(make_documents(spark, []), licenses_df).collect() == []
    assert (
        scan_licenses(make_documents(spark, rows[:1]), licenses_df.limit(0))
        .first()
        .licenses
        == []
    )
