"""Tests for parsing lines, fields and numbers from delimited text. The malformed values are synthetic."""

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyhouse.functions import delimited
from tallyhouse.functions.numbers import parse_number
from tests.builders import make_csv_text, to_quoted_tsv
from tests.comparison import evaluate

RECORDS = st.lists(
    st.lists(st.text('a ,"\\$1é😀;', max_size=6), min_size=2, max_size=6),
    min_size=30,
    max_size=50,
)


@given(records=RECORDS)
def test_split_fields_round_trips_csv_module_output(spark, records):
    lines = make_csv_text(records).splitlines()
    assert evaluate(spark, delimited.split_fields(col("value")), lines) == records


@given(records=RECORDS)
def test_quoted_tsv_to_csv_conversion_preserves_fields(spark, records):
    lines = to_quoted_tsv(make_csv_text(records)).splitlines()
    assert (
        evaluate(
            spark,
            delimited.split_fields(delimited.tab_line_as_csv(col("value"))),
            lines,
        )
        == records
    )


def test_very_long_quoted_field_is_not_truncated(spark):
    record = ['x"y,' * 100_000, "z"]
    assert evaluate(
        spark,
        delimited.split_fields(col("value")),
        make_csv_text([record]).splitlines(),
    ) == [record]


def test_header_names_are_lowercased_and_stripped_of_bom_and_whitespace(spark):
    names = evaluate(
        spark, delimited.header_names(col("value")), ['﻿"Entity", MONTH\t,,Item﻿Path']
    )
    assert names == [["entity", "month", "", "itempath"]]


def test_blank_lines_are_skipped_but_count_towards_line_offset(spark):
    texts = ["a\r\nb", " \r\n\t\n a \r\n\nb\r\n", "\r\n ", "", None]
    text_col = col("value")
    assert evaluate(spark, delimited.first_non_blank_line(text_col), texts) == [
        "a",
        " a ",
        None,
        None,
        None,
    ]
    assert evaluate(
        spark, delimited.count_leading_blank_lines(text_col), texts[:2]
    ) == [0, 2]
    assert evaluate(spark, delimited.count_non_blank_lines(text_col), texts) == [
        2,
        2,
        0,
        0,
        None,
    ]


def test_bigint_parsing_accepts_only_plain_integers_in_range(spark):
    expected_by_input = {
        "42": 42,
        " -7 ": -7,
        "+007": 7,
        "17.00": 17,
        str(2**63 - 1): 2**63 - 1,
        f"{-(2**63)}.0": -(2**63),
    }
    expected_by_input |= dict.fromkeys(
        ["3.5", "17.", "1e3", "1,204", "7\t", "7\n", "n/a", " ", "٣", str(2**63), None]
    )
    assert evaluate(spark, parse_number("value", "bigint"), expected_by_input) == list(
        expected_by_input.values()
    )


def test_double_parsing_accepts_only_plain_finite_decimals(spark):
    expected_by_input = {
        "0": 0.0,
        " -0.285": -0.285,
        "+12.50 ": 12.5,
        "1" + "0" * 20: 1e20,
    }
    expected_by_input |= dict.fromkeys(
        ["NaN", "Infinity", "1e3", "7d", ".5", "5.", "0x10", "9" * 400, None]
    )
    assert evaluate(spark, parse_number("value", "double"), expected_by_input) == list(
        expected_by_input.values()
    )
