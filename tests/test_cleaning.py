"""Tests for the bronze-to-silver cleaning rules. All accounts and malformed months are synthetic."""

from datetime import UTC, date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.functions.file_names import extract_lab_label
from tallyhouse.functions.months import (
    is_valid_month,
    month_number,
    format_month,
    normalize_month,
    utc_date,
)
from tallyhouse.operators.silver import clean, with_rejection_reasons
from tallyhouse.schema import BRONZE, SILVER, MissingColumnsError
from tests.builders import make_df, make_bronze_row
from tests.comparison import evaluate

MONTHS = {
    "March 2026": "2026-03",
    "MARCH \t2026": "2026-03",
    "Mar 2026": "2026-03",
    "mar-26": "2026-03",
    "September-25": "2025-09",
    "MAY-26": "2026-05",
    "  Dec-99 ": "2099-12",
    "2026-04": "2026-04",
    "2026-04-30": "2026-04",
    " 2026-04-01 00:00:00": "2026-04",
    "2026-28-03": "2026-28",
}
UNPARSEABLE_MONTHS = [
    *(
        "Sept 2025",
        " Sept-25 ",
        "March2026",
        "03/2026",
        "to March 2026 incl.",
        "Marc 2026",
        "Mar-2026",
        "Mar 26",
    ),
    *(
        "2026-04\n",
        "\t2026-04",
        "2026-04-01T00:00:00",
        "２０２６-04",
        "ſep-25",
        "",
        None,
    ),
]

# Raw account name -> (normalized name, login, domain, is_system_account).
ACCOUNTS = {
    " North\\Ada_L ": ("north\\ada_l", "ada_l", "NORTH", False),
    "NT Service\\Host": ("nt service\\host", "host", "NT SERVICE", True),
    "NT ServiceDesk": ("nt servicedesk", "nt servicedesk", "UNKNOWN", True),
    "NT AUTHORITY\\SYSTEM": ("nt authority\\system", "system", "NT AUTHORITY", False),
    "plain\t": ("plain\t", "plain\t", "UNKNOWN", False),
    "a\\b\\c": ("a\\b\\c", "b", "A", False),
    "a\\\\b": ("a\\\\b", "", "A", False),
    "süd\\ÉVA": ("süd\\éva", "éva", "SÜD", False),
    "north\\": ("north\\", "", "NORTH", False),
    "\\ada": ("\\ada", "ada", "", False),
    "": ("", "", "UNKNOWN", False),
    None: (None, None, "UNKNOWN", False),
}


def collect_account_parts(spark, accounts) -> list[tuple]:
    silver_df = clean(
        make_df(spark, [make_bronze_row(user_name=account) for account in accounts])
    )
    return list(
        map(
            tuple,
            silver_df[
                "user_name_raw", "user_name_clean", "user_domain", "is_system_account"
            ].collect(),
        )
    )


def test_normalizes_supported_month_formats(spark):
    assert evaluate(spark, normalize_month("value"), MONTHS) == list(MONTHS.values())


def test_unparseable_and_normalized_months_are_unchanged(spark):
    months = [*UNPARSEABLE_MONTHS, *MONTHS.values()]
    assert evaluate(spark, normalize_month("value"), months) == months


@given(
    days=st.lists(
        st.dates(date(2000, 1, 1), date(2099, 12, 31)), min_size=12, max_size=30
    )
)
def test_normalizes_arbitrary_dates_in_supported_formats(spark, days):
    expected = {
        convert_case(raw_value): f"{day:%Y-%m}"
        for day in days
        for month_name in (f"{day:%B}", f"{day:%b}")
        for raw_value in (
            f"{month_name} {day:%Y}",
            f" {month_name}-{day:%y}",
            f"{day} ",
            f"{day} 23:59:01",
        )
        for convert_case in (str.lower, str.upper, str.title)
    }
    assert evaluate(spark, normalize_month("value"), expected) == list(
        expected.values()
    )


def test_only_calendar_months_are_valid(spark):
    months = ["2026-01", "2026-12", "2026-00", "2026-13", "2026-1", "2026-01\n", None]
    assert evaluate(spark, is_valid_month("value"), months) == [
        True,
        True,
        False,
        False,
        False,
        False,
        False,
    ]


def test_month_numbers_are_consecutive_across_years_and_round_trip(spark):
    months = ["2025-12", "2026-01", "0001-01", None]
    month_numbers = evaluate(spark, month_number("value"), months)
    assert month_numbers[1] - month_numbers[0] == 1
    assert evaluate(spark, format_month("value"), month_numbers, "int") == months


def test_utc_date_ignores_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    timestamps = [
        datetime(2026, 3, 31, 23, 30, tzinfo=UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    assert evaluate(session, utc_date("value"), timestamps, "timestamp") == [
        date(2026, 3, 31),
        date(1969, 12, 31),
    ]


def test_parses_account_names_and_flags_system_accounts(spark):
    assert collect_account_parts(spark, ACCOUNTS) == list(ACCOUNTS.values())


@given(
    accounts=st.lists(
        st.lists(st.sampled_from([*" \\\taZé", "NT Service"])).map("".join),
        min_size=40,
        max_size=60,
    )
)
def test_account_parsing_matches_python_reference(spark, accounts):
    def parse_account(account: str) -> tuple:
        normalized = account.strip(" ").lower()
        first, *rest = normalized.split("\\")
        login, domain = (rest[0], first.upper()) if rest else (first, "UNKNOWN")
        return normalized, login, domain, normalized.startswith("nt service")

    assert collect_account_parts(spark, accounts) == list(map(parse_account, accounts))


def test_extracts_lab_label_after_last_dash_in_file_name(spark):
    labels = {
        "Usage-OSLO.csv": "OSLO",
        "Usage -Rome .csv": "ROME",
        "a-b-lima_fixed.csv": "LIMA_FIXED",
        "kyoto.csv.csv": "KYOTO",
        "Usage-Quito.CSV": "QUITO.CSV",
        "Usage-.csv": "",
    }
    assert evaluate(spark, extract_lab_label("value"), labels) == list(labels.values())


def test_clean_enforces_silver_schema_and_preserves_duplicates(spark):
    silver_df = clean(
        make_df(spark, [make_bronze_row(note="x")] * 2, BRONZE | {"note": "string"})
    )
    assert silver_df.dtypes == list(SILVER.items())
    assert silver_df.count() == 2


def test_error_lists_all_missing_required_columns(spark):
    with pytest.raises(MissingColumnsError, match="item_path, source_lab"):
        clean(
            make_df(spark, [make_bronze_row()]).drop(
                "item_path", "source_lab", "source_month"
            )
        )


def test_rejection_reasons_list_failed_rules_in_order(spark):
    cases = [
        (make_bronze_row(), ""),
        (
            make_bronze_row(
                report_name=None, nb_executions=None, max_total_duration_sec=None
            ),
            "",
        ),
        (
            make_bronze_row(report_month="2026-13", entity="", user_name="NORTH\\"),
            "bad_month,no_entity,no_user",
        ),
        (make_bronze_row(user_exec_count=11), "bad_count"),
        (
            make_bronze_row(user_exec_count=None, avg_byte_count=-1),
            "bad_count,negative_measure",
        ),
        (
            make_bronze_row(avg_total_duration_sec=None, p95_total_duration_sec=4.5),
            "above_max",
        ),
    ]
    validated_df = with_rejection_reasons(
        clean(make_df(spark, [row for row, _ in cases]))
    )
    assert [row.reasons for row in validated_df.collect()] == [
        reasons for _, reasons in cases
    ]
