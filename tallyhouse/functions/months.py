"""Reporting month expressions: normalization of the labs' formats to YYYY-MM, and calendar arithmetic."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, month, when, year

# English month names; labs use either the full name or its three-letter abbreviation.
MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

UNDATED = "undated"

_NUMBER_BY_NAME = ", ".join(
    f"'{name[:3]}', '{number:02}'" for number, name in enumerate(MONTH_NAMES, 1)
)
_MONTH_NAME_PATTERN = "|".join(f"{name[:3]}(?:{name[3:]})?" for name in MONTH_NAMES)
_TEXT_MONTH_PATTERN = rf"(?i)\A(?:{_MONTH_NAME_PATTERN})(?:\s+\d{{4}}|-\d\d)\z"
_NUMERIC_MONTH_PATTERN = r"\A\d{4}-\d\d(?:-\d\d(?: \d\d:\d\d:\d\d)?)?\z"
_VALID_MONTH_PATTERN = r"\A\d{4}-(?:0[1-9]|1[0-2])\z"


def normalize_month(column: str) -> Column:
    """Rewrite `March 2026`, `Mar-26`, `2026-03-01` or `2026-03-01 00:00:00` as `2026-03`.

    Case and outer blanks don't matter. Any other text stays exactly as it is, so that audits can show it.
    """
    trimmed_sql = f"trim({column})"
    year_sql = f"if(contains({column}, '-'), concat('20', substr({trimmed_sql}, -2)), substr({trimmed_sql}, -4))"
    month_sql = f"map({_NUMBER_BY_NAME})[lower(substr({trimmed_sql}, 1, 3))]"
    # Digits and spaces sort before letters, so the comparison skips the numeric regex for month names.
    return expr(f"""CASE
            WHEN {column} < 'A' AND {trimmed_sql} RLIKE r'{_NUMERIC_MONTH_PATTERN}' THEN substr({trimmed_sql}, 1, 7)
            WHEN {trimmed_sql} RLIKE r'{_TEXT_MONTH_PATTERN}' THEN concat({year_sql}, '-', {month_sql})
            ELSE {column}
        END""")


def is_valid_month(column: str) -> Column:
    """Return whether a normalized month matches YYYY-MM with MM from 01 to 12; false for null."""
    return expr(f"({column} RLIKE r'{_VALID_MONTH_PATTERN}') IS TRUE")


def month_partition(column: str) -> Column:
    """Return the partition value for a normalized month.

    Null and invalid months share one partition, so bad input can't inflate a table's partition count.
    """
    return when(is_valid_month(column), col(column)).otherwise(UNDATED)


def month_number(column: str) -> Column:
    """Convert YYYY-MM to months since year 0, for calendar-month arithmetic; null if the month is invalid."""
    return when(
        is_valid_month(column),
        expr(f"int(substr({column}, 1, 4)) * 12 + int(substr({column}, 6)) - 1"),
    )


def month_number_of_date(column: str) -> Column:
    """Convert a date to its `month_number`."""
    return year(column) * 12 + month(column) - 1


def format_month(column: str) -> Column:
    """Format a `month_number` as YYYY-MM, preserving nulls."""
    return expr(
        f"concat(lpad(string({column} div 12), 4, '0'), '-', lpad(string({column} % 12 + 1), 2, '0'))"
    )


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return expr(f"date_from_unix_date(int(floor(unix_seconds({column}) / 86400)))")
