"""Expressions for parsing and normalizing source file names."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Extensions are case-sensitive: `LAB.CSV` isn't loaded.
CSV_EXTENSION = ".csv"
WORKBOOK_EXTENSION = ".xlsx"


def extract_lab_label(column: str) -> Column:
    """Extract the lab label from a file name: `Extract -Oslo.csv` and `oslo.csv` both yield `OSLO`."""
    return expr(
        f"upper(trim(substring_index(replace({column}, '{CSV_EXTENSION}'), '-', -1)))"
    )


def as_csv_name(column: str) -> str:
    """Return SQL that replaces a file name's workbook extension with `.csv`."""
    return rf"regexp_replace({column}, r'\{WORKBOOK_EXTENSION}\z', '{CSV_EXTENSION}')"
