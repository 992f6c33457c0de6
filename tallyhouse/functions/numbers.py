"""Strict parsing of numeric extract fields."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_INTEGER_PATTERN = r"\A *[+-]?\d+(?:\.0+)? *\z"
# Limit the integer part to 308 digits so that the value stays finite.
_DECIMAL_PATTERN = r"\A *[+-]?0*\d{1,308}(?:\.\d+)? *\z"


def parse_number(column: str, sql_type: str) -> Column:
    """Parse a string column as `bigint` or `double`, returning null unless the value is a plain decimal number.

    Spark's built-in casts would accept `NaN`, `1e3` and `7d`. A `bigint` must be integral and in range: `17.0` is
    valid and `3.5` isn't.
    """
    if sql_type == "bigint":
        pattern = _INTEGER_PATTERN
        value_sql = f"substring_index({column}, '.', 1)"
    elif sql_type == "double":
        pattern, value_sql = _DECIMAL_PATTERN, column
    else:
        raise ValueError(f"not a numeric extract type: {sql_type}")
    return expr(
        f"CASE WHEN {column} RLIKE r'{pattern}' THEN try_cast({value_sql} AS {sql_type}) END"
    )
