"""Column expressions for parsing delimited text into lines and fields.

Spark's CSV reader applies one schema to all files in a scan, but every extract has its own header, so lines are
split into variable-length arrays instead. Records never span lines, which makes the line feed safe to use as a
temporary field separator while quoting is added or removed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    concat,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)

BYTE_ORDER_MARK = "\ufeff"

_FIRST_NON_BLANK_LINE = r"(?dm)^(.*\S.*?)\r?$"
_COMMA_AND_FIELD = r',(?:"((?:[^"]++|"")*+)"(?=,|\z)|([^,]*+))'
_OUTER_WHITE_SPACE = r"(?U)\A\s+|\s+\z"
_OUTER_QUOTES = r'(?s)\A"(.*)"\z'
_TABBED_FIELD_NEEDING_QUOTES = r'(?<![^\t])[^\t",\r]*+[",\r][^\t]*+'


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF, keeping blank lines and appending a trailing empty one."""
    # Splitting on a single character is five times as fast as splitting on a regex.
    return split(replace(concat(text, lit("\n")), lit("\r\n"), lit("\n")), "\n")


def is_filled(line: Column) -> Column:
    """Return whether a line contains anything other than ASCII whitespace."""
    return line.rlike(r"\S")


def count_non_blank_lines(text: Column) -> Column:
    """Count the non-blank lines in `text`."""
    return array_size(F.filter(split_lines(text), is_filled))


def first_non_blank_line(text: Column) -> Column:
    """Return the first non-blank line, or null if there is none."""
    return nullif(regexp_extract(text, _FIRST_NON_BLANK_LINE, 1), lit(""))


def count_leading_blank_lines(text: Column) -> Column:
    """Count the lines before `first_non_blank_line`."""
    return regexp_count(regexp_extract(text, r"\A\s*", 0), lit("\n"))


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, removing RFC 4180 quoting and preserving whitespace."""
    unquoted = regexp_replace(concat(lit(","), line), _COMMA_AND_FIELD, "\n$1$2")
    parsed_fields = split(substr(_unescape_quotes(unquoted), lit(2)), "\n")
    return when(line.contains('"'), parsed_fields).otherwise(split(line, ","))


def header_names(line: Column) -> Column:
    """Parse a header line into trimmed, lowercase column names with byte order marks removed."""
    names = split_fields(replace(line, lit(BYTE_ORDER_MARK)))
    return transform(
        names, lambda name: lower(regexp_replace(name, _OUTER_WHITE_SPACE, ""))
    )


def is_wrapped_tab_line(line: Column) -> Column:
    """Return whether a line is tab-delimited and entirely enclosed in double quotes."""
    return line.rlike(r'(?s)\A".*\t.*"\z')


def tab_line_as_csv(line: Column) -> Column:
    """Convert a tab-delimited line, optionally enclosed in double quotes, to a CSV line with the same fields."""
    unwrapped = _unescape_quotes(regexp_replace(line, _OUTER_QUOTES, "$1"))
    escaped = replace(unwrapped, lit('"'), lit('""'))
    return replace(
        regexp_replace(escaped, _TABBED_FIELD_NEEDING_QUOTES, '"$0"'),
        lit("\t"),
        lit(","),
    )


def _unescape_quotes(text: Column) -> Column:
    return replace(text, lit('""'), lit('"'))
