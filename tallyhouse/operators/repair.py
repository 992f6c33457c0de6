"""Repair two known types of malformed export.

`tabs`: a `.csv` file that is tab-delimited, with every line wrapped in double quotes.
`extension`: a CSV file saved with a workbook extension.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    regexp_replace,
    size,
    transform,
    when,
)

from tallyhouse.functions.delimited import (
    header_names,
    is_filled,
    is_wrapped_tab_line,
    split_lines,
    tab_line_as_csv,
)
from tallyhouse.functions.expressions import named_columns
from tallyhouse.functions.file_names import (
    CSV_EXTENSION,
    WORKBOOK_EXTENSION,
    as_csv_name,
    extract_lab_label,
)
from tallyhouse.operators.bronze import (
    has_usable_header,
    is_csv,
    filter_loadable,
    parse_typed_fields,
)
from tallyhouse.sources.extracts import FILE_KEY, Extracts


def detect_repair_type() -> Column:
    """Return `tabs`, `extension`, or null if the file needs no repair or cannot be repaired."""
    has_wrong_extension = col("file_name").endswith(WORKBOOK_EXTENSION) & col(
        "is_readable"
    )
    return when(is_csv() & is_wrapped_tab_line(col("header_line")), "tabs").when(
        has_wrong_extension, "extension"
    )


def repair_extracts(extracts: Extracts) -> DataFrame:
    """Return the file key, `repair`, `part` and CSV `content` (with header) for each block of the malformed files."""
    blocks = extracts.where(detect_repair_type().isNotNull()).blocks.withColumn(
        "repair", detect_repair_type()
    )
    header_index = expr("header_no - lines_before - 1")
    lines = F.filter(
        split_lines(col("text")),
        lambda line, index: (index > header_index) & is_filled(line),
    )
    content = concat_ws(
        "\r\n",
        _to_csv_line(col("header_line")),
        transform(lines, _to_csv_line),
        lit(""),
    )
    return blocks.select(
        *FILE_KEY, "repair", *named_columns(part="block", content=content)
    )


def build_copy_name() -> Column:
    """Build a hashed file name for a converted copy that is short and valid for any source file or sheet name."""
    return concat(
        expr("left(sha2(to_json(struct(file_name, sheet_name, part)), 256), 32)"),
        lit(CSV_EXTENSION),
    )


def add_source_lab(copies: DataFrame) -> DataFrame:
    """Add `source_lab` to saved copies, keeping only the error row for a failed workbook.

    The label comes from the source file name. If multiple sheets in a workbook have a usable header, each is
    treated as a separate lab's extract and labelled by its sheet name.
    """
    file_window = Window.partitionBy(*FILE_KEY)
    lab_sheets = collect_set(when(has_usable_header(), col("sheet_name"))).over(
        file_window
    )
    copies = copies.withColumn("header", header_names(col("header_line")))
    copies = copies.select(
        "*",
        *named_columns(labs=size(lab_sheets), faults=count("fault").over(file_window))
    )
    label = when(expr("labs > 1 AND faults = 0"), extract_lab_label("sheet_name"))
    copies = copies.withColumn(
        "source_lab", label.otherwise(extract_lab_label(as_csv_name("file_name")))
    )
    return copies.where("faults = 0 OR fault IS NOT NULL").drop(
        "header", "header_line", "labs", "faults"
    )


def parse_repaired_rows(copies: Extracts) -> DataFrame:
    """Parse saved copies into typed rows, each with its repair type and source file metadata."""
    return parse_typed_fields(
        filter_loadable(copies, converted=True).lines,
        [*FILE_KEY, "sheet_name", "source_lab", "repair"],
    )


def _to_csv_line(line: Column) -> Column:
    """Convert a quoted tab-delimited line to CSV for `tabs` repairs; otherwise return it unchanged.

    A quoted line with a single blank field is still a record, so a comma is appended to keep it non-blank.
    """
    csv_line = regexp_replace(tab_line_as_csv(line), r"\A\s*\z", "$0,")
    return when(col("repair") == "tabs", csv_line).otherwise(line)
