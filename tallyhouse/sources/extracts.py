"""DataFrame views of the headers and data lines in delivered extract files."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, lit, posexplode

from tallyhouse.functions.delimited import (
    count_non_blank_lines,
    first_non_blank_line,
    header_names,
    is_filled,
    count_leading_blank_lines,
    split_lines,
)
from tallyhouse.functions.expressions import evaluate_once, named_columns
from tallyhouse.functions.file_names import extract_lab_label
from tallyhouse.schema import COLUMN_BY_HEADER

FILE_KEY = ["folder_name", "file_name"]


@dataclass(frozen=True)
class Extracts:
    """File-, block- and line-level views of the same extract files.

    All have `folder_name`, `file_name`, `source_lab`, `is_readable`, `header_line` (the first non-blank line),
    `header` (normalized names) and `field_places` (each extract column's 0-based header index, or -1 if missing).

    `files` has one row per file and adds `row_count`. `blocks_where` reads the text of files matching a condition.
    """

    files: DataFrame
    blocks_where: Callable[[Column], DataFrame]

    @classmethod
    def from_texts(cls, texts_df: DataFrame) -> "Extracts":
        """Build from one row per file with its full `file_text` (null if unreadable). Other columns are preserved."""
        text = col("file_text")
        metadata_cols = named_columns(
            source_lab=extract_lab_label("file_name"),
            sheet_name="string(NULL)",
            is_readable=text.isNotNull(),
            is_archive="false",
            error="string(NULL)",
            header_line=evaluate_once(first_non_blank_line(text)),
            header_no=count_leading_blank_lines(text) + 1,
            lines_before="0L",
            row_count=greatest(count_non_blank_lines(text).cast("bigint") - 1, lit(0)),
        )
        files_df = with_header_metadata(
            texts_df.select("*", *metadata_cols)
        ).withColumnRenamed("file_text", "text")
        return cls(files_df.drop("text"), files_df.where)

    @property
    def blocks(self) -> DataFrame:
        """Line-aligned `text` blocks with their line offset (`lines_before`) and header line number (`header_no`)."""
        return self.blocks_where(lit(True))

    @property
    def lines(self) -> DataFrame:
        """One row per non-blank `line` after the header, with its 1-based physical line number (`line_no`)."""
        lines_df = self.blocks.select(
            "*", posexplode(split_lines(col("text"))).alias("line_no", "line")
        )
        lines_df = lines_df.withColumn(
            "line_no", expr("lines_before + line_no + 1")
        ).drop("text", "row_count")
        return lines_df.where(expr("line_no > header_no") & is_filled(col("line")))

    def where(self, condition: Column) -> "Extracts":
        """Filter files by a condition on the columns shared by all views."""
        return Extracts(
            self.files.where(condition),
            lambda extra_filter: self.blocks_where(condition & extra_filter),
        )

    def union(self, other: "Extracts") -> "Extracts":
        """Union these extracts with `other` by column name, allowing missing columns."""

        def blocks_where(condition: Column) -> DataFrame:
            return self.blocks_where(condition).unionByName(
                other.blocks_where(condition), allowMissingColumns=True
            )

        return Extracts(
            self.files.unionByName(other.files, allowMissingColumns=True), blocks_where
        )


def with_header_metadata(files_df: DataFrame) -> DataFrame:
    """Add `header` and `field_places` up front to avoid parsing the header for every data line."""
    indices = (
        f"int(array_position(header, '{name}')) - 1 AS {column}"
        for name, column in COLUMN_BY_HEADER.items()
    )
    files_df = files_df.withColumn("header", header_names(col("header_line")))
    return files_df.withColumn("field_places", expr(f"struct({', '.join(indices)})"))
