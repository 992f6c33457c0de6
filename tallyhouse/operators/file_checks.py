"""Data quality checks on delivered files, reporting issues for labs to correct."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_intersect,
    array_remove,
    col,
    isnotnull,
    sort_array,
    transform,
    when,
)

from tallyhouse.functions.delimited import split_fields
from tallyhouse.functions.expressions import named_columns
from tallyhouse.functions.numbers import parse_number
from tallyhouse.operators.bronze import (
    expected_headers,
    has_repeated_names,
    is_csv,
    filter_loadable,
    parse_text_fields,
    parse_typed_fields,
)
from tallyhouse.operators.joins import join_lookup
from tallyhouse.schema import EXTRACT, FIGURES
from tallyhouse.sources.extracts import FILE_KEY, Extracts
from tallyhouse.sources.scratch import checkpoint_rows


def header_drift(extracts: Extracts, *file_key: str) -> DataFrame:
    """List missing and extra columns, and flag duplicate or reordered ones, for each `.csv` file with a header."""
    expected = expected_headers()
    return extracts.files.where(is_csv() & isnotnull("header_line")).select(
        *file_key,
        *named_columns(
            missing_columns=sort_array(array_except(expected, "header")),
            extra_columns=sort_array(
                array_except(array_remove("header", ""), expected)
            ),
            has_repeats=has_repeated_names(),
            # array_intersect preserves the order of its first argument.
            is_reordered=array_intersect("header", expected)
            != array_intersect(expected, "header"),
        ),
    )


def bad_cells(extracts: Extracts, *file_key: str) -> DataFrame:
    """Return the line number and raw value of each non-empty numeric field that fails to parse and loads as null."""
    line_key = [*file_key, "line_no"]
    cells = parse_text_fields(filter_loadable(extracts).lines, line_key).unpivot(
        line_key, list(FIGURES), "column_name", "raw_value"
    )
    is_integer_column = col("column_name").isin(
        [name for name, dtype in FIGURES.items() if dtype == "bigint"]
    )
    is_invalid = when(
        is_integer_column, parse_number("raw_value", "bigint").isNull()
    ).otherwise(parse_number("raw_value", "double").isNull())
    return cells.where(isnotnull("raw_value") & is_invalid)


def column_fill(extracts: Extracts) -> DataFrame:
    """Profile completeness per header name: its file count and its filled and empty rows across all loadable files.

    Lines with the same header and the same pattern of empty fields are pre-aggregated before exploding by column.
    """
    loadable = filter_loadable(extracts)
    is_filled = transform(split_fields(col("line")), lambda field: field != "")
    fill_patterns = checkpoint_rows(
        loadable.lines.select("header", is_filled.alias("is_filled"))
        .unionByName(loadable.files.select("header"), allowMissingColumns=True)
        .groupBy("header", "is_filled")
        .agg(
            *named_columns(
                files="count_if(is_filled IS NULL)", lines="count(is_filled)"
            )
        )
    )
    total_rows = fill_patterns.agg(F.sum("lines")).scalar()
    return (
        fill_patterns.selectExpr("*", "posexplode(header) AS (place, column_name)")
        .where("column_name != ''")
        .groupBy("column_name")
        .agg(
            *named_columns(
                file_count="sum(files)",
                filled_rows="sum(if(get(is_filled, place), lines, 0))",
            )
        )
        .select(
            "column_name",
            array_contains(expected_headers(), col("column_name")).alias("is_expected"),
            "file_count",
            "filled_rows",
            (total_rows - col("filled_rows")).alias("empty_rows"),
        )
    )


def duplicate_files(extracts: Extracts) -> DataFrame:
    """Find loadable files that would be double-counted because they have identical rows, in any order or layout.

    Files must have `file_id` and `arrived_at`; `first_file_id` identifies the earliest copy. Each file is
    fingerprinted with two sums of its row hashes, so only one small row per file is shuffled.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs_sql = ", ".join(f"{name} IS NULL, {name}" for name in EXTRACT)
    checksums_sql = ", ".join(
        f"sum(CAST(xxhash64({seed}, {hash_inputs_sql}) AS decimal(20, 0)))"
        for seed in (1, 2)
    )
    file_columns = ["file_id", *FILE_KEY, "arrived_at"]
    files = parse_typed_fields(filter_loadable(extracts).lines, file_columns).groupBy(
        *file_columns
    )
    files = checkpoint_rows(
        files.agg(
            *named_columns(row_count="count(*)", content=f"struct({checksums_sql})")
        )
    )
    content_groups = files.groupBy("content").agg(
        *named_columns(
            first_file_id="min_by(file_id, struct(arrived_at, file_id))",
            copies="count(*)",
        )
    )
    return join_lookup(files, content_groups.where("copies > 1"), "content").drop(
        "content", "arrived_at"
    )
