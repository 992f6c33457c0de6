"""Bronze layer: data lines from all files, parsed into a common typed schema and tagged with source metadata."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    arrays_overlap,
    col,
    explode,
    expr,
    get,
    inline,
    isnull,
    lit,
    nullif,
    split,
    struct,
    when,
)

from tallyhouse.functions.delimited import split_fields
from tallyhouse.functions.expressions import named_columns
from tallyhouse.functions.file_names import CSV_EXTENSION, WORKBOOK_EXTENSION
from tallyhouse.functions.numbers import parse_number
from tallyhouse.schema import (
    BRONZE,
    COLUMN_BY_HEADER,
    EXTRACT,
    FIGURES,
    LOAD_REPORT,
    quote_identifier,
)
from tallyhouse.sources.extracts import FILE_KEY, Extracts

_EXTRA_PREFIX = "extra_"


def expected_headers() -> Column:
    """Return an array of the 15 expected header names, in lowercase and in standard order."""
    return split(lit(",".join(COLUMN_BY_HEADER)), ",")


def has_repeated_names() -> Column:
    """Check whether a file's header contains duplicate non-empty names."""
    return expr(
        "size(array_remove(header, '')) > size(array_except(header, array('')))"
    )


def has_usable_header() -> Column:
    """Check whether a header has at least one extract column and no duplicate names."""
    return (
        arrays_overlap("header", expected_headers()) & ~has_repeated_names()
    ).eqNullSafe(True)


def is_csv(*, converted: bool = False) -> Column:
    """Check whether a file has the `.csv` extension. If `converted` is set, `.xlsx` is also accepted."""
    file_name = col("file_name")
    return file_name.endswith(CSV_EXTENSION) | (
        file_name.endswith(WORKBOOK_EXTENSION) & converted
    )


def filter_loadable(extracts: Extracts, *, converted: bool = False) -> Extracts:
    """Keep the files with a supported extension and a usable header."""
    return extracts.where(is_csv(converted=converted) & has_usable_header())


def parse_text_fields(
    lines: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Return `passthrough_columns` and the 15 extract columns as strings, mapped by each file's header.

    Missing columns and missing or empty fields become null; extra fields are dropped.
    """
    field_exprs = (
        f"nullif(get(fields, field_places.{name}), '') AS {name}" for name in EXTRACT
    )
    return lines.withColumn("fields", split_fields(col("line"))).selectExpr(
        *passthrough_columns, *field_exprs
    )


def parse_typed_fields(
    lines: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Apply `parse_text_fields` and cast the numeric columns. Unparseable values become null."""
    return parse_text_fields(lines, passthrough_columns).withColumns(
        {name: parse_number(name, dtype) for name, dtype in FIGURES.items()}
    )


def bronze_rows(extracts: Extracts, *, converted: bool = False) -> DataFrame:
    """Return one bronze row per data line of the loadable files, appending a column for each unknown header."""
    loadable = filter_loadable(extracts, converted=converted)
    unknown_headers = (
        loadable.files.select(explode(array_except("header", expected_headers())))
        .distinct()
        .collect()
    )
    parsed = parse_typed_fields(
        loadable.lines,
        ["source_lab", "folder_name AS source_month", "header", "fields"],
    )
    return parsed.select(
        *BRONZE, *(_unknown_column(name) for (name,) in sorted(unknown_headers) if name)
    )


def unpivot_unknown_fields(
    bronze: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Unpivot the non-null values of unknown columns to `column_name` and `column_value`, with `passthrough_columns`."""
    unknown_columns = [
        name
        for name in bronze.columns
        if name not in BRONZE and not name.startswith("_")
    ]
    fields = [
        struct(
            lit(name.removeprefix(_EXTRA_PREFIX)),
            col(quote_identifier(name)).alias("col2"),
        )
        for name in unknown_columns
    ]
    fields = array(*fields).cast(
        "array<struct<column_name: string, column_value: string>>"
    )
    return bronze.select(*passthrough_columns, inline(fields)).where(
        "column_value IS NOT NULL"
    )


def file_outcomes(
    files: DataFrame, folders: DataFrame, *, converted: bool = False
) -> DataFrame:
    """Return the status of each file, or each sheet of a converted workbook, for a load of `folders`.

    The status is the first match among `unlisted_folder`, `not_csv`, `unreadable`, `bad_header` and `loaded`.
    Row and column counts are set only for loaded files, and `reason` and `message` only for failed files.
    """
    status = (
        when(isnull("is_listed"), "unlisted_folder")
        .when(~is_csv(converted=converted), "not_csv")
        .when(~col("is_readable"), "unreadable")
        .when(~has_usable_header(), "bad_header")
        .otherwise("loaded")
    )
    detail_columns = named_columns(
        row_count="CASE WHEN status = 'loaded' THEN row_count END",
        column_count="CASE WHEN status = 'loaded' THEN size(header) END",
        failure=when(col("status").isin("unreadable", "bad_header"), _failure_reason()),
    )
    listed_folders = folders.selectExpr("folder_name", "true AS is_listed")
    outcomes = files.join(listed_folders, "folder_name", "left").withColumn(
        "status", status
    )
    outcomes = outcomes.select(
        *FILE_KEY, "sheet_name", "source_lab", "status", *detail_columns
    ).select("*", "failure.*")
    if converted:
        # A large file is converted into multiple part files, so sum their row counts.
        outcomes = outcomes.groupBy(*sorted(LOAD_REPORT.keys() - {"row_count"})).agg(
            *named_columns(row_count="sum(row_count)")
        )
    return outcomes.select(*LOAD_REPORT)


def load_report(
    files: DataFrame, folders: DataFrame, *, converted: bool = False
) -> DataFrame:
    """Return `file_outcomes` plus a `missing_folder` row for each of `folders` that contains no files."""
    missing_folders = folders.join(
        files.select("folder_name").distinct(), "folder_name", "left_anti"
    )
    failure_columns = named_columns(
        status="'missing_folder'",
        reason="'missing_folder'",
        message="'no file was found in this folder'",
    )
    outcomes = file_outcomes(files, folders, converted=converted)
    return outcomes.unionByName(
        missing_folders.select("folder_name", *failure_columns),
        allowMissingColumns=True,
    )


def _failure_reason() -> Column:
    def build_failure(reason: str, message_sql: str) -> Column:
        return struct(*named_columns(reason=f"'{reason}'", message=message_sql))

    duplicate_names_sql = "filter(header, (name, place) -> name != '' AND array_position(header, name) <= place)"
    return (
        when(col("is_archive"), build_failure("damaged_workbook", "error"))
        .when(
            ~col("is_readable"),
            build_failure("unreadable", "coalesce(error, 'the content is missing')"),
        )
        .when(isnull("header_line"), build_failure("empty", "'there is no header'"))
        .when(
            ~arrays_overlap("header", expected_headers()),
            build_failure(
                "no_known_header",
                "'no expected name is in the header: ' || left(header_line, 200)",
            ),
        )
        .otherwise(
            build_failure(
                "repeated_header",
                f"'the header repeats: ' || array_join({duplicate_names_sql}, ', ')",
            )
        )
    )


def _unknown_column(name: str) -> Column:
    """Return the field for header `name`, prefixing the alias if it could collide with a bronze or internal column."""
    field = get("fields", array_position("header", name).cast("int") - 1)
    needs_prefix = name in BRONZE or name.startswith(("_", _EXTRA_PREFIX))
    return nullif(field, lit("")).alias(_EXTRA_PREFIX + name if needs_prefix else name)
