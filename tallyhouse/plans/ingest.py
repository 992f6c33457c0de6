"""Ingest the monthly landing folders into the bronze table."""

import logging
from collections.abc import Callable, Collection
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.functions.expressions import named_columns
from tallyhouse.operators.bronze import bronze_rows, load_report
from tallyhouse.operators.repair import (
    build_copy_name,
    add_source_lab,
    detect_repair_type,
    repair_extracts,
)
from tallyhouse.sources.blocks import FILE_CHANGED_MESSAGE
from tallyhouse.sources.extracts import FILE_KEY, Extracts
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.landing import (
    create_folders_df,
    read_files,
    save_files,
    scan_folders,
)
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.workbooks import convert_sheets_to_csv

log = logging.getLogger(__name__)

MAX_ATTEMPTS = 3

_Result = TypeVar("_Result")


class NoLoadableFilesError(RuntimeError):
    """Raised when the given folders contain no loadable files."""


def prepare_files(
    extracts: Extracts, landing: Location, prepared: Location, scratch: Scratch
) -> Extracts:
    """Write CSV copies of workbooks and malformed exports to the new folder `prepared`.

    Return the copies, read back under the source file names. The source files are not modified. Use only the
    returned copies: a corrupt workbook can leave partial output in the folder.
    """
    if prepared.names():
        raise ValueError(f"{prepared.path} is not empty")
    sheets_df = convert_sheets_to_csv(
        extracts.files.where("is_archive"), landing
    ).withColumn("repair", lit("workbook"))
    copies_df = (
        repair_extracts(extracts)
        .unionByName(sheets_df, allowMissingColumns=True)
        .withColumn("copy", build_copy_name())
    )
    prepared_extracts = read_files(
        prepared, add_source_lab(save_files(copies_df, prepared, "copy")), scratch
    )
    status_exprs = {
        "is_readable": "is_readable AND fault IS NULL",
        "is_archive": "is_damaged IS TRUE",
    }
    status_exprs["error"] = "coalesce(fault, error)"
    return Extracts(
        prepared_extracts.files.withColumns(
            {name: F.expr(expr) for name, expr in status_exprs.items()}
        ),
        prepared_extracts.blocks_where,
    )


def inspect_folders(
    warehouse: Warehouse,
    base: str,
    folders: Collection[str],
    scratch: Scratch,
    *,
    repair: bool,
) -> tuple[Extracts, list[str]]:
    """Write the load report for `folders`. Return their extracts and the folders with at least one loadable file.

    A bad file or missing folder does not block the others. With `repair`, workbooks and malformed exports are read
    from temporary copies, which exist for the lifetime of `scratch`.
    """
    landing = Location(warehouse.spark, base)
    extracts = scan_folders(landing, folders, scratch)
    if repair:
        passthrough_extracts = extracts.where(
            detect_repair_type().isNull() & ~col("is_archive")
        )
        extracts = passthrough_extracts.union(
            prepare_files(extracts, landing, scratch / "prepared", scratch)
        )

    observation = Observation()
    metrics = named_columns(
        loaded="collect_set(if(status = 'loaded', folder_name, NULL))",
        failures="count(reason)",
    )
    report_df = load_report(
        extracts.files, create_folders_df(landing, folders), converted=repair
    )
    warehouse.load_report.overwrite(report_df.observe(observation, *metrics))
    if observation.get["failures"]:
        log.warning(
            "%d files or folders failed; see %s",
            observation.get["failures"],
            warehouse.load_report.location.path,
        )
    return extracts, observation.get["loaded"]


def load_folders(
    warehouse: Warehouse,
    base: str,
    folders: Collection[str],
    write_fn: Callable[[DataFrame, list[str]], _Result],
    *,
    repair: bool,
) -> _Result:
    """Call `write_fn` with the bronze rows from `folders`, including unknown columns, and the loaded folder names."""

    def load(scratch: Scratch) -> _Result:
        extracts, loaded_folders = inspect_folders(
            warehouse, base, folders, scratch, repair=repair
        )
        return write_fn(bronze_rows(extracts, converted=repair), loaded_folders)

    return retry_on_file_change(warehouse, load)


def retry_on_file_change(
    warehouse: Warehouse, load_fn: Callable[[Scratch], _Result]
) -> _Result:
    """Run `load_fn`, retrying if a file changes mid-load, so the load report always matches the rows written."""
    for attempts_left in reversed(range(MAX_ATTEMPTS)):
        try:
            with Scratch(warehouse.spark) as scratch:
                return load_fn(scratch)
        except (PySparkException, Py4JJavaError) as error:
            if not attempts_left or FILE_CHANGED_MESSAGE not in str(error):
                raise
            log.warning("%s; starting over", FILE_CHANGED_MESSAGE)


def load_bronze(
    warehouse: Warehouse, base: str, folders: Collection[str], *, repair: bool = False
) -> int:
    """Overwrite the whole bronze table from `folders` and return its row count. A failed read leaves it unchanged."""

    def overwrite(df: DataFrame, loaded_folders: list[str]) -> int:
        if not loaded_folders:
            raise NoLoadableFilesError(
                f"no file under {base} can be loaded; see {warehouse.load_report.location.path}"
            )
        return warehouse.bronze.overwrite(df)

    return load_folders(warehouse, base, folders, overwrite, repair=repair)


def get_load_failures(warehouse: Warehouse) -> DataFrame:
    """Return each failed file, sheet and folder from the stored load report, with its reason and message."""
    return (
        warehouse.load_report.read()
        .where("reason IS NOT NULL")
        .select(*FILE_KEY, "sheet_name", "reason", "message")
    )
