"""Convert each sheet of the delivered Excel workbooks to CSV on the executors."""

import csv
import io
import re
from collections.abc import Iterable, Iterator
from itertools import chain, islice

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tallyhouse.sources import xlsx
from tallyhouse.sources.extracts import FILE_KEY
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.landing import flat_map_rows

LINES_PER_PART = 50_000
"""Sheets are emitted in chunks of this many lines, so no task holds an entire large sheet in memory."""

_LINE_BREAKS = re.compile(r"[\r\n]+")

# Pickle the reader module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(xlsx)


def convert_sheets_to_csv(
    workbooks: DataFrame, base_dir: Location, lines_per_part: int = LINES_PER_PART
) -> DataFrame:
    """Convert workbooks under `base_dir` to CSV chunks: file key, `sheet_name`, `header_line`, `part` and `content`.

    Every chunk includes the header, and an empty sheet yields one empty chunk. ZIP archives aren't splittable, so each
    workbook is converted by a single task; Excel limits a sheet to about a million rows. A failed workbook emits a
    final row with the error in `fault`, and `is_damaged` distinguishes corruption from an I/O error. Other workbooks
    are still processed.
    """
    filesystem, _ = base_dir.for_tasks()

    def to_csv(rows: Iterable[list[str]]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerows(
            [_LINE_BREAKS.sub(" ", value) for value in row] for row in rows
        )
        return buffer.getvalue()

    def iter_chunks(rows: Iterator[list[str]]) -> Iterator[dict]:
        header = to_csv(islice(rows, 1))
        chunks = iter(lambda: to_csv(islice(rows, lines_per_part)), "")
        for index, chunk in enumerate(chain([next(chunks, "")], chunks)):
            yield {
                "header_line": header.removesuffix("\r\n"),
                "part": index,
                "content": header + chunk,
            }

    def convert_workbook(file_info: dict) -> Iterator[dict]:
        try:
            with filesystem.open_input_file(file_info["path"]) as file:
                workbook = xlsx.Workbook(file)
                for sheet in workbook.sheets:
                    yield from (
                        {"sheet_name": sheet, **chunk}
                        for chunk in iter_chunks(workbook.rows(sheet))
                    )
        except (OSError, *xlsx.CORRUPT_WORKBOOK_ERRORS) as error:
            error_message = f"{type(error).__name__}: {error}"
            yield {
                "content": "",
                "fault": error_message,
                "is_damaged": not isinstance(error, OSError),
            }

    files_df = workbooks.select(*FILE_KEY, "path").repartition(
        base_dir.spark.sparkContext.defaultParallelism, "path"
    )
    extra_ddl = "sheet_name string, header_line string, part bigint, content string, fault string, is_damaged boolean"
    return flat_map_rows(files_df, convert_workbook, extra_ddl).drop("path")
