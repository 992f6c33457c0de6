"""File I/O for the landing zone: `<base>/<month folder>/<one file per lab>`.

Executors list and open files directly, because Spark's scans skip names starting with `_` or `.` and treat others
as globs. Each file is split into blocks (just one for a small file) and read in two passes. The first collects block
metadata to determine the file's header and whether it can be loaded; the second reads its lines. Only metadata is
persisted or shuffled. Lines are parsed and written by the task that reads them.
"""

import os
from collections.abc import Callable, Collection, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, LocalFileSystem
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    expr,
    greatest,
    lit,
    min_by,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.functions.expressions import named_columns
from tallyhouse.functions.file_names import (
    CSV_EXTENSION,
    WORKBOOK_EXTENSION,
    extract_lab_label,
)
from tallyhouse.sources import blocks
from tallyhouse.sources.extracts import FILE_KEY, Extracts, with_header_metadata
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.sizing import cap_byte_setting

BLOCK_BYTES = 8 << 20
"""Block size for splitting files across tasks. Does not affect results."""

TASK_BYTES = 256 << 20

BATCH_BYTES = 2 << 20
"""Approximate size of Arrow batches sent to or from Python. Each worker holds several copies off-heap."""

_BLOCK_METADATA_DDL = (
    "is_archive boolean, error string, checksum bigint, line_ends bigint, filled_lines bigint, first_line string, "
    "first_no bigint"
)
_BATCH_ROWS = 1000

# Serialize the block reader with the tasks so executors don't need this package installed.
cloudpickle.register_pickle_by_value(blocks)


def create_folders_df(base: Location, folders: Collection[str]) -> DataFrame:
    """Create a DataFrame of distinct folder names in a `folder_name` column."""
    return base.spark.createDataFrame(
        pa.table({"folder_name": pa.array(sorted(set(folders)), pa.string())})
    )


def list_files(base: Location, folders: Collection[str] | None = None) -> DataFrame:
    """List files directly in `folders` (default: all) with `folder_name`, `file_name`, `source_lab`, `path`, `size`."""
    fs, root = base.for_tasks()

    def list_entries(folder: str) -> Iterable[pa.fs.FileInfo]:
        """List a directory, lazily on local filesystems because Arrow materializes the full listing."""
        if isinstance(fs, LocalFileSystem):
            return (fs.get_file_info(entry.path) for entry in os.scandir(folder))
        return fs.get_file_info(FileSelector(folder))

    def list_folder(row: dict) -> Iterator[dict]:
        try:
            for entry in list_entries(f"{root}/{row['folder_name']}"):
                if entry.type != pa.fs.FileType.Directory:
                    yield {
                        "file_name": entry.base_name,
                        "path": entry.path,
                        "size": entry.size or 0,
                    }
        except (FileNotFoundError, PermissionError):
            return

    existing = [
        name
        for name in base.names(folders_only=True)
        if folders is None or name in folders
    ]
    df = flat_map_rows(
        create_folders_df(base, existing),
        list_folder,
        "file_name string, path string, size bigint",
    )
    return df.select(
        "*",
        *named_columns(
            source_lab=extract_lab_label("file_name"), sheet_name="string(NULL)"
        ),
    )


def scan_folders(
    base: Location,
    folders: Collection[str],
    scratch: Scratch,
    block_bytes: int = BLOCK_BYTES,
) -> Extracts:
    """Scan all folders, opening only `.csv` and `.xlsx` files in `folders`. Other files are marked unreadable."""
    return read_files(
        base,
        list_files(base),
        scratch,
        col("folder_name").isin(list(folders)),
        block_bytes,
    )


def read_files(
    base: Location,
    files_df: DataFrame,
    scratch: Scratch,
    predicate: Column | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> Extracts:
    """Scan block metadata for files matching `predicate` in a `list_files` listing of `base`, preserving extra columns.

    Read failures are reported in `error`, and workbooks are flagged with `is_archive`.
    """
    fs, _ = base.for_tasks()
    name = col("file_name")
    parallelism = base.spark.sparkContext.defaultParallelism
    should_open = (name.endswith(CSV_EXTENSION) | name.endswith(WORKBOOK_EXTENSION)) & (
        True if predicate is None else predicate
    )
    offsets_expr = (
        f"explode(sequence(0L, if(is_opened, greatest(size - 1, 0), 0), {block_bytes}))"
    )
    ranges_df = files_df.withColumn("is_opened", should_open).select(
        "*", *named_columns(start=offsets_expr)
    )
    ranges_df = ranges_df.select(
        "*",
        *named_columns(
            block="start",
            stop=f"start + {block_bytes}",
            may_be_archive=name.endswith(WORKBOOK_EXTENSION),
        ),
    )
    # These rows are small but expensive to process, so fix the partition count to prevent AQE coalescing.
    metadata_df = flat_map_rows(
        ranges_df.repartition(parallelism, "path", "block"),
        lambda block: [
            blocks.scan_block_metadata(fs, block) if block["is_opened"] else {}
        ],
        _BLOCK_METADATA_DDL,
    )
    metrics = Observation()
    metadata_df = scratch.keep(
        _add_file_metadata(metadata_df, files_df.columns).observe(
            metrics, *named_columns(size="sum(stop - start)")
        )
    )
    task_count = max(parallelism, (metrics.get["size"] or 0) // TASK_BYTES)

    def blocks_where(condition: Column) -> DataFrame:
        blocks_df = (
            with_header_metadata(metadata_df)
            .where(condition & col("is_readable"))
            .select(*metadata_df.columns)
        )
        # Range partitioning limits each task to a few folders, so it writes to few output partitions.
        blocks_df = blocks_df.repartitionByRange(task_count, "path", "block")
        return with_header_metadata(
            flat_map_rows(
                blocks_df,
                lambda block: [{"text": blocks.text(fs, block)}],
                "text string",
            )
        )

    return Extracts(with_header_metadata(metadata_df.where("block = 0")), blocks_where)


def save_files(
    files_df: DataFrame, base: Location, name_col: str = "file_name"
) -> DataFrame:
    """Write each row's `content` to `<base>/<folder_name>/<name_col>` on the executors when the result is evaluated.

    Returns the remaining columns plus `path` and `size`. Each file is written to a temporary path and then renamed,
    so a failed or retried task never leaves a partial file at the destination.
    """
    base.make_folder()
    fs, root = base.for_tasks()

    def save_file(row: dict) -> Iterator[dict]:
        temp_path = f"{root}/.saving-{TaskContext.get().taskAttemptId()}"
        folder = f"{root}/{row['folder_name']}"
        with fs.open_output_stream(temp_path, compression=None) as stream:
            stream.write(row["content"])
        fs.create_dir(folder)
        fs.move(temp_path, f"{folder}/{row[name_col]}")
        yield {
            "path": f"{folder}/{row[name_col]}",
            "size": len(row["content"]),
            "content": None,
        }

    files_df = files_df.withColumn("content", col("content").cast("binary"))
    return flat_map_rows(files_df, save_file, "path string, size bigint").drop(
        "content"
    )


def flat_map_rows(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], new_columns_ddl: str
) -> DataFrame:
    """Emit one row per result of `func`, which sets the columns in `new_columns_ddl` and may overwrite others."""
    cap_byte_setting(
        df.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES
    )
    schema = StructType([*df.schema, *StructType.fromDDL(new_columns_ddl)]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            row | result
            for batch in batches
            for row in batch.to_pylist()
            for result in func(row)
        )
        while True:
            buffer, buffer_size = [], 0
            for result in islice(results, _BATCH_ROWS):
                buffer.append(result)
                buffer_size += sum(
                    len(value)
                    for value in result.values()
                    if isinstance(value, bytes | str)
                )
                if buffer_size >= BATCH_BYTES:
                    break
            if not buffer:
                return
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_batches, schema)


def _add_file_metadata(
    metadata_df: DataFrame, passthrough_cols: list[str]
) -> DataFrame:
    """Add each block's line offset and the file-level metadata aggregated over all blocks of its file."""
    file_window = Window.partitionBy(*FILE_KEY, "path")
    cumulative_newlines = F.sum("line_ends").over(file_window.orderBy("block"))
    metadata_df = metadata_df.withColumn(
        "lines_before", cumulative_newlines - col("line_ends")
    )
    is_readable = bool_and(expr("is_opened AND error IS NULL")).over(file_window)
    first_line_no = expr("lines_before + first_no")
    file_cols = named_columns(
        is_readable=is_readable,
        is_archive=bool_or(expr("is_archive IS TRUE")).over(file_window),
        error=min_by("error", expr("nvl2(error, block, NULL)")).over(file_window),
        header_no=when(is_readable, F.min(first_line_no).over(file_window)),
        header_line=when(
            is_readable, min_by("first_line", first_line_no).over(file_window)
        ),
        row_count=greatest(F.sum("filled_lines").over(file_window) - 1, lit(0)),
    )
    return metadata_df.select(
        *passthrough_cols,
        "block",
        "start",
        "stop",
        "checksum",
        "lines_before",
        *file_cols,
    )
