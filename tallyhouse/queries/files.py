"""Checks on the source files in the `extract_files` input table that can run without loading them."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import bronze, file_checks
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.inputs import read_input


def bronze_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load status of every source file and configured folder."""
    report_df = bronze.load_report(
        _read_all_files(spark, data_dir).files,
        read_input(spark, data_dir, "month_folders"),
    )
    return report_df.drop("sheet_name", "reason", "message")


def file_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each `.csv` file's header with the expected header."""
    return file_checks.header_drift(_read_all_files(spark, data_dir), "file_id")


def file_bad_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every unparseable numeric field with its file and line number."""
    return file_checks.bad_cells(_read_listed_folder_files(spark, data_dir), "file_id")


def file_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files, regardless of file name, that a load would count more than once."""
    return file_checks.duplicate_files(_read_listed_folder_files(spark, data_dir))


def bronze_union_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each column across all loadable files, unioned by name."""
    return file_checks.column_fill(_read_listed_folder_files(spark, data_dir))


def _read_all_files(spark: SparkSession, data_dir: str) -> Extracts:
    return Extracts.from_texts(read_input(spark, data_dir, "extract_files"))


def _read_listed_folder_files(spark: SparkSession, data_dir: str) -> Extracts:
    files_df = read_input(spark, data_dir, "extract_files")
    folders_df = read_input(spark, data_dir, "month_folders")
    # Text compresses so well that the input can be too small to split, yet hold enough lines to use every core.
    parallelism = spark.sparkContext.defaultParallelism
    if files_df.rdd.getNumPartitions() < parallelism:
        files_df = files_df.repartition(parallelism, "file_id")
    return Extracts.from_texts(files_df.join(folders_df, "folder_name", "left_semi"))
