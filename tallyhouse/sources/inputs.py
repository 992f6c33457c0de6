"""Readers for the input tables, each stored as `<name>.parquet` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schema import BRONZE, RESENDS, Schema, to_ddl
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.sizing import tune_task_sizes

INPUT_SCHEMAS: dict[str, Schema] = {
    "exec_stats": BRONZE,
    "exec_reload": BRONZE,
    "exec_resends": RESENDS,
    "extract_files": {
        "file_id": "bigint",
        "folder_name": "string",
        "file_name": "string",
        "arrived_at": "timestamp",
        "file_text": "string",
    },
    "extract_workbooks": {
        "file_id": "bigint",
        "folder_name": "string",
        "file_name": "string",
        "arrived_at": "timestamp",
        "file_bytes": "binary",
    },
    "month_folders": {"folder_name": "string", "period_start": "date"},
    "lab_roster": {
        "entity": "string",
        "file_label": "string",
        "reporting_since": "date",
    },
    "dashboard_filters": {
        "filter_id": "bigint",
        "entities": "array<string>",
        "report_names": "array<string>",
        "user_names": "array<string>",
    },
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(to_ddl(INPUT_SCHEMAS[name])).parquet(
        _tune_tasks_and_get_path(spark, data_dir, name)
    )


def read_input_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read an input table with its inferred schema, for jobs that must detect missing columns."""
    return spark.read.parquet(_tune_tasks_and_get_path(spark, data_dir, name))


def _tune_tasks_and_get_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Tune the session's task sizes for the table and return its path."""
    path = f"{data_dir}/{name}.parquet"
    tune_task_sizes(spark, Location(spark, path).size())
    return path
