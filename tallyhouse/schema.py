"""Schemas for the extracts and the bronze, silver and gold tables."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

Schema = dict[str, str]
"""Ordered mapping of column names to Spark SQL types."""


class ExtractField(NamedTuple):
    column: str
    header: str
    type: str


# Extract fields in their default order: table column, file header, data type.
EXTRACT_FIELDS = (
    ExtractField("entity", "Entity", "string"),
    ExtractField("report_month", "Month", "string"),
    ExtractField("item_path", "ItemPath", "string"),
    ExtractField("report_name", "ReportName", "string"),
    ExtractField("user_name", "UserName", "string"),
    ExtractField("user_exec_count", "UserExecCount", "bigint"),
    ExtractField("nb_executions", "NbExecutions", "bigint"),
    ExtractField("avg_total_duration_sec", "Avg_TotalDuration_Sec", "double"),
    ExtractField("max_total_duration_sec", "Max_TotalDuration_Sec", "double"),
    ExtractField("p95_total_duration_sec", "P95_TotalDuration_Sec", "double"),
    ExtractField("avg_data_retrieval_sec", "Avg_DataRetrieval_Sec", "double"),
    ExtractField("avg_processing_sec", "Avg_Processing_Sec", "double"),
    ExtractField("avg_rendering_sec", "Avg_Rendering_Sec", "double"),
    ExtractField("avg_row_count", "Avg_RowCount", "bigint"),
    ExtractField("avg_byte_count", "Avg_ByteCount", "bigint"),
)

COLUMN_BY_HEADER = {field.header.lower(): field.column for field in EXTRACT_FIELDS}
"""Keys are lowercased because header matching is case-insensitive."""

EXTRACT: Schema = {field.column: field.type for field in EXTRACT_FIELDS}
FIGURES: Schema = {
    name: data_type for name, data_type in EXTRACT.items() if data_type != "string"
}

BRONZE: Schema = {**EXTRACT, "source_lab": "string", "source_month": "string"}

DELIVERY: Schema = {
    "delivery_id": "bigint",
    "line_no": "int",
    "delivered_at": "timestamp",
}
RESENDS: Schema = {**DELIVERY, **BRONZE}

SILVER: Schema = {
    "entity": "string",
    "report_month": "string",
    "report_name": "string",
    "item_path": "string",
    "user_name_raw": "string",
    "user_name_clean": "string",
    "user_domain": "string",
    "is_system_account": "boolean",
    **FIGURES,
    "source_lab": "string",
}

GOLD_KEYS: Schema = {
    "entity": "string",
    "report_month": "string",
    "report_name": "string",
    "item_path": "string",
    "user_name_clean": "string",
    "user_name_raw": "string",
    "user_domain": "string",
    "is_system_account": "boolean",
}
GOLD_MEASURES: Schema = {
    "total_executions": "bigint",
    "avg_duration_sec": "double",
    "max_duration_sec": "double",
    "p95_duration_sec": "double",
    "avg_data_retrieval_sec": "double",
    "avg_processing_sec": "double",
    "avg_rendering_sec": "double",
    "avg_row_count": "double",
    "avg_byte_count": "double",
}
GOLD: Schema = {**GOLD_KEYS, **GOLD_MEASURES}

GOLD_GRAIN = ("entity", "report_month", "report_name", "item_path", "user_name_raw")
"""Columns that uniquely identify a gold row. The other three keys are derived from `user_name_raw`."""

LOAD_REPORT: Schema = {
    "folder_name": "string",
    "file_name": "string",
    "source_lab": "string",
    "status": "string",
    "row_count": "bigint",
    "column_count": "int",
    "sheet_name": "string",
    "reason": "string",
    "message": "string",
}

HEADER_STYLE_NAMES = {field.column: field.header for field in EXTRACT_FIELDS} | {
    "user_name_raw": "UserName_Raw",
    "user_name_clean": "UserName_Clean",
    "user_domain": "Domain",
    "is_system_account": "IsSystemAccount",
    "source_lab": "_source_lab",
    "source_month": "_source_month",
}
"""Column aliases for SQL that follows the naming convention of the extract headers."""


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Raise a single error listing all required columns missing from `df`, if any."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(f"required columns are missing: {', '.join(missing)}")


def quote_identifier(name: str) -> str:
    """Quote and escape a column name for use in Spark SQL."""
    return f"`{name.replace('`', '``')}`"


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
