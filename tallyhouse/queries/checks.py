"""Data quality checks on the ingested rows."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import quality, redelivery, silver
from tallyhouse.queries.layers import read_bronze, compute_gold, compute_silver
from tallyhouse.sources.inputs import read_input


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, columns and executions in each layer to check for data loss."""
    return quality.compute_layer_counts(
        read_bronze(spark, data_dir),
        compute_silver(spark, data_dir),
        compute_gold(spark, data_dir),
    )


def bronze_sanity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze rows by folder and lab, with subtotals per folder."""
    return quality.count_bronze_rows(read_bronze(spark, data_dir))


def silver_sanity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver rows by lab and account type, with subtotals per lab and per account type."""
    return quality.count_silver_rows(compute_silver(spark, data_dir))


def month_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw month value with its normalised form."""
    return quality.audit_month_formats(read_bronze(spark, data_dir))


def account_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw account name with its derived domain, login and system account flag."""
    return quality.audit_account_formats(compute_silver(spark, data_dir, "user_name"))


def domain_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the size and usage of each account domain."""
    return quality.domain_usage(compute_silver(spark, data_dir))


def silver_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct silver rows with their occurrence counts."""
    return silver.deduplicate_with_counts(compute_silver(spark, data_dir))


def silver_distinct_preview(
    spark: SparkSession, data_dir: str, count: int = 25
) -> DataFrame:
    """Return the first `count` distinct silver rows, sorted in column order, to preview a load."""
    return silver.get_first_distinct_rows(compute_silver(spark, data_dir), count)


def silver_latest_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the silver rows, keeping only the latest folder for each lab-month."""
    folders_df = read_input(spark, data_dir, "month_folders")
    return silver.deduplicate_by_latest_folder(
        compute_silver(spark, data_dir, "source_month"), folders_df
    )


def reconcile_executions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile per-account execution counts with the reported total for each lab, month and path."""
    return quality.reconcile_executions(compute_silver(spark, data_dir))


def source_lab_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the lab in each file name with the lab in the file's rows."""
    return quality.source_lab_audit(
        read_bronze(spark, data_dir), read_input(spark, data_dir, "lab_roster")
    )


def lab_submission_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each expected extract as on time, late or missing."""
    roster_df = read_input(spark, data_dir, "lab_roster")
    folders_df = read_input(spark, data_dir, "month_folders")
    return quality.get_submission_status(
        compute_silver(spark, data_dir, "source_month"), roster_df, folders_df
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each extract column per folder: null count, distinct count and value range."""
    return quality.column_profile(read_bronze(spark, data_dir))


def reload_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lab-months whose metrics would change if `exec_reload` were loaded."""
    return redelivery.compute_restatement(
        read_bronze(spark, data_dir), read_input(spark, data_dir, "exec_reload")
    )
