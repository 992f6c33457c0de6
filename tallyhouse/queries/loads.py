"""Trial runs of the warehouse jobs: each builds a temporary warehouse from the input tables and reads it back."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.quality import compute_layer_counts_by_lab
from tallyhouse.operators.redelivery import get_latest_deliveries, compute_gold_changes
from tallyhouse.plans.dashboard import publish_dashboard
from tallyhouse.plans.incremental import (
    apply_resends,
    merge_changes,
    replace_files,
    replace_folders,
)
from tallyhouse.plans.refresh import build_gold, build_silver, refresh_from_rows
from tallyhouse.plans.validation import quarantine_table, validate_silver
from tallyhouse.queries.layers import read_bronze, compute_silver
from tallyhouse.sources.inputs import read_input, read_input_with_inferred_schema
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import LAB_BUCKETS, Warehouse


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the silver table, with normalised months, parsed accounts and the system account flag."""
    warehouse = Warehouse.temporary(spark)
    build_silver(
        warehouse, read_input_with_inferred_schema(spark, data_dir, "exec_stats")
    )
    return warehouse.silver.read()


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the gold table, aggregated from the stored silver table."""
    warehouse = Warehouse.temporary(spark)
    build_silver(
        warehouse, read_input_with_inferred_schema(spark, data_dir, "exec_stats")
    )
    build_gold(warehouse, warehouse.silver.read())
    return warehouse.gold.read()


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the quarantine table: silver rows that fail validation, with their rejection reasons."""
    warehouse = Warehouse.temporary(spark)
    validate_silver(warehouse, compute_silver(spark, data_dir))
    return quarantine_table(warehouse).read()


def bronze_month_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze table after overwriting the folder partitions present in `exec_reload`."""
    warehouse = Warehouse.temporary(spark)
    warehouse.bronze.overwrite(read_bronze(spark, data_dir))
    warehouse.bronze.replace_partitions(read_input(spark, data_dir, "exec_reload"))
    return warehouse.bronze.read()


def bronze_resend_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze table after upserting the latest files from `exec_resends`."""
    warehouse = Warehouse.temporary(spark, LAB_BUCKETS)
    warehouse.bronze.overwrite(read_bronze(spark, data_dir))
    with Scratch(spark) as scratch:
        latest_df = scratch.keep(
            get_latest_deliveries(read_input(spark, data_dir, "exec_resends"))
        )
        replace_files(warehouse.bronze, latest_df)
    return warehouse.bronze.read()


def gold_resend_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the inserts, updates and deletes derived from `exec_resends` into gold, and return those changes."""
    warehouse = Warehouse.temporary(spark, LAB_BUCKETS)
    scratch = Scratch(spark)
    build_gold(warehouse, compute_silver(spark, data_dir))
    latest_df = scratch.keep(
        get_latest_deliveries(read_input(spark, data_dir, "exec_resends"))
    )
    changes_df = scratch.keep(
        compute_gold_changes(
            read_bronze(spark, data_dir), warehouse.gold.read(), latest_df, scratch
        )
    )
    merge_changes(warehouse.gold, changes_df)
    return changes_df


def medallion_new_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold table after applying `exec_reload` to all layers, rebuilding only the affected months."""
    warehouse = Warehouse.temporary(spark, LAB_BUCKETS)
    refresh_from_rows(warehouse, read_bronze(spark, data_dir))
    replace_folders(warehouse, read_input(spark, data_dir, "exec_reload"))
    return warehouse.gold.read()


def medallion_resend_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold table after applying the latest files from `exec_resends` to all layers."""
    warehouse = Warehouse.temporary(spark, LAB_BUCKETS)
    refresh_from_rows(warehouse, read_bronze(spark, data_dir))
    apply_resends(warehouse, read_input(spark, data_dir, "exec_resends"))
    return warehouse.gold.read()


def medallion_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run after silver, resume it, and return each layer's row and execution counts per lab."""
    warehouse = Warehouse.temporary(spark)
    refresh_from_rows(
        warehouse, read_bronze(spark, data_dir), run_id="monthly", stop_after="silver"
    )
    refresh_from_rows(warehouse, read_bronze(spark, data_dir), run_id="monthly")
    return compute_layer_counts_by_lab(
        warehouse.bronze.read(), warehouse.silver.read(), warehouse.gold.read()
    )


def dashboard_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all dashboard datasets from one gold table and return their row and execution counts."""
    warehouse = Warehouse.temporary(spark)
    build_gold(warehouse, compute_silver(spark, data_dir))
    return publish_dashboard(warehouse)
