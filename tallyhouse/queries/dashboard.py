"""Queries for the dashboard datasets and filters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tallyhouse.operators import filters, gold, kpis
from tallyhouse.queries.layers import (
    compute_executions,
    compute_gold,
    compute_gold_for_keys,
)
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.scratch import Scratch


def kpi_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with counts of executions, distinct reports, active human users and reporting labs."""
    return kpis.headline(compute_executions(spark, data_dir))


def kpi_executions_by_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count executions, distinct reports and active human users per lab, sorted by executions descending."""
    return kpis.executions_by_lab(compute_executions(spark, data_dir))


def kpi_reports_by_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count executions and users per lab and report."""
    return kpis.reports_by_lab(compute_executions(spark, data_dir))


def kpi_top_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten (lab, report) pairs by execution count."""
    top_reports_df = kpis.leading_reports(compute_executions(spark, data_dir))
    return kpis.top_reports(
        compute_gold_for_keys(spark, data_dir, broadcast(top_reports_df))
    )


def kpi_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active human users."""
    return kpis.top_users(compute_executions(spark, data_dir))


def kpi_top_users_by_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active human users per lab."""
    return kpis.top_users_by_lab(compute_executions(spark, data_dir))


def kpi_account_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count executions by human and system accounts per lab."""
    return kpis.account_split_by_lab(compute_executions(spark, data_dir))


def account_split_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count executions by human and system accounts across all labs."""
    return kpis.account_split(compute_executions(spark, data_dir))


def kpi_slowest_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return durations per lab and report, slowest first."""
    return kpis.slowest_reports(compute_gold(spark, data_dir))


def kpi_performance_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten slowest reports per lab."""
    return kpis.slowest_by_lab(compute_gold(spark, data_dir))


def kpi_avg_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean retrieval, processing and rendering seconds per report, for the heatmap."""
    return kpis.stage_durations(compute_gold(spark, data_dir))


def kpi_heaviest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return output size per lab and report, largest first."""
    return kpis.heaviest_reports(compute_gold(spark, data_dir))


def kpi_volume_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten reports by output size across all labs, broken down by lab and user."""
    return kpis.heaviest_breakdown(compute_gold(spark, data_dir))


def kpi_execution_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all gold rows with deterministic row numbers for pagination."""
    return kpis.execution_detail(compute_gold(spark, data_dir))


def gold_month_slice(
    spark: SparkSession, data_dir: str, month: str = "2026-05"
) -> DataFrame:
    """Return the gold rows for the given month."""
    return gold.filter_month(compute_gold(spark, data_dir), month)


def kpi_filtered_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline KPIs for each saved filter preset."""
    return filters.filtered_headline(
        compute_executions(spark, data_dir),
        read_input(spark, data_dir, "dashboard_filters"),
    )


def kpi_filtered_top_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most executed reports for each saved filter preset."""
    presets_df = read_input(spark, data_dir, "dashboard_filters")
    top_reports_df = Scratch(spark).keep(
        filters.leading_reports(compute_executions(spark, data_dir), presets_df)
    )
    return filters.filtered_top_reports(
        compute_gold_for_keys(spark, data_dir, top_reports_df), presets_df
    )


def kpi_filter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for every filter combination in which each filter has a single value or is unset."""
    return filters.slice_totals(compute_executions(spark, data_dir))
