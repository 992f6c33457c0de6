"""Queries on report usage, user activity and their trends."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import (
    audiences,
    catalogue,
    estimates,
    people,
    similarity,
    trends,
)
from tallyhouse.queries.layers import read_bronze, compute_silver
from tallyhouse.sources.warehouse import Warehouse


def lab_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly usage per lab with month-over-month change, a rolling three-month sum and a year-to-date total."""
    return trends.compute_lab_trend(compute_silver(spark, data_dir))


def report_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's monthly adoption across labs."""
    return trends.report_adoption(compute_silver(spark, data_dir))


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention of human users, with cohorts defined by first active month."""
    return trends.compute_retention_cohorts(compute_silver(spark, data_dir))


def user_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned human users per lab and month."""
    return trends.user_lifecycle(compute_silver(spark, data_dir))


def user_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a profile of every human login across labs and domains."""
    return people.user_directory(compute_silver(spark, data_dir))


def lab_user_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of labs linked by shared users; their servers should be migrated together."""
    return people.group_labs_by_shared_logins(compute_silver(spark, data_dir))


def dormant_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports with no executions for three months while their lab continued to submit data."""
    return catalogue.dormant_reports(compute_silver(spark, data_dir))


def unattended_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports that still run on a schedule but that no human user has run for three months."""
    return catalogue.unattended_subscriptions(compute_silver(spark, data_dir))


def folder_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up usage through each lab's folder hierarchy."""
    return catalogue.folder_usage(compute_silver(spark, data_dir))


def report_name_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate report names, such as misspellings and renamed copies."""
    return catalogue.name_families(read_bronze(spark, data_dir))


def report_co_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of reports with at least three users in common."""
    return audiences.co_usage(compute_silver(spark, data_dir))


def report_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four reports run by the same human users."""
    return audiences.bundles(compute_silver(spark, data_dir))


def report_coverage_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select ten reports to maximise coverage of human users."""
    return audiences.coverage_picks(compute_silver(spark, data_dir))


def approx_similar_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of labs that share at least half of their reports."""
    return similarity.find_similar_labs(read_bronze(spark, data_dir))


def approx_heavy_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: reports with at least one percent of a month's executions."""
    return estimates.heavy_reports(compute_silver(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and three-month active human users, per lab and overall, from stored sketches."""
    sketch_table = Warehouse.temporary(spark).table(
        "user_sketches", estimates.USER_SKETCHES
    )
    sketch_table.overwrite(estimates.user_sketches(compute_silver(spark, data_dir)))
    return estimates.active_user_estimates(sketch_table.read())
