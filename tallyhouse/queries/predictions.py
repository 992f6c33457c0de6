"""Queries that fit models to the ingested rows."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import (
    automation,
    durations,
    forecasts,
    recommendations,
    speed_effects,
    workloads,
)
from tallyhouse.queries.layers import read_bronze, compute_silver


def execution_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual executions per lab and report for the latest month."""
    return forecasts.execution_forecast(compute_silver(spark, data_dir))


def user_lapse_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active human user's probability of churn (no executions) in the latest month, with the outcome."""
    return forecasts.lapse_prediction(compute_silver(spark, data_dir))


def duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each report's actual duration in the latest month with the duration predicted from its data volume."""
    return durations.expected_durations(compute_silver(spark, data_dir))


def lab_speed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a speed factor for every lab and every report, each controlling for the other."""
    return speed_effects.speed_effects(read_bronze(spark, data_dir))


def report_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the labs' reports into six workload classes by stage durations and data volume."""
    return workloads.workload_classes(read_bronze(spark, data_dir))


def report_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five reports to each user from their own lab."""
    return recommendations.recommendations(compute_silver(spark, data_dir))


def hidden_automation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how closely each human account resembles a scheduled job; such accounts distort user metrics."""
    return automation.automation_scores(compute_silver(spark, data_dir))
