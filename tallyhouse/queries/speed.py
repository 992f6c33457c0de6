"""Queries on report duration and performance."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import estimates, performance
from tallyhouse.queries.layers import read_bronze, compute_gold, compute_silver


def performance_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which a report's p95 duration was more than double its recent baseline."""
    return performance.detect_regressions(compute_silver(spark, data_dir))


def server_time_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank reports across all labs by server time, flagging those that account for the first 80 percent."""
    return performance.server_time_pareto(read_bronze(spark, data_dir))


def lab_peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each lab's duration for a report against all labs that run it."""
    return performance.compute_peer_benchmark(compute_gold(spark, data_dir))


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact duration percentiles for human users per lab and month, weighted by executions."""
    return performance.duration_percentiles(compute_silver(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate duration quantiles for each report."""
    return estimates.duration_quantiles(read_bronze(spark, data_dir))
