"""Metrics computed from sketches and aggregates whose size does not grow with the input row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from tallyhouse.functions.expressions import named_columns
from tallyhouse.functions.months import month_number
from tallyhouse.operators.silver import (
    filter_human_users,
    filter_valid_months,
    filter_executed,
    filter_not_null,
)
from tallyhouse.schema import Schema
from tallyhouse.sources.scratch import checkpoint_rows

USER_SKETCHES: Schema = {
    "entity": "string",
    "report_month": "string",
    "users": "binary",
}

SKETCH_BITS = 14
"""HyperLogLog with 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8 percent."""

QUANTILE_ACCURACY = 1000
"""Accuracy for `percentile_approx`: the relative rank error is at most 1 / QUANTILE_ACCURACY."""


def user_sketches(silver: DataFrame) -> DataFrame:
    """Build one mergeable HyperLogLog sketch of active human users per lab and month."""
    user_activity = filter_valid_months(
        filter_human_users(filter_not_null(silver, "entity"))
    )
    # Sketches ignore empty strings, so hash the logins to count the empty login as a user.
    sketch = hll_sketch_agg(xxhash64("user_name_clean"), SKETCH_BITS)
    return user_activity.groupBy("entity", "report_month").agg(sketch.alias("users"))


def active_user_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and rolling three-month active users from sketches, per lab and overall (null `entity`)."""
    overall_sketches = sketches.groupBy("report_month").agg(
        hll_union_agg("users").alias("users")
    )
    rolling_window = (
        Window.partitionBy("entity")
        .orderBy(month_number("report_month"))
        .rangeBetween(-2, 0)
    )
    return sketches.unionByName(overall_sketches, allowMissingColumns=True).select(
        "entity",
        "report_month",
        hll_sketch_estimate("users").alias("users_month"),
        hll_sketch_estimate(hll_union_agg("users").over(rolling_window)).alias(
            "users_3m"
        ),
    )


def duration_quantiles(
    df: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute approximate percentiles of each report's mean durations, weighting all rows equally."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx(
        "avg_total_duration_sec", probabilities, QUANTILE_ACCURACY
    )
    return (
        filter_not_null(df, "report_name", "avg_total_duration_sec")
        .groupBy("report_name")
        .agg(*named_columns(row_count="count(*)", quantiles=quantiles))
        .selectExpr(
            "report_name",
            "row_count",
            *(
                f"quantiles[{index}] AS p{percentile}_sec"
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def heavy_reports(silver: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return the heavy hitters: reports with at least `min_percent` of a month's executions across all labs.

    Partial aggregation reduces frequent keys before the shuffle as effectively as a frequency sketch would, so
    the counts are exact.
    """
    executions = filter_executed(filter_not_null(silver, "report_name"))
    report_totals = executions.groupBy("report_month", "report_name").agg(
        *named_columns(estimated_executions="sum(user_exec_count)")
    )
    report_totals = checkpoint_rows(report_totals)
    monthly_totals = report_totals.groupBy("report_month").agg(
        *named_columns(month_executions="sum(estimated_executions)")
    )
    # One row per calendar month is safe to broadcast.
    joined = report_totals.join(broadcast(monthly_totals), "report_month")
    return joined.where(
        f"estimated_executions * 100 >= month_executions * {min_percent}"
    )
