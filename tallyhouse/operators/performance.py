"""Report performance metrics: regressions, server time breakdown, peer benchmarks and duration percentiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, desc, expr, sort_array

from tallyhouse.functions.expressions import named_columns
from tallyhouse.functions.months import format_month
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.kpis import report_durations
from tallyhouse.operators.ordering import with_running_sums
from tallyhouse.operators.silver import (
    filter_valid_months,
    filter_executed,
    filter_not_null,
)
from tallyhouse.sources.scratch import checkpoint_rows


def detect_regressions(
    silver: DataFrame, factor: float = 2, lookback_months: int = 6, min_history: int = 3
) -> DataFrame:
    """Return the months in which a path's p95 duration exceeds `factor` times its median over the lookback window.

    For an even number of months, the lower middle value is used as the median.
    """
    monthly = (
        filter_valid_months(
            filter_not_null(silver, "entity", "item_path").where(
                "p95_total_duration_sec > 0"
            )
        )
        .groupBy("entity", "item_path", "month")
        .agg(*named_columns(p95_sec="max(p95_total_duration_sec)"))
    )
    lookback_window = (
        Window.partitionBy("entity", "item_path")
        .orderBy("month")
        .rangeBetween(-lookback_months, -1)
    )
    with_baseline = monthly.withColumn(
        "history", sort_array(collect_list("p95_sec").over(lookback_window))
    ).select(
        "entity",
        "item_path",
        format_month("month").alias("report_month"),
        "p95_sec",
        *named_columns(
            baseline_sec="get(history, int((size(history) - 1) div 2))",
            history_months="size(history)",
        ),
    )
    is_regression = (col("history_months") >= min_history) & (
        col("p95_sec") > col("baseline_sec") * factor
    )
    return with_baseline.where(is_regression).withColumn(
        "slowdown", expr("p95_sec / baseline_sec")
    )


def server_time_pareto(df: DataFrame, major_percent: int = 80) -> DataFrame:
    """Rank all labs' reports by server time; `is_major` flags those making up the first `major_percent` of the total.

    Seconds are summed as decimals so that ties and the threshold comparison are deterministic.
    """
    totals = (
        filter_not_null(df, "entity", "report_name")
        .where("user_exec_count > 0 AND avg_total_duration_sec > 0")
        .groupBy("entity", "report_name")
        .agg(
            *named_columns(
                seconds="sum(CAST(user_exec_count AS decimal(15, 0)) * CAST(avg_total_duration_sec AS decimal(22, 9)))",
                place="1L",
            )
        )
    )
    ranked = with_running_sums(
        totals, [], [desc("seconds"), "entity", "report_name"], ["seconds", "place"]
    )
    return ranked.selectExpr(
        "entity",
        "report_name",
        "double(seconds) AS total_seconds",
        "place_so_far AS time_rank",
        "try_divide(double(seconds), double(seconds_total)) AS time_share",
        "try_divide(double(seconds_so_far), double(seconds_total)) AS cumulative_share",
        f"(seconds_so_far - seconds) * 100 < seconds_total * {major_percent} AS is_major",
    )


def compute_peer_benchmark(gold: DataFrame, min_peers: int = 3) -> DataFrame:
    """Compare each lab's mean duration for a report with the exact median of all labs that run it, itself included."""
    keys = ["report_name", "avg_duration_sec"]
    durations = report_durations(filter_not_null(gold, "entity", "report_name")).where(
        "avg_duration_sec > 0"
    )
    durations = checkpoint_rows(durations.select("entity", *keys))
    histogram = durations.groupBy(*keys).agg(*named_columns(labs="count(*)"))
    histogram = with_running_sums(
        histogram, ["report_name"], ["avg_duration_sec"], ["labs"]
    )
    histogram = checkpoint_rows(histogram.where(col("labs_total") >= min_peers))
    lower, upper = (
        f"min(avg_duration_sec) FILTER (WHERE 2 * labs_so_far {op} labs_total)"
        for op in (">=", ">")
    )
    medians = histogram.groupBy("report_name").agg(
        *named_columns(peer_median_sec=f"({lower} + {upper}) / 2")
    )
    return join_lookup(
        durations, join_lookup(histogram, medians, "report_name"), *keys
    ).selectExpr(
        "entity",
        *keys,
        "labs_total AS peer_labs",
        "peer_median_sec",
        "avg_duration_sec / peer_median_sec AS ratio_to_median",
        "labs_so_far - labs AS faster_labs",
    )


def duration_percentiles(
    silver: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute execution-weighted, nearest-rank duration percentiles per lab and month, excluding system accounts.

    Results are exact but, unlike with Spark's `percentile`, no single task holds an entire lab-month.
    """
    keys = ["entity", "month"]
    histogram = (
        filter_executed(
            filter_not_null(silver, "entity", "avg_total_duration_sec").where(
                "NOT is_system_account"
            )
        )
        .groupBy(*keys, col("avg_total_duration_sec").alias("seconds"))
        .agg(*named_columns(runs="sum(user_exec_count)"))
    )
    percentile_exprs = {
        f"p{percentile}_sec": f"min(seconds) FILTER (WHERE runs_so_far * 100 >= runs_total * {percentile})"
        for percentile in percentiles
    }
    return (
        with_running_sums(histogram, keys, ["seconds"], ["runs"])
        .groupBy(*keys)
        .agg(*named_columns(total_executions="sum(runs)", **percentile_exprs))
        .select(
            "entity",
            format_month("month").alias("report_month"),
            "total_executions",
            *percentile_exprs,
        )
    )
