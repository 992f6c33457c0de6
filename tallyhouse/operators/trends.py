"""Month-over-month usage trends.

Every window runs over data already aggregated to one row per month, so window partition size is bounded by the
number of months.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_distinct, expr, lag, zeroifnull

from tallyhouse.functions.accounts import human_login
from tallyhouse.functions.expressions import named_columns
from tallyhouse.functions.months import format_month
from tallyhouse.operators.silver import (
    filter_human_users,
    filter_valid_months,
    filter_executed,
    filter_not_null,
)


def compute_lab_trend(silver: DataFrame) -> DataFrame:
    """Compute each lab's monthly usage, month-over-month change, and rolling three-month and year-to-date totals."""
    monthly = (
        filter_valid_months(filter_not_null(silver, "entity"))
        .groupBy("entity", "month")
        .agg(
            *named_columns(
                total_executions="coalesce(sum(user_exec_count), 0)",
                unique_reports="count(DISTINCT report_name)",
                active_users=count_distinct(human_login()),
            )
        )
    )
    lab_window = Window.partitionBy("entity").orderBy("month")
    ytd_window = Window.partitionBy("entity", expr("month div 12")).orderBy("month")
    return monthly.withColumn(
        "previous_executions", _previous_month_value("total_executions", "entity")
    ).select(
        "entity",
        format_month("month").alias("report_month"),
        "total_executions",
        "unique_reports",
        "active_users",
        "previous_executions",
        *named_columns(
            change_ratio="try_divide(total_executions - previous_executions, previous_executions)",
            executions_3m=F.sum("total_executions").over(
                lab_window.rangeBetween(-2, 0)
            ),
            executions_ytd=F.sum("total_executions").over(ytd_window),
        ),
    )


def report_adoption(silver: DataFrame) -> DataFrame:
    """Count active, new and cumulative labs per report and month, with the share of reporting labs that run it."""
    executions = filter_executed(filter_not_null(silver, "entity", "report_name"))
    lab_counts = executions.groupBy("month").agg(
        *named_columns(reporting_labs="count(DISTINCT entity)")
    )
    first_month = F.min("month").over(Window.partitionBy("report_name", "entity"))
    monthly = (
        executions.select("report_name", "entity", "month")
        .distinct()
        .withColumn("first_month", first_month)
        .groupBy("report_name", "month")
        .agg(
            *named_columns(
                active_labs="count(*)", new_labs="count_if(month = first_month)"
            )
        )
        .withColumn(
            "labs_so_far",
            F.sum("new_labs").over(Window.partitionBy("report_name").orderBy("month")),
        )
    )
    # One row per calendar month is safe to broadcast.
    return monthly.join(broadcast(lab_counts), "month").select(
        "report_name",
        format_month("month").alias("report_month"),
        "active_labs",
        "new_labs",
        "labs_so_far",
        *named_columns(adoption_share="active_labs / reporting_labs"),
    )


def compute_retention_cohorts(silver: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts of human users grouped by their first active month."""
    cohorts = (
        filter_executed(filter_human_users(silver))
        .select("user_name_clean", "month")
        .distinct()
        .withColumn(
            "cohort", F.min("month").over(Window.partitionBy("user_name_clean"))
        )
        .groupBy("cohort", expr("month - cohort AS months_since"))
        .agg(*named_columns(active_users="count(*)"))
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort"))
        )
    )
    return cohorts.select(
        format_month("cohort").alias("cohort_month"),
        "months_since",
        "cohort_size",
        "active_users",
        *named_columns(retention="active_users / cohort_size"),
    )


def user_lifecycle(silver: DataFrame) -> DataFrame:
    """Count new, retained and returning users per lab and month, plus those who lapsed since the previous month."""
    last_seen = lag("month").over(
        Window.partitionBy("entity", "user_name_clean").orderBy("month")
    )
    counts = {
        "active_users": "count(*)",
        "new_users": "count_if(last_seen IS NULL)",
        "retained_users": "count_if(last_seen = month - 1)",
        "returned_users": "count_if(last_seen < month - 1)",
    }
    monthly = (
        filter_executed(filter_human_users(filter_not_null(silver, "entity")))
        .select("entity", "user_name_clean", "month")
        .distinct()
        .withColumn("last_seen", last_seen)
        .groupBy("entity", "month")
        .agg(*named_columns(**counts))
    )
    lapsed = zeroifnull(_previous_month_value("active_users", "entity")) - col(
        "retained_users"
    )
    return monthly.select(
        "entity",
        format_month("month").alias("report_month"),
        *counts,
        lapsed.alias("lapsed_users"),
    )


def _previous_month_value(column: str, *keys: str) -> Column:
    """Return the column's value for the previous calendar month, or null if that month has no row."""
    return F.max(column).over(
        Window.partitionBy(*keys).orderBy("month").rangeBetween(-1, -1)
    )
