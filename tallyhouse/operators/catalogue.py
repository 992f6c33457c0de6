"""Report catalogue maintenance: unused reports, usage by folder and near-duplicate report names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    expr,
    monotonically_increasing_id,
    split,
)

from tallyhouse.functions.accounts import human_login
from tallyhouse.functions.expressions import named_columns
from tallyhouse.functions.months import format_month
from tallyhouse.operators.graph import components_by_shared_key
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.silver import filter_executed, filter_not_null
from tallyhouse.sources.scratch import checkpoint_rows

QUIET_MONTHS = 3


def dormant_reports(silver: DataFrame, idle_months: int = QUIET_MONTHS) -> DataFrame:
    """Return the report paths last executed at least `idle_months` before their lab's latest month."""
    path_usage = (
        filter_executed(filter_not_null(silver, "entity", "item_path"))
        .groupBy("entity", "item_path")
        .agg(
            *named_columns(
                last="max(month)",
                active_months="count(DISTINCT month)",
                total_executions="sum(user_exec_count)",
            )
        )
    )
    path_usage = checkpoint_rows(path_usage)
    latest_by_lab = path_usage.groupBy("entity").agg(*named_columns(latest="max(last)"))
    idle_periods = join_lookup(path_usage, latest_by_lab, "entity").select(
        "entity",
        "item_path",
        *named_columns(last_month=format_month("last"), idle_months="latest - last"),
        "active_months",
        "total_executions",
    )
    return idle_periods.where(col("idle_months") >= idle_months)


def unattended_subscriptions(
    silver: DataFrame, recent_months: int = QUIET_MONTHS
) -> DataFrame:
    """Return the reports executed only by system accounts in the latest `recent_months`, with their server time."""
    monthly_usage = (
        filter_executed(filter_not_null(silver, "entity", "report_name"))
        .groupBy("entity", "report_name", "month", "is_system_account")
        .agg(
            *named_columns(
                executions="sum(user_exec_count)",
                seconds="sum(user_exec_count * avg_total_duration_sec)",
            )
        )
    )
    monthly_usage = checkpoint_rows(monthly_usage)
    latest_month = monthly_usage.agg(F.max("month")).scalar()
    reports = (
        monthly_usage.withColumn(
            "is_recent", col("month") > latest_month - recent_months
        )
        .groupBy("entity", "report_name")
        .agg(
            *named_columns(
                system_executions="sum(executions) FILTER (WHERE is_recent)",
                system_seconds="sum(seconds) FILTER (WHERE is_recent)",
                last_human_month=format_month(
                    "max(month) FILTER (WHERE NOT is_system_account)"
                ),
                is_unattended="bool_and(is_system_account) FILTER (WHERE is_recent)",
            )
        )
    )
    return reports.where("is_unattended").drop("is_unattended")


def folder_usage(silver: DataFrame) -> DataFrame:
    """Roll up usage by lab and server folder, including subfolders: `/A/B/report` counts towards `/A` and `/A/B`."""
    executions_sql = "sum(user_exec_count)"
    usage_by_user = (
        filter_not_null(silver, "item_path")
        .groupBy("entity", "item_path", human_login().alias("person"))
        .agg(
            *named_columns(
                executions=executions_sql,
                scheduled=f"{executions_sql} FILTER (WHERE is_system_account)",
            )
        )
    )
    folders = (
        usage_by_user.withColumn("segments", array_remove(split("item_path", "/"), ""))
        .where("size(segments) > 1")
        .withColumn("depth", expr("explode(sequence(1, size(segments) - 1))"))
        .withColumn(
            "folder_path", expr("concat_ws('/', '', slice(segments, 1, depth))")
        )
    )
    return folders.groupBy("entity", "folder_path", "depth").agg(
        *named_columns(
            total_executions="coalesce(sum(executions), 0)",
            system_executions="coalesce(sum(scheduled), 0)",
            path_count="count(DISTINCT item_path)",
            active_users="count(DISTINCT person)",
        )
    )


def name_families(df: DataFrame) -> DataFrame:
    """Cluster report names into families that are transitively connected by single-character edits.

    Case, spaces and underscores are ignored. Each family is named after its member with the most rows.

    To avoid pairwise comparison, each name generates patterns with a wildcard that either replaces one character
    or is inserted between two. Two names share a pattern if and only if their edit distance is at most one.
    """
    names = (
        filter_not_null(df, "report_name")
        .groupBy("report_name")
        .agg(*named_columns(row_count="count(*)"))
    )
    # Each name explodes into dozens of patterns, so prevent the small input from being coalesced into few partitions.
    names = names.repartition(
        df.sparkSession.sparkContext.defaultParallelism, "report_name"
    )
    names = checkpoint_rows(names.withColumn("name_id", monotonically_increasing_id()))
    pattern_sql = "concat(gap_at, ':', substr(plain, 1, gap_at), substr(plain, gap_at + gap_width + 1))"
    patterns = (
        names.selectExpr("name_id", "translate(lower(report_name), ' _', '') AS plain")
        .selectExpr("*", "explode(sequence(0, length(plain))) AS gap_at")
        .selectExpr(
            "*",
            "explode(if(gap_at < length(plain), array(0, 1), array(0))) AS gap_width",
        )
        .selectExpr("name_id", f"unhex(md5({pattern_sql})) AS pattern")
    )
    members = names.join(
        components_by_shared_key(patterns, "name_id", "pattern"), "name_id", "left"
    )
    members = members.withColumn("component", coalesce("component", "name_id"))
    families = members.groupBy("component").agg(
        *named_columns(
            family_name="min_by(report_name, struct(-row_count, report_name))",
            family_size="count(*)",
        )
    )
    return join_lookup(members, families, "component").select(
        "report_name", "row_count", "family_name", "family_size"
    )
