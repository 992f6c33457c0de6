"""Dashboard datasets derived from the gold table.

Null labs, reports and users form their own groups but are excluded from distinct counts. Every ranking
breaks ties by its keys, so results are deterministic regardless of partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_distinct, desc

from tallyhouse.functions.accounts import human_login
from tallyhouse.functions.expressions import named_columns
from tallyhouse.functions.rounding import SECOND_DECIMALS, rounded_mean
from tallyhouse.operators.ordering import (
    add_row_numbers,
    get_top_n_per_group,
    get_top_n_with_ties,
)
from tallyhouse.sources.scratch import Scratch, checkpoint_rows

DEFAULT_TOP_N = 10
LAB_REPORT_KEYS = ("report_name", "entity")

# Maps each report execution stage to its gold duration column.
STAGE_COLUMNS = {
    "retrieval": "avg_data_retrieval_sec",
    "processing": "avg_processing_sec",
    "rendering": "avg_rendering_sec",
}

_TOTAL_EXECUTIONS_SQL = "sum(total_executions)"
_REPORT_COUNT_SQL = "count(DISTINCT report_name)"
_ACCOUNT_COUNT_SQL = "count(DISTINCT user_name_clean)"


def headline(gold: DataFrame, *by: str) -> DataFrame:
    """Count executions, distinct reports, active human users and labs, overall or grouped by the `by` columns."""
    return gold.groupBy(*by).agg(
        *named_columns(
            total_executions=_TOTAL_EXECUTIONS_SQL,
            total_unique_reports=_REPORT_COUNT_SQL,
            total_active_users=count_distinct(human_login()),
            total_labs="count(DISTINCT entity)",
        )
    )


def executions_by_lab(gold: DataFrame) -> DataFrame:
    """Count executions, distinct reports and active human users per lab, sorted by executions descending."""
    aggregates = named_columns(
        total_executions=_TOTAL_EXECUTIONS_SQL,
        unique_reports=_REPORT_COUNT_SQL,
        active_users=count_distinct(human_login()),
    )
    return (
        gold.groupBy("entity")
        .agg(*aggregates)
        .orderBy(desc("total_executions"), "entity")
    )


def reports_by_lab(gold: DataFrame) -> DataFrame:
    """Count executions and distinct logins, including system accounts, per lab and report."""
    return gold.groupBy("entity", "report_name").agg(
        *named_columns(
            total_executions=_TOTAL_EXECUTIONS_SQL, unique_users=_ACCOUNT_COUNT_SQL
        )
    )


def report_usage(gold: DataFrame, *by: str) -> DataFrame:
    """Compute the `reports_by_lab` metrics plus mean duration, with `by` as optional extra grouping columns."""
    avg_duration = rounded_mean("avg_duration_sec", SECOND_DECIMALS)
    aggregates = named_columns(
        total_executions=_TOTAL_EXECUTIONS_SQL,
        unique_users=_ACCOUNT_COUNT_SQL,
        avg_duration_sec=avg_duration,
    )
    return gold.groupBy(*by, *LAB_REPORT_KEYS).agg(*aggregates)


def top_reports(gold: DataFrame, top: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the most executed reports, ranking each (report, lab) pair separately."""
    return report_usage(gold).orderBy(*most_executed_first()).limit(top)


def leading_reports(gold: DataFrame, top: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the (report, lab) keys of `top_reports`, computed from execution totals only."""
    totals = gold.groupBy(*LAB_REPORT_KEYS).agg(
        *named_columns(total_executions=_TOTAL_EXECUTIONS_SQL)
    )
    return totals.orderBy(*most_executed_first()).limit(top).select(*LAB_REPORT_KEYS)


def most_executed_first() -> list[Column | str]:
    """Return the sort order for ranking `report_usage` rows."""
    return [desc("total_executions"), *LAB_REPORT_KEYS]


def top_users(gold: DataFrame, top: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the human users with the most executions, grouped by login, domain and lab."""
    keys = ["user_name_clean", "user_domain", "entity"]
    grouped_users = gold.where("NOT is_system_account").groupBy(*keys)
    usage = grouped_users.agg(
        *named_columns(
            total_executions=_TOTAL_EXECUTIONS_SQL, reports_run=_REPORT_COUNT_SQL
        )
    )
    return usage.orderBy(desc("total_executions"), *keys).limit(top)


def top_users_by_lab(gold: DataFrame, top: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the human users with the most executions in each lab."""
    account_keys = ["user_name_clean", "user_domain"]
    usage = (
        gold.where("NOT is_system_account")
        .groupBy("entity", *account_keys)
        .agg(*named_columns(total_executions=_TOTAL_EXECUTIONS_SQL))
    )
    return get_top_n_per_group(
        usage, ["entity"], [desc("total_executions"), *account_keys], top, "lab_rank"
    )


def account_split(gold: DataFrame, *by: str) -> DataFrame:
    """Sum executions by account type (human or system), overall or grouped by the `by` columns."""
    keys = [*by, "is_system_account"]
    return (
        gold.groupBy(*keys)
        .agg(*named_columns(total_executions=_TOTAL_EXECUTIONS_SQL))
        .orderBy(*keys)
    )


def account_split_by_lab(gold: DataFrame) -> DataFrame:
    """Sum executions by account type (human or system) in each lab."""
    return account_split(gold, "entity")


def report_durations(gold: DataFrame) -> DataFrame:
    """Aggregate durations per report and lab. Means are unweighted over gold rows."""
    return gold.groupBy(*LAB_REPORT_KEYS).agg(
        *named_columns(
            avg_duration_sec=rounded_mean("avg_duration_sec", SECOND_DECIMALS),
            max_duration_sec="max(max_duration_sec)",
            p95_duration_sec=rounded_mean("p95_duration_sec", SECOND_DECIMALS),
            **{
                column: rounded_mean(column, SECOND_DECIMALS)
                for column in STAGE_COLUMNS.values()
            },
            total_executions=_TOTAL_EXECUTIONS_SQL,
        )
    )


def slowest_reports(gold: DataFrame) -> DataFrame:
    """Return all `report_durations` rows, sorted by p95 duration descending."""
    return report_durations(gold).orderBy(desc("p95_duration_sec"), *LAB_REPORT_KEYS)


def slowest_by_lab(gold: DataFrame, top: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the slowest reports in each lab by p95 duration."""
    durations = report_durations(gold).selectExpr("entity", "* EXCEPT (entity)")
    return get_top_n_per_group(
        durations,
        ["entity"],
        [desc("p95_duration_sec"), "report_name"],
        top,
        "lab_rank",
    )


def stage_durations(gold: DataFrame) -> DataFrame:
    """Compute mean seconds per report and stage across all labs, in long format for a heatmap."""
    means = named_columns(
        **{
            stage: rounded_mean(column, SECOND_DECIMALS)
            for stage, column in STAGE_COLUMNS.items()
        }
    )
    return (
        gold.groupBy("report_name")
        .agg(*means)
        .unpivot("report_name", list(STAGE_COLUMNS), "component", "avg_sec")
    )


def heaviest_reports(gold: DataFrame) -> DataFrame:
    """Compute mean row and byte counts per report and lab, sorted by mean byte count descending."""
    return _aggregate_volumes(gold, *LAB_REPORT_KEYS).orderBy(
        desc("avg_byte_count"), *LAB_REPORT_KEYS
    )


def heaviest_breakdown(gold: DataFrame, top: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top reports by mean byte count across all labs, broken down by lab and user. Ties share a rank."""
    keys = [*LAB_REPORT_KEYS, "user_name_clean"]
    volumes = checkpoint_rows(
        _aggregate_volumes(gold.where("report_name IS NOT NULL"), *keys)
    )
    report_sizes = volumes.groupBy("report_name").agg(
        *named_columns(weight="avg(avg_byte_count)")
    )
    # Ties make the result size unbounded, so materialise it to give Spark its actual size for the broadcast decision.
    largest_reports = Scratch(gold.sparkSession).keep(
        get_top_n_with_ties(report_sizes, "weight", top, "global_rank").drop("weight")
    )
    return volumes.join(largest_reports, "report_name").orderBy(
        "global_rank", desc("avg_byte_count"), *keys
    )


def execution_detail(gold: DataFrame) -> DataFrame:
    """Return all gold rows with deterministic row numbers for pagination."""
    sort_keys = [
        "entity",
        "report_month",
        "report_name",
        "user_name_clean",
        "item_path",
        "user_name_raw",
    ]
    return add_row_numbers(gold, sort_keys, "row_no")


def _aggregate_volumes(gold: DataFrame, *keys: str) -> DataFrame:
    return gold.groupBy(*keys).agg(
        *named_columns(
            avg_row_count=rounded_mean("avg_row_count", 0),
            avg_byte_count=rounded_mean("avg_byte_count", 0),
            total_executions=_TOTAL_EXECUTIONS_SQL,
        )
    )
