"""The dashboard's three filters: lab, report and user.

A filter is a list of allowed values. A null or empty list matches all rows; otherwise a row's value must be in the
list, and null values never match.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallyhouse.functions.expressions import named_columns
from tallyhouse.functions.months import month_number
from tallyhouse.operators import kpis
from tallyhouse.operators.ordering import get_top_n_per_group

# Maps each filter in a saved setting to the gold column it applies to, most selective first.
FILTERED_COLUMNS = {
    "user_names": "user_name_clean",
    "entities": "entity",
    "report_names": "report_name",
}


def apply_filters(
    gold: DataFrame,
    entities: Collection[str] | None = None,
    report_names: Collection[str] | None = None,
    user_names: Collection[str] | None = None,
) -> DataFrame:
    """Filter gold by a single setting. Apply before any KPI; the predicates are pushed down to the Parquet scan."""
    for column, allowed_values in {
        "entity": entities,
        "report_name": report_names,
        "user_name_clean": user_names,
    }.items():
        if allowed_values:
            gold = gold.where(col(column).isin(list(allowed_values)))
    return gold


def match_filter_settings(gold: DataFrame, settings: DataFrame) -> DataFrame:
    """Return each gold row once per saved setting it matches, with that setting's `filter_id`.

    A setting is indexed by each value of its most selective filter, or by `all` if it has no active filter. Each
    row probes the index with its three values and `all` in an equi-join, so only candidate settings are evaluated.
    """
    probe_keys_sql = ", ".join(
        f"'{name}', {column}" for name, column in FILTERED_COLUMNS.items()
    )
    probes = gold.selectExpr(
        "*", f"stack(4, {probe_keys_sql}, 'all', '') AS (filed_under, filed_value)"
    )
    residual_predicates = (
        f"({name} IS NULL OR array_contains({name}, {column}))"
        for name, column in FILTERED_COLUMNS.items()
    )
    matches = probes.join(
        _index_settings(settings), ["filed_under", "filed_value"]
    ).where(" AND ".join(residual_predicates))
    return matches.selectExpr("filter_id", *gold.columns)


def filtered_headline(gold: DataFrame, settings: DataFrame) -> DataFrame:
    """Compute headline KPIs for each saved setting, including settings that match no rows."""
    metrics = kpis.headline(
        match_filter_settings(
            _aggregate_executions(gold, "is_system_account"), settings
        ),
        "filter_id",
    )
    count_columns = ["total_unique_reports", "total_active_users", "total_labs"]
    return (
        settings.select("filter_id")
        .join(metrics, "filter_id", "left")
        .fillna(0, count_columns)
    )


def filtered_top_reports(
    gold: DataFrame, settings: DataFrame, top: int = kpis.DEFAULT_TOP_N
) -> DataFrame:
    """Return the most executed reports for each saved setting, filtering before ranking."""
    return _top_reports_per_filter(
        kpis.report_usage(match_filter_settings(gold, settings), "filter_id"), top
    )


def leading_reports(
    gold: DataFrame, settings: DataFrame, top: int = kpis.DEFAULT_TOP_N
) -> DataFrame:
    """Return the distinct (report, lab) keys of `filtered_top_reports`, computed from execution totals only."""
    totals = (
        match_filter_settings(_aggregate_executions(gold), settings)
        .groupBy("filter_id", *kpis.LAB_REPORT_KEYS)
        .agg(_executions())
    )
    return _top_reports_per_filter(totals, top).select(*kpis.LAB_REPORT_KEYS).distinct()


def slice_totals(gold: DataFrame) -> DataFrame:
    """Compute a cube of totals over the three filter dimensions.

    Months are encoded as 64-bit masks before the cube expands the rows eightfold, which turns the distinct month
    count into a regular aggregate.
    """
    keys = ["entity", "report_name", "user_name_clean"]
    flags = {
        "by_entity": "entity",
        "by_report": "report_name",
        "by_user": "user_name_clean",
    }
    aggregates = named_columns(
        total_executions="sum(total_executions)",
        max_duration_sec="max(max_duration_sec)",
    )
    pre_aggregated = (
        gold.withColumn("month", month_number("report_month"))
        .groupBy(*keys, expr("month div 64 AS mask_no"))
        .agg(*aggregates, *named_columns(months="bit_or(shiftleft(1L, month % 64))"))
    )
    grouping_sets = [
        ["mask_no", *(key for bit, key in enumerate(keys) if key_mask >> bit & 1)]
        for key_mask in range(8)
    ]
    cube = pre_aggregated.groupingSets(grouping_sets, "mask_no", *keys).agg(
        *aggregates,
        *named_columns(
            months="bit_or(months)",
            **{flag: f"grouping({key}) = 0" for flag, key in flags.items()},
        ),
    )
    return cube.groupBy(*flags, *keys).agg(
        *aggregates, *named_columns(active_months="coalesce(sum(bit_count(months)), 0)")
    )


def _index_settings(settings: DataFrame) -> DataFrame:
    """Explode each setting to one row per index value, keeping only the filters to evaluate after the join."""
    is_active_sql = {name: f"size({name}) > 0" for name in FILTERED_COLUMNS}
    index_name_cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in is_active_sql.items()
    )
    index_value_cases = " ".join(
        f"WHEN {condition} THEN array_distinct({name})"
        for name, condition in is_active_sql.items()
    )
    indexed = settings.selectExpr(
        "*",
        f"CASE {index_name_cases} ELSE 'all' END AS filed_under",
        f"explode(CASE {index_value_cases} ELSE array('') END) AS filed_value",
    )
    residual_filters = {
        name: f"if({condition} AND filed_under != '{name}', {name}, NULL)"
        for name, condition in is_active_sql.items()
    }
    return indexed.select(
        "filter_id", "filed_under", "filed_value", *named_columns(**residual_filters)
    )


def _aggregate_executions(gold: DataFrame, *extra_keys: str) -> DataFrame:
    """Pre-aggregate executions by lab, report and user, since no filter depends on month or path."""
    return gold.groupBy(*FILTERED_COLUMNS.values(), *extra_keys).agg(_executions())


def _executions() -> Column:
    return F.sum("total_executions").alias("total_executions")


def _top_reports_per_filter(usage: DataFrame, top: int) -> DataFrame:
    return get_top_n_per_group(
        usage, ["filter_id"], kpis.most_executed_first(), top, "report_rank"
    )
