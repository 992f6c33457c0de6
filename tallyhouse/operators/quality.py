"""Data quality checks on the stored layers: row counts, format audits, reconciliation and completeness."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr, get, lit

from tallyhouse.functions.expressions import named_columns
from tallyhouse.functions.months import (
    is_valid_month,
    month_number_of_date,
    format_month,
    normalize_month,
)
from tallyhouse.operators.silver import filter_valid_months
from tallyhouse.schema import EXTRACT

_ROW_COUNT_EXPR = "count(*)"
_LAB_COUNT_EXPR = "count(DISTINCT entity)"


def compute_layer_counts(
    bronze: DataFrame, silver: DataFrame, gold: DataFrame
) -> DataFrame:
    """Count rows, columns and executions in each layer. Execution totals must match across layers."""
    layers = [
        ("bronze", bronze, "user_exec_count"),
        ("silver", silver, "user_exec_count"),
        ("gold", gold, "total_executions"),
    ]
    counts = (
        df.selectExpr(
            f"'{layer}' AS layer",
            f"{_ROW_COUNT_EXPR} AS row_count",
            f"{len(df.columns)} AS column_count",
            f"sum({executions_col}) AS total_executions",
        )
        for layer, df, executions_col in layers
    )
    return reduce(DataFrame.unionByName, counts)


def compute_layer_counts_by_lab(
    bronze: DataFrame, silver: DataFrame, gold: DataFrame
) -> DataFrame:
    """Return each lab's row counts for all three layers and its execution totals for bronze and gold."""
    combined = (
        bronze.selectExpr(
            "entity", "'bronze' AS layer", "user_exec_count AS executions"
        )
        .union(silver.selectExpr("entity", "'silver'", "NULL"))
        .union(gold.selectExpr("entity", "'gold'", "total_executions"))
    )
    counts = {
        f"{layer}_rows": f"count_if(layer = '{layer}')"
        for layer in ("bronze", "silver", "gold")
    }
    sums = {
        f"{layer}_executions": f"sum(executions) FILTER (WHERE layer = '{layer}')"
        for layer in ("bronze", "gold")
    }
    return combined.groupBy("entity").agg(*named_columns(**counts, **sums))


def count_bronze_rows(bronze: DataFrame) -> DataFrame:
    """Count rows per folder and source lab, with folder subtotals marked by a null `source_lab`."""
    keys = ["source_month", "source_lab"]
    per_lab = bronze.groupBy(*keys).count()
    return per_lab.groupingSets([keys, ["source_month"]], *keys).agg(
        *named_columns(row_count="sum(count)")
    )


def count_silver_rows(silver: DataFrame) -> DataFrame:
    """Count rows by lab, by account type, and by both; `breakdown` identifies the grouping set."""
    keys = ["entity", "is_system_account"]
    breakdown = """CASE WHEN grouping(entity) = 1 THEN 'account'
                        WHEN grouping(is_system_account) = 1 THEN 'entity'
                        ELSE 'entity_account' END"""
    return (
        silver.groupBy(*keys)
        .count()
        .groupingSets([keys, ["entity"], ["is_system_account"]], *keys)
        .agg(*named_columns(breakdown=breakdown, row_count="sum(count)"))
        .select("breakdown", *keys, "row_count")
    )


def audit_month_formats(bronze: DataFrame) -> DataFrame:
    """List each raw month value with its normalized form, validity, and row and lab counts."""
    return (
        bronze.groupBy(col("report_month").alias("raw_month"))
        .agg(*named_columns(row_count=_ROW_COUNT_EXPR, lab_count=_LAB_COUNT_EXPR))
        .withColumn("report_month", normalize_month("raw_month"))
        .withColumn("is_valid", is_valid_month("report_month"))
        .select("raw_month", "report_month", "is_valid", "row_count", "lab_count")
    )


def audit_account_formats(silver: DataFrame) -> DataFrame:
    """List each raw account name with its parsed parts, system account flag, and row and lab counts.

    `silver` must include the original `user_name` column.
    """
    keys = [
        "user_name",
        "user_name_raw",
        "user_domain",
        "user_name_clean",
        "is_system_account",
    ]
    return silver.groupBy(*keys).agg(
        *named_columns(row_count=_ROW_COUNT_EXPR, lab_count=_LAB_COUNT_EXPR)
    )


def domain_usage(silver: DataFrame) -> DataFrame:
    """Count rows, logins, labs and executions per account domain."""
    return silver.groupBy("user_domain").agg(
        *named_columns(
            row_count=_ROW_COUNT_EXPR,
            user_count="count(DISTINCT user_name_clean)",
            lab_count=_LAB_COUNT_EXPR,
            total_executions="sum(user_exec_count)",
        )
    )


def reconcile_executions(silver: DataFrame) -> DataFrame:
    """Reconcile summed per-account executions with the stated total for each lab, month and path.

    `over` suggests a duplicate delivery, `under` missing rows, and `conflict` deliveries with different stated totals.
    """
    keys = ["entity", "report_month", "item_path"]
    totals = silver.groupBy(*keys).agg(
        *named_columns(
            row_count=_ROW_COUNT_EXPR,
            user_executions="sum(user_exec_count)",
            stated_executions="max(nb_executions)",
            difference="sum(user_exec_count) - max(nb_executions)",
            least_stated="min(nb_executions)",
        )
    )
    status = """CASE WHEN difference IS NULL THEN 'unknown'
                     WHEN least_stated < stated_executions THEN 'conflict'
                     WHEN difference = 0 THEN 'ok'
                     WHEN difference > 0 THEN 'over'
                     ELSE 'under' END"""
    return totals.withColumn("status", expr(status)).drop("least_stated")


def source_lab_audit(bronze: DataFrame, roster: DataFrame) -> DataFrame:
    """Classify each (file label, lab) pair against the roster as `same`, `alias`, `mismatch` or `unknown_entity`."""
    pairs = bronze.groupBy("source_lab", "entity")
    pairs = pairs.agg(
        *named_columns(
            row_count=_ROW_COUNT_EXPR, folder_count="count(DISTINCT source_month)"
        )
    )
    verdict = """CASE WHEN is_listed IS NULL THEN 'unknown_entity'
                      WHEN source_lab = entity THEN 'same'
                      WHEN source_lab = file_label THEN 'alias'
                      ELSE 'mismatch' END"""
    joined = pairs.join(
        roster.selectExpr("entity", "file_label", "true AS is_listed"), "entity", "left"
    )
    return joined.selectExpr(
        "source_lab", "entity", f"{verdict} AS verdict", "row_count", "folder_count"
    )


def get_submission_status(
    silver: DataFrame, roster: DataFrame, folders: DataFrame
) -> DataFrame:
    """Classify each monthly extract expected from a lab on the roster as `on_time`, `late` or `missing`.

    `silver` must include `source_month`. The delay is measured from the report month to the month of the earliest
    folder containing the extract.
    """
    folders = folders.select(
        *named_columns(
            source_month="folder_name",
            folder_month=month_number_of_date("period_start"),
        )
    )
    calendar = folders.agg(collect_set("folder_month")).scalar()
    expected = (
        roster.select(
            "entity",
            *named_columns(
                since=month_number_of_date("reporting_since"), calendar=calendar
            ),
        )
        .selectExpr("entity", "since", "explode(calendar) AS month")
        .where("since IS NULL OR month >= since")
    )
    deliveries = (
        filter_valid_months(
            silver.select("entity", "report_month", "source_month").distinct()
        )
        .join(folders, "source_month")
        .groupBy("entity", "month")
        .agg(
            *named_columns(
                months_late="greatest(min(folder_month) - month, 0)",
                folder_count=_ROW_COUNT_EXPR,
            )
        )
    )
    return expected.join(deliveries, ["entity", "month"], "left").select(
        "entity",
        *named_columns(
            report_month=format_month("month"),
            status="CASE WHEN months_late IS NULL THEN 'missing' WHEN months_late > 0 THEN 'late' ELSE 'on_time' END",
            months_late="months_late",
            folder_count="coalesce(folder_count, 0)",
        ),
    )


def column_profile(bronze: DataFrame) -> DataFrame:
    """Profile each extract column per folder: null count, exact distinct count and min/max (length for strings).

    All values are counted in a single pass and keep their type, so large integers stay distinct.
    """
    cols_by_type = {"string": "text", "bigint": "whole", "double": "seconds"}
    stack_args = ", ".join(
        ", ".join(
            [
                str(index),
                *(
                    name if dtype == target_type else f"{target_type}(NULL)"
                    for target_type in cols_by_type
                ),
            ]
        )
        for index, (name, dtype) in enumerate(EXTRACT.items())
    )
    unpivoted = bronze.select(
        "source_month",
        expr(f"stack({len(EXTRACT)}, {stack_args})").alias(
            "place", *cols_by_type.values()
        ),
    )
    profile = (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .withColumn(
            "magnitude",
            expr("coalesce(double(char_length(text)), double(whole), seconds)"),
        )
        .groupBy("source_month", "place")
        .agg(
            *named_columns(
                row_count="sum(count)",
                null_count="sum(if(magnitude IS NULL, count, 0))",
                distinct_count="count(magnitude)",
                min_value="min(magnitude)",
                max_value="max(magnitude)",
            )
        )
    )
    return profile.withColumn(
        "place", get(lit(list(EXTRACT)), "place")
    ).withColumnRenamed("place", "column_name")
