"""Gold layer: one aggregated row per lab, month, report and account."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.accounts import account_parts
from tallyhouse.functions.expressions import named_columns
from tallyhouse.functions.rounding import (
    MEASURED_DECIMALS,
    SECOND_DECIMALS,
    scaled_value_sql,
    mean_from_scaled_sum,
    round_fixed_point,
    scaled_sum_sql,
)
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.schema import GOLD, GOLD_GRAIN, GOLD_KEYS, GOLD_MEASURES, Schema

# Maps each gold mean to its silver source column, output decimal places and measured decimal places.
_SECONDS = (SECOND_DECIMALS, MEASURED_DECIMALS)
_WHOLE = (0, 0)
_MEANS = {
    "avg_duration_sec": ("avg_total_duration_sec", *_SECONDS),
    "p95_duration_sec": ("p95_total_duration_sec", *_SECONDS),
    "avg_data_retrieval_sec": ("avg_data_retrieval_sec", *_SECONDS),
    "avg_processing_sec": ("avg_processing_sec", *_SECONDS),
    "avg_rendering_sec": ("avg_rendering_sec", *_SECONDS),
    "avg_row_count": ("avg_row_count", *_WHOLE),
    "avg_byte_count": ("avg_byte_count", *_WHOLE),
}

PARTIAL_AGGREGATES: Schema = {
    "executions": "bigint",
    "longest": "double",
    **{
        f"{mean}_{suffix}": dtype
        for mean in _MEANS
        for suffix, dtype in (("units", "double"), ("values", "bigint"))
    },
}
"""Intermediate state for deriving gold measures. Unlike the final measures, it can be merged incrementally."""


def summarise(silver: DataFrame, *dealt_by: str) -> DataFrame:
    """Aggregate silver to gold. Input partitioned by `dealt_by` columns derived from the gold keys is not reshuffled.

    Executions come from `user_exec_count`: `nb_executions` is the report's total, repeated on every account's
    row, so summing it would overcount. Means are unweighted.
    """
    return with_measures(aggregate_silver(silver, *dealt_by)).selectExpr(*GOLD)


def aggregate_silver(silver: DataFrame, *dealt_by: str) -> DataFrame:
    """Compute `PARTIAL_AGGREGATES` at the gold grain."""
    aggregates = {
        "executions": "sum(user_exec_count)",
        "longest": "max(max_total_duration_sec)",
    }
    for mean, (column, _, measured_decimals) in _MEANS.items():
        aggregates |= {
            f"{mean}_units": scaled_sum_sql(column, measured_decimals),
            f"{mean}_values": f"count({column})",
        }
    return silver.groupBy(*GOLD_GRAIN, *dealt_by).agg(*named_columns(**aggregates))


def to_partial_aggregates(silver: DataFrame) -> DataFrame:
    """Project each silver row to `PARTIAL_AGGREGATES` for `merge_partial_aggregates`, without a shuffle."""
    projections = {"executions": "user_exec_count", "longest": "max_total_duration_sec"}
    for mean, (column, _, measured_decimals) in _MEANS.items():
        projections |= {
            f"{mean}_units": scaled_value_sql(column, measured_decimals),
            f"{mean}_values": f"bigint({column} IS NOT NULL)",
        }
    return silver.select(*GOLD_GRAIN, *named_columns(**projections))


def merge_partial_aggregates(partials: DataFrame, *dealt_by: str) -> DataFrame:
    """Merge the `PARTIAL_AGGREGATES` that belong to the same gold row."""
    aggregates = {name: f"sum({name})" for name in PARTIAL_AGGREGATES} | {
        "longest": "max(longest)"
    }
    return partials.groupBy(*GOLD_GRAIN, *dealt_by).agg(*named_columns(**aggregates))


def with_measures(partials: DataFrame) -> DataFrame:
    """Add the final gold measures and derived account keys to rows of `PARTIAL_AGGREGATES`."""
    means = {
        mean: mean_from_scaled_sum(f"{mean}_units", f"{mean}_values", *decimals)
        for mean, (_, *decimals) in _MEANS.items()
    }
    measures = {
        "total_executions": col("executions"),
        "max_duration_sec": _round_seconds("longest"),
        **means,
    }
    return partials.withColumns(measures | account_parts(col("user_name_raw")))


def execution_rows(silver: DataFrame) -> DataFrame:
    """Project silver to the gold keys, `total_executions` and `max_duration_sec`, without aggregating.

    Sums, maxima and distinct counts give the same results on these rows as on gold. When gold isn't materialised,
    KPIs that need no means can use them to avoid the wide shuffle of the gold aggregation.
    """
    measures = named_columns(
        total_executions="user_exec_count",
        max_duration_sec=_round_seconds("max_total_duration_sec"),
    )
    return silver.select(*GOLD_KEYS, *measures)


def account_totals(gold: DataFrame) -> DataFrame:
    """Sum executions by lab, report and account across all months and paths.

    KPIs that only sum executions and count distinct names give the same results on this much smaller dataset.
    """
    grouped = gold.groupBy("entity", "report_name", "user_name_raw")
    return _with_all_keys(
        grouped.agg(*named_columns(total_executions="sum(total_executions)"))
    )


def filter_month(gold: DataFrame, month: str) -> DataFrame:
    """Keep the rows for one month, given as YYYY-MM."""
    return gold.where(col("report_month") == month)


def compute_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compute the change set from `old` to `new`, with `change_type` set to `insert`, `update` or `delete`.

    Deletes contain the old measures; inserts and updates contain the new ones.
    """
    measures_sql = f"struct({', '.join(GOLD_MEASURES)})"
    before = old.selectExpr(*GOLD_GRAIN, f"{measures_sql} AS before")
    after = new.selectExpr(*GOLD_GRAIN, f"{measures_sql} AS after")
    changed = join_null_safe(before, after, GOLD_GRAIN, "full").where(
        "before IS DISTINCT FROM after"
    )
    change_type_sql = "CASE WHEN before IS NULL THEN 'insert' WHEN after IS NULL THEN 'delete' ELSE 'update' END"
    return (
        _with_all_keys(changed)
        .selectExpr(
            *GOLD_KEYS,
            "coalesce(after, before) AS measures",
            f"{change_type_sql} AS change_type",
        )
        .selectExpr(*GOLD_KEYS, "measures.*", "change_type")
    )


def _with_all_keys(df: DataFrame) -> DataFrame:
    """Derive the account columns from `user_name_raw`. Recomputing them is cheaper than shuffling them."""
    return df.withColumns(account_parts(col("user_name_raw")))


def _round_seconds(column: str) -> Column:
    return round_fixed_point(column, SECOND_DECIMALS, MEASURED_DECIMALS)
