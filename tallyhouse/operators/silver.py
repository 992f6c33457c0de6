"""Silver layer: month and account normalization, validation rules and deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, concat_ws, expr, when

from tallyhouse.functions.accounts import account_parts, normalize_account, human_login
from tallyhouse.functions.expressions import evaluate_once, named_columns
from tallyhouse.functions.months import is_valid_month, month_number, normalize_month
from tallyhouse.operators.joins import join_lookup
from tallyhouse.schema import EXTRACT, FIGURES, SILVER, require_columns

REQUIRED_COLUMNS = (*EXTRACT, "source_lab")

_MEASURES = [
    name for name in FIGURES if name not in ("user_exec_count", "nb_executions")
]


def clean(bronze: DataFrame, *extra_cols: str) -> DataFrame:
    """Map each bronze row to one silver row, with `extra_cols` appended. Supports streaming and never shuffles."""
    require_columns(bronze, REQUIRED_COLUMNS)
    normalized = {
        "report_month": normalize_month("report_month"),
        "user_name_raw": normalize_account("user_name"),
    }
    return (
        bronze.withColumns(normalized)
        .withColumns(account_parts(col("user_name_raw")))
        .selectExpr(*SILVER, *extra_cols)
    )


def filter_valid_months(silver: DataFrame) -> DataFrame:
    """Keep rows with a valid report month and add its month number as `month`."""
    return silver.withColumn(
        "month", evaluate_once(month_number("report_month"))
    ).where("month IS NOT NULL")


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all `columns` are non-null. Unlike `dropna`, this is pushed down to the Parquet scan."""
    return df.where(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def filter_human_users(silver: DataFrame) -> DataFrame:
    """Keep rows that have a login and don't belong to a system account."""
    return filter_not_null(
        silver.withColumn("user_name_clean", evaluate_once(human_login())),
        "user_name_clean",
    )


def filter_executed(silver: DataFrame) -> DataFrame:
    """Keep rows with at least one execution, then apply `filter_valid_months`."""
    return filter_valid_months(silver.where("user_exec_count > 0"))


def with_rejection_reasons(silver: DataFrame) -> DataFrame:
    """Add `reasons`, a comma-separated list of the validation rules a row fails; empty for valid rows."""
    rules = {
        "bad_month": ~is_valid_month("report_month"),
        "no_entity": expr("coalesce(entity, '') = ''"),
        "no_user": expr("coalesce(user_name_clean, '') = ''"),
        "bad_count": expr(
            "user_exec_count IS NULL OR user_exec_count < 1 OR user_exec_count > nb_executions"
        ),
        "negative_measure": expr(" OR ".join(f"{name} < 0" for name in _MEASURES)),
        "above_max": expr(
            "greatest(avg_total_duration_sec, p95_total_duration_sec) > max_total_duration_sec"
        ),
    }
    return silver.withColumn(
        "reasons",
        concat_ws(",", *(when(failed, name) for name, failed in rules.items())),
    )


def deduplicate_with_counts(silver: DataFrame) -> DataFrame:
    """Deduplicate silver rows, recording each row's number of occurrences in `copies`."""
    return silver.groupBy(*SILVER).agg(*named_columns(copies="count(*)"))


def get_first_distinct_rows(silver: DataFrame, n: int) -> DataFrame:
    """Return the first `n` distinct rows, sorted by all silver columns.

    These fall within the first `n` lab-months, so no other rows are compared or shuffled.
    """
    keys = ["entity", "report_month"]
    first_lab_months = broadcast(
        silver.select(*keys).distinct().orderBy(*keys).limit(n)
    )
    return (
        join_lookup(silver, first_lab_months, *keys)
        .distinct()
        .orderBy(*SILVER)
        .limit(n)
    )


def deduplicate_by_latest_folder(silver: DataFrame, folders: DataFrame) -> DataFrame:
    """Keep each lab-month only from the latest folder that contains it, and drop exact duplicates.

    `silver` must include `source_month`. Folders are ordered by `period_start`, unlisted ones first, then by name.
    Rows without a lab or a valid month can't be matched to a later delivery, so they are never superseded.
    """
    keys = ["entity", "report_month"]
    deliveries = filter_valid_months(
        filter_not_null(silver, "entity").select(*keys, "source_month").distinct()
    )
    # Restrict to lab-months delivered more than once to keep the lookup side of the join small.
    redelivered = (
        deliveries.join(
            folders.selectExpr("folder_name AS source_month", "period_start"),
            "source_month",
            "left",
        )
        .groupBy(*keys)
        .agg(
            *named_columns(
                latest="max(struct(period_start, source_month)).source_month",
                folder_count="count(*)",
            )
        )
        .where("folder_count > 1")
    )
    joined = join_lookup(silver.distinct(), redelivered, *keys, how="left")
    return joined.where("latest IS NULL OR latest = source_month").selectExpr(
        *silver.columns
    )
