"""Detection of accounts that are classified as human but behave like scheduled jobs or auto-refreshing dashboards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.functions.expressions import named_columns
from tallyhouse.models.fitting import fit_logistic
from tallyhouse.models.mixtures import fit_upper_component
from tallyhouse.operators.silver import filter_executed, filter_not_null
from tallyhouse.sources.scratch import checkpoint_rows

MIN_SCREEN_RATIO = 10
"""An auto-refreshing dashboard typically runs a report at least this many times as often as a human user."""


def automation_scores(silver: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Score each human account in each lab from 0 to 1 by how automated its activity looks.

    The features are `typical_executions`, the geometric mean of executions per report and month, and `regularity`,
    the fraction of active months between the account's first and last execution of a report.

    Scheduled job detection is supervised: `schedule_score` comes from a logistic regression that classifies system
    accounts, and is 0 if there are none. Dashboards have no labels and are no more regular than human users, but form
    a separate mixture component with much higher counts: `screen_score` is the probability of belonging to it.
    `automation_score` is the greater of the two, and `is_suspect` is true when it is at least `threshold`.
    """
    accounts = checkpoint_rows(_behaviour_features(silver))
    human_accounts = accounts.where("NOT is_system_account")
    score_cols = named_columns(
        schedule_score=F.round(
            fit_logistic(accounts, ["level", "regularity"], "is_system_account"), 6
        ),
        screen_score=F.round(
            fit_upper_component(human_accounts, "level", MIN_SCREEN_RATIO), 6
        ),
        automation_score="greatest(schedule_score, screen_score)",
    )
    feature_cols = [
        "executions",
        *named_columns(typical_executions="round(exp(level), 2)"),
        "active_months",
        "regularity",
    ]
    scored_df = human_accounts.select(
        "entity", "user_name_clean", *feature_cols, *score_cols
    )
    return scored_df.withColumn("is_suspect", col("automation_score") >= threshold)


def _behaviour_features(silver: DataFrame) -> DataFrame:
    account_keys = ["entity", "user_name_clean", "is_system_account"]
    # Take the maximum count per month so that a file delivered twice isn't double-counted.
    monthly_counts = (
        filter_executed(filter_not_null(silver, "entity", "user_name_clean"))
        .groupBy(*account_keys, "item_path", "month")
        .agg(*named_columns(runs="max(user_exec_count)"))
    )
    path_stats = monthly_counts.groupBy(*account_keys, "item_path").agg(
        *named_columns(
            runs="sum(runs)",
            log_runs="sum(ln(runs))",
            months="count(*)",
            span="max(month) - min(month) + 1",
        )
    )
    return path_stats.groupBy(*account_keys).agg(
        *named_columns(
            executions="sum(runs)",
            level="sum(log_runs) / sum(months)",
            active_months="max(months)",
            # Laplace smoothing keeps a single active month from looking perfectly regular.
            regularity="(sum(months) + 1) / (sum(span) + 2)",
        )
    )
