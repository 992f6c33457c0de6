"""Per-user report recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit, sequence, zeroifnull

from tallyhouse.functions.expressions import named_columns
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ordering import get_top_n_per_group, with_running_sums
from tallyhouse.operators.silver import (
    filter_human_users,
    filter_executed,
    filter_not_null,
)
from tallyhouse.sources.scratch import checkpoint_rows

HALF_LIFE_MONTHS = 2


def recommendations(silver: DataFrame, count: int = 5) -> DataFrame:
    """For each user in each lab, return the lab's top `count` reports that the user hasn't run there.

    Users tend to adopt reports that colleagues recently adopted, so a report's score is its user count in the lab,
    with exponential decay on the time since each user's first execution. The latest month is held out for evaluation.

    This avoids cross-joining users with their lab's full catalogue. A user's top unseen reports must be within
    `count` ranks of the top or after a report they have already run, so only those candidates are generated.
    """
    user_keys = ["entity", "user_name_clean"]
    user_reports = checkpoint_rows(
        filter_executed(
            filter_human_users(filter_not_null(silver, "entity", "report_name"))
        )
        .groupBy(*user_keys, "report_name")
        .agg(*named_columns(first="min(month)", last="max(month)"))
    )
    (latest_month,) = user_reports.agg(zeroifnull(F.max("last"))).first()
    history = user_reports.where(col("first") < latest_month)
    score = (
        f"round(sum(pow(0.5, ({latest_month} - 1 - first) / {HALF_LIFE_MONTHS})), 6)"
    )
    reports = history.groupBy("entity", "report_name").agg(
        *named_columns(score=score, place="1L")
    )
    reports = with_running_sums(
        reports, ["entity"], [desc("score"), "report_name"], ["place"]
    )
    reports = checkpoint_rows(
        reports.selectExpr("entity", "report_name", "score", "place_so_far AS place")
    )

    seen_ranks = join_lookup(history, reports, "entity", "report_name").select(
        *user_keys, "place"
    )
    start_ranks = seen_ranks.union(
        history.select(*user_keys).distinct().withColumn("place", lit(0))
    )
    unseen_ranks = (
        start_ranks.withColumn("step", explode(sequence(lit(0), lit(count))))
        .groupBy(*user_keys, expr("place + step AS place"))
        .agg(*named_columns(is_seen="min(step) = 0"))
        .where("NOT is_seen")
    )
    top_ranks = get_top_n_per_group(
        unseen_ranks, user_keys, ["place"], count, "pick_no"
    )
    return join_lookup(top_ranks, reports, "entity", "place").select(
        *user_keys, "pick_no", "report_name", "score"
    )
