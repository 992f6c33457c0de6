"""Compute the changes to the layers caused by re-exported folders or re-sent files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, collect_set

from tallyhouse.functions.accounts import human_login
from tallyhouse.functions.expressions import named_columns
from tallyhouse.operators import gold
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.silver import clean
from tallyhouse.schema import BRONZE
from tallyhouse.sources.scratch import Scratch

DELIVERY_TARGET_KEY = ["source_month", "source_lab"]
"""Identifies one lab's file in one folder. A re-sent file overwrites all rows with the same key."""

LINE_KEY = ["delivery_id", "line_no"]
"""Identifies a line in the feed. Rows with the same key are duplicates introduced in transport."""

LAB_MONTH_KEY = ["entity", "report_month"]


def get_latest_deliveries(resends: DataFrame) -> DataFrame:
    """Return the latest delivery per target as bronze rows, without transport duplicates. Ties go to the highest ID."""
    latest = resends.groupBy(*DELIVERY_TARGET_KEY).agg(
        *named_columns(latest="max(struct(delivered_at, delivery_id))")
    )
    latest = latest.select(*DELIVERY_TARGET_KEY, "latest.*")
    # Duplicates are exact copies, so `distinct` is enough. It uses a hash aggregate where `dropDuplicates` would sort.
    return join_lookup(resends.distinct(), latest, *latest.columns).selectExpr(*BRONZE)


def compute_gold_changes(
    bronze: DataFrame, old_gold: DataFrame, updates: DataFrame, scratch: Scratch
) -> DataFrame:
    """Compute the changes to gold when `updates` overwrites the `bronze` rows with the same delivery target key.

    Only lab-months present in the replaced or new rows are re-aggregated and compared.
    """
    target_keys = scratch.keep(updates.select(*DELIVERY_TARGET_KEY).distinct())
    replaced = bronze.join(target_keys, DELIVERY_TARGET_KEY, "left_semi")
    affected_lab_months = scratch.keep(
        clean(replaced.unionByName(updates)).select(*LAB_MONTH_KEY).distinct()
    )
    new_silver = clean(
        bronze.join(target_keys, DELIVERY_TARGET_KEY, "left_anti").unionByName(updates)
    )
    new_gold = gold.summarise(
        join_lookup(new_silver, affected_lab_months, *LAB_MONTH_KEY)
    )
    return gold.compute_changes(
        join_lookup(old_gold, affected_lab_months, *LAB_MONTH_KEY), new_gold
    )


def compute_restatement(bronze: DataFrame, reload_df: DataFrame) -> DataFrame:
    """Return lab-months whose row, execution or active user counts would change if `reload_df` replaced its folders.

    Each row is read once and flagged as belonging to the before snapshot, the after snapshot, or both.
    """
    # There is one folder per month, so the names fit in a scalar subquery, which avoids shuffling bronze for a join.
    reloaded_folders = reload_df.agg(collect_set("source_month")).scalar()
    existing = bronze.select(
        *BRONZE,
        *named_columns(
            before="true", after=~array_contains(reloaded_folders, col("source_month"))
        ),
    )
    combined = clean(
        existing.unionByName(
            reload_df.selectExpr(*BRONZE, "false AS before", "true AS after")
        ),
        "before",
        "after",
    )
    snapshots = ("before", "after")
    per_user = combined.groupBy(*LAB_MONTH_KEY, human_login().alias("person")).agg(
        *named_columns(
            **{f"rows_{snapshot}": f"count_if({snapshot})" for snapshot in snapshots}
        ),
        *named_columns(
            **{
                f"executions_{snapshot}": f"sum(user_exec_count) FILTER (WHERE {snapshot})"
                for snapshot in snapshots
            }
        ),
    )
    metrics = {
        **{f"rows_{snapshot}": f"sum(rows_{snapshot})" for snapshot in snapshots},
        **{
            f"executions_{snapshot}": f"coalesce(sum(executions_{snapshot}), 0)"
            for snapshot in snapshots
        },
        **{
            f"users_{snapshot}": f"count(person) FILTER (WHERE rows_{snapshot} > 0)"
            for snapshot in snapshots
        },
    }
    change_type = "CASE WHEN rows_before = 0 THEN 'added' WHEN rows_after = 0 THEN 'removed' ELSE 'restated' END"
    return (
        per_user.groupBy(*LAB_MONTH_KEY)
        .agg(*named_columns(**metrics))
        .where(
            "rows_before != rows_after OR executions_before != executions_after OR users_before != users_after"
        )
        .selectExpr(*LAB_MONTH_KEY, f"{change_type} AS change_type", *metrics)
    )
