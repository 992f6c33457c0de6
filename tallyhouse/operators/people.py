"""User profiles and grouping of labs by shared logins."""

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import named_columns
from tallyhouse.functions.months import month_number, format_month
from tallyhouse.operators.graph import components_by_shared_key
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.silver import filter_human_users, filter_not_null
from tallyhouse.sources.scratch import checkpoint_rows


def user_directory(silver: DataFrame) -> DataFrame:
    """Build one profile per human login.

    Multiple domains or labs may indicate different people who have the same login and are counted as one user.
    `home_entity` is the lab where the login has the most executions, with ties broken by ascending name.
    """
    dimensions = ["user_domain", "entity", "report_name"]
    per_dimension = (
        filter_human_users(silver)
        .withColumn("month", month_number("report_month"))
        .groupingSets(
            [["user_name_clean", dimension] for dimension in dimensions],
            "user_name_clean",
            *dimensions
        )
        .agg(
            *named_columns(
                executions="coalesce(sum(user_exec_count), 0)",
                first="min(month)",
                last="max(month)",
            )
        )
    )
    return per_dimension.groupBy("user_name_clean").agg(
        *named_columns(
            domains="sort_array(collect_list(user_domain))",
            lab_count="count(entity)",
            report_count="count(report_name)",
            # Every row has a domain, so that grouping set counts each execution exactly once.
            total_executions="sum(executions) FILTER (WHERE user_domain IS NOT NULL)",
            home_entity="min_by(entity, struct(-executions, entity)) FILTER (WHERE entity IS NOT NULL)",
            first_month=format_month("min(first)"),
            last_month=format_month("max(last)"),
        )
    )


def group_labs_by_shared_logins(silver: DataFrame) -> DataFrame:
    """Group labs into connected components by shared logins, using the minimum lab name as `group_id`."""
    login_expr = (
        "CASE WHEN NOT is_system_account THEN nullif(user_name_clean, '') END AS login"
    )
    logins = checkpoint_rows(
        filter_not_null(silver, "entity").selectExpr("entity", login_expr).distinct()
    )
    components = components_by_shared_key(
        filter_not_null(logins, "login"), "entity", "login"
    )
    groups = components.groupBy("component").agg(
        *named_columns(group_id="min(entity)", group_size="count(*)")
    )
    labs = (
        logins.select("entity")
        .distinct()
        .join(join_lookup(components, groups, "component"), "entity", "left")
    )
    return labs.select(
        "entity",
        *named_columns(
            group_id="coalesce(group_id, entity)", group_size="coalesce(group_size, 1)"
        )
    )
