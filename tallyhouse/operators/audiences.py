"""Report audience analysis. A report's audience is the set of human users with a row for it in any lab or month."""

import math
from fractions import Fraction
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, desc, expr, lit

from tallyhouse.functions.expressions import named_columns
from tallyhouse.operators.joins import join_in_tiles, join_lookup, spread
from tallyhouse.operators.ordering import get_top_n_per_group
from tallyhouse.operators.silver import filter_human_users, filter_not_null
from tallyhouse.sources.scratch import Scratch, checkpoint_rows

SHORTLIST_SIZE = 63
"""Maximum reports per shortlist, limited by the number of bits in a non-negative `bigint`."""


def co_usage(silver: DataFrame, min_shared: int = 3) -> DataFrame:
    """Return all report pairs with at least `min_shared` (two or more) users in common, with Jaccard index and lift.

    Pairs come from a self-join on user, so a user of every report would produce the full Cartesian product. Prefix
    filtering avoids this by excluding each report's top `min_shared - 1` users by report count. A qualifying pair has
    at least one more shared user and is still found. Excluded users are looked up for candidates only; counts stay exact.
    """
    if min_shared < 2:
        raise ValueError("min_shared must be at least 2")
    usage_df = _user_report_pairs(silver)
    reports_per_user = usage_df.groupBy("user").agg(*named_columns(breadth="count(*)"))
    enriched_df = checkpoint_rows(join_lookup(usage_df, reports_per_user, "user"))
    top_users = get_top_n_per_group(
        enriched_df,
        ["report"],
        [desc("breadth"), desc("user")],
        min_shared - 1,
        "place",
    )
    reports = checkpoint_rows(
        top_users.groupBy("report")
        .agg(
            *named_columns(
                set_aside="collect_list(user)", cutoff="min(struct(breadth, user))"
            )
        )
        .join(
            usage_df.groupBy("report")
            .agg(*named_columns(users="count(*)"))
            .where(col("users") >= min_shared),
            "report",
        )
    )
    prefix_df = join_lookup(enriched_df.where("breadth > 1"), reports, "report").where(
        "NOT array_contains(set_aside, user)"
    )
    join_sides = [
        prefix_df.selectExpr("user", "breadth", f"report AS report_{side}")
        for side in "ab"
    ]
    pairs = join_in_tiles(*join_sides, "user", "breadth").where("report_a < report_b")
    pairs = pairs.groupBy("report_a", "report_b").agg(*named_columns(found="count(*)"))
    for side in "ab":
        pairs = join_lookup(
            pairs,
            reports.toDF(*(f"{name}_{side}" for name in reports.columns)),
            f"report_{side}",
        )

    # Shared users below the lower cutoff are already counted; the rest are in `set_aside` of the report with that cutoff.
    pair_cols = ["report_a", "report_b", "users_a", "users_b", "found"]
    excluded_users = pairs.selectExpr(
        *pair_cols,
        "explode(if(cutoff_a <= cutoff_b, set_aside_a, set_aside_b)) AS user",
        "if(cutoff_a <= cutoff_b, report_b, report_a) AS report",
    )
    pair_counts = (
        excluded_users.join(
            usage_df.withColumn("is_shared", lit(True)), ["user", "report"], "left"
        )
        .groupBy(*pair_cols)
        .agg(*named_columns(shared_users="found + count(is_shared)"))
        .where(col("shared_users") >= min_shared)
    )
    return pair_counts.withColumn(
        "all_users", reports_per_user.agg(F.count("*")).scalar()
    ).selectExpr(
        "report_a",
        "report_b",
        "shared_users",
        "users_a",
        "users_b",
        "shared_users / (users_a + users_b - shared_users) AS jaccard",
        "double(shared_users) * all_users / (double(users_a) * users_b) AS lift",
    )


def bundles(
    silver: DataFrame,
    max_size: int = 4,
    min_users: int = 3,
    min_support: Fraction = Fraction(1, 200),
) -> DataFrame:
    """Return all itemsets of 2 to `max_size` reports shared by at least `min_users` users and `min_support` of all users.

    Itemsets are extended one report at a time, pruning infrequent ones at each level. Baskets contain only frequent
    reports, of which there are at most mean basket size / `min_support`, and identical baskets are processed once.
    """
    with Scratch(silver.sparkSession) as scratch:
        return checkpoint_rows(
            _find_frequent_itemsets(
                _user_report_pairs(silver), max_size, min_users, min_support, scratch
            )
        )


def _find_frequent_itemsets(
    usage_df: DataFrame,
    max_size: int,
    min_users: int,
    min_support: Fraction,
    scratch: Scratch,
) -> DataFrame:
    total_users = usage_df.select("user").distinct().count()
    is_frequent = col("user_count") >= max(
        min_users, math.ceil(total_users * min_support)
    )
    frequent_df = scratch.keep(
        usage_df.groupBy("report")
        .agg(*named_columns(user_count="count(*)"))
        .where(is_frequent)
    )
    baskets = checkpoint_rows(
        join_lookup(usage_df, frequent_df, "report", how="left_semi")
        .groupBy("user")
        .agg(*named_columns(basket="sort_array(collect_list(report))"))
        .where("size(basket) > 1")
        .groupBy("basket")
        .agg(*named_columns(users="count(*)"))
    )
    item_cols = ["report_1"]
    candidates = baskets.selectExpr("*", "posexplode(basket) AS (place, report_1)")
    itemset_dfs = []
    for size in range(2, max_size + 1):
        next_item_expr = f"posexplode(slice(basket, place + 2, size(basket))) AS (step, report_{size})"
        candidates = spread(candidates, "basket", *item_cols).selectExpr(
            "*", next_item_expr
        )
        candidates = candidates.withColumn("place", expr("place + step + 1")).drop(
            "step"
        )
        item_cols.append(f"report_{size}")
        frequent_df = scratch.keep(
            candidates.groupBy(*item_cols)
            .agg(*named_columns(user_count="sum(users)"))
            .where(is_frequent)
        )
        itemset_dfs.append(
            frequent_df.select(
                *named_columns(reports=array(*item_cols), bundle_size=lit(size)),
                "user_count",
            )
        )
        candidates = join_lookup(candidates, frequent_df, *item_cols, how="left_semi")
    return reduce(DataFrame.union, itemset_dfs).withColumn(
        "support", col("user_count") / total_users
    )


def coverage_picks(
    silver: DataFrame, count: int = 10, shortlist: int = SHORTLIST_SIZE
) -> DataFrame:
    """Select up to `count` reports by greedy maximum coverage, each adding the most users not yet covered.

    Reports are picked from a shortlist of top candidates for as long as they provably outrank all others. The full
    table is scanned once per shortlist instead of once per pick, and the result matches the standard greedy algorithm.
    """
    uncovered_df = _user_report_pairs(silver)
    total_users = uncovered_df.select("user").distinct().count()
    picks: dict[str, int] = {}
    while new_picks := _pick_from_shortlist(
        uncovered_df, count - len(picks), min(shortlist, SHORTLIST_SIZE)
    ):
        picks |= new_picks
        if len(picks) == count:
            break
        covered_df = uncovered_df.where(col("report").isin(list(new_picks)))
        uncovered_df = checkpoint_rows(
            uncovered_df.join(covered_df, "user", "left_anti")
        )
    columns = {
        "pick_no": pa.array(range(1, len(picks) + 1), pa.int32()),
        "report_name": pa.array(list(picks), pa.string()),
        "new_users": pa.array(picks.values(), pa.int64()),
        "covered_users": pa.array(accumulate(picks.values()), pa.int64()),
    }
    result = silver.sparkSession.createDataFrame(pa.table(columns))
    return result.withColumn("coverage", col("covered_users") / total_users)


def _pick_from_shortlist(
    usage_df: DataFrame, count: int, shortlist: int
) -> dict[str, int]:
    """Return the next picks and their marginal gains. Gains never increase, so the top excluded report sets the cutoff."""
    top_reports = (
        usage_df.groupBy("report")
        .count()
        .orderBy(desc("count"), "report")
        .limit(shortlist + 1)
        .collect()
    )
    sort_keys = [(-user_count, report) for report, user_count in top_reports]
    cutoff = sort_keys.pop() if len(sort_keys) > shortlist else (0, "")
    candidates = [report for _, report in sort_keys]
    if not candidates:
        return {}
    # Encode each user's candidate reports as a bitmask, then aggregate to one row per distinct mask and set bit.
    mask_counts = checkpoint_rows(
        usage_df.where(col("report").isin(candidates))
        .withColumn(
            "bit", array_position(lit(candidates), col("report")).cast("int") - 1
        )
        .groupBy("user")
        .agg(*named_columns(mask="bit_or(shiftleft(1L, bit))"))
        .groupBy("mask")
        .count()
        .selectExpr("*", f"explode(sequence(0, {len(candidates) - 1})) AS bit")
        .where("getbit(mask, bit) = 1")
    )
    picks: dict[str, int] = {}
    picked_mask = 0
    while len(picks) < count and sort_keys and min(sort_keys) < cutoff:
        negated_gain, report = min(sort_keys)
        picks[report] = -negated_gain
        picked_mask |= 1 << candidates.index(report)
        gains = (
            mask_counts.where(f"(mask & {picked_mask}L) = 0")
            .groupBy("bit")
            .sum("count")
        )
        sort_keys = [(-gain, candidates[bit]) for bit, gain in gains.collect()]
    return picks


def _user_report_pairs(silver: DataFrame) -> DataFrame:
    """Return the distinct (`user`, `report`) pairs for human users."""
    df = filter_human_users(filter_not_null(silver, "report_name"))
    return checkpoint_rows(
        df.selectExpr("user_name_clean AS user", "report_name AS report").distinct()
    )
