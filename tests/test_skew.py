"""Tests for skew-handling operators, checked against plain Python on skewed inputs."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhouse.operators import audiences
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import join_in_tiles, join_lookup
from tallyhouse.operators.ordering import add_row_numbers, with_running_sums
from tallyhouse.operators.silver import clean
from tallyhouse.operators.similarity import find_similar_labs
from tests.builders import make_df, make_bronze_row
from tests.comparison import get_physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def cramped(spark):
    """Return a session that simulates large inputs: 4 KB AQE thresholds, no auto-broadcast or partition coalescing."""
    session = spark.newSession()
    settings = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.coalescePartitions.enabled": "false",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.advisoryPartitionSizeInBytes": "4k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    }
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


def test_join_lookup_splits_skewed_partition_unlike_plain_join(cramped):
    df = cramped.range(20_000).selectExpr("id", "if(id % 4 > 0, 0, id) AS key")
    key_counts_df = df.groupBy("key").count()
    lookup_join_df = join_lookup(df, key_counts_df, "key")
    plain_join_df = df.join(key_counts_df, "key").select("id", "key", "count")
    assert collect_sorted_rows(lookup_join_df) == collect_sorted_rows(plain_join_df)
    assert "skew=true" in get_physical_plan(lookup_join_df)
    assert "skew=true" not in get_physical_plan(plain_join_df)


def test_tiled_join_emits_each_match_once_and_spreads_hot_key_across_partitions(spark):
    left_df, right_df = (
        spark.range(50).selectExpr("0 AS key", "50 AS size", f"id AS {side}")
        for side in "ab"
    )
    matches = (
        join_in_tiles(left_df, right_df, "key", "size", tile_rows=8)
        .select("a", "b", spark_partition_id())
        .collect()
    )
    assert sorted(match[:2] for match in matches) == [
        (a, b) for a in range(50) for b in range(50)
    ]
    assert max(Counter(match[2] for match in matches).values()) < len(matches) / 3


def test_row_numbers_are_consecutive_across_range_partitions(cramped):
    values = random.Random(1).sample(range(10**6), 500)
    df = make_df(cramped, [(value,) for value in [*values, None]], {"value": "bigint"})
    assert list(map(tuple, add_row_numbers(df, ["value"], "no").collect())) == list(
        enumerate([None, *sorted(values)], 1)
    )


def test_running_sums_carry_over_when_group_spans_range_partitions(cramped):
    rng = random.Random(2)
    rows = [
        (rng.choice(["big", "big", "big", None, "small"]), position, rng.randint(-3, 9))
        for position in range(400)
    ]
    group_totals, expected = Counter(), []
    for group, position, amount in rows:
        group_totals[group] += amount
        expected.append((group, position, amount, group_totals[group]))
    schema = {"lab": "string", "place": "int", "amount": "bigint"}
    result_df = with_running_sums(
        make_df(cramped, rows, schema), ["lab"], ["place"], ["amount"]
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        (*row, group_totals[row[0]]) for row in expected
    )


def test_connected_components_handles_edges_split_across_tasks(spark):
    chain = [(node, node + 1) for node in range(150)]
    star = [(1000, node) for node in range(1001, 1100)]
    edges_df = make_df(
        spark, [*chain, *star, *star, (2000, 2000)], {"a": "bigint", "b": "bigint"}
    )
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted_rows(
        connected_components(edges_df, edges_per_task=60)
    ):
        nodes_by_component[component].append(node)
    assert list(nodes_by_component.values()) == [
        list(range(151)),
        list(range(1000, 1100)),
        [2000],
    ]


@pytest.mark.parametrize("scale", [1, 12])
def test_similar_labs_match_brute_force_jaccard(cramped, scale):
    rng = random.Random(3)
    samples = (
        rng.sample(range(20 * scale), rng.randint(7 * scale, 19 * scale))
        for _ in range(60)
    )
    reports_by_lab = {
        f"lab{i:02}": {"common", *(f"r{i % 3 * 10 * scale + n}" for n in sample)}
        for i, sample in enumerate(samples)
    }
    expected = [
        (
            a,
            b,
            len(reports_a & reports_b),
            len(reports_a & reports_b) / len(reports_a | reports_b),
        )
        for (a, reports_a), (b, reports_b) in combinations(reports_by_lab.items(), 2)
        if min(len(reports_a), len(reports_b)) >= 10
        and 2 * len(reports_a & reports_b) >= len(reports_a | reports_b)
    ]
    rows = [
        make_bronze_row(entity=lab, report_name=report)
        for lab, reports in reports_by_lab.items()
        for report in reports
    ]
    assert len(expected) > 100
    assert collect_sorted_rows(find_similar_labs(make_df(cramped, rows))) == expected


def test_coverage_picks_with_small_shortlist_match_full_greedy_selection(spark):
    rng = random.Random(4)
    users_by_report = {
        f"r{i}": set(rng.sample(range(40), rng.randint(1, 15))) for i in range(12)
    }
    silver_df = clean(
        make_df(
            spark,
            [
                make_bronze_row(report_name=name, user_name=f"u{user_id}")
                for name in users_by_report
                for user_id in users_by_report[name]
            ],
        )
    )
    covered_users, expected = set(), []
    for _ in range(4):
        best_report = min(
            users_by_report,
            key=lambda name: (-len(users_by_report[name] - covered_users), name),
        )
        covered_users |= users_by_report[best_report]
        expected.append((best_report, len(covered_users)))
    picks_df = audiences.coverage_picks(silver_df, count=4, shortlist=2)
    assert [
        (row.report_name, row.covered_users) for row in picks_df.collect()
    ] == expected
