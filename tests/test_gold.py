"""Tests for gold aggregation and rounding, and for KPIs on inputs small enough to verify by hand."""

import random
from decimal import ROUND_HALF_UP, Decimal

from tallyhouse.operators import filters, kpis
from tallyhouse.operators.gold import compute_changes, summarise
from tallyhouse.operators.silver import clean
from tallyhouse.schema import GOLD
from tests.builders import make_df, make_bronze_row
from tests.comparison import collect_sorted_rows


def make_gold(spark, rows):
    return summarise(clean(make_df(spark, rows)))


def test_aggregates_by_normalized_month_and_account(spark):
    gold_df = make_gold(
        spark,
        [
            make_bronze_row(
                avg_total_duration_sec=1.00,
                max_total_duration_sec=0.285,
                avg_row_count=1,
                avg_byte_count=None,
            ),
            make_bronze_row(
                report_month="mar-26",
                user_name=" north\\ADA",
                user_exec_count=3,
                avg_total_duration_sec=1.01,
                max_total_duration_sec=0.1,
                p95_total_duration_sec=None,
                avg_row_count=-2,
                avg_byte_count=None,
            ),
        ],
    )
    group_keys = (
        "OSLO",
        "2026-03",
        "Yield",
        "/Floor/Yield",
        "ada",
        "north\\ada",
        "NORTH",
        False,
    )
    assert gold_df.dtypes == list(GOLD.items())
    assert collect_sorted_rows(gold_df) == [
        (*group_keys, 5, 1.01, 0.29, 3.0, 1.0, 0.25, 0.25, -1.0, None)
    ]


def test_rounding_matches_decimal_half_up_with_frequent_ties(spark):
    rng = random.Random(1)
    values_by_lab = {
        f"lab{i}": [base + 5 * rng.randint(-40, 40) for _ in range(rng.randint(1, 6))]
        for i, base in enumerate([0, 1000, 86_400_000, 10**11] * 500)
    }
    rows = [
        make_bronze_row(
            entity=lab,
            avg_total_duration_sec=value / 1000,
            max_total_duration_sec=value / 1000,
            avg_byte_count=value,
        )
        for lab, values in values_by_lab.items()
        for value in values
    ]

    def round_half_up(value: Decimal, step: str) -> float:
        return float(value.quantize(Decimal(step), ROUND_HALF_UP))

    means = {
        lab: Decimal(sum(values)) / len(values) for lab, values in values_by_lab.items()
    }
    expected = [
        (
            lab,
            round_half_up(mean / 1000, "0.01"),
            round_half_up(Decimal(max(values_by_lab[lab])) / 1000, "0.01"),
            round_half_up(mean, "1"),
        )
        for lab, mean in means.items()
    ]
    gold_df = make_gold(spark, rows).select(
        "entity", "avg_duration_sec", "max_duration_sec", "avg_byte_count"
    )
    assert collect_sorted_rows(gold_df) == collect_sorted_rows(expected)


def test_headline_deduplicates_logins_across_domains_and_excludes_system_accounts(
    spark,
):
    accounts = ["NORTH\\ada", "SOUTH\\ada", "NORTH\\", "NT SERVICE\\host", None]
    gold_df = make_gold(
        spark,
        [
            *(make_bronze_row(user_name=account) for account in accounts),
            make_bronze_row(entity=None, report_name=None),
        ],
    )
    assert collect_sorted_rows(kpis.headline(gold_df)) == [(12, 1, 2, 1)]


def test_top_reports_break_ties_by_name_and_sort_null_totals_last(spark):
    executions_by_report = {"b": 5, "a": 5, None: 5, "c": 9, "d": None, "e": -1}
    gold_df = make_gold(
        spark,
        [
            make_bronze_row(report_name=name, user_exec_count=count)
            for name, count in executions_by_report.items()
        ],
    )
    assert [row.report_name for row in kpis.top_reports(gold_df, top=5).collect()] == [
        "c",
        None,
        "a",
        "b",
        "e",
    ]


def test_reports_with_equal_byte_counts_share_rank(spark):
    bytes_by_report = {"a": 9, "b": 5, "c": 5, "d": 1, "e": None, None: 99}
    gold_df = make_gold(
        spark,
        [
            make_bronze_row(report_name=name, avg_byte_count=size)
            for name, size in bytes_by_report.items()
        ],
    )
    ranks_df = kpis.heaviest_breakdown(gold_df, top=2).select(
        "report_name", "global_rank"
    )
    assert collect_sorted_rows(ranks_df) == [("a", 1), ("b", 2), ("c", 2)]


def test_combines_filters_and_ignores_empty_lists(spark):
    gold_df = make_gold(
        spark,
        [
            make_bronze_row(),
            make_bronze_row(entity="ROME"),
            make_bronze_row(entity=None),
            make_bronze_row(user_name="bob"),
        ],
    )
    assert filters.apply_filters(gold_df, entities=[], report_names=None).count() == 4
    assert filters.apply_filters(gold_df, entities=["OSLO", None]).count() == 2
    assert (
        filters.apply_filters(gold_df, entities=["OSLO"], user_names=["ada"]).count()
        == 1
    )


def test_compute_changes_matches_null_keys_and_skips_unchanged_rows(spark):
    old_df = make_gold(
        spark,
        [
            make_bronze_row(entity=None),
            make_bronze_row(entity="GONE"),
            make_bronze_row(user_name=None, avg_row_count=None),
        ],
    )
    new_df = make_gold(
        spark,
        [
            make_bronze_row(entity=None),
            make_bronze_row(entity="NEW"),
            make_bronze_row(user_name=None, avg_row_count=7),
        ],
    )
    changes_df = compute_changes(old_df, new_df).select(
        "entity", "user_domain", "avg_row_count", "change_type"
    )
    assert collect_sorted_rows(changes_df) == [
        ("GONE", "NORTH", 100.0, "delete"),
        ("NEW", "NORTH", 100.0, "insert"),
        ("OSLO", "UNKNOWN", 7.0, "update"),
    ]
