"""Tests for the analysis queries against hand-computed results, using synthetic rows around each threshold."""

from tests.builders import make_bronze_row

SYSTEM_ACCOUNT = "NT SERVICE\\host"


def make_monthly_rows(*months: str, **overrides: object) -> list[dict]:
    return [make_bronze_row(report_month=month, **overrides) for month in months]


def make_user_report_rows(**reports_by_user: str) -> list[dict]:
    return [
        make_bronze_row(user_name=user, report_name=name)
        for user, reports in reports_by_user.items()
        for name in reports
    ]


def test_monthly_trend_handles_gaps_and_year_boundary(answer):
    rows = make_monthly_rows("2025-11", user_exec_count=None, user_name=SYSTEM_ACCOUNT)
    assert answer(
        "lab_monthly_trend",
        rows
        + make_monthly_rows("2025-12", "2026-01", "2026-01", "2026-03", "Sept 2026"),
    ) == [
        ("OSLO", "2025-11", 0, 1, 0, None, None, 0, 0),
        ("OSLO", "2025-12", 2, 1, 1, 0, None, 2, 2),
        ("OSLO", "2026-01", 4, 1, 1, 2, 1.0, 6, 4),
        ("OSLO", "2026-03", 2, 1, 1, None, None, 6, 6),
    ]


def test_report_adoption_is_counted_once_per_lab(answer):
    rows = make_monthly_rows("2026-01", "2026-03") + make_monthly_rows(
        "2026-01", entity="ROME", user_exec_count=0
    )
    assert answer(
        "report_adoption",
        [*rows, make_bronze_row(entity="ROME"), make_bronze_row(report_name="Scrap")],
    ) == [
        ("Scrap", "2026-03", 1, 1, 1, 0.5),
        ("Yield", "2026-01", 1, 1, 1, 1.0),
        ("Yield", "2026-03", 2, 1, 2, 1.0),
    ]


def test_retention_and_lifecycle_track_new_lapsed_and_returning_users(answer):
    rows = make_monthly_rows("2025-12", "2026-02") + make_monthly_rows(
        "2025-12", "2026-01", user_name="bo"
    )
    rows += make_monthly_rows("2026-02", user_name="cy") + make_monthly_rows(
        "2026-01", user_name=SYSTEM_ACCOUNT
    )
    assert answer("user_retention_cohorts", rows) == [
        ("2025-12", 0, 2, 2, 1.0),
        ("2025-12", 1, 2, 1, 0.5),
        ("2025-12", 2, 2, 1, 0.5),
        ("2026-02", 0, 1, 1, 1.0),
    ]
    assert answer("user_lifecycle", rows) == [
        ("OSLO", "2025-12", 2, 2, 0, 0, 0),
        ("OSLO", "2026-01", 1, 0, 1, 0, 1),
        ("OSLO", "2026-02", 2, 1, 0, 1, 1),
    ]


def test_user_directory_merges_domains_and_breaks_ties_by_lab_name(answer):
    rows = [
        make_bronze_row(entity="ROME"),
        make_bronze_row(user_name=" south\\ADA", report_month="Jan-26"),
        make_bronze_row(user_name=SYSTEM_ACCOUNT),
    ]
    rows += [
        make_bronze_row(entity=None, user_exec_count=9),
        make_bronze_row(user_name="", entity=None, report_month=None),
    ]
    assert answer("user_directory", rows) == [
        ("", ["UNKNOWN"], 0, 1, 2, None, None, None),
        ("ada", ["NORTH", "SOUTH"], 2, 1, 13, "OSLO", "2026-01", "2026-03"),
    ]


def test_lab_components_ignore_empty_logins_and_system_accounts(answer):
    labs_by_user = {"ada": "AB", "bo": "BC", "": "CD", SYSTEM_ACCOUNT: "CD"}
    rows = [
        make_bronze_row(entity=lab, user_name=user)
        for user, labs in labs_by_user.items()
        for lab in labs
    ]
    assert answer("lab_user_components", rows) == [
        ("A", "A", 3),
        ("B", "A", 3),
        ("C", "A", 3),
        ("D", "D", 1),
    ]


def test_report_is_dormant_after_three_months_relative_to_latest_lab_month(answer):
    rows = make_monthly_rows(
        "2025-10", "2025-12", item_path="/old"
    ) + make_monthly_rows("2026-01", item_path="/recent")
    rows += [
        make_bronze_row(),
        make_bronze_row(item_path="/old", user_exec_count=0),
        *make_monthly_rows("2026-07", entity="ROME"),
    ]
    assert answer("dormant_reports", rows) == [("OSLO", "/old", "2025-12", 3, 2, 4)]


def test_subscription_is_unattended_after_three_months_without_human_usage(answer):
    rows = [
        make_bronze_row(report_name=name, user_name=SYSTEM_ACCOUNT) for name in "abc"
    ]
    rows += make_monthly_rows("2025-12", report_name="a") + make_monthly_rows(
        "2026-01", report_name="b"
    )
    rows += make_monthly_rows(
        "2025-12",
        "2026-01",
        report_name="c",
        user_name=SYSTEM_ACCOUNT,
        avg_total_duration_sec=None,
    )
    assert answer("unattended_subscriptions", rows) == [
        ("OSLO", "a", 2, 3.0, "2025-12"),
        ("OSLO", "c", 4, 3.0, None),
    ]


def test_folder_usage_rolls_up_to_all_ancestors(answer):
    rows = [
        make_bronze_row(item_path="//A/B/r/"),
        make_bronze_row(item_path="/A/s", user_name=SYSTEM_ACCOUNT),
        make_bronze_row(item_path="/top"),
    ]
    assert answer("folder_usage", rows) == [
        ("OSLO", "/A", 1, 4, 2, 2, 1),
        ("OSLO", "/A/B", 2, 2, 0, 1, 1),
    ]


def test_report_names_cluster_transitively_within_edit_distance_one(answer):
    rows = [
        make_bronze_row(report_name=name)
        for name in ("Yield", "Yield", "y_el d", "Yel", "Scrap", "Srcap")
    ]
    assert answer("report_name_families", rows) == [
        *[("Scrap", 1, "Scrap", 1), ("Srcap", 1, "Srcap", 1)],
        *[("Yel", 1, "Yield", 3), ("Yield", 2, "Yield", 3), ("y_el d", 1, "Yield", 3)],
    ]


def test_co_usage_and_bundles_require_three_shared_users(answer):
    rows = make_user_report_rows(
        ada="abcd", bo="abcd", cy="abc", di="a", ed="e", **{SYSTEM_ACCOUNT: "abcd"}
    )
    assert answer("report_co_usage", rows) == [
        ("a", "b", 3, 4, 3, 0.75, 1.25),
        ("a", "c", 3, 4, 3, 0.75, 1.25),
        ("b", "c", 3, 3, 3, 1.0, 15 / 9),
    ]
    assert answer("report_bundles", rows) == [
        (list(names), len(names), 3, 0.6) for names in ("ab", "abc", "ac", "bc")
    ]


def test_bundles_require_half_percent_support(answer):
    baskets = ["ab"] * 4 + ["cd"] * 3 + ["e"] * 793
    assert answer(
        "report_bundles",
        make_user_report_rows(**{f"u{i}": names for i, names in enumerate(baskets)}),
    ) == [(["a", "b"], 2, 4, 0.005)]


def test_flags_regression_above_twice_the_six_month_lower_median(answer):
    p95_by_month = {
        "2025-08": 0.1,
        "2025-09": 2.0,
        "2025-12": 50.0,
        "2026-01": 4.0,
        "2026-02": 3.0,
        "2026-03": 7.5,
    }
    rows = [
        make_bronze_row(report_month=month, p95_total_duration_sec=value)
        for month, value in p95_by_month.items()
    ]
    assert answer("performance_regressions", rows) == [
        ("OSLO", "/Floor/Yield", "2026-03", 7.5, 3.0, 4, 2.5)
    ]


def test_pareto_flags_reports_with_preceding_cumulative_share_below_eighty_percent(
    answer,
):
    duration_by_report = {"a": 1.0, "b": 1.0, "c": 3.0, "d": 0.0}
    rows = [
        make_bronze_row(report_name=name, avg_total_duration_sec=value)
        for name, value in duration_by_report.items()
    ]
    assert answer("server_time_pareto", rows) == [
        ("OSLO", "a", 2.0, 2, 0.2, 0.8, True),
        ("OSLO", "b", 2.0, 3, 0.2, 1.0, False),
        ("OSLO", "c", 6.0, 1, 0.6, 0.6, True),
    ]


def test_peer_benchmark_requires_at_least_three_peers(answer):
    rows = [
        make_bronze_row(entity=lab, avg_total_duration_sec=value)
        for lab, value in zip("ABCD", [1.0, 1.0, 3.0, 8.0])
    ]
    rows += [make_bronze_row(entity=lab, report_name="Scrap") for lab in "AB"]
    assert answer("lab_peer_benchmark", rows) == [
        *[("A", "Yield", 1.0, 4, 2.0, 0.5, 0), ("B", "Yield", 1.0, 4, 2.0, 0.5, 0)],
        *[("C", "Yield", 3.0, 4, 2.0, 1.5, 2), ("D", "Yield", 8.0, 4, 2.0, 4.0, 3)],
    ]


def test_duration_percentiles_are_weighted_by_execution_count(answer):
    executions_by_duration = {1.0: 50, 2.0: 39, 3.0: 1, 4.0: 9, 5.0: 1}
    rows = [
        make_bronze_row(avg_total_duration_sec=seconds, user_exec_count=count)
        for seconds, count in executions_by_duration.items()
    ]
    assert answer(
        "duration_percentiles", [*rows, make_bronze_row(user_name=SYSTEM_ACCOUNT)]
    ) == [("OSLO", "2026-03", 100, 1.0, 3.0, 4.0)]


def test_empty_filter_matches_all_rows_and_null_value_matches_none(answer):
    rows = [
        make_bronze_row(),
        make_bronze_row(user_name=SYSTEM_ACCOUNT, avg_total_duration_sec=2.5),
        make_bronze_row(entity=None),
    ]
    filter_rows = [
        (1, None, [], None),
        (2, ["OSLO", "OSLO", None], None, ["ada"]),
        (3, [None], None, None),
    ]
    headlines = answer("kpi_filtered_headline", rows, dashboard_filters=filter_rows)
    assert headlines == [(1, 6, 1, 1, 1), (2, 2, 1, 1, 1), (3, None, 0, 0, 0)]
    assert answer("kpi_filtered_top_reports", rows, dashboard_filters=filter_rows) == [
        (1, "Yield", None, 2, 1, 1.5, 2),
        (1, "Yield", "OSLO", 4, 2, 2.0, 1),
        (2, "Yield", "OSLO", 2, 1, 1.5, 1),
    ]


def test_filter_totals_distinguish_null_keys_from_subtotals(answer):
    rows = [
        make_bronze_row(),
        make_bronze_row(
            entity=None, report_month="Sept 2025", max_total_duration_sec=9.005
        ),
    ]
    totals = answer("kpi_filter_totals", rows)
    assert len(totals) == 12
    assert [row for row in totals if row[1:3] == (False, False)] == [
        (False, False, False, None, None, None, 4, 9.01, 1),
        (True, False, False, None, None, None, 2, 9.01, 0),
        (True, False, False, "OSLO", None, None, 2, 4.0, 1),
    ]


def test_forecasts_include_only_recently_active_reports_and_users(answer):
    rows = make_monthly_rows("2026-02", "2026-02", "2026-03") + make_monthly_rows(
        "2026-02", report_name="a", user_name="bo"
    )
    rows += make_monthly_rows("2025-12", "2026-03", report_name="b", user_name="cy")
    rows += make_monthly_rows("2025-11", "2026-03", report_name="c", user_name="di")
    assert [row[:-1] for row in answer("execution_forecast", rows)] == [
        ("OSLO", "Yield", "2026-03", 4, 2),
        ("OSLO", "a", "2026-03", 2, 0),
        ("OSLO", "b", "2026-03", 0, 2),
    ]
    lapse_predictions = answer("user_lapse_prediction", rows)
    assert [row[:-1] for row in lapse_predictions] == [
        ("ada", "2026-03", 4, False),
        ("bo", "2026-03", 2, True),
    ]


def test_forecasts_use_full_history(answer):
    rows = make_monthly_rows(
        "2025-10", "2025-11", "2026-01", "2026-02", "2026-02", "2026-03"
    )
    for query in ("execution_forecast", "user_lapse_prediction"):
        low_usage, high_usage = (
            answer(query, rows + make_monthly_rows("2001-01", user_exec_count=count))
            for count in (1, 500)
        )
        assert (
            low_usage[0][:-1] == high_usage[0][:-1]
            and low_usage[0][-1] != high_usage[0][-1]
        )


def test_rounding_preserves_large_integer_means(answer):
    rows = [
        make_bronze_row(avg_byte_count=2_000_000_000_000_001, avg_row_count=count)
        for count in (2**50, 2**50 + 1)
    ]
    assert [row[-2:] for row in answer("gold_build", rows)] == [
        (2**50 + 1, 2_000_000_000_000_001)
    ]
