"""Tests that evaluate the models on a holdout month or against a reference solution."""

import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from tallyhouse.models import (
    automation,
    durations,
    forecasts,
    recommendations,
    workloads,
)
from tallyhouse.operators.silver import clean
from tallyhouse.queries import predictions
from tests.builders import make_df, make_bronze_row
from tests.comparison import fetch_sql_rows, collect_sorted_rows

MONTHS = [f"2026-{month:02}" for month in range(1, 8)]


def mean_squared_error(predicted, actual) -> float:
    return float(((predicted - actual) ** 2).mean())


def test_forecast_beats_previous_month_baseline(spark, large_dir):
    result = predictions.execution_forecast(spark, large_dir).toPandas()
    forecast, previous, actual = (
        np.log1p(result[f"{kind}_executions"])
        for kind in ("forecast", "previous", "actual")
    )
    assert mean_squared_error(forecast, actual) <= 0.9 * mean_squared_error(
        previous, actual
    )


def test_lapsed_users_get_higher_lapse_probabilities(spark, large_dir):
    result = predictions.user_lapse_prediction(spark, large_dir).toPandas()
    mean_rank = result.lapse_probability.rank()[result.lapsed].mean()
    roc_auc = (mean_rank - (result.lapsed.sum() + 1) / 2) / (~result.lapsed).sum()
    assert result.lapse_probability.between(0, 1).all()
    assert roc_auc >= 0.65


def test_duration_model_beats_constant_baseline(spark, large_dir):
    result = predictions.duration_model(spark, large_dir).toPandas()
    predicted = np.log(result.predicted_sec)
    actual = np.log(result.actual_sec)
    assert mean_squared_error(predicted, actual) <= 0.7 * mean_squared_error(
        actual.mean(), actual
    )


@pytest.mark.parametrize(
    ("model", "outcome"),
    [
        (forecasts.execution_forecast, "actual_executions"),
        (forecasts.lapse_prediction, "lapsed"),
        (durations.expected_durations, "actual_sec"),
        (recommendations.recommendations, None),
    ],
)
def test_holdout_month_does_not_leak_into_predictions(spark, model, outcome):
    def make_usage_rows(rng: random.Random, months: list[str]) -> list[dict]:
        return [
            make_bronze_row(
                report_month=month,
                report_name=f"r{report}",
                item_path=f"/r{report}",
                user_name=f"u{user}",
                user_exec_count=rng.randint(1, 30),
                avg_total_duration_sec=rng.uniform(1, 9),
            )
            for month in months
            for report in range(8)
            for user in rng.sample(range(25), 3)
        ]

    training_rows = make_usage_rows(random.Random(0), MONTHS[:-1])
    results = [
        model(
            clean(
                make_df(
                    spark,
                    training_rows + make_usage_rows(random.Random(seed), MONTHS[-1:]),
                )
            )
        )
        for seed in (1, 2)
    ]
    first, second = (
        collect_sorted_rows(result.drop(outcome) if outcome else result)
        for result in results
    )
    assert first and first == [pytest.approx(row) for row in second]


@pytest.mark.parametrize(
    "query",
    [
        predictions.execution_forecast,
        predictions.user_lapse_prediction,
        predictions.duration_model,
        predictions.hidden_automation_scores,
        predictions.report_profile_clusters,
    ],
)
def test_edge_case_rows_produce_non_null_finite_results(spark, odd_dir, query):
    result = query(spark, odd_dir).toPandas()
    numeric_values = result.select_dtypes("number").to_numpy(float)
    assert len(result) and result.notna().all(axis=None)
    assert np.isfinite(numeric_values).all() and (numeric_values >= 0).all()


@pytest.mark.parametrize("folder", ["large_dir", "odd_dir"])
def test_speed_factors_match_closed_form_ridge_solution(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = """SELECT entity, report_name, avg(ln(avg_total_duration_sec)) FROM exec_stats
                   WHERE entity IS NOT NULL AND report_name IS NOT NULL AND avg_total_duration_sec > 0 GROUP BY ALL"""
    pairs = pd.DataFrame(
        fetch_sql_rows(sql, data_dir), columns=["lab", "report", "log_sec"]
    )
    design_matrix = pd.get_dummies(
        pairs[["lab", "report"]], prefix_sep=":", dtype=float
    )
    x = design_matrix.to_numpy()
    y = (pairs.log_sec - pairs.log_sec.mean()).to_numpy()
    effects = np.linalg.solve(x.T @ x + 5 * np.eye(x.shape[1]), x.T @ y)

    result = {
        f"{row.kind}:{row.name}": row
        for row in predictions.lab_speed_effects(spark, data_dir).collect()
    }
    assert {
        name: row.pair_count for name, row in result.items()
    } == design_matrix.sum().to_dict()
    assert [result[name].slow_factor for name in design_matrix] == pytest.approx(
        np.exp(effects), rel=0.01
    )


def test_workload_clusters_are_compact_and_match_nearest_centroids(spark, large_dir):
    sql = f"""SELECT entity, report_name, {", ".join(f"ln(1 + avg({name}))" for name in workloads.PROFILE_COLUMNS)}
                    FROM exec_stats WHERE {" AND ".join(f"{name} >= 0" for name in workloads.PROFILE_COLUMNS)} GROUP BY ALL"""
    profiles = {
        row[:2]: row[2:] for row in fetch_sql_rows(sql, large_dir) if None not in row
    }
    cluster_ids = {
        row[:2]: row.cluster_id
        for row in predictions.report_profile_clusters(spark, large_dir).collect()
    }
    assert cluster_ids.keys() == profiles.keys() and set(cluster_ids.values()) == set(
        range(6)
    )

    points, labels = np.array([profiles[key] for key in cluster_ids]), np.array(
        list(cluster_ids.values())
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(6)])
    nearest_labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_labels == labels).mean() >= 0.95
    assert mean_squared_error(centroids[labels], points) <= 0.4


@pytest.mark.parametrize(("folder", "least_lift"), [("large_dir", 1.5), ("odd_dir", 0)])
def test_recommendations_are_unseen_same_lab_reports_and_meet_minimum_lift(
    spark, request, folder, least_lift
):
    data_dir = request.getfixturevalue(folder)
    sql = """SELECT entity, user_name_clean, report_name, min(report_month) FROM @executed_rows
                   WHERE NOT is_system_account GROUP BY ALL"""
    first_uses = [row for row in fetch_sql_rows(sql, data_dir) if None not in row]
    holdout_month = max(month for *_, month in first_uses)
    reports_by_lab = defaultdict(set)
    seen = defaultdict(set)
    recommended = defaultdict(list)
    for lab, user, report, month in first_uses:
        if month < holdout_month:
            reports_by_lab[lab].add(report)
            seen[lab, user].add(report)
    unseen = {
        (lab, user): reports_by_lab[lab] - reports
        for (lab, user), reports in seen.items()
    }

    for lab, user, _, report, _ in collect_sorted_rows(
        predictions.report_recommendations(spark, data_dir)
    ):
        recommended[lab, user].append(report)
    for user_key, candidates in unseen.items():
        assert (
            len(recommended[user_key])
            == len(candidates.intersection(recommended[user_key]))
            == min(5, len(candidates))
        )

    holdout_positives = [
        (row[:2], row[2]) for row in first_uses if row[2] in unseen.get(row[:2], ())
    ]
    expected_random_hits = sum(
        len(recommended[user_key]) / len(unseen[user_key])
        for user_key, _ in holdout_positives
    )
    assert (
        sum(report in recommended[user_key] for user_key, report in holdout_positives)
        >= least_lift * expected_random_hits
    )


def test_only_automated_account_with_human_login_is_flagged(spark):
    rng = random.Random(5)
    human_rows = [
        make_bronze_row(
            user_name=f"person{i}",
            report_month=month,
            user_exec_count=rng.randint(1, 20),
        )
        for i in range(60)
        for month in rng.sample(MONTHS, rng.randint(1, 7))
    ]
    automated_rows = [
        make_bronze_row(
            user_name=account, report_month=month, user_exec_count=rng.randint(600, 750)
        )
        for account in ["NORTH\\screen", *(f"NT Service\\job{i}" for i in range(10))]
        for month in MONTHS
    ]
    scores = automation.automation_scores(
        clean(make_df(spark, human_rows + automated_rows))
    ).collect()
    assert len(scores) == 61
    assert [row.user_name_clean for row in scores if row.is_suspect] == ["screen"]


@pytest.mark.parametrize("screens", [0, 8])
def test_irregular_automation_is_detected_without_system_accounts(spark, screens):
    rng = random.Random(6)
    baseline_counts = {f"person{i}": 5 for i in range(400)} | {
        f"screen{i}": 600 for i in range(screens)
    }
    rows = [
        make_bronze_row(
            user_name=account,
            report_month=month,
            user_exec_count=1 + int(baseline * rng.lognormvariate(0, 0.7)),
        )
        for account, baseline in baseline_counts.items()
        for month in rng.sample(MONTHS, rng.randint(1, 4))
    ]
    flagged_df = automation.automation_scores(clean(make_df(spark, rows))).where(
        "is_suspect"
    )
    assert collect_sorted_rows(flagged_df.select("user_name_clean")) == [
        (f"screen{i}",) for i in range(screens)
    ]
