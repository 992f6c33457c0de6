"""Tests for approximate aggregations against exact results."""

import math

import pytest

from tallyhouse.queries import speed
from tests.comparison import fetch_sql_rows

EXACT_USERS_SQL = r"""
    WITH seen AS (
        SELECT DISTINCT unnest([entity, NULL]) AS entity, report_month, user_name_clean AS login,
               try_cast(report_month[:4] AS INT) * 12 + try_cast(report_month[6:] AS INT) AS month
        FROM @silver_build
        WHERE entity IS NOT NULL AND user_name_clean IS NOT NULL AND NOT is_system_account
          AND regexp_full_match(report_month, '\d{4}-(0[1-9]|1[0-2])')
    )
    SELECT this.entity, this.report_month,
           count(DISTINCT login) FILTER (WHERE seen.month = this.month), count(DISTINCT login)
    FROM (SELECT DISTINCT entity, report_month, month FROM seen) AS this
    JOIN seen ON seen.entity IS NOT DISTINCT FROM this.entity AND seen.month BETWEEN this.month - 2 AND this.month
    GROUP BY ALL
"""


@pytest.fixture(params=["large_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_have_rank_error_within_one_percent(spark, data_dir):
    sql = """SELECT report_name, list_sort(list(avg_total_duration_sec)) FROM exec_stats
                   WHERE report_name IS NOT NULL AND avg_total_duration_sec IS NOT NULL GROUP BY ALL"""
    durations = dict(fetch_sql_rows(sql, data_dir))
    result = speed.approx_duration_quantiles(spark, data_dir).collect()
    assert {row.report_name: row.row_count for row in result} == {
        name: len(values) for name, values in durations.items()
    }
    for name, count, *estimates in result:
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            min_rank = math.floor((quantile - 0.01) * count)
            max_rank = math.ceil((quantile + 0.01) * count)
            assert (
                durations[name][max(min_rank, 1) - 1]
                <= estimate
                <= durations[name][min(max_rank, count) - 1]
            )
