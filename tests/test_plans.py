"""Tests for the physical plan properties that the jobs need to scale on a cluster."""

import re

import pytest

from tallyhouse.operators import filters, gold, kpis
from tallyhouse.plans.refresh import build_gold, build_silver
from tallyhouse.queries import dashboard
from tallyhouse.queries.layers import read_bronze, compute_gold, compute_silver
from tallyhouse.sources.table import Table
from tallyhouse.sources.warehouse import Warehouse
from tests.comparison import get_physical_plan


@pytest.fixture(scope="module")
def stored_gold(spark, sample_dir):
    warehouse = Warehouse.temporary(spark)
    warehouse.gold.overwrite(compute_gold(spark, sample_dir))
    return warehouse.gold


def test_silver_build_has_no_shuffle_and_gold_build_has_one(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(
        Table, "overwrite", lambda _, df: get_physical_plan(df).count(") Exchange")
    )
    assert build_silver(Warehouse.temporary(spark), read_bronze(spark, sample_dir)) == 0
    assert (
        build_gold(Warehouse.temporary(spark), compute_silver(spark, sample_dir)) == 1
    )


def test_kpi_query_prunes_unused_columns(spark, sample_dir):
    (read_schema,) = re.findall(
        "ReadSchema: (.*)",
        get_physical_plan(dashboard.account_split_global(spark, sample_dir)),
    )
    assert read_schema == "struct<user_name:string,user_exec_count:bigint>"


def test_single_month_read_prunes_partitions(stored_gold):
    assert re.search(
        r"PartitionFilters: .*period#\d+ = 2026-05",
        get_physical_plan(stored_gold.read(["2026-05"])),
    )


def test_filter_month_prunes_partitions(stored_gold):
    plan = get_physical_plan(gold.filter_month(stored_gold.read(), "2026-05"))
    assert re.search(r"PartitionFilters: .*period#\d+ = 2026-05", plan)


def test_dashboard_filters_are_pushed_down(stored_gold):
    plan = get_physical_plan(
        kpis.headline(
            filters.apply_filters(stored_gold.read(), entities=["OSLO", "ROME"])
        )
    )
    assert "PushedFilters: [In(entity, [OSLO,ROME])]" in plan


@pytest.mark.parametrize("ranking", [kpis.top_users_by_lab, kpis.slowest_by_lab])
def test_per_lab_rankings_apply_partial_limit_before_shuffle(stored_gold, ranking):
    assert "row_number(), 10, Partial" in get_physical_plan(ranking(stored_gold.read()))


def test_execution_detail_row_numbering_avoids_single_partition(stored_gold):
    assert "SinglePartition" not in get_physical_plan(
        kpis.execution_detail(stored_gold.read())
    )
