"""Publish the dashboard datasets as tables."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tallyhouse.functions.expressions import named_columns
from tallyhouse.operators import kpis
from tallyhouse.operators.gold import account_totals
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.schema import GOLD
from tallyhouse.sources.filesystem import escape_glob
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.table import Table
from tallyhouse.sources.warehouse import Warehouse

_DETAIL = "kpi_execution_detail"
_TOP_REPORTS = "kpi_top_reports"

# These datasets need no durations, volumes or months, so they can be computed from `account_totals` instead of gold.
_USAGE_DATASETS = {
    "kpi_headline": kpis.headline,
    "kpi_executions_by_lab": kpis.executions_by_lab,
    "kpi_reports_by_lab": kpis.reports_by_lab,
    "kpi_top_users": kpis.top_users,
    "kpi_top_users_by_lab": kpis.top_users_by_lab,
    "kpi_account_split": kpis.account_split_by_lab,
}

DATASETS: dict[str, Callable[[DataFrame], DataFrame]] = {
    **_USAGE_DATASETS,
    _TOP_REPORTS: kpis.top_reports,
    "kpi_slowest_p95": kpis.slowest_reports,
    "kpi_performance_detail": kpis.slowest_by_lab,
    "kpi_heaviest": kpis.heaviest_reports,
    "kpi_volume_top10": kpis.heaviest_breakdown,
    "kpi_avg_duration": kpis.stage_durations,
    _DETAIL: kpis.execution_detail,
}


def publish_dashboard(warehouse: Warehouse) -> DataFrame:
    """Overwrite `dashboard/<dataset>` for every dataset and return each table's row count and total executions.

    Gold is read once, so all datasets reflect the same snapshot. The detail table is written first: it holds every
    gold row sorted by lab, which lets the other datasets partially aggregate a lab's months before the shuffle. They
    are written concurrently because each ends in small stages that would leave the cluster idle.
    """
    detail_table = _publish(warehouse, _DETAIL, warehouse.gold.read())
    gold_df = detail_table.read().select(*GOLD)
    with Scratch(warehouse.spark) as scratch, ThreadPoolExecutor(len(DATASETS)) as pool:

        def submit_publish(name: str, source: DataFrame) -> Future[Table]:
            # Each thread gets its own copy of the caller's job group and scheduler pool.
            return pool.submit(
                inheritable_thread_target(warehouse.spark)(_publish),
                warehouse,
                name,
                source,
            )

        futures = [
            submit_publish(name, gold_df)
            for name in DATASETS
            if name not in (*_USAGE_DATASETS, _TOP_REPORTS, _DETAIL)
        ]
        totals_df = scratch.keep(account_totals(gold_df))
        futures += [submit_publish(name, totals_df) for name in _USAGE_DATASETS]
        # Sums are enough to identify the top reports, so only their accounts need to be shuffled and counted.
        top_reports_df = broadcast(scratch.keep(kpis.leading_reports(totals_df)))
        futures.append(
            submit_publish(
                _TOP_REPORTS,
                join_null_safe(
                    gold_df, top_reports_df, kpis.LAB_REPORT_KEYS, "left_semi"
                ),
            )
        )
        return reduce(
            DataFrame.union,
            map(
                _summarise_table,
                [detail_table, *(future.result() for future in futures)],
            ),
        )


def list_published_tables(warehouse: Warehouse) -> list[Table]:
    """Return the published dataset tables, each with the schema it was written with."""
    dashboard_dir = warehouse.root / "dashboard"
    names = [name for name in dashboard_dir.names() if name in DATASETS]
    dfs_by_name = {
        name: warehouse.spark.read.parquet(escape_glob((dashboard_dir / name).path))
        for name in names
    }
    return [
        Table(dashboard_dir / name, dict(df.dtypes)) for name, df in dfs_by_name.items()
    ]


def _publish(warehouse: Warehouse, name: str, source: DataFrame) -> Table:
    df = DATASETS[name](source)
    table = warehouse.table(f"dashboard/{name}", dict(df.dtypes))
    table.overwrite(df)
    return table


def _summarise_table(table: Table) -> DataFrame:
    name = table.location.name
    executions_expr = (
        "sum(total_executions)"
        if "total_executions" in table.schema
        else "bigint(NULL)"
    )
    return table.read().select(
        *named_columns(
            dataset=f"'{name}'", row_count="count(*)", total_executions=executions_expr
        )
    )
