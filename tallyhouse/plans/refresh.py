"""Monthly full refresh: rebuild bronze, then silver and gold, each from the stored upstream table."""

import uuid
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.operators.gold import summarise
from tallyhouse.operators.redelivery import LAB_MONTH_KEY
from tallyhouse.operators.silver import clean
from tallyhouse.plans.ingest import load_bronze
from tallyhouse.plans.runs import Task, TaskResult, run_tasks
from tallyhouse.sources.warehouse import Warehouse

LAYERS = ("bronze", "silver", "gold")


def full_refresh(
    spark: SparkSession,
    base: str,
    folders: Collection[str],
    output: str,
    *,
    run_id: str | None = None,
    stop_after: str = "gold",
) -> dict[str, TaskResult]:
    """Repair and load the monthly `folders` under `base`, and rebuild all layers of the warehouse at `output`.

    Pass the `run_id` of a stopped or failed run to resume it.
    """
    warehouse = Warehouse(spark, output)
    return _refresh(
        warehouse,
        lambda: load_bronze(warehouse, base, folders, repair=True),
        run_id,
        stop_after,
    )


def refresh_from_rows(
    warehouse: Warehouse,
    bronze: DataFrame,
    *,
    run_id: str | None = None,
    stop_after: str = "gold",
) -> dict[str, TaskResult]:
    """Rebuild the layers as in `full_refresh`, starting from bronze rows ingested elsewhere."""
    return _refresh(
        warehouse, lambda: warehouse.bronze.overwrite(bronze), run_id, stop_after
    )


def build_silver(warehouse: Warehouse, bronze: DataFrame) -> int:
    """Overwrite silver with the cleaned bronze rows. Missing columns are reported before anything is written."""
    if "source_month" not in bronze.columns:
        bronze = bronze.withColumn("source_month", lit(""))
    return warehouse.silver.overwrite(clean(bronze, "source_month"))


def build_gold(warehouse: Warehouse, silver: DataFrame) -> int:
    """Overwrite gold with the aggregated silver rows.

    The aggregation tasks write directly. Each lab-month stays co-located, so later per-lab sums shuffle less data.
    """
    return warehouse.gold.overwrite(
        warehouse.gold.aggregated(silver, LAB_MONTH_KEY, summarise)
    )


def _refresh(
    warehouse: Warehouse,
    write_bronze: Callable[[], int],
    run_id: str | None,
    stop_after: str,
) -> dict[str, TaskResult]:
    tasks = [
        Task("bronze", warehouse.bronze, write_bronze),
        Task(
            "silver",
            warehouse.silver,
            lambda: build_silver(warehouse, warehouse.bronze.read()),
        ),
        Task(
            "gold",
            warehouse.gold,
            lambda: build_gold(warehouse, warehouse.silver.read()),
        ),
    ]
    return run_tasks(
        warehouse, run_id or uuid.uuid4().hex, tasks[: LAYERS.index(stop_after) + 1]
    )
