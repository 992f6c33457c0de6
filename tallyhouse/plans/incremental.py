"""Incrementally update the layers when folders are added or reloaded, or individual files are re-sent.

Silver is partitioned by month and source folder, so new rows replace the old ones without reading any other bronze
folder. A lab-month can span several folders, so gold is re-aggregated from silver, but only for the lab-months of the
replaced and new rows. Files for other months and other lab buckets are not rewritten.
"""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.operators.gold import summarise
from tallyhouse.operators.joins import join_lookup, join_null_safe
from tallyhouse.operators.matching import split_by_groups
from tallyhouse.operators.redelivery import (
    LAB_MONTH_KEY,
    DELIVERY_TARGET_KEY,
    get_latest_deliveries,
)
from tallyhouse.operators.silver import clean
from tallyhouse.plans.ingest import load_folders
from tallyhouse.schema import GOLD, GOLD_GRAIN
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.table import Table
from tallyhouse.sources.warehouse import Warehouse


def load_months(warehouse: Warehouse, base: str, folders: Collection[str]) -> set[str]:
    """Convert, repair and load `folders`, replacing their existing rows. Return the affected report months.

    A folder with any loadable file is replaced, even if it yields no rows. A folder with none keeps its existing rows.
    """
    return load_folders(
        warehouse, base, folders, partial(replace_folders, warehouse), repair=True
    )


def replace_folders(
    warehouse: Warehouse, rows: DataFrame, folders: Collection[str] | None = None
) -> set[str]:
    """Replace `folders` (default: those in `rows`) with the given bronze rows. Return the affected report months."""
    bronze = warehouse.bronze
    silver = warehouse.silver
    folders = bronze.partitions_of(rows) if folders is None else folders
    bronze.replace_partitions(rows, folders)

    silver.recover()
    partitions = {partition for partition in silver.cells() if partition[1] in folders}
    added_df = clean(bronze.read(folders), "source_month")
    return _update_gold(
        warehouse,
        silver.read_cells(partitions),
        added_df,
        lambda: silver.replace_cells(partitions, added_df),
    )


def apply_resends(warehouse: Warehouse, resends_df: DataFrame) -> set[str]:
    """Replace previously loaded files with each lab's latest resend. Return the affected report months."""
    silver = warehouse.silver
    with Scratch(warehouse.spark) as scratch:
        latest_df = scratch.keep(get_latest_deliveries(resends_df))
        keys_df = scratch.keep(latest_df.select(*DELIVERY_TARGET_KEY).distinct())
        warehouse.bronze.replace_keys(keys_df, latest_df)

        silver.recover()
        bronze_partitions = warehouse.bronze.cells_of(keys_df)
        candidates_df = silver.read_cells(
            {
                partition
                for partition in silver.cells()
                if partition[1:] in bronze_partitions
            }
        )
        replaced_df = scratch.keep(
            candidates_df.select(*DELIVERY_TARGET_KEY, *LAB_MONTH_KEY)
            .distinct()
            .join(keys_df, DELIVERY_TARGET_KEY, "left_semi")
        )
        added_df = clean(latest_df, "source_month")
        silver_partitions = silver.cells_of(
            replaced_df.unionByName(added_df.select(*replaced_df.columns))
        )
        return _update_gold(
            warehouse,
            replaced_df,
            added_df,
            lambda: silver.replace_keys(keys_df, added_df, silver_partitions),
        )


def replace_files(bronze: Table, rows: DataFrame) -> None:
    """Replace all bronze rows for each lab and folder in `rows`. Other buckets are not rewritten."""
    with Scratch(rows.sparkSession) as scratch:
        bronze.replace_keys(
            scratch.keep(rows.select(*DELIVERY_TARGET_KEY).distinct()), rows
        )


def merge_changes(gold: Table, changes_df: DataFrame) -> None:
    """Merge inserts, updates and deletes into the gold table. The merge is idempotent.

    `changes_df` must be written to storage or checkpointed, because its source table is rewritten. Only the affected
    lab-months are joined to the changes; other rows in the same partitions are copied without a shuffle.
    """
    gold.recover()
    with Scratch(changes_df.sparkSession) as scratch:
        changed_keys_df = scratch.keep(changes_df.select(*LAB_MONTH_KEY).distinct())
        partitions = gold.cells_of(changed_keys_df)
        existing_df = gold.read_cells(partitions, extra_columns=True)
        affected_df, unaffected_df = (
            join_lookup(existing_df, changed_keys_df, *LAB_MONTH_KEY, how=how)
            for how in ("left_semi", "left_anti")
        )
        unchanged_df = join_null_safe(
            affected_df, changes_df.select(*GOLD_GRAIN), GOLD_GRAIN, "left_anti"
        )
        merged_df = unchanged_df.unionByName(
            changes_df.where("change_type != 'delete'").select(*GOLD),
            allowMissingColumns=True,
        )
        gold.replace_cells(
            partitions, unaffected_df.unionByName(gold.gathered(merged_df))
        )


def _update_gold(
    warehouse: Warehouse,
    replaced_df: DataFrame,
    added_df: DataFrame,
    update_silver: Callable[[], object],
) -> set[str]:
    """Update silver, then re-aggregate gold for the lab-months in `replaced_df` and `added_df`.

    The stale lab-months are recorded first: once silver has changed, a restarted run cannot tell what was replaced.
    """
    stale_keys_table = warehouse.table(
        "_runs/stale_lab_months", dict.fromkeys(LAB_MONTH_KEY, "string")
    )
    stale_keys_table.recover()
    stale_keys_table.overwrite(
        stale_keys_table.read()
        .union(replaced_df.select(*LAB_MONTH_KEY))
        .union(added_df.select(*LAB_MONTH_KEY))
        .distinct()
    )
    update_silver()

    gold = warehouse.gold
    stale_keys_df = stale_keys_table.read()
    gold.recover()
    partitions = gold.cells_of(stale_keys_df)
    periods = {partition[0] for partition in partitions}
    with Scratch(warehouse.spark) as scratch:
        affected_silver_df, _ = split_by_groups(
            warehouse.silver.read(periods), stale_keys_df, scratch
        )
        _, unaffected_gold_df = split_by_groups(
            gold.read_cells(partitions, extra_columns=True), stale_keys_df, scratch
        )
        summary_df = gold.aggregated(affected_silver_df, LAB_MONTH_KEY, summarise)
        gold.replace_cells(
            partitions,
            unaffected_gold_df.unionByName(summary_df, allowMissingColumns=True),
        )
    stale_keys_table.overwrite(stale_keys_df.limit(0))
    return periods
