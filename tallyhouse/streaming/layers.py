"""Streaming jobs for the bronze, silver and gold layers, using the same transformations as the batch jobs."""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators import gold
from tallyhouse.operators.bronze import bronze_rows, file_outcomes
from tallyhouse.operators.redelivery import LAB_MONTH_KEY
from tallyhouse.operators.silver import clean
from tallyhouse.plans.ingest import retry_on_file_change
from tallyhouse.schema import DELIVERY, GOLD, GOLD_GRAIN, LOAD_REPORT, SILVER
from tallyhouse.sources.extracts import FILE_KEY
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.landing import create_folders_df, list_files, read_files
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.table import Table, find_completed_attempt, next_attempt_dir
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.jobs import (
    BATCH_ID,
    merge_batch_sums,
    apply_batches,
    deduplicate_stream,
    job_folder,
    start_job,
)


def land_files(
    warehouse: Warehouse,
    base_path: str,
    folders: Collection[str],
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest each file that arrives in `folders` into bronze exactly once, and record it in the load report.

    Files must appear atomically, for example via a rename. Unreadable files are retried in every batch, but later
    changes to other files are not detected. Spark's file source would skip some file names and track all the rest in
    driver memory. Instead, a rate source triggers the batches, and each one anti-joins a distributed file listing
    against a table of files already seen.
    """
    landing = Location(warehouse.spark, base_path)
    job_dir = job_folder(warehouse, warehouse.bronze)
    seen_files = Table(job_dir / "seen", LOAD_REPORT)
    tables = {
        "rows": warehouse.bronze,
        "report": warehouse.load_report,
        "seen": seen_files,
    }

    def stage_new_files(scratch: Scratch, attempt: Location) -> Location | None:
        processed = seen_files.read().where("status != 'unreadable'")
        extracts = read_files(
            landing,
            list_files(landing, folders).join(processed, FILE_KEY, "left_anti"),
            scratch,
        )
        outcomes = file_outcomes(extracts.files, create_folders_df(landing, folders))
        new_outcomes = scratch.keep(
            seen_files.gathered(
                outcomes.join(seen_files.read(), [*FILE_KEY, "status"], "left_anti")
            )
        )
        if new_outcomes.isEmpty():
            return None
        for subdir, table in tables.items():
            table.stage(
                bronze_rows(extracts) if subdir == "rows" else new_outcomes,
                attempt / subdir,
            )
        return attempt

    def ingest_batch(_trigger_df: DataFrame, batch_id: int) -> None:
        staging_dir = job_dir / f"batches/{batch_id}"
        attempt = find_completed_attempt(staging_dir, "seen")
        attempt = attempt or retry_on_file_change(
            warehouse,
            lambda scratch: stage_new_files(scratch, next_attempt_dir(staging_dir)),
        )
        for subdir, table in tables.items() if attempt else ():
            table.append_staged(attempt / subdir)

    seen_files.recover()
    trigger_stream = warehouse.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return start_job(
        trigger_stream.writeStream.foreachBatch(ingest_batch),
        warehouse,
        warehouse.bronze,
        interval,
    )


def resent_lines_table(warehouse: Warehouse) -> Table:
    """Return the table of cleaned, deduplicated lines from re-sent files, with their delivery metadata."""
    return warehouse.table("silver_resent_lines", DELIVERY | SILVER)


def append_resent_lines(
    warehouse: Warehouse, resends: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Clean the stream of re-sent lines and append it to `resent_lines_table`, dropping transport duplicates."""
    table = resent_lines_table(warehouse)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        cleaned = clean(batch_df, *DELIVERY).selectExpr(*table.schema)
        table.append_once(cleaned, job_folder(warehouse, table) / f"batches/{batch_id}")

    return start_job(
        apply_batches(deduplicate_stream(resends), append_batch),
        warehouse,
        table,
        interval,
    )


def upsert_gold(
    warehouse: Warehouse, bronze: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the gold table so it aggregates all bronze rows streamed so far.

    The query is stateless. Stored rows keep their unrounded sums, so rounding errors in averages don't accumulate
    across batches. Each batch rewrites only the affected lab buckets within the affected months.
    """
    table = replace(warehouse.gold, schema=GOLD | gold.PARTIAL_AGGREGATES | BATCH_ID)

    def aggregate_measures(partial_aggs: DataFrame, *extra_keys: str) -> DataFrame:
        return gold.with_measures(
            gold.merge_partial_aggregates(partial_aggs, *extra_keys)
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch_sums(
            table, batch_df, GOLD_GRAIN, LAB_MONTH_KEY, aggregate_measures, batch_id
        )

    # With no upstream state or shuffle, re-reading a batch is cheaper than materializing it.
    writer = (
        gold.to_partial_aggregates(clean(bronze))
        .writeStream.outputMode("update")
        .foreachBatch(merge_batch)
    )
    return start_job(writer, warehouse, table, interval)
