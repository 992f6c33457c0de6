"""Shared helpers for streaming jobs: sources, triggers and checkpoints.

No job sets a watermark, because extracts can arrive months late and must still be included. Running sums are stored
in the target tables. Deduplication state is retained indefinitely and distributed across fine-grained keys.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.functions.expressions import named_columns
from tallyhouse.operators.matching import split_by_keys
from tallyhouse.schema import Schema, to_ddl
from tallyhouse.sources.filesystem import UNLIMITED_FILE_AGE, Location
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.sizing import configure_state_store, tune_task_sizes
from tallyhouse.sources.table import STREAM_SOURCE_MARKER, Table
from tallyhouse.sources.warehouse import Warehouse

FILES_PER_BATCH = 10_000

BATCH_ID: Schema = {"batch_id": "bigint"}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: Schema,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that arrive in the directory `path`, which must be append-only.

    If it is a warehouse's bronze table, the table is marked as a streaming source and rejects any later rewrite.
    """
    source_bytes = Location(spark, path).size()
    tune_task_sizes(spark, source_bytes)
    configure_state_store(spark, source_bytes)
    stored_schema = schema
    if bronze := Warehouse.bronze_at(Location(spark, path)):
        (bronze.location / STREAM_SOURCE_MARKER).write_text("")
        stored_schema = bronze.stored_schema
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )
    return reader.schema(to_ddl(stored_schema)).parquet(path).select(*schema)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream for `apply_batches`, emitting each distinct row only in the batch where it first appears.

    Streaming `dropDuplicates` would send all copies of a row to one task; aggregating combines them before the shuffle.
    """
    # In a stream, `current_timestamp()` is the batch timestamp, which stays the same when the batch is replayed.
    grouped = stream.withColumn("seen_at", current_timestamp()).groupBy(*stream.columns)
    return (
        grouped.agg(*named_columns(is_new="min(seen_at) = max(seen_at)"))
        .where("is_new")
        .drop("is_new")
    )


def start_job(
    writer: DataStreamWriter, warehouse: Warehouse, table: Table, interval: str | None
) -> StreamingQuery:
    """Start or resume the job that writes `table`, which reads as empty until the first batch completes.

    With a trigger `interval` such as `5 minutes` it runs until stopped; otherwise it processes the available data
    and stops.
    """
    table.recover()
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", (job_folder(warehouse, table) / "progress").path
    ).start()


def job_folder(warehouse: Warehouse, table: Table) -> Location:
    """Return the directory holding the checkpoint and other recovery state of the job that writes `table`."""
    return warehouse.root / f"streams/{table.location.name}"


def apply_batches(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataStreamWriter:
    """Run `prepare` on each batch's new or updated rows, then pass the result and batch ID to `batch_handler`.

    The handler must be idempotent, because a batch can be replayed after a restart. The rows are materialized first,
    so state is updated once however often they are read, and the handler's queries can use adaptive query execution,
    which streaming queries cannot.
    """

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(stream.sparkSession) as scratch:
            batch_handler(scratch.keep(prepare(batch_df)), batch_id)

    return stream.writeStream.outputMode("update").foreachBatch(apply_batch)


def merge_batch_sums(
    table: Table,
    batch_sums: DataFrame,
    merge_keys: Sequence[str],
    cluster_keys: Sequence[str],
    aggregate: Callable[..., DataFrame],
    batch_id: int,
) -> None:
    """Add `batch_sums` to the stored sums; `aggregate` combines sums with equal `merge_keys` into one row of `table`.

    Only the batch's leaf partitions are rewritten. Updated rows record the `batch_id`, so replays are idempotent.
    Rows with other keys are copied without a shuffle. `batch_sums` is read several times. For `cluster_keys`, see
    `Table.aggregated`.
    """
    table.recover()
    leaf_partitions = table.cells_of(batch_sums)
    existing = table.read_cells(leaf_partitions, extra_columns=True)
    if not existing.where(col("batch_id") >= batch_id).isEmpty():
        return
    with Scratch(table.location.spark) as scratch:
        matched, false_positives, unmatched = split_by_keys(
            existing, batch_sums.select(*merge_keys), scratch
        )
        merged = table.aggregated(
            matched.select(*batch_sums.columns).unionByName(batch_sums),
            cluster_keys,
            aggregate,
        )
        merged = merged.withColumn("batch_id", lit(batch_id).cast("bigint")).select(
            *table.schema
        )
        unchanged = unmatched.unionByName(table.gathered(false_positives))
        table.replace_cells(
            leaf_partitions, unchanged.unionByName(merged, allowMissingColumns=True)
        )
