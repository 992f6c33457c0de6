"""Running sums and exact distinct counts per key, persisted to a table.

Streams don't support `count(DISTINCT)`, and a set per key would grow without bound. Instead, each distinct value gets
its own state entry and increments its key's count in the batch where it first appears. The entries come from an
aggregation rather than `dropDuplicates`, so very frequent values are partially aggregated before the shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_timestamp, lit, stack
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.expressions import named_columns
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.schema import Schema
from tallyhouse.sources.table import Table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.jobs import apply_batches, start_job


@dataclass(frozen=True)
class RunningAggregates:
    """Maintains integer `sums` and counts of `distinct` non-null values, grouped by `keys`, in the table `name`."""

    warehouse: Warehouse
    name: str
    keys: Schema
    partition_by: str
    sums: Mapping[str, Column]
    distinct: Mapping[str, Column]

    def read(self) -> DataFrame:
        """Return the aggregates as of the last completed batch."""
        return self._table.read().drop("batch_id")

    def track(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query that updates the aggregates from `stream`."""
        writer = apply_batches(self._entries(stream), self._apply)
        return start_job(writer, self.warehouse, self._table, interval)

    @property
    def _table(self) -> Table:
        metrics_schema = dict.fromkeys(
            [*self.sums, *self.distinct, "batch_id"], "bigint"
        )
        return self.warehouse.table(
            self.name, self.keys | metrics_schema, self.partition_by
        )

    def _entries(self, stream: DataFrame) -> DataFrame:
        """Aggregate to one state entry per key and sum (with its `total`) and one per key and distinct value."""
        entries = [
            (lit(name), lit(""), amount.cast("bigint"))
            for name, amount in self.sums.items()
        ]
        entries += [
            (lit(name), value.cast("string"), lit(None))
            for name, value in self.distinct.items()
        ]
        stacked = stack(
            lit(len(entries)), *(column for entry in entries for column in entry)
        )
        # In a stream, `current_timestamp()` is the batch timestamp, which stays the same when the batch is replayed.
        return (
            stream.select(*self.keys, stacked.alias("figure", "value", "amount"))
            .where("value IS NOT NULL")
            .withColumn("seen_at", current_timestamp())
            .groupBy(*self.keys, "figure", "value")
            .agg(
                *named_columns(
                    total="sum(amount)", is_new="min(seen_at) = max(seen_at)"
                )
            )
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the table. Each row records the last batch applied to it, so replays are idempotent."""
        table = self._table
        table.recover()
        updates = batch_df.groupBy(*self.keys).agg(
            *named_columns(
                **{
                    f"new_{name}": f"max(total) FILTER (WHERE figure = '{name}')"
                    for name in self.sums
                }
            ),
            *named_columns(
                **{
                    f"new_{name}": f"count_if(is_new AND figure = '{name}')"
                    for name in self.distinct
                }
            ),
            *named_columns(new_batch_id=f"{batch_id}L"),
        )
        new_values = {name: f"new_{name}" for name in [*self.sums, "batch_id"]}
        new_values |= {
            name: f"coalesce({name}, 0) + new_{name}" for name in self.distinct
        }
        exprs = {
            name: f"if(new_batch_id > coalesce(batch_id, -1), {new}, {name})"
            for name, new in new_values.items()
        }
        merged = join_null_safe(
            table.read(table.partitions_of(batch_df)), updates, list(self.keys), "full"
        )
        table.replace_partitions(
            merged.select(*self.keys, *named_columns(**exprs)).select(*table.schema)
        )
