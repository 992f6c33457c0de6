"""Parquet tables that support full overwrites, partition overwrites and upserts by key.

Bulk writes don't shuffle: each task writes one file per partition it has rows for. This works well for input that is
already clustered by partition. Rows that a shuffle has spread across all tasks can be rebalanced with `gathered`
first, as merges do for the rows they insert. Nothing is written in place: see `swap`.
"""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    count,
    lit,
    pmod,
    xxhash64,
)

from tallyhouse.functions.expressions import named_columns
from tallyhouse.functions.months import UNDATED, month_partition
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.schema import Schema, to_ddl, quote_identifier, require_columns
from tallyhouse.sources.filesystem import Location, escape_glob
from tallyhouse.sources.sizing import tune_task_sizes
from tallyhouse.sources.swap import WHOLE_TABLE, FolderSwap

PERIOD = "period"
"""Partition column derived from `report_month`. It appears in directory names but not in the table schema."""

STREAM_SOURCE_MARKER = "_feeds_a_stream"

PIECE_ROWS = 50_000
"""Approximate rows per shuffle bucket of a leaf partition in `aggregated`. Does not affect results."""

WRITE_OPTIONS = {"compression": "zstd"}

PartitionValues = tuple[str, ...]
"""Identifies a leaf partition (a "cell" in `Table` method names) by its value at each partition level."""

_SUCCESS_MARKER = "_SUCCESS"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class StreamSourceRewriteError(RuntimeError):
    """Raised on an attempt to rewrite a streaming source, whose reader would treat the rewritten rows as new."""


@dataclass(frozen=True)
class Table:
    """A Parquet table, optionally partitioned by `PERIOD` or by one of its non-null string columns.

    `below` maps each subpartition column to the non-null string expression that computes its value.
    """

    location: Location
    schema: Schema
    partition_by: str | None = None
    below: Mapping[str, Column] = field(default_factory=dict)

    @property
    def stored_schema(self) -> Schema:
        """The declared schema, followed by any partition columns it doesn't include."""
        return self.schema | dict.fromkeys(self._levels, "string")

    def read(
        self,
        partitions: Collection[str] | None = None,
        *,
        extra_columns: bool = False,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Read the given partitions (all by default), including the partition columns listed in `keep`.

        With `extra_columns`, undeclared columns found in the data files are added after the declared ones.
        """
        extra_schema = self._extra_columns(partitions) if extra_columns else {}
        rows = self._scan(extra_schema)
        if partitions is not None:
            rows = rows.where(col(self.partition_by).isin(sorted(partitions)))
        return rows.selectExpr(*self.schema, *extra_schema, *keep)

    def read_cells(
        self,
        leaf_partitions: Collection[PartitionValues],
        *,
        extra_columns: bool = False,
    ) -> DataFrame:
        """Read the given leaf partitions, including all partition columns."""
        extra_schema = (
            self._extra_columns({leaf[0] for leaf in leaf_partitions})
            if extra_columns
            else {}
        )
        partition_filter = concat_ws("/", *self._levels).isin(
            sorted(map("/".join, leaf_partitions))
        )
        return (
            self._scan(extra_schema)
            .where(partition_filter)
            .selectExpr(*self.stored_schema, *extra_schema)
        )

    def version(self) -> int | None:
        """Return the time of the last full or partial overwrite, or None if there has been none."""
        return (self.location / _SUCCESS_MARKER).modified_at()

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct top-level partition values of `rows`: one per report month or source month."""
        return {
            value
            for (value,) in rows.select(self._levels[self.partition_by])
            .distinct()
            .collect()
        }

    def cells_of(self, rows: DataFrame) -> set[PartitionValues]:
        """Return the leaf partitions that `rows` belong to."""
        return set(map(tuple, rows.select(*self._levels.values()).distinct().collect()))

    def cells(self) -> set[PartitionValues]:
        """Return the table's existing leaf partitions."""
        return set(self._folders(self.location))

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance `rows` so that a small leaf partition goes to one task and a large one is split across many."""
        if not self.partition_by:
            return rows.hint("rebalance")
        return (
            rows.withColumn("_cell", array(*self._levels.values()))
            .hint("rebalance", "_cell")
            .drop("_cell")
        )

    def aggregated(
        self,
        rows: DataFrame,
        cluster_keys: Sequence[str],
        aggregate: Callable[..., DataFrame],
    ) -> DataFrame:
        """Aggregate and rebalance like `gathered(aggregate(rows))`, but with one shuffle instead of two.

        `cluster_keys` must be a subset of the grouping keys that determines a row's leaf partition. These columns are
        scanned eagerly. Rows with the same values are co-located, which also improves compression. Only skewed keys,
        which have too many rows for that, go through both shuffles and are spread across all tasks.
        `aggregate` must accept the name of an additional grouping column after the DataFrame.
        """
        key_counts = rows.groupBy(*cluster_keys).count()
        leaf_stats = key_counts.groupBy(*self._levels.values()).agg(
            *named_columns(cell_rows="sum(count)", unit_rows="max(count)")
        )
        max_leaf_rows, max_key_rows = leaf_stats.selectExpr(
            "nvl(max(cell_rows), 0)", "nvl(max(unit_rows), 0)"
        ).first()
        bucket = xxhash64(
            *self._levels.values(),
            pmod(F.hash(*cluster_keys), lit(max_leaf_rows // PIECE_ROWS + 1)),
        )

        def aggregate_by_bucket(df: DataFrame) -> DataFrame:
            return aggregate(
                df.withColumn("_piece", bucket).repartition("_piece"), "_piece"
            ).drop("_piece")

        if max_key_rows <= PIECE_ROWS:
            return aggregate_by_bucket(rows)
        skewed_keys = broadcast(
            key_counts.where(col("count") > PIECE_ROWS).select(*cluster_keys)
        )
        unskewed, skewed = (
            join_null_safe(rows, skewed_keys, cluster_keys, how)
            for how in ("left_anti", "left_semi")
        )
        return aggregate_by_bucket(unskewed).unionByName(
            self.gathered(aggregate(skewed))
        )

    def recover(self) -> None:
        """Complete any interrupted write and create an empty table if missing. Call before reading for an update."""
        FolderSwap.finish_pending(self.location)
        self.location.make_folder()

    def overwrite(self, rows: DataFrame) -> int:
        """Overwrite the whole table and return the number of rows written."""
        swap = self._start_swap()
        row_count = self._write(rows, swap.new)
        swap.commit([WHOLE_TABLE])
        return row_count

    def replace_partitions(self, rows: DataFrame, emptied: Collection[str] = ()) -> int:
        """Overwrite the partitions present in `rows` or listed in `emptied`, leaving all other files untouched."""
        swap = self._start_swap()
        row_count = self._write(rows, swap.new)
        partitions = {leaf[:1] for leaf in self._folders(swap.new)} | {
            (partition,) for partition in emptied
        }
        self._commit(swap, (leaf for leaf in self.cells() if leaf[:1] in partitions))
        return row_count

    def replace_cells(
        self, leaf_partitions: Collection[PartitionValues], rows: DataFrame
    ) -> int:
        """Overwrite the leaf partitions present in `rows` and clear any others listed in `leaf_partitions`."""
        swap = self._start_swap()
        row_count = self._write(rows, swap.new)
        self._commit(swap, leaf_partitions)
        return row_count

    def replace_keys(
        self,
        keys: DataFrame,
        rows: DataFrame,
        leaf_partitions: Collection[PartitionValues] | None = None,
    ) -> None:
        """Delete the rows that match `keys` on all its columns (null-safe), then insert `rows`.

        Every inserted row's key must be in `keys`, which makes the operation idempotent. Only the leaf partitions of
        `keys` are read and rewritten. If the keys don't determine them, pass all `leaf_partitions` of the old and
        new rows.
        """
        self.recover()
        leaf_partitions = (
            self.cells_of(keys) if leaf_partitions is None else leaf_partitions
        )
        unmatched = join_null_safe(
            self.read_cells(leaf_partitions, extra_columns=True),
            keys,
            keys.columns,
            "left_anti",
        )
        self.replace_cells(
            leaf_partitions,
            unmatched.unionByName(self.gathered(rows), allowMissingColumns=True),
        )

    def upsert(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Upsert `rows`, replacing all existing rows with a matching `key` in the affected leaf partitions."""
        self.replace_keys(rows.select(*key), rows, self.cells_of(rows))

    def stage(self, rows: DataFrame, staging_dir: Location) -> None:
        """Write `rows` to the new directory `staging_dir` for a later call to `append_staged`."""
        self._write(rows, staging_dir)

    def append_staged(self, staging_dir: Location) -> None:
        """Move the staged files into the table. A retry moves any files left by an interrupted call."""
        self.recover()
        for folder in self._folders(staging_dir).values():
            for name in (staging_dir / folder).names():
                if name.endswith(".parquet"):
                    (staging_dir / f"{folder}/{name}").move_to(
                        self.location / f"{folder}/{name}"
                    )

    def append_once(self, rows: DataFrame, staging_dir: Location) -> None:
        """Append `rows` idempotently: retrying with the same `staging_dir` adds no duplicates."""
        attempt_dir = find_completed_attempt(staging_dir)
        if not attempt_dir:
            self.stage(rows, attempt_dir := next_attempt_dir(staging_dir))
        self.append_staged(attempt_dir)

    def compact(self, partitions: Collection[str] | None = None) -> int:
        """Compact the given partitions (all by default) into a few evenly sized files and return the row count."""
        self.recover()
        return self.replace_partitions(
            self.gathered(
                self.read(partitions, extra_columns=True, keep=list(self.below))
            )
        )

    def register(self, name: str) -> None:
        """Register the table in the catalog as the external table `name`, with its current schema and partitions."""
        spark = self.location.spark
        sql_args = {"name": name, "path": self.location.path}
        columns = self.schema | self._extra_columns() | self.stored_schema
        if spark.catalog.tableExists(name):
            details = dict(
                row[:2]
                for row in spark.sql(
                    "DESCRIBE EXTENDED IDENTIFIER(:name)", sql_args
                ).collect()
            )
            if (
                details.get("Type") != "EXTERNAL"
                or details.get("Location") != self.location.path
            ):
                raise ValueError(f"the catalog has another table called {name}")
            if set(spark.table(name).columns) != set(self._scan(columns).columns):
                spark.sql("DROP TABLE IDENTIFIER(:name)", sql_args)
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self._levels)})" if self.partition_by else ""
        )
        create_sql = f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({to_ddl(columns)}) USING parquet {partition_clause}"
        spark.sql(f"{create_sql} LOCATION :path", sql_args)
        if self.partition_by:
            spark.sql("REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", sql_args)
        spark.catalog.refreshTable(name)

    @property
    def _levels(self) -> dict[str, Column]:
        if not self.partition_by:
            return {}
        partition_expr = (
            month_partition("report_month")
            if self.partition_by == PERIOD
            else col(self.partition_by)
        )
        return {self.partition_by: partition_expr, **self.below}

    def _scan(self, extra_schema: Schema) -> DataFrame:
        tune_task_sizes(self.location.spark, self.location.size())
        reader = self.location.spark.read.schema(
            to_ddl(self.stored_schema | extra_schema)
        )
        rows = reader.parquet(escape_glob(self.location.path))
        if self.partition_by == PERIOD:
            # This predicate is true for every row. It lets Spark prune partitions from a filter on `report_month`.
            rows = rows.where(f"{PERIOD} = report_month OR {PERIOD} = '{UNDATED}'")
        # Spark stores an empty partition value as null.
        return rows.fillna("", [level for level in self._levels if level != PERIOD])

    def _extra_columns(self, partitions: Collection[str] | None = None) -> Schema:
        folders = self._folders(self.location).items()
        paths = [
            self.location / folder
            for leaf, folder in folders
            if partitions is None or leaf[0] in partitions
        ]
        paths = [
            escape_glob(path.path)
            for path in paths
            if any(name.endswith(".parquet") for name in path.names())
        ]
        dtypes = (
            self.location.spark.read.parquet(*paths, mergeSchema=True).dtypes
            if paths
            else []
        )
        return {
            quote_identifier(name): dtype
            for name, dtype in dtypes
            if name not in self.stored_schema
        }

    def _folders(self, top: Location) -> dict[PartitionValues, str]:
        """Map each leaf partition under `top` to its relative directory path."""
        leaf_dirs = {(): WHOLE_TABLE}
        for level in self._levels:
            leaf_dirs = {
                (
                    *values,
                    unquote(
                        name.removeprefix(f"{level}=").replace(
                            _HIVE_DEFAULT_PARTITION, ""
                        )
                    ),
                ): f"{folder}/{name}"
                for values, folder in leaf_dirs.items()
                for name in (top / folder).names(folders_only=True)
                if name.startswith(f"{level}=")
            }
        return leaf_dirs

    def _start_swap(self) -> FolderSwap:
        if (self.location / STREAM_SOURCE_MARKER).exists():
            raise StreamSourceRewriteError(
                f"a stream reads {self.location.path}, so rows can only be appended to it"
            )
        FolderSwap.finish_pending(self.location)
        return FolderSwap(self.location)

    def _commit(self, swap: FolderSwap, replaced: Iterable[PartitionValues]) -> None:
        self.location.make_folder()
        existing_dirs = self._folders(self.location)
        staged_dirs = self._folders(swap.new)
        stale_dirs = [
            existing_dirs[leaf]
            for leaf in replaced
            if leaf in existing_dirs and leaf not in staged_dirs
        ]
        swap.commit([*staged_dirs.values(), _SUCCESS_MARKER], stale_dirs)

    def _write(self, rows: DataFrame, target: Location) -> int:
        """Write `rows` to a new directory and return the row count, collected in the same pass."""
        require_columns(rows, self.schema)
        observation = Observation()
        rows = rows.withColumns(self._levels).observe(
            observation, count("*").alias("row_count")
        )
        rows.write.options(**WRITE_OPTIONS).parquet(
            target.path, partitionBy=list(self._levels)
        )
        return observation.get["row_count"]


def next_attempt_dir(staging_dir: Location) -> Location:
    """Return the directory for the next write attempt under `staging_dir`."""
    return staging_dir / str(len(staging_dir.names()))


def find_completed_attempt(
    staging_dir: Location, final_subdir: str = ""
) -> Location | None:
    """Return an attempt directory with a success marker (inside `final_subdir`, if given), or None."""
    attempts = (staging_dir / name for name in staging_dir.names())
    return next(
        (
            attempt
            for attempt in attempts
            if (attempt / f"{final_subdir}/{_SUCCESS_MARKER}").exists()
        ),
        None,
    )
