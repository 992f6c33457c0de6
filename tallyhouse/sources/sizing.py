"""Tuning that scales task count with table size to keep tasks small. Does not affect results.

Spark sizes tasks by compressed bytes, but a usage row takes ten times as much space in a sort or aggregation as in
Parquet. There is no per-read option for this, so the limits are set on the session and remain in effect.
"""

import re

from pyspark.sql import SparkSession

from tallyhouse.session import SETTINGS

SPLIT_BYTES = 16 << 20
"""Maximum bytes a task reads from files or coalesced shuffle partitions: about half a million rows."""

BYTES_PER_PARTITION = 4 << 20
"""Table bytes per initial shuffle partition. AQE coalesces partitions that turn out small."""

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_DISK_STATE_STORE_SETTINGS = {
    **{
        key: value
        for key, value in SETTINGS.items()
        if key.startswith("spark.sql.streaming.stateStore.")
    },
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def tune_task_sizes(spark: SparkSession, table_bytes: int) -> None:
    """Tune scan and shuffle partitions so tasks for a table of this size fit in memory."""
    cap_byte_setting(spark, "spark.sql.files.maxPartitionBytes", SPLIT_BYTES)
    # Match Spark's default ratio of up to 32 small files per task.
    cap_byte_setting(spark, "spark.sql.files.openCostInBytes", SPLIT_BYTES // 32)
    cap_byte_setting(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", SPLIT_BYTES
    )
    num_partitions = table_bytes // BYTES_PER_PARTITION
    if num_partitions > int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        spark.conf.set(_INITIAL_PARTITIONS_KEY, num_partitions)


def configure_state_store(spark: SparkSession, feed_bytes: int) -> None:
    """Scale the state partitions of new streams to the feed size. Resumed streams keep their checkpointed layout.

    State is never partitioned adaptively and is stored on the heap by default. Feeds larger than one split
    use RocksDB instead, unless the session already configures a state store.
    """
    num_partitions = feed_bytes // BYTES_PER_PARTITION
    if num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set("spark.sql.shuffle.partitions", num_partitions)
    if feed_bytes > SPLIT_BYTES:
        for setting, default in _DISK_STATE_STORE_SETTINGS.items():
            spark.conf.set(setting, spark.conf.get(setting, default))


def cap_byte_setting(spark: SparkSession, setting: str, limit: int) -> None:
    """Set a byte-size config to `limit`, unless the session already sets a smaller value."""
    size_match = re.match(
        r"(\d+)([kmgtp]?)", (spark.conf.get(setting, None) or "").strip().lower()
    )
    if (
        not size_match
        or int(size_match[1]) * 1024 ** "bkmgtp".index(size_match[2] or "b") > limit
    ):
        spark.conf.set(setting, limit)
