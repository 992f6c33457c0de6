"""Spark session factories tuned for these jobs. The settings never affect results."""

from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Data can be skewed by lab, report or account. Split skewed partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The streams accept arbitrarily late data, so their state is too large for the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The JVM won't JIT-compile methods above this size, which codegen can exceed on wide rows.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing Python call sites costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LOCAL_SETTINGS = {
    "spark.driver.memory": "4g",
    # GC throughput matters more than pause time for batch jobs.
    "spark.driver.defaultJavaOptions": (
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:InitialRAMPercentage=10 -XX:MetaspaceSize=256m"
    ),
    # Even a table of a few megabytes should be read by all cores.
    "spark.sql.files.openCostInBytes": "512k",
    # Without Hadoop's native library, every checksum file and rename on local disk spawns a subprocess.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    # Share one class loader across sessions so generated code is compiled once, even across stream restarts.
    "spark.sql.artifact.isolation.enabled": "false",
    # By default, every sort and aggregation zeroes a 64 MB page, which dominates the runtime of small tasks.
    "spark.buffer.pageSize": "2m",
    "spark.ui.showConsoleProgress": "false",
}


def create_cluster_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """A session for `spark-submit`, which supplies the master, sizes and `spark.checkpoint.dir`."""
    return (
        SparkSession.builder.appName("tallyhouse")
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )


def create_local_session(
    cores: int, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local session with one shuffle partition per core."""
    parallelism_conf = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return create_cluster_session(
        {**LOCAL_SETTINGS, **parallelism_conf, **(overrides or {})}
    )


def clone_session_with_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> SparkSession:
    """Create a session on the same SparkContext with the config of `spark`, using `defaults` for unset keys."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**defaults, **spark.conf.getAll}.items():
        if inherited_conf.get(key) != value:
            # Spark rejects changes to application-level configs, which both sessions already share.
            with suppress(AnalysisException):
                session.conf.set(key, value)
    return session
