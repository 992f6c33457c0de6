"""Intermediate results, persisted to shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.filesystem import Location, escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyhouse-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Materialize `df` and truncate its lineage, preserving partitions and their order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


class Scratch(Location):
    """A uniquely named temporary directory under the shared checkpoint directory.

    It is deleted when its `with` block exits or, if not used as a context manager, when the application ends.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, f"{get_checkpoint_dir(spark)}/tallyhouse-{uuid.uuid4().hex}"
        )
        self.make_folder()
        self._system.deleteOnExit(self._path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)

    def keep(
        self, df: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Write `df` as Parquet with the given writer `options`, and read it back in this directory's session.

        Unlike a checkpoint, the copy supports column pruning and has accurate size statistics, so a join
        broadcasts it only if it is actually small and shuffles it otherwise.
        """
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.options(**(options or {})).parquet(path)
        return self.spark.read.schema(df.schema).parquet(escape_glob(path))
