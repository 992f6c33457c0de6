"""Reader for the corpus tables, each stored as `<name>.parquet` in one data directory."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the `documents`, `labels`, `benchmark`, `conversations` or `embeddings` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
