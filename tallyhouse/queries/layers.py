"""Bronze, silver and gold layers computed on read from the `exec_stats` input table."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.gold import execution_rows, summarise
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.operators.silver import clean
from tallyhouse.sources.inputs import read_input


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw bronze rows."""
    return read_input(spark, data_dir, "exec_stats")


def compute_silver(
    spark: SparkSession, data_dir: str, *passthrough_columns: str
) -> DataFrame:
    """Return the cleaned rows with the bronze `passthrough_columns` appended."""
    return clean(read_bronze(spark, data_dir), *passthrough_columns)


def compute_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all silver rows to the gold grain."""
    return summarise(compute_silver(spark, data_dir))


def compute_executions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return execution rows, a cheaper alternative to gold for queries that need no averages."""
    return execution_rows(compute_silver(spark, data_dir))


def compute_gold_for_keys(
    spark: SparkSession, data_dir: str, keys_df: DataFrame
) -> DataFrame:
    """Return the gold rows that match `keys_df` on all its columns. No other rows are aggregated or shuffled."""
    return summarise(
        join_null_safe(
            compute_silver(spark, data_dir), keys_df, keys_df.columns, "left_semi"
        )
    )
