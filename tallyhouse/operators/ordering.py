"""Distributed row numbers and running sums that never move a whole table or group into one task.

Spark processes each window partition in a single task. These operators range-partition the rows instead, process
each range independently, and carry forward one subtotal per range. Range boundaries are sampled, so the result is
checkpointed to give every later step the same partitioning, even after executor loss.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tallyhouse.operators.joins import join_null_safe
from tallyhouse.sources.scratch import checkpoint_rows

# Number of low bits in which `monotonically_increasing_id` stores a row's offset within its partition.
_ROW_OFFSET_BITS = 33


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Sort by `order_by` and prepend a 1-based row number column."""
    sorted_df = checkpoint_rows(
        df.orderBy(*order_by).withColumn("_id", monotonically_increasing_id())
    )
    partition_id = f"int(shiftright(_id, {_ROW_OFFSET_BITS}))"
    partition_sizes = dict(sorted_df.groupBy(expr(partition_id)).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    row_number = f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}] + _id % {2**_ROW_OFFSET_BITS}"
    return sorted_df.selectExpr(f"{row_number} AS {output_col}", *df.columns)


def with_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add a per-group running sum (`<col>_so_far`) and total (`<col>_total`) for each of `value_cols`.

    Values must be non-null and `order_by` must be unique within a group. Empty `group_cols` sums over all rows.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_by)
    partitioned = checkpoint_rows(
        partitioned.withColumn(
            "_piece", struct(*group_cols, spark_partition_id().alias("_range"))
        )
    )

    # This window has one row per range, so its size is bounded by the number of shuffle partitions.
    group_window = Window.partitionBy(*(f"_piece.{key}" for key in group_cols))
    preceding_window = group_window.orderBy("_piece._range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy("_piece")
        .agg(*(F.sum(col).alias(col) for col in value_cols))
        .select(
            "_piece",
            *(
                zeroifnull(F.sum(col).over(preceding_window)).alias(f"{col}_so_far")
                for col in value_cols
            ),
            *(
                F.sum(col).over(group_window).alias(f"{col}_total")
                for col in value_cols
            ),
        )
    )
    local_window = (
        Window.partitionBy("_piece")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        f"{col}_so_far": F.col(f"{col}_so_far") + F.sum(col).over(local_window)
        for col in value_cols
    }
    return partitioned.join(offsets, "_piece").withColumns(running_sums).drop("_piece")


def get_top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number column appended.

    Spark applies the limit in every task before the shuffle, so even a skewed group shuffles only `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(output_col, row_number).where(F.col(output_col) <= n)


def get_top_n_with_ties(
    df: DataFrame, value_col: str, n: int, output_col: str
) -> DataFrame:
    """Return the top `n` rows by `value_col`, including ties, with a rank column appended. Nulls rank last.

    Only the `n` largest distinct values are ranked in a single task and broadcast, regardless of how many rows tie.
    """
    top_values = df.groupBy(value_col).count().orderBy(desc(value_col)).limit(n)
    rank = F.sum("count").over(Window.orderBy(desc(value_col))) - F.col("count") + 1
    ranks = top_values.select(value_col, rank.alias(output_col)).where(
        F.col(output_col) <= n
    )
    return join_null_safe(df, broadcast(ranks), [value_col]).withColumn(
        output_col, F.col(output_col).cast("int")
    )
