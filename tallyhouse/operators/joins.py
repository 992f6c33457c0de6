"""Equi-joins that handle null and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

TILE_ROWS = 1000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `left.join(right, keys, how)`, but treat null keys as equal. This is still an equi-join."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def join_lookup(
    df: DataFrame, lookup: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Perform a many-to-one join to `lookup` that tolerates heavily skewed keys.

    Adaptive query execution (AQE) broadcasts `lookup` if it is small at runtime, and otherwise splits skewed
    partitions. It only splits them when both sides come directly from a shuffle and no downstream operator relies
    on the join's partitioning. A plain join to an aggregate grouped by the same key does not qualify. A null-safe
    join does, because it uses its own partitioning expressions.
    """
    return join_null_safe(df, lookup, keys, how)


def join_in_tiles(
    left: DataFrame,
    right: DataFrame,
    key: str,
    size_column: str,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Perform a many-to-many inner join on `key`, salting both sides to distribute hot keys across tasks.

    Both sides must have `size_column`, holding the same upper bound on the key's row count. Each key's cross
    product is split into square tiles of about `tile_rows` rows per side. AQE can't do this, because it detects
    skew from the join's input and here the skew is in the output. The partition count is fixed for the same
    reason: Spark would otherwise coalesce the tiles.
    """
    num_salts_sql = f"int(ceil({size_column} / {tile_rows}))"
    hash_salt_sql = f"int(pmod(xxhash64(*), {num_salts_sql}))"
    all_salts_sql = f"explode(sequence(0, {num_salts_sql} - 1))"
    left = left.selectExpr(
        "*", f"{hash_salt_sql} AS _row", f"{all_salts_sql} AS _column"
    )
    right = right.selectExpr(
        f"* EXCEPT ({size_column})",
        f"{all_salts_sql} AS _row",
        f"{hash_salt_sql} AS _column",
    )
    salted_keys = [key, "_row", "_column"]
    return (
        spread(left, *salted_keys)
        .join(spread(right, *salted_keys), salted_keys)
        .drop("_row", "_column")
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` across all shuffle partitions, regardless of data size, before expensive per-row work."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
