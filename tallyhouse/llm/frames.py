"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from tallyhouse.functions.expressions import named_columns
from tallyhouse.sources.scratch import Scratch

MAX_DOC_ID = 2**63 - 1

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def document_keys() -> dict[str, Column]:
    """Return a non-null composite key that identifies and orders documents, even with missing or duplicate ids.

    Documents without an id sort last. Rows with the same id and text are treated as one document.
    """
    return {
        "doc_key": coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID)),
        "version": xxhash64(document_text()),
    }


def unique_column_name(df: DataFrame, name: str = "_work") -> str:
    """Return a temporary column name that doesn't collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of `struct_col` as top-level columns."""
    temp_col = unique_column_name(df, "_result")
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {name: col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def with_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Mapping[str, Column],
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join `lookup` on `keys` and add `build_columns(match)`, where `match` is the matching row or null.

    Spark broadcasts `lookup` only if its measured size is small, and otherwise splits skewed partitions.
    """
    keyed, join_key = _with_join_key(df, keys)
    match_col = unique_column_name(keyed, "_found")
    joined = keyed.join(
        lookup.select(struct(*keys).alias(join_key), struct("*").alias(match_col)),
        join_key,
        "left",
    )
    return joined.withColumns(build_columns(col(match_col))).drop(join_key, match_col)


def anti_join(
    df: DataFrame, exclusions: DataFrame, keys: Mapping[str, Column]
) -> DataFrame:
    """Return the rows of `df` that have no match in `exclusions` on `keys`."""
    keyed, join_key = _with_join_key(df, keys)
    return keyed.join(
        exclusions.select(struct(*keys).alias(join_key)), join_key, "left_anti"
    ).drop(join_key)


def materialize(df: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Materialize `df` as a table in the shared directory for the lifetime of `scratch` (default: the application).

    Upstream shuffle files are cleaned up immediately, so a multi-step job only needs disk space for one step at a time.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return (scratch or Scratch(df.sparkSession)).keep(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def _with_join_key(df: DataFrame, keys: Mapping[str, Column]) -> tuple[DataFrame, str]:
    """Add `keys` as one struct column, so joins are null-safe and needn't shuffle the text the keys derive from."""
    join_key = unique_column_name(df, "_key")
    return df.withColumn(join_key, struct(*named_columns(**keys))), join_key
