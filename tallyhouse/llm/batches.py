"""Run Python functions over Arrow batches, limited by byte size to bound task memory on long texts."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tallyhouse.llm.frames import document_text

BATCH_BYTES = 1 << 21
SLICE_BYTES = 1 << 19
OUTPUT_ROWS = 2000

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about `BATCH_BYTES`, unless the session already sets a limit. Results are unaffected.

    Spark's default is 64 MB. The JVM and Python each hold copies of a batch, all of them off-heap.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def slice_by_bytes(texts: pa.Array) -> list[slice]:
    """Return contiguous slices of at most `SLICE_BYTES` plus one text each. `texts` must not contain nulls."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // SLICE_BYTES
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(texts)])]


def as_bytes(texts: pa.Array) -> list[bytes]:
    return values(texts.cast(pa.large_binary()))


def values(column: pa.Array) -> list:
    """Convert an Arrow column to a Python list. Nested numeric arrays become NumPy arrays."""
    return column.to_numpy(zero_copy_only=False).tolist()


def apply_text_udf(func: Callable[[pa.Array], Sequence], result_type: str) -> Column:
    """Apply `func` to document texts as an Arrow UDF. It receives only valid UTF-8, with nulls as empty strings."""
    limit_batch_size(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                result
                for chunk in slice_by_bytes(texts)
                for result in func(texts[chunk])
            ],
            arrow_type,
        )

    # Mark the UDF nondeterministic so that Spark doesn't re-evaluate it for every filter on its result.
    return arrow_udf(process_batch, result_type).asNondeterministic()(
        make_valid_utf8(document_text())
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Stream each partition through `func` in size-limited Arrow batches."""
    limit_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through `func` as tuples. Numeric columns must not contain nulls."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = iter(
            func(row for batch in batches for row in zip(*map(values, batch.columns)))
        )
        while chunk := list(islice(results, OUTPUT_ROWS)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    return map_batches(df, process_partition, schema)
