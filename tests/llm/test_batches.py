"""Tests for the size of the Arrow batches sent to Python workers."""

import pyarrow as pa
import pytest

from tallyhouse.llm.batches import BATCH_BYTES, BATCH_BYTES_CONFIG_KEY, map_batches

TEXT_BYTES, TEXT_COUNT = 100_000, 200


@pytest.mark.parametrize("own_limit", [None, 4 * BATCH_BYTES])
def test_batch_exceeds_byte_limit_by_at_most_one_row(spark, own_limit):
    def count_batch_rows(batches):
        return (pa.record_batch({"texts": [len(batch)]}) for batch in batches)

    session = spark.newSession()
    if own_limit:
        session.conf.set(BATCH_BYTES_CONFIG_KEY, own_limit)
    texts_df = session.range(0, TEXT_COUNT, 1, 1).selectExpr(
        f"rpad(string(id), {TEXT_BYTES}, 'x') AS text"
    )
    batch_sizes = [
        row.texts
        for row in map_batches(texts_df, count_batch_rows, "texts long").collect()
    ]
    assert sum(batch_sizes) == TEXT_COUNT
    assert max(batch_sizes) == 1 + (own_limit or BATCH_BYTES) // TEXT_BYTES
