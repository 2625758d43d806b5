from __future__ import annotations

from pricetide.llm.batches import BATCH_BYTES, BATCH_BYTES_CONFIG_KEY, map_batches
from tests.support import setting

TEXT_BYTES = 100_000


def batch_sizes(spark) -> list[int]:
    """Return the row count of each batch sent to Python for a single partition of 100 long texts."""
    texts_df = spark.range(100, numPartitions=1).selectExpr(
        f"repeat('x', {TEXT_BYTES}) as text"
    )
    return [
        row.size
        for row in map_batches(
            texts_df, lambda batch: {"size": [batch.num_rows]}, "size int"
        ).collect()
    ]


def test_batches_respect_default_byte_limit(spark):
    sizes = batch_sizes(spark)
    assert sum(sizes) == 100 and (max(sizes) - 1) * TEXT_BYTES <= BATCH_BYTES


def test_byte_limit_is_configurable_and_never_splits_rows(spark):
    with setting(spark, BATCH_BYTES_CONFIG_KEY, TEXT_BYTES // 10):
        assert batch_sizes(spark) == [1] * 100
