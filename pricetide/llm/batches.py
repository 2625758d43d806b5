"""Utilities for processing text in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about ``BATCH_BYTES`` of whole rows, unless the session already sets a limit.

    A task holds several off-heap copies of each batch, and Spark's default of 64 MB is intended for numeric data.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def map_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``batch_fn``, which returns the columns of ``schema`` as a dict, to Arrow batches of a few megabytes.

    A task's memory usage therefore depends on its longest text, not on the number of rows in its partition.
    """
    limit_batch_bytes(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pydict(batch_fn(batch), arrow_schema)
            for batch in batches
            if batch.num_rows
        )

    return df.mapInArrow(process_partition, spark_schema)


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Iterate over the texts as UTF-8 bytes, treating nulls as empty.

    On bytes, ``split`` and ``lower`` only handle ASCII whitespace and A-Z.
    """
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices at which any of the equal-length arrays changes value, including index 0."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values, offsets: np.ndarray) -> pa.LargeListArray:
    """Build a zero-copy list array by splitting ``values`` at ``offsets``."""
    return pa.LargeListArray.from_arrays(offsets, values)


def concat_lists(lists: pa.LargeListArray, offsets: np.ndarray) -> pa.LargeListArray:
    """Concatenate the ``lists`` between each pair of adjacent ``offsets``."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[offsets])


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer of all texts and their offsets into it. Nulls are treated as empty strings."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
