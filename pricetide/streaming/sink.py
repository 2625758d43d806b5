"""A ``foreachBatch`` sink that provides exactly-once semantics through idempotent writes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_update_stream(
    updates_df: DataFrame,
    output_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch's updated rows and ID. It must be idempotent, as batches can be replayed.

    With an ``interval`` such as ``"1 minute"``, the query keeps running. Without one, it processes all
    available data and stops, which suits scheduled jobs.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = updates_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()
