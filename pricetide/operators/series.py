"""Skew-aware window operations on series of any length.

A series with one row per month is short enough for a regular window. One that contains duplicate months or
individual quotes is unbounded in size. :meth:`Series.measured` detects these long series. They are
range-partitioned and sorted, each block of consecutive rows gets its own window, and only small per-block
summaries are propagated between blocks. Both paths return the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
)

from pricetide.operators.skew import (
    broadcast_if_small,
    find_hot_keys,
    get_hot_key_threshold,
    look_up,
)
from pricetide.runtime import checkpoint, task_count_by_cores

POSITION = "position"
LENGTH = "series_length"
BLOCK = "_block"

Transform = Callable[[DataFrame], DataFrame]


def expanding_frame(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame from the first row to the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame over all rows. It keeps the ordering to share one pass with ordered frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True, eq=False)
class Series:
    """A series definition: the partition ``keys``, and ``order`` columns that are unique within a series."""

    keys: Sequence[str]
    order: Sequence[str] = ("month_start",)
    is_long: Column | None = None

    def measured(self, df: DataFrame) -> Series:
        """Return a copy with ``is_long`` set from the hot keys in ``df``. Call once on the raw input and reuse."""
        return replace(self, is_long=find_hot_keys(df, self.keys))

    @property
    def ordering(self) -> list[Column]:
        """The sort order within a series, nulls last."""
        return [asc_nulls_last(name) for name in self.order]

    @property
    def window(self) -> WindowSpec:
        """The window partitioned by ``keys`` and ordered by ``order``."""
        return Window.partitionBy(*self.keys).orderBy(*self.ordering)

    def route(self, df: DataFrame, short: Transform, long: Transform) -> DataFrame:
        """Apply ``short`` to the short series and ``long`` to any long series, and union the results."""
        if self.is_long is None:
            return short(df)
        return short(df.filter(~self.is_long)).unionByName(
            long(df.filter(self.is_long))
        )

    def apart(
        self, df: DataFrame, transform: Callable[[DataFrame, Series], DataFrame]
    ) -> DataFrame:
        """Apply a multi-step ``transform``, splitting short and long series once instead of at each step."""
        all_short = replace(self, is_long=None)
        all_long = replace(self, is_long=lit(True))
        return self.route(
            df,
            short=lambda short_df: transform(short_df, all_short),
            long=lambda long_df: transform(long_df, all_long),
        )


def number_rows_distributed(df: DataFrame, series: Series) -> DataFrame:
    """Like :func:`number_rows`, using a distributed sort. Also adds ``BLOCK``, the series keys plus partition ID.

    Range boundaries are sampled, so the sorted rows are checkpointed: downstream stages and task retries
    must all see the same blocks. A series has at most one block per partition.
    """
    sort_cols = [*series.keys, *series.ordering]
    sorted_df = df.repartitionByRange(
        task_count_by_cores(df.sparkSession, per_core=2), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    block_id = struct(*series.keys, spark_partition_id().alias("_range"))
    blocks_df = checkpoint(
        sorted_df.withColumns(
            {BLOCK: block_id, "_serial": monotonically_increasing_id()}
        )
    )

    block_window = Window.partitionBy(
        *[col(BLOCK)[key] for key in series.keys]
    ).orderBy(BLOCK)
    offsets_df = blocks_df.groupBy(BLOCK).agg(
        (
            F.sum(count("*")).over(expanding_frame(block_window)) - F.max("_serial")
        ).alias("_offset"),
        F.sum(count("*")).over(unbounded_frame(block_window)).alias(LENGTH),
    )
    joined_df = blocks_df.join(broadcast_if_small(offsets_df), BLOCK)
    return joined_df.select(
        *df.columns, BLOCK, (col("_serial") + col("_offset")).alias(POSITION), LENGTH
    )


def number_rows(df: DataFrame, series: Series) -> DataFrame:
    """Add the 1-based ``position`` and the ``series_length``, replacing any existing numbering."""
    window = series.window
    numbering_cols = {
        POSITION: row_number().over(window).cast("long"),
        LENGTH: count("*").over(unbounded_frame(window)),
    }
    return series.route(
        df.drop(POSITION, LENGTH),
        short=lambda short_df: short_df.withColumns(numbering_cols),
        long=lambda long_df: number_rows_distributed(long_df, series).drop(BLOCK),
    )


def with_lookback_columns(
    df: DataFrame,
    series: Series,
    lookback: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add the window columns from ``build_columns``, which may read up to ``lookback`` preceding rows.

    A long series is split into equal-sized chunks, each extended with a copy of the ``lookback`` rows before it.
    """

    def compute_by_chunk(long_df: DataFrame) -> DataFrame:
        chunk_size = max(get_hot_key_threshold(long_df.sparkSession) // 10, 1)
        own_chunk, last_chunk = (
            expr(f"({POSITION} + {offset}) div {chunk_size}")
            for offset in (0, lookback)
        )
        chunked_df = number_rows_distributed(long_df, series).withColumn(
            "_stretch", explode(sequence(own_chunk, last_chunk))
        )
        windowed_df = chunked_df.withColumns(
            build_columns(
                Window.partitionBy(*series.keys, "_stretch").orderBy(POSITION)
            )
        )
        return windowed_df.filter(col("_stretch") == own_chunk).drop(
            "_stretch", BLOCK, POSITION, LENGTH
        )

    return series.route(
        df,
        short=lambda short_df: short_df.withColumns(build_columns(series.window)),
        long=compute_by_chunk,
    )


def with_series_aggregates(
    df: DataFrame, series: Series, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add series-level aggregates to every row. Each expression must be a single aggregate call."""

    def aggregate_by_window(short_df: DataFrame) -> DataFrame:
        series_window = unbounded_frame(series.window)
        return short_df.withColumns(
            {
                name: agg_expr.over(series_window)
                for name, agg_expr in aggregates.items()
            }
        )

    def aggregate_and_join(long_df: DataFrame) -> DataFrame:
        long_df = checkpoint(long_df)
        aggregated_df = long_df.groupBy(*series.keys).agg(
            *[agg_expr.alias(name) for name, agg_expr in aggregates.items()]
        )
        return look_up(long_df, aggregated_df, series.keys, series.is_long)

    return series.route(df, short=aggregate_by_window, long=aggregate_and_join)


def head_and_tail(df: DataFrame, series: Series, head: int, tail: int) -> DataFrame:
    """Return the first ``head`` and last ``tail`` rows of each series, flagged ``in_head`` and ``in_tail``."""
    position = col(POSITION)
    flags = {"in_head": position <= head, "in_tail": position > col(LENGTH) - tail}
    return (
        number_rows(df, series)
        .withColumns(flags)
        .filter(col("in_head") | col("in_tail"))
        .drop(LENGTH)
    )
