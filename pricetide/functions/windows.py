"""Lag and rolling expressions over an ordered window. Offsets are in rows, not months."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, WindowSpec
from pyspark.sql.functions import avg, col, count, lag, stddev_samp, when

from pricetide.functions.numbers import percent_change


def lagged_pct_change(column: str, offset: int, window: WindowSpec) -> Column:
    """Return the percentage change of ``column`` from its value ``offset`` rows earlier."""
    return percent_change(col(column), lag(column, offset).over(window))


def rolling_statistics(
    column: str, window_sizes: Iterable[int], window: WindowSpec
) -> dict[str, Column]:
    """Return ``rolling_mean_n`` and ``rolling_std_n`` (sample) over the previous n values, null if any is missing.

    The current row is excluded to avoid target leakage.
    """
    statistics = {}
    for size in window_sizes:
        frame = window.rowsBetween(-size, -1)
        is_full_window = count(column).over(frame) == size
        statistics[f"rolling_mean_{size}"] = when(
            is_full_window, avg(column).over(frame)
        )
        statistics[f"rolling_std_{size}"] = when(
            is_full_window, stddev_samp(column).over(frame)
        )
    return statistics
