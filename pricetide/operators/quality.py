"""Data quality checks for monthly series: validity, uniqueness, completeness and continuity.

Input rows have ``ref_year`` and ``month_code``. Every check first reduces them to one row per month using
partial aggregation, so a heavily duplicated month does not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_min,
    bool_or,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnull,
    sequence,
    size,
    when,
)

from pricetide.functions.dates import (
    is_valid_month,
    month_label,
    month_start,
    months_spanned,
)
from pricetide.functions.numbers import null_count
from pricetide.operators.series import Series, unbounded_frame

STATUS_OK = "ok"
MAX_REPORTED_FAILURES = 5


class SeriesValidationError(ValueError):
    """Raised when a series fails strict validation."""


def with_month_start(df: DataFrame) -> DataFrame:
    """Add ``month_start``, which is null for a row without a valid month."""
    return df.withColumn("month_start", month_start(col("ref_year"), col("month_code")))


def filter_valid_months(df: DataFrame) -> DataFrame:
    """Keep the rows that have a valid month, and add ``month_start``."""
    return with_month_start(
        df.filter(is_valid_month(col("ref_year"), col("month_code")))
    )


def find_missing_months(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each ``month_start`` that is missing between the first and last month of a series."""
    series_months_df = df.groupBy(*keys).agg(
        collect_set("month_start").alias("present")
    )
    first_month = array_min("present")
    last_month = array_max("present")
    missing_months = array_except(
        sequence(first_month, last_month, expr("interval 1 month")), "present"
    )
    incomplete_df = series_months_df.filter(
        size("present") < months_spanned(first_month, last_month)
    )
    return incomplete_df.select(*keys, explode(missing_months).alias("month_start"))


def values_differ(column: str) -> Column:
    """Return an aggregate that is true if a group has more than one distinct value, counting null as a value."""
    is_partly_null = count(column).between(1, count("*") - 1)
    return is_partly_null | ~F.min(column).eqNullSafe(F.max(column))


def quality_summary(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Summarize row count, date range, duplicates, nulls and continuity per series, including invalid series."""
    date_cols = ["ref_year", "month_code"]
    monthly_df = df.groupBy(*keys, *date_cols).agg(
        count("*").alias("copies"),
        F.sum(null_count([*date_cols, *measures])).alias("nulls"),
    )
    first_month = F.min("month_start")
    last_month = F.max("month_start")
    row_count = F.sum("copies")
    is_continuous = (count("month_start") == row_count) & (
        months_spanned(first_month, last_month) == row_count
    )
    return (
        with_month_start(monthly_df)
        .groupBy(*keys)
        .agg(
            row_count.alias("row_count"),
            month_label(first_month).alias("first_month"),
            month_label(last_month).alias("last_month"),
            (row_count - count("*")).alias("duplicate_rows"),
            F.sum("nulls").alias("missing_cells"),
            is_continuous.alias("is_continuous"),
        )
    )


def _validation_status(
    required_cols: Sequence[str], per_series: Callable[[Column], Column]
) -> Column:
    first_month = per_series(F.min("month_start"))
    last_month = per_series(F.max("month_start"))
    return (
        when(per_series(bool_or(isnull("month_start"))), "bad_month")
        .when(per_series(F.max("copies")) > 1, "duplicate")
        .when(per_series(F.max(null_count(required_cols))) > 0, "missing_value")
        .when(per_series(count("*")) < months_spanned(first_month, last_month), "gap")
        .otherwise(STATUS_OK)
    )


def _aggregate_by_month(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return one row per series and month, with the row count in ``copies`` and the maximum of each measure."""
    measure_aggs = [F.max(name).alias(name) for name in measures]
    return (
        with_month_start(df)
        .groupBy(*keys, "month_start")
        .agg(count("*").alias("copies"), *measure_aggs)
    )


def validate(
    df: DataFrame, keys: Sequence[str], required_cols: Sequence[str]
) -> DataFrame:
    """Return ``row_count``, ``status``, ``first_month`` and ``last_month`` for each series.

    The status is the first match among ``bad_month``, ``duplicate``, ``missing_value`` (a null in
    ``required_cols``), ``gap`` and ``ok``.
    """
    return (
        _aggregate_by_month(df, keys, required_cols)
        .groupBy(*keys)
        .agg(
            F.sum("copies").alias("row_count"),
            _validation_status(required_cols, lambda agg_expr: agg_expr).alias(
                "status"
            ),
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
        )
    )


def filter_valid_series(
    df: DataFrame,
    keys: Sequence[str],
    required_cols: Sequence[str],
    optional_cols: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Return the monthly rows of the series that pass :func:`validate`, with their required and optional measures.

    The result is partitioned by series, into ``num_partitions`` partitions if given, so downstream windows and
    model fits need no further shuffle.
    """
    monthly_df = _aggregate_by_month(df, keys, [*required_cols, *optional_cols])
    if num_partitions:
        monthly_df = monthly_df.repartition(num_partitions, *keys)
    series_window = unbounded_frame(Series(keys).window)
    status_df = monthly_df.withColumn(
        "status",
        _validation_status(
            required_cols, lambda agg_expr: agg_expr.over(series_window)
        ),
    )
    return status_df.filter(col("status") == STATUS_OK).drop("status", "copies")


def raise_on_invalid_series(validation_df: DataFrame, keys: Sequence[str]) -> None:
    """Raise if any series failed :func:`validate`, listing the first few with their status."""
    failures = (
        validation_df.filter(col("status") != STATUS_OK)
        .orderBy(*keys)
        .head(MAX_REPORTED_FAILURES)
    )
    if failures:
        messages = [
            ", ".join(f"{key}={row[key]}" for key in keys) + f": {row.status}"
            for row in failures
        ]
        raise SeriesValidationError("Series failed validation. " + "; ".join(messages))
