"""Scaling and imputation that compute statistics on a subset of a series and apply them to all its rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    stddev_pop,
    when,
)

from pricetide.functions.numbers import RELATIVE_TOLERANCE, percent_of, total
from pricetide.operators.series import Series, with_series_aggregates
from pricetide.operators.skew import look_up
from pricetide.operators.statistics import exact_quantiles


def rebase(
    df: DataFrame, series: Series, column: str, in_base_period: Column
) -> DataFrame:
    """Add ``base_value``, the series mean over the base period, and ``rebased_index`` (base = 100).

    A series whose base is missing or zero keeps its rows, with a null index.
    """
    with_base_df = with_series_aggregates(
        df, series, {"base_value": avg(when(in_base_period, col(column)))}
    )
    return with_base_df.withColumn(
        "rebased_index", percent_of(col(column), col("base_value"))
    )


def impute_median(
    df: DataFrame, series: Series, columns: Sequence[str], is_training: Column
) -> DataFrame:
    """Impute nulls with the exact median of the series' training rows, and count them in ``filled_cells``."""
    medians_df = exact_quantiles(df.filter(is_training), series, columns, [0.5])
    medians = {name: get(f"{name}_quantiles", 0) for name in columns}
    filled_cells = total(
        (isnull(name) & isnotnull(medians[name])).cast("int") for name in columns
    )
    return look_up(df, medians_df, series.keys, series.is_long).select(
        *[
            coalesce(name, medians[name]).alias(name) if name in medians else name
            for name in df.columns
        ],
        filled_cells.alias("filled_cells"),
    )


def standardize(
    df: DataFrame, series: Series, columns: Sequence[str], is_training: Column
) -> DataFrame:
    """Convert ``columns`` to z-scores using the mean and population standard deviation of the training rows.

    A column that is constant in the training rows is centred but not scaled.
    """
    statistics = {}
    for name in columns:
        training_value = when(is_training, col(name))
        statistics |= {
            f"_mean_{name}": avg(training_value),
            f"_std_{name}": stddev_pop(training_value),
        }

    def build_zscore_expr(name: str) -> str:
        mean, stddev = f"`_mean_{name}`", f"`_std_{name}`"
        return f"(`{name}` - {mean}) / if({stddev} > {RELATIVE_TOLERANCE} * abs({mean}), {stddev}, 1) as `{name}`"

    with_stats_df = with_series_aggregates(df, series, statistics)
    return with_stats_df.selectExpr(
        *[
            build_zscore_expr(name) if name in columns else f"`{name}`"
            for name in df.columns
        ]
    )
