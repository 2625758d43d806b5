"""Descriptive statistics per series: exact quantiles, summaries and correlations."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    ceil,
    col,
    count,
    covar_pop,
    explode,
    floor,
    get,
    inline,
    isnotnull,
    lit,
    percentile,
    reverse,
    signum,
    spark_partition_id,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from pricetide.operators.columns import stack_variants
from pricetide.operators.series import LENGTH, POSITION, Series, number_rows_distributed
from pricetide.operators.skew import null_safe_join


def _sort_based_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    probabilities: Sequence[float],
) -> DataFrame:
    """Compute quantiles with a distributed sort. The input partition ID breaks ties to avoid skew on equal values."""
    value_cols = {name: {"_value": col(name).cast("double")} for name in columns}
    unpivoted_df = df.select(*keys, stack_variants("_column", value_cols)).dropna(
        subset="_value"
    )
    value_series = Series([*keys, "_column"], order=["_value", "_origin"])
    ranked_df = number_rows_distributed(
        unpivoted_df.withColumn("_origin", spark_partition_id()), value_series
    )

    def build_quantile_expr(probability: float) -> Column:
        rank = (col(LENGTH) - 1) * probability
        lower, upper = (
            F.min(when(col(POSITION) > round_func(rank), col("_value")))
            for round_func in (floor, ceil)
        )
        return lower + (upper - lower) * F.max(rank - floor(rank))

    quantiles_df = ranked_df.groupBy(*keys, "_column").agg(
        array(*map(build_quantile_expr, probabilities)).alias("_quantiles")
    )
    return quantiles_df.groupBy(*keys).agg(
        *[
            F.max(when(col("_column") == name, col("_quantiles"))).alias(
                f"{name}_quantiles"
            )
            for name in columns
        ]
    )


def exact_quantiles(
    df: DataFrame,
    series: Series,
    columns: Sequence[str],
    probabilities: Sequence[float],
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per series with linearly interpolated ``<column>_quantiles`` arrays, null for all-null columns.

    ``also`` lists additional aggregates to compute in the same pass. Spark's built-in ``percentile`` buffers all
    of a group's values in one task, so it is used only for short series.
    """

    def compute_with_percentile(short_df: DataFrame) -> DataFrame:
        quantiles = [
            percentile(name, list(probabilities)).alias(f"{name}_quantiles")
            for name in columns
        ]
        return short_df.groupBy(*series.keys).agg(*also, *quantiles)

    def compute_with_sort(long_df: DataFrame) -> DataFrame:
        per_series_df = (
            long_df.groupBy(*series.keys).agg(*also)
            if also
            else long_df.select(*series.keys).distinct()
        )
        return null_safe_join(
            per_series_df,
            _sort_based_quantiles(long_df, series.keys, columns, probabilities),
            series.keys,
            "left",
        )

    return series.route(df, short=compute_with_percentile, long=compute_with_sort)


def describe(df: DataFrame, series: Series, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles per series and column."""
    agg_funcs = {
        "count": count,
        "mean": avg,
        "std": stddev_samp,
        "min": F.min,
        "max": F.max,
    }
    aggregates = [
        agg_func(col(name).cast("double")).alias(f"{name}_{stat_name}")
        for name in columns
        for stat_name, agg_func in agg_funcs.items()
    ]
    summaries = {
        name: {
            "value_count": col(f"{name}_count"),
            "mean_value": col(f"{name}_mean"),
            "std_value": col(f"{name}_std"),
            "min_value": col(f"{name}_min"),
            "q25": get(f"{name}_quantiles", 0),
            "q50": get(f"{name}_quantiles", 1),
            "q75": get(f"{name}_quantiles", 2),
            "max_value": col(f"{name}_max"),
        }
        for name in columns
    }
    per_series_df = exact_quantiles(
        df, series, columns, [0.25, 0.5, 0.75], also=aggregates
    )
    return per_series_df.select(*series.keys, stack_variants("column_name", summaries))


def correlations(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the Pearson correlation matrix of ``columns`` per series, in long format, using pairwise complete rows.

    An entry is null if either column is constant on those rows. Only the upper triangle is computed, then mirrored.
    """
    pairs = list(combinations_with_replacement(columns, 2))
    value_cols = {name: col(name).cast("double") for name in columns}
    pair_structs = [
        struct(
            lit(pair_index).alias("_pair"),
            value_cols[left].alias("_x"),
            value_cols[right].alias("_y"),
        )
        for pair_index, (left, right) in enumerate(pairs)
    ]
    x = when(isnotnull("_y"), col("_x"))
    y = when(isnotnull("_x"), col("_y"))
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    upper_triangle_df = (
        df.select(*keys, inline(array(*pair_structs)))
        .groupBy(*keys, "_pair")
        .agg(count(x).alias("pair_count"), when(both_vary, pearson).alias("_pearson"))
    )
    pair_names = lit([list(pair) for pair in pairs])[col("_pair")]
    matrix_df = upper_triangle_df.withColumn(
        "_names", explode(array_distinct(array(pair_names, reverse(pair_names))))
    )
    column_a = get("_names", 0)
    column_b = get("_names", 1)
    pearson = col("_pearson")
    # Correct for floating-point error: set the diagonal to exactly 1 and clamp other entries to [-1, 1].
    correlation = when(
        (column_a == column_b) | (F.abs(pearson) > 1), signum(pearson)
    ).otherwise(pearson)
    return matrix_df.select(
        *keys,
        column_a.alias("column_a"),
        column_b.alias("column_b"),
        "pair_count",
        correlation.alias("correlation"),
    )
