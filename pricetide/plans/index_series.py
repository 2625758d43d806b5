"""Deduplication of the long-format index table by series and month, and metrics derived from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    min_by,
    percentile_approx,
    when,
    xxhash64,
)

from pricetide.functions.dates import month_index
from pricetide.functions.numbers import percent_change
from pricetide.functions.windows import lagged_pct_change
from pricetide.operators.quality import values_differ, filter_valid_months
from pricetide.operators.series import Series
from pricetide.operators.skew import repartition_and_aggregate, repartition_by_size

INDEX_KEYS = ("economy_id", "state_name", "sector", "group_name", "subgroup")
INDEX_SERIES = Series(INDEX_KEYS)

# Sketch sizes: a rank error of 0.1 percent for quantiles, a standard error of 0.8 percent for distinct counts.
QUANTILE_ACCURACY = 1_000
DISTINCT_SKETCH_BITS = 14


def preferred_row_aggregates(order: Column) -> dict[str, Column]:
    """Return aggregate expressions for the ``row_id``, ``index_value`` and ``inflation`` of a group's preferred row.

    The preferred row is the first by ``order`` with a non-null inflation rate, falling back to the first overall.
    Rows with a null ``order`` are ignored. Two scalar minimums allow a hash aggregate, whereas a minimum over
    structs would require a sort.
    """
    order_with_rate = when(isnotnull("inflation"), order)
    has_rate = F.min(order_with_rate).isNotNull()
    index_value = when(has_rate, min_by("index_value", order_with_rate)).otherwise(
        min_by("index_value", order)
    )
    return {
        "row_id": coalesce(F.min(order_with_rate), F.min(order)),
        "index_value": index_value,
        "inflation": min_by("inflation", order_with_rate),
    }


def keep_preferred(dated: DataFrame, *also: Column) -> DataFrame:
    """Keep the preferred row per series and ``month_start``, adding the aggregates in ``also``. Supports streaming."""
    aggregates = [
        agg.alias(name) for name, agg in preferred_row_aggregates(col("row_id")).items()
    ]
    return dated.groupBy(*INDEX_KEYS, "month_start").agg(*aggregates, *also)


def deduplicate_months(facts: DataFrame) -> DataFrame:
    """Return one row per series and valid month, preferring rows with an inflation rate over early estimates."""
    return keep_preferred(filter_valid_months(facts))


def deduplicate_months_by_series(facts: DataFrame) -> DataFrame:
    """Deduplicate like :func:`deduplicate_months`, with the output partitioned and sorted by series.

    Downstream window functions then need no second shuffle. Duplicates are rare, so pre-aggregating would barely
    shrink the table. Only skewed series are pre-aggregated, which caps them at one row per month; the rest are
    deduplicated in the sort that the window functions need anyway.
    """
    dated = filter_valid_months(facts).select(
        *INDEX_KEYS, "month_start", "row_id", "index_value", "inflation"
    )
    pre_aggregated = INDEX_SERIES.measured(facts).route(
        dated, short=lambda df: df, long=keep_preferred
    )
    dedup_window = Window.partitionBy(*INDEX_KEYS).orderBy(
        *INDEX_SERIES.ordering, isnull("inflation"), "row_id"
    )
    is_duplicate = (
        F.lag("month_start").over(dedup_window).eqNullSafe(col("month_start"))
    )
    repartitioned = repartition_by_size(pre_aggregated, INDEX_KEYS, facts.count())
    return (
        repartitioned.withColumn("is_repeat", is_duplicate)
        .filter(~col("is_repeat"))
        .drop("is_repeat")
    )


def find_duplicate_months(facts: DataFrame) -> DataFrame:
    """Return the duplicated months of each series, flagging those with conflicting values."""

    def count_duplicates(dated: DataFrame) -> DataFrame:
        return dated.groupBy(*INDEX_KEYS, "month_start").agg(
            (count("*") - 1).alias("extra_rows"),
            count("inflation").alias("rows_with_inflation"),
            (values_differ("index_value") | values_differ("inflation")).alias(
                "is_conflicting"
            ),
        )

    is_hot_key = INDEX_SERIES.measured(facts).is_long
    return repartition_and_aggregate(
        filter_valid_months(facts),
        INDEX_KEYS,
        facts.count(),
        is_hot_key,
        count_duplicates,
    ).filter("extra_rows > 0")


def basket_means(facts: DataFrame) -> DataFrame:
    """Compute unweighted monthly means per economy and basket, over all states, sectors, totals and duplicates."""
    grouped = filter_valid_months(facts).groupBy(
        "economy_id", "group_name", "subgroup", "month_start"
    )
    return grouped.agg(
        count("*").alias("row_count"),
        avg("index_value").alias("mean_index"),
        avg("inflation").alias("mean_inflation"),
    )


def with_changes(monthly: DataFrame, lags: Sequence[int] = (1, 3)) -> DataFrame:
    """Add the previous index value, the percent change at each row lag, and the months since the previous row."""
    window = INDEX_SERIES.window
    month = month_index(col("month_start"))
    return monthly.withColumns(
        {
            "previous_index": F.lag("index_value").over(window),
            **{
                f"pct_change_{lag}": lagged_pct_change("index_value", lag, window)
                for lag in lags
            },
            "months_since_previous": month - F.lag(month).over(window),
        }
    )


def rate_consistency(monthly: DataFrame) -> DataFrame:
    """Compare each series' published inflation rates with the year-over-year change in its index values."""
    prior_year_window = (
        Window.partitionBy(*INDEX_KEYS)
        .orderBy(month_index(col("month_start")))
        .rangeBetween(-12, -12)
    )
    implied_rate = percent_change(
        col("index_value"), F.max("index_value").over(prior_year_window)
    )
    return (
        monthly.withColumn("gap", F.abs(col("inflation") - implied_rate))
        .groupBy(*INDEX_KEYS)
        .agg(
            count("*").alias("month_count"),
            count("gap").alias("months_compared"),
            avg("gap").alias("mean_gap"),
            F.max("gap").alias("max_gap"),
        )
    )


def rate_quartiles(facts: DataFrame) -> DataFrame:
    """Summarize published inflation rates by basket and year. Quartiles are approximated with mergeable sketches."""
    quartiles = percentile_approx("inflation", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    rows_with_rate = filter_valid_months(facts).dropna(subset="inflation")
    return rows_with_rate.groupBy("group_name", "subgroup", "ref_year").agg(
        count("*").alias("value_count"),
        F.min("inflation").alias("min_value"),
        *[quartiles[i].alias(name) for i, name in enumerate(["q25", "q50", "q75"])],
        F.max("inflation").alias("max_value"),
    )


def series_coverage(facts: DataFrame) -> DataFrame:
    """Return each month's row count and approximate distinct counts of all series and of those with a rate."""
    # xxhash64 skips nulls, so also hash a null flag for each key column.
    series_hash = xxhash64(*INDEX_KEYS, *map(isnull, INDEX_KEYS))

    def estimate_distinct_count(column: Column) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(column, DISTINCT_SKETCH_BITS))

    grouped = filter_valid_months(facts).groupBy("month_start")
    return grouped.agg(
        count("*").alias("row_count"),
        estimate_distinct_count(series_hash).alias("series_estimate"),
        estimate_distinct_count(when(isnotnull("inflation"), series_hash)).alias(
            "rated_estimate"
        ),
    )
