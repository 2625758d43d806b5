"""Streaming queries for index releases: deduplication, per-series data quality and running forecast errors."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    first,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    size,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from pricetide.functions.dates import months_spanned
from pricetide.functions.metrics import mae, rmse
from pricetide.functions.numbers import null_count
from pricetide.operators.columns import drop_null_rows, stack_variants
from pricetide.operators.quality import with_month_start, filter_valid_months
from pricetide.plans.index_series import INDEX_KEYS, INDEX_SERIES, keep_preferred
from pricetide.runtime import task_count_by_rows
from pricetide.sources.upsert_table import UpsertTable, hash_partition
from pricetide.streaming.sink import start_update_stream

# Lag in calendar months used by each naive forecast model.
NAIVE_LAGS = {"naive": 1, "seasonal_naive": 12}

_RELEASE_COLUMNS = ("ref_year", "month_code", "row_id", "index_value", "inflation")


def releases_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the table of preferred rows per series and month, with the input row count in ``rows_seen``."""
    return UpsertTable(spark, f"{output_dir}/releases", [*INDEX_KEYS, "month_start"])


def _merge_releases(
    facts_df: DataFrame, table: UpsertTable, batch_id: int
) -> DataFrame:
    """Merge a micro-batch with the previous version of ``table`` and return the inserted or updated rows."""
    valid_df = filter_valid_months(facts_df).select(
        *table.keys, "row_id", "index_value", "inflation"
    )
    counts_by_month = dict(valid_df.groupBy("month_start").count().collect())
    incoming_df = INDEX_SERIES.measured(valid_df).route(
        valid_df,
        short=lambda df: df.withColumn("new_rows", lit(1)),
        long=lambda df: keep_preferred(df, count("*").alias("new_rows")),
    )
    candidates_df = incoming_df.withColumn("rows_seen", lit(0))
    row_count = sum(counts_by_month.values())
    if batch_id:
        # A superseded row is never preferred and never has a higher rows_seen, so skip deduplicating versions on read.
        stored_df = (
            replace(table, keys=())
            .read(batch_id - 1)
            .filter(col("month_start").isin(*counts_by_month))
        )
        candidates_df = candidates_df.unionByName(
            stored_df.withColumn("new_rows", lit(0))
        )
        row_count = row_count + stored_df.count()
    partitioned_df = candidates_df.repartition(
        task_count_by_rows(table.spark, row_count), *INDEX_KEYS
    )
    new_row_count = F.sum("new_rows")
    merged_df = keep_preferred(
        partitioned_df,
        (F.max("rows_seen") + new_row_count).alias("rows_seen"),
        (new_row_count > 0).alias("is_new"),
    )
    # Sort by month so that later batches can skip Parquet row groups that contain none of their months.
    return merged_df.filter("is_new").drop("is_new").sortWithinPartitions("month_start")


def start_releases(
    facts_df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates :func:`releases_table`. A row with a rate always takes precedence over an estimate.

    Each micro-batch is merged with the stored rows for its months. Months are never finalized, so streaming state
    would duplicate the whole table.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = releases_table(batch_df.sparkSession, output_dir)
        table.upsert(_merge_releases(batch_df, table, batch_id), batch_id)

    return start_update_stream(
        facts_df.select(*INDEX_KEYS, *_RELEASE_COLUMNS),
        output_dir,
        process_batch,
        interval,
    )


def quarantine_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the table of unmodified index rows that have no valid month."""
    return UpsertTable(spark, f"{output_dir}/quarantine/rows", ["row_id"])


def start_quarantine(
    facts_df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Write the rows rejected by :func:`start_releases` to :func:`quarantine_table`. Run both queries concurrently."""
    invalid_df = (
        with_month_start(facts_df).filter(isnull("month_start")).drop("month_start")
    )
    table = quarantine_table(facts_df.sparkSession, output_dir)
    return start_update_stream(
        invalid_df, f"{output_dir}/quarantine", table.upsert, interval
    )


def series_quality(facts_df: DataFrame) -> DataFrame:
    """Compute quality metrics per index series: row count, invalid months, month range, duplicates, gaps and nulls.

    Supports batch and streaming input. State per series is four counters and a set of months, bounded by the calendar.
    """
    months = collect_set("month_start")
    row_count = count("month_start")
    first_month = array_min(months)
    last_month = array_max(months)
    duplicate_count = row_count - size(months)
    missing_months = coalesce(
        months_spanned(first_month, last_month) - size(months), lit(0)
    )
    nulls_per_row = when(
        isnotnull("month_start"), null_count(["index_value", "inflation"])
    ).otherwise(0)
    return (
        with_month_start(facts_df)
        .groupBy(*INDEX_KEYS)
        .agg(
            row_count.alias("row_count"),
            (count("*") - row_count).alias("bad_month_rows"),
            first_month.alias("first_month"),
            last_month.alias("last_month"),
            duplicate_count.alias("duplicate_rows"),
            missing_months.cast("long").alias("missing_months"),
            F.sum(nulls_per_row).alias("missing_cells"),
            ((row_count > 0) & (duplicate_count == 0) & (missing_months == 0)).alias(
                "is_continuous"
            ),
        )
    )


def quality_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the table of :func:`series_quality` metrics."""
    return UpsertTable(spark, f"{output_dir}/quality", INDEX_KEYS)


def start_quality_monitor(
    facts_df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Update :func:`quality_table` after each micro-batch. Late rows fill their gaps regardless of the delay."""
    return start_update_stream(
        series_quality(facts_df),
        output_dir,
        quality_table(facts_df.sparkSession, output_dir).upsert,
        interval,
    )


def yearly_rates(facts_df: DataFrame) -> DataFrame:
    """Collect the twelve preferred monthly ``rates`` per series and year, from batch or streaming input.

    The series keys are larger than the rates, so one row per year needs far less state than one per month.
    """
    monthly_rates = [
        min_by("inflation", when(col("month_code") == month, col("row_id")))
        for month in range(1, 13)
    ]
    valid_df = filter_valid_months(facts_df).dropna(subset="inflation")
    return valid_df.groupBy(*INDEX_KEYS, "ref_year").agg(
        array(*monthly_rates).alias("rates")
    )


def naive_errors(yearly_df: DataFrame) -> DataFrame:
    """Compute RMSE and MAE per series and naive model, over months that have both an actual and a lagged rate."""
    prev_year_rates = first("rates").over(
        Window.partitionBy(*INDEX_KEYS).orderBy("ref_year").rangeBetween(-1, -1)
    )
    two_year_rates = concat(
        coalesce(prev_year_rates, array_repeat(lit(None), 12)), "rates"
    )
    monthly_df = yearly_df.withColumn("two_years", two_year_rates).select(
        "*", posexplode("rates").alias("at", "inflation")
    )
    lagged_rates = {
        model: {"predicted": get("two_years", col("at") + 12 - lag)}
        for model, lag in NAIVE_LAGS.items()
    }
    predictions_df = with_month_start(
        monthly_df.withColumn("month_code", col("at") + 1)
    ).select("*", stack_variants("model", lagged_rates))
    scored_df = drop_null_rows(predictions_df, ["inflation", "predicted"])
    return scored_df.groupBy(*INDEX_KEYS, "model").agg(
        count("*").alias("months_scored"),
        F.max("month_start").alias("last_month"),
        rmse(col("inflation"), col("predicted")).alias("rmse"),
        mae(col("inflation"), col("predicted")).alias("mae"),
    )


def errors_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the table of :func:`naive_errors` metrics."""
    return UpsertTable(spark, f"{output_dir}/errors", [*INDEX_KEYS, "model"])


def start_forecast_errors(
    facts_df: DataFrame, output_dir: str, interval: str | None = None, buckets: int = 32
) -> StreamingQuery:
    """Update :func:`errors_table` after each micro-batch.

    A new or revised rate changes up to four errors. Affected series are rescored from their stored rates,
    which avoids the floating-point drift of correcting running sums. The rates are hash-partitioned by series
    into ``buckets`` partitions, and a batch reads only the affected ones. ``buckets`` must not change between runs.
    """
    spark = facts_df.sparkSession
    rates_table = UpsertTable(
        spark,
        f"{output_dir}/rates",
        [*INDEX_KEYS, "ref_year"],
        [hash_partition(INDEX_KEYS, buckets)],
    )
    output_table = errors_table(spark, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_df = rates_table.upsert(batch_df, batch_id).select(*INDEX_KEYS)
        output_table.upsert(naive_errors(rates_table.matching(affected_df)), batch_id)

    return start_update_stream(
        yearly_rates(facts_df), output_dir, process_batch, interval
    )
