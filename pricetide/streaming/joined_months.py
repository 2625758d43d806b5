"""Join the index release stream with the quote stream by economy and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from pricetide.plans.dataset import OfficialLabels, baskets_side_by_side, headline_rows
from pricetide.plans.index_series import preferred_row_aggregates
from pricetide.plans.market import (
    latest_quote_aggregate,
    find_affected_months,
    parse_quotes,
    economy_prices_for_months,
    usable_month,
)
from pricetide.runtime import checkpoint
from pricetide.sources.upsert_table import YEAR_PARTITION, UpsertTable
from pricetide.streaming.sink import start_update_stream

_MONTH_KEYS = ["economy_id", "month_start"]

# Each input row is one month of either an economy's basket or a feed. Keys that do not apply are null.
_INPUT_KEYS = ["economy_id", "group_name", "feed_id", "month_start"]


def joined_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the table of official index levels, rates and closing prices per economy and month, without imputation."""
    return UpsertTable(spark, f"{output_dir}/joined", _MONTH_KEYS)


def start_monthly_join(
    facts_df: DataFrame,
    quotes_df: DataFrame,
    economies_df: DataFrame,
    output_dir: str,
    interval: str | None = None,
    labels: OfficialLabels = OfficialLabels(),
) -> StreamingQuery:
    """Upsert a month into :func:`joined_table` once its three baskets and three closes arrive, and again on revisions.

    A stream-stream join can neither wait indefinitely nor retract rows. Instead, both streams are unioned and
    aggregated to their current monthly inputs, and each micro-batch recomputes the join for the affected months.
    The inputs are partitioned by year, so only the affected years are read.
    """
    inputs_table = UpsertTable(
        facts_df.sparkSession, f"{output_dir}/inputs", _INPUT_KEYS, [YEAR_PARTITION]
    )
    output_table = joined_table(facts_df.sparkSession, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = inputs_table.upsert(batch_df, batch_id)
        index_months_df = batch_df.select(*_MONTH_KEYS)
        price_months_df = find_affected_months(batch_df, economies_df)
        affected_df = checkpoint(
            index_months_df.union(price_months_df).dropna().distinct()
        )
        indices_df = baskets_side_by_side(
            inputs_table.matching(affected_df), ["economy_id"]
        )
        output_table.upsert(
            indices_df.join(
                economy_prices_for_months(affected_df, inputs_table, economies_df),
                _MONTH_KEYS,
            ),
            batch_id,
        )

    dated_quotes_df = parse_quotes(quotes_df).withColumn("month_start", usable_month())
    combined_df = headline_rows(facts_df, labels).unionByName(
        dated_quotes_df, allowMissingColumns=True
    )
    aggs = preferred_row_aggregates(col("row_id")) | {
        "close_price": latest_quote_aggregate("quote_id")["price"]
    }
    current_inputs_df = combined_df.groupBy(*_INPUT_KEYS).agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )
    return start_update_stream(current_inputs_df, output_dir, process_batch, interval)
