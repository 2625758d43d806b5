"""Parse market quotes, aggregate them to monthly closes, and pivot the prices for each economy."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    trunc,
    when,
)

from pricetide.functions.dates import months_spanned, parse_day_first
from pricetide.functions.text import parse_price
from pricetide.functions.windows import rolling_statistics
from pricetide.operators.columns import drop_null_rows, require_columns, stack_variants
from pricetide.operators.series import Series, with_lookback_columns
from pricetide.operators.skew import salted_join, find_hot_keys, look_up
from pricetide.runtime import checkpoint
from pricetide.sources.upsert_table import UpsertTable

FEED_MONTH = ("feed_id", "month_start")

# Maps each price column of the modelling table to the column of the economies table that holds its feed ID.
FEED_COLUMNS = {
    "fx_price": "fx_feed_id",
    "crude_price": "crude_feed_id",
    "commodity_index": "commodity_feed_id",
}


def parse_quotes(quotes: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse ``quote_date`` and ``price`` (null if malformed), keeping the IDs and ``passthrough_cols``."""
    require_columns(
        quotes.columns,
        ["quote_id", "feed_id", "date_text", "price_text"],
        "the market quotes",
    )
    return quotes.select(
        "quote_id",
        "feed_id",
        *passthrough_cols,
        parse_day_first(col("date_text")).alias("quote_date"),
        parse_price(col("price_text")).alias("price"),
    )


def usable_month() -> Column:
    """Return the month of a parsed quote, or null if its date or price is missing."""
    return when(isnotnull("price"), trunc("quote_date", "month"))


def latest_quote_aggregate(order_col: str) -> Column:
    """Return an aggregate that selects the latest valid quote as a struct, with ties won by the highest ``order_col``."""
    return F.max(
        when(
            isnotnull("quote_date") & isnotnull("price"),
            struct("quote_date", order_col, "price"),
        )
    )


def monthly_closes(
    parsed_quotes: DataFrame,
    keys: Sequence[str] = ("feed_id",),
    order_col: str = "quote_id",
) -> DataFrame:
    """Return the last valid quote per feed and month, as ``close_date`` and ``close_price``.

    The max aggregate is unaffected by duplicates and arrival order, so this also works on streams. Both the
    validity filter and the month are derived from the aggregate, because a filter on its inputs would be pushed
    down and parse every string twice.
    """
    latest_quotes = parsed_quotes.groupBy(*keys, usable_month().alias("month")).agg(
        latest_quote_aggregate(order_col).alias("close")
    )
    return latest_quotes.dropna(subset="close").select(
        *keys,
        trunc("close.quote_date", "month").alias("month_start"),
        f"close.{order_col}",
        col("close.quote_date").alias("close_date"),
        col("close.price").alias("close_price"),
    )


def latest_closes(closes: DataFrame, keys: Sequence[str] = ("feed_id",)) -> DataFrame:
    """Merge the :func:`monthly_closes` of several batches, keeping the latest close per key and month."""
    return monthly_closes(
        closes.withColumnsRenamed({"close_date": "quote_date", "close_price": "price"}),
        keys,
    )


def pivot_prices(
    closes: DataFrame, keys: Sequence[str], pivot_col: str, feeds: Mapping[str, str]
) -> DataFrame:
    """Pivot closes to one column per feed, keeping only the months in which every feed has a close.

    ``feeds`` maps each output column to the value of ``pivot_col`` that identifies its closes.
    """
    if not feeds:
        raise ValueError("At least one market feed is needed.")
    prices = [
        F.max(when(col(pivot_col) == value, col("close_price"))).alias(name)
        for name, value in feeds.items()
    ]
    return drop_null_rows(closes.groupBy(*keys, "month_start").agg(*prices), feeds)


def feed_subscriptions(
    economies: DataFrame, feeds: Mapping[str, str] = FEED_COLUMNS
) -> DataFrame:
    """Unpivot economies to one row per economy and ``price_name``, with the ``feed_id`` that supplies that price."""
    if not feeds:
        raise ValueError("At least one market feed is needed.")
    require_columns(economies.columns, ["economy_id", *feeds.values()], "the economies")
    feed_variants = {name: {"feed_id": col(column)} for name, column in feeds.items()}
    return economies.select("economy_id", stack_variants("price_name", feed_variants))


def economy_prices(
    closes: DataFrame,
    economies: DataFrame,
    feeds: Mapping[str, str] = FEED_COLUMNS,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Pivot closes by economy and month. The join is salted because most economies share the same global feeds."""
    close_prices = closes.select("feed_id", *extra_keys, "month_start", "close_price")
    economy_closes = salted_join(
        feed_subscriptions(economies, feeds), close_prices, "feed_id"
    )
    return pivot_prices(
        economy_closes,
        ["economy_id", *extra_keys],
        "price_name",
        {name: name for name in feeds},
    )


def find_affected_months(closes: DataFrame, economies: DataFrame) -> DataFrame:
    """Return the ``economy_id`` and ``month_start`` pairs that depend on ``closes``. May contain duplicates."""
    return salted_join(
        feed_subscriptions(economies), closes.select(*FEED_MONTH), "feed_id"
    ).select("economy_id", "month_start")


def economy_prices_for_months(
    months: DataFrame, closes: UpsertTable, economies: DataFrame
) -> DataFrame:
    """Compute :func:`economy_prices` for distinct economy-month pairs, reading only the stored closes they need."""
    required_feeds = checkpoint(
        months.select("economy_id", "month_start").join(
            feed_subscriptions(economies), "economy_id"
        )
    )
    stored_closes = closes.matching(required_feeds.select(*FEED_MONTH).dropna()).select(
        *FEED_MONTH, "close_price"
    )
    economy_closes = look_up(
        required_feeds,
        stored_closes,
        FEED_MONTH,
        find_hot_keys(required_feeds, FEED_MONTH),
        "inner",
    )
    return pivot_prices(
        economy_closes,
        ["economy_id"],
        "price_name",
        {name: name for name in FEED_COLUMNS},
    )


def deduplicate_quotes(quotes: DataFrame) -> DataFrame:
    """Parse quotes and deduplicate them by ``quote_id``, counting the occurrences of each in ``deliveries``."""
    aggregates = [
        F.max(name).alias(name) for name in ("feed_id", "quote_date", "price")
    ]
    return (
        parse_quotes(quotes)
        .groupBy("quote_id")
        .agg(*aggregates, count("*").alias("deliveries"))
    )


def feed_quality(quotes: DataFrame) -> DataFrame:
    """Count each feed's quotes, duplicates, malformed dates and prices, and months without a close."""
    first_month = F.min(usable_month())
    last_month = F.max(usable_month())
    missing_months = months_spanned(first_month, last_month) - size(
        collect_set(usable_month())
    )
    return (
        deduplicate_quotes(quotes)
        .groupBy("feed_id")
        .agg(
            count("*").alias("quote_count"),
            F.sum(col("deliveries") - 1).alias("repeated_rows"),
            count_if(isnull("quote_date")).alias("bad_dates"),
            count_if(isnull("price")).alias("bad_prices"),
            first_month.alias("first_month"),
            last_month.alias("last_month"),
            coalesce(missing_months, lit(0)).cast("long").alias("missing_months"),
        )
    )


def rolling_quote_statistics(
    quotes: DataFrame, window_sizes: Sequence[int] = (3, 6, 12)
) -> DataFrame:
    """Return deduplicated valid quotes with the rolling mean and standard deviation of their feed's previous prices."""
    valid_quotes = drop_null_rows(
        deduplicate_quotes(quotes), ["quote_date", "price"]
    ).drop("deliveries")
    feed_series = Series(["feed_id"], ["quote_date", "quote_id"]).measured(quotes)
    return with_lookback_columns(
        valid_quotes,
        feed_series,
        max(window_sizes),
        lambda window: rolling_statistics("price", window_sizes, window),
    )
