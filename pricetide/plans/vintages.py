"""Point-in-time snapshots (vintages) of the modelling table, and the forecasts made from each snapshot."""

from __future__ import annotations

import datetime
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    months_between,
    sequence,
    struct,
    trunc,
)

from pricetide.operators.series import LENGTH, expanding_frame
from pricetide.operators.skew import salted_join
from pricetide.plans.dataset import (
    OfficialLabels,
    baskets_side_by_side,
    headline_rows,
    modelling_table,
    with_year_and_month,
)
from pricetide.plans.forecasts import next_month
from pricetide.plans.index_series import preferred_row_aggregates
from pricetide.plans.market import (
    FEED_COLUMNS,
    FEED_MONTH,
    latest_closes,
    monthly_closes,
    parse_quotes,
    pivot_prices,
    feed_subscriptions,
)
from pricetide.plans.study import StudyConfig
from pricetide.runtime import checkpoint, task_count_by_rows
from pricetide.sources.tables import MONTHLY_VALUES

CUTOFF = "cutoff_date"
_VINTAGE_KEYS = ("economy_id", CUTOFF)
_ECONOMY_MONTH = ("economy_id", "month_start")


@dataclass(frozen=True)
class Cutoffs:
    """Cutoffs at midnight at the start of ``cutoff_count`` consecutive months, from the month of ``first_cutoff``."""

    first_cutoff: datetime.date = datetime.date(2024, 1, 1)
    cutoff_count: int = 24

    def first_after(self, df: DataFrame, arrival_col: str) -> DataFrame:
        """Add the first ``cutoff_date`` strictly after each row's arrival time, dropping rows that have none."""
        next_month_start = add_months(trunc(col(arrival_col).cast("date"), "month"), 1)
        next_cutoff = greatest(next_month_start, lit(self.first_cutoff.replace(day=1)))
        return df.withColumn(CUTOFF, next_cutoff).filter(col(CUTOFF) <= self._last())

    def with_span(self, versions: DataFrame, prefix: str) -> DataFrame:
        """Replace each version's ``cutoff_date`` with an inclusive validity range, ``<prefix>_from`` to ``<prefix>_to``."""
        superseded_at = lead(CUTOFF).over(
            Window.partitionBy(*_ECONOMY_MONTH).orderBy(CUTOFF)
        )
        valid_to = coalesce(add_months(superseded_at, -1), self._last())
        return versions.withColumn(f"{prefix}_to", valid_to).withColumnRenamed(
            CUTOFF, f"{prefix}_from"
        )

    def _last(self) -> Column:
        return add_months(lit(self.first_cutoff.replace(day=1)), self.cutoff_count - 1)


def _explode_change_cutoffs(updates: DataFrame) -> DataFrame:
    """Explode each row over its own ``cutoff_date`` and every later cutoff at which its economy and month are updated."""
    change_cutoffs = collect_set(CUTOFF).over(Window.partitionBy(*_ECONOMY_MONTH))
    remaining_cutoffs = F.filter("changes", lambda cutoff: cutoff >= col(CUTOFF))
    return (
        updates.withColumn("changes", change_cutoffs)
        .withColumn(CUTOFF, explode(remaining_cutoffs))
        .drop("changes")
    )


def _price_versions(
    quotes: DataFrame, economies: DataFrame, cutoffs: Cutoffs
) -> DataFrame:
    """Return pivoted prices per economy and month, with one version for each cutoff at which a close changes."""
    closes_by_cutoff = monthly_closes(
        parse_quotes(cutoffs.first_after(quotes, "received_at"), CUTOFF),
        ["feed_id", CUTOFF],
    )
    close = struct("close_date", "quote_id", "close_price")
    is_latest_close = close == F.max(close).over(
        expanding_frame(Window.partitionBy(*FEED_MONTH).orderBy(CUTOFF))
    )
    close_updates = (
        closes_by_cutoff.withColumn("is_news", is_latest_close)
        .filter("is_news")
        .drop("is_news")
    )
    economy_closes = _explode_change_cutoffs(
        salted_join(feed_subscriptions(economies), close_updates, "feed_id")
    )
    closes = latest_closes(economy_closes, [*_VINTAGE_KEYS, "price_name", "feed_id"])
    return pivot_prices(
        closes, _VINTAGE_KEYS, "price_name", {name: name for name in FEED_COLUMNS}
    )


def _explode_valid_cutoffs(versions: DataFrame) -> DataFrame:
    """Repartition by economy and explode each index and price version pair over the cutoffs at which both are valid."""
    valid_from = greatest("index_from", "price_from")
    valid_to = least("index_to", "price_to")
    versions = checkpoint(versions.filter(valid_from <= valid_to))
    row_count = (
        versions.agg(
            F.sum(months_between(valid_to, valid_from) + 1).cast("long")
        ).first()[0]
        or 0
    )
    repartitioned = versions.repartition(
        task_count_by_rows(versions.sparkSession, row_count), "economy_id"
    )
    exploded = repartitioned.withColumn(
        CUTOFF, explode(sequence(valid_from, valid_to, expr("interval 1 month")))
    )
    return exploded.select(*_VINTAGE_KEYS, "month_start", *MONTHLY_VALUES)


def build_point_in_time_tables(
    facts: DataFrame,
    quotes: DataFrame,
    economies: DataFrame,
    cutoffs: Cutoffs,
    labels: OfficialLabels,
) -> DataFrame:
    """Build the official modelling table per economy and ``cutoff_date``, using only rows that arrived before the cutoff.

    Few months change between cutoffs, so only their versions are joined, checkpointed and shuffled, rather than full
    snapshots. The result is partitioned by economy, so per-snapshot operations need no further shuffle.
    """
    releases = cutoffs.first_after(headline_rows(facts, labels), "released_at")
    aggregates = [
        agg.alias(name) for name, agg in preferred_row_aggregates(col("row_id")).items()
    ]
    preferred_rows = releases.groupBy(*_VINTAGE_KEYS, "group_name", "month_start").agg(
        *aggregates
    )
    indices = cutoffs.with_span(
        baskets_side_by_side(_explode_change_cutoffs(preferred_rows), _VINTAGE_KEYS),
        "index",
    )
    prices = cutoffs.with_span(_price_versions(quotes, economies, cutoffs), "price")
    return modelling_table(
        indices, prices, _VINTAGE_KEYS, lay_out=_explode_valid_cutoffs
    )


def build_point_in_time_forecasts(
    vintages: DataFrame, final_table: DataFrame, study: StudyConfig
) -> DataFrame:
    """Return the row count, status, and ridge and naive next-month forecasts for each snapshot.

    ``vintages`` is the output of :func:`build_point_in_time_tables`. ``actual`` is the forecast month's label in
    ``final_table``, and is the only column that late-arriving data can change.
    """
    study = replace(study, keys=_VINTAGE_KEYS)
    monthly = with_year_and_month(vintages)
    feature_rows = study.feature_rows(monthly, in_place=True).withColumn(
        "feature_rows", col(LENGTH)
    )
    forecasts = next_month(
        feature_rows,
        study,
        study.model("ridge").learner,
        [study.label, "feature_rows"],
        in_place=True,
    )
    actuals = final_table.select("economy_id", "month_start", study.label).toDF(
        "economy_id", "forecast_month", "actual"
    )
    forecasts_with_status = study.with_verdicts(monthly, forecasts)
    return forecasts_with_status.join(
        actuals, ["economy_id", "forecast_month"], "left"
    ).select(
        *study.keys,
        col("row_count").alias("known_rows"),
        "status",
        "forecast_month",
        "predicted",
        col(study.label).alias("naive_predicted"),
        "actual",
    )
